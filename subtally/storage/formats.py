"""File formats for tables and exports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with the read and write options needed for a lossless round trip."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for `df` that fails if the output folder already exists."""
        return df.write.format(self.name).options(**self.write_options)

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read `paths`, or return an empty DataFrame with `schema` if there are none."""
        if paths:
            return spark.read.load(list(paths), self.name, schema, **self.read_options)
        return spark.range(0).select(
            *(
                lit(None).cast(c.dataType).alias(c.name, metadata=c.metadata)
                for c in schema
            )
        )


PARQUET = FileFormat("parquet")

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Nulls are written as unquoted empty fields and empty strings as quoted ones. Spark's reader only
# distinguishes them if `nullValue` is a sentinel that never appears in the data.
CSV = FileFormat(
    "csv",
    write_options=_CSV_DIALECT,
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid4().hex,
    },
)
