"""Input tables, each stored as a Parquet file or folder named `<table>.parquet`.

Tables with recurring imports are instead kept as a `StoredTable` in `imported/<table>`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.types import StructType

from subtally.functions.periods import DayRange
from subtally.operators.pruning import date_partition_column, repartition_by_day
from subtally.schemas import INPUT_TABLES, TIME_COLUMNS
from subtally.storage.filesystem import FileSystem
from subtally.storage.scratch import pinned
from subtally.storage.tables import StoredTable, with_day_partition, partition_day


@dataclass(frozen=True)
class Inputs:
    """Reads the tables in `folder` with their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read a full table. Files are listed eagerly, so files added later are not included."""
        imported = self._imported(table)
        if not imported.exists():
            return self.spark.read.schema(INPUT_TABLES[table]).parquet(self.path(table))
        if (time_column := TIME_COLUMNS.get(table)) and imported.paths():
            return imported.read().withColumn(
                date_partition_column(time_column), partition_day()
            )
        return imported.read()

    def events(self) -> DataFrame:
        """Read the raw event log."""
        return self.read("subscription_events")

    def stream(self, table: str, max_bytes_per_batch: int = 64 * 2**30) -> DataFrame:
        """Read a table as a file stream, processing any backlog in size-limited micro-batches."""
        if self._imported(table).exists():
            raise ValueError(
                f"{table} is imported, so its rows get replaced and cannot be streamed"
            )
        declared_schema = INPUT_TABLES[table]
        path = self.path(table)
        if FileSystem(self.spark, path).is_file(path):
            # The file source accepts a single file only when it is given as a glob pattern.
            path = f"{self.folder}/{{{table}.parquet}}"
        # A stream's schema is fixed, so declare the date partition column even if it is absent.
        schema = StructType(list(declared_schema))
        if time_column := TIME_COLUMNS.get(table):
            schema.add(date_partition_column(time_column), "date")
        reader = self.spark.readStream.option("maxBytesPerTrigger", max_bytes_per_batch)
        return reader.schema(schema).parquet(path).select(declared_schema.names)

    def add(self, table: str, df: DataFrame) -> None:
        """Write a new input table with its declared schema. The table must not already exist. Fact
        tables are partitioned by date."""
        df = _cast_to_declared_schema(table, df)
        writer = df.write
        if time_column := TIME_COLUMNS.get(table):
            dated_df = df.withColumn(
                date_partition_column(time_column), to_date(time_column)
            )
            writer = dated_df.hint(
                "rebalance", date_partition_column(time_column)
            ).write.partitionBy(date_partition_column(time_column))
        writer.parquet(self.path(table))

    def replace(self, table: str, df: DataFrame, days: DayRange | None = None) -> None:
        """Overwrite an imported table with `df`, or only a fact table's partitions for `days`."""
        imported = self._imported(table)
        df = _cast_to_declared_schema(table, df)
        if FileSystem(self.spark, self.folder).exists(self.path(table)):
            raise FileExistsError(f"an import would hide {self.path(table)}")
        if (time_column := TIME_COLUMNS.get(table)) is None:
            imported.replace(df)
            return
        target_partitions = {day.isoformat() for day in days} if days else None
        with pinned(df.filter(days.contains(time_column)) if days else df) as pinned_df:
            imported.write_parts(
                with_day_partition(
                    repartition_by_day(pinned_df, time_column), time_column
                ),
                target_partitions,
            )

    def as_stored(self, table: str, folder: str) -> StoredTable:
        """Return the stored table in `folder`. If it does not exist, initialize it from the input
        table's files, which are referenced in place and never modified."""
        stored_table = StoredTable(self.spark, folder)
        if not stored_table.exists():
            stored_table.adopt(self.paths(table), INPUT_TABLES[table])
        return stored_table

    def paths(self, table: str) -> list[str]:
        """Return the files or folders containing a table's current data."""
        imported = self._imported(table)
        return imported.paths() if imported.exists() else [self.path(table)]

    def path(self, table: str) -> str:
        """Return the path of a non-imported table."""
        return f"{self.folder}/{table}.parquet"

    def _imported(self, table: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/imported/{table}")


def _cast_to_declared_schema(table: str, df: DataFrame) -> DataFrame:
    return df.select(
        *(df[c.name].cast(c.dataType).alias(c.name) for c in INPUT_TABLES[table])
    )
