"""File-level access to the event log, so that jobs can read only the files they need."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    lit,
    replace,
    struct,
    to_date,
    url_decode,
)

from subtally.schemas import SUBSCRIPTION_EVENTS
from subtally.storage.formats import PARQUET

FILE_METADATA_DDL = (
    "file struct<file_path string, file_size bigint, file_modification_time timestamp>"
)


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list each data `file` (path, size and modification time) without opening it."""
    if not paths:
        return spark.createDataFrame([], FILE_METADATA_DDL)
    return spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True).select(
        _file_metadata()
    )


def read_files(files_df: DataFrame) -> DataFrame:
    """Read the events in each listed `file`. Paths are collected to the driver, as in any read."""
    escaped_path = replace("file.file_path", lit("+"), lit("%2B"))
    paths = [path for (path,) in files_df.select(url_decode(escaped_path)).collect()]
    return PARQUET.read(files_df.sparkSession, paths, SUBSCRIPTION_EVENTS)


def with_event_days(files_df: DataFrame) -> DataFrame:
    """Add a `days` column with the distinct event dates in each `file`, scanning only timestamps."""
    events_df = read_files(files_df)
    if not events_df.inputFiles():
        return files_df.withColumn("days", array().cast("array<date>"))
    file_days_df = events_df.groupBy(col("_metadata.file_path").alias("path")).agg(
        collect_set(to_date("ts")).alias("days")
    )
    return files_df.join(
        file_days_df, col("file.file_path") == col("path"), "left"
    ).drop("path")


def _file_metadata() -> Column:
    fields = ("file_path", "file_size", "file_modification_time")
    return struct(*(col("_metadata")[name].alias(name) for name in fields)).alias(
        "file"
    )
