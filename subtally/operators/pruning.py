"""Partition pruning for date filters on large tables.

Spark pushes filters on `timestamp_ntz` columns down to the Parquet reader, but the reader cannot
use them to skip data. Large tables are therefore partitioned by the date of their time column, as
`<time_column>_date`. Tables without that partition column give the same results.
"""

from datetime import MAXYEAR, MINYEAR

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import to_date, xxhash64, year

from subtally.functions.periods import Days, DaySet
from subtally.session import task_count


def date_partition_column(time_column: str) -> str:
    """Return the name of the date partition column for `time_column`."""
    return f"{time_column}_date"


def filter_by_days(df: DataFrame, time_column: str, days: Days) -> DataFrame:
    """Return the rows whose `time_column` falls on one of `days`."""
    if date_partition_column(time_column) in df.columns:
        df = df.filter(days.contains(date_partition_column(time_column)))
    return df.filter(days.contains(time_column))


def collect_distinct_days(df: DataFrame, date_column: Column | str = "day") -> DaySet:
    """Collect the distinct values of a date column that fall within Python's supported date range."""
    days = (
        df.select(date_column).toDF("day").filter(year("day").between(MINYEAR, MAXYEAR))
    )
    return DaySet(row.day for row in days.distinct().collect())


def with_date_column(df: DataFrame, time_column: str) -> DataFrame:
    """Add the date partition column if it is missing, so SQL queries can always filter on it."""
    date_column = date_partition_column(time_column)
    return (
        df
        if date_column in df.columns
        else df.withColumn(date_column, to_date(time_column))
    )


def repartition_by_day(df: DataFrame, time_column: str) -> DataFrame:
    """Range partition by day to write few files per day. Large days span multiple partitions."""
    return df.repartitionByRange(
        task_count(df.sparkSession), to_date(time_column), xxhash64(*df.columns)
    )
