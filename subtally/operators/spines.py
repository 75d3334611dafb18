"""Date spines to join sparse facts to, so that periods without data appear in the output."""

from pyspark.sql import DataFrame, SparkSession

from subtally.functions.periods import DayRange


def day_spine(spark: SparkSession, days: DayRange) -> DataFrame:
    """Return one row per day of the range, in the column `day`."""
    return spark.range(0, 1, numPartitions=1).select(days.each_day().alias("day"))


def month_spine(spark: SparkSession, days: DayRange) -> DataFrame:
    """Return one row per month that overlaps the range, with its first day as `month_start`."""
    return spark.range(0, 1, numPartitions=1).select(
        days.each_month().alias("month_start")
    )
