"""Subscriber sheets, built from postings with `kind`, `service_name`, `quantity` and `created_at`."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    date_format,
    explode,
    lit,
    to_date,
)

from subtally.conventions import SERVICE_ALIASES, SUBSCRIBER_KINDS
from subtally.functions.measures import zero_if_null
from subtally.functions.names import canonical
from subtally.functions.periods import DayRange
from subtally.operators.listings import active_services
from subtally.operators.pruning import filter_by_days
from subtally.operators.reshape import day_columns, pivot_values, pivot_sum
from subtally.operators.spines import day_spine


def service_day_grid(
    counts: DataFrame,
    services: DataFrame,
    report_date: date,
    aliases: Mapping[str, str] = SERVICE_ALIASES,
    kinds: Sequence[str] = SUBSCRIBER_KINDS,
) -> DataFrame:
    """Sum `quantity` for every kind, day of the report month and active service, sorted by those keys.

    Totals are not cumulative, and missing values default to 0. Only active services are included.
    """
    report_month = DayRange.month_of(report_date)
    daily_quantities = (
        filter_by_days(counts, "created_at", report_month)
        .filter(col("kind").isin(*kinds))
        .groupBy(
            "kind",
            to_date("created_at").alias("day"),
            canonical("service_name", aliases).alias("service_name"),
        )
        .agg(F.sum("quantity").alias("quantity"))
    )
    return (
        active_services(services, aliases)
        .withColumn("kind", explode(lit(list(kinds))))
        .withColumn("day", report_month.each_day())
        .join(daily_quantities, ["kind", "day", "service_name"], "left")
        .withColumns(
            {"day": date_format("day", "dd"), "quantity": zero_if_null("quantity")}
        )
        .orderBy("kind", "day", asc_nulls_last("service_name"))
    )


def service_day_matrix(grid: DataFrame, report_date: date) -> DataFrame:
    """Pivot a `service_day_grid` to one row per kind and service and one column per day of the month."""
    pivot_columns = day_columns(len(DayRange.month_of(report_date)))
    with_day_number = grid.withColumn("day", col("day").cast("int"))
    return pivot_values(
        with_day_number, ["kind", "service_name"], "day", "quantity", pivot_columns
    )


def day_by_service(
    grid: DataFrame, kind: str, service_names: Sequence[str], report_date: date
) -> DataFrame:
    """Filter a `service_day_grid` by `kind` and pivot to one row per day and one column per given service."""
    spine = day_spine(grid.sparkSession, DayRange.month_of(report_date))
    day_labels = spine.select(date_format("day", "dd").alias("day"))
    padded_grid = grid.filter(col("kind") == kind).unionByName(
        day_labels, allowMissingColumns=True
    )
    return pivot_sum(padded_grid, "day", "service_name", "quantity", service_names)
