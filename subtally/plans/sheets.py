"""Report sheets and the intermediate tables used to build them."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from subtally.functions import periods
from subtally.functions.periods import DayRange
from subtally.jobs import exports
from subtally.operators.reshape import column_labels, row_values_array
from subtally.plans import DEFAULT_REPORT_DATE
from subtally.reports import channels, revenue, rollups, service_revenue, subscribers
from subtally.sources.inputs import Inputs
from subtally.storage.scratch import create_scratch_folder


def daily_revenue(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Compute revenue for every day of the report year and the previous year."""
    postings = Inputs(spark, data_dir).read("revenue_postings")
    return revenue.daily_revenue(postings, DayRange.report_years(report_date))


def monthly_revenue_arpu(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Compute monthly revenue and average revenue per user (ARPU) for both report years."""
    postings = Inputs(spark, data_dir).read("revenue_postings")
    return revenue.monthly_revenue_arpu(postings, DayRange.report_years(report_date))


def revenue_calendar(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Build the revenue sheet: 24 monthly rows with a column per day, plus total and ARPU."""
    return revenue.revenue_calendar(
        Inputs(spark, data_dir).read("revenue_postings"), report_date
    )


def revenue_mtd_summary(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Compute the revenue sheet's month-to-date summary as of each day of the year to date."""
    postings = Inputs(spark, data_dir).read("revenue_postings")
    return revenue.month_to_date_summary(postings, DayRange.year_to_date(report_date))


def service_revenue_export(
    spark: SparkSession, data_dir: str, report_date: date | str = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Build and write the revenue-by-service export and return the stored rows."""
    inputs = Inputs(spark, data_dir)
    return exports.export_service_revenue(
        inputs.events(),
        inputs.read("services"),
        create_scratch_folder(spark),
        report_date,
    )


def service_revenue_listing(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Build the revenue-by-service sheet with rows numbered in display order."""
    inputs = Inputs(spark, data_dir)
    daily_df = rollups.service_revenue(
        inputs.events(), DayRange.report_history(report_date)
    )
    grid_df = service_revenue.service_label_grid(inputs.read("services"))
    export_df = service_revenue.service_revenue_export(daily_df, grid_df, report_date)
    return service_revenue.service_revenue_listing(export_df)


def service_day_grid(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the three subscriber counts per active service for every day of the report month."""
    inputs = Inputs(spark, data_dir)
    return subscribers.service_day_grid(
        inputs.read("subscriber_counts"), inputs.read("services"), report_date
    )


def service_day_matrix(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Build the month's three subscriber sheets: a row per active service and a column per day."""
    grid_df = service_day_grid(spark, data_dir, report_date)
    return subscribers.service_day_matrix(grid_df, report_date)


def day_by_service(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Write the three wide subscriber exports; return their rows with service columns as arrays."""
    inputs = Inputs(spark, data_dir)
    exports_by_kind = exports.export_day_by_service(
        inputs.read("subscriber_counts"),
        inputs.read("services"),
        create_scratch_folder(spark),
        report_date,
    )
    export_dfs = (
        wide_df.select(
            lit(kind).alias("kind"),
            "day",
            lit(column_labels(wide_df, "day"))
            .cast("array<string>")
            .alias("service_names"),
            row_values_array(wide_df, "day").alias("quantities"),
        )
        for kind, wide_df in exports_by_kind.items()
    )
    return reduce(DataFrame.union, export_dfs)


def channel_comparison(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Build the sales channel sheet with day-over-day and month-over-month comparisons."""
    inputs = Inputs(spark, data_dir)
    return channels.build_channel_comparison(
        inputs.read("channel_daily"), inputs.read("channels"), report_date
    )


def period_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add reporting calendar columns derived from each revenue posting's date."""
    postings = (
        Inputs(spark, data_dir).read("revenue_postings").select("created_at", "revenue")
    )
    return postings.withColumns(periods.period_columns("created_at"))
