"""Exact and approximate revenue and payer metrics across several dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtally.analytics import estimates, revenue, services
from subtally.functions.periods import DayRange
from subtally.plans import DEFAULT_REPORT_DATE
from subtally.sources.inputs import Inputs
from subtally.storage.scratch import scratch_table


def rolling_payers(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return each day's exact distinct payer counts over rolling 1-, 7- and 30-day windows."""
    events = Inputs(spark, data_dir).events()
    return revenue.count_rolling_payers(events, DayRange.report_history(report_date))


def channel_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute monthly revenue to each subscriber's acquisition channel."""
    return revenue.attribute_revenue_to_channels(Inputs(spark, data_dir).events())


def service_arpu_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ARPU for each active service, based on daily and on distinct payers."""
    inputs = Inputs(spark, data_dir)
    return revenue.compute_monthly_service_arpu(
        inputs.events(), inputs.read("services")
    )


def region_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and ARPU by customer region."""
    inputs = Inputs(spark, data_dir)
    return revenue.compute_monthly_region_revenue(
        inputs.events(), inputs.read("crm_customers")
    )


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and payers at every grain from daily to all-time, per service and overall."""
    return revenue.compute_revenue_subtotals(Inputs(spark, data_dir).events())


def revenue_bridge(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Break down each complete month's revenue change by subscriber activity."""
    events = Inputs(spark, data_dir).events()
    return revenue.compute_revenue_bridge(events, DayRange.finished_months(report_date))


def top_services_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten services by revenue for each month."""
    return services.rank_top_services_monthly(Inputs(spark, data_dir).events())


def approx_period_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per day and service, and merge them to estimate payers over longer periods."""
    sketches = scratch_table(spark, "payer_sketches")
    sketches.replace(
        estimates.build_daily_payer_sketches(Inputs(spark, data_dir).events())
    )
    return estimates.estimate_period_payers(sketches.read())


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of monthly spend per subscriber."""
    return estimates.estimate_spend_quantiles(Inputs(spark, data_dir).events())


def approx_heavy_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy hitters: subscribers that account for at least 1% of a service's events."""
    return estimates.find_heavy_hitters(Inputs(spark, data_dir).events())
