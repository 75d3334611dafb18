"""Queries for subscriber acquisition, retention, churn and service switching."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtally.analytics import lifecycle, services
from subtally.functions.periods import DayRange
from subtally.plans import DEFAULT_REPORT_DATE
from subtally.sources.inputs import Inputs


def subscriber_movement(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count opening, gained, lost and closing subscribers per service and completed month."""
    events = Inputs(spark, data_dir).events()
    return lifecycle.compute_subscriber_movement(
        events, DayRange.finished_months(report_date)
    )


def subscription_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription period with its sales channel and revenue."""
    return lifecycle.build_subscription_periods(Inputs(spark, data_dir).events())


def cohort_retention(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Compute retention rates by month for each monthly cohort of first-time subscribers."""
    events = Inputs(spark, data_dir).events()
    return lifecycle.compute_cohort_retention(
        events, DayRange.finished_months(report_date)
    )


def channel_early_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's registrations that are cancelled within a day or a week."""
    return lifecycle.compute_channel_early_churn(Inputs(spark, data_dir).events())


def service_overlap(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """The active subscribers that each two services have in common."""
    return services.compute_service_overlap(
        Inputs(spark, data_dir).events(), report_date
    )


def service_switch_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank services by PageRank on the graph of subscriber switches between services."""
    return services.compute_service_switch_pagerank(Inputs(spark, data_dir).events())
