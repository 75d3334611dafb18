"""Data quality checks on the feeds and revenue assurance checks on subscriber charges."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtally.analytics import assurance, feeds
from subtally.functions.periods import DayRange
from subtally.plans import DEFAULT_REPORT_DATE
from subtally.sources.inputs import Inputs


def unreported_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings excluded from the subscriber and channel sheets, with the reason."""
    tables = ("subscriber_counts", "channel_daily", "services", "channels")
    return feeds.find_unreported_postings(*map(Inputs(spark, data_dir).read, tables))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a feed has no data."""
    tables = ("revenue_postings", "subscriber_counts", "channel_daily")
    return feeds.find_feed_gaps(*map(Inputs(spark, data_dir).read, tables))


def subscriber_balance_check(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the services and days for which the three subscriber feeds do not reconcile."""
    counts = Inputs(spark, data_dir).read("subscriber_counts")
    return feeds.find_subscriber_imbalances(
        counts, DayRange.report_history(report_date)
    )


def revenue_anomalies(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Compare daily revenue with its weekday baseline, from February of the previous year onward."""
    days = DayRange(date(report_date.year - 1, 2, 1), report_date)
    return assurance.detect_revenue_anomalies(
        Inputs(spark, data_dir).read("revenue_postings"), days
    )


def late_event_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published daily metrics restated by late-arriving events."""
    return assurance.compute_late_event_restatement(Inputs(spark, data_dir).events())


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of event arrival delays in days."""
    return assurance.compute_lateness_distribution(Inputs(spark, data_dir).events())


def charges_without_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charges that had no active subscription when they were made."""
    return assurance.find_charges_without_subscription(Inputs(spark, data_dir).events())


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charges that duplicate an earlier charge within five minutes."""
    return assurance.find_double_charges(Inputs(spark, data_dir).events())


def silent_subscriptions(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return active subscriptions with no payment for more than 30 days."""
    return assurance.find_dormant_subscriptions(
        Inputs(spark, data_dir).events(), report_date
    )
