"""Daily fact tables and other tables derived from the event log."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from subtally.functions.periods import DayRange, report_run_time
from subtally.jobs.event_log import (
    append_to_log,
    archive_events,
    merge_subscription_state,
    validate_events,
)
from subtally.jobs.rollup_tables import RollupTables, diff_rollups
from subtally.plans import DEFAULT_REPORT_DATE
from subtally.reports import rollups
from subtally.sources.inputs import Inputs
from subtally.storage.scratch import create_scratch_folder, scratch_table


def rollup_accumulated(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count active subscribers per service at the end of each day up to the report date."""
    events = Inputs(spark, data_dir).events()
    return rollups.count_daily_active_subscribers(
        events, DayRange.report_history(report_date)
    )


def rollup_new_and_cancelled(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count registrations and cancellations per day and service."""
    events = Inputs(spark, data_dir).events()
    return rollups.count_registrations_and_cancellations(
        events, DayRange.report_history(report_date)
    )


def rollup_channel(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count registrations per day and sales channel."""
    events = Inputs(spark, data_dir).events()
    return rollups.count_channel_registrations(
        events, DayRange.report_history(report_date)
    )


def rollup_revenue(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Sum revenue and count distinct charged subscribers per day."""
    return rollups.revenue(
        Inputs(spark, data_dir).events(), DayRange.report_history(report_date)
    )


def rollup_service_revenue(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Sum revenue per day and service."""
    events = Inputs(spark, data_dir).events()
    return rollups.service_revenue(events, DayRange.report_history(report_date))


def refresh_daily_rollups(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Backfill the six rollup tables, refresh the report date again, and return all stored rows."""
    events = Inputs(spark, data_dir).events()
    tables = RollupTables(spark, create_scratch_folder(spark))
    tables.refresh(events, DayRange.report_history(report_date))
    tables.refresh(events, DayRange.of(report_date))
    return tables.all_rows()


def rollup_corrections(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Write the rollups as of the morning run, apply late events, and return the changed rows."""
    events = Inputs(spark, data_dir).events()
    date_range = DayRange.report_history(report_date)
    tables = RollupTables(spark, create_scratch_folder(spark))
    event_log = scratch_table(spark, "event_log")
    append_to_log(events.filter(_received_before_report_run(report_date)), event_log)
    tables.catch_up(event_log.paths(), date_range)
    published_rollups = tables.all_rows()
    append_to_log(events.filter(~_received_before_report_run(report_date)), event_log)
    tables.catch_up(event_log.paths(), date_range)
    return diff_rollups(published_rollups, tables.all_rows())


def event_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the event log into clean and quarantine tables and return reconciliation counts."""
    inputs = Inputs(spark, data_dir)
    clean = scratch_table(spark, "clean_events")
    quarantine = scratch_table(spark, "quarantine")
    return validate_events(inputs.events(), inputs.read("services"), clean, quarantine)


def subscription_state_merge(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Write each subscription's state as of the morning run, then merge events received since."""
    events = Inputs(spark, data_dir).events()
    state_table = scratch_table(spark, "subscription_state")
    merge_subscription_state(
        events.filter(_received_before_report_run(report_date)), state_table
    )
    merge_subscription_state(
        events.filter(~_received_before_report_run(report_date)), state_table
    )
    return state_table.read()


def event_log_archival(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Archive events too old for next year's reports and return each event's storage location."""
    log = Inputs(spark, data_dir).as_stored(
        "subscription_events", f"{create_scratch_folder(spark)}/log"
    )
    archive = scratch_table(spark, "event_archive")
    archive_events(log, archive, cutoff=date(report_date.year, 1, 1))
    location = when(count("*") > 1, "both").otherwise(F.max("place"))
    return (
        log.read()
        .select("event_id", "ts", lit("live").alias("place"))
        .union(archive.read().select("event_id", "ts", lit("archive")))
        .groupBy("event_id", "ts")
        .agg(location.alias("place"))
    )


def _received_before_report_run(report_date: date) -> Column:
    return col("received_at") < report_run_time(lit(report_date))
