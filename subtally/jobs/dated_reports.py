"""Reports partitioned by report date, so any date can be backfilled or reprocessed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, to_date

from subtally.functions.measures import sum_money
from subtally.functions.periods import DayRange, report_run_time
from subtally.operators.events import filter_charges, deduplicate_events
from subtally.operators.pruning import filter_by_days
from subtally.reports.channels import build_channel_history
from subtally.storage.tables import StoredTable


def backfill_channel_reports(
    postings: DataFrame,
    channels: DataFrame,
    reports: StoredTable,
    report_dates: DayRange,
) -> None:
    """Write the channel comparison for each of `report_dates`, overwriting only those dates."""
    report_df = build_channel_history(postings, channels, report_dates)
    reports.replace_days(report_df, "report_date", report_dates, folder_per_day=True)


def publish_charge_reports(
    events: DataFrame, reports: StoredTable, report_dates: DayRange, run_no: int
) -> None:
    """Write daily charge totals per service, tagged with `run_no`. Each date's partition is fully
    overwritten, even if its new report is empty. Other partitions are left untouched.
    """
    charges = filter_charges(filter_by_days(events, "ts", report_dates))
    report_df = (
        deduplicate_events(
            charges, to_date("ts").alias("report_date"), "service_name", "amount"
        )
        .groupBy("report_date", "service_name")
        .agg(count("*").alias("charge_count"), sum_money("amount").alias("revenue"))
        .withColumn("run_no", lit(run_no))
    )
    reports.replace_days(report_df, "report_date", report_dates, folder_per_day=True)


def filter_on_time_events(events: DataFrame) -> DataFrame:
    """Return events received before the report run for their event date started."""
    return events.filter(col("received_at") < report_run_time("ts"))
