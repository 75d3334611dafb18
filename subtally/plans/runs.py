"""End-to-end reporting runs. Each returns results read back from its published output."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from subtally.analytics.services import compute_bundle_total, compute_bundle_totals
from subtally.conventions import SUBSCRIBER_KINDS
from subtally.functions.periods import DayRange
from subtally.jobs import dated_reports, reporting
from subtally.plans import DEFAULT_REPORT_DATE
from subtally.reports import pack
from subtally.sources.inputs import Inputs
from subtally.storage.scratch import create_scratch_folder, scratch_table


def daily_report_job(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Run the morning job from event log to dated reports and return every published cell."""
    scratch_dir = create_scratch_folder(spark)
    sheets = reporting.run_daily_report(
        Inputs(spark, data_dir),
        f"{scratch_dir}/warehouse",
        f"{scratch_dir}/reports",
        report_date,
    )
    return pack.unpivot_measures(sheets)


def incremental_morning_run(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Run incremental reports for the report date and 1 and 14 days later; return their cells."""
    inputs = Inputs(spark, data_dir)
    scratch_dir = create_scratch_folder(spark)
    cell_dfs = []
    for day in (report_date + timedelta(days=offset) for offset in (0, 1, 14)):
        sheets = reporting.run_incremental_report(
            inputs, f"{scratch_dir}/warehouse", f"{scratch_dir}/reports", day
        )
        cell_dfs.append(
            pack.unpivot_measures(sheets).select(lit(day).alias("report_date"), "*")
        )
    return reduce(DataFrame.union, cell_dfs)


def report_pack_export(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Publish the dated reports from the posting tables and return each sheet's control totals."""
    scratch_dir = create_scratch_folder(spark)
    sheets = reporting.export_report_pack(
        Inputs(spark, data_dir),
        f"{scratch_dir}/warehouse",
        f"{scratch_dir}/reports",
        report_date,
    )
    return pack.compute_control_totals(sheets, report_date)


def legacy_report_job(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Run the legacy manual report and return its subscriber sheet cells with their positions."""
    scratch_dir = create_scratch_folder(spark)
    sheets = reporting.run_manual_report(
        Inputs(spark, data_dir),
        f"{scratch_dir}/warehouse",
        f"{scratch_dir}/reports",
        report_date,
    )
    cell_dfs = (
        pack.unpivot_subscriber_sheet(sheets[pack.subscriber_sheet_name(kind)]).select(
            lit(kind).alias("kind"), "*"
        )
        for kind in SUBSCRIBER_KINDS
    )
    return reduce(DataFrame.union, cell_dfs)


def legacy_service_total(
    spark: SparkSession,
    data_dir: str,
    report_date: date = DEFAULT_REPORT_DATE,
    bundle: str = "FISH_BUY_HUNTER",
) -> DataFrame:
    """Compute subscriber, sales and revenue totals for one service bundle on the report date."""
    return compute_bundle_total(Inputs(spark, data_dir).events(), bundle, report_date)


def service_bundle_totals(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Compute subscriber, sales and revenue totals for every listed bundle on the report date."""
    inputs = Inputs(spark, data_dir)
    return compute_bundle_totals(
        inputs.events(), inputs.read("service_bundles"), report_date
    )


def channel_report_backfill(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Backfill the daily channel comparison for the year to date and return all stored rows."""
    inputs = Inputs(spark, data_dir)
    report_table = scratch_table(spark, "channel_reports")
    dated_reports.backfill_channel_reports(
        inputs.read("channel_daily"),
        inputs.read("channels"),
        report_table,
        DayRange.year_to_date(report_date),
    )
    return report_table.read()


def dated_report_rerun(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Publish daily charges as of each morning run, then reprocess some dates with late events.

    The first run covers last month and the current month to date. The rerun covers the 15th
    through the end of last month.
    """
    events = Inputs(spark, data_dir).events()
    last_month = DayRange.month_of(report_date, -1)
    initial_range = DayRange(last_month.first, report_date)
    rerun_range = DayRange(last_month.first.replace(day=15), last_month.last)
    report_table = scratch_table(spark, "charge_reports")
    on_time_events = dated_reports.filter_on_time_events(events)
    dated_reports.publish_charge_reports(
        on_time_events, report_table, initial_range, run_no=1
    )
    dated_reports.publish_charge_reports(events, report_table, rerun_range, run_no=2)
    return report_table.read()
