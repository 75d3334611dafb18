"""Jobs that publish the report pack.

Steps run in order, and a failed step raises and aborts the job. Every step fully overwrites its
output, so an interrupted job is safe to rerun.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from subtally.functions.periods import DayRange, as_date, is_on_or_before, yesterday
from subtally.jobs import exports
from subtally.jobs.event_log import ingest_arrivals
from subtally.jobs.rollup_tables import RollupTables
from subtally.operators.reshape import transpose
from subtally.reports import channels, pack, revenue
from subtally.session import run_concurrently
from subtally.sources.inputs import Inputs
from subtally.storage.published import publish_csv, read_published
from subtally.storage.tables import StoredTable

logger = logging.getLogger(__name__)

Sheets = dict[str, DataFrame]


def run_daily_report(
    inputs: Inputs, warehouse: str, output: str, report_date: date | str | None = None
) -> Sheets:
    """Run the morning job: update the rollups through `report_date` (default: yesterday), store the
    revenue-by-service export, and publish the four dated reports. Returns the written sheets.
    """
    log_paths = inputs.paths("subscription_events")
    return _run_report_from_log(
        inputs, log_paths, warehouse, output, as_date(report_date or yesterday())
    )


def run_incremental_report(
    inputs: Inputs, warehouse: str, output: str, report_date: date | str | None = None
) -> Sheets:
    """Run the morning job on the warehouse's event log, first ingesting the events received between
    the last run and this run's scheduled time. Returns the written sheets.

    A date earlier than the last run's is rejected, because the log now contains events that had not
    yet arrived at that time.
    """
    report_date = as_date(report_date or yesterday())
    log = StoredTable(inputs.spark, f"{warehouse}/event_log")
    ingest_arrivals(inputs.events(), log, report_date)
    return _run_report_from_log(inputs, log.paths(), warehouse, output, report_date)


def _run_report_from_log(
    inputs: Inputs,
    log_paths: Sequence[str],
    warehouse: str,
    output: str,
    report_date: date,
) -> Sheets:
    services = inputs.read("services")
    rollups = RollupTables(inputs.spark, warehouse)
    rollups.catch_up(log_paths, DayRange.report_history(report_date))
    revenue_export = exports.store_service_revenue_export(
        rollups.read("service_revenue"), services, warehouse, report_date
    )
    # When rerunning a past date, exclude the later days that have been stored since.
    as_of_filter = is_on_or_before("created_at", report_date)
    report_inputs = pack.ReportInputs(
        revenue_postings=rollups.read("revenue").filter(as_of_filter),
        subscriber_counts=rollups.subscriber_counts().filter(as_of_filter),
        channel_postings=rollups.read("channel").filter(as_of_filter),
        service_revenue_export=revenue_export,
        services=services,
        channels=inputs.read("channels"),
    )
    return publish_sheets(
        pack.build_sheets(report_inputs, report_date), output, report_date
    )


def export_report_pack(
    inputs: Inputs, warehouse: str, output: str, report_date: date | str
) -> Sheets:
    """Publish the four dated reports from the posting tables populated by upstream platforms. Only
    revenue by service comes from the event log. Returns the written sheets."""
    report_date = as_date(report_date)
    services = inputs.read("services")
    revenue_export = exports.export_service_revenue(
        inputs.events(), services, warehouse, report_date
    )
    report_inputs = pack.ReportInputs(
        revenue_postings=inputs.read("revenue_postings"),
        subscriber_counts=inputs.read("subscriber_counts"),
        channel_postings=inputs.read("channel_daily"),
        service_revenue_export=revenue_export,
        services=services,
        channels=inputs.read("channels"),
    )
    return publish_sheets(
        pack.build_sheets(report_inputs, report_date), output, report_date
    )


def run_manual_report(
    inputs: Inputs, warehouse: str, output: str, report_date: date | str
) -> Sheets:
    """Run the legacy manual job: store the export tables and publish them under undated names, with
    the subscriber exports transposed. Returns the written sheets."""
    report_date = as_date(report_date)
    services = inputs.read("services")
    counts = inputs.read("subscriber_counts")
    channel_export = StoredTable(
        inputs.spark, f"{warehouse}/exports/channel_comparison"
    )
    comparison = channels.build_channel_comparison(
        inputs.read("channel_daily"), inputs.read("channels"), report_date
    )
    export_tasks = [
        partial(
            exports.export_service_revenue,
            inputs.events(),
            services,
            warehouse,
            report_date,
        ),
        partial(
            exports.export_day_by_service, counts, services, warehouse, report_date
        ),
        partial(channel_export.replace, comparison),
    ]
    revenue_export, subscriber_exports, _ = run_concurrently(inputs.spark, export_tasks)

    day_labels = [f"{day:%d}" for day in DayRange.month_of(report_date)]
    sheets = {
        pack.REVENUE: revenue.revenue_calendar(
            inputs.read("revenue_postings"), report_date
        ),
        pack.SERVICE_REVENUE: revenue_export,
        **{
            pack.subscriber_sheet_name(kind): transpose(
                export, "day", day_labels, "service_name"
            )
            for kind, export in subscriber_exports.items()
        },
        pack.CHANNELS: channel_export.read(),
    }
    return publish_sheets(sheets, output, report_date=None)


def publish_sheets(
    sheets: Mapping[str, DataFrame], output: str, report_date: date | None
) -> Sheets:
    """Write each sheet as one sorted CSV file under `<output>/<report>_<ddmmyyyy>/<sheet>` and
    return the written sheets. The date suffix is omitted if `report_date` is None. No sheet is
    replaced unless all writes succeed.

    Sheets only have a row per service, channel or month, so each fits in a single file.
    """
    sheet_dirs = {
        sheet: f"{output}/{pack.output_name(sheet, report_date)}/{sheet}"
        for sheet in sheets
    }
    publish_csv(
        {
            sheet_dirs[sheet]: df.repartition(1).sortWithinPartitions(
                *pack.sheet_order(sheet)
            )
            for sheet, df in sheets.items()
        }
    )
    logger.info("published %s", ", ".join(sheet_dirs.values()))
    return {
        sheet: read_published(df.sparkSession, sheet_dirs[sheet], df.schema)
        for sheet, df in sheets.items()
    }
