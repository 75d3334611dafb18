"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtally.functions.periods import DayRange, as_date
from subtally.jobs import (
    database,
    dated_reports,
    employees,
    event_log,
    exports,
    reporting,
)
from subtally.jobs.activation import Activation, remove_duplicate_accounts
from subtally.jobs.rollup_tables import RollupTables
from subtally.plans.catalog import all_queries
from subtally.schemas import INPUT_TABLES
from subtally.session import build_session
from subtally.sources.database import Database, get_configured_database
from subtally.sources.inputs import Inputs
from subtally.sources.sql_text import run_sql
from subtally.storage.filesystem import FileSystem
from subtally.storage.tables import StoredTable
from subtally.streaming import maintenance, rollups, subscriptions
from subtally.streaming.base import StreamJob

logger = logging.getLogger(__name__)

_EVENT_STREAMS = {
    "daily_rollup": rollups.DailyRollupStream,
    "revenue_arpu": rollups.RevenueStream,
    "cancel_bursts": rollups.CancelBurstStream,
    "active_subscribers": subscriptions.ActiveSubscriberStream,
    "first_charge": subscriptions.FirstPaymentStream,
}

# Each command's options are derived from its function's parameters, excluding the session.
_OPTIONS = {
    "data": {"help": "folder of the input tables"},
    "warehouse": {"help": "folder of the stored tables"},
    "output": {"help": "folder to publish in"},
    "report_date": {"type": as_date, "help": "like 2024-11-06"},
    "first": {"type": as_date, "help": "first day"},
    "last": {"type": as_date, "help": "last day"},
    "files": {"nargs": "+", "help": "the CSV files of one delivery"},
    "table": {
        "choices": list(INPUT_TABLES),
        "metavar": "TABLE",
        "help": "an input table",
    },
    "source": {"help": "a table or view of the database"},
    "target": {"help": "a table of the database"},
    "customers": {"help": "the database's customer table"},
    "accounts": {"help": "the database's account table"},
    "stored": {"help": "folder of one stored table"},
    "cutoff": {"type": as_date, "help": "first day that stays in the log"},
    "lateness_days": {
        "type": int,
        "help": "set aside later events, which bounds the state",
    },
    "split_by": {"help": "a number or date column to read it in parallel by"},
    "name": {
        "choices": list(all_queries()),
        "metavar": "NAME",
        "help": "see list-queries",
    },
    "text": {"help": "Spark SQL over the input tables, with :name for bound values"},
    "values": {"type": json.loads, "help": "the bound values, as a JSON object"},
    "job": {
        "choices": [*_EVENT_STREAMS, "channel_report", "activation", "employee_merge"]
    },
    "every": {"help": "keep running, with a batch at this interval, like '5 minutes'"},
}


def daily_report(
    spark: SparkSession,
    data: str,
    warehouse: str,
    output: str,
    report_date: date | None = None,
) -> None:
    """Roll up the event log and publish the four dated reports. Defaults to yesterday."""
    reporting.run_daily_report(Inputs(spark, data), warehouse, output, report_date)


def report_arrivals(
    spark: SparkSession,
    data: str,
    warehouse: str,
    output: str,
    report_date: date | None = None,
) -> None:
    """Ingest new events into the warehouse event log and run the daily report on it."""
    reporting.run_incremental_report(
        Inputs(spark, data), warehouse, output, report_date
    )


def report_pack(
    spark: SparkSession, data: str, warehouse: str, output: str, report_date: date
) -> None:
    """Publish the four dated reports from the posting tables."""
    reporting.export_report_pack(Inputs(spark, data), warehouse, output, report_date)


def manual_report(
    spark: SparkSession, data: str, warehouse: str, output: str, report_date: date
) -> None:
    """Write the export tables and publish the four reports from them under undated names."""
    reporting.run_manual_report(Inputs(spark, data), warehouse, output, report_date)


def refresh_rollups(
    spark: SparkSession, data: str, warehouse: str, first: date, last: date
) -> None:
    """Recompute the six rollup tables for a date range."""
    RollupTables(spark, warehouse).refresh(
        Inputs(spark, data).events(), DayRange(first, last)
    )


def audit_rollups(
    spark: SparkSession, data: str, warehouse: str, first: date, last: date
) -> None:
    """Checksum the event log for a date range and recompute days changed since the last audit."""
    RollupTables(spark, warehouse).reconcile(
        Inputs(spark, data).events(), DayRange(first, last)
    )


def archive_events(spark: SparkSession, warehouse: str, cutoff: date) -> None:
    """Move events before the cutoff date from the warehouse event log to its archive."""
    log, archive = (
        StoredTable(spark, f"{warehouse}/event_{name}") for name in ("log", "archive")
    )
    event_log.archive_events(log, archive, cutoff)


def export_service_revenue(
    spark: SparkSession, data: str, warehouse: str, report_date: date
) -> None:
    """Overwrite the stored revenue-by-service export."""
    inputs = Inputs(spark, data)
    exports.export_service_revenue(
        inputs.events(), inputs.read("services"), warehouse, report_date
    )


def backfill_channels(
    spark: SparkSession, data: str, warehouse: str, first: date, last: date
) -> None:
    """Backfill the channel comparison report for each date in a range."""
    inputs = Inputs(spark, data)
    reports = StoredTable(spark, f"{warehouse}/channel_reports")
    dated_reports.backfill_channel_reports(
        inputs.read("channel_daily"),
        inputs.read("channels"),
        reports,
        DayRange(first, last),
    )


def publish_charges(
    spark: SparkSession, data: str, warehouse: str, first: date, last: date
) -> None:
    """Write or overwrite the charges-per-service report for each date in a range."""
    reports = StoredTable(spark, f"{warehouse}/charge_reports")
    dated_reports.publish_charge_reports(
        Inputs(spark, data).events(),
        reports,
        DayRange(first, last),
        reports.version() + 1,
    )


def validate_events(spark: SparkSession, data: str, warehouse: str) -> None:
    """Split the event log into a clean table and a quarantine table."""
    inputs = Inputs(spark, data)
    clean = StoredTable(spark, f"{warehouse}/clean_events")
    quarantine = StoredTable(spark, f"{warehouse}/quarantined_events")
    counts = event_log.validate_events(
        inputs.events(), inputs.read("services"), clean, quarantine
    )
    counts.groupBy("verdict").sum().show(truncate=False)


def merge_state(spark: SparkSession, data: str, warehouse: str) -> None:
    """Merge the events in the data directory into the subscription state table."""
    state = StoredTable(spark, f"{warehouse}/subscription_state")
    event_log.merge_subscription_state(Inputs(spark, data).events(), state)


def load_employees(
    spark: SparkSession, warehouse: str, files: list[str], data: str | None = None
) -> None:
    """Validate a staff delivery and upsert it into the employee table, or reject it entirely. A new
    table is seeded with the employees in the data directory, if one is given."""
    target = StoredTable(spark, f"{warehouse}/employees")
    if data:
        Inputs(spark, data).as_stored("employees", target.folder)
    employees.load_delivery(
        files, target, StoredTable(spark, f"{warehouse}/employees_staging")
    )


def merge_employees(
    spark: SparkSession, data: str, warehouse: str, target: str | None = None
) -> None:
    """Upsert the typed staff batch into the stored employee table or a target database table,
    quarantining conflicting rows."""
    inputs = Inputs(spark, data)
    rejects = StoredTable(spark, f"{warehouse}/rejected_employees")
    batch = inputs.read("employees_staged")
    if target:
        database.merge_employees(_get_database(spark), target, batch, rejects)
    else:
        employees.merge_batch(
            batch, inputs.as_stored("employees", f"{warehouse}/employees"), rejects
        )


def activate(spark: SparkSession, data: str, warehouse: str) -> None:
    """Ingest customer rows added since the last run, create accounts for pending customers and
    mark them active. An interrupted run is completed first."""
    inputs = Inputs(spark, data)
    Activation.open_for_deliveries(inputs, warehouse).take_new_rows(
        inputs.read("crm_customers")
    )


def activate_in_database(spark: SparkSession, customers: str, accounts: str) -> None:
    """Activate pending customers in the database and commit the changes."""
    database.activate_customers(_get_database(spark), customers, accounts)


def profile_customers(
    spark: SparkSession, data: str, warehouse: str, report_date: date
) -> None:
    """Overwrite the customer profile table with one row per customer."""
    profiles = StoredTable(spark, f"{warehouse}/customer_profiles")
    exports.store_customer_profiles(Inputs(spark, data), profiles, report_date)


def clean_accounts(spark: SparkSession, data: str, warehouse: str) -> None:
    """Deduplicate accounts, keeping each customer's first and quarantining the rest."""
    accounts = Inputs(spark, data).as_stored("accounts", f"{warehouse}/accounts")
    remove_duplicate_accounts(
        accounts, StoredTable(spark, f"{warehouse}/quarantined_accounts")
    )


def import_table(
    spark: SparkSession,
    data: str,
    table: str,
    source: str,
    split_by: str | None = None,
    first: date | None = None,
    last: date | None = None,
) -> None:
    """Reload an input table from the database, in full or for a date range."""
    days = DayRange(first or last, last or first) if first or last else None
    database.import_table(
        _get_database(spark), source, Inputs(spark, data), table, days, split_by
    )


def push_table(spark: SparkSession, stored: str, target: str) -> None:
    """Atomically overwrite a database table with a stored table. If the target already exists,
    only columns in its schema are written."""
    df = StoredTable(spark, stored).read()
    db = _get_database(spark)
    db.create(target, df.schema)
    target_columns = db.columns(target)
    db.replace(
        target,
        df.select([name for name in df.columns if name.lower() in target_columns]),
    )


def list_unused(spark: SparkSession, stored: str) -> None:
    """Print the directories of a stored table that only earlier versions reference."""
    for path in StoredTable(spark, stored).unused_paths():
        print(path)


def export_table(
    spark: SparkSession, data: str, output: str, table: str = "crm_customers"
) -> None:
    """Export an input table (customers by default) to CSV and print its row count."""
    print(exports.export_csv(Inputs(spark, data).read(table), output))


def stream(
    spark: SparkSession,
    data: str,
    warehouse: str,
    job: str,
    every: str | None = None,
    lateness_days: int | None = None,
) -> None:
    """Run a streaming job until it catches up, or indefinitely if a trigger interval is given."""
    inputs = Inputs(spark, data)
    stream_job, source = _create_stream_job(job, inputs, f"{warehouse}/streams/{job}")
    if lateness_days is not None:
        if not isinstance(stream_job, rollups.EventSumStream):
            raise ValueError(f"{job} takes no lateness")
        stream_job = type(stream_job)(spark, stream_job.folder, lateness_days)
    stream_job.start(inputs.stream(source), every).awaitTermination()


def sql(
    spark: SparkSession,
    data: str,
    text: str,
    values: dict | None = None,
    output: str | None = None,
) -> None:
    """Run parameterized SQL. Show the first rows, or write the full result to the output path."""
    inputs = Inputs(spark, data)
    fs = FileSystem(spark, data)
    tables = {
        name: inputs.read(name) for name in INPUT_TABLES if fs.exists(inputs.path(name))
    }
    _show_or_write(run_sql(spark, text, values, tables), output)


def query(
    spark: SparkSession,
    data: str,
    name: str,
    report_date: date | None = None,
    output: str | None = None,
) -> None:
    """Run a predefined query. Show the first rows, or write the full result to the output path."""
    query_func = all_queries()[name]
    if report_date and "report_date" not in inspect.signature(query_func).parameters:
        raise ValueError(f"{name} takes no report date")
    _show_or_write(
        query_func(spark, data, *([report_date] if report_date else [])), output
    )


_COMMANDS: Sequence[Callable[..., None]] = (
    daily_report,
    report_arrivals,
    report_pack,
    manual_report,
    refresh_rollups,
    audit_rollups,
    archive_events,
    export_service_revenue,
    backfill_channels,
    publish_charges,
    validate_events,
    merge_state,
    load_employees,
    merge_employees,
    activate,
    activate_in_database,
    profile_customers,
    clean_accounts,
    import_table,
    push_table,
    list_unused,
    export_table,
    stream,
    sql,
    query,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 for a rejected delivery. Other
    exceptions propagate."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("subtally").setLevel(logging.INFO)
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query_func in all_queries().items():
            print(f"{name:30}{inspect.getdoc(query_func).splitlines()[0]}")
        return 0
    try:
        command(SparkSession.getActiveSession() or build_session(), **options)
    except employees.DeliveryRejected as exc:
        logger.error("the delivery was rejected: %s", exc)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="subtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func in _COMMANDS:
        summary = inspect.getdoc(func)
        subparser = subparsers.add_parser(
            _to_kebab_case(func.__name__), help=summary, description=summary
        )
        subparser.set_defaults(command=func)
        for name, parameter in list(inspect.signature(func).parameters.items())[1:]:
            subparser.add_argument(
                f"--{_to_kebab_case(name)}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS[name],
            )
    list_parser = subparsers.add_parser(
        "list-queries", help="List the ready-made queries."
    )
    list_parser.set_defaults(command=None)
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _get_database(spark: SparkSession) -> Database:
    db = get_configured_database(spark)
    if db is None:
        raise ValueError("spark.subtally.jdbc.url is not set")
    return db


def _create_stream_job(job: str, inputs: Inputs, folder: str) -> tuple[StreamJob, str]:
    """Create the named streaming job and return it with the name of its source table."""
    if job == "activation":
        return maintenance.ActivationStream(inputs, folder), "crm_customers"
    if job == "employee_merge":
        return maintenance.EmployeeStream(inputs, folder), "employee_csv"
    if job == "channel_report":
        channels = inputs.read("channels")
        return (
            rollups.ChannelReportStream(inputs.spark, folder, channels),
            "channel_daily",
        )
    return _EVENT_STREAMS[job](inputs.spark, folder), "subscription_events"


def _show_or_write(df: DataFrame, output: str | None) -> None:
    if output is None:
        df.show(truncate=False)
    else:
        StoredTable(df.sparkSession, output).replace(df)
