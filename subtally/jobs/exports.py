"""Stored export tables and full-table CSV exports."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from subtally.analytics.customers import customer_profiles
from subtally.conventions import SERVICE_ALIASES, SUBSCRIBER_KINDS
from subtally.functions.periods import DayRange, as_date
from subtally.operators.listings import active_services, collect_sorted_names
from subtally.reports import rollups, service_revenue, subscribers
from subtally.sources.inputs import Inputs
from subtally.storage.published import publish_csv
from subtally.storage.scratch import pin
from subtally.storage.tables import StoredTable, replace_tables

logger = logging.getLogger(__name__)


def store_daily_service_revenue(
    events: DataFrame, warehouse: str, report_date: date | str
) -> DataFrame:
    """Store and return the daily revenue per service that feeds the export for `report_date`."""
    table = StoredTable(
        events.sparkSession, f"{warehouse}/exports/daily_service_revenue"
    )
    table.replace(
        rollups.service_revenue(events, DayRange.report_history(as_date(report_date)))
    )
    return table.read()


def store_service_revenue_export(
    daily_revenue: DataFrame,
    services: DataFrame,
    warehouse: str,
    report_date: date | str,
) -> DataFrame:
    """Store the grid of services and day labels, overwrite the revenue-by-service export with that
    grid populated from `daily_revenue`, and return the stored export."""
    grid_table = StoredTable(
        daily_revenue.sparkSession, f"{warehouse}/exports/service_label_grid"
    )
    export_table = StoredTable(
        daily_revenue.sparkSession, f"{warehouse}/exports/service_revenue"
    )
    grid_table.replace(service_revenue.service_label_grid(services))
    export_table.replace(
        service_revenue.service_revenue_export(
            daily_revenue, grid_table.read(), as_date(report_date)
        )
    )
    return export_table.read()


def export_service_revenue(
    events: DataFrame, services: DataFrame, warehouse: str, report_date: date | str
) -> DataFrame:
    """Build, store and return the revenue-by-service export directly from the event log."""
    daily_revenue = store_daily_service_revenue(events, warehouse, report_date)
    return store_service_revenue_export(daily_revenue, services, warehouse, report_date)


def export_day_by_service(
    counts: DataFrame, services: DataFrame, warehouse: str, report_date: date | str
) -> dict[str, DataFrame]:
    """Store the three wide subscriber exports, with a row per day of the report month and a column
    per active service, and return them keyed by kind."""
    report_date = as_date(report_date)
    service_names = collect_sorted_names(active_services(services, SERVICE_ALIASES))
    grid = pin(subscribers.service_day_grid(counts, services, report_date))
    tables = {
        kind: StoredTable(counts.sparkSession, f"{warehouse}/exports/{kind}_by_day")
        for kind in SUBSCRIBER_KINDS
    }
    replace_tables(
        {
            table: subscribers.day_by_service(grid, kind, service_names, report_date)
            for kind, table in tables.items()
        }
    )
    return {kind: table.read() for kind, table in tables.items()}


def store_customer_profiles(
    inputs: Inputs, profiles_table: StoredTable, report_date: date | str
) -> None:
    """Overwrite the customer profiles table with a snapshot as of `report_date`."""
    customers = inputs.read("crm_customers")
    accounts = inputs.read("accounts")
    profiles_table.replace(
        customer_profiles(customers, accounts, inputs.events(), as_date(report_date))
    )


def export_csv(df: DataFrame, output_dir: str, require_rows: bool = True) -> int:
    """Overwrite the CSV export in `output_dir` with `df` and return the row count.

    An empty table usually indicates a failed upstream feed, so by default it raises an error and
    leaves the previous export intact.
    """
    row_count = df.count()
    if require_rows and row_count == 0:
        raise ValueError("the table to export has no rows")
    publish_csv({output_dir: df})
    logger.info("exported %d rows to %s", row_count, output_dir)
    return row_count
