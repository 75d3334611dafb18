"""Build the report pack: six sheets across four reports, PL01 to PL04."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, count, dense_rank, expr, format_string, lit

from subtally.conventions import MONTH_TOTAL_LABEL, SUBSCRIBER_KINDS
from subtally.functions.measures import sum_money
from subtally.functions.periods import format_file_date
from subtally.operators.reshape import unpivot, with_row_number
from subtally.reports import channels, revenue, service_revenue, subscribers

REVENUE = "PL01"
SERVICE_REVENUE = "PL02"
SUBSCRIBERS = "PL03"
CHANNELS = "PL04"

# Row and column offsets of the data cells in the recipients' subscriber spreadsheet.
_TITLE_ROWS = 6
_NAME_COLUMNS = 1

_KEY_COLUMNS = {
    "row_no",
    "year",
    "month",
    "kind",
    "service_name",
    "specific_day",
    "channel",
}


@dataclass(frozen=True)
class ReportInputs:
    """Input DataFrames for the report pack. Postings may be raw or pre-aggregated by day."""

    revenue_postings: DataFrame
    subscriber_counts: DataFrame
    channel_postings: DataFrame
    service_revenue_export: DataFrame
    services: DataFrame
    channels: DataFrame


@dataclass(frozen=True)
class _SheetLayout:
    """A sheet's sort order, row label expression and regex matching its control total columns."""

    order: list[Column]
    row_name: Column
    control_columns: str


def build_sheets(inputs: ReportInputs, report_date: date) -> dict[str, DataFrame]:
    """Build the six sheets for a report date, keyed by sheet name."""
    grid = subscribers.service_day_grid(
        inputs.subscriber_counts, inputs.services, report_date
    )
    matrix = subscribers.service_day_matrix(grid, report_date)
    return {
        REVENUE: revenue.revenue_calendar(inputs.revenue_postings, report_date),
        SERVICE_REVENUE: inputs.service_revenue_export,
        **{
            subscriber_sheet_name(kind): matrix.filter(col("kind") == kind)
            for kind in SUBSCRIBER_KINDS
        },
        CHANNELS: channels.build_channel_comparison(
            inputs.channel_postings, inputs.channels, report_date
        ),
    }


def subscriber_sheet_name(kind: str) -> str:
    """Return the sheet name for a subscriber feed."""
    return f"{SUBSCRIBERS}_{kind}"


def output_name(sheet_name: str, report_date: date | None) -> str:
    """Return the name of the report a sheet is published in, such as 'PL03_06112024' or 'PL03'."""
    report_code = sheet_name.partition("_")[0]
    return (
        f"{report_code}_{format_file_date(report_date)}" if report_date else report_code
    )


def sheet_order(sheet_name: str) -> list[Column]:
    """Return the sort expressions for a sheet."""
    return _get_sheet_layout(sheet_name).order


def unpivot_measures(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the sheets to one row per non-null measure cell, for comparing report packs."""
    return reduce(
        DataFrame.union,
        (_extract_sheet_cells(sheet_name, df) for sheet_name, df in sheets.items()),
    )


def unpivot_subscriber_sheet(df: DataFrame) -> DataFrame:
    """Unpivot a transposed subscriber export and add each cell's row and column number in the
    recipients' spreadsheet."""
    service_rank = dense_rank().over(Window.partitionBy("day").orderBy("service_name"))
    return unpivot(df, "service_name", "day", "quantity").select(
        (service_rank + _TITLE_ROWS).alias("sheet_row"),
        (col("day").cast("int") + _NAME_COLUMNS).alias("sheet_column"),
        "service_name",
        "quantity",
    )


def compute_control_totals(
    sheets: Mapping[str, DataFrame], report_date: date
) -> DataFrame:
    """Compute each sheet's `row_count` and `measure_total` so recipients can reconcile it."""
    totals = (
        df.agg(
            lit(sheet_name).alias("sheet"),
            lit(output_name(sheet_name, report_date)).alias("output_name"),
            count("*").alias("row_count"),
            _control_total(sheet_name, df).alias("measure_total"),
        )
        for sheet_name, df in sheets.items()
    )
    return reduce(DataFrame.union, totals)


def _get_sheet_layout(sheet_name: str) -> _SheetLayout:
    service = col("service_name")
    if sheet_name == REVENUE:
        month_label = format_string("%04d-%02d", "year", "month")
        return _SheetLayout(
            revenue.calendar_order(), month_label, control_columns="revenue"
        )
    if sheet_name == SERVICE_REVENUE:
        return _SheetLayout(
            service_revenue.listing_order(), service, control_columns=r"cur_\d\d"
        )
    if sheet_name == CHANNELS:
        return _SheetLayout(
            [asc("row_no")], col("channel"), control_columns="quantity_month"
        )
    return _SheetLayout([service.asc_nulls_last()], service, control_columns=r"d\d\d")


def _extract_sheet_cells(sheet_name: str, df: DataFrame) -> DataFrame:
    layout = _get_sheet_layout(sheet_name)
    day_label = (
        col("specific_day")
        if sheet_name == SERVICE_REVENUE
        else lit(None).cast("string")
    )
    measure_columns = [name for name in df.columns if name not in _KEY_COLUMNS]
    return (
        with_row_number(df, layout.order, "position")
        .select(
            col("position").alias("row_no"),
            layout.row_name.alias("row_name"),
            day_label.alias("day_label"),
            *(col(name).cast("double") for name in measure_columns),
        )
        .unpivot(
            ["row_no", "row_name", "day_label"],
            measure_columns,
            "column_name",
            "cell_value",
        )
        .dropna(subset="cell_value")
        .select(
            lit(sheet_name).alias("sheet"),
            "row_no",
            "column_name",
            "row_name",
            "day_label",
            "cell_value",
        )
    )


def _control_total(sheet_name: str, df: DataFrame) -> Column:
    pattern = _get_sheet_layout(sheet_name).control_columns
    row_total = expr(
        " + ".join(name for name in df.columns if re.fullmatch(pattern, name))
    )
    # Revenue-by-service subtotals repeat the daily amounts; sum only month totals to avoid double counting.
    row_filter = (
        col("specific_day") == MONTH_TOTAL_LABEL
        if sheet_name == SERVICE_REVENUE
        else None
    )
    return sum_money(row_total, where=row_filter)
