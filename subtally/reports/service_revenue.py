"""The revenue-by-service sheet: daily and subtotal rows per service, pivoted by month over two years."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    dayofmonth,
    explode,
    lit,
    when,
    year,
)

from subtally.conventions import MONTH_TOTAL_LABEL, TO_DATE_LABEL
from subtally.functions.measures import delta, to_money, sum_money, percent_change
from subtally.functions.names import day_label_rank
from subtally.functions.periods import DayRange
from subtally.operators.listings import active_services
from subtally.operators.reshape import pivot_values, with_row_number

_ROW_KEY = ["service_name", "specific_day"]


def service_label_grid(services: DataFrame) -> DataFrame:
    """Build one row per active service and label: days '1' to '31' and the two subtotals."""
    labels = [*map(str, range(1, 32)), MONTH_TOTAL_LABEL, TO_DATE_LABEL]
    return (
        active_services(services)
        .dropna()
        .withColumn("specific_day", explode(lit(labels)))
    )


def service_revenue_export(
    daily_revenue: DataFrame, grid: DataFrame, report_date: date
) -> DataFrame:
    """Populate a `service_label_grid` with daily revenue per service through the report date.

    `cur_01` to `cur_12` are the months of the report year and `prev_01` to `prev_12` those of the
    previous year. The report month is compared month over month (`mom`) and year over year (`yoy`).
    For January, `mom` uses December of the previous year.
    """
    month_columns = [
        f"{prefix}_{month:02d}" for prefix in ("cur", "prev") for month in range(1, 13)
    ]
    day = dayofmonth("created_at")
    month_index = (report_date.year - year("created_at")) * 12 + F.month("created_at")
    labels = array(
        day.cast("string"),
        lit(MONTH_TOTAL_LABEL),
        when(day <= report_date.day, TO_DATE_LABEL),
    )
    cell_totals = (
        daily_revenue.filter(
            DayRange.report_history(report_date).contains("created_at")
        )
        .withColumn("specific_day", explode(labels))
        .groupBy(*_ROW_KEY, month_index.alias("column"))
        .agg(sum_money("revenue").alias("revenue"))
    )
    pivoted = pivot_values(
        cell_totals,
        _ROW_KEY,
        "column",
        "revenue",
        {name: i for i, name in enumerate(month_columns, 1)},
    )
    current_column = f"cur_{report_date.month:02d}"
    previous_year_column = f"prev_{report_date.month:02d}"
    previous_month_column = (
        f"cur_{report_date.month - 1:02d}" if report_date.month > 1 else "prev_12"
    )
    comparisons = {
        "mom_delta": to_money(delta(current_column, previous_month_column)),
        "mom_pct": percent_change(current_column, previous_month_column),
        "yoy_delta": to_money(delta(current_column, previous_year_column)),
        "yoy_pct": percent_change(current_column, previous_year_column),
    }
    return (
        grid.join(pivoted, _ROW_KEY, "left")
        .fillna(0)
        .withColumns(comparisons)
        .selectExpr(*_ROW_KEY, *comparisons, *month_columns)
    )


def listing_order() -> list[Column]:
    """Return the sheet's sort expressions: by service, then numeric days, subtotals and other labels."""
    return [
        asc_nulls_last("service_name"),
        day_label_rank("specific_day").asc_nulls_last(),
        asc_nulls_last("specific_day"),
    ]


def service_revenue_listing(export: DataFrame) -> DataFrame:
    """Number the export's rows in sheet order and add each label's `day_rank`."""
    measure_columns = [name for name in export.columns if name not in _ROW_KEY]
    ranked = export.select(
        *_ROW_KEY, day_label_rank("specific_day").alias("day_rank"), *measure_columns
    )
    return with_row_number(ranked, listing_order())
