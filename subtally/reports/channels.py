"""Sales channel sheets, built from postings with `channel`, `quantity` and `created_at` columns."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, lag, to_date

from subtally.functions.measures import delta, zero_if_null, percent_change, sum_or_zero
from subtally.functions.periods import ONE_DAY, DayRange, month_number
from subtally.operators.listings import active_channels, filter_active_rows
from subtally.operators.pruning import filter_by_days
from subtally.operators.reshape import with_row_number


def build_channel_comparison(
    postings: DataFrame,
    channels: DataFrame,
    report_date: date,
    month_from_zero: int = 0,
) -> DataFrame:
    """Compute day-over-day and month-over-month changes for each active row in `channels`.

    The monthly comparison uses full calendar months. Rows are numbered in channel name order.

    Daily growth from 0 is reported as 100 percent. Monthly growth from 0 defaults to 0 to match
    the sheet's historical behavior; pass `month_from_zero=100` to make the two consistent.
    """
    report_month = DayRange.month_of(report_date)
    periods = {
        "quantity_date": DayRange.of(report_date),
        "quantity_date_minus_1": DayRange.of(report_date - ONE_DAY),
        "quantity_month": report_month,
        "quantity_month_minus_1": DayRange.month_of(report_date, -1),
    }
    period_totals = (
        filter_by_days(postings, "created_at", report_month.with_month_before())
        .groupBy("channel")
        .agg(
            *(
                sum_or_zero("quantity", where=days.contains("created_at")).alias(name)
                for name, days in periods.items()
            )
        )
    )
    daily_columns = ("quantity_date", "quantity_date_minus_1")
    monthly_columns = ("quantity_month", "quantity_month_minus_1")
    comparison = (
        filter_active_rows(channels)
        .select("channel")
        .join(period_totals, "channel", "left")
        .fillna(0, list(periods))
        .select(
            "channel",
            *daily_columns,
            delta(*daily_columns).alias("delta_quantity"),
            percent_change(*daily_columns).alias("percent_change"),
            *monthly_columns,
            delta(*monthly_columns).alias("delta_quantity_month"),
            percent_change(*monthly_columns, from_zero=month_from_zero).alias(
                "percent_change_month"
            ),
        )
    )
    return with_row_number(comparison, [asc_nulls_last("channel")])


def build_channel_history(
    postings: DataFrame, channels: DataFrame, report_dates: DayRange
) -> DataFrame:
    """Compute the channel comparison as of each report date in a single scan.

    The current month's total is month-to-date, and growth from 0 is always 100 percent.
    """
    days = report_dates.with_month_before()
    daily_quantities = (
        filter_by_days(postings, "created_at", days)
        .groupBy("channel", to_date("created_at").alias("report_date"))
        .agg(F.sum("quantity").alias("quantity"))
    )
    channel_window = Window.partitionBy("channel").orderBy("report_date")
    mtd_window = Window.partitionBy("channel", month_number("report_date")).orderBy(
        "report_date"
    )
    daily_columns = ("quantity_date", "quantity_date_minus_1")
    monthly_columns = ("quantity_month", "quantity_month_minus_1")
    return (
        active_channels(channels)
        .withColumn("report_date", days.each_day())
        .join(daily_quantities, ["channel", "report_date"], "left")
        .withColumns(
            {
                "quantity_date": zero_if_null("quantity"),
                "quantity_date_minus_1": zero_if_null(
                    lag("quantity").over(channel_window)
                ),
                "quantity_month": zero_if_null(F.sum("quantity").over(mtd_window)),
                "quantity_month_minus_1": _previous_month_total(
                    "quantity", "report_date"
                ),
            }
        )
        .filter(report_dates.contains("report_date"))
        .select(
            "report_date",
            "channel",
            *daily_columns,
            percent_change(*daily_columns).alias("percent_change"),
            *monthly_columns,
            percent_change(*monthly_columns).alias("percent_change_month"),
        )
    )


def with_month_on_month_change(monthly_totals: DataFrame) -> DataFrame:
    """Add the previous month's total and the percent change to rows of `channel`, `month_start` and
    `quantity_month`. Growth from 0 is reported as 0, matching the daily sheet."""
    return monthly_totals.withColumn(
        "quantity_month_minus_1", _previous_month_total("quantity_month", "month_start")
    ).withColumn(
        "percent_change_month",
        percent_change("quantity_month", "quantity_month_minus_1", from_zero=0),
    )


def _previous_month_total(quantity_column: str, date_column: str) -> Column:
    previous_month_window = (
        Window.partitionBy("channel")
        .orderBy(month_number(date_column))
        .rangeBetween(-1, -1)
    )
    return zero_if_null(F.sum(quantity_column).over(previous_month_window))
