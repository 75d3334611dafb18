"""Revenue and average revenue per user (ARPU), from postings with `created_at`, `revenue` and
`abonnement` columns. Postings are not deduplicated, and periods with no postings report 0.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    date_format,
    dayofmonth,
    desc,
    explode,
    last_day,
    month,
    sequence,
    to_date,
    year,
)

from subtally.functions.measures import (
    delta,
    to_money,
    sum_money,
    percent_change,
    safe_ratio,
)
from subtally.functions.periods import DayRange, month_start
from subtally.operators.pruning import filter_by_days
from subtally.operators.reshape import day_columns, pivot_values
from subtally.operators.spines import day_spine, month_spine


def daily_totals(postings: DataFrame, days: DayRange) -> DataFrame:
    """Sum `revenue` and `abonnement` for every `day` in the range."""
    return _aggregate_onto_spine(
        day_spine(postings.sparkSession, days), postings, days, to_date("created_at")
    )


def daily_revenue(postings: DataFrame, days: DayRange) -> DataFrame:
    """Return the revenue and two-digit month for every day in the range, sorted by day."""
    return (
        daily_totals(postings, days)
        .select("day", date_format("day", "MM").alias("month"), "revenue")
        .orderBy("day")
    )


def monthly_revenue_arpu(postings: DataFrame, days: DayRange) -> DataFrame:
    """Return revenue and ARPU (`revenue / abonnement`) for every month in the range, in order."""
    spine = month_spine(postings.sparkSession, days)
    return (
        _aggregate_onto_spine(spine, postings, days, month_start("created_at"))
        .select(
            "month_start", "revenue", safe_ratio("revenue", "abonnement").alias("arpu")
        )
        .orderBy("month_start")
    )


def month_day_matrix(daily: DataFrame, *month_columns: str) -> DataFrame:
    """Pivot daily revenue to one row per month and one column per day, followed by `month_columns`,
    which must be constant within a month. Days missing from the input, such as 30 February, are null.
    """
    pivot_columns = day_columns(31)
    with_date_parts = daily.withColumns(
        {"year": year("day"), "month": month("day"), "day": dayofmonth("day")}
    )
    pivoted = pivot_values(
        with_date_parts,
        ["year", "month", *month_columns],
        "day",
        "revenue",
        pivot_columns,
    )
    return pivoted.selectExpr("year", "month", *pivot_columns, *month_columns)


def revenue_calendar(postings: DataFrame, report_date: date) -> DataFrame:
    """Build the revenue sheet: pivoted daily revenue, monthly totals and ARPU for both report years."""
    month_window = Window.partitionBy(year("day"), month("day"))
    revenue, abonnement = (
        F.sum(name).over(month_window) for name in ("revenue", "abonnement")
    )
    return (
        daily_totals(postings, DayRange.report_years(report_date))
        .withColumns(
            {"total": to_money(revenue), "arpu": safe_ratio(revenue, abonnement)}
        )
        .transform(month_day_matrix, "total", "arpu")
        .withColumnRenamed("total", "revenue")
        .orderBy(*calendar_order())
    )


def calendar_order() -> list[Column]:
    """Return the revenue sheet's sort expressions: report year first, then month ascending."""
    return [desc("year"), asc("month")]


def month_to_date_summary(postings: DataFrame, report_dates: DayRange) -> DataFrame:
    """Compare each report date's month-to-date revenue with the same days of the previous month."""
    candidate_report_dates = sequence("day", last_day(add_months("day", 1)))
    is_report_month = month("day") == month("report_date")
    return (
        daily_totals(postings, report_dates.with_month_before())
        .withColumn("report_date", explode(candidate_report_dates))
        .filter(report_dates.contains("report_date"))
        .filter(dayofmonth("day") <= dayofmonth("report_date"))
        .groupBy("report_date")
        .agg(
            sum_money("revenue", where=is_report_month).alias("revenue_mtd"),
            sum_money("revenue", where=~is_report_month).alias("revenue_previous"),
        )
        .withColumn("delta", to_money(delta("revenue_mtd", "revenue_previous")))
        .withColumn("percent_change", percent_change("revenue_mtd", "revenue_previous"))
    )


def _aggregate_onto_spine(
    spine: DataFrame, postings: DataFrame, days: DayRange, period: Column
) -> DataFrame:
    """Sum postings before left joining to the date spine, so the join has at most one row per period."""
    (join_key,) = spine.columns
    period_totals = (
        filter_by_days(postings, "created_at", days)
        .groupBy(period.alias(join_key))
        .agg(F.sum("revenue").alias("revenue"), F.sum("abonnement").alias("abonnement"))
    )
    return spine.join(period_totals, join_key, "left").withColumn(
        "revenue", to_money("revenue")
    )
