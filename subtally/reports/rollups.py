"""Aggregate the event log into the daily fact tables used by the report sheets.

Events are deduplicated and grouped by the date of `ts`. `created_at` is midnight on that date.
A null service or channel forms its own group, so the rollups reconcile with the event log.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    inline,
    lit,
    map_from_entries,
    struct,
    to_date,
    try_element_at,
    when,
)

from subtally.conventions import CANCEL, CHARGE, REGISTER
from subtally.functions.measures import sum_money, zero_if_null, sum_or_zero
from subtally.functions.periods import DayRange, Days, day_start, is_on_or_before
from subtally.operators.events import (
    filter_charges,
    event_day,
    is_action,
    deduplicate_events,
    compute_period_state_deltas,
)
from subtally.operators.pruning import filter_by_days


def count_registrations_and_cancellations(events: DataFrame, days: Days) -> DataFrame:
    """Count registrations and cancellations as `quantity` per day, service and `kind`."""
    kind = when(is_action(REGISTER), "new").otherwise("cancelled")
    counts = _count_daily_events(events, days, "service_name", REGISTER, CANCEL)
    return counts.withColumn("kind", kind).drop("action")


def count_channel_registrations(events: DataFrame, days: Days) -> DataFrame:
    """Count registrations as `quantity` per day and sales channel."""
    return _count_daily_events(events, days, "channel", REGISTER).drop("action")


def service_revenue(events: DataFrame, days: Days) -> DataFrame:
    """Sum charge amounts per day and service, including refunds."""
    charges = filter_charges(filter_by_days(events, "ts", days))
    return (
        deduplicate_events(charges, event_day(), "service_name", "amount")
        .groupBy("day", "service_name")
        .agg(sum_money("amount").alias("revenue"))
        .select("service_name", "revenue", day_start("day").alias("created_at"))
    )


def revenue(events: DataFrame, days: Days) -> DataFrame:
    """Compute daily revenue and the number of distinct subscribers charged (`abonnement`)."""
    charges = filter_charges(filter_by_days(events, "ts", days))
    return (
        deduplicate_events(charges, event_day(), "subscriber_id", "amount")
        .groupBy("day")
        .agg(
            sum_money("amount").alias("revenue"),
            count_distinct("subscriber_id").alias("abonnement"),
        )
        .select(day_start("day").alias("created_at"), "revenue", "abonnement")
    )


def rollup_entries(*fields: Column) -> list[Column]:
    """Return one struct of `rollup_name`, `member_name` and `fields` per additive rollup.
    A struct is null when the event does not contribute to that rollup."""

    def build_entry(action: str, rollup_name: str, member_column: str) -> Column:
        return when(
            is_action(action), _rollup_entry(rollup_name, col(member_column), *fields)
        )

    return [
        build_entry(REGISTER, "new", "service_name"),
        build_entry(CANCEL, "cancelled", "service_name"),
        build_entry(REGISTER, "channel", "channel"),
        build_entry(CHARGE, "service_revenue", "service_name"),
    ]


def compute_daily_sums(events: DataFrame, days: Days) -> DataFrame:
    """Aggregate `quantity` and `revenue` by `created_at`, `rollup_name` and `member_name`.
    Covers all `rollup_entries` and the daily distinct 'payers' in one scan and one large shuffle.
    """
    payer = _rollup_entry(
        "payers", lit(None), col("subscriber_id").alias("id"), lit(None).alias("amount")
    )
    entries = rollup_entries(col("event_id").alias("id"), col("amount"))
    entries.append(when(is_action(CHARGE), payer))
    return (
        filter_by_days(events, "ts", days)
        .select(event_day(), inline(array(*entries)))
        .filter(col("id").isNotNull())
        .distinct()
        .groupBy(day_start("day").alias("created_at"), "rollup_name", "member_name")
        .agg(count("*").alias("quantity"), sum_money("amount").alias("revenue"))
    )


def split_daily_sums(daily_sums: DataFrame) -> dict[str, DataFrame]:
    """Split `compute_daily_sums` output into five rollups keyed by name, each with its own schema."""
    rollup_column = col("rollup_name")

    def select_rollup(rollup_name: str, member_column: str, measure: str) -> DataFrame:
        return daily_sums.filter(rollup_column == rollup_name).select(
            col("member_name").alias(member_column), measure, "created_at"
        )

    grouped_by_day = daily_sums.filter(
        rollup_column.isin("service_revenue", "payers")
    ).groupBy("created_at")
    payer_count = sum_or_zero("quantity", where=rollup_column == "payers")
    return {
        "new": select_rollup("new", "service_name", "quantity"),
        "cancelled": select_rollup("cancelled", "service_name", "quantity"),
        "channel": select_rollup("channel", "channel", "quantity"),
        "service_revenue": select_rollup("service_revenue", "service_name", "revenue"),
        "revenue": grouped_by_day.agg(
            sum_money("revenue").alias("revenue"), payer_count.alias("abonnement")
        ),
    }


def count_daily_active_subscribers(events: DataFrame, days: DayRange) -> DataFrame:
    """Count end-of-day active subscribers for each service with history by the end of the range.

    Uses a running sum of daily deltas to avoid generating a row per subscriber per day. All
    history before the range is aggregated into its first day.
    """
    events_to_date = events.filter(is_on_or_before("ts", days.last))
    deltas = compute_period_state_deltas(
        events_to_date, greatest(to_date("ts"), lit(days.first))
    )
    return accumulate_subscriber_deltas(deltas.withColumnRenamed("period", "day"), days)


def accumulate_subscriber_deltas(deltas: DataFrame, days: DayRange) -> DataFrame:
    """Compute `count_daily_active_subscribers` output from deltas (`step`) per service and `day`."""
    cumulative_window = Window.partitionBy("service_name").orderBy("day")
    return (
        deltas.filter(is_on_or_before("day", days.last))
        .groupBy("service_name", greatest("day", lit(days.first)).alias("period"))
        .agg(F.sum("step").alias("step"))
        .groupBy("service_name")
        .agg(map_from_entries(collect_list(struct("period", "step"))).alias("steps"))
        .withColumn("day", days.each_day())
        .select(
            "service_name",
            zero_if_null(
                F.sum(try_element_at("steps", "day")).over(cumulative_window)
            ).alias("quantity"),
            day_start("day").alias("created_at"),
        )
    )


def _rollup_entry(rollup_name: str, member: Column, *fields: Column) -> Column:
    return struct(
        lit(rollup_name).alias("rollup_name"), member.alias("member_name"), *fields
    )


def _count_daily_events(
    events: DataFrame, days: Days, member_column: str, *actions: str
) -> DataFrame:
    return (
        deduplicate_events(
            filter_by_days(events, "ts", days).filter(is_action(*actions)),
            event_day(),
            member_column,
            "action",
        )
        .groupBy("day", member_column, "action")
        .agg(count("*").alias("quantity"))
        .select(
            member_column, "quantity", day_start("day").alias("created_at"), "action"
        )
    )
