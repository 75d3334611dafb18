"""Cross-service analytics. Service names come from the event log, including unlisted services."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    struct,
    when,
)

from subtally.conventions import CANCEL, CHARGE, REGISTER, SERVICE_ALIASES
from subtally.functions.measures import sum_money, safe_ratio, sum_or_zero
from subtally.functions.periods import DayRange, month_number, is_on_or_before
from subtally.operators.cooccurrence import count_cooccurrences
from subtally.operators.events import (
    EVENT_ORDER,
    SUBSCRIPTION_KEYS,
    filter_charges,
    is_active_at_end,
    event_month,
    prepare_event_history,
    filter_identified_events,
    is_action,
    deduplicate_events,
    filter_state_events,
)
from subtally.operators.joins import lookup_join
from subtally.operators.random_walk import compute_pagerank
from subtally.operators.timeline import Timeline
from subtally.storage.scratch import pin

_SUBSCRIBER_TIMELINE = Timeline(("subscriber_id",), EVENT_ORDER)


def rank_top_services_monthly(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's `top_n` services by revenue, with their share of monthly revenue and
    their rank in the previous month."""
    month_window = Window.partitionBy("month_start")
    previous_month_window = (
        Window.partitionBy("service_name")
        .orderBy(month_number("month_start"))
        .rangeBetween(-1, -1)
    )
    service_charges = filter_charges(events).filter(col("service_name").isNotNull())
    return (
        deduplicate_events(service_charges, event_month(), "service_name", "amount")
        .groupBy("month_start", "service_name")
        .agg(sum_money("amount").alias("revenue"))
        .select(
            "month_start",
            row_number()
            .over(month_window.orderBy(desc("revenue"), "service_name"))
            .alias("place"),
            "service_name",
            "revenue",
            safe_ratio("revenue", F.sum("revenue").over(month_window)).alias(
                "revenue_share"
            ),
        )
        .withColumn("previous_place", F.max("place").over(previous_month_window))
        .filter(col("place") <= top_n)
    )


def compute_service_overlap(events: DataFrame, report_date: date) -> DataFrame:
    """For each two services with active subscribers in common on the report date, how many they
    are, and their share of those active in either."""
    active_subscriptions = (
        filter_state_events(events)
        .filter(is_on_or_before("ts", report_date))
        .groupBy(*SUBSCRIPTION_KEYS)
        .agg(is_active_at_end().alias("is_active"))
        .filter("is_active")
    )
    # A service's largest overlap is with itself, so the max is its own active subscriber count.
    active_count = F.max("active_both")
    union_count = col("active_a") + col("active_b") - col("active_both")
    return (
        count_cooccurrences(active_subscriptions, *SUBSCRIPTION_KEYS)
        .toDF("service_a", "service_b", "active_both")
        .select(
            "service_a",
            "service_b",
            active_count.over(Window.partitionBy("service_a")).alias("active_a"),
            active_count.over(Window.partitionBy("service_b")).alias("active_b"),
            "active_both",
        )
        .filter(col("service_a") < col("service_b"))
        .withColumn("overlap_share", safe_ratio("active_both", union_count))
    )


def compute_service_switch_pagerank(events: DataFrame) -> DataFrame:
    """Compute each service's PageRank `score` on the graph of subscriber switches. A switch is two
    consecutive registrations by the same subscriber for different services."""
    registrations = filter_identified_events(events).filter(is_action(REGISTER))
    history = prepare_event_history(
        registrations,
        col("service_name").alias("target"),
        timeline=_SUBSCRIBER_TIMELINE,
    )
    transitions = pin(
        _SUBSCRIBER_TIMELINE.latest_before(history, source=col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    is_switch = col("source") != col("target")
    services = (
        transitions.withColumn("node", explode(array("source", "target")))
        .filter(col("node").isNotNull())
        .groupBy("node")
        .agg(
            sum_or_zero(
                "weight", where=is_switch & (col("node") == col("target"))
            ).alias("moves_in"),
            sum_or_zero(
                "weight", where=is_switch & (col("node") == col("source"))
            ).alias("moves_out"),
        )
    )
    scores = compute_pagerank(services, transitions.filter(is_switch))
    return services.join(scores, "node").withColumnRenamed("node", "service_name")


def compute_bundle_total(
    events: DataFrame,
    bundle: str,
    day: date,
    aliases: Mapping[str, str] = SERVICE_ALIASES,
) -> DataFrame:
    """Return one `compute_bundle_totals` row covering all services reported as `bundle`."""
    service_names = [
        bundle,
        *(
            alias
            for alias, canonical_name in aliases.items()
            if canonical_name == bundle
        ),
    ]
    members = events.sparkSession.range(0, 1, 1, 1).select(
        lit(bundle).alias("bundle_name"),
        explode(lit(service_names)).alias("service_name"),
    )
    return compute_bundle_totals(
        events.filter(col("service_name").isin(service_names)), members, day
    )


def compute_bundle_totals(
    events: DataFrame, bundles: DataFrame, day: date
) -> DataFrame:
    """Compute one day's totals per `bundle_name`, across every `service_name` mapped to it.

    Payers and active subscribers are distinct counts per bundle, so they cannot be derived from
    the per-service rollups. Bundles with no events get zeros.
    """
    members = bundles.select(col("bundle_name").alias("bundle"), "service_name").dropna(
        subset="bundle"
    )
    bundles_by_service = members.groupBy("service_name").agg(
        collect_set("bundle").alias("bundles")
    )
    on_day = DayRange.of(day).contains("ts")
    in_month = DayRange.month_of(day).contains("ts")
    state_event = when(is_action(REGISTER, CANCEL), struct(*EVENT_ORDER, "action"))
    subscriber_id = col("subscriber_id")
    subscriptions = (
        deduplicate_events(
            events.filter(is_on_or_before("ts", day)),
            "ts",
            *SUBSCRIPTION_KEYS,
            "action",
            "amount"
        )
        .groupBy(*SUBSCRIPTION_KEYS)
        .agg(
            count_if(on_day & is_action(REGISTER)).alias("registrations"),
            count_if(on_day & is_action(CANCEL)).alias("cancellations"),
            count_if(on_day & is_action(CHARGE)).alias("charge_count"),
            sum_or_zero("amount", where=on_day & is_action(CHARGE)).alias("revenue"),
            sum_or_zero("amount", where=in_month & is_action(CHARGE)).alias(
                "revenue_mtd"
            ),
            (F.max(state_event).action == REGISTER).alias("is_active"),
        )
    )
    return (
        lookup_join(subscriptions, bundles_by_service, ["service_name"])
        .withColumn("bundle", explode("bundles"))
        .unionByName(members.select("bundle"), allowMissingColumns=True)
        .groupBy("bundle")
        .agg(
            lit(day).alias("day"),
            count_distinct(when(col("is_active"), subscriber_id)).alias(
                "active_subscribers"
            ),
            sum_or_zero("registrations").alias("registrations"),
            sum_or_zero("cancellations").alias("cancellations"),
            sum_or_zero("charge_count").alias("charge_count"),
            count_distinct(when(col("charge_count") > 0, subscriber_id)).alias(
                "payers"
            ),
            sum_money("revenue").alias("revenue"),
            sum_money("revenue_mtd").alias("revenue_mtd"),
        )
    )
