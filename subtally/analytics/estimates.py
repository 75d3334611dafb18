"""Subscriber metrics that tolerate approximation: distinct counts, quantiles and heavy hitters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
)

from subtally.analytics.revenue import compute_monthly_spend
from subtally.conventions import CHARGE
from subtally.operators.events import (
    SUBSCRIPTION_KEYS,
    event_day,
    filter_identified_events,
    is_action,
    deduplicate_events,
)
from subtally.operators.joins import lookup_join

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def build_daily_payer_sketches(events: DataFrame) -> DataFrame:
    """Build a storable HyperLogLog `sketch` of charged subscribers per day and service. Duplicate
    rows do not affect a sketch, so the events need no deduplication shuffle."""
    return (
        filter_identified_events(events)
        .filter(is_action(CHARGE))
        .groupBy(event_day(), "service_name")
        .agg(hll_sketch_agg("subscriber_id", _SKETCH_BITS).alias("sketch"))
    )


def estimate_period_payers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct `payers` per service by month, quarter and year."""
    periods = [
        struct(
            lit(level).alias("period_level"), trunc("day", level).alias("period_start")
        )
        for level in ("month", "quarter", "year")
    ]
    return (
        sketches.select("service_name", "sketch", inline(array(*periods)))
        .groupBy("service_name", "period_level", "period_start")
        .agg(
            count("*").cast("int").alias("charged_days"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("payers"),
        )
    )


def estimate_spend_quantiles(events: DataFrame) -> DataFrame:
    """Return the payer count and approximate p50, p90 and p99 spend per month. Unlike the mean,
    these percentiles are robust to an outlier such as a large reseller."""
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "spend", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        compute_monthly_spend(events)
        .groupBy("month_start")
        .agg(
            count("*").alias("payers"),
            *(estimates[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
        )
    )


def find_heavy_hitters(events: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return subscribers who account for at least `min_percent` of a service's events.

    Deduplication dominates the cost and cannot be skipped. A sketch would save little after that
    step, so `event_estimate` is the exact count.
    """
    valid_events = events.filter(
        col("subscriber_id").isNotNull() & col("service_name").isNotNull()
    )
    counts = (
        deduplicate_events(valid_events, *SUBSCRIPTION_KEYS)
        .groupBy(*SUBSCRIPTION_KEYS)
        .agg(count("*").alias("event_estimate"))
    )
    service_totals = counts.groupBy("service_name").agg(
        F.sum("event_estimate").alias("service_events")
    )
    return (
        lookup_join(counts, service_totals, ["service_name"])
        .filter(col("event_estimate") * 100 >= col("service_events") * min_percent)
        .select("service_name", "subscriber_id", "service_events", "event_estimate")
    )
