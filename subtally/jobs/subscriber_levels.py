"""Incrementally maintain the daily net change in subscribers for each service."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, struct, when

from subtally.conventions import REGISTER
from subtally.operators.events import (
    EVENT_ORDER,
    SUBSCRIPTION_KEYS,
    event_day,
    is_action,
    filter_state_events,
)
from subtally.storage.divided import get_affected_buckets
from subtally.storage.scratch import pin, pinned
from subtally.storage.tables import StoredTable


class SubscriberLevels:
    """Maintain two tables under `base_path`: the `latest` event and state delta (`step`) for each
    subscription and day with a state event, and the sum of those deltas per service and day.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._days = StoredTable(spark, f"{base_path}/subscription_days")
        self._steps = StoredTable(spark, f"{base_path}/service_steps")

    def rebuild(self, events: DataFrame) -> None:
        """Rebuild both tables from the full event log."""
        self._days.replace(_compute_corrections(_get_latest_daily_events(events)))
        self._store_steps(self._days.read())

    def add(self, new_events: DataFrame) -> None:
        """Merge new or late-arriving events, recomputing only the affected subscriptions. This is
        idempotent: reprocessing the same events has no effect."""
        with pinned(_get_latest_daily_events(new_events)) as new_states:
            buckets = get_affected_buckets(self._days, new_states, SUBSCRIPTION_KEYS)
            existing_states = buckets.read().join(
                new_states, list(SUBSCRIPTION_KEYS), "left_semi"
            )
            corrections = pin(
                _compute_corrections(new_states.unionByName(existing_states))
            )
            was_up_to_date = self._steps.has_batch(self._days.version())
            buckets.add(corrections, combine=_merge_daily_states)
            deltas = self._steps.read().unionByName(
                corrections, allowMissingColumns=True
            )
            self._store_steps(deltas if was_up_to_date else self._days.read())

    def steps(self) -> DataFrame:
        """Return the net change (`step`) per `service_name` and `day` with a registration or cancellation."""
        return self._steps.read()

    def _store_steps(self, deltas: DataFrame) -> None:
        net_changes = deltas.groupBy("service_name", "day").agg(
            F.sum("step").alias("step")
        )
        self._steps.replace(net_changes, batch_id=self._days.version())


def _get_latest_daily_events(events: DataFrame) -> DataFrame:
    """Return the latest state event per subscription and day in the `subscription_days` schema.
    `step` is null because no delta has been computed yet."""
    latest_event = F.max(struct(*EVENT_ORDER, is_action(REGISTER).alias("is_active")))
    return (
        filter_state_events(events)
        .groupBy(*SUBSCRIPTION_KEYS, event_day())
        .agg(latest_event.alias("latest"), lit(None).cast("bigint").alias("step"))
    )


def _compute_corrections(days: DataFrame) -> DataFrame:
    """Return the corrections to merge into the stored rows in `days` (non-null `step`) so that
    they reflect the new rows (null `step`)."""
    state = col("latest.is_active").cast("bigint")
    delta = state - lag(state, 1, 0).over(
        Window.partitionBy(*SUBSCRIPTION_KEYS).orderBy("day")
    )
    stored_event = F.max(when(col("step").isNotNull(), col("latest"))).alias("stored")
    return (
        _merge_daily_states(days.repartition(*SUBSCRIPTION_KEYS), stored_event)
        .withColumn("step", delta - coalesce("step", lit(0)))
        .filter((col("step") != 0) | ~col("latest").eqNullSafe(col("stored")))
        .drop("stored")
    )


def _merge_daily_states(days: DataFrame, *extras: Column) -> DataFrame:
    return days.groupBy(*SUBSCRIPTION_KEYS, "day").agg(
        F.max("latest").alias("latest"), F.sum("step").alias("step"), *extras
    )
