"""Streaming jobs that track individual subscriptions, with no limit on event lateness."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from subtally.analytics.lifecycle import (
    match_first_payments,
    filter_registrations_and_payments,
)
from subtally.conventions import CHARGE, REGISTER
from subtally.operators.events import (
    SUBSCRIPTION_KEYS,
    event_day,
    derive_event_states,
    is_action,
    merge_states,
)
from subtally.operators.joins import flag_matching_keys, salted_lookup_join
from subtally.operators.pruning import collect_distinct_days
from subtally.schemas import FIRST_PAYMENTS, SERVICE_SUBSCRIBERS
from subtally.storage.divided import get_affected_buckets, get_affected_months
from subtally.storage.scratch import pinned
from subtally.streaming.base import BatchTable, StreamJob


class ActiveSubscriberStream(StreamJob):
    """Maintains active and former subscriber counts per service.

    A state table holds each subscription's latest event, with no expiry. Each batch is reduced to
    one row per subscription and compared with the stored state to compute the count deltas.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._counts = self._table("result")
        self._states = self._table("states")

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return derive_event_states(source_df)

    def create_tables(self, stream_df: DataFrame) -> None:
        self._counts.create(SERVICE_SUBSCRIBERS)
        self._states.create(stream_df.schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._states.has_batch(batch_id):
            return
        with pinned(merge_states(batch_df)) as updates_df:
            buckets = get_affected_buckets(self._states, updates_df, SUBSCRIPTION_KEYS)
            if not self._counts.has_batch(batch_id):
                existing_df = buckets.read().join(
                    updates_df, list(SUBSCRIPTION_KEYS), "left_semi"
                )
                self._counts.replace(
                    self._moved_counts(existing_df, updates_df), batch_id
                )
            buckets.add(updates_df, merge_states, batch_id)

    def read(self) -> DataFrame:
        return self._counts.read()

    def _moved_counts(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        state = struct("last_event_at", "last_event_id", "is_active")

        def compute_delta(is_active: bool) -> Column:
            current, previous = (
                col(name).is_active.eqNullSafe(is_active) for name in ("now", "before")
            )
            return current.cast("int") - previous.cast("int")

        deltas_df = (
            existing_df.withColumn("before", state)
            .unionByName(updates_df, allowMissingColumns=True)
            .groupBy(*SUBSCRIPTION_KEYS)
            .agg(F.max("before").alias("before"), F.max(state).alias("now"))
            .select(
                "service_name",
                compute_delta(True),
                compute_delta(False),
                "now.last_event_at",
            )
        )
        return (
            self._counts.read()
            .union(deltas_df)
            .groupBy("service_name")
            .agg(
                F.sum("active_subscribers"),
                F.sum("former_subscribers"),
                F.max("last_event_at"),
            )
            .toDF(*SERVICE_SUBSCRIBERS.names)
        )


class FirstPaymentStream(StreamJob):
    """Matches each registration to its first payment within 24 hours, keeping those not yet paid.

    A stream-stream join would pair every registration of a shared subscriber line with every one of
    its payments, so past events are stored in a table instead. Each batch is matched together with
    candidate events from the same and adjacent days in that table. Only matches involving an event
    from the batch are stored, and the earliest match per registration is used.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._events = self._table("events")
        self._matches = BatchTable(self._table("result"), _get_earliest_match)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return (
            filter_registrations_and_payments(source_df)
            .drop("received_at")
            .select("*", event_day())
        )

    def create_tables(self, stream_df: DataFrame) -> None:
        self._events.create(stream_df.schema)
        self._matches.table.create(FIRST_PAYMENTS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._events.has_batch(batch_id):
            return
        with pinned(batch_df) as events_df:
            if self._events.paths():
                matches = match_first_payments(
                    events_df.unionByName(self._partners(events_df))
                )
                matches = _filter_matches_by_events(matches, events_df)
            else:
                matches = match_first_payments(events_df)
            self._matches.add(matches, batch_id)
            get_affected_months(
                self._events, "day", collect_distinct_days(events_df)
            ).add(events_df, batch_id=batch_id)

    def read(self) -> DataFrame:
        return self._matches.read()

    def _partners(self, batch_df: DataFrame) -> DataFrame:
        """Return stored events that could match the batch: payments on the day of a new
        registration or the day after, and registrations on the day of a new payment or the day
        before."""
        adjacent_day = date_add("day", when(is_action(REGISTER), 1).otherwise(-1))
        keys_df = batch_df.select(
            *SUBSCRIPTION_KEYS,
            when(is_action(REGISTER), CHARGE).otherwise(REGISTER).alias("action"),
            explode(array("day", adjacent_day)).alias("day"),
        )
        days = collect_distinct_days(keys_df)
        history_df = (
            get_affected_months(self._events, "day", days)
            .read()
            .filter(days.contains("day"))
        )
        lookup_df = keys_df.distinct().withColumn("is_wanted", lit(True))
        return (
            salted_lookup_join(history_df, lookup_df, keys_df.columns)
            .filter("is_wanted")
            .drop("is_wanted")
        )


def _filter_matches_by_events(matches: DataFrame, events_df: DataFrame) -> DataFrame:
    """Keep matches whose registration or payment is in `events_df`. An unpaid registration uses
    its own ID for both lookups, which avoids null join keys."""
    matches = matches.withColumn("partner", coalesce("charge_event_id", "event_id"))
    for join_key in ("event_id", "partner"):
        ids_df = events_df.select(col("event_id").alias(join_key))
        matches = flag_matching_keys(matches, ids_df, [join_key], f"{join_key}_is_new")
    return matches.filter("event_id_is_new OR partner_is_new").select(
        FIRST_PAYMENTS.names
    )


def _get_earliest_match(matches: DataFrame) -> DataFrame:
    sort_key = struct(col("charged_at").isNull(), "charged_at", "charge_event_id")
    earliest_match = min_by(struct(*matches.columns), sort_key)
    return (
        matches.groupBy("event_id").agg(earliest_match.alias("best")).select("best.*")
    )
