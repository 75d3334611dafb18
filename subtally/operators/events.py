"""Filter the raw event log and derive subscription states from it.

The gateway resends events as exact duplicates. Filters and projections can therefore run before
deduplication, which reduces the data shuffled. Aggregates that duplicates cannot affect, such as
the latest event or a distinct count, skip deduplication altogether.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, max_by, struct, to_date, when

from subtally.conventions import CANCEL, CHARGE, REGISTER
from subtally.functions.periods import month_start
from subtally.operators.sizing import repartition_by_input_size
from subtally.operators.timeline import Timeline

SUBSCRIPTION_KEYS = ("subscriber_id", "service_name")
EVENT_ORDER = ("ts", "event_id")
SUBSCRIPTION_TIMELINE = Timeline(SUBSCRIPTION_KEYS, EVENT_ORDER)


def is_action(*actions: str) -> Column:
    """Return whether the event's action exactly matches one of `actions`."""
    return col("action").isin(*actions)


def is_payment() -> Column:
    """Return whether the event is a positive charge, which excludes free periods and refunds."""
    return is_action(CHARGE) & (col("amount") > 0)


def event_day() -> Column:
    """Return the event date, aliased as `day`."""
    return to_date("ts").alias("day")


def event_month() -> Column:
    """Return the first day of the event's month, aliased as `month_start`."""
    return month_start("ts").alias("month_start")


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `event_id` and `columns`, with one row per event. Duplicates are rare, so map-side
    deduplication would hold each task's entire input in memory and barely reduce the shuffle.
    """
    projected = events.select("event_id", *columns)
    return repartition_by_input_size(projected, "event_id").distinct()


def filter_charges(events: DataFrame) -> DataFrame:
    """Return charges with a non-null timestamp, regardless of amount."""
    return events.filter(is_action(CHARGE) & col("ts").isNotNull())


def filter_identified_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null timestamp, subscriber and service."""
    return events.filter(
        col("ts").isNotNull()
        & col("subscriber_id").isNotNull()
        & col("service_name").isNotNull()
    )


def filter_state_events(events: DataFrame) -> DataFrame:
    """Return the registrations and cancellations that determine subscription state."""
    return filter_identified_events(events).filter(is_action(REGISTER, CANCEL))


def prepare_event_history(
    events: DataFrame,
    *columns: Column | str,
    timeline: Timeline = SUBSCRIPTION_TIMELINE
) -> DataFrame:
    """Prepare events with `columns` for a `timeline` scan, which also deduplicates them."""
    return timeline.sliced(events.select(*timeline.keys, *timeline.order, *columns))


def with_subscription_state(history: DataFrame) -> DataFrame:
    """Add state flags to the output of `prepare_event_history`, which must include `action`.
    `was_active` is the state just before the event; `opens` and `closes` mark state transitions.
    Registering an active subscription or cancelling an inactive one sets neither."""
    state = when(is_action(REGISTER, CANCEL), is_action(REGISTER))
    was_active = coalesce("was_active", lit(False))
    return SUBSCRIPTION_TIMELINE.latest_before(history, was_active=state).withColumns(
        {
            "was_active": was_active,
            "opens": is_action(REGISTER) & ~was_active,
            "closes": is_action(CANCEL) & was_active,
        }
    )


def is_active_at_end() -> Column:
    """Return whether the latest event is a registration, as an aggregate over `filter_state_events`."""
    return max_by(is_action(REGISTER), struct(*EVENT_ORDER))


def compute_period_state_deltas(
    events: DataFrame, period: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute the net state change per subscription and `period` with state events. `step` is
    1 (activated), -1 (deactivated) or 0 (unchanged). `extra_aggs` are additional aggregates.

    Events are pre-aggregated by period, so each subscription's window partition has at most one
    row per period.
    """
    state = col("is_active").cast("int")
    subscription_window = Window.partitionBy(*SUBSCRIPTION_KEYS).orderBy("period")
    return (
        filter_state_events(events)
        .groupBy(*SUBSCRIPTION_KEYS, period.alias("period"))
        .agg(is_active_at_end().alias("is_active"), *extra_aggs)
        .withColumn("step", state - lag(state, 1, 0).over(subscription_window))
    )


def derive_event_states(events: DataFrame) -> DataFrame:
    """Map each state event to the subscription state it would produce in isolation."""
    return filter_state_events(events).select(
        *SUBSCRIPTION_KEYS,
        is_action(REGISTER).alias("is_active"),
        col("event_id").alias("last_event_id"),
        col("ts").alias("last_event_at"),
        when(is_action(REGISTER), col("ts")).alias("first_registered_at"),
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per subscription, with the latest state and earliest registration.

    The merge is order-independent and idempotent, so stored states can be merged with any that
    arrive later.
    """
    latest = F.max(struct("last_event_at", "last_event_id", "is_active"))
    return states.groupBy(*SUBSCRIPTION_KEYS).agg(
        *(
            latest[name].alias(name)
            for name in ("is_active", "last_event_id", "last_event_at")
        ),
        F.min("first_registered_at").alias("first_registered_at"),
    )
