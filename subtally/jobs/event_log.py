"""Tables derived from the raw event log: validated events, the stored log and its archive, and the
current state of each subscription."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from subtally.conventions import CANCEL, CHARGE, REGISTER
from subtally.functions.periods import report_run_time
from subtally.operators.events import (
    EVENT_ORDER,
    SUBSCRIPTION_KEYS,
    derive_event_states,
    is_action,
    merge_states,
    filter_state_events,
)
from subtally.operators.joins import flag_matching_keys
from subtally.operators.maintenance import deduplicate_with_counts
from subtally.operators.pruning import repartition_by_day
from subtally.schemas import SUBSCRIPTION_EVENTS
from subtally.storage.divided import get_affected_buckets
from subtally.storage.scratch import pin, pinned
from subtally.storage.tables import StoredTable, with_day_partition, split_into_tables

ACCEPTED = "accepted"


def validate_events(
    events: DataFrame,
    services: DataFrame,
    valid_table: StoredTable,
    quarantine_table: StoredTable,
) -> DataFrame:
    """Deduplicate and validate events. Valid events are written unchanged to `valid_table`, and
    invalid events to `quarantine_table` with their `verdict`.

    Returns the counts of stored events and dropped duplicates per received day and verdict.
    Together they sum to the input row count.
    """
    validated = flag_matching_keys(
        deduplicate_with_counts(events), services, ["service_name"], "listed"
    ).select(*events.columns, _validation_verdict().alias("verdict"), "copies")
    materialized = pin(validated)
    split_into_tables(
        materialized,
        col("verdict") == ACCEPTED,
        matching=(valid_table, events.columns),
        others=(quarantine_table, [*events.columns, "verdict"]),
    )
    return materialized.groupBy(
        to_date("received_at").alias("received_day"), "verdict"
    ).agg(
        count("*").alias("event_count"),
        F.sum(col("copies") - 1).alias("repeats_dropped"),
    )


def merge_subscription_state(new_events: DataFrame, state_table: StoredTable) -> None:
    """Upsert subscription states from new events, creating the table if it does not exist.
    Late-arriving events never override newer ones, and the merge is idempotent."""
    with pinned(merge_states(derive_event_states(new_events))) as new_states:
        state_table.create(new_states.schema)
        buckets = get_affected_buckets(state_table, new_states, SUBSCRIPTION_KEYS)
        buckets.replace(merge_states(buckets.read().unionByName(new_states)))


def append_to_log(
    events: DataFrame, log: StoredTable, batch_id: int | None = None
) -> None:
    """Append events partitioned by day, so that a single day can be read without a full scan."""
    partitioned_events = repartition_by_day(
        events.select(SUBSCRIPTION_EVENTS.names), "ts"
    )
    log.write_parts(
        with_day_partition(partitioned_events, "ts"), replacing=(), batch_id=batch_id
    )


def ingest_arrivals(events: DataFrame, log: StoredTable, report_date: date) -> None:
    """Append to `log` the events received between the morning runs for the last ingested date and
    for `report_date`. Rerunning the same date is a no-op."""
    if log.last_batch() > report_date.toordinal():
        raise ValueError(
            f"the log already holds arrivals from after the run for {report_date}"
        )
    if log.has_batch(report_date.toordinal()):
        return
    in_batch_window = col("received_at") < report_run_time(lit(report_date))
    if log.last_batch() > 0:
        in_batch_window &= col("received_at") >= report_run_time(
            lit(date.fromordinal(log.last_batch()))
        )
    append_to_log(events.filter(in_batch_window), log, batch_id=report_date.toordinal())


def archive_events(log: StoredTable, archive: StoredTable, cutoff: date) -> None:
    """Move events older than `cutoff` from `log` to `archive`, leaving no duplicates in either
    table. Each subscription's latest archived registration or cancellation is also retained in the
    log, so subscriber counts from the cutoff onward are unchanged. Earlier days will appear empty,
    so choose a cutoff no later than the first day the reports still cover.

    The archive is written first and skips events it already contains, so an interrupted run is safe
    to retry. Nothing is written if there is nothing to move.
    """
    events = log.read().select(SUBSCRIPTION_EVENTS.names)
    archive.create(events.schema)
    is_before_cutoff = coalesce(col("ts") < lit(cutoff), lit(False))
    with pinned(
        events.filter(is_before_cutoff)
        .distinct()
        .join(archive.read(), "event_id", "left_anti")
    ) as to_archive:
        if not to_archive.isEmpty():
            archive.append(to_archive)

    latest = max_by(struct(*events.columns), struct(*EVENT_ORDER)).alias("latest")
    latest_archived = (
        filter_state_events(events.filter(is_before_cutoff))
        .groupBy(*SUBSCRIPTION_KEYS)
        .agg(latest)
    )
    with pinned(
        events.filter(~is_before_cutoff)
        .distinct()
        .union(latest_archived.select("latest.*"))
    ) as retained:
        if retained.count() == events.count():
            return
        if None in log.labels():
            log.replace(retained)
        else:
            log.write_parts(
                with_day_partition(repartition_by_day(retained, "ts"), "ts"),
                replacing=None,
            )


def _validation_verdict() -> Column:
    return (
        when(col("ts").isNull(), "no_time")
        .when(col("subscriber_id").isNull(), "no_subscriber")
        .when(
            col("action").isNull() | ~is_action(REGISTER, CANCEL, CHARGE), "bad_action"
        )
        .when(~col("listed"), "unknown_service")
        .when(is_action(CHARGE) & col("amount").isNull(), "no_amount")
        .otherwise(ACCEPTED)
    )
