"""Streaming aggregations over the event log and the channel postings."""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    lit,
    timestamp_micros,
    to_date,
    when,
    window,
)

from subtally.conventions import CANCEL, CHARGE, REGISTER
from subtally.functions.measures import sum_money, safe_ratio, sum_or_zero
from subtally.functions.periods import to_interval, month_start, to_micros
from subtally.operators.events import filter_charges, event_day, is_action
from subtally.operators.listings import active_channels
from subtally.operators.pruning import collect_distinct_days
from subtally.reports.channels import with_month_on_month_change
from subtally.reports.rollups import rollup_entries
from subtally.schemas import MONTHLY_CHARGES
from subtally.storage.divided import get_affected_months
from subtally.storage.scratch import pin, pinned
from subtally.streaming.base import BatchTable, StreamJob, advance_state

_CLOCK_TOLERANCE = timedelta(hours=1)
_DAILY_PAYER_KEYS = ["day", "subscriber_id"]


class EventSumStream(StreamJob):
    """Deduplicates the events selected by `wants` and aggregates them by `keys`. Each batch's
    partial sums are appended to the earlier ones, so a late event updates its own period.

    By default, events are accepted however late they arrive, so deduplication state never expires.
    With `lateness_days`, an event goes to `quarantine` if it was received more than that many days
    after its event date ('too_late'), or over an hour before its event time ('clock_ahead'). IDs
    are then evicted from state as the watermark passes them, and rows behind the watermark are
    dropped as presumed duplicates, so the log must be ingested roughly in order of receipt.
    Only `received_at` advances the watermark, so clock skew in one event never drops another.
    """

    keys: tuple[str, ...]
    columns: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, folder: str, lateness_days: int | None = None
    ) -> None:
        super().__init__(spark, folder)
        self._lateness_days = lateness_days
        self._result = BatchTable(self._table("result"), self._added_up)
        self.quarantine = BatchTable(self._table("quarantine"))

    @abstractmethod
    def wants(self) -> Column:
        """Return the predicate that selects this job's events among those with a timestamp."""

    @abstractmethod
    def sums(self, events_df: DataFrame) -> DataFrame:
        """Aggregate events with `ts`, `action` and `columns` into additive measures by `keys`."""

    def prepare(self, source_df: DataFrame) -> DataFrame:
        events_df = source_df.filter(col("ts").isNotNull() & self.wants())
        if self._lateness_days is None:
            return events_df.select(
                "event_id", "ts", "action", *self.columns
            ).dropDuplicates(["event_id"])
        delay_days = datediff(to_date("received_at"), to_date("ts"))
        is_clock_ahead = col("ts") > col("received_at") + to_interval(_CLOCK_TOLERANCE)
        reason = when(delay_days > self._lateness_days, "too_late").when(
            is_clock_ahead, "clock_ahead"
        )
        # The watermark starts at the epoch and would drop rows from an unset clock even in batch 0.
        arrival = timestamp_micros(greatest(to_micros("received_at"), lit(1_000_000)))
        return (
            events_df.withColumn("arrival", arrival)
            .withWatermark("arrival", f"{self._lateness_days + 1} days")
            .dropDuplicates(["event_id", "arrival"])
            .select(*source_df.columns, reason.alias("reason"))
        )

    def create_tables(self, stream_df: DataFrame) -> None:
        self._result.table.create(self.sums(stream_df).schema)
        self.quarantine.table.create(stream_df.schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._result.table.has_batch(batch_id):
            advance_state(batch_df)
        elif self._lateness_days is None:
            self._result.add(self.sums(batch_df), batch_id)
        else:
            with pinned(batch_df) as events_df:
                self.quarantine.add(
                    events_df.filter(col("reason").isNotNull()), batch_id
                )
                self._result.add(
                    self.sums(events_df.filter(col("reason").isNull())), batch_id
                )

    def read(self) -> DataFrame:
        return self._result.read()

    def _added_up(self, partial_sums_df: DataFrame) -> DataFrame:
        measures = (
            field for field in partial_sums_df.schema if field.name not in self.keys
        )
        totals = (
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        )
        return partial_sums_df.groupBy(*self.keys).agg(*totals)


class DailyRollupStream(EventSumStream):
    """Maintains the four additive daily rollups: 'new', 'cancelled', 'channel' and
    'service_revenue'. With `lateness_days`, quarantined events are also counted, using their
    reason as the rollup name."""

    keys = ("rollup_name", "day", "member_name")
    columns = ("service_name", "channel", "amount")

    def wants(self) -> Column:
        return is_action(REGISTER, CANCEL, CHARGE)

    def sums(self, events_df: DataFrame) -> DataFrame:
        amount = when(col("rollup_name") == "service_revenue", sum_money("amount"))
        return (
            events_df.select(event_day(), "amount", inline(array(*rollup_entries())))
            .filter(col("rollup_name").isNotNull())
            .groupBy(*self.keys)
            .agg(count("*").alias("quantity"), amount.alias("amount"))
        )

    def read(self) -> DataFrame:
        if self._lateness_days is None:
            return super().read()
        quarantine_groups = self.quarantine.read().groupBy(
            col("reason").alias("rollup_name"), event_day()
        )
        counts_df = quarantine_groups.agg(count("*").alias("quantity"))
        return super().read().unionByName(counts_df, allowMissingColumns=True)


class CancelBurstStream(EventSumStream):
    """Counts cancellations and registrations per service in one-hour windows sliding every 15
    minutes. Only windows with a cancellation are reported. A window is flagged as a burst if it
    has at least five cancellations and more than three per registration."""

    keys = ("service_name", "period_start")
    columns = ("service_name",)

    def wants(self) -> Column:
        return is_action(REGISTER, CANCEL) & col("service_name").isNotNull()

    def sums(self, events_df: DataFrame) -> DataFrame:
        return (
            events_df.withColumn(
                "period_start", window("ts", "1 hour", "15 minutes").start
            )
            .groupBy(*self.keys)
            .agg(
                count_if(is_action(CANCEL)).alias("cancel_count"),
                count_if(is_action(REGISTER)).alias("register_count"),
            )
        )

    def read(self) -> DataFrame:
        cancel_count = col("cancel_count")
        register_count = col("register_count")
        is_burst = (cancel_count >= 5) & (cancel_count > 3 * register_count)
        return super().read().filter(cancel_count > 0).withColumn("is_burst", is_burst)


class RevenueStream(StreamJob):
    """Maintains monthly revenue, the sum of daily payer counts (`abonnement`) and their ratio (ARPU).

    Each batch is aggregated by day and subscriber. Only pairs that are not yet in the daily payers
    table increment `abonnement`.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._months = self._table("result")
        self._payers = self._table("payers")

    def prepare(self, source_df: DataFrame) -> DataFrame:
        charges_df = filter_charges(source_df).select(
            "event_id", event_day(), "subscriber_id", "amount"
        )
        return charges_df.dropDuplicates(["event_id"])

    def create_tables(self, stream_df: DataFrame) -> None:
        self._months.create(MONTHLY_CHARGES)
        self._payers.create(stream_df.select(*_DAILY_PAYER_KEYS).schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with pinned(
            batch_df.groupBy(*_DAILY_PAYER_KEYS).agg(F.sum("amount").alias("amount"))
        ) as totals_df:
            if self._payers.has_batch(batch_id):
                return
            partitions = get_affected_months(
                self._payers, "day", days := collect_distinct_days(totals_df)
            )
            payers_df = totals_df.select(*_DAILY_PAYER_KEYS).dropna()
            new_payers_df = pin(
                payers_df.join(
                    partitions.read().filter(days.contains("day")),
                    _DAILY_PAYER_KEYS,
                    "left_anti",
                )
            )
            if not self._months.has_batch(batch_id):
                monthly_df = (
                    self._months.read()
                    .union(totals_df.select(month_start("day"), "amount", lit(0)))
                    .union(new_payers_df.select(month_start("day"), lit(None), lit(1)))
                    .groupBy("month_start")
                    .agg(sum_money("revenue"), sum_or_zero("abonnement"))
                )
                self._months.replace(monthly_df.toDF(*MONTHLY_CHARGES.names), batch_id)
            partitions.add(new_payers_df, batch_id=batch_id)

    def read(self) -> DataFrame:
        return self._months.read().withColumn(
            "arpu", safe_ratio("revenue", "abonnement")
        )


class ChannelReportStream(StreamJob):
    """Maintains the month-on-month report for active sales channels.

    The result has only one row per listed channel and month, so each batch overwrites it in full.
    A late posting therefore updates both its own month and the following month's comparison.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, channels: DataFrame) -> None:
        super().__init__(spark, folder)
        self._channels = channels
        self._result = self._table("result")

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return (
            source_df.filter(col("created_at").isNotNull())
            .join(active_channels(self._channels), "channel", "left_semi")
            .groupBy("channel", month_start("created_at").alias("month_start"))
            .agg(sum_or_zero("quantity").alias("quantity_month"))
        )

    def create_tables(self, stream_df: DataFrame) -> None:
        self._result.create(with_month_on_month_change(stream_df).schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._result.replace(with_month_on_month_change(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self._result.read()
