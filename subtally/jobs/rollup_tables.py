"""The six stored daily rollup tables."""

import json
import logging
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    count,
    explode,
    from_json,
    lit,
    struct,
    to_date,
)
from pyspark.sql.types import StructType

from subtally.conventions import SUBSCRIBER_KINDS
from subtally.functions.measures import MONEY_TYPE
from subtally.functions.periods import DayRange, Days, DaySet
from subtally.jobs.subscriber_levels import SubscriberLevels
from subtally.operators.events import event_day
from subtally.operators.pruning import collect_distinct_days, filter_by_days
from subtally.operators.spines import day_spine
from subtally.reports import rollups
from subtally.session import run_concurrently
from subtally.sources import log_files
from subtally.storage.scratch import passing_pins, pin, pinned
from subtally.storage.tables import StoredTable

logger = logging.getLogger(__name__)

ROLLUP_NAMES = (*SUBSCRIBER_KINDS, "channel", "service_revenue", "revenue")

# One row per log file with its event days. The row with a null `file` lists the processed days.
_FILE_MANIFEST_SCHEMA = f"{log_files.FILE_METADATA_DDL}, days array<date>"


class RollupTables:
    """Manages the rollup tables under `<warehouse>/rollups`."""

    def __init__(self, spark: SparkSession, warehouse: str) -> None:
        self._spark = spark
        self._tables = {
            name: StoredTable(spark, f"{warehouse}/rollups/{name}")
            for name in ROLLUP_NAMES
        }
        self._checksums = StoredTable(spark, f"{warehouse}/rollups/log_checksums")
        self._ledger = StoredTable(spark, f"{warehouse}/rollups/log_files")
        self._levels = SubscriberLevels(spark, f"{warehouse}/rollups")

    def refresh(self, events: DataFrame, days: DayRange) -> None:
        """Recompute `days` in every table, leaving other days unchanged. Days that no longer have
        rows are cleared. The refresh is idempotent and safe to retry after a failure.
        """
        self._refresh(events, days, level_days=days)

    def catch_up(self, log_paths: Sequence[str], days: DayRange) -> DaySet:
        """Update the rollups incrementally from the event files at or under `log_paths`, with the
        same result as `refresh`. Returns the recomputed days: those not yet processed, and those in
        files added, modified or removed since the last call. Only files with those days are reread.

        Active subscriber counts are updated from the new files alone, unless events were removed.
        The file manifest is written last, so a retry after a failure detects the same stale days.
        """
        self._ledger.create(StructType.fromDDL(_FILE_MANIFEST_SCHEMA))
        manifest = self._ledger.read()
        tracked_files = manifest.dropna(subset="file")
        processed_days = _collect_file_days(manifest.filter(col("file").isNull()))
        with passing_pins(self._spark):
            listed_files = log_files.list_files(self._spark, log_paths)
            new_files = pin(
                log_files.with_event_days(
                    listed_files.join(tracked_files, "file", "left_anti")
                )
            )
            removed_files = tracked_files.join(listed_files, "file", "left_anti")
            current_files = tracked_files.join(listed_files, "file", "left_semi").union(
                new_files
            )
            unchanged_days = processed_days and processed_days - _collect_file_days(
                new_files.union(removed_files)
            )
            stale_days = DaySet(set(days) - unchanged_days)
            logger.info(
                "summing %d new days, and correcting: %s",
                len(stale_days - processed_days),
                ", ".join(map(str, sorted(stale_days & processed_days))) or "none",
            )

            def update_active_counts() -> None:
                if processed_days and removed_files.isEmpty():
                    self._levels.add(log_files.read_files(new_files))
                else:
                    self._levels.rebuild(log_files.read_files(current_files))
                self._store_levels(
                    rollups.accumulate_subscriber_deltas(self._levels.steps(), days),
                    days,
                )

            events = log_files.read_files(
                current_files.filter(
                    arrays_overlap("days", _date_array_literal(stale_days))
                )
            )
            run_concurrently(
                self._spark,
                [partial(self._store_sums, events, stale_days), update_active_counts],
            )
            processed_days_row = self._spark.range(0, 1, 1, 1).select(
                lit(None), _date_array_literal(unchanged_days | stale_days)
            )
            self._ledger.replace(current_files.union(processed_days_row))
        return stale_days

    def reconcile(self, events: DataFrame, days: DayRange) -> DaySet:
        """Scan all of `days`, then recompute and return those whose checksum changed since the last
        reconciliation. This catches changes that file names and timestamps do not reveal.
        """
        with pinned(_compute_daily_checksums(events, days)) as current_checksums:
            self._checksums.create(current_checksums.schema)
            changed_days = DaySet(
                row.day
                for row in current_checksums.exceptAll(self._checksums.read()).collect()
            )
            logger.info(
                "%d of %d days are new or have changed", len(changed_days), len(days)
            )
            self._refresh(events, changed_days, level_days=days)
            self._checksums.replace(current_checksums)
        if changed_days and self._ledger.exists():
            # The file manifest is unreliable, so force a full rebuild on the next catch-up.
            self._ledger.clear()
        return changed_days

    def read(self, name: str) -> DataFrame:
        """Read the rollup `name`, which must be one of `ROLLUP_NAMES`."""
        return self._tables[name].read()

    def subscriber_counts(self) -> DataFrame:
        """Union the three subscriber rollups into one table of postings with a `kind` column."""
        rollup_dfs = (
            self.read(kind).withColumn("kind", lit(kind)) for kind in SUBSCRIBER_KINDS
        )
        return reduce(DataFrame.unionByName, rollup_dfs)

    def all_rows(self) -> DataFrame:
        """Return all stored rows as `rollup_name`, `day`, `member_name`, `quantity` and `amount`."""
        return reduce(
            DataFrame.union,
            (_to_long_format(name, self.read(name)) for name in self._tables),
        )

    def _refresh(self, events: DataFrame, days: Days, level_days: DayRange) -> None:
        active_counts = rollups.count_daily_active_subscribers(events, level_days)
        run_concurrently(
            self._spark,
            [
                partial(self._store_sums, events, days),
                partial(self._store_levels, active_counts, level_days),
            ],
        )

    def _store_sums(self, events: DataFrame, days: Days) -> None:
        with pinned(rollups.compute_daily_sums(events, days)) as daily_sums:
            write_tasks = [
                partial(self._tables[name].replace_days, df, "created_at", days)
                for name, df in rollups.split_daily_sums(daily_sums).items()
            ]
            run_concurrently(self._spark, write_tasks)

    def _store_levels(self, active_counts: DataFrame, days: DayRange) -> None:
        """Write the active subscriber counts that changed. A late-arriving event affects all later
        days, so the days to overwrite are found by diffing against the stored table."""
        table = self._tables["accumulated"]
        if not table.exists():
            table.replace_days(active_counts, "created_at", days)
            return
        with pinned(active_counts) as new_counts:
            combined = new_counts.union(
                table.read().filter(days.contains("created_at"))
            )
            changed_rows = (
                combined.groupBy(*combined.columns).count().filter(col("count") == 1)
            )
            table.replace_days(
                new_counts,
                "created_at",
                collect_distinct_days(changed_rows, to_date("created_at")),
            )


def diff_rollups(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows that differ between two `all_rows` results, with measures suffixed `_before`
    and `_after`. Measures are null on the side where the row is missing."""
    keys = ("rollup_name", "day", "member_name")
    measures = ("quantity", "amount")
    before_columns, after_columns = (
        [f"{name}_{side}" for name in measures] for side in ("before", "after")
    )
    return (
        before.toDF(*keys, *before_columns)
        .unionByName(after.toDF(*keys, *after_columns), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*(F.max(name).alias(name) for name in (*before_columns, *after_columns)))
        .filter(struct(*before_columns) != struct(*after_columns))
    )


def _collect_file_days(files: DataFrame) -> DaySet:
    return collect_distinct_days(files, explode("days"))


def _date_array_literal(days: Iterable[date]) -> Column:
    return from_json(lit(json.dumps(sorted(map(str, days)))), "array<date>")


def _compute_daily_checksums(events: DataFrame, days: DayRange) -> DataFrame:
    row_hash = F.hash(
        "event_id", "subscriber_id", "service_name", "channel", "action", "amount"
    )
    checksums = (
        filter_by_days(events, "ts", days)
        .groupBy(event_day())
        .agg(count("*").alias("log_rows"), F.sum(row_hash).alias("checksum"))
    )
    return day_spine(events.sparkSession, days).join(checksums, "day", "left")


def _to_long_format(name: str, df: DataFrame) -> DataFrame:
    def coalesce_existing_columns(data_type: str, *candidates: str) -> Column:
        existing_columns = [column for column in candidates if column in df.columns]
        return coalesce(*existing_columns, lit(None)).cast(data_type)

    return df.select(
        lit(name).alias("rollup_name"),
        to_date("created_at").alias("day"),
        coalesce_existing_columns("string", "service_name", "channel").alias(
            "member_name"
        ),
        coalesce_existing_columns("bigint", "quantity", "abonnement").alias("quantity"),
        coalesce_existing_columns(MONEY_TYPE, "revenue").alias("amount"),
    )
