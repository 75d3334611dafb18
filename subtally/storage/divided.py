"""Partitioning for stored tables, so that an update reads and writes only the affected partitions."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, pmod, xxhash64

from subtally.functions.periods import Days, first_of_month, month_start
from subtally.session import task_count
from subtally.storage.tables import PARTITION_COLUMN, StoredTable

Rewrite = Callable[[DataFrame], DataFrame]

_MIN_BUCKETS = 32
_MAX_FOLDERS_PER_PART = 16


@dataclass(frozen=True)
class AffectedPartitions:
    """The partitions of `table` affected by a batch. `labels` holds their partition values, or None
    for all partitions, and `label` is the expression that assigns a row's partition on write.
    """

    table: StoredTable
    label: Column
    labels: Collection[str] | None
    arrange: Rewrite

    def read(self) -> DataFrame:
        """Read the existing rows in these partitions."""
        return self.table.read(self.labels)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite these partitions with `df`."""
        self.table.write_parts(self._arranged(df), self.labels, batch_id)

    def add(
        self, df: DataFrame, combine: Rewrite | None = None, batch_id: int | None = None
    ) -> None:
        """Append `df` to these partitions. If they have too many folders or `labels` is None,
        compact the existing and new rows instead, applying `combine` if given."""
        num_folders = len(self.table.paths(self.labels))
        if self.labels is not None and num_folders <= _MAX_FOLDERS_PER_PART * len(
            self.labels
        ):
            self.table.write_parts(self._arranged(df), (), batch_id)
        else:
            df = self.read().unionByName(df)
            self.replace(combine(df) if combine else df, batch_id)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return self.arrange(df.withColumn(PARTITION_COLUMN, self.label))


def get_affected_buckets(
    table: StoredTable,
    batch_df: DataFrame,
    keys: Sequence[str],
    bucket_rows: int = 1_000_000,
) -> AffectedPartitions:
    """Return the hash buckets affected by `batch_df` in a table with few rows per key.

    If the table is not yet bucketed, or the affected buckets would average more than four times
    `bucket_rows` rows, the entire table is selected for rebucketing.
    """

    def bucket_label(num_buckets: int) -> Column:
        return concat(pmod(xxhash64(*keys), lit(num_buckets)), lit(f"of{num_buckets}"))

    def select_buckets(
        num_buckets: int, labels: Collection[str] | None
    ) -> AffectedPartitions:
        num_tasks = task_count(table.spark)
        return AffectedPartitions(
            table,
            bucket_label(num_buckets),
            labels,
            lambda df: df.repartition(num_tasks, PARTITION_COLUMN),
        )

    batch_df = batch_df.select(*keys).to(table.read([]).select(*keys).schema)
    existing_labels = table.labels()
    if existing_labels and None not in existing_labels:
        num_buckets = int(existing_labels[0].partition("of")[2])
        batch_counts = dict(
            batch_df.groupBy(bucket_label(num_buckets)).count().collect()
        )
        if table.read(batch_counts).count() + sum(
            batch_counts.values()
        ) <= 4 * bucket_rows * len(batch_counts):
            return select_buckets(num_buckets, batch_counts)
    total_rows = table.read().select(*keys).union(batch_df).count()
    return select_buckets(max(total_rows // bucket_rows, _MIN_BUCKETS), None)


def get_affected_months(
    table: StoredTable, date_column: str, days: Days
) -> AffectedPartitions:
    """Return the monthly partitions covering `days`. Files are sorted by `date_column` to enable
    data skipping when reading only a few days of a month."""
    month_label = month_start(date_column).cast("string")

    def rebalance_and_sort(df: DataFrame) -> DataFrame:
        return df.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(
            PARTITION_COLUMN, date_column
        )

    return AffectedPartitions(
        table,
        month_label,
        {first_of_month(day).isoformat() for day in days},
        rebalance_and_sort,
    )
