"""Skew-tolerant window functions over each key's preceding and following rows.

A window partitioned by subscriber sends all events of a reseller's pooled line through one task.
This module splits such hot keys into contiguous slices that each fit in a task. The window runs
per slice, and a one-row aggregate of each slice propagates the result across slice boundaries. The
results match a plain window for any choice of boundaries, and the rows are shuffled only once.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    from_json,
    get,
    lag,
    last,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from subtally.functions.measures import zero_if_null
from subtally.session import task_count
from subtally.storage.scratch import pin

SLICE_COLUMN = "_slice"
UNSLICED = 0

# Session config key for the row count below which a key is not worth slicing.
MIN_SLICE_ROWS = "spark.subtally.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = 8_192
_SLICES_PER_TASK = 4
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 32
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by `keys` and sorted by `order`. These columns must be non-null.

    Scans require `SLICE_COLUMN`, which `sliced` adds: `UNSLICED` for all rows of a regular key,
    and a positive slice id, non-decreasing in sort order, for the rows of a hot key.
    Every scan deduplicates its output on the key and order columns.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN`. This takes one extra pass over `df`, so call it before any expensive
        step. If there are hot keys, the result is materialized, since each scan rereads their rows.

        Boundaries are quantiles over all order columns rather than calendar dates, so a burst of
        rows with the same timestamp is also spread across slices.
        """
        key_hash = xxhash64(*self.keys)
        position = struct(key_hash.alias("key_hash"), *self.order)
        positions = df.select(position.alias("position"))
        boundaries, hot_key_hashes = _find_slice_boundaries(positions)
        if not boundaries:
            return df.withColumn(SLICE_COLUMN, lit(UNSLICED))
        if len(set(boundaries)) < len(boundaries):
            # A heavily duplicated row cannot be split across slices, so deduplicate before the shuffle.
            df = df.distinct()

        data_type = positions.schema.toNullable()["position"].dataType
        hot_key_position = when(key_hash.isin(hot_key_hashes), position.cast(data_type))
        df = df.withColumns({"_position": hot_key_position, SLICE_COLUMN: lit(0)})
        # Binary search: each step finds one bit of the number of boundaries at or before the row.
        for bit in reversed(range(len(boundaries).bit_length())):
            level_json = ",".join(boundaries[(1 << bit) - 1 :: 2 << bit])
            boundary = get(
                from_json(lit(f"[{level_json}]"), ArrayType(data_type)), SLICE_COLUMN
            )
            slice_bit = when(col("_position") >= boundary, 1).otherwise(0)
            df = df.withColumn(SLICE_COLUMN, col(SLICE_COLUMN) * 2 + slice_bit)
        slice_id = when(col("_position").isNull(), UNSLICED).otherwise(
            col(SLICE_COLUMN) + 1
        )
        return pin(
            df.withColumn(SLICE_COLUMN, slice_id)
            .drop("_position")
            .sortWithinPartitions(SLICE_COLUMN)
        )

    def latest_before(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add a column per keyword with its last non-null value in the key's preceding rows."""
        return self._scan(
            df, values, _last_non_null, self._known_by(max_by), coalesce, asc
        )

    def first_after(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add a column per keyword with its first non-null value in the key's following rows."""
        return self._scan(
            df, values, _last_non_null, self._known_by(min_by), coalesce, desc
        )

    def total_before(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add a column per keyword with its sum over the key's preceding rows (0 for the first row).
        Deduplicate the input first, since duplicates would be included in the sum."""
        return self._scan(df, values, F.sum, F.sum, _null_safe_add, asc)

    def _known_by(
        self, agg_fn: Callable[[Column, Column], Column]
    ) -> Callable[[Column], Column]:
        return lambda value: agg_fn(value, when(value.isNotNull(), struct(*self.order)))

    def _scan(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        window_agg: Callable[[Column], Column],
        slice_agg: Callable[[Column], Column],
        combine: Callable[[str, str], Column],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        slice_window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(
            *map(direction, self.order)
        )
        key_window = Window.partitionBy(*self.keys).orderBy(direction(SLICE_COLUMN))
        preceding_rows, preceding_slices = (
            window.rowsBetween(Window.unboundedPreceding, -1)
            for window in (slice_window, key_window)
        )
        carry_columns = {name: f"_carried_{name}" for name in values}
        carry_df = (
            df.filter(col(SLICE_COLUMN) != UNSLICED)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(
                *(
                    slice_agg(value).alias(carry_columns[name])
                    for name, value in values.items()
                )
            )
            .withColumns(
                {
                    c: window_agg(col(c)).over(preceding_slices)
                    for c in carry_columns.values()
                }
            )
        )
        sort_key = struct(*self.order)
        return (
            df.withColumns(
                {
                    **{
                        name: window_agg(value).over(preceding_rows)
                        for name, value in values.items()
                    },
                    "_is_copy": sort_key.eqNullSafe(lag(sort_key).over(slice_window)),
                }
            )
            .filter(~col("_is_copy"))
            .join(carry_df, [*self.keys, SLICE_COLUMN], "left")
            .withColumns(
                {name: combine(name, carry) for name, carry in carry_columns.items()}
            )
            .drop("_is_copy", *carry_columns.values())
        )


def _find_slice_boundaries(positions: DataFrame) -> tuple[list[str], list[int]]:
    """Return evenly spaced boundaries within keys larger than a slice, as JSON in ascending order,
    and the hashes of those keys. The number of boundaries is capped at roughly `_MAX_SLICES`.

    Boundaries come from a random sample, which affects only load balancing, not the results.
    """
    spark = positions.sparkSession
    num_slices = min(_SLICES_PER_TASK * task_count(spark), _MAX_SLICES)
    min_slice_rows = int(spark.conf.get(MIN_SLICE_ROWS, str(_DEFAULT_MIN_SLICE_ROWS)))
    row_number = F.row_number().over(
        Window.partitionBy("position.key_hash").orderBy("position")
    )
    boundaries = sort_array(collect_list("position"))
    sample_df = positions.sample(
        min(1.0, _SAMPLES_PER_SLICE / min_slice_rows), seed=0
    ).persist()
    try:
        sample_count = sample_df.count()
        if sample_count < _SAMPLES_PER_SLICE:
            return [], []
        return (
            sample_df.sample(
                min(1.0, num_slices * _SAMPLES_PER_SLICE / sample_count), seed=1
            )
            .withColumn("place", row_number)
            .filter(col("place") % _SAMPLES_PER_SLICE == 0)
            .agg(
                transform(
                    boundaries,
                    lambda boundary: to_json(boundary, _JSON_TIMESTAMP_OPTIONS),
                ),
                collect_set("position.key_hash"),
            )
            .first()
        )
    finally:
        sample_df.unpersist()


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _null_safe_add(left: str, right: str) -> Column:
    return zero_if_null(left) + zero_if_null(right)
