"""Skew-resistant materialization, ranking and joins that avoid sending a hot key to a single task."""

from collections.abc import Callable, Sequence
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    lit,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from subtally.llm.memory import release_plans
from subtally.session import task_count, with_setting
from subtally.storage.scratch import passing_pins, pin

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_AQE_COALESCE_CONFS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_INPUT_BYTES_PER_FILE = 32 << 20
_BLOOM_FILTER_WORDS = 1 << 18
_MAX_SKEWED_KEYS = 10_000
_SKEW_ROW_THRESHOLD = 256


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch storage with `pin` and let Spark clean up their shuffle files.

    Those files are never read again, so a multi-step job only needs local disk for its largest step.
    Arrow batches sent to Python workers are kept small because both sides hold them off-heap.
    Neither setting is overridden if the session has already configured it.
    """
    spark = rows.sparkSession
    with with_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"), with_setting(
        spark, _ARROW_BATCH_BYTES_CONF, "2m"
    ):
        return pin(_compact_partitions(rows))


def materialize_result(
    spark: SparkSession, build_result: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the output of `build_result`, then release intermediate tables and broadcasts."""
    outer_context = copy_context()
    with passing_pins(spark):
        result = outer_context.run(materialize, build_result())
    release_plans(spark)
    return result


def with_rank(
    rows: DataFrame, group_col: str, id_cols: Sequence[str], rank_col: str
) -> DataFrame:
    """Add a consecutive zero-based rank within each group, ordered by a hash of `id_cols`.

    Each group is split into hash ranges that are ranked independently and then offset by the row
    count of the preceding ranges. Ranks do not depend on the number of ranges. `rows` is read twice.
    """
    id_hash = xxhash64(*id_cols)
    range_bits = (4 * task_count(rows.sparkSession)).bit_length()
    rows = rows.withColumn("_range", shiftright(id_hash, 64 - range_bits))
    running_count = F.sum("count").over(Window.partitionBy(group_col).orderBy("_range"))
    range_offsets = (
        rows.groupBy(group_col, "_range")
        .count()
        .select(group_col, "_range", (running_count - col("count")).alias("_start"))
    )
    range_window = Window.partitionBy(group_col, "_range").orderBy(id_hash, *id_cols)
    return (
        rows.join(range_offsets, [group_col, "_range"])
        .withColumn(rank_col, col("_start") + row_number().over(range_window) - 1)
        .drop("_range", "_start")
    )


def prefilter_by_key(
    rows: DataFrame, lookup: DataFrame, key: str, rest: bool = False
) -> DataFrame:
    """Return the `rows` whose `key` is in `lookup`, plus any false positives, without shuffling `rows`.
    With `rest=True`, return the exact complement.

    Use this to prefilter a wide table before an exact join. The broadcast Bloom filter is capped at
    2^18 words, so many millions of lookup keys raise its false positive rate but not its size.
    """
    key_hash = xxhash64(key)
    word_idx = pmod(shiftright(key_hash, 12), lit(_BLOOM_FILTER_WORDS))
    bits = bit_mask(key_hash).bitwiseOR(bit_mask(shiftright(key_hash, 6)))
    bloom_filter = lookup.groupBy(word_idx.alias("_word")).agg(
        bit_or(bits).alias("_bits")
    )
    might_contain = (word_idx == col("_word")) & (col("_bits").bitwiseAND(bits) == bits)
    return rows.join(
        broadcast(bloom_filter), might_contain, "left_anti" if rest else "left_semi"
    )


def join_with_prefilter(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join wide `rows` to a narrow `lookup` table, shuffling only the rows that might match.
    Supports inner, left and anti joins. Both sides must have one row per `key`.

    Always uses a sort-merge join, so the plan is the same at any scale: a table with array columns
    is far larger in memory than the file size Spark uses to decide whether to broadcast it.
    """
    joined = prefilter_by_key(rows, lookup, key).join(lookup.hint("merge"), key, how)
    if how == "inner":
        return joined
    return joined.unionByName(
        prefilter_by_key(rows, lookup, key, rest=True), allowMissingColumns=True
    )


def join_skewed(
    rows: DataFrame, lookup: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Inner join skewed `rows` to a narrow `lookup` table that has one row per `key`, with that
    key's row count in `count_col`.

    The 10,000 most frequent keys with over 256 rows are broadcast, so any shuffled key above that
    threshold accounts for at most 1/10,000 of the rows. Both sides are read twice.
    """
    frequent_keys = lookup.filter(col(count_col) > _SKEW_ROW_THRESHOLD).orderBy(
        desc(count_col), key
    )
    hot_keys = broadcast(frequent_keys.limit(_MAX_SKEWED_KEYS))
    non_skewed_rows = rows.join(hot_keys, key, "left_anti").join(lookup, key)
    return rows.join(hot_keys, key).unionByName(non_skewed_rows)


def bit_mask(position: Column) -> Column:
    """Return a long with only the bit at `position` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )


def _compact_partitions(rows: DataFrame) -> DataFrame:
    """Avoid small output files when AQE partition coalescing is disabled. The repartition runs
    after all other transformations, with a partition count based on the input size."""
    spark = rows.sparkSession
    if all(spark.conf.get(name).lower() == "true" for name in _AQE_COALESCE_CONFS):
        return rows
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    num_files = max(
        input_bytes // _INPUT_BYTES_PER_FILE, spark.sparkContext.defaultParallelism
    )
    return rows.repartition(num_files) if num_files < task_count(spark) else rows
