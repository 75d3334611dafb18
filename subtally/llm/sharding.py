"""Assign documents to fixed-capacity shards, keeping each group in a single shard.

Groups are bin-packed with best-fit decreasing. Only the histogram of group sizes is collected to the
driver: the packing plan maps rank ranges within each size to shards, and groups join to it by rank.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    crc32,
    greatest,
    length,
    lit,
    struct,
)

from subtally.llm.best_fit import Placement, best_fit_decreasing, balance_bins
from subtally.llm.corpus import (
    select_document_texts,
    deduplicate_by_id,
    text_digest,
    text_or_empty,
)
from subtally.llm.spread import join_skewed, materialize, with_rank

RECORD_HEADER_BYTES = 8
_SIZE_BITS = 13


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Return a manifest with each document's `shard`, `slot` in that shard, `size` and `text_crc32`.

    Pass either `capacity` (bytes per shard), to use as few shards as best fit allows, or `shards`,
    to use the smallest capacity that fits that many shards, which makes their sizes nearly equal.
    Documents with the same `group` (by default, identical text) share a shard; null is treated as a
    regular group value. A group that exceeds the capacity gets its own shard.

    A document's size is its UTF-8 length plus an 8-byte header. Shards and slots are numbered
    consecutively from 0. A hash breaks ties between groups and orders slots, so the result is
    deterministic. Null text is treated as empty, rows with a null id are dropped, ids are
    deduplicated, other columns are ignored, and empty input returns no rows.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    text_bytes = text_or_empty().cast("binary")
    records = materialize(
        deduplicate_by_id(docs).select(
            col("doc_id").cast("long"),
            (length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            (text_digest() if group is None else struct(group.alias("value"))).alias(
                "group"
            ),
        )
    )
    groups = materialize(
        records.groupBy("group")
        .agg(F.sum("size").alias("bytes"), count("*").alias("members"))
        .select("group", "members", _round_up_size(col("bytes")).alias("size"))
    )
    histogram = dict(groups.groupBy("size").count().collect())
    plan = (
        balance_bins(histogram, shards)
        if shards
        else best_fit_decreasing(histogram, capacity)
    )
    assigned = join_skewed(
        records, materialize(_apply_placements(groups, plan)), "group", "members"
    )
    manifest = materialize(assigned.select("doc_id", "size", "text_crc32", "shard"))
    return with_rank(manifest, "shard", ["doc_id"], "slot").select(
        *manifest.columns, "slot"
    )


def write_shards(docs: DataFrame, manifest: DataFrame, output_dir: str) -> None:
    """Write each document's `slot`, `doc_id` and `text` as Parquet to `<output_dir>/shard=<number>`.

    The directory must not already exist. A large shard is written by several tasks; reading its
    files in filename order yields the rows in slot order.
    """
    assigned = select_document_texts(docs).join(
        manifest.select("doc_id", "shard", "slot"), "doc_id"
    )
    ordered = assigned.select("shard", "slot", "doc_id", "text").orderBy(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _round_up_size(size: Column) -> Column:
    """Round up to 13 significant bits. This overestimates a size by less than 0.025 percent and caps
    the histogram at 4,096 entries per power of two, regardless of the number of groups.
    """
    dropped_bits = greatest(length(F.bin(size)) - _SIZE_BITS, lit(0))
    mantissa = call_function("shiftright", size - 1, dropped_bits) + 1
    return call_function("shiftleft", mantissa, dropped_bits)


def _apply_placements(groups: DataFrame, plan: list[Placement]) -> DataFrame:
    """Assign each group its shard from the plan. The plan is small enough to broadcast: each
    placement either exhausts the groups of one size or at least halves a shard's free capacity.
    """
    schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    plan_table = pa.Table.from_pylist(
        [placement._asdict() for placement in plan], schema
    )
    return (
        with_rank(groups, "size", ["group"], "rank")
        .join(broadcast(groups.sparkSession.createDataFrame(plan_table)), "size")
        .filter((col("rank") >= col("first_rank")) & (col("rank") < col("end_rank")))
        .select("group", "members", col("bin_no").cast("int").alias("shard"))
    )
