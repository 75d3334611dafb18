"""Item co-occurrence counts: the number of owners shared by each pair of items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    when,
)

from subtally.operators.joins import flag_matching_keys
from subtally.session import task_count

_ITEMS_PER_BLOCK = 64


def count_cooccurrences(
    holdings: DataFrame,
    owner_column: str,
    item_column: str,
    partners: DataFrame | None = None,
) -> DataFrame:
    """Count the shared `owners` of each co-occurring (`item_a`, `item_b`) pair, in both directions.
    A self-pair gives the item's own owner count. If given, `partners` restricts `item_b` to its items.

    Identical baskets are aggregated first, and large baskets are split across tasks in blocks of
    `item_a`. Pairs are aggregated map-side, so per-owner pairs are never shuffled.
    """
    partner = col(item_column)
    if partners is not None:
        holdings = flag_matching_keys(holdings, partners, [item_column], "_is_partner")
        partner = when(col("_is_partner"), partner)
    block_starts = sequence(
        lit(1), greatest(size("items"), lit(1)), lit(_ITEMS_PER_BLOCK)
    )
    return (
        holdings.groupBy(owner_column)
        .agg(
            sort_array(collect_set(item_column)).alias("items"),
            sort_array(collect_set(partner)).alias("partners"),
        )
        .groupBy("items", "partners")
        .count()
        .withColumn("start", explode(block_starts))
        .withColumn("items", F.slice("items", col("start"), _ITEMS_PER_BLOCK))
        .repartition(task_count(holdings.sparkSession), "items", "partners")
        .withColumn("item_a", explode("items"))
        .withColumn("item_b", explode("partners"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("count").alias("owners"))
    )
