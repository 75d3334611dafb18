"""Cluster candidate buckets into verified near-duplicate groups without an all-pairs self-join.

Each bucket member is first compared only with the bucket's pivot: the member that shares buckets
with the most others, which is the original when the rest are its variants. This connects a cluster
of any size with about one comparison per member. Cross-group comparisons run only for buckets whose
non-pivot members still span multiple groups. The result is identical to comparing every pair in
every bucket, so members that are similar but not linked still cost one comparison per pair. The
implementation uses only DataFrame operations.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_overlap,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from subtally.llm.spread import (
    join_skewed,
    materialize,
    materialize_result,
    prefilter_by_key,
)
from subtally.operators.components import connected_components
from subtally.operators.joins import lookup_join, salted_lookup_join
from subtally.session import task_count

_TILE_MEMBERS = 256
_TILE_BYTES = 256 << 10
_TILES_PER_TASK = 128


class Similarity(ABC):
    """Interface for deciding whether two nodes are near duplicates."""

    @abstractmethod
    def may_link(self, hint_a: Column, hint_b: Column) -> Column:
        """Cheaply prefilter a pair by its hints. A true match must pass in at least one bucket."""

    @abstractmethod
    def texts_of(self, nodes: DataFrame) -> DataFrame:
        """Return one `text` for each distinct `node`."""

    @abstractmethod
    def links(self, pairs: DataFrame) -> DataFrame:
        """Return `a` and `b` for the pairs whose `text_a` and `text_b` are near duplicates."""

    def rebucketed(self, members: DataFrame) -> DataFrame | None:
        """Return finer buckets that preserve every matching pair, or None if unsupported."""
        return None


class ColumnSimilarity(Similarity):
    """A similarity defined by a column expression, so arrays of texts can be compared within a row."""

    @abstractmethod
    def is_linked(self, text_a: Column, text_b: Column) -> Column:
        """Return whether two texts are near duplicates. Must be symmetric."""

    def links(self, pairs: DataFrame) -> DataFrame:
        return pairs.filter(self.is_linked(col("text_a"), col("text_b"))).select(
            "a", "b"
        )


def cluster_near_duplicates(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each linked `node` with the smallest node in its connected component as `first`.
    `members` has columns `bucket`, `node` and `hint`, and is scanned three times."""
    bucket_sizes = materialize(
        members.groupBy("bucket").count().filter(col("count") > 1)
    )
    members = materialize(
        join_skewed(
            prefilter_by_key(members, bucket_sizes, "bucket"),
            bucket_sizes,
            "bucket",
            "count",
        ).withColumn("reach", F.sum("count").over(Window.partitionBy("node")))
    )
    pivots = materialize(
        members.groupBy("bucket", "count").agg(
            F.min(struct(-col("reach"), "node", "hint")).alias("pivot")
        )
    )
    non_pivots = join_skewed(members.drop("count"), pivots, "bucket", "count").filter(
        col("node") != col("pivot.node")
    )
    pivot_pairs = non_pivots.filter(similarity.may_link(col("pivot.hint"), col("hint")))
    edges = _verify_pairs(pivot_pairs.select("pivot.node", "node"), similarity)
    components = _compute_components(edges)

    non_pivots = non_pivots.filter(col("count") > 2).join(components, "node", "left")
    group = struct(
        "component", when(col("component").isNull(), col("node")).alias("alone")
    )
    unresolved = _filter_mixed_buckets(
        non_pivots.select("bucket", "node", "hint", group.alias("group"))
    )
    if not unresolved.isEmpty():
        if (rebucketed := similarity.rebucketed(unresolved)) is not None:
            unresolved = _filter_mixed_buckets(rebucketed)
        if isinstance(similarity, ColumnSimilarity):
            new_edges = materialize(
                _find_cross_group_edges(
                    _build_tile_pairs(unresolved, similarity), similarity
                )
            )
        else:
            new_edges = _verify_pairs(
                _build_cross_group_pairs(unresolved, similarity), similarity
            )
        if not new_edges.isEmpty():
            components = _compute_components(edges.union(new_edges.select("b", "a")))

    representatives = components.groupBy("component").agg(
        F.min("node").alias("first"), count("*").alias("count")
    )
    return join_skewed(components, representatives, "component", "count").select(
        "node", "first"
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    return materialize_result(edges.sparkSession, lambda: connected_components(edges))


def _verify_pairs(pairs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the candidate pairs that are near duplicates. The first node can be a hot key, so its
    join is salted. Rows carry text by the second join, so AQE can detect skew from their size.
    """
    pairs = materialize(pairs.toDF("a", "b").distinct())
    if pairs.isEmpty():
        return pairs
    texts = materialize(
        similarity.texts_of(pairs.select(explode(array("a", "b")).alias("node")))
    )
    pairs = salted_lookup_join(pairs, texts.toDF("a", "text_a"), ["a"])
    return materialize(
        similarity.links(lookup_join(pairs, texts.toDF("b", "text_b"), ["b"]))
    )


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-group buckets, adding the bucket's `count` and largest group (`main`)."""
    members = materialize(members)
    mixed_buckets = materialize(
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "group")).alias("largest"),
            F.sum("count").alias("count"),
        )
        .filter(col("largest.count") < col("count"))
        .select("bucket", "count", col("largest.group").alias("main"))
    )
    return materialize(join_skewed(members, mixed_buckets, "bucket", "count"))


def _build_cross_group_pairs(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair members outside the main group with their bucket's other groups, one tile per task."""
    num_tiles = ceil(col("count") / _TILE_MEMBERS)
    minority_members = members.filter(col("group") != col("main"))
    minority_members = minority_members.withColumn(
        "tile", explode(sequence(lit(0), num_tiles - 1))
    ).alias("a")
    all_members = members.withColumn("tile", pmod(xxhash64("node"), num_tiles)).alias(
        "b"
    )
    is_canonical_pair = (col("b.group") == col("b.main")) | (
        col("a.group") < col("b.group")
    )
    return (
        minority_members.join(all_members, ["bucket", "tile"])
        .filter(similarity.may_link(col("a.hint"), col("b.hint")) & is_canonical_pair)
        .select("a.node", "b.node")
    )


def _build_tile_pairs(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Split each `bucket` into tiles of bounded size and return the tile pairs to compare as `tiles`.
    Each tile outside the main group gets one row with every other tile and one row by itself.

    A tile lists its `members` by `group`. Each has its `text` and its lower bucket keys as `earlier`.
    """
    buckets = members.groupBy("node", "hint").agg(
        sort_array(collect_list("bucket")).alias("buckets")
    )
    nodes = materialize(
        buckets.join(similarity.texts_of(buckets).hint("merge"), "node")
    )
    tile_fraction = least(
        greatest(octet_length("text") / _TILE_BYTES, lit(1 / _TILE_MEMBERS)), lit(1)
    )
    members = members.join(
        nodes.withColumn("share", tile_fraction).hint("merge"), ["node", "hint"]
    )

    is_minority = col("group") != col("main")
    minority_tiles = col("stray_tiles")
    main_tiles = col("main_tiles")
    bucket_sizes = materialize(
        members.groupBy("bucket", "count").agg(
            ceil(F.sum(when(is_minority, col("share")))).alias("stray_tiles"),
            ceil(F.sum(when(~is_minority, col("share")))).alias("main_tiles"),
            F.sum("share").alias("filled"),
        )
    )
    (num_shuffled_tiles,) = bucket_sizes.select(
        ceil(F.sum(minority_tiles * col("filled")))
    ).first()
    num_partitions = max(
        task_count(members.sparkSession), (num_shuffled_tiles or 0) // _TILES_PER_TASK
    )

    node_hash = xxhash64("node")
    tile = when(is_minority, pmod(node_hash, minority_tiles)).otherwise(
        minority_tiles + pmod(node_hash, main_tiles)
    )
    earlier_buckets = F.slice(
        "buckets", 1, array_position("buckets", col("bucket")).cast("int") - 1
    )
    tiles = (
        join_skewed(members.drop("count"), bucket_sizes, "bucket", "count")
        .select(
            "bucket",
            tile.alias("tile"),
            when(is_minority, minority_tiles + main_tiles)
            .otherwise(minority_tiles)
            .alias("partners"),
            "group",
            struct("node", "hint", "text", earlier_buckets.alias("earlier")).alias(
                "member"
            ),
        )
        .repartition(num_partitions, "bucket", "tile")
        .groupBy("bucket", "tile", "partners", "group")
        .agg(collect_list("member").alias("members"))
        .groupBy("bucket", "tile", "partners")
        .agg(collect_list(struct("group", "members")).alias("groups"))
    )
    return (
        tiles.withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .repartition(num_partitions, "bucket", "low", "high")
        .groupBy("bucket", "low", "high")
        .agg(collect_list("groups").alias("tiles"))
        # Members are assigned to tiles by hash, so a partner tile can be empty.
        .filter((size("tiles") == 2) | (col("low") == col("high")))
    )


def _find_cross_group_edges(
    tile_pairs: DataFrame, similarity: ColumnSimilarity
) -> DataFrame:
    """Return one edge (`a`, `b`) per pair of groups with matching members in each `tile_pairs` row.

    The comparison of two groups short-circuits on the first match, and members that share several
    buckets are compared only in the one with the lowest key. Member pairs are never stored or shuffled.
    """
    left = get("tiles", 0)
    right = element_at("tiles", -1)
    has_two_tiles = size("tiles") == 2

    def is_linked(a: Column, b: Column) -> Column:
        is_candidate = ~arrays_overlap(
            a["earlier"], b["earlier"]
        ) & similarity.may_link(a["hint"], b["hint"])
        return when(is_candidate, similarity.is_linked(a["text"], b["text"])).otherwise(
            False
        )

    def find_group_edges(group: Column) -> Column:
        def has_match(other: Column) -> Column:
            should_compare = when(
                has_two_tiles, group["group"] != other["group"]
            ).otherwise(group["group"] < other["group"])
            any_match = exists(
                group["members"],
                lambda a: exists(other["members"], lambda b: is_linked(a, b)),
            )
            return when(should_compare, any_match).otherwise(False)

        def build_edge(other: Column) -> Column:
            return struct(
                group["members"][0]["node"].alias("a"),
                other["members"][0]["node"].alias("b"),
            )

        return transform(F.filter(right, has_match), build_edge)

    # With a non-outer generator, the optimizer adds an emptiness filter that repeats each row's search.
    edges = tile_pairs.select(inline_outer(flatten(transform(left, find_group_edges))))
    return edges.filter(col("a").isNotNull())
