"""Connected components of a graph of any size and diameter.

Implements randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each pass maps every node to a leader, the best-ranked node in its neighbourhood,
and contracts the graph onto the leaders. Fresh random ranks shrink even a long chain by a constant
factor per pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from subtally.operators.joins import lookup_join, salted_lookup_join
from subtally.storage.scratch import pin

_EDGES_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `component` label for each `node` linked to another by the edges (`a`, `b`). Two
    nodes share a label if and only if they are connected.

    For star-shaped subgraphs, pass the centre as `a`: the first pass contracts every node into an
    `a` endpoint.
    """
    edges = pin(edges.filter(col("a") != col("b")).select("a", "b"))
    leaders_by_pass = []
    while (edge_count := edges.count()) or not leaders_by_pass:
        # Reduce the partition count as the graph shrinks with each pass.
        partition_count = edge_count // _EDGES_PER_TASK + 1
        edges = edges.coalesce(partition_count)
        leaders = pin(_select_leaders(edges, pass_no=len(leaders_by_pass))).coalesce(
            partition_count
        )
        leaders_by_pass.append(leaders)
        edges = _relabel_endpoint(_relabel_endpoint(edges, "a", leaders), "b", leaders)
        edges = pin(_normalize_edges(edges)).coalesce(partition_count)

    # Leader ids are reused as node ids in the next pass, so the label includes the pass number.
    labels = None
    for pass_no, leaders in reversed(list(enumerate(leaders_by_pass))):
        component = struct(lit(pass_no).alias("pass_no"), "leader")
        if labels is not None:
            leaders = salted_lookup_join(
                leaders, labels.withColumnRenamed("node", "leader"), ["leader"]
            )
            component = coalesce("component", component)
        labels = leaders.select("node", component.alias("component"))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = (least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _select_leaders(edges: DataFrame, pass_no: int) -> DataFrame:
    """Select a `leader` for each node. Each ranking is used for two passes: the first moves a
    star's best-ranked node to its centre, and the second contracts the star."""

    def rank(node: str) -> Column:
        return xxhash64(lit((pass_no + 1) // 2), node)

    prefers_a = rank("a") <= rank("b") if pass_no else lit(True)
    preferred_endpoint = when(prefers_a, col("a")).otherwise(col("b"))
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), preferred_endpoint.alias("leader")
        )
        .groupBy("node")
        .agg(min_by("leader", rank("leader")).alias("leader"))
    )


def _relabel_endpoint(edges: DataFrame, endpoint: str, leaders: DataFrame) -> DataFrame:
    joined = lookup_join(edges, leaders.withColumnRenamed("node", endpoint), [endpoint])
    return joined.drop(endpoint).withColumnRenamed("leader", endpoint)
