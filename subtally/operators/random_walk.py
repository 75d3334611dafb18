"""PageRank: the stationary distribution of a random walk over weighted edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, named_struct, when

from subtally.functions.measures import sum_or_zero
from subtally.operators.joins import lookup_join
from subtally.storage.scratch import pin

_STEPS_PER_CHECKPOINT = 6


def compute_pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from edges with `source`, `target` and `weight`.

    The walk follows an edge with probability `damping`. Otherwise, or at a dangling node, it jumps
    to a random node. Jumps pass through an auxiliary state, so each iteration is a single join and
    sum with no global total. Iteration stops once the L1 change between checkpoints is within
    `tolerance`.
    """
    nodes = pin(nodes.select("node"))
    node_count = nodes.count()
    transitions = pin(
        _build_transition_probabilities(nodes, edges, damping, node_count)
    )
    ranks = nodes.select(
        _state_struct("node").alias("state"), lit(1 / max(node_count, 1)).alias("share")
    )
    residual = node_count
    while residual > tolerance:
        negated_previous_ranks = ranks.select("state", -col("share"))
        for _ in range(_STEPS_PER_CHECKPOINT):
            ranks = (
                transitions.join(ranks, col("source").eqNullSafe(col("state")))
                .groupBy(col("target").alias("state"))
                .agg(F.sum(col("share") * col("chance")).alias("share"))
            )
        ranks = pin(ranks)
        deltas = (
            ranks.union(negated_previous_ranks)
            .groupBy("state")
            .agg(F.abs(F.sum("share")).alias("change"))
        )
        (residual,) = deltas.agg(sum_or_zero("change")).first()

    node_ranks = ranks.filter(~col("state.is_jump"))
    score = col("share") / node_ranks.agg(F.sum("share")).scalar()
    return node_ranks.select("state.node", score.alias("score"))


def _build_transition_probabilities(
    nodes: DataFrame, edges: DataFrame, damping: float, node_count: int
) -> DataFrame:
    """Build the state transition probabilities. A self-loop on the jump state prevents oscillation."""
    null_node = lit(None).cast(nodes.schema["node"].dataType)
    jump_state = _state_struct(null_node, is_jump=True)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    edge_transitions = lookup_join(edges, out_weights, ["source"]).select(
        _state_struct("source"),
        _state_struct("target"),
        damping * col("weight") / col("leaving"),
    )
    to_jump = nodes.join(out_weights, col("node") == col("source"), "left").select(
        _state_struct("node"),
        jump_state,
        when(col("leaving").isNull(), 1.0).otherwise(1 - damping),
    )
    from_jump = nodes.select(
        jump_state, _state_struct("node"), lit(damping / max(node_count, 1))
    )
    self_loop = nodes.limit(1).select(jump_state, jump_state, lit(1 - damping))
    return (
        edge_transitions.union(to_jump)
        .union(from_jump)
        .union(self_loop)
        .toDF("source", "target", "chance")
    )


def _state_struct(node: str | Column, is_jump: bool = False) -> Column:
    return named_struct(lit("is_jump"), lit(is_jump), lit("node"), node)
