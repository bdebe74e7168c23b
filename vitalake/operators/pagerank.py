"""PageRank of a weighted graph of any size, with a bound on every score's relative error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.operators.lookup import lookup_join
from vitalake.operators.reshape import aggregate_by
from vitalake.storage.workspace import checkpointed, stored_meanwhile

_STEPS_PER_CHECKPOINT = 8


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from materialized (src, dst, weight) edges.

    Every node starts with a residual of 1. In each iteration it propagates a damped share of the
    rank it just received. A node's score is proportional to its accumulated rank. Dangling nodes
    need no special handling: redistributing their rank uniformly would scale all scores equally.

    The remaining error is at most the largest residual (`moving`) times the final result, because
    a residual of 1 at every node produces that result. Each score's relative error is therefore
    within `tolerance`.

    Iterations force a shuffle join. Otherwise Spark would broadcast whichever side is small,
    repeatedly sending the edges or the scores through the driver.
    """
    with stored_meanwhile(
        _compute_transition_weights(edges.toDF("sender", "node", "weight"), damping)
    ) as transitions:
        state = transitions.filter("share = 0").selectExpr(
            "node", "1D AS moving", "0D AS settled"
        )
        while not state.filter(f"moving > {tolerance}D").isEmpty():
            for _ in range(_STEPS_PER_CHECKPOINT):
                source_state = state.withColumnRenamed("node", "sender").hint(
                    "shuffle_hash"
                )
                state = aggregate_by(
                    transitions.join(source_state, "sender"),
                    ["node"],
                    settled="sum(if(share = 0, settled + moving, 0))",
                    moving="sum(moving * share)",
                )
            state = checkpointed(state)
        raw_scores = checkpointed(state.selectExpr("node", "settled + moving AS score"))
    return raw_scores.withColumn(
        "score", F.col("score") / raw_scores.agg(F.sum("score")).scalar()
    )


def _compute_transition_weights(edges: DataFrame, damping: float) -> DataFrame:
    """Normalize and damp edge weights, adding zero-weight self-loops to keep all nodes in state."""
    edges = edges.filter("weight > 0")
    out_weights = checkpointed(aggregate_by(edges, ["sender"], total="sum(weight)"))
    transitions = lookup_join(edges, out_weights, ["sender"]).selectExpr(
        "sender", "node", f"{damping}D * weight / total AS share"
    )
    nodes = edges.selectExpr("explode(array(sender, node)) AS node").distinct()
    return transitions.union(nodes.selectExpr("node", "node", "0D"))
