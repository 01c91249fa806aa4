"""Weighted PageRank, iterated until every score is within a guaranteed error bound.

With uniform teleportation, PageRank is proportional to the solution of ``x = 1 + M x``, where M holds
each edge's fraction of its source's outgoing weight, multiplied by the damping factor. If an iteration
changes no entry by more than e, then every entry has a relative error of at most e.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.operators.lookup import LookupJoin
from ordersieve.plans.reuse import reused
from ordersieve.plans.sizing import estimate_partition_count
from ordersieve.sources.workspace import pin, stage

STEPS_PER_CHECKPOINT = 5


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to within the relative ``tolerance``. Scores sum to 1.

    ``nodes`` has one column of distinct ids; ``edges`` has ``source``, ``target`` and ``weight`` columns.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    # Add zero-weight self-loops so that nodes without incoming edges are retained in every iteration.
    (node_col,) = nodes.columns
    edges = stage(
        edges.select("source", "target", "weight").union(
            nodes.select(node_col, node_col, F.lit(0))
        ),
        "links",
    )
    scores = nodes.select(
        F.col(node_col).alias("source"),
        F.lit(0.0).alias("earlier"),
        F.lit(1.0).alias("score"),
    )
    lookup = LookupJoin.measure(edges, scores, "source")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    damped_weight = F.coalesce(F.try_divide("weight", "outgoing"), F.lit(0)) * damping
    transitions = lookup.join(edges, out_weights, "inner", "target").select(
        "source", "target", damped_weight.alias("share")
    )
    if lookup.broadcast:
        # If the scores fit in a broadcast, each node's in-degree is bounded too. It is then safe to
        # partition by target, which avoids a shuffle in each iteration.
        transitions = transitions.repartition(estimate_partition_count(edges), "target")
    with reused(transitions) as cached:
        return _iterate_until_converged(scores, cached, lookup, tolerance)


def _iterate_until_converged(
    scores: DataFrame, transitions: DataFrame, lookup: LookupJoin, tolerance: float
) -> DataFrame:
    """Iterate to convergence, updating two consecutive iterates together so their delta needs no extra join."""
    prev_score = F.col("earlier")
    score = F.col("score")
    update_aggs = [
        F.sum(F.col("share") * iterate) + 1 for iterate in (prev_score, score)
    ]
    convergence_aggs = [
        F.max(F.abs(score - prev_score)),
        F.avg(score - prev_score),
        F.sum(score),
    ]
    while True:
        for _ in range(STEPS_PER_CHECKPOINT):
            contributions = lookup.join(
                transitions, scores, "inner", spread_by="target"
            )
            scores = (
                contributions.groupBy("target")
                .agg(*update_aggs)
                .toDF("source", "earlier", "score")
            )
        scores = pin(scores)
        max_delta, mean_delta, total_score = scores.agg(*convergence_aggs).first()
        if total_score is None or max_delta <= tolerance / 2:
            return scores.select(
                F.col("source").alias("node"), (score / total_score).alias("score")
            )
        # The total score is the slowest component to converge, so correct it directly by rescaling.
        scale = 1 / (1 - mean_delta)
        scores = scores.withColumns(
            {"earlier": prev_score * scale, "score": (score - 1) * scale + 1}
        )
