"""PageRank with a bounded relative error.

Every node starts with a score of 1 and, in each iteration, propagates its damped residual (the score received in the
previous iteration) along its outgoing edges. A node's accumulated score is proportional to its PageRank: dangling
nodes would distribute their score uniformly, which only scales the result. Once no residual exceeds ``tolerance``,
no score is underestimated by more than that fraction, so the convergence criterion guarantees the error bound.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    size,
    when,
)

from citeflow.operators.joins import union_all
from citeflow.scratch import materialize_with_metric

_STEPS_PER_PASS = 4


def pagerank(
    graph: DataFrame, damping: float = 0.85, tolerance: float = 0.0009
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, normalized to a mean of 1.

    :param graph: a materialized adjacency list with one row per ``node``. All ``targets`` must also be nodes.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    scores = graph.select("node", lit(1.0).alias("received"), lit(1.0).alias("moving"))
    links = graph.filter(size("targets") > 0)
    partial_scores, max_residual = [], float("inf")
    while max_residual > tolerance:
        for _ in range(_STEPS_PER_PASS):
            scores = _propagate_scores(scores, links, damping)
        scores, max_residual = materialize_with_metric(scores, F.max("moving"))
        partial_scores.append(scores)
        # A node with zero residual will receive no further contributions, so drop it to shrink the next pass.
        scores = scores.filter(col("moving") > 0).withColumn("received", lit(0.0))
    totals = (
        union_all(partial_scores).groupBy("node").agg(F.sum("received").alias("total"))
    )
    return totals.select(
        "node", (col("total") / totals.agg(avg("total")).scalar()).alias("score")
    )


def _propagate_scores(scores: DataFrame, links: DataFrame, damping: float) -> DataFrame:
    # Position 0 is the node itself and carries its accumulated score, so each iteration reads ``scores`` only once.
    targets = coalesce(when(col("moving") > 0, col("targets")), array())
    contributions = scores.join(links, "node", "left").select(
        "received",
        (damping * col("moving") / size("targets")).alias("share"),
        posexplode(concat(array("node"), targets)).alias("place", "node"),
    )
    incoming = when(col("place") > 0, col("share"))
    return contributions.groupBy("node").agg(
        F.sum(incoming.otherwise(col("received"))).alias("received"),
        F.sum(incoming.otherwise(0.0)).alias("moving"),
    )
