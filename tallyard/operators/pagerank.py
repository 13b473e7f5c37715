"""PageRank on an undirected bipartite graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyard.functions.logic import all_not_null
from tallyard.operators.joins import skew_join
from tallyard.sources.scratch import materialize, materialize_with_metrics, release

# With a smaller tolerance, floating-point error in a high-degree node's sum could prevent convergence.
_MIN_TOLERANCE = 1e-8


def bipartite_pagerank(
    pairs: DataFrame,
    left: str,
    right: str,
    damping: float = 0.85,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return the ``degree`` and ``score`` of each ``left`` node. Scores average 1 across both sides.

    Each iteration propagates the scores to the right side and back, computing ``x -> base + M x`` with a non-negative
    M. Iteration stops once this changes no score by more than ``tolerance`` times its ``base``, at which point every
    score is within that relative tolerance of the exact solution. The eigenvalues of M lie in [0, damping**2], which
    gives the optimal step size and momentum (Polyak, 1964) and needs a third as many iterations as the plain method.
    """
    if not 0 <= damping < 1 or tolerance < _MIN_TOLERANCE:
        raise ValueError(
            f"damping must lie in [0, 1) and tolerance must be at least {_MIN_TOLERANCE}"
        )
    edges = materialize(
        pairs.filter(all_not_null(left, right)).select(left, right).distinct()
    )
    reset_prob = 1 - damping
    sqrt_gap = math.sqrt(1 - damping**2)
    step_size = 4 / (1 + sqrt_gap) ** 2
    momentum = ((1 - sqrt_gap) / (1 + sqrt_gap)) ** 2

    right_contribs = edges.groupBy(right).agg((reset_prob / count("*")).alias("share"))
    nodes = (
        skew_join(edges, right_contribs, right)
        .groupBy(left)
        .agg(
            count("*").alias("degree"),
            (reset_prob + damping * F.sum("share")).alias("base"),
        )
    )
    initial_score = col("base") / (1 - damping**2)
    state = checkpoint = materialize(
        nodes.withColumns({"score": initial_score, "earlier": initial_score})
    )

    score = col("score")
    residual = col("swept") - col("score")
    while True:
        left_to_right = skew_join(
            edges, state.select(left, (score / col("degree")).alias("share")), left
        )
        right_contribs = left_to_right.groupBy(right).agg(
            ((reset_prob + damping * F.sum("share")) / count("*")).alias("share")
        )
        right_to_left = skew_join(edges, right_contribs, right)
        propagated = right_to_left.groupBy(left).agg(
            (reset_prob + damping * F.sum("share")).alias("swept")
        )
        state, metrics = materialize_with_metrics(
            state.join(propagated, left), error=F.max(F.abs(residual) / col("base"))
        )
        release(checkpoint)
        checkpoint = state
        if (metrics["error"] or 0) <= tolerance:
            release(edges)
            return state.select(left, "degree", col("swept").alias("score"))
        next_score = score + step_size * residual + momentum * (score - col("earlier"))
        state = state.withColumns({"score": next_score, "earlier": score}).drop("swept")
