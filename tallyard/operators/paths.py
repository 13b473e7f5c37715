"""Shortest paths in a directed graph of any depth, which may contain cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyard.functions.logic import all_not_null
from tallyard.operators.joins import skew_join, union_all
from tallyard.sources.scratch import materialize_with_metrics, release

# Maximum out-degree of a node that pointer jumping may skip. Skipping a hub would produce the cross product of its
# predecessors and successors.
_MAX_JUMP_WIDTH = 4


def shortest_paths(links: DataFrame, ends: DataFrame) -> DataFrame:
    """Return each node's reachable targets with the minimum depth to each.

    ``links`` (``node``, ``next``) holds the edges, each of which adds 1 to the depth. ``ends`` (``node``, ``target``,
    ``depth``) holds the initially known targets, and the result has the same columns.

    Uses pointer jumping: in each iteration a node inherits its successors' targets, and its edges are extended to
    their successors. Edges thus double in length, and a chain of n edges is resolved in about log2(n) iterations.
    """
    state = union_all(
        [
            links.select("node", "next", lit(1).alias("depth")),
            ends.select("node", "target", "depth"),
        ]
    )
    progress, previous_state = None, state
    while True:
        grouped_paths = state.filter(~col("node").eqNullSafe(col("next"))).groupBy(
            "node", "next", "target"
        )
        state, metrics = materialize_with_metrics(
            grouped_paths.agg(F.min("depth").alias("depth")),
            links=count("next"),
            found=count("target"),
            total_depth=F.sum(when(all_not_null("target"), col("depth"))),
        )
        release(previous_state)
        previous_progress = progress
        progress = (metrics["found"], metrics["total_depth"])
        if (
            metrics["links"] == 0
            or metrics["found"] == 0
            or progress == previous_progress
        ):
            return state.filter(all_not_null("target")).select(
                "node", "target", "depth"
            )
        state, previous_state = _follow_links(state), state


def _follow_links(state: DataFrame) -> DataFrame:
    resolved = state.filter(all_not_null("target"))
    links = state.filter(all_not_null("next"))
    hubs = (
        links.groupBy("node")
        .count()
        .filter(col("count") > _MAX_JUMP_WIDTH)
        .select("node")
    )
    hub_self_loops = hubs.withColumns({"next": col("node"), "depth": lit(0)})
    outgoing = union_all(
        [resolved, skew_join(links, hubs, "node", "anti"), hub_self_loops]
    )
    incoming = links.select(
        col("node").alias("start"),
        col("next").alias("node"),
        col("depth").alias("so_far"),
    )
    extended = skew_join(incoming, outgoing, "node").select(
        col("start").alias("node"),
        "next",
        "target",
        (col("so_far") + col("depth")).alias("depth"),
    )
    return resolved.unionByName(extended)
