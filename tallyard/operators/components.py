"""Connected components by iterative graph contraction.

The algorithm follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): merge nodes
into neighbours chosen by a reseeded hash, then repeat on the contracted graph. The number of iterations is
logarithmic in a component's size, regardless of its diameter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyard.operators.joins import skew_join
from tallyard.sources.scratch import materialize, materialize_with_count, release


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by one of its member nodes.

    ``edges`` is undirected and has columns ``a`` and ``b``. An isolated node forms its own component.
    """
    merge_maps = []
    edges, edge_count = materialize_with_count(_normalize_edges(edges))
    while edge_count:
        merge_map = materialize(_choose_merges(edges, seed=len(merge_maps)))
        merge_maps.append(merge_map)
        previous_edges = edges
        for endpoint in ("a", "b"):
            edges = (
                skew_join(edges, merge_map.toDF(endpoint, "_into"), endpoint)
                .withColumn(endpoint, col("_into"))
                .drop("_into")
            )
        edges, edge_count = materialize_with_count(_normalize_edges(edges))
        release(previous_edges)

    # Later mappings are much smaller than earlier ones, so compose them in reverse order.
    mappings = [nodes.withColumn("component", col("node")), *merge_maps]
    labels_df = mappings.pop()
    for mapping in reversed(mappings):
        labels_df = skew_join(
            mapping, labels_df.toDF("component", "_into"), "component", "left"
        )
        labels_df = labels_df.withColumn(
            "component", coalesce("_into", "component")
        ).drop("_into")
    return labels_df


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its minimum-hash neighbour or that node's own minimum-hash neighbour, whichever hashes lower."""

    def seeded_hash(column: str) -> Column:
        return xxhash64(lit(seed), column)

    neighbours = edges.union(edges.select("b", "a")).toDF("node", "pick")
    min_neighbours = neighbours.groupBy("node").agg(
        min_by("pick", seeded_hash("pick")).alias("pick")
    )
    two_hop_paths = skew_join(
        min_neighbours, min_neighbours.toDF("pick", "second"), "pick"
    )
    merge_target = when(
        seeded_hash("pick") <= seeded_hash("second"), col("pick")
    ).otherwise(col("second"))
    return two_hop_paths.select("node", merge_target.alias("component"))
