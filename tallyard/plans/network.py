"""Graph and set analysis of suppliers, parts and projects: connected components, centrality and supplier similarity.

A supplier's part set is the set of parts that it ships to any project.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, sort_array, when

from tallyard.functions.logic import all_not_null
from tallyard.model.tables import SHIPMENTS, SUPPLIERS
from tallyard.operators.components import connected_components
from tallyard.operators.cover import find_minimal_cover
from tallyard.operators.itemsets import find_frequent_itemsets
from tallyard.operators.joins import semi_join, find_shared_items, skew_join
from tallyard.operators.pagerank import bipartite_pagerank
from tallyard.operators.set_joins import containment_join, similarity_join
from tallyard.sources.dataset import Dataset
from tallyard.sources.scratch import materialize


def supply_network_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the supplier-project graph, so each can be moved or archived independently."""
    supplier_projects_df = _materialize_distinct(
        Dataset(spark, data_dir)[SHIPMENTS], "sno", "jno"
    )
    # Represent each project by one of its suppliers to reduce the graph to supplier nodes only.
    representatives_df = materialize(
        supplier_projects_df.groupBy("jno").agg(F.min("sno").alias("node"))
    )
    edges_df = (
        skew_join(supplier_projects_df, representatives_df, "jno")
        .select("sno", "node")
        .toDF("a", "b")
    )
    suppliers_df = materialize(
        connected_components(
            supplier_projects_df.select(col("sno").alias("node")).distinct(), edges_df
        )
    )
    projects_df = skew_join(representatives_df, suppliers_df, "node").select(
        lit("project"), "jno", "component"
    )
    members_df = suppliers_df.select(
        lit("supplier").alias("kind"), "node", "component"
    ).union(projects_df)
    components_df = members_df.groupBy("component").agg(
        F.min(when(col("kind") == "supplier", col("node"))).alias("group_sno"),
        count("*").alias("group_size"),
    )
    return skew_join(members_df, components_df, "component").drop("component")


def supplier_importance(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Compute each supplier's PageRank in the supplier-project graph, to within a relative tolerance."""
    scores_df = bipartite_pagerank(
        Dataset(spark, data_dir)[SHIPMENTS], "sno", "jno", tolerance=tolerance
    )
    return scores_df.withColumnRenamed("degree", "projects")


def supplier_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each project, select a subset of its suppliers whose part sets cover all its parts, with none redundant."""
    shipments_df = Dataset(spark, data_dir)[SHIPMENTS].filter(
        all_not_null("sno", "pno", "jno")
    )
    project_suppliers_df, project_parts_df, supplier_parts_df = (
        _materialize_distinct(shipments_df, *pair)
        for pair in (("jno", "sno"), ("jno", "pno"), ("sno", "pno"))
    )
    cover_df = find_minimal_cover(
        find_shared_items(
            project_suppliers_df, project_parts_df, supplier_parts_df, "jno", "sno"
        ),
        "jno",
        "sno",
        "pno",
    )
    supplier_lists_df = cover_df.groupBy("jno").agg(
        sort_array(collect_list("sno")).alias("chosen"),
        count("*").alias("chosen_count"),
    )
    part_counts_df = project_parts_df.groupBy("jno").agg(count("*").alias("part_count"))
    supplier_counts_df = project_suppliers_df.groupBy("jno").agg(
        count("*").alias("supplier_count")
    )
    return part_counts_df.join(supplier_counts_df, "jno").join(supplier_lists_df, "jno")


def supplier_project_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each known supplier, return the projects that use every part in the supplier's part set."""
    dataset = Dataset(spark, data_dir)
    matched_shipments_df = semi_join(dataset[SHIPMENTS], dataset[SUPPLIERS], "sno")
    return containment_join(
        matched_shipments_df, dataset[SHIPMENTS], "sno", "jno", "pno"
    ).withColumnRenamed("size", "required")


def similar_suppliers(
    spark: SparkSession, data_dir: str, threshold: float = 0.6
) -> DataFrame:
    """Find interchangeable suppliers: pairs whose part sets have a Jaccard similarity of at least ``threshold``."""
    pairs_df = similarity_join(
        Dataset(spark, data_dir)[SHIPMENTS], "sno", "pno", threshold
    )
    return pairs_df.toDF("sno_a", "sno_b", "shared_parts", "similarity")


def frequent_part_sets(
    spark: SparkSession, data_dir: str, min_share: float = 0.01, min_projects: int = 5
) -> DataFrame:
    """Return the pairs and triples of parts that projects frequently use together."""
    itemsets_df = find_frequent_itemsets(
        Dataset(spark, data_dir)[SHIPMENTS], "jno", "pno", min_share, min_projects
    )
    return itemsets_df.toDF("pno_a", "pno_b", "pno_c", "projects", "support")


def _materialize_distinct(shipments_df: DataFrame, *columns: str) -> DataFrame:
    return materialize(
        shipments_df.filter(all_not_null(*columns)).select(*columns).distinct()
    )
