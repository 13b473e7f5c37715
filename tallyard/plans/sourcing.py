"""Sourcing jobs: a project's suppliers, projects that avoid a source, and projects that use all of a supplier's parts.

Master tables are deduplicated by key, keeping the first row to arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, explode, lit

from tallyard.functions.logic import columns_equal
from tallyard.model.tables import PARTS, PROJECTS, SHIPMENTS, SUPPLIERS
from tallyard.operators.division import (
    coverage,
    divide,
    find_entities_with_all,
    find_missing_items,
)
from tallyard.operators.joins import passes_not_in, semi_join, skew_join, union_all
from tallyard.sources.dataset import Dataset
from tallyard.sources.scratch import materialize, scratch_scope
from tallyard.sources.warehouse import Warehouse
from tallyard.supply import defaults, questions


def sourcing_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    project: str = defaults.PROJECT,
    part: str = defaults.PART,
    other_part: str = defaults.OTHER_PART,
    supplier: str = defaults.SUPPLIER,
    city: str = defaults.TIANJIN,
    color: str = defaults.RED,
) -> DataFrame:
    """Run all sourcing queries and write the results partitioned by ``question``."""
    data = Dataset(spark, data_dir)
    tables = data.master(SUPPLIERS), data.master(PARTS), data[SHIPMENTS]
    with scratch_scope(spark):
        results_df = questions.sourcing_answers(
            *tables, project, part, other_part, supplier, city, color
        )
        return Warehouse(spark, out_dir).write(
            "sourcing_answers", results_df, partition_by=["question"]
        )


def suppliers_for_project(
    spark: SparkSession, data_dir: str, project: str = defaults.PROJECT
) -> DataFrame:
    """Return the suppliers that ship to a project."""
    return questions.project_suppliers(Dataset(spark, data_dir)[SHIPMENTS], project)


def suppliers_for_project_part(
    spark: SparkSession,
    data_dir: str,
    project: str = defaults.PROJECT,
    part: str = defaults.PART,
) -> DataFrame:
    """Return the suppliers that ship a given part to a project."""
    return questions.project_suppliers(
        Dataset(spark, data_dir)[SHIPMENTS].filter(columns_equal(pno=part)), project
    )


def suppliers_for_project_color(
    spark: SparkSession,
    data_dir: str,
    project: str = defaults.PROJECT,
    color: str = defaults.RED,
) -> DataFrame:
    """Return the suppliers that ship parts of a given color to a project."""
    data = Dataset(spark, data_dir)
    return questions.project_suppliers(
        questions.of_color(data[SHIPMENTS], data.master(PARTS), color), project
    )


def city_color_shipments(
    spark: SparkSession,
    data_dir: str,
    city: str = defaults.TIANJIN,
    color: str = defaults.RED,
) -> DataFrame:
    """Return shipments of parts of a given color from suppliers in a given city, e.g. for a recall.

    Uses two semi joins, which give the same rows as matching on supplier-part pairs but avoid the cross join.
    """
    data = Dataset(spark, data_dir)
    city_shipments_df = questions.from_city(
        data[SHIPMENTS], data.master(SUPPLIERS), city
    )
    return questions.of_color(city_shipments_df, data.master(PARTS), color)


def projects_avoiding_city_color(
    spark: SparkSession,
    data_dir: str,
    city: str = defaults.TIANJIN,
    color: str = defaults.RED,
    include_idle: bool = False,
) -> DataFrame:
    """Return projects that have shipments, but none matching both the supplier city and the part color.

    ``include_idle`` also includes projects with no shipments.
    """
    data = Dataset(spark, data_dir)
    candidates_df = (
        union_all([data[SHIPMENTS], data[PROJECTS]])
        if include_idle
        else data[SHIPMENTS]
    )
    return questions.find_projects_without_shipments(
        candidates_df, city_color_shipments(spark, data_dir, city, color)
    )


def parts_of_supplier(
    spark: SparkSession, data_dir: str, supplier: str = defaults.SUPPLIER
) -> DataFrame:
    """Return the distinct parts that a supplier ships."""
    return questions.supplier_parts(Dataset(spark, data_dir)[SHIPMENTS], supplier)


def projects_using_both(
    spark: SparkSession,
    data_dir: str,
    part: str = defaults.PART,
    other_part: str = defaults.OTHER_PART,
) -> DataFrame:
    """Return the projects that received both ``part`` and ``other_part``."""
    return find_entities_with_all(
        Dataset(spark, data_dir)[SHIPMENTS], "jno", "pno", [part, other_part]
    )


def projects_covering_supplier(
    spark: SparkSession, data_dir: str, supplier: str = defaults.SUPPLIER
) -> DataFrame:
    """Return the projects that use every part a supplier ships, regardless of who delivered it (relational division).

    If the supplier ships no parts, every project with shipments qualifies.
    """
    shipments_df = Dataset(spark, data_dir)[SHIPMENTS]
    return divide(
        shipments_df, questions.supplier_parts(shipments_df, supplier), "jno", "pno"
    )


def projects_covering_part_names(
    spark: SparkSession, data_dir: str, supplier: str = defaults.SUPPLIER
) -> DataFrame:
    """Return the projects that use every part a supplier ships, treating parts with the same name as equivalent."""
    data = Dataset(spark, data_dir)
    shipments_df = data[SHIPMENTS]
    part_names_df = data.master(PARTS).select("pno", "pname")
    required_df = semi_join(
        part_names_df, shipments_df.filter(columns_equal(sno=supplier)), "pno"
    )
    equivalents_df = materialize(semi_join(part_names_df, required_df, "pname"))
    return divide(
        skew_join(shipments_df, equivalents_df, "pno"),
        equivalents_df,
        "jno",
        "pname",
        universe=shipments_df,
    )


def coverage_count(
    spark: SparkSession, data_dir: str, supplier: str = defaults.SUPPLIER
) -> DataFrame:
    """Count how many of a supplier's parts each project with shipments uses, including zero counts."""
    shipments_df = Dataset(spark, data_dir)[SHIPMENTS]
    return coverage(
        shipments_df, questions.supplier_parts(shipments_df, supplier), "jno", "pno"
    )


def coverage_gaps(
    spark: SparkSession, data_dir: str, supplier: str = defaults.SUPPLIER
) -> DataFrame:
    """Return the supplier's parts that each project is missing, for projects that use at least one of them."""
    shipments_df = Dataset(spark, data_dir)[SHIPMENTS]
    return find_missing_items(
        shipments_df, questions.supplier_parts(shipments_df, supplier), "jno", "pno"
    )


def join_not_in(
    spark: SparkSession, data_dir: str, suppliers: Sequence[str] = ("S1", "S2", "S0")
) -> DataFrame:
    """Return the part master rows that each given supplier does not ship, using ``NOT EXISTS`` semantics.

    ``kept_by_not_in`` indicates whether ``NOT IN`` would also return the row. ``NOT IN`` drops rows with a null part
    key, and drops all rows if any of the supplier's shipments has a null part key. It keeps every row if the supplier
    has no shipments.
    """
    data = Dataset(spark, data_dir)
    suppliers = sorted(set(suppliers))
    shipped_df = materialize(
        data[SHIPMENTS]
        .filter(col("sno").isin(suppliers))
        .select("sno", "pno")
        .distinct()
    )
    candidates_df = data[PARTS].select(
        explode(lit(suppliers)).alias("sno"), "row_no", "pno"
    )
    unmatched_df = skew_join(candidates_df, shipped_df, ["sno", "pno"], "anti")
    null_flags_df = shipped_df.groupBy("sno").agg(
        bool_or(col("pno").isNull()).alias("has_null")
    )
    not_in_condition = passes_not_in(
        col("pno"),
        list_is_empty=col("has_null").isNull(),
        list_has_null=col("has_null"),
    )
    return skew_join(unmatched_df, null_flags_df, "sno", "left").select(
        "sno", "row_no", "pno", not_in_condition.alias("kept_by_not_in")
    )
