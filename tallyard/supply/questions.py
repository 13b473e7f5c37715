"""Queries that answer the sourcing and usage questions.

``suppliers``, ``parts`` and ``projects`` must have one row per key, as they do after a load or from ``Dataset.master``.
``shipments`` may be raw: a null or unknown key matches nothing. String comparisons are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, count_if, lit, when

from tallyard.functions.logic import columns_equal, all_not_null
from tallyard.operators.division import find_entities_with_all, materialize_divisor
from tallyard.operators.joins import (
    anti_join,
    flag_matches,
    semi_join,
    skew_join,
    union_all,
)
from tallyard.sources.scratch import materialize
from tallyard.supply import defaults


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return df.filter(all_not_null(column)).select(column).distinct()


def from_city(shipments: DataFrame, suppliers: DataFrame, city: str) -> DataFrame:
    """Return the shipments whose supplier is in the given city."""
    return skew_join(
        shipments, suppliers.filter(columns_equal(city=city)), "sno", "semi"
    )


def of_color(shipments: DataFrame, parts: DataFrame, color: str) -> DataFrame:
    """Return the shipments whose part has the given color."""
    return skew_join(shipments, parts.filter(columns_equal(color=color)), "pno", "semi")


def filter_shipments_by_project_name(
    shipments: DataFrame, projects: DataFrame, project_name: str
) -> DataFrame:
    """Return the shipments to any project with the given name."""
    return skew_join(
        shipments, projects.filter(columns_equal(jname=project_name)), "jno", "semi"
    )


def project_suppliers(shipments: DataFrame, project: str) -> DataFrame:
    """Return the distinct suppliers that ship to the project."""
    return distinct_values(shipments.filter(columns_equal(jno=project)), "sno")


def supplier_parts(shipments: DataFrame, supplier: str) -> DataFrame:
    """Return the distinct parts that the supplier ships."""
    return distinct_values(shipments.filter(columns_equal(sno=supplier)), "pno")


def find_projects_without_shipments(
    candidates: DataFrame, excluded_shipments: DataFrame
) -> DataFrame:
    """Return the projects in ``candidates`` that have no row in ``excluded_shipments``."""
    return anti_join(distinct_values(candidates, "jno"), excluded_shipments, "jno")


def sum_quantities_by_part_name(shipments: DataFrame, parts: DataFrame) -> DataFrame:
    """Return ``total_qty`` per project and part name. Parts that share a name are summed together."""
    part_totals = (
        shipments.filter(all_not_null("jno"))
        .groupBy("jno", "pno")
        .agg(F.sum("qty").alias("qty"))
    )
    with_part_names = skew_join(part_totals, parts.select("pno", "pname"), "pno")
    return with_part_names.groupBy("jno", "pname").agg(F.sum("qty").alias("total_qty"))


def sourcing_answers(
    suppliers: DataFrame,
    parts: DataFrame,
    shipments: DataFrame,
    project: str = defaults.PROJECT,
    part: str = defaults.PART,
    other_part: str = defaults.OTHER_PART,
    supplier: str = defaults.SUPPLIER,
    city: str = defaults.TIANJIN,
    color: str = defaults.RED,
) -> DataFrame:
    """Return one row per sourcing ``question`` and distinct ``answer``."""
    # A single scan serves all the questions about a specific project, supplier or part.
    is_relevant = (
        columns_equal(jno=project)
        | columns_equal(sno=supplier)
        | col("pno").isin(part, other_part)
    )
    relevant_df = materialize(
        shipments.filter(is_relevant).select("sno", "pno", "jno").distinct()
    )
    # A second scan serves both questions that span all projects.
    required_parts, required_count = materialize_divisor(
        supplier_parts(relevant_df, supplier), "pno"
    )
    part_flags = union_all(
        [
            required_parts.withColumn("needed", col("pno")),
            parts.filter(columns_equal(color=color)),
        ]
    )
    part_flags = part_flags.groupBy("pno").agg(
        F.max("needed").alias("needed"),
        bool_or(all_not_null("color")).alias("of_color"),
    )
    flagged_df = flag_matches(
        shipments.filter(all_not_null("jno")),
        suppliers.filter(columns_equal(city=city)),
        "sno",
        "from_city",
    )
    excluded_count = count_if(col("from_city") & col("of_color")).alias("unwanted")
    per_project = skew_join(flagged_df, part_flags, "pno", "left").groupBy("jno")
    per_project = materialize(
        per_project.agg(excluded_count, count_distinct("needed").alias("matched"))
    )
    answers = {
        "project_suppliers": project_suppliers(relevant_df, project),
        "part_suppliers": project_suppliers(
            relevant_df.filter(columns_equal(pno=part)), project
        ),
        "color_suppliers": project_suppliers(
            of_color(relevant_df, parts, color), project
        ),
        "avoiding": per_project.filter(columns_equal(unwanted=0)).select("jno"),
        "supplier_parts": required_parts,
        "using_both": find_entities_with_all(
            relevant_df, "jno", "pno", [part, other_part]
        ),
        "covering": per_project.filter(columns_equal(matched=required_count)).select(
            "jno"
        ),
    }
    return union_all(
        df.toDF("answer").select(lit(question).alias("question"), "answer")
        for question, df in answers.items()
    )


def usage_answers(
    suppliers: DataFrame,
    parts: DataFrame,
    projects: DataFrame,
    shipments: DataFrame,
    supplier: str = defaults.SUPPLIER,
    project: str = defaults.OTHER_PROJECT,
    source_city: str = defaults.SHANGHAI,
    avoided_city: str = defaults.TIANJIN,
) -> DataFrame:
    """Return the answers to usage questions 1 to 7, each as a ``label`` with an optional ``detail`` and ``amount``."""
    # One scan serves the questions about a specific supplier or project, and another those about the two cities.
    relevant_df = materialize(
        shipments.filter(columns_equal(sno=supplier) | columns_equal(jno=project)).drop(
            "id"
        )
    )
    supplier_cities = suppliers.filter(
        col("city").isin(source_city, avoided_city)
    ).select("sno", "city")
    is_source_city = columns_equal(city=source_city)
    is_avoided_city = columns_equal(city=avoided_city)
    usage_df = skew_join(shipments, supplier_cities, "sno", "left").withColumn(
        "pno", when(is_source_city, col("pno"))
    )
    usage_df = (
        usage_df.unpivot("city", ["jno", "pno"], "kind", "label")
        .filter(all_not_null("label"))
        .groupBy("kind", "label")
    )
    usage_df = materialize(
        usage_df.agg(
            bool_or(is_source_city).alias("from_source"),
            count_if(is_avoided_city).alias("avoided"),
        )
    )
    supplied_projects = usage_df.filter(
        columns_equal(kind="jno", from_source=True)
    ).select(col("label").alias("jno"))
    answers = [
        suppliers.select("sname", "city").toDF("label", "detail"),
        parts.select("pname", "color", col("weight").cast("bigint")).toDF(
            "label", "detail", "amount"
        ),
        relevant_df.filter(columns_equal(sno=supplier)).select("jno").toDF("label"),
        sum_quantities_by_part_name(
            relevant_df.filter(columns_equal(jno=project)), parts
        )
        .drop("jno")
        .toDF("label", "amount"),
        usage_df.filter(columns_equal(kind="pno")).select("label"),
        semi_join(projects, supplied_projects, "jno").select("jname").toDF("label"),
        usage_df.filter(columns_equal(kind="jno", avoided=0)).select("label"),
    ]
    return union_all(
        df.select(lit(question).alias("question"), "*")
        for question, df in enumerate(answers, start=1)
    )
