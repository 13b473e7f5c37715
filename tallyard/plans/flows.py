"""Reports on shipment flows and single-supplier dependency.

Master tables are deduplicated by key, keeping the first row to arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, grouping, lit, when

from tallyard.functions.logic import all_not_null
from tallyard.functions.numbers import sum_or_zero
from tallyard.model.spec import TableSpec
from tallyard.model.tables import PARTS, PROJECTS, SHIPMENTS, SUPPLIERS
from tallyard.operators.joins import tiled_cross_join, semi_join, skew_join, union_all
from tallyard.operators.keys import top_n_per_key
from tallyard.session import limit_task_size
from tallyard.sources.dataset import Dataset
from tallyard.sources.scratch import materialize
from tallyard.sources.warehouse import Warehouse
from tallyard.supply.questions import distinct_values

_CITY_COLUMNS = {SUPPLIERS: "supplier_city", PROJECTS: "project_city"}


def shipment_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join shipments to their supplier, part and project, and write the denormalized table for analysis."""
    dataset = Dataset(spark, data_dir)
    denormalized = _join_master_tables(dataset, SUPPLIERS, PARTS, PROJECTS).select(
        "id",
        "sname",
        "supplier_city",
        "pname",
        "color",
        "jname",
        "project_city",
        "qty",
        (col("qty") * col("weight")).alias("total_weight"),
    )
    with limit_task_size(spark, dataset[SHIPMENTS].count()):
        return Warehouse(spark, out_dir).write("shipment_details", denormalized)


def city_color_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipment count and total quantity per supplier city and part color, zero-filling empty pairs."""
    dataset = Dataset(spark, data_dir)
    grid = tiled_cross_join(
        distinct_values(dataset.master(SUPPLIERS), "city"),
        distinct_values(dataset.master(PARTS), "color"),
    )
    totals = (
        _join_master_tables(dataset, SUPPLIERS, PARTS)
        .groupBy(col("supplier_city").alias("city"), "color")
        .agg(count("*").alias("shipments"), F.sum("qty").alias("total_qty"))
    )
    with limit_task_size(spark, dataset[SHIPMENTS].count()):
        totals = materialize(totals)
    return grid.join(totals, ["city", "color"], "left").fillna(
        0, ["shipments", "total_qty"]
    )


def city_flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up shipments by supplier and project city (``level`` 2), by supplier city (1) and as a grand total (0)."""
    dataset = Dataset(spark, data_dir)
    city_cols = ["supplier_city", "project_city"]
    per_part = (
        _join_master_tables(dataset, SUPPLIERS, PROJECTS)
        .groupBy(*city_cols, "pno")
        .agg(count("*").alias("shipments"), F.sum("qty").alias("qty"))
    )
    measures = [
        sum_or_zero("shipments").alias("shipments"),
        sum_or_zero("qty").alias("total_qty"),
        count_distinct("pno").alias("distinct_parts"),
    ]
    level = (2 - grouping("project_city")).alias("level")
    by_city = per_part.groupingSets([city_cols, city_cols[:1]], *city_cols).agg(
        level, *measures
    )
    # Compute the grand total separately, because a rollup omits it when the input is empty.
    grand_total = per_part.agg(lit(0).alias("level"), *measures)
    all_levels = union_all([by_city, grand_total]).select(
        "level", *city_cols, "shipments", "total_qty", "distinct_parts"
    )
    with limit_task_size(spark, dataset[SHIPMENTS].count()):
        return materialize(all_levels)


def projects_supplied_locally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projects whose shipments all come from known suppliers in the project's own city."""
    dataset = Dataset(spark, data_dir)
    project_suppliers = (
        dataset[SHIPMENTS].groupBy("jno", "sno").agg(count("*").alias("shipments"))
    )
    is_single_city = (count("city") == count("*")) & (F.min("city") == F.max("city"))
    origins = (
        skew_join(
            project_suppliers,
            dataset.master(SUPPLIERS).select("sno", "city"),
            "sno",
            "left",
        )
        .groupBy("jno")
        .agg(
            when(is_single_city, F.min("city")).alias("city"),
            F.sum("shipments").alias("shipments"),
            count("*").alias("suppliers"),
        )
    )
    return origins.join(dataset.master(PROJECTS), ["jno", "city"], "semi")


def top_suppliers_per_project(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return each project's ``top_n`` suppliers by quantity, with their ``share`` of the project's total."""
    valid_shipments = Dataset(spark, data_dir)[SHIPMENTS].filter(
        all_not_null("sno", "jno") & (col("qty") > 0)
    )
    supplier_totals = valid_shipments.groupBy("jno", "sno").agg(
        F.sum("qty").alias("total_qty")
    )
    top_suppliers = top_n_per_key(
        supplier_totals, "jno", top_n, desc("total_qty"), "sno"
    )
    project_totals = supplier_totals.groupBy("jno").agg(
        F.sum("total_qty").alias("project_qty")
    )
    share = col("total_qty") / col("project_qty")
    return top_suppliers.join(project_totals, "jno").select(
        "jno", "place", "sno", "total_qty", share.alias("share")
    )


def single_source_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known parts shipped by exactly one known supplier, with their project count and total quantity."""
    dataset = Dataset(spark, data_dir)
    matched_shipments = semi_join(dataset[SHIPMENTS], dataset[SUPPLIERS], "sno")
    sole_source_parts = materialize(
        semi_join(_find_sole_suppliers(matched_shipments, "pno"), dataset[PARTS], "pno")
    )
    sole_source_shipments = skew_join(
        dataset[SHIPMENTS], sole_source_parts, ["pno", "sno"], "semi"
    )
    return sole_source_shipments.groupBy("pno", "sno").agg(
        count_distinct("jno").alias("projects"), sum_or_zero("qty").alias("total_qty")
    )


def supplier_exit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of deleting each supplier and its shipments.

    ``sole_parts`` counts the parts with no other supplier, ``stranded_projects`` the projects that receive such a
    part from this supplier, and ``emptied_projects`` the projects with no other supplier.
    """
    shipments = Dataset(spark, data_dir)[SHIPMENTS].filter(all_not_null("sno"))
    project_suppliers = materialize(
        shipments.filter(all_not_null("jno")).select("sno", "jno").distinct()
    )
    sole_source_parts = materialize(_find_sole_suppliers(shipments, "pno"))
    sole_source_shipments = skew_join(
        shipments.filter(all_not_null("jno")),
        sole_source_parts.select("pno"),
        "pno",
        "semi",
    )
    metric_inputs = {
        "shipments": shipments,
        "projects": project_suppliers,
        "sole_parts": sole_source_parts,
        "stranded_projects": sole_source_shipments.select("sno", "jno").distinct(),
        "emptied_projects": _find_sole_suppliers(project_suppliers, "jno"),
    }
    tagged = union_all(
        df.select("sno", lit(True).alias(name)) for name, df in metric_inputs.items()
    )
    return tagged.groupBy("sno").agg(
        *(count(name).alias(name) for name in metric_inputs)
    )


def _join_master_tables(dataset: Dataset, *master_specs: TableSpec) -> DataFrame:
    """Inner join shipments to each of the given master tables."""
    joined = dataset[SHIPMENTS]
    for spec in master_specs:
        master = (
            dataset.master(spec)
            .drop(spec.row_id)
            .withColumnRenamed("city", _CITY_COLUMNS.get(spec, "city"))
        )
        joined = skew_join(joined, master, spec.key)
    return joined


def _find_sole_suppliers(shipments: DataFrame, key: str) -> DataFrame:
    """Return the parts or projects that have exactly one supplier, along with that supplier's ``sno``."""
    pairs = shipments.filter(all_not_null("sno", key)).select("sno", key).distinct()
    supplier_counts = pairs.groupBy(key).agg(
        F.min("sno").alias("sno"), count("*").alias("sources")
    )
    return supplier_counts.filter(col("sources") == 1).drop("sources")
