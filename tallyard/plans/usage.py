"""Usage jobs: the supplier directory, the part catalog, and project shipments by part and supplier city.

Master tables are deduplicated by key, keeping the first row to arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, lit

from tallyard.functions.logic import columns_equal, all_not_null
from tallyard.model.tables import MASTER_TABLES, PARTS, PROJECTS, SHIPMENTS, SUPPLIERS
from tallyard.operators.joins import anti_join, semi_join
from tallyard.sources.dataset import Dataset
from tallyard.sources.warehouse import Warehouse
from tallyard.supply import defaults, questions


def usage_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    supplier: str = defaults.SUPPLIER,
    project: str = defaults.OTHER_PROJECT,
    source_city: str = defaults.SHANGHAI,
    avoided_city: str = defaults.TIANJIN,
) -> DataFrame:
    """Run the seven usage queries and write the results partitioned by ``question``.

    The queries are: (1) the supplier directory, (2) the part catalog, (3) the project of each shipment from
    ``supplier``, (4) quantities by part name for ``project``, (5) parts shipped from ``source_city``, (6) projects
    supplied from ``source_city``, and (7) projects never supplied from ``avoided_city``.
    """
    data = Dataset(spark, data_dir)
    results_df = questions.usage_answers(
        *map(data.master, MASTER_TABLES),
        data[SHIPMENTS],
        supplier,
        project,
        source_city,
        avoided_city,
    )
    return Warehouse(spark, out_dir).write(
        "usage_answers", results_df, partition_by=["question"]
    )


def supplier_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and city of every supplier."""
    return Dataset(spark, data_dir).master(SUPPLIERS).select("sname", "city")


def part_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, color and weight of every part."""
    return Dataset(spark, data_dir).master(PARTS).select("pname", "color", "weight")


def projects_of_supplier(
    spark: SparkSession, data_dir: str, supplier: str = defaults.SUPPLIER
) -> DataFrame:
    """Return the project key of each of a supplier's shipments, keeping duplicates."""
    return (
        Dataset(spark, data_dir)[SHIPMENTS]
        .filter(columns_equal(sno=supplier))
        .select("jno")
    )


def project_quantity_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quantities by project and part name, combining parts that share a name."""
    data = Dataset(spark, data_dir)
    return questions.sum_quantities_by_part_name(data[SHIPMENTS], data.master(PARTS))


def parts_from_city(
    spark: SparkSession, data_dir: str, city: str = defaults.SHANGHAI
) -> DataFrame:
    """Return the distinct parts shipped by suppliers in a city."""
    return questions.distinct_values(
        _get_shipments_from_city(Dataset(spark, data_dir), city), "pno"
    )


def project_names_using_city(
    spark: SparkSession, data_dir: str, city: str = defaults.SHANGHAI
) -> DataFrame:
    """Return the name of each project supplied from a city. Projects that share a name are not deduplicated."""
    data = Dataset(spark, data_dir)
    return semi_join(
        data.master(PROJECTS), _get_shipments_from_city(data, city), "jno"
    ).select("jname")


def projects_avoiding_city(
    spark: SparkSession, data_dir: str, city: str = defaults.TIANJIN
) -> DataFrame:
    """Return the projects never supplied from a city. Projects with no shipments are flagged as ``idle``."""
    data = Dataset(spark, data_dir)
    supplied_df = data[SHIPMENTS].select("jno", lit(False).alias("idle"))
    projects_df = data[PROJECTS].select("jno", lit(True).alias("idle"))
    candidates_df = (
        supplied_df.union(projects_df)
        .filter(all_not_null("jno"))
        .groupBy("jno")
        .agg(bool_and("idle").alias("idle"))
    )
    return anti_join(candidates_df, _get_shipments_from_city(data, city), "jno")


def _get_shipments_from_city(data: Dataset, city: str) -> DataFrame:
    return questions.from_city(data[SHIPMENTS], data.master(SUPPLIERS), city)
