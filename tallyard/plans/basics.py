"""Basic queries, each demonstrating a single filter, projection, join, aggregation or expression.

They cover common lookups and show how each SQL construct is expressed in this library.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from tallyard.access.restricted_views import SALARY_STATISTICS
from tallyard.functions.logic import columns_equal
from tallyard.model.tables import (
    EMPLOYEES,
    PARTS,
    PROJECTS,
    SHIPMENT_FEED,
    SHIPMENTS,
    STUDENTS,
    SUPPLIERS,
)
from tallyard.operators.division import divide, find_entities_with_all
from tallyard.operators.joins import (
    anti_join,
    tiled_cross_join,
    not_in,
    semi_join,
    skew_join,
)
from tallyard.sources.dataset import Dataset
from tallyard.supply import defaults, feed
from tallyard.supply.questions import distinct_values, of_color


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full part master table using its declared schema."""
    return Dataset(spark, data_dir)[PARTS]


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the supplier and project of every shipment, keeping duplicates."""
    return Dataset(spark, data_dir)[SHIPMENTS].select("sno", "jno")


def filter_eq(
    spark: SparkSession, data_dir: str, project: str = defaults.PROJECT
) -> DataFrame:
    """Filter shipments by project."""
    return Dataset(spark, data_dir)[SHIPMENTS].filter(columns_equal(jno=project))


def filter_and(
    spark: SparkSession,
    data_dir: str,
    project: str = defaults.PROJECT,
    part: str = defaults.PART,
) -> DataFrame:
    """Filter shipments by both project and part."""
    return Dataset(spark, data_dir)[SHIPMENTS].filter(
        columns_equal(jno=project, pno=part)
    )


def derived_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and total quantity of each shipped part by joining two aliased subqueries."""
    dataset = Dataset(spark, data_dir)
    totals = (
        dataset[SHIPMENTS]
        .groupBy("pno")
        .agg(F.sum("qty").alias("total_qty"))
        .alias("totals")
    )
    names = dataset.master(PARTS).select("pno", "pname").alias("names")
    joined = totals.join(names, col("totals.pno") == col("names.pno"))
    return joined.select("names.pno", "names.pname", "totals.total_qty")


def filter_by_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suppliers with the maximum status, using a scalar subquery."""
    suppliers = Dataset(spark, data_dir).master(SUPPLIERS)
    max_status = suppliers.agg(F.max("status")).scalar()
    return suppliers.filter(col("status") == max_status).select(
        "sno", "sname", "status"
    )


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join shipments to the part master to add each part's name and color."""
    dataset = Dataset(spark, data_dir)
    return skew_join(dataset[SHIPMENTS], dataset.master(PARTS), "pno").select(
        "id", "pno", "pname", "color", "qty"
    )


def join_multiway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join shipments to suppliers and parts to add the supplier's city and the part's color."""
    dataset = Dataset(spark, data_dir)
    with_city = skew_join(
        dataset[SHIPMENTS], dataset.master(SUPPLIERS).select("sno", "city"), "sno"
    )
    return skew_join(with_city, dataset.master(PARTS), "pno").select(
        "id", "jno", "city", "color"
    )


def join_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join feed inserts to existing shipment counts on the composite key of supplier and part."""
    dataset = Dataset(spark, data_dir)
    prior_counts = (
        dataset[SHIPMENTS]
        .groupBy("sno", "pno")
        .agg(count("*").alias("earlier_shipments"))
    )
    return skew_join(
        feed.get_distinct_inserts(dataset[SHIPMENT_FEED], "sno", "pno"),
        prior_counts,
        ["sno", "pno"],
    )


def join_cross(
    spark: SparkSession, data_dir: str, city: str = defaults.TIANJIN
) -> DataFrame:
    """Cross join the suppliers in a city with the distinct part colors."""
    dataset = Dataset(spark, data_dir)
    suppliers = dataset.master(SUPPLIERS).filter(columns_equal(city=city)).select("sno")
    return tiled_cross_join(suppliers, distinct_values(dataset.master(PARTS), "color"))


def join_semi(
    spark: SparkSession, data_dir: str, color: str = defaults.RED
) -> DataFrame:
    """Return the shipments whose part has the given color."""
    dataset = Dataset(spark, data_dir)
    return of_color(dataset[SHIPMENTS], dataset.master(PARTS), color)


def join_semi_chain(
    spark: SparkSession, data_dir: str, color: str = defaults.RED
) -> DataFrame:
    """Return the number and name of each supplier that ships any part of the given color."""
    dataset = Dataset(spark, data_dir)
    matching_shipments = of_color(dataset[SHIPMENTS], dataset.master(PARTS), color)
    return semi_join(dataset.master(SUPPLIERS), matching_shipments, "sno").select(
        "sno", "sname"
    )


def join_semi_self(
    spark: SparkSession,
    data_dir: str,
    project: str = defaults.PROJECT,
    other_project: str = defaults.OTHER_PROJECT,
) -> DataFrame:
    """Return the suppliers that ship to both projects."""
    return find_entities_with_all(
        Dataset(spark, data_dir)[SHIPMENTS], "sno", "jno", [project, other_project]
    )


def join_not_exists(
    spark: SparkSession, data_dir: str, color: str = defaults.RED
) -> DataFrame:
    """Return the number and name of each supplier that never shipped a part of the given color."""
    dataset = Dataset(spark, data_dir)
    matching_shipments = of_color(dataset[SHIPMENTS], dataset.master(PARTS), color)
    return anti_join(dataset.master(SUPPLIERS), matching_shipments, "sno").select(
        "sno", "sname"
    )


def filter_not_in(
    spark: SparkSession, data_dir: str, city: str = defaults.TIANJIN
) -> DataFrame:
    """Return shipments whose supplier is ``NOT IN`` a city's suppliers. Unlike an anti join, this drops null keys."""
    dataset = Dataset(spark, data_dir)
    return not_in(
        dataset[SHIPMENTS],
        dataset.master(SUPPLIERS).filter(columns_equal(city=city)),
        "sno",
    )


def relational_division(
    spark: SparkSession, data_dir: str, supplier: str = defaults.SUPPLIER
) -> DataFrame:
    """Return the suppliers that ship every part the given supplier ships, including that supplier."""
    shipments = Dataset(spark, data_dir)[SHIPMENTS]
    return divide(
        shipments, shipments.filter(columns_equal(sno=supplier)), "sno", "pno"
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (part, project) pairs in shipments."""
    return Dataset(spark, data_dir)[SHIPMENTS].select("pno", "jno").distinct()


def group_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (project, supplier) pairs in shipments, using ``GROUP BY`` without an aggregate."""
    shipments = Dataset(spark, data_dir)[SHIPMENTS]
    return spark.sql(
        "SELECT jno, sno FROM {shipments} GROUP BY jno, sno", shipments=shipments
    )


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the shipped quantity per part."""
    return (
        Dataset(spark, data_dir)[SHIPMENTS]
        .groupBy("pno")
        .agg(F.sum("qty").alias("total_qty"))
    )


def count_rows(
    spark: SparkSession, data_dir: str, supplier: str = defaults.SUPPLIER
) -> DataFrame:
    """Return a single row with the total shipment count and the count for the given supplier."""
    return Dataset(spark, data_dir)[SHIPMENTS].agg(
        count("*").alias("shipments"),
        count_if(columns_equal(sno=supplier)).alias("of_supplier"),
    )


def group_avg_max_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average, maximum and minimum salary per department number."""
    return (
        Dataset(spark, data_dir)[EMPLOYEES]
        .groupBy("dno")
        .agg(*map(expr, SALARY_STATISTICS))
    )


def group_dependent_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's name and total quantity. Projects that share a name remain separate rows."""
    dataset = Dataset(spark, data_dir)
    totals = dataset[SHIPMENTS].groupBy("jno").agg(F.sum("qty").alias("total_qty"))
    return totals.join(dataset.master(PROJECTS), "jno").select("jname", "total_qty")


def integer_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's age next year, casting to ``bigint`` first to avoid overflow."""
    return Dataset(spark, data_dir)[EMPLOYEES].select(
        "eno", (col("age").cast("bigint") + 1).alias("next_age")
    )


def integer_as_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each student's sex code to a boolean: nonzero values are true, and nulls are preserved."""
    return Dataset(spark, data_dir)[STUDENTS].select(
        "row_no", (col("sex") != 0).alias("is_male")
    )
