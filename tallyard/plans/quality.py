"""Data quality checks: constraint violations in the raw tables, and suspect keys and rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyard.functions.logic import columns_equal, all_not_null
from tallyard.functions.numbers import sum_or_zero
from tallyard.functions.text import normalize_key
from tallyard.model.tables import (
    EMPLOYEES,
    MASTER_TABLES,
    PARTS,
    PROJECTS,
    SCHOOL_TABLES,
    SHIPMENTS,
    STUDENTS,
    SUPPLIERS,
    SUPPLY_TABLES,
)
from tallyard.operators import constraints
from tallyard.operators.joins import anti_join, skew_join, union_all
from tallyard.operators.keys import first_per_key
from tallyard.sources.dataset import Dataset
from tallyard.supply import defaults


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of violating rows and the pass/fail status for each supply table and constraint."""
    data = Dataset(spark, data_dir)
    return union_all(
        constraints.summarize_rules(data[spec], spec, data.parents(spec))
        for spec in SUPPLY_TABLES
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find NOT NULL violations in the supply and school tables."""
    data = Dataset(spark, data_dir)
    return union_all(
        constraints.find_null_violations(data[spec], spec)
        for spec in (*SUPPLY_TABLES, *SCHOOL_TABLES)
    )


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings in the supply and school tables that exceed their column's maximum character length."""
    data = Dataset(spark, data_dir)
    return union_all(
        constraints.find_length_violations(data[spec], spec)
        for spec in (*SUPPLY_TABLES, *SCHOOL_TABLES)
    )


def check_unsigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative, overflowing or non-numeric values in unsigned 32-bit columns."""
    data = Dataset(spark, data_dir)
    return union_all(
        constraints.find_range_violations(data[spec], spec)
        for spec in (SHIPMENTS, *SCHOOL_TABLES)
    )


def check_primary_key(
    spark: SparkSession, data_dir: str, loose_keys: bool = False
) -> DataFrame:
    """Find master and school rows with duplicate primary keys, flagging those whose values conflict.

    With ``loose_keys``, string keys are compared ignoring case, accents and trailing spaces.
    """
    data = Dataset(spark, data_dir)
    specs = (*MASTER_TABLES, *SCHOOL_TABLES)
    return union_all(
        constraints.find_duplicate_keys(data[spec], spec, loose_keys) for spec in specs
    )


def check_foreign_key(
    spark: SparkSession, data_dir: str, loose_keys: bool = False
) -> DataFrame:
    """Find orphaned shipments, students and employees, returning one row per violated foreign key.

    With ``loose_keys``, string keys are matched to parent keys ignoring case, accents and trailing spaces.
    """
    data = Dataset(spark, data_dir)
    specs = (SHIPMENTS, STUDENTS, EMPLOYEES)
    return union_all(
        constraints.find_orphans(data[spec], spec, data.parents(spec), loose_keys)
        for spec in specs
    )


def check_delete_restrict(
    spark: SparkSession,
    data_dir: str,
    city: str = defaults.TIANJIN,
    color: str = defaults.RED,
    project_name: str = defaults.PROJECT_NAME,
) -> DataFrame:
    """Find the deletes that ``ON DELETE RESTRICT`` would block because shipments reference the row.

    Checks the suppliers in ``city``, the parts of ``color`` and the projects named ``project_name``.
    """
    data = Dataset(spark, data_dir)
    delete_filters = {
        SUPPLIERS: columns_equal(city=city),
        PARTS: columns_equal(color=color),
        PROJECTS: columns_equal(jname=project_name),
    }
    return union_all(
        constraints.find_blocked_deletes(
            data.master(field.parent).filter(delete_filters[field.parent]),
            data[SHIPMENTS],
            field,
        )
        for field in SHIPMENTS.foreign_keys
    )


def idle_master_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplier, part and project keys that no shipment references and that are therefore safe to delete."""
    data = Dataset(spark, data_dir)
    unreferenced_df = union_all(
        anti_join(
            data[spec].filter(all_not_null(spec.key)), data[SHIPMENTS], spec.key
        ).select(
            *constraints.row_origin_columns(spec), col(spec.key).alias("key_value")
        )
        for spec in MASTER_TABLES
    )
    return unreferenced_df.groupBy("table_name", "key_value").agg(
        F.min("row_no").alias("first_row_no")
    )


def repeated_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of shipments that differ only by id, e.g. after a repeated load, and their excess quantity."""
    value_cols = SHIPMENTS.value_columns
    grouped_df = (
        Dataset(spark, data_dir)[SHIPMENTS]
        .groupBy(*value_cols)
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            count("*").alias("copies"),
        )
    )
    surplus_qty = (col("qty") * (col("copies") - 1)).alias("surplus_qty")
    return grouped_df.filter(col("copies") > 1).select(
        "first_id", "last_id", *value_cols, "copies", surplus_qty
    )


def collation_key_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct master keys that collide under a collation that ignores case, accents and trailing spaces."""
    data = Dataset(spark, data_dir)
    keys_df = union_all(
        data[spec].select(
            *constraints.row_origin_columns(spec), col(spec.key).alias("key_value")
        )
        for spec in MASTER_TABLES
    )
    exact_cols = ["table_name", "key_value"]
    normalized_cols = ["table_name", "loose_key"]
    variants_df = (
        keys_df.filter(all_not_null("key_value"))
        .groupBy(*exact_cols)
        .agg(F.min("row_no").alias("first"))
    )
    variants_df = variants_df.withColumn("loose_key", normalize_key(col("key_value")))
    counts_df = variants_df.groupBy(*normalized_cols).agg(
        F.min("first").alias("first_row_no"), count("*").alias("spellings")
    )
    collisions_df = variants_df.join(
        counts_df.filter(col("spellings") > 1), normalized_cols
    )
    return skew_join(keys_df, collisions_df, exact_cols).select(
        "table_name", "row_no", "key_value", "first_row_no", "spellings"
    )


def text_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each supplier's shipments by exact key and by normalized key (ignoring case, accents, trailing spaces)."""
    data = Dataset(spark, data_dir)
    normalized_key = normalize_key(col("sno"))
    suppliers_df = data[SUPPLIERS].select(
        "row_no", "sno", normalized_key.alias("loose_key")
    )
    counts_df = data[SHIPMENTS].groupBy("sno").agg(count("*").alias("shipments"))
    counts_df = counts_df.withColumn("loose_key", normalized_key).withColumnRenamed(
        "sno", "spelling"
    )
    joined_df = first_per_key(suppliers_df, "loose_key", "row_no").join(
        counts_df, "loose_key", "left"
    )
    return joined_df.groupBy("row_no", "sno").agg(
        sum_or_zero(when(col("spelling") == col("sno"), col("shipments"))).alias(
            "exact_matches"
        ),
        sum_or_zero("shipments").alias("loose_matches"),
    )
