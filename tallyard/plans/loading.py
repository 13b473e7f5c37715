"""Jobs that create typed tables and load raw rows into them. Rows that violate a constraint are quarantined."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from tallyard.model.spec import TableSpec
from tallyard.model.tables import (
    CLASSES,
    EMPLOYEES,
    PARTS,
    PROJECTS,
    SCHOOL_TABLES,
    SHIPMENT_FEED,
    SHIPMENTS,
    STAFF_TABLES,
    STUDENTS,
    SUPPLY_TABLES,
)
from tallyard.operators.changes import (
    NEW_ID,
    build_in_dependency_order,
    load,
    canonicalize_foreign_key,
    to_stored_value,
)
from tallyard.operators.constraints import (
    VIOLATION,
    Tables,
    row_origin_columns,
    outcome,
    parent_spelling,
    rejected,
)
from tallyard.operators.joins import union_all
from tallyard.session import limit_task_size, run_concurrently
from tallyard.sources.catalog import Database
from tallyard.sources.csv_dump import dump_csv, restore_csv
from tallyard.sources.dataset import Dataset
from tallyard.sources.warehouse import Warehouse
from tallyard.supply.monthly_load import MonthlyBatchLoader


def supply_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str = "supply",
    loose_keys: bool = False,
) -> DataFrame:
    """Rebuild the four supply tables from raw rows and return each row's load outcome.

    ``outcome`` is ``loaded`` or the first constraint the row violates. Loaded shipments are renumbered in ``new_id``.
    With ``loose_keys``, key matching ignores case, accents and trailing spaces, and the first spelling is kept.
    """
    target_db = Database(Warehouse(spark, out_dir), database)
    target_db.drop_tables(SUPPLY_TABLES)
    validated_tables = _load_tables(
        Dataset(spark, data_dir), SUPPLY_TABLES, target_db, loose_keys
    )
    return union_all(
        df.select(
            *row_origin_columns(spec),
            outcome("loaded"),
            *([NEW_ID] if spec.generates_key else []),
        )
        for spec, df in validated_tables.items()
    )


def conform_supply_keys(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str = "conformed",
) -> DataFrame:
    """Deduplicate supply keys, ignoring case, accents and trailing spaces, and remap shipments to the canonical keys.

    Only key constraints are validated. Each raw row is returned with its ``outcome`` and canonical keys. Rows marked
    ``loaded`` or ``respelt`` are stored and can then be joined on exact key equality without orphans.
    """
    specs = [spec.with_key_rules_only() for spec in SUPPLY_TABLES]
    target_db = Database(Warehouse(spark, out_dir), database)
    reports = []
    for spec, validated_df in _load_tables(
        Dataset(spark, data_dir), specs, target_db, loose_keys=True
    ).items():
        keys = [field.name for field in spec.foreign_keys] or [spec.key]
        df = validated_df.withColumn("as_offered", struct(*keys))
        if spec.foreign_keys:
            df = df.withColumns(
                {field.name: col(parent_spelling(field)) for field in spec.foreign_keys}
            )
        else:
            df = canonicalize_foreign_key(
                df, spec.key, spec, target_db.warehouse.read(spec.name)
            )
        outcome_col = coalesce(
            VIOLATION,
            when(struct(*keys) == col("as_offered"), "loaded").otherwise("respelt"),
        )
        reports.append(
            df.select(*row_origin_columns(spec), outcome_col.alias("outcome"), *keys)
        )
    return union_all(reports)


def school_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str = "school",
) -> DataFrame:
    """Load classes and students into typed tables and return each row's outcome and stored values."""
    validated_tables = _load_tables(
        Dataset(spark, data_dir),
        SCHOOL_TABLES,
        Database(Warehouse(spark, out_dir), database),
    )
    aliases_by_table = {
        CLASSES: {"cname": "name"},
        STUDENTS: {
            "sname": "name",
            "age": "age",
            "address": "address",
            "sex": "is_male",
        },
    }
    reports = []
    for spec, aliases in aliases_by_table.items():
        fields = [field for field in spec.fields if field.name in aliases]
        stored_cols = [
            when(col(VIOLATION).isNull(), to_stored_value(field)).alias(
                aliases[field.name]
            )
            for field in fields
        ]
        reports.append(
            validated_tables[spec].select(
                *row_origin_columns(spec), outcome("loaded"), *stored_cols
            )
        )
    return union_all(reports).select(
        "table_name", "row_no", "outcome", *aliases_by_table[STUDENTS].values()
    )


def create_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str = "sites",
) -> DataFrame:
    """Create the typed projects table if it does not exist, load the valid raw rows, and return the table."""
    target_db = Database(Warehouse(spark, out_dir), database)
    _load_tables(Dataset(spark, data_dir), [PROJECTS], target_db)
    return target_db.table(PROJECTS)


def bulk_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate raw parts against the table spec, write the valid rows to files without a catalog, and return them."""
    warehouse = Warehouse(spark, out_dir)
    parts_df, validated_df = load(Dataset(spark, data_dir)[PARTS], PARTS, parents={})
    warehouse.quarantine(PARTS.name, rejected(validated_df))
    return warehouse.write(PARTS.name, parts_df)


def drop_and_reload(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str = "staff",
) -> DataFrame:
    """Drop the employee and department tables if they exist, reload both, and return the employees."""
    target_db = Database(Warehouse(spark, out_dir), database)
    target_db.drop_tables(STAFF_TABLES)
    _load_tables(Dataset(spark, data_dir), STAFF_TABLES, target_db)
    return target_db.table(EMPLOYEES)


def feed_load_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_in_batch: int = 2,
) -> DataFrame:
    """Load the feed's inserts in monthly batches, with sequential ids across batches, and summarise each batch.

    To test recovery, the load is interrupted during batch ``stop_in_batch`` and restarted; the result matches an
    uninterrupted run. Pass 0 to disable the interruption. With ``out_dir``, the job also resumes a previous run.
    """
    dataset = Dataset(spark, data_dir)
    loader = MonthlyBatchLoader(
        dataset[SHIPMENT_FEED], dataset.parents(SHIPMENTS), Warehouse(spark, out_dir)
    )
    if not loader.run(should_stop=lambda batch_number: batch_number == stop_in_batch):
        loader.run()
    return loader.summary()


def dump_and_restore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each supply table as CSV files to ``dump-TIME/TABLE.csv`` and return the rows read back from the dump."""
    dataset = Dataset(spark, data_dir)
    dump_dir = f"{Warehouse(spark, out_dir).folder}/dump-{time.time_ns()}"

    def round_trip_csv(spec: TableSpec) -> DataFrame:
        df = dataset[spec]
        dump_path = f"{dump_dir}/{spec.name}.csv"
        return restore_csv(
            spark, dump_path, df.schema.toDDL(), expected_rows=dump_csv(df, dump_path)
        )

    restored_tables = run_concurrently(spark, round_trip_csv, SUPPLY_TABLES)
    return union_all(
        df.select(*row_origin_columns(spec), *_common_value_columns(spec))
        for spec, df in restored_tables.items()
    )


def _common_value_columns(spec: TableSpec) -> list[Column]:
    """Return a supply table's value columns, aliased to a schema common to all four tables."""
    value_fields = [field for field in spec.fields if field.name != spec.row_id]
    string_cols = [field.name for field in value_fields if field.type == "string"]
    amount_cols = [
        col(field.name).cast("bigint").alias("amount")
        for field in value_fields
        if field.name not in string_cols
    ]
    return [
        *(
            col(name).alias(f"text_{index}")
            for index, name in enumerate(string_cols, start=1)
        ),
        *amount_cols,
    ]


def _load_tables(
    dataset: Dataset,
    specs: Sequence[TableSpec],
    target_db: Database,
    loose_keys: bool = False,
) -> Tables:
    """Load the tables into the database and return each table's input rows with their validation results."""
    validated_tables = {}

    def load_table(spec: TableSpec, parents: Tables) -> DataFrame:
        target_db.create_table(spec)
        valid_df, validated_tables[spec] = load(
            dataset[spec], spec, parents, loose_keys
        )
        target_db.warehouse.quarantine(
            spec.name,
            rejected(validated_tables[spec]).drop(
                *map(parent_spelling, spec.foreign_keys)
            ),
        )
        return target_db.publish(spec, valid_df)

    with limit_task_size(
        dataset.spark, union_all(dataset[spec].select() for spec in specs).count()
    ):
        build_in_dependency_order(dataset.spark, specs, load_table)
    return {spec: validated_tables[spec] for spec in specs}
