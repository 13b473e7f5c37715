"""Jobs that modify tables. Each job writes a new table version to ``out_dir`` and leaves its input unchanged.

Table names are repointed to the new version, so catalog tables and views reflect the change immediately.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallyard.access.restricted_views import DEPARTMENT_SALARY, STUDENT_ADDRESS
from tallyard.functions.logic import columns_equal, all_not_null
from tallyard.functions.numbers import sum_or_zero
from tallyard.model.spec import Field
from tallyard.model.tables import (
    DEPARTMENTS,
    EMPLOYEES,
    PARTS,
    PROJECTS,
    SHIPMENT_FEED,
    SHIPMENTS,
    STUDENTS,
    SUPPLIERS,
    SUPPLY_TABLES,
)
from tallyard.operators import changes
from tallyard.operators.constraints import (
    VIOLATION,
    filter_valid_rows,
    row_origin_columns,
    outcome,
    rejected,
    screen,
)
from tallyard.operators.joins import flag_matches, skew_join, union_all
from tallyard.operators.keys import last_non_null
from tallyard.operators.scripts import Change, Delete
from tallyard.session import run_concurrently
from tallyard.sources.catalog import Database, register_table, publish
from tallyard.sources.dataset import Dataset
from tallyard.sources.literals import create_empty_df
from tallyard.sources.scratch import materialize
from tallyard.sources.warehouse import Warehouse
from tallyard.supply import change_script, defaults, feed
from tallyard.supply.feed_memory import ProcessedFeedTracker
from tallyard.supply.project_view import PROJECT_SUPPLY
from tallyard.supply.replay import APPLIED, replay_feed


def supply_change_script(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    script: Sequence[Change] | str | None = None,
) -> DataFrame:
    """Apply a change script, rejecting changes that violate a constraint, and return the tables it references.

    ``script`` is a list of changes or the path to a JSON file of changes; if omitted, the default script runs. The
    ``change_log`` table records each change's affected row count or rejection reason.
    """
    dataset = Dataset(spark, data_dir)
    script = (
        change_script.read_script(spark, script) if isinstance(script, str) else script
    )
    script = change_script.default_script() if script is None else script
    published_tables = change_script.apply_and_publish(
        dataset.tables(*SUPPLY_TABLES), script, Warehouse(spark, out_dir), dataset
    )
    empty_df = create_empty_df(
        spark,
        "table_name string, row_no long, sno string, pno string, jno string, color string, qty long",
    )
    table_dfs = (
        df.select(*row_origin_columns(spec), *set(spec.columns) - {spec.row_id})
        for spec, df in published_tables.items()
    )
    return union_all([empty_df, *table_dfs]).select(*empty_df.columns)


def live_database(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str = "live",
    steps: Sequence[Change | Sequence[Change]] | str | None = None,
    project_name: str = defaults.PROJECT_NAME,
) -> DataFrame:
    """Apply changes to a database of six tables and three views, and report row counts and totals after each step.

    A step is a change or a list of changes. ``steps`` may also be the path to a JSON file of changes; if omitted, the
    default steps run. The views are created once, and every report reads tables and views by name.
    """
    dataset = Dataset(spark, data_dir)
    target_db = Database(Warehouse(spark, out_dir), database)
    specs = (SUPPLIERS, PROJECTS, SHIPMENTS, STUDENTS, DEPARTMENTS, EMPLOYEES)
    run_concurrently(
        spark,
        lambda spec: target_db.publish(spec, dataset[spec], follows=dataset),
        specs,
    )
    target_db.create_view(PROJECT_SUPPLY, project_name=project_name)
    target_db.create_view(STUDENT_ADDRESS)
    target_db.create_view(DEPARTMENT_SALARY)
    sum_columns = {SHIPMENTS.name: "qty", PROJECT_SUPPLY.name: "qty"}
    sum_columns |= {EMPLOYEES.name: "salary", DEPARTMENT_SALARY.name: "max_salary"}

    def build_reports(step_number: int) -> Iterator[DataFrame]:
        for relation in (*specs, PROJECT_SUPPLY, STUDENT_ADDRESS, DEPARTMENT_SALARY):
            total = (
                sum_or_zero(sum_columns[relation.name])
                if relation.name in sum_columns
                else lit(None)
            )
            yield target_db.table(relation).agg(
                lit(step_number),
                lit(relation.name),
                count("*"),
                total.cast("decimal(38,2)"),
            )

    steps = change_script.read_script(spark, steps) if isinstance(steps, str) else steps
    reports, published_dataset = list(build_reports(0)), Dataset(
        spark, target_db.warehouse.folder
    )
    for step_number, step in enumerate(
        change_script.default_steps() if steps is None else steps, start=1
    ):
        script = step if isinstance(step, Sequence) else [step]
        # Inserted or updated foreign keys may reference a table outside the database; read those from the input.
        written_specs = (
            change.table for change in script if not isinstance(change, Delete)
        )
        external_parents = dataset.tables(
            *{field.parent for spec in written_specs for field in spec.foreign_keys}
            - set(specs)
        )
        tables = external_parents | {spec: target_db.table(spec) for spec in specs}
        change_script.apply_and_publish(
            tables, script, target_db.warehouse, published_dataset
        )
        reports += build_reports(step_number)
    return union_all(
        df.toDF("step", "object_name", "row_count", "total") for df in reports
    )


def insert_by_name(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run each of the feed's multi-row insert statements atomically, and return every row's outcome and new id."""
    dataset = Dataset(spark, data_dir)
    inserts_df = feed.get_distinct_inserts(
        dataset[SHIPMENT_FEED], "stmt_no", "sno", "jno", "pno", "qty"
    )
    result = changes.insert_statements(
        dataset[SHIPMENTS],
        inserts_df,
        SHIPMENTS,
        dataset.parents(SHIPMENTS),
        "stmt_no",
        "seq",
        feed.FEED_RULES,
    )
    _write_shipments(
        dataset, Warehouse(spark, out_dir), result.table, rejected(result.offered)
    )
    outcome_col = when(col(VIOLATION).isin(*feed.FEED_RULES), "invalid").otherwise(
        outcome("inserted")
    )
    return result.offered.select(
        "seq", "stmt_no", outcome_col.alias("outcome"), col(changes.NEW_ID).alias("id")
    )


def insert_ignore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert the feed's new shipments, skipping invalid rows and duplicate ids, and return each row's outcome."""
    dataset = Dataset(spark, data_dir)
    inserts_df = feed.get_distinct_inserts(dataset[SHIPMENT_FEED], *SHIPMENTS.columns)
    result = changes.insert_ignore(
        dataset[SHIPMENTS],
        inserts_df,
        SHIPMENTS,
        dataset.parents(SHIPMENTS),
        "seq",
        feed.FEED_RULES,
        _get_last_id(dataset),
    )
    _write_shipments(
        dataset, Warehouse(spark, out_dir), result.table, rejected(result.offered)
    )
    return result.offered.select("seq", "id", outcome("inserted"))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, deterministic ids to feed inserts that have none, starting above the highest id in use."""
    dataset = Dataset(spark, data_dir)
    inserts_df = feed.get_distinct_inserts(dataset[SHIPMENT_FEED], "id")
    return changes.fill_missing_ids(
        inserts_df,
        "id",
        ["seq"],
        start=changes.next_id("id", dataset[SHIPMENTS], inserts_df),
    )


def column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate parts to a schema with a new ``stock`` column, backfilled with its default of 0."""
    spec_with_stock = replace(
        PARTS,
        fields=(*PARTS.fields, Field("stock", "bigint", unsigned=True, default=0)),
    )
    return changes.conform_to_schema(Dataset(spark, data_dir)[PARTS], spec_with_stock)


def update_where(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    old_color: str = defaults.RED,
    new_color: str = defaults.BLUE,
) -> DataFrame:
    """Update all parts with color ``old_color`` to ``new_color``."""
    dataset = Dataset(spark, data_dir)
    parts_df = changes.update(
        dataset[PARTS], {"color": new_color}, columns_equal(color=old_color)
    )
    return publish(Warehouse(spark, out_dir), PARTS, parts_df, follows=dataset)


def update_expression(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    project: str = defaults.PROJECT,
) -> DataFrame:
    """Increment the status of every supplier that ships to ``project``. The column is widened to prevent overflow."""
    dataset = Dataset(spark, data_dir)
    suppliers_df = dataset[SUPPLIERS].withColumn("status", col("status").cast("bigint"))
    flagged_df = flag_matches(
        suppliers_df,
        dataset[SHIPMENTS].filter(columns_equal(jno=project)),
        "sno",
        "supplies",
    )
    updated_df = changes.update(
        flagged_df, {"status": col("status") + 1}, col("supplies")
    ).drop("supplies")
    return publish(Warehouse(spark, out_dir), SUPPLIERS, updated_df, follows=dataset)


def update_foreign_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the feed's supplier updates to shipments, rejecting updates that reference an unknown supplier."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    updates_df = materialize(
        feed.evaluate_supplier_updates(
            dataset[SHIPMENTS], dataset[SHIPMENT_FEED], dataset[SUPPLIERS]
        )
    )
    is_reassigned = columns_equal(outcome="moved")
    joined_df = skew_join(
        dataset[SHIPMENTS],
        updates_df.filter(is_reassigned).select("id", "asked_sno"),
        "id",
        "left",
    )
    shipments = changes.update(
        joined_df, {"sno": col("asked_sno")}, all_not_null("asked_sno")
    ).drop("asked_sno")
    _write_shipments(
        dataset,
        warehouse,
        shipments,
        updates_df.filter(col("outcome").isin("refused", "no_row")),
    )
    final_sno = when(is_reassigned, col("asked_sno")).otherwise(col("old_sno"))
    return updates_df.select("id", "outcome", "old_sno", final_sno.alias("final_sno"))


def delete_where(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, supplier: str = "S2"
) -> DataFrame:
    """Delete a supplier's shipments and return the remaining shipments."""
    dataset = Dataset(spark, data_dir)
    script = [Delete(SHIPMENTS, columns_equal(sno=supplier))]
    return change_script.apply_and_publish(
        dataset.tables(SHIPMENTS), script, Warehouse(spark, out_dir), dataset
    )[SHIPMENTS]


def delete_with_children(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    city: str = defaults.TIANJIN,
) -> DataFrame:
    """Delete a city's suppliers, cascade the delete to their shipments, and return the remaining rows of both tables."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    to_delete_df = dataset.master(SUPPLIERS).filter(columns_equal(city=city))
    remaining_tables = changes.cascade_delete(
        dataset.tables(SUPPLIERS, SHIPMENTS), SUPPLIERS, to_delete_df
    )
    last_id_metadata = _build_last_id_metadata(dataset, dataset[SHIPMENTS])
    shipments = publish(
        warehouse,
        SHIPMENTS,
        remaining_tables[SHIPMENTS],
        dataset,
        lambda: last_id_metadata,
    )
    suppliers = publish(warehouse, SUPPLIERS, remaining_tables[SUPPLIERS], dataset)
    return shipments.select(*row_origin_columns(SHIPMENTS), "sno").union(
        suppliers.select(*row_origin_columns(SUPPLIERS), "sno")
    )


def shipment_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the feed's valid inserts, updates and deletes into shipments, applying the latest change per shipment.

    The new table version records which feed rows were processed, so merging them into it again is a no-op.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    shipments = dataset[SHIPMENTS]
    tracker = ProcessedFeedTracker(dataset)
    validated_df = materialize(
        feed.validate_feed(tracker.feed(), dataset.parents(SHIPMENTS))
    )
    upserts_df = filter_valid_rows(validated_df).filter(~columns_equal(op="delete"))
    metadata = tracker.remember(validated_df, warehouse) | _build_last_id_metadata(
        dataset, shipments, upserts_df
    )
    rejected_df = rejected(validated_df).filter(~col("taken")).drop("taken")
    return _write_shipments(
        dataset,
        warehouse,
        feed.merge_shipments(shipments, validated_df),
        rejected_df,
        **metadata,
    )


def shipment_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the feed in order, enforcing table constraints, and return each row's outcome and previous quantity.

    Unlike a merge, this rejects inserts of existing ids and updates or deletes of missing ids. New ids come from a
    counter that is persisted with the table, stays within the unsigned range and never reuses a deleted id.
    A later run on the stored table resumes from that counter and skips feed rows that were already replayed.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    shipments = dataset[SHIPMENTS]
    tracker = ProcessedFeedTracker(dataset)
    pending_df = tracker.feed().filter(~col("taken")).distinct()
    validated_df = materialize(
        screen(pending_df, SHIPMENTS, dataset.parents(SHIPMENTS), feed.FEED_RULES)
    )
    replayed_df = materialize(
        replay_feed(
            shipments,
            validated_df,
            max(_get_last_id(dataset), changes.next_id("id", shipments) - 1),
        )
    )

    applied_df = replayed_df.filter(columns_equal(outcome=APPLIED)).withColumn(
        "id", col("shipment")
    )
    merged_df = changes.merge(
        shipments,
        feed.get_latest_changes(applied_df),
        "id",
        is_delete=columns_equal(op="delete"),
    )
    rejected_df = replayed_df.filter(~columns_equal(outcome=APPLIED)).select(
        *SHIPMENT_FEED.columns, "outcome"
    )
    metadata = tracker.remember(validated_df, warehouse) | _build_last_id_metadata(
        dataset, shipments, applied_df
    )
    register_table(
        SHIPMENTS,
        _write_shipments(dataset, warehouse, merged_df, rejected_df, **metadata),
        warehouse.folder,
    )
    return replayed_df.select(
        "seq", "outcome", coalesce("shipment", "id").alias("id"), "old_qty"
    )


def supplier_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate supplier rows to one row per supplier, keeping the latest non-null value of each column."""
    raw_df = Dataset(spark, data_dir)[SUPPLIERS]
    warehouse = Warehouse(spark, out_dir)
    current_df = (
        raw_df.filter(all_not_null("sno"))
        .groupBy("sno")
        .agg(
            *(last_non_null(column, "row_no") for column in SUPPLIERS.value_columns),
            count("*").alias("versions"),
            F.max("row_no").alias("last_row_no"),
        )
    )
    warehouse.quarantine("current_suppliers", raw_df.filter(~all_not_null("sno")))
    return warehouse.write("current_suppliers", current_df)


def shipment_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each changed shipment with the feed sequence range in which it was valid (SCD Type 2)."""
    dataset = Dataset(spark, data_dir)
    return Warehouse(spark, out_dir).write(
        "shipment_history", feed.versions(dataset[SHIPMENTS], dataset[SHIPMENT_FEED])
    )


def view_totals_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write totals per project and part, refresh them incrementally from the feed, and return the changed totals."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    table_name = "project_part_totals"
    totals_df = warehouse.write(
        table_name, feed.project_part_totals(dataset[SHIPMENTS])
    )
    changed_df = materialize(
        feed.compute_changed_totals(
            totals_df, dataset[SHIPMENTS], dataset[SHIPMENT_FEED]
        )
    )
    new_totals_df = changed_df.withColumnsRenamed(
        {"new_rows": "rows", "new_qty": "qty"}
    )
    warehouse.write(
        table_name,
        changes.merge(
            totals_df, new_totals_df, ["jno", "pno"], is_delete=columns_equal(rows=0)
        ),
    )
    return changed_df


def _get_last_id(dataset: Dataset) -> int:
    return dataset.notes(SHIPMENTS).get(changes.LAST_ID, 0)


def _build_last_id_metadata(dataset: Dataset, *dfs: DataFrame) -> dict[str, int]:
    """Return metadata with the id high-water mark across the stored counter and ``dfs``, including rows later deleted."""
    max_id = (
        union_all(df.select("id") for df in dfs)
        .agg(changes.max_valid_id("id"))
        .first()[0]
    )
    return {changes.LAST_ID: max(_get_last_id(dataset), max_id)}


def _write_shipments(
    dataset: Dataset,
    warehouse: Warehouse,
    shipments: DataFrame,
    rejected_df: DataFrame,
    **notes: object,
) -> DataFrame:
    """Quarantine the rejected rows, then publish a new version of the shipments table."""
    warehouse.quarantine(SHIPMENTS.name, rejected_df)
    return publish(warehouse, SHIPMENTS, shipments, dataset, lambda: notes)
