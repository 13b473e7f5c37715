"""Inserts, updates, deletes and merges as bulk transformations that return the updated table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, rtrim, when

from tallyard.functions.logic import is_true
from tallyard.functions.numbers import UNSIGNED_MAX, fits_unsigned, parse_integer
from tallyard.model.spec import Field, TableSpec
from tallyard.operators.constraints import (
    ROW_RULES,
    VIOLATION,
    Tables,
    filter_valid_rows,
    comparison_key,
    loose_matches,
    parent_spelling,
    rejected,
    screen,
    flag_primary_key_violations,
)
from tallyard.operators.joins import anti_join, flag_matches, skew_join, union_all
from tallyard.operators.keys import Keys, to_key_list
from tallyard.operators.ordering import add_row_numbers, compute_range_bounds
from tallyard.session import run_concurrently
from tallyard.sources.scratch import materialize

# Violation assigned to a valid row when another row in the same statement fails.
ROLLED_BACK = "rolled_back"
# Column holding the key that an insert or load generated for a row.
NEW_ID = "new_id"
# Table metadata key for the id high-water mark, which prevents deleted ids from being reused.
LAST_ID = "last_id"


class IdsExhaustedError(Exception):
    """Raised when a generated id would exceed the unsigned range."""


class InsertResult(NamedTuple):
    """The table after an insert, and every input row with its ``violation`` and any ``new_id``."""

    table: DataFrame
    offered: DataFrame


def with_defaults(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Add missing schema columns with their default values. Explicit nulls are preserved."""
    missing_fields = [field for field in spec.fields if field.name not in rows.columns]
    return rows.withColumns(
        {
            field.name: lit(field.default).cast(field.offered_type)
            for field in missing_fields
        }
    )


def to_stored_value(field: Field) -> Column:
    """Convert a valid input value to the field's storage format."""
    value = col(field.name)
    if field.offered_as == "string":
        value = parse_integer(value)
    return rtrim(value) if field.padded else value.cast(field.type)


def conform_to_schema(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform valid rows to the table schema: match columns by name, fill defaults, cast types and trim padding."""
    return with_defaults(rows, spec).select(
        *(to_stored_value(field).alias(field.name) for field in spec.fields)
    )


def next_id(column: str, *tables: DataFrame) -> int:
    """Return the column's maximum across all tables plus one, or 1 if it has no values."""
    max_id = (
        union_all(table.select(column) for table in tables)
        .agg(F.max(column))
        .first()[0]
    )
    return 1 if max_id is None else max_id + 1


def max_valid_id(column: str) -> Column:
    """Aggregate to the maximum id in the unsigned range, or 0. Out-of-range ids cannot collide with generated ones."""
    return coalesce(F.max(when(fits_unsigned(col(column)), col(column))), lit(0))


def fill_missing_ids(
    rows: DataFrame, column: str, order_by: Sequence[str], start: int
) -> DataFrame:
    """Fill null ids with consecutive numbers from ``start`` and flag those rows as ``assigned``."""
    numbered_df = add_row_numbers(
        rows, order_by, NEW_ID, start, where=col(column).isNull()
    )
    return numbered_df.withColumns(
        {"assigned": col(column).isNull(), column: coalesce(column, NEW_ID)}
    ).drop(NEW_ID)


def load(
    offered: DataFrame, spec: TableSpec, parents: Tables, loose_keys: bool = False
) -> InsertResult:
    """Load raw rows into an empty table, skipping rows that violate a constraint.

    Duplicate keys keep their first valid row. Generated keys are instead reassigned from 1 in input order.
    With ``loose_keys``, foreign keys are replaced by the matching parent key, so the tables join on exact equality.
    """
    offered = with_defaults(offered, spec)
    validated_df = screen(offered, spec, parents, loose_keys=loose_keys)
    if spec.generates_key:
        bounds = compute_range_bounds(offered, spec.row_id)
        result_df = add_row_numbers(
            validated_df,
            [spec.row_id],
            NEW_ID,
            where=col(VIOLATION).isNull(),
            bounds=bounds,
        )
    elif spec.key_may_repeat:
        keyed_df = validated_df.withColumn(
            "_key", comparison_key(validated_df, spec.key, loose_keys)
        )
        result_df = materialize(
            flag_primary_key_violations(keyed_df, "_key", spec.row_id).drop("_key")
        )
    else:
        result_df = materialize(validated_df)
    canonical_keys = {
        field.name: col(parent_spelling(field))
        for field in spec.foreign_keys
        if loose_keys
    }
    return InsertResult(
        _rows_to_store(result_df.withColumns(canonical_keys), spec), result_df
    )


def canonicalize_foreign_key(
    rows: DataFrame, column: str, parent: TableSpec, parent_df: DataFrame
) -> DataFrame:
    """Replace each foreign key with the parent key it matches after normalization, or null if there is no match."""
    joined_df = skew_join(
        rows,
        loose_matches(rows, column, parent_df, parent.key, "_spelling"),
        column,
        "left",
    )
    return joined_df.withColumn(column, col("_spelling")).drop("_spelling")


def build_in_dependency_order(
    spark: SparkSession,
    specs: Sequence[TableSpec],
    build: Callable[[TableSpec, Tables], DataFrame],
) -> Tables:
    """Build each table after its parents. Independent tables are built concurrently."""
    built: dict[TableSpec, DataFrame] = {}
    while pending := [spec for spec in specs if spec not in built]:
        ready = [
            spec
            for spec in pending
            if all(field.parent in built for field in spec.foreign_keys)
        ]
        if not ready:
            raise ValueError(
                f"The parents of {pending[0].name} are missing, or refer back to it"
            )
        built |= run_concurrently(spark, lambda spec: build(spec, built), ready)
    return built


def insert_ignore(
    table: DataFrame,
    offered: DataFrame,
    spec: TableSpec,
    parents: Tables,
    order_by: str,
    rules: Sequence[str] = ROW_RULES,
    last_id: int = 0,
) -> InsertResult:
    """Insert valid rows whose key does not exist yet, keeping the first valid row per key by ``order_by``.

    Generated ids start after the maximum of the existing ids, inserted ids and ``last_id``. Skipped rows do not
    affect the sequence.
    """
    validated_df = materialize(
        screen(with_defaults(offered, spec), spec, parents, rules)
    )
    result_df = materialize(
        flag_primary_key_violations(validated_df, spec.key, order_by, stored=table)
    )
    if spec.generates_key:
        keys_df = union_all(
            [table.select(spec.key), filter_valid_rows(result_df).select(spec.key)]
        )
        max_id, ids_needed = keys_df.agg(
            max_valid_id(spec.key), count_if(col(spec.key).isNull())
        ).first()
        if max(max_id, last_id) + ids_needed > UNSIGNED_MAX:
            raise IdsExhaustedError(
                f"{spec.name} has no {ids_needed} ids left after {max(max_id, last_id)}"
            )
        result_df = _with_new_ids(
            result_df, spec, order_by, start=max(max_id, last_id) + 1
        )
    return InsertResult(table.unionByName(_rows_to_store(result_df, spec)), result_df)


def insert_statements(
    table: DataFrame,
    offered: DataFrame,
    spec: TableSpec,
    parents: Tables,
    statement: str,
    order_by: str,
    rules: Sequence[str] = ROW_RULES,
) -> InsertResult:
    """Apply multi-row inserts to a table with a generated key. One invalid row rolls back its whole statement."""
    if not spec.generates_key or spec.key in offered.columns:
        raise ValueError(
            "Statements can only be judged independently if they leave the key to be generated"
        )
    validated_df = materialize(
        screen(with_defaults(offered, spec), spec, parents, rules)
    )
    result_df = flag_matches(validated_df, rejected(validated_df), statement, "_failed")
    result_df = result_df.withColumn(
        VIOLATION, coalesce(VIOLATION, when(col("_failed"), ROLLED_BACK))
    ).drop("_failed")
    result_df = _with_new_ids(result_df, spec, order_by, start=next_id(spec.key, table))
    return InsertResult(table.unionByName(_rows_to_store(result_df, spec)), result_df)


def update(
    rows: DataFrame, assignments: Mapping[str, object], where: Column
) -> DataFrame:
    """Set columns to constants or expressions on rows matching ``where``. Expressions read the pre-update values."""
    updates = {
        name: when(where, lit(value)).otherwise(col(name))
        for name, value in assignments.items()
    }
    return rows.withColumns(updates)


def delete(rows: DataFrame, where: Column) -> DataFrame:
    """Delete rows matching ``where``. Rows where the condition is null are kept."""
    return rows.filter(~is_true(where))


def cascade_delete(
    tables: Tables, parent: TableSpec, deletes_df: DataFrame
) -> dict[TableSpec, DataFrame]:
    """Delete the parent rows whose key is in ``deletes_df``, and the rows in ``tables`` that reference them.

    The updated tables are returned children first, so writing them in that order never exposes orphaned rows.
    """
    updated_tables = {}
    for child, field in find_referencing_fields(tables, parent):
        keys_df = deletes_df.select(col(parent.key).alias(field.name))
        updated_tables[child] = anti_join(
            updated_tables.get(child, tables[child]), keys_df, field.name
        )
    return {**updated_tables, parent: anti_join(tables[parent], deletes_df, parent.key)}


def find_referencing_fields(
    tables: Tables, parent: TableSpec
) -> list[tuple[TableSpec, Field]]:
    """Return the foreign keys in ``tables`` that reference ``parent``."""
    return [
        (child, field)
        for child in tables
        for field in child.foreign_keys
        if field.parent == parent
    ]


def merge(
    table: DataFrame, changes: DataFrame, key: Keys, is_delete: Column
) -> DataFrame:
    """Apply deletes and upserts to the table. ``changes`` must have at most one row per key."""
    unchanged_df = skew_join(table, changes.select(*to_key_list(key)), key, "anti")
    return unchanged_df.unionByName(delete(changes, is_delete).select(*table.columns))


def _with_new_ids(
    validated_df: DataFrame, spec: TableSpec, order_by: str, start: int
) -> DataFrame:
    return add_row_numbers(
        validated_df,
        [order_by],
        NEW_ID,
        start,
        where=col(VIOLATION).isNull() & col(spec.key).isNull(),
    )


def _rows_to_store(validated_df: DataFrame, spec: TableSpec) -> DataFrame:
    valid_df = filter_valid_rows(validated_df)
    if spec.generates_key:
        valid_df = valid_df.withColumn(spec.key, coalesce(NEW_ID, spec.key))
    return conform_to_schema(valid_df, spec)
