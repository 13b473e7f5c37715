"""Change scripts: updates, deletes and inserts applied in order, each validated against the declared constraints.

A change that would write an invalid value or create an orphan row is rejected entirely, and the script continues.
Pre-existing violations do not cause a rejection. Changes are staged lazily, so several share one table rewrite, and
the rows affected by each are counted during that rewrite.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, rtrim, when

from tallyard.functions.logic import all_of, is_true
from tallyard.model.spec import TableSpec
from tallyard.operators.changes import (
    LAST_ID,
    delete,
    max_valid_id,
    next_id,
    find_referencing_fields,
    update,
)
from tallyard.operators.constraints import (
    PRIMARY_KEY,
    TYPE,
    VIOLATION,
    Tables,
    fits_type,
    screen,
)
from tallyard.operators.joins import anti_join, semi_join
from tallyard.operators.views import ColumnView, HiddenColumnError
from tallyard.sources.scratch import materialize
from tallyard.sources.warehouse import MetadataProvider

# Rejection reason for deleting rows that are still referenced by a foreign key.
RESTRICT = "restrict"
# Rejection reason for a change through a view that references a column the view does not expose.
HIDDEN_COLUMN = "hidden_column"
# Chained updates of one column multiply the query plan size, so a table is materialized after this many changes.
_CHANGES_PER_PLAN = 6
_DELETED_COLUMN = "_deleted"

# Writes a table's new state with its metadata, and returns the table as read back from storage.
TableWriter = Callable[[TableSpec, DataFrame, MetadataProvider], DataFrame]


class ChangeRejectedError(Exception):
    """Raised when a change violates a constraint. The message names the constraint."""


@dataclass(frozen=True)
class Update:
    """Set value columns on the rows matching a condition. ``through`` restricts the update to a view's columns."""

    table: TableSpec
    assignments: Mapping[str, object]
    where: Column
    through: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if not set(self.assignments) <= set(self.table.value_columns):
            raise ValueError(
                f"An update of {self.table.name} may only set {self.table.value_columns}"
            )

    def apply(
        self, staged: _StagedTable, tables: Tables, affected_col: str
    ) -> DataFrame:
        rows = tables[self.table]
        if self.through:
            ColumnView(rows, self.through).update(self.assignments, self.where)
        matched_rows = rows.filter(self.where)
        if (
            violation := _find_violation(
                self.assignments, self.table, tables, matched_rows
            )
        ) and not matched_rows.isEmpty():
            raise ChangeRejectedError(violation)
        assignments = _normalize_values(self.assignments, self.table, rows)
        return update(
            staged.marked(affected_col, self.where), assignments, col(affected_col)
        )


@dataclass(frozen=True)
class Delete:
    """Delete the rows matching a condition. ``through`` restricts the condition to a view's columns."""

    table: TableSpec
    where: Column
    through: Sequence[str] | None = None

    def apply(
        self, staged: _StagedTable, tables: Tables, affected_col: str
    ) -> DataFrame:
        rows = tables[self.table]
        if self.through:
            ColumnView(rows, self.through).delete(self.where)
        if foreign_keys := find_referencing_fields(tables, self.table):
            matched_keys = rows.filter(self.where).select(self.table.key).distinct()
            removed_keys = materialize(
                anti_join(matched_keys, delete(rows, self.where), self.table.key)
            )
            for child, field in foreign_keys:
                if not semi_join(
                    tables[child], removed_keys.toDF(field.name), field.name
                ).isEmpty():
                    raise ChangeRejectedError(RESTRICT)
        return staged.marked(affected_col, self.where).withColumn(
            _DELETED_COLUMN, col(_DELETED_COLUMN) | col(affected_col)
        )


@dataclass(frozen=True)
class Insert:
    """Insert one row, given as values by column name. A generated key and the row ID may be omitted."""

    table: TableSpec
    values: Mapping[str, object]

    def __post_init__(self) -> None:
        if not set(self.values) <= set(self.table.columns):
            raise ValueError(
                f"An insert into {self.table.name} may only name {self.table.columns}"
            )

    def apply(
        self, staged: _StagedTable, tables: Tables, affected_col: str
    ) -> DataFrame:
        spec, rows = self.table, tables[self.table]
        values = {
            field.name: self.values.get(field.name, field.default)
            for field in spec.fields
        }
        identity_col = (
            spec.key
            if spec.generates_key
            else spec.row_id if spec.key_may_repeat else None
        )
        provided = {
            name: value
            for name, value in values.items()
            if name != identity_col or value is not None
        }
        if violation := _find_violation(provided, spec, tables):
            raise ChangeRejectedError(violation)
        for unique_col in {spec.key, spec.row_id} & provided.keys():
            if not rows.filter(col(unique_col) == provided[unique_col]).isEmpty():
                raise ChangeRejectedError(PRIMARY_KEY)
        if len(provided) < len(values):
            values[identity_col] = (
                staged.next_key()
                if spec.generates_key
                else next_id(identity_col, staged.rows)
            )
            if violation := _find_violation(
                {identity_col: values[identity_col]}, spec, tables
            ):
                raise ChangeRejectedError(violation)
        flags = {_DELETED_COLUMN: lit(False), affected_col: lit(True)}
        new_row = _single_row_df(rows).withColumns(
            {**_normalize_values(values, spec, rows), **flags}
        )
        return staged.rows.unionByName(new_row, allowMissingColumns=True)


Change = Update | Delete | Insert


class ChangeRecord(NamedTuple):
    """The outcome of one change."""

    step: int
    action: str
    table_name: str
    rows_affected: int
    refused_for: str | None


CHANGE_LOG_SCHEMA = "step int, action string, table_name string, rows_affected bigint, refused_for string"


def run_script(
    tables: Tables,
    script: Sequence[Change],
    writer: TableWriter = lambda spec, rows, metadata: materialize(rows),
    last_ids: Mapping[TableSpec, int] | None = None,
) -> tuple[dict[TableSpec, DataFrame], list[ChangeRecord]]:
    """Apply each change to the result of the previous one. Return the updated tables and one record per change.

    ``tables`` must list parents first; the script's target tables are written children first. Generated keys continue
    after ``last_ids`` and every ID a table has held during the script. The new high-water mark is in its metadata.
    """
    target_tables = {change.table for change in script}
    if unknown_tables := target_tables - tables.keys():
        raise ValueError(
            f"The script changes {unknown_tables.pop().name}, which is not among its tables"
        )
    staged_tables = {
        spec: _StagedTable(spec, tables[spec], (last_ids or {}).get(spec, 0))
        for spec in tables
        if spec in target_tables
    }
    tables, rejections = dict(tables), {}
    for step, change in enumerate(script, start=1):
        staged = staged_tables[change.table]
        try:
            staged.advance(
                step, change.apply(staged, tables, _affected_column_name(step))
            )
        except ChangeRejectedError as error:
            rejections[step] = str(error)
        except HiddenColumnError:
            rejections[step] = HIDDEN_COLUMN
        tables[change.table] = staged.visible()

    counts = {}
    for spec, staged in reversed(staged_tables.items()):
        tables[spec], table_counts = staged.store(writer)
        counts |= table_counts
    return tables, [
        ChangeRecord(
            step,
            type(change).__name__.lower(),
            change.table.name,
            counts.get(step, 0),
            rejections.get(step),
        )
        for step, change in enumerate(script, start=1)
    ]


class _StagedTable:
    """A table with pending changes. ``rows`` includes soft-deleted rows and flags the rows affected by each step."""

    def __init__(self, spec: TableSpec, rows: DataFrame, last_id: int) -> None:
        self.rows = rows.withColumn(_DELETED_COLUMN, lit(False))
        self._spec = spec
        self._columns = rows.columns
        self._last_id = last_id
        self._steps = []

    def marked(self, flag_col: str, where: Column) -> DataFrame:
        return self.rows.withColumn(flag_col, ~col(_DELETED_COLUMN) & is_true(where))

    def advance(self, step: int, rows: DataFrame) -> None:
        self._steps.append(step)
        self.rows = rows if len(self._steps) % _CHANGES_PER_PLAN else materialize(rows)

    def visible(self) -> DataFrame:
        return self.rows.filter(~col(_DELETED_COLUMN)).select(*self._columns)

    def next_key(self) -> int:
        return self.rows.agg(self._counter()).first()[0] + 1

    def store(self, writer: TableWriter) -> tuple[DataFrame, dict[int, int]]:
        """Write the table and return it with the number of rows affected by each step."""
        last_id_aggs = (
            [self._counter().alias(LAST_ID)] if self._spec.generates_key else []
        )
        count_aggs = [
            count_if(_affected_column_name(step)).alias(_affected_column_name(step))
            for step in self._steps
        ]
        observation = Observation()
        self.rows = self.rows.observe(
            observation, count("*"), *last_id_aggs, *count_aggs
        )
        written = writer(
            self._spec,
            self.visible(),
            lambda: {LAST_ID: observation.get[LAST_ID]} if last_id_aggs else {},
        )
        return written, {
            step: observation.get[_affected_column_name(step)] for step in self._steps
        }

    def _counter(self) -> Column:
        return greatest(max_valid_id(self._spec.key), lit(self._last_id))


def _affected_column_name(step: int) -> str:
    return f"_affected_by_{step}"


def _single_row_df(df: DataFrame) -> DataFrame:
    return df.sparkSession.range(1, numPartitions=1).drop("id")


def _normalize_values(
    values: Mapping[str, object], spec: TableSpec, rows: DataFrame
) -> dict[str, Column]:
    """Cast the values to the table's column types and trim trailing spaces from padded fields."""
    padded_cols = {field.name for field in spec.fields if field.padded}
    cast_values = {
        name: lit(value).try_cast(rows.schema[name].dataType)
        for name, value in values.items()
    }
    return {
        name: rtrim(value) if name in padded_cols else value
        for name, value in cast_values.items()
    }


def _find_violation(
    values: Mapping[str, object],
    spec: TableSpec,
    tables: Tables,
    matched_rows: DataFrame | None = None,
) -> str | None:
    """Return a constraint that the values violate, if any. ``matched_rows`` is read only if a value is a Column."""
    rows, parents = tables[spec], dict(tables)
    fields = tuple(
        replace(field, generated=False) for field in spec.fields if field.name in values
    )
    literals = {
        name: value for name, value in values.items() if not isinstance(value, Column)
    }
    if matched_rows is None or len(literals) == len(values):
        matched_rows = _single_row_df(rows)
        for parent in {field.parent for field in fields if field.parent}:
            parent_keys = (
                _normalize_values(values, spec, rows)[field.name]
                for field in fields
                if field.parent == parent
            )
            parents[parent] = tables[parent].filter(col(parent.key).isin(*parent_keys))

    candidates = matched_rows.select(
        *(lit(value).alias(name) for name, value in values.items())
    )
    typed_cols = (name for name, dtype in candidates.dtypes if dtype != "void")
    types_valid = all_of(
        fits_type(candidates, name, rows.schema[name].dataType) for name in typed_cols
    )
    normalized = candidates.withColumns(
        {
            "_fits": types_valid,
            **_normalize_values({name: col(name) for name in values}, spec, rows),
        }
    )
    validated = screen(normalized, TableSpec(spec.name, fields), parents)
    return validated.agg(
        F.min(when(col("_fits"), col(VIOLATION)).otherwise(TYPE))
    ).first()[0]
