"""Bulk constraint checks: validate rows before a write and report violations in stored tables.

Keys are compared exactly by default. With ``loose_keys``, string keys ignore case, accents and trailing spaces.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    char_length,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    rtrim,
    struct,
    when,
)
from pyspark.sql.types import DataType

from tallyard.functions.logic import any_of, all_not_null
from tallyard.functions.numbers import (
    is_integer_string,
    unsigned_problem,
    unsigned_text_problem,
)
from tallyard.functions.text import normalize_key
from tallyard.model.spec import Field, TableSpec
from tallyard.operators.joins import (
    anti_join,
    flag_matches,
    semi_join,
    skew_join,
    union_all,
)
from tallyard.sources.scratch import materialize

NOT_NULL = "not_null"
TYPE = "type"
LENGTH = "length"
UNSIGNED = "unsigned"
FOREIGN_KEY = "foreign_key"
PRIMARY_KEY = "primary_key"

# In order of precedence: a row that violates several rules is reported under the first.
ROW_RULES = (NOT_NULL, TYPE, LENGTH, UNSIGNED, FOREIGN_KEY)

# Column added by validation that names the violated rule. It is null for valid rows.
VIOLATION = "violation"

Tables = Mapping[TableSpec, DataFrame]

_COMPARISON_KEY = "_compared_key"


def screen(
    rows: DataFrame,
    spec: TableSpec,
    parents: Tables,
    rules: Sequence[str] = ROW_RULES,
    loose_keys: bool = False,
) -> DataFrame:
    """Validate input rows, adding a ``violation`` column with the first of ``rules`` that each row violates.

    Generated columns are skipped because the table populates them. With ``loose_keys``, each validated foreign key
    also gets the column named by :func:`parent_spelling`.
    """
    fields = [field for field in spec.fields if not field.generated]
    flagged_df = (
        _flag_parent_matches(rows, spec, parents, loose_keys)
        if FOREIGN_KEY in rules
        else rows
    )
    rule_conditions = {
        rule: any_of(_violation_conditions(fields, rule).values()) for rule in rules
    }
    if TYPE in rules:
        mismatched_fields = (
            field
            for field in fields
            if (field.name, field.offered_type) not in rows.dtypes
        )
        rule_conditions[TYPE] |= any_of(
            ~fits_type(rows, field.name, field.offered_type)
            for field in mismatched_fields
        )
    first_violation = coalesce(
        *(when(condition, rule) for rule, condition in rule_conditions.items())
    )
    parent_key_cols = map(
        parent_spelling,
        spec.foreign_keys if loose_keys and FOREIGN_KEY in rules else (),
    )
    return flagged_df.select(
        *rows.columns, *parent_key_cols, first_violation.alias(VIOLATION)
    )


def parent_spelling(field: Field) -> str:
    """Return the name of the column that holds the matched parent key (null if unmatched) under ``loose_keys``."""
    return f"{field.name}_of_parent"


def loose_matches(
    rows: DataFrame, column: str, parent_df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Map each distinct value of ``column`` to the smallest parent ``key`` that it matches after normalization.

    The parent key is returned in ``output_col``, and unmatched values are dropped. Normalized comparison is slow, so
    it runs once per distinct value. Callers join their rows to the result on exact equality.
    """
    values_df = rows.select(column).distinct()
    keys_df = parent_df.select(col(key).alias(output_col))
    keys_df = keys_df.groupBy(
        comparison_key(keys_df, output_col, loose_keys=True).alias(_COMPARISON_KEY)
    ).agg(F.min(output_col).alias(output_col))
    return (
        values_df.withColumn(
            _COMPARISON_KEY, comparison_key(values_df, column, loose_keys=True)
        )
        .join(keys_df, _COMPARISON_KEY)
        .drop(_COMPARISON_KEY)
    )


def fits_type(rows: DataFrame, column: str, target_type: DataType | str) -> Column:
    """Check whether a column's value is null or can be cast to ``target_type`` without loss."""
    value = col(column)
    return (
        value.try_cast(target_type)
        .try_cast(rows.schema[column].dataType)
        .eqNullSafe(value)
    )


def comparison_key(rows: DataFrame, column: str, loose_keys: bool) -> Column:
    """Return the expression used to compare a key column. String keys are normalized if ``loose_keys`` is set."""
    return (
        normalize_key(col(column))
        if loose_keys and (column, "string") in rows.dtypes
        else col(column)
    )


def flag_primary_key_violations(
    validated_df: DataFrame, key: str, order_by: str, stored: DataFrame | None = None
) -> DataFrame:
    """Flag valid rows as ``primary_key`` if their key is in ``stored`` or in a valid row with a lower ``order_by``.

    Rows that violate another rule do not reserve their key, and null keys never conflict.
    """
    is_valid = col(VIOLATION).isNull()
    candidates_df = validated_df.filter(is_valid & all_not_null(key))
    if stored is not None:
        # The semi join can broadcast a small batch, so the anti join avoids shuffling all stored keys.
        candidates_df = anti_join(
            candidates_df, semi_join(stored, validated_df, key), key
        )
    first_rows_df = candidates_df.groupBy(key).agg(F.min(order_by).alias("_winner"))
    is_duplicate = (
        is_valid & all_not_null(key) & ~col(order_by).eqNullSafe(col("_winner"))
    )
    joined_df = skew_join(validated_df, first_rows_df, key, "left")
    return joined_df.withColumn(
        VIOLATION, when(is_duplicate, PRIMARY_KEY).otherwise(col(VIOLATION))
    ).drop("_winner")


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated_df.filter(col(VIOLATION).isNull()).drop(VIOLATION)


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, each with the name of the violated rule."""
    return validated_df.filter(all_not_null(VIOLATION))


def outcome(success_label: str) -> Column:
    """Return the ``outcome`` column for a validated row: its violation, or ``success_label`` if it has none."""
    return coalesce(VIOLATION, lit(success_label)).alias("outcome")


def row_origin_columns(spec: TableSpec) -> list[Column]:
    """Return the ``table_name`` and ``row_no`` columns, which identify a row in a multi-table report."""
    return [lit(spec.name).alias("table_name"), col(spec.row_id).alias("row_no")]


def find_null_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per null in a required column."""
    return _list_violations(
        rows,
        spec,
        {
            field: (condition, [])
            for field, condition in _violation_conditions(spec.fields, NOT_NULL).items()
        },
    )


def find_length_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per string over its length limit, with ``actual_length`` and ``max_length`` in characters."""
    checks = {
        field: (
            condition,
            [
                _field_length(field).alias("actual_length"),
                lit(field.max_length).alias("max_length"),
            ],
        )
        for field, condition in _violation_conditions(spec.fields, LENGTH).items()
    }
    return _list_violations(rows, spec, checks)


def find_range_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per value that does not fit its unsigned column, with the reason in ``problem``."""
    range_errors = {
        field: _range_problem(field) for field in spec.fields if field.unsigned
    }
    checks = {
        field: (error.isNotNull(), [error.alias("problem")])
        for field, error in range_errors.items()
    }
    return _list_violations(rows, spec, checks)


def find_orphans(
    rows: DataFrame, spec: TableSpec, parents: Tables, loose_keys: bool = False
) -> DataFrame:
    """Return one row per non-null foreign key value with no parent row, with the ``missing_key`` as a string."""
    if not spec.foreign_keys:
        raise ValueError(f"{spec.name} declares no foreign key")
    return union_all(
        anti_join(
            rows.filter(all_not_null(field.name)),
            _get_valid_foreign_keys(rows, field, parents, loose_keys),
            field.name,
        ).select(
            *row_origin_columns(spec),
            lit(field.name).alias("column_name"),
            col(field.name).cast("string").alias("missing_key"),
        )
        for field in spec.foreign_keys
    )


def find_duplicate_keys(
    rows: DataFrame, spec: TableSpec, loose_keys: bool = False
) -> DataFrame:
    """Return rows with a duplicate key, with the number of ``copies`` and whether their values are ``conflicting``."""
    rows = rows.withColumn(_COMPARISON_KEY, comparison_key(rows, spec.key, loose_keys))
    variant_counts = rows.groupBy(_COMPARISON_KEY, *spec.value_columns).agg(
        count("*").alias("copies")
    )
    key_counts = variant_counts.groupBy(_COMPARISON_KEY).agg(
        F.sum("copies").alias("copies"), (count("*") > 1).alias("conflicting")
    )
    return skew_join(
        rows, key_counts.filter(col("copies") > 1), _COMPARISON_KEY
    ).select(
        *row_origin_columns(spec),
        col(spec.key).cast("string").alias("key_value"),
        "copies",
        "conflicting",
    )


def find_blocked_deletes(
    deletes_df: DataFrame, child_df: DataFrame, foreign_key: Field
) -> DataFrame:
    """Return the parent keys in ``deletes_df`` that child rows still reference, with the number of ``children``."""
    parent = foreign_key.parent
    child_counts = child_df.groupBy(col(foreign_key.name).alias(parent.key)).agg(
        count("*").alias("children")
    )
    return skew_join(
        deletes_df.select(parent.key).distinct(), child_counts, parent.key
    ).select(
        lit(parent.name).alias("table_name"),
        col(parent.key).cast("string").alias("key_value"),
        "children",
    )


def summarize_rules(rows: DataFrame, spec: TableSpec, parents: Tables) -> DataFrame:
    """Return one row per rule declared on the table, with ``total_rows``, ``bad_rows`` and whether it ``passed``.

    A row is counted under every rule that it violates, and all rules are counted in a single pass.
    """
    flagged_df = _flag_parent_matches(rows, spec, parents)
    rule_conditions = {
        rule: any_of(conditions.values())
        for rule in ROW_RULES
        if (conditions := _violation_conditions(spec.fields, rule))
    }
    if spec.key_may_repeat:
        duplicate_keys_df = rows.groupBy(spec.key).count().filter(col("count") > 1)
        flagged_df = flag_matches(flagged_df, duplicate_keys_df, spec.key, "_repeated")
        rule_conditions[PRIMARY_KEY] = col("_repeated")
    counts = flagged_df.agg(
        count("*").alias("total_rows"),
        *(count_if(c).alias(rule) for rule, c in rule_conditions.items()),
    )
    return counts.unpivot(
        "total_rows", list(rule_conditions), "rule", "bad_rows"
    ).select(
        lit(spec.name).alias("table_name"),
        "rule",
        "total_rows",
        "bad_rows",
        (col("bad_rows") == 0).alias("passed"),
    )


def _violation_conditions(fields: Sequence[Field], rule: str) -> dict[Field, Column]:
    """Map each field that declares the rule to a condition that is true when its value violates the rule."""
    if rule == NOT_NULL:
        return {field: col(field.name).isNull() for field in fields if field.required}
    if rule == TYPE:
        return {
            field: ~is_integer_string(col(field.name))
            for field in fields
            if field.offered_as == "string"
        }
    if rule == LENGTH:
        return {
            field: _field_length(field) > field.max_length
            for field in fields
            if field.max_length is not None
        }
    if rule == UNSIGNED:
        return {
            field: _range_problem(field).isin("negative", "too_large")
            for field in fields
            if field.unsigned
        }
    if rule == FOREIGN_KEY:
        return {
            field: all_not_null(field.name) & ~col(_has_parent(field))
            for field in fields
            if field.parent
        }
    raise ValueError(f"{rule!r} is not a rule about single rows")


def _field_length(field: Field) -> Column:
    return char_length(rtrim(field.name) if field.padded else field.name)


def _range_problem(field: Field) -> Column:
    return (
        unsigned_text_problem if field.offered_as == "string" else unsigned_problem
    )(col(field.name))


def _has_parent(field: Field) -> str:
    return f"_{field.name}_has_parent"


def _get_valid_foreign_keys(
    rows: DataFrame, field: Field, parents: Tables, loose_keys: bool
) -> DataFrame:
    """Return the foreign key values that match a parent row, for use in an exact-match join."""
    parent_df = parents[field.parent]
    key = field.parent.key
    if loose_keys:
        return materialize(
            loose_matches(rows, field.name, parent_df, key, parent_spelling(field))
        )
    return parent_df.select(col(key).alias(field.name))


def _flag_parent_matches(
    rows: DataFrame, spec: TableSpec, parents: Tables, loose_keys: bool = False
) -> DataFrame:
    flagged_df = rows
    for field in spec.foreign_keys:
        valid_keys_df = _get_valid_foreign_keys(rows, field, parents, loose_keys)
        flag_col = _has_parent(field)
        if loose_keys:
            flagged_df = skew_join(
                flagged_df, valid_keys_df, field.name, "left"
            ).withColumn(flag_col, all_not_null(parent_spelling(field)))
        else:
            flagged_df = flag_matches(flagged_df, valid_keys_df, field.name, flag_col)
    return flagged_df


def _list_violations(
    rows: DataFrame,
    spec: TableSpec,
    checks: Mapping[Field, tuple[Column, list[Column]]],
) -> DataFrame:
    """Return one row per failed field check, with its detail columns, in a single scan."""
    if not checks:
        raise ValueError(f"No column of {spec.name} declares the rule to be checked")
    violation_structs = [
        when(condition, struct(lit(field.name).alias("column_name"), *details))
        for field, (condition, details) in checks.items()
    ]
    invalid_df = rows.filter(any_of(condition for condition, _ in checks.values()))
    return invalid_df.select(
        *row_origin_columns(spec), inline(array_compact(array(*violation_structs)))
    )
