"""Predicate helpers for SQL's three-valued logic."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated without dropping rows."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to Parquet scans."""
    return all_of(col(column).isNotNull() for column in columns)


def columns_equal(**values: object) -> Column:
    """Check that each named column equals the given value."""
    return all_of(col(column) == lit(value) for column, value in values.items())
