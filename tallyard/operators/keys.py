"""Deduplication and top-N selection per key.

Each task reduces its own rows before the shuffle, so hot keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, when

from tallyard.functions.logic import all_not_null

Keys = str | Sequence[str]

# Largest row_number limit that Spark applies before the shuffle as well as after it (window group limit).
MAX_PLACES = 1000


def to_key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def first_per_key(rows: DataFrame, keys: Keys, order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each non-null key."""
    return _select_row_per_key(rows, to_key_list(keys), order_by, min_by)


def last_per_key(rows: DataFrame, keys: Keys, order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each non-null key."""
    return _select_row_per_key(rows, to_key_list(keys), order_by, max_by)


def top_n_per_key(
    rows: DataFrame, keys: Keys, n: int, *order_by: Column | str
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, with their 1-based row number in ``place``."""
    if not 0 < n <= MAX_PLACES:
        raise ValueError(f"places must lie between 1 and {MAX_PLACES}")
    row_number = F.row_number().over(
        Window.partitionBy(*to_key_list(keys)).orderBy(*order_by)
    )
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def last_non_null(column: str, order_by: str) -> Column:
    """Aggregate to the column's last non-null value, ordered by ``order_by``."""
    return max_by(column, when(all_not_null(column), col(order_by))).alias(column)


def _select_row_per_key(
    rows: DataFrame,
    keys: list[str],
    order_by: str,
    agg_func: Callable[[str, str], Column],
) -> DataFrame:
    # Aggregating each column separately lets Spark prune unused columns from the scan. All values come from the same
    # row, provided that rows which tie on the key and sort column are exact duplicates.
    agg_exprs = [
        agg_func(column, order_by).alias(column)
        for column in rows.columns
        if column not in keys
    ]
    return (
        rows.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(*agg_exprs)
        .select(*rows.columns)
    )
