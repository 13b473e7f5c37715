"""Equi-joins that tolerate skewed join keys.

Nothing here forces a broadcast. Spark broadcasts a side that is small enough and shuffles otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from tallyard.functions.logic import all_of, is_true, all_not_null
from tallyard.functions.numbers import bigint
from tallyard.operators.keys import Keys, to_key_list
from tallyard.session import get_shuffle_partitions, get_tile_rows
from tallyard.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_TILES_PER_PARTITION = 8
_TILE_BYTES = 1 << 20


def skew_join(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join on non-null keys so that Spark can split skewed partitions.

    Adaptive query execution only splits a skewed partition if the join has its own shuffles. A plain join reuses the
    shuffle of an adjacent aggregation on the same key, such as the one that deduplicates a master table, and then
    sends all rows of a hot key to one task. The null-safe comparison used here partitions on a derived key that no
    aggregation shares. It matches the same rows as ``=`` because null keys are filtered from the right side.
    Two consecutive skew joins on the same key do share a shuffle, so combine their right sides first.

    Inner and semi joins also include the plain equality predicate, which Spark uses for partition pruning.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"Unsupported join type {how!r}")
    keys = to_key_list(on)
    key_aliases = {key: f"_right_{key}" for key in keys}
    right = right.filter(all_not_null(*keys)).withColumnsRenamed(key_aliases)
    join_condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in key_aliases.items()
    )
    if how in ("inner", "semi"):
        join_condition &= all_of(
            col(key) == col(right_key) for key, right_key in key_aliases.items()
        )
    return left.join(right, join_condition, how).drop(*key_aliases.values())


def semi_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Return left rows whose key exists on the right (``IN``), without adding or removing duplicates."""
    return skew_join(left, right.select(*to_key_list(on)).distinct(), on, "semi")


def anti_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Return left rows whose key does not exist on the right (``NOT EXISTS``), including rows with a null key."""
    return skew_join(left, right.select(*to_key_list(on)).distinct(), on, "anti")


def flag_matches(
    left: DataFrame, right: DataFrame, on: Keys, flag_col: str
) -> DataFrame:
    """Add a non-null boolean ``flag_col`` indicating whether each left row's key exists on the right."""
    right_keys_df = (
        right.select(*to_key_list(on)).distinct().withColumn(flag_col, lit(True))
    )
    return skew_join(left, right_keys_df, on, "left").withColumn(
        flag_col, all_not_null(flag_col)
    )


def passes_not_in(
    value: Column, list_is_empty: Column, list_has_null: Column
) -> Column:
    """Check whether a value with no match in the list passes SQL's ``NOT IN``, given its null semantics."""
    return list_is_empty | (value.isNotNull() & ~list_has_null)


def not_in(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return left rows that satisfy ``key NOT IN (right)``, avoiding the broadcast that Spark forces for it."""
    has_null = right.agg(bool_or(col(key).isNull())).first()[0]
    passes_null_check = passes_not_in(
        col(key), lit(has_null is None), lit(bool(has_null))
    )
    return anti_join(left.filter(passes_null_check), right, key)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def many_to_many_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Inner join on keys that may have many rows on both sides. Rows are first counted per key on each side.

    Spark detects skew in a join's input, not in its output. A key whose output would exceed one tile is therefore
    salted into a grid of tiles, which are joined in separate tasks.
    """
    keys = to_key_list(on)
    tile_rows = get_tile_rows(left.sparkSession)
    left_count = col("_height")
    right_count = col("_width")
    key_counts = _sizes(left, keys, "_height").join(_sizes(right, keys, "_width"), keys)
    grid_sizes = key_counts.filter(
        left_count.cast("double") * right_count > tile_rows * tile_rows
    ).select(
        *keys,
        ceil(
            left_count * least(right_count, lit(tile_rows)) / (tile_rows * tile_rows)
        ).alias("_down"),
        ceil(right_count / tile_rows).alias("_across"),
    )
    grid_sizes, hot_key_count = materialize_with_count(grid_sizes)
    if not hot_key_count:
        return skew_join(left, right, keys)
    left, right = (
        skew_join(df, grid_sizes, keys, "left").fillna(1, ["_down", "_across"])
        for df in (left, right)
    )
    return _join_tiles(
        _place(left, "_down", "_across"), _place(right, "_across", "_down"), keys
    )


def tiled_cross_join(
    left: DataFrame,
    right: DataFrame,
    flagged_pairs: DataFrame | None = None,
    flag_col: str = "marked",
) -> DataFrame:
    """Cross join two DataFrames, for results that require the full Cartesian product.

    Pass the smaller side as ``right``; its size is measured first. If it fits in one tile, it is sent to every task and
    the left side is not shuffled. Otherwise the product is split into tiles that are equi-joined across the cluster.

    ``flagged_pairs`` has the columns of ``right`` plus a key of ``left``. If given, ``flag_col`` indicates which output
    pairs it contains. The flag is computed within each tile, which avoids a join against the full product.
    """
    spark = left.sparkSession
    right_struct = struct(*right.columns)
    right, metrics = materialize_with_metrics(
        right, count=count("*"), bytes=F.sum(octet_length(to_json(right_struct)))
    )
    right_buckets = max(
        1,
        math.ceil(metrics["count"] / get_tile_rows(spark)),
        math.ceil((metrics["bytes"] or 0) / _TILE_BYTES),
    )
    left_buckets = math.ceil(
        _TILES_PER_PARTITION * get_shuffle_partitions(spark) / right_buckets
    )
    grid_size = {"_down": lit(left_buckets), "_across": lit(right_buckets)}
    left = _place(left.withColumns(grid_size), "_down", "_across")
    if flagged_pairs is not None:
        join_keys = [
            *(
                column
                for column in flagged_pairs.columns
                if column not in right.columns
            ),
            "_across",
        ]
        bucketed_pairs = flagged_pairs.withColumn(
            "_across", pmod(xxhash64(*right.columns), lit(right_buckets))
        )
        left = skew_join(
            left,
            bucketed_pairs.groupBy(*join_keys).agg(
                collect_set(right_struct).alias("_marks")
            ),
            join_keys,
            "left",
        )
    if right_buckets == 1:
        pairs = left.drop(*grid_size).select(
            "*", inline(right.agg(collect_list(right_struct)).scalar())
        )
    else:
        pairs = _join_tiles(
            left, _place(right.withColumns(grid_size), "_across", "_down"), keys=[]
        )
    return (
        pairs
        if flagged_pairs is None
        else pairs.withColumn(
            flag_col, is_true(array_contains("_marks", right_struct))
        ).drop("_marks")
    )


def split_by_smaller_side(
    pairs: DataFrame,
    left_rows: DataFrame,
    right_rows: DataFrame,
    left_key: str,
    right_key: str,
) -> tuple[DataFrame, DataFrame]:
    """Split key pairs into those where ``left_key`` has no more rows than ``right_key``, and the rest.

    A pair is dropped if either key has no rows. Expanding only the smaller side of each pair avoids replicating a
    hot key's rows for every pair that it appears in.
    """
    pair_sizes = skew_join(pairs, _sizes(left_rows, [left_key], "_left_size"), left_key)
    pair_sizes = materialize(
        skew_join(pair_sizes, _sizes(right_rows, [right_key], "_right_size"), right_key)
    )
    left_is_smaller = col("_left_size") <= col("_right_size")
    return pair_sizes.filter(left_is_smaller).select(*pairs.columns), pair_sizes.filter(
        ~left_is_smaller
    ).select(*pairs.columns)


def find_shared_items(
    pairs: DataFrame,
    left_items: DataFrame,
    right_items: DataFrame,
    left_key: str,
    right_key: str,
) -> DataFrame:
    """Return one row per key pair and item that both keys have in common.

    ``pairs`` has the columns ``left_key`` and ``right_key``. Each item table has one of them plus the item columns,
    and must have no duplicate rows. For each pair, the smaller item set is looked up in the larger one.
    """
    item_cols = [column for column in left_items.columns if column != left_key]
    left_smaller_df, right_smaller_df = split_by_smaller_side(
        pairs, left_items, right_items, left_key, right_key
    )
    return skew_join(
        skew_join(left_smaller_df, left_items, left_key),
        right_items,
        [right_key, *item_cols],
        "semi",
    ).unionByName(
        skew_join(
            skew_join(right_smaller_df, right_items, right_key),
            left_items,
            [left_key, *item_cols],
            "semi",
        )
    )


def _sizes(rows: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    return rows.groupBy(*keys).agg(count("*").alias(count_col))


def _place(rows: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
    """Assign rows to tiles, replacing the grid dimensions in ``_down`` and ``_across`` with tile coordinates.

    A left row is hashed to one grid row and replicated across it; a right row likewise to one grid column.
    """
    hash_cols = [
        column for column in rows.columns if column not in (salt_col, replica_col)
    ]
    rows = rows.withColumn(salt_col, pmod(xxhash64(*hash_cols), col(salt_col)))
    return rows.withColumn(
        replica_col, explode(sequence(bigint(0), col(replica_col) - 1))
    )


def _join_tiles(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    tile_keys = [*keys, "_down", "_across"]
    # Spark's size estimates ignore replication, and it would coalesce small inputs into one task whatever the output size.
    # The sort-merge hint prevents a broadcast, and the fixed partition count prevents coalescing.
    left, right = (
        df.repartition(get_shuffle_partitions(df.sparkSession), *tile_keys)
        for df in (left, right)
    )
    return left.join(right.hint("merge"), tile_keys).drop("_down", "_across")
