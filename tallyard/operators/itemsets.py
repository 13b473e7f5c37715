"""Frequent pairs and triples using the level-wise Apriori algorithm (Agrawal and Srikant, VLDB 1994)."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    posexplode,
    size,
    sort_array,
)

from tallyard.functions.logic import all_not_null
from tallyard.operators.joins import skew_join, union_all
from tallyard.sources.scratch import materialize


def find_frequent_itemsets(
    rows: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: float,
    min_baskets: int = 1,
) -> DataFrame:
    """Find the itemsets of size two or three that meet both the ``min_baskets`` and ``min_support`` thresholds.

    Returns the items ``a`` < ``b`` < ``c`` (null for a pair), the number of ``baskets`` that contain them, and that
    number as a fraction of all baskets (``support``).

    Baskets are filtered to frequent items before being collected into arrays. There are at most (mean basket size /
    ``min_support``) frequent items, regardless of the size of the table or its largest basket. Identical baskets are
    then deduplicated into one weighted row, and a triple is only generated if all three of its pairs are frequent.
    """
    if not 0 < min_support <= 1:
        raise ValueError("min_share must lie in (0, 1]")
    basket_items = materialize(
        rows.filter(all_not_null(basket_col, item_col))
        .select(basket_col, item_col)
        .distinct()
    )
    basket_count = basket_items.select(basket_col).distinct().count()
    is_frequent = col("baskets") >= max(
        min_baskets, math.ceil(Fraction(str(min_support)) * basket_count)
    )

    frequent_items = materialize(
        basket_items.groupBy(item_col)
        .agg(count("*").alias("baskets"))
        .filter(is_frequent)
    )
    basket_arrays = (
        skew_join(basket_items, frequent_items, item_col, "semi")
        .groupBy(basket_col)
        .agg(sort_array(collect_list(item_col)).alias("rest"))
    )
    weighted_baskets = materialize(
        basket_arrays.filter(size("rest") > 1)
        .groupBy("rest")
        .agg(count("*").alias("weight"))
    )

    def count_frequent_itemsets(prefixes: DataFrame, *item_cols: str) -> DataFrame:
        candidates_df = prefixes.withColumn(item_cols[-1], explode("rest"))
        return (
            candidates_df.groupBy(*item_cols)
            .agg(F.sum("weight").alias("baskets"))
            .filter(is_frequent)
        )

    item_prefixes = _extend_itemsets(weighted_baskets, "a")
    frequent_pairs = materialize(count_frequent_itemsets(item_prefixes, "a", "b"))
    pair_lookup = frequent_pairs.groupBy("a").agg(collect_list("b").alias("partners"))
    pair_prefixes = _extend_itemsets(
        _prune_infrequent_pairs(item_prefixes, pair_lookup, "a"), "b"
    )
    frequent_triples = count_frequent_itemsets(
        _prune_infrequent_pairs(pair_prefixes, pair_lookup, "b"), "a", "b", "c"
    )
    return union_all([frequent_triples, frequent_pairs]).withColumn(
        "support", col("baskets") / max(basket_count, 1)
    )


def _extend_itemsets(rows: DataFrame, item_col: str) -> DataFrame:
    """Explode ``rest`` into ``item_col``, keeping the items after each one as the new ``rest``."""
    exploded_df = rows.select("*", posexplode("rest").alias("_position", item_col))
    return exploded_df.withColumn(
        "rest", F.slice("rest", col("_position") + 2, size("rest"))
    ).drop("_position")


def _prune_infrequent_pairs(
    rows: DataFrame, pair_lookup: DataFrame, item_col: str
) -> DataFrame:
    """Filter ``rest`` to the items that form a frequent pair with the item in ``item_col``."""
    joined_df = skew_join(rows, pair_lookup.toDF(item_col, "partners"), item_col)
    return joined_df.withColumn(
        "rest", sort_array(array_intersect("rest", "partners"))
    ).drop("partners")
