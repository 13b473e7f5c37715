"""Relational division: find the entities that have every item in a required set, and the items the others lack."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from tallyard.functions.logic import all_not_null
from tallyard.functions.numbers import bigint
from tallyard.operators.joins import tiled_cross_join, skew_join, union_all
from tallyard.sources.scratch import materialize, materialize_with_count


def materialize_divisor(divisor: DataFrame, item_col: str) -> tuple[DataFrame, int]:
    """Return the distinct non-null items and their count.

    The result is materialized so Spark knows its size and can broadcast a small one without shuffling the fact table.
    """
    return materialize_with_count(
        divisor.filter(all_not_null(item_col)).select(item_col).distinct()
    )


def coverage(
    facts: DataFrame,
    divisor: DataFrame,
    entity_col: str,
    item_col: str,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Count the distinct ``divisor`` items that each entity has (``matched``) out of the total (``required``).

    Includes every non-null entity in ``facts`` or ``universe``, even those with no matches.
    """
    required_df, required_count = materialize_divisor(divisor, item_col)
    lookup_df = required_df.withColumn("_match", col(item_col))
    joined_df = skew_join(
        facts.select(entity_col, item_col), lookup_df, item_col, "left"
    )
    if universe is not None:
        joined_df = union_all([joined_df, universe.select(entity_col)])
    counts = (
        joined_df.filter(all_not_null(entity_col))
        .groupBy(entity_col)
        .agg(count_distinct("_match").alias("matched"))
    )
    return counts.withColumn("required", bigint(required_count))


def divide(
    facts: DataFrame,
    divisor: DataFrame,
    entity_col: str,
    item_col: str,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Return entities that have every item in ``divisor``, and possibly more. An empty divisor matches all entities."""
    counts = coverage(facts, divisor, entity_col, item_col, universe)
    return counts.filter(col("matched") == col("required")).select(entity_col)


def find_entities_with_all(
    facts: DataFrame, entity_col: str, item_col: str, required_items: Collection[object]
) -> DataFrame:
    """Return entities that have every item in a short list of literals. The item filter is pushed down to the scan."""
    if not required_items:
        return facts.filter(all_not_null(entity_col)).select(entity_col).distinct()
    matched_df = facts.filter(
        all_not_null(entity_col) & col(item_col).isin(*required_items)
    )
    counts = matched_df.groupBy(entity_col).agg(
        count_distinct(item_col).alias("matched")
    )
    return counts.filter(col("matched") == len(set(required_items))).select(entity_col)


def find_missing_items(
    facts: DataFrame, divisor: DataFrame, entity_col: str, item_col: str
) -> DataFrame:
    """Return the missing items and their count (``missing``) for entities with some but not all of ``divisor``."""
    required_df, required_count = materialize_divisor(divisor, item_col)
    matched_df = materialize(
        skew_join(facts.filter(all_not_null(entity_col)), required_df, item_col, "semi")
        .select(entity_col, item_col)
        .distinct()
    )
    incomplete_df = (
        matched_df.groupBy(entity_col)
        .agg((required_count - count("*")).alias("missing"))
        .filter(col("missing") > 0)
    )
    return (
        tiled_cross_join(incomplete_df, required_df, matched_df, "_held")
        .filter(~col("_held"))
        .select(entity_col, item_col, "missing")
    )
