"""Exact set containment and set similarity joins.

A set is represented as one row per owner and item, and is never collected into an array. Candidate pairs are joined
on their rarest items only, so a very frequent item generates no candidates for sets that have a rarer one.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from tallyard.functions.logic import all_not_null
from tallyard.functions.numbers import bigint
from tallyard.operators.joins import many_to_many_join, skew_join
from tallyard.operators.ordering import OrderedGroups
from tallyard.sources.scratch import materialize


def containment_join(
    subsets: DataFrame,
    supersets: DataFrame,
    subset_key: str,
    superset_key: str,
    item_col: str,
) -> DataFrame:
    """Return the (``subset_key``, ``superset_key``) pairs where the superset has all ``size`` items of the subset."""
    subsets = _distinct_members(subsets, subset_key, item_col)
    supersets = _distinct_members(supersets, superset_key, item_col)
    item_counts = supersets.groupBy(item_col).agg(F.count("*").alias("holders"))
    frequency_order = struct(coalesce("holders", lit(0)), item_col)
    probes = (
        skew_join(subsets, item_counts, item_col, "left")
        .groupBy(subset_key)
        .agg(
            min_by(item_col, frequency_order).alias(item_col),
            F.count("*").alias("size"),
            _bit_signature(item_col).alias("wanted"),
        )
    )
    signatures = supersets.groupBy(superset_key).agg(
        F.count("*").alias("room"), _bit_signature(item_col).alias("offered")
    )
    may_contain = (col("size") <= col("room")) & (
        col("wanted").bitwiseAND(col("offered")) == col("wanted")
    )
    candidates = many_to_many_join(
        skew_join(supersets, signatures, superset_key), materialize(probes), item_col
    ).filter(may_contain)

    required_items = skew_join(
        candidates.select(subset_key, superset_key, "size"), subsets, subset_key
    )
    match_counts = (
        skew_join(required_items, supersets, [superset_key, item_col], "semi")
        .groupBy(subset_key, superset_key, "size")
        .count()
    )
    return match_counts.filter(col("count") == col("size")).drop("count")


def similarity_join(
    pairs: DataFrame, owner_col: str, item_col: str, threshold: float
) -> DataFrame:
    """Return all owner pairs ``a`` < ``b`` with Jaccard ``similarity`` >= ``threshold``, and their ``shared`` count.

    Identical sets are deduplicated and compared once, through a representative owner. Candidates come from the prefix
    and positional filters of Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection"
    (WWW 2008), which have no false negatives.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    members = _distinct_members(pairs, owner_col, item_col).toDF("owner", "item")
    owner_mapping = materialize(_assign_representatives(members))
    distinct_sets = owner_mapping.filter(col("owner") == col("representative")).select(
        "owner", "size"
    )
    members = materialize(skew_join(members, distinct_sets, "owner"))

    candidate_items = skew_join(
        _prefix_filter_candidates(members, min_similarity),
        members.select(col("owner").alias("a"), "item"),
        "a",
    )
    overlaps = (
        skew_join(
            candidate_items,
            members.select(col("owner").alias("b"), "item"),
            ["b", "item"],
            "semi",
        )
        .groupBy("a", "b", "sizes")
        .agg(F.count("*").alias("shared"))
        .select("a", "b", "shared", (col("sizes") - col("shared")).alias("either"))
    )
    similar_pairs = overlaps.filter(
        _meets_threshold(col("shared"), min_similarity, col("either"))
    )
    self_pairs = distinct_sets.select("owner", "owner", "size", "size").toDF(
        *similar_pairs.columns
    )
    return _expand_duplicate_sets(similar_pairs.union(self_pairs), owner_mapping)


def _distinct_members(pairs: DataFrame, owner_col: str, item_col: str) -> DataFrame:
    return materialize(
        pairs.filter(all_not_null(owner_col, item_col))
        .select(owner_col, item_col)
        .distinct()
    )


def _bit_signature(item_col: str) -> Column:
    """Aggregate items into a 64-bit signature, each setting one bit. A subset sets no bit that its superset lacks."""
    return bit_or(
        call_function("shiftleft", bigint(1), pmod(F.hash(item_col), lit(64)))
    )


def _meets_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    """Check ``count >= threshold * total`` in integer arithmetic, so that a value exactly on the threshold passes."""
    return count * threshold.denominator >= total * threshold.numerator


def _assign_representatives(members: DataFrame) -> DataFrame:
    """Return each owner's set size and the minimum owner with an identical set, matched by a 128-bit fingerprint."""
    hash_aggs = [
        bit_xor(xxhash64(lit(half), "item")).alias(half) for half in ("high", "low")
    ]
    fingerprints = members.groupBy("owner").agg(F.count("*").alias("size"), *hash_aggs)
    fingerprint_cols = ["size", "high", "low"]
    representatives = fingerprints.groupBy(*fingerprint_cols).agg(
        F.min("owner").alias("representative")
    )
    return skew_join(fingerprints, representatives, fingerprint_cols).select(
        "owner", "size", "representative"
    )


def _prefix_filter_candidates(
    members: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return candidate pairs of a smaller set ``a`` and a larger set ``b``, with the sum of their sizes.

    With items sorted by ascending frequency, the overlap of two sets is bounded by the shorter suffix starting at
    their first common item. ``rest`` is the suffix length; items unique to one set sort first and never count in it.
    """
    item_counts = members.groupBy("item").agg(F.count("*").alias("holders"))
    shared_items = skew_join(members, item_counts.filter(col("holders") > 1), "item")
    by_frequency_desc = OrderedGroups.of(
        shared_items.withColumn("rarity", -col("holders")), "owner", ["rarity", "item"]
    )
    ranked = by_frequency_desc.running_count("rest").frame()
    prefixes = materialize(
        ranked.filter(_meets_threshold(col("rest"), min_similarity, col("size"))).drop(
            "holders", "rarity"
        )
    )

    min_overlap = min_similarity / (
        1 + min_similarity
    )  # Required overlap as a fraction of the summed set sizes
    columns = ["item", "owner", "size", "rest"]
    index_prefixes = prefixes.filter(
        _meets_threshold(col("rest"), 2 * min_overlap, col("size"))
    ).select(*columns)
    prefix_matches = many_to_many_join(
        prefixes.select(*columns).toDF("item", "b", "size_b", "rest_b"),
        index_prefixes.toDF("item", "a", "size_a", "rest_a"),
        "item",
    )
    total_size = col("size_a") + col("size_b")
    is_ordered = struct("size_a", "a") < struct("size_b", "b")
    candidates = prefix_matches.filter(
        is_ordered
        & _meets_threshold(least("rest_a", "rest_b"), min_overlap, total_size)
    )
    return candidates.select("a", "b", total_size.alias("sizes")).distinct()


def _expand_duplicate_sets(matches: DataFrame, owner_mapping: DataFrame) -> DataFrame:
    """Expand matches between representatives into matches between all the owners they represent."""
    owner_mapping = owner_mapping.select("representative", "owner")
    expanded = many_to_many_join(
        skew_join(owner_mapping.toDF("a", "first"), matches, "a"),
        owner_mapping.toDF("b", "second"),
        "b",
    )
    return expanded.filter(
        (col("a") != col("b")) | (col("first") < col("second"))
    ).select(
        least("first", "second").alias("a"),
        greatest("first", "second").alias("b"),
        "shared",
        (col("shared") / col("either")).alias("similarity"),
    )
