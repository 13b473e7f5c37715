"""Minimal set covers (no redundant members), computed for many groups at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, xxhash64

from tallyard.operators.joins import anti_join, semi_join, skew_join, union_all
from tallyard.sources.scratch import materialize, materialize_with_count, release


def find_minimal_cover(
    candidates_df: DataFrame, group_col: str, member_col: str, item_col: str
) -> DataFrame:
    """Return, per group, a set of members that covers all of its items and has no redundant member.

    ``candidates_df`` has one row per group, member and item. Each iteration runs two steps on the uncovered items:

    1. Select every member that is the only remaining candidate for some item, and mark its items as covered. No other
       selected member has that item, so the member never becomes redundant.
    2. For each item, find the member with the most uncovered items. Drop members that are not the best for any item.

    A member ranked below every member it overlaps with is either dropped or selected, so each iteration makes progress
    throughout every group. All steps are joins and aggregations, so even the largest group is spread over the cluster.
    """
    candidates_df, remaining_count = materialize_with_count(
        candidates_df.select(group_col, member_col, item_col)
    )
    selected_dfs = [candidates_df.select(group_col, member_col).limit(0)]
    while remaining_count:
        member_counts = candidates_df.groupBy(group_col, item_col).agg(
            count("*").alias("rivals"), F.min(member_col).alias(member_col)
        )
        essential_df = materialize(
            member_counts.filter(col("rivals") == 1)
            .select(group_col, member_col)
            .distinct()
        )
        selected_dfs.append(essential_df)
        covered_df = skew_join(
            candidates_df, essential_df, [group_col, member_col], "semi"
        )
        uncovered_df, remaining_count = materialize_with_count(
            anti_join(candidates_df, covered_df, [group_col, item_col])
        )
        release(candidates_df)
        if remaining_count:
            candidates_df = materialize(
                semi_join(
                    uncovered_df,
                    _best_member_per_item(
                        uncovered_df, group_col, member_col, item_col
                    ),
                    [group_col, member_col],
                )
            )
        release(uncovered_df)
    return union_all(selected_dfs)


def _best_member_per_item(
    candidates_df: DataFrame, group_col: str, member_col: str, item_col: str
) -> DataFrame:
    item_counts = candidates_df.groupBy(group_col, member_col).agg(
        count("*").alias("gain")
    )
    # Break ties by hash so a long chain of tied members resolves in parallel; by name it would shrink from one end only.
    sort_key = struct("gain", xxhash64(member_col), member_col)
    return (
        skew_join(candidates_df, item_counts, [group_col, member_col])
        .groupBy(group_col, item_col)
        .agg(max_by(member_col, sort_key).alias(member_col))
    )
