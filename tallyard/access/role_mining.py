"""Role mining: find roles that could replace direct grants.

A role with m members and r rights replaces m x r grants with m memberships and r grants. It only contains rights that
every member already holds, so adopting it does not change anyone's access.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    bit_and,
    bit_or,
    bit_xor,
    call_function,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    format_string,
    inline,
    lit,
    max_by,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyard.access.rights import RIGHT_COLUMNS
from tallyard.functions.numbers import bigint
from tallyard.operators.joins import many_to_many_join, skew_join, union_all
from tallyard.operators.ordering import add_row_numbers
from tallyard.sources.scratch import (
    materialize,
    materialize_with_count,
    release,
    scratch_scope,
)

# One MinHash per LSH band gives large groups with few common rights; two give small groups with many.
_MINHASHES_PER_CANDIDATE = (1, 2) * 6
_MINHASH_SEARCHES = 4
_GRANT_COLUMNS = ("user_name", "right")


def propose_roles(grants: DataFrame, min_members: int = 3) -> DataFrame:
    """Return the direct grants (``user_name`` and right) that proposed roles would replace, each with one ``role_name``.

    Each row also includes the role's ``members`` and ``rights`` counts and its ``grants_saved``.

    MinHash LSH buckets users with similar rights into candidate groups, avoiding pairwise comparisons. Each user is
    assigned to the candidate with the highest savings per member, and the search repeats on the remaining grants until
    it saves nothing. MinHash finds small overlaps only by chance, so larger inputs need ever more iterations. If each
    of the first few iterations finds savings, an exhaustive search therefore handles the remainder.
    """
    with scratch_scope(grants.sparkSession) as retain:
        grants = materialize(grants.select("user_name", *RIGHT_COLUMNS))
        right_ids = add_row_numbers(
            grants.select(*RIGHT_COLUMNS).distinct(), RIGHT_COLUMNS, "right"
        )
        (remaining, num_remaining), replaced = (
            materialize_with_count(skew_join(grants, right_ids, RIGHT_COLUMNS)),
            [],
        )
        for _ in range(_MINHASH_SEARCHES):
            # Seed with the remaining grant count so that hashes differ per iteration but stay deterministic.
            covered, num_covered = materialize_with_count(
                _search_by_minhash(remaining, num_remaining, min_members)
            )
            replaced.append(covered)
            if num_covered == 0:
                break
            remaining, num_remaining = materialize_with_count(
                skew_join(remaining, covered, _GRANT_COLUMNS, "anti")
            )
        else:
            replaced += _search_by_pairs(remaining.select(*_GRANT_COLUMNS), min_members)
        role_name = format_string("proposed_%016x", "role").alias("role_name")
        proposals = skew_join(union_all(replaced), right_ids, "right")
        return retain(
            proposals.select(
                role_name,
                "user_name",
                *RIGHT_COLUMNS,
                "members",
                "rights",
                "grants_saved",
            )
        )


def _search_by_minhash(grants: DataFrame, seed: int, min_members: int) -> DataFrame:
    """Assign each user to their best LSH bucket, keyed by one or two MinHashes, and return the replaced grants."""
    bucket_keys = [
        xxhash64(
            *(
                F.min(xxhash64("hash", lit(band), lit(hash_index)))
                for hash_index in range(num_hashes)
            )
        )
        for band, num_hashes in enumerate(_MINHASHES_PER_CANDIDATE)
    ]
    hashes_by_user = grants.withColumn(
        "hash", xxhash64(lit(seed), *RIGHT_COLUMNS)
    ).groupBy("user_name")
    signatures = materialize(
        hashes_by_user.agg(
            array(*bucket_keys).alias("groups"),
            bit_or(_right_bitmask("right")).alias("mask"),
        )
    )
    candidates = signatures.select("user_name", "mask", explode("groups").alias("role"))
    best_role = max_by("role", struct("merit", "role")).alias("role")
    assignments = materialize(
        _build_candidate_roles(candidates, grants, min_members)
        .groupBy("user_name")
        .agg(best_role)
    )
    return _explode_replaced_grants(
        _build_candidate_roles(
            assignments.withColumn("mask", bigint(-1)), grants, min_members
        )
    )


def _search_by_pairs(grants: DataFrame, min_members: int) -> list[DataFrame]:
    """Search exhaustively until no role would save any grants, and return the grants replaced in each iteration.

    A role needs at least two rights to save anything, so the holders of each pair of rights form the full candidate
    set. Users are greedily assigned to non-overlapping roles, best first. Grants covered by no candidate are pruned.
    """
    min_members = max(min_members, 2)
    grants = skew_join(
        grants,
        grants.groupBy("right").count().filter(col("count") >= min_members),
        "right",
        "semi",
    )
    masks = grants.groupBy("user_name").agg(
        bit_or(_right_bitmask("right")).alias("mask")
    )
    (grants, num_remaining), replaced = (
        materialize_with_count(skew_join(grants, masks, "user_name")),
        [],
    )
    while num_remaining:
        pairs = many_to_many_join(
            grants, grants.select("user_name", col("right").alias("other")), "user_name"
        )
        role_id = xxhash64(lit(len(replaced)), "right", "other").alias("role")
        candidates = pairs.filter(col("right") < col("other")).select(
            "user_name", "mask", role_id
        )
        ranked_roles = sort_array(
            collect_list(struct("merit", "role", "common")), asc=False
        )
        user_candidates = (
            _build_candidate_roles(candidates, grants, min_members)
            .groupBy("user_name")
            .agg(ranked_roles.alias("offers"))
        )
        candidate_rights = array_distinct(flatten("offers.common")).alias("offered")
        selections = materialize(
            user_candidates.select(
                "user_name",
                _select_disjoint_roles(col("offers")).alias("chosen"),
                candidate_rights,
            )
        )

        assignments = selections.select("user_name", inline("chosen"))
        role_sizes = (
            assignments.groupBy("role")
            .agg(count("*").alias("members"))
            .filter(col("members") >= min_members)
        )
        replaced.append(
            materialize(
                _explode_replaced_grants(
                    _filter_roles_with_savings(
                        skew_join(assignments, role_sizes, "role")
                    )
                )
            )
        )
        mask = aggregate(
            "offered",
            bigint(0),
            lambda acc, right_id: acc.bitwiseOR(_right_bitmask(right_id)),
        )
        candidate_grants = selections.withColumn("mask", mask).select(
            "user_name", "mask", explode("offered").alias("right")
        )
        previous_grants, (grants, num_remaining) = grants, materialize_with_count(
            skew_join(candidate_grants, replaced[-1], _GRANT_COLUMNS, "anti")
        )
        release(previous_grants, selections)
    return replaced


def _build_candidate_roles(
    groups: DataFrame, grants: DataFrame, min_members: int
) -> DataFrame:
    """Return one row per member of each group that would save grants as a role, with the group's ``common`` rights.

    Groups with identical members are deduplicated. A member's ``mask`` has a bit set for each right they hold, so
    only rights whose bit is set in every member's mask need to be counted.
    """
    aggregates = count("*"), bit_and("mask"), bit_xor(xxhash64("user_name"))
    group_stats = (
        groups.groupBy("role").agg(*aggregates).toDF("role", "members", "mask", "crew")
    )
    group_stats = group_stats.filter(col("members") >= min_members).groupBy(
        "members", "mask", "crew"
    )
    group_stats = group_stats.agg(F.max("role").alias("role")).drop("crew")
    members = materialize(skew_join(groups.drop("mask"), group_stats, "role"))
    member_grants = skew_join(
        grants.select(*_GRANT_COLUMNS), members, "user_name"
    ).filter(col("mask").bitwiseAND(_right_bitmask("right")) != 0)
    common_rights = (
        member_grants.groupBy("role", "members", "right")
        .count()
        .filter(col("count") == col("members"))
    )
    roles = _filter_roles_with_savings(
        common_rights.groupBy("role", "members").agg(
            collect_list("right").alias("common")
        )
    )
    return skew_join(members.select("user_name", "role"), roles, "role")


def _filter_roles_with_savings(roles: DataFrame) -> DataFrame:
    """Keep roles that reduce the grant count, adding ``grants_saved`` and ``merit`` (grants saved per member)."""
    num_members = col("members")
    num_rights = size("common")
    grants_saved = num_members * num_rights - num_members - num_rights
    return roles.filter(grants_saved > 0).withColumns(
        {"grants_saved": grants_saved, "merit": grants_saved / num_members}
    )


def _select_disjoint_roles(candidates: Column) -> Column:
    """Greedily select candidates in order, skipping any that share a right with one already selected."""

    def append_if_disjoint(selected: Column, candidate: Column) -> Column:
        overlaps = arrays_overlap(flatten(selected["common"]), candidate["common"])
        return when(overlaps, selected).otherwise(concat(selected, array(candidate)))

    return aggregate(
        candidates,
        array().cast("array<struct<merit:double,role:bigint,common:array<bigint>>>"),
        append_if_disjoint,
    )


def _explode_replaced_grants(memberships: DataFrame) -> DataFrame:
    num_rights = size("common").cast("bigint").alias("rights")
    right_id = explode("common").alias("right")
    return memberships.select(
        "role", "user_name", "members", num_rights, "grants_saved", right_id
    )


def _right_bitmask(right_id: Column | str) -> Column:
    """Return a 64-bit mask with only bit ``right_id % 64`` set."""
    return call_function("shiftleft", bigint(1), pmod(right_id, lit(64)).cast("int"))
