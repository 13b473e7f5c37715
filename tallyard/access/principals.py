"""Principals (users, roles and PUBLIC) and how users inherit rights from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, bool_or, col, count, lit, struct, xxhash64

from tallyard.functions.logic import columns_equal, all_not_null
from tallyard.operators.joins import (
    tiled_cross_join,
    many_to_many_join,
    semi_join,
    skew_join,
    union_all,
)
from tallyard.operators.paths import shortest_paths
from tallyard.sources.scratch import materialize

PUBLIC = "PUBLIC"

# Sources from which a user can obtain a right.
DIRECT = "direct"
VIA_ROLE = "via_role"
VIA_PUBLIC = "via_public"


def users(log: DataFrame, role_members: DataFrame) -> DataFrame:
    """Return the distinct ``user_name`` of every grantee and member that is neither a role nor PUBLIC."""
    grantees_and_members = (
        log.select("grantee")
        .union(role_members.select("member"))
        .withColumn("is_role", lit(False))
    )
    names = grantees_and_members.union(
        role_members.select("role_name", lit(True))
    ).toDF("user_name", "is_role")
    principals = (
        names.filter(col("user_name") != PUBLIC)
        .groupBy("user_name")
        .agg(bool_or("is_role").alias("is_role"))
    )
    return principals.filter(~col("is_role")).select("user_name")


def get_direct_memberships(role_members: DataFrame) -> DataFrame:
    """Return the distinct direct memberships (``member``, ``role_name``)."""
    return (
        role_members.filter(all_not_null("member", "role_name"))
        .select("member", "role_name")
        .distinct()
    )


def resolve_nested_memberships(
    role_members: DataFrame, only_roles: DataFrame | None = None
) -> DataFrame:
    """Return the transitive closure of memberships (``member``, ``role_name``, minimum ``depth``), without self-pairs.

    ``only_roles`` filters the roles returned, not the roles traversed. The search runs only on role-to-role edges;
    users, which are far more numerous, are joined once at the end.
    """
    direct = materialize(get_direct_memberships(role_members)).withColumn(
        "depth", lit(1)
    )
    selected = (
        direct if only_roles is None else semi_join(direct, only_roles, "role_name")
    )
    roles = direct.select(col("role_name").alias("member"))
    edges = semi_join(direct, roles, "member").drop("depth").toDF("node", "next")
    seeds = semi_join(selected, roles, "member").toDF("node", "target", "depth")
    ancestors = shortest_paths(edges, seeds).toDF("via", "role_name", "depth")
    inherited = many_to_many_join(
        direct.drop("depth").toDF("member", "via"), ancestors, "via"
    )
    reachable = selected.union(
        inherited.select("member", "role_name", col("depth") + 1)
    )
    without_self_pairs = reachable.filter(col("member") != col("role_name"))
    return without_self_pairs.groupBy("member", "role_name").agg(
        F.min("depth").alias("depth")
    )


def expand_to_users(
    grantee_rights: DataFrame, user_names: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Expand each ``grantee`` row to one row per user, adding ``user_name`` and ``source``.

    A user maps to itself, a role to its members in ``memberships``, and PUBLIC to every user. This step fans out
    rows, so filter ``grantee_rights`` as much as possible first.
    """
    grantee_rights = materialize(grantee_rights)
    members = memberships.select(
        col("member").alias("user_name"), col("role_name").alias("grantee")
    )
    sources = {
        DIRECT: skew_join(
            grantee_rights.withColumnRenamed("grantee", "user_name"),
            user_names,
            "user_name",
            "semi",
        ),
        VIA_ROLE: many_to_many_join(
            skew_join(members, user_names, "user_name", "semi"),
            grantee_rights,
            "grantee",
        ),
        VIA_PUBLIC: tiled_cross_join(
            user_names, grantee_rights.filter(columns_equal(grantee=PUBLIC))
        ),
    }
    return union_all(
        df.drop("grantee").withColumn("source", lit(source))
        for source, df in sources.items()
    )


def count_users(
    holders: DataFrame, user_names: DataFrame, role_members: DataFrame
) -> DataFrame:
    """Count the distinct ``users`` that each group of ``holders`` resolves to, including through nested roles.

    The grouping keys are all columns except ``grantee``. Users with the same direct roles are pre-aggregated into a
    cohort, which avoids expanding large roles or PUBLIC for every group.
    """
    group_keys = [column for column in holders.columns if column != "grantee"]
    holders, user_names = materialize(holders.distinct()), materialize(user_names).toDF(
        "member"
    )
    public = holders.filter(columns_equal(grantee=PUBLIC))
    holders = skew_join(holders, public.select(*group_keys), group_keys, "anti")

    user_roles = union_all(
        [
            user_names,
            skew_join(
                get_direct_memberships(role_members), user_names, "member", "semi"
            ),
        ]
    )
    cohort_key = struct(
        *(bit_xor(xxhash64(lit(seed), "role_name")) for seed in range(2))
    )
    cohorts = materialize(user_roles.groupBy("member").agg(cohort_key.alias("cohort")))
    representatives = cohorts.groupBy("cohort").agg(
        F.min("member").alias("member"), count("*").alias("users")
    )
    reachable_roles = resolve_nested_memberships(
        role_members, holders.select(col("grantee").alias("role_name"))
    )
    reachable_roles = materialize(
        skew_join(reachable_roles, representatives, "member").withColumnRenamed(
            "role_name", "grantee"
        )
    )
    role_counts = materialize(
        many_to_many_join(holders, reachable_roles, "grantee")
        .select(*group_keys, "cohort", "users")
        .distinct()
    )
    direct = skew_join(holders, cohorts.toDF("grantee", "cohort"), "grantee")
    direct_only_counts = skew_join(
        direct, role_counts, [*group_keys, "cohort"], "anti"
    ).withColumn("users", lit(1))
    public_counts = public.withColumn("users", user_names.agg(count("*")).scalar())
    return (
        union_all([role_counts, direct_only_counts, public_counts])
        .groupBy(*group_keys)
        .agg(F.sum("users").alias("users"))
    )


def source_flags() -> list[Column]:
    """Return one boolean aggregate per source of access, true if it appears in the group's ``source`` column."""
    return [
        bool_or(columns_equal(source=source)).alias(source)
        for source in (DIRECT, VIA_ROLE, VIA_PUBLIC)
    ]
