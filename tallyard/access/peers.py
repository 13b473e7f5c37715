"""Peer group analysis: score how anomalous a user's rights are relative to their peers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    greatest,
    lit,
    log2,
    struct,
    xxhash64,
)

from tallyard.access.principals import VIA_PUBLIC, VIA_ROLE
from tallyard.access.rights import GRANTEE_RIGHT_COLUMNS, RIGHT_COLUMNS
from tallyard.functions.logic import columns_equal, all_not_null
from tallyard.operators.joins import skew_join, union_all
from tallyard.operators.keys import first_per_key
from tallyard.session import limit_task_size
from tallyard.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_PEER_GROUP_COLUMNS = ("peer_kind", "peer_group")
_ALL_USERS = "everyone"


def build_peer_groups(
    users: DataFrame, memberships: DataFrame, employees: DataFrame
) -> DataFrame:
    """Assign each user to peer groups, identified by ``peer_kind`` and ``peer_group``.

    Users are grouped by exact role set, by individual role, by department and by job, plus one group of all users.
    Employees are deduplicated by name, keeping the lowest employee number.
    """
    users = materialize(users)
    user_roles = materialize(
        skew_join(
            memberships.toDF("user_name", "role_name"), users, "user_name", "semi"
        )
    )
    matched_employees = skew_join(
        first_per_key(employees, "name", "eno"), users.toDF("name"), "name", "semi"
    )
    groups_by_kind = {
        "role_set": user_roles.groupBy("user_name").agg(
            F.hex(bit_xor(xxhash64("role_name")))
        ),
        "role": user_roles,
        "department": matched_employees.select("name", col("dno").cast("string")),
        "job": matched_employees.select("name", "job"),
        _ALL_USERS: users.select("user_name", lit(_ALL_USERS)),
    }
    groups = union_all(
        df.toDF("user_name", "peer_group").withColumn("peer_kind", lit(kind))
        for kind, df in groups_by_kind.items()
    )
    return groups.filter(all_not_null("peer_group"))


def score_rights(
    effective_rights: DataFrame, held: DataFrame, groups: DataFrame
) -> DataFrame:
    """Score each of the users' ``effective_rights`` by its rarity in the best-matching peer group.

    The best match is the group with the highest ratio of ``peer_holders`` (peers with the same right) to ``peers``.
    ``score`` is -log2 of that ratio: near 0 if all peers hold the right, 1 if half do, 10 if one in a thousand does.
    A right that nobody else holds scores one bit higher than one held by a single unrelated user. Scoring uses only
    counts per group and right, with no pairwise user comparisons.

    Every member of a role inherits its rights in ``held``. Role and role-set groups are therefore excluded for the
    rights they confer, so a role that is unusual within a department is still detected.
    """
    groups, metrics = materialize_with_metrics(
        groups, size=count("*"), users=count_if(columns_equal(peer_kind=_ALL_USERS))
    )
    peer_counts = groups.groupBy(*_PEER_GROUP_COLUMNS).agg(
        (count("*") - 1).alias("peers")
    )
    effective_rights, num_rights = materialize_with_count(effective_rights)
    # The all-users group is always the best match for a PUBLIC right.
    public = effective_rights.filter(VIA_PUBLIC).withColumns(
        dict.fromkeys(_PEER_GROUP_COLUMNS, lit(_ALL_USERS))
    )
    non_public = skew_join(
        effective_rights.filter(~col(VIA_PUBLIC)), groups, "user_name"
    )
    group_rights = public.unionByName(
        non_public.filter(~(columns_equal(peer_kind="role_set") & col(VIA_ROLE)))
    )
    holder_counts = group_rights.groupBy(*_PEER_GROUP_COLUMNS, *RIGHT_COLUMNS).agg(
        (count("*") - 1).alias("peer_holders")
    )
    eligible_counts = holder_counts.filter(
        (col("peer_holders") > 0) | columns_equal(peer_kind=_ALL_USERS)
    )
    role_rights = held.select(lit("role"), *GRANTEE_RIGHT_COLUMNS).toDF(
        *_PEER_GROUP_COLUMNS, *RIGHT_COLUMNS
    )
    eligible_counts = skew_join(
        eligible_counts, role_rights, role_rights.columns, "anti"
    )

    # Smoothing: count the user as a non-holder so that a tiny group cannot produce a score of zero.
    score = log2((col("peers") + 1) / greatest("peer_holders", lit(0.5)))
    score_details = struct(
        score.alias("score"), *_PEER_GROUP_COLUMNS, "peers", "peer_holders"
    )
    # The sort processes one row per user right and peer group, so limit the task size to avoid spilling.
    with limit_task_size(
        effective_rights.sparkSession,
        num_rights * metrics["size"] // max(metrics["users"], 1),
    ):
        with_counts = skew_join(
            group_rights,
            materialize(skew_join(eligible_counts, peer_counts, _PEER_GROUP_COLUMNS)),
            [*_PEER_GROUP_COLUMNS, *RIGHT_COLUMNS],
        )
        best_matches = with_counts.groupBy(*effective_rights.columns).agg(
            F.min(score_details).alias("best")
        )
        return materialize(best_matches.select(*effective_rights.columns, "best.*"))
