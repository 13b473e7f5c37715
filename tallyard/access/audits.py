"""Audits that check whether grants and revokes had their intended effect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    concat,
    explode,
    lit,
    struct,
    when,
)

from tallyard.access.principals import (
    DIRECT,
    PUBLIC,
    VIA_PUBLIC,
    VIA_ROLE,
    get_direct_memberships,
    source_flags,
    expand_to_users,
    users,
)
from tallyard.access.rights import (
    GRANTEE_RIGHT_COLUMNS,
    RIGHT_COLUMNS,
    WHOLE_OBJECT,
    is_grant,
    explode_right_events,
    get_grant_status,
)
from tallyard.functions.logic import columns_equal, all_not_null
from tallyard.operators.joins import (
    anti_join,
    split_by_smaller_side,
    many_to_many_join,
    semi_join,
    find_shared_items,
    skew_join,
    union_all,
)
from tallyard.operators.ordering import OrderedGroups
from tallyard.sources.scratch import materialize


def find_ineffective_revokes(log: DataFrame, role_members: DataFrame) -> DataFrame:
    """Return revoked rights that the user still effectively has, with a flag for each source of access."""
    return _find_covered_rights(log, role_members, ~col("held"))


def find_redundant_grants(log: DataFrame, role_members: DataFrame) -> DataFrame:
    """Return rights held without a grant option that the user would retain if revoked, with a flag for each source."""
    return _find_covered_rights(log, role_members, col("held") & ~col("grantable"))


def diff_effective_rights(
    grantee_rights: DataFrame, user_names: DataFrame, role_members: DataFrame
) -> DataFrame:
    """Return the rights each user ``gained`` or ``lost``, given ``before`` and ``after`` flags per grantee and right.

    Only changed rights are expanded to users. Unchanged rights are looked up afterwards, since any of them masks a change.
    """
    before = col("before")
    after = col("after")
    join_keys = ["user_name", *RIGHT_COLUMNS]
    grantee_rights = materialize(grantee_rights.filter(before | after))
    memberships = get_direct_memberships(role_members)
    unchanged = grantee_rights.filter(before & after).select(*GRANTEE_RIGHT_COLUMNS)
    changed = anti_join(
        grantee_rights.filter(before != after),
        unchanged.filter(columns_equal(grantee=PUBLIC)),
        RIGHT_COLUMNS,
    )
    per_user = expand_to_users(changed, user_names, memberships).groupBy(*join_keys)
    user_changes = per_user.agg(
        bool_or(before).alias("before"), bool_or(after).alias("after")
    ).filter(before != after)
    user_changes = materialize(
        skew_join(user_changes, unchanged.toDF(*join_keys), join_keys, "anti")
    )

    role_rights = semi_join(
        unchanged.toDF("role_name", *RIGHT_COLUMNS), role_members, "role_name"
    )
    role_rights = materialize(semi_join(role_rights, user_changes, RIGHT_COLUMNS))
    user_roles = memberships.toDF("user_name", "role_name")
    masked = find_shared_items(
        user_roles, user_changes.select(*join_keys), role_rights, *user_roles.columns
    )
    return anti_join(user_changes, masked, join_keys).select(
        *join_keys, when(after, "gained").otherwise("lost").alias("change")
    )


def find_unauthorized_changes(
    changes: DataFrame, log: DataFrame, role_members: DataFrame, table: str
) -> DataFrame:
    """Return changes (``seq``, ``issued_by``, ``issued_at``, ``op``) whose issuer lacked that privilege on the table.

    This is an as-of join. A timeline records +1 when a grantee gains the privilege and -1 when it loses it, and a
    change is authorized where the running sum is positive. For each issuer and grantee they get rights from, the
    smaller side is replicated: changes into the grantee's timeline, or transitions into the issuer's timeline.
    """
    changes = materialize(changes)
    transitions = materialize(_privilege_transitions(log, table))
    attributed = changes.filter(all_not_null("issued_by", "issued_at"))
    self_and_public = explode(array("issued_by", lit(PUBLIC))).alias("grantee")
    issuer_grantees = (
        attributed.select("issued_by")
        .distinct()
        .select("*", self_and_public)
        .union(get_direct_memberships(role_members))
    )
    fewer_changes, fewer_transitions = split_by_smaller_side(
        issuer_grantees, attributed, transitions, "issued_by", "grantee"
    )

    grantee_events = union_all(
        [transitions, many_to_many_join(attributed, fewer_changes, "issued_by")]
    )
    issuer_events = union_all(
        [attributed, many_to_many_join(transitions, fewer_transitions, "grantee")]
    )
    events = union_all(
        df.select(
            concat(lit(f"{key_column} "), key_column).alias("timeline"),
            "op",
            "issued_at",
            "seq",
            "step",
        )
        for key_column, df in {
            "grantee": grantee_events,
            "issued_by": issuer_events,
        }.items()
    )
    # Transitions have a null seq, so they sort before changes with the same timestamp.
    timelines = OrderedGroups.of(
        materialize(events), ["timeline", "op"], ["issued_at", "seq"]
    )
    authorized = (
        timelines.running_sum("holders", col("step")).frame().filter(col("holders") > 0)
    )
    reason = when(all_not_null("issued_by", "issued_at"), "no_right").otherwise(
        "unattributed"
    )
    return anti_join(changes, authorized, "seq").select(
        "seq", "issued_by", "op", reason.alias("reason")
    )


def _find_covered_rights(
    log: DataFrame, role_members: DataFrame, status_filter: Column
) -> DataFrame:
    """Return user rights matching ``status_filter`` covered by their own object-level grant, a direct role or PUBLIC."""
    grant_status = materialize(get_grant_status(log).drop("last_seq"))
    candidates = (
        grant_status.filter(status_filter)
        .select(*GRANTEE_RIGHT_COLUMNS)
        .toDF("user_name", *RIGHT_COLUMNS)
    )
    candidates = skew_join(candidates, users(log, role_members), "user_name", "semi")
    covering_columns = array_distinct(array("column_name", lit(WHOLE_OBJECT)))
    candidates = materialize(
        candidates.withColumn("granted_on", explode(covering_columns))
    )

    join_keys = ["object_name", "privilege", "granted_on"]
    held = (
        grant_status.filter("held")
        .select(*GRANTEE_RIGHT_COLUMNS)
        .toDF("grantee", *join_keys)
    )
    object_grants = held.filter(columns_equal(granted_on=WHOLE_OBJECT)).toDF(
        "user_name", *join_keys
    )
    role_rights = materialize(
        semi_join(held.toDF("role_name", *join_keys), role_members, "role_name")
    )
    lookups = materialize(
        semi_join(candidates, role_rights, join_keys)
        .select("user_name", *join_keys)
        .distinct()
    )
    user_roles = get_direct_memberships(role_members).toDF("user_name", "role_name")
    sources = {
        DIRECT: skew_join(
            candidates.filter(col("granted_on") != col("column_name")),
            object_grants,
            lookups.columns,
        ),
        VIA_ROLE: semi_join(
            candidates,
            find_shared_items(user_roles, lookups, role_rights, *user_roles.columns),
            lookups.columns,
        ),
        VIA_PUBLIC: semi_join(
            candidates, held.filter(columns_equal(grantee=PUBLIC)), join_keys
        ),
    }
    covered = union_all(
        df.withColumn("source", lit(source)) for source, df in sources.items()
    )
    return covered.groupBy("user_name", *RIGHT_COLUMNS).agg(*source_flags())


def _privilege_transitions(log: DataFrame, table: str) -> DataFrame:
    """Return the timestamps at which a grantee gains (``step`` 1) or loses (-1) a table-level privilege.

    At any timestamp, the statement with the highest ``seq`` issued so far takes precedence.
    """
    statements = materialize(
        explode_right_events(log)
        .filter(
            columns_equal(object_name=table, column_name=WHOLE_OBJECT)
            & all_not_null("issued_at")
        )
        .groupBy("grantee", col("privilege").alias("op"), "issued_at")
        .agg(F.max(struct("seq", is_grant().alias("granted"))).alias("statement"))
    )
    timelines = OrderedGroups.of(
        statements, ["grantee", "op"], "issued_at"
    ).running_max("deciding", col("statement"))
    transitions = timelines.changes(col("deciding.granted"), initial=lit(False)).frame()
    return transitions.select(
        "grantee",
        "op",
        "issued_at",
        when(col("deciding.granted"), 1).otherwise(-1).alias("step"),
    )
