"""Derive each grantee's rights from a log of grant and revoke statements.

A right is an (object, privilege, column) tuple, where column ``*`` means the whole object. A statement affects only
the exact rights it names, so revoking ``*`` leaves column-level grants in place, and vice versa.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, max_by, struct, when

from tallyard.functions.logic import columns_equal, is_true, all_not_null
from tallyard.operators.joins import skew_join, union_all
from tallyard.operators.ordering import OrderedGroups
from tallyard.sources.scratch import materialize

RIGHT_COLUMNS = ("object_name", "privilege", "column_name")
GRANTEE_RIGHT_COLUMNS = ("grantee", *RIGHT_COLUMNS)
WHOLE_OBJECT = "*"
# The privileges that "all" expands to.
ALL_PRIVILEGES = ("select", "insert", "update", "delete", "alter")


def is_grant() -> Column:
    return columns_equal(action="grant")


def explode_right_events(log: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each grant or revoke into one row per right, passing through the log's ``extra_columns``.

    Duplicates are kept, so this is stateless and needs no shuffle.
    """
    grantable = is_true(col("grantable")).alias("grantable")
    expanded_privileges = when(
        columns_equal(privilege="all"), lit(list(ALL_PRIVILEGES))
    ).otherwise(array("privilege"))
    return (
        log.filter(col("action").isin("grant", "revoke") & all_not_null("grantee"))
        .select("*", explode("objects").alias("object_name"))
        .select("*", inline("privileges"))
        .withColumn("privilege", explode(expanded_privileges))
        .filter(all_not_null(*RIGHT_COLUMNS))
        .select(
            "seq",
            "issued_at",
            "action",
            "grantor",
            *GRANTEE_RIGHT_COLUMNS,
            grantable,
            *extra_columns,
        )
    )


def last_event_is_grant(condition: Column) -> Column:
    """Return an aggregate that is true if the latest event matching ``condition`` is a grant; false if none match."""
    return is_true(max_by(is_grant(), when(condition, col("seq"))))


def get_grant_status(log: DataFrame) -> DataFrame:
    """Return ``last_seq`` and the ``held`` and ``grantable`` flags for every grantee and right in the log.

    A grant option lasts until the next revoke; a later grant without the option does not remove it.
    """
    return (
        explode_right_events(log)
        .groupBy(*GRANTEE_RIGHT_COLUMNS)
        .agg(
            F.max("seq").alias("last_seq"),
            last_event_is_grant(lit(True)).alias("held"),
            last_event_is_grant(~is_grant() | col("grantable")).alias("grantable"),
        )
    )


def held_rights(log: DataFrame) -> DataFrame:
    """Return the rights each grantee currently holds, with their ``grantable`` flag."""
    return (
        get_grant_status(log).filter("held").select(*GRANTEE_RIGHT_COLUMNS, "grantable")
    )


def get_active_grants(log: DataFrame) -> DataFrame:
    """Return the grant events that have not since been revoked."""
    events = explode_right_events(log)
    last_revokes = (
        events.filter(~is_grant())
        .groupBy(*GRANTEE_RIGHT_COLUMNS)
        .agg(F.max("seq").alias("revoked_seq"))
    )
    grants = skew_join(
        events.filter(is_grant()), last_revokes, GRANTEE_RIGHT_COLUMNS, "left"
    )
    return grants.filter(~is_true(col("revoked_seq") > col("seq"))).drop("revoked_seq")


def get_grant_periods(log: DataFrame) -> DataFrame:
    """Return the validity intervals for each grantee and right, from grant to revoke (open-ended if not revoked)."""
    events = (
        explode_right_events(log)
        .select(*GRANTEE_RIGHT_COLUMNS, "seq", "issued_at", is_grant().alias("held"))
        .distinct()
    )
    transitions = OrderedGroups.of(events, GRANTEE_RIGHT_COLUMNS, "seq").changes(
        col("held"), initial=lit(False)
    )
    return (
        transitions.following("end", struct("seq", "issued_at"))
        .frame()
        .filter("held")
        .select(
            *GRANTEE_RIGHT_COLUMNS,
            col("seq").alias("from_seq"),
            col("issued_at").alias("granted_at"),
            col("end.seq").alias("to_seq"),
            col("end.issued_at").alias("revoked_at"),
        )
    )


def resolve_column_rights(held: DataFrame, columns: DataFrame) -> DataFrame:
    """Resolve held rights to the ``columns`` they cover, flagging object-level grants as ``whole_object``.

    Column-level grants covered by an object-level grant are dropped first, so no shuffle is needed after the fan-out.
    """
    known_columns = columns.select("object_name", "column_name").distinct()
    held = materialize(held.select(*GRANTEE_RIGHT_COLUMNS))
    object_grants = held.filter(columns_equal(column_name=WHOLE_OBJECT)).drop(
        "column_name"
    )
    column_grants = skew_join(
        held.filter(~columns_equal(column_name=WHOLE_OBJECT)),
        object_grants,
        object_grants.columns,
        "anti",
    )
    resolved = {
        True: skew_join(object_grants, known_columns, "object_name"),
        False: skew_join(column_grants, known_columns, known_columns.columns, "semi"),
    }
    return union_all(
        df.withColumn("whole_object", lit(is_whole_object))
        for is_whole_object, df in resolved.items()
    )
