"""Column lineage through nested views, and grant lineage through grant options."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallyard.access.principals import PUBLIC
from tallyard.access.rights import (
    GRANTEE_RIGHT_COLUMNS,
    RIGHT_COLUMNS,
    get_active_grants,
)
from tallyard.functions.logic import columns_equal, is_true, all_not_null
from tallyard.operators.joins import flag_matches, semi_join, skew_join
from tallyard.operators.paths import shortest_paths
from tallyard.sources.literals import create_literal_df
from tallyard.sources.scratch import materialize


def resolve_base_columns(object_columns: DataFrame) -> DataFrame:
    """Map each view column to the base columns it derives from, with the ``depth`` and a ``dangling`` reference flag."""
    edges = _lineage_edges(object_columns)
    edges = materialize(
        flag_matches(edges, edges.select(col("node").alias("next")), "next", "goes_on")
    )
    terminal_edges = edges.filter(~col("goes_on")).select(
        "node", col("next").alias("target"), lit(1).alias("depth")
    )
    paths = shortest_paths(edges.filter("goes_on"), terminal_edges)
    known_columns = object_columns.select(
        _column_node("object_name", "column_name").alias("target")
    )
    return flag_matches(paths, known_columns, "target", "listed").select(
        "node.*",
        col("target.object_name").alias("base_object"),
        col("target.column_name").alias("base_column"),
        "depth",
        (~col("listed")).alias("dangling"),
    )


def find_downstream_columns(
    object_columns: DataFrame, object_name: str, column_name: str
) -> DataFrame:
    """Return the given column and all columns derived from it, directly or transitively."""
    seed_row = {
        "node": {"object_name": object_name, "column_name": column_name},
        "target": True,
        "depth": 0,
    }
    schema = (
        "node struct<object_name string, column_name string>, target boolean, depth int"
    )
    seeds = create_literal_df(object_columns.sparkSession, [seed_row], schema)
    return shortest_paths(_lineage_edges(object_columns), seeds).select("node.*")


def find_dependent_objects(object_columns: DataFrame) -> DataFrame:
    """Pair each ``object_name`` with itself and every view that transitively depends on it, as ``dependent``."""
    edges = (
        object_columns.filter(all_not_null("source_object"))
        .select("object_name", "source_object")
        .toDF("node", "next")
    )
    seeds = object_columns.select("object_name", "object_name", lit(0)).toDF(
        "node", "target", "depth"
    )
    return (
        shortest_paths(edges, seeds)
        .select("target", "node")
        .toDF("object_name", "dependent")
    )


def compute_grant_depths(
    log: DataFrame, role_members: DataFrame, owner: str
) -> DataFrame:
    """Return each held right's ``depth``: the length of the shortest active grant chain from the owner, or null if none.

    Only users can delegate a right, so grant options held by a role or PUBLIC do not extend a chain.
    """
    roles = role_members.select(col("role_name").alias("grantee"))
    grants = flag_matches(get_active_grants(log), roles, "grantee", "to_role")
    can_delegate = col("grantable") & ~col("to_role") & ~columns_equal(grantee=PUBLIC)
    grants = materialize(
        grants.select(
            *GRANTEE_RIGHT_COLUMNS, "grantor", can_delegate.alias("grantable")
        )
    )
    owner_grants = grants.filter(columns_equal(grantor=owner)).withColumn(
        "depth", lit(1)
    )
    delegated_grants = grants.filter(~is_true(columns_equal(grantor=owner)))
    # Most grant options are never used, so prune those before the graph search.
    used_options = semi_join(
        owner_grants.filter("grantable"),
        delegated_grants.select("grantor", *RIGHT_COLUMNS).toDF(*GRANTEE_RIGHT_COLUMNS),
        GRANTEE_RIGHT_COLUMNS,
    )
    option_depths = shortest_paths(
        links=delegated_grants.filter("grantable").withColumns(
            {"node": _holder_node("grantee"), "next": _holder_node("grantor")}
        ),
        ends=used_options.withColumns(
            {"node": _holder_node("grantee"), "target": lit(True)}
        ),
    )
    next_hop_depths = option_depths.select("node.*", col("depth") + 1).toDF(
        "grantor", *RIGHT_COLUMNS, "depth"
    )
    grant_depths = owner_grants.unionByName(
        skew_join(
            delegated_grants, next_hop_depths, ["grantor", *RIGHT_COLUMNS], "left"
        )
    )
    return grant_depths.groupBy(*GRANTEE_RIGHT_COLUMNS).agg(
        F.min("depth").alias("depth")
    )


def _column_node(object_name: str, column_name: str) -> Column:
    return struct(
        col(object_name).alias("object_name"), col(column_name).alias("column_name")
    )


def _lineage_edges(object_columns: DataFrame) -> DataFrame:
    return object_columns.filter(all_not_null("source_object", "source_column")).select(
        _column_node("object_name", "column_name").alias("node"),
        _column_node("source_object", "source_column").alias("next"),
    )


def _holder_node(holder_column: str) -> Column:
    return struct(col(holder_column).alias("holder"), *RIGHT_COLUMNS)
