"""Jobs that derive access rights from the grant log, applying revokes, role inheritance and ``PUBLIC`` grants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from tallyard.access import lineage, principals, rights
from tallyard.access.rights import GRANTEE_RIGHT_COLUMNS, RIGHT_COLUMNS
from tallyard.functions.logic import columns_equal
from tallyard.model.tables import GRANT_LOG, OBJECT_COLUMNS, ROLE_MEMBERS
from tallyard.operators.joins import (
    tiled_cross_join,
    many_to_many_join,
    semi_join,
    union_all,
)
from tallyard.sources.dataset import Dataset
from tallyard.sources.scratch import materialize
from tallyard.sources.warehouse import Warehouse


def grants_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten grant and revoke statements into one row per object, privilege and column, expanding ``all``."""
    return _flatten_grant_log(Dataset(spark, data_dir)[GRANT_LOG])


def grants_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual rights granted or revoked through the ``all`` privilege."""
    all_entries = F.filter("privileges", lambda entry: entry["privilege"] == "all")
    return _flatten_grant_log(
        Dataset(spark, data_dir)[GRANT_LOG].withColumn("privileges", all_entries)
    )


def grants_revoke(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grantee's active rights after revokes, with the earliest active grant's ``seq`` and grant option."""
    grants = rights.get_active_grants(Dataset(spark, data_dir)[GRANT_LOG])
    return grants.groupBy(*GRANTEE_RIGHT_COLUMNS).agg(
        F.min("seq").alias("since_seq"), bool_or("grantable").alias("grantable")
    )


def grants_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve active privileges to the individual catalog columns they apply to."""
    dataset = Dataset(spark, data_dir)
    return rights.resolve_column_rights(
        rights.held_rights(dataset[GRANT_LOG]), dataset[OBJECT_COLUMNS]
    )


def grants_public(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand ``PUBLIC`` rights to every user, flagging those that the user also holds through a direct grant."""
    dataset = Dataset(spark, data_dir)
    active_rights = rights.held_rights(dataset[GRANT_LOG])
    public_rights = materialize(
        active_rights.filter(columns_equal(grantee=principals.PUBLIC)).select(
            *RIGHT_COLUMNS
        )
    )
    direct_rights = semi_join(active_rights, public_rights, RIGHT_COLUMNS).select(
        col("grantee").alias("user_name"), *RIGHT_COLUMNS
    )
    return tiled_cross_join(
        principals.users(dataset[GRANT_LOG], dataset[ROLE_MEMBERS]),
        public_rights,
        direct_rights,
        "also_direct",
    )


def grants_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each role's active rights to its direct members."""
    dataset = Dataset(spark, data_dir)
    memberships = principals.get_direct_memberships(dataset[ROLE_MEMBERS])
    role_log = semi_join(
        dataset[GRANT_LOG],
        dataset[ROLE_MEMBERS].select(col("role_name").alias("grantee")),
        "grantee",
    )
    role_rights = materialize(
        rights.held_rights(role_log).select(
            col("grantee").alias("role_name"), *RIGHT_COLUMNS
        )
    )
    return many_to_many_join(memberships, role_rights, "role_name").select(
        "member", "role_name", *RIGHT_COLUMNS
    )


def grants_delegable(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the principals that can delegate a privilege (grant option) or a role (admin option)."""
    dataset = Dataset(spark, data_dir)
    privileges = (
        rights.held_rights(dataset[GRANT_LOG])
        .filter("grantable")
        .select(lit("privilege"), *GRANTEE_RIGHT_COLUMNS)
    )
    roles = principals.get_direct_memberships(
        dataset[ROLE_MEMBERS].filter("admin_option")
    ).select(lit("role"), "*")
    columns = ["kind", "holder", "target"]
    return union_all(
        [privileges.toDF(*columns, "privilege", "column_name"), roles.toDF(*columns)]
    )


def grants_effective(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each user's effective rights from direct grants, direct roles and ``PUBLIC``, after revokes."""
    dataset = Dataset(spark, data_dir)
    effective_rights = _compute_effective_rights(
        dataset, principals.get_direct_memberships(dataset[ROLE_MEMBERS])
    )
    return Warehouse(spark, out_dir).write("effective_rights", effective_rights)


def grants_effective_nested(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each user's effective rights, including those inherited through nested roles."""
    dataset = Dataset(spark, data_dir)
    effective_rights = _compute_effective_rights(
        dataset,
        materialize(principals.resolve_nested_memberships(dataset[ROLE_MEMBERS])),
    )
    return Warehouse(spark, out_dir).write("nested_effective_rights", effective_rights)


def grant_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the grant log into validity periods for each grantee and right."""
    return rights.get_grant_periods(Dataset(spark, data_dir)[GRANT_LOG])


def grant_chains(spark: SparkSession, data_dir: str, owner: str = "dba") -> DataFrame:
    """Trace each active right back to the owner. A null ``depth`` means that a cascading revoke would remove it."""
    dataset = Dataset(spark, data_dir)
    return lineage.compute_grant_depths(
        dataset[GRANT_LOG], dataset[ROLE_MEMBERS], owner
    )


def role_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of role memberships: each member's direct and inherited roles."""
    return principals.resolve_nested_memberships(Dataset(spark, data_dir)[ROLE_MEMBERS])


def view_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the lineage of each view column through nested views to its base table columns."""
    return lineage.resolve_base_columns(Dataset(spark, data_dir)[OBJECT_COLUMNS])


def _compute_effective_rights(dataset: Dataset, memberships: DataFrame) -> DataFrame:
    grant_log = dataset[GRANT_LOG]
    user_rights = principals.expand_to_users(
        rights.held_rights(grant_log),
        principals.users(grant_log, dataset[ROLE_MEMBERS]),
        memberships,
    )
    grantable = bool_or("grantable").alias("grantable")
    return user_rights.groupBy("user_name", *RIGHT_COLUMNS).agg(
        *principals.source_flags(), grantable
    )


def _flatten_grant_log(grant_log: DataFrame) -> DataFrame:
    return (
        rights.explode_right_events(grant_log)
        .select("seq", *RIGHT_COLUMNS, "action", "grantee", "grantable")
        .distinct()
    )
