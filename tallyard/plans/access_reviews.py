"""Access reviews and audits.

Unless a job says otherwise, a user's effective rights are those granted to them, to their direct roles and to public.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    sort_array,
    when,
)

from tallyard.access import (
    audits,
    lineage,
    peers,
    principals,
    restricted_views,
    rights,
    role_mining,
)
from tallyard.access.rights import GRANTEE_RIGHT_COLUMNS, RIGHT_COLUMNS, WHOLE_OBJECT
from tallyard.functions.dates import utc_midnight
from tallyard.functions.logic import any_of, columns_equal, is_true
from tallyard.functions.numbers import sum_or_zero
from tallyard.model.tables import (
    CLASSES,
    EMPLOYEES,
    GRANT_LOG,
    OBJECT_COLUMNS,
    ROLE_MEMBERS,
    SHIPMENT_FEED,
    SHIPMENTS,
    STUDENTS,
)
from tallyard.operators.joins import (
    anti_join,
    many_to_many_join,
    flag_matches,
    semi_join,
    skew_join,
    union_all,
)
from tallyard.sources.dataset import Dataset
from tallyard.sources.scratch import materialize
from tallyard.sources.warehouse import Warehouse
from tallyard.supply.feed import OPERATIONS


def school_access_review(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each user's privileges on students, classes and the address view, and whether any has a grant option."""
    data = Dataset(spark, data_dir)
    restricted_views.define_student_address(data)
    object_names = [STUDENTS.name, CLASSES.name, restricted_views.STUDENT_ADDRESS.name]
    in_scope = col("object_name").isin(object_names) & columns_equal(
        column_name=WHOLE_OBJECT
    )
    review = (
        _expand_to_users(data, rights.held_rights(data[GRANT_LOG]).filter(in_scope))
        .groupBy("user_name", "object_name")
        .agg(
            array_join(sort_array(collect_set("privilege")), ",").alias("privileges"),
            bool_or("grantable").alias("may_pass_on"),
        )
    )
    return Warehouse(spark, out_dir).write("school_access_review", review)


def staff_access_review(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write which users can read all employee records, their own or summary statistics, and who can update salaries."""
    data = Dataset(spark, data_dir)
    employees = data[EMPLOYEES]
    users = _get_users(data)
    own_records = restricted_views.EMPLOYEE_OWN.define(data)
    restricted_views.DEPARTMENT_SALARY.define(data)

    access_flags = {
        "reads_all": _allows_access("select", EMPLOYEES.name),
        "reads_own": _allows_access("select", restricted_views.EMPLOYEE_OWN.name),
        "reads_summary": _allows_access(
            "select", restricted_views.DEPARTMENT_SALARY.name
        ),
        "sets_salary": _allows_access("update", EMPLOYEES.name, "salary"),
    }
    grants = rights.held_rights(data[GRANT_LOG]).filter(any_of(access_flags.values()))
    user_access = _expand_to_users(
        data, grants.withColumns(access_flags).select("grantee", *access_flags)
    )
    per_user = (
        union_all([users, user_access, own_records.select("user_name", "eno")])
        .groupBy("user_name")
        .agg(
            *(is_true(bool_or(name)).alias(name) for name in access_flags),
            count("eno").alias("own_rows"),
        )
    )
    employee_count = employees.agg(count("*")).scalar()
    visible_count = (
        when(col("reads_all"), employee_count)
        .when(col("reads_own"), col("own_rows"))
        .otherwise(0)
    )
    review = per_user.select(
        "user_name", *access_flags, visible_count.alias("visible_rows")
    )
    return Warehouse(spark, out_dir).write("staff_access_review", review)


def access_changes(
    spark: SparkSession,
    data_dir: str,
    earlier: str = "2025-04-01",
    later: str = "2025-07-01",
) -> DataFrame:
    """Return the rights each user gained or lost between the starts of two UTC days, using current role memberships."""
    data = Dataset(spark, data_dir)
    as_of_dates = {"before": earlier, "after": later}
    held_flags = [
        rights.last_event_is_grant(col("issued_at") < utc_midnight(day)).alias(name)
        for name, day in as_of_dates.items()
    ]
    snapshots = (
        rights.explode_right_events(data[GRANT_LOG])
        .groupBy(*GRANTEE_RIGHT_COLUMNS)
        .agg(*held_flags)
    )
    return audits.diff_effective_rights(snapshots, _get_users(data), data[ROLE_MEMBERS])


def ineffective_revokes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revokes that left a user with the same access through a role, a public grant or a broader grant."""
    data = Dataset(spark, data_dir)
    return audits.find_ineffective_revokes(data[GRANT_LOG], data[ROLE_MEMBERS])


def redundant_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user grants that can all be safely revoked, since a broader, role or public grant covers each."""
    data = Dataset(spark, data_dir)
    return audits.find_redundant_grants(
        data[GRANT_LOG], data[ROLE_MEMBERS]
    ).withColumnRenamed("direct", "via_wider")


def dangling_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active grants whose object or column is ``missing`` from the catalog.

    They currently have no effect, but would give access to anything later created under that name.
    """
    data = Dataset(spark, data_dir)
    grants = flag_matches(
        rights.held_rights(data[GRANT_LOG]),
        data[OBJECT_COLUMNS],
        "object_name",
        "object_listed",
    )
    candidates = grants.filter(
        ~(col("object_listed") & columns_equal(column_name=WHOLE_OBJECT))
    )
    dangling = anti_join(
        candidates, data[OBJECT_COLUMNS], ["object_name", "column_name"]
    )
    return dangling.select(
        *GRANTEE_RIGHT_COLUMNS,
        when(col("object_listed"), "column").otherwise("object").alias("missing"),
    )


def leaver_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who are not employees but still hold rights or belong to roles."""
    data = Dataset(spark, data_dir)
    grants = rights.held_rights(data[GRANT_LOG]).withColumnRenamed(
        "grantee", "user_name"
    )
    memberships = principals.get_direct_memberships(
        data[ROLE_MEMBERS]
    ).withColumnRenamed("member", "user_name")
    non_employee_access = anti_join(
        union_all([grants, memberships]),
        data[EMPLOYEES].select("name").toDF("user_name"),
        "user_name",
    )
    counts = non_employee_access.groupBy("user_name").agg(
        count("privilege").alias("direct_rights"), count("role_name").alias("roles")
    )
    return counts.join(_get_users(data), "user_name", "semi")


def unauthorized_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipment changes whose issuer is missing or lacked the required privilege at the time."""
    data = Dataset(spark, data_dir)
    changes = (
        data[SHIPMENT_FEED]
        .filter(col("op").isin(*OPERATIONS))
        .select("seq", "issued_by", "issued_at", "op")
    )
    return audits.find_unauthorized_changes(
        changes.distinct(), data[GRANT_LOG], data[ROLE_MEMBERS], SHIPMENTS.name
    )


def unused_privileges(
    spark: SparkSession, data_dir: str, since: str = "2025-06-01"
) -> DataFrame:
    """Return each user's write privileges on shipments, including via nested roles, with usage count and last use.

    A privilege is ``unused``, and could be revoked, if the feed shows no use from the start of the UTC day ``since``.
    """
    data = Dataset(spark, data_dir)
    key_cols = ["user_name", "privilege"]
    is_write_grant = columns_equal(
        object_name=SHIPMENTS.name, column_name=WHOLE_OBJECT
    ) & col("privilege").isin(*OPERATIONS)
    write_grants = materialize(
        rights.held_rights(data[GRANT_LOG])
        .filter(is_write_grant)
        .select("grantee", "privilege")
    )
    memberships = principals.resolve_nested_memberships(
        data[ROLE_MEMBERS], write_grants.select(col("grantee").alias("role_name"))
    )
    user_grants = principals.expand_to_users(
        write_grants, _get_users(data), memberships
    )
    entitlements = user_grants.groupBy(*key_cols).agg(
        bool_or(columns_equal(source=principals.DIRECT)).alias("direct")
    )
    usage = (
        data[SHIPMENT_FEED]
        .groupBy(col("issued_by").alias("user_name"), col("op").alias("privilege"))
        .agg(
            count_distinct("stmt_no").alias("statements"),
            F.max("issued_at").alias("last_used_at"),
        )
    )
    is_unused = ~is_true(col("last_used_at") >= utc_midnight(since))
    return (
        entitlements.join(usage, key_cols, "left")
        .fillna(0, ["statements"])
        .withColumn("unused", is_unused)
    )


def drop_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each table or view, count the broken views, lost rights and affected users if it were dropped."""
    data = Dataset(spark, data_dir)
    dependents = lineage.find_dependent_objects(data[OBJECT_COLUMNS])
    grant_counts = materialize(
        rights.held_rights(data[GRANT_LOG]).groupBy("object_name", "grantee").count()
    )
    grant_counts = grant_counts.toDF("dependent", "grantee", "rights")
    per_dependent = grant_counts.groupBy("dependent").agg(
        F.sum("rights").alias("rights")
    )
    impact = (
        skew_join(dependents, per_dependent, "dependent", "left")
        .groupBy("object_name")
        .agg(
            (count("*") - 1).alias("broken_views"),
            sum_or_zero("rights").alias("lost_rights"),
        )
    )
    grantees = many_to_many_join(dependents, grant_counts, "dependent").select(
        "object_name", "grantee"
    )
    user_counts = principals.count_users(
        grantees, _get_users(data), data[ROLE_MEMBERS]
    ).toDF("object_name", "affected_users")
    return impact.join(user_counts, "object_name", "left").fillna(0, ["affected_users"])


def salary_exposure(
    spark: SparkSession,
    data_dir: str,
    table: str = EMPLOYEES.name,
    column: str = "salary",
) -> DataFrame:
    """Return the users who can read a sensitive column, including through nested views and nested roles."""
    data = Dataset(spark, data_dir)
    sensitive_columns = lineage.find_downstream_columns(
        data[OBJECT_COLUMNS], table, column
    )
    select_grants = semi_join(
        rights.held_rights(data[GRANT_LOG]).filter(columns_equal(privilege="select")),
        sensitive_columns,
        "object_name",
    )
    readers = materialize(
        rights.resolve_column_rights(select_grants, sensitive_columns).select(
            "grantee", "object_name", "column_name"
        )
    )
    memberships = principals.resolve_nested_memberships(
        data[ROLE_MEMBERS], readers.select(col("grantee").alias("role_name"))
    )
    return (
        principals.expand_to_users(readers, _get_users(data), memberships)
        .groupBy("user_name", "object_name", "column_name")
        .agg(bool_or(columns_equal(source=principals.DIRECT)).alias("direct"))
    )


def mine_roles(spark: SparkSession, data_dir: str, min_members: int = 3) -> DataFrame:
    """Propose roles for rights that similar users each hold directly, with one row per grant a role would replace.

    No user would gain or lose a right. Grants with a grant option are user-specific and are excluded.
    """
    data = Dataset(spark, data_dir)
    grants = rights.held_rights(data[GRANT_LOG]).withColumnRenamed(
        "grantee", "user_name"
    )
    eligible_grants = skew_join(
        grants.filter(~col("grantable")), _get_users(data), "user_name", "semi"
    )
    return role_mining.propose_roles(eligible_grants, min_members)


def unusual_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's effective rights by how unusual they are among peers by role, department and job."""
    data = Dataset(spark, data_dir)
    grants = materialize(
        rights.held_rights(data[GRANT_LOG]).select(*GRANTEE_RIGHT_COLUMNS)
    )
    effective_rights = (
        _expand_to_users(data, grants)
        .groupBy("user_name", *RIGHT_COLUMNS)
        .agg(*principals.source_flags())
    )
    peer_groups = peers.build_peer_groups(
        _get_users(data),
        principals.get_direct_memberships(data[ROLE_MEMBERS]),
        data[EMPLOYEES],
    )
    return peers.score_rights(effective_rights, grants, peer_groups)


def _get_users(data: Dataset) -> DataFrame:
    return principals.users(data[GRANT_LOG], data[ROLE_MEMBERS])


def _expand_to_users(data: Dataset, grants: DataFrame) -> DataFrame:
    return principals.expand_to_users(
        grants, _get_users(data), principals.get_direct_memberships(data[ROLE_MEMBERS])
    )


def _allows_access(
    privilege: str, object_name: str, column: str = WHOLE_OBJECT
) -> Column:
    return columns_equal(object_name=object_name, privilege=privilege) & col(
        "column_name"
    ).isin(WHOLE_OBJECT, column)
