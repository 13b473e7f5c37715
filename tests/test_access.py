"""Tests for access reports on hand-written policies. All users and grants are synthetic."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tallyard.access.role_mining import propose_roles
from tallyard.model.tables import EMPLOYEES, GRANT_LOG, ROLE_MEMBERS
from tallyard.plans import access_reviews, grants
from tallyard.plans.shared_sql import GRANTS_CTE, RIGHT_COLUMNS, USERS_CTE
from tests.support import to_multiset, column, run_sql, get_sample_folder, write_tables


def grant(privileges, objects, grantee, option=False, by="dba", action="grant"):
    """A statement such as ``grant("select update:salary", "employees", "Ann")``."""
    entries = [
        dict(zip(("privilege", "column_name"), f"{entry}:*".split(":")))
        for entry in privileges.split()
    ]
    return None, action, by, grantee, objects.split(), entries, option


def revoke(privileges, objects, grantee):
    return grant(privileges, objects, grantee, action="revoke")


def write_access_tables(folder, statements, members=(), employees=()):
    grant_log = [(seq, *statement) for seq, statement in enumerate(statements, start=1)]
    return write_tables(
        folder, {GRANT_LOG: grant_log, ROLE_MEMBERS: members, EMPLOYEES: employees}
    )


def direct_rights(folder, condition="true"):
    sql = f"WITH {GRANTS_CTE}, {USERS_CTE} SELECT grantee, {RIGHT_COLUMNS} FROM held, users WHERE grantee = user_name AND {condition}"
    return list(zip(*run_sql(sql, folder).to_pydict().values()))


def test_school_policy(spark, tmp_path):
    folder = write_access_tables(
        tmp_path,
        [
            grant("all", "students classes", "U1", option=True),
            grant("select", "students", "U2"),
            grant("update delete", "student_address", "U2"),
            grant("select", "classes", "PUBLIC"),
            grant("select update", "students", "R1"),
            revoke("select", "classes", "U4"),
        ],
        members=[("R1", "U1", True), ("R1", "U3", False)],
    )
    all_privileges = "alter,delete,insert,select,update"
    assert sorted(access_reviews.school_access_review(spark, folder).collect()) == [
        ("U1", "classes", all_privileges, True),
        ("U1", "students", all_privileges, True),
        ("U2", "classes", "select", False),
        ("U2", "student_address", "delete,update", False),
        ("U2", "students", "select", False),
        ("U3", "classes", "select", False),
        ("U3", "students", "select,update", False),
        ("U4", "classes", "select", False),
    ]
    assert spark.table("student_address").columns == ["address"]
    delegable_df = grants.grants_delegable(spark, folder)
    assert to_multiset(delegable_df.select("kind", "holder")) == {
        ("privilege", "U1"): 10,
        ("role", "U1"): 1,
    }
    ineffective_df = access_reviews.ineffective_revokes(spark, folder)
    assert ineffective_df.collect() == [
        ("U4", "classes", "select", "*", False, False, True)
    ]


STAFF_PRIVILEGES = [
    ("select", "employees departments", "reader"),
    ("insert delete", "employees departments", "clerk"),
    ("select", "employee_own", "worker"),
    ("select update:salary", "employees", "payroll"),
    ("alter", "employees departments", "designer"),
    ("all", "employees departments", "chief"),
    ("select", "department_salary", "analyst"),
]


def test_staff_policy_before_and_after_revoking_all_grants(spark, tmp_path):
    statements = [grant(*args) for args in STAFF_PRIVILEGES]
    employees = [
        (employee_id, name, 30, "clerk", None, 1)
        for employee_id, name in enumerate(["worker", "worker", "chief"])
    ]
    folder = write_access_tables(tmp_path / "granted", statements, employees=employees)
    assert Counter(
        column(grants.grants_effective(spark, folder).select("user_name"))
    ) == Counter(
        reader=2, clerk=4, worker=1, payroll=2, designer=2, chief=10, analyst=1
    )
    review = {
        name: tuple(rest)
        for name, *rest in access_reviews.staff_access_review(spark, folder).collect()
    }
    assert review["payroll"] == (True, False, False, True, 3)
    assert review["worker"] == (False, True, False, False, 2)
    assert review["analyst"] == (False, False, True, False, 0)
    assert spark.table("department_salary").columns == [
        "name",
        "avg_salary",
        "max_salary",
        "min_salary",
    ]

    folder = write_access_tables(
        tmp_path / "revoked", statements + [revoke(*args) for args in STAFF_PRIVILEGES]
    )
    assert grants.grants_effective(spark, folder).collect() == []


def test_grant_option_is_cleared_by_revoke_but_not_by_plain_grant(spark, tmp_path):
    with_option = [grant("select", "t", name, option=True) for name in ("kept", "lost")]
    without_option = [grant("select", "t", name) for name in ("kept", "lost")]
    active_grants_df = grants.grants_revoke(
        spark,
        write_access_tables(
            tmp_path, [*with_option, revoke("select", "t", "lost"), *without_option]
        ),
    )
    assert sorted(
        active_grants_df.select("grantee", "since_seq", "grantable").collect()
    ) == [("kept", 1, True), ("lost", 5, False)]


def test_depth_is_null_for_broken_or_cyclic_grant_chains(spark, tmp_path):
    delegations = [
        ("dba", "a"),
        ("a", "b"),
        ("b", "c"),
        ("c", "d"),
        ("d", "e"),
        ("e", "d"),
        ("b", "f"),
        ("a", "f"),
    ]
    statements = [
        grant("select", "t", grantee, option=True, by=grantor)
        for grantor, grantee in delegations
    ]
    chains_df = grants.grant_chains(
        spark, write_access_tables(tmp_path, [*statements, revoke("select", "t", "c")])
    )
    assert dict(chains_df.select("grantee", "depth").collect()) == {
        "a": 1,
        "b": 2,
        "d": None,
        "e": None,
        "f": 2,
    }


def test_role_mining_recovers_known_privilege_sets(spark, tmp_path):
    statements = [grant("all", "ledger journal", f"accountant{n}") for n in range(8)]
    statements += [
        grant("select update", "routes depots", f"planner{n}") for n in range(5)
    ]
    statements += [
        grant("select", "canteen", "accountant0"),
        grant("all", "vault", "loner"),
    ]
    proposals_df = access_reviews.mine_roles(
        spark, write_access_tables(tmp_path, statements)
    )
    assert to_multiset(proposals_df.select("members", "rights", "grants_saved")) == {
        (8, 10, 62): 80,
        (5, 4, 11): 20,
    }


def test_proposed_roles_reduce_grants_without_changing_access(spark, odd):
    for folder in (odd, get_sample_folder("sf0.01")):
        direct_grants = set(direct_rights(folder, "NOT grantable"))
        rows, grants_by_role = access_reviews.mine_roles(
            spark, folder
        ).collect(), defaultdict(list)
        for row in rows:
            grants_by_role[
                row.role_name, row.members, row.rights, row.grants_saved
            ].append(row[1:5])

        assert len({row[1:5] for row in rows} & direct_grants) == len(rows) > 0
        assert len({name for name, *_ in grants_by_role}) == len(grants_by_role)
        for (
            _,
            num_members,
            num_rights,
            grants_saved,
        ), replaced_grants in grants_by_role.items():
            assert (
                len({row[0] for row in replaced_grants}),
                len({row[1:] for row in replaced_grants}),
            ) == (num_members, num_rights)
            assert (
                len(replaced_grants) == num_members * num_rights
                and grants_saved == len(replaced_grants) - num_members - num_rights > 0
            )


def test_privilege_held_by_no_peer_has_highest_anomaly_score(spark, tmp_path):
    clerks = [f"clerk{n}" for n in range(6)]
    fitters = [f"fitter{n}" for n in range(10)]
    statements = [grant("select", "ledger", name) for name in clerks]
    statements += [grant("select", "plans", name) for name in fitters]
    statements += [
        grant("select", "ledger", "fitter0"),
        grant("alter", "vault", "fitter1"),
    ]
    folder = write_access_tables(
        tmp_path,
        statements,
        members=[("workshop", name, False) for name in fitters],
        employees=[
            (employee_id, name, 30, "clerk", None, None)
            for employee_id, name in enumerate(clerks)
        ],
    )
    first, second, *normal_rows = (
        access_reviews.unusual_grants(spark, folder)
        .orderBy("score", ascending=False)
        .collect()
    )
    assert (first[:2], second[:2]) == (("fitter1", "vault"), ("fitter0", "ledger"))
    assert Counter(
        (row.peer_group, row.peers, row.peer_holders) for row in normal_rows
    ) == {
        ("clerk", 5, 5): 6,
        ("workshop", 9, 9): 10,
    }


def test_each_effective_privilege_is_scored_once(spark, odd):
    scores = access_reviews.unusual_grants(spark, odd).collect()
    assert Counter(row[:7] for row in scores) == to_multiset(
        grants.grants_effective(spark, odd).drop("grantable")
    )
    assert sorted(row[:4] for row in scores if row.direct) == sorted(direct_rights(odd))
    assert all(row.score > 0 and 0 <= row.peer_holders <= row.peers for row in scores)


def test_scores_use_every_role_and_include_inherited_privileges(spark, tmp_path):
    rng = random.Random(0)
    roles = [f"role{n}" for n in range(8)]
    user_roles = {f"user{n}": frozenset(rng.sample(roles, 6)) for n in range(40)}
    direct_grants = {
        name: set(rng.sample("abcdefghijklmnopqrst", 2))
        for name in [*roles, *user_roles, "PUBLIC"]
    }
    statements = [
        grant("select", " ".join(objects), name)
        for name, objects in direct_grants.items()
    ]
    folder = write_access_tables(
        tmp_path,
        statements,
        [(role, user, False) for user in user_roles for role in user_roles[user]],
    )

    effective_rights = {
        user: direct_grants[user].union(
            direct_grants["PUBLIC"], *map(direct_grants.get, user_roles[user])
        )
        for user in user_roles
    }
    expected = {}
    for user, right in (
        (user, right) for user in effective_rights for right in effective_rights[user]
    ):
        non_granting_roles = {
            role for role in user_roles[user] if right not in direct_grants[role]
        }
        peer_groups = [
            list(effective_rights),
            *(
                [peer for peer in effective_rights if role in user_roles[peer]]
                for role in non_granting_roles
            ),
        ]
        peer_groups += [
            [
                peer
                for peer in effective_rights
                if user_roles[peer] == non_granting_roles
            ]
        ] * (non_granting_roles == user_roles[user])
        holder_rates = (
            max(sum(right in effective_rights[peer] for peer in group) - 1, 0.5)
            / len(group)
            for group in peer_groups
        )
        eligible_rates = (
            rate
            for rate, group in zip(holder_rates, peer_groups)
            if rate * len(group) > 0.6 or group is peer_groups[0]
        )
        expected[user, right] = -math.log2(max(eligible_rates))
    scores = access_reviews.unusual_grants(spark, folder).collect()
    assert {row[:2]: row.score for row in scores} == pytest.approx(expected)


def test_mining_remaining_grants_proposes_no_roles(spark):
    folder = get_sample_folder("sf0.01")
    replaced_grants = {
        row[1:5] for row in access_reviews.mine_roles(spark, folder).collect()
    }
    remaining_grants = set(direct_rights(folder, "NOT grantable")) - replaced_grants
    assert (
        propose_roles(
            spark.createDataFrame(
                remaining_grants, ["user_name", *RIGHT_COLUMNS.split(", ")]
            )
        ).collect()
        == []
    )


def test_finds_all_small_overlaps_without_relying_on_hash_collisions(spark):
    rng = random.Random(0)
    tables_by_user = {
        f"user{n}": {f"table{t}" for t in rng.sample(range(90), 8)} for n in range(200)
    }
    rows = [
        (user, table, "select", "*")
        for user in tables_by_user
        for table in tables_by_user[user]
    ]
    for row in propose_roles(
        spark.createDataFrame(rows, ["user_name", *RIGHT_COLUMNS.split(", ")])
    ).collect():
        tables_by_user[row.user_name].remove(row.object_name)
    pair_counts = Counter(
        pair
        for tables in tables_by_user.values()
        for pair in combinations(sorted(tables), 2)
    )
    assert max(pair_counts.values()) < 3


def test_public_and_roles_cannot_delegate_privileges(spark, tmp_path):
    statements = [
        grant("select", "t", holder, option=True)
        for holder in ("PUBLIC", "crew", "ann")
    ]
    statements += [
        grant("select", "t", f"from {holder}", by=holder)
        for holder in ("PUBLIC", "crew", "ann")
    ]
    chains_df = grants.grant_chains(
        spark, write_access_tables(tmp_path, statements, members=[("crew", None, None)])
    )
    delegated_depths = dict(
        chains_df.filter("grantee LIKE 'from %'").select("grantee", "depth").collect()
    )
    assert delegated_depths == {"from PUBLIC": None, "from crew": None, "from ann": 2}
