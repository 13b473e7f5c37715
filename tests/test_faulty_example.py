"""Test the jobs on small synthetic datasets with injected data quality errors, against hand-computed results."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from tallyard.cli import discover_jobs
from tallyard.functions.numbers import UNSIGNED_MAX as TOP
from tallyard.model import tables
from tests.support import to_multiset, make_feed_row, write_tables

APRIL, JUNE = (datetime(2025, month, 1, tzinfo=timezone.utc) for month in (4, 6))
MARCH = APRIL - timedelta(hours=1)
JUST_AFTER = APRIL + timedelta(microseconds=1)


def statement(seq, event_time, action, grantee, table, *privileges, option=False):
    entries = [
        {"privilege": privilege, "column_name": column}
        for privilege, column in privileges
    ]
    return seq, event_time, action, "dba", grantee, [table], entries, option


SHIPMENT_ROWS = [
    (1, "S1", "P1", "J1", 10),
    (2, "S1", "P1", "J1", 10),
    (3, "S1", "P2", "J1", 5),
    (4, "S2", "P2", "J2", TOP),
    (5, "Ś1", "P1", "J2", -1),
    (6, "S2", None, "J9-OUTDATED", TOP + 1),
]
FAULTY_TABLES = {
    tables.SUPPLIERS: [
        (1, "S1", "Ash", 10, "天津"),
        (2, "S2", "Birch", 20, "北京"),
        (3, "S1", "Ash", None, "上海"),
        (4, "s1 ", "Cedar", 30, "上海"),
        (5, None, "x" * 21, 10, "北京"),
    ],
    tables.PARTS: [
        (1, "P1", "nut", "红", 2),
        (2, "P2", "bolt", "蓝", 3),
        (3, "P2", "bolt", "蓝", 3),
        (4, "P3", "cam", None, 5),
    ],
    tables.PROJECTS: [
        (1, "J1", "三建", "天津"),
        (2, "J2", "mill", "北京"),
        (3, "J3", "idle", "😀" * 10),
    ],
    tables.SHIPMENTS: SHIPMENT_ROWS,
    tables.SHIPMENT_FEED: [
        *[make_feed_row(1, "insert", None, "S1", "P2", "J3", 4, MARCH, "ann")] * 2,
        make_feed_row(
            2, "insert", None, "S9", "P1", "J3", 1, APRIL, "bob", statement=1
        ),
        make_feed_row(6, "insert", 1, "S1", "P1", "J1", 7, APRIL, "cy"),
        make_feed_row(3, "update", 1, "S2", "P1", "J1", 10, APRIL, "ann"),
        make_feed_row(4, "update", 1, "S2", "P1", "J1", 10, JUNE, "ann"),
        make_feed_row(5, "delete", 1, None, None, None, None, None, "ann"),
        make_feed_row(7, "insert", 30, "S2", "P1", "J1", None, None, "bob"),
        make_feed_row(8, "update", 3, "S9", "P2", "J1", 5, APRIL, None),
        make_feed_row(9, "update", 99, "S1", "P1", "J2", 2, JUNE, "bob"),
        make_feed_row(10, "check", 2),
    ],
    tables.CLASSES: [(1, 1, "one" + " " * 20, "t", "m"), (2, -2, "two", "t", "m")],
    tables.STUDENTS: [
        (1, 7, "Al  ", " 019", 2, "road ", 1),
        (2, 7, "Bo", "20", 0, "road", 1),
        (3, 8, "Cy", "19.5", 1, None, 1),
        (4, 9, "Di", "9" * 22, 0, "road", 3),
        (5, 10, "Ed", "n/a", 1, "road", 1),
        (6, 11, "Fy", "18", 1, "road", 3),
    ],
    tables.DEPARTMENTS: [(dno, "works", None, None, None) for dno in (1, 2, 3)],
    tables.EMPLOYEES: [
        (1, "ann", 30, "clerk", Decimal("1.00"), 1),
        (2, "ann", 40, "clerk", Decimal("2.01"), 1),
        (3, "bob", 50, "director", None, 2),
        (4, "crew", 20, "fitter", Decimal("9.00"), 9),
    ],
    tables.ROLE_MEMBERS: [
        ("crew", "ann", False),
        ("crew", "cy", None),
        ("staff", "crew", False),
        ("staff", "bob", True),
    ],
    tables.GRANT_LOG: [
        statement(1, MARCH, "grant", "crew", "shipments", ("update", "*")),
        *[
            statement(
                2,
                MARCH,
                "grant",
                "ann",
                "shipments",
                ("insert", "*"),
                ("select", "qty"),
                (None, "*"),
            )
        ]
        * 2,
        statement(3, APRIL, "revoke", "ann", "shipments", ("insert", "*")),
        statement(4, APRIL, "grant", "staff", "pay", ("select", "*")),
        statement(5, APRIL, "grant", "PUBLIC", "classes", ("select", "*")),
        statement(6, MARCH, "grant", "bob", "classes", ("select", "*"), option=True),
        statement(
            7, None, "grant", "cy", "employees", ("select", "salary"), option=None
        ),
        statement(8, JUST_AFTER, "revoke", "ann", "shipments", ("select", "qty")),
        statement(9, JUNE, "grant", "ann", "shipments", ("update", "*")),
    ],
    tables.OBJECT_COLUMNS: [
        ("employees", "salary", None, None),
        ("shipments", "qty", None, None),
        ("classes", "cname", None, None),
        ("pay", "top", "employees", "salary"),
        ("report", "top", "pay", "top"),
        ("report", "old", "gone", "x"),
    ],
}

UPDATE = ("shipments", "update", "*")
INSERT = ("shipments", "insert", "*")
READ_QTY = ("shipments", "select", "qty")
PAY = ("pay", "select", "*")
CLASSES = ("classes", "select", "*")
SALARY = ("employees", "select", "salary")

FAULTY_EXPECTED_RESULTS = {
    "check_not_null": [
        ("suppliers", 3, "status"),
        ("suppliers", 5, "sno"),
        ("part_master", 4, "color"),
        ("shipments", 6, "pno"),
        ("students", 3, "address"),
    ],
    "check_length": [
        ("suppliers", 5, "sname", 21, 20),
        ("shipments", 6, "jno", 11, 10),
    ],
    "check_unsigned": [
        ("shipments", 5, "qty", "negative"),
        ("shipments", 6, "qty", "too_large"),
        ("classes", 2, "classno", "negative"),
        ("students", 3, "age", "not_a_number"),
        ("students", 4, "age", "too_large"),
        ("students", 5, "age", "not_a_number"),
    ],
    "check_primary_key": [
        *(("suppliers", row, "S1", 2, True) for row in (1, 3)),
        *(("part_master", row, "P2", 2, False) for row in (2, 3)),
        *(("students", row, "7", 2, True) for row in (1, 2)),
    ],
    "check_foreign_key": [
        ("shipments", 5, "sno", "Ś1"),
        ("shipments", 6, "jno", "J9-OUTDATED"),
        ("students", 4, "classno", "3"),
        ("students", 6, "classno", "3"),
        ("employees", 4, "dno", "9"),
    ],
    "check_delete_restrict": [
        ("suppliers", "S1", 3),
        ("part_master", "P1", 3),
        ("projects", "J1", 3),
    ],
    "integrity_report": [
        (table, rule, row_count, violation_count, not violation_count)
        for table, row_count, violations_by_rule in [
            ("suppliers", 5, {"not_null": 2, "length": 1, "primary_key": 2}),
            ("part_master", 4, {"not_null": 1, "length": 0, "primary_key": 2}),
            ("projects", 3, {"not_null": 0, "length": 0, "primary_key": 0}),
            (
                "shipments",
                6,
                {"not_null": 1, "length": 1, "unsigned": 2, "foreign_key": 2},
            ),
        ]
        for rule, violation_count in violations_by_rule.items()
    ],
    "idle_master_keys": [
        ("suppliers", "s1 ", 4),
        ("part_master", "P3", 4),
        ("projects", "J3", 3),
    ],
    "repeated_shipments": [(1, 2, "S1", "P1", "J1", 10, 2, 10)],
    "collation_key_clashes": [
        ("suppliers", row, key, 1, 2) for row, key in [(1, "S1"), (3, "S1"), (4, "s1 ")]
    ],
    "text_equality": [(1, "S1", 3, 4), (2, "S2", 2, 2)],
    "supply_load": [
        (
            table,
            row,
            outcome,
            row if (table, outcome) == ("shipments", "loaded") else None,
        )
        for table, outcomes in {
            "suppliers": "loaded loaded not_null loaded not_null",
            "part_master": "loaded loaded primary_key not_null",
            "projects": "loaded loaded loaded",
            "shipments": "loaded loaded loaded loaded unsigned not_null",
        }.items()
        for row, outcome in enumerate(outcomes.split(), start=1)
    ],
    "school_load": [
        ("classes", 1, "loaded", "one", None, None, None),
        ("classes", 2, "unsigned", None, None, None, None),
        ("students", 1, "loaded", "Al", 19, "road", True),
        *(
            ("students", row, outcome, None, None, None, None)
            for row, outcome in enumerate(
                ["primary_key", "not_null", "unsigned", "type", "foreign_key"], start=2
            )
        ),
    ],
    "feed_load_resume": [
        ("2025-03", 1, 0, 1, 1, 4),
        ("2025-04", 1, 1, 2, 2, 7),
        ("undated", 0, 1, None, None, None),
    ],
    "supplier_upsert": [
        ("S1", "Ash", 10, "上海", 2, 3),
        ("S2", "Birch", 20, "北京", 1, 2),
        ("s1 ", "Cedar", 30, "上海", 1, 4),
    ],
    "update_expression": [
        (1, "S1", "Ash", 11, "天津"),
        *FAULTY_TABLES[tables.SUPPLIERS][1:],
    ],
    "assign_ids": [(1, 31, True), (2, 32, True), (6, 1, False), (7, 30, False)],
    "insert_by_name": [
        (1, 1, "rolled_back", None),
        (2, 1, "invalid", None),
        (6, 6, "inserted", 7),
        (7, 7, "invalid", None),
    ],
    "insert_ignore": [
        (1, None, "inserted"),
        (2, None, "foreign_key"),
        (6, 1, "primary_key"),
        (7, 30, "not_null"),
    ],
    "update_foreign_key": [
        (1, "moved", "S1", "S2"),
        (3, "refused", "S1", "S1"),
        (99, "no_row", None, None),
    ],
    "shipment_merge": [
        (1, "S1", "P1", "J1", 7),
        *SHIPMENT_ROWS[1:],
        (99, "S1", "P1", "J2", 2),
        (100, "S1", "P2", "J3", 4),
    ],
    "shipment_history": [
        (1, 1, "S1", "P1", "J1", 10, None, 3),
        (1, 2, "S2", "P1", "J1", 10, 3, 5),
        (1, 3, "S1", "P1", "J1", 7, 6, None),
        (3, 1, "S1", "P2", "J1", 5, None, 8),
        (3, 2, "S9", "P2", "J1", 5, 8, None),
        (30, 1, "S2", "P1", "J1", None, 7, None),
        (99, 1, "S1", "P1", "J2", 2, 9, None),
    ],
    "view_totals_refresh": [
        ("J1", "P1", 2, 20, 3, 17),
        ("J2", "P1", 1, -1, 2, 1),
        ("J3", "P1", 0, 0, 1, 1),
        ("J3", "P2", 0, 0, 1, 4),
    ],
    "shipment_details": [
        *(
            (shipment_id, "Ash", "天津", "nut", "红", "三建", "天津", 10, 20)
            for shipment_id in (1, 2)
        ),
        (3, "Ash", "天津", "bolt", "蓝", "三建", "天津", 5, 15),
        (4, "Birch", "北京", "bolt", "蓝", "mill", "北京", TOP, 3 * TOP),
    ],
    "city_color_shipments": SHIPMENT_ROWS[:2],
    "city_color_grid": [
        ("天津", "红", 2, 20),
        ("天津", "蓝", 1, 5),
        ("北京", "红", 0, 0),
        ("北京", "蓝", 1, TOP),
        ("上海", "红", 0, 0),
        ("上海", "蓝", 0, 0),
    ],
    "city_flow_rollup": [
        (2, "天津", "天津", 3, 25, 2),
        (2, "北京", "北京", 1, TOP, 1),
        (1, "天津", None, 3, 25, 2),
        (1, "北京", None, 1, TOP, 1),
        (0, None, None, 4, TOP + 25, 2),
    ],
    "projects_supplied_locally": [("J1", "天津", 3, 1)],
    "single_source_parts": [("P1", "S1", 1, 20)],
    "supplier_exit_impact": [
        ("S1", 3, 1, 0, 0, 1),
        ("S2", 2, 2, 0, 0, 1),
        ("Ś1", 1, 1, 0, 0, 0),
    ],
    "supplier_project_containment": [
        ("S1", "J1", 2),
        ("S1", "J2", 2),
        ("S2", "J1", 1),
        ("S2", "J2", 1),
    ],
    "join_not_in": [
        ("S1", 4, "P3", True),
        ("S2", 1, "P1", False),
        ("S2", 4, "P3", False),
        *(("S0", row, pno, True) for row, pno, *_ in FAULTY_TABLES[tables.PARTS]),
    ],
    "project_view_report": [
        *(
            (section, sno, pno, qty)
            for section in ("rows", "supplier")
            for _, sno, pno, _, qty in SHIPMENT_ROWS[:3]
        ),
        ("totals", None, "P1", 20),
        ("totals", None, "P2", 5),
    ],
    "view_replace": [
        *((phase, row, "P2") for phase in ("defined", "followed") for row in (2, 3)),
        ("followed", 1, "P1"),
    ],
    "view_own_rows": [
        (name, eno, *rest) for eno, name, *rest in FAULTY_TABLES[tables.EMPLOYEES][:3]
    ],
    "department_salary_stats": [
        ("works", Decimal("1.505"), Decimal("2.01"), Decimal(1)),
        ("works", None, None, None),
    ],
    "grants_expand": [
        (1, *UPDATE, "grant", "crew", False),
        (2, *INSERT, "grant", "ann", False),
        (2, *READ_QTY, "grant", "ann", False),
        (3, *INSERT, "revoke", "ann", False),
        (4, *PAY, "grant", "staff", False),
        (5, *CLASSES, "grant", "PUBLIC", False),
        (6, *CLASSES, "grant", "bob", True),
        (7, *SALARY, "grant", "cy", False),
        (8, *READ_QTY, "revoke", "ann", False),
        (9, *UPDATE, "grant", "ann", False),
    ],
    "grant_periods": [
        ("crew", *UPDATE, 1, MARCH, None, None),
        ("ann", *INSERT, 2, MARCH, 3, APRIL),
        ("ann", *READ_QTY, 2, MARCH, 8, JUST_AFTER),
        ("staff", *PAY, 4, APRIL, None, None),
        ("PUBLIC", *CLASSES, 5, APRIL, None, None),
        ("bob", *CLASSES, 6, MARCH, None, None),
        ("cy", *SALARY, 7, None, None, None),
        ("ann", *UPDATE, 9, JUNE, None, None),
    ],
    "grants_column": [
        *((grantee, "shipments", "update", "qty", True) for grantee in ("crew", "ann")),
        *(
            (grantee, "classes", "select", "cname", True)
            for grantee in ("PUBLIC", "bob")
        ),
        ("staff", "pay", "select", "top", True),
        ("cy", *SALARY, False),
    ],
    "grants_public": [(user, *CLASSES, user == "bob") for user in ("ann", "bob", "cy")],
    "grants_role": [
        ("ann", "crew", *UPDATE),
        ("cy", "crew", *UPDATE),
        ("crew", "staff", *PAY),
        ("bob", "staff", *PAY),
    ],
    "role_closure": [
        *((member, role, 1) for role, member, _ in FAULTY_TABLES[tables.ROLE_MEMBERS]),
        ("ann", "staff", 2),
        ("cy", "staff", 2),
    ],
    "view_lineage": [
        ("pay", "top", "employees", "salary", 1, False),
        ("report", "top", "employees", "salary", 2, False),
        ("report", "old", "gone", "x", 1, True),
    ],
    "salary_exposure": [
        ("cy", "employees", "salary", True),
        *((user, "pay", "top", False) for user in ("ann", "bob", "cy")),
    ],
    "leaver_access": [("cy", 1, 1)],
    "access_changes": [
        ("ann", *INSERT, "lost"),
        ("ann", *READ_QTY, "lost"),
        ("ann", *CLASSES, "gained"),
        ("cy", *CLASSES, "gained"),
        ("bob", *PAY, "gained"),
    ],
    "unauthorized_changes": [
        (2, "bob", "insert", "no_right"),
        (5, "ann", "delete", "unattributed"),
        (6, "cy", "insert", "no_right"),
        (7, "bob", "insert", "unattributed"),
        (8, None, "update", "unattributed"),
        (9, "bob", "update", "no_right"),
    ],
    "unused_privileges": [
        ("ann", "update", True, 2, JUNE, False),
        ("cy", "update", False, 0, None, True),
    ],
    "drop_impact": [
        ("employees", 2, 2, 3),
        ("pay", 1, 1, 3),
        ("report", 0, 0, 0),
        ("shipments", 0, 2, 2),
        ("classes", 0, 2, 3),
    ],
    "stream_shipment_ingest": [
        (1, "S1", "P2", "J3", 4, "loaded"),
        (2, "S9", "P1", "J3", 1, "foreign_key"),
        (6, "S1", "P1", "J1", 7, "loaded"),
        (7, "S2", "P1", "J1", None, "not_null"),
    ],
    "stream_shipment_merge": [
        (1, "S1", "P1", "J1", 7),
        SHIPMENT_ROWS[1],
        (3, "S9", "P2", "J1", 5),
        *SHIPMENT_ROWS[3:],
        (30, "S2", "P1", "J1", None),
        (99, "S1", "P1", "J2", 2),
    ],
    "stream_view_totals": [("P1", 4, 27), ("P2", 1, 5)],
    "stream_daily_supply": [
        (date(2025, 3, 31), "天津", 1, 4),
        (date(2025, 4, 1), "天津", 1, 7),
        (date(2025, 4, 1), None, 1, 1),
    ],
    "stream_coverage": [("J1", 2, 2, 2, None), ("J3", 0, 2, 2, 2)],
    "stream_current_grants": [
        ("crew", *UPDATE, 1, False),
        ("staff", *PAY, 4, False),
        ("PUBLIC", *CLASSES, 5, False),
        ("bob", *CLASSES, 6, True),
        ("cy", *SALARY, 7, False),
        ("ann", *UPDATE, 9, False),
    ],
    "stream_short_lived_grants": [(2, 3, "ann", 1)],
}

# Projects J1-J5 each buy two parts from S1. J1 also buys three parts from S2, and J6 buys one from S3.
BASKET_SHIPMENTS = [
    *(("S1", pno, f"J{project}", 1) for project in range(1, 6) for pno in ("P1", "P2")),
    *(("S2", pno, "J1", 2) for pno in ("P1", "P2", "P3")),
    ("S3", "P2", "J6", 0),
]
BASKET_EXPECTED_RESULTS = {
    "coverage_gaps": [("J6", "P1", 1)],
    "frequent_part_sets": [("P1", "P2", None, 5, 5 / 6)],
    "similar_suppliers": [("S1", "S2", 2, 2 / 3)],
    "top_suppliers_per_project": [
        ("J1", 1, "S2", 6, 0.75),
        ("J1", 2, "S1", 2, 0.25),
        *((f"J{project}", 1, "S1", 2, 1.0) for project in range(2, 6)),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently, each in its own Spark session, as query planning dominates their runtime."""
    data_dir = write_tables(tmp_path_factory.mktemp("faulty"), FAULTY_TABLES)
    jobs = discover_jobs()
    selected_job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_on_faulty_rows
    ]

    def run_job(name):
        return jobs[name](spark.newSession(), data_dir).collect()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_job, name) for name in selected_job_names}


def in_utc(row):
    return tuple(
        value.astimezone(timezone.utc) if isinstance(value, datetime) else value
        for value in row
    )


@pytest.mark.parametrize("name", FAULTY_EXPECTED_RESULTS)
def test_on_faulty_rows(results, name):
    assert Counter(map(in_utc, results[name].result())) == Counter(
        FAULTY_EXPECTED_RESULTS[name]
    )


@pytest.mark.parametrize("name", BASKET_EXPECTED_RESULTS)
def test_on_baskets(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path,
        {
            tables.SHIPMENTS: [
                (shipment_id, *row) for shipment_id, row in enumerate(BASKET_SHIPMENTS)
            ]
        },
    )
    assert to_multiset(discover_jobs()[name](spark, data_dir)) == Counter(
        BASKET_EXPECTED_RESULTS[name]
    )
