"""Test queries and data modifications on the 37-row textbook dataset against hand-computed results."""

from collections import Counter

import pytest

from tallyard.functions.logic import columns_equal
from tallyard.model.tables import PROJECTS, SHIPMENTS, SUPPLIERS
from tallyard.operators.scripts import Delete, Insert, Update
from tallyard.plans import end_to_end, loading, maintenance, sourcing, usage, views
from tallyard.sources.warehouse import Warehouse
from tests.support import to_multiset, column, write_tables
from tests.worked_example import TABLES


@pytest.mark.parametrize(
    ("job", "parameters", "answer"),
    [
        (sourcing.suppliers_for_project, {}, "S1 S2 S3 S4 S5"),
        (sourcing.suppliers_for_project, {"project": "J3"}, "S1 S4"),
        (sourcing.suppliers_for_project_part, {}, "S1 S3"),
        (sourcing.suppliers_for_project_color, {}, "S1 S3"),
        (sourcing.projects_avoiding_city_color, {}, "J2 J5"),
        (sourcing.projects_avoiding_city_color, {"include_idle": True}, "J2 J5 J6 J7"),
        (sourcing.parts_of_supplier, {}, "P1 P2"),
        (sourcing.projects_using_both, {}, "J4"),
        (sourcing.projects_covering_supplier, {}, "J4"),
        (sourcing.projects_covering_supplier, {"supplier": "S2"}, "J1 J2"),
        (
            sourcing.projects_covering_supplier,
            {"supplier": "ships nothing"},
            "J1 J2 J3 J4 J5",
        ),
        (
            sourcing.projects_covering_part_names,
            {"supplier": "ships nothing"},
            "J1 J2 J3 J4 J5",
        ),
        (usage.projects_of_supplier, {}, "J1 J2 J3 J4"),
        (usage.parts_from_city, {}, "P2 P3 P6"),
        (usage.project_names_using_city, {}, "一汽 三建 造船厂"),
    ],
)
def test_single_column_query_results(spark, example, job, parameters, answer):
    assert column(job(spark, example, **parameters)) == answer.split()


def test_coverage_count_includes_projects_with_no_matching_parts(spark, example):
    expected = [("J1", 1, 2), ("J2", 1, 2), ("J3", 1, 2), ("J4", 2, 2), ("J5", 0, 2)]
    assert to_multiset(sourcing.coverage_count(spark, example)) == Counter(expected)


def test_projects_avoiding_city_includes_projects_without_shipments(spark, example):
    assert to_multiset(usage.projects_avoiding_city(spark, example)) == Counter(
        [("J5", False), ("J6", True), ("J7", True)]
    )


def test_project_view_and_downstream_queries(spark, example):
    expected_rows = [
        (sno, pno, qty)
        for shipment_id, sno, pno, _, qty in TABLES[SHIPMENTS]
        if shipment_id in (1, 5, 9, 11, 12, 13, 17)
    ]
    assert (
        to_multiset(views.project_supply_view(spark, example))
        == Counter(expected_rows)
        == to_multiset(spark.table("project_supply"))
    )
    assert dict(views.project_view_totals(spark, example).collect()) == {
        "P1": 400,
        "P3": 800,
        "P5": 500,
    }
    assert to_multiset(views.project_view_supplier(spark, example)) == Counter(
        [("P1", 200)]
    )


def test_queries_handle_duplicate_shipments_and_part_names(spark, tmp_path):
    extra_shipments = [(20, "S1", "P1", "J1", 200), (21, "S3", "P4", "J2", 50)]
    input_dir = write_tables(
        tmp_path, {**TABLES, SHIPMENTS: TABLES[SHIPMENTS] + extra_shipments}
    )
    assert column(usage.projects_of_supplier(spark, input_dir)) == [
        "J1",
        "J1",
        "J2",
        "J3",
        "J4",
    ]
    assert column(sourcing.projects_covering_supplier(spark, input_dir)) == ["J4"]
    quantities_df = (
        usage.project_quantity_by_name(spark, input_dir)
        .filter("jno = 'J2'")
        .drop("jno")
    )
    assert dict(quantities_df.collect()) == {
        "螺栓": 100,
        "螺丝刀": 250,
        "凸轮": 100,
        "齿轮": 200,
    }


def test_reports_accept_parameters_and_partition_output_by_question(
    spark, example, tmp_path
):
    query_params = {
        "project": "J4",
        "part": "P6",
        "other_part": "P3",
        "supplier": "S4",
        "city": "上海",
        "color": "绿",
    }
    answers = sourcing.sourcing_report(
        spark, example, str(tmp_path), **query_params
    ).collect()
    assert {
        question: sorted(a for q, a in answers if q == question)
        for question, _ in answers
    } == {
        "project_suppliers": ["S1", "S2", "S4", "S5"],
        "part_suppliers": ["S4", "S5"],
        "color_suppliers": ["S5"],
        "avoiding": ["J1", "J2", "J3", "J5"],
        "supplier_parts": ["P5", "P6"],
        "using_both": ["J2", "J4"],
        "covering": ["J2"],
    }
    report_df = usage.usage_report(
        spark,
        example,
        str(tmp_path),
        "S3",
        "J5",
        source_city="北京",
        avoided_city="北京",
    )
    assert sorted(
        (row.question, row.label)
        for row in report_df.filter("question IN (3, 4, 7)").collect()
    ) == [
        (3, "J1"),
        (3, "J1"),
        (4, "螺丝刀"),
        (7, "J3"),
    ]
    assert len(list(tmp_path.glob("*_answers/*/question=*"))) == 14


def test_change_script_rejects_shipment_referencing_deleted_supplier(
    spark, example, tmp_path
):
    maintenance.supply_change_script(spark, example, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    assert sorted(warehouse.read("change_log").collect()) == [
        (1, "update", "part_master", 3, None),
        (2, "update", "shipments", 1, None),
        (3, "delete", "shipments", 6, None),
        (4, "delete", "suppliers", 1, None),
        (5, "insert", "shipments", 0, "foreign_key"),
    ]
    shipments_by_id = {row.id: row for row in warehouse.read("shipments").collect()}
    assert (
        len(shipments_by_id),
        sum(row.qty for row in shipments_by_id.values()),
        shipments_by_id[15].sno,
    ) == (13, 3100, "S3")
    assert Counter(column(warehouse.read("part_master").select("color"))) == {
        "蓝": 5,
        "绿": 1,
    }


def test_jobs_read_upstream_output_from_shared_warehouse(spark, example, tmp_path):
    warehouse_dir = str(tmp_path)
    loading.supply_load(spark, example, out_dir=warehouse_dir)
    assert dict(views.project_view_totals(spark, warehouse_dir).collect()) == {
        "P1": 400,
        "P3": 800,
        "P5": 500,
    }
    maintenance.supply_change_script(spark, warehouse_dir, out_dir=warehouse_dir)
    assert dict(views.project_view_totals(spark, warehouse_dir).collect()) == {
        "P1": 400,
        "P3": 400,
        "P5": 100,
    }


def test_end_to_end_resumes_after_failures_and_is_idempotent(
    spark, example, tmp_path, monkeypatch
):
    written_tables = []
    original_write = Warehouse.write
    failure_points = [
        ("shipments", 0),
        ("suppliers", 1),
    ]  # Fail while loading shipments, then while modifying suppliers

    def flaky_write(self, table, *args, **kwargs):
        if failure_points and (table, written_tables.count(table)) == failure_points[0]:
            raise InterruptedError(failure_points.pop(0))
        written_tables.append(table)
        return original_write(self, table, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "write", flaky_write)
    for _ in range(2):
        with pytest.raises(InterruptedError):
            end_to_end.supply_end_to_end(spark, example, str(tmp_path))
    expected = Counter(
        [("P1", "蓝", 400, 400), ("P3", "蓝", 800, 400), ("P5", "蓝", 500, 100)]
    )
    assert (
        to_multiset(end_to_end.supply_end_to_end(spark, example, str(tmp_path)))
        == expected
    )
    assert [
        written_tables.count(table)
        for table in ("projects", "suppliers", "usage_answers")
    ] == [1, 2, 1]

    written_tables.clear()
    assert (
        to_multiset(end_to_end.supply_end_to_end(spark, example, str(tmp_path)))
        == expected
    )
    assert written_tables == []
    view_reads_df = Warehouse(spark, str(tmp_path)).read("project_view_reads")
    assert Counter(column(view_reads_df.select("section"))) == {
        "rows": 5,
        "totals": 3,
        "supplier": 1,
    }


def test_end_to_end_does_not_reuse_output_from_other_jobs_or_inputs(
    spark, example, tmp_path
):
    out_dir = str(tmp_path / "out")
    maintenance.delete_where(spark, example, out_dir)
    qty_before_df = end_to_end.supply_end_to_end(spark, example, out_dir).select(
        "pno", "qty_before"
    )
    assert dict(qty_before_df.collect()) == {"P1": 400, "P3": 800, "P5": 500}

    other_input_dir = write_tables(
        tmp_path / "other", {**TABLES, SHIPMENTS: [(1, "S2", "P2", "J1", 7)]}
    )
    assert end_to_end.supply_end_to_end(spark, other_input_dir, out_dir).collect() == [
        ("P2", "绿", 7, 0)
    ]
    with pytest.raises(ValueError, match="must differ"):
        end_to_end.supply_end_to_end(spark, out_dir, f"file://{out_dir}/")


def test_catalog_tables_and_views_reflect_changes_without_redefinition(
    spark, example, tmp_path
):
    warehouse_dir = str(tmp_path / "a folder")
    loading.supply_load(spark, example, warehouse_dir)
    views.project_supply_view(spark, warehouse_dir)
    views.view_create(spark, warehouse_dir)
    relation_names = (
        "supply.shipments",
        "supply.suppliers",
        "project_supply",
        "colored_parts",
    )
    assert [spark.table(name).count() for name in relation_names] == [19, 5, 7, 3]

    maintenance.supply_change_script(spark, example, str(tmp_path / "unrelated"))
    assert [spark.table(name).count() for name in relation_names] == [19, 5, 7, 3]
    maintenance.supply_change_script(spark, warehouse_dir, warehouse_dir)
    assert [spark.table(name).count() for name in relation_names] == [13, 4, 5, 0]


def test_live_database_applies_custom_steps_under_stable_table_names(spark, example):
    steps = [
        Insert(SHIPMENTS, {"sno": "S5", "pno": "P9", "jno": "J1", "qty": 1}),
        Delete(SUPPLIERS, columns_equal(sno="S1")),
        [
            Insert(PROJECTS, {"jno": "J8", "jname": "三建", "city": "天津"}),
            Update(SHIPMENTS, {"jno": "J8"}, columns_equal(id=2)),
        ],
    ]
    report_df = maintenance.live_database(spark, example, steps=steps).filter(
        "object_name = 'project_supply'"
    )
    assert sorted(report_df.drop("object_name").collect()) == [
        (0, 7, 1700),
        (1, 7, 1700),
        (2, 7, 1700),
        (3, 8, 1800),
    ]
    assert (
        spark.newSession().table("live.project_supply").count()
        == spark.table("live.projects").count()
        == 8
    )
