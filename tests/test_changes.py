"""Tests for tables written by the loading and maintenance jobs, and changes rejected by scripts and restricted views."""

from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col, expr, lit, when

from tallyard.functions.logic import columns_equal
from tallyard.model.spec import Field, TableSpec
from tallyard.model.tables import (
    SHIPMENT_FEED,
    SHIPMENTS,
    STUDENTS,
    SUPPLIERS,
    SUPPLY_TABLES,
)
from tallyard.operators import changes
from tallyard.operators.scripts import Delete, Insert, Update, run_script
from tallyard.operators.views import ColumnView, HiddenColumnError
from tallyard.plans import loading, loading_sql, maintenance, views
from tallyard.plans.shared_sql import FEED_CTE, REPLAYED_CTE
from tallyard.sources.dataset import Dataset
from tallyard.sources.warehouse import Warehouse
from tallyard.supply import monthly_load
from tests import worked_example
from tests.support import (
    append_table_file,
    assert_matches_sql,
    to_multiset,
    column,
    read_rows,
    write_tables,
)


@pytest.fixture
def stored(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_update_reads_original_values_and_null_condition_skips_row(spark):
    df = spark.createDataFrame(
        [(1, 2, True), (3, 4, None), (5, 6, False)], "a int, b int, picked boolean"
    )
    swapped_df = changes.update(df, {"a": col("b"), "b": col("a")}, col("picked"))
    assert sorted(swapped_df.select("a", "b").collect()) == [(2, 1), (3, 4), (5, 6)]
    assert column(changes.delete(df, col("picked")).select("a")) == [3, 5]


def test_default_fills_missing_column_but_not_explicit_null(spark):
    spec = TableSpec(
        "t", (Field("given", "int", default=1), Field("absent", "int", default=2))
    )
    assert changes.conform_to_schema(
        spark.createDataFrame([(None,)], "given int"), spec
    ).collect() == [(None, 2)]


def test_table_without_primary_key_keeps_duplicates(spark):
    spec = TableSpec("notes", (Field("text", max_length=2),))
    loaded_df, validated_df = changes.load(
        spark.createDataFrame([("ok",), ("ok",), ("long",)], spec.schema),
        spec,
        parents={},
    )
    assert column(loaded_df) == ["ok", "ok"]
    assert to_multiset(validated_df) == {("ok", None): 2, ("long", "length"): 1}


def test_script_rejects_invalid_changes_atomically_and_continues(spark, example):
    new_shipment = {"qty": 200, "jno": "J6", "pno": "P4", "sno": "S2"}
    tables, log = run_script(
        Dataset(spark, example).tables(*SUPPLY_TABLES),
        [
            Delete(SUPPLIERS, columns_equal(city="北京")),
            Update(
                SHIPMENTS,
                {"sno": when(columns_equal(id=1), "S9").otherwise("S2")},
                columns_equal(sno="S1"),
            ),
            Update(SHIPMENTS, {"sno": "S9"}, columns_equal(sno="matches nothing")),
            Update(SHIPMENTS, {"qty": col("qty") - 150}, columns_equal(sno="S1")),
            Update(SUPPLIERS, {"city": None}, columns_equal(sno="S1")),
            Insert(SHIPMENTS, {**new_shipment, "qty": -1}),
            Insert(SHIPMENTS, {**new_shipment, "id": 19}),
            Insert(SHIPMENTS, new_shipment),
        ],
    )
    expected_reasons = [
        "restrict",
        "foreign_key",
        None,
        "unsigned",
        "not_null",
        "unsigned",
        "primary_key",
        None,
    ]
    assert [record.refused_for for record in log] == expected_reasons
    assert to_multiset(tables[SHIPMENTS]) == Counter(
        [*read_rows(example, SHIPMENTS), (20, "S2", "P4", "J6", 200)]
    )
    assert to_multiset(tables[SUPPLIERS]) == Counter(read_rows(example, SUPPLIERS))


def test_long_script_applies_dependent_updates_in_order(spark, example):
    script = [
        Update(SHIPMENTS, {"qty": col("qty") + 1}, columns_equal(qty=700 + step))
        for step in range(20)
    ]
    tables, log = run_script(Dataset(spark, example).tables(*SUPPLY_TABLES), script)
    assert [record.rows_affected for record in log] == [1] * 20
    assert tables[SHIPMENTS].filter(columns_equal(id=3)).first().qty == 720


def test_view_rejects_changes_referencing_hidden_columns(spark, odd):
    students_df = Dataset(spark, odd)[STUDENTS]
    view = ColumnView(students_df, ["address"])
    always_true = lit(True)
    for apply_change in (
        lambda: view.update({"sname": "x"}, always_true),
        lambda: view.update({"address": col("sname")}, always_true),
        lambda: view.update({"address": "x"}, col("sno") == 1),
        lambda: view.delete(expr("address = 'x' OR sex = 1")),
        lambda: view.delete(students_df["classno"] == 1),
    ):
        with pytest.raises(HiddenColumnError):
            apply_change()


def test_staging_tables_and_temp_views_are_dropped(spark, example):
    tables_before = {table.name for table in spark.catalog.listTables()}
    counts_df = views.stage_query(spark, example)
    phases_df = views.view_replace(spark, example, new_color="it's ${x} \\")
    assert {table.name for table in spark.catalog.listTables()} == tables_before
    assert sorted(counts_df.collect()) == [
        ("J1", 1, 1),
        ("J2", 2, 1),
        ("J3", 3, 1),
        ("J4", 4, 2),
        ("J5", 5, 0),
    ]
    assert Counter(column(phases_df.select("phase"))) == {"followed": 3, "replaced": 3}


def test_load_populates_typed_tables_and_is_idempotent(spark, odd, stored):
    snapshots = []
    for _ in range(2):
        report = loading.supply_load(
            spark, odd, stored.folder, database="reloaded"
        ).collect()
        snapshots.append(
            {
                spec: to_multiset(spark.table(f"reloaded.{spec.name}"))
                for spec in SUPPLY_TABLES
            }
        )
    assert snapshots[0] == snapshots[1]

    for spec in SUPPLY_TABLES:
        results_by_row_no = {
            row.row_no: row for row in report if row.table_name == spec.name
        }
        validated_rows = [
            (results_by_row_no[row[0]], row) for row in read_rows(odd, spec)
        ]
        loaded_rows = [
            (result.new_id or row[0], *row[1:])
            for result, row in validated_rows
            if result.outcome == "loaded"
        ]
        rejected_rows = [
            (*row, result.outcome)
            for result, row in validated_rows
            if result.outcome != "loaded"
        ]
        assert snapshots[0][spec] == Counter(loaded_rows)
        assert to_multiset(
            stored.read(f"{spec.name}_quarantine").select(*spec.columns, "violation")
        ) == Counter(rejected_rows)


def test_school_load_casts_students_to_declared_types(spark, odd, stored):
    loaded_df = loading.school_load(spark, odd, stored.folder).filter(
        "table_name = 'students' AND outcome = 'loaded'"
    )
    students_df = spark.table("school.students")
    assert {("age", "bigint"), ("sex", "boolean")} <= set(students_df.dtypes)
    assert to_multiset(
        students_df.select("row_no", "sname", "age", "address", "sex")
    ) == to_multiset(loaded_df.drop("table_name", "outcome"))


@pytest.mark.parametrize("job", [maintenance.insert_ignore, maintenance.insert_by_name])
def test_insert_appends_rows_with_unique_ids_and_quarantines_rejects(
    spark, odd, stored, job
):
    outcomes = dict(job(spark, odd, stored.folder).select("seq", "outcome").collect())
    before = Counter(read_rows(odd, SHIPMENTS))
    after = to_multiset(stored.read("shipments"))
    inserted_rows = [
        row[6:]
        for row in set(read_rows(odd, SHIPMENT_FEED))
        if outcomes.get(row[0]) == "inserted"
    ]
    assert inserted_rows and not before - after
    assert Counter(row[1:] for row in (after - before).elements()) == Counter(
        inserted_rows
    )
    assert len({row[0] for row in after}) == after.total()
    rejected_seqs = sorted(
        seq for seq, outcome in outcomes.items() if outcome != "inserted"
    )
    assert column(stored.read("shipments_quarantine").select("seq")) == rejected_seqs


def test_only_valid_foreign_key_updates_are_persisted(spark, odd, stored):
    updates = maintenance.update_foreign_key(spark, odd, stored.folder).collect()
    new_sno_by_id = {row.id: row.final_sno for row in updates if row.outcome == "moved"}
    expected = [
        (shipment_id, new_sno_by_id.get(shipment_id, sno), *rest)
        for shipment_id, sno, *rest in read_rows(odd, SHIPMENTS)
    ]
    assert new_sno_by_id and to_multiset(stored.read("shipments")) == Counter(expected)
    rejected_ids = sorted(
        row.id for row in updates if row.outcome in ("refused", "no_row")
    )
    assert column(stored.read("shipments_quarantine").select("id")) == rejected_ids


def test_merge_records_violation_for_each_quarantined_row(spark, odd, stored):
    maintenance.shipment_merge(spark, odd, stored.folder)
    sql = f"""WITH {FEED_CTE} SELECT seq, CASE WHEN op IS NULL OR op NOT IN ('insert', 'update', 'delete') THEN 'unknown_op'
        WHEN op <> 'insert' AND id IS NULL THEN 'missing_id' WHEN op <> 'delete' THEN fault END AS violation
        FROM feed WHERE violation IS NOT NULL"""
    assert_matches_sql(
        stored.read("shipments_quarantine").select("seq", "violation"), sql, odd
    )


def test_incremental_totals_refresh_matches_full_recompute(spark, odd, stored):
    maintenance.view_totals_refresh(spark, odd, stored.folder)
    sql = f"""WITH {FEED_CTE}, {REPLAYED_CTE} SELECT jno, pno, count(*) AS rows, coalesce(sum(qty), 0)::BIGINT AS qty
        FROM (FROM replayed UNION ALL BY NAME FROM feed WHERE op = 'insert' AND id IS NULL)
        WHERE jno IS NOT NULL AND pno IS NOT NULL GROUP BY jno, pno"""
    assert sorted(stored.versions("project_part_totals")) == [0, 1]
    assert_matches_sql(stored.read("project_part_totals"), sql, odd)


def test_restarted_monthly_load_reprocesses_only_uncommitted_batch(
    spark, odd, stored, tmp_path
):
    dataset = Dataset(spark, odd)
    loader = monthly_load.MonthlyBatchLoader(
        dataset[SHIPMENT_FEED], dataset.parents(SHIPMENTS), stored
    )
    assert not loader.run(should_stop=lambda batch_number: batch_number == 3)
    assert sorted(stored.versions(monthly_load.LEDGER)) == [1, 2]
    assert loader.run() and loader.run()

    attempts_by_batch = Counter(
        int(path.name.split("-")[0])
        for path in (tmp_path / monthly_load.TABLE_NAME).iterdir()
    )
    assert attempts_by_batch == {1: 1, 2: 1, 3: 2, 4: 1, 5: 1, 6: 1}
    ids = column(stored.read_batches(monthly_load.TABLE_NAME, "id bigint"))
    assert ids == list(range(1, len(ids) + 1))
    assert_matches_sql(loader.summary(), loading_sql.FEED_LOAD_RESUME_SQL, odd)


def test_monthly_load_accepts_new_month_but_raises_on_late_arriving_row(
    spark, stored, tmp_path
):
    def make_insert_row(seq, month):
        return (
            seq,
            seq,
            datetime(2025, month, 1, tzinfo=timezone.utc),
            "clerk",
            "insert",
            None,
            "S1",
            "P1",
            "J1",
            5,
        )

    data_dir = tmp_path / "data"
    write_tables(
        data_dir,
        {**worked_example.TABLES, SHIPMENT_FEED: [make_insert_row(1, month=3)]},
    )
    loading.feed_load_resume(spark, str(data_dir), stored.folder)

    append_table_file(
        data_dir,
        SHIPMENT_FEED,
        [make_insert_row(1, month=3), make_insert_row(2, month=4)],
    )
    summary_df = loading.feed_load_resume(spark, str(data_dir), stored.folder)
    assert sorted(summary_df.collect()) == [
        ("2025-03", 1, 0, 1, 1, 5),
        ("2025-04", 1, 0, 2, 2, 5),
    ]

    append_table_file(data_dir, SHIPMENT_FEED, [make_insert_row(3, month=3)])
    with pytest.raises(monthly_load.LoadedBatchChangedError):
        loading.feed_load_resume(spark, str(data_dir), stored.folder)
