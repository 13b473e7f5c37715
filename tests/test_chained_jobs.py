"""Tests for id generation, type handling and reruns across chained jobs. All feeds are synthetic."""

import json
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tallyard.functions.logic import columns_equal
from tallyard.functions.numbers import UNSIGNED_MAX
from tallyard.model.tables import (
    MASTER_TABLES,
    SHIPMENT_FEED,
    SHIPMENTS,
    STUDENTS,
    SUPPLIERS,
    SUPPLY_TABLES,
)
from tallyard.operators.changes import IdsExhaustedError
from tallyard.operators.scripts import Delete, Insert, Update, run_script
from tallyard.plans import loading, maintenance, quality, sourcing, views
from tallyard.sources.dataset import Dataset, MissingColumnsError
from tallyard.sources.warehouse import Warehouse
from tests.support import (
    append_table_file,
    to_multiset,
    column,
    make_feed_row,
    read_rows,
    get_sample_folder,
    write_tables,
)
from tests.worked_example import TABLES

NEW_SHIPMENT = {"sno": "S1", "pno": "P1", "jno": "J1", "qty": 1}


def write_tables_with_feed(folder, *rows):
    return write_tables(folder, {**TABLES, SHIPMENT_FEED: rows})


def read_shipment_quantities(spark, folder):
    return dict(Dataset(spark, folder)[SHIPMENTS].select("id", "qty").collect())


def test_skipped_row_does_not_advance_id_counter(spark, tmp_path):
    skipped_row = make_feed_row(1, "insert", UNSIGNED_MAX, sno="unknown")
    folder = write_tables_with_feed(
        tmp_path,
        skipped_row,
        make_feed_row(2, "insert"),
        make_feed_row(3, "insert", 30),
    )
    maintenance.insert_ignore(spark, folder, folder)
    assert sorted(read_shipment_quantities(spark, folder))[-3:] == [19, 30, 31]


def test_insert_raises_when_ids_are_exhausted(spark, tmp_path):
    folder = write_tables_with_feed(
        tmp_path, make_feed_row(1, "insert", UNSIGNED_MAX), make_feed_row(2, "insert")
    )
    with pytest.raises(IdsExhaustedError):
        maintenance.insert_ignore(spark, folder)


def test_script_enforces_column_types_and_id_range(spark, example):
    cases = [
        (Update(SHIPMENTS, {"qty": col("qty") / 3}, columns_equal(id=1)), "type"),
        (Update(SHIPMENTS, {"qty": col("qty") / 2}, columns_equal(id=1)), None),
        (Update(SUPPLIERS, {"status": 2**31}, columns_equal(sno="S1")), "type"),
        (Insert(SHIPMENTS, {**NEW_SHIPMENT, "qty": "many"}), "type"),
        (Insert(SHIPMENTS, {**NEW_SHIPMENT, "id": -5}), "unsigned"),
        (Insert(SHIPMENTS, {**NEW_SHIPMENT, "id": UNSIGNED_MAX}), None),
        (Insert(SHIPMENTS, NEW_SHIPMENT), "unsigned"),
        (
            Insert(
                SUPPLIERS, {"sno": "S1", "sname": "again", "status": 1, "city": "x"}
            ),
            "primary_key",
        ),
        (Delete(SHIPMENTS, columns_equal(qty=100), through=["sno"]), "hidden_column"),
    ]
    tables, log = run_script(
        Dataset(spark, example).tables(*SUPPLY_TABLES), [change for change, _ in cases]
    )
    assert [record.refused_for for record in log] == [reason for _, reason in cases]
    assert ("qty", "bigint") in tables[SHIPMENTS].dtypes and tables[SHIPMENTS].filter(
        "id = 1"
    ).first().qty == 100


def test_deleted_id_is_not_reused_by_same_script_or_later_job(spark, tmp_path):
    folder = write_tables_with_feed(tmp_path, make_feed_row(1, "insert"))
    script = [Delete(SHIPMENTS, columns_equal(id=19)), Insert(SHIPMENTS, NEW_SHIPMENT)]
    maintenance.supply_change_script(spark, folder, folder, script)
    assert sorted(read_shipment_quantities(spark, folder))[-2:] == [18, 20]

    maintenance.supply_change_script(
        spark, folder, folder, [Delete(SHIPMENTS, lit(True))]
    )
    maintenance.insert_ignore(spark, folder, folder)
    maintenance.delete_with_children(spark, folder, folder)
    maintenance.supply_change_script(
        spark, folder, folder, [Insert(SHIPMENTS, {**NEW_SHIPMENT, "sno": "S2"})]
    )
    assert list(read_shipment_quantities(spark, folder)) == [22]


def test_json_script_inserts_master_row_without_row_number(spark, example, tmp_path):
    script = [
        {
            "insert": "suppliers",
            "values": {"city": "Leeds", "sno": "S9", "sname": "Acme", "status": 10},
        },
        {
            "update": "shipments",
            "set": {"sno": "'S9'", "qty": "qty + 1"},
            "where": "id = 1",
        },
        {"delete": "shipments", "where": "id > 1"},
    ]
    (tmp_path / "script.json").write_text(json.dumps(script))
    result_df = maintenance.supply_change_script(
        spark, example, script=str(tmp_path / "script.json")
    )
    actual_df = result_df.filter("sno = 'S9' OR table_name = 'shipments'").select(
        "table_name", "row_no", "qty"
    )
    assert sorted(actual_df.collect()) == [
        ("shipments", 1, 201),
        ("suppliers", 6, None),
    ]


def test_widened_column_round_trips_through_repeated_dump_and_restore(spark, tmp_path):
    folder = write_tables(
        tmp_path, {**TABLES, SUPPLIERS: [(1, "S1", "top", 2**31 - 1, "x")]}
    )
    maintenance.update_expression(spark, folder, folder)
    assert (
        quality.integrity_report(spark, folder)
        .filter("table_name = 'suppliers' AND NOT passed")
        .collect()
        == []
    )
    for _ in range(2):
        restored_df = loading.dump_and_restore(spark, folder, folder).filter(
            "table_name = 'suppliers'"
        )
        assert column(restored_df.select("amount")) == [2**31]
    assert (
        loading.supply_load(spark, folder)
        .filter("table_name = 'suppliers'")
        .first()
        .outcome
        == "type"
    )


def test_missing_column_error_includes_column_name(spark, example, tmp_path):
    renamed_table = pq.read_table(f"{example}/shipments.parquet").rename_columns(
        {"pno": "part"}
    )
    pq.write_table(renamed_table, tmp_path / "shipments.parquet")
    with pytest.raises(MissingColumnsError, match="shipments has no column pno"):
        sourcing.projects_covering_supplier(spark, str(tmp_path))


def test_merge_rerun_skips_already_applied_and_stale_changes(spark, tmp_path):
    folder = write_tables_with_feed(
        tmp_path,
        make_feed_row(5, "insert"),
        make_feed_row(6, "update", 1),
        make_feed_row(7, "update", 2),
    )
    maintenance.shipment_merge(spark, folder, folder)
    maintenance.supply_change_script(
        spark, folder, folder, [Delete(SHIPMENTS, columns_equal(id=2))]
    )
    before_rerun = read_shipment_quantities(spark, folder)
    assert (
        dict(
            maintenance.shipment_merge(spark, folder, folder)
            .select("id", "qty")
            .collect()
        )
        == before_rerun
    )

    append_table_file(
        tmp_path,
        SHIPMENT_FEED,
        [
            make_feed_row(1, "delete", 1),
            make_feed_row(2, "insert", qty=2),
            make_feed_row(5, "insert"),
        ],
    )
    maintenance.shipment_merge(spark, folder, folder)
    assert read_shipment_quantities(spark, folder) == {**before_rerun, 21: 2}


def replay_sequentially(folder):
    rows_by_id = {row[0]: row for row in read_rows(folder, SHIPMENTS)}
    parent_keys = [
        {row[1] for row in read_rows(folder, spec)} - {None} for spec in MASTER_TABLES
    ]
    max_id, outcomes = max([0, *rows_by_id]), []
    for seq, *_, op, shipment_id, sno, pno, jno, qty in sorted(
        set(read_rows(folder, SHIPMENT_FEED))
    ):
        is_valid = (
            sno in parent_keys[0]
            and pno in parent_keys[1]
            and jno in parent_keys[2]
            and qty is not None
            and 0 <= qty <= UNSIGNED_MAX
        )
        target_id = (
            max_id + 1 if op == "insert" and shipment_id is None else shipment_id
        )
        if op not in ("insert", "update", "delete"):
            outcomes.append((seq, "ignored", shipment_id, None))
        elif op != "delete" and not is_valid:
            outcomes.append((seq, "invalid", shipment_id, None))
        elif op == "insert" and not 0 <= target_id <= UNSIGNED_MAX:
            outcomes.append((seq, "out_of_range", shipment_id, None))
        elif (op == "insert") == (target_id in rows_by_id):
            outcomes.append(
                (seq, "duplicate" if op == "insert" else "no_row", shipment_id, None)
            )
        else:
            outcomes.append(
                (seq, "applied", target_id, rows_by_id.pop(target_id, [None])[-1])
            )
            max_id = max(max_id, target_id)
            if op != "delete":
                rows_by_id[target_id] = (target_id, sno, pno, jno, qty)
    return Counter(outcomes), Counter(rows_by_id.values())


@pytest.mark.parametrize("tables", ["sample", "odd", "last ids"])
def test_replay_matches_sequential_reference(spark, odd, as_if_large, tmp_path, tables):
    rng = random.Random(0)
    ids = [None] * 8 + list(range(UNSIGNED_MAX - 25, UNSIGNED_MAX - 8))
    feed = [
        make_feed_row(
            seq, rng.choice(["insert", "update", "delete"]), rng.choice(ids), qty=seq
        )
        for seq in range(200)
    ]
    folder = {
        "sample": get_sample_folder("sf0.001"),
        "odd": odd,
        "last ids": write_tables_with_feed(tmp_path, *feed),
    }[tables]
    expected_outcomes, expected_rows = replay_sequentially(folder)
    assert to_multiset(maintenance.shipment_replay(spark, folder)) == expected_outcomes
    assert to_multiset(spark.table("shipments")) == expected_rows


def test_replay_resumes_from_persisted_id_counter(spark, tmp_path):
    folder = write_tables_with_feed(
        tmp_path,
        make_feed_row(1, "insert"),
        make_feed_row(2, "delete", 20),
        make_feed_row(3, "delete", 20),
    )
    maintenance.shipment_replay(spark, folder, folder)
    assert Warehouse(spark, folder).read("shipments_quarantine").select(
        "seq", "outcome"
    ).collect() == [(3, "no_row")]
    append_table_file(tmp_path, SHIPMENT_FEED, [make_feed_row(4, "insert")])
    assert maintenance.shipment_replay(spark, folder, folder).collect() == [
        (4, "applied", 21, None)
    ]


def test_address_view_reflects_updates_and_deletes(spark, tmp_path):
    addresses = [" 天津路 1 ", "天津路 2", "北京路 3", None]
    folder = write_tables(
        tmp_path,
        {
            STUDENTS: [
                (i, i, "name", "19", 1, address, 1)
                for i, address in enumerate(addresses)
            ]
        },
    )
    views.view_update_through(spark, folder, folder)
    assert to_multiset(spark.table("student_address")) == Counter(
        zip(["天津路 1", *addresses[1:]])
    )
    views.view_delete_through(spark, folder)
    assert to_multiset(spark.table("student_address")) == Counter(zip(addresses[2:]))


def test_loose_keys_load_merges_key_variants_and_rejects_orphans(spark, tmp_path):
    suppliers = [
        (1, "Ś1 ", "first", 1, "x"),
        (2, "S1", "second", 1, "x"),
        (3, " S1", "other", 1, "x"),
    ]
    foreign_keys = [
        ("s1", "p1", "J1"),
        (" S1", "P1", "J1"),
        ("S2", "P1", "j1"),
        (None, "P1", "J1"),
    ]
    shipments = [
        (shipment_id, *row_keys, 5)
        for shipment_id, row_keys in enumerate(foreign_keys, start=7)
    ]
    folder = write_tables(
        tmp_path, {**TABLES, SUPPLIERS: suppliers, SHIPMENTS: shipments}
    )
    report_df = loading.conform_supply_keys(spark, folder).filter(
        "table_name IN ('suppliers', 'shipments')"
    )
    assert sorted(report_df.drop("table_name").collect()) == [
        (1, "loaded", "Ś1 ", None, None),
        (2, "primary_key", "Ś1 ", None, None),
        (3, "loaded", " S1", None, None),
        (7, "respelt", "Ś1 ", "P1", "J1"),
        (8, "loaded", " S1", "P1", "J1"),
        (9, "foreign_key", None, "P1", "J1"),
        (10, "not_null", None, "P1", "J1"),
    ]
    loading.supply_load(spark, folder, loose_keys=True)
    for table_name in ("conformed.shipments", "supply.shipments"):
        assert sorted(spark.table(table_name).drop("id").collect()) == [
            (" S1", "P1", "J1", 5),
            ("Ś1 ", "P1", "J1", 5),
        ]
    assert column(
        quality.check_primary_key(spark, folder, loose_keys=True).select("row_no")
    ) == [1, 2]
    assert column(
        quality.check_foreign_key(spark, folder, loose_keys=True).select("row_no")
    ) == [9]
