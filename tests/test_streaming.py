"""Test that streaming jobs match batch results despite late, duplicate or out-of-order rows, failures and restarts."""

import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tallyard.cli import discover_jobs
from tallyard.model.tables import GRANT_LOG, SHIPMENT_FEED, SHIPMENTS
from tallyard.plans.streams_sql import STREAM_SHIPMENT_MERGE_SQL
from tallyard.session import temporary_settings
from tallyard.sources.dataset import Dataset
from tallyard.sources.warehouse import Warehouse
from tallyard.streaming.follower import StreamingView
from tallyard.streaming.grants import ShortLivedGrants
from tallyard.streaming.running_table import (
    MergeOnReadTable,
    merge_aggregates,
    merge_latest,
)
from tallyard.streaming.shipments import ShipmentReplica
from tests import odd_tables
from tests.support import (
    append_table_file,
    assert_matches_sql,
    column,
    make_feed_row,
    get_final_plan,
    get_reference_sql,
)

STREAMING_TABLES = (SHIPMENT_FEED, GRANT_LOG)
STREAM_JOBS = [
    pytest.param(job, id=name)
    for name, job in discover_jobs().items()
    if name.startswith("stream_")
]


def write_static_tables(folder, tables):
    for spec, rows in tables.items():
        if spec in STREAMING_TABLES:
            (folder / f"{spec.name}.parquet").mkdir(parents=True)
        else:
            append_table_file(folder, spec, rows)


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_stream_matches_batch_result_with_out_of_order_rows_and_replay(
    spark, tmp_path, monkeypatch, job
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    tables = odd_tables.generate_tables(seed=2)
    write_static_tables(data_dir, tables)
    for spec in STREAMING_TABLES:
        random.Random(0).shuffle(tables[spec])

    def append_chunk(chunk_index):
        for spec in STREAMING_TABLES:
            append_table_file(data_dir, spec, tables[spec][chunk_index::3])

    original_handle = StreamingView._handle

    def write_then_fail_before_commit(self, batch_df, batch_id):
        original_handle(self, batch_df, batch_id)
        raise InterruptedError("stopped by the test")

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        append_chunk(0)
        job(spark, str(data_dir), output_dir)

        append_chunk(1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(StreamingView, "_handle", write_then_fail_before_commit)
            job(spark, str(data_dir), output_dir)

        append_chunk(2)
        assert_matches_sql(
            job(spark, str(data_dir), output_dir), get_reference_sql(job), str(data_dir)
        )


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_stream_without_input_files_returns_initial_state(spark, tmp_path, job):
    write_static_tables(tmp_path, odd_tables.generate_tables(seed=2))
    result_df = job(spark, str(tmp_path))
    for spec in STREAMING_TABLES:
        append_table_file(tmp_path, spec, [])
    assert_matches_sql(result_df, get_reference_sql(job), str(tmp_path))


def test_polling_stream_processes_backlog_in_batches_and_allows_concurrent_reads(
    spark, tmp_path
):
    tables = odd_tables.generate_tables(seed=2)
    write_static_tables(tmp_path, tables)
    append_table_file(tmp_path, GRANT_LOG, [])
    for chunk_index in range(3):
        append_table_file(
            tmp_path, SHIPMENT_FEED, tables[SHIPMENT_FEED][chunk_index::3]
        )
    dataset = Dataset(spark, str(tmp_path))
    warehouse = Warehouse(spark)
    stream_df = dataset.stream(SHIPMENT_FEED, files_per_batch=2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            ShipmentReplica(warehouse, dataset[SHIPMENTS]).follow,
            stream_df,
            poll_every="1 second",
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            assert [
                progress.numInputRows > 0 for progress in query.recentProgress
            ].count(True) == 2
            reader = ShipmentReplica(warehouse, dataset[SHIPMENTS])
            assert_matches_sql(reader.read(), STREAM_SHIPMENT_MERGE_SQL, str(tmp_path))
        finally:
            query.stop()
        future.result()


def test_merge_on_read_table_compacts_periodically_and_ignores_replays(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    increment_df = spark.range(1).withColumn("n", lit(1).cast("bigint"))
    table = MergeOnReadTable(
        warehouse,
        "t",
        initial=increment_df,
        merge=merge_aggregates("id", n=F.sum),
        rewrite_every=3,
    )
    for batch_id in (0, 0, 1, 2, 2, 3, 3, 4):
        table.apply(increment_df, batch_id)
        assert table.read().collect() == [(0, batch_id + 2)]
    assert sorted(warehouse.versions("t")) == [0, 3]


def test_invalid_row_is_quarantined_once_with_reason(spark, example):
    warehouse = Warehouse(spark)
    missing_id_row = make_feed_row(1, "update")
    unknown_op_row = make_feed_row(2, "check", 5)
    replica = ShipmentReplica(warehouse, Dataset(spark, example)[SHIPMENTS])
    for batch_id, rows in [
        (0, [missing_id_row, missing_id_row]),
        (1, [missing_id_row, unknown_op_row]),
        (1, [missing_id_row, unknown_op_row]),
    ]:
        replica.store(spark.createDataFrame(rows, SHIPMENT_FEED.schema), batch_id)
    quarantined_df = warehouse.read_quarantine(
        replica.name, "seq bigint, violation string"
    )
    assert sorted(quarantined_df.collect()) == [(1, "missing_id"), (2, "unknown_op")]


def test_grant_revoke_join_spreads_hot_grantee_across_partitions(spark, as_if_large):
    event_time = datetime(2025, 1, 1, tzinfo=timezone.utc)
    privilege_fields = (["t"], [("select", "*")], False)
    log_rows = [
        (
            seq,
            event_time,
            "grant" if seq < 60 else "revoke",
            "dba",
            "busy",
            *privilege_fields,
        )
        for seq in range(70)
    ]
    joined_df = ShortLivedGrants(Warehouse(spark), 3600).transform(
        spark.createDataFrame(log_rows, GRANT_LOG.schema)
    )
    partition_sizes = Counter(column(joined_df.select(spark_partition_id())))
    assert partition_sizes.total() == 600 and len(partition_sizes) > 2


def test_short_lived_grants_are_detected_across_batches_without_state_store(
    spark, tmp_path
):
    def make_log_row(seq, action, hour):
        event_time = datetime(2025, 1, 1, hour, tzinfo=timezone.utc)
        return (
            seq,
            event_time,
            action,
            "dba",
            "ann",
            ["t"],
            [{"privilege": "all", "column_name": "*"}],
            False,
        )

    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    revoke_row = make_log_row(3, "revoke", 5)
    for rows in (
        [revoke_row],
        [make_log_row(1, "grant", 3), make_log_row(2, "grant", 4)],
        [revoke_row, make_log_row(4, "revoke", 5)],
    ):
        append_table_file(data_dir, GRANT_LOG, rows)
        alerts_df = discover_jobs()["stream_short_lived_grants"](
            spark, str(data_dir), str(output_dir)
        )
    assert sorted(alerts_df.collect()) == [(2, 3, "ann", 5), (2, 4, "ann", 5)]
    assert list(output_dir.glob("_streams/*/commits")) and not list(
        output_dir.glob("_streams/*/state/*")
    )


def test_merge_latest_joins_unchanged_rows_once(spark, as_if_large):
    base_df = spark.range(3).withColumn("seq", lit(None).cast("bigint"))
    merged_df = merge_latest("id", "seq")(
        base_df, spark.createDataFrame([(1, 7), (1, 5), (4, 6)], ["id", "seq"])
    )
    assert dict(merged_df.collect()) == {0: None, 1: 7, 2: None, 4: 6}
    assert get_final_plan(merged_df).count("Join") == 1
