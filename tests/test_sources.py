"""Test warehouse tables, the catalog, CSV dumps and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from tallyard.model.tables import SUPPLIERS
from tallyard.session import run_concurrently, temporary_settings
from tallyard.sources import scratch
from tallyard.sources.catalog import Database, staged
from tallyard.sources.csv_dump import IncompleteDumpError, dump_csv, restore_csv
from tallyard.sources.dataset import Dataset
from tallyard.sources.warehouse import Warehouse
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import to_multiset, column


def test_failed_write_preserves_previous_version(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write("t", spark.range(2))
    with pytest.raises(Exception, match="disk on fire"):
        warehouse.write(
            "t",
            spark.range(9).select(
                when(col("id") < 8, 1).otherwise(raise_error("disk on fire"))
            ),
        )
    assert column(warehouse.read("t")) == [0, 1]

    warehouse.write("t", spark.range(3))
    assert (column(warehouse.read("t")), column(warehouse.read("t", version=0))) == (
        [0, 1, 2],
        [0, 1],
    )
    with pytest.raises(LookupError):
        warehouse.read("never written")


def test_read_batches_returns_only_latest_write_of_each_batch(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for version, value in [(0, 10), (1, 11), (1, 12)]:
        warehouse.write("t", spark.range(value, value + 1), version)
    assert column(warehouse.read_batches("t", "id bigint")) == [10, 12]


def test_create_and_drop_table_are_idempotent_and_preserve_files(
    spark, example, tmp_path
):
    database = Database(Warehouse(spark, str(tmp_path)), "kept_files")
    database.create_table(SUPPLIERS)
    assert database.table(SUPPLIERS).count() == 0
    database.publish(SUPPLIERS, Dataset(spark, example)[SUPPLIERS])
    database.create_table(SUPPLIERS)
    assert database.table(SUPPLIERS).count() == 5

    database.drop_tables([SUPPLIERS])
    database.drop_tables([SUPPLIERS])
    assert not spark.catalog.tableExists("kept_files.suppliers")
    assert database.warehouse.read("suppliers").count() == 5


def test_drop_tables_rejects_managed_table(spark, tmp_path):
    database = Database(Warehouse(spark, str(tmp_path)), "someone_elses")
    spark.range(1).write.saveAsTable("someone_elses.suppliers")
    with pytest.raises(ValueError, match="could delete its files"):
        database.drop_tables([SUPPLIERS])


def test_staged_table_is_isolated_from_source_changes(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "t"))
    with staged("snapshot", spark.read.parquet(str(tmp_path / "t"))):
        spark.range(5).write.mode("overwrite").parquet(str(tmp_path / "t"))
        assert column(spark.table("snapshot")) == [0, 1]


def test_csv_dump_round_trips_edge_case_strings(spark, tmp_path):
    strings = [
        None,
        *(
            first + second
            for first in EDGE_CASE_STRINGS
            for second in EDGE_CASE_STRINGS
        ),
    ]
    schema = "first string, number bigint, last string"
    df = spark.createDataFrame(
        [(text, n or None, text) for n, text in enumerate(strings)], schema
    )
    row_count = dump_csv(df, str(tmp_path / "dump"))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        assert to_multiset(
            restore_csv(spark, str(tmp_path / "dump"), schema, row_count)
        ) == to_multiset(df)


# Synthetic dumps, deliberately corrupted for this test.
@pytest.mark.parametrize(
    ("content", "failure", "message"),
    [
        ("a,b\nx,1\n", IncompleteDumpError, "holds 1 rows"),
        ("a,b\nx,1\ny,two\n", Exception, "MALFORMED_RECORD"),
        ("a,b\nx,1\ny,2,3\n", Exception, "MALFORMED_RECORD"),
        ("b,a\n1,1\n2,2\n", Exception, "header does not conform"),
    ],
)
def test_restore_csv_rejects_corrupt_dump(spark, tmp_path, content, failure, message):
    (tmp_path / "part.csv").write_text(content)
    with pytest.raises(failure, match=message):
        restore_csv(spark, str(tmp_path), "a string, b int", expected_rows=2)


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark):
    def list_scratch_files():
        return set(Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY)).rglob("*.parquet"))

    existing_df = scratch.materialize(spark.range(2))
    files_before = list_scratch_files()
    with scratch.scratch_scope(spark):
        scratch.materialize(spark.range(3))
        run_concurrently(
            spark, lambda size: scratch.materialize(spark.range(size)), [4, 5]
        )
        assert list_scratch_files() > files_before
    assert list_scratch_files() == files_before and existing_df.count() == 2


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(session)


def test_release_deletes_intermediate_results_but_not_tables(spark, tmp_path):
    table_df = Warehouse(spark, str(tmp_path)).write("t", spark.range(2))
    intermediate_df = scratch.materialize(spark.range(3))
    files = [Path(file.removeprefix("file:")) for file in intermediate_df.inputFiles()]
    scratch.release(table_df, intermediate_df)
    assert table_df.count() == 2 and files and not any(file.exists() for file in files)


def test_retained_result_outlives_scratch_scope(spark):
    with scratch.scratch_scope(spark) as retain:
        retained_df = retain(scratch.materialize(spark.range(3)))
    assert column(retained_df) == [0, 1, 2]
