"""Test that expensive jobs scale with their input by adding tasks rather than increasing task size."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tallyard.model.tables import GRANT_LOG, PARTS, PROJECTS, SHIPMENTS, SUPPLIERS
from tallyard.plans import access_reviews, end_to_end, flows, loading
from tallyard.session import (
    TASK_ROWS_KEY,
    limit_task_size,
    get_shuffle_partitions,
    temporary_settings,
)
from tests.support import LARGE_SCALE_SPARK_CONF, column, write_tables

NUM_ROWS = 600


@pytest.fixture
def outgrown(spark, tmp_path):
    """Yield a folder of shipments and grants at six times the per-task row limit, with shuffle partitions set to 1."""
    select_privileges = [{"privilege": "select", "column_name": "*"}]
    tables = {
        SUPPLIERS: [(n, f"S{n}", "supplier", 10, f"city{n}") for n in range(100)],
        PARTS: [(n, f"P{n}", "part", "red", 1) for n in range(100)],
        PROJECTS: [(n, f"J{n}", "project", f"city{n}") for n in range(100)],
        SHIPMENTS: [
            (n, f"S{n % 97}", f"P{n % 89}", f"J{n % 100}", 1) for n in range(NUM_ROWS)
        ],
        GRANT_LOG: [
            (
                n,
                None,
                "grant",
                "dba",
                f"user{n}",
                [f"table{n % 100}"],
                select_privileges,
                False,
            )
            for n in range(NUM_ROWS)
        ],
    }
    with temporary_settings(
        spark,
        {
            **LARGE_SCALE_SPARK_CONF,
            "spark.sql.shuffle.partitions": 1,
            TASK_ROWS_KEY: NUM_ROWS // 6,
        },
    ):
        yield write_tables(tmp_path / "data", tables)


def assert_written_by_small_tasks(files):
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert sum(row_counts) == NUM_ROWS and max(row_counts) < NUM_ROWS / 2


def test_limit_task_size_is_scoped_and_preserves_stricter_settings(spark):
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with temporary_settings(
        spark, {max_bytes_key: "1g", advisory_size_key: "8KB", TASK_ROWS_KEY: 10}
    ):
        with limit_task_size(spark, 995):
            assert get_shuffle_partitions(spark) == 100
            assert (
                int(spark.conf.get(max_bytes_key)),
                int(spark.conf.get(advisory_size_key)),
            ) == (16 << 20, 8 << 10)
        assert (get_shuffle_partitions(spark), spark.conf.get(max_bytes_key)) == (
            8,
            "1g",
        )


def test_supply_end_to_end_limits_task_size(spark, outgrown, tmp_path):
    end_to_end.supply_end_to_end(spark, outgrown, str(tmp_path / "out"))
    assert_written_by_small_tasks(tmp_path.glob("out/shipments/00000000-*/*.parquet"))


def test_supply_load_row_numbering_limits_task_size(spark, outgrown):
    loading.supply_load(spark, outgrown, database="outgrown")
    assert_written_by_small_tasks(spark.table("outgrown.shipments").inputFiles())


def test_shipment_details_join_limits_task_size(spark, outgrown):
    assert_written_by_small_tasks(flows.shipment_details(spark, outgrown).inputFiles())


def test_city_flow_rollup_limits_task_size(spark, outgrown):
    routes_df = flows.city_flow_rollup(spark, outgrown).filter("level = 2")
    partition_sizes = Counter(column(routes_df.select(spark_partition_id())))
    assert (
        partition_sizes.total() == NUM_ROWS
        and max(partition_sizes.values()) < NUM_ROWS / 2
    )


def test_unusual_grants_scoring_limits_task_size(spark, outgrown):
    partition_sizes = Counter(
        column(
            access_reviews.unusual_grants(spark, outgrown).select(spark_partition_id())
        )
    )
    assert (
        partition_sizes.total() == NUM_ROWS
        and max(partition_sizes.values()) < NUM_ROWS / 2
    )
