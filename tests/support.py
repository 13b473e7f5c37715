"""Helpers for building input tables and for comparing results."""

from __future__ import annotations

import importlib
import importlib.util
import os
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path
from threading import Event

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.cli import Job
from tallyard.model.spec import TableSpec
from tallyard.model.tables import ALL_TABLES
from tallyard.session import MAX_GROUP_ROWS_KEY, TILE_ROWS_KEY

# Force small inputs through the large-table code paths: shuffle joins, split groups and tiled keys.
LARGE_SCALE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 4,
    MAX_GROUP_ROWS_KEY: 3,
    TILE_ROWS_KEY: 2,
}


def get_sample_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def append_table_file(folder: Path, spec: TableSpec, rows: Sequence[tuple]) -> None:
    """Append the rows to the table in ``folder`` as a new Parquet part file."""
    schema = to_arrow_schema(StructType.fromDDL(spec.offered_schema))
    table = pa.Table.from_pylist(
        [dict(zip(spec.columns, row, strict=True)) for row in rows], schema
    )
    table_dir = folder / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_tables(folder: Path, tables: Mapping[TableSpec, Sequence[tuple]]) -> str:
    """Write the given tables to an input folder and return its path. All other tables are written empty."""
    for spec in ALL_TABLES:
        append_table_file(folder, spec, tables.get(spec, []))
    return str(folder)


def make_feed_row(
    seq,
    op,
    id=None,
    sno="S1",
    pno="P1",
    jno="J1",
    qty=1,
    at=None,
    by="clerk",
    statement=None,
) -> tuple:
    """Build a shipment feed row. ``statement`` defaults to ``seq``, making it a single-row statement."""
    return (
        seq,
        seq if statement is None else statement,
        at,
        by,
        op,
        id,
        sno,
        pno,
        jno,
        qty,
    )


def read_rows(folder: str, spec: TableSpec) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{spec.name}.parquet").to_pylist()
    ]


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples, ignoring order but preserving duplicates."""
    return Counter(tuple(row) for row in df.collect())


def column(df: DataFrame) -> list:
    """Return the sorted values of a single-column DataFrame."""
    return sorted(value for (value,) in df.collect())


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run ``action`` while polling its shuffle files. Return their peak and cumulative size in bytes."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(folder.getPath()) for folder in disk_manager.localDirs()]
    done = Event()

    def list_shuffle_files() -> set[str]:
        all_files = (
            (root, name)
            for folder in local_dirs
            for root, _, names in os.walk(folder)
            for name in names
        )
        return {f"{root}/{name}" for root, name in all_files if name.endswith(".data")}

    def poll_shuffle_sizes(existing_files: set[str]) -> tuple[int, int]:
        peak_bytes = 0
        seen_sizes = {}
        is_last_poll = False
        while not is_last_poll:
            is_last_poll, current_sizes = done.wait(0.1), {}
            for path in list_shuffle_files() - existing_files:
                with suppress(FileNotFoundError):
                    current_sizes[path] = os.path.getsize(path)
            peak_bytes = max(peak_bytes, sum(current_sizes.values()))
            seen_sizes = seen_sizes | current_sizes
        return peak_bytes, sum(seen_sizes.values())

    with ThreadPoolExecutor() as pool:
        future = pool.submit(poll_shuffle_sizes, list_shuffle_files())
        try:
            action()
        finally:
            done.set()
    return future.result()


def get_reference_sql(job: Job) -> str | None:
    """Return the reference SQL that defines the job's expected result, or None if there is none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{job.__name__.upper()}_SQL", None
    )


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run the SQL in DuckDB against the tables in ``folder``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for spec in ALL_TABLES:
            path = f"{folder}/{spec.name}.parquet"
            path_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
            conn.execute(
                f"CREATE VIEW {spec.name} AS SELECT * FROM read_parquet('{path_glob}')"
            )
        return pa.table(conn.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> int:
    """Assert that ``df`` has the same columns, types and rows as the SQL result. Return the row count."""
    actual_table = df.toArrow()
    expected_table = run_sql(sql, folder)
    actual, expected = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual_table, expected_table)
    )
    assert actual == expected, f"columns {actual}, expected {expected}"
    actual, expected = (
        Counter(zip(*table.to_pydict().values()))
        for table in (actual_table, expected_table)
    )
    extra = actual - expected
    missing = expected - actual
    assert (
        not extra and not missing
    ), f"surplus {list(extra.items())[:5]}, lacking {list(missing.items())[:5]}"
    return actual_table.num_rows
