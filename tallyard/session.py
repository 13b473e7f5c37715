"""SparkSession builder with tuned defaults, plus configuration and concurrency helpers for any session."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_GROUP_ROWS_KEY = "spark.tallyard.maxGroupRows"
TILE_ROWS_KEY = "spark.tallyard.tileRows"
TASK_ROWS_KEY = "spark.tallyard.taskRows"

_PARTITION_COUNT_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
# Spark measures these in compressed bytes. Narrow rows expand roughly 10x in a task's sort buffer or hash table.
_TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 32 << 20,
}
_SKEW_FACTOR_KEY = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The streaming jobs never drop late rows, so their state is unbounded and must stay off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs run many similar queries in one session. Disabling per-session class loaders and enlarging the codegen
    # cache lets Spark compile their generated code only once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's default settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyard").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings within the block and restore them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_task_size(spark: SparkSession, num_rows: int) -> AbstractContextManager[None]:
    """Return a context manager that bounds task size by scaling the partition count with ``num_rows``.

    Also lowers the partition size limits and AQE skew thresholds. Stricter session settings are preserved.
    """
    min_partitions = math.ceil(num_rows / int(spark.conf.get(TASK_ROWS_KEY, "500000")))
    counts = {
        key: max(int(count), min_partitions)
        for key in _PARTITION_COUNT_KEYS
        if (count := spark.conf.get(key))
    }
    sizes = {
        key: min(_parse_bytes(spark.conf.get(key)), limit)
        for key, limit in _TASK_SIZE_SETTINGS.items()
    }
    return temporary_settings(
        spark,
        {
            **counts,
            **sizes,
            _SKEW_FACTOR_KEY: min(float(spark.conf.get(_SKEW_FACTOR_KEY)), 2),
        },
    )


def _parse_bytes(size: str) -> int:
    """Convert a size string such as ``64MB`` to bytes."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``func`` to each item in a thread pool, so that small Spark jobs share the cluster instead of queuing."""
    with_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(copy_context().run, with_job_properties(func), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that one task may sort. Larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "100000"))


def get_tile_rows(spark: SparkSession) -> int:
    """Return the rows per side of the tiles used to split a many-to-many join key that is skewed on both sides."""
    return int(spark.conf.get(TILE_ROWS_KEY, "1000"))
