"""Helpers for running vectorized code in Spark tasks with bounded memory and reducing the disk usage of large steps."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import cache
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.session import temporary_settings
from tallyard.sources.files import write_small_file
from tallyard.sources.scratch import new_scratch_path

SLICE_BYTES = 4 << 20
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

ColumnBatch = Sequence[pa.Array | np.ndarray | list]
_Rows = TypeVar("_Rows", pa.Array, pa.RecordBatch)


def map_column(
    values: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to size-limited Arrow batches of a column. It must return one value per input value."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, _split_batches(batches))

    _prepare(SparkSession.active())
    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for every reference.
    return arrow_udf(process_batches, return_type).asNondeterministic()(values)


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of size-limited batches. It must yield lists of columns."""
    output_schema = _arrow_schema(rows, schema)

    def process_partition(batches):
        for columns in func(_split_batches(batches)):
            yield pa.record_batch(list(columns), schema=output_schema)

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], ColumnBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each size-limited batch of the input. It must return a list of columns."""
    return map_partitions(rows, lambda batches: map(func, batches), schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that every group fits in memory."""
    output_schema = _arrow_schema(rows, schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.table(list(func(group)), schema=output_schema), schema
    )


def compact_storage(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that enables zstd Parquet compression and shuffle file cleanup after each write."""
    settings = {
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    return temporary_settings(spark, settings)


def _split_batches(batches: Iterable[_Rows]) -> Iterator[_Rows]:
    """Recursively halve batches until each holds at most ``SLICE_BYTES`` or a single row. Rows are never split."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
            yield from _split_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
        elif len(batch):
            yield batch


def _arrow_schema(rows: DataFrame, schema: str) -> pa.Schema:
    _prepare(rows.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def _prepare(spark: SparkSession) -> None:
    """Ship the package and, unless configured, fit Arrow batches to ``SLICE_BYTES``. Spark's default is 16x larger."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, SLICE_BYTES * 7 // 8)
    _ship_package(spark.sparkContext)


@cache
def _ship_package(context: SparkContext) -> None:
    """Distribute the library's source to the executors once per application, so they do not need it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # Imported from a --py-files archive, which the executors already have.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    spark = SparkSession.active()
    zip_path = f"{new_scratch_path(spark, 'source')}.zip"
    write_small_file(spark, zip_path, buffer.getvalue())
    context.addPyFile(zip_path)
