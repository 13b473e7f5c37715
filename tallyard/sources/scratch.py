"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A result written there outlives any executor and has no lineage. It is stored as Parquet, so later steps read only
the columns they need, and Spark knows its true size when it decides whether to broadcast it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallyard.sources.files import get_fs_and_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode may fall back to a temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_local_temp_dir().name


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temp directory that is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="tallyard-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory. All paths of an application share a parent directory."""
    return f"{get_checkpoint_dir(spark)}/tallyard-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the intermediate results materialized within the block on exit.

    To keep a result, write it out before exiting or pass it to the yielded function, which uses the enclosing scope.
    """
    paths: list[str] = []
    outer_context = copy_context()
    token = _scoped_paths.set(paths)
    try:
        yield lambda rows: outer_context.run(materialize, rows)
    finally:
        _scoped_paths.reset(token)
        for path in paths:
            _delete_dir(spark, path)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write the rows to the checkpoint directory and read them back in ``spark``, by default their own session."""
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    if (paths := _scoped_paths.get()) is not None:
        paths.append(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return global aggregates observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    materialized_df, metrics = materialize_with_metrics(rows, count=count("*"))
    return materialized_df, metrics["count"]


def release(*dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            _delete_dir(df.sparkSession, path)


def _delete_dir(spark: SparkSession, folder: str) -> None:
    fs, path = get_fs_and_path(spark, folder)
    fs.delete(path, True)
