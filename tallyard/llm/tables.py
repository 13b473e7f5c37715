"""Helpers for reading corpus tables from an input directory and splitting them into folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which can be a single file or a directory of files."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def in_fold(fold: int, of: int) -> Column:
    """Return a predicate that selects the rows in ``fold``, out of ``of`` folds.

    A row's fold is the CRC-32 of its ``doc_id``, cast to a string, modulo ``of``. Null ids belong to no fold.
    """
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
