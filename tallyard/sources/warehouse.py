"""An output directory of immutable, versioned tables.

Each write goes to a new ``TABLE/VERSION-TIME`` subdirectory and is committed by its ``_SUCCESS`` marker.
An interrupted job therefore cannot corrupt a table, and earlier versions remain readable. If a version is
written twice, only the later copy is read. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyard.sources.files import glob_paths, read_small_file, write_small_file
from tallyard.sources.literals import create_empty_df
from tallyard.sources.scratch import new_scratch_path

# Returns the metadata to store with a table version, such as its ID counter. Called after the data is written.
MetadataProvider = Callable[[], Mapping[str, Any]]


class Warehouse:
    """Stores versioned Parquet tables, where each version is either a full snapshot or an appended batch."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        """Use ``folder`` as the root, defaulting to a new path in the session's checkpoint directory."""
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "output")
        )

    def write(
        self,
        table: str,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
        notes: MetadataProvider = dict,
    ) -> DataFrame:
        """Write the DataFrame as the given version, by default the next one, and return the written data."""
        if version is None:
            version = max(self.versions(table), default=-1) + 1
        path = f"{self.folder}/{table}/{version:08d}-{time.time_ns()}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.partitionBy(*partition_by).parquet(path)
        if metadata := notes():
            write_small_file(
                self.spark, f"{path}/_notes.json", json.dumps(metadata).encode()
            )
        write_small_file(self.spark, f"{path}/_SUCCESS", b"")
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def write_once(
        self,
        table: str,
        build_df: Callable[[], DataFrame],
        version: int = 0,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Build and write the version unless it is already committed."""
        if version not in self.versions(table):
            self.write(table, build_df(), version, partition_by)

    def quarantine(
        self, table: str, rejected_df: DataFrame, version: int | None = None
    ) -> DataFrame:
        """Write the rejected rows of ``table`` to ``TABLE_quarantine``."""
        return self.write(_quarantine_table_name(table), rejected_df, version)

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """Read one version of the table, by default the latest."""
        return self.spark.read.parquet(self.path(table, version))

    def notes(self, table: str) -> dict[str, Any]:
        """Return the metadata of the table's latest version, or an empty dict if there is none."""
        metadata_paths = self.versions(table) and glob_paths(
            self.spark, f"{self.path(table)}/_notes.json"
        )
        return (
            json.loads(read_small_file(self.spark, metadata_paths[0]))
            if metadata_paths
            else {}
        )

    def read_batches(
        self,
        table: str,
        schema: StructType | str,
        after: int = -1,
        before: float = math.inf,
    ) -> DataFrame:
        """Return the union of all versions strictly between ``after`` and ``before``, which may be empty."""
        paths = [
            path
            for version, path in self.versions(table).items()
            if after < version < before
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def read_quarantine(
        self, table: str, schema: str, before: float = math.inf
    ) -> DataFrame:
        """Read the table's quarantined rows from all batches earlier than ``before``."""
        return self.read_batches(_quarantine_table_name(table), schema, before=before)

    def read_with_quarantine(self, table: str, schema: str) -> DataFrame:
        """Union all batches of a table and its quarantine table. Columns missing from either are filled with nulls."""
        return self.read_batches(table, schema).union(
            self.read_quarantine(table, schema)
        )

    def path(self, table: str, version: int | None = None) -> str:
        """Return the path of a committed version, by default the latest."""
        committed_versions = self.versions(table)
        version = max(committed_versions, default=0) if version is None else version
        if version not in committed_versions:
            raise LookupError(
                f"{self.folder} has no finished version {version} of {table}"
            )
        return committed_versions[version]

    def versions(self, table: str) -> dict[int, str]:
        """Return a mapping from each committed version to its path."""
        markers = glob_paths(self.spark, f"{self.folder}/{table}/[0-9]*-*/_SUCCESS")
        paths = [marker.removesuffix("/_SUCCESS") for marker in markers]
        return {int(path.rpartition("/")[2].partition("-")[0]): path for path in paths}


def _quarantine_table_name(table: str) -> str:
    return f"{table}_quarantine"
