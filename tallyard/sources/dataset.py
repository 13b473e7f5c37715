"""Reader for an input directory that stores each table as ``NAME.parquet``, either a file or a directory.

Warehouse versions in the same directory take precedence, so one job's output can be the next job's input.
"""

from __future__ import annotations

from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64

from tallyard.model.spec import TableSpec
from tallyard.operators.keys import first_per_key
from tallyard.sources.warehouse import Warehouse


class MissingColumnsError(Exception):
    """Raised when an input table is missing columns declared in its spec."""


class Dataset:
    """Reads input tables with their declared schemas. Tables are accessed lazily."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._stored = Warehouse(spark, self.folder)
        self._checked: set[TableSpec] = set()

    def __getitem__(self, spec: TableSpec) -> DataFrame:
        """Return the raw table, including invalid and duplicate rows. Column types widened by a job are preserved."""
        if self._stored.versions(spec.name):
            df = _require_columns(self._stored.read(spec.name), spec).select(
                *spec.columns
            )
            fields_to_cast = (field for field in spec.fields if field.offered_as)
            return df.withColumns(
                {
                    field.name: col(field.name).cast(field.offered_as)
                    for field in fields_to_cast
                }
            )
        self._check_files(spec)
        return self.spark.read.schema(spec.offered_schema).parquet(self._files(spec))

    def notes(self, spec: TableSpec) -> dict[str, Any]:
        """Return the metadata written with the table's latest version. Raw input has none."""
        return self._stored.notes(spec.name)

    def fingerprint(self, *specs: TableSpec) -> str:
        """Return a hash of the tables' file paths, sizes and modification times, for change detection."""
        versioned_specs = [spec for spec in specs if self._stored.versions(spec.name)]
        paths = [
            (
                self._stored.path(spec.name)
                if spec in versioned_specs
                else self._files(spec)
            )
            for spec in specs
        ]
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        return (
            files_df.agg(
                F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
            ).first()[0]
            or "empty"
        )

    def master(self, spec: TableSpec) -> DataFrame:
        """Deduplicate the table to the first-arriving row per non-null key, so that joins to it do not fan out."""
        return first_per_key(self[spec], spec.key, spec.row_id)

    def tables(self, *specs: TableSpec) -> dict[TableSpec, DataFrame]:
        """Return the raw DataFrame for each spec."""
        return {spec: self[spec] for spec in specs}

    def parents(self, spec: TableSpec) -> dict[TableSpec, DataFrame]:
        """Return the raw parent tables referenced by the foreign keys of ``spec``."""
        return self.tables(*(field.parent for field in spec.foreign_keys))

    def stream(self, spec: TableSpec, files_per_batch: int = 1000) -> DataFrame:
        """Read the table's existing and future files as a stream. A backlog is split across micro-batches."""
        self._check_files(spec)
        reader = self.spark.readStream.schema(spec.offered_schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The file stream source rejects a path to a single file, but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{spec.name}.parquet}}")

    def _files(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"

    def _check_files(self, spec: TableSpec) -> None:
        """Fail if a declared column is missing, since Spark would read it as null. Only one file is checked."""
        if spec in self._checked:
            return
        try:
            _require_columns(self.spark.read.parquet(self._files(spec)), spec)
        except AnalysisException as error:
            if (
                error.getCondition() != "UNABLE_TO_INFER_SCHEMA"
            ):  # Treat an empty directory as an empty table.
                raise
        self._checked.add(spec)


def _require_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    actual_columns = {column.lower() for column in df.columns}
    if missing := [
        column for column in spec.columns if column.lower() not in actual_columns
    ]:
        raise MissingColumnsError(f"{spec.name} has no column {', '.join(missing)}")
    return df
