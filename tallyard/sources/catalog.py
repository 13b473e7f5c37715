"""Spark catalog helpers for databases, typed tables and views.

Table versions are immutable, so :func:`publish` applies a change by repointing the catalog entry to a new version.
Views are defined in SQL and resolve their table names on every read. Tables are external, so dropping one removes
the catalog entry but never the data files.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyard.model.spec import TableSpec
from tallyard.session import temporary_settings
from tallyard.sources.dataset import Dataset
from tallyard.sources.files import ensure_dir, glob_paths
from tallyard.sources.scratch import materialize
from tallyard.sources.warehouse import MetadataProvider, Warehouse


@dataclass(frozen=True)
class View:
    """A named SQL query with ``{table}`` placeholders for its tables and ``:name`` markers for its parameters."""

    name: str
    tables: Sequence[TableSpec]
    query: str

    def define(self, dataset: Dataset, **values: object) -> DataFrame:
        """Register the dataset's tables as temp views, then create and return this view over them."""
        return self.define_over(dataset.tables(*self.tables), dataset.folder, **values)

    def define_over(
        self, table_dfs: Mapping[TableSpec, DataFrame], folder: str, **values: object
    ) -> DataFrame:
        """Like :meth:`define`, but use the given DataFrames for the tables in ``folder``."""
        for spec in self.tables:
            register_table(spec, table_dfs[spec], folder)
        query = self.query.format_map(
            {spec.name: _quote_identifier(spec.name) for spec in self.tables}
        )
        return create_temp_view(
            table_dfs[self.tables[0]].sparkSession, self.name, query, **values
        )


class Database:
    """A catalog database whose external tables point to the latest table versions in a warehouse."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        """Create the database if it does not exist."""
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} LOCATION :folder",
            {"folder": warehouse.folder},
        )
        ensure_dir(self.spark, f"{_database_registry_dir(warehouse)}/{name}")

    def create_table(self, spec: TableSpec) -> None:
        """Create the table if it does not exist, pointing to its latest version or to an empty directory."""
        name = _quote_identifier(self.name, spec.name)
        if self.spark.catalog.tableExists(name):
            return
        if self.warehouse.versions(spec.name):
            path = self.warehouse.path(spec.name)
            schema = self.warehouse.read(spec.name).schema
        else:
            path = ensure_dir(self.spark, f"{self.warehouse.folder}/{spec.name}/empty")
            schema = StructType.fromDDL(spec.schema)
        self.spark.catalog.createTable(name, path, "parquet", schema)

    def create_view(self, view: View, **values: object) -> None:
        """Create or replace a persistent view over this database's tables."""
        query = view.query.format_map(
            {spec.name: _quote_identifier(self.name, spec.name) for spec in view.tables}
        )
        _execute_view_ddl(
            self.spark,
            f"CREATE OR REPLACE VIEW {_quote_identifier(self.name, view.name)} AS {query}",
            values,
        )

    def drop_tables(self, specs: Sequence[TableSpec]) -> None:
        """Drop the tables if they exist. List parent tables first; tables are dropped in reverse order."""
        for spec in reversed(specs):
            _drop_table(self.spark, _quote_identifier(self.name, spec.name))

    def publish(
        self, spec: TableSpec, rows: DataFrame, follows: Dataset | None = None
    ) -> DataFrame:
        """Write the rows as a new table version, repoint the catalog entry to it and return the table."""
        published_df = publish(
            self.warehouse, spec, rows.select(*spec.columns), follows
        )
        _create_or_relocate_table(
            self.spark,
            _quote_identifier(self.name, spec.name),
            self.warehouse.path(spec.name),
            published_df.schema,
        )
        return self.table(spec)

    def table(self, relation: TableSpec | View) -> DataFrame:
        """Return the current contents of a table or view in this database."""
        return self.spark.table(_quote_identifier(self.name, relation.name))


def publish(
    warehouse: Warehouse,
    spec: TableSpec,
    rows: DataFrame,
    follows: Dataset | None = None,
    get_metadata: MetadataProvider = dict,
) -> DataFrame:
    """Write the rows as a new table version, repoint its catalog entries and return the written data.

    Updates the table in every database backed by this warehouse, and the session's temp view if its source is this
    warehouse or the upstream dataset ``follows``. The new version also inherits the table's metadata from ``follows``.
    """
    spark = warehouse.spark
    inherited_metadata = follows.notes(spec) if follows else {}
    published_df = warehouse.write(
        spec.name, rows, notes=lambda: {**inherited_metadata, **get_metadata()}
    )
    path = warehouse.path(spec.name)
    for registry_path in glob_paths(spark, f"{_database_registry_dir(warehouse)}/*"):
        name = _quote_identifier(registry_path.rpartition("/")[2], spec.name)
        if (
            spark.catalog.tableExists(name)
            and _get_table_location(spark, name).rpartition("/")[0]
            == path.rpartition("/")[0]
        ):
            _create_or_relocate_table(spark, name, path, published_df.schema)
    if spark.conf.get(_source_config_key(spec), None) in (
        warehouse.folder,
        (follows or warehouse).folder,
    ):
        register_table(spec, published_df, warehouse.folder)
    return published_df


def register_table(spec: TableSpec, rows: DataFrame, folder: str) -> None:
    """Register the rows as a temp view named after the table, and record ``folder`` as its source."""
    create_temp_view(rows.sparkSession, spec.name, rows)
    rows.sparkSession.conf.set(_source_config_key(spec), folder)


def create_temp_view(
    spark: SparkSession, name: str, query: str | DataFrame, **values: object
) -> DataFrame:
    """Create or replace a session-scoped temp view and return it.

    A SQL view resolves its tables by name on every read, so it picks up replaced tables; ``values`` bind its
    ``:name`` parameters. A DataFrame view stays bound to that DataFrame's inputs.
    """
    if isinstance(query, str):
        _execute_view_ddl(
            spark,
            f"CREATE OR REPLACE TEMPORARY VIEW {_quote_identifier(name)} AS {query}",
            values,
        )
    else:
        query.createOrReplaceTempView(_quote_identifier(name))
    return spark.table(_quote_identifier(name))


def drop_view(spark: SparkSession, name: str) -> None:
    """Drop the temp view if it exists."""
    spark.catalog.dropTempView(name)


@contextmanager
def staged(name: str, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a temp view over a materialized snapshot of the rows, isolated from later changes to their inputs.

    The view is dropped on exit. DataFrames derived from the snapshot remain readable.
    """
    spark = rows.sparkSession
    snapshot_df = create_temp_view(spark, name, materialize(rows))
    try:
        yield snapshot_df
    finally:
        drop_view(spark, name)


def _execute_view_ddl(
    spark: SparkSession, statement: str, values: dict[str, object]
) -> None:
    # Parameter values are inlined into the stored view text, where Spark would otherwise expand ${...} on every read.
    with temporary_settings(spark, {"spark.sql.variable.substitute": "false"}):
        spark.sql(statement, values)


def _create_or_relocate_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    if (
        spark.catalog.tableExists(name)
        and spark.table(name).schema.simpleString() == schema.simpleString()
    ):
        spark.sql(f"ALTER TABLE {name} SET LOCATION :path", {"path": path})
    else:
        _drop_table(spark, name)
        spark.catalog.createTable(name, path, "parquet", schema)


def _drop_table(spark: SparkSession, name: str) -> None:
    if not spark.catalog.tableExists(name):
        return
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} was not created by this library, and dropping it could delete its files"
        )
    spark.sql(f"DROP TABLE {name}")


def _get_table_location(spark: SparkSession, name: str) -> str:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]).get(
        "location", ""
    )


def _database_registry_dir(warehouse: Warehouse) -> str:
    """Return the directory that holds one entry per database backed by the warehouse."""
    return f"{warehouse.folder}/_databases"


def _source_config_key(spec: TableSpec) -> str:
    return f"spark.tallyard.source.{spec.name}"


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
