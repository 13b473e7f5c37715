"""Define the default change scripts, read scripts from JSON files, and publish their results."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyard.access.restricted_views import ADDRESS_COLUMNS
from tallyard.functions.logic import columns_equal
from tallyard.model.spec import TableSpec
from tallyard.model.tables import (
    ALL_TABLES,
    EMPLOYEES,
    PARTS,
    PROJECTS,
    SHIPMENTS,
    STUDENTS,
    SUPPLIERS,
)
from tallyard.operators.changes import LAST_ID
from tallyard.operators.constraints import Tables
from tallyard.operators.scripts import (
    CHANGE_LOG_SCHEMA,
    Change,
    Delete,
    Insert,
    Update,
    run_script,
)
from tallyard.sources.catalog import publish
from tallyard.sources.dataset import Dataset
from tallyard.sources.files import read_small_file
from tallyard.sources.literals import create_literal_df
from tallyard.sources.warehouse import MetadataProvider, Warehouse
from tallyard.supply.defaults import BLUE, PROJECT, PROJECT_NAME, RED, TIANJIN

CHANGE_LOG_TABLE = "change_log"


def default_script() -> list[Change]:
    """Return a script that recolors red parts, reassigns a shipment and deletes a supplier.

    The last change then attempts to insert a shipment for the deleted supplier.
    """
    return [
        Update(PARTS, {"color": BLUE}, where=columns_equal(color=RED)),
        Update(
            SHIPMENTS, {"sno": "S3"}, where=columns_equal(sno="S4", pno="P6", jno="J4")
        ),
        Delete(SHIPMENTS, where=columns_equal(sno="S2")),
        Delete(SUPPLIERS, where=columns_equal(sno="S2")),
        Insert(SHIPMENTS, {"sno": "S2", "jno": "J6", "pno": "P4", "qty": 200}),
    ]


def default_steps() -> list[list[Change]]:
    """Return the default changes grouped into steps.

    The steps delete a supplier, rename a project, insert a supplier, and delete one city's students and all directors.
    """
    return [
        [
            Delete(SHIPMENTS, where=columns_equal(sno="S2")),
            Delete(SUPPLIERS, where=columns_equal(sno="S2")),
        ],
        [Update(PROJECTS, {"jname": PROJECT_NAME}, where=columns_equal(jno=PROJECT))],
        [
            Insert(
                SUPPLIERS,
                {"sno": "S0", "sname": "岚汀五金", "status": 20, "city": TIANJIN},
            )
        ],
        [
            Delete(
                STUDENTS,
                where=col("address").startswith(TIANJIN),
                through=ADDRESS_COLUMNS,
            )
        ],
        [Delete(EMPLOYEES, where=columns_equal(job="director"))],
    ]


def read_script(spark: SparkSession, path: str) -> list[Change]:
    """Read a change script from a JSON file. Conditions and assigned values are Spark SQL expressions::

    [{"update": "shipments", "set": {"qty": "qty + 10"}, "where": "sno = 'S1'"},
     {"delete": "shipments", "where": "qty = 0"},
     {"insert": "suppliers", "values": {"sno": "S9", "sname": "Acme", "status": 10, "city": "Leeds"}}]
    """
    return [_parse_change(entry) for entry in json.loads(read_small_file(spark, path))]


def apply_and_publish(
    tables: Tables,
    script: Sequence[Change],
    warehouse: Warehouse,
    source_dataset: Dataset | None = None,
) -> dict[TableSpec, DataFrame]:
    """Run the script, publish its target tables, and return them as read back from the warehouse.

    ``source_dataset`` is the dataset the tables come from; new ids continue from its counters. Child tables are
    written before their parents. The change log is written last, so it marks that all other writes have completed.
    """

    def publish_table(
        spec: TableSpec, df: DataFrame, metadata_provider: MetadataProvider
    ) -> DataFrame:
        return publish(warehouse, spec, df, source_dataset, metadata_provider)

    target_specs = {change.table for change in script}
    last_ids = (
        {spec: source_dataset.notes(spec).get(LAST_ID, 0) for spec in target_specs}
        if source_dataset
        else None
    )
    updated_tables, change_log = run_script(tables, script, publish_table, last_ids)
    warehouse.write(
        CHANGE_LOG_TABLE,
        create_literal_df(
            warehouse.spark,
            (record._asdict() for record in change_log),
            CHANGE_LOG_SCHEMA,
        ),
    )
    return {spec: df for spec, df in updated_tables.items() if spec in target_specs}


def _parse_change(entry: Mapping[str, Any]) -> Change:
    specs_by_name = {spec.name: spec for spec in ALL_TABLES}
    match entry:
        case {"update": name, "set": {**assignments}, "where": str(condition)} if (
            name in specs_by_name
        ):
            return Update(
                specs_by_name[name],
                {column: expr(sql) for column, sql in assignments.items()},
                expr(condition),
            )
        case {"delete": name, "where": str(condition)} if name in specs_by_name:
            return Delete(specs_by_name[name], expr(condition))
        case {"insert": name, "values": {**values}} if name in specs_by_name:
            return Insert(specs_by_name[name], values)
    raise ValueError(f"{entry!r} is no update, delete or insert of a declared table")
