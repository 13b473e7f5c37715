"""The end-to-end supply pipeline as a single restartable job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tallyard.model.spec import TableSpec
from tallyard.model.tables import PARTS, PROJECTS, SHIPMENTS, SUPPLIERS, SUPPLY_TABLES
from tallyard.operators.changes import build_in_dependency_order, load
from tallyard.operators.constraints import Tables, rejected
from tallyard.session import limit_task_size, run_concurrently
from tallyard.sources.catalog import publish
from tallyard.sources.dataset import Dataset
from tallyard.sources.files import qualify_path
from tallyard.sources.run_ledger import RunLedger
from tallyard.sources.warehouse import Warehouse
from tallyard.supply import change_script, defaults, project_view, questions


def supply_end_to_end(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the supply tables, write the reports, apply the change script and query the project view.

    Returns the color of each part in the view and its quantity before and after the changes. A run ledger in
    ``out_dir`` records completed steps by input fingerprint, so a restart does not repeat loads or changes. Different
    input, or output from other jobs in the same directory, triggers a full run.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    if qualify_path(spark, warehouse.folder) == qualify_path(spark, dataset.folder):
        raise ValueError(
            "out_dir must differ from the input folder, or a restart would take its own output as input"
        )
    ledger = RunLedger(warehouse, f"end_to_end-{dataset.fingerprint(*SUPPLY_TABLES)}")
    with limit_task_size(spark, dataset[SHIPMENTS].count()):
        loaded = _load_supply_tables(dataset, warehouse, ledger)
        _write_reports(loaded, warehouse, ledger)
        updated = _apply_change_script(loaded, warehouse, ledger)

        view = project_view.PROJECT_SUPPLY.define_over(
            updated, warehouse.folder, project_name=defaults.PROJECT_NAME
        )
        view_results = project_view.query_view_sections(view, defaults.SUPPLIER)
        table_name = "project_view_reads"
        ledger.step(
            table_name,
            [table_name],
            lambda: warehouse.write(table_name, view_results, partition_by=["section"]),
        )

    view_before = questions.filter_shipments_by_project_name(
        loaded[SHIPMENTS], loaded[PROJECTS], defaults.PROJECT_NAME
    )
    totals_before = project_view.totals(view_before).toDF("pno", "qty_before")
    comparison = totals_before.join(project_view.totals(view), "pno", "left").join(
        updated[PARTS], "pno"
    )
    return comparison.select(
        "pno", "color", "qty_before", coalesce("total_qty", lit(0)).alias("qty_after")
    )


def _load_supply_tables(
    dataset: Dataset, warehouse: Warehouse, ledger: RunLedger
) -> Tables:
    def load_table(spec: TableSpec, parents: Tables) -> DataFrame:
        def validate_and_publish() -> None:
            valid_rows, validation_results = load(dataset[spec], spec, parents)
            warehouse.quarantine(spec.name, rejected(validation_results))
            publish(warehouse, spec, valid_rows)

        versions = ledger.step(f"load_{spec.name}", [spec.name], validate_and_publish)
        return warehouse.read(spec.name, versions[spec.name])

    return build_in_dependency_order(dataset.spark, SUPPLY_TABLES, load_table)


def _write_reports(tables: Tables, warehouse: Warehouse, ledger: RunLedger) -> None:
    suppliers, parts, projects, shipments = (
        tables[spec] for spec in (SUPPLIERS, PARTS, PROJECTS, SHIPMENTS)
    )
    report_builders = {
        "sourcing_answers": lambda: questions.sourcing_answers(
            suppliers, parts, shipments
        ),
        "usage_answers": lambda: questions.usage_answers(
            suppliers, parts, projects, shipments
        ),
    }

    def write_report(name: str) -> None:
        ledger.step(
            name,
            [name],
            lambda: warehouse.write(
                name, report_builders[name](), partition_by=["question"]
            ),
        )

    run_concurrently(warehouse.spark, write_report, report_builders)


def _apply_change_script(
    tables: Tables, warehouse: Warehouse, ledger: RunLedger
) -> Tables:
    script = change_script.default_script()
    targets = list(dict.fromkeys(change.table for change in script))
    versions = ledger.step(
        "change",
        [spec.name for spec in targets],
        lambda: change_script.apply_and_publish(tables, script, warehouse),
    )
    return {
        **tables,
        **{spec: warehouse.read(spec.name, versions[spec.name]) for spec in targets},
    }
