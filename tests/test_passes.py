"""Test how many times the expensive jobs scan the shipments table."""

import pytest
from pyspark.sql.functions import lower, udf

from tallyard.model.tables import (
    MASTER_TABLES,
    PARTS,
    SHIPMENTS,
    SUPPLIERS,
    SUPPLY_TABLES,
)
from tallyard.operators import changes
from tallyard.operators.scripts import run_script
from tallyard.sources.dataset import Dataset
from tallyard.supply import change_script, questions
from tests.support import get_final_plan
from tests.worked_example import TABLES

WORKLOADS = {
    "script": lambda tables: run_script(tables, change_script.default_script())[0][
        SHIPMENTS
    ],
    "sourcing": lambda tables: questions.sourcing_answers(
        tables[SUPPLIERS], tables[PARTS], tables[SHIPMENTS]
    ),
    "usage": lambda tables: questions.usage_answers(
        *map(tables.get, MASTER_TABLES), tables[SHIPMENTS]
    ),
    "load": lambda tables: changes.load(tables[SHIPMENTS], SHIPMENTS, tables).table,
}


@pytest.fixture
def tally(spark):
    """Return an always-true filter that counts rows, and a function that reports the number of full shipment scans."""
    row_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda: row_count.add(1) or True, "boolean").asNondeterministic()
    return counting_udf(), lambda: row_count.value / len(TABLES[SHIPMENTS])


@pytest.mark.parametrize("name", WORKLOADS)
def test_shipments_are_scanned_at_most_twice(spark, example, tally, name):
    (counting_filter, get_scan_count), tables = tally, Dataset(spark, example).tables(
        *SUPPLY_TABLES
    )
    WORKLOADS[name](
        {**tables, SHIPMENTS: tables[SHIPMENTS].filter(counting_filter)}
    ).collect()
    assert 1 <= get_scan_count() <= 2


def test_load_executes_joins_once(spark, example, tally, monkeypatch):
    (counting_filter, get_scan_count), original_screen = tally, changes.screen
    monkeypatch.setattr(
        changes,
        "screen",
        lambda *args, **kwargs: original_screen(*args, **kwargs).filter(
            counting_filter
        ),
    )
    WORKLOADS["load"](Dataset(spark, example).tables(*SUPPLY_TABLES)).collect()
    assert get_scan_count() == 1


def test_load_with_loose_keys_reuses_validation_joins_to_canonicalize_keys(
    spark, example
):
    tables = Dataset(spark, example).tables(*SUPPLY_TABLES)
    incoming_df = tables[SHIPMENTS].withColumn("sno", lower("sno"))
    loaded_df = changes.load(
        incoming_df, SHIPMENTS, tables, loose_keys=True
    ).table.drop("id")
    assert sorted(loaded_df.collect()) == sorted(row[1:] for row in TABLES[SHIPMENTS])
    assert "Join" not in get_final_plan(loaded_df)
