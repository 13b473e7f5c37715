"""Test Parquet predicate pushdown and column pruning, and that a small divisor avoids shuffling the fact table."""

import re

import pytest

from tallyard.plans import sourcing, usage, views
from tallyard.session import temporary_settings
from tests.support import get_final_plan, get_sample_folder


def get_pushed_filters(df):
    """Return the pushed filters of each scan in the plan, keyed by the columns it reads."""
    with temporary_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}
    ):
        plan = get_final_plan(df)
    scans = re.findall(
        r"FileScan parquet \[(.*?)\].*PushedFilters: \[(.*?)\], ReadSchema", plan
    )
    return {re.sub(r"#\d+L?", "", columns): filters for columns, filters in scans}


@pytest.mark.parametrize(
    ("job", "columns", "pushed"),
    [
        (sourcing.suppliers_for_project, "sno,jno", "EqualTo(jno,J1)"),
        (sourcing.suppliers_for_project_color, "sno,pno,jno", "EqualTo(jno,J1)"),
        (sourcing.suppliers_for_project_color, "row_no,pno,color", "IsNotNull(pno)"),
        (sourcing.projects_using_both, "pno,jno", "In(pno, [P1,P2])"),
        (usage.parts_from_city, "row_no,sno,city", "IsNotNull(sno)"),
        (views.project_view_supplier, "sno,pno,jno,qty", "EqualTo(sno,S1)"),
    ],
)
def test_scan_prunes_columns_and_pushes_down_filters(
    spark, example, job, columns, pushed
):
    assert pushed in get_pushed_filters(job(spark, example))[columns]


def test_small_divisor_is_broadcast_even_when_source_table_is_large(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        plan = get_final_plan(
            sourcing.projects_covering_supplier(spark, get_sample_folder("sf0.01"))
        )
    assert "BroadcastHashJoin" in plan and "hashpartitioning(coalesce(pno" not in plan
