"""Test that every job has a scalable plan and matches its DuckDB reference SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tallyard.cli import discover_jobs
from tests.support import (
    LARGE_SCALE_SPARK_CONF,
    assert_matches_sql,
    get_sample_folder,
    get_reference_sql,
)

UNSCALABLE_PLAN_PATTERNS = {
    "a product": r"CartesianProduct|BroadcastNestedLoopJoin",
    # Allow a plan consisting of only an RDD scan: that is how Spark passes in a micro-batch, and it runs no Python.
    "Python on the executors": r"EvalPython|InPandas|InArrow|\n.*Scan ExistingRDD",
    "a window or sort in one task": r"Sort .*\n.*Exchange SinglePartition",
}


def find_unsplittable_skew_joins(plan):
    """Yield the plan lines of skew joins that are missing a dedicated shuffle on one or both sides."""
    lines = plan.splitlines()
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    for index, line in enumerate(lines):
        if "SortMergeJoin [coalesce(" in line:
            children = [
                i
                for i in range(index + 1, len(lines))
                if depths[i] == depths[index + 1]
            ][:2]
            if not all(
                "- Sort " in lines[child] and "ENSURE_REQUIREMENTS" in lines[child + 1]
                for child in children
            ):
                yield line


def assert_scalable(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    for issue, pattern in UNSCALABLE_PLAN_PATTERNS.items():
        assert not re.search(pattern, plan), f"The plan has {issue}:\n{plan}"
    assert not list(
        find_unsplittable_skew_joins(plan)
    ), f"The plan sends a hot key to one task:\n{plan}"
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1":
        assert (
            "BroadcastExchange" not in plan
        ), f"The plan has a forced broadcast:\n{plan}"


def check(job, session, folder, expect_rows):
    result_df = job(session, folder)
    assert_scalable(result_df)
    if get_reference_sql(job):
        rows = assert_matches_sql(result_df, get_reference_sql(job), folder)
        assert (
            rows or not expect_rows
        ), "The comparison shows nothing, because the result is empty"
    else:
        assert result_df.isEmpty() != expect_rows


@pytest.fixture(scope="module")
def checks(request, spark, odd, empty):
    """Run the selected checks in a thread pool, each in its own session, as most of their time is query planning."""
    inputs = {
        "sample": (get_sample_folder("sf0.001"), {}),
        "odd": (
            odd,
            {
                **LARGE_SCALE_SPARK_CONF,
                "spark.sql.session.timeZone": "America/New_York",
            },
        ),
        "empty": (empty, {}),
    }

    def run_check(name, tables):
        session, (folder, conf) = spark.newSession(), inputs[tables]
        for key, value in conf.items():
            session.conf.set(key, str(value))
        check(discover_jobs()[name], session, folder, expect_rows=tables != "empty")

    def check_plan_and_write(writer, path):
        assert_scalable(writer._df)
        writer.format("parquet").save(path)

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield {
            item.name: pool.submit(run_check, **item.callspec.params)
            for item in selected_items
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", discover_jobs())
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_job(request, checks, name, tables):
    checks[request.node.name].result()
