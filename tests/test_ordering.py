"""Test distributed row numbering and sliced windows against Spark's built-in single-task window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lag, lead, lit, when

from tallyard.operators.keys import first_per_key, last_per_key, top_n_per_key
from tallyard.operators.ordering import (
    OrderedGroups,
    add_row_numbers,
    compute_range_bounds,
)
from tests.support import to_multiset, get_final_plan


@pytest.mark.parametrize("files", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning_and_value_range(
    spark, as_if_large, files
):
    values = [-(2**63), 2**63 - 1, *random.Random(files).sample(range(-500, 500), 300)]
    df = spark.createDataFrame([(value,) for value in values], "v bigint").repartition(
        files
    )
    condition = when(col("v") % 7 != 0, col("v") % 2 == 0)
    row_numbers = dict(
        add_row_numbers(df, ["v"], "n", start=2**40, where=condition).collect()
    )
    matching_values = sorted(
        value for value in values if value % 7 != 0 and value % 2 == 0
    )
    assert row_numbers == {
        **dict.fromkeys(values),
        **{value: 2**40 + n for n, value in enumerate(matching_values)},
    }


def test_sliced_windows_match_builtin_windows(spark, as_if_large):
    rng = random.Random(5)
    events = [
        (rng.choice("aaaaabbc"), ts, rng.choice([None, 1, 2, ts])) for ts in range(200)
    ]
    df = spark.createDataFrame(
        [*events, ("a", None, 4), ("short", 1, 1)], "k string, at int, v int"
    )
    value = col("v")
    window = Window.partitionBy("k").orderBy("at")
    groups = OrderedGroups.of(df, "k", "at")
    assert groups.slices.filter("k = 'a'").select("_slice").distinct().count() > 1

    for sliced, builtin_expr in [
        (groups.previous("x", value), lag(value)),
        (groups.following("x", value), lead(value)),
        (groups.running_max("x", value), F.max(value)),
        (groups.running_sum("x", value), F.sum(coalesce(value, lit(0)))),
        (groups.running_count("x", where=value > 1), count_if(value > 1)),
    ]:
        assert to_multiset(sliced.frame()) == to_multiset(
            df.withColumn("x", builtin_expr.over(window))
        )


def test_following_skips_slices_emptied_by_filtering(spark, as_if_large):
    df = spark.range(100).select(
        lit("hot").alias("k"), "id", (col("id") >= 99).alias("state")
    )
    transitions_df = (
        OrderedGroups.of(df, "k", "id")
        .changes(col("state"))
        .following("until", col("id"))
        .frame()
    )
    assert sorted(transitions_df.select("id", "until").collect()) == [
        (0, 99),
        (99, None),
    ]


def test_small_groups_are_not_sliced(spark):
    assert (
        OrderedGroups.of(
            spark.range(50).withColumn("k", col("id") % 2), "k", "id"
        ).slices
        is None
    )


def test_first_and_last_per_key_preserve_null_values(spark):
    rows = [("a", 2, "x", None), ("a", 1, None, "y"), (None, 0, "z", "z")]
    df = spark.createDataFrame(rows, "k string, n int, p string, q string")
    assert first_per_key(df, "k", "n").collect() == [("a", 1, None, "y")]
    assert last_per_key(df, "k", "n").collect() == [("a", 2, "x", None)]


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    plan = get_final_plan(
        top_n_per_key(
            spark.range(100).withColumn("k", col("id") % 2), "k", 3, desc("id")
        )
    )
    assert "Partial" in plan.partition("Exchange")[2]


def test_add_row_numbers_with_precomputed_bounds(spark, as_if_large):
    df = spark.range(-20, 80).withColumn("id", col("id") * 37 % 101)
    bounds = compute_range_bounds(df, "id")
    rows = add_row_numbers(
        df, ["id"], "n", where=col("id") % 3 != 0, bounds=bounds
    ).collect()
    matching_values = sorted(value for value, _ in rows if value % 3)
    assert dict(rows) == dict.fromkeys(dict(rows)) | {
        value: n for n, value in enumerate(matching_values, start=1)
    }
    assert len(bounds) == 3 and len(rows) == 100
