"""Test join and relational division operators against their SQL equivalents and Python sets."""

import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit, spark_partition_id, when

from tallyard.operators.division import divide, find_entities_with_all
from tallyard.operators.joins import (
    anti_join,
    tiled_cross_join,
    many_to_many_join,
    not_in,
    semi_join,
    find_shared_items,
    skew_join,
)
from tallyard.session import TILE_ROWS_KEY, temporary_settings
from tests.support import to_multiset, column, get_final_plan


def keys(spark, values):
    return spark.createDataFrame([(value,) for value in values], "k string")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_plain_join(spark, as_if_large, how):
    left = keys(spark, ["a", "a", "b", "", None])
    right = spark.createDataFrame(
        [("a", 1), ("a", 2), ("", 3), (None, 4), ("c", 5)], "k string, v int"
    )
    assert to_multiset(skew_join(left, right, "k", how)) == to_multiset(
        left.join(right, "k", how)
    )


def test_skew_join_splits_hot_key_when_plain_join_does_not(spark):
    skewed_key = when(col("id") % 3 == 0, 0).when(col("id") > 5, col("id") % 5000)
    fact_df = spark.range(0, 150_000, numPartitions=8).withColumn("k", skewed_key)
    master_df = fact_df.select("k").distinct()
    scaled_down_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 50,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with temporary_settings(spark, scaled_down_conf):
        assert "skew=true" not in get_final_plan(
            fact_df.join(master_df, "k").groupBy("k").sum("id")
        )
        assert "skew=true" in get_final_plan(
            skew_join(fact_df, master_df, "k").groupBy("k").sum("id")
        )


def test_semi_and_anti_joins_preserve_duplicates_without_fan_out(spark):
    left = keys(spark, ["a", "a", "b", None])
    right = keys(spark, ["a", "a", None])
    assert to_multiset(semi_join(left, right, "k")) == {("a",): 2}
    assert to_multiset(anti_join(left, right, "k")) == {("b",): 1, (None,): 1}


@pytest.mark.parametrize("listed", [[], ["a"], ["a", None], [None]])
def test_not_in_follows_sql_null_semantics(spark, listed):
    left = keys(spark, ["a", "b", "b", None])
    right = keys(spark, listed)
    expected_df = spark.sql(
        "SELECT * FROM {left} WHERE k NOT IN (SELECT k FROM {right})",
        left=left,
        right=right,
    )
    assert to_multiset(not_in(left, right, "k")) == to_multiset(expected_df)


@pytest.mark.parametrize(("height", "width"), [(0, 3), (3, 0), (1, 1), (7, 9)])
def test_tiled_cross_join_returns_each_pair_once(spark, as_if_large, height, width):
    joined_df = tiled_cross_join(
        spark.range(height).toDF("a"), spark.range(width).toDF("b")
    )
    assert to_multiset(joined_df) == Counter(product(range(height), range(width)))


@pytest.mark.parametrize("width", [2, 9])
def test_tiled_cross_join_flags_marked_pairs(spark, as_if_large, width):
    marked_pairs = [(0, 1), (0, 1), (3, 0), (3, 8), (9, 0)]
    left = spark.range(5).toDF("a")
    right = spark.range(width).toDF("b")
    joined_df = tiled_cross_join(
        left, right, spark.createDataFrame(marked_pairs, ["a", "b"])
    )
    assert to_multiset(joined_df) == Counter(
        (*pair, pair in marked_pairs) for pair in product(range(5), range(width))
    )


def test_tiled_cross_join_avoids_shuffle_when_small_side_fits_one_tile(spark):
    plan = get_final_plan(
        tiled_cross_join(spark.range(500).toDF("a"), spark.range(3).toDF("b"))
    )
    assert "hashpartitioning" not in plan and "Join" not in plan


def test_selective_semi_join_uses_dynamic_partition_pruning(spark, tmp_path):
    df = spark.range(40).withColumn("k", concat(lit("k"), col("id") % 10))
    df.write.partitionBy("k").parquet(str(tmp_path / "facts"))
    joined_df = semi_join(
        spark.read.parquet(str(tmp_path / "facts")), df.filter("id = 3"), "k"
    )
    assert "dynamicpruningexpression(k#" in get_final_plan(joined_df)
    assert column(joined_df.select("id")) == [3, 13, 23, 33]


@pytest.mark.parametrize(("height", "width"), [(60, 60), (1800, 2), (2, 1800)])
def test_many_to_many_join_spreads_hot_key_across_partitions(spark, height, width):
    def make_skewed_df(hot_row_count, value_col):
        rows = [("hot", n) for n in range(hot_row_count)] + [("cold", 0), (None, 0)]
        return spark.createDataFrame(rows, f"k string, {value_col} int")

    left = make_skewed_df(height, "a")
    right = make_skewed_df(width, "b")
    with temporary_settings(spark, {TILE_ROWS_KEY: 6}):
        joined_df = many_to_many_join(left, right, "k")
        assert to_multiset(joined_df) == to_multiset(left.join(right, "k"))
        partition_sizes = Counter(column(joined_df.select(spark_partition_id())))
    assert max(partition_sizes.values()) < height * width / 3


def test_find_shared_items_matches_set_intersection(spark, as_if_large):
    rng = random.Random(3)
    left_sets, right_sets = (
        {n: set(rng.sample(range(12), rng.randrange(12))) for n in range(8)}
        for _ in range(2)
    )
    pairs = rng.sample(list(product(range(9), repeat=2)), 40)

    def make_items_df(item_sets, id_col):
        return spark.createDataFrame(
            [(n, item) for n in item_sets for item in item_sets[n]],
            f"{id_col} int, item int",
        )

    result_df = find_shared_items(
        spark.createDataFrame(pairs, "a int, b int"),
        make_items_df(left_sets, "a"),
        make_items_df(right_sets, "b"),
        "a",
        "b",
    )
    assert to_multiset(result_df) == Counter(
        (a, b, item)
        for a, b in pairs
        for item in left_sets.get(a, set()) & right_sets.get(b, set())
    )


_VALUE_STRATEGY = st.one_of(st.none(), st.integers(0, 3))


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    facts=st.lists(st.tuples(_VALUE_STRATEGY, _VALUE_STRATEGY), max_size=25),
    wanted=st.lists(st.integers(0, 3), max_size=3),
)
def test_division_matches_set_containment(spark, facts, wanted):
    entities = {entity for entity, _ in facts} - {None}
    expected = sorted(
        e
        for e in entities
        if set(wanted) <= {item for entity, item in facts if entity == e}
    )
    dividend_df = spark.createDataFrame(facts, "entity int, item int")
    divisor_df = spark.createDataFrame(
        [(item,) for item in [*wanted, None]], "item int"
    )
    assert column(divide(dividend_df, divisor_df, "entity", "item")) == expected
    assert (
        column(find_entities_with_all(dividend_df, "entity", "item", wanted))
        == expected
    )
