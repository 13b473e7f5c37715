"""Tests that compare sketch estimates with exact results and evaluate models on holdout data."""

import math
import random
from collections import Counter, defaultdict
from itertools import product
from statistics import fmean

import pytest

from tallyard.functions.numbers import UNSIGNED_MAX
from tallyard.model.tables import PARTS, SHIPMENTS
from tallyard.plans import estimates
from tallyard.sources.warehouse import Warehouse
from tallyard.supply.recommendations import PartRecommender
from tests.support import read_rows, get_sample_folder, write_tables


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd):
    return odd if request.param == "odd" else get_sample_folder("sf0.1")


def test_supplier_reach_approximates_exact_distinct_counts(spark, folder):
    by_supplier = defaultdict(list)
    for _, sno, pno, jno, _ in read_rows(folder, SHIPMENTS):
        by_supplier[sno].append((jno, pno))
    reach_rows = estimates.approx_supplier_reach(spark, folder).collect()
    assert sorted(row.sno for row in reach_rows) == sorted(by_supplier.keys() - {None})
    for sno, shipment_count, *approx_counts in reach_rows:
        assert shipment_count == len(by_supplier[sno])
        assert approx_counts == pytest.approx(
            [len(set(values) - {None}) for values in zip(*by_supplier[sno])], rel=0.05
        )


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    by_part = defaultdict(list)
    for _, _, pno, _, qty in read_rows(folder, SHIPMENTS):
        if pno is not None and qty is not None:
            by_part[pno].append(qty)
    quantile_rows = estimates.approx_quantity_quantiles(spark, folder).collect()
    assert {row.pno: row.shipments for row in quantile_rows} == {
        pno: len(values) for pno, values in by_part.items()
    }
    for pno, count, *approx_quantiles in quantile_rows:
        sorted_quantities = sorted(by_part[pno])
        for probability, value in zip((0.5, 0.9, 0.99), approx_quantiles):
            assert (
                value
                in sorted_quantities[
                    max(math.floor((probability - 0.01) * count), 1)
                    - 1 : math.ceil((probability + 0.01) * count)
                ]
            )


def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(spark, folder):
    shipments = read_rows(folder, SHIPMENTS)
    exact_counts = Counter(
        pair
        for row in shipments
        for pair in zip(("sno", "pno", "jno"), row[1:4])
        if pair[1] is not None
    )
    heavy_hitters = {
        (name, key): count
        for name, key, count in estimates.approx_heavy_hitters(spark, folder).collect()
    }
    assert heavy_hitters.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.01 * len(shipments)
    }
    for key, estimate in heavy_hitters.items():
        assert exact_counts[key] >= 0.005 * len(shipments)
        assert abs(estimate - exact_counts[key]) <= 0.001 * len(shipments)


def is_valid_quantity(qty):
    return qty is not None and 0 <= qty <= UNSIGNED_MAX


def test_quantity_model_outperforms_mean_baseline_on_holdout(spark, tmp_path):
    folder = get_sample_folder("sf0.01")
    train_log_mean = fmean(
        math.log1p(row[4])
        for row in read_rows(folder, SHIPMENTS)
        if is_valid_quantity(row[4]) and row[0] % 5
    )
    holdout_rows = (
        estimates.predict_quantity(spark, folder, str(tmp_path))
        .filter("usage = 'test'")
        .collect()
    )
    model_rmsle = math.sqrt(
        fmean(
            (math.log1p(row.predicted_qty) - math.log1p(row.qty)) ** 2
            for row in holdout_rows
        )
    )
    baseline_rmsle = math.sqrt(
        fmean((train_log_mean - math.log1p(row.qty)) ** 2 for row in holdout_rows)
    )
    assert model_rmsle < 0.5 * baseline_rmsle
    reported_metrics = (
        Warehouse(spark, str(tmp_path)).read("quantity_model_errors").first()
    )
    assert tuple(reported_metrics) == pytest.approx(
        (len(holdout_rows), model_rmsle, baseline_rmsle)
    )


def test_quantity_model_predicts_holdout_and_invalid_rows_without_label_leakage(
    spark, odd, tmp_path
):
    shipments = read_rows(odd, SHIPMENTS)
    predictions = {
        row.id: row for row in estimates.predict_quantity(spark, odd).collect()
    }
    assert {
        shipment_id: (row.qty, row.usage) for shipment_id, row in predictions.items()
    } == {
        shipment_id: (qty, "test" if is_valid_quantity(qty) else "fill")
        for shipment_id, *_, qty in shipments
        if shipment_id % 5 == 0 or not is_valid_quantity(qty)
    }
    assert all(0 <= row.predicted_qty < math.inf for row in predictions.values())

    perturbed_rows = [
        (
            (*row[:4], 77 if is_valid_quantity(row[4]) else -77)
            if row[0] in predictions
            else row
        )
        for row in shipments
    ]
    rerun_df = estimates.predict_quantity(
        spark,
        write_tables(
            tmp_path, {SHIPMENTS: perturbed_rows, PARTS: read_rows(odd, PARTS)}
        ),
    )
    assert all(
        row.predicted_qty == pytest.approx(predictions[row.id].predicted_qty)
        for row in rerun_df.collect()
    )


def split_train_holdout(folder):
    """Return the training parts for each project and the holdout (project, part) pairs."""
    first_ids = {
        (jno, pno): shipment_id
        for shipment_id, _, pno, jno, _ in sorted(
            read_rows(folder, SHIPMENTS), reverse=True
        )
    }
    holdout_pairs = {
        pair for pair, shipment_id in first_ids.items() if shipment_id % 5 == 0
    }
    train_parts = defaultdict(set)
    for jno, pno in first_ids.keys() - holdout_pairs:
        if jno is not None and pno is not None:
            train_parts[jno].add(pno)
    return train_parts, holdout_pairs


def test_recommendations_outperform_popularity_baseline_on_holdout(spark, tmp_path):
    folder = get_sample_folder("sf0.01")
    train_parts, holdout_pairs = split_train_holdout(folder)
    popularity = Counter(pno for parts in train_parts.values() for pno in parts)
    ranked_parts = sorted(popularity, key=lambda pno: (-popularity[pno], pno))
    baseline_recs = {
        jno: [pno for pno in ranked_parts if pno not in parts][:10]
        for jno, parts in train_parts.items()
    }
    model_recs = {
        row.jno: row.suggested
        for row in estimates.recommend_parts(spark, folder, str(tmp_path)).collect()
    }

    hits = tuple(
        sum((jno, pno) in holdout_pairs for jno in recs for pno in recs[jno])
        for recs in (model_recs, baseline_recs)
    )
    assert hits[0] > 3 * hits[1]
    assert Warehouse(spark, str(tmp_path)).read("suggestion_hits").first() == hits
    assert all(
        len(set(parts) - train_parts[jno]) == 10 for jno, parts in model_recs.items()
    )


def test_recommends_up_to_ten_unseen_parts_per_project(spark, odd, as_if_large):
    train_parts, _ = split_train_holdout(odd)
    catalog = set().union(*train_parts.values())
    recs = estimates.recommend_parts(spark, odd).collect()
    assert {row.jno: row.known_parts for row in recs} == {
        jno: len(parts) for jno, parts in train_parts.items()
    }
    for jno, _, suggested in recs:
        candidates = catalog - train_parts[jno]
        assert (
            len(suggested)
            == len(set(suggested) & candidates)
            == min(10, len(candidates))
        )


def test_project_with_no_unseen_parts_gets_empty_recommendations(spark, tmp_path):
    shipments = [
        (1, "S1", "P1", "J1", 1),
        (2, None, "P2", "J1", 1),
        (3, "S1", "P1", "J2", 1),
        (5, "S1", "P3", "J3", 1),
    ]
    recs_df = estimates.recommend_parts(
        spark, write_tables(tmp_path, {SHIPMENTS: shipments})
    )
    assert sorted(recs_df.collect()) == [("J1", 2, []), ("J2", 1, ["P2"])]


@pytest.mark.parametrize("places", [1, 3])
def test_recommendations_match_brute_force_scoring(spark, places):
    rng = random.Random(places)
    samples = (
        (rng.randrange(60), int(120 * rng.random() ** 2), int(6 * rng.random() ** 2))
        for _ in range(900)
    )
    orders = Counter(
        (f"J{project}", f"P{part}", f"S{supplier}")
        for project, part, supplier in samples
    )
    orders_df = spark.createDataFrame(
        [(*key, count) for key, count in orders.items()],
        ["jno", "pno", "sno", "orders"],
    )
    model = PartRecommender.fit(orders_df, places)

    known_pairs = {key[:2] for key in orders}
    popularity = Counter(pno for _, pno in known_pairs)
    feature_weights = model.traits.collect()
    part_features = {
        jno: feature
        for jno, feature, _ in feature_weights
        if feature.startswith("part")
    }
    cooccurrences = Counter(
        (f"supplier {sno}", pno) for _, pno, sno in orders
    ) + Counter((part_features[j], p) for j, p in known_pairs)
    scores = Counter()
    for (jno, feature, weight), pno in product(feature_weights, popularity):
        scores[jno, pno] += weight * cooccurrences[feature, pno]
    expected = []
    for jno in part_features:
        ranked = sorted(
            (-scores[jno, pno], -popularity[pno], pno)
            for pno in popularity
            if (jno, pno) not in known_pairs
        )
        expected += [
            (jno, pno, rank) for rank, (*_, pno) in enumerate(ranked[:places], start=1)
        ]
    assert sorted(model.suggestions().collect()) == sorted(expected)


def test_candidates_that_cannot_reach_top_k_are_pruned_during_scoring(spark):
    orders = [
        (f"J{s}-{n}", f"P{s}", f"S{s}", 1) for s in range(30) for n in range(s + 1)
    ]
    orders += [("buyer", "known", f"S{s}", 1) for s in range(30)]
    model = PartRecommender.fit(
        spark.createDataFrame(orders, ["jno", "pno", "sno", "orders"]), places=2
    )
    candidates_df, _ = model._read_down_to(4, model.traits.filter("jno = 'buyer'"))
    assert sorted(row.pno for row in candidates_df.collect()) == ["P28", "P29"]
