"""Test set joins, frequent itemsets and set cover against brute-force implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from tallyard.model.tables import SHIPMENTS
from tallyard.operators.itemsets import find_frequent_itemsets
from tallyard.operators.set_joins import containment_join, similarity_join
from tallyard.plans import network
from tests.support import to_multiset, read_rows, get_sample_folder, write_tables


def generate_random_sets(seed, num_sets, num_items):
    """Generate sets with widely varying sizes and skewed item frequencies, plus some exact duplicates."""
    rng = random.Random(seed)
    sets = [
        {int(num_items * rng.random() ** 2) for _ in range(rng.randint(1, 12))}
        for _ in range(num_sets)
    ]
    return dict(enumerate(sets + rng.choices(sets, k=num_sets // 4)))


def sets_to_dataframe(spark, sets, id_col):
    rows = [(set_id, item) for set_id, items in sets.items() for item in items]
    return spark.createDataFrame(
        [*rows, *rows[:9], (None, 0), (0, None), (-1, None)], f"{id_col} int, item int"
    )


@pytest.mark.parametrize("threshold", ["0.35", "0.6", "1"])
def test_similarity_join_finds_every_pair(spark, as_if_large, threshold):
    sets = generate_random_sets(1, 120, 25)
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= Fraction(threshold) * len(sets[a] | sets[b])
    ]
    assert to_multiset(
        similarity_join(
            sets_to_dataframe(spark, sets, "who"), "who", "item", float(threshold)
        )
    ) == Counter(expected)


def test_containment_join_finds_every_pair(spark, as_if_large):
    left_sets = generate_random_sets(2, 100, 12)
    right_sets = generate_random_sets(3, 100, 10)
    expected = [
        (a, b, len(left_sets[a]))
        for a in left_sets
        for b in right_sets
        if left_sets[a] <= right_sets[b]
    ]
    result_df = containment_join(
        sets_to_dataframe(spark, left_sets, "a"),
        sets_to_dataframe(spark, right_sets, "b"),
        "a",
        "b",
        "item",
    )
    assert to_multiset(result_df) == Counter(expected)


def test_frequent_itemsets_min_support_is_inclusive(spark):
    baskets = generate_random_sets(4, 80, 20)
    counts = Counter(
        c
        for items in baskets.values()
        for size in (2, 3)
        for c in combinations(sorted(items), size)
    )
    assert len(baskets) == 100 and 7 in counts.values()
    expected = [
        ((*itemset, None)[:3] + (count, count / 100))
        for itemset, count in counts.items()
        if count >= 7
    ]
    assert to_multiset(
        find_frequent_itemsets(
            sets_to_dataframe(spark, baskets, "basket"), "basket", "item", 0.07
        )
    ) == Counter(expected)


@pytest.fixture(params=["odd", "ring", "sample"])
def cover_folder(request, odd, tmp_path):
    if request.param != "ring":
        return odd if request.param == "odd" else get_sample_folder("sf0.01")
    # Every part has three equally good suppliers, so no choice is forced at first.
    shipments = [
        (3 * n + step, f"S{n}", f"P{(n + step) % 200}", "J1", 1)
        for n in range(200)
        for step in range(3)
    ]
    return write_tables(tmp_path, {SHIPMENTS: shipments})


def test_supplier_cover_includes_all_parts_without_redundant_suppliers(
    spark, cover_folder
):
    supplier_parts = defaultdict(set)
    project_parts = defaultdict(set)
    project_suppliers = defaultdict(set)
    for _, sno, pno, jno, _ in read_rows(cover_folder, SHIPMENTS):
        if None not in (sno, pno, jno):
            supplier_parts[sno].add(pno)
            project_parts[jno].add(pno)
            project_suppliers[jno].add(sno)

    covers = network.supplier_cover(spark, cover_folder).collect()
    assert sorted(row.jno for row in covers) == sorted(project_parts)
    for jno, part_count, supplier_count, chosen, chosen_count in covers:
        assert (part_count, supplier_count, chosen_count) == (
            len(project_parts[jno]),
            len(project_suppliers[jno]),
            len(chosen),
        )
        assert chosen == sorted(project_suppliers[jno] & set(chosen))
        coverage_counts = Counter(
            pno for sno in chosen for pno in supplier_parts[sno] & project_parts[jno]
        )
        assert coverage_counts.keys() == project_parts[jno]
        assert all(
            any(coverage_counts[pno] == 1 for pno in supplier_parts[sno])
            for sno in chosen
        )


def test_supplier_cover_prefers_single_supplier_of_all_parts(spark, tmp_path):
    shipments = [(n, f"small{n}", f"P{n}", "J1", 1) for n in range(6)]
    shipments += [
        (10 + n, "wholesaler", f"P{n}", "J1" if n == 0 else "J2", 1) for n in range(6)
    ]
    cover_df = network.supplier_cover(
        spark, write_tables(tmp_path, {SHIPMENTS: shipments})
    )
    assert dict(cover_df.select("jno", "chosen").collect()) == {
        "J1": ["wholesaler"],
        "J2": ["wholesaler"],
    }
