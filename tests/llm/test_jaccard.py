"""Test the filtered Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from tallyard.llm import jaccard, jobs
from tallyard.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tallyard.llm.set_overlap import JaccardThreshold, Tile
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, get_sample_folder


def links(sets, similarity):
    threshold = Fraction(str(similarity))
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and Fraction(len(a & b), len(a | b)) >= threshold
    ]


def find_connected_components(num_nodes, edges):
    """Return, for each node, the set of nodes in its connected component."""
    components = [frozenset([node]) for node in range(num_nodes)]
    for a, b in edges:
        merged = components[a] | components[b]
        for node in merged:
            components[node] = merged
    return components


def cluster_brute_force(rows, width, similarity, count_links=False):
    token_lists = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in token_lists
    ]
    pairs = links(shingle_sets, similarity)
    n_links = Counter(node for pair in pairs for node in pair)
    return Counter(
        (
            doc_id,
            len(shingles),
            min({rows[member][0] for member in component} - {None}, default=None),
            len(component),
        )
        + ((n_links[i],) if count_links else ())
        for i, ((doc_id, _), shingles, component) in enumerate(
            zip(rows, shingle_sets, find_connected_components(len(rows), pairs))
        )
    )


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randrange(3)] = rng.choices(
            ["new", "other"], k=rng.randrange(2)
        )
    return " ".join(words)


@pytest.mark.parametrize("similarity", [0.3, 0.5, 0.8, 0.85, 1])
@pytest.mark.parametrize("two_sides", [False, True])
def test_tile_finds_all_links_and_verifies_each_pair_at_most_once(
    similarity, two_sides, monkeypatch
):
    overlap_calls, original = [], Tile._overlaps
    monkeypatch.setattr(
        Tile,
        "_overlaps",
        lambda *args: overlap_calls.append(args[1:]) or original(*args),
    )
    for seed in range(25):
        rng = random.Random(seed)
        base_sets = [set(rng.sample(range(60), rng.randint(1, 40))) for _ in range(4)]
        shared_tokens = [
            rng.choice(base_sets) ^ set(rng.sample(range(60), rng.randrange(5))) or {0}
            for _ in range(30)
        ]
        sets = [
            tokens | {(i, j) for j in range(rng.randrange(2))}
            for i, tokens in enumerate(shared_tokens)
        ]
        ids, sides = range(30), [i % 3 == 0 if two_sides else None for i in range(30)]
        columns = {
            "size": list(map(len, sets)),
            "tokens": list(map(sorted, shared_tokens)),
            "tried": [[]] * 30,
        }
        table = pa.table(
            {
                "set_id": ids,
                "component": ids,
                "side": pa.array(sides, pa.bool_()),
                **columns,
            }
        )
        tile = Tile(table, JaccardThreshold.of(similarity))
        expected = [
            (a, b)
            for a, b in links(sets, similarity)
            if not two_sides or sides[a] != sides[b]
        ]
        assert sorted((min(a, b), max(a, b)) for a, b, _ in tile.pairs()) == expected
        overlap_calls.clear()
        assert find_connected_components(30, tile.links()) == find_connected_components(
            30, expected
        )
        verified_pairs = [
            frozenset([probe, candidate])
            for probe, candidates in overlap_calls
            for candidate in candidates
        ]
        assert len(verified_pairs) == len(set(verified_pairs))


@pytest.mark.parametrize(
    ("width", "similarity", "tile_tokens"), [(4, 0.85, 300), (1, 0.6, 500_000)]
)
def test_transitive_near_duplicates_match_brute_force(
    spark, as_if_large, monkeypatch, width, similarity, tile_tokens
):
    monkeypatch.setattr(jaccard, "_SHINGLES_PER_SHARD", 3000)
    rng = random.Random(width)
    boilerplate = generate_text(0, 25)
    texts = [
        f"{generate_text(seed, rng.randint(5, 70))} {boilerplate}"
        for seed in range(1, 9)
    ]
    for _ in range(150):
        texts.append(apply_random_edits(rng.choice(texts), rng, rng.randrange(4)))
    texts += [
        generate_text(seed, rng.randint(1, 9), list("abcdefghijkl"))
        for seed in range(60)
    ]
    rows = [
        *zip(rng.sample(range(100, 999), len(texts)), texts),
        *make_edge_case_rows(),
        (99, "two words"),
        (98, "no id"),
    ]
    clusters = cluster_near_duplicates(
        documents(spark, rows), width, similarity, tile_tokens
    )
    assert to_multiset(clusters) == cluster_brute_force(rows, width, similarity)


def test_pairs_and_link_counts_match_brute_force(spark):
    texts = [generate_text(i % 70, i % 7, list("abcdefg")) for i in range(90)]
    sets = [set(text.split()) for text in texts]
    canonical_ids = [sets.index(words) if words else i for i, words in enumerate(sets)]
    expected = links(sets, 0.5)
    pairs, members = find_similar_pairs(
        documents(spark, enumerate(texts)), 1, 0.5, tile_tokens=20
    )
    assert sorted(pairs.collect()) == [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in expected
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert sorted(members.collect()) == [
        (i, canonical_ids[i], sum(i in pair for pair in expected)) for i in range(90)
    ]
    assert [df.count() for df in find_similar_pairs(documents(spark, []))] == [0, 0]


def test_link_counts_include_cross_tile_pairs_and_exact_duplicates(spark):
    rng = random.Random(0)
    texts = [generate_text(seed, 60) for seed in range(3)]
    for _ in range(90):
        texts.append(apply_random_edits(rng.choice(texts), rng, rng.randrange(3)))
    rows = [*enumerate(texts, start=100), *make_edge_case_rows()]
    clusters = cluster_near_duplicates(
        documents(spark, rows), 4, 0.8, tile_tokens=300, count_links=True
    )
    assert to_multiset(clusters) == cluster_brute_force(rows, 4, 0.8, count_links=True)
    assert (
        cluster_near_duplicates(documents(spark, []), count_links=True).collect() == []
    )


def test_comparisons_scale_linearly_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    join_input_counts = []
    original = jaccard._join_in_tiles
    monkeypatch.setattr(
        jaccard,
        "_join_in_tiles",
        lambda *args: join_input_counts.append(args[0].count()) or original(*args),
    )
    text = generate_text(0, 100)
    rows = [(i, f"{text} ending{i // 2}") for i in range(3000)]
    clusters = cluster_near_duplicates(documents(spark, rows), tile_tokens=5000)
    assert to_multiset(clusters.select("component_id", "component_size")) == {
        (0, 3000): 3000
    }
    assert sum(join_input_counts) < 1600


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    words = generate_text(0, 14).split()
    # The first two share 8 of their 10 shingles, exactly meeting the threshold. The third is below it for both.
    similar_rows = [
        (61, " ".join(words[:13])),
        (60, " ".join(words[1:])),
        (62, " ".join(words[:11])),
        (63, "NO\tID"),
    ]
    rows = make_edge_case_rows() + similar_rows
    expected_rows = set(rows) - {similar_rows[0], (None, "no id")}
    assert to_multiset(drop_near_duplicates(documents(spark, rows))) == to_multiset(
        documents(spark, expected_rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_empty_texts(spark, rows):
    assert to_multiset(
        cluster_near_duplicates(documents(spark, rows))
    ) == cluster_brute_force(rows, 5, 0.8)


def test_job_matches_brute_force(spark):
    expected = cluster_brute_force(
        read_sample_rows("documents", "doc_id", "text"), 4, 0.85, count_links=True
    )
    assert (
        to_multiset(jobs.near_duplicate_groups(spark, get_sample_folder("sf0.001")))
        == expected
    )
