"""Test approximate nearest neighbour search over learned partitions against brute-force search."""

import math

import numpy as np

from tallyard.llm import jobs
from tallyard.llm.neighbours import PartitionIndex, find_nearest_neighbours
from tallyard.llm.routing import partition_graph
from tests.llm.corpus import documents, read_sample_rows
from tests.support import get_sample_folder


def embeddings(spark, rows):
    return documents(spark, rows, "vec_id long, embedding array<double>")


def find_neighbours_brute_force(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: np.cumsum(np.multiply(vectors[query_id], vectors[vec_id]))[-1]
            for vec_id in vectors
        }
        nearest = sorted(
            vectors.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest, start=1)
        ]
    return results


def collect_sorted_results(df):
    return sorted(tuple(row[:4]) for row in df.collect())


def compute_recall(actual, expected):
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def test_graph_partitions_are_balanced_and_keep_cliques_together():
    cliques = np.arange(120).reshape(6, 20).repeat(20, axis=0)
    partition_ids = partition_graph(cliques, 6, np.random.default_rng(0))
    assert np.bincount(partition_ids).tolist() == [20] * 6
    assert (partition_ids[cliques] == partition_ids[:, None]).all()


def test_few_probes_achieve_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate(
            (
                rng.normal(size=(16, 24)).repeat(50, 0) + rng.normal(0, 0.3, (800, 24))
            ).tolist()
        )
    )
    df = embeddings(spark, vectors.items())
    index = PartitionIndex.build(df, partitions=16, sample_rows=400)
    queries = df.filter("vec_id % 20 = 0")
    assert index.rows.count() == len(vectors)

    recall = compute_recall(
        collect_sorted_results(index.search(queries, k=10, probes=3)),
        find_neighbours_brute_force(vectors, range(0, 800, 20), 10),
    )
    assert recall >= index.recall_curve(queries, k=10)[2] >= 0.95


def test_tiled_search_handles_duplicate_vectors_and_breaks_ties_by_lowest_id(spark):
    rng = np.random.default_rng(2)
    distinct_vectors = (
        rng.normal(size=(90, 7)) * rng.uniform(0.1, 9, (90, 1))
    ).tolist()
    vectors = {
        vec_id: distinct_vectors[0 if vec_id % 3 == 0 else vec_id]
        for vec_id in range(90)
    }
    df = embeddings(spark, vectors.items())
    result = PartitionIndex.build(df, partitions=4).search(
        df.filter("vec_id < 20"), k=5, probes=4, tile_rows=8
    )
    assert collect_sorted_results(result) == find_neighbours_brute_force(
        vectors, range(20), 5
    )


def test_skips_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [1e30, -1e30], -3: [-1e-30, 0.0], 4: [1.0, 0.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    duplicate_or_null_id_rows = [(1, [1.0, 0.0]), (4, [0.5, 9.0]), (None, [1.0, 1.0])]
    df = embeddings(
        spark,
        [
            *valid_vectors.items(),
            *enumerate(invalid_vectors, start=10),
            *duplicate_or_null_id_rows,
        ],
    )
    assert collect_sorted_results(
        find_nearest_neighbours(df, df, k=20)
    ) == find_neighbours_brute_force(valid_vectors, sorted(valid_vectors), 20)


def test_empty_and_single_row_tables_have_no_neighbours(spark):
    for df in (embeddings(spark, []), embeddings(spark, [(1, [2.0])])):
        assert find_nearest_neighbours(df, df, k=3).collect() == []


def test_job_meets_recall_target_with_exact_scores(spark):
    vectors = dict(read_sample_rows("embeddings", "vec_id", "embedding"))
    expected = find_neighbours_brute_force(
        vectors, sorted(vec_id for vec_id in vectors if vec_id % 20 == 0), 20
    )
    actual = collect_sorted_results(
        jobs.embedding_neighbours(spark, get_sample_folder("sf0.001"))
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert compute_recall(actual, expected) >= 0.95
