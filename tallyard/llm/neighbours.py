"""Approximate nearest neighbour search by maximum inner product, over learned partitions.

A router (:mod:`tallyard.llm.routing`) assigns every row to its most probable partition and routes each query to
several. Rows in those partitions are scored exactly, in tiles of bounded size, so a skewed partition needs more tasks
rather than more memory. The number of partitions to probe depends on the data and is measured against brute force.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tallyard.llm.arrays import from_list_array, to_list_array
from tallyard.llm.execution import ColumnBatch, map_column, map_groups, map_batches
from tallyard.llm.routing import Router, fit_router
from tallyard.llm.sampling import bounded_sample, filter_by_sample_keys
from tallyard.session import get_shuffle_partitions
from tallyard.sources.scratch import materialize, materialize_with_count, release

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double, partition long"
_MAX_SCORES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class PartitionIndex:
    """An index of all valid rows as ``vec_id``, ``vector`` and ``partition``, with the router that assigned them.

    Input rows and queries need ``vec_id`` and ``embedding``; other columns are ignored. A row or query is dropped if
    its id is null, or if its vector is null, zero, has a null or non-finite component, or differs from the most common
    row length. Duplicate ids keep the greatest vector. A query never matches the row with its own id.
    """

    router: Router
    rows: DataFrame
    dimensions: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        partitions: int | None = None,
        sample_rows: int = 16_384,
    ) -> PartitionIndex:
        """Fit the router on at most ``sample_rows`` rows, which are collected to the driver, and index all rows.

        The number of partitions defaults to the square root of the row count, capped at one per 16 sampled rows.
        """
        length_counts = (
            _filter_valid_embeddings(embeddings)
            .groupBy(F.size("vector").alias("length"))
            .count()
        )
        most_common = length_counts.orderBy(desc("count"), "length").first()
        dimensions = most_common["length"] if most_common else 1
        vectors, count = materialize_with_count(
            _prepare_vectors(embeddings, dimensions)
        )
        sample = (
            _sample_vectors(vectors, sample_rows)[1].reshape(-1, dimensions)
            if count
            else np.ones((1, dimensions))
        )
        router = fit_router(
            sample, partitions or max(1, min(math.isqrt(count), len(sample) // 16))
        )
        rows = materialize(
            vectors.withColumn("partition", _select_probe_partitions(router, 1)[0])
        )
        release(vectors)
        return cls(router, rows, dimensions)

    def recall_curve(
        self, queries: DataFrame, k: int, sample_queries: int = 500
    ) -> np.ndarray:
        """Return recall@k for 1, 2, ... probes, measured against a brute-force search over all rows.

        At most ``sample_queries`` queries are evaluated. If they have no neighbours, recall is 1 for every probe count.
        """
        ids, vectors = _sample_vectors(
            _prepare_vectors(queries, self.dimensions), sample_queries
        )
        vectors = vectors.reshape(-1, self.dimensions)
        broadcast_queries = queries.sparkSession.sparkContext.broadcast((ids, vectors))
        ground_truth = _top_k_per_query(
            map_batches(
                self.rows,
                lambda rows: _search_top_k(*broadcast_queries.value, rows, k),
                _NEIGHBOUR_SCHEMA,
            ),
            k,
        ).toArrow()
        if not len(ground_truth):
            return np.ones(self.router.partitions)
        partition_ranks = np.argsort(self.router.ranking(vectors), axis=1)
        probe_ranks = partition_ranks[
            np.searchsorted(ids, ground_truth["query_id"]),
            ground_truth["partition"].to_numpy(),
        ]
        return np.cumsum(
            np.bincount(probe_ranks, minlength=self.router.partitions)
        ) / len(probe_ranks)

    def search(
        self, queries: DataFrame, k: int, probes: int, tile_rows: int = 8192
    ) -> DataFrame:
        """Return the ``k`` nearest rows in each query's top ``probes`` partitions, probing more if they are too small.

        The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and the exact inner product ``score``. Ties are
        broken by the smaller ``vec_id``.
        """
        row_counts = _partition_sizes(self.rows, self.router)
        query_routes = _prepare_vectors(queries, self.dimensions).withColumn(
            "routes", _select_probe_partitions(self.router, probes, row_counts, k)
        )
        routed_queries = (
            materialize(query_routes)
            .withColumn("partition", explode("routes"))
            .drop("routes")
        )
        num_query_tiles, num_row_tiles = (
            _tile_count(counts, tile_rows)
            for counts in (_partition_sizes(routed_queries, self.router), row_counts)
        )

        def hash_to_tile(num_tiles: Column) -> Column:
            return pmod(xxhash64("vec_id"), num_tiles)

        def replicate_to_tiles(num_tiles: Column) -> Column:
            return explode(sequence(lit(0), num_tiles - 1))

        def rerank(tile: pa.Table) -> ColumnBatch:
            is_query = tile["is_query"].to_numpy()
            return _search_top_k(
                *_ids_and_vectors(tile.filter(is_query)), tile.filter(~is_query), k
            )

        routed_queries = routed_queries.withColumns(
            {
                "is_query": lit(True),
                "down": hash_to_tile(num_query_tiles),
                "across": replicate_to_tiles(num_row_tiles),
            }
        )
        index_rows = self.rows.withColumns(
            {
                "is_query": lit(False),
                "down": replicate_to_tiles(num_query_tiles),
                "across": hash_to_tile(num_row_tiles),
            }
        )
        tile_keys = ["partition", "down", "across"]
        # An explicit partition count stops Spark from coalescing tiles, which are small in bytes but compute-heavy.
        tiles = routed_queries.unionByName(index_rows).repartition(
            get_shuffle_partitions(queries.sparkSession), *tile_keys
        )
        return _top_k_per_query(
            map_groups(tiles, tile_keys, rerank, _NEIGHBOUR_SCHEMA), k
        ).select("query_id", "rank", "vec_id", "score")


def find_nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int, target_recall: float = 0.96
) -> DataFrame:
    """Index the embeddings and search with the fewest probes that reach ``target_recall``; see :class:`PartitionIndex`.

    The result also includes ``measured_recall`` and ``probed_share``, the fraction of partitions probed.
    """
    index = PartitionIndex.build(embeddings)
    curve = index.recall_curve(queries, k)
    probes = min(int(np.searchsorted(curve, target_recall)) + 1, len(curve))
    metrics = {
        "measured_recall": lit(float(curve[probes - 1])),
        "probed_share": lit(probes / len(curve)),
    }
    return index.search(queries, k, probes).withColumns(metrics)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    rows = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, so it fails the comparison too.
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return rows.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )


def _prepare_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = _filter_valid_embeddings(embeddings).filter(
        F.size("vector") == dimensions
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _sample_vectors(vectors: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vectors of a deterministic sample, sorted by id."""
    sample = filter_by_sample_keys(
        vectors, bounded_sample(vectors.select("vec_id"), size)
    )
    return _ids_and_vectors(sample.toArrow().sort_by("vec_id"))


def _ids_and_vectors(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return rows["vec_id"].to_numpy(), _to_matrix(rows["vector"])


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_list_array(vectors)[0].reshape(len(vectors), -1 if len(vectors) else 0)


def _select_probe_partitions(
    router: Router, probes: int, row_counts: np.ndarray | None = None, k: int = 0
) -> Column:
    """Select each vector's top ``probes`` partitions. Given ``row_counts``, add more until they exceed ``k`` rows."""

    def route(vectors: pa.Array) -> pa.Array:
        ranking = router.ranking(_to_matrix(vectors))
        is_probed = np.broadcast_to(
            np.arange(router.partitions) < probes, ranking.shape
        )
        if row_counts is not None:
            is_probed = is_probed | (
                np.cumsum(row_counts[ranking], axis=1) - row_counts[ranking] <= k
            )
        return to_list_array(
            ranking[is_probed], np.append(0, np.cumsum(is_probed.sum(axis=1)))
        )

    return map_column(col("vector"), route, "array<long>")


def _partition_sizes(rows: DataFrame, router: Router) -> np.ndarray:
    sizes = dict(rows.groupBy("partition").count().collect())
    return np.array([sizes.get(partition, 0) for partition in range(router.partitions)])


def _tile_count(sizes: np.ndarray, tile_rows: int) -> Column:
    """Return the number of tiles that each row's partition is split into."""
    return lit([max(1, math.ceil(size / tile_rows)) for size in sizes])[
        col("partition")
    ].cast("long")


def _search_top_k(
    query_ids: np.ndarray, queries: np.ndarray, rows: pa.Table | pa.RecordBatch, k: int
) -> ColumnBatch:
    """Return each query's exact ``k`` nearest neighbours among ``rows``."""
    ids, vectors = _ids_and_vectors(rows)
    query_indices = [np.zeros(0, np.int64)]
    row_indices = [np.zeros(0, np.int64)]
    scores = [np.zeros(0)]
    batch_size = max(1, _MAX_SCORES_PER_BATCH // max(len(ids), 1))
    for start in range(0, len(query_ids) if len(ids) else 0, batch_size):
        batch = queries[start : start + batch_size]
        approx_scores = np.where(
            query_ids[start : start + batch_size, None] == ids,
            -np.inf,
            batch @ vectors.T,
        )
        # Matrix multiplication may round identical rows differently, so it only selects candidates, with a margin.
        # Candidates are rescored by summing in component order, which gives identical rows equal scores in every task.
        margin = 1e-9 * np.abs(batch).sum(axis=1) * np.abs(vectors).max()
        kth = max(len(ids) - k, 0)
        cutoff = np.partition(approx_scores, kth, axis=1)[:, kth] - margin
        query_idx, row_idx = np.nonzero(
            (approx_scores >= cutoff[:, None]) & (approx_scores > -np.inf)
        )
        score = sum(
            batch[query_idx, component] * vectors[row_idx, component]
            for component in range(batch.shape[1])
        )
        order = np.lexsort((ids[row_idx], -score, query_idx))
        order = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        query_indices.append(start + query_idx[order])
        row_indices.append(row_idx[order])
        scores.append(score[order])
    row_indices = np.concatenate(row_indices)
    return (
        query_ids[np.concatenate(query_indices)],
        ids[row_indices],
        np.concatenate(scores),
        rows["partition"].to_numpy()[row_indices],
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` candidates per query. Spark applies the limit in each task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)
