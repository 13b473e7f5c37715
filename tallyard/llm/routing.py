"""Learned vector space partitioning (Dong et al., "Learning space partitions for nearest neighbor search", 2020).

The k-NN graph of a sample is split into balanced partitions with a small edge cut. A small classifier then learns to
predict which partitions contain a vector's neighbours, which extends the partitioning to the whole space.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyard.llm.arrays import softmax

_GRAPH_NEIGHBOURS, _GRAPH_BLOCK = 15, 512
_SMOOTHING_PASSES, _SWAP_PASSES = 10, 20
_BATCH, _STEPS, _LEARNING_RATE = 1024, 300, 0.05


@dataclass(frozen=True)
class Router:
    """A linear softmax classifier with one class per partition."""

    weights: np.ndarray
    biases: np.ndarray

    @property
    def partitions(self) -> int:
        return len(self.biases)

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        return np.argsort(
            -(_normalize_vectors(vectors) @ self.weights + self.biases),
            axis=1,
            kind="stable",
        )


def fit_router(sample: np.ndarray, num_partitions: int, seed: int = 0) -> Router:
    """Learn ``num_partitions`` partitions from a sample of non-zero vectors, using inner product similarity."""
    rng = np.random.default_rng(seed)
    neighbours = _build_knn_graph(sample)
    assignments = partition_graph(neighbours, num_partitions, rng)
    # Use soft labels: the distribution of a vector and its neighbours over the partitions tells a query where to probe.
    targets = np.zeros((len(sample), num_partitions), np.float32)
    np.add.at(
        targets,
        (
            np.arange(len(sample))[:, None],
            np.column_stack([assignments, assignments[neighbours]]),
        ),
        1,
    )
    return _train_router(
        _normalize_vectors(sample), targets / targets.sum(axis=1, keepdims=True), rng
    )


def partition_graph(
    neighbours: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each graph node to a partition by recursive bisection. Partition sizes are equal up to rounding."""
    assignments = np.zeros(len(neighbours), np.int64)
    edges = np.stack(
        [np.repeat(np.arange(len(neighbours)), neighbours.shape[1]), neighbours.ravel()]
    )
    pending = [
        (np.arange(len(neighbours)), np.hstack([edges, edges[::-1]]), num_partitions)
    ]
    while pending:
        nodes, edges, num_partitions = pending.pop()
        if num_partitions == 1 or not len(nodes):
            continue
        left_partitions = num_partitions // 2
        is_left = _bisect(
            edges, len(nodes), len(nodes) * left_partitions // num_partitions, rng
        )
        assignments[nodes[~is_left]] += left_partitions
        for side_mask, side_partitions in (
            (is_left, left_partitions),
            (~is_left, num_partitions - left_partitions),
        ):
            local_ids = np.cumsum(side_mask) - 1
            pending.append(
                (
                    nodes[side_mask],
                    local_ids[edges[:, side_mask[edges].all(axis=0)]],
                    side_partitions,
                )
            )
    return assignments


def _bisect(
    edges: np.ndarray, num_nodes: int, left_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a mask of ``left_size`` nodes with few edges to the rest, using a spectral cut refined by pair swaps."""
    sources, targets = edges
    degrees = np.maximum(np.bincount(sources, minlength=num_nodes), 1)
    spectral_coords = rng.normal(size=num_nodes)
    for _ in range(_SMOOTHING_PASSES):
        spectral_coords += (
            np.bincount(sources, spectral_coords[targets], num_nodes) / degrees
        )
    is_left = np.argsort(np.argsort(spectral_coords)) < left_size
    for _ in range(_SWAP_PASSES):
        gains = np.bincount(
            sources, np.where(is_left[sources] == is_left[targets], -1, 1), num_nodes
        )
        # Consider a random half of the nodes. If all moved at once, neighbours would oscillate between the sides.
        candidates = np.flatnonzero(rng.random(num_nodes) < 0.5)
        candidates = candidates[np.argsort(-gains[candidates], kind="stable")]
        to_right = candidates[is_left[candidates]]
        to_left = candidates[~is_left[candidates]]
        to_right, to_left = to_right[: len(to_left)], to_left[: len(to_right)]
        should_swap = gains[to_right] + gains[to_left] > 0
        is_left[to_right[should_swap]], is_left[to_left[should_swap]] = False, True
    return is_left


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale the vectors to unit length. A query's norm does not affect which rows are nearest to it."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _build_knn_graph(sample: np.ndarray) -> np.ndarray:
    k = min(_GRAPH_NEIGHBOURS, len(sample) - 1)
    blocks = []
    sample = (sample / np.abs(sample).max()).astype(np.float32)
    for start in range(0, len(sample), _GRAPH_BLOCK):
        distances = -sample[start : start + _GRAPH_BLOCK] @ sample.T
        np.fill_diagonal(distances[:, start:], np.inf)
        blocks.append(np.argpartition(distances, k, axis=1)[:, :k].copy())
    return np.concatenate(blocks)


def _train_router(
    unit_vectors: np.ndarray, targets: np.ndarray, rng: np.random.Generator
) -> Router:
    """Minimise cross-entropy with Adam. Inputs are centred and scaled because embeddings are often anisotropic."""
    centroid = unit_vectors.mean(axis=0)
    scale = max(np.linalg.norm(unit_vectors - centroid, axis=1).mean(), 1e-3)
    inputs = np.column_stack(
        [(unit_vectors - centroid) / scale, np.full(len(unit_vectors), 0.1, np.float32)]
    )
    weights, first_moment, second_moment = np.zeros(
        (3, inputs.shape[1], targets.shape[1]), np.float32
    )
    for step in range(1, _STEPS + 1):
        batch = rng.integers(len(inputs), size=_BATCH)
        gradient = (
            inputs[batch].T
            @ (softmax(inputs[batch] @ weights) - targets[batch])
            / _BATCH
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    coefficients = weights[:-1] / scale
    return Router(coefficients, inputs[0, -1] * weights[-1] - centroid @ coefficients)
