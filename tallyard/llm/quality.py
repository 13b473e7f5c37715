"""Document quality scoring with a Bradley-Terry ranking model.

A text's *strength* is linear in its features, and the probability that one text is preferred to another is the
logistic function of their difference in strength. The weights are learned from preference pairs. Pairs determine an
order but no intercept, so the threshold between kept and rejected documents is set at a quantile of the whole corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, exp, floor, lit

from tallyard.llm.arrays import from_list_array, lengths_to_offsets, to_list_array
from tallyard.llm.execution import map_column
from tallyard.llm.sampling import bounded_sample, filter_by_sample_keys
from tallyard.llm.text_features import FEATURES, text_features
from tallyard.llm.texts import sanitize_text
from tallyard.operators.joins import semi_join, skew_join
from tallyard.sources.scratch import materialize

PASS_SCORE = 0.3

_RIDGE, _NEWTON_STEPS = 0.001, 25
# Bin width and maximum absolute strength. Clipping and binning keep the quantiles exact and the histogram small.
_STEP, _STRONGEST = 1 / 256, 64


@dataclass(frozen=True)
class Ranker:
    """The weight of each feature and its range in the training data. Feature values are clipped to that range."""

    weights: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    def strength(self, text: Column | str = "text") -> Column:
        """Return the strength of each row, computed from its full text alone. A null text is treated as empty."""
        return map_column(sanitize_text(text), self._strengths, "double")

    def _strengths(self, texts: pa.Array) -> pa.Array:
        centred = (
            text_features(texts).clip(self.lowest, self.highest)
            - (self.lowest + self.highest) / 2
        )
        return pa.array(
            (centred * self.weights).sum(axis=1).clip(-_STRONGEST, _STRONGEST)
        )


def build_preference_pairs(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    pairs_per_doc: int = 5,
) -> DataFrame:
    """Build ``winner`` and ``loser`` pairs that prefer documents with ``quality`` 1 to those with quality 0.

    At most ``max_labelled`` documents are sampled, and each appears in at least ``pairs_per_doc`` random pairs.
    Labels that are null, conflict with each other or match no document are ignored.
    """
    sample = bounded_sample(
        materialize(semi_join(_get_consistent_labels(labels), docs, "doc_id")),
        max_labelled,
        strata="quality",
    )
    positive_ids, negative_ids = (
        sample["doc_id"].filter(sample["quality"].to_numpy() == quality)
        for quality in (1, 0)
    )
    rng = np.random.default_rng(0)
    num_pairs = (
        pairs_per_doc * max(len(positive_ids), len(negative_ids))
        if len(positive_ids) and len(negative_ids)
        else 0
    )
    winners, losers = (
        ids.take(rng.permutation(num_pairs) % max(len(ids), 1))
        for ids in (positive_ids, negative_ids)
    )
    return docs.sparkSession.createDataFrame(
        pa.table({"winner": winners, "loser": losers})
    )


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = 100_000
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` pairs of ``winner`` and ``loser``, which reference ``doc_id``.

    Features are computed on the executors and collected only for the sampled pairs. Pairs with an unknown or null id
    are ignored, and the features of rows that share an id are averaged. With no valid pairs, all texts tie.
    """
    pairs = bounded_sample(preferences.select("winner", "loser").dropna(), max_pairs)
    sampled_docs = filter_by_sample_keys(
        docs, pa.table({"doc_id": np.union1d(pairs["winner"], pairs["loser"])})
    )
    doc_features = sampled_docs.select(
        "doc_id",
        map_column(sanitize_text(), _feature_lists, "array<double>").alias("features"),
    )
    mean_features = array(*(avg(col("features")[i]) for i in range(len(FEATURES))))
    doc_features = (
        doc_features.groupBy("doc_id")
        .agg(mean_features.alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )

    ids = doc_features["doc_id"].to_numpy()
    features = from_list_array(doc_features["features"])[0].reshape(-1, len(FEATURES))
    is_valid_pair = np.isin(pairs["winner"], ids) & np.isin(pairs["loser"], ids)
    if not is_valid_pair.any():
        return Ranker(*np.zeros((3, len(FEATURES))))
    winners, losers = (
        features[np.searchsorted(ids, column.to_numpy()[is_valid_pair])]
        for column in pairs.columns
    )
    # Floor the standard deviation so that scaling does not amplify features that are nearly constant in the sample.
    scale = np.maximum(features.std(axis=0), 0.1)
    return Ranker(
        _minimise_pairwise_loss((winners - losers) / scale) / scale,
        features.min(axis=0),
        features.max(axis=0),
    )


def score_documents(
    docs: DataFrame, ranker: Ranker, cut: float | DataFrame
) -> DataFrame:
    """Return ``doc_id``, ``strength``, a ``score`` between 0 and 1, and a ``kept`` flag for each row of ``docs``.

    ``cut`` is the fraction of the corpus to reject, or labels from which to choose it; see :func:`quantile_threshold`.
    The score increases with the strength and equals ``PASS_SCORE`` at the threshold. Other columns are ignored.
    """
    strengths = materialize(docs.select("doc_id", ranker.strength().alias("strength")))
    scored = strengths.withColumn(
        "score", _strength_to_score(col("strength"), quantile_threshold(strengths, cut))
    )
    return scored.withColumn("kept", col("score") >= PASS_SCORE)


def drop_low_quality(
    docs: DataFrame, ranker: Ranker, cut: float | DataFrame
) -> DataFrame:
    """Return the rows that :func:`score_documents` keeps, with all columns. Texts are read twice but never shuffled."""
    threshold = quantile_threshold(
        docs.select("doc_id", ranker.strength().alias("strength")), cut
    )
    return docs.filter(_strength_to_score(ranker.strength(), threshold) >= PASS_SCORE)


def quantile_threshold(strengths: DataFrame, cut: float | DataFrame) -> float:
    """Return the strength threshold at a quantile of all rows. Tied rows always fall on the same side of it.

    If ``cut`` is a fraction, at most that fraction of rows falls below the threshold. If it is a DataFrame of labels,
    the threshold minimises the misclassification cost: ``1 - PASS_SCORE`` for rejecting a good document and
    ``PASS_SCORE`` for keeping a bad one. If several thresholds tie, the one nearest their midpoint is used. Unless
    the labels include both classes, no row falls below the threshold.
    """
    has_labels = isinstance(cut, DataFrame)
    rows = (
        skew_join(strengths, _get_consistent_labels(cut), "doc_id", "left")
        if has_labels
        else strengths
    )
    quality = col("quality") if has_labels else lit(None)
    histogram = rows.groupBy(floor(col("strength") / _STEP))
    histogram = histogram.agg(
        count("*"), count_if(quality == 1), count_if(quality == 0)
    )
    bins, doc_counts, positives, negatives = np.array(
        sorted(histogram.collect()) or [(0, 0, 0, 0)]
    ).T
    # Candidate thresholds lie midway between consecutive non-empty bins, plus one beyond each end.
    candidates = (
        np.concatenate(
            [[bins[0] - 0.5], (bins[:-1] + 1 + bins[1:]) / 2, [bins[-1] + 1.5]]
        )
        * _STEP
    )
    if not has_labels:
        return float(
            candidates[lengths_to_offsets(doc_counts) <= cut * doc_counts.sum()][-1]
        )
    if not (positives.any() and negatives.any()):
        return float(candidates[0])
    costs = (1 - PASS_SCORE) * lengths_to_offsets(positives) + PASS_SCORE * (
        negatives.sum() - lengths_to_offsets(negatives)
    )
    best = candidates[np.isclose(costs, costs.min(), rtol=0, atol=1e-3)]
    return float(best[np.abs(best - (best[0] + best[-1]) / 2).argmin()])


def _strength_to_score(strength: Column, threshold: float) -> Column:
    return 1 / (1 + exp(threshold - strength - math.log(PASS_SCORE / (1 - PASS_SCORE))))


def _get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one ``quality`` label of 0 or 1 per document, dropping documents with conflicting labels."""
    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    return mean_labels.filter(col("quality").isin(0, 1))


def _feature_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        text_features(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
    )


def _minimise_pairwise_loss(differences: np.ndarray) -> np.ndarray:
    """Return the weights that minimise L2-regularised logistic loss on winner-minus-loser features (Newton's method)."""
    weights = np.zeros(differences.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_prob = 0.5 - 0.5 * np.tanh(differences @ weights / 2)
        gradient = _RIDGE * weights - error_prob @ differences / len(differences)
        hessian = (
            (differences.T * (error_prob * (1 - error_prob)))
            @ differences
            / len(differences)
        )
        weights -= np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient)
    return weights
