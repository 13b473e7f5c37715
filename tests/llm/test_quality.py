"""Tests for the pairwise ranker on held-out labels and hand-written preferences. The low-quality texts are synthetic."""

from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from tallyard.llm import jobs
from tallyard.llm.quality import (
    PASS_SCORE,
    _minimise_pairwise_loss,
    drop_low_quality,
    fit_ranker,
    build_preference_pairs,
    quantile_threshold,
    score_documents,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, get_sample_folder

HIGH_QUALITY_ROWS = [
    (doc_id, generate_text(doc_id, 20 + doc_id % 70)) for doc_id in range(100, 140)
]
LOW_QUALITY_ROWS = [
    (doc_id, generate_text(doc_id, 20 + doc_id % 70, ["BUY!!", "NOW$$$", "|"]))
    for doc_id in range(200, 215)
]
LABELS_SCHEMA = "doc_id long, quality int"


def test_minimising_pairwise_loss_recovers_true_weights():
    rng = np.random.default_rng(0)
    weights = np.array([1.0, -0.5, 0.0])
    feature_diffs = rng.normal(size=(40_000, 3))
    first_wins = rng.random(40_000) < 1 / (1 + np.exp(-feature_diffs @ weights))
    assert _minimise_pairwise_loss(
        feature_diffs * np.where(first_wins, 1, -1)[:, None]
    ) == pytest.approx(weights, abs=0.06)


def test_ranking_depends_only_on_preference_pairs(spark):
    docs = documents(spark, HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS)
    pairs = [(200 + i, 100 + i) for i in range(8)] + [(None, 100), (200, 999)]
    ranker = fit_ranker(docs, spark.createDataFrame(pairs, "winner long, loser long"))
    assert to_multiset(
        drop_low_quality(
            docs,
            ranker,
            cut=len(HIGH_QUALITY_ROWS) / len(HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS),
        )
    ) == to_multiset(documents(spark, LOW_QUALITY_ROWS))


@pytest.mark.parametrize(
    ("share", "below"), [(0, 0), (0.1, 1), (0.3, 2), (0.5, 2), (0.6, 6), (1, 10)]
)
def test_quantile_threshold_does_not_split_ties(spark, share, below):
    strengths = [-9.0, 0.0, 1.0, 1.0, 1.0, 1.0, 1.01, 3.0, 4.0, 5.0]
    threshold = quantile_threshold(
        spark.createDataFrame(enumerate(strengths), "doc_id long, strength double"),
        share,
    )
    assert sum(strength < threshold for strength in strengths) == below


def test_edge_case_row_scores_depend_only_on_text(spark):
    rows = [
        *HIGH_QUALITY_ROWS,
        *LOW_QUALITY_ROWS,
        *make_edge_case_rows(),
        HIGH_QUALITY_ROWS[0],
        (300, HIGH_QUALITY_ROWS[0][1]),
    ]
    valid_labels = [(doc_id, 1) for doc_id, _ in HIGH_QUALITY_ROWS[:20]] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_ROWS[:8]
    ]
    unusable_labels = [
        (None, 0),
        (130, None),
        (131, 7),
        (999, 0),
        (132, 0),
        (132, 1),
        valid_labels[0],
    ]
    docs = documents(spark, rows)
    labels = documents(spark, valid_labels + unusable_labels, LABELS_SCHEMA)
    scored_rows = score_documents(
        docs, fit_ranker(docs, build_preference_pairs(docs, labels)), labels
    ).collect()

    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        0 <= row.score <= 1 and row.kept == (row.score >= PASS_SCORE)
        for row in scored_rows
    )
    by_id = {row.doc_id: row for row in scored_rows}
    assert all(by_id[doc_id].kept for doc_id, _ in HIGH_QUALITY_ROWS) and not any(
        by_id[doc_id].kept for doc_id, _ in LOW_QUALITY_ROWS
    )
    assert by_id[300].score == by_id[100].score and by_id[-2].score == by_id[-1].score


@pytest.mark.parametrize(
    ("rows", "labelled"),
    [
        ([], []),
        ([], [(1, 0)]),
        (HIGH_QUALITY_ROWS, [(100, 1)]),
        (LOW_QUALITY_ROWS, [(200, 0)]),
    ],
)
def test_keeps_all_documents_without_preference_pairs(spark, rows, labelled):
    docs = documents(spark, rows)
    labels = documents(spark, labelled, LABELS_SCHEMA)
    assert drop_low_quality(
        docs, fit_ranker(docs, build_preference_pairs(docs, labels)), labels
    ).count() == len(rows)


def test_quality_job_has_high_recall_on_held_out_labels(spark):
    labels = dict(read_sample_rows("labels", "doc_id", "quality", scale="sf0.01"))
    held_out = (
        jobs.quality_scores(spark, get_sample_folder("sf0.01"))
        .filter("held_out")
        .collect()
    )
    for quality in (0, 1):
        assert (
            fmean(
                row.predicted == quality
                for row in held_out
                if labels.get(row.doc_id) == quality
            )
            >= 0.9
        )
