"""Test the language classifier's accuracy on held-out documents and its rejection rules."""

from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm import jobs
from tallyard.llm.language import TrainingConfig, _sample_documents, fit_language_model
from tallyard.llm.tables import read_table
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import get_sample_folder

WORDS_BY_LANGUAGE = {
    "en": "the quick brown fox jumps over lazy dogs while they watch".split(),
    "fi": "nopea ruskea kettu hyppää laiskan koiran yli kun he katsovat".split(),
    "ru": "быстрая бурая лиса прыгает через ленивую собаку пока они смотрят".split(),
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"
FAST_TRAINING_CONFIG = TrainingConfig(steps=60)


@pytest.fixture(scope="module")
def training(spark):
    languages = ["en"] * 60 + ["fi"] * 20 + ["ru"]
    rows = [
        (i, generate_text(i, 30, WORDS_BY_LANGUAGE[lang]), lang)
        for i, lang in enumerate(languages)
    ]
    edge_case_rows = [
        (None, None, "xx"),
        (None, "", "xx"),
        (None, "12 + 3", "xx"),
        (1, "no label", None),
        rows[0],
    ]
    return documents(spark, rows + edge_case_rows, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, FAST_TRAINING_CONFIG)


def identify_languages(spark, model, rows):
    return (
        documents(spark, rows)
        .select("doc_id", "text", model.identify().alias("found"))
        .collect()
    )


def test_prediction_uses_full_text_and_rejects_unknown_scripts(spark, model):
    mostly_finnish = f"{generate_text(0, 3000, WORDS_BY_LANGUAGE['en'])} {generate_text(0, 30_000, WORDS_BY_LANGUAGE['fi'])}"
    texts = [
        "THE LAZY FOX!",
        "Лиса, 42 собаку",
        mostly_finnish,
        "γρήγορη καφέ αλεπού",
        "漢字かな",
    ]
    predictions = [
        row.found for row in sorted(identify_languages(spark, model, enumerate(texts)))
    ]
    assert [(pred.lang, pred.rejected) for pred in predictions[:3]] == [
        ("en", False),
        ("ru", False),
        ("fi", False),
    ]
    assert all(
        pred.rejected and pred.lang in WORDS_BY_LANGUAGE for pred in predictions[3:]
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_rows(), (70, "123 ?! ½ 😀 ́")]
    result = identify_languages(spark, model, rows)
    assert Counter(row[:2] for row in result) == Counter(rows)
    for _, text, pred in result:
        if any(map(str.isalpha, text or "")):
            assert pred.lang in WORDS_BY_LANGUAGE and 0 < pred.score <= 1
        else:
            assert pred == ("und", 0, 0, True)


def test_model_is_independent_of_row_order_and_partitioning(training, model):
    refitted = fit_language_model(
        training.repartition(5).sortWithinPartitions("text"), FAST_TRAINING_CONFIG
    )
    assert (
        np.array_equal(refitted.embeddings, model.embeddings)
        and refitted.sharpness == model.sharpness
    )


def test_sampling_respects_limits_and_keeps_rare_languages(training):
    valid_docs = training.filter("lang <> 'xx'")
    lang_counts = Counter(
        _sample_documents(valid_docs, TrainingConfig(max_documents=31))[
            "lang"
        ].to_pylist()
    )
    assert (
        lang_counts.total() == 31
        and lang_counts["ru"] == 1
        and 11 <= lang_counts["fi"] <= 19
    )
    assert (
        0
        < len(
            "".join(
                _sample_documents(valid_docs, TrainingConfig(max_bytes=900))[
                    "text"
                ].to_pylist()
            ).encode()
        )
        <= 900
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0, 0, True)), ([(1, "word", "en")], ("en", 1, 1, False))],
)
def test_handles_empty_or_single_row_training_set(spark, rows, expected):
    model = fit_language_model(
        documents(spark, rows, LABELLED_SCHEMA), FAST_TRAINING_CONFIG
    )
    assert identify_languages(spark, model, [(1, "word")])[0].found == expected
    assert identify_languages(spark, model, []) == []


def test_scores_are_calibrated_on_held_out_single_words(spark):
    model = fit_language_model(
        read_table(spark, get_sample_folder("sf0.01"), "documents").filter(
            "doc_id % 2 = 0"
        )
    )
    held_out = [
        row
        for row in read_sample_rows(
            "documents", "doc_id", "text", "lang", scale="sf0.01"
        )
        if row[0] % 2
    ]
    words = [
        (word, lang)
        for _, text, lang in held_out
        for word in text.split()[-8:]
        if word.isalpha()
    ]
    predictions = model._predict(pa.array([word for word, _ in words])).to_pylist()
    correct = [pred["lang"] == lang for pred, (_, lang) in zip(predictions, words)]
    assert fmean(pred["score"] for pred in predictions) == pytest.approx(
        fmean(correct), abs=0.03
    )
    assert fmean(
        is_correct
        for is_correct, pred in zip(correct, predictions)
        if not pred["rejected"]
    ) > fmean(correct)


def test_job_correctly_classifies_and_accepts_held_out_documents(spark):
    languages = dict(read_sample_rows("documents", "doc_id", "lang", scale="sf0.01"))
    held_out = (
        jobs.document_languages(spark, get_sample_folder("sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert (
        fmean(
            row.lang_pred == languages[row.doc_id] and not row.rejected
            for row in held_out
        )
        >= 0.99
    )
