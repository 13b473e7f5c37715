"""Compare the distributed suffix tree with a dictionary-based reference implementation."""

import math
from collections import Counter, defaultdict

import pytest

from tallyard.llm import jobs, key_filter, suffix_tree
from tallyard.llm.jobs_sql import UNIGRAM_SCORES_SQL
from tallyard.llm.suffix_tree import GrowthConfig, fit_suffix_tree
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, run_sql
from tests.support import get_sample_folder, measure_shuffle_bytes

GROWTH_CONFIG = GrowthConfig(max_depth=3, min_count=5)
WORDS = list("abcdefgh")
TRAINING_TEXTS = [
    f"{generate_text(n, 9, WORDS)} {'Red big fish' if n % 2 else 'old big tree'} rare{n % 50}"
    for n in range(80)
]


def get_symbol_contexts(text):
    """Return a (preceding symbols, symbol) pair for each symbol in the text, including the end marker."""
    symbols = (
        ["start"] * GROWTH_CONFIG.max_depth
        + (text or "").encode().lower().split()
        + ["end"]
    )
    return [
        (tuple(symbols[i - GROWTH_CONFIG.max_depth : i]), symbols[i])
        for i in range(GROWTH_CONFIG.max_depth, len(symbols))
    ]


class ReferenceSuffixTree:
    def __init__(self, texts, least=GROWTH_CONFIG.min_count):
        self.counts = defaultdict(Counter)
        for history, symbol in (
            pair for text in texts for pair in get_symbol_contexts(text)
        ):
            for start in range(len(history) + 1):
                self.counts[history[start:]][symbol] += 1
        frequent = [
            context
            for context, next_counts in self.counts.items()
            if context and next_counts.total() >= least
        ]
        informative = [
            context
            for context in frequent
            if self.divergence(context) >= GROWTH_CONFIG.min_divergence
        ]
        self.contexts = {
            context[start:] for context in informative for start in range(len(context))
        }
        self.refused = set(frequent) - self.contexts

    def probability(self, context, symbol, next_counts=None):
        next_counts = next_counts or self.counts[context]
        if not context:
            return (next_counts[symbol] + 0.1) / (
                next_counts.total() + 0.1 * (len(next_counts) + 1)
            )
        return (
            max(next_counts[symbol] - 1, 0)
            + len(next_counts) * self.probability(context[1:], symbol)
        ) / next_counts.total()

    def divergence(self, context):
        next_counts = self.counts[context]
        leave_one_out = {
            symbol: self.probability(context, symbol, next_counts - Counter([symbol]))
            for symbol in next_counts
        }
        log_ratios = (
            math.log10(leave_one_out[symbol] / self.probability(context[1:], symbol))
            for symbol in next_counts.elements()
        )
        return sum(log_ratios) / next_counts.total()

    def state(self, history):
        return (
            history
            if not history or history in self.contexts
            else self.state(history[1:])
        )

    def scores(self, text):
        return (
            len(get_symbol_contexts(text)),
            sum(self.counts[()][symbol] > 0 for _, symbol in get_symbol_contexts(text)),
            round(
                sum(
                    math.log10(self.probability((), symbol))
                    for _, symbol in get_symbol_contexts(text)
                ),
                4,
            ),
            round(
                sum(
                    math.log10(self.probability(self.state(history), symbol))
                    for history, symbol in get_symbol_contexts(text)
                ),
                4,
            ),
        )


def collect_rounded_scores(scores_df):
    return Counter(
        (*row[:3], round(row.base_score, 4), round(row.score, 4))
        for row in scores_df.collect()
    )


@pytest.fixture(scope="module")
def trees(spark):
    texts = [*TRAINING_TEXTS, None, "", TRAINING_TEXTS[0]]
    return fit_suffix_tree(
        documents(spark, enumerate(texts)), GROWTH_CONFIG
    ), ReferenceSuffixTree(texts)


def test_retains_only_informative_contexts(trees):
    tree, reference = trees
    assert (b"red", b"big") in reference.contexts and (
        b"a",
        b"red",
        b"big",
    ) in reference.refused
    assert tree.contexts.count() == len(reference.contexts)


@pytest.mark.parametrize("local_entries", [1, 50, 10**6])
def test_scores_are_independent_of_broadcast_size(spark, trees, local_entries):
    tree, reference = trees
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [*TRAINING_TEXTS[:9], "a red big tree fish old unheard big tree"], start=100
        ),
    ]
    expected = Counter((doc_id, *reference.scores(text)) for doc_id, text in rows)
    assert (
        collect_rounded_scores(tree.score(documents(spark, rows), local_entries))
        == expected
    )


def test_retains_rare_informative_context_in_large_corpus(spark):
    texts = [*["x " * 500] * 80, *["pale blue dot", "deep blue sea"] * 3]
    tree = fit_suffix_tree(documents(spark, enumerate(texts)))
    reference = ReferenceSuffixTree(texts, least=2)
    assert (b"pale", b"blue") in reference.contexts
    rows = list(enumerate(["pale blue dot", "pale blue sea", "x deep blue sea"]))
    assert collect_rounded_scores(tree.score(documents(spark, rows))) == Counter(
        (doc_id, *reference.scores(text)) for doc_id, text in rows
    )
    assert tree.contexts.count() == len(reference.contexts)


def test_small_shards_and_saturated_key_filter_do_not_change_results(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "_HOT_SHARE", 0.5)
    monkeypatch.setattr(suffix_tree, "_SYMBOLS_PER_SHARD", 70)
    monkeypatch.setattr(key_filter, "_MAX_CELLS", 2)
    rows = list(
        enumerate([*TRAINING_TEXTS, "a red big tree fish old unheard big tree"])
    )
    tree = fit_suffix_tree(documents(spark, rows[:-1]))
    reference = ReferenceSuffixTree(TRAINING_TEXTS, least=2)
    assert tree.contexts.count() == len(reference.contexts)
    assert collect_rounded_scores(tree.score(documents(spark, rows), 50)) == Counter(
        (doc_id, *reference.scores(text)) for doc_id, text in rows
    )


def test_multi_pass_fitting_and_scoring_match_single_pass(spark, trees, monkeypatch):
    monkeypatch.setattr(suffix_tree, "_HOT_SHARE", 0.1)
    monkeypatch.setattr(suffix_tree, "_SYMBOLS_PER_FITTING_PASS", 1)
    monkeypatch.setattr(suffix_tree, "_BYTES_PER_SCORING_PASS", 1)
    (single_pass_tree, reference), rows = trees, list(
        enumerate([*TRAINING_TEXTS, None, "", TRAINING_TEXTS[0]])
    )
    tree = fit_suffix_tree(documents(spark, rows), GROWTH_CONFIG)
    lifts, expected = (
        {row[:3]: row.lift for row in model.entries.collect()}
        for model in (tree, single_pass_tree)
    )
    assert lifts == pytest.approx(expected)
    rows += make_edge_case_rows()
    assert collect_rounded_scores(tree.score(documents(spark, rows), 20)) == Counter(
        (doc_id, *reference.scores(text)) for doc_id, text in rows
    )


def test_shuffle_bytes_per_word_stay_bounded_with_saturated_key_filter(
    spark, trees, monkeypatch
):
    monkeypatch.setattr(key_filter, "_MAX_CELLS", 1)
    vocabulary = [*WORDS, *(f"rare{n}" for n in range(50))]
    num_docs = 200
    words_per_doc = 500
    docs = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, words_per_doc, vocabulary))
            for doc_id in range(num_docs)
        ],
    )
    peak_bytes, _ = measure_shuffle_bytes(
        spark, lambda: trees[0].score(docs, local_entries=1).collect()
    )
    assert peak_bytes < 25 * num_docs * words_per_doc


def test_probabilities_sum_to_one_for_every_context(trees):
    _, reference = trees
    symbols = [*reference.counts[()], "any unknown word"]
    for context in [(), *reference.contexts]:
        assert sum(
            reference.probability(context, symbol) for symbol in symbols
        ) == pytest.approx(1)


def test_empty_tables(spark):
    tree = fit_suffix_tree(documents(spark, []))
    assert tree.train_tokens == 0 and tree.score(documents(spark, [])).collect() == []
    assert tree.score(documents(spark, [(1, "all unknown")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_job_baseline_matches_sql_and_model_beats_it_on_held_out_documents(spark):
    rows = sorted(
        jobs.language_model_scores(spark, get_sample_folder("sf0.001")).collect()
    )
    expected = sorted(run_sql(UNIGRAM_SCORES_SQL))
    assert [row[:5] for row in rows] == [row[:5] for row in expected]
    assert [row.base_score for row in rows] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.03 * sum(
        row.n_tokens for row in held_out
    )
