"""Language identification with averaged hashed subword embeddings and a linear softmax.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (2017). It is trained by stochastic
gradient descent on a bounded sample and then applied to the full text of every document. A holdout set is used to
calibrate its confidence and the two thresholds below which a text is rejected.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, replace
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, xxhash64

from tallyard.llm.arrays import (
    chain_hash,
    list_sums,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    softmax,
)
from tallyard.llm.execution import map_column
from tallyard.llm.sampling import bounded_sample, filter_by_sample_keys
from tallyard.llm.texts import DictionaryEncodedWords, sanitize_text
from tallyard.sources.scratch import materialize, release

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_WORD_BATCH_SIZE = 5000
_SPANS_PER_STEP = 64
_LONGEST_TRAINING_SPAN = 32
_LEARNING_RATE = 2.0
_CALIBRATION_SPANS = 4000
_LONGEST_CALIBRATION_SPAN = 128
_HELD_BACK_EVERY = 5
# Bounds on the calibrated score threshold: a score below the first is always ambiguous, one reaching the second never is.
_SCORE_LIMITS = 0.6, 0.9
_PREDICTION_SCHEMA = "lang string, score double, familiarity double, rejected boolean"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``max_documents`` and ``max_bytes`` bound the sample, which is collected to the driver.

    ``precision`` is the target fraction of accepted holdout documents that are classified correctly.
    """

    max_documents: int = 4000
    max_bytes: int = 16 << 20
    buckets: int = 1 << 18
    dimensions: int = 12
    steps: int = 600
    precision: float = 0.95
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. Its size depends on the number of buckets, dimensions and languages, not on the corpus size."""

    languages: list[str]
    embeddings: np.ndarray  # shape (dimensions, buckets)
    output: np.ndarray  # shape (dimensions, languages)
    seen: np.ndarray  # 1 for each bucket that occurs in the training texts
    sharpness: tuple[float, float] = (
        1.0,
        0.0,
    )  # a and b in the inverse temperature a * subword_count ** b
    min_score: float = 0.0
    min_familiarity: float = 0.0

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of the most likely ``lang``, its calibrated ``score``, ``familiarity`` and ``rejected``.

        ``familiarity`` is the fraction of the text's subwords seen in training. A text is rejected if it is ambiguous
        or in an unknown language. A text that is null or has no letters is ``und``, scores 0 and is rejected, as is
        every text if the model has no languages. Each row is classified independently, using its full text.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_column(
            sanitize_text(text),
            lambda texts: broadcast_model.value._predict(texts),
            _PREDICTION_SCHEMA,
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        words = DictionaryEncodedWords.of(texts)
        subword_counts, familiarity, logits = self._read(
            _SubwordBuckets.of(words, len(self.seen)), words.codes, words.offsets
        )
        is_classifiable = (subword_counts > 0) & bool(self.languages)
        probabilities = (
            self._probabilities(logits, subword_counts)
            if self.languages
            else np.zeros((len(texts), 1))
        )
        languages = pa.array([UNDETERMINED, *self.languages]).take(
            (probabilities.argmax(axis=1) + 1) * is_classifiable
        )
        score = probabilities.max(axis=1) * is_classifiable
        rejected = (
            ~is_classifiable
            | (score < self.min_score)
            | (familiarity < self.min_familiarity)
        )
        return pa.StructArray.from_arrays(
            [languages, score, familiarity, rejected],
            ["lang", "score", "familiarity", "rejected"],
        )

    def _read(
        self, subwords: _SubwordBuckets, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the forward pass and return the subword count, familiarity and logits of each word list."""
        counts = list_sums(np.diff(subwords.offsets)[codes], offsets)

        def mean_pool(bucket_values: np.ndarray) -> np.ndarray:
            word_sums = list_sums(
                bucket_values.take(subwords.buckets), subwords.offsets
            ).astype(np.float64)
            return list_sums(word_sums[codes], offsets) / np.maximum(counts, 1)

        return (
            counts,
            mean_pool(self.seen),
            np.column_stack([mean_pool(row) for row in self.embeddings]) @ self.output,
        )

    def _probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        factor, power = self.sharpness
        return softmax(
            logits * (factor * np.maximum(subword_counts, 1) ** power)[:, None]
        )


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using a sample balanced by language so rare languages are represented.

    Rows with a null text or language, and texts without letters, are skipped. Duplicate rows count once, other
    columns are ignored, and the result depends on neither row order nor partitioning. If there are no usable rows,
    the model has no languages.
    """
    sample = _sample_documents(docs, config)
    words = DictionaryEncodedWords.of(sample["text"].combine_chunks())
    subwords = _SubwordBuckets.of(words, config.buckets)
    has_letter = np.diff(subwords.offsets)[words.codes] > 0
    words = replace(
        words,
        codes=words.codes[has_letter],
        offsets=lengths_to_offsets(has_letter)[words.offsets],
    )
    doc_indices = np.flatnonzero(np.diff(words.offsets))
    languages, labels = np.unique(
        sample["lang"].to_numpy()[doc_indices], return_inverse=True
    )

    rng = np.random.default_rng(config.seed)
    model = LanguageModel(
        languages.tolist(),
        embeddings=np.zeros((config.dimensions, config.buckets), np.float32),
        output=rng.normal(size=(config.dimensions, len(languages)))
        / np.sqrt(config.dimensions),
        seen=np.zeros(config.buckets, np.float32),
    )
    if not len(doc_indices):
        return model
    # The sample is sorted by language, so this holds out every nth document of each language, and never the first.
    is_holdout = (
        np.arange(len(labels)) - np.searchsorted(labels, labels)
    ) % _HELD_BACK_EVERY == _HELD_BACK_EVERY - 1
    _train_sgd(
        model,
        _TrainingExamples(
            words, subwords, doc_indices[~is_holdout], labels[~is_holdout], rng
        ),
        config.steps,
    )
    if not is_holdout.any():
        return model
    holdout = _TrainingExamples(
        words, subwords, doc_indices[is_holdout], labels[is_holdout], rng
    )
    return _calibrate(model, holdout, config.precision)


@dataclass(frozen=True)
class _SubwordBuckets:
    """The hash buckets of the character n-grams in each distinct word. Boundaries of letter runs are encoded as 0."""

    buckets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: DictionaryEncodedWords, bucket_count: int) -> _SubwordBuckets:
        starts = range(0, max(len(words.distinct), 1), _WORD_BATCH_SIZE)
        buckets, counts = zip(
            *(
                cls._hash(words.distinct[i : i + _WORD_BATCH_SIZE], bucket_count)
                for i in starts
            )
        )
        return cls(np.concatenate(buckets), lengths_to_offsets(np.concatenate(counts)))

    @staticmethod
    def _hash(words: pa.Array, bucket_count: int) -> tuple[np.ndarray, np.ndarray]:
        joined = (
            "\n".join(["", *words.to_numpy(zero_copy_only=False)]).lower()
            + " " * _MAX_SUBWORD_LENGTH
        )
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        is_letter = _letter_mask()[code_points]
        letters = code_points * is_letter
        num_positions = len(code_points) - _MAX_SUBWORD_LENGTH

        buckets = np.empty((num_positions, _MAX_SUBWORD_LENGTH), np.int32)
        is_subword = np.empty(buckets.shape, bool)
        hashes = np.zeros(num_positions, np.int64)
        interior_is_alpha = np.ones(num_positions, bool)
        for shift in range(_MAX_SUBWORD_LENGTH):
            hashes = chain_hash(hashes, letters[shift : shift + num_positions])
            buckets[:, shift] = hashes % bucket_count
            ends_in_letter = is_letter[shift : shift + num_positions]
            is_subword[:, shift] = (
                interior_is_alpha
                if shift > 1
                else is_letter[:num_positions] | ends_in_letter
            )
            interior_is_alpha = (
                interior_is_alpha & ends_in_letter if shift else interior_is_alpha
            )
        word_starts = np.append(np.flatnonzero(code_points == ord("\n")), num_positions)
        return buckets[is_subword], list_sums(
            is_subword.ravel(), word_starts * _MAX_SUBWORD_LENGTH
        )

    def only(self, codes: np.ndarray) -> tuple[_SubwordBuckets, np.ndarray]:
        """Return the subword buckets restricted to the given words, and ``codes`` remapped to that subset."""
        unique_codes, codes = np.unique(codes, return_inverse=True)
        buckets, counts = self.of_words(unique_codes)
        return _SubwordBuckets(buckets, lengths_to_offsets(counts)), codes

    def of_words(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated buckets of the given words and the number of buckets per word."""
        counts = self.offsets[codes + 1] - self.offsets[codes]
        return self.buckets[ranges(self.offsets[codes], counts)], counts


@dataclass(frozen=True)
class _TrainingExamples:
    """A training or holdout split of the sampled documents, from which random spans are drawn."""

    words: DictionaryEncodedWords
    subwords: _SubwordBuckets
    documents: np.ndarray
    labels: np.ndarray
    random: np.random.Generator

    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word codes and offsets of the full documents."""
        lengths = np.diff(self.words.offsets)[self.documents]
        return self.words.codes[
            ranges(self.words.offsets[self.documents], lengths)
        ], lengths_to_offsets(lengths)

    def all_buckets(self) -> np.ndarray:
        """Return the buckets of every word that occurs in the documents."""
        is_present = np.zeros(len(self.words.distinct), bool)
        is_present[self.whole()[0]] = True
        return self.subwords.buckets[
            np.repeat(is_present, np.diff(self.subwords.offsets))
        ]

    def passages(
        self, count: int, max_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word codes, offsets and labels of random spans. Log-uniform lengths favour short, hard spans."""
        indices = self.random.integers(len(self.documents), size=count)
        starts, ends = (
            self.words.offsets[self.documents[indices] + shift] for shift in (0, 1)
        )
        lengths = np.minimum(
            (max_length ** self.random.random(count)).astype(np.int64), ends - starts
        )
        starts = self.random.integers(starts, ends - lengths, endpoint=True)
        return (
            self.words.codes[ranges(starts, lengths)],
            lengths_to_offsets(lengths),
            self.labels[indices],
        )


@cache
def _letter_mask() -> np.ndarray:
    return np.array([chr(code).isalpha() for code in range(sys.maxunicode + 1)])


def _sample_documents(docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Collect a sample in deterministic order. Rows are selected by key and size, so only sampled text is shuffled."""
    rows = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    rows = rows.withColumn("key", xxhash64("lang", "text"))
    sizes = rows.select("lang", "key", octet_length("text").alias("size"))
    sizes = materialize(
        sizes.filter(col("size").between(1, config.max_bytes)).distinct()
    )
    candidates = bounded_sample(sizes, config.max_documents, strata="lang")
    release(sizes)
    sample_keys = candidates.filter(
        np.cumsum(candidates["size"].to_numpy()) <= config.max_bytes
    ).select(["key"])
    return (
        filter_by_sample_keys(rows, sample_keys)
        .distinct()
        .toArrow()
        .sort_by([("lang", "ascending"), ("key", "ascending")])
    )


def _train_sgd(model: LanguageModel, examples: _TrainingExamples, steps: int) -> None:
    """Train the model in place with cross-entropy loss on random spans, decaying the learning rate linearly to 0."""
    model.seen[examples.all_buckets()] = 1
    for step in range(steps):
        codes, offsets, labels = examples.passages(
            _SPANS_PER_STEP, _LONGEST_TRAINING_SPAN
        )
        buckets, buckets_per_word = examples.subwords.of_words(codes)
        offsets = lengths_to_offsets(buckets_per_word)[offsets]
        counts = np.diff(offsets)[:, None]
        span_indices = offsets_to_parent_indices(offsets)
        means = (
            np.column_stack(
                [list_sums(row[buckets], offsets) for row in model.embeddings]
            )
            / counts
        )

        errors = softmax(means @ model.output)
        errors[np.arange(len(labels)), labels] -= 1
        errors *= _LEARNING_RATE * (1 - step / steps)
        for row, gradient in zip(
            model.embeddings, (errors @ model.output.T / counts).T.astype(np.float32)
        ):
            np.subtract.at(row, buckets, gradient[span_indices])
        model.output[:] -= means.T @ errors / len(labels)


def _calibrate(
    model: LanguageModel, examples: _TrainingExamples, precision: float
) -> LanguageModel:
    """Fit the temperature by maximum likelihood and set the score and familiarity rejection thresholds."""
    codes, offsets, labels = examples.passages(
        _CALIBRATION_SPANS, _LONGEST_CALIBRATION_SPAN
    )
    subword_counts, familiarity, logits = model._read(
        *examples.subwords.only(codes), offsets
    )

    def log_loss(candidate: LanguageModel) -> float:
        # The epsilon keeps a few mislabelled spans from flattening every score.
        return -np.log(
            candidate._probabilities(logits, subword_counts)[
                np.arange(len(labels)), labels
            ]
            + 1e-3
        ).sum()

    grid = product(np.geomspace(0.02, 4, 24), np.linspace(0, 1, 6))
    model = min(
        (replace(model, sharpness=sharpness) for sharpness in grid), key=log_loss
    )

    # The score threshold applies to full documents, which are much easier to classify than these spans.
    codes, offsets = examples.whole()
    subword_counts, _, logits = model._read(*examples.subwords.only(codes), offsets)
    probabilities, labels = (
        model._probabilities(logits, subword_counts),
        examples.labels,
    )
    score_order = np.argsort(-probabilities.max(axis=1))
    precision_curve = np.cumsum(
        (probabilities.argmax(axis=1) == labels)[score_order]
    ) / np.arange(1, len(labels) + 1)
    valid_cutoffs = score_order[precision_curve >= precision]
    threshold = (
        probabilities[valid_cutoffs[-1]].max()
        if len(valid_cutoffs) and precision_curve[-1] < precision
        else 0
    )
    return replace(
        model,
        min_score=np.clip(threshold, *_SCORE_LIMITS),
        min_familiarity=np.median(familiarity) / 2,
    )
