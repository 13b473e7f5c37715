"""Language-agnostic document features that distinguish prose from lists, markup, all-caps text and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyard.llm.arrays import list_sums, offsets_to_parent_indices, unpack
from tallyard.llm.texts import DictionaryEncodedWords

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\r\n",
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "quotes": "'\"()-",
    "markup": "|<>[]{}=_\\`",
    "symbols": "#$%&*+/@^~",
}
_SHORT_WORD_LENGTH = 3
# Added to the word count when computing repetition ratios, so chance repeats do not inflate them for short texts.
_SMOOTHING_PSEUDOCOUNT = 30

FEATURES = (
    *_BYTE_CLASSES,
    "other_bytes",
    "short_words",
    "capital_words",
    "plain_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "length",
    "word_length",
)


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per entry in ``FEATURES``.

    All columns except the last two are square roots of ratios.
    """
    words = DictionaryEncodedWords.of(texts)
    num_words = np.diff(words.offsets)
    text_idx = offsets_to_parent_indices(words.offsets)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return list_sums(
            vocab_values.to_numpy(zero_copy_only=False)[words.codes], words.offsets
        )

    vocab_size = max(len(words.distinct), 1)
    text_word_keys = text_idx * vocab_size + words.codes
    distinct_keys, frequencies = np.unique(text_word_keys, return_counts=True)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, distinct_keys // vocab_size, frequencies - 1)
    word_lengths = pc.utf8_length(words.distinct)
    word_counts = [
        sum_per_text(pc.less_equal(word_lengths, _SHORT_WORD_LENGTH)),
        sum_per_text(pc.utf8_is_upper(words.distinct)),
        sum_per_text(pc.utf8_is_alpha(pc.utf8_rtrim(words.distinct, ".,"))),
        np.bincount(distinct_keys // vocab_size, minlength=len(texts)),
    ]
    adjacent_repeats = np.bincount(
        text_idx[1:][text_word_keys[1:] == text_word_keys[:-1]], minlength=len(texts)
    )
    repeat_ratios = (
        count / (num_words + _SMOOTHING_PSEUDOCOUNT)
        for count in (max_repeats, adjacent_repeats)
    )
    inv_num_words = 1 / np.maximum(num_words, 1)
    ratios = np.column_stack(
        [
            _byte_shares(texts),
            *(count * inv_num_words for count in word_counts),
            *repeat_ratios,
        ]
    )
    return np.column_stack(
        [
            np.sqrt(ratios),
            np.log1p(num_words),
            np.log1p(sum_per_text(word_lengths) * inv_num_words),
        ]
    )


def _byte_shares(texts: pa.Array) -> np.ndarray:
    byte_to_class = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(chars.encode())] = class_id
    text_bytes, offsets = unpack(texts, np.uint8)
    num_classes = len(_BYTE_CLASSES) + 1
    flat_idx = np.repeat(np.arange(len(texts)) * num_classes, np.diff(offsets))
    flat_idx += byte_to_class[text_bytes]
    counts = np.bincount(flat_idx, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return counts / np.maximum(np.diff(offsets), 1)[:, None]
