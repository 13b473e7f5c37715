"""Shared helpers for document operators: text sanitization, tokenization and document keys."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, make_valid_utf8, struct, xxhash64

from tallyard.llm.arrays import lengths_to_offsets


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return make_valid_utf8(concat_ws("", text))


def document_key() -> Column:
    """Return a non-null composite key that distinguishes documents even if ``doc_id`` is duplicated or null."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """Texts tokenized on ASCII whitespace and dictionary-encoded, so each distinct word is processed only once.

    The words of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> DictionaryEncodedWords:
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Drop the empty tokens that Arrow emits for leading or trailing whitespace.
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        return cls(
            encoded.dictionary,
            codes[is_word],
            lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
        )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word (with A-Z lowercased) and each text's offsets into the hash array."""
    words = DictionaryEncodedWords.of(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    return hashes.view(np.int64)[words.codes], words.offsets
