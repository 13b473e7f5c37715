"""Wrappers that apply pretrained tokenizers to batches of texts.

The vocabulary file is read on the driver and serialized with the tokenizer, so executors do not need a local copy.
"""

from __future__ import annotations

import base64
import hashlib
import os
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers

from tallyard.llm.arrays import lengths_to_offsets, pack, unpack
from tallyard.llm.texts import DictionaryEncodedWords

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"

# The published pre-tokenization regex for byte-level rank files. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Most words are "plain": Latin-1 letters, optionally followed by a period or comma.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_MARKS = ".,"
_PLAIN_WORD = f"^[{_LETTERS}]+[{_MARKS}]?$"
_REMEMBERED_BYTES = 80 << 20
_WORDS_PER_CALL = 500


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file into a token-to-rank mapping. Each line contains a base64-encoded token and its rank."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.strip().splitlines())
    }


class Tokenizer(ABC):
    """Encodes texts as token ids. No special tokens are added, and any in the input are encoded as ordinary text."""

    def __init__(self, path: str | Path) -> None:
        self._content = Path(path).read_bytes()
        self.version = (
            f"{Path(path).stem}@{hashlib.sha256(self._content).hexdigest()[:12]}"
        )

    @property
    @abstractmethod
    def highest_id(self) -> int:
        """The highest token id in the vocabulary."""

    @abstractmethod
    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, along with each text's offset into it."""


class RankTokenizer(Tokenizer):
    """Tokenizer for byte-level rank files, backed by ``tiktoken``."""

    @cached_property
    def highest_id(self) -> int:
        return self._library.max_token_value

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_ids(
            [
                self._library.encode_to_numpy(text, disallowed_special=())
                for text in texts.to_pylist()
            ]
        )

    @cached_property
    def _library(self) -> tiktoken.Encoding:
        ranks = parse_ranks(self._content)
        return tiktoken.Encoding(
            self.version,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )


class JsonTokenizer(Tokenizer):
    """Tokenizer for any JSON vocabulary supported by the ``tokenizers`` library."""

    @cached_property
    def highest_id(self) -> int:
        return max(self._library.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._library.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return _flatten_ids(
            [np.array(encoding.ids, np.uint32) for encoding in encodings]
        )

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark already runs one task per core.
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class WordTokenizer(JsonTokenizer):
    """Tokenizer for JSON vocabularies that discard whitespace, so a text's ids are the concatenated ids of its words.

    Each worker caches token ids per word, which is several times faster than encoding whole texts.
    """

    def __init__(self, path: str | Path) -> None:
        super().__init__(path)
        ids, offsets = JsonTokenizer(path).encode(
            pa.array([" one\ttwo,\n\n3  four ", "one", "two,", "3", "four"])
        )
        if not np.array_equal(ids[: offsets[1]], ids[offsets[1] :]):
            raise ValueError(f"{path} encodes white space; use JsonTokenizer for it")
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        words = DictionaryEncodedWords.of(texts)
        distinct_words = words.distinct.cast(pa.large_string())
        # Build the hash table from this batch's distinct words rather than the cache, to keep it small.
        codes = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[codes.drop_null().to_numpy()] = pc.indices_nonzero(
            codes.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            distinct_words.take(cache_misses), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        is_plain = is_plain & self._prepares_letter_by_letter
        for word_indices, encode_fn in (
            (cache_misses[is_plain], self._by_model),
            (cache_misses[~is_plain], self._by_all_stages),
        ):
            cache_indices[word_indices] = len(self._words) + np.arange(
                len(word_indices)
            )
            self._learn(distinct_words.take(word_indices), encode_fn)
        ids, word_offsets = unpack(
            self._ids.take(cache_indices).take(words.codes), np.uint32
        )
        return ids, word_offsets[words.offsets]

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_binary()
        )

    def _learn(
        self, words: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> None:
        starts = range(0, len(words), _WORDS_PER_CALL)
        encoded_chunks = [
            encode_fn(words[start : start + _WORDS_PER_CALL]).cast(pa.large_binary())
            for start in starts
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self._ids, *encoded_chunks])

    def _by_all_stages(self, words: pa.Array) -> pa.Array:
        """Encode words with the full pipeline, joined as one text because each call costs as much as encoding a word."""
        encoding = self._library.encode(
            " ".join(words.to_numpy(zero_copy_only=False)), add_special_tokens=False
        )
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        return pack(
            np.array(encoding.ids, np.uint32), token_starts.searchsorted(word_starts)
        )

    def _by_model(self, words: pa.Array) -> pa.Array:
        """Encode plain words with the model only, bypassing the preprocessing stages, which take twice as long."""
        tokenize = self._library.model.tokenize
        ids = []
        offsets = [0]
        for word in (
            " ".join(words.to_numpy(zero_copy_only=False))
            .translate(self._prepared)
            .split(" ")
        ):
            ids += [token.id for piece in word.split("\t") for token in tokenize(piece)]
            offsets.append(len(ids))
        return pack(np.array(ids, np.uint32), np.array(offsets))

    @cached_property
    def _prepared(self) -> dict[int, str]:
        """Translation table from each plain character to its normalized, pre-tokenized form. Tabs delimit pieces."""
        return {
            ord(char): "\t" * (char in _MARKS) + self._prepare(char)
            for char in _LETTERS + _MARKS
        }

    @cached_property
    def _prepares_letter_by_letter(self) -> bool:
        added_tokens = self._library.get_added_tokens_decoder().values()
        probes = (
            letters + mark for letters in (_LETTERS, _LETTERS[::-1]) for mark in _MARKS
        )
        translation_matches = all(
            self._prepare(probe) == probe.translate(self._prepared) for probe in probes
        )
        return translation_matches and all(token.special for token in added_tokens)

    def _prepare(self, word: str) -> str:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        word = word if normalizer is None else normalizer.normalize_str(word)
        return (
            word
            if pre_tokenizer is None
            else "\t".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(word))
        )


def _flatten_ids(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(ids), lengths_to_offsets([len(text_ids) for text_ids in ids])
