"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in isolation, yields the
same two tokens (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Each byte prefix therefore has one
valid last token: the one that ends there and is compatible with the last token of the preceding prefix. A *prefix
table* stores that token for every byte of a text. Backtracking through it yields the token ids, and appending text
only adds entries.
"""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Callable, Sequence
from functools import cache, cached_property
from itertools import chain, pairwise
from pathlib import Path
from weakref import WeakMethod

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct

from tallyard.llm.arrays import lengths_to_offsets, pack, to_list_array, unpack
from tallyard.llm.execution import map_column
from tallyard.llm.texts import sanitize_text
from tallyard.llm.vocabularies import SPLIT_PATTERN, parse_ranks

_PIECE = regex.compile(SPLIT_PATTERN)
# There is always a piece boundary between these two characters, and each side can be pre-tokenized independently.
_NEXT_BOUNDARY = regex.compile(r"\S\s")
_PREVIOUS_BOUNDARY = regex.compile(r"\S\s", regex.REVERSE)
# Matches the spans between those boundaries. ``re`` is much faster, but treats four control characters as whitespace.
_WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")

_NO_TOKEN = -1
_REMEMBERED_BYTES = 96 << 20
_BYTES_PER_ENTRY = 128


class BytePairCodec:
    """Column functions that encode, decode and edit text using the ranks in a ``.tiktoken`` file.

    Token ids match ``tiktoken`` without special tokens. Each row is processed independently, without a shuffle and in
    time linear in its length, so duplicate rows, extra columns and empty tables need no special handling. A null text,
    id list or prefix table is treated as empty.
    """

    def __init__(self, spark: SparkSession, rank_file: str | Path) -> None:
        self._encoder = spark.sparkContext.broadcast(
            PrefixEncoder(parse_ranks(Path(rank_file).read_bytes()))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids."""
        encoder = self._encoder
        return map_column(
            sanitize_text(text), lambda texts: encoder.value.encode(texts), "array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """The bytes that ids stand for. An id that is null or not in the vocabulary fails the job."""
        encoder = self._encoder
        return map_column(
            _ids_or_empty(ids),
            lambda id_lists: encoder.value.decode(id_lists),
            "binary",
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the token ``ids`` and their ``decoded`` bytes, using one Python worker instead of two."""
        encoder = self._encoder

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, encoder.value.decode(ids)], ["ids", "decoded"]
            )

        return map_column(
            sanitize_text(text), encode_and_decode, "ids array<int>, decoded binary"
        )

    def prefix_table(self, text: Column | str) -> Column:
        """Return the last token of each byte prefix, which is the state needed for incremental re-encoding."""
        return self._per_row(PrefixEncoder.prefix_table, text=sanitize_text(text))

    def table_ids(self, table: Column | str) -> Column:
        """Return the token ids of the text that a prefix table represents."""
        return self._per_row(PrefixEncoder.table_ids, table=_ids_or_empty(table))

    def append(self, table: Column | str, text: Column | str) -> Column:
        """Return the prefix table with ``text`` appended. Tokens merge across the boundary as in a full re-encoding."""
        return self.edit(table, lit(None), lit(None), text)

    def edit(
        self, table: Column | str, start: Column, end: Column, text: Column | str
    ) -> Column:
        """Return the prefix table after replacing the zero-based character range ``[start, end)`` with ``text``.

        Only the affected words are re-encoded. Positions are clamped to the text, and null means the end of the text.
        """
        span = {"start": start.cast("long"), "end": end.cast("long")}
        return self._per_row(
            PrefixEncoder.edit,
            table=_ids_or_empty(table),
            **span,
            replacement=sanitize_text(text),
        )

    def _per_row(self, method: Callable[..., list[int]], **columns: Column) -> Column:
        encoder = self._encoder

        def apply(rows: pa.Array) -> pa.Array:
            return pa.array(
                [method(encoder.value, **row) for row in rows.to_pylist()],
                pa.list_(pa.int32()),
            )

        return map_column(
            struct(*(column.alias(name) for name, column in columns.items())),
            apply,
            "array<int>",
        )


class PrefixEncoder:
    """Dynamic programming BPE encoder that processes one text at a time."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self._ranks = ranks
        self._longest = max(map(len, ranks))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        packed = (
            b"".join(map(self._packed_words.__getitem__, _WORD.findall(text)))
            for text in texts.to_pylist()
        )
        return to_list_array(*unpack(pa.array(packed, pa.large_binary()), np.int32))

    def prefix_table(self, text: str) -> list[int]:
        table = []
        for piece in _pretokenize(text):
            table += self._piece_table(piece.encode())
        return table

    def table_ids(self, table: Sequence[int]) -> list[int]:
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= len(self._tokens[ids[-1]])
        return ids[::-1]

    def edit(
        self, table: list[int], start: int | None, end: int | None, replacement: str
    ) -> list[int]:
        text = bytes(self._tokens[token][-1] for token in table).decode()
        start = len(text) if start is None else min(max(start, 0), len(text))
        end = len(text) if end is None else min(max(end, start), len(text))
        prev_match = _PREVIOUS_BOUNDARY.search(text, 0, start)
        next_match = _NEXT_BOUNDARY.search(text, end)
        left = prev_match.start() + 1 if prev_match else 0
        right = next_match.start() + 1 if next_match else len(text)
        left_byte, start_byte, right_byte = (
            len(text[:pos].encode()) for pos in (left, start, right)
        )

        old_sizes = [len(piece.encode()) for piece in _pretokenize(text[left:right])]
        old_end_by_start = dict(
            pairwise((left_byte + lengths_to_offsets(old_sizes)).tolist())
        )
        edited = table[:left_byte]
        for piece in _pretokenize(text[left:start] + replacement + text[end:right]):
            pos = len(edited)
            # If an old piece started at the same offset, reuse its entries up to the start of the edit.
            edited += self._piece_table(
                piece.encode(),
                table[pos : min(old_end_by_start.get(pos, pos), start_byte)],
            )
        return edited + table[right_byte:]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(_NO_TOKEN).to_numpy()
        token_bytes = self._token_array.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._token_array)))
        )
        if token_bytes.null_count:
            raise ValueError("An id is not in the vocabulary")
        data, token_offsets = unpack(token_bytes, np.uint8)
        return pack(
            data, token_offsets[lengths_to_offsets(id_lists.value_lengths().to_numpy())]
        )

    def _packed_ids(self, word: str) -> bytes:
        return array("i", self.table_ids(self.prefix_table(word))).tobytes()

    def _piece_table(
        self, piece: bytes, known_entries: Sequence[int] = ()
    ) -> list[int]:
        """Compute the last token of each prefix of a piece, resuming from ``known_entries``."""
        # Drop the last known entry, since it may have been overridden by the whole-piece lookup below.
        table = [_NO_TOKEN, *known_entries[: len(piece)][:-1]]
        may_follow = self._may_follow
        pos = len(table) - 1
        for last_byte, (token, size) in self._finder.iter(
            piece.decode("latin-1"), max(pos - self._longest, 0)
        ):
            if last_byte == pos and may_follow[table[-size], token]:
                table.append(token)
                pos += 1
        # A piece that is in the vocabulary is a single token, even if no merge sequence produces it.
        table[-1] = self._ranks.get(piece, table[-1])
        return table[1:]

    def _survives_merging(self, pair: tuple[int, int]) -> bool:
        """Check whether applying BPE merges to the pair's bytes, lowest rank first, reproduces the same tokens."""
        tokens = [self._tokens[token] for token in pair if token != _NO_TOKEN]
        parts = [bytes([byte]) for byte in b"".join(tokens)]
        ranks = self._ranks
        while merges := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == tokens

    @cached_property
    def _tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self._ranks.items()}

    @cached_property
    def _token_array(self) -> pa.Array:
        return pa.array(
            map(self._tokens.get, range(max(self._tokens) + 1)), pa.large_binary()
        )

    @cached_property
    def _finder(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton that finds the tokens ending at each byte position."""
        automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _may_follow(self) -> _BoundedCache:
        return _BoundedCache(self._survives_merging)

    @cached_property
    def _packed_words(self) -> _BoundedCache:
        return _BoundedCache(self._packed_ids)


class _BoundedCache(dict):
    """Memoizes a method keyed by short sequences. The cache is cleared when its estimated size exceeds the limit."""

    def __init__(self, method: Callable) -> None:
        # A strong reference would create a cycle and keep the cache alive when the worker is reused for the next job.
        self._method, self._size = WeakMethod(method), 0

    def __missing__(self, key: Sequence) -> object:
        if self._size > _REMEMBERED_BYTES:
            self.clear()
            self._size = 0
        self._size += _BYTES_PER_ENTRY + len(key)
        self[key] = value = self._method()(key)
        return value


def _pretokenize(text: str) -> list[str]:
    if text.isascii() or _unicode_substitutions().keys().isdisjoint(text):
        return _PIECE.findall(text)
    masked = "".join(
        _unicode_substitutions().get(character, character) for character in text
    )
    return [text[match.start() : match.end()] for match in _PIECE.finditer(masked)]


@cache
def _unicode_substitutions() -> dict[str, str]:
    """Map each character that ``regex`` and ``tiktoken`` classify differently to one from its ``tiktoken`` class.

    The two libraries use different Unicode versions, so they disagree on recently added letters and digits.
    """
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    mapping = {}
    for pattern, substitute in ((r"\p{L}+", "x"), (r"\p{N}+", "0")):
        matcher = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        in_tiktoken = set(matcher.decode(matcher.encode_ordinary(all_chars)))
        in_regex = set("".join(regex.findall(pattern, all_chars)))
        mapping = (
            dict.fromkeys(in_regex - in_tiktoken, "!")
            | mapping
            | dict.fromkeys(in_tiktoken - in_regex, substitute)
        )
    return mapping


def _ids_or_empty(ids: Column | str) -> Column:
    return coalesce(ids, F.array()).cast("array<int>")
