"""Tokenize texts into symbols, and route each symbol with its preceding symbols to the shard that stores its contexts.

A few contexts are *hot*: too frequent for one shard. All others are *cold*. A *branch* is a shortest cold context plus
all its extensions, and is stored in a single shard. One shuffle therefore covers every depth, for training and scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from tallyard.llm.arrays import chain_hash, offsets_to_parent_indices, pack, unpack
from tallyard.llm.texts import word_hashes

ROOT, END, START = 0, 1, 2
# Two of the 16-bit codes are reserved: an escape code for symbols sent in full, and the start-of-text marker.
MAX_CODED_WORDS = 2**16 - 2

# Packed record layouts of a fitted branch. Each context owns the next ``entries`` entry records.
CONTEXT_DTYPE = np.dtype(
    [("context", "i8"), ("entries", "u4"), ("count", "u4"), ("backoff", "f8")]
)
ENTRY_DTYPE = np.dtype([("symbol", "i8"), ("count", "u4"), ("lift", "f8")])


def entry_key(
    context: Column | np.ndarray, symbol: Column | np.ndarray
) -> Column | np.ndarray:
    """Combine a context and a symbol into one key. XOR is sufficient because they are independent hashes."""
    return (
        context.bitwiseXOR(symbol) if isinstance(context, Column) else context ^ symbol
    )


def records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array from columns, ready for packing. Any column but the first may be a scalar."""
    result = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        result[name] = column
    return result


def distinct_addresses(*addresses: np.ndarray) -> np.ndarray:
    """Return the distinct addresses in ascending order."""
    return np.flatnonzero(np.bincount(np.concatenate(addresses))).astype(np.int32)


def partition_by_address(
    addresses: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort by address, and the offsets of the ``targets`` in the sorted order."""
    order = np.argsort(
        addresses.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    return order, np.append(np.searchsorted(addresses[order], targets), len(order))


class SymbolBatch:
    """The symbols of a batch of texts, padded for contexts of up to ``depth`` symbols."""

    def __init__(self, texts: pa.Array, depth: int) -> None:
        words, offsets = word_hashes(texts)
        self.depth = depth
        self.values = np.insert(words, offsets[1:], END)
        self.offsets = offsets + np.arange(len(offsets))
        self.owners = offsets_to_parent_indices(self.offsets)
        self.padded = np.insert(self.values, np.repeat(self.offsets[:-1], depth), START)
        self.in_padded = np.arange(len(self.values)) + depth * (self.owners + 1)

    def lengthen(
        self, positions: np.ndarray, contexts: np.ndarray, depth: int
    ) -> np.ndarray:
        """Extend the context hashes at ``positions`` by one preceding symbol, to length ``depth``."""
        return chain_hash(contexts, self.padded[self.in_padded[positions] - depth])

    def walk(self, known_contexts: pd.Index) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth from the root down, yield the positions with a known context, and those contexts."""
        positions = np.arange(len(self.values))
        contexts = np.full(len(self.values), ROOT)
        yield positions, contexts
        for depth in range(1, self.depth + 1):
            contexts = self.lengthen(positions, contexts, depth)
            matched = np.flatnonzero(known_contexts.get_indexer(contexts) >= 0)
            positions = positions[matched]
            contexts = contexts[matched]
            yield positions, contexts


@dataclass(frozen=True)
class ShardLayout:
    """The ``hot`` contexts, the number of ``shards`` for cold contexts, and the ``coded`` symbol dictionary."""

    hot: pd.Index
    coded: pd.Index
    depth: int
    shards: int

    def is_hot(self, contexts: np.ndarray) -> np.ndarray:
        return self.hot.get_indexer(contexts) >= 0

    def route(self, symbols: SymbolBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions that have a cold context, and the shard id of each."""
        positions = np.arange(len(symbols.values))
        contexts = np.full(len(symbols.values), ROOT)
        shard_ids = np.empty(len(positions), np.int32)
        for depth in range(1, self.depth + 1):
            contexts = symbols.lengthen(positions, contexts, depth)
            shard_ids[positions] = contexts.view(np.uint64) % self.shards
            hot_indices = np.flatnonzero(self.is_hot(contexts))
            positions = positions[hot_indices]
            contexts = contexts[hot_indices]
        cold_positions = np.delete(np.arange(len(shard_ids)), positions)
        return cold_positions, shard_ids[cold_positions]

    def encode(
        self, symbols: SymbolBatch, positions: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        """Dictionary-encode the n-grams at each list of positions into the ``codes`` and ``uncoded`` columns."""
        indices = (
            symbols.in_padded[positions][:, None] - np.arange(self.depth + 1)
        ).ravel()
        codes = (self.coded.get_indexer(symbols.padded) + 1).astype(np.uint16)[indices]
        uncoded = np.flatnonzero(codes == 0)
        offsets = offsets * (self.depth + 1)
        return pack(codes, offsets), pack(
            symbols.padded[indices[uncoded]], np.searchsorted(uncoded, offsets)
        )

    def decode(self, batch: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return one row per encoded position: its symbol, then the preceding symbols, nearest first."""
        codes = unpack(batch["codes"], np.uint16)[0]
        values = np.append(0, self.coded)[codes]
        values[np.flatnonzero(codes == 0)] = unpack(batch["uncoded"], np.int64)[0]
        return values.reshape(-1, self.depth + 1)
