"""Sum a suffix tree's terms over texts when neither the tree nor the texts fit on one machine.

The tree is partitioned into *bins*, one per task. Each text sends lookup requests to the relevant bins and receives
partial sums. Requests and responses are packed, so the shuffle size per word is bounded regardless of tree size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyard.llm.arrays import (
    chain_hash,
    list_sums,
    lengths_to_offsets,
    pack,
    run_start_mask,
    unpack,
)
from tallyard.llm.execution import ColumnBatch, map_partitions, map_batches
from tallyard.llm.grams import (
    CONTEXT_DTYPE,
    ENTRY_DTYPE,
    ROOT,
    ShardLayout,
    SymbolBatch,
    partition_by_address,
    entry_key,
    records,
    distinct_addresses,
)
from tallyard.llm.key_filter import KeyFilter
from tallyard.operators.joins import union_all

_MEASURES = ("tokens", "known", "at_root", "in_contexts")
_TOKENS, _KNOWN, _AT_ROOT, _IN_CONTEXTS = range(len(_MEASURES))

_LIFT_DTYPE = np.dtype([("key", "i8"), ("lift", "f8"), ("at_root", "?")])
_REQUESTER_DTYPE = np.dtype([("owner", "i8"), ("lookups", "u4")])
_SUM_DTYPE = np.dtype([("owner", "i8"), ("measure", "i1"), ("value", "f8")])
_LOOKUPS_SCHEMA = "bin int, sums binary, key_askers binary, keys binary, gram_askers binary, codes binary, uncoded binary"


@dataclass(frozen=True)
class BroadcastTerms:
    """Terms broadcast to every task: hot-context ``backoffs``, their most frequent ``lifts`` and a filter of the rest."""

    layout: ShardLayout
    bins: int
    backoffs: pd.Series
    lifts: pd.Series
    rare: KeyFilter


def pack_lifts(lifts: DataFrame, num_bins: int) -> DataFrame:
    """Pack rows of ``key``, ``lift`` and ``at_root`` into a binary ``lifts`` column, grouped by ``bin``."""

    def pack_batch(rows: pa.RecordBatch) -> ColumnBatch:
        lift_records = records(
            _LIFT_DTYPE,
            *(rows[name].to_numpy(zero_copy_only=False) for name in _LIFT_DTYPE.names),
        )
        return _pack_by_bin(lift_records, lift_records["key"] % num_bins)

    return map_batches(
        lifts.select(*_LIFT_DTYPE.names), pack_batch, "bin int, lifts binary"
    )


def sum_terms(
    texts: DataFrame, tree: DataFrame, broadcast_terms: Broadcast[BroadcastTerms]
) -> DataFrame:
    """Aggregate texts by ``owner`` into token counts (``tokens``, ``known``) and term sums (``at_root``, ``in_contexts``).

    Each row of ``tree`` has a ``bin`` and either packed ``lifts`` or the packed ``contexts`` and ``entries`` of branches.
    """
    num_bins = broadcast_terms.value.bins
    requests = map_batches(
        texts,
        lambda rows: _build_lookup_requests(rows, broadcast_terms.value),
        _LOOKUPS_SCHEMA,
    )
    partitioned = (
        union_all([requests, tree])
        .repartitionById(num_bins, "bin")
        .sortWithinPartitions(col("sums").isNotNull())
    )
    responses = map_partitions(
        partitioned,
        lambda batches: _resolve_lookups(batches, broadcast_terms.value),
        "bin int, sums binary",
    )
    sums = map_batches(
        responses.repartitionById(num_bins, "bin"),
        _aggregate_sums,
        "owner long, measure byte, value double",
    )
    values = (
        when(col("measure") == measure, col("value")).otherwise(0)
        for measure in range(len(_MEASURES))
    )
    return sums.groupBy("owner").agg(
        *(F.sum(value).alias(name) for value, name in zip(values, _MEASURES))
    )


def _pack_by_bin(values: np.ndarray, bin_ids: np.ndarray) -> ColumnBatch:
    target_bins = distinct_addresses(bin_ids)
    order, offsets = partition_by_address(bin_ids, target_bins)
    return target_bins, pack(values.take(order), offsets)


def _sum_locally(
    symbols: SymbolBatch, owners: np.ndarray, terms: BroadcastTerms
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sums over the broadcast terms, plus the keys and positions of candidate rare lifts."""
    totals = np.zeros((len(_MEASURES), len(owners)))
    rare_keys = []
    rare_positions = []
    totals[_TOKENS] = np.diff(symbols.offsets)
    for depth, (positions, contexts) in enumerate(symbols.walk(terms.backoffs.index)):
        keys = entry_key(contexts, symbols.values[positions])
        text_indices = symbols.owners[positions]
        lift_indices = terms.lifts.index.get_indexer(keys)
        hits = np.flatnonzero(lift_indices >= 0)
        misses = np.flatnonzero(lift_indices < 0)
        lift_sums = np.bincount(
            text_indices[hits], terms.lifts.to_numpy()[lift_indices[hits]], len(owners)
        )
        if depth:
            backoffs = terms.backoffs.to_numpy()[
                terms.backoffs.index.get_indexer(contexts)
            ]
            totals[_IN_CONTEXTS] += lift_sums + np.bincount(
                text_indices, backoffs, len(owners)
            )
        else:
            totals[_KNOWN], totals[_AT_ROOT] = (
                np.bincount(text_indices[hits], minlength=len(owners)),
                lift_sums,
            )
        misses = misses[terms.rare.may_hold(keys[misses])]
        rare_keys.append(keys[misses])
        rare_positions.append(positions[misses])
    sums = [
        records(_SUM_DTYPE, owners, measure, values)
        for measure, values in enumerate(totals)
    ]
    return (
        np.concatenate(sums),
        np.concatenate(rare_keys),
        np.concatenate(rare_positions),
    )


def _build_lookup_requests(rows: pa.RecordBatch, terms: BroadcastTerms) -> ColumnBatch:
    """Build one row of lookup requests per bin for a batch of texts. The rows also carry the locally computed sums."""
    symbols = SymbolBatch(rows["text"], terms.layout.depth)
    owners = rows["owner"].to_numpy()
    sums, keys, key_positions = _sum_locally(symbols, owners, terms)
    gram_positions, shard_ids = terms.layout.route(symbols)
    bin_ids = [values % terms.bins for values in (sums["owner"], keys, shard_ids)]
    target_bins = distinct_addresses(*bin_ids)

    def pack_requesters(positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        text_indices = symbols.owners[positions]
        is_start = np.append(run_start_mask(text_indices), True)
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        return pack(
            records(
                _REQUESTER_DTYPE, owners[text_indices[starts[:-1]]], np.diff(starts)
            ),
            np.searchsorted(starts, offsets),
        )

    order, offsets = partition_by_address(bin_ids[0], target_bins)
    columns = [target_bins, pack(sums.take(order), offsets)]
    order, offsets = partition_by_address(bin_ids[1], target_bins)
    columns += [
        pack_requesters(key_positions[order], offsets),
        pack(keys[order], offsets),
    ]
    order, offsets = partition_by_address(bin_ids[2], target_bins)
    gram_positions = gram_positions[order]
    return (
        *columns,
        pack_requesters(gram_positions, offsets),
        *terms.layout.encode(symbols, gram_positions, offsets),
    )


class _BinIndex:
    """In-memory index of one bin's partition of the tree. Missing keys resolve to a zero sentinel at index -1."""

    def __init__(self, tree_rows: pa.Table) -> None:
        column_dtypes = {
            "lifts": _LIFT_DTYPE,
            "contexts": CONTEXT_DTYPE,
            "entries": ENTRY_DTYPE,
        }
        lifts, contexts, entries = (
            unpack(tree_rows[name].drop_null(), dtype)[0]
            for name, dtype in column_dtypes.items()
        )
        self.rare_keys = pd.Index(lifts["key"].copy())
        self.rare = np.append(lifts, np.zeros(1, _LIFT_DTYPE))
        self.contexts = pd.Index(contexts["context"].copy())
        self.backoffs = contexts["backoff"].copy()
        self.entries = pd.Index(
            entry_key(
                np.repeat(contexts["context"], contexts["entries"]), entries["symbol"]
            )
        )
        self.lifts = np.append(entries["lift"], 0)

    def rare_lifts(self, keys: np.ndarray) -> np.ndarray:
        return self.rare.take(self.rare_keys.get_indexer(keys))

    def cold_terms(self, grams: np.ndarray, layout: ShardLayout) -> np.ndarray:
        """Sum the backoffs and lifts of each symbol's cold contexts."""
        totals = np.zeros(len(grams))
        positions = np.arange(len(grams))
        contexts = np.full(len(grams), ROOT)
        for depth in range(1, layout.depth + 1):
            contexts = chain_hash(contexts, grams[:, depth][positions])
            context_indices = self.contexts.get_indexer(contexts)
            hits = np.flatnonzero(context_indices >= 0)
            entry_indices = self.entries.get_indexer(
                entry_key(contexts[hits], grams[:, 0][positions[hits]])
            )
            totals[positions[hits]] += (
                self.backoffs[context_indices[hits]] + self.lifts[entry_indices]
            )
            active = np.flatnonzero((context_indices >= 0) | layout.is_hot(contexts))
            positions = positions[active]
            contexts = contexts[active]
        return totals


def _resolve_lookups(
    batches: Iterator[pa.RecordBatch], terms: BroadcastTerms
) -> Iterator[ColumnBatch]:
    """Resolve lookup requests into partial sums, packed by owner bin. Tree rows must precede request rows."""
    tree_batches, bin_index = [], None
    for rows in batches:
        num_tree_rows = rows["sums"].null_count
        if bin_index is None:
            tree_batches.append(rows[:num_tree_rows])
            if num_tree_rows == len(rows):
                continue
            tree_batches, bin_index = [], _BinIndex(pa.Table.from_batches(tree_batches))
        rows = rows[num_tree_rows:]
        rare_lifts = bin_index.rare_lifts(unpack(rows["keys"], np.int64)[0])
        cold_terms = bin_index.cold_terms(terms.layout.decode(rows), terms.layout)
        sums = np.concatenate(
            [
                unpack(rows["sums"], _SUM_DTYPE)[0],
                _sum_by_requester(
                    rows["key_askers"], _KNOWN, rare_lifts["at_root"].astype(float)
                ),
                _sum_by_requester(
                    rows["key_askers"],
                    _AT_ROOT,
                    rare_lifts["lift"] * rare_lifts["at_root"],
                ),
                _sum_by_requester(
                    rows["key_askers"],
                    _IN_CONTEXTS,
                    rare_lifts["lift"] * ~rare_lifts["at_root"],
                ),
                _sum_by_requester(rows["gram_askers"], _IN_CONTEXTS, cold_terms),
            ]
        )
        yield _pack_by_bin(sums, sums["owner"] % terms.bins)


def _sum_by_requester(
    packed_requesters: pa.Array, measure: int, values: np.ndarray
) -> np.ndarray:
    requesters = unpack(packed_requesters, _REQUESTER_DTYPE)[0]
    sums = list_sums(values, lengths_to_offsets(requesters["lookups"]))
    return records(_SUM_DTYPE, requesters["owner"][sums != 0], measure, sums[sums != 0])


def _aggregate_sums(rows: pa.RecordBatch) -> ColumnBatch:
    """Aggregate a batch of packed sums into one row per owner and measure."""
    sums = unpack(rows["sums"], _SUM_DTYPE)[0]
    sums = sums.take(np.argsort(sums["owner"] + sums["measure"]))
    starts = np.flatnonzero(run_start_mask(sums["owner"], sums["measure"]))
    return (
        sums["owner"][starts],
        sums["measure"][starts],
        np.add.reduceat(sums["value"], starts),
    )
