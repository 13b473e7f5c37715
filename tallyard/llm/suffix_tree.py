"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, "The power of amnesia", 1996).

A *symbol* is a word (with A-Z lowercased) or the end-of-text marker, and a *context* is the short sequence of symbols
preceding one. Both are identified by 64-bit hashes. The tree stores every repeated context whose next-symbol
distribution differs from that of its parent, which is the same context without its oldest symbol. Each symbol is
scored using the longest matching context in the tree:

    P(w) = (c(w) + k) / (N + k (V + 1))                                at the root, where unknown words share one class
    P(w | s) = (max(c(s, w) - 1, 0) + d(s) P(w | parent of s)) / n(s)   for n(s) occurrences with d(s) distinct symbols

The contexts and the next-symbol table grow with the corpus, so they stay distributed. Each context has a *backoff*,
the log of d(s) / n(s), and each entry has a *lift*, the log of the factor by which its own count raises the
probability above the second term. The log probability of a text is then a sum of these terms.

The root and the hot (high-frequency) contexts are stored as regular rows. The cold contexts, which are the vast
majority, are fitted and stored as packed binary in the shards defined by :mod:`tallyard.llm.grams`. A large corpus is
shuffled in multiple passes, each of which frees its disk space for the next.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from tallyard.llm.arrays import (
    chain_hash,
    list_sums,
    lengths_to_offsets,
    run_start_mask,
    unpack,
)
from tallyard.llm.execution import (
    ColumnBatch,
    compact_storage,
    map_groups,
    map_partitions,
    map_batches,
)
from tallyard.llm.grams import (
    MAX_CODED_WORDS,
    CONTEXT_DTYPE,
    ENTRY_DTYPE,
    ROOT,
    START,
    ShardLayout,
    SymbolBatch,
    partition_by_address,
    entry_key,
    records,
    distinct_addresses,
)
from tallyard.llm.key_filter import KeyFilter
from tallyard.llm.texts import sanitize_text
from tallyard.llm.tree_lookups import BroadcastTerms, pack_lifts, sum_terms
from tallyard.operators.joins import skew_join, union_all
from tallyard.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    scratch_scope,
)

# Performance tuning only: these control partitioning and do not affect results.
_HOT_SHARE = 4e-3
_SYMBOLS_PER_SHARD = 500_000
_SHARDS_PER_TASK = 4
_TERMS_PER_BIN = 600_000
# Each pass rescans all texts, so a small corpus uses a single pass and the number of passes is capped.
_SYMBOLS_PER_FITTING_PASS = 10_000_000
_MAX_FITTING_PASSES = 2
_BYTES_PER_SCORING_PASS = 64 << 20
_MAX_SCORING_PASSES = 4

_COUNTED_CONTEXT = np.dtype(
    [
        ("context", "i8"),
        ("parent", "i8"),
        ("entries", "i4"),
        ("n", "i4"),
        ("d", "i4"),
        ("once", "i4"),
    ]
)
_COUNTED_ENTRY = np.dtype([("symbol", "i8"), ("count", "i4")])
_LEVEL = "shard int, depth int, contexts binary, entries binary"

_Values = TypeVar("_Values", Column, np.ndarray)


@dataclass(frozen=True)
class GrowthConfig:
    """Parameters that control which contexts a tree retains.

    A context's distribution must diverge from its parent's by at least ``min_divergence`` (Kullback-Leibler, log10).
    The divergence is a leave-one-out estimate, which requires two occurrences; ``min_count`` can raise that minimum.
    The number of contexts is unbounded. ``smoothing`` is the additive smoothing constant k.
    """

    max_depth: int = 3
    min_count: int = 2
    min_divergence: float = 0.005
    smoothing: float = 0.1


@dataclass(frozen=True)
class SuffixTree:
    """A fitted probabilistic suffix tree.

    ``hot_contexts`` and ``hot_entries`` (which includes the root's entries) are stored as regular rows. ``branches``
    holds the rest, packed into one row per shard and depth. ``unknown`` is the log10 probability of an
    out-of-vocabulary word at the root.
    """

    hot_contexts: DataFrame
    hot_entries: DataFrame
    branches: DataFrame
    layout: ShardLayout
    train_tokens: int
    unknown: float

    @property
    def depth(self) -> int:
        return self.layout.depth

    @property
    def contexts(self) -> DataFrame:
        """Every non-root ``context``, with its ``count`` and ``backoff``."""

        def unpack_contexts(rows: pa.RecordBatch) -> ColumnBatch:
            contexts = unpack(rows["contexts"], CONTEXT_DTYPE)[0]
            return (
                contexts["context"].copy(),
                contexts["count"].astype(np.int64),
                contexts["backoff"].copy(),
            )

        cold_df = map_batches(
            self.branches.select("contexts"),
            unpack_contexts,
            "context long, count long, backoff double",
        )
        return self.hot_contexts.unionByName(cold_df)

    @property
    def entries(self) -> DataFrame:
        """The next-symbol table, with columns ``context``, ``symbol``, ``count`` and ``lift``."""

        def unpack_entries(rows: pa.RecordBatch) -> ColumnBatch:
            contexts = unpack(rows["contexts"], CONTEXT_DTYPE)[0]
            entries = unpack(rows["entries"], ENTRY_DTYPE)[0]
            entry_contexts = np.repeat(contexts["context"], contexts["entries"])
            return (
                entry_contexts,
                entries["symbol"].copy(),
                entries["count"].astype(np.int64),
                entries["lift"].copy(),
            )

        schema = "context long, symbol long, count long, lift double"
        return self.hot_entries.unionByName(
            map_batches(
                self.branches.select("contexts", "entries"), unpack_entries, schema
            )
        )

    def score(self, docs: DataFrame, local_entries: int = 2_000_000) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row of ``docs``.

        The scores are log10 probabilities of the whole text: ``base_score`` uses only the root and ``score`` uses the
        full tree. A null or empty text is scored as just the end-of-text marker. Duplicate and null ids are preserved,
        and other columns are ignored.

        Up to ``local_entries`` of the most frequent lifts of the root and the hot contexts are broadcast, and the rest
        are joined. This keeps skewed keys out of the join and does not affect the scores.
        """
        spark = docs.sparkSession
        doc_id = col("doc_id").cast("long")
        copies = col("copies")
        # Rows with the same id and text share an owner key and are aggregated together.
        texts = docs.select(
            doc_id, xxhash64(doc_id.isNull(), doc_id, "text"), sanitize_text()
        )
        texts = texts.toDF("doc_id", "owner", "text")
        size_aggs = F.count("*").alias("copies"), F.sum(octet_length("text")).alias(
            "bytes"
        )
        owners, metrics = materialize_with_metrics(
            texts.groupBy("owner", "doc_id").agg(*size_aggs), bytes=F.sum("bytes")
        )
        num_passes = _count_passes(
            metrics["bytes"] or 0, _BYTES_PER_SCORING_PASS, _MAX_SCORING_PASSES
        )
        with compact_storage(spark), scratch_scope(spark) as keep:
            join_terms, broadcast_terms = self._deal_terms(local_entries)
            splits = (
                texts.where(pmod(F.hash("owner"), lit(num_passes)) == i)
                for i in range(num_passes)
            )
            term_sums = [
                keep(sum_terms(split.drop("doc_id"), join_terms, broadcast_terms))
                for split in splits
            ]
            broadcast_terms.unpersist()

        base_score = col("tokens") / copies * self.unknown + col("at_root") / copies
        scores = owners.join(union_all(term_sums), "owner").select(
            "doc_id",
            (col("tokens") / copies).cast("long").alias("n_tokens"),
            (col("known") / copies).cast("long").alias("n_known"),
            base_score.alias("base_score"),
            (base_score + col("in_contexts") / copies).alias("score"),
            explode(sequence(lit(1), copies)).alias("copy"),
        )
        return scores.drop("copy")

    def _deal_terms(
        self, local_entries: int
    ) -> tuple[DataFrame, Broadcast[BroadcastTerms]]:
        """Split the terms into a packed DataFrame to join, keyed by ``bin``, and a broadcast lookup."""
        sc = self.branches.sparkSession.sparkContext
        context = col("context")
        lifts = self.hot_entries.select(
            entry_key(context, col("symbol")), "lift", "count", context == ROOT
        )
        frequent, rare, n_rare = _split_lifts(
            lifts.toDF("key", "lift", "count", "at_root"), local_entries
        )
        n_cold = self.branches.agg(F.sum("n_terms")).first()[0] or 0
        num_bins = max(
            sc.defaultParallelism, math.ceil((n_rare + n_cold) / _TERMS_PER_BIN)
        )
        cold_df = self.branches.select(
            (col("shard") % num_bins).alias("bin"), "contexts", "entries"
        )
        backoffs = _collect_by_key(self.hot_contexts, "context", "backoff")
        broadcast_terms = BroadcastTerms(
            self.layout, num_bins, backoffs, frequent, KeyFilter.of(rare, n_rare)
        )
        return union_all(
            [cold_df, materialize(pack_lifts(rare, num_bins))]
        ), sc.broadcast(broadcast_terms)


def fit_suffix_tree(
    docs: DataFrame, config: GrowthConfig = GrowthConfig()
) -> SuffixTree:
    """Fit a suffix tree on the full ``text`` of every row.

    Null texts are treated as empty, and duplicates count once per occurrence. An empty input produces a root-only tree
    with an empty vocabulary.
    """
    spark = docs.sparkSession
    texts = docs.select(sanitize_text().alias("text"))
    with compact_storage(spark), scratch_scope(spark) as keep:
        hot_pdf = _find_hot_contexts(texts, _HOT_SHARE, config.max_depth)
        counts = materialize(
            _count_next_symbols(texts, hot_pdf.index, config.max_depth)
        )
        smoothed = col("count") + config.smoothing
        unigrams = keep(
            counts.where(col("context") == ROOT).withColumn(
                "lift", F.log10(smoothed / config.smoothing)
            )
        )
        num_tokens, vocab_size = unigrams.agg(
            coalesce(F.sum("count"), lit(0)), F.count("*")
        ).first()
        normalizer = num_tokens + config.smoothing * (vocab_size + 1)

        levels = [unigrams.withColumn("probability", smoothed / normalizer)]
        repeated = _get_repeated_hot_entries(counts, hot_pdf, config)
        for depth in range(1, max(hot_pdf["depth"], default=0) + 1):
            levels.append(
                materialize(
                    _compute_level_terms(
                        repeated.where(col("depth") == depth), levels[-1]
                    )
                )
            )
        release(counts)

        num_passes = _count_passes(
            num_tokens, _SYMBOLS_PER_FITTING_PASS, _MAX_FITTING_PASSES
        )
        shards_per_pass = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(num_tokens / num_passes / _SYMBOLS_PER_SHARD),
        )
        top_words = (
            unigrams.orderBy(desc("count"))
            .limit(MAX_CODED_WORDS)
            .select("symbol")
            .toArrow()["symbol"]
            .to_numpy()
        )
        layout = ShardLayout(
            hot_pdf.index,
            pd.Index(np.append(top_words, START)),
            config.max_depth,
            num_passes * shards_per_pass,
        )
        layout_bc, branches = spark.sparkContext.broadcast(layout), []
        for start in range(0, layout.shards, shards_per_pass):
            branch_counts = materialize(
                _count_branches(
                    texts, layout_bc, range(start, start + shards_per_pass), config
                )
            )
            branches.append(
                keep(
                    _fit_branches(
                        branch_counts,
                        shards_per_pass,
                        union_all(levels),
                        config.min_divergence,
                    )
                )
            )
            release(branch_counts)
        branches = union_all(branches)

        branch_parents = branches.select("depth", explode("stems").alias("parent"))
        contexts = [
            spark.createDataFrame(
                [], "context long, parent long, count long, backoff double"
            ).limit(0)
        ]
        entries = [unigrams]
        for depth in reversed(range(1, len(levels))):
            children = (
                branch_parents.where(col("depth") == depth + 1)
                .select("parent")
                .union(contexts[-1].select("parent"))
            )
            contexts.append(
                keep(_prune_contexts(levels[depth], children, config.min_divergence))
            )
            retained = contexts[-1].select("context")
            entries.append(
                keep(
                    skew_join(
                        levels[depth].select(*unigrams.columns),
                        retained,
                        "context",
                        "semi",
                    )
                )
            )
    unknown_log_prob = math.log10(config.smoothing / normalizer)
    return SuffixTree(
        union_all(contexts).drop("parent"),
        union_all(entries),
        branches,
        layout,
        num_tokens,
        unknown_log_prob,
    )


def _count_passes(size: int, size_per_pass: int, max_passes: int) -> int:
    return min(size // size_per_pass + 1, max_passes)


def _find_hot_contexts(
    texts: DataFrame, hot_share: float, max_depth: int
) -> pd.DataFrame:
    """Return the ``parent`` and ``depth`` of contexts too frequent to count in one shard. All others are *cold*.

    Each batch emits the contexts whose local frequency is at least half of ``hot_share``. A context's omitted counts
    total less than half that share of the corpus, so any context that reaches the full share globally has emitted
    counts totaling at least the other half.
    """
    half_share = hot_share / 2

    def find_heavy_hitters(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for symbols in (SymbolBatch(batch["text"], max_depth) for batch in batches):
            size = len(symbols.values)
            yield [ROOT], [ROOT], [0], [size]
            positions = np.arange(size)
            parents = np.full(size, ROOT)
            for depth in range(1, max_depth + 1):
                contexts = symbols.lengthen(positions, parents, depth)
                codes, distinct = pd.factorize(contexts)
                counts = np.bincount(codes)
                context_parents = np.empty_like(distinct)
                context_parents[codes] = parents
                is_frequent = counts >= half_share * size
                yield distinct[is_frequent], context_parents[is_frequent], np.full(
                    is_frequent.sum(), depth
                ), counts[is_frequent]
                positions = positions[is_frequent[codes]]
                parents = contexts[is_frequent[codes]]

    partial_counts = map_partitions(
        texts, find_heavy_hitters, "context long, parent long, depth long, count long"
    )
    totals = partial_counts.groupBy("context", "parent", "depth").agg(
        F.sum("count").alias("count")
    )
    totals, metrics = materialize_with_metrics(totals, tokens=F.max("count"))
    num_tokens = metrics["tokens"] or 0
    if half_share * num_tokens > _SYMBOLS_PER_SHARD:
        return _find_hot_contexts(texts, _SYMBOLS_PER_SHARD / num_tokens, max_depth)
    hot_df = totals.where(
        (col("depth") > 0) & (col("count") >= half_share * num_tokens)
    )
    return hot_df.drop("count").toArrow().to_pandas().set_index("context")


def _count_next_symbols(
    texts: DataFrame, hot_contexts: pd.Index, max_depth: int
) -> DataFrame:
    """Return the exact ``count`` of each ``symbol`` after the root and after each hot ``context``."""
    contexts_bc = texts.sparkSession.sparkContext.broadcast(hot_contexts)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for symbols in (SymbolBatch(batch["text"], max_depth) for batch in batches):
            for positions, contexts in symbols.walk(contexts_bc.value):
                codes, keys = pd.factorize(
                    entry_key(contexts, symbols.values[positions])
                )
                entry_contexts = np.empty_like(keys)
                entry_contexts[codes] = contexts
                # Sort by context so the rows compress much better in the shuffle.
                order = np.argsort(entry_contexts)
                yield entry_contexts[order], entry_key(entry_contexts, keys)[
                    order
                ], np.bincount(codes)[order]

    partial_counts = map_partitions(
        texts, count_partition, "context long, symbol long, count long"
    )
    return partial_counts.groupBy("context", "symbol").agg(
        F.sum("count").alias("count")
    )


def _get_repeated_hot_entries(
    counts: DataFrame, hot_pdf: pd.DataFrame, config: GrowthConfig
) -> DataFrame:
    """Return repeated entries of hot contexts, with each context's ``n``, ``d`` and singleton count (``once``).

    Discounting reduces a count of 1 to zero, so singleton entries have no lift and are not stored. A context with no
    repeated entries has the same distribution as its parent.
    """
    context_stats = counts.groupBy("context").agg(
        F.sum("count").alias("n"),
        F.count("*").alias("d"),
        count_if(col("count") == 1).alias("once"),
    )
    contexts = hot_pdf.join(
        context_stats.toArrow().to_pandas().set_index("context"), how="inner"
    ).reset_index()
    repeated = counts.where(col("count") > 1).join(
        _broadcast_contexts(counts, contexts), "context"
    )
    return repeated.where(col("n") >= config.min_count)


def _repartition_by_shard(rows: DataFrame, num_shards: int) -> DataFrame:
    """Spread consecutive shard ids evenly across partitions. Hash partitioning on so few keys would cause skew."""
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_shards / _SHARDS_PER_TASK),
    )
    return rows.repartitionById(num_partitions, "shard")


def _count_branches(
    texts: DataFrame,
    layout_bc: Broadcast[ShardLayout],
    shards: range,
    config: GrowthConfig,
) -> DataFrame:
    """Count the cold contexts and their repeated entries in ``shards``, packed into one row per shard and depth.

    ``wanted`` lists the keys of the parent entries outside the shard (at the root or in a hot context) that these
    entries back off to.
    """

    def route_to_shards(rows: pa.RecordBatch) -> ColumnBatch:
        symbols = SymbolBatch(rows["text"], config.max_depth)
        positions, shard_ids = layout_bc.value.route(symbols)
        in_range = np.flatnonzero(
            (shard_ids >= shards.start) & (shard_ids < shards.stop)
        )
        target_shards = distinct_addresses(shard_ids[in_range])
        order, offsets = partition_by_address(shard_ids[in_range], target_shards)
        return target_shards, *layout_bc.value.encode(
            symbols, positions[in_range[order]], offsets
        )

    def count_shard(shard: pa.Table) -> ColumnBatch:
        levels = _count_in_shard(layout_bc.value.decode(shard), layout_bc.value, config)
        return [
            list(column)
            for column in zip(
                *((shard["shard"][0].as_py(), *level) for level in levels)
            )
        ]

    routed_df = map_batches(
        texts, route_to_shards, "shard int, codes binary, uncoded binary"
    )
    return map_groups(
        _repartition_by_shard(routed_df, len(shards)),
        ["shard"],
        count_shard,
        f"{_LEVEL}, wanted array<long>",
    )


def _count_in_shard(
    ngrams: np.ndarray, layout: ShardLayout, config: GrowthConfig
) -> Iterator[tuple]:
    """Yield the repeated entries of the cold contexts at each depth.

    Each row of ``ngrams`` holds a symbol and the symbols preceding it.

    One occurrence is left out and another is discounted, so the divergence can only be positive if some entry has a
    count of at least three. A context with no such entry fails the divergence test, as do all its descendants, so it
    does not need to be stored.
    """
    positions = np.arange(len(ngrams))
    parents = np.full(len(ngrams), ROOT)
    for depth in range(1, ngrams.shape[1]):
        codes, contexts = pd.factorize(chain_hash(parents, ngrams[positions, depth]))
        n = np.bincount(codes)
        frequent_idx = np.flatnonzero(n[codes] >= config.min_count)
        positions = positions[frequent_idx]
        parents = parents[frequent_idx]
        codes = codes[frequent_idx]
        cold_idx = np.flatnonzero(~layout.is_hot(contexts)[codes])
        entry_codes, keys = pd.factorize(
            entry_key(contexts[codes[cold_idx]], ngrams[positions[cold_idx], 0])
        )
        counts = np.bincount(entry_codes)
        occurrence_idx = np.empty_like(keys)
        occurrence_idx[entry_codes] = cold_idx
        context_idx = codes[occurrence_idx]
        d = np.bincount(context_idx)
        singletons = np.bincount(context_idx[counts == 1], minlength=len(n))
        is_candidate = np.full(len(n), config.min_divergence <= 0)
        is_candidate[context_idx[counts > 2]] = True
        stored_idx = np.flatnonzero((counts > 1) & is_candidate[context_idx])
        stored_idx = stored_idx[np.argsort(context_idx[stored_idx])]
        symbols = ngrams[positions[occurrence_idx[stored_idx]], 0]
        entry_parents = parents[occurrence_idx[stored_idx]]
        starts = np.flatnonzero(run_start_mask(context_idx[stored_idx]))
        run_codes = context_idx[stored_idx[starts]]
        run_lengths = np.diff(starts, append=len(stored_idx))
        yield (
            depth,
            records(
                _COUNTED_CONTEXT,
                contexts[run_codes],
                entry_parents[starts],
                run_lengths,
                n[run_codes],
                d[run_codes],
                singletons[run_codes],
            ).tobytes(),
            records(_COUNTED_ENTRY, symbols, counts[stored_idx]).tobytes(),
            pd.unique(
                entry_key(entry_parents, symbols)[
                    (entry_parents == ROOT) | layout.is_hot(entry_parents)
                ]
            ),
        )
        parents = contexts[codes]


def _fit_branches(
    branch_counts: DataFrame,
    num_shards: int,
    hot_entries: DataFrame,
    min_divergence: float,
) -> DataFrame:
    """Fit and prune the counted branches, given the ``probability`` of each root or hot entry in ``hot_entries``.

    ``stems`` lists the parents outside the shard that a row's contexts depend on, and ``n_terms`` is the number of
    terms in the row.
    """
    hot_probs = hot_entries.select(
        entry_key(col("context"), col("symbol")).alias("key"), "probability"
    )
    parent_probs = branch_counts.select("shard", explode("wanted").alias("key")).join(
        hot_probs.hint("merge"), "key"
    )

    def fit_shard(shard: pa.Table) -> ColumnBatch:
        external_probs = pd.Series(
            *(shard[name].drop_null().to_numpy() for name in ("probability", "key"))
        )
        levels = _fit_in_shard(
            shard.filter(shard["depth"].is_valid()).sort_by("depth"),
            external_probs,
            min_divergence,
        )
        return [
            list(column)
            for column in zip(
                *((shard["shard"][0].as_py(), *level) for level in levels)
            )
        ]

    sharded_df = _repartition_by_shard(
        union_all([branch_counts.drop("wanted"), parent_probs]), num_shards
    )
    return map_groups(
        sharded_df, ["shard"], fit_shard, f"{_LEVEL}, stems array<long>, n_terms long"
    )


def _fit_in_shard(
    branch_counts: pa.Table, external_probs: pd.Series, min_divergence: float
) -> Iterator[tuple]:
    """Compute a shard's entry terms top-down (shortest contexts first), then prune its contexts bottom-up."""
    levels = []
    prob_lookup = external_probs
    prev_contexts = []
    for row in branch_counts.to_pylist():
        contexts = np.frombuffer(row["contexts"], _COUNTED_CONTEXT)
        entries = np.frombuffer(row["entries"], _COUNTED_ENTRY)
        entry_contexts = np.repeat(contexts, contexts["entries"])
        offsets = lengths_to_offsets(contexts["entries"])
        parent_probs = prob_lookup.to_numpy()[
            prob_lookup.index.get_indexer(
                entry_key(entry_contexts["parent"], entries["symbol"])
            )
        ]
        terms = _compute_entry_terms(
            entries["count"],
            entry_contexts["n"],
            entry_contexts["d"],
            entry_contexts["once"],
            parent_probs,
        )
        is_divergent = (
            list_sums(terms["gain"], offsets) + terms["single_gain"][offsets[:-1]]
            >= min_divergence
        )
        fitted = (
            records(
                CONTEXT_DTYPE,
                contexts["context"],
                contexts["entries"],
                contexts["n"],
                terms["backoff"][offsets[:-1]],
            ),
            records(ENTRY_DTYPE, entries["symbol"], entries["count"], terms["lift"]),
        )
        parents = pd.Index(contexts["parent"].copy())
        levels.append(
            (row["depth"], *fitted, is_divergent, parents, ~parents.isin(prev_contexts))
        )
        keys = np.append(
            external_probs.index,
            entry_key(entry_contexts["context"], entries["symbol"]),
        )
        prob_lookup = pd.Series(np.append(external_probs, terms["probability"]), keys)
        prev_contexts = contexts["context"].copy()

    required_parents = []
    for (
        depth,
        contexts,
        entries,
        is_divergent,
        parents,
        has_external_parent,
    ) in reversed(levels):
        keep_mask = is_divergent | pd.Index(contexts["context"].copy()).isin(
            required_parents
        )
        contexts, entries = contexts.compress(keep_mask), entries.compress(
            np.repeat(keep_mask, contexts["entries"])
        )
        required_parents = parents[keep_mask]
        external_parents = parents[keep_mask & has_external_parent].unique().to_numpy()
        yield depth, contexts.tobytes(), entries.tobytes(), external_parents, len(
            contexts
        ) + len(entries)


def _compute_entry_terms(
    count: _Values, n: _Values, d: _Values, singletons: _Values, parent_prob: _Values
) -> dict[str, _Values]:
    """Compute each entry's terms and its ``gain``, which is its contribution to the leave-one-out divergence.

    ``backoff`` and ``single_gain`` (the combined contribution of all singleton symbols) are per-context values.
    """
    is_column = isinstance(count, Column)
    log10, other_symbols = (
        (F.log10, greatest(d - 1, lit(1)))
        if is_column
        else (np.log10, np.maximum(d - 1, 1))
    )
    return {
        "probability": (count - 1 + d * parent_prob) / n,
        "lift": log10(1 + (count - 1) / (d * parent_prob)),
        "gain": count / n * log10(((count - 2) / parent_prob + d) / (n - 1)),
        "single_gain": singletons / n * log10(other_symbols / (n - 1)),
        "backoff": log10(d / n),
    }


def _compute_level_terms(repeated_entries: DataFrame, parents: DataFrame) -> DataFrame:
    """Compute the terms for the entries of the hot contexts at one depth."""
    parent_probs = parents.select(
        entry_key(col("context"), col("symbol")), "probability"
    ).toDF("key", "inherited")
    entries = repeated_entries.join(
        parent_probs, entry_key(col("parent"), col("symbol")) == col("key")
    )
    terms = _compute_entry_terms(*map(col, ("count", "n", "d", "once", "inherited")))
    return entries.withColumns(terms).select(
        "parent", "context", "symbol", "count", "n", *terms
    )


def _prune_contexts(
    level: DataFrame, children: DataFrame, min_divergence: float
) -> DataFrame:
    """Keep the contexts at one depth that pass the divergence test or are parents of retained ``children``."""
    required = children.select(
        col("parent").alias("context"), lit(True).alias("needed")
    )
    is_divergent = F.sum("gain") + F.max("single_gain") >= min_divergence
    context_aggs = (
        F.max("parent").alias("parent"),
        F.max("n").alias("count"),
        F.max("backoff").alias("backoff"),
    )
    flagged_df = (
        union_all([level, required])
        .groupBy("context")
        .agg(*context_aggs, (is_divergent | bool_or("needed")).alias("kept"))
    )
    return flagged_df.where("kept").drop("kept")


def _broadcast_contexts(df: DataFrame, contexts: pd.DataFrame) -> DataFrame:
    """Convert the small table of hot contexts to a DataFrame in the session of ``df``, with a broadcast hint."""
    return broadcast(
        df.sparkSession.createDataFrame(
            pa.Table.from_pandas(contexts, preserve_index=False)
        )
    )


def _split_lifts(
    lifts: DataFrame, max_entries: int
) -> tuple[pd.Series, DataFrame, int]:
    """Return up to ``max_entries`` of the most frequent lifts indexed by key, the remaining lifts, and their count."""
    frequency_bucket = floor(4 * log2("count"))
    histogram = sorted(lifts.groupBy(frequency_bucket).count().collect(), reverse=True)
    min_bucket, n_frequent = math.inf, 0
    for bucket, size in histogram:
        if n_frequent + size > max_entries:
            break
        min_bucket, n_frequent = bucket, n_frequent + size
    frequent = _collect_by_key(
        lifts.where(frequency_bucket >= min_bucket), "key", "lift"
    )
    return (
        frequent,
        lifts.where(frequency_bucket < min_bucket),
        sum(size for _, size in histogram) - n_frequent,
    )


def _collect_by_key(rows: DataFrame, key: str, value: str) -> pd.Series:
    table = rows.select(key, value).toArrow()
    return pd.Series(table[value].to_numpy(), table[key].to_numpy())
