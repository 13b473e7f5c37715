"""Find near-duplicate documents, as clusters or pairs, with an exact Jaccard similarity join on word shingles.

1. Documents with identical shingle sets are deduplicated into one set up front, however many copies there are.
2. Shingles shared by two or more sets are identified. Sets with too few of them to match anything are pruned.
3. The remaining sets sort their shingles by ascending frequency and are joined on their prefix shingles.
4. Each set is compared with one *leader* per prefix shingle, which connects a near-duplicate cluster in linear time.
5. Sets that share a prefix shingle but are still disconnected are compared in bounded tiles, so no link is missed.

When links are listed or counted, step 4 is skipped and all sets that share a prefix shingle are compared in tiles.

:mod:`tallyard.llm.set_overlap` implements the length, positional and suffix filters and the verification, which runs
at most once per pair. Shingles and sets are identified by their hashes; nothing else is approximate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    min_by,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyard.llm.arrays import (
    chain_hash,
    list_sums,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack,
    ranges,
    run_start_mask,
    unpack,
)
from tallyard.llm.execution import (
    ColumnBatch,
    compact_storage,
    map_column,
    map_groups,
    map_batches,
)
from tallyard.llm.set_overlap import JaccardThreshold, Tile
from tallyard.llm.texts import (
    document_key,
    unused_column_name,
    sanitize_text,
    word_hashes,
)
from tallyard.operators.components import connected_components
from tallyard.operators.joins import many_to_many_join, semi_join, skew_join
from tallyard.session import get_shuffle_partitions
from tallyard.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
    scratch_scope,
)

_SHINGLES_PER_SHARD = 2_000_000
_SETS_PER_BLOCK = 100
# A token is a shingle hash prefixed with its frequency bucket (four per doubling), so tokens sort rarest first.
_HASH_BITS, _CLASSES_PER_DOUBLING = 55, 4


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    tile_tokens: int = 500_000,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row of ``docs``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text's shingle set is its distinct n-grams of
    ``shingle_words`` words, or a single shingle of all its words if it is shorter. Two documents are linked if their
    Jaccard similarity is at least ``similarity``. ``component_id`` is the smallest ``doc_id`` in a connected component.

    Null texts and texts without words match nothing. Rows with a duplicate or null id are treated as separate
    documents. Other columns are ignored. ``tile_tokens`` sizes the comparison tasks and does not affect the result.
    The texts are read twice and their order must be deterministic across task retries, so pass a stored table.

    ``count_links`` adds ``n_links``, the number of other rows that each row is linked to. This verifies every link,
    which is quadratic in the size of a near-duplicate cluster. Links are aggregated within tiles, not stored.
    """
    assign_components = (
        _assign_components_with_link_counts if count_links else _assign_components
    )
    members = assign_components(
        docs, shingle_words, JaccardThreshold.of(similarity), tile_tokens
    )
    agg_exprs = F.min("document.doc_id").alias("smallest"), count("*").alias(
        "documents"
    )
    with_stats = skew_join(
        members, members.groupBy("component").agg(*agg_exprs), "component", "left"
    )
    return with_stats.select(
        "document.doc_id",
        col("size").alias("n_shingles"),
        coalesce("smallest", "document.doc_id").alias("component_id"),
        coalesce("documents", lit(1)).alias("component_size"),
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    tile_tokens: int = 500_000,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each :func:`cluster_near_duplicates` cluster, with all its columns.

    Ties on id and text are broken arbitrarily. A row with a null id is kept only if its cluster has no non-null id.
    """
    members = _assign_components(
        docs, shingle_words, JaccardThreshold.of(similarity), tile_tokens
    )
    key = unused_column_name(docs)
    document = col("document")
    clusters = members.groupBy("component", when(col("component").isNull(), document))
    canonical_keys = clusters.agg(
        min_by(document, struct(document.doc_id.isNull(), document)).alias(key)
    ).select(key)
    return (
        docs.withColumn(key, document_key())
        .dropDuplicates([key])
        .join(canonical_keys, key, "semi")
        .drop(key)
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    tile_tokens: int = 500_000,
) -> tuple[DataFrame, DataFrame]:
    """Return every link defined by :func:`cluster_near_duplicates`, as class pairs and class members.

    A class is the documents with an identical shingle set, identified by their smallest id. Pairs have ``class_a``,
    the larger ``class_b`` and their ``similarity``. Members have one row per row of ``docs``, with ``doc_id``,
    ``class_id`` and ``n_links``, the number of other rows that it is linked to.

    The number of pairs is quadratic in the size of a near-duplicate cluster, so prefer clusters when they suffice.
    """
    threshold = JaccardThreshold.of(similarity)
    with compact_storage(docs.sparkSession), scratch_scope(docs.sparkSession) as retain:
        members, sets = _build_members_and_sets(docs, shingle_words, threshold)
        prefixes = _init_components(
            materialize(_explode_prefixes(sets, threshold, tile_tokens))
        ).withColumn("stray", lit(True))
        matches = _join_in_tiles(
            _assign_tiles(prefixes, threshold),
            _init_components(sets),
            threshold,
            Tile.pairs,
            "a",
            "b",
            "common",
        )
        agg_exprs = (
            F.min("document.doc_id").alias("class"),
            F.min("size").alias("size"),
            count("*").alias("rows"),
        )
        classes = materialize(members.groupBy("set_id").agg(*agg_exprs))
        for side in ("a", "b"):
            matches = skew_join(
                matches,
                classes.toDF(side, f"class_{side}", f"size_{side}", f"rows_{side}"),
                side,
            )
        matches = materialize(matches)

        class_cols = ("class_a", "class_b")
        union_size = col("size_a") + col("size_b") - col("common")
        pairs = matches.select(
            least(*class_cols), greatest(*class_cols), col("common") / union_size
        ).toDF(*class_cols, "similarity")
        partial_counts = (
            classes.select("set_id", "rows")
            .union(matches.select("a", "rows_b"))
            .union(matches.select("b", "rows_a"))
        )
        link_counts = (
            partial_counts.groupBy("set_id")
            .agg((F.sum("rows") - 1).alias("n_links"))
            .join(classes, "set_id")
        )
        class_members = skew_join(
            members.drop("size"), link_counts, "set_id", "left"
        ).fillna(0, ["n_links"])
        class_id = coalesce("class", "document.doc_id").alias("class_id")
        return retain(pairs), retain(
            class_members.select("document.doc_id", class_id, "n_links")
        )


def _assign_components(
    docs: DataFrame, shingle_words: int, threshold: JaccardThreshold, tile_tokens: int
) -> DataFrame:
    """Return each ``document`` with its shingle set ``size`` and its ``component``, which is null for an empty set."""
    with compact_storage(docs.sparkSession), scratch_scope(docs.sparkSession) as retain:
        members, sets = _build_members_and_sets(docs, shingle_words, threshold)
        joined = skew_join(
            members, _components(sets, threshold, tile_tokens), "set_id", "left"
        )
        return retain(
            joined.select(
                "document", "size", coalesce("component", "set_id").alias("component")
            )
        )


def _assign_components_with_link_counts(
    docs: DataFrame, shingle_words: int, threshold: JaccardThreshold, tile_tokens: int
) -> DataFrame:
    """Return the rows of :func:`_assign_components` plus ``n_links``, using the exhaustive similarity join."""
    with compact_storage(docs.sparkSession), scratch_scope(docs.sparkSession) as retain:
        members, sets = _build_members_and_sets(docs, shingle_words, threshold)
        copy_counts = materialize(
            members.groupBy("set_id").agg(count("*").alias("copies"))
        )
        prefixes = _init_components(
            materialize(_explode_prefixes(sets, threshold, tile_tokens))
        ).withColumn("stray", lit(True))
        tile_assignments = materialize(_assign_tiles(prefixes, threshold))
        weighted_sets = _init_components(sets).join(copy_counts, "set_id")
        tile_counts = materialize(
            _join_in_tiles(
                tile_assignments,
                weighted_sets,
                threshold,
                Tile.tallies,
                "a",
                "b",
                "reached",
            )
        )

        links = tile_counts.where(col("a") != col("b")).select("a", "b")
        components = connected_components(
            sets.select("set_id").toDF("node"), links
        ).toDF("set_id", "component")
        counts_by_set = copy_counts.union(tile_counts.select("a", "reached")).groupBy(
            "set_id"
        )
        set_stats = counts_by_set.agg((F.sum("copies") - 1).alias("n_links")).join(
            components, "set_id", "left"
        )
        joined = skew_join(members, set_stats, "set_id", "left").fillna(0, ["n_links"])
        return retain(
            joined.select(
                "document",
                "size",
                coalesce("component", "set_id").alias("component"),
                "n_links",
            )
        )


def _build_members_and_sets(
    docs: DataFrame, width: int, threshold: JaccardThreshold
) -> tuple[DataFrame, DataFrame]:
    """Return each ``document`` with its ``set_id`` and ``size``, and the candidate sets for the similarity join."""
    set_info = map_column(
        sanitize_text(),
        partial(_compute_set_ids, width=width),
        "set_id long, size long",
    )
    members = docs.select(
        document_key().alias("document"), set_info.alias("set")
    ).select("document", "set.*")
    members, metrics = materialize_with_metrics(members, shingles=F.sum("size"))
    shared_shingles = materialize(
        _shared_shingles(
            docs, width, math.ceil((metrics["shingles"] or 1) / _SHINGLES_PER_SHARD)
        )
    )
    sets = materialize(
        _build_frequency_ordered_sets(shared_shingles, members, threshold)
    )
    release(shared_shingles)
    return members, sets


def _shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set id of each text, a flat array of each text's distinct shingles, and the offsets into it."""
    words, offsets = word_hashes(texts)
    lengths = np.diff(offsets)
    # Pad short texts with a non-word sentinel so that each produces exactly one shingle.
    padded_lengths = np.where(lengths > 0, np.maximum(lengths, width), 0)
    words = np.insert(words, np.repeat(offsets[1:], padded_lengths - lengths), 0)
    hashes = np.zeros(max(len(words) - width + 1, 0), np.int64)
    for step in range(width):
        hashes = chain_hash(hashes, words[step : step + len(hashes)])
    counts = np.maximum(padded_lengths - width + 1, 0)
    shingles = hashes[ranges(lengths_to_offsets(padded_lengths)[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = run_start_mask(shingles, offsets_to_parent_indices(offsets))
    shingles = shingles[is_first]
    offsets = lengths_to_offsets(is_first)[offsets]
    return list_sums(shingles, offsets), shingles, offsets


def _compute_set_ids(texts: pa.Array, width: int) -> pa.Array:
    set_ids, _, offsets = _shingle_sets(texts, width)
    sizes = np.diff(offsets)
    return pa.StructArray.from_arrays(
        [pa.array(set_ids, mask=sizes == 0), sizes], ["set_id", "size"]
    )


def _shared_shingles(docs: DataFrame, width: int, num_shards: int) -> DataFrame:
    """Return (``set_id``, ``shingle``) rows for shingles that occur in multiple sets. A few rows may be duplicated.

    This is the only shuffle of all shingles, so they are packed into binary columns at just over eight bytes each.
    """

    def partition_shingles(batch: pa.RecordBatch) -> ColumnBatch:
        set_ids, shingles, offsets = _shingle_sets(batch["text"], width)
        text_indices = offsets_to_parent_indices(offsets)
        is_first_copy = ~pd.Series(set_ids).duplicated().to_numpy()[text_indices]
        shingles = shingles[is_first_copy]
        owner_ids = set_ids[text_indices[is_first_copy]]
        # Only a shingle's first occurrence in the batch goes to its hash shard. If it repeats in the batch, all of its
        # occurrences also go to one shard chosen with a per-batch salt, so that hot shingles do not cause skew.
        codes, _ = pd.factorize(shingles)
        first_indices = np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))
        repeated_indices = np.flatnonzero(np.bincount(codes)[codes] > 1)
        shard_ids = (
            np.concatenate(
                [shingles[first_indices], shingles[repeated_indices] + set_ids.sum()]
            )
            % num_shards
        )
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable"
        )
        indices = np.concatenate([first_indices, repeated_indices])[order]
        shard_ids = shard_ids[order]
        bounds = np.append(np.flatnonzero(run_start_mask(shard_ids)), len(indices))
        return (
            shard_ids[bounds[:-1]],
            pack(owner_ids[indices], bounds),
            pack(shingles[indices], bounds),
        )

    def filter_shared(shard: pa.Table) -> ColumnBatch:
        owner_ids, shingles = (
            unpack(shard[name], np.int64)[0] for name in ("holders", "shingles")
        )
        codes, uniques = pd.factorize(shingles)
        any_owner_id = np.empty_like(uniques)
        is_shared = np.zeros(len(uniques), bool)
        any_owner_id[codes] = owner_ids
        is_shared[codes[owner_ids != any_owner_id[codes]]] = True
        return owner_ids[is_shared[codes]], shingles[is_shared[codes]]

    sharded = map_batches(
        docs.select(sanitize_text().alias("text")),
        partition_shingles,
        "shard int, holders binary, shingles binary",
    )
    # Hash partitioning on so few keys would give some tasks several shards and others none.
    sharded = sharded.repartitionById(
        min(num_shards, 2 * get_shuffle_partitions(docs.sparkSession)), "shard"
    )
    return map_groups(sharded, ["shard"], filter_shared, "set_id long, shingle long")


def _build_frequency_ordered_sets(
    shared_shingles: DataFrame, members: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return ``set_id``, ``size`` and the sorted shared ``tokens`` of each set with enough shared shingles to match."""
    sizes = members.select("set_id", "size").distinct()
    shared_counts = shared_shingles.groupBy("set_id").count().join(sizes, "set_id")
    candidates = materialize(
        shared_counts.where(threshold.within_reach(col("count"), col("size"))).drop(
            "count"
        )
    )
    candidate_shingles = semi_join(shared_shingles, candidates, "set_id")
    frequency_bucket = floor(_CLASSES_PER_DOUBLING * log2("count"))
    token = shiftleft(frequency_bucket, _HASH_BITS).bitwiseOR(
        shiftrightunsigned("shingle", 64 - _HASH_BITS)
    )
    tokens = (
        candidate_shingles.groupBy("shingle")
        .count()
        .where(col("count") > 1)
        .select("shingle", token.alias("token"))
    )
    sorted_tokens = sort_array(collect_set("token")).alias("tokens")
    token_lists = (
        skew_join(candidate_shingles, tokens, "shingle")
        .groupBy("set_id")
        .agg(sorted_tokens)
    )
    return token_lists.join(candidates, "set_id").where(
        threshold.within_reach(size("tokens").cast("long"), col("size"))
    )


def _components(
    sets: DataFrame, threshold: JaccardThreshold, tile_tokens: int
) -> DataFrame:
    """Return the connected ``component`` of each ``set_id``."""
    prefixes = materialize(_explode_prefixes(sets, threshold, tile_tokens))
    leader_expr = max_by(
        struct("set_id", "size", "remaining"), struct("typicality", "set_id")
    )
    leaders = materialize(prefixes.groupBy("token").agg(leader_expr.alias("leader")))

    candidates = skew_join(prefixes, leaders, "token").where(
        col("set_id") != col("leader.set_id")
    )
    candidates = candidates.where(
        threshold.met_by(
            least("remaining", "leader.remaining"), col("size"), col("leader.size")
        )
    )
    compared_leaders = materialize(
        candidates.groupBy("set_id", "block").agg(
            collect_set("leader.set_id").alias("tried")
        )
    )
    followers = compared_leaders.select(
        explode("tried").alias("a"), col("block").alias("b"), "set_id"
    )
    tile_assignments = followers.union(
        followers.withColumn("set_id", col("a")).distinct()
    )
    tile_assignments = tile_assignments.withColumn("side", col("set_id") == col("a"))
    links = _join_in_tiles(
        tile_assignments, _init_components(sets), threshold, Tile.links, "a", "b"
    )
    components = materialize(
        connected_components(sets.select("set_id").toDF("node"), links).toDF(
            "set_id", "component"
        )
    )

    tile_assignments, num_unresolved = materialize_with_count(
        _assign_tiles(
            _filter_unresolved_prefixes(prefixes, leaders, components), threshold
        )
    )
    if not num_unresolved:
        return components
    set_state = components.join(
        compared_leaders.drop("block"), "set_id", "left"
    ).withColumn("tried", coalesce("tried", array()))
    links = _join_in_tiles(
        tile_assignments,
        sets.join(set_state, "set_id"),
        threshold,
        Tile.links,
        "a",
        "b",
    )
    merged = connected_components(
        components.select("component").distinct().toDF("node"), links
    )
    return skew_join(components.toDF("set_id", "node"), merged, "node").drop("node")


def _explode_prefixes(
    sets: DataFrame, threshold: JaccardThreshold, tile_tokens: int
) -> DataFrame:
    """Return one row per set and prefix ``token``, with the set's ``block`` and ``typicality``.

    Near-duplicates usually share their minimum hash, so it is the blocking key; oversized groups are salted across
    several blocks. The most typical set, whose shingles are the most widely shared, makes the best leader.
    """
    length = size("tokens").cast("long")
    min_hash = array_min(
        transform("tokens", lambda token: token.bitwiseAND((1 << _HASH_BITS) - 1))
    )
    frequency_bucket_sum = aggregate(
        "tokens", lit(0.0), lambda acc, token: acc + shiftright(token, _HASH_BITS)
    )
    prefix = F.filter(
        "tokens", lambda _, index: threshold.within_reach(length - index, col("size"))
    )
    derived_cols = {
        "family": min_hash,
        "typicality": frequency_bucket_sum / col("size"),
        "length": length,
        "tokens": prefix,
    }
    sets = sets.withColumns(derived_cols)
    num_blocks = greatest(F.sum("length") / tile_tokens, count("*") / _SETS_PER_BLOCK)
    block_counts = sets.groupBy("family").agg(ceil(num_blocks).alias("blocks"))
    blocked_sets = skew_join(sets, block_counts, "family").withColumn(
        "block", xxhash64("family", pmod("set_id", "blocks"))
    )
    exploded = blocked_sets.select("*", posexplode("tokens").alias("at", "token"))
    remaining = (col("length") - col("at")).alias("remaining")
    return exploded.select("set_id", "size", "block", "typicality", "token", remaining)


def _filter_unresolved_prefixes(
    prefixes: DataFrame, leaders: DataFrame, found: DataFrame
) -> DataFrame:
    """Keep the prefix rows of tokens that have a ``stray``: a set outside the component of the token's leader."""
    labeled = skew_join(prefixes, found, "set_id")
    leader_components = skew_join(
        leaders.select("token", "leader.set_id"), found.toDF("set_id", "main"), "set_id"
    ).drop("set_id")
    labeled = materialize(
        skew_join(labeled, leader_components, "token").withColumn(
            "stray", col("component") != col("main")
        )
    )
    return materialize(semi_join(labeled, labeled.where("stray"), "token"))


def _assign_tiles(prefixes: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Assign each set to the tiles (pairs of blocks ``a`` and ``b``) in which it may have a match.

    For each token, only ``stray`` sets probe all sets. The others are already connected and probe only ``stray`` sets.
    """
    block_stats = prefixes.groupBy("token", "stray", col("block").alias("host")).agg(
        F.min("size").alias("host_size"),
        F.max("remaining").alias("host_remaining"),
        when(F.min("component") == F.max("component"), F.min("component")).alias(
            "sole_component"
        ),
    )
    probe_flag = explode(when(col("stray"), lit([True, False])).otherwise(lit([True])))
    candidates = many_to_many_join(
        prefixes.withColumn("stray", probe_flag), block_stats, ["token", "stray"]
    )
    candidates = candidates.where(~col("component").eqNullSafe(col("sole_component")))
    candidates = candidates.where(
        threshold.met_by(
            least("remaining", "host_remaining"), col("size"), col("host_size")
        )
    )
    tile_cols = least("block", "host").alias("a"), greatest("block", "host").alias("b")
    side = when(col("block") != col("host"), col("block") < col("host"))
    return candidates.select(*tile_cols, "set_id", side.alias("side")).distinct()


def _init_components(sets: DataFrame) -> DataFrame:
    return sets.withColumns(
        {"component": col("set_id"), "tried": array().cast("array<long>")}
    )


def _join_in_tiles(
    seats: DataFrame,
    sets: DataFrame,
    threshold: JaccardThreshold,
    join: Callable[[Tile], Iterator[tuple]],
    *columns: str,
) -> DataFrame:
    """Join the sets to their tile assignments (``seats``), and return the integer rows ``join`` yields per tile."""

    def process_tile(tile: pa.Table) -> ColumnBatch:
        return (
            np.array(list(join(Tile(tile, threshold))), np.int64)
            .reshape(-1, len(columns))
            .T
        )

    return map_groups(
        skew_join(seats, sets, "set_id"),
        ["a", "b"],
        process_tile,
        ", ".join(f"{name} long" for name in columns),
    )
