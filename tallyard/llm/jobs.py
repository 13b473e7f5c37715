"""Corpus jobs, each of which applies one operator to a full table in an input directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html). Jobs that train a model hold out some documents,
selected by a checksum of their id, and flag them for evaluation. Jobs that write files take ``out_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    shiftright,
    size,
)

from tallyard.llm.archive import ContentArchive, list_pages
from tallyard.llm.bpe import BytePairCodec
from tallyard.llm.decontamination import flag_contamination
from tallyard.llm.execution import compact_storage
from tallyard.llm.jaccard import cluster_near_duplicates
from tallyard.llm.language import fit_language_model
from tallyard.llm.neighbours import find_nearest_neighbours
from tallyard.llm.quality import fit_ranker, build_preference_pairs, score_documents
from tallyard.llm.suffix_tree import fit_suffix_tree
from tallyard.llm.tables import in_fold, read_table
from tallyard.llm.token_files import read_token_files, write_token_files
from tallyard.llm.token_rollup import TokenLedger, count_tokens
from tallyard.llm.vocabularies import (
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
    RankTokenizer,
    WordTokenizer,
    vocabulary_path,
)
from tallyard.llm.warc import read_warc, write_warc
from tallyard.sources.warehouse import Warehouse


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the benchmark items in each document, whether verbatim or with different numbers, names and units."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 20, k: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours by inner product of each embedding whose id is divisible by ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % query_every == 0), k
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write the documents to compressed token files, then read back each document's offset, length and checksum."""
    output_path = f"{Warehouse(spark, out_dir).folder}/token_files"
    tokenizer = WordTokenizer(vocabulary_path(WORD_VOCABULARY, tokenizer_dir))
    write_token_files(
        read_table(spark, data_dir, "documents"), tokenizer, output_path, end_id
    )
    n_tokens = shiftright(octet_length("ids"), 2).cast("long")
    stored = read_token_files(spark, output_path, packed=True)
    return stored.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of the token ids and decoded text."""
    codec = BytePairCodec(spark, vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    round_tripped = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.round_trip("text").alias("trip")
    )
    return round_tripped.select(
        "doc_id",
        size("trip.ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("trip.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a probabilistic suffix tree trained on 90% of them, and with its unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, of=10)
    tree = fit_suffix_tree(docs.filter(~held_out))
    train_tokens = lit(tree.train_tokens).cast("long").alias("train_tokens")
    return tree.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def token_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
    batch: int = 0,
) -> DataFrame:
    """Upsert the documents' token counts into the token ledger as one batch, and return the ledger totals."""
    tokenizers = [
        WordTokenizer(vocabulary_path(WORD_VOCABULARY, tokenizer_dir)),
        RankTokenizer(vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)),
    ]
    ledger = TokenLedger(Warehouse(spark, out_dir))
    ledger.commit(
        batch, count_tokens(read_table(spark, data_dir, "documents"), tokenizers)
    )
    return ledger.totals()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a pairwise ranker trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, of=5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = score_documents(
        docs, fit_ranker(docs, build_preference_pairs(docs, labels)), cut=labels
    )
    predicted = col("kept").cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "strength"
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, similarity: float = 0.85
) -> DataFrame:
    """Cluster near-duplicates by word-shingle similarity, and label each document with the smallest id in its cluster.

    ``n_links`` is the number of other documents that meet the similarity threshold with it directly.
    """
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"),
        shingle_words,
        similarity,
        count_links=True,
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batch: int = 0
) -> DataFrame:
    """Add the pages to a content-addressed archive, rebuild WARC files from it, and list the records in those files.

    The files are written to ``warc-TIME``. Rerunning with the same ``batch`` adds nothing to the archive.
    """
    warehouse = Warehouse(spark, out_dir)
    archive = ContentArchive(warehouse)
    warc_dir = f"{warehouse.folder}/warc-{time.time_ns()}"
    archive.add_pages(read_table(spark, data_dir, "pages"), batch)
    with compact_storage(spark):
        write_warc(archive.records(), warc_dir)
    return list_pages(read_warc(spark, warc_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a subword classifier trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, of=4)
    predictions = docs.select(
        "doc_id", fit_language_model(docs.filter(~held_out)).identify().alias("found")
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.rejected",
    )
