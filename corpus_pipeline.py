"""Corpus preparation pipeline: language and quality filtering, near-deduplication, decontamination and tokenization.

Each stage takes the session, the previous stage's output, and the input directory, which also contains the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input schema. Stages that fit a model
train it on their own input. All stages accept an empty table.

    python corpus_pipeline.py run DATA_DIR --out-dir OUT_DIR
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tallyard import cli
from tallyard.llm.bpe import BytePairCodec
from tallyard.llm.decontamination import drop_contaminated
from tallyard.llm.execution import compact_storage
from tallyard.llm.jaccard import drop_near_duplicates
from tallyard.llm.language import fit_language_model
from tallyard.llm.quality import drop_low_quality, fit_ranker, build_preference_pairs
from tallyard.llm.tables import read_table
from tallyard.llm.vocabularies import BYTE_VOCABULARY, vocabulary_path
from tallyard.sources.scratch import materialize, release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or whose language is ambiguous or not among the ``lang`` values."""
    return docs.filter(~fit_language_model(docs).identify("text").rejected)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts scoring below the quantile that best fits the labels. Keep all unless both label classes exist."""
    labels = read_table(spark, sf_dir, "labels")
    return drop_low_quality(
        docs, fit_ranker(docs, build_preference_pairs(docs, labels)), cut=labels
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster and deduplicate identical rows. Empty texts are not clustered."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item, verbatim or re-parameterised. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with byte-level BPE, returning ``doc_id``, ``token_ids`` and ``n_tokens``. Null text has no tokens."""
    codec = BytePairCodec(spark, vocabulary_path(BYTE_VOCABULARY))
    encoded = docs.select("doc_id", codec.encode("text").alias("token_ids"))
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with compact_storage(spark):
            stage_output = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = stage_output
    return docs


if __name__ == "__main__":
    cli.main(available={"run": run})
