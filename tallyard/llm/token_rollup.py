"""Incrementally maintain token totals per source, language and tokenizer version from batches of changed documents.

Each batch becomes signed ledger entries: reversals of the stored counts of the affected documents, plus the new counts.
Totals are additive, so the new totals are the previous totals plus these entries, and unchanged text is never reread.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    map_from_arrays,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from tallyard.llm.arrays import to_list_array
from tallyard.llm.execution import map_column
from tallyard.llm.texts import sanitize_text
from tallyard.llm.vocabularies import Tokenizer
from tallyard.operators.joins import anti_join, semi_join
from tallyard.sources.literals import create_empty_df
from tallyard.sources.scratch import materialize, release
from tallyard.sources.warehouse import Warehouse

GROUP = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens", "n_bytes")

_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long, n_bytes long"
_ENTRIES_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"
_ENTRY_TABLE = "token_entries"
_TOTAL_TABLE = "token_totals"


def count_tokens(docs: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Count tokens, returning ``doc_id``, ``source``, ``lang``, ``tokenizer``, ``n_tokens`` and ``n_bytes``.

    The result has one row per document and tokenizer. Texts are not truncated, and a null text is treated as empty.
    Other columns are ignored.
    """
    broadcast_tokenizers = docs.sparkSession.sparkContext.broadcast(list(tokenizers))

    def count_batch(texts: pa.Array) -> pa.Array:
        counts = np.column_stack(
            [
                np.diff(tokenizer.encode(texts)[1])
                for tokenizer in broadcast_tokenizers.value
            ]
        )
        return to_list_array(
            counts.ravel(), np.arange(len(texts) + 1) * counts.shape[1]
        )

    texts = docs.select("doc_id", "source", "lang", sanitize_text().alias("text"))
    counts_df = texts.withColumn(
        "counts", map_column(col("text"), count_batch, "array<long>")
    )
    counts_by_version = map_from_arrays(
        lit([tokenizer.version for tokenizer in tokenizers]), "counts"
    )
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id",
        "source",
        "lang",
        explode(counts_by_version).alias("tokenizer", "n_tokens"),
        n_bytes,
    )


class TokenLedger:
    """Stores ledger entries and totals in a warehouse, one version of each per batch. Supports a single writer only.

    A batch is committed once its totals are written, which is the last step. If it fails before then, its entries are
    ignored and it can be retried.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._spark = warehouse.spark

    def commit(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently. Return True if it was applied, or False if ``batch_id`` is already committed.

        Batch ids must increase, as they do in a stream's ``foreachBatch``. ``counts``, as returned by
        :func:`count_tokens`, is upserted by document and tokenizer; an update may change the source or language.
        ``deleted`` removes each ``doc_id`` for all tokenizers; unknown ids are ignored.

        Within a batch, deletes take precedence over upserts, and duplicates for a document and tokenizer resolve to the
        highest count. Rows with a null ``doc_id`` are always inserted and cannot be updated. A null count is treated
        as 0, and a null source, language or tokenizer is a regular grouping value.
        """
        committed_ids = self.batches()
        if batch_id in committed_ids:
            return False
        if batch_id < max(committed_ids, default=0):
            raise ValueError(
                f"Batch {batch_id} is out of order: batches start at 0 and must rise"
            )
        empty_df = create_empty_df(self._spark, _ENTRIES_SCHEMA)
        deleted = (empty_df if deleted is None else deleted).select("doc_id")
        upserts = materialize(
            anti_join(
                _deduplicate_counts(empty_df if counts is None else counts),
                deleted,
                "doc_id",
            )
        )

        existing, join_key = self._entries(committed_ids), {
            "subject": struct("tokenizer")
        }  # Struct keys are null-safe
        updated = semi_join(
            existing.withColumns(join_key),
            upserts.withColumns(join_key),
            ["doc_id", *join_key],
        ).drop(*join_key)
        outdated = semi_join(existing, deleted, "doc_id").unionByName(updated)
        reversals = outdated.withColumns(
            {measure: -col(measure) for measure in MEASURES}
        )
        entries = self._warehouse.write(
            _ENTRY_TABLE,
            _sum_net_entries(upserts.unionByName(reversals), "doc_id", *GROUP),
            batch_id,
        )
        self._warehouse.write(
            _TOTAL_TABLE,
            _sum_net_entries(self.totals().unionByName(entries.drop("doc_id")), *GROUP),
            batch_id,
        )
        release(upserts)
        return True

    def totals(self, batch_id: int | None = None) -> DataFrame:
        """Return document, token and byte totals per non-empty group as of ``batch_id`` (default: the latest batch)."""
        if batch_id is None and not self.batches():
            return create_empty_df(self._spark, _TOTALS_SCHEMA)
        return self._warehouse.read(_TOTAL_TABLE, batch_id)

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return sorted(self._warehouse.versions(_TOTAL_TABLE))

    def _entries(self, batch_ids: Sequence[int]) -> DataFrame:
        paths_by_batch = self._warehouse.versions(_ENTRY_TABLE)
        paths = [paths_by_batch[batch_id] for batch_id in batch_ids]
        return (
            self._spark.read.schema(_ENTRIES_SCHEMA).parquet(*paths)
            if paths
            else create_empty_df(self._spark, _ENTRIES_SCHEMA)
        )


def _deduplicate_counts(counts: DataFrame) -> DataFrame:
    """Convert counts to positive entries, keeping the highest count per document and tokenizer.

    Rows with a null ``doc_id`` are separate documents, so identical ones are summed rather than deduplicated.
    """
    values = struct(
        coalesce("n_tokens", lit(0)).alias("n_tokens"), "n_bytes", "source", "lang"
    )
    has_null_id = col("doc_id").isNull()
    grouped = counts.groupBy("doc_id", "tokenizer", when(has_null_id, values))
    deduplicated = grouped.agg(
        F.max(values).alias("chosen"),
        when(has_null_id, count("*")).otherwise(1).alias("n_docs"),
    )
    sums = (
        (zeroifnull(f"chosen.{measure}") * col("n_docs")).alias(measure)
        for measure in MEASURES[1:]
    )
    return deduplicated.select(
        col("doc_id").cast("long"),
        "chosen.source",
        "chosen.lang",
        "tokenizer",
        "n_docs",
        *sums,
    )


def _sum_net_entries(entries: DataFrame, *keys: str) -> DataFrame:
    """Sum the entries per key and drop keys whose measures all net to zero."""
    sums = entries.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in MEASURES)
    )
    return sums.filter(greatest(*(F.abs(measure) for measure in MEASURES)) > 0)
