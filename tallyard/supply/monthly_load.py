"""A resumable job that loads the feed's inserts in monthly batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_format, lit, when

from tallyard.functions.dates import utc_date
from tallyard.model.tables import SHIPMENTS
from tallyard.operators.constraints import (
    VIOLATION,
    Tables,
    filter_valid_rows,
    rejected,
    screen,
)
from tallyard.operators.ordering import add_row_numbers
from tallyard.sources.literals import create_literal_df
from tallyard.sources.warehouse import Warehouse
from tallyard.supply.feed import FEED_RULES, VALUE_COLUMNS, get_distinct_inserts

TABLE_NAME = "monthly_shipments"
LEDGER = "monthly_shipments_ledger"
LEDGER_SCHEMA = "batch string, offered bigint, highest_id bigint"
UNDATED = "undated"  # sorts after every month


class LoadedBatchChangedError(Exception):
    """Raised when the feed's row count has changed for a month that is already loaded."""


@dataclass(frozen=True)
class MonthlyBatchLoader:
    """Appends one batch per UTC issue month, oldest first, assigning consecutive ids across batches.

    A batch is committed once it is recorded in the ledger, together with the highest id so far. A restart skips
    committed batches and rewrites an uncommitted one under the same batch number, overwriting any partial output.
    A committed month is never reloaded. If late rows have arrived for one, the restart fails rather than silently
    skipping them; use the streaming ingest for a feed that is still growing.
    """

    feed: DataFrame
    parents: Tables
    warehouse: Warehouse

    def run(
        self, should_stop: Callable[[int], bool] = lambda batch_number: False
    ) -> bool:
        """Load the pending batches and return whether all of them were committed.

        ``should_stop`` is called with the 1-based batch number after the batch's valid rows are written and before
        it is committed.
        """
        ledger = self.warehouse.read_batches(LEDGER, LEDGER_SCHEMA).collect()
        committed_counts = {entry.batch: entry.offered for entry in ledger}
        is_committed = col("batch").isin(list(committed_counts))
        if (
            committed_counts
            and dict(self._offered(is_committed).groupBy("batch").count().collect())
            != committed_counts
        ):
            raise LoadedBatchChangedError(
                f"The feed no longer has the row counts of the ledger: {committed_counts}"
            )

        highest_id = max((entry.highest_id for entry in ledger), default=0)
        pending_df = self._numbered(
            self._offered(~is_committed, *VALUE_COLUMNS), start=highest_id + 1
        )
        batch_stats = sorted(
            pending_df.groupBy("batch").agg(count("*"), F.max("id")).collect()
        )

        for batch_number, (batch, row_count, last_id) in enumerate(
            batch_stats, start=len(committed_counts) + 1
        ):
            batch_df = pending_df.filter(col("batch") == batch)
            self.warehouse.write(
                TABLE_NAME,
                filter_valid_rows(batch_df).select(*SHIPMENTS.columns, "batch"),
                batch_number,
            )
            if should_stop(batch_number):
                return False
            self.warehouse.quarantine(
                TABLE_NAME, rejected(batch_df).drop("id"), batch_number
            )
            highest_id = last_id or highest_id
            entry = {"batch": batch, "offered": row_count, "highest_id": highest_id}
            self.warehouse.write(
                LEDGER,
                create_literal_df(self.warehouse.spark, [entry], LEDGER_SCHEMA),
                batch_number,
            )
        return True

    def summary(self) -> DataFrame:
        """Return the loaded and rejected row counts, id range and total loaded quantity per batch."""
        df = self.warehouse.read_with_quarantine(
            TABLE_NAME, f"batch string, id bigint, qty bigint, {VIOLATION} string"
        )
        return df.groupBy("batch").agg(
            count("id").alias("loaded"),
            count(VIOLATION).alias("rejected"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.sum(when(col(VIOLATION).isNull(), col("qty"))).alias("total_qty"),
        )

    def _offered(self, batch_filter: Column, *columns: str) -> DataFrame:
        batch = coalesce(
            date_format(utc_date(col("issued_at")), "yyyy-MM"), lit(UNDATED)
        )
        return get_distinct_inserts(
            self.feed.withColumn("batch", batch).filter(batch_filter), "batch", *columns
        )

    def _numbered(self, inserts: DataFrame, start: int) -> DataFrame:
        """Validate all pending batches together, assign ids to valid rows, and materialize them in batch order."""
        validated_df = screen(inserts, SHIPMENTS, self.parents, FEED_RULES)
        return add_row_numbers(
            validated_df, ["batch", "seq"], "id", start, where=col(VIOLATION).isNull()
        )
