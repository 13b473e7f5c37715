"""Track which feed rows a shipments snapshot has already processed, so that replaying the feed is idempotent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tallyard.model.tables import SHIPMENT_FEED, SHIPMENTS
from tallyard.operators.joins import flag_matches
from tallyard.sources.dataset import Dataset
from tallyard.sources.warehouse import Warehouse

_PROCESSED_TABLE = "shipment_feed_taken"
_PROCESSED_METADATA_KEY = "feed_taken"


class ProcessedFeedTracker:
    """Records each run's newly processed feed rows in a directory listed in the shipments snapshot's metadata.

    A run that stops before writing its snapshot therefore has no effect, and a fresh load resets the tracking.
    """

    def __init__(self, dataset: Dataset) -> None:
        self._data = dataset
        self._folders = dataset.notes(SHIPMENTS).get(_PROCESSED_METADATA_KEY, [])

    def feed(self) -> DataFrame:
        """Return the feed with a ``taken`` flag that marks already processed rows.

        Rows are matched on ``seq`` and a content hash, so a new feed may reuse a ``seq``.
        """
        feed = self._data[SHIPMENT_FEED]
        if not self._folders:
            return feed.withColumn("taken", lit(False))
        processed_df = self._data.spark.read.schema(
            "seq bigint, content bigint"
        ).parquet(*self._folders)
        return flag_matches(
            feed.withColumn("content", _content()),
            processed_df,
            processed_df.columns,
            "taken",
        ).drop("content")

    def remember(self, feed: DataFrame, warehouse: Warehouse) -> dict[str, list[str]]:
        """Record the rows not yet flagged as ``taken`` and return the metadata to store with the new snapshot."""
        warehouse.write(
            _PROCESSED_TABLE,
            feed.filter(~col("taken")).select("seq", _content().alias("content")),
        )
        return {
            _PROCESSED_METADATA_KEY: [*self._folders, warehouse.path(_PROCESSED_TABLE)]
        }


def _content() -> Column:
    return xxhash64(*SHIPMENT_FEED.columns)
