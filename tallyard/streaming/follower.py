"""Base class for writing a stream to warehouse tables with exactly-once semantics across restarts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame

from tallyard.sources.scratch import materialize, scratch_scope
from tallyard.sources.warehouse import Warehouse


class StreamingView(ABC):
    """A materialized view maintained by a streaming query, whose checkpoint is stored alongside its tables.

    Any session can :meth:`read` the view, even while another session is running the query.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"
    # If True, the view keeps its state in a table, so store() receives raw micro-batches and must transform them.
    remembers_in_table: ClassVar[bool] = False

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark

    def prepare(self) -> None:
        """Run setup once per run rather than per micro-batch, such as deduplicating a master table."""

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, particularly the stateful ones."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a transformed micro-batch as version ``batch_id``. A failed batch is replayed with the same ID."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the currently stored contents of the view."""

    def follow(self, stream_df: DataFrame, poll_every: str | None = None) -> DataFrame:
        """Process all data that has arrived since the last run and return the updated view.

        If ``poll_every`` is set to a trigger interval such as ``1 minute``, run until the query is stopped.
        """
        self.prepare()
        trigger = (
            {"processingTime": poll_every} if poll_every else {"availableNow": True}
        )
        output_df = stream_df if self.remembers_in_table else self.transform(stream_df)
        query = (
            output_df.writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", f"{self.warehouse.folder}/_streams/{self.name}"
            )
            .trigger(**trigger)
            .foreachBatch(self._handle)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that stateful operators run exactly once. Reading it back in the caller's session
        # re-enables AQE, which stateful streaming queries disable but skewed keys need.
        with scratch_scope(self.spark):
            self.store(materialize(batch_df, self.spark), batch_id)
