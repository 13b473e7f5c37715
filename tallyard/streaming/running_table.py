"""A merge-on-read table that a stream can update without a full rewrite on every micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tallyard.functions.logic import all_not_null
from tallyard.operators.joins import anti_join, semi_join
from tallyard.operators.keys import Keys, to_key_list, last_per_key
from tallyard.sources.warehouse import Warehouse

# Merges changes from any number of batches into a table with the same columns and returns the updated table.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table stored as a snapshot plus subsequent change batches, which are merged at read time.

    The first batch and every ``rewrite_every``-th batch compact the table into a new snapshot. Writes are versioned
    by batch ID, so replaying a batch is idempotent.
    """

    warehouse: Warehouse
    name: str
    initial: DataFrame
    merge: MergeFunction
    rewrite_every: int = 20

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        if batch_id % self.rewrite_every == 0:
            self.warehouse.write_once(
                self.name, lambda: self.merge(self.read(), changes_df), batch_id
            )
        else:
            self.warehouse.write_once(self._changes_name, lambda: changes_df, batch_id)

    def read(self) -> DataFrame:
        snapshot_version = max(self.warehouse.versions(self.name), default=-1)
        snapshot_df = (
            self.initial
            if snapshot_version < 0
            else self.warehouse.read(self.name, snapshot_version)
        )
        if (
            max(self.warehouse.versions(self._changes_name), default=-1)
            <= snapshot_version
        ):
            return snapshot_df
        return self.merge(
            snapshot_df,
            self.warehouse.read_batches(
                self._changes_name, snapshot_df.schema, after=snapshot_version
            ),
        )

    @property
    def _changes_name(self) -> str:
        return f"{self.name}_changes"


def merge_latest(keys: Keys, order_by: str) -> MergeFunction:
    """Return an upsert function that keeps the row with the highest ``order_by`` per key. Unchanged keys skip aggregation.

    A row with a null ``order_by`` has never been updated and is superseded by any change, so it is joined only once.
    """

    def merge(target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        candidates_df = semi_join(
            target_df.filter(all_not_null(order_by)), changes_df, keys
        ).unionByName(changes_df)
        return anti_join(target_df, changes_df, keys).unionByName(
            last_per_key(candidates_df, keys, order_by)
        )

    return merge


def merge_aggregates(
    keys: Keys, **aggregates: Callable[[str], Column]
) -> MergeFunction:
    """Return a merge function that aggregates each named column per key with its given function, such as sum or min."""

    def merge(target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_func(column).alias(column) for column, agg_func in aggregates.items()
        ]
        return (
            target_df.unionByName(changes_df)
            .groupBy(*to_key_list(keys))
            .agg(*agg_exprs)
        )

    return merge
