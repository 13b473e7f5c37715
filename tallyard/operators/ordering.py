"""Order-dependent operations that avoid sorting a whole table or a whole hot key in a single task."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tallyard.functions.logic import is_true
from tallyard.operators.joins import skew_join
from tallyard.operators.keys import Keys, to_key_list
from tallyard.session import get_max_group_rows, get_shuffle_partitions
from tallyard.sources.scratch import materialize

_SLICE_COLUMN = "_slice"

_ColumnFunction = Callable[..., Column]
_WindowExpression = Callable[[WindowSpec], Column]


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    where: Column | None = None,
    bounds: Sequence[int] | None = None,
) -> DataFrame:
    """Add a bigint column of consecutive row numbers beginning at ``start``. ``order_by`` must have no ties.

    Rows that do not match ``where`` get null. The rows are range-partitioned, sorted and materialized, so their
    numbers are stable across reads; only one count per partition is collected to the driver.

    Spark evaluates the input twice to find the range boundaries. If that is expensive, pass ``bounds`` for the first
    sort column, computed from a cheaper source with :func:`compute_range_bounds`.
    """
    sort_cols = [desc("_counted"), *order_by]
    flagged = df.withColumn("_counted", lit(True) if where is None else is_true(where))
    partitioned = (
        flagged.repartitionByRange(*sort_cols)
        if bounds is None
        else _repartition_by_bounds(flagged, order_by[0], bounds)
    )
    partitioned = partitioned.sortWithinPartitions(*sort_cols)
    # The generated IDs are consecutive within a partition, so one offset per partition converts them to row numbers.
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    indexed = materialize(partitioned.withColumns(position_cols))

    partition_stats = sorted(
        indexed.groupBy("_range").agg(F.min("_place"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 0)
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = start - min_id
        start += row_count
    row_number = col("_place") + _array_literal(offsets)[col("_range")]
    return indexed.withColumn(output_col, when(col("_counted"), row_number)).drop(
        "_counted", *position_cols
    )


def compute_range_bounds(df: DataFrame, column: str) -> list[int]:
    """Return bounds that split a non-null bigint column into balanced ranges, at most one per shuffle partition."""
    spark = df.sparkSession
    max_ranges = get_shuffle_partitions(spark)
    quantile_expr = expr(
        f"percentile_approx(`{column}`, array({', '.join(f'{i / max_ranges}d' for i in range(max_ranges))}))"
    )
    row_count, quantiles = df.agg(count("*"), quantile_expr).first()
    num_ranges = min(max_ranges, math.ceil(row_count / get_max_group_rows(spark)))
    return [quantiles[i * max_ranges // num_ranges] for i in range(1, num_ranges)]


def _repartition_by_bounds(
    df: DataFrame, column: str, bounds: Sequence[int]
) -> DataFrame:
    """Create one partition per range for the rows to be numbered, followed by one per range for the rest."""
    bucketed = df.withColumn("_cut", lit(0))
    bounds_array = _array_literal(bounds)
    for bit in reversed(range(len(bounds).bit_length())):
        candidate = col("_cut") + (1 << bit)
        reaches_bound = col(column) >= get(bounds_array, candidate - 1)
        bucketed = bucketed.withColumn(
            "_cut", when(reaches_bound, candidate).otherwise(col("_cut"))
        )
    num_ranges = len(bounds) + 1
    partition_id = col("_cut") + when(col("_counted"), 0).otherwise(num_ranges)
    return bucketed.repartitionById(2 * num_ranges, partition_id).drop("_cut")


def _array_literal(values: Sequence[int]) -> Column:
    return from_json(lit(json.dumps(values)), "array<bigint>")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows ordered within each key, with window functions that stay parallel under key skew.

    Groups in ``short`` use regular windows. Any groups above the session's row limit are range-partitioned into
    ``slices``: a function is evaluated within each slice, then combined with one summary row per other slice.
    """

    keys: list[str]
    order: list[str]
    short: DataFrame
    slices: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, keys: Keys, order_by: Keys) -> OrderedGroups:
        """Group the rows by ``keys``. ``order_by`` sorts ascending with nulls first; ties are in arbitrary order."""
        keys = to_key_list(keys)
        order_by = to_key_list(order_by)
        group_sizes = df.groupBy(*keys).agg(count("*").alias("_size"))
        hot_keys = group_sizes.filter(
            col("_size") > get_max_group_rows(df.sparkSession)
        ).select(*keys)
        if hot_keys.isEmpty():
            return cls(keys, order_by, df, None)
        hot_keys = materialize(hot_keys)
        hot_groups = cls.sliced(skew_join(df, hot_keys, keys, "semi"), keys, order_by)
        return replace(hot_groups, short=skew_join(df, hot_keys, keys, "anti"))

    @classmethod
    def sliced(cls, df: DataFrame, keys: Keys, order_by: Keys) -> OrderedGroups:
        """Like :meth:`of`, for groups that are known to be large, such as a whole table under a constant key."""
        keys = to_key_list(keys)
        order_by = to_key_list(order_by)
        slices = materialize(
            df.repartitionByRange(*keys, *order_by).withColumn(
                _SLICE_COLUMN, spark_partition_id()
            )
        )
        return cls(keys, order_by, df.limit(0), slices)

    def frame(self) -> DataFrame:
        """Return all rows as a DataFrame, including the columns added so far."""
        return (
            self.short
            if self.slices is None
            else self.short.unionByName(self.slices.drop(_SLICE_COLUMN))
        )

    def previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the previous row's value (``lag``), or null on a group's first row."""
        return self._neighbour(name, value, lag, max_by)

    def following(self, name: str, value: Column) -> OrderedGroups:
        """Add the next row's value (``lead``), or null on a group's last row."""
        return self._neighbour(name, value, lead, min_by)

    def changes(self, state: Column, initial: Column | None = None) -> OrderedGroups:
        """Keep rows whose state differs from the previous row's. Each group starts in ``initial`` (default null)."""
        # Wrapping in a struct distinguishes a null previous state from a missing previous row.
        lagged = self.previous("_before", struct(state.alias("state")))
        previous_state = when(
            col("_before").isNotNull(), col("_before.state")
        ).otherwise(initial)
        return lagged._map(
            lambda df: df.filter(~state.eqNullSafe(previous_state)).drop("_before")
        )

    def running_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the cumulative sum up to and including the current row, treating nulls as 0."""
        value = coalesce(value, lit(0))
        return self._running(
            name, value, F.sum, lambda own, carried: own + coalesce(carried, lit(0))
        )

    def running_count(self, name: str, where: Column | None = None) -> OrderedGroups:
        """Add the cumulative count of rows matching ``where``, up to and including the current row."""
        return self.running_sum(name, lit(1) if where is None else where.cast("int"))

    def running_max(self, name: str, value: Column) -> OrderedGroups:
        """Add the maximum non-null value up to and including the current row."""
        return self._running(name, value, F.max, greatest)

    def _neighbour(
        self,
        name: str,
        value: Column,
        offset_fn: _ColumnFunction,
        boundary_agg: _ColumnFunction,
    ) -> OrderedGroups:
        wrapped = struct(
            value.alias("value")
        )  # Distinguishes a null value from having no adjacent row in the slice
        with_adjacent = self._add(
            name,
            own=lambda window: offset_fn(wrapped).over(window),
            summary=boundary_agg(wrapped, struct(*self.order)),
            carry=lambda window: offset_fn("_summary").over(window),
            combine=coalesce,
        )
        return with_adjacent._map(lambda df: df.withColumn(name, col(name)["value"]))

    def _running(
        self,
        name: str,
        value: Column,
        agg_fn: _ColumnFunction,
        combine: _ColumnFunction,
    ) -> OrderedGroups:
        return self._add(
            name,
            own=lambda window: agg_fn(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            summary=agg_fn(value),
            carry=lambda window: agg_fn("_summary").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            combine=combine,
        )

    def _add(
        self,
        name: str,
        own: _WindowExpression,
        summary: Column,
        carry: _WindowExpression,
        combine: _ColumnFunction,
    ) -> OrderedGroups:
        """Add the window expression ``own``. For sliced groups, combine it with ``carry`` over the slice summaries."""
        short = self.short.withColumn(
            name, own(Window.partitionBy(*self.keys).orderBy(*self.order))
        )
        if self.slices is None:
            return replace(self, short=short)

        slice_key = [*self.keys, _SLICE_COLUMN]
        summaries = self.slices.groupBy(*slice_key).agg(summary.alias("_summary"))
        carried = summaries.select(
            *slice_key,
            carry(Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)).alias(
                "_carried"
            ),
        )
        windowed = self.slices.withColumn(
            name, own(Window.partitionBy(*slice_key).orderBy(*self.order))
        )
        slices = windowed.join(carried, slice_key).withColumn(
            name, combine(col(name), col("_carried"))
        )
        return replace(self, short=short, slices=slices.drop("_carried"))

    def _map(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        return replace(
            self,
            short=transform(self.short),
            slices=None if self.slices is None else transform(self.slices),
        )
