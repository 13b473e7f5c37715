"""Replay the change feed with sequential semantics and the table's constraints, using set-based operations.

Two properties make this possible. The auto-increment counter does not depend on which shipments exist, since any id
above it is unused. And after any valid insert its id exists, whether the insert was applied or was a duplicate. So the
counter is a running maximum over the feed, and everything else can be resolved within the history of a single id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from tallyard.functions.logic import columns_equal, is_true, all_not_null
from tallyard.functions.numbers import fits_unsigned
from tallyard.operators.constraints import VIOLATION
from tallyard.operators.joins import semi_join, union_all
from tallyard.operators.ordering import OrderedGroups
from tallyard.sources.scratch import materialize
from tallyard.supply.feed import OPERATIONS

APPLIED = "applied"


def replay_feed(
    shipments: DataFrame, validated_feed: DataFrame, last_id: int
) -> DataFrame:
    """Annotate each feed row with its ``outcome``, the ``shipment`` it changed, and that shipment's ``old_qty``.

    ``validated_feed`` must be deduplicated and have a ``violation`` column with each row's constraint violation.
    The auto-increment counter starts at ``last_id``.
    """
    is_insert = columns_equal(op="insert")
    is_delete = columns_equal(op="delete")
    rejection_reason = (
        when(~is_true(col("op").isin(*OPERATIONS)), "ignored")
        .when(~is_delete & all_not_null(VIOLATION), "invalid")
        .when(is_insert & ~fits_unsigned(col("id")), "out_of_range")
        .when(~is_insert & col("id").isNull(), "no_row")
    )
    valid_rows = validated_feed.filter(rejection_reason.isNull()).select(
        "seq", "op", "id", "qty"
    )
    inserts = _assign_auto_increment_ids(valid_rows.filter(is_insert), last_id).filter(
        fits_unsigned(col("id"))
    )
    events = materialize(inserts.unionByName(valid_rows.filter(~is_insert)))

    # Existing rows have a null seq, so they sort first in their id's history and act as the initial insert.
    existing_rows = semi_join(shipments, events, "id").select(
        "id", "qty", lit("insert").alias("op")
    )
    histories = OrderedGroups.of(
        materialize(union_all([events, existing_rows])), "id", "seq"
    )
    histories = _add_last_matching_value(
        histories, "existed", is_insert, where=is_insert | is_delete
    )
    is_applied = is_insert != is_true(col("existed.value"))
    resolved_events = _add_last_matching_value(
        histories, "overwritten", col("qty"), where=is_applied
    ).frame()
    outcomes = resolved_events.filter(all_not_null("seq")).select(
        "seq",
        when(is_applied, APPLIED)
        .when(is_insert, "duplicate")
        .otherwise("no_row")
        .alias("outcome"),
        when(is_applied, col("id")).alias("shipment"),
        when(is_applied & ~is_insert, col("overwritten.value")).alias("old_qty"),
    )
    # A valid row with no outcome is an insert that overflowed the auto-increment counter.
    outcome = coalesce(rejection_reason, "outcome", lit("out_of_range"))
    return (
        validated_feed.join(outcomes, "seq", "left")
        .withColumn("outcome", outcome)
        .drop(VIOLATION)
    )


def _assign_auto_increment_ids(inserts: DataFrame, last_id: int) -> DataFrame:
    """Fill null ids from the counter. A higher explicit id advances the counter, and each null id increments it."""
    ordered = OrderedGroups.sliced(inserts.withColumn("feed", lit(0)), "feed", "seq")
    with_null_count = ordered.running_count("drawn", where=col("id").isNull())
    with_max_offset = with_null_count.running_max(
        "raised", col("id") - col("drawn")
    ).frame()
    counter = greatest("raised", lit(last_id)) + col("drawn")
    return with_max_offset.withColumn("id", coalesce("id", counter)).select(
        *inserts.columns
    )


def _add_last_matching_value(
    histories: OrderedGroups, name: str, value: Column, where: Column
) -> OrderedGroups:
    """Add a struct column with the ``value`` of the most recent preceding row that matches ``where``."""
    with_latest = histories.running_max(
        "_latest", when(where, struct("seq", value.alias("value")))
    )
    return with_latest.previous(name, col("_latest"))
