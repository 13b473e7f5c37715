"""Validate the shipment change feed and apply it to the table, its version history and its totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tallyard.functions.logic import columns_equal, is_true, all_not_null
from tallyard.functions.numbers import sum_or_zero
from tallyard.model.tables import SHIPMENTS
from tallyard.operators.changes import merge, next_id
from tallyard.operators.constraints import (
    FOREIGN_KEY,
    NOT_NULL,
    UNSIGNED,
    VIOLATION,
    Tables,
    filter_valid_rows,
    screen,
)
from tallyard.operators.joins import flag_matches, semi_join, skew_join, union_all
from tallyard.operators.keys import last_per_key
from tallyard.operators.ordering import OrderedGroups, add_row_numbers
from tallyard.sources.scratch import materialize

OPERATIONS = ("insert", "update", "delete")
VALUE_COLUMNS = SHIPMENTS.value_columns
# Any key that exists in its master table is accepted as is, so the length rule does not apply to the feed.
FEED_RULES = (NOT_NULL, UNSIGNED, FOREIGN_KEY)
# Rejection reasons that take precedence over violations in a feed row's values.
UNKNOWN_OP = "unknown_op"
MISSING_ID = "missing_id"


def get_distinct_inserts(feed: DataFrame, *columns: str) -> DataFrame:
    """Return ``seq`` and the given columns of each insert, dropping duplicate deliveries."""
    return feed.filter(columns_equal(op="insert")).select("seq", *columns).distinct()


def is_keyed_change() -> Column:
    """Return a condition that matches inserts, updates and deletes with a non-null id."""
    return is_true(col("op").isin(*OPERATIONS)) & all_not_null("id")


def get_keyed_changes(feed: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that have a shipment id."""
    return feed.filter(is_keyed_change()).select("id", *VALUE_COLUMNS, "seq", "op")


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return the latest change for each shipment id in the feed."""
    return last_per_key(get_keyed_changes(feed), "id", "seq")


def validate_feed(feed: DataFrame, parents: Tables) -> DataFrame:
    """Deduplicate the feed and add a ``violation`` column, null for valid rows. Deletes skip the value checks."""
    validated_df = screen(feed.distinct(), SHIPMENTS, parents, FEED_RULES)
    reason = (
        when(~is_true(col("op").isin(*OPERATIONS)), UNKNOWN_OP)
        .when(~columns_equal(op="insert") & col("id").isNull(), MISSING_ID)
        .when(~columns_equal(op="delete"), col(VIOLATION))
    )
    return validated_df.withColumn(VIOLATION, reason)


def merge_shipments(shipments: DataFrame, validated_feed: DataFrame) -> DataFrame:
    """Merge the feed's valid changes into shipments. Inserts without an id get ids above any seen so far.

    Rows processed by an earlier run (``taken``) are not reapplied, but still supersede late-arriving older changes.
    """
    valid_df = filter_valid_rows(validated_feed)
    is_new = ~col("taken")
    inserts_without_id = valid_df.filter(col("id").isNull() & is_new).select(
        "seq", *VALUE_COLUMNS
    )
    new_shipments = add_row_numbers(
        inserts_without_id,
        ["seq"],
        "id",
        start=next_id("id", shipments, validated_feed),
    ).drop("seq")
    latest_changes = last_per_key(
        valid_df.select("id", *VALUE_COLUMNS, "seq", "op", "taken"), "id", "seq"
    ).filter(is_new)
    return merge(
        shipments, latest_changes, "id", columns_equal(op="delete")
    ).unionByName(new_shipments)


def evaluate_supplier_updates(
    shipments: DataFrame, feed: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return the ``outcome`` of each shipment's latest update as a supplier change (``old_sno`` to ``asked_sno``)."""
    updates = last_per_key(
        feed.filter(columns_equal(op="update")).select("id", "seq", "sno"), "id", "seq"
    )
    updates = flag_matches(updates, suppliers, "sno", "known").withColumnRenamed(
        "sno", "asked_sno"
    )
    existing_df = shipments.select(
        "id", col("sno").alias("old_sno"), lit(True).alias("stored")
    )
    outcome = (
        when(col("stored").isNull(), "no_row")
        .when(~col("known"), "refused")
        .when(col("asked_sno") == col("old_sno"), "unchanged")
        .otherwise("moved")
    )
    # The semi join can broadcast a small feed, which avoids shuffling all shipments for the outer join.
    joined_df = updates.join(semi_join(existing_df, updates, "id"), "id", "left")
    return joined_df.select(
        "id", "seq", "asked_sno", "old_sno", outcome.alias("outcome")
    )


def versions(shipments: DataFrame, feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of the shipments in the feed, each version valid from ``from_seq`` to ``to_seq``."""
    events = get_keyed_changes(feed).distinct()
    initial_df = semi_join(
        shipments, events, "id"
    )  # seq is null, so these rows sort before the shipment's events
    is_active = ~is_true(columns_equal(op="delete"))
    ordered_events = OrderedGroups.of(
        materialize(union_all([events, initial_df])), "id", "seq"
    )
    state_changes = ordered_events.changes(when(is_active, struct(*VALUE_COLUMNS)))
    intervals = (
        state_changes.following("to_seq", col("seq"))
        .running_count("version", where=is_active)
        .frame()
    )
    return intervals.filter(is_active).select(
        "id", "version", *VALUE_COLUMNS, col("seq").alias("from_seq"), "to_seq"
    )


def project_part_totals(shipments: DataFrame) -> DataFrame:
    """Return the row count (``rows``) and total ``qty`` per project and part."""
    keyed_df = shipments.filter(all_not_null("jno", "pno"))
    return keyed_df.groupBy("jno", "pno").agg(
        count("*").alias("rows"), sum_or_zero("qty").alias("qty")
    )


def compute_changed_totals(
    totals: DataFrame, shipments: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return the old and new values of the totals the feed changes, aggregating only the changed shipments."""
    latest_changes = get_latest_changes(feed)
    removed_df = semi_join(shipments, get_keyed_changes(feed), "id")
    added_df = union_all(
        [
            latest_changes.filter(~columns_equal(op="delete")),
            get_distinct_inserts(feed.filter(col("id").isNull()), *VALUE_COLUMNS),
        ]
    )
    signed_df = union_all(
        [removed_df.withColumn("sign", lit(-1)), added_df.withColumn("sign", lit(1))]
    )
    deltas = (
        signed_df.filter(all_not_null("jno", "pno"))
        .groupBy("jno", "pno")
        .agg(
            F.sum("sign").alias("more_rows"),
            sum_or_zero(col("sign") * col("qty")).alias("more_qty"),
        )
        .filter((col("more_rows") != 0) | (col("more_qty") != 0))
    )
    old_rows = coalesce("rows", lit(0))
    old_qty = coalesce("qty", lit(0))
    return skew_join(deltas, totals, ["jno", "pno"], "left").select(
        "jno",
        "pno",
        old_rows.alias("old_rows"),
        old_qty.alias("old_qty"),
        (old_rows + col("more_rows")).alias("new_rows"),
        (old_qty + col("more_qty")).alias("new_qty"),
    )
