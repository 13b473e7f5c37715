"""Streaming views over the log of grant and revoke statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    col,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    unix_micros,
    when,
)

from tallyard.access.rights import (
    GRANTEE_RIGHT_COLUMNS,
    RIGHT_COLUMNS,
    is_grant,
    explode_right_events,
    get_grant_status,
)
from tallyard.functions.logic import all_not_null
from tallyard.functions.numbers import bigint
from tallyard.model.tables import GRANT_LOG
from tallyard.operators.joins import anti_join, skew_join
from tallyard.session import get_tile_rows
from tallyard.sources.literals import create_empty_df
from tallyard.sources.scratch import materialize
from tallyard.sources.warehouse import Warehouse
from tallyard.streaming.follower import StreamingView
from tallyard.streaming.running_table import MergeOnReadTable, merge_latest

_MICROS_PER_SECOND = 1_000_000


class CurrentGrants(StreamingView):
    """Tracks the rights currently held by each grantee.

    A revoked right is removed from the table but kept in the state store, so a late-arriving older grant cannot
    restore it.
    """

    name = "held_rights"
    output_mode = "update"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        empty_df = get_grant_status(
            create_empty_df(self.spark, GRANT_LOG.schema)
        ).withColumn("batch", bigint(None))
        self.held = MergeOnReadTable(warehouse, self.name, empty_df, self._merge)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return get_grant_status(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.held.apply(batch_df.withColumn("batch", bigint(batch_id)), batch_id)

    def read(self) -> DataFrame:
        return self.held.read().select(*GRANTEE_RIGHT_COLUMNS, "last_seq", "grantable")

    @staticmethod
    def _merge(table: DataFrame, changes_df: DataFrame) -> DataFrame:
        return merge_latest(GRANTEE_RIGHT_COLUMNS, "batch")(table, changes_df).filter(
            "held"
        )


class ShortLivedGrants(StreamingView):
    """Emits an alert for each grant and subsequent revoke that share rights and are at most ``within_seconds`` apart.

    Statement history is kept in a table rather than the state store, and each batch reads only the time range it can
    match. Event time is bucketed into slots of ``within_seconds`` and the slot is part of the join key, so a revoke
    joins only to grants in its own and the previous slot. Grants in a skewed slot are salted across up to ``salts``
    keys, and each revoke is replicated to all of them. ``within_seconds`` must not change between runs of a stream.
    """

    name = "short_lived_grants"
    remembers_in_table = True

    def __init__(
        self, warehouse: Warehouse, within_seconds: int, salts: int = 8
    ) -> None:
        super().__init__(warehouse)
        if within_seconds <= 0 or salts <= 0:
            raise ValueError("within_seconds and salts must be positive")
        self.span = within_seconds * _MICROS_PER_SECOND
        self.salts = salts

    def transform(
        self, stream_df: DataFrame, history_df: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per right shared by a grant and a revoke in the window, unless both are in ``history_df``."""
        log_df = stream_df.withColumn("new", lit(True))
        log_df = (
            log_df
            if history_df is None
            else log_df.unionByName(history_df.withColumn("new", lit(False)))
        )
        events_df = explode_right_events(
            self._in_shared_slots(log_df), "new", "slot", "salt"
        )
        join_keys = [*GRANTEE_RIGHT_COLUMNS, "slot", "salt"]
        event_columns = [*join_keys, "seq", _issued_at_micros(), "new"]
        grants_df = (
            events_df.filter(is_grant())
            .select(event_columns)
            .toDF(*join_keys, "grant_seq", "granted", "new_grant")
        )
        revokes_df = (
            events_df.filter(~is_grant())
            .select(event_columns)
            .toDF(*join_keys, "revoke_seq", "revoked", "new_revoke")
        )
        in_window = (col("revoked") - col("granted")).between(0, self.span)
        is_new = col("new_grant") | col("new_revoke")
        return grants_df.join(revokes_df, join_keys).filter(
            is_new & in_window & (col("revoke_seq") > col("grant_seq"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        history_table = f"{self.name}_statements"
        distinct_arrays = {
            name: array_distinct(name) for name in ("objects", "privileges")
        }
        valid_df = batch_df.filter(
            col("action").isin("grant", "revoke") & all_not_null("grantee", "issued_at")
        )
        min_micros, max_micros = (
            micros or 0
            for micros in valid_df.agg(
                F.min(_issued_at_micros()), F.max(_issued_at_micros())
            ).first()
        )
        valid_df = valid_df.withColumns(
            {**distinct_arrays, "micros": _issued_at_micros()}
        )
        history_df = self.warehouse.read_batches(
            history_table, valid_df.schema, before=batch_id
        )
        history_df = history_df.filter(
            col("micros").between(min_micros - self.span, max_micros + self.span)
        )
        # Deduplicate before the join to avoid fan-out. A duplicate shares its original's timestamp, so both are in range.
        new_df = self.warehouse.write(
            history_table,
            anti_join(valid_df.dropDuplicates(["seq"]), history_df, "seq"),
            batch_id,
        )
        # A statement never spans batches, so all rights shared by two statements are matched in the same batch.
        grouped_pairs = self.transform(new_df, history_df).groupBy(
            "grant_seq", "revoke_seq", "grantee"
        )
        self.warehouse.write(
            self.name,
            grouped_pairs.agg(count_distinct(*RIGHT_COLUMNS).alias("rights")),
            batch_id,
        )

    def read(self) -> DataFrame:
        schema = "grant_seq bigint, revoke_seq bigint, grantee string, rights bigint"
        return self.warehouse.read_batches(self.name, schema)

    def _in_shared_slots(self, log_df: DataFrame) -> DataFrame:
        """Explode statements to each ``slot`` and ``salt`` where they could match another for the same grantee."""
        current_slot, previous_slot = (
            micros - pmod(micros, lit(self.span))
            for micros in (_issued_at_micros(), _issued_at_micros() - self.span)
        )
        slotted_df = log_df.withColumn(
            "slot",
            explode(
                when(is_grant(), array(current_slot)).otherwise(
                    array(current_slot, previous_slot)
                )
            ),
        )
        grant_count = count_if(is_grant())
        can_match = (grant_count > 0) & bool_or(~is_grant()) & bool_or("new")
        num_salts = least(
            ceil(grant_count / get_tile_rows(self.spark)), lit(self.salts)
        )
        slots_df = (
            slotted_df.groupBy("grantee", "slot")
            .agg(when(can_match, num_salts).alias("salts"))
            .filter(all_not_null("salts"))
        )
        hashed_salt = array(pmod(F.hash("seq"), "salts"))
        all_salts = sequence(bigint(0), col("salts") - 1)
        salt = explode(when(is_grant(), hashed_salt).otherwise(all_salts))
        return materialize(
            skew_join(
                slotted_df, materialize(slots_df), ["grantee", "slot"]
            ).withColumn("salt", salt)
        )


def _issued_at_micros() -> Column:
    return unix_micros("issued_at")
