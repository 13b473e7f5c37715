"""Streaming views maintained incrementally from the shipment change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from tallyard.functions.dates import utc_date
from tallyard.functions.logic import columns_equal, all_not_null
from tallyard.functions.numbers import bigint, sum_or_zero
from tallyard.model.tables import SHIPMENTS
from tallyard.operators.changes import delete
from tallyard.operators.constraints import (
    VIOLATION,
    Tables,
    filter_valid_rows,
    outcome,
    rejected,
    screen,
)
from tallyard.operators.joins import anti_join, semi_join, skew_join
from tallyard.sources.literals import create_empty_df
from tallyard.sources.scratch import materialize
from tallyard.sources.warehouse import Warehouse
from tallyard.streaming.follower import StreamingView
from tallyard.streaming.running_table import (
    MergeOnReadTable,
    merge_aggregates,
    merge_latest,
)
from tallyard.supply.feed import (
    FEED_RULES,
    MISSING_ID,
    OPERATIONS,
    UNKNOWN_OP,
    VALUE_COLUMNS,
    get_keyed_changes,
    is_keyed_change,
)
from tallyard.supply.questions import supplier_parts, filter_shipments_by_project_name


class ShipmentIngest(StreamingView):
    """Deduplicates inserts, appends the valid ones to a table and quarantines the rest."""

    name = "ingested_shipments"

    def __init__(self, warehouse: Warehouse, parents: Tables) -> None:
        super().__init__(warehouse)
        self.parents = parents

    def prepare(self) -> None:
        self.parents = {
            spec: materialize(df.select(spec.key).distinct())
            for spec, df in self.parents.items()
        }

    def transform(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_inserts(stream, *VALUE_COLUMNS)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        validated_df = materialize(screen(batch, SHIPMENTS, self.parents, FEED_RULES))
        self.warehouse.write(self.name, filter_valid_rows(validated_df), batch_id)
        self.warehouse.quarantine(self.name, rejected(validated_df), batch_id)

    def read(self) -> DataFrame:
        schema = f"seq bigint, {SHIPMENTS.schema}, {VIOLATION} string"
        return self.warehouse.read_with_quarantine(self.name, schema).select(
            "seq", *VALUE_COLUMNS, outcome("loaded")
        )


class ShipmentReplica(StreamingView):
    """A replica of shipments that applies the change with the highest ``seq`` for each id.

    The replica stores that ``seq`` and keeps tombstones for deleted rows, so a late-arriving older change cannot
    overwrite or restore a row. Feed rows with a missing id or an unknown operation are quarantined with the reason,
    once per ``seq``.
    """

    name = "shipments_copy"

    def __init__(self, warehouse: Warehouse, shipments: DataFrame) -> None:
        super().__init__(warehouse)
        initial_df = shipments.withColumns(
            {"seq": bigint(None), "op": lit(None).cast("string")}
        )
        self.copy = MergeOnReadTable(
            warehouse, self.name, initial_df, merge_latest("id", "seq")
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    def store(self, batch: DataFrame, batch_id: int) -> None:
        already_quarantined = self.warehouse.read_quarantine(
            self.name, "seq bigint", before=batch_id
        )
        rejected_df = anti_join(
            batch.filter(~is_keyed_change()).distinct(), already_quarantined, "seq"
        )
        reason = when(col("op").isin(*OPERATIONS), MISSING_ID).otherwise(UNKNOWN_OP)
        self.warehouse.quarantine(
            self.name, rejected_df.withColumn(VIOLATION, reason), batch_id
        )
        self.copy.apply(get_keyed_changes(batch), batch_id)

    def read(self) -> DataFrame:
        return delete(self.copy.read(), columns_equal(op="delete")).select(
            *SHIPMENTS.columns
        )


class ProjectTotals(StreamingView):
    """Count and total quantity of existing and newly inserted shipments per part, for projects with a given name."""

    name = "project_totals"

    def __init__(
        self,
        warehouse: Warehouse,
        shipments: DataFrame,
        projects: DataFrame,
        project_name: str,
    ) -> None:
        super().__init__(warehouse)
        self.projects = projects
        self.project_name = project_name
        merge_totals = merge_aggregates("pno", shipments=F.sum, total_qty=F.sum)
        self.totals = MergeOnReadTable(
            warehouse, self.name, self._per_part(shipments), merge_totals
        )

    def prepare(self) -> None:
        self.projects = materialize(
            self.projects.filter(columns_equal(jname=self.project_name)).select(
                "jno", "jname"
            )
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_inserts(stream, "pno", "jno", "qty")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.apply(self._per_part(batch), batch_id)

    def read(self) -> DataFrame:
        return self.totals.read()

    def _per_part(self, shipments: DataFrame) -> DataFrame:
        return _aggregate_totals(
            filter_shipments_by_project_name(
                shipments.filter(all_not_null("pno")), self.projects, self.project_name
            ),
            "pno",
        )


class DailySupply(StreamingView):
    """Count and total quantity of inserts per UTC issue date and supplier city. Late rows update their issue date."""

    name = "daily_supply"

    def __init__(self, warehouse: Warehouse, suppliers: DataFrame) -> None:
        super().__init__(warehouse)
        self.cities = suppliers.select("sno", "city")
        empty_df = create_empty_df(
            self.spark,
            "issued_on date, city string, shipments bigint, total_qty bigint",
        )
        merge_totals = merge_aggregates(
            ["issued_on", "city"], shipments=F.sum, total_qty=F.sum
        )
        self.totals = MergeOnReadTable(warehouse, self.name, empty_df, merge_totals)

    def prepare(self) -> None:
        self.cities = materialize(self.cities)

    def transform(self, stream: DataFrame) -> DataFrame:
        with_issue_date = stream.filter(all_not_null("issued_at")).withColumn(
            "issued_on", utc_date(col("issued_at"))
        )
        return _deduplicate_inserts(with_issue_date, "issued_on", "sno", "qty")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.apply(
            _aggregate_totals(
                skew_join(batch, self.cities, "sno", "left"), "issued_on", "city"
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.totals.read()


class CoverageProgress(StreamingView):
    """Tracks how many of a supplier's parts each project has received, and the ``seq`` at which it had them all.

    Only projects that newly receive a required part are reported. The set of required parts is fixed on the first
    run. Only the lowest ``seq`` per project and part matters, so duplicate and late rows need no state beyond the
    stored receipts table.
    """

    name = "coverage_progress"

    def __init__(
        self, warehouse: Warehouse, shipments: DataFrame, supplier: str
    ) -> None:
        super().__init__(warehouse)
        warehouse.write_once(
            "coverage_range", lambda: supplier_parts(shipments, supplier)
        )
        self.required = warehouse.read("coverage_range")
        self.size = self.required.count()

        initial_receipts = self._receipts(
            shipments.withColumn("seq", bigint(None)), had_before=True
        )
        merge_earliest = merge_aggregates(["jno", "pno"], seq=F.min, had_before=bool_or)
        self.receipts = MergeOnReadTable(
            warehouse, "coverage_receipts", initial_receipts, merge_earliest
        )
        empty_df = self._progress(initial_receipts.limit(0), batch=0)
        self.progress = MergeOnReadTable(
            warehouse, self.name, empty_df, merge_latest("jno", "batch")
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(columns_equal(op="insert")).select("seq", "jno", "pno")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_receipts = self._receipts(batch, had_before=False)
        self.receipts.apply(new_receipts, batch_id)
        self.progress.apply(
            self._progress(
                semi_join(self.receipts.read(), new_receipts, "jno"), batch_id
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.progress.read().drop("batch")

    def _receipts(self, shipments: DataFrame, had_before: bool) -> DataFrame:
        matched_df = skew_join(
            shipments.filter(all_not_null("jno")), self.required, "pno", "semi"
        )
        return matched_df.groupBy("jno", "pno").agg(
            F.min("seq").alias("seq"), lit(had_before).alias("had_before")
        )

    def _progress(self, receipts: DataFrame, batch: int) -> DataFrame:
        last_new_part_seq = F.max(when(~col("had_before"), col("seq")))
        return receipts.groupBy("jno").agg(
            count_if("had_before").alias("matched_before"),
            count("*").alias("matched"),
            bigint(self.size).alias("required"),
            when(count("*") == self.size, last_new_part_seq).alias("completed_seq"),
            bigint(batch).alias("batch"),
        )


def _deduplicate_inserts(stream: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the stream's inserts by ``seq``. There is no watermark, so state keeps one ``seq`` per insert."""
    return (
        stream.filter(columns_equal(op="insert"))
        .select("seq", *columns)
        .dropDuplicates(["seq"])
    )


def _aggregate_totals(shipments: DataFrame, *keys: str) -> DataFrame:
    return shipments.groupBy(*keys).agg(
        count("*").alias("shipments"), sum_or_zero("qty").alias("total_qty")
    )
