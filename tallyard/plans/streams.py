"""Streaming jobs over the shipment feed and the grant log.

Each job processes the available files and returns its output table. Rerun it with the same ``out_dir`` to resume
after a stop or to process new files, or set ``poll_every`` to keep it running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyard.model.tables import (
    GRANT_LOG,
    PROJECTS,
    SHIPMENT_FEED,
    SHIPMENTS,
    SUPPLIERS,
)
from tallyard.sources.dataset import Dataset
from tallyard.sources.warehouse import Warehouse
from tallyard.streaming.grants import CurrentGrants, ShortLivedGrants
from tallyard.streaming.shipments import (
    CoverageProgress,
    DailySupply,
    ProjectTotals,
    ShipmentReplica,
    ShipmentIngest,
)
from tallyard.supply import defaults


def stream_shipment_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Validate incoming shipments against the master tables, and load or quarantine each exactly once."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    return ShipmentIngest(warehouse, data.parents(SHIPMENTS)).follow(
        data.stream(SHIPMENT_FEED), poll_every
    )


def stream_shipment_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Merge CDC events into a replica of the shipments table, handling late, duplicate and out-of-order events."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    return ShipmentReplica(warehouse, data[SHIPMENTS]).follow(
        data.stream(SHIPMENT_FEED), poll_every
    )


def stream_view_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_every: str | None = None,
    project_name: str = defaults.PROJECT_NAME,
) -> DataFrame:
    """Incrementally update the shipment count and total quantity per part for projects named ``project_name``."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    totals = ProjectTotals(
        warehouse, data[SHIPMENTS], data.master(PROJECTS), project_name
    )
    return totals.follow(data.stream(SHIPMENT_FEED), poll_every)


def stream_daily_supply(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Aggregate incoming shipments by issue date and supplier city, updating earlier dates when late data arrives."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    return DailySupply(warehouse, data.master(SUPPLIERS)).follow(
        data.stream(SHIPMENT_FEED), poll_every
    )


def stream_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_every: str | None = None,
    supplier: str = defaults.SUPPLIER,
) -> DataFrame:
    """Track each project's coverage of a supplier's parts as shipments arrive, and the event that completes it."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    return CoverageProgress(warehouse, data[SHIPMENTS], supplier).follow(
        data.stream(SHIPMENT_FEED), poll_every
    )


def stream_current_grants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Maintain the table of current privileges from grant and revoke events that may arrive out of order."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    return CurrentGrants(warehouse).follow(data.stream(GRANT_LOG), poll_every)


def stream_short_lived_grants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_every: str | None = None,
    within_seconds: int = 3600,
    salts: int = 8,
) -> DataFrame:
    """Emit an alert whenever a privilege is revoked within ``within_seconds`` of being granted.

    ``salts`` is the number of salt buckets used to spread a skewed grantee's events across tasks.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    return ShortLivedGrants(warehouse, within_seconds, salts).follow(
        data.stream(GRANT_LOG), poll_every
    )
