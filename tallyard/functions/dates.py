"""Date and timestamp helpers that use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    to_timestamp,
    unix_seconds,
)

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(iso_date: str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date such as ``2025-04-01``."""
    return to_timestamp(lit(f"{iso_date}T00:00:00Z"))
