"""Bounded, deterministic sampling for fitting small models on the driver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64

from tallyard.operators.joins import skew_join


def bounded_sample(df: DataFrame, size: int, strata: str | None = None) -> pa.Table:
    """Collect at most ``size`` rows in pseudorandom order, selected by a hash of their values.

    The ``strata`` column must not contain nulls. Each stratum gets a roughly equal share of the sample, limited by its
    row count. A map-side filter keeps only about twice the sample size per stratum, so no task sorts a whole stratum.
    The input is read twice.
    """
    if strata:
        with_counts = skew_join(
            df, df.groupBy(strata).agg(count("*").alias("_rows")), strata
        )
    else:
        with_counts = df.withColumn("_rows", lit(df.count()))
    expected_rank = (xxhash64(*df.columns) / 2.0**64 + 0.5) * col("_rows")
    candidates = with_counts.filter(expected_rank <= 2 * size + 100)
    return candidates.orderBy(expected_rank).limit(size).select(*df.columns).toArrow()


def filter_by_sample_keys(df: DataFrame, keys: pa.Table) -> DataFrame:
    """Return the rows that match the sample keys, using a broadcast semi join to avoid shuffling ``df``."""
    return df.join(
        broadcast(df.sparkSession.createDataFrame(keys)), keys.column_names, "semi"
    )
