r"""Lossless CSV dump and restore.

Strings are backslash-escaped before quoting. This keeps each record on one line, so large files are splittable,
and prevents the null marker ``\N`` from colliding with a string value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from tallyard.functions.text import escape_line, unescape_line
from tallyard.sources.scratch import materialize_with_count

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class IncompleteDumpError(Exception):
    """Raised when a dump's row count differs from the number of rows written."""


def dump_csv(df: DataFrame, folder: str) -> int:
    """Write the DataFrame as CSV to a new directory and return the row count."""
    observation = Observation()
    observed_df = _map_string_columns(df, escape_line).observe(
        observation, count("*").alias("rows")
    )
    observed_df.write.options(**_CSV_OPTIONS).csv(folder)
    return observation.get["rows"]


def restore_csv(
    spark: SparkSession, folder: str, schema: str, expected_rows: int
) -> DataFrame:
    """Load a dump with the given schema. Fail on a header mismatch, malformed record or row count mismatch."""
    raw_df = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)
        .csv(folder)
    )
    restored_df, row_count = materialize_with_count(
        _map_string_columns(raw_df, unescape_line)
    )
    if row_count != expected_rows:
        raise IncompleteDumpError(
            f"{folder} holds {row_count} rows, but {expected_rows} were written"
        )
    return restored_df


def _map_string_columns(df: DataFrame, func: Callable[[Column], Column]) -> DataFrame:
    return df.withColumns(
        {name: func(col(name)) for name, dtype in df.dtypes if dtype == "string"}
    )
