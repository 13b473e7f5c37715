"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import get_sample_folder

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  WORDS\n",
    "it's 12,345.6% of <|endoftext|> they'll'd",
    "ÀÉÎ ẞß İı Σς J̌ é ́ no break line\u0085next\x1cfile\x00nul﻿",
    "漢字かな 한국어 русский العربية 😀👩‍👩‍👧",
    "a" * 3000 + " " * 500 + "!" * 700,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key document hash at count score size tokens set_id component row strength ids vector partition digest"


def generate_text(seed: int, num_words: int, vocabulary: Sequence[str] = ()) -> str:
    """Generate random text from ``vocabulary``. By default, words are varied enough that no texts share a phrase."""
    rng = random.Random(seed)
    if vocabulary:
        return " ".join(rng.choices(vocabulary, k=num_words))
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (id, text) rows covering null ids, null texts, a very long text, a duplicate row and a duplicate id."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 40_000, generate_text(2, 500).split())],
            start=-2,
        )
    )
    return [
        *rows,
        (50, "the same row"),
        (50, "the same row"),
        (50, "another text"),
        (None, "no id"),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with a few partitions and extra columns that collide with the operators' internal names."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    df = spark.createDataFrame(table).coalesce(3)
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES.split()
            if name not in df.columns
        }
    )


def read_sample_rows(table: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{get_sample_folder(scale)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def run_sql(sql: str) -> list[tuple]:
    """Run a query in DuckDB against the smallest sample dataset and return its rows."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table in ("documents", "pages"):
            connection.read_parquet(
                f"{get_sample_folder('sf0.001')}/{table}.parquet"
            ).create_view(table)
        return connection.sql(sql).fetchall()
