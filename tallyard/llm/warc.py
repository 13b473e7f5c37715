"""Read and write WARC 1.1 files (ISO 28500) as DataFrames of records.

Each record has two binary columns. ``header`` contains the raw WARC fields, plus the HTTP header if the content block
is an HTTP message. ``payload`` contains the rest of the block. Concatenating them with a trailing blank line reproduces
the record byte for byte.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    substring_index,
)

from tallyard.llm.execution import SLICE_BYTES, ColumnBatch, map_partitions
from tallyard.llm.task_files import (
    create_output_folder,
    create_file,
    open_file,
    partition_file_name,
)
from tallyard.sources.files import write_small_file

_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(
    rb"^Content-Length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^Content-Type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)


def header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a WARC or HTTP header string, including the trailing blank line. Fields with null values are omitted."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def warc_field(name: str) -> Column:
    """Extract a WARC field from the ``header`` column, or null if the field is missing."""
    fields = substring_index(col("header").cast("string"), _BLANK_LINE.decode(), 1)
    return nullif(
        regexp_extract(fields, rf"\n(?i:{re.escape(name)}):[ \t]*([^\r\n]*)", 1),
        lit(""),
    )


def write_warc(records: DataFrame, folder: str, compression_level: int = 1) -> int:
    """Write one ``.warc.gz`` file per partition to a new folder and return the number of records written.

    Each record is a separate gzip member. The folder is complete once it has a ``_SUCCESS`` marker. A null payload is
    treated as empty, and rows with a null header are skipped.
    """
    spark = records.sparkSession
    folder = create_output_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        count = 0
        with create_file(folder, partition_file_name("warc.gz")) as file:
            for batch in chain([first_batch], batches):
                count += len(batch)
                for record in batch["record"].to_pylist():
                    file.write(gzip.compress(record, compression_level, mtime=0))
        yield [[count]]

    record_bytes = concat(
        "header", coalesce("payload", lit(b"")), lit(_BLANK_LINE)
    ).alias("record")
    counts = map_partitions(
        records.filter(col("header").isNotNull()).select(record_bytes),
        write_partition,
        "records long",
    )
    num_written = counts.agg(F.sum("records")).collect()[0][0] or 0
    write_small_file(spark, f"{folder}/_SUCCESS", b"")
    return num_written


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path`` as ``file``, ``position``, ``header`` and ``payload``.

    Files are streamed, so they need not fit in memory. A truncated or malformed file fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for file_path in map(
            unquote, chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        ):
            with open_file(file_path) as file:
                stream = (
                    gzip.GzipFile(fileobj=file)
                    if file_path.endswith(".gz")
                    else io.BufferedReader(file)
                )
                yield from _batch_records(file_path, _parse_records(stream, file_path))

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
        .select("path")
    )
    return map_partitions(
        files,
        read_partition,
        "file string, position long, header binary, payload binary",
    )


def _parse_records(stream: BinaryIO, file_path: str) -> Iterator[tuple[bytes, bytes]]:
    while first_line := stream.readline():
        lines = [first_line]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        warc_header = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(warc_header)
        if not first_line.startswith(b"WARC/") or not length_match:
            raise ValueError(
                f"{file_path} holds something that is not a WARC record: {warc_header[:60]!r}"
            )
        block = stream.read(int(length_match[1]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"A record of {file_path} does not end where its length says"
            )
        http_header, blank_line, payload = (
            block.partition(_BLANK_LINE)
            if _HTTP_CONTENT_TYPE.search(warc_header)
            else (b"", b"", block)
        )
        yield warc_header + http_header + blank_line, payload


def _batch_records(
    file_path: str, records: Iterator[tuple[bytes, bytes]]
) -> Iterator[ColumnBatch]:
    rows, batch_bytes = [], 0
    for position, (header, payload) in enumerate(records):
        rows.append((file_path, position, header, payload))
        batch_bytes += len(header) + len(payload)
        if batch_bytes >= SLICE_BYTES:
            yield [list(column) for column in zip(*rows)]
            rows, batch_bytes = [], 0
    if rows:
        yield [list(column) for column in zip(*rows)]
