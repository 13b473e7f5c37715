"""Read and write a tokenized corpus as entropy-coded binary files whose blocks can be decoded in parallel.

All numbers are little-endian. An output folder contains:

``frequencies.bin``
    The frequency table shared by all blocks: ``TKRANS01``, the CRC-32 of the rest, and a uint32 frequency per token id.
``part-NNNNNN.rans``
    Blocks of whole documents in ascending ``doc_id`` order. Each block has a header of five uint32 (document count,
    null ``doc_id`` count, lane count, stream word count, and the CRC-32 of its token ids), then an int64 id and a
    uint32 length per document, a uint64 coder state per lane, and the uint32 words of the stream.
``checkpoints/``
    The block index, with one Parquet row per block: its location, the CRC-32 of its bytes, its ``doc_id`` range and
    its global token offset. The index is written last, so a folder without it is incomplete.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tallyard.llm.arrays import lengths_to_offsets, pack, to_list_array, unpack
from tallyard.llm.execution import (
    ColumnBatch,
    compact_storage,
    map_partitions,
    map_batches,
)
from tallyard.llm.rans import FrequencyTable
from tallyard.llm.task_files import (
    create_output_folder,
    create_file,
    open_file,
    partition_file_name,
)
from tallyard.llm.texts import sanitize_text
from tallyard.llm.vocabularies import Tokenizer
from tallyard.session import get_shuffle_partitions
from tallyard.sources.files import glob_paths
from tallyard.sources.scratch import materialize, release

_MAGIC = b"TKRANS01"
_TABLE_FILE = "frequencies.bin"
_BLOCK_HEADER = struct.Struct("<5I")
_SECTION_TYPES = ("<i8", "<u4", "<u8", "<u4")
_BLOCK_INDEX_SCHEMA = "file string, offset long, size long, crc32 long, first_doc_id long, last_doc_id long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    end_id: int,
    block_tokens: int = 1 << 20,
    file_tokens: int = 1 << 25,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids to a new folder in ascending ``doc_id`` order.

    The frequency table is built from every token in the corpus. ``block_tokens`` and ``file_tokens`` are target sizes;
    documents are never split. A null or empty text is encoded as just ``end_id``. Rows with a null ``doc_id`` sort
    first, and rows with a duplicate ``doc_id`` are all written, ordered by a hash of their token ids. Empty input
    produces a folder that reads back as empty. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = create_output_folder(spark, folder)
    with compact_storage(spark):
        tokenized = materialize(_tokenize(docs, tokenizer, end_id))
        counts = _count_ids(tokenized, end_id)
        table = FrequencyTable.from_counts(counts)
        _write_frequency_table(folder, table)

        num_files = max(
            math.ceil(counts.sum() / file_tokens),
            min(get_shuffle_partitions(spark), counts.sum() // block_tokens),
        )
        sort_keys = ["doc_id", xxhash64("ids")]
        sorted_docs = tokenized.repartitionByRange(
            int(num_files), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        write_partition = partial(
            _write_file, table=table, folder=folder, block_tokens=block_tokens
        )
        block_index = materialize(
            map_partitions(sorted_docs, write_partition, _BLOCK_INDEX_SCHEMA)
        )
        _add_start_offsets(block_index).write.parquet(f"{folder}/checkpoints")
    release(tokenized, block_index)


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: tuple[int, int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read one row per document with its ``doc_id``, ``start`` (global token offset) and ``ids``.

    ``ids`` is an array or, if ``packed``, a binary column of little-endian uint32. If ``doc_ids`` is given, only blocks
    that overlap that inclusive range are read. A mismatch in either of a block's checksums fails the job.
    """
    success_markers = glob_paths(spark, f"{folder}/checkpoints/_SUCCESS")
    if not success_markers:
        raise FileNotFoundError(f"{folder} holds no finished token files")
    folder = success_markers[0].removesuffix("/checkpoints/_SUCCESS")
    table = _read_frequency_table(folder)

    def decode_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in slices):
            with open_file(f"{folder}/{block['file']}") as file:
                content = file.read_at(block["size"], block["offset"])
            if zlib.crc32(content) != block["crc32"]:
                raise ValueError(
                    f"The block at byte {block['offset']} of {block['file']} is damaged"
                )
            block_doc_ids, token_ids, offsets = _decode_block(content, table)
            ids_column = (
                pack(token_ids, offsets)
                if packed
                else to_list_array(token_ids.view(np.int32), offsets)
            )
            yield block_doc_ids, block["start"] + offsets[:-1], ids_column

    block_index = spark.read.parquet(f"{folder}/checkpoints")
    if doc_ids:
        block_index = block_index.filter(col("last_doc_id") >= doc_ids[0]).filter(
            col("first_doc_id") <= doc_ids[1]
        )
    block_index = block_index.repartition(get_shuffle_partitions(spark), "start")
    docs = map_partitions(
        block_index,
        decode_partition,
        f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}",
    )
    return docs.filter(col("doc_id").between(*doc_ids)) if doc_ids else docs


def _tokenize(docs: DataFrame, tokenizer: Tokenizer, end_id: int) -> DataFrame:
    """Tokenize each document and pack its ``ids`` using the smallest integer type that fits the vocabulary."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_batch(batch: pa.RecordBatch) -> ColumnBatch:
        token_ids, offsets = broadcast_tokenizer.value.encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        id_dtype = np.min_scalar_type(max(broadcast_tokenizer.value.highest_id, end_id))
        return (
            batch["doc_id"],
            pack(token_ids.astype(id_dtype), offsets),
            np.diff(offsets),
        )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return map_batches(texts, tokenize_batch, "doc_id long, ids binary, n_tokens long")


def _unpack_ids(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Unpack the token ids of a tokenized batch, which must not be empty."""
    content, _ = unpack(batch["ids"], np.uint8)
    return content.view(f"<u{len(content) // pc.sum(batch['n_tokens']).as_py()}")


def _count_ids(tokenized: DataFrame, end_id: int) -> np.ndarray:
    """Count the occurrences of each token id. The result collected to the driver is bounded by the vocabulary size."""

    def count_batch(batch: pa.RecordBatch) -> ColumnBatch:
        counts = np.bincount(_unpack_ids(batch))
        return np.flatnonzero(counts), counts[counts > 0]

    counts_df = (
        map_batches(tokenized, count_batch, "id long, count long")
        .groupBy("id")
        .sum("count")
    )
    counts_by_id = dict(counts_df.collect()) or {end_id: 1}
    counts = np.zeros(max(counts_by_id) + 1, np.int64)
    counts[list(counts_by_id)] = list(counts_by_id.values())
    return counts


def _add_start_offsets(block_index: DataFrame) -> DataFrame:
    """Add each block's global token offset as ``start``. The unpartitioned window sees only one row per file."""
    n_tokens = col("n_tokens")
    files = block_index.groupBy("file").agg(F.sum(n_tokens).alias("n_tokens"))
    files = files.select(
        "file",
        (
            F.sum(n_tokens).over(Window.orderBy(F.length("file"), "file")) - n_tokens
        ).alias("start"),
    )
    start_in_file = (
        F.sum(n_tokens).over(Window.partitionBy("file").orderBy("offset")) - n_tokens
    )
    return block_index.join(files, "file").withColumn(
        "start", col("start") + start_in_file
    )


def _write_frequency_table(folder: str, table: FrequencyTable) -> None:
    content = table.frequencies.astype("<u4").tobytes()
    with create_file(folder, _TABLE_FILE) as file:
        file.write(_MAGIC + struct.pack("<I", zlib.crc32(content)) + content)


def _read_frequency_table(folder: str) -> FrequencyTable:
    with open_file(f"{folder}/{_TABLE_FILE}") as file:
        header = file.read(len(_MAGIC) + 4)
        content = file.read()
    if header != _MAGIC + struct.pack("<I", zlib.crc32(content)):
        raise ValueError(f"The frequency table of {folder} is damaged")
    return FrequencyTable(np.frombuffer(content, "<u4"))


def _write_file(
    slices: Iterator[pa.RecordBatch],
    table: FrequencyTable,
    folder: str,
    block_tokens: int,
) -> Iterator[ColumnBatch]:
    file_name = partition_file_name("rans")
    index_rows = []
    offset = 0
    with create_file(folder, file_name) as file:
        for block in _split_into_blocks(slices, block_tokens):
            content = _encode_block(block, table)
            file.write(content)
            first_doc_id, last_doc_id = pc.min_max(block["doc_id"]).as_py().values()
            n_tokens = pc.sum(block["n_tokens"]).as_py()
            index_rows.append(
                (
                    file_name,
                    offset,
                    len(content),
                    zlib.crc32(content),
                    first_doc_id,
                    last_doc_id,
                    n_tokens,
                )
            )
            offset += len(content)
    if index_rows:
        yield [list(column) for column in zip(*index_rows)]


def _split_into_blocks(
    slices: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.Table]:
    """Regroup batches into blocks of whole documents, closing each block once it reaches ``block_tokens``."""
    pending, remaining_tokens = [], block_tokens
    for batch in slices:
        while len(batch):
            cumulative_tokens = np.cumsum(batch["n_tokens"].to_numpy())
            num_rows = min(
                len(batch),
                int(np.searchsorted(cumulative_tokens, remaining_tokens)) + 1,
            )
            pending.append(batch[:num_rows])
            batch = batch[num_rows:]
            remaining_tokens = remaining_tokens - cumulative_tokens[num_rows - 1]
            if remaining_tokens <= 0:
                yield pa.Table.from_batches(pending)
                pending, remaining_tokens = [], block_tokens
    if pending:
        yield pa.Table.from_batches(pending)


def _encode_block(block: pa.Table, table: FrequencyTable) -> bytes:
    token_ids = _unpack_ids(block).astype("<u4")
    doc_ids = block["doc_id"]
    states, words = table.encode(token_ids)
    header = _BLOCK_HEADER.pack(
        len(block), doc_ids.null_count, len(states), len(words), zlib.crc32(token_ids)
    )
    sections = (
        doc_ids.fill_null(0).to_numpy(),
        block["n_tokens"].to_numpy(),
        states,
        words,
    )
    return header + b"".join(
        section.astype(dtype).tobytes()
        for section, dtype in zip(sections, _SECTION_TYPES)
    )


def _decode_block(
    content: bytes, table: FrequencyTable
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    num_docs, num_null_ids, num_lanes, num_words, checksum = _BLOCK_HEADER.unpack_from(
        content
    )
    sections, offset = [], _BLOCK_HEADER.size
    for dtype, length in zip(
        _SECTION_TYPES, (num_docs, num_docs, num_lanes, num_words)
    ):
        sections.append(np.frombuffer(content, dtype, length, offset).copy())
        offset += sections[-1].nbytes
    doc_ids, lengths, states, words = sections
    token_ids = table.decode(states, words, int(lengths.sum()))
    if zlib.crc32(token_ids) != checksum:
        raise ValueError("A block does not decode to the ids that were written")
    return (
        pa.array(doc_ids, mask=np.arange(num_docs) < num_null_ids),
        token_ids,
        lengths_to_offsets(lengths),
    )
