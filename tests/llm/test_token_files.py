"""Check that the rANS coder and token files round-trip the tokenizer library's output exactly."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm import jobs, vocabularies
from tallyard.llm.rans import FrequencyTable
from tallyard.llm.token_files import read_token_files, write_token_files
from tallyard.llm.vocabularies import WORD_VOCABULARY, WordTokenizer, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import column, get_sample_folder

VOCABULARY_PATH = vocabulary_path(WORD_VOCABULARY)
END_TOKEN_ID = 70_000
CHARACTER_STRATEGY = (
    st.sampled_from("".join(EDGE_CASE_TEXTS[1:-1]))
    | st.sampled_from("sé'., ")
    | st.characters(codec="utf-8")
)
ROWS = make_edge_case_rows() + [(1000 - i, generate_text(i, 60)) for i in range(60)]


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = tokenizers.Tokenizer.from_file(str(VOCABULARY_PATH))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def by_words():
    return WordTokenizer(VOCABULARY_PATH)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tokens") / "a name with spaces"
    write_token_files(
        documents(spark, ROWS),
        WordTokenizer(VOCABULARY_PATH),
        str(folder),
        END_TOKEN_ID,
        block_tokens=700,
    )
    return folder


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 100_001])
def test_rans_round_trips_and_compresses_close_to_entropy(length):
    symbols = np.random.default_rng(0).zipf(1.3, 200_000) % 50_000
    counts = np.bincount(symbols)
    table = FrequencyTable.from_counts(counts)
    states, words = table.encode(symbols[:length])
    assert np.array_equal(table.decode(states, words, length), symbols[:length])
    assert (
        8 * (states.nbytes + words.nbytes)
        <= 1.02 * -np.log2(counts[symbols[:length]] / len(symbols)).sum() + 128
    )


@pytest.mark.parametrize("counts", [[0, 9], [1, 10**15]])
def test_rans_handles_extreme_frequency_tables(counts):
    table = FrequencyTable.from_counts(np.array(counts))
    symbols = np.flatnonzero(counts).repeat(2000)
    assert np.array_equal(table.decode(*table.encode(symbols), len(symbols)), symbols)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text(CHARACTER_STRATEGY), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(library_ids, by_words, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(vocabularies, "_REMEMBERED_BYTES", 2000)
        ids, offsets = by_words.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )


def test_word_tokenizer_rejects_vocabulary_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(vocabulary_path("byte_bpe_50k.json"))


def test_edge_case_rows_round_trip_in_doc_id_order(spark, folder, library_ids):
    stored_rows = sorted(
        read_token_files(spark, str(folder)).collect(), key=lambda row: row.start
    )
    assert Counter((row.doc_id, *row.ids) for row in stored_rows) == Counter(
        (doc_id, *library_ids(text), END_TOKEN_ID) for doc_id, text in ROWS
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.ids) for row in stored_rows[:-1]),
    ]
    assert len(list(folder.glob("*.rans"))) > 2


def test_corrupt_block_fails_only_reads_that_include_it(spark, folder):
    last_block = max(folder.glob("*.rans"))
    original_bytes = last_block.read_bytes()
    last_block.write_bytes(
        original_bytes[:-1] + bytes([original_bytes[-1] ^ 1])
    )  # Flip one bit to simulate corruption
    try:
        assert column(
            read_token_files(spark, str(folder), doc_ids=(0, 2)).select("doc_id")
        ) == [0, 1, 2]
        with pytest.raises(Exception, match="is damaged"):
            read_token_files(spark, str(folder)).collect()
    finally:
        last_block.write_bytes(original_bytes)


def test_write_rejects_existing_output_and_read_rejects_incomplete_output(
    spark, folder, tmp_path
):
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []),
            WordTokenizer(VOCABULARY_PATH),
            str(folder),
            END_TOKEN_ID,
        )
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))


def test_empty_table_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        WordTokenizer(VOCABULARY_PATH),
        str(tmp_path),
        END_TOKEN_ID,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_index_job_matches_library_encoding(spark, library_ids):
    expected, offset = [], 0
    for doc_id, text in sorted(read_sample_rows("documents", "doc_id", "text")):
        ids = np.array([*library_ids(text), 1], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        sorted(jobs.token_file_index(spark, get_sample_folder("sf0.001")).collect())
        == expected
    )
