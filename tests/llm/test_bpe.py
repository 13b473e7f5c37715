"""Test the BPE prefix encoder against ``tiktoken``, and incremental edits against full re-encoding."""

import hashlib
import sys
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyard.llm import jobs
from tallyard.llm.bpe import BytePairCodec, PrefixEncoder
from tallyard.llm.vocabularies import (
    BYTE_VOCABULARY,
    SPLIT_PATTERN,
    parse_ranks,
    vocabulary_path,
)
from tests.llm.corpus import documents, make_edge_case_rows, read_sample_rows
from tests.support import get_sample_folder

VOCABULARY_PATH = vocabulary_path(BYTE_VOCABULARY)
FRAGMENTS = [
    "the",
    "ing",
    "a",
    "l",
    "s",
    "'",
    "'ll",
    " ",
    "  ",
    "\n",
    "\x1c",
    "1",
    "20",
    "!",
    "é",
    "漢",
    "😀",
    " ",
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
HYPOTHESIS_SETTINGS = settings(
    max_examples=500, deadline=None, database=None, derandomize=True
)


def build_encoders(ranks):
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return PrefixEncoder(ranks), reference.encode_ordinary


ENCODER, LIBRARY = build_encoders(parse_ranks(VOCABULARY_PATH.read_bytes()))


def encode_text(text, encoder=ENCODER):
    return encoder.encode(pa.array([text])).flatten().to_numpy().tolist()


@HYPOTHESIS_SETTINGS
@given(text=TEXT_STRATEGY)
def test_token_ids_match_tiktoken(text):
    assert (
        encode_text(text)
        == ENCODER.table_ids(ENCODER.prefix_table(text))
        == LIBRARY(text)
    )


def test_pretokenization_matches_tiktoken_for_every_character():
    # With these ranks, a byte merges with the previous one only within a piece, so the ids reveal piece boundaries.
    pairs = [
        first + bytes([byte]) for first in (b"a", b"1", b"!") for byte in range(256)
    ]
    encoder, reference_encode = build_encoders(
        {
            token: rank
            for rank, token in enumerate(
                [*(bytes([byte]) for byte in range(256)), *pairs]
            )
        }
    )
    code_points = (
        code
        for code in range(sys.maxunicode + 1)
        if code < 0x34000 or code >> 12 == 0xE0
    )
    characters = [
        chr(code) for code in code_points if unicodedata.category(chr(code)) != "Cs"
    ]
    text = "".join(f"a{character}1{character}!{character}" for character in characters)
    assert np.array_equal(encode_text(text, encoder), reference_encode(text))


@HYPOTHESIS_SETTINGS
@given(
    tokens=st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    text=st.text("ab", max_size=20),
)
def test_supports_arbitrary_ranks_including_tokens_unreachable_by_merges(tokens, text):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    encoder, reference_encode = build_encoders(
        {token: rank for rank, token in enumerate(vocabulary)}
    )
    appended = encoder.edit(encoder.prefix_table(text[:4]), None, None, text[4:])
    assert (
        encode_text(text, encoder)
        == encoder.table_ids(appended)
        == reference_encode(text)
    )


@HYPOTHESIS_SETTINGS
@given(before=TEXT_STRATEGY, old=TEXT_STRATEGY, new=TEXT_STRATEGY, after=TEXT_STRATEGY)
def test_incremental_edit_matches_full_reencoding(before, old, new, after):
    edited = ENCODER.edit(
        ENCODER.prefix_table(before + old + after), len(before), len(before + old), new
    )
    assert edited == ENCODER.prefix_table(before + new + after)


def test_edit_reencodes_only_adjacent_words(monkeypatch):
    table = ENCODER.prefix_table("far " * 500 + "unbelievable" + " off" * 500)
    calls = []
    original = ENCODER._piece_table
    monkeypatch.setattr(
        ENCODER, "_piece_table", lambda *args: calls.append(args) or original(*args)
    )
    ENCODER.edit(table, 2008, 2012, "ing")
    # The next word is re-encoded too, since an edit ending at a space may change which piece that space belongs to.
    assert [(piece, len(cached_prefix)) for piece, cached_prefix in calls] == [
        (b" unbelieving", 9),
        (b" off", 0),
    ]


def test_edge_case_rows_round_trip_and_support_append_and_edit(spark):
    codec = BytePairCodec(spark, VOCABULARY_PATH)
    rows = make_edge_case_rows()
    docs = documents(spark, rows).withColumns(
        {"ids": codec.encode("text"), "table": codec.prefix_table("text")}
    )
    appended = codec.table_ids(codec.append("table", lit("s'll")))
    edited = codec.table_ids(codec.edit("table", lit(1), lit(5), lit(None)))
    result = docs.select(
        "doc_id", codec.decode("ids"), "ids", appended, edited
    ).collect()
    texts = [(doc_id, text or "") for doc_id, text in rows]
    assert Counter(
        (doc_id, bytes(decoded), *map(tuple, id_lists))
        for doc_id, decoded, *id_lists in result
    ) == Counter(
        (
            doc_id,
            text.encode(),
            *(
                tuple(LIBRARY(version))
                for version in (text, text + "s'll", text[:1] + text[5:])
            ),
        )
        for doc_id, text in texts
    )
    assert documents(spark, []).select(codec.encode("text")).collect() == []


def test_decode_returns_empty_for_null_and_raises_on_unknown_ids(spark):
    codec = BytePairCodec(spark, VOCABULARY_PATH)
    single_row_df = spark.range(1, numPartitions=1)
    assert single_row_df.select(codec.decode(lit(None))).first()[0] == b""
    with pytest.raises(Exception, match="not in the vocabulary"):
        single_row_df.select(codec.decode(lit([5, 99_999]))).collect()


def test_job_digests_match_tiktoken_encoding(spark):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert sorted(
        jobs.bpe_round_trip(spark, get_sample_folder("sf0.001")).collect()
    ) == [
        (
            doc_id,
            len(LIBRARY(text)),
            sha256_hex(" ".join(map(str, LIBRARY(text)))),
            sha256_hex(text),
        )
        for doc_id, text in sorted(read_sample_rows("documents", "doc_id", "text"))
    ]
