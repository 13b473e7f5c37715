"""Compare incrementally maintained token totals with a full recomputation."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tallyard.llm import jobs
from tallyard.llm.token_rollup import TokenLedger, count_tokens
from tallyard.llm.vocabularies import (
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
    JsonTokenizer,
    RankTokenizer,
    vocabulary_path,
)
from tallyard.sources.warehouse import Warehouse
from tests.llm.corpus import documents, make_edge_case_rows, read_sample_rows
from tests.support import to_multiset, get_sample_folder


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(Warehouse(spark, str(tmp_path)))


def counts(spark, rows):
    schema = "doc_id long, source string, lang string, tokenizer string, n_tokens int, n_bytes int"
    return documents(spark, rows, schema)


def compute_expected_rollup(rows):
    totals = {}
    for _, source, lang, tokenizer, *measures in rows:
        group_key = source, lang, tokenizer
        totals[group_key] = [
            total + (value or 0)
            for total, value in zip(totals.get(group_key, (0, 0, 0)), (1, *measures))
        ]
    return Counter((*group_key, *sums) for group_key, sums in totals.items())


def count_tokens_per_document(rows, tokenizers):
    return [
        (
            doc_id,
            source,
            lang,
            tokenizer.version,
            len(tokenizer.encode(pa.array([text]))[0]),
            len(text.encode()),
        )
        for doc_id, source, lang, text in ((*row[:3], row[3] or "") for row in rows)
        for tokenizer in tokenizers
    ]


def test_totals_reflect_upserts_and_deletes_and_earlier_snapshots_stay_readable(
    spark, ledger
):
    rng, current_rows, expected_snapshots = random.Random(0), {}, []
    for batch in range(4):
        keys = rng.sample(
            [(doc_id, version) for doc_id in range(12) for version in ("v1", "v2")], 12
        )
        rows = [
            (
                doc_id,
                rng.choice(["web", None]),
                rng.choice(["en", None]),
                version,
                rng.randrange(3),
                7,
            )
            for doc_id, version in keys
        ]
        deleted_ids = rng.sample(range(15), 3)
        assert ledger.commit(
            10 * batch,
            counts(spark, rows),
            documents(spark, zip([*deleted_ids, None]), "doc_id long"),
        )
        current_rows = {
            key: row
            for key, row in (current_rows | dict(zip(keys, rows))).items()
            if key[0] not in deleted_ids
        }
        expected_snapshots.append(compute_expected_rollup(current_rows.values()))
    assert [
        to_multiset(ledger.totals(batch)) for batch in ledger.batches()
    ] == expected_snapshots

    ledger.commit(40, deleted=spark.range(12).toDF("doc_id"))
    assert ledger.totals().collect() == []


def test_batch_is_applied_exactly_once_despite_retries_and_interruptions(
    spark, ledger, monkeypatch
):
    first_rows, uncommitted_rows, second_rows = (
        [(1, "web", "en", "v1", n_tokens, 9)] for n_tokens in (5, 6, 8)
    )
    assert ledger.commit(0, counts(spark, first_rows))
    original_write = Warehouse.write

    def fail_on_totals_write(self, table, *args):
        if table == "token_totals":
            raise InterruptedError
        return original_write(self, table, *args)

    for batch in (1, 2):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Warehouse, "write", fail_on_totals_write)
            ledger.commit(batch, counts(spark, uncommitted_rows))
    assert to_multiset(ledger.totals()) == compute_expected_rollup(first_rows)
    assert ledger.commit(2, counts(spark, second_rows))
    assert not ledger.commit(2, counts(spark, second_rows)) and not ledger.commit(
        0, counts(spark, first_rows)
    )
    assert to_multiset(ledger.totals()) == compute_expected_rollup(second_rows)
    with pytest.raises(ValueError, match="out of order"):
        ledger.commit(1, counts(spark, uncommitted_rows))


def test_handles_empty_batches_duplicates_and_nulls(spark, ledger):
    assert (
        ledger.totals().collect() == []
        and ledger.commit(0, counts(spark, []))
        and ledger.totals().collect() == []
    )
    retained_rows = [
        (1, "a", "en", "v1", 9, 1),
        (2, None, None, None, None, None),
        *[(None, "a", "en", "v1", 2, 3)] * 2,
    ]
    ledger.commit(
        1, counts(spark, [*retained_rows, retained_rows[0], (1, "b", "de", "v1", 4, 8)])
    )
    ledger.commit(2, counts(spark, [retained_rows[1]]))
    assert to_multiset(ledger.totals()) == compute_expected_rollup(retained_rows)


def test_counts_all_tokens_in_edge_case_texts(spark):
    tokenizers = [
        RankTokenizer(vocabulary_path(BYTE_VOCABULARY)),
        JsonTokenizer(vocabulary_path(WORD_VOCABULARY)),
    ]
    rows = [(doc_id, "web", None, text) for doc_id, text in make_edge_case_rows()]
    docs = documents(
        spark, rows, "doc_id long, source string, lang string, text string"
    )
    assert to_multiset(count_tokens(docs, tokenizers)) == Counter(
        count_tokens_per_document(rows, tokenizers)
    )


def test_totals_job_covers_all_documents_and_is_idempotent(spark, tmp_path):
    tokenizers = [
        RankTokenizer(vocabulary_path(BYTE_VOCABULARY)),
        JsonTokenizer(vocabulary_path(WORD_VOCABULARY)),
    ]
    expected = compute_expected_rollup(
        count_tokens_per_document(
            read_sample_rows("documents", "doc_id", "source", "lang", "text"),
            tokenizers,
        )
    )
    for batch in (0, 0, 1):
        assert (
            to_multiset(
                jobs.token_totals(
                    spark, get_sample_folder("sf0.001"), str(tmp_path), batch=batch
                )
            )
            == expected
        )
