"""Test that each pipeline stage drops the synthetic bad rows injected for it and keeps the clean rows."""

import corpus_pipeline
from tallyard.llm.bpe import BytePairCodec
from tallyard.llm.vocabularies import BYTE_VOCABULARY, vocabulary_path
from tallyard.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, get_sample_folder

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


def test_each_stage_drops_its_injected_bad_rows(spark):
    rows = read_sample_rows("documents", "doc_id", "text", "lang")
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_sample_rows("labels", "doc_id", "quality")
        if quality
    }
    words = " ".join(
        text
        for doc_id, text, lang in rows
        if doc_id in high_quality_ids and lang == "en"
    ).split(" ")
    clean_rows = [
        (1000 + i, generate_text(i, length, words), None)
        for i, length in enumerate([80, 300, 30_000])
    ]
    bad_rows_by_stage = {
        "language_id": [
            (2000, None, "en"),
            (2001, "12 34", None),
            (2002, "γρήγορη καφέ αλεπού " * 9, None),
        ],
        "quality": [
            (2010, "!! ".join(generate_text(10, 200, words).upper().split()), "en")
        ],
        "near_duplicates": [
            (2020, clean_rows[1][1], "en"),
            (2021, clean_rows[1][1] + " And the end.", "en"),
        ],
        "decontamination": [
            (
                2030,
                f"{generate_text(11, 300, words)} {read_sample_rows('benchmark', 'text')[0][0]}",
                "en",
            )
        ],
    }
    expected_ids = {row[0] for row in clean_rows + sum(bad_rows_by_stage.values(), [])}
    edge_case_rows = [
        (doc_id and doc_id + 3000, text, None) for doc_id, text in make_edge_case_rows()
    ]
    docs = input_docs = documents(
        spark,
        rows
        + edge_case_rows
        + clean_rows
        + clean_rows
        + sum(bad_rows_by_stage.values(), []),
        DOCUMENTS_SCHEMA,
    )

    *filters, (_, encode) = corpus_pipeline.STAGES
    assert [name for name, _ in filters] == list(bad_rows_by_stage)
    for name, stage in filters:
        docs = materialize(stage(spark, docs, get_sample_folder("sf0.001")))
        expected_ids -= {row[0] for row in bad_rows_by_stage[name]}
        assert docs.dtypes == input_docs.dtypes
        assert {
            row.doc_id for row in docs.filter("doc_id BETWEEN 1000 AND 2900").collect()
        } == expected_ids, name
    assert docs.filter("doc_id = 1000").count() == 1

    decoded = (
        BytePairCodec(spark, vocabulary_path(BYTE_VOCABULARY))
        .decode("token_ids")
        .cast("string")
    )
    assert to_multiset(
        encode(spark, docs, "unused").select("doc_id", decoded)
    ) == to_multiset(docs.select("doc_id", "text"))


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": "doc_id long, quality int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        documents(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "token_ids", "n_tokens"] and result.collect() == []
    )
