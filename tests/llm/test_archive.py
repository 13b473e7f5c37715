"""Test that records round-trip byte for byte through the archive and WARC files. All test data is synthetic."""

import gzip
import hashlib
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallyard.llm import archive as archive_module
from tallyard.llm import jobs
from tallyard.llm.archive import ContentArchive, list_pages
from tallyard.llm.jobs_sql import ARCHIVE_PAGES_SQL
from tallyard.llm.warc import read_warc, write_warc
from tallyard.sources.warehouse import Warehouse
from tests.llm.corpus import documents, make_edge_case_rows, run_sql
from tests.support import to_multiset, get_sample_folder

PAGES_SCHEMA = "page_id long, url string, html string"
BODY = bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def record(headers, block):
    return b"WARC/1.0\r\n%s\r\ncontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


EXTERNAL_WARC_RECORDS = [
    record(b"WARC-Type: warcinfo\r\nX-Folded: one\r\n\t\xff two", b"software: none"),
    record(
        b"WARC-Type: response\r\nContent-Type: application/http",
        b"HTTP/1.0 200 OK\r\nA: 1\r\n\r\n" + BODY,
    ),
    record(
        b"WARC-Type: response\r\nCONTENT-TYPE:application/http",
        b"HTTP/1.0 404 No\r\n\r\n" + BODY,
    ),
    record(b"WARC-Type: request\r\nContent-Type: application/http", b"GET /cut-short"),
    *[record(b"WARC-Type: resource", BODY)] * 2,
    record(b"WARC-Type: metadata", b""),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "archive"))


@pytest.fixture
def crawl(spark, tmp_path):
    folder = tmp_path / "a crawl 100%"
    folder.mkdir()
    (folder / "plain.warc").write_bytes(b"".join(EXTERNAL_WARC_RECORDS[:2]))
    (folder / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_WARC_RECORDS[2:]))
    )
    return read_warc(spark, str(folder))


def members(folder):
    """Yield each decompressed gzip member of every ``.warc.gz`` file in ``folder``."""
    for remaining in (file.read_bytes() for file in folder.glob("*.warc.gz")):
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            remaining = decompressor.unused_data


def test_external_records_round_trip_with_deduplicated_payloads(
    crawl, warehouse, tmp_path
):
    archive = ContentArchive(warehouse)
    for batch in (0, 1, 1):
        archive.add_records(crawl, batch)
    expected_payloads = [
        (hashlib.sha256(payload).hexdigest(), payload)
        for payload in (BODY, b"software: none")
    ]
    assert to_multiset(archive.payloads()) == Counter(expected_payloads)
    assert write_warc(archive.records(), str(tmp_path / "out")) == 2 * len(
        EXTERNAL_WARC_RECORDS
    )
    assert Counter(members(tmp_path / "out")) == Counter(EXTERNAL_WARC_RECORDS * 2)


def test_corrupt_payload_raises_on_read(crawl, warehouse):
    archive = ContentArchive(warehouse)
    archive.add_records(crawl)
    warehouse.write(
        "payloads",
        archive.payloads().withColumn("payload", lit(b"damaged for the test")),
        version=0,
    )
    with pytest.raises(Exception, match="Lost or damaged payload"):
        archive.records().collect()


def test_digest_collision_raises_before_any_write(crawl, warehouse, monkeypatch):
    monkeypatch.setattr(
        archive_module, "_digest", lambda payload: lit("a digest that always collides")
    )
    archive = ContentArchive(warehouse)
    with pytest.raises(Exception, match="the same digest"):
        archive.add_records(crawl)
    assert archive.headers().count() == archive.payloads().count() == 0


@pytest.mark.parametrize(
    ("content", "complaint"),
    [(EXTERNAL_WARC_RECORDS[1][:-9], "does not end"), (b"<html>\n", "not a WARC")],
)
def test_malformed_warc_file_raises(spark, tmp_path, content, complaint):
    (tmp_path / "broken.warc").write_bytes(content)
    with pytest.raises(Exception, match=complaint):
        read_warc(spark, str(tmp_path)).collect()


def test_large_duplicate_pages_become_revisits_of_highest_id(
    spark, warehouse, tmp_path, as_if_large
):
    large_html, small_html = "é" * 500, "x" * 999
    duplicates = {
        101: large_html,
        103: large_html,
        102: large_html,
        None: large_html,
        104: small_html,
        105: small_html,
    }
    pages = [*make_edge_case_rows(), *duplicates.items(), (103, large_html)]
    urls = [None, "", "http://a.example/ü x\r\n\r\nWARC-Type: forged"]
    archive = ContentArchive(warehouse)
    archive.add_pages(
        documents(
            spark,
            [(page_id, urls[i % 3], html) for i, (page_id, html) in enumerate(pages)],
            PAGES_SCHEMA,
        )
    )
    write_warc(archive.records(), str(tmp_path / "out"))

    expected = Counter()
    for page_id, html in pages:
        payload = (html or "").encode()
        revisit = ("revisit", 103) if html == large_html and page_id != 103 else None
        expected[
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *(revisit or ("response", None)),
            )
        ] += 1
    result = list_pages(read_warc(spark, str(tmp_path / "out")))
    assert to_multiset(result.drop("url")) == expected
    escaped_url = "http://a.example/ü%20x%0D%0A%0D%0AWARC-Type:%20forged"
    assert {row.url for row in result.collect()} == {"about:blank", escaped_url}


def test_empty_input_produces_empty_archive(spark, warehouse, tmp_path):
    archive = ContentArchive(warehouse)
    archive.add_pages(documents(spark, [], PAGES_SCHEMA))
    assert write_warc(archive.records(), str(tmp_path / "out")) == 0
    assert list_pages(read_warc(spark, str(tmp_path / "out"))).collect() == []


def test_job_matches_reference_sql_and_is_idempotent(spark, tmp_path):
    for _ in range(2):
        result = jobs.archive_pages(spark, get_sample_folder("sf0.001"), str(tmp_path))
        assert to_multiset(result) == Counter(run_sql(ARCHIVE_PAGES_SQL))
