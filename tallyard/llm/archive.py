"""A content-addressed web archive that stores each payload once, keyed by SHA-256, separately from record headers.

Crawls often fetch identical content. Here a duplicate only adds a header row, metadata queries scan only the headers,
and a join on the digest reconstructs the original records byte for byte.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    first,
    lit,
    md5,
    nullif,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyard.llm.execution import compact_storage
from tallyard.llm.warc import header_block, warc_field
from tallyard.operators.joins import skew_join
from tallyard.sources.scratch import materialize, release
from tallyard.sources.warehouse import Warehouse

PAGE_ID_FIELD = "WARC-Page-ID"

_HEADER_TABLE = "record_headers"
_HEADERS = "header binary, digest string"
_PAYLOAD_TABLE = "payloads"
_PAYLOADS = "digest string, payload binary"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ContentArchive:
    """An archive backed by the ``record_headers`` and ``payloads`` warehouse tables. Supports one writer at a time.

    Payloads are written before their headers, so an interrupted write never leaves an incomplete record. Passing a
    ``batch`` number makes a write idempotent: it is skipped if that batch has already been committed.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse

    def add_records(self, records: DataFrame, batch: int | None = None) -> None:
        """Append rows of ``header`` and ``payload``, as read from WARC files. Duplicate records are preserved.

        Null payloads are treated as empty, rows with a null header are dropped, and other columns are ignored.
        """
        payload = coalesce("payload", lit(b""))
        records = records.filter(col("header").isNotNull())
        headers = records.select("header", _digest(payload).alias("digest"))
        self._add(headers, records.select(payload.alias("payload")), batch)

    def add_pages(
        self,
        pages: DataFrame,
        batch: int | None = None,
        revisit_bytes: int = 1000,
        fetched_at: datetime | None = None,
    ) -> None:
        """Append a record for each row of ``page_id``, ``url`` and ``html``, dated ``fetched_at`` (default: now).

        Among input pages with identical payloads of at least ``revisit_bytes``, every row with the highest ``page_id``
        becomes a response and the rest become revisits of it. A null ``html`` is treated as empty, a null ``url``
        becomes ``about:blank``, and a null ``page_id`` sorts lowest. Other columns are ignored.
        """
        payload = coalesce("html", lit("")).cast("binary")
        hashed = pages.select(
            "page_id",
            "url",
            _digest(payload).alias("digest"),
            octet_length(payload).alias("size"),
        )
        date = (
            (fetched_at or datetime.now())
            .astimezone(timezone.utc)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        dated = hashed.withColumn("date", lit(date))
        metadata = materialize(
            dated.withColumn(
                "record_id", _record_id("page_id", "url", "digest", "date")
            )
        )
        originals = metadata.filter(col("size") >= revisit_bytes).groupBy("digest")
        originals = originals.agg(
            F.max(struct("page_id", "record_id", "url")).alias("original")
        )
        joined = skew_join(metadata, originals, "digest", "left")
        # After this step, ``original`` is non-null only for revisits.
        is_other_page = ~col("original.page_id").eqNullSafe(col("page_id"))
        joined = joined.withColumn("original", when(is_other_page, col("original")))

        block_digest = when(col("original").isNull(), col("digest")).otherwise(
            _digest(lit(b""))
        )
        headers = joined.select(
            _page_header().alias("header"), block_digest.alias("digest")
        )
        self._add(headers, pages.select(payload.alias("payload")), batch)
        release(metadata)

    def headers(self) -> DataFrame:
        """Return each record's raw ``header`` and the ``digest`` of its payload."""
        return self._warehouse.read_batches(_HEADER_TABLE, _HEADERS)

    def payloads(self) -> DataFrame:
        """Return each distinct non-empty ``payload`` with its ``digest``."""
        return self._warehouse.read_batches(_PAYLOAD_TABLE, _PAYLOADS)

    def records(self) -> DataFrame:
        """Return every record's ``header`` and ``payload``. A missing payload or digest mismatch fails the job."""
        joined = skew_join(self.headers(), self.payloads(), "digest", "left")
        payload = coalesce("payload", lit(b""))
        integrity_error = raise_error(concat(lit("Lost or damaged payload "), "digest"))
        verified = when(_digest(payload) == col("digest"), payload).otherwise(
            integrity_error
        )
        return joined.select("header", verified.alias("payload"))

    def _add(self, headers: DataFrame, payloads: DataFrame, batch: int | None) -> None:
        if batch in self._warehouse.versions(_HEADER_TABLE):
            return
        non_empty = payloads.filter(octet_length("payload") > 0)
        hashed = non_empty.select(_digest(col("payload")).alias("digest"), "payload")
        # Use an independent checksum to detect digest collisions while deduplicating payloads.
        checksum = xxhash64("payload")
        collision_error = raise_error(
            concat(lit("Different payloads have the same digest "), "digest")
        )
        payload = when(F.min(checksum) == F.max(checksum), first("payload")).otherwise(
            collision_error
        )
        deduplicated = hashed.groupBy("digest").agg(payload.alias("payload"))
        with compact_storage(self._warehouse.spark):
            self._warehouse.write(
                _PAYLOAD_TABLE, deduplicated.join(self.payloads(), "digest", "anti")
            )
            self._warehouse.write(_HEADER_TABLE, headers, batch)


def list_pages(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with the size and SHA-1 of the payload it resolves to.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the page that
    a revisit duplicates) and ``url``. If a revisit's response is not in ``records``, the unresolved columns are null.
    """
    metadata = records.select(
        warc_field(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
        struct(
            octet_length("payload").cast("long").alias("size"),
            sha1("payload").alias("sha1"),
        ).alias("own"),
        warc_field("WARC-Type").alias("record_type"),
        warc_field("WARC-Record-ID").alias("record_id"),
        warc_field("WARC-Refers-To").alias("response_id"),
        warc_field("WARC-Target-URI").alias("url"),
    )
    metadata = materialize(metadata)
    responses, revisits = (
        metadata.filter(col("record_type") == kind) for kind in ("response", "revisit")
    )
    targets = responses.select("record_id", "page_id", "own").toDF(
        "response_id", "refers_to", "own"
    )
    resolved = skew_join(
        revisits.drop("own"),
        targets.dropDuplicates(["response_id"]),
        "response_id",
        "left",
    )
    payload_cols = col("own.size").alias("payload_bytes"), col("own.sha1").alias(
        "payload_digest"
    )
    pages = responses.unionByName(resolved, allowMissingColumns=True)
    return pages.select("page_id", *payload_cols, "record_type", "refers_to", "url")


def _digest(payload: Column) -> Column:
    return sha2(payload, 256)


def _record_id(*key_cols: str) -> Column:
    """Build a deterministic name-based UUID, so that retried tasks generate the same record ids."""
    name_hash = md5(to_json(struct(*key_cols)))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _escape_target_uri(url: Column) -> Column:
    """Percent-encode the URL characters that would break a header line."""
    for character in "\r\n\t ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))


def _page_header() -> Column:
    is_revisit = col("original").isNotNull()
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": col("size"),
    }
    http_header = header_block("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": _escape_target_uri(col("url")),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": when(
            is_revisit, _escape_target_uri(col("original.url"))
        ),
        "WARC-Refers-To-Date": when(is_revisit, col("date")),
        PAGE_ID_FIELD: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return concat(header_block("WARC/1.1", warc_fields), http_header).cast("binary")
