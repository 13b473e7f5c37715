"""Reference queries in DuckDB's dialect for the corpus job outputs that can be expressed in SQL."""

# The columns of language_model_scores that do not depend on the tree. The empty token is the end-of-text marker.
# DuckDB has no built-in crc32, so it must be registered on the connection.
UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out, unnest(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \x09-\x0D]+'
    ) || ['']) AS token FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n"""

ARCHIVE_PAGES_SQL = """
WITH payloads AS (SELECT page_id, url, coalesce(html, '') AS payload FROM pages),
resolved AS (
    SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
    (coalesce(nullif(url, ''), 'about:blank'))
        .replace(chr(13), '%0D').replace(chr(10), '%0A').replace(chr(9), '%09').replace(' ', '%20') AS url
FROM resolved"""
