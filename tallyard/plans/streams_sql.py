"""Reference SQL for the streaming jobs with their default parameters, after all input has been processed."""

from tallyard.plans.shared_sql import (
    FEED_CTE,
    GRANTS_CTE,
    PROJECT_CTE,
    REPLAYED_CTE,
    RIGHT_COLUMNS,
    SUPPLIER_CTE,
)

_INSERTS_CTE = "arrivals AS (SELECT DISTINCT * FROM shipment_feed WHERE op = 'insert')"

STREAM_SHIPMENT_INGEST_SQL = f"""WITH {FEED_CTE}
SELECT seq, sno, pno, jno, qty, coalesce(fault, 'loaded') AS outcome FROM feed WHERE op = 'insert'"""

STREAM_SHIPMENT_MERGE_SQL = f"WITH {REPLAYED_CTE} SELECT * FROM replayed"

STREAM_VIEW_TOTALS_SQL = f"""WITH {PROJECT_CTE}, {_INSERTS_CTE}
SELECT pno, count(*) AS shipments, sum(coalesce(qty, 0))::BIGINT AS total_qty
FROM (SELECT pno, jno, qty FROM shipments UNION ALL SELECT pno, jno, qty FROM arrivals) JOIN j USING (jno)
WHERE jname = '三建' AND pno IS NOT NULL GROUP BY pno"""

STREAM_DAILY_SUPPLY_SQL = f"""WITH {SUPPLIER_CTE}, {_INSERTS_CTE}
SELECT make_timestamp(epoch_us(issued_at))::DATE AS issued_on, city, count(*) AS shipments,
    sum(coalesce(qty, 0))::BIGINT AS total_qty
FROM arrivals LEFT JOIN s USING (sno) WHERE issued_at IS NOT NULL GROUP BY ALL"""

STREAM_COVERAGE_SQL = f"""WITH {_INSERTS_CTE},
wanted AS (SELECT DISTINCT pno FROM shipments WHERE sno = 'S1' AND pno IS NOT NULL),
receipts AS (
    SELECT *, count(DISTINCT pno) OVER (PARTITION BY jno ORDER BY seq NULLS FIRST) AS so_far,
        (SELECT count(*) FROM wanted) AS required
    FROM (SELECT DISTINCT jno, pno, NULL AS seq FROM shipments UNION ALL SELECT jno, pno, seq FROM arrivals)
        SEMI JOIN wanted USING (pno)
    WHERE jno IS NOT NULL)
SELECT jno, count(*) FILTER (seq IS NULL) AS matched_before, max(so_far) AS matched, required,
    CASE WHEN matched_before < required THEN min(seq) FILTER (so_far = required) END AS completed_seq
FROM receipts GROUP BY jno, required HAVING count(seq) > 0"""

STREAM_CURRENT_GRANTS_SQL = (
    f"WITH {GRANTS_CTE} SELECT grantee, {RIGHT_COLUMNS}, last_seq, grantable FROM held"
)

STREAM_SHORT_LIVED_GRANTS_SQL = f"""WITH {GRANTS_CTE}
SELECT g.seq AS grant_seq, r.seq AS revoke_seq, grantee, count(*) AS rights
FROM acts g JOIN acts r USING (grantee, {RIGHT_COLUMNS})
WHERE g.action = 'grant' AND r.action = 'revoke' AND r.seq > g.seq
  AND epoch_us(r.issued_at) - epoch_us(g.issued_at) BETWEEN 0 AND 3600000000
GROUP BY ALL"""
