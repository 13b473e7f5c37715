"""Reference SQL for the network jobs that have a single correct result, using their default parameters."""

_SUPPLIER_PARTS_CTE = """ranges AS (
    SELECT sno, pno, count(*) OVER (PARTITION BY sno) AS size
    FROM (SELECT DISTINCT sno, pno FROM shipments WHERE sno IS NOT NULL AND pno IS NOT NULL))"""

_PROJECT_PARTS_CTE = "uses AS (SELECT DISTINCT jno, pno FROM shipments WHERE jno IS NOT NULL AND pno IS NOT NULL)"

SUPPLIER_PROJECT_CONTAINMENT_SQL = f"""WITH {_SUPPLIER_PARTS_CTE}, {_PROJECT_PARTS_CTE}
SELECT sno, jno, size AS required FROM ranges SEMI JOIN suppliers USING (sno) JOIN uses USING (pno)
GROUP BY sno, jno, size HAVING count(*) = size"""

SIMILAR_SUPPLIERS_SQL = f"""WITH {_SUPPLIER_PARTS_CTE}
SELECT a.sno AS sno_a, b.sno AS sno_b, count(*) AS shared_parts, count(*) / (a.size + b.size - count(*)) AS similarity
FROM ranges a JOIN ranges b ON a.pno = b.pno AND a.sno < b.sno
GROUP BY a.sno, b.sno, a.size, b.size HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))"""

FREQUENT_PART_SETS_SQL = f"""WITH {_PROJECT_PARTS_CTE},
total AS (SELECT count(DISTINCT jno) AS n, greatest(5, (n + 99) // 100) AS needed FROM uses),
common AS (SELECT * FROM uses QUALIFY count(*) OVER (PARTITION BY pno) >= (SELECT needed FROM total)),
pairs AS (
    SELECT a.jno, a.pno AS pno_a, b.pno AS pno_b FROM common a JOIN common b ON a.jno = b.jno AND a.pno < b.pno
    QUALIFY count(*) OVER (PARTITION BY a.pno, b.pno) >= (SELECT needed FROM total)),
found AS (
    SELECT pno_a, pno_b, NULL AS pno_c FROM pairs
    UNION ALL SELECT pno_a, x.pno_b, y.pno_b FROM pairs x JOIN pairs y USING (jno, pno_a) WHERE x.pno_b < y.pno_b)
SELECT pno_a, pno_b, pno_c, count(*) AS projects, count(*) / (SELECT n FROM total) AS support
FROM found GROUP BY pno_a, pno_b, pno_c HAVING count(*) >= (SELECT needed FROM total)"""
