"""Reference SQL for the usage jobs with their default parameters."""

from tallyard.plans.shared_sql import PART_CTE, PROJECT_CTE, SUPPLIER_CTE

SUPPLIER_DIRECTORY_SQL = f"WITH {SUPPLIER_CTE} SELECT sname, city FROM s"

PART_CATALOG_SQL = f"WITH {PART_CTE} SELECT pname, color, weight FROM p"

PROJECTS_OF_SUPPLIER_SQL = "SELECT jno FROM shipments WHERE sno = 'S1'"

PROJECT_QUANTITY_BY_NAME_SQL = f"""WITH {PART_CTE}
SELECT jno, pname, sum(qty)::BIGINT AS total_qty FROM shipments JOIN p USING (pno) WHERE jno IS NOT NULL GROUP BY ALL"""

PARTS_FROM_CITY_SQL = f"""WITH {SUPPLIER_CTE}
SELECT DISTINCT pno FROM shipments JOIN s USING (sno) WHERE city = '上海' AND pno IS NOT NULL"""

PROJECT_NAMES_USING_CITY_SQL = f"""WITH {SUPPLIER_CTE}, {PROJECT_CTE}
SELECT jname FROM j WHERE EXISTS (FROM shipments x JOIN s USING (sno) WHERE x.jno = j.jno AND s.city = '上海')"""

PROJECTS_AVOIDING_CITY_SQL = f"""WITH {SUPPLIER_CTE}
SELECT jno, count(id) = 0 AS idle
FROM (SELECT jno FROM shipments UNION SELECT jno FROM projects) LEFT JOIN shipments USING (jno) LEFT JOIN s USING (sno)
WHERE jno IS NOT NULL GROUP BY jno HAVING count(*) FILTER (city = '天津') = 0"""

USAGE_REPORT_SQL = f"""
SELECT 1 AS question, sname AS label, city AS detail, NULL::BIGINT AS amount FROM ({SUPPLIER_DIRECTORY_SQL})
UNION ALL SELECT 2, pname, color, weight FROM ({PART_CATALOG_SQL})
UNION ALL SELECT 3, jno, NULL, NULL FROM ({PROJECTS_OF_SUPPLIER_SQL})
UNION ALL SELECT 4, pname, NULL, total_qty FROM ({PROJECT_QUANTITY_BY_NAME_SQL}) WHERE jno = 'J2'
UNION ALL SELECT 5, pno, NULL, NULL FROM ({PARTS_FROM_CITY_SQL})
UNION ALL SELECT 6, jname, NULL, NULL FROM ({PROJECT_NAMES_USING_CITY_SQL})
UNION ALL SELECT 7, jno, NULL, NULL FROM ({PROJECTS_AVOIDING_CITY_SQL}) WHERE NOT idle"""
