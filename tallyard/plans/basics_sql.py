"""Reference SQL for the basic queries, using their default parameters."""

from tallyard.plans.shared_sql import PART_CTE, PROJECT_CTE, SUPPLIER_CTE

TABLE_SCAN_SQL = "SELECT * FROM part_master"

SELECT_COLUMNS_SQL = "SELECT sno, jno FROM shipments"

FILTER_EQ_SQL = "SELECT * FROM shipments WHERE jno = 'J1'"

FILTER_AND_SQL = "SELECT * FROM shipments WHERE jno = 'J1' AND pno = 'P1'"

DERIVED_TABLE_SQL = f"""WITH {PART_CTE}
SELECT pno, pname, sum(qty)::BIGINT AS total_qty FROM shipments JOIN p USING (pno) GROUP BY ALL"""

FILTER_BY_SCALAR_SQL = f"WITH {SUPPLIER_CTE} SELECT sno, sname, status FROM s WHERE status = (SELECT max(status) FROM s)"

JOIN_INNER_SQL = f"WITH {PART_CTE} SELECT id, pno, pname, color, qty FROM shipments JOIN p USING (pno)"

JOIN_MULTIWAY_SQL = f"""WITH {SUPPLIER_CTE}, {PART_CTE}
SELECT id, jno, city, color FROM shipments x, s, p WHERE x.sno = s.sno AND x.pno = p.pno"""

JOIN_COMPOSITE_SQL = """
SELECT seq, sno, pno, count(*) AS earlier_shipments
FROM (SELECT DISTINCT seq, sno, pno FROM shipment_feed WHERE op = 'insert') JOIN shipments USING (sno, pno)
GROUP BY ALL"""

JOIN_CROSS_SQL = f"""WITH {SUPPLIER_CTE}, {PART_CTE}
SELECT sno, color FROM s, (SELECT DISTINCT color FROM p WHERE color IS NOT NULL) WHERE city = '天津'"""

JOIN_SEMI_SQL = f"WITH {PART_CTE} SELECT * FROM shipments WHERE pno IN (SELECT pno FROM p WHERE color = '红')"

_SHIPS_RED_PREDICATE = (
    "EXISTS (FROM shipments x JOIN p USING (pno) WHERE x.sno = s.sno AND color = '红')"
)

JOIN_SEMI_CHAIN_SQL = f"WITH {SUPPLIER_CTE}, {PART_CTE} SELECT sno, sname FROM s WHERE {_SHIPS_RED_PREDICATE}"

JOIN_NOT_EXISTS_SQL = f"WITH {SUPPLIER_CTE}, {PART_CTE} SELECT sno, sname FROM s WHERE NOT {_SHIPS_RED_PREDICATE}"

FILTER_NOT_IN_SQL = f"WITH {SUPPLIER_CTE} SELECT * FROM shipments WHERE sno NOT IN (SELECT sno FROM s WHERE city = '天津')"

JOIN_SEMI_SELF_SQL = """
SELECT sno FROM shipments WHERE jno = 'J1' AND sno IS NOT NULL INTERSECT SELECT sno FROM shipments WHERE jno = 'J2'"""

RELATIONAL_DIVISION_SQL = """
SELECT sno FROM shipments WHERE sno IS NOT NULL GROUP BY sno
HAVING list_has_all(list(pno), (SELECT coalesce(list(DISTINCT pno), []) FROM shipments WHERE sno = 'S1'))"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT pno, jno FROM shipments"

GROUP_KEYS_SQL = "SELECT DISTINCT jno, sno FROM shipments"

GROUP_SUM_SQL = "SELECT pno, sum(qty)::BIGINT AS total_qty FROM shipments GROUP BY pno"

COUNT_ROWS_SQL = "SELECT count(*) AS shipments, count(*) FILTER (sno = 'S1') AS of_supplier FROM shipments"

# Compute the average with integer arithmetic scaled by 10^6, because DuckDB averages decimals in floating point.
SALARY_AGGREGATES = """
    ((sign(sum(salary)) * ((abs(sum(salary)) * 2000000)::HUGEINT + count(salary)) // (2 * nullif(count(salary), 0)))
        ::DECIMAL(22, 0) * 0.000001)::DECIMAL(16, 6) AS avg_salary,
    max(salary) AS max_salary, min(salary) AS min_salary"""

GROUP_AVG_MAX_MIN_SQL = f"SELECT dno, {SALARY_AGGREGATES} FROM employees GROUP BY dno"

GROUP_DEPENDENT_COLUMN_SQL = f"""WITH {PROJECT_CTE}
SELECT jname, sum(qty)::BIGINT AS total_qty FROM shipments JOIN j USING (jno) GROUP BY jno, jname"""

INTEGER_ADD_SQL = "SELECT eno, age::BIGINT + 1 AS next_age FROM employees"

INTEGER_AS_BOOLEAN_SQL = "SELECT row_no, sex::BOOLEAN AS is_male FROM students"
