"""Reference SQL for the view jobs with their default parameters."""

from tallyard.plans.basics_sql import SALARY_AGGREGATES
from tallyard.plans.shared_sql import PART_CTE, PROJECT_CTE, USERS_CTE

PROJECT_SUPPLY_VIEW_SQL = f"WITH {PROJECT_CTE} SELECT sno, pno, qty FROM shipments JOIN j USING (jno) WHERE jname = '三建'"

PROJECT_VIEW_TOTALS_SQL = f"SELECT pno, sum(qty)::BIGINT AS total_qty FROM ({PROJECT_SUPPLY_VIEW_SQL}) GROUP BY pno"

PROJECT_VIEW_SUPPLIER_SQL = (
    f"SELECT pno, qty FROM ({PROJECT_SUPPLY_VIEW_SQL}) WHERE sno = 'S1'"
)

PROJECT_VIEW_REPORT_SQL = f"""
SELECT 'rows' AS section, * FROM ({PROJECT_SUPPLY_VIEW_SQL})
UNION ALL SELECT 'totals', NULL, * FROM ({PROJECT_VIEW_TOTALS_SQL})
UNION ALL SELECT 'supplier', 'S1', * FROM ({PROJECT_VIEW_SUPPLIER_SQL})"""

VIEW_CREATE_SQL = f"""WITH {PART_CTE}
SELECT jno, sum(qty)::BIGINT AS total_qty FROM shipments JOIN p USING (pno) WHERE color = '红' GROUP BY jno"""

VIEW_REPLACE_SQL = """
SELECT 'defined' AS phase, row_no, pno FROM part_master WHERE color = '蓝'
UNION ALL SELECT 'followed', row_no, pno FROM part_master WHERE color IN ('蓝', '红')
UNION ALL SELECT 'replaced', row_no, pno FROM part_master WHERE color NOT IN ('蓝', '红')"""

STAGE_QUERY_SQL = """
SELECT jno, row_number() OVER (ORDER BY jno) AS id, count(DISTINCT pno) FILTER (pno IN ('P1', 'P2')) AS cnt
FROM shipments WHERE jno IS NOT NULL GROUP BY jno"""

VIEW_COLUMNS_SQL = "SELECT address FROM students"

VIEW_UPDATE_THROUGH_SQL = (
    "SELECT * REPLACE (trim(address, ' ') AS address) FROM students"
)

VIEW_DELETE_THROUGH_SQL = (
    "SELECT * FROM students WHERE address IS NULL OR NOT starts_with(address, '天津')"
)

VIEW_OWN_ROWS_SQL = f"""WITH {USERS_CTE}
SELECT user_name, eno, age, job, salary, dno FROM employees JOIN users ON name = user_name"""

VIEW_AGGREGATE_ONLY_SQL = f"SELECT job, {SALARY_AGGREGATES} FROM employees GROUP BY job"

DEPARTMENT_SALARY_STATS_SQL = f"""
SELECT d.name, {SALARY_AGGREGATES} FROM departments d JOIN employees USING (dno) GROUP BY dno, d.name"""
