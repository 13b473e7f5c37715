"""Reference SQL for the sourcing jobs with their default parameters."""

from tallyard.plans.shared_sql import PART_CTE, SUPPLIER_CTE

_REQUIRED_PARTS_CTE = "wanted AS (SELECT DISTINCT pno FROM shipments WHERE sno = 'S1' AND pno IS NOT NULL)"

# Pairs each project that has shipments with each required part, and flags whether the project received it.
_COVERAGE_CTE = f"""{_REQUIRED_PARTS_CTE}, checklist AS (
    SELECT jno, pno, EXISTS (FROM shipments x WHERE x.jno = c.jno AND x.pno = wanted.pno) AS received
    FROM (SELECT DISTINCT jno FROM shipments WHERE jno IS NOT NULL) c LEFT JOIN wanted ON true)"""

SUPPLIERS_FOR_PROJECT_SQL = (
    "SELECT DISTINCT sno FROM shipments WHERE sno IS NOT NULL AND jno = 'J1'"
)

SUPPLIERS_FOR_PROJECT_PART_SQL = f"{SUPPLIERS_FOR_PROJECT_SQL} AND pno = 'P1'"

SUPPLIERS_FOR_PROJECT_COLOR_SQL = f"""WITH {PART_CTE}
{SUPPLIERS_FOR_PROJECT_SQL} AND EXISTS (FROM p WHERE p.pno = shipments.pno AND color = '红')"""

CITY_COLOR_SHIPMENTS_SQL = f"""WITH {SUPPLIER_CTE}, {PART_CTE}
SELECT id, sno, pno, jno, qty FROM shipments JOIN s USING (sno) JOIN p USING (pno)
WHERE city = '天津' AND color = '红'"""

PROJECTS_AVOIDING_CITY_COLOR_SQL = f"""
SELECT jno FROM shipments WHERE jno IS NOT NULL EXCEPT SELECT jno FROM ({CITY_COLOR_SHIPMENTS_SQL})"""

PARTS_OF_SUPPLIER_SQL = f"WITH {_REQUIRED_PARTS_CTE} SELECT pno FROM wanted"

PROJECTS_USING_BOTH_SQL = """
SELECT jno FROM shipments WHERE pno = 'P1' AND jno IS NOT NULL INTERSECT SELECT jno FROM shipments WHERE pno = 'P2'"""

PROJECTS_COVERING_SUPPLIER_SQL = f"""WITH {_COVERAGE_CTE}
SELECT jno FROM checklist GROUP BY jno HAVING bool_and(received OR pno IS NULL)"""

PROJECTS_COVERING_PART_NAMES_SQL = f"""WITH {PART_CTE}, named AS (SELECT * FROM shipments LEFT JOIN p USING (pno))
SELECT jno FROM named WHERE jno IS NOT NULL GROUP BY jno
HAVING list_has_all(list(pname), (SELECT coalesce(list(DISTINCT pname), []) FROM named WHERE sno = 'S1'))"""

COVERAGE_COUNT_SQL = f"""WITH {_COVERAGE_CTE}
SELECT jno, count(*) FILTER (received) AS matched, count(pno) AS required FROM checklist GROUP BY jno"""

COVERAGE_GAPS_SQL = f"""WITH {_COVERAGE_CTE}
SELECT jno, pno, count(*) FILTER (NOT received) OVER (PARTITION BY jno) AS missing FROM checklist
QUALIFY NOT received AND bool_or(received) OVER (PARTITION BY jno)"""

JOIN_NOT_IN_SQL = " UNION ALL ".join(
    f"""SELECT '{sno}' AS sno, row_no, pno,
        coalesce(pno NOT IN (SELECT pno FROM shipments x WHERE x.sno = '{sno}'), false) AS kept_by_not_in
    FROM part_master m WHERE NOT EXISTS (FROM shipments x WHERE x.sno = '{sno}' AND x.pno = m.pno)"""
    for sno in ("S1", "S2", "S0")
)

SOURCING_REPORT_SQL = f"""
SELECT 'project_suppliers' AS question, sno AS answer FROM ({SUPPLIERS_FOR_PROJECT_SQL})
UNION ALL SELECT 'part_suppliers', sno FROM ({SUPPLIERS_FOR_PROJECT_PART_SQL})
UNION ALL SELECT 'color_suppliers', sno FROM ({SUPPLIERS_FOR_PROJECT_COLOR_SQL})
UNION ALL SELECT 'avoiding', jno FROM ({PROJECTS_AVOIDING_CITY_COLOR_SQL})
UNION ALL SELECT 'supplier_parts', pno FROM ({PARTS_OF_SUPPLIER_SQL})
UNION ALL SELECT 'using_both', jno FROM ({PROJECTS_USING_BOTH_SQL})
UNION ALL SELECT 'covering', jno FROM ({PROJECTS_COVERING_SUPPLIER_SQL})"""
