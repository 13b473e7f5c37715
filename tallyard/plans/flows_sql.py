"""Reference SQL for the shipment flow and supplier dependency jobs, using their default parameters."""

from tallyard.plans.shared_sql import PART_CTE, PROJECT_CTE, SUPPLIER_CTE

SHIPMENT_DETAILS_SQL = f"""WITH {SUPPLIER_CTE}, {PART_CTE}, {PROJECT_CTE}
SELECT id, sname, s.city AS supplier_city, pname, color, jname, j.city AS project_city, qty,
    qty * weight AS total_weight
FROM shipments JOIN s USING (sno) JOIN p USING (pno) JOIN j USING (jno)"""

CITY_COLOR_GRID_SQL = f"""WITH {SUPPLIER_CTE}, {PART_CTE}
SELECT city, color, count(id) AS shipments, coalesce(sum(qty), 0)::BIGINT AS total_qty
FROM (SELECT DISTINCT city FROM s WHERE city IS NOT NULL)
    JOIN (SELECT DISTINCT color FROM p WHERE color IS NOT NULL) ON true
    LEFT JOIN (SELECT id, qty, city, color FROM shipments JOIN s USING (sno) JOIN p USING (pno)) USING (city, color)
GROUP BY city, color"""

CITY_FLOW_ROLLUP_SQL = f"""WITH {SUPPLIER_CTE}, {PROJECT_CTE}
SELECT (2 - grouping(s.city) - grouping(j.city))::INT AS level, s.city AS supplier_city, j.city AS project_city,
    count(*) AS shipments, coalesce(sum(qty), 0)::BIGINT AS total_qty, count(DISTINCT pno) AS distinct_parts
FROM shipments JOIN s USING (sno) JOIN j USING (jno) GROUP BY ROLLUP (s.city, j.city)"""

PROJECTS_SUPPLIED_LOCALLY_SQL = f"""WITH {SUPPLIER_CTE}, {PROJECT_CTE}
SELECT jno, j.city, count(*) AS shipments, count(DISTINCT sno) AS suppliers
FROM shipments JOIN j USING (jno) LEFT JOIN s USING (sno)
GROUP BY jno, j.city HAVING bool_and(coalesce(s.city = j.city, false))"""

TOP_SUPPLIERS_PER_PROJECT_SQL = """
SELECT jno, (row_number() OVER (PARTITION BY jno ORDER BY sum(qty) DESC, sno))::INT AS place, sno,
    sum(qty)::BIGINT AS total_qty, sum(qty)::DOUBLE / (sum(sum(qty)) OVER (PARTITION BY jno))::DOUBLE AS share
FROM shipments WHERE sno IS NOT NULL AND jno IS NOT NULL AND qty > 0 GROUP BY jno, sno QUALIFY place <= 3"""

SINGLE_SOURCE_PARTS_SQL = """
SELECT pno, min(x.sno) AS sno, count(DISTINCT jno) AS projects, coalesce(sum(qty), 0)::BIGINT AS total_qty
FROM shipments x SEMI JOIN suppliers USING (sno) SEMI JOIN part_master USING (pno)
GROUP BY pno HAVING count(DISTINCT x.sno) = 1"""

SUPPLIER_EXIT_IMPACT_SQL = """WITH marked AS (
    SELECT *, pno IS NOT NULL AND count(DISTINCT sno) OVER (PARTITION BY pno) = 1 AS sole_part,
        count(DISTINCT sno) OVER (PARTITION BY jno) = 1 AS sole_supplier
    FROM shipments WHERE sno IS NOT NULL)
SELECT sno, count(*) AS shipments, count(DISTINCT jno) AS projects,
    count(DISTINCT pno) FILTER (sole_part) AS sole_parts, count(DISTINCT jno) FILTER (sole_part) AS stranded_projects,
    count(DISTINCT jno) FILTER (sole_supplier) AS emptied_projects
FROM marked GROUP BY sno"""
