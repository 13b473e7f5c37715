"""Reference SQL for the maintenance jobs, using their default parameters."""

from tallyard.plans.shared_sql import FEED_CTE, PROJECT_CTE, REPLAYED_CTE, SUPPLIER_CTE

SUPPLY_CHANGE_SCRIPT_SQL = """
SELECT 'shipments' AS table_name, id AS row_no,
    CASE WHEN sno = 'S4' AND pno = 'P6' AND jno = 'J4' AND EXISTS (FROM suppliers m WHERE m.sno = 'S3') THEN 'S3'
        ELSE sno END AS sno,
    pno, jno, NULL::VARCHAR AS color, qty
FROM shipments WHERE shipments.sno IS DISTINCT FROM 'S2'
UNION ALL SELECT 'suppliers', row_no, sno, NULL, NULL, NULL, NULL FROM suppliers WHERE sno IS DISTINCT FROM 'S2'
UNION ALL SELECT 'part_master', row_no, NULL, pno, NULL, if(color = '红', '蓝', color), NULL FROM part_master"""

INSERT_BY_NAME_SQL = f"""WITH {FEED_CTE}, judged AS (
    SELECT seq, stmt_no, CASE WHEN fault IS NOT NULL THEN 'invalid'
        WHEN count(fault) OVER (PARTITION BY stmt_no) > 0 THEN 'rolled_back' ELSE 'inserted' END AS outcome
    FROM feed WHERE op = 'insert')
SELECT *, CASE WHEN outcome = 'inserted'
    THEN row_number() OVER (PARTITION BY outcome ORDER BY seq) + (SELECT coalesce(max(id), 0) FROM shipments) END AS id
FROM judged"""

INSERT_IGNORE_SQL = f"""WITH {FEED_CTE}
SELECT seq, id, CASE WHEN fault IS NOT NULL THEN fault WHEN id IS NULL THEN 'inserted'
    WHEN id IN (SELECT id FROM shipments) OR seq > min(seq) OVER (PARTITION BY id, fault) THEN 'primary_key'
    ELSE 'inserted' END AS outcome
FROM feed WHERE op = 'insert'"""

ASSIGN_IDS_SQL = """WITH offered AS (SELECT DISTINCT seq, id AS given FROM shipment_feed WHERE op = 'insert')
SELECT seq, coalesce(given, row_number() OVER (PARTITION BY given ORDER BY seq)
        + (SELECT coalesce(max(id), 0) FROM (SELECT id FROM shipments UNION ALL SELECT given FROM offered))) AS id,
    given IS NULL AS assigned
FROM offered"""

COLUMN_DEFAULTS_SQL = "SELECT *, 0::BIGINT AS stock FROM part_master"

UPDATE_WHERE_SQL = (
    "SELECT * REPLACE (if(color = '红', '蓝', color) AS color) FROM part_master"
)

UPDATE_EXPRESSION_SQL = """
SELECT * REPLACE (status + EXISTS (FROM shipments x WHERE x.sno = m.sno AND jno = 'J1')::BIGINT AS status)
FROM suppliers m"""

UPDATE_FOREIGN_KEY_SQL = """WITH asked AS (
    SELECT id, sno FROM shipment_feed WHERE op = 'update' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT a.id, CASE WHEN x.id IS NULL THEN 'no_row' WHEN NOT EXISTS (FROM suppliers m WHERE m.sno = a.sno) THEN 'refused'
        WHEN a.sno = x.sno THEN 'unchanged' ELSE 'moved' END AS outcome,
    x.sno AS old_sno,
    if(x.id IS NOT NULL AND EXISTS (FROM suppliers m WHERE m.sno = a.sno), a.sno, x.sno) AS final_sno
FROM asked a LEFT JOIN shipments x ON x.id = a.id"""

DELETE_WHERE_SQL = "SELECT * FROM shipments WHERE sno IS DISTINCT FROM 'S2'"

DELETE_WITH_CHILDREN_SQL = f"""WITH {SUPPLIER_CTE}
SELECT * FROM (
    SELECT 'suppliers' AS table_name, row_no, sno FROM suppliers UNION ALL SELECT 'shipments', id, sno FROM shipments) r
WHERE NOT EXISTS (FROM s WHERE s.sno = r.sno AND city = '天津')"""

SHIPMENT_MERGE_SQL = f"""WITH {FEED_CTE}, deciding AS (
    SELECT * FROM feed WHERE id IS NOT NULL AND (op = 'delete' OR op IN ('insert', 'update') AND fault IS NULL)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT * FROM shipments ANTI JOIN deciding USING (id)
UNION ALL SELECT id, sno, pno, jno, qty FROM deciding WHERE op <> 'delete'
UNION ALL SELECT row_number() OVER (ORDER BY seq)
        + (SELECT coalesce(max(id), 0) FROM (SELECT id FROM shipments UNION ALL SELECT id FROM shipment_feed)),
    sno, pno, jno, qty
FROM feed WHERE op = 'insert' AND id IS NULL AND fault IS NULL"""

SUPPLIER_UPSERT_SQL = """
SELECT sno, any_value(sname ORDER BY row_no DESC) AS sname, any_value(status ORDER BY row_no DESC) AS status,
    any_value(city ORDER BY row_no DESC) AS city, count(*) AS versions, max(row_no) AS last_row_no
FROM suppliers WHERE sno IS NOT NULL GROUP BY sno"""

SHIPMENT_HISTORY_SQL = """WITH changes AS (
    SELECT DISTINCT id, seq, CASE WHEN op <> 'delete' THEN {'sno': sno, 'pno': pno, 'jno': jno, 'qty': qty} END AS state
    FROM shipment_feed WHERE id IS NOT NULL AND op IN ('insert', 'update', 'delete')),
steps AS (
    FROM changes UNION ALL
    SELECT id, NULL, {'sno': sno, 'pno': pno, 'jno': jno, 'qty': qty} FROM shipments SEMI JOIN changes USING (id)),
turns AS (
    SELECT * FROM steps QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY seq NULLS FIRST))
SELECT id, count(state) OVER w AS version, state.sno, state.pno, state.jno, state.qty, seq AS from_seq,
    lead(seq) OVER w AS to_seq
FROM turns WINDOW w AS (PARTITION BY id ORDER BY seq NULLS FIRST) QUALIFY state IS NOT NULL"""

VIEW_TOTALS_REFRESH_SQL = f"""WITH {FEED_CTE}, {REPLAYED_CTE}
SELECT jno, pno, count(*) FILTER (is_old) AS old_rows, coalesce(sum(qty) FILTER (is_old), 0)::BIGINT AS old_qty,
    count(*) FILTER (NOT is_old) AS new_rows, coalesce(sum(qty) FILTER (NOT is_old), 0)::BIGINT AS new_qty
FROM (SELECT *, true AS is_old FROM shipments UNION ALL SELECT *, false FROM replayed
    UNION ALL SELECT id, sno, pno, jno, qty, false FROM feed WHERE op = 'insert' AND id IS NULL)
WHERE jno IS NOT NULL AND pno IS NOT NULL GROUP BY jno, pno HAVING old_rows <> new_rows OR old_qty <> new_qty"""

LIVE_DATABASE_SQL = f"""WITH {PROJECT_CTE},
steps AS (SELECT range::INT AS step FROM range(6)),
x AS (FROM steps, shipments WHERE step < 1 OR sno IS DISTINCT FROM 'S2'),
st AS (FROM steps, students WHERE step < 4 OR NOT coalesce(starts_with(address, '天津'), false)),
e AS (FROM steps, employees WHERE step < 5 OR job IS DISTINCT FROM 'director'),
shown(step, object_name, amount) AS (
    SELECT step, 'employees', salary::DECIMAL(38, 2) FROM e
    UNION ALL SELECT step, 'department_salary', max(salary) FROM e JOIN departments USING (dno) GROUP BY step, dno
    UNION ALL SELECT step, 'shipments', qty FROM x
    UNION ALL SELECT step, 'project_supply', qty FROM x JOIN j USING (jno)
        WHERE jname = '三建' OR (step >= 2 AND jno = 'J1')
    UNION ALL SELECT step, 'suppliers', NULL FROM steps, suppliers WHERE step < 1 OR sno IS DISTINCT FROM 'S2'
    UNION ALL SELECT step, 'suppliers', NULL FROM steps WHERE step >= 3 AND NOT EXISTS (FROM suppliers WHERE sno = 'S0')
    UNION ALL SELECT step, 'projects', NULL FROM steps, projects
    UNION ALL SELECT step, 'departments', NULL FROM steps, departments
    UNION ALL SELECT step, unnest(['students', 'student_address']), NULL FROM st),
objects(object_name, summed) AS (
    SELECT unnest(['employees', 'department_salary', 'shipments', 'project_supply']), true
    UNION ALL SELECT unnest(['suppliers', 'projects', 'departments', 'students', 'student_address']), false)
SELECT steps.step, o.object_name, count(s.step) AS row_count, if(summed, coalesce(sum(amount), 0), NULL) AS total
FROM steps CROSS JOIN objects o LEFT JOIN shown s ON (s.step, s.object_name) = (steps.step, o.object_name)
GROUP BY steps.step, o.object_name, summed"""
