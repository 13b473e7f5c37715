"""Reference SQL for the loading jobs."""

from tallyard.plans.shared_sql import FEED_CTE, SUPPLY_LOAD_CTE

SUPPLY_LOAD_SQL = f"""WITH {SUPPLY_LOAD_CTE}
SELECT 'shipments' AS table_name, id AS row_no, outcome,
    CASE WHEN outcome = 'loaded' THEN row_number() OVER (PARTITION BY outcome ORDER BY id) END AS new_id
FROM x_load
UNION ALL SELECT 'suppliers', row_no, outcome, NULL FROM s_load
UNION ALL SELECT 'part_master', row_no, outcome, NULL FROM p_load
UNION ALL SELECT 'projects', row_no, outcome, NULL FROM j_load"""

SCHOOL_LOAD_SQL = """WITH c AS (
    SELECT row_no, classno, rtrim(cname, ' ') AS name, CASE
        WHEN classno IS NULL OR cname IS NULL OR teacher IS NULL OR monitor IS NULL THEN 'not_null'
        WHEN greatest(length(name), length(rtrim(teacher, ' ')), length(rtrim(monitor, ' '))) > 20 THEN 'length'
        WHEN classno NOT BETWEEN 0 AND 4294967295 THEN 'unsigned' END AS fault
    FROM classes),
st AS (
    SELECT row_no, sno, rtrim(sname, ' ') AS name, try_cast(age AS DOUBLE) AS years, rtrim(address, ' ') AS home, sex,
        CASE WHEN sno IS NULL OR sname IS NULL OR age IS NULL OR sex IS NULL OR address IS NULL OR classno IS NULL
            THEN 'not_null'
        WHEN NOT regexp_full_match(trim(age, ' '), '-?[0-9]+') THEN 'type'
        WHEN length(name) > 20 OR length(home) > 50 THEN 'length'
        WHEN least(sno, classno, years) < 0 OR greatest(sno, classno, years) > 4294967295 THEN 'unsigned'
        WHEN classno NOT IN (SELECT classno FROM c WHERE fault IS NULL) THEN 'foreign_key' END AS fault
    FROM students),
judged AS (
    SELECT *, coalesce(fault, if(row_no = min(row_no) OVER same_key, 'loaded', 'primary_key')) AS outcome
    FROM (SELECT 'classes' AS table_name, * FROM c UNION ALL BY NAME SELECT 'students' AS table_name, * FROM st)
    WINDOW same_key AS (PARTITION BY classno, sno, fault))
SELECT table_name, row_no, outcome, name, try_cast(years AS BIGINT) AS age, home AS address, sex <> 0 AS is_male
FROM judged WHERE outcome = 'loaded'
UNION ALL BY NAME SELECT table_name, row_no, outcome FROM judged WHERE outcome <> 'loaded'"""

CREATE_TABLE_SQL = f"WITH {SUPPLY_LOAD_CTE} SELECT * EXCLUDE (fault, outcome) FROM j_load WHERE outcome = 'loaded'"

BULK_LOAD_SQL = f"WITH {SUPPLY_LOAD_CTE} SELECT * EXCLUDE (fault, outcome) FROM p_load WHERE outcome = 'loaded'"

DROP_AND_RELOAD_SQL = (
    "SELECT * FROM employees WHERE dno IS NULL OR dno IN (SELECT dno FROM departments)"
)

FEED_LOAD_RESUME_SQL = f"""WITH {FEED_CTE}, batched AS (
    SELECT *, coalesce(strftime(make_timestamp(epoch_us(issued_at)), '%Y-%m'), 'undated') AS batch
    FROM feed WHERE op = 'insert'),
numbered AS (
    SELECT *, CASE WHEN fault IS NULL THEN row_number() OVER (PARTITION BY fault ORDER BY batch, seq) END AS new_id
    FROM batched)
SELECT batch, count(new_id) AS loaded, count(fault) AS rejected, min(new_id) AS first_id, max(new_id) AS last_id,
    (sum(qty) FILTER (fault IS NULL))::BIGINT AS total_qty
FROM numbered GROUP BY batch"""

DUMP_AND_RESTORE_SQL = """
SELECT 'shipments' AS table_name, id AS row_no, sno AS text_1, pno AS text_2, jno AS text_3, qty AS amount
FROM shipments
UNION ALL SELECT 'suppliers', row_no, sno, sname, city, status FROM suppliers
UNION ALL SELECT 'part_master', row_no, pno, pname, color, weight FROM part_master
UNION ALL SELECT 'projects', row_no, jno, jname, city, NULL FROM projects"""


def _normalize_key_sql(key: str) -> str:
    return f"lower(strip_accents(rtrim({key}, ' ')))"


def _survivors(table: str, key: str) -> str:
    return f"""{key}_survivors AS (
    SELECT {_normalize_key_sql(key)} AS loose, min(row_no) AS first, min_by({key}, row_no) AS {key} FROM {table} GROUP BY 1)"""


def _conform_table_sql(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, row_no,
    CASE WHEN t.{key} IS NULL THEN 'not_null' WHEN row_no > first THEN 'primary_key' ELSE 'loaded' END outcome, k.{key}
FROM {table} t LEFT JOIN {key}_survivors k ON loose = {_normalize_key_sql(f"t.{key}")}"""


CONFORM_SUPPLY_KEYS_SQL = f"""
WITH {_survivors("suppliers", "sno")}, {_survivors("part_master", "pno")}, {_survivors("projects", "jno")}
{_conform_table_sql("suppliers", "sno")}
UNION ALL BY NAME {_conform_table_sql("part_master", "pno")}
UNION ALL BY NAME {_conform_table_sql("projects", "jno")}
UNION ALL BY NAME SELECT 'shipments' AS table_name, id AS row_no, s.sno, p.pno, j.jno, CASE
    WHEN x.sno IS NULL OR x.pno IS NULL OR x.jno IS NULL THEN 'not_null'
    WHEN s.sno IS NULL OR p.pno IS NULL OR j.jno IS NULL THEN 'foreign_key'
    WHEN (x.sno, x.pno, x.jno) <> (s.sno, p.pno, j.jno) THEN 'respelt' ELSE 'loaded' END AS outcome
FROM shipments x
LEFT JOIN sno_survivors s ON s.loose = {_normalize_key_sql("x.sno")}
LEFT JOIN pno_survivors p ON p.loose = {_normalize_key_sql("x.pno")}
LEFT JOIN jno_survivors j ON j.loose = {_normalize_key_sql("x.jno")}"""
