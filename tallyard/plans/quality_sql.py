"""Reference SQL for the data quality jobs with their default parameters."""

from tallyard.plans.shared_sql import PART_CTE, PROJECT_CTE, SUPPLIER_CTE

# Table name -> (row id column, remaining columns with the key first, maximum length per column).
_TABLES = {
    "suppliers": (
        "row_no",
        "sno, sname, status, city",
        {"sno": 10, "sname": 20, "city": 20},
    ),
    "part_master": (
        "row_no",
        "pno, pname, color, weight",
        {"pno": 10, "pname": 20, "color": 10},
    ),
    "projects": ("row_no", "jno, jname, city", {"jno": 10, "jname": 30, "city": 10}),
    "shipments": ("id", "sno, pno, jno, qty", {"sno": 10, "pno": 10, "jno": 10}),
    "classes": (
        "row_no",
        "classno, cname, teacher, monitor",
        {"cname": 20, "teacher": 20, "monitor": 20},
    ),
    "students": (
        "row_no",
        "sno, sname, age, sex, address, classno",
        {"sname": 20, "address": 50},
    ),
}
_PADDING = {"classes": " ", "students": " "}
_MASTER_KEYS = {"suppliers": "sno", "part_master": "pno", "projects": "jno"}

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {id_col} AS row_no, '{column}' AS column_name FROM {table} WHERE {column} IS NULL"
    for table, (id_col, columns, _) in _TABLES.items()
    for column in columns.split(", ")
)

CHECK_LENGTH_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {id_col} AS row_no, '{column}' AS column_name,
        length(rtrim({column}, '{_PADDING.get(table, "")}'))::INT AS actual_length, {max_length} AS max_length
    FROM {table} WHERE actual_length > {max_length}"""
    for table, (id_col, _, max_lengths) in _TABLES.items()
    for column, max_length in max_lengths.items()
)

CHECK_UNSIGNED_SQL = """WITH numbers(table_name, row_no, column_name, typed) AS (
    SELECT 'shipments', id, 'id', id::VARCHAR FROM shipments
    UNION ALL SELECT 'shipments', id, 'qty', qty::VARCHAR FROM shipments
    UNION ALL SELECT 'classes', row_no, 'classno', classno::VARCHAR FROM classes
    UNION ALL SELECT 'students', row_no, 'sno', sno::VARCHAR FROM students
    UNION ALL SELECT 'students', row_no, 'age', trim(age, ' ') FROM students
    UNION ALL SELECT 'students', row_no, 'classno', classno::VARCHAR FROM students)
SELECT table_name, row_no, column_name, CASE WHEN NOT regexp_full_match(typed, '-?[0-9]+') THEN 'not_a_number'
    WHEN typed::DOUBLE < 0 THEN 'negative' WHEN typed::DOUBLE > 4294967295 THEN 'too_large' END AS problem
FROM numbers WHERE problem IS NOT NULL"""

CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"""(SELECT '{table}' AS table_name, row_no, {key}::VARCHAR AS key_value, count(*) OVER w AS copies,
        count(DISTINCT ({_TABLES[table][1]})) OVER w > 1 AS conflicting
    FROM {table} WHERE {key} IS NOT NULL WINDOW w AS (PARTITION BY {key}) QUALIFY copies > 1)"""
    for table, key in {**_MASTER_KEYS, "classes": "classno", "students": "sno"}.items()
)

CHECK_FOREIGN_KEY_SQL = " UNION ALL ".join(
    f"""SELECT '{child}' AS table_name, {id_col} AS row_no, '{key}' AS column_name, {key}::VARCHAR AS missing_key
    FROM {child} c WHERE {key} IS NOT NULL AND NOT EXISTS (FROM {parent} m WHERE m.{key} = c.{key})"""
    for child, id_col, key, parent in (
        *(("shipments", "id", key, parent) for parent, key in _MASTER_KEYS.items()),
        ("students", "row_no", "classno", "classes"),
        ("employees", "eno", "dno", "departments"),
    )
)

CHECK_DELETE_RESTRICT_SQL = f"""WITH {SUPPLIER_CTE}, {PART_CTE}, {PROJECT_CTE}
SELECT table_name, key_value, count(*) AS children FROM (
    SELECT 'suppliers' AS table_name, sno AS key_value FROM shipments JOIN s USING (sno) WHERE city = '天津'
    UNION ALL SELECT 'part_master', pno FROM shipments JOIN p USING (pno) WHERE color = '红'
    UNION ALL SELECT 'projects', jno FROM shipments JOIN j USING (jno) WHERE jname = '三建')
GROUP BY ALL"""

INTEGRITY_REPORT_SQL = f"""WITH faults AS (
    SELECT table_name, row_no, 'not_null' AS rule FROM ({CHECK_NOT_NULL_SQL})
    UNION SELECT table_name, row_no, 'length' FROM ({CHECK_LENGTH_SQL})
    UNION SELECT table_name, row_no, 'primary_key' FROM ({CHECK_PRIMARY_KEY_SQL})
    UNION SELECT table_name, row_no, 'unsigned' FROM ({CHECK_UNSIGNED_SQL})
    UNION SELECT table_name, row_no, 'foreign_key' FROM ({CHECK_FOREIGN_KEY_SQL})),
rules(table_name, rule, total_rows) AS (
    SELECT 'suppliers', unnest(['not_null', 'length', 'primary_key']), count(*) FROM suppliers
    UNION ALL SELECT 'part_master', unnest(['not_null', 'length', 'primary_key']), count(*) FROM part_master
    UNION ALL SELECT 'projects', unnest(['not_null', 'length', 'primary_key']), count(*) FROM projects
    UNION ALL SELECT 'shipments', unnest(['not_null', 'length', 'unsigned', 'foreign_key']), count(*) FROM shipments)
SELECT table_name, rule, total_rows, count(row_no) AS bad_rows, count(row_no) = 0 AS passed
FROM rules LEFT JOIN faults USING (table_name, rule) GROUP BY table_name, rule, total_rows"""

IDLE_MASTER_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key} AS key_value, min(row_no) AS first_row_no
    FROM {table} ANTI JOIN shipments USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
    for table, key in _MASTER_KEYS.items()
)

REPEATED_SHIPMENTS_SQL = """
SELECT min(id) AS first_id, max(id) AS last_id, sno, pno, jno, qty, count(*) AS copies,
    (sum(qty) - qty)::BIGINT AS surplus_qty
FROM shipments GROUP BY sno, pno, jno, qty HAVING copies > 1"""

COLLATION_KEY_CLASHES_SQL = " UNION ALL ".join(
    f"""(SELECT '{table}' AS table_name, row_no, {key} AS key_value, min(row_no) OVER w AS first_row_no,
        count(DISTINCT {key}) OVER w AS spellings
    FROM {table} WINDOW w AS (PARTITION BY lower(strip_accents(rtrim({key}, ' ')))) QUALIFY spellings > 1)"""
    for table, key in _MASTER_KEYS.items()
)

TEXT_EQUALITY_SQL = """WITH standing AS (
    SELECT row_no, sno, lower(strip_accents(rtrim(sno, ' '))) AS folded FROM suppliers WHERE sno IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY folded))
SELECT row_no, m.sno, count(*) FILTER (x.sno = m.sno) AS exact_matches, count(x.sno) AS loose_matches
FROM standing m LEFT JOIN shipments x ON lower(strip_accents(rtrim(x.sno, ' '))) = folded GROUP BY row_no, m.sno"""
