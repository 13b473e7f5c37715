"""Common table expressions (CTEs) shared by the jobs' reference SQL. All SQL uses the DuckDB dialect."""

# s, p and j: suppliers, parts and projects deduplicated by key, keeping the first row.
SUPPLIER_CTE = """s AS (
    SELECT * FROM suppliers WHERE sno IS NOT NULL QUALIFY row_number() OVER (PARTITION BY sno ORDER BY row_no) = 1)"""
PART_CTE = """p AS (
    SELECT * FROM part_master WHERE pno IS NOT NULL QUALIFY row_number() OVER (PARTITION BY pno ORDER BY row_no) = 1)"""
PROJECT_CTE = """j AS (
    SELECT * FROM projects WHERE jno IS NOT NULL QUALIFY row_number() OVER (PARTITION BY jno ORDER BY row_no) = 1)"""

# Deduplicated feed rows, each tagged with the first constraint it violates, if any.
FEED_CTE = """feed AS (
    SELECT f.*, CASE
        WHEN sno IS NULL OR pno IS NULL OR jno IS NULL OR qty IS NULL THEN 'not_null'
        WHEN qty NOT BETWEEN 0 AND 4294967295 THEN 'unsigned'
        WHEN NOT EXISTS (FROM suppliers m WHERE m.sno = f.sno) OR NOT EXISTS (FROM part_master m WHERE m.pno = f.pno)
          OR NOT EXISTS (FROM projects m WHERE m.jno = f.jno) THEN 'foreign_key' END AS fault
    FROM (SELECT DISTINCT * FROM shipment_feed) f)"""

# Shipments after applying the latest change per id from the feed, without validation.
REPLAYED_CTE = """last_change AS (
    SELECT * FROM shipment_feed WHERE id IS NOT NULL AND op IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
replayed AS (
    SELECT * FROM shipments ANTI JOIN last_change USING (id)
    UNION ALL SELECT id, sno, pno, jno, qty FROM last_change WHERE op <> 'delete')"""

# Raw supply rows, each tagged with its load outcome.
SUPPLY_LOAD_CTE = """s_checked AS (
    SELECT *, CASE WHEN sno IS NULL OR sname IS NULL OR status IS NULL OR city IS NULL THEN 'not_null'
        WHEN length(sno) > 10 OR length(sname) > 20 OR length(city) > 20 THEN 'length' END AS fault FROM suppliers),
p_checked AS (
    SELECT *, CASE WHEN pno IS NULL OR pname IS NULL OR color IS NULL OR weight IS NULL THEN 'not_null'
        WHEN length(pno) > 10 OR length(pname) > 20 OR length(color) > 10 THEN 'length' END AS fault FROM part_master),
j_checked AS (
    SELECT *, CASE WHEN jno IS NULL OR jname IS NULL OR city IS NULL THEN 'not_null'
        WHEN length(jno) > 10 OR length(jname) > 30 OR length(city) > 10 THEN 'length' END AS fault FROM projects),
s_load AS (
    SELECT *, coalesce(fault, if(row_no = min(row_no) OVER (PARTITION BY sno, fault), 'loaded', 'primary_key')) outcome
    FROM s_checked),
p_load AS (
    SELECT *, coalesce(fault, if(row_no = min(row_no) OVER (PARTITION BY pno, fault), 'loaded', 'primary_key')) outcome
    FROM p_checked),
j_load AS (
    SELECT *, coalesce(fault, if(row_no = min(row_no) OVER (PARTITION BY jno, fault), 'loaded', 'primary_key')) outcome
    FROM j_checked),
x_load AS (
    SELECT *, CASE
        WHEN sno IS NULL OR pno IS NULL OR jno IS NULL OR qty IS NULL THEN 'not_null'
        WHEN greatest(length(sno), length(pno), length(jno)) > 10 THEN 'length'
        WHEN qty NOT BETWEEN 0 AND 4294967295 THEN 'unsigned'
        WHEN sno NOT IN (SELECT sno FROM s_load WHERE outcome = 'loaded')
          OR pno NOT IN (SELECT pno FROM p_load WHERE outcome = 'loaded')
          OR jno NOT IN (SELECT jno FROM j_load WHERE outcome = 'loaded') THEN 'foreign_key'
        ELSE 'loaded' END AS outcome
    FROM shipments)"""

RIGHT_COLUMNS = "object_name, privilege, column_name"

# acts: one row per statement and privilege. live: grants with no later revoke. held: current privileges.
GRANTS_CTE = f"""acts AS (
    SELECT DISTINCT seq, issued_at, action, grantor, grantee, o.name AS object_name, v.name AS privilege,
        e.entry.column_name AS column_name, coalesce(grantable, false) AS grantable
    FROM grant_log, unnest(objects) o(name), unnest(privileges) e(entry),
        unnest(if(e.entry.privilege = 'all', ['select', 'insert', 'update', 'delete', 'alter'], [e.entry.privilege]))
        v(name)
    WHERE action IN ('grant', 'revoke') AND grantee IS NOT NULL
      AND o.name IS NOT NULL AND v.name IS NOT NULL AND e.entry.column_name IS NOT NULL),
live AS (
    SELECT * FROM acts
    QUALIFY bool_and(action = 'grant') OVER (PARTITION BY grantee, {RIGHT_COLUMNS} ORDER BY seq DESC)),
held AS (
    SELECT grantee, {RIGHT_COLUMNS}, min(seq) AS since_seq, max(seq) AS last_seq, bool_or(grantable) AS grantable
    FROM live GROUP BY ALL)"""

# stands_for: maps each user to the grantees whose privileges apply to them (the user, PUBLIC and their roles).
USERS_CTE = """members AS (
    SELECT DISTINCT member, role_name FROM role_members WHERE member IS NOT NULL AND role_name IS NOT NULL),
users AS (
    SELECT * FROM (SELECT grantee AS user_name FROM grant_log UNION SELECT member FROM role_members)
    WHERE user_name <> 'PUBLIC' AND NOT EXISTS (FROM role_members WHERE role_name = user_name)),
stands_for AS (
    SELECT * FROM (
        SELECT user_name, user_name AS grantee, 'direct' AS way FROM users
        UNION ALL SELECT user_name, 'PUBLIC', 'public' FROM users
        UNION ALL SELECT user_name, role_name, 'role' FROM users JOIN members ON member = user_name))"""
