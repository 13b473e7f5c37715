"""Reference SQL for the deterministic access review jobs, using their default parameters."""

from tallyard.plans.grants_sql import NESTED_ROLES_CTE
from tallyard.plans.shared_sql import GRANTS_CTE, RIGHT_COLUMNS, USERS_CTE

SCHOOL_ACCESS_REVIEW_SQL = f"""WITH {GRANTS_CTE}, {USERS_CTE}
SELECT user_name, object_name, string_agg(DISTINCT privilege, ',' ORDER BY privilege) AS privileges,
    bool_or(grantable) AS may_pass_on
FROM stands_for JOIN held USING (grantee)
WHERE object_name IN ('students', 'classes', 'student_address') AND column_name = '*' GROUP BY ALL"""

STAFF_ACCESS_REVIEW_SQL = f"""WITH {GRANTS_CTE}, {USERS_CTE}, flags AS (
    SELECT user_name,
        count(*) FILTER (privilege = 'select' AND column_name = '*' AND object_name = 'employees') > 0 AS reads_all,
        count(*) FILTER (privilege = 'select' AND column_name = '*' AND object_name = 'employee_own') > 0 AS reads_own,
        count(*) FILTER (privilege = 'select' AND column_name = '*' AND object_name = 'department_salary') > 0
            AS reads_summary,
        count(*) FILTER (privilege = 'update' AND column_name IN ('*', 'salary') AND object_name = 'employees') > 0
            AS sets_salary
    FROM stands_for LEFT JOIN held USING (grantee) GROUP BY user_name)
SELECT *, CASE WHEN reads_all THEN (SELECT count(*) FROM employees)
    WHEN reads_own THEN (SELECT count(*) FROM employees WHERE name = user_name) ELSE 0 END AS visible_rows
FROM flags"""

ACCESS_CHANGES_SQL = f"""WITH {GRANTS_CTE}, {USERS_CTE},
instants(change, instant) AS (
    VALUES ('lost', TIMESTAMPTZ '2025-04-01 00:00:00+00'), ('gained', TIMESTAMPTZ '2025-07-01 00:00:00+00')),
held_then AS (
    SELECT change, grantee, {RIGHT_COLUMNS} FROM acts JOIN instants ON issued_at < instant
    GROUP BY ALL HAVING last(action ORDER BY seq) = 'grant')
SELECT user_name, {RIGHT_COLUMNS}, min(h.change) AS change FROM stands_for JOIN held_then h USING (grantee)
GROUP BY ALL HAVING count(DISTINCT h.change) = 1"""

INEFFECTIVE_REVOKES_SQL = f"""WITH {GRANTS_CTE}, {USERS_CTE},
revoked AS (SELECT grantee AS user_name, {RIGHT_COLUMNS} FROM acts EXCEPT SELECT grantee, {RIGHT_COLUMNS} FROM held)
SELECT user_name, object_name, privilege, r.column_name, bool_or(way = 'direct') AS direct,
    bool_or(way = 'role') AS via_role, bool_or(way = 'public') AS via_public
FROM revoked r JOIN stands_for USING (user_name) JOIN held h USING (grantee, object_name, privilege)
WHERE h.column_name IN ('*', r.column_name) GROUP BY ALL"""

REDUNDANT_GRANTS_SQL = f"""WITH {GRANTS_CTE}, {USERS_CTE},
own AS (SELECT grantee AS user_name, {RIGHT_COLUMNS} FROM held WHERE NOT grantable)
SELECT user_name, object_name, privilege, o.column_name, bool_or(way = 'direct') AS via_wider,
    bool_or(way = 'role') AS via_role, bool_or(way = 'public') AS via_public
FROM own o JOIN stands_for USING (user_name) JOIN held h USING (grantee, object_name, privilege)
WHERE h.column_name IN ('*', o.column_name) AND (way <> 'direct' OR h.column_name <> o.column_name) GROUP BY ALL"""

DANGLING_GRANTS_SQL = f"""WITH {GRANTS_CTE}
SELECT grantee, {RIGHT_COLUMNS}, if(object_name IN (SELECT object_name FROM object_columns), 'column', 'object') AS missing
FROM held h WHERE NOT EXISTS (
    FROM object_columns c WHERE c.object_name = h.object_name AND h.column_name IN ('*', c.column_name))"""

LEAVER_ACCESS_SQL = f"""WITH {GRANTS_CTE}, {USERS_CTE}
SELECT * FROM (
    SELECT user_name, (SELECT count(*) FROM held WHERE grantee = user_name) AS direct_rights,
        (SELECT count(*) FROM members WHERE member = user_name) AS roles
    FROM users WHERE NOT EXISTS (FROM employees WHERE name = user_name))
WHERE direct_rights + roles > 0"""

UNAUTHORIZED_CHANGES_SQL = f"""WITH {GRANTS_CTE}, {USERS_CTE},
changes AS (
    SELECT DISTINCT seq, issued_by, issued_at, op FROM shipment_feed WHERE op IN ('insert', 'update', 'delete')),
claims AS (
    SELECT *, issued_by AS grantee FROM changes
    UNION SELECT *, 'PUBLIC' FROM changes WHERE issued_by IS NOT NULL
    UNION SELECT c.*, role_name FROM changes c JOIN members ON member = issued_by),
allowed AS (
    SELECT c.seq FROM claims c JOIN acts a ON a.grantee = c.grantee AND privilege = op AND a.issued_at <= c.issued_at
    WHERE object_name = 'shipments' AND column_name = '*'
    GROUP BY c.seq, c.grantee HAVING last(action ORDER BY a.seq) = 'grant')
SELECT seq, issued_by, op, if(issued_by IS NULL OR issued_at IS NULL, 'unattributed', 'no_right') AS reason
FROM changes ANTI JOIN allowed USING (seq)"""

_ACCESS_PATHS_CTE = """ways AS (
    SELECT * FROM (
        FROM stands_for UNION SELECT user_name, role_name, 'role' FROM users JOIN nested ON member = user_name))"""

SALARY_EXPOSURE_SQL = f"""WITH RECURSIVE {GRANTS_CTE}, {USERS_CTE}, {NESTED_ROLES_CTE},
sensitive(object_name, column_name) AS (
    SELECT 'employees', 'salary'
    UNION
    SELECT c.object_name, c.column_name
    FROM sensitive s JOIN object_columns c ON source_object = s.object_name AND source_column = s.column_name),
{_ACCESS_PATHS_CTE}
SELECT user_name, object_name, s.column_name, bool_or(way = 'direct') AS direct
FROM ways JOIN held h USING (grantee) JOIN sensitive s USING (object_name)
WHERE privilege = 'select' AND h.column_name IN ('*', s.column_name) GROUP BY ALL"""

UNUSED_PRIVILEGES_SQL = f"""WITH RECURSIVE {GRANTS_CTE}, {USERS_CTE}, {NESTED_ROLES_CTE}, {_ACCESS_PATHS_CTE},
entitled AS (
    SELECT user_name, privilege, bool_or(way = 'direct') AS direct FROM ways JOIN held USING (grantee)
    WHERE object_name = 'shipments' AND column_name = '*' AND privilege IN ('insert', 'update', 'delete') GROUP BY ALL)
SELECT user_name, privilege, direct, count(DISTINCT stmt_no) AS statements, max(issued_at) AS last_used_at,
    coalesce(max(issued_at) < TIMESTAMPTZ '2025-06-01 00:00:00+00', true) AS unused
FROM entitled LEFT JOIN shipment_feed ON issued_by = user_name AND op = privilege
GROUP BY user_name, privilege, direct"""

DROP_IMPACT_SQL = f"""WITH RECURSIVE {GRANTS_CTE}, {USERS_CTE}, {NESTED_ROLES_CTE}, {_ACCESS_PATHS_CTE},
disabled(dropped, object_name) AS (
    SELECT object_name, object_name FROM object_columns
    UNION
    SELECT dropped, c.object_name FROM disabled d JOIN object_columns c ON source_object = d.object_name)
SELECT dropped AS object_name, count(DISTINCT d.object_name) - 1 AS broken_views,
    count(DISTINCT (grantee, d.object_name, privilege, column_name)) FILTER (grantee IS NOT NULL) AS lost_rights,
    count(DISTINCT user_name) AS affected_users
FROM disabled d LEFT JOIN held USING (object_name) LEFT JOIN ways USING (grantee) GROUP BY dropped"""
