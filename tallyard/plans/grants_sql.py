"""Reference SQL for the grant jobs, using their default parameters."""

from tallyard.plans.shared_sql import GRANTS_CTE, RIGHT_COLUMNS, USERS_CTE

# Breadth-first search: each (member, role) pair is added once, at its minimum depth.
NESTED_ROLES_CTE = """nested(member, role_name, depth) USING KEY (member, role_name) AS (
    SELECT member, role_name, 1 FROM members
    UNION ALL
    SELECT DISTINCT n.member, m.role_name, n.depth + 1 FROM nested n JOIN members m ON m.member = n.role_name
    WHERE NOT EXISTS (FROM recurring.nested seen WHERE seen.member = n.member AND seen.role_name = m.role_name))"""

GRANTS_EXPAND_SQL = f"WITH {GRANTS_CTE} SELECT seq, {RIGHT_COLUMNS}, action, grantee, grantable FROM acts"

GRANTS_ALL_SQL = f"""{GRANTS_EXPAND_SQL}
WHERE privilege IN ('select', 'insert', 'update', 'delete', 'alter') AND EXISTS (
    FROM grant_log g, unnest(privileges) e(entry)
    WHERE g.seq = acts.seq AND e.entry.privilege = 'all' AND e.entry.column_name = acts.column_name)"""

GRANTS_REVOKE_SQL = (
    f"WITH {GRANTS_CTE} SELECT grantee, {RIGHT_COLUMNS}, since_seq, grantable FROM held"
)

GRANTS_COLUMN_SQL = f"""WITH {GRANTS_CTE}
SELECT grantee, object_name, privilege, c.column_name, bool_or(h.column_name = '*') AS whole_object
FROM held h JOIN object_columns c USING (object_name) WHERE h.column_name IN ('*', c.column_name) GROUP BY ALL"""

GRANTS_ROLE_SQL = f"""WITH {GRANTS_CTE}, {USERS_CTE}
SELECT member, role_name, {RIGHT_COLUMNS} FROM members JOIN held ON grantee = role_name"""

GRANTS_DELEGABLE_SQL = f"""WITH {GRANTS_CTE}
SELECT 'privilege' AS kind, grantee AS holder, object_name AS target, privilege, column_name FROM held WHERE grantable
UNION SELECT 'role', member, role_name, NULL, NULL FROM role_members
WHERE admin_option AND member IS NOT NULL AND role_name IS NOT NULL"""

GRANTS_EFFECTIVE_SQL = f"""WITH {GRANTS_CTE}, {USERS_CTE}
SELECT user_name, {RIGHT_COLUMNS}, bool_or(way = 'direct') AS direct, bool_or(way = 'role') AS via_role,
    bool_or(way = 'public') AS via_public, bool_or(grantable) AS grantable
FROM stands_for JOIN held USING (grantee) GROUP BY ALL"""

GRANTS_EFFECTIVE_NESTED_SQL = f"""WITH RECURSIVE {GRANTS_CTE}, {USERS_CTE}, {NESTED_ROLES_CTE}
SELECT user_name, {RIGHT_COLUMNS}, bool_or(way = 'direct') AS direct, bool_or(way = 'role') AS via_role,
    bool_or(way = 'public') AS via_public, bool_or(grantable) AS grantable
FROM (FROM stands_for UNION SELECT user_name, role_name, 'role' FROM users JOIN nested ON member = user_name)
    JOIN held USING (grantee)
GROUP BY ALL"""

GRANTS_PUBLIC_SQL = f"SELECT user_name, {RIGHT_COLUMNS}, direct AS also_direct FROM ({GRANTS_EFFECTIVE_SQL}) WHERE via_public"

GRANT_PERIODS_SQL = f"""WITH {GRANTS_CTE}, spells AS (
    SELECT *, count(*) FILTER (action = 'revoke') OVER (PARTITION BY grantee, {RIGHT_COLUMNS} ORDER BY seq DESC) AS spell
    FROM acts)
SELECT grantee, {RIGHT_COLUMNS}, min(seq) AS from_seq, first(issued_at ORDER BY seq) AS granted_at,
    max(seq) FILTER (action = 'revoke') AS to_seq, max(issued_at) FILTER (action = 'revoke') AS revoked_at
FROM spells GROUP BY grantee, {RIGHT_COLUMNS}, spell HAVING bool_or(action = 'grant')"""

GRANT_CHAINS_SQL = f"""WITH RECURSIVE {GRANTS_CTE},
traced(seq, {RIGHT_COLUMNS}, grantee, grantable, depth) USING KEY (seq, {RIGHT_COLUMNS}) AS (
    SELECT seq, {RIGHT_COLUMNS}, grantee, grantable, 1 FROM live WHERE grantor = 'dba'
    UNION ALL
    SELECT DISTINCT l.seq, {RIGHT_COLUMNS}, l.grantee, l.grantable, t.depth + 1
    FROM live l ANTI JOIN recurring.traced USING (seq, {RIGHT_COLUMNS}) JOIN traced t USING ({RIGHT_COLUMNS})
    WHERE t.grantable AND t.grantee = l.grantor
      AND l.grantor <> 'PUBLIC' AND NOT EXISTS (FROM role_members WHERE role_name = l.grantor))
SELECT grantee, {RIGHT_COLUMNS}, min(depth) AS depth FROM held LEFT JOIN traced USING (grantee, {RIGHT_COLUMNS}) GROUP BY ALL"""

ROLE_CLOSURE_SQL = f"WITH RECURSIVE {USERS_CTE}, {NESTED_ROLES_CTE} SELECT * FROM nested WHERE member <> role_name"

VIEW_LINEAGE_SQL = """WITH RECURSIVE links AS (
    SELECT DISTINCT [object_name, column_name] AS col, [source_object, source_column] AS source
    FROM object_columns WHERE source_object IS NOT NULL AND source_column IS NOT NULL),
reach(col, source, depth) USING KEY (col, source) AS (
    SELECT col, source, 1 FROM links
    UNION ALL
    SELECT DISTINCT r.col, l.source, r.depth + 1 FROM reach r JOIN links l ON l.col = r.source
    WHERE NOT EXISTS (FROM recurring.reach seen WHERE seen.col = r.col AND seen.source = l.source))
SELECT col[1] AS object_name, col[2] AS column_name, source[1] AS base_object, source[2] AS base_column, depth,
    NOT EXISTS (FROM object_columns c WHERE [c.object_name, c.column_name] = r.source) AS dangling
FROM reach r WHERE NOT EXISTS (FROM links l WHERE l.col = r.source)"""
