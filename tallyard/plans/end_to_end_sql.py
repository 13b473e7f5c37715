"""Reference SQL for the end-to-end supply pipeline."""

from tallyard.plans.shared_sql import SUPPLY_LOAD_CTE

SUPPLY_END_TO_END_SQL = f"""WITH {SUPPLY_LOAD_CTE}
SELECT pno, if(p.color = '红', '蓝', p.color) AS color, sum(qty)::BIGINT AS qty_before,
    sum(if(sno = 'S2', 0, qty))::BIGINT AS qty_after
FROM x_load JOIN j_load USING (jno, outcome) JOIN p_load p USING (pno, outcome)
WHERE outcome = 'loaded' AND jname = '三建' GROUP BY pno, p.color"""
