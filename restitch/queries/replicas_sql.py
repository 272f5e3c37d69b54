"""Independent DuckDB reference SQL for queries in `restitch.queries.replicas`."""

from restitch.queries.diffs_sql import WITH_LEDGER_CHANGES

UPDATED_LEDGER_REPLICA = f"""{WITH_LEDGER_CHANGES}
SELECT n.*, op AS last_op FROM n LEFT JOIN changes USING (account_id, line_no)
"""

UPDATED_ACCESS_LOG_REPLICA = """
SELECT account_id, logged_at, endpoint, http_status, elapsed_ms, count(*) FILTER (snap = 2) AS copies,
       count(*) FILTER (snap = 2) - count(*) FILTER (snap = 1) AS net_change
FROM access_log GROUP BY ALL HAVING copies > 0
"""

ROLLBACK_OUTCOMES = f"""{WITH_LEDGER_CHANGES},
r AS (SELECT * EXCLUDE (snap) FROM ledger_lines WHERE snap = 3),
judged AS (
    SELECT *, CASE WHEN held IS NOT DISTINCT FROM a THEN 'undone'
                   WHEN held IS NOT DISTINCT FROM b THEN 'already_undone' ELSE 'conflict' END AS outcome,
           IF(outcome = 'undone', b, held) AS kept
    FROM changes LEFT JOIN (SELECT account_id, line_no, r AS held FROM r) USING (account_id, line_no))
SELECT account_id, line_no, translate(op, 'cd', 'dc') AS undo_op, outcome, kept.line_no IS NOT NULL AS is_present,
       kept.amount AS amount, kept.stage AS stage
FROM judged
"""
