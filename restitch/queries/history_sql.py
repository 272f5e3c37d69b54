"""Independent DuckDB reference SQL for queries in `restitch.queries.history`."""

# ``states`` has one row per key and restore; ``content`` is null if the key is absent from that restore.
_WITH_STEPS = """
WITH held AS (
    SELECT account_id, line_no, snap, struct_pack(amount, currency, stage, booked_at, value_date, memo) AS content
    FROM ledger_lines),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT snap) FROM held)) AS snap
    FROM (SELECT DISTINCT account_id, line_no FROM held)),
states AS (
    SELECT *, lag(snap) OVER by_key AS from_snap, lag(content) OVER by_key AS earlier
    FROM grid LEFT JOIN held USING (account_id, line_no, snap)
    WINDOW by_key AS (PARTITION BY account_id, line_no ORDER BY snap)),
steps AS (
    SELECT *, CASE WHEN earlier IS NULL THEN 'c' WHEN content IS NULL THEN 'd' ELSE 'u' END AS op
    FROM states WHERE from_snap IS NOT NULL AND earlier IS DISTINCT FROM content)
"""

CHANGES_BETWEEN_RESTORES = f"""{_WITH_STEPS}
SELECT account_id, line_no, from_snap, snap AS to_snap, op,
       earlier.amount AS before_amount, content.amount AS after_amount
FROM steps
"""

NET_CHANGES = f"""{_WITH_STEPS},
paths AS (SELECT account_id, line_no, string_agg(op, '' ORDER BY snap) AS op_path FROM steps GROUP BY ALL),
ends AS (
    SELECT account_id, line_no, first(content ORDER BY snap) AS b, last(content ORDER BY snap) AS a
    FROM states GROUP BY ALL)
SELECT account_id, line_no, op_path,
       CASE WHEN b IS NOT DISTINCT FROM a THEN NULL
            WHEN b IS NULL THEN 'c' WHEN a IS NULL THEN 'd' ELSE 'u' END AS net_op
FROM paths JOIN ends USING (account_id, line_no)
"""

ROW_VERSIONS = f"""{_WITH_STEPS}
SELECT s.account_id, s.line_no, s.snap AS valid_from, e.snap AS valid_to, e.op AS ended_by, unnest(s.content)
FROM (FROM states WHERE content IS NOT NULL AND earlier IS DISTINCT FROM content) s
ASOF LEFT JOIN steps e ON s.account_id = e.account_id AND s.line_no = e.line_no AND s.snap < e.snap
"""
