"""Independent DuckDB SQL reference implementations of queries in `restitch.queries.checks`."""

from restitch.queries.database import ACCOUNTS, DEVICES
from restitch.queries.diffs_sql import WITH_LEDGER_CHANGES, sides

ACCOUNT_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{side}' AS side, '{name}' AS column_name, {ordinal} AS column_no,
               count(*) AS row_count, count(*) - count({name}) AS null_count FROM accounts_{side}"""
    for side in ("old", "new")
    for ordinal, name in enumerate(ACCOUNTS.column_names, 1)
)

CONTROL_TOTALS = f"""{WITH_LEDGER_CHANGES},
flows AS (
    SELECT 'old' AS flow, account_id, currency, amount FROM o
    UNION ALL SELECT 'out', account_id, b.currency, b.amount FROM changes WHERE op <> 'c'
    UNION ALL SELECT 'in', account_id, a.currency, a.amount FROM changes WHERE op <> 'd'
    UNION ALL SELECT 'new', account_id, currency, amount FROM n)
SELECT account_id, currency,
       count(*) FILTER (flow = 'old') AS old_rows, coalesce(sum(amount) FILTER (flow = 'old'), 0) AS old_amount,
       count(*) FILTER (flow = 'out') AS out_rows, coalesce(sum(amount) FILTER (flow = 'out'), 0) AS out_amount,
       count(*) FILTER (flow = 'in') AS in_rows, coalesce(sum(amount) FILTER (flow = 'in'), 0) AS in_amount,
       count(*) FILTER (flow = 'new') AS new_rows, coalesce(sum(amount) FILTER (flow = 'new'), 0) AS new_amount
FROM flows GROUP BY account_id, currency
"""

MOVED_LEDGER_LINES = f"""
WITH {sides("ledger_lines")},
gone AS (FROM o ANTI JOIN n USING (account_id, line_no)
         SELECT *, (amount, currency, stage, booked_at, value_date, memo) AS content),
came AS (FROM n ANTI JOIN o USING (account_id, line_no)
         SELECT *, (amount, currency, stage, booked_at, value_date, memo) AS content)
SELECT g.account_id AS old_account_id, g.line_no AS old_line_no, c.account_id AS new_account_id,
       c.line_no AS new_line_no, g.account_id = c.account_id AS same_account
FROM (FROM gone QUALIFY count(*) OVER (PARTITION BY content) = 1) g
JOIN (FROM came QUALIFY count(*) OVER (PARTITION BY content) = 1) c ON g.content IS NOT DISTINCT FROM c.content
"""

DEVICE_COLUMN_PROFILE = f"""
WITH {sides("devices")},
pairs AS (
    SELECT row_number() OVER () AS pair_no,
           [{", ".join(f"o.{name}::VARCHAR" for name in DEVICES.value_names)}] AS befores,
           [{", ".join(f"n.{name}::VARCHAR" for name in DEVICES.value_names)}] AS afters
    FROM o JOIN n USING (serial_no)),
cells AS (
    SELECT *, count(*) FILTER (b IS DISTINCT FROM a) OVER (PARTITION BY pair_no) AS differences
    FROM (SELECT pair_no, unnest({DEVICES.value_names}) AS column_name, unnest(befores) AS b, unnest(afters) AS a
          FROM pairs))
SELECT column_name, count(pair_no) AS pair_count,
       count(a) FILTER (b IS NULL) AS set_count, count(b) FILTER (a IS NULL) AS cleared_count,
       count(*) FILTER (a <> b) AS altered_count,
       count(*) FILTER (b IS DISTINCT FROM a AND differences = 1) AS sole_count
FROM (SELECT unnest({DEVICES.value_names}) AS column_name) LEFT JOIN cells USING (column_name)
GROUP BY column_name
"""
