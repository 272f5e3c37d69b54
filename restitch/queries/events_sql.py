"""Independent DuckDB reference SQL for queries in `restitch.queries.events`."""

from restitch.queries.diffs_sql import ROLE_GRANT_CHANGES, WITH_LEDGER_CHANGES

STAMPED_LEDGER_CHANGES = f"""{WITH_LEDGER_CHANGES}
SELECT account_id, line_no, op, 1755871200000 AS ts_ms, '1755871200000000' AS ts_us, '1755871200000000000' AS ts_ns
FROM changes
"""

ROLE_GRANT_ENVELOPES = f"""
SELECT account_id, role_code, op,
       IF(op = 'd', account_id, NULL) AS before_account_id, IF(op = 'd', role_code, NULL) AS before_role_code,
       IF(op = 'c', account_id, NULL) AS after_account_id, IF(op = 'c', role_code, NULL) AS after_role_code,
       1755871200123 AS ts_ms, ts_ms || '000' AS ts_us, ts_ms || '000000' AS ts_ns,
       ts_ms AS source_ts_ms, ts_us AS source_ts_us, ts_ns AS source_ts_ns,
       '3.2.0.Final' AS source_version, 'postgresql' AS source_connector, 'PostgreSQL_server' AS source_name,
       'db1' AS source_db, 'public' AS source_schema, 'role_grants' AS source_table
FROM ({ROLE_GRANT_CHANGES})
"""
