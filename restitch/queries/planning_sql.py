"""Independent DuckDB reference SQL for a query in `restitch.queries.planning`."""

ACCOUNT_WAVES = """
WITH RECURSIVE nodes AS (
    SELECT account_id, 'c' AS op, nullif(parent_id, account_id) AS parent_id
    FROM accounts_new ANTI JOIN accounts_old USING (account_id)
    UNION ALL
    SELECT account_id, 'd', nullif(parent_id, account_id) FROM accounts_old ANTI JOIN accounts_new USING (account_id)),
waves AS (
    SELECT account_id, op, 0 AS wave, account_id AS root_id
    FROM nodes child ANTI JOIN nodes parent ON child.op = parent.op AND child.parent_id = parent.account_id
    UNION ALL
    SELECT child.account_id, child.op, wave + 1, root_id
    FROM nodes child JOIN waves parent ON child.op = parent.op AND child.parent_id = parent.account_id)
SELECT account_id, op, wave, root_id FROM nodes LEFT JOIN waves USING (account_id, op)
"""
