"""Independent DuckDB SQL reference implementations of the queries in `restitch.queries.diffs`."""

from restitch.queries.database import DEVICES, LEDGER


def sides(table: str) -> str:
    """Build the CTEs ``o`` and ``n`` for the old and new restores of a table."""
    return f"""o AS (SELECT * EXCLUDE (snap) FROM {table} WHERE snap = 1),
               n AS (SELECT * EXCLUDE (snap) FROM {table} WHERE snap = 2)"""


# Adds a ``changes`` CTE with the ledger key, ``op``, and the full rows ``b`` (before) and ``a`` (after).
WITH_LEDGER_CHANGES = f"""
WITH {sides("ledger_lines")},
changes AS (
    SELECT account_id, line_no, 'u' AS op, o AS b, n AS a
    FROM o JOIN n USING (account_id, line_no) WHERE o IS DISTINCT FROM n
    UNION ALL SELECT account_id, line_no, 'c', NULL, n FROM n ANTI JOIN o USING (account_id, line_no)
    UNION ALL SELECT account_id, line_no, 'd', o, NULL FROM o ANTI JOIN n USING (account_id, line_no))
"""

LEDGER_CHANGES = f"""{WITH_LEDGER_CHANGES}
SELECT account_id, line_no, op,
       {", ".join(f"b.{name} AS before_{name}" for name in LEDGER.value_names)},
       {", ".join(f"a.{name} AS after_{name}" for name in LEDGER.value_names)}
FROM changes
"""

ADDED_LEDGER_LINES = f"""
WITH {sides("ledger_lines")}
SELECT account_id, line_no, 'c' AS op, * EXCLUDE (account_id, line_no) FROM n ANTI JOIN o USING (account_id, line_no)
"""

REMOVED_ACCOUNTS = """
SELECT account_id, 'd' AS op, parent_id, display_name, tier, balance, opened_on
FROM accounts_old ANTI JOIN accounts_new USING (account_id)
"""

EDITED_TERMS = """
SELECT account_id, 'u' AS op, o.terms_xml AS before_xml, n.terms_xml AS after_xml
FROM accounts_old o JOIN accounts_new n USING (account_id)
WHERE o.terms_xml IS DISTINCT FROM n.terms_xml
"""

WATCHED_COLUMN_CHANGES = """
SELECT account_id,
       o.tier IS DISTINCT FROM n.tier AS tier_changed,
       o.risk_score IS DISTINCT FROM n.risk_score AS risk_score_changed,
       o.tag_list IS DISTINCT FROM n.tag_list AS tag_list_changed,
       list_sort(map_entries(o.flags)) IS DISTINCT FROM list_sort(map_entries(n.flags)) AS flags_changed,
       o.postal IS DISTINCT FROM n.postal AS postal_changed
FROM accounts_old o JOIN accounts_new n USING (account_id)
WHERE tier_changed OR risk_score_changed OR tag_list_changed OR flags_changed OR postal_changed
"""

ROLE_GRANT_CHANGES = f"""
WITH {sides("role_grants")}
SELECT *, 'c' AS op FROM (FROM n EXCEPT FROM o) UNION ALL SELECT *, 'd' FROM (FROM o EXCEPT FROM n)
"""

ACCESS_LOG_CHANGES = f"""
WITH {sides("access_log")}
SELECT 'c' AS op, * FROM (FROM n EXCEPT ALL FROM o) UNION ALL SELECT 'd', * FROM (FROM o EXCEPT ALL FROM n)
"""

_DIFFERING_DEVICE_COLUMNS = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in DEVICES.value_names
)

UPDATED_DEVICES = f"""
WITH {sides("devices")},
pairs AS (SELECT serial_no, concat_ws(',', {_DIFFERING_DEVICE_COLUMNS}) AS names FROM o JOIN n USING (serial_no))
SELECT serial_no, 'u' AS op, len(string_split(names, ','))::INT AS changed_count, names AS changed_columns
FROM pairs WHERE names <> ''
"""

DEVICE_CHANGES = f"""
WITH {sides("devices")}
SELECT op, serial_no, account_id, model_name, opt_001, opt_118 FROM (
    SELECT 'c' AS op, * FROM n ANTI JOIN o USING (serial_no)
    UNION ALL SELECT 'd', * FROM o ANTI JOIN n USING (serial_no)
    UNION ALL SELECT 'u', n.* FROM n JOIN o ON n.serial_no = o.serial_no WHERE o IS DISTINCT FROM n)
"""

NULL_SAFE_DEVICE_CHANGES = f"""
WITH {sides("devices")}
SELECT * FROM ({DEVICE_CHANGES}) WHERE serial_no IS NOT NULL
UNION ALL
SELECT op, serial_no, account_id, model_name, opt_001, opt_118 FROM (
    SELECT 'c' AS op, * FROM (FROM n EXCEPT ALL FROM o) UNION ALL SELECT 'd', * FROM (FROM o EXCEPT ALL FROM n))
WHERE serial_no IS NULL
"""
