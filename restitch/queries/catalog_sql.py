"""Independent DuckDB SQL reference implementations of the queries in `restitch.queries.catalog`."""

PUBLISHED_TABLES = """
SELECT schema_name, table_name, count(DISTINCT pubname)::INT AS publication_count
FROM cat_tables JOIN cat_publications USING (schema_name, table_name)
WHERE pubname IN ('pub1', 'pub2', 'pub_tenants', 'pub_billing')
GROUP BY ALL
"""

_WITH_KEYS = """
WITH existing AS (SELECT DISTINCT * FROM cat_tables),
live AS (SELECT * FROM cat_columns WHERE attnum > 0 AND NOT is_dropped),
entries AS (SELECT *, unnest(attnums) AS attnum, generate_subscripts(attnums, 1) AS place FROM cat_indexes),
index_keys AS (
    SELECT index_id, string_agg(column_name, ',' ORDER BY place) AS key_columns, list(attnum) AS key_attnums,
           bool_and(not_null) AS all_not_null
    FROM entries JOIN live USING (schema_name, table_name, attnum) GROUP BY index_id),
primaries AS (
    SELECT * FROM (SELECT schema_name, table_name, min(index_id) AS index_id
                   FROM cat_indexes WHERE is_primary GROUP BY ALL)
    LEFT JOIN index_keys USING (index_id)),
uniques AS (
    SELECT * FROM cat_indexes JOIN index_keys USING (index_id)
    WHERE is_unique AND is_valid AND NOT is_primary AND NOT is_partial AND NOT has_expressions
    QUALIFY row_number() OVER (PARTITION BY schema_name, table_name
                               ORDER BY is_replica_identity DESC, all_not_null DESC, len(attnums), index_id) = 1),
chosen AS (
    SELECT * FROM (SELECT 'primary' AS key_source, * FROM primaries WHERE key_attnums IS NOT NULL
                   UNION ALL BY NAME SELECT 'unique' AS key_source, * FROM uniques)
    QUALIFY row_number() OVER (PARTITION BY schema_name, table_name ORDER BY key_source) = 1)
"""

PRIMARY_KEYS = f"""{_WITH_KEYS}
SELECT schema_name, table_name, index_id, coalesce(key_columns, '') AS key_columns,
       coalesce(len(key_attnums), 0)::INT AS key_width
FROM existing LEFT JOIN primaries USING (schema_name, table_name)
"""

BEST_UNIQUE_KEYS = f"""{_WITH_KEYS}
SELECT schema_name, table_name, index_id, key_columns, is_replica_identity, all_not_null
FROM existing JOIN uniques USING (schema_name, table_name)
"""

COLUMN_ROLES = f"""{_WITH_KEYS}
SELECT schema_name, table_name, attnum,
       row_number() OVER (PARTITION BY schema_name, table_name ORDER BY attnum)::INT AS column_no,
       column_name, type_name,
       CASE WHEN lower(type_name) IN ('time', 'timetz', 'timestamp', 'timestamptz')
            THEN coalesce(time_precision, 6) END AS effective_precision,
       coalesce(list_contains(key_attnums, attnum), false) AS is_key,
       coalesce(NOT list_contains(key_attnums, attnum), false) AS is_compared
FROM existing JOIN live USING (schema_name, table_name) LEFT JOIN chosen USING (schema_name, table_name)
"""

DIFF_PLAN = f"""{_WITH_KEYS},
roles AS (
    SELECT schema_name, table_name, count(*) AS width, bool_or(is_compared) AS compares
    FROM ({COLUMN_ROLES}) GROUP BY ALL)
SELECT schema_name, table_name, coalesce(key_source, 'none') AS key_source, coalesce(key_columns, '') AS key_columns,
       CASE WHEN key_attnums IS NULL THEN 'keyless' WHEN compares THEN 'keyed' ELSE 'keys_only' END AS diff_kind,
       coalesce(NOT all_not_null, false) AS nullable_key, coalesce(width, 0)::INT AS live_columns,
       publication_count IS NOT NULL AS selected
FROM existing LEFT JOIN chosen USING (schema_name, table_name) LEFT JOIN roles USING (schema_name, table_name)
LEFT JOIN ({PUBLISHED_TABLES}) USING (schema_name, table_name)
"""
