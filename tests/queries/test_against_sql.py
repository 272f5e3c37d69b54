"""Test queries against equivalent SQL run in DuckDB."""

import pytest

from restitch.queries import (
    catalog,
    catalog_sql,
    checks,
    checks_sql,
    diffs,
    diffs_sql,
    encodings,
    encodings_sql,
    events,
    events_sql,
    history,
    history_sql,
    monitoring,
    monitoring_sql,
    planning,
    planning_sql,
    replicas,
    replicas_sql,
)
from tests.compare import assert_rows, rows_of

REFERENCE_SQL = {
    catalog.catalog_published_tables: catalog_sql.PUBLISHED_TABLES,
    catalog.catalog_primary_keys: catalog_sql.PRIMARY_KEYS,
    catalog.catalog_best_unique_key: catalog_sql.BEST_UNIQUE_KEYS,
    catalog.catalog_column_roles: catalog_sql.COLUMN_ROLES,
    catalog.catalog_diff_plan: catalog_sql.DIFF_PLAN,
    checks.scan_snapshot_pair: checks_sql.ACCOUNT_NULL_COUNTS,
    checks.reconcile_control_totals: checks_sql.CONTROL_TOTALS,
    checks.column_change_profile: checks_sql.DEVICE_COLUMN_PROFILE,
    checks.detect_key_changes: checks_sql.MOVED_LEDGER_LINES,
    diffs.diff_composite_key: diffs_sql.LEDGER_CHANGES,
    diffs.diff_inserts: diffs_sql.ADDED_LEDGER_LINES,
    diffs.diff_deletes: diffs_sql.REMOVED_ACCOUNTS,
    diffs.diff_updates: diffs_sql.UPDATED_DEVICES,
    diffs.diff_keys_only: diffs_sql.ROLE_GRANT_CHANGES,
    diffs.diff_keyless: diffs_sql.ACCESS_LOG_CHANGES,
    diffs.diff_nullable_key: diffs_sql.DEVICE_CHANGES,
    diffs.diff_null_safe_keys: diffs_sql.NULL_SAFE_DEVICE_CHANGES,
    diffs.diff_xml_as_text: diffs_sql.EDITED_TERMS,
    diffs.filter_changed_rows: diffs_sql.WATCHED_COLUMN_CHANGES,
    encodings.encode_decimal_string: encodings_sql.DECIMAL_TEXTS,
    encodings.encode_timestamp_utc: encodings_sql.UTC_EPOCHS,
    encodings.encode_time_adaptive: encodings_sql.TIMES_SINCE_MIDNIGHT,
    events.event_static_time: events_sql.STAMPED_LEDGER_CHANGES,
    events.event_envelope: events_sql.ROLE_GRANT_ENVELOPES,
    history.diff_restore_chain: history_sql.CHANGES_BETWEEN_RESTORES,
    history.compose_change_feeds: history_sql.NET_CHANGES,
    history.row_version_history: history_sql.ROW_VERSIONS,
    monitoring.stream_outage_watch: monitoring_sql.DELIVERY_PERIODS,
    planning.order_changes_by_parent: planning_sql.ACCOUNT_WAVES,
    replicas.apply_feed_upsert: replicas_sql.UPDATED_LEDGER_REPLICA,
    replicas.apply_keyless_feed: replicas_sql.UPDATED_ACCESS_LOG_REPLICA,
    replicas.rollback_backfill: replicas_sql.ROLLBACK_OUTCOMES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, tables, query):
    result_df = query(spark, tables.folder)
    expected = tables.sql(REFERENCE_SQL[query])
    assert result_df.columns == expected.column_names
    assert_rows(result_df, rows_of(expected))
