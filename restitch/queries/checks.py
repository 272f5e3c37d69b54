"""Pre-backfill data quality checks on the restores, and audits of the resulting changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restitch.operators import audit, checks
from restitch.operators.diff import diff_table
from restitch.operators.references import (
    find_dangling_references,
    extract_reference_targets,
)
from restitch.queries.database import (
    ACCOUNTS,
    DEVICES,
    LEDGER,
    NEW,
    OLD,
    ZONE,
    Database,
)
from restitch.sources.restores import align_schemas
from restitch.storage.workspace import materialize


def scan_snapshot_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align both restores of the accounts table to the new schema, and count rows and nulls in each."""
    database = Database(spark, data_dir)
    return checks.describe_sides(
        *align_schemas(
            database.restore(OLD).read(spark, ACCOUNTS), database.new_accounts()
        )
    )


def check_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the exported rows are unique on their catalog keys; duplicate keys fan out changes."""
    database = Database(spark, data_dir)
    return checks.profile_key_uniqueness(database.images(), database.catalog())


def check_dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exported rows with a missing parent, which a replica enforcing foreign keys rejects in any load order."""
    database = Database(spark, data_dir)
    targets = materialize(
        extract_reference_targets(database.images(), database.foreign_keys()),
        "reference-targets",
    )
    return find_dangling_references(targets, OLD, NEW)


def check_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns added or dropped between restores, based on the exported rows."""
    database = Database(spark, data_dir)
    return checks.detect_schema_drift(database.images(), database.catalog())


def check_unconvertible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date and time columns with values that consumers would receive as unconverted text."""
    database = Database(spark, data_dir)
    return checks.find_unconvertible_values(database.images(), database.catalog(), ZONE)


def check_clock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking times in a DST gap or overlap of the database time zone, with zoned and UTC encodings."""
    dst_rows = checks.find_dst_transition_rows(
        Database(spark, data_dir).rows(LEDGER, NEW), "booked_at", ZONE
    )
    return dst_rows.select(*LEDGER.keys, "booked_at", "problem", "zoned_us", "utc_us")


def reconcile_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the old totals plus the changes against the new totals, per account and currency."""
    old_df, new_df = Database(spark, data_dir).pair(LEDGER)
    return audit.compute_control_totals(
        old_df,
        new_df,
        diff_table(old_df, new_df, LEDGER),
        by=["account_id", "currency"],
        amount="amount",
    )


def column_change_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which columns change in device updates, and how they change."""
    return audit.profile_column_changes(
        *Database(spark, data_dir).pair(DEVICES), DEVICES
    )


def detect_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger lines that appear as a delete and an insert only because their key changed."""
    return audit.find_rekeyed_rows(
        Database(spark, data_dir).changes(LEDGER), LEDGER
    ).selectExpr(
        "old_key.account_id AS old_account_id",
        "old_key.line_no AS old_line_no",
        "new_key.account_id AS new_account_id",
        "new_key.line_no AS new_line_no",
        "old_key.account_id = new_key.account_id AS same_account",
    )
