"""Backfill planning queries: estimate volume, locate changes, and determine how to match and order rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from restitch.functions import json_text
from restitch.functions.comparison import RowEquality
from restitch.operators import diff, estimates, traffic
from restitch.operators.changes import changed_row_exprs
from restitch.operators.edit_pairing import fit_edit_model, pair_edits
from restitch.operators.hierarchy import order_by_parent
from restitch.operators.key_discovery import discover_keys
from restitch.operators.ranges import (
    find_changed_ranges,
    rows_in_changed_ranges,
    split_ranges,
)
from restitch.operators.references import extract_reference_targets, order_by_references
from restitch.queries.database import (
    ACCESS_LOG,
    ACCOUNTS,
    DEVICES,
    LEDGER,
    NEW,
    OLD,
    ROLE_GRANTS,
    Database,
)
from restitch.queries.diffs import diff_auto
from restitch.storage.workspace import materialize

_RANGE_WIDTHS = (1_048_576, 65_536, 4_096, 256, 16)


def estimate_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the inserts, updates and deletes a backfill would send for each of the three largest tables."""
    database = Database(spark, data_dir)
    table_estimates = (
        estimates.estimate_change_counts(*database.pair(table), table).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table in (LEDGER, ROLE_GRANTS, ACCESS_LOG)
    )
    return reduce(DataFrame.union, table_estimates)


def hot_change_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with at least 1% of ledger changes. These hot keys would overload a broker partition."""
    return estimates.find_frequent_values(
        Database(spark, data_dir).changes(LEDGER), "account_id", share=0.01
    )


def event_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event size quantiles per topic, for choosing batch limits and broker capacity."""
    return estimates.compute_size_quantiles(Database(spark, data_dir).messages())


def estimate_touched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct changed rows per day and in total, to show how backfill size grows with outage duration."""
    return estimates.estimate_distinct_keys(Database(spark, data_dir).messages())


def estimate_missed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and expected hourly message counts per topic. During outages, ``expected`` estimates the loss."""
    hourly_traffic = traffic.with_expected_traffic(
        traffic.compute_hourly_traffic(Database(spark, data_dir).messages())
    )
    hour_start = f"timestamp_millis(hour_no * {traffic.MS_PER_HOUR})"
    return hourly_traffic.selectExpr(
        "topic", f"{hour_start} AS hour_start", "hour_role", "observed", "expected"
    )


def locate_changed_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the account id ranges that need a full diff, at widths from about a million down to 16."""
    old, new = Database(spark, data_dir).accounts()
    return find_changed_ranges(
        old, new, "account_id", _RANGE_WIDTHS, ACCOUNTS.json_columns
    )


def diff_changed_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changed accounts, joining full rows only within the id ranges whose hashes differ."""
    restores = Database(spark, data_dir).accounts()
    width = _RANGE_WIDTHS[-1]
    ranges = materialize(
        find_changed_ranges(*restores, "account_id", [width], ACCOUNTS.json_columns),
        "changed-ranges",
    )
    old, new = (
        rows_in_changed_ranges(df, ranges, "account_id", width) for df in restores
    )
    return diff.diff_table(old, new, ACCOUNTS).selectExpr(
        *changed_row_exprs(ACCOUNTS.keys), "op"
    )


def split_table_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 16 key ranges of near-equal size that cover both ledger restores, despite skew from large accounts."""
    rows = Database(spark, data_dir).series(LEDGER).filter(f"snap IN ({OLD}, {NEW})")
    return split_ranges(rows, LEDGER.keys, ranges=16).selectExpr(
        "range_no",
        "first_key.account_id AS first_account_id",
        "first_key.line_no AS first_line_no",
        "row_count",
    )


def order_changes_by_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inserted and deleted accounts in waves that never leave a child without its parent."""
    old, new = (
        df.select("account_id", "parent_id")
        for df in Database(spark, data_dir).accounts()
    )
    ordered_changes = order_by_parent(
        diff.diff_by_primary_key(old, new, ACCOUNTS.keys), "account_id", "parent_id"
    )
    return ordered_changes.selectExpr("id AS account_id", "op", "wave", "root_id")


def order_changes_across_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the changes of all exported tables into waves that satisfy a replica's foreign key constraints."""
    database = Database(spark, data_dir)
    changes = materialize(diff_auto(spark, data_dir), "image-changes")
    changed_ids = changes.selectExpr(
        "explode(array_compact(array(before_id, after_id))) AS image_id"
    )
    changed_images = database.images().join(
        changed_ids.hint("shuffle_hash"), "image_id", "left_semi"
    )
    return order_by_references(
        changes, extract_reference_targets(changed_images, database.foreign_keys())
    )


def discover_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover minimal candidate keys that are unique in both ledger restores, without using the declared key."""
    return discover_keys(Database(spark, data_dir).pair(LEDGER))


def pair_keyless_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer probable updates to devices without a serial number, using a model fitted on devices that have one.

    Unpaired deletes and inserts are also returned, marked as ambiguous or unmatched.
    """
    old, new = Database(spark, data_dir).pair(DEVICES)
    changes = materialize(
        diff.diff_table(old, new, DEVICES, null_safe_keys=True), "device-changes"
    )
    has_serial = "coalesce(after.serial_no, before.serial_no) IS NOT NULL"
    model = fit_edit_model(changes.filter(has_serial), DEVICES)
    return pair_edits(changes.filter(f"NOT {has_serial}"), DEVICES, model).selectExpr(
        "outcome",
        "before.account_id AS before_account_id",
        "after.account_id AS after_account_id",
        "coalesce(after, before).model_name",
        f"IF(outcome = 'paired', array_join({RowEquality(new).changed_columns()}, ','), NULL) AS changed_columns",
        "probability",
        "candidates",
        "copies",
        f"{json_text.to_json('before')} AS before_image",
        f"{json_text.to_json('after')} AS after_image",
    )
