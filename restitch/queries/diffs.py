"""Queries that diff two restores, covering each kind of table and key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restitch.functions.comparison import RowEquality
from restitch.operators import diff
from restitch.operators.changes import changed_row_exprs, side_column_exprs
from restitch.operators.image_diff import diff_images, digest_images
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
from restitch.storage.workspace import materialize, new_scratch_path, write_table

_DEVICE_SUMMARY_COLUMNS = (
    "serial_no",
    "account_id",
    "model_name",
    "opt_001",
    "opt_118",
)


def diff_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the accounts, which cover every column type, write the changes and list each update's changed columns."""
    old_df, new_df = Database(spark, data_dir).accounts()
    changes = write_table(
        diff.diff_table(old_df, new_df, ACCOUNTS),
        new_scratch_path(spark, "account-changes"),
    )
    changed_columns_expr = RowEquality(new_df, ACCOUNTS.json_columns).changed_columns()
    return changes.selectExpr(
        *changed_row_exprs(ACCOUNTS.keys),
        "op",
        f"IF(op = 'u', array_join({changed_columns_expr}, ','), NULL) AS changed_columns",
        "before.display_name AS before_display_name",
        "after.display_name AS after_display_name",
        "before.balance AS before_balance",
        "after.balance AS after_balance",
    )


def diff_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the ledger on its skewed two-column key, returning the full before and after rows."""
    value_columns = LEDGER.value_names
    changes = Database(spark, data_dir).changes(LEDGER)
    return changes.selectExpr(
        *changed_row_exprs(LEDGER.keys),
        "op",
        *side_column_exprs("before", value_columns),
        *side_column_exprs("after", value_columns),
    )


def diff_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the inserted ledger lines, for append-only consumers."""
    inserts = diff.inserts(*Database(spark, data_dir).pair(LEDGER), LEDGER.keys)
    return inserts.selectExpr(
        *changed_row_exprs(LEDGER.keys), "op", *changed_row_exprs(LEDGER.value_names)
    )


def diff_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the deleted accounts, so that consumers can purge them."""
    deletes = diff.deletes(*Database(spark, data_dir).accounts(), ACCOUNTS.keys)
    output_columns = ("parent_id", "display_name", "tier", "balance", "opened_on")
    return deletes.selectExpr(
        *changed_row_exprs(ACCOUNTS.keys), "op", *changed_row_exprs(output_columns)
    )


def diff_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the updated devices, listing which of their 120 non-key columns changed."""
    old_df, new_df = Database(spark, data_dir).pair(DEVICES)
    return (
        diff.updates(old_df, new_df, DEVICES.keys)
        .selectExpr(
            "after.serial_no",
            "op",
            f"{RowEquality(new_df).changed_columns()} AS changed",
        )
        .selectExpr(
            "serial_no",
            "op",
            "size(changed) AS changed_count",
            "array_join(changed, ',') AS changed_columns",
        )
    )


def diff_keys_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the granted and revoked roles. Every column is part of the key, so there are no updates."""
    changes = diff.diff_as_sets(*Database(spark, data_dir).pair(ROLE_GRANTS))
    return changes.selectExpr(*changed_row_exprs(ROLE_GRANTS.keys), "op")


def diff_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the keyless access log, returning one change per unmatched occurrence of a row."""
    return (
        Database(spark, data_dir)
        .changes(ACCESS_LOG)
        .selectExpr("op", *changed_row_exprs(ACCESS_LOG.column_names))
    )


def diff_keyless_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the accounts as a keyless table, including their JSON, map, array and struct columns."""
    changes = diff.diff_as_multisets(
        *Database(spark, data_dir).accounts(), ACCOUNTS.json_columns
    )
    return changes.selectExpr(
        *changed_row_exprs(["account_id"]), "op", *changed_row_exprs(["attrs"])
    )


def diff_nullable_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the devices by serial number and write the changes. Rows with a null key are deleted and reinserted."""
    changes = write_table(
        Database(spark, data_dir).changes(DEVICES),
        new_scratch_path(spark, "device-changes"),
    )
    return changes.selectExpr("op", *changed_row_exprs(_DEVICE_SUMMARY_COLUMNS))


def diff_null_safe_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the devices with null-safe keys, so unchanged rows with a null serial number are not reported."""
    changes = diff.diff_table(
        *Database(spark, data_dir).pair(DEVICES), DEVICES, null_safe_keys=True
    )
    return changes.selectExpr("op", *changed_row_exprs(_DEVICE_SUMMARY_COLUMNS))


def diff_xml_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates to the accounts' XML terms. Values are compared as text, so formatting changes count."""
    old_df, new_df = (
        df.select("account_id", "terms_xml")
        for df in Database(spark, data_dir).accounts()
    )
    return diff.find_changed_pairs(old_df, new_df, ACCOUNTS.keys).selectExpr(
        "after.account_id",
        "'u' AS op",
        "before.terms_xml AS before_xml",
        "after.terms_xml AS after_xml",
    )


def filter_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that differ in any tracked column, with a change flag per column."""
    tracked_columns = ("tier", "risk_score", "tag_list", "flags", "postal")
    old_df, new_df = (
        df.select("account_id", *tracked_columns)
        for df in Database(spark, data_dir).accounts()
    )
    equality = RowEquality(new_df)
    return diff.find_changed_pairs(
        old_df, new_df, ACCOUNTS.keys, tracked_columns
    ).selectExpr(
        "after.account_id",
        *(
            f"{equality.column_differs(name)} AS {name}_changed"
            for name in tracked_columns
        ),
    )


def diff_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff all exported tables at once, comparing each by its primary key, a unique key or no key."""
    database = Database(spark, data_dir)
    digests = materialize(
        digest_images(database.images(), database.catalog().table_plans()),
        "image-digests",
    )
    return diff_images(digests, OLD, NEW)
