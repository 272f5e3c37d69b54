"""Queries on the ledger's change history across all restores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restitch.jobs.replicas import HistoryTable
from restitch.operators.series import compose_changes, diff_series, list_restore_numbers
from restitch.queries.database import LEDGER, Database
from restitch.sources.restores import select_restore
from restitch.storage.workspace import new_scratch_path


def diff_restore_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive restores."""
    series = Database(spark, data_dir).series(LEDGER)
    return diff_series(series, LEDGER, list_restore_numbers(series)).selectExpr(
        "key.*",
        "from_snap",
        "to_snap",
        "op",
        "before.amount AS before_amount",
        "after.amount AS after_amount",
    )


def compose_change_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine successive backfills into one, including intermediate changes that a single diff would miss."""
    series = Database(spark, data_dir).series(LEDGER)
    changes = diff_series(series, LEDGER, list_restore_numbers(series))
    return compose_changes(changes, LEDGER).selectExpr(
        "key.*", "op_path", "op AS net_op"
    )


def row_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history table from the earlier restores, then merge the latest restore into it."""
    series = Database(spark, data_dir).series(LEDGER)
    restores = list_restore_numbers(series)
    history = HistoryTable(spark, new_scratch_path(spark, "ledger-history"), LEDGER)
    history.load(series, restores[:-1])
    if restores:
        history.merge(select_restore(series, restores[-1]), restores[-1])
    return history.store.read().selectExpr(
        *(f"row.{name}" for name in LEDGER.keys),
        "valid_from",
        "valid_to",
        "ended_by",
        *(f"row.{name}" for name in LEDGER.value_names),
    )
