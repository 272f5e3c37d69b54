"""Persisted replicas of source tables, updated incrementally from changes, and their version histories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from restitch.operators import replica, series
from restitch.operators.changes import key_struct_expr
from restitch.operators.feed import decode_events, decode_valid_events
from restitch.plans.spec import TableSpec
from restitch.storage.table import KeyedTable, StoredTable
from restitch.storage.workspace import materialize, materialize_with_sum

_RESTORE_LABEL_PREFIX = "up to restore "


class Replica:
    """A persisted replica of a table with a primary key, stored as `restitch.operators.replica` row versions.

    Invalid messages go to the ``quarantine`` table, and changes that could not be rolled back go to ``conflicts``.
    """

    def __init__(self, spark: SparkSession, folder: str, table: TableSpec):
        self.table = table
        self.store = KeyedTable(spark, f"{folder}/versions", lambda _: "key")
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")
        self.conflicts = StoredTable(spark, f"{folder}/conflicts")

    def load(self, restore_df: DataFrame) -> None:
        """Bootstrap the replica from a restore, unless it already exists."""
        if not self.store.exists():
            self.store.upsert(replica.restore_to_versions(restore_df, self.table))

    def versions(self) -> DataFrame:
        """Return the current version of every key, including deleted keys."""
        return self.store.read()

    def rows(self) -> DataFrame:
        """Return the current `versions`, excluding deleted keys."""
        return self.versions().filter("row IS NOT NULL")

    def merge(self, versions: DataFrame) -> int:
        """Upsert the versions that are newer than the replica's and return the number upserted."""
        newer_df, count = materialize_with_sum(
            replica.filter_newer_versions(versions, self.versions()),
            "newer-versions",
            "1",
        )
        if count:
            self.store.upsert(newer_df)
        return count

    def apply_backfill(self, messages: DataFrame) -> int:
        """Decode backfill events and `merge` them."""
        return self.merge(
            replica.events_to_versions(
                decode_valid_events(messages, self.table), origin="backfill"
            )
        )

    def catch_up(
        self, backfills: Mapping[int, DataFrame], messages: DataFrame, restored_ms: int
    ) -> int:
        """Union backfill changes, keyed by timestamp, with the live feed and `merge` the result.

        Live events at or before ``restored_ms`` are skipped because the initial restore already includes them.
        """
        decoded_df = materialize(
            decode_events(messages, self.table).selectExpr(
                "seq_no",
                "verdict",
                "key",
                "row",
                "op",
                "ts_ms",
                "IF(verdict = 'valid', NULL, body) AS body",
            ),
            "decoded-messages",
        )
        self._set_aside(
            decoded_df.filter("verdict NOT IN ('valid', 'tombstone')").select(
                "seq_no", "verdict", "body"
            )
        )
        live_df = replica.events_to_versions(
            decoded_df.filter(f"verdict = 'valid' AND ts_ms > {restored_ms:d}")
        )
        backfill_dfs = (
            replica.changes_to_versions(changes, self.table, ts_ms)
            for ts_ms, changes in backfills.items()
        )
        return self.merge(reduce(DataFrame.unionByName, backfill_dfs, live_df))

    def roll_back(self, changes: DataFrame) -> DataFrame:
        """Roll back a backfill's changes for rows that have not been modified since, and return the outcomes."""
        plan = materialize(
            replica.plan_rollback(changes, self.versions(), self.table), "undo-plan"
        )
        self.conflicts.replace(plan.filter("outcome = 'conflict'"))
        self.store.upsert(replica.build_rollback_versions(plan))
        return plan

    def _set_aside(self, invalid_df: DataFrame) -> None:
        """Deduplicate invalid messages and append those that are not already quarantined."""
        if self.quarantine.exists():
            invalid_df = invalid_df.join(self.quarantine.read(), "seq_no", "left_anti")
            if invalid_df.isEmpty():
                return
        self.quarantine.append(invalid_df.distinct())


class KeylessReplica:
    """A persisted replica of a keyless table, stored as distinct rows with their occurrence counts."""

    def __init__(self, spark: SparkSession, folder: str, table: TableSpec):
        self.table = table
        self.store = KeyedTable(
            spark,
            folder,
            lambda row_counts: replica.row_identity_expr(row_counts, table),
        )

    def load(self, restore_df: DataFrame) -> None:
        """Bootstrap the replica from a restore, unless it already exists."""
        if not self.store.exists():
            self.store.upsert(replica.build_keyless_replica(restore_df, self.table))

    def rows(self) -> DataFrame:
        """Return each current ``row`` with its ``copies`` count and the ``net_change`` since the restore."""
        return self.store.read().filter("copies > 0")

    def apply(self, changes: DataFrame, delivery_id: str) -> None:
        """Apply inserts and deletes, using ``delivery_id`` as the idempotency key.

        Without a row key, a duplicate change is indistinguishable from a new one. The delivery ID is therefore
        committed atomically with the changes, and deliveries that were already applied are skipped.
        """
        self.store.upsert(
            replica.apply_keyless_changes(self.store.read(), changes, self.table),
            label=delivery_id,
        )


class HistoryTable:
    """A persisted SCD Type 2 history (`restitch.operators.series.build_version_history`), updated per restore.

    Storage is append-only: a version is written once when it opens and again when it closes.
    """

    def __init__(self, spark: SparkSession, folder: str, table: TableSpec):
        self.table = table
        self.store = KeyedTable(
            spark,
            folder,
            lambda _: f"struct({key_struct_expr('row', table.keys)}, valid_from)",
        )

    def load(self, series_df: DataFrame, restore_numbers: Sequence[int]) -> None:
        """Bootstrap the history from the given restores of a series, unless it already exists."""
        if not self.store.exists():
            label = (
                f"{_RESTORE_LABEL_PREFIX}{restore_numbers[-1]}"
                if restore_numbers
                else None
            )
            self.store.upsert(
                series.build_version_history(series_df, self.table, restore_numbers),
                label,
            )

    def merge(self, restore_df: DataFrame, restore_number: int) -> None:
        """Merge the next restore, skipping it if the same or a later restore has already been merged."""
        labels = (
            label
            for label in self.store.labels()
            if label.startswith(_RESTORE_LABEL_PREFIX)
        )
        if all(
            int(label.removeprefix(_RESTORE_LABEL_PREFIX)) < restore_number
            for label in labels
        ):
            versions = series.get_history_updates(
                self.store.read(), restore_df, restore_number, self.table
            )
            self.store.upsert(
                versions, f"{_RESTORE_LABEL_PREFIX}{restore_number}", may_rewrite=False
            )
