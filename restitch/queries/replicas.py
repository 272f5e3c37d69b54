"""Queries that update, repair and roll back stored replicas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restitch.jobs.replicas import KeylessReplica, Replica
from restitch.operators.events import to_events
from restitch.queries.database import (
    ACCESS_LOG,
    EVENTS,
    LEDGER,
    NEW,
    OLD,
    OUTAGE_RESTORE_PAIRS,
    RESTORE_MS,
    Database,
)
from restitch.sinks.lines import read_lines, write_lines
from restitch.storage.workspace import new_scratch_path


def apply_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge backfill events into a replica of the old ledger, applying them twice to show idempotency."""
    database = Database(spark, data_dir)
    events_dir = new_scratch_path(spark, "ledger-events")
    write_lines(to_events(database.changes(LEDGER), LEDGER, EVENTS), events_dir)
    replica = _create_ledger_replica(database, OLD)
    messages = read_lines(spark, events_dir, LEDGER.full_name)
    replica.apply_backfill(messages)
    replica.apply_backfill(messages)
    return replica.rows().selectExpr("row.*", "op AS last_op")


def apply_keyless_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a replica of the old, keyless access log, applying the same delivery twice to show idempotency."""
    database = Database(spark, data_dir)
    replica = KeylessReplica(
        spark, new_scratch_path(spark, "access-log-replica"), ACCESS_LOG
    )
    replica.load(database.rows(ACCESS_LOG, OLD))
    changes = database.changes(ACCESS_LOG)
    delivery_id = f"restore {OLD} to {NEW}"
    replica.apply(changes, delivery_id)
    replica.apply(changes, delivery_id)
    return replica.rows().select("row.*", "copies", "net_change")


def rollback_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the first backfill on a replica at the third restore, preserving later changes."""
    database = Database(spark, data_dir)
    replica = _create_ledger_replica(database, 3)
    outcomes = replica.roll_back(database.changes(LEDGER))
    return outcomes.join(
        replica.versions().select("key", "row"), "key", "left"
    ).selectExpr(
        "key.*",
        "undo_op",
        "outcome",
        "row IS NOT NULL AS is_present",
        "row.amount",
        "row.stage",
    )


def replica_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a replica of the old ledger from the live feed and the backfills of both outages, in time order."""
    database = Database(spark, data_dir)
    replica = _create_ledger_replica(database, OLD)
    backfills = {
        RESTORE_MS[end]: database.changes(LEDGER, start, end)
        for start, end in OUTAGE_RESTORE_PAIRS
    }
    replica.catch_up(backfills, database.messages(), restored_ms=RESTORE_MS[OLD])
    return replica.rows().select("row.*", "origin", "ts_ms")


def _create_ledger_replica(database: Database, restore: int) -> Replica:
    replica = Replica(
        database.spark, new_scratch_path(database.spark, "ledger-replica"), LEDGER
    )
    replica.load(database.rows(LEDGER, restore))
    return replica
