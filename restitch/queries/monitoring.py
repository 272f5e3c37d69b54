"""Queries that run streaming monitors over the stored feed until all available messages are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restitch.queries.database import LEDGER, NEW, RESTORE_MS, Database
from restitch.queries.feed import MIN_OUTAGE_MS
from restitch.storage.workspace import new_scratch_path
from restitch.streaming.feed import (
    ChangeRateJob,
    OutageDetectionJob,
    SupersededChangesJob,
)

# A message is late if it reaches the broker more than ten minutes after its event time.
LATE_AFTER_MS = 600_000


def stream_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly inserts, updates, deletes, bytes and late arrivals per table."""
    job = ChangeRateJob(
        Database(spark, data_dir).message_stream(),
        new_scratch_path(spark, "change-rates"),
        LATE_AFTER_MS,
    )
    job.drain()
    return job.result()


def stream_outage_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of uninterrupted delivery for each topic."""
    job = OutageDetectionJob(
        Database(spark, data_dir).message_stream(),
        new_scratch_path(spark, "outage-watch"),
        MIN_OUTAGE_MS,
    )
    job.drain()
    return job.result()


def stream_superseded_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger changes in the first backfill that are superseded by newer live events."""
    database = Database(spark, data_dir)
    job_dir = new_scratch_path(spark, "superseded-changes")
    job = SupersededChangesJob(
        database.message_stream(),
        job_dir,
        LEDGER,
        database.changes(LEDGER),
        RESTORE_MS[NEW],
    )
    job.drain()
    return job.result().selectExpr(
        "key.*",
        "backfill_op",
        "newer_events",
        "last.op AS last_op",
        "last.ts_ms AS last_ts_ms",
    )
