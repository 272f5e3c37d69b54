"""Queries that validate and decode the stored live feed and detect gaps in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restitch.jobs.intake import validate_feed
from restitch.operators import feed
from restitch.operators.events import EventOptions, to_events
from restitch.operators.replica import find_undelivered_changes
from restitch.operators.traffic import MS_PER_HOUR
from restitch.queries.database import LEDGER, NAME, RESTORE_MS, RESTORE_TIMES, Database
from restitch.sinks.lines import write_lines
from restitch.storage.workspace import materialize, new_scratch_path, write_table

# This database's feed is never idle for this long when it is healthy.
MIN_OUTAGE_MS = 2 * MS_PER_HOUR


def feed_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid events, quarantine invalid messages, and return each message's validation result."""
    validated = validate_feed(
        Database(spark, data_dir).messages(), new_scratch_path(spark, "validated-feed")
    )
    return validated.select("seq_no", "topic", "verdict", "op", "ts_ms")


def feed_decode_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode ledger events into typed rows, with a count of the values that failed to decode."""
    events = feed.decode_valid_events(Database(spark, data_dir).messages(), LEDGER)
    return events.select("seq_no", "op", "ts_ms", "row.*", "undecoded").distinct()


def feed_find_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed outages. The start and end of each are the restore points for its backfill."""
    return feed.find_outages(Database(spark, data_dir).messages(), MIN_OUTAGE_MS)


def feed_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the ledger event log to one net change per ledger line and store the result."""
    events = feed.decode_valid_events(Database(spark, data_dir).messages(), LEDGER)
    return write_table(
        feed.compact_events(events, LEDGER), new_scratch_path(spark, "net-changes")
    ).selectExpr(
        "key.*",
        "op AS net_op",
        "event_count",
        "first_seq_no",
        "last_seq_no",
        "after.amount",
        "after.stage",
    )


def feed_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger events that prove an earlier event was missed and a backfill is needed."""
    events = feed.decode_valid_events(Database(spark, data_dir).messages(), LEDGER)
    return feed.find_continuity_breaks(events).select(
        "seq_no", "previous_seq_no", "key.*", "break_kind"
    )


def backfill_undelivered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events only for the ledger changes between the outages that the live feed failed to deliver."""
    database = Database(spark, data_dir)
    start_restore = 2
    end_restore = 3
    events = feed.decode_valid_events(database.messages(), LEDGER).filter(
        f"ts_ms > {RESTORE_MS[start_restore]} AND ts_ms <= {RESTORE_MS[end_restore]}"
    )
    undelivered = materialize(
        find_undelivered_changes(
            database.changes(LEDGER, start_restore, end_restore), events, LEDGER
        ),
        "undelivered",
    )
    options = EventOptions(NAME, RESTORE_TIMES[end_restore])
    write_lines(
        to_events(undelivered, LEDGER, options),
        new_scratch_path(spark, "undelivered-events"),
    )
    return undelivered.select("key.*", "op", "reason", "last_seq_no")
