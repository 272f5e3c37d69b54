"""Queries that wrap changes in event envelopes, serialise them to JSON and batch them for a broker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restitch.operators.changes import changed_row_exprs, side_column_exprs
from restitch.operators.diff import diff_as_sets
from restitch.operators.events import (
    EventOptions,
    build_snapshot_events,
    to_events,
    with_envelope,
    with_table_metadata,
)
from restitch.queries.database import EVENTS, LEDGER, NAME, NEW, ROLE_GRANTS, Database
from restitch.sinks.batches import batch_by_partition
from restitch.sinks.lines import write_lines
from restitch.storage.workspace import new_scratch_path

_LEDGER_IMAGE_SCHEMA = "STRUCT<account_id: BIGINT, line_no: BIGINT, amount: STRING, booked_at: BIGINT, value_date: INT>"
_LEDGER_EVENT_SCHEMA = f"""payload STRUCT<
    op: STRING, before: {_LEDGER_IMAGE_SCHEMA}, after: {_LEDGER_IMAGE_SCHEMA}, source: STRUCT<snapshot: STRING>>"""


def parse_ledger_events(events: DataFrame) -> DataFrame:
    """Parse each JSON ``value``, adding ``op``, ``source`` and selected fields of ``before`` and ``after``."""
    return events.selectExpr(
        "*", f"inline(array(from_json(value, '{_LEDGER_EVENT_SCHEMA}').payload))"
    )


def event_static_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the default event time to ledger changes: milliseconds as a number, micro- and nanoseconds as strings."""
    envelopes = with_envelope(
        with_table_metadata(Database(spark, data_dir).changes(LEDGER), LEDGER), EVENTS
    )
    return envelopes.selectExpr(
        *changed_row_exprs(LEDGER.keys), "op", "ts_ms", "ts_us", "ts_ns"
    )


def event_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened envelope of each role grant change. The event time has a UTC offset and is truncated to ms."""
    options = EventOptions(NAME, event_time="2025-08-22T19:30:00.123999+05:30")
    changes = diff_as_sets(*Database(spark, data_dir).pair(ROLE_GRANTS))
    envelopes = with_envelope(with_table_metadata(changes, ROLE_GRANTS), options)
    return envelopes.selectExpr(
        *changed_row_exprs(ROLE_GRANTS.keys),
        "op",
        *side_column_exprs("before", ROLE_GRANTS.keys),
        *side_column_exprs("after", ROLE_GRANTS.keys),
        "ts_ms",
        "ts_us",
        "ts_ns",
        *(
            f"source.{name} AS source_{name}"
            for name in envelopes.schema["source"].dataType.names
        ),
    )


def event_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ledger change events as JSON Lines and read them back."""
    output_dir = new_scratch_path(spark, "ledger-events")
    write_lines(
        to_events(Database(spark, data_dir).changes(LEDGER), LEDGER, EVENTS), output_dir
    )
    return (
        parse_ledger_events(spark.read.text(output_dir))
        .selectExpr(
            *changed_row_exprs(LEDGER.keys),
            "op",
            *changed_row_exprs(["amount", "booked_at", "value_date"]),
            "value",
        )
        .toDF(
            *LEDGER.keys, "op", "amount_text", "booked_us", "value_days", "event_text"
        )
    )


def initial_snapshot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full new ledger as snapshot insert events to bootstrap a consumer, and read them back."""
    output_dir = new_scratch_path(spark, "snapshot-events")
    write_lines(
        build_snapshot_events(
            Database(spark, data_dir).rows(LEDGER, NEW), LEDGER, EVENTS
        ),
        output_dir,
    )
    return parse_ledger_events(spark.read.text(output_dir)).selectExpr(
        *changed_row_exprs(LEDGER.keys),
        "op",
        "source.snapshot AS snapshot_flag",
        "value AS event_text",
    )


def sink_size_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack feed messages into batches of at most 16 KiB, preserving order within each topic partition."""
    return batch_by_partition(Database(spark, data_dir).messages(), limit=16_384)
