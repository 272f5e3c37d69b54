"""Serialize changes as Debezium-style JSON events.

*Events* are rows of ``schema_name``, ``table_name``, ``op``, ``row_key`` (the key as readable text),
``key`` (the key as JSON, for brokers that partition by it) and ``value`` (the envelope as single-line JSON).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restitch.functions import json_text
from restitch.functions.encoding import encoded_image
from restitch.functions.sql import get_field, literal, quoted, named_struct
from restitch.operators.changes import CHANGED_ROW, as_changes, key_struct_expr
from restitch.plans.spec import TABLE_ID, TableSpec

DEFAULT_EVENT_TIME = "2025-08-22T14:00:00Z"

# Source metadata emitted by the live connector. Consumers expect the same values from a backfill.
CONNECTOR = {
    "version": "3.2.0.Final",
    "connector": "postgresql",
    "name": "PostgreSQL_server",
}

EVENT_SCHEMA = "schema_name STRING, table_name STRING, op STRING, row_key STRING, key STRING, value STRING"


def to_epoch_ms(iso_timestamp: str) -> int:
    """Convert an ISO 8601 timestamp to epoch milliseconds, rounding down. Assumes UTC if it has no offset."""
    timestamp = datetime.fromisoformat(iso_timestamp)
    if timestamp.tzinfo is None:
        timestamp = timestamp.replace(tzinfo=UTC)
    return (timestamp - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)


@dataclass(frozen=True)
class EventOptions:
    """Options shared by all events in a run.

    A diff cannot determine when a row changed, so every event uses ``event_time``, normally the timestamp
    of the new restore. Wall-clock times are interpreted in ``wall_time_zone``, or in UTC if it is not set.
    """

    db: str
    event_time: str = DEFAULT_EVENT_TIME
    wall_time_zone: str | None = None

    @property
    def ts_ms(self) -> int:
        """The event time in epoch milliseconds."""
        return to_epoch_ms(self.event_time)


def with_table_metadata(changes: DataFrame, table: TableSpec) -> DataFrame:
    """Add ``schema_name``, ``table_name`` and ``row_key`` (key values joined by ``|``, or null for keyless tables)."""
    key_parts = [
        f"coalesce(try_cast({get_field(CHANGED_ROW, name)} AS STRING), '')"
        for name in table.keys
    ]
    row_key = (
        f"concat_ws('|', {', '.join(key_parts)})"
        if key_parts
        else "CAST(NULL AS STRING)"
    )
    return changes.selectExpr(
        f"{literal(table.schema)} AS schema_name",
        f"{literal(table.name)} AS table_name",
        f"{row_key} AS row_key",
        "*",
    )


def with_envelope(
    changes: DataFrame, options: EventOptions, snapshot: str | None = None
) -> DataFrame:
    """Add the envelope fields ``ts_ms``, ``ts_us``, ``ts_ns`` and ``source`` to changes that have table metadata.

    ``source`` includes a ``snapshot`` field only if a SQL expression is provided for it.
    """
    ts_ms = options.ts_ms
    timestamps = {
        "ts_ms": f"{ts_ms}L",
        "ts_us": literal(str(ts_ms * 10**3)),
        "ts_ns": literal(str(ts_ms * 10**6)),
    }
    source_fields = timestamps | {
        name: literal(value) for name, value in CONNECTOR.items()
    }
    source_fields |= {
        "db": literal(options.db),
        "schema": "schema_name",
        "table": "table_name",
    }
    if snapshot:
        source_fields["snapshot"] = snapshot
    timestamp_exprs = [f"{value} AS {name}" for name, value in timestamps.items()]
    return changes.selectExpr(
        "*", *timestamp_exprs, f"{named_struct(source_fields)} AS source"
    )


def event_text(before: str, after: str) -> str:
    """Build the SQL that serializes a `with_envelope` row to JSON. Each image must evaluate to JSON text or null."""
    return f"""concat(
        '{{"payload":{{"before":', coalesce({before}, 'null'), ',"after":', coalesce({after}, 'null'),
        ',"ts_ms":', ts_ms, ',"ts_us":"', ts_us, '","ts_ns":"', ts_ns,
        '","source":', to_json(source), ',"op":"', op, '"}}}}')"""


def to_events(
    changes: DataFrame,
    table: TableSpec,
    options: EventOptions,
    snapshot: str | None = None,
) -> DataFrame:
    """Convert each of a table's changes to an event. This is a JVM-only projection with no shuffle."""
    json_text.allow_duplicate_keys(changes.sparkSession)
    row_type = changes.schema["after"].dataType
    time_zone = options.wall_time_zone
    before, after = (
        encoded_image(side, row_type, table.columns, time_zone)
        for side in ("before", "after")
    )
    columns_by_name = {column.name: column for column in table.columns}
    key_columns = [columns_by_name[name] for name in dict.fromkeys(table.keys)]
    key_expr = (
        encoded_image(CHANGED_ROW, row_type, key_columns, time_zone)
        if key_columns
        else "CAST(NULL AS STRING)"
    )
    return with_envelope(
        with_table_metadata(changes, table), options, snapshot
    ).selectExpr(
        *TABLE_ID,
        "op",
        "row_key",
        f"{key_expr} AS key",
        f"{event_text(before, after)} AS value",
    )


def build_snapshot_events(
    df: DataFrame, table: TableSpec, options: EventOptions
) -> DataFrame:
    """Convert a full restore of a table with a primary key to insert events, to bootstrap a new consumer.

    ``source.snapshot`` is ``'last'`` for the maximum key and ``'true'`` otherwise. That key is found by a top-1
    scan of the key columns, which avoids sorting the table.
    """
    if not table.keys:
        raise ValueError(f"{table.full_name} has no key by which to mark its last row")
    key_columns = [quoted(name) for name in table.keys]
    last_key = (
        df.select(*key_columns)
        .orderBy(*map(F.desc, key_columns))
        .limit(1)
        .selectExpr("struct(*) AS last_key")
    )
    is_last = F.expr(f"{key_struct_expr('after', table.keys)} = last_key")
    changes = as_changes(df, "c").join(F.broadcast(last_key), is_last, "left")
    return to_events(
        changes, table, options, snapshot="IF(last_key IS NULL, 'true', 'last')"
    )
