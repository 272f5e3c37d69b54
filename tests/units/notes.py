"""A two-column test table and helpers for building its change feed messages."""

import json
from datetime import UTC, datetime, timedelta

from pyspark.sql.types import LongType, StringType

from restitch.plans.spec import ColumnSpec, TableSpec

NOTES = TableSpec(
    "shop",
    "notes",
    (ColumnSpec("id", "int8", LongType()), ColumnSpec("text", "text", StringType())),
    ("id",),
)


def hour(epoch_hour: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(hours=epoch_hour)


def make_event(
    op: str, ts_ms: int, note_id: int | None, text: str | None = None
) -> str:
    image_field = "before" if op == "d" else "after"
    return json.dumps(
        {
            "payload": {
                "op": op,
                "ts_ms": ts_ms,
                image_field: {"id": note_id, "text": text},
            }
        }
    )


def make_message(
    seq_no: int, body: str | None, key: str | None = None, at_hour: int = 0
) -> tuple:
    return seq_no, NOTES.full_name, 0, hour(at_hour), key, body
