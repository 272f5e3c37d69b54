"""Row-by-row reference implementation of broker message validation, decoding and batching."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from datetime import timedelta
from decimal import Decimal

from tests.plain.tables import LEDGER_KEY, LEDGER_VALUES, Tables, group_by, get_values
from tests.plain.values import (
    EPOCH,
    NOT_JSON,
    json_integer,
    instance_or_none,
    parse_json,
)


def messages(tables: Tables) -> list[dict]:
    """Return messages deduplicated and sorted by ``seq_no``, each with its validation ``verdict``.

    Valid messages also have ``payload``, ``op`` and ``ts_ms`` populated.
    """
    by_seq_no = {row["seq_no"]: row for row in tables.rows("feed_messages")}
    return [
        by_seq_no[seq_no] | _classify_message(by_seq_no[seq_no]["body"])
        for seq_no in sorted(by_seq_no)
    ]


def _classify_message(body: str | None) -> dict:
    document = parse_json(body)
    payload = instance_or_none(
        (instance_or_none(document, dict) or {}).get("payload"), dict
    )
    if body is None:
        verdict = "tombstone"
    elif document is NOT_JSON:
        verdict = "not_json"
    elif payload is None:
        verdict = "no_payload"
    elif payload.get("op") not in ("c", "u", "d"):
        verdict = "bad_op"
    elif json_integer(payload.get("ts_ms")) is None:
        verdict = "bad_time"
    elif not isinstance(_get_row_image(payload), dict):
        verdict = "no_image"
    else:
        return {
            "verdict": "valid",
            "payload": payload,
            "op": payload["op"],
            "ts_ms": int(payload["ts_ms"]),
        }
    return {"verdict": verdict, "op": None, "ts_ms": None}


def _get_row_image(payload: dict):
    return payload.get("before" if payload["op"] == "d" else "after")


def get_ledger_events(tables: Tables) -> list[dict]:
    """Decode valid ledger messages and return those with no nulls in ``key``, in event order."""
    events = []
    for message in messages(tables):
        if message["topic"] == "public.ledger_lines" and message["verdict"] == "valid":
            image = _get_row_image(message["payload"])
            row = {
                name: _decode(name, image.get(name))
                for name in LEDGER_KEY + LEDGER_VALUES
            }
            undecoded_count = sum(
                row[name] is None and image.get(name) is not None
                for name in LEDGER_VALUES
            )
            events.append(
                message
                | row
                | {"key": get_values(row, LEDGER_KEY), "undecoded": undecoded_count}
            )
    return sorted(
        (event for event in events if None not in event["key"]),
        key=lambda e: (e["ts_ms"], e["seq_no"]),
    )


def _decode(column: str, value):
    text = instance_or_none(value, str)
    integer = json_integer(value)
    if column in LEDGER_KEY:
        return integer
    if column == "amount":
        is_plain_decimal = text is not None and re.fullmatch(
            r"-?[0-9]+(\.[0-9]+)?", text
        )
        is_representable = (
            is_plain_decimal
            and abs(Decimal(text)) < 10**12
            and Decimal(text) == Decimal(text).quantize(Decimal("0.01"))
        )
        return Decimal(text) if is_representable else None
    if column in ("booked_at", "value_date"):
        try:
            return (
                EPOCH + timedelta(microseconds=integer)
                if column == "booked_at"
                else EPOCH.date() + timedelta(integer)
            )
        except (TypeError, OverflowError):
            return None
    return text


def build_histories(tables: Tables) -> dict[tuple[int, int], list[dict]]:
    """Return the ordered events for each ledger key, deduplicating redeliveries by message body."""
    first_event_by_body = {}
    for event in get_ledger_events(tables):
        first_event_by_body.setdefault(event["body"], event)
    return group_by(first_event_by_body.values(), lambda event: event["key"])


def batch_messages(rows: Iterable[dict], max_bytes: int) -> Iterator[tuple]:
    """Greedily batch messages per topic partition. ``rows`` must be sorted by ``seq_no``."""
    rows_with_body = (row for row in rows if row["body"] is not None)
    for topic_partition, partition_rows in group_by(
        rows_with_body, lambda row: (row["topic"], row["partition_no"])
    ).items():
        batch_no, batch_bytes, outcome = 1, 0, "batched"
        for row in partition_rows:
            size = len(row["body"].encode())
            if outcome != "batched" or size > max_bytes:
                batch_no = None
                outcome = "too_large" if outcome == "batched" else "unsent"
            elif batch_bytes + size > max_bytes:
                batch_no, batch_bytes = batch_no + 1, 0
            batch_bytes += size
            yield (row["seq_no"], *topic_partition, size, batch_no, outcome)
