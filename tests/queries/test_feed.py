"""Test the live change feed queries against a pure Python reference implementation."""

from itertools import pairwise

from restitch.queries import events, feed, monitoring, replicas
from tests.compare import assert_rows
from tests.plain.feed import (
    batch_messages,
    build_histories,
    get_ledger_events,
    messages,
)
from tests.plain.tables import LEDGER_KEY, LEDGER_VALUES, group_by, get_values
from tests.plain.values import epoch_us, frozen

# Timestamps of the four restores, in epoch milliseconds.
FIRST = 1755579600000
SECOND = 1755871200000
THIRD = 1756198800000
FOURTH = 1756404000000


def valid_messages(tables):
    return [message for message in messages(tables) if message["verdict"] == "valid"]


def test_feed_validate(spark, tables):
    result_df = feed.feed_validate(spark, tables.folder)
    assert_rows(
        result_df,
        (get_values(message, result_df.columns) for message in messages(tables)),
    )


def test_feed_decode_typed(spark, tables):
    result_df = feed.feed_decode_typed(spark, tables.folder)
    assert_rows(
        result_df,
        (get_values(event, result_df.columns) for event in get_ledger_events(tables)),
    )


def test_feed_find_outages(spark, tables):
    timestamps = sorted({message["ts_ms"] for message in valid_messages(tables)})
    gaps = [
        (start, end, end - start)
        for start, end in pairwise(timestamps)
        if end - start >= 7_200_000
    ]
    assert_rows(
        feed.feed_find_outages(spark, tables.folder),
        ((number, *gap) for number, gap in enumerate(gaps, 1)),
    )


def test_feed_compact(spark, tables):
    expected = []
    for key, history in build_histories(tables).items():
        first, last = history[0], history[-1]
        existed_before = first["op"] != "c"
        exists_after = last["op"] != "d"
        if existed_before or exists_after:
            op = {(False, True): "c", (True, False): "d", (True, True): "u"}[
                existed_before, exists_after
            ]
            values = (
                get_values(last, ["amount", "stage"]) if exists_after else (None, None)
            )
            expected.append(
                (*key, op, len(history), first["seq_no"], last["seq_no"], *values)
            )
    assert_rows(feed.feed_compact(spark, tables.folder), expected)


def test_feed_continuity_breaks(spark, tables):
    def classify_break(previous, event):
        if previous["op"] == "d":
            return None if event["op"] == "c" else "missed_insert"
        if event["op"] == "c":
            return "missed_delete"
        before = event["payload"].get("before")
        is_mismatch = isinstance(before, dict) and frozen(before) != frozen(
            previous["payload"]["after"]
        )
        return "missed_update" if is_mismatch else None

    expected = (
        (event["seq_no"], previous["seq_no"], *key, break_type)
        for key, history in build_histories(tables).items()
        for previous, event in pairwise(history)
        if (break_type := classify_break(previous, event))
    )
    assert_rows(feed.feed_continuity_breaks(spark, tables.folder), expected)


def test_backfill_undelivered_changes(spark, tables):
    latest_by_key = {
        event["key"]: event
        for event in get_ledger_events(tables)
        if SECOND < event["ts_ms"] <= THIRD
    }
    expected = []
    for key, change in tables.ledger_changes(2, 3).items():
        if key not in latest_by_key:
            expected.append((*key, change.op, "no_event", None))
            continue
        delivered = (
            None
            if latest_by_key[key]["op"] == "d"
            else get_values(latest_by_key[key], LEDGER_VALUES)
        )
        if delivered != (change.after and get_values(change.after, LEDGER_VALUES)):
            expected.append((*key, change.op, "stale", latest_by_key[key]["seq_no"]))
    assert_rows(feed.backfill_undelivered_changes(spark, tables.folder), expected)


def test_replica_catch_up(spark, tables):
    changelog = [
        (
            (event["ts_ms"], 0),
            event["key"],
            None if event["op"] == "d" else event,
            "live",
        )
        for event in get_ledger_events(tables)
        if event["ts_ms"] > FIRST
    ]
    for ts_ms, restores in ((SECOND, (1, 2)), (FOURTH, (3, 4))):
        changelog += [
            ((ts_ms, 1), key, c.after, "backfill")
            for key, c in tables.ledger_changes(*restores).items()
        ]

    state = {
        get_values(row, LEDGER_KEY): (row, "restore", None)
        for row in tables.rows("ledger_lines", 1)
    }
    for (ts_ms, _), key, row, origin in sorted(changelog, key=lambda entry: entry[0]):
        state[key] = (row, origin, ts_ms)
    expected = (
        (*key, *get_values(row, LEDGER_VALUES), *metadata)
        for key, (row, *metadata) in state.items()
        if row
    )
    assert_rows(replicas.replica_catch_up(spark, tables.folder), expected)


def test_sink_size_batches(spark, tables):
    assert_rows(
        events.sink_size_batches(spark, tables.folder),
        batch_messages(messages(tables), 16_384),
    )


def test_stream_change_rates(spark, tables):
    expected = []
    by_hour = group_by(
        valid_messages(tables),
        lambda msg: (msg["topic"], msg["ts_ms"] // 3_600_000 * 3_600_000),
    )
    for topic_hour, hour_messages in by_hour.items():
        op_counts = [sum(msg["op"] == op for msg in hour_messages) for op in "cud"]
        delays_ms = [
            epoch_us(msg["enqueued_at"].replace(tzinfo=None)) // 1000 - msg["ts_ms"]
            for msg in hour_messages
        ]
        total_bytes = sum(len(msg["body"].encode()) for msg in hour_messages)
        expected.append(
            (
                *topic_hour,
                *op_counts,
                total_bytes,
                sum(delay > 600_000 for delay in delays_ms),
            )
        )
    assert_rows(monitoring.stream_change_rates(spark, tables.folder), expected)


def test_stream_superseded_backfill(spark, tables):
    newer_events = group_by(
        (e for e in get_ledger_events(tables) if e["ts_ms"] > SECOND),
        lambda e: e["key"],
    )
    expected = (
        (
            *key,
            change.op,
            len(newer_events[key]),
            *get_values(newer_events[key][-1], ["op", "ts_ms"]),
        )
        for key, change in tables.ledger_changes().items()
        if key in newer_events
    )
    assert_rows(monitoring.stream_superseded_backfill(spark, tables.folder), expected)
