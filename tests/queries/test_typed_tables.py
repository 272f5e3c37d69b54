"""Test diffing and encoding of typed tables against a pure Python reference implementation."""

from datetime import UTC
from zoneinfo import ZoneInfo

from restitch.queries import checks, diffs, encodings, events
from restitch.queries.database import ACCOUNTS, ZONE
from tests.compare import assert_rows
from tests.plain.tables import LEDGER_KEY, get_values, typed_content
from tests.plain.values import (
    encode_text,
    encode_value,
    build_envelope,
    epoch_us,
    parse_json,
)

LEDGER_ID = ("public", "ledger_lines")


def test_diff_keyed(spark, tables):
    def build_expected_row(op, before, after):
        changed_columns = None
        if op == "u":
            differing = (
                name
                for name in after
                if typed_content(before) != typed_content(before | {name: after[name]})
            )
            changed_columns = ",".join(differing)
        values = (
            row and row[name]
            for name in ("display_name", "balance")
            for row in (before, after)
        )
        return ((after or before)["account_id"], op, changed_columns, *values)

    expected = (
        build_expected_row(*change)
        for change in tables.changes("accounts", ["account_id"])
    )
    assert_rows(diffs.diff_keyed(spark, tables.folder), expected)


def test_diff_keyless_nested(spark, tables):
    expected = (
        (change.row["account_id"], change.op, change.row["attrs"])
        for change in tables.changes("accounts", [])
    )
    assert_rows(diffs.diff_keyless_nested(spark, tables.folder), expected)


def test_encode_timetz_iso(spark, tables):
    def encode(account_id, text):
        return (
            account_id,
            encode_value(text, "timetz"),
            text is not None and encode_text(text, "timetz") is None,
        )

    expected = (
        encode(row["account_id"], row["call_time"])
        for row in tables.rows("accounts_new")
    )
    assert_rows(encodings.encode_timetz_iso(spark, tables.folder), expected)


def test_encode_timestamp_zoned(spark, tables):
    expected = (
        (
            row["account_id"],
            encode_value(row["created_at"], "timestamp", 3, ZONE),
            encode_value(row["updated_at"], "timestamp", 6, ZONE),
        )
        for row in tables.rows("accounts_new")
    )
    assert_rows(encodings.encode_timestamp_zoned(spark, tables.folder), expected)


def test_encode_interval_string(spark, tables):
    accounts = tables.rows("accounts_new")
    expected = (
        (row["account_id"], encode_value(row["grace_period"], "interval"))
        for row in accounts
    )
    assert_rows(encodings.encode_interval_string(spark, tables.folder), expected)


def test_encode_record(spark, tables):
    result_df = encodings.encode_record(spark, tables.folder)

    def encode(row):
        image = {
            col.name: encode_value(row[col.name], col.type_name, col.precision)
            for col in ACCOUNTS.columns
        }
        cutoff = None if image["cutoff_time"] is None else str(image["cutoff_time"])
        return get_values(
            image | {"cutoff_time": cutoff, "image": image}, result_df.columns
        )

    assert_rows(result_df, map(encode, tables.rows("accounts_new")), as_json=["image"])


def test_project_row_image(spark, tables):
    result_df = encodings.project_row_image(spark, tables.folder)
    devices = tables.rows("devices", 2)
    expected = (
        (row["serial_no"], 121, list(row.values()).count(None), row) for row in devices
    )
    assert_rows(result_df, expected, as_json=["image"])
    assert all(
        list(parse_json(row.image)) == list(devices[0]) for row in result_df.take(3)
    )


def test_check_clock_changes(spark, tables):
    zone, expected = ZoneInfo(ZONE), []
    for row in tables.rows("ledger_lines", 2):
        ts = row["booked_at"]
        if ts and zone.utcoffset(ts) != zone.utcoffset(ts.replace(fold=1)):
            round_trips = (
                ts.replace(tzinfo=zone)
                .astimezone(UTC)
                .astimezone(zone)
                .replace(tzinfo=None)
                == ts
            )
            dst_issue = "repeated" if round_trips else "skipped"
            expected.append(
                (
                    *get_values(row, LEDGER_KEY),
                    ts,
                    dst_issue,
                    epoch_us(ts, ZONE),
                    epoch_us(ts),
                )
            )
    assert_rows(checks.check_clock_changes(spark, tables.folder), expected)


def test_event_json(spark, tables):
    expected = []
    for key, change in tables.ledger_changes().items():
        before, after = (
            tables.encoded("ledger_lines", row) for row in (change.before, change.after)
        )
        values = get_values(after or before, ["amount", "booked_at", "value_date"])
        expected.append(
            (
                *key,
                change.op,
                *values,
                build_envelope(LEDGER_ID, change.op, before, after),
            )
        )
    assert_rows(
        events.event_json(spark, tables.folder), expected, as_json=["event_text"]
    )


def test_initial_snapshot_events(spark, tables):
    rows_by_key = {
        get_values(row, LEDGER_KEY): row for row in tables.rows("ledger_lines", 2)
    }
    last_key = max(rows_by_key, default=None)
    expected = []
    for key, row in rows_by_key.items():
        snapshot_flag = "last" if key == last_key else "true"
        event = build_envelope(
            LEDGER_ID,
            "c",
            None,
            tables.encoded("ledger_lines", row),
            snapshot=snapshot_flag,
        )
        expected.append((*key, "c", snapshot_flag, event))
    assert_rows(
        events.initial_snapshot_events(spark, tables.folder),
        expected,
        as_json=["event_text"],
    )
