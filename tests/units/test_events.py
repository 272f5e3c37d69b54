"""Tests for the change event envelope."""

import json

import pytest

from restitch.operators.changes import as_changes
from restitch.operators.events import (
    EventOptions,
    to_epoch_ms,
    build_snapshot_events,
    to_events,
)
from restitch.plans.spec import ColumnSpec, TableSpec
from tests.compare import get_final_plan, create_df

TABLE = TableSpec(
    "public", "t", (ColumnSpec("id", "int4"), ColumnSpec("v", "text")), ("id",)
)
OPTIONS = EventOptions("db1")


def inserts(spark, rows):
    return as_changes(create_df(spark, rows, "id INT, v STRING"), "c")


def test_insert_event_has_expected_key_and_envelope(spark):
    event = to_events(inserts(spark, [(1, None)]), TABLE, OPTIONS).first()
    timestamps = (
        '"ts_ms":1755871200000,"ts_us":"1755871200000000","ts_ns":"1755871200000000000"'
    )
    assert event[:5] == ("public", "t", "c", "1", '{"id":1}')
    assert event.value == (
        f'{{"payload":{{"before":null,"after":{{"id":1,"v":null}},{timestamps},"source":{{{timestamps},"version":"3.2.0.Final",'
        '"connector":"postgresql","name":"PostgreSQL_server","db":"db1","schema":"public","table":"t"},"op":"c"}}'
    )


def test_event_is_single_line_with_unescaped_unicode(spark):
    table = TableSpec(
        "public", "t", (ColumnSpec("id", "int4"), ColumnSpec("v", "json"))
    )
    event = to_events(
        inserts(spark, [(1, '{\r\n"größe": "😀\\n"}')]), table, OPTIONS
    ).first()
    assert (
        "größe" in event.value
        and "😀" in event.value
        and len(event.value.splitlines()) == 1
    )
    assert json.loads(event.value)["payload"]["after"]["v"] == {"größe": "😀\n"}
    assert event.key is None and event.row_key is None


@pytest.mark.parametrize(
    ("instant", "expected"),
    [
        ("2025-08-22T14:00:00", 1755871200000),
        ("2025-08-22T19:30:00.123999+05:30", 1755871200123),
        ("1969-12-31T23:59:59.9995Z", -1),
    ],
)
def test_to_epoch_ms_rounds_down_and_defaults_to_utc(instant, expected):
    assert to_epoch_ms(instant) == expected


def test_empty_restore_produces_no_snapshot_events(spark):
    assert build_snapshot_events(
        create_df(spark, [], "id INT, v STRING"), TABLE, OPTIONS
    ).isEmpty()


def test_encoding_uses_no_shuffle_or_python_udf(spark):
    df = spark.range(3).selectExpr("CAST(id AS INT) AS id", "'a' AS v")
    plan = get_final_plan(to_events(as_changes(df, "c"), TABLE, OPTIONS))
    assert "Exchange" not in plan and "Python" not in plan
