"""Test decoding, encoding, validation and diffing of exported row images against a pure Python reference."""

from collections import Counter

import pytest

from restitch.operators import skew
from restitch.queries import checks, diffs, encodings
from restitch.queries.database import ZONE
from tests.compare import assert_rows
from tests.plain.tables import group_by, table_of
from tests.plain.values import (
    JsonNumber,
    encode_text,
    frozen,
    json_integer,
    instance_or_none,
    parse_wall_time,
    scalar_text,
    infer_timestamp_unit,
)


def texts(tables, *type_names):
    """Yield (image, column, string value or None) for each image's columns of the given types."""
    for image in tables.images:
        for column in tables.columns[table_of(image)]:
            if column.type_name in type_names:
                yield image, column, instance_or_none(
                    (image["fields"] or {}).get(column.name), str
                )


def valid_images_of_known_tables(tables):
    return [
        image
        for image in tables.images
        if image["fields"] is not None and table_of(image) in tables.keys
    ]


def test_decode_row_image(spark, tables):
    def decode(image):
        get_field = (image["fields"] or {}).get
        return (
            image["image_id"],
            image["fields"] is not None,
            json_integer(get_field("id")),
            instance_or_none(get_field("code"), str),
            json_integer(get_field("site"), bits=32),
            json_integer(get_field("seq")),
            instance_or_none(get_field("ext_ref"), str),
            instance_or_none(get_field("paid"), bool),
        )

    assert_rows(
        encodings.decode_row_image(spark, tables.folder), map(decode, tables.images)
    )


def test_encode_date_days(spark, tables):
    expected = []
    for image, column, text in texts(tables, "date"):
        days = encode_text(text, "date")
        expected.append(
            (
                image["image_id"],
                column.attnum,
                text,
                days,
                text is not None and days is None,
            )
        )
    assert_rows(encodings.encode_date_days(spark, tables.folder), expected)


def test_parse_timestamp_lenient(spark, tables):
    expected = (
        (image["image_id"], column.attnum, text, parse_wall_time(text or ""))
        for image, column, text in texts(tables, "timestamp")
    )
    assert_rows(encodings.parse_timestamp_lenient(spark, tables.folder), expected)


def test_encode_timestamp_observed(spark, tables):
    expected = []
    for image, column, text in texts(tables, "timestamp"):
        value = encode_text(text, "timestamp", column.precision)
        unit = None if value is None else infer_timestamp_unit(text, column.precision)
        expected.append((image["image_id"], column.attnum, text, unit, value))
    assert_rows(encodings.encode_timestamp_observed(spark, tables.folder), expected)


def test_encode_timestamptz_iso(spark, tables):
    expected = (
        (
            image["image_id"],
            column.attnum,
            text,
            encode_text(text, "timestamptz", zone=ZONE) or text,
        )
        for image, column, text in texts(tables, "timestamptz")
    )
    assert_rows(encodings.encode_timestamptz_iso(spark, tables.folder), expected)


def test_encode_row_images(spark, tables):
    json_types = {
        type(None): "null",
        bool: "boolean",
        JsonNumber: "number",
        str: "string",
        list: "array",
        dict: "object",
    }
    expected = (
        (image["image_id"], name, json_types[type(value)], scalar_text(value))
        for image in tables.images
        for name, value in tables.encoded_image(image).items()
    )
    assert_rows(encodings.encode_row_images(spark, tables.folder), expected)


@pytest.mark.parametrize(
    "broadcast_bytes",
    [skew.BROADCAST_BYTES, -1],
    ids=["small catalog", "nothing broadcast"],
)
def test_diff_auto(spark, tables, configure, monkeypatch, broadcast_bytes):
    configure({"spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes)})
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 50)
    expected = (
        (*table, op, before and before["image_id"], after and after["image_id"])
        for table, changes in tables.image_changes.items()
        for op, before, after in changes or ()
    )
    assert_rows(diffs.diff_auto(spark, tables.folder), expected)


def test_check_key_uniqueness(spark, tables):
    expected = []
    by_snapshot = group_by(
        valid_images_of_known_tables(tables),
        lambda image: (table_of(image), image["snap"]),
    )
    for (table, snap), images in by_snapshot.items():
        if tables.keys[table]:
            keys = [
                frozen([image["fields"].get(name) for name in tables.keys[table]])
                for image in images
            ]
            counts = Counter(key for key in keys if None not in key)
            dup_keys = sum(count > 1 for count in counts.values())
            extra_rows = counts.total() - len(counts)
            expected.append(
                (
                    *table,
                    snap,
                    len(keys),
                    len(keys) - counts.total(),
                    dup_keys,
                    extra_rows,
                    dup_keys == 0,
                )
            )
    assert_rows(checks.check_key_uniqueness(spark, tables.folder), expected)


def test_check_schema_drift(spark, tables):
    drift_counts = Counter()
    for image in valid_images_of_known_tables(tables):
        live_cols = {column.name for column in tables.columns[table_of(image)]}
        for name in live_cols ^ set(image["fields"]):
            drift_counts[
                *table_of(image),
                image["snap"],
                name,
                "missing" if name in live_cols else "extra",
            ] += 1
    expected = ((*drift, count) for drift, count in drift_counts.items())
    assert_rows(checks.check_schema_drift(spark, tables.folder), expected)


def test_check_unconvertible_values(spark, tables):
    fields = texts(tables, "date", "time", "timetz", "timestamp", "timestamptz")
    string_fields = [field for field in fields if field[2] is not None]
    expected = []
    for (table, column), group in group_by(
        string_fields, lambda field: (table_of(field[0]), field[1])
    ).items():
        invalid_counts = Counter(
            text
            for _, _, text in group
            if encode_text(text, column.type_name, zone=ZONE) is None
        )
        if invalid_counts:
            _, most_common = min(
                (-count, text.encode()) for text, count in invalid_counts.items()
            )
            column_metadata = (column.attnum, column.name, column.type_name)
            expected.append(
                (
                    *table,
                    *column_metadata,
                    len(group),
                    invalid_counts.total(),
                    most_common.decode(),
                )
            )
    assert_rows(checks.check_unconvertible_values(spark, tables.folder), expected)
