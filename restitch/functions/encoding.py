"""Encode typed rows as JSON row images for change events.

==================  ==========================================================
Source type         JSON encoding
==================  ==========================================================
date                days since 1970-01-01
time                milliseconds or microseconds since midnight, by precision
timetz              ISO time with its original offset
timestamp           epoch milliseconds or microseconds, by precision
timestamptz         ISO string in UTC
numeric, interval   lossless string
bytea               ``\\x`` followed by lower-case hex
json, jsonb         nested JSON, not a quoted string
anything else       unchanged; array and struct contents are not encoded
==================  ==========================================================

Dates and times may be stored as native types or strings. Unparseable strings are passed through unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DayTimeIntervalType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    YearMonthIntervalType,
)

from restitch.functions import json_text, temporal
from restitch.functions.sql import get_field, literal, named_struct
from restitch.plans.spec import JSON_TYPES, NUMERIC_TYPES, ColumnSpec

# Source types encoded as JSON numbers. The other date and time types remain strings.
NUMBER_ENCODED_TYPES = ("date", "time", "timestamp")

# Struct fields matching PostgreSQL's internal interval representation.
INTERVAL_FIELDS = ("n_months", "n_days", "n_micros")


class _JsonField(NamedTuple):
    """A row image field. ``value`` evaluates to serialised JSON if ``is_json``, otherwise to a Spark value."""

    name: str
    value: str
    is_json: bool = False


def text_encoders(text: str, precision: str, zone: str | None = None) -> dict[str, str]:
    """Map each date and time type to an expression encoding ``text`` as that type; null if unparseable."""
    return {
        "date": f"unix_date({temporal.parse_date(text)})",
        "time": temporal.encode_time(text, precision),
        "timetz": temporal.encode_zoned_time(text),
        "timestamp": temporal.encode_wall_text(text, precision, zone),
        "timestamptz": temporal.encode_instant_text(text, zone),
    }


def encode_text(
    text: str, source_type: str, precision: str, zone: str | None = None
) -> str:
    """Encode ``text`` using a per-row source type and precision, and cast the result to a string."""
    branches = " ".join(
        f"WHEN {literal(name)} THEN CAST({encoded} AS STRING)"
        for name, encoded in text_encoders(text, precision, zone).items()
    )
    return f"CASE {source_type} {branches} END"


def format_decimal(value: str) -> str:
    """Format a decimal in plain notation at its declared scale. Outside ANSI mode ``CAST`` would use exponents."""
    return f"try_cast({value} AS STRING)"


def format_interval_struct(value: str) -> str:
    """Format a struct of `INTERVAL_FIELDS` as a PostgreSQL interval string, treating null fields as 0."""
    parts = (f"coalesce({get_field(value, name)}, 0)" for name in INTERVAL_FIELDS)
    return f"IF({value} IS NULL, NULL, {temporal.format_interval(*parts)})"


def build_plain_image(
    row: str, columns: Sequence[str], key_columns: Sequence[str] = ()
) -> str:
    """Serialise a row as a JSON object with key columns first, explicit nulls and no type-specific encoding."""
    ordered_columns = [
        *key_columns,
        *(name for name in columns if name not in key_columns),
    ]
    return json_text.to_json(
        named_struct({name: get_field(row, name) for name in ordered_columns})
    )


def encoded_image(
    row: str, schema: StructType, columns: Sequence[ColumnSpec], zone: str | None = None
) -> str:
    """Encode ``columns`` of the struct ``row`` as a JSON row image; null if the struct is null.

    Wall-clock times are interpreted in ``zone``, which defaults to UTC.
    """
    fields = [
        _encode_field(get_field(row, col.name), schema[col.name].dataType, col, zone)
        for col in columns
    ]
    if [field.value for field in fields] == [
        get_field(row, name) for name in schema.names
    ]:
        return json_text.to_json(row)

    parts = []
    for is_json, group in groupby(fields, key=lambda field: field.is_json):
        if is_json:
            parts += [
                f"concat({_json_name(field.name)}, {field.value})" for field in group
            ]
        else:
            parts.append(
                _strip_braces(
                    json_text.to_json(
                        named_struct({field.name: field.value for field in group})
                    )
                )
            )
    return f"IF({row} IS NULL, NULL, concat('{{', concat_ws(',', {', '.join(parts)}), '}}'))"


def _json_name(name: str) -> str:
    return literal(json.dumps(name, ensure_ascii=False) + ":")


def _strip_braces(json_object: str) -> str:
    """Strip a JSON object's outer braces. The input cannot contain a newline, so one is appended to mark its end."""
    return rf"substr(substring_index(concat({json_object}, '\n'), '}}\n', 1), 2)"


def _encode_field(
    value: str, data_type: DataType, column: ColumnSpec, zone: str | None
) -> _JsonField:
    if not isinstance(data_type, StringType):
        return _JsonField(column.name, _encode_typed(value, data_type, column, zone))
    if column.source_type in JSON_TYPES:
        return _JsonField(column.name, json_text.to_embedded_json(value), is_json=True)
    encoded = text_encoders(value, str(column.precision), zone).get(column.source_type)
    if encoded is None:
        return _JsonField(column.name, value)
    if column.source_type in NUMBER_ENCODED_TYPES:
        number_or_original = (
            f"coalesce(CAST({encoded} AS STRING), {json_text.json_string(value)})"
        )
        return _JsonField(column.name, number_or_original, is_json=True)
    return _JsonField(column.name, f"coalesce({encoded}, {value})")


def _encode_typed(
    value: str, data_type: DataType, column: ColumnSpec, zone: str | None
) -> str:
    match column.source_type, data_type:
        case "date", DateType():
            return f"unix_date({value})"
        case "timestamp", TimestampNTZType():
            return temporal.encode_wall_time(value, column.precision, zone)
        case "timestamp", TimestampType():
            # Writers without a timezone-naive type store wall-clock times as if they were UTC.
            wall_time = temporal.from_epoch_micros(f"unix_micros({value})")
            return temporal.encode_wall_time(wall_time, column.precision, zone)
        case "timestamptz", TimestampType():
            return temporal.encode_instant(value)
        case "timestamptz", TimestampNTZType():
            return f"coalesce({temporal.format_iso_utc(temporal.to_utc(value, zone))}, CAST({value} AS STRING))"
        case "interval", StructType():
            return format_interval_struct(value)
        case "interval", YearMonthIntervalType():
            months = f"CAST(CAST({value} AS INTERVAL MONTH) AS INT)"
            return f"IF({value} IS NULL, NULL, {temporal.format_interval(months, '0', '0L')})"
        case "interval", DayTimeIntervalType():
            days = f"CAST(CAST({value} AS INTERVAL DAY) AS INT)"
            micros = f"CAST(CAST({value} - make_dt_interval({days}) AS DECIMAL(18, 6)) * 1000000 AS BIGINT)"
            return f"IF({value} IS NULL, NULL, {temporal.format_interval('0', days, micros)})"
        case source_type, NumericType() if source_type in NUMERIC_TYPES:
            return format_decimal(value)
        case _, BinaryType():
            return rf"concat('\\x', lower(hex({value})))"
    return value
