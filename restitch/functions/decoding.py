"""Decode the fields of JSON row images into typed values: the inverse of `restitch.functions.encoding`.

Decoding is strict about types. A field that is missing, null, of the wrong JSON type or out of range decodes to
null without affecting other fields. Columns declared as text take JSON string values unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from restitch.functions import json_text, temporal
from restitch.functions.sql import get_field, matches, quoted, named_struct
from restitch.plans.spec import ColumnSpec

# 0001-01-01 and 9999-12-31 as days since 1970-01-01.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896
_MICROS_PER_DAY = 86_400_000_000


def extract_image_fields(image: str, columns: Sequence[ColumnSpec]) -> str:
    """Cast a variant object to a struct with one variant field per column; null if it is not an object."""
    fields = ", ".join(f"{quoted(column.name)}: VARIANT" for column in columns)
    return f"try_cast({image} AS STRUCT<{fields}>)"


def decode_row(
    fields: str, columns: Sequence[ColumnSpec], zone: str | None = None
) -> str:
    """Decode `extract_image_fields` output to a typed struct, preserving null. Wall-clock times are in ``zone``."""
    values = {
        column.name: _decode(get_field(fields, column.name), column, zone)
        for column in columns
    }
    return f"IF({fields} IS NULL, NULL, {named_struct(values)})"


def count_decode_failures(fields: str, row: str, columns: Sequence[ColumnSpec]) -> str:
    """Count the non-null fields that `decode_row` could not decode and set to null."""
    return " + ".join(
        f"CAST({get_field(row, column.name)} IS NULL AND {json_text.is_present(get_field(fields, column.name))} AS INT)"
        for column in columns
    )


def _decode(value: str, column: ColumnSpec, zone: str | None) -> str:
    text = json_text.string_value(value)
    integer = json_text.integer_value(value)
    type_sql = column.data_type.simpleString()
    match column.data_type:
        case StringType():
            return text
        case BooleanType():
            return json_text.boolean_value(value)
        case IntegralType():
            return f"try_cast({integer} AS {type_sql})"
        case DecimalType(scale=scale):
            fits_scale = matches(text, rf"-?\d+(?:\.(?=\d)\d{{0,{scale}}}0*)?")
            return f"IF({fits_scale}, try_cast(CAST({value} AS STRING) AS {type_sql}), NULL)"
        case DateType():
            date = f"date_from_unix_date(CAST({value} AS INT))"
            return f"IF({integer} BETWEEN {_FIRST_DAY} AND {_LAST_DAY}, {date}, NULL)"
        case TimestampNTZType():
            unit = 1000 if 0 <= column.precision <= 3 else 1
            min_epoch = _FIRST_DAY * _MICROS_PER_DAY // unit
            max_epoch = (_LAST_DAY + 1) * _MICROS_PER_DAY // unit - 1
            utc = temporal.from_epoch_micros(f"CAST({value} AS BIGINT) * {unit}")
            return f"IF({integer} BETWEEN {min_epoch} AND {max_epoch}, {temporal.from_utc(utc, zone)}, NULL)"
        case TimestampType():
            return f"timestamp_micros({temporal.epoch_micros(temporal.parse_instant(text))})"
        case BinaryType():
            is_hex = matches(text, r"\\x(?:\p{XDigit}{2})*+")
            return f"IF({is_hex}, unhex(substr(CAST({value} AS STRING), 3)), NULL)"
    return f"try_cast({value} AS {type_sql})"
