"""JSON parsing, equality normalization and event encoding for individual values."""

from __future__ import annotations

import json
import math
import re
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from zoneinfo import ZoneInfo

NOT_JSON = object()
EPOCH = datetime(1970, 1, 1)
WHITESPACE = " \t\n\r\f\v"


class JsonNumber(Decimal):
    """A JSON number that preserves its source text."""

    def __new__(cls, text: str):
        number = super().__new__(cls, text)
        number.text = text
        return number


def parse_json(text: str | None):
    """Parse strict JSON without losing numeric precision. Return `NOT_JSON` for invalid input."""
    try:
        return json.loads(
            text, parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
        )
    except (ValueError, TypeError):
        return NOT_JSON


def parse_json_object(text: str | None) -> dict | None:
    return instance_or_none(parse_json(text), dict)


def instance_or_none(value, expected_type: type):
    return value if isinstance(value, expected_type) else None


def scalar_text(value) -> str | None:
    """Return a string unchanged, the JSON literal of a number or boolean, or None for other types."""
    if isinstance(value, bool):
        return str(value).lower()
    return value.text if isinstance(value, JsonNumber) else instance_or_none(value, str)


def json_integer(value, bits: int = 64) -> int | None:
    if (
        isinstance(value, JsonNumber)
        and value.text.lstrip("-").isdigit()
        and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
    ):
        return int(value)
    return None


def frozen(value):
    """Return a hashable form in which NaN equals itself, field order is ignored, and True differs from 1."""
    if isinstance(value, dict):
        return ("object", *((name, frozen(value[name])) for name in sorted(value)))
    if isinstance(value, (list, tuple)):
        return tuple(map(frozen, value))
    if isinstance(value, bool):
        return ("boolean", value)
    return (
        ("not a number",) if isinstance(value, float) and math.isnan(value) else value
    )


def parse_date(text: str) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def parse_time(text: str) -> time | None:
    try:
        format_match = re.fullmatch(r"(?!24)\d{2}:\d{2}:\d{2}(\.\d+)?", text, re.ASCII)
        return time.fromisoformat(text) if format_match else None
    except ValueError:
        return None


def parse_zoned_time(text: str) -> tuple[time, int | None] | None:
    """Parse a time of day and its optional UTC offset in seconds. Return None for invalid input."""
    time_text, offset_text = re.fullmatch(r"([^Z+-]*)(.*)", text, re.DOTALL).groups()
    if parse_time(time_text) is None:
        return None
    if offset_text in ("", "Z"):
        return parse_time(time_text), 0 if offset_text else None
    offset = parse_time(offset_text[1:] + ":00" * (2 - offset_text.count(":")))
    if offset is None or offset_text[0] == "Z" or "." in offset_text:
        return None
    return parse_time(time_text), int(offset_text[0] + "1") * (
        offset.hour * 3600 + offset.minute * 60 + offset.second
    )


def parse_wall_time(text: str) -> datetime | None:
    text = re.sub(r"(Z|[+-][0-9]{2}:[0-9]{2})\Z", "", text.strip(WHITESPACE))
    date_part = parse_date(text[:10])
    time_part = parse_time(text[11:])
    return (
        datetime.combine(date_part, time_part)
        if date_part and time_part is not None and text[10] in " T"
        else None
    )


def epoch_us(wall_time: datetime, zone: str | None = None) -> int:
    offset = ZoneInfo(zone).utcoffset(wall_time) if zone else timedelta()
    return (wall_time - EPOCH - offset) // timedelta(microseconds=1)


def iso_utc(utc_time: datetime) -> str:
    return utc_time.replace(tzinfo=None).isoformat() + "Z"


def infer_timestamp_unit(text: str, precision: int) -> str:
    if 0 <= precision <= 6:
        return "ms" if precision <= 3 else "us"
    return "ms" if re.search(r"\.\d{1,3}(?!\d)", text) else "us"


def encode_text(
    text: str | None, type_name: str, precision: int = 6, zone: str | None = None
) -> int | str | None:
    """Encode a date or time string. Return None if it cannot be converted or the type is unsupported."""
    if text is None:
        return None
    if type_name == "date" and (parsed_date := parse_date(text)):
        return (parsed_date - EPOCH.date()).days
    if type_name == "time" and (parsed_time := parse_time(text)) is not None:
        return epoch_us(datetime.combine(EPOCH, parsed_time)) // (
            1000 if precision <= 3 else 1
        )
    if type_name == "timestamp" and (wall_time := parse_wall_time(text)):
        return epoch_us(wall_time, zone) // (
            1000 if infer_timestamp_unit(text, precision) == "ms" else 1
        )
    if type_name == "timetz":
        return _encode_zoned_time(text.strip(WHITESPACE))
    return (
        _encode_instant(text.strip(WHITESPACE), zone)
        if type_name == "timestamptz"
        else None
    )


def _encode_zoned_time(text: str) -> str | None:
    if not (zoned_time := parse_zoned_time(text)):
        return None
    time_part, offset = zoned_time
    if offset is None:
        return time_part.isoformat()
    return f"{time_part.isoformat()}{'-' if offset < 0 else '+'}{abs(offset) // 3600:02}:{abs(offset) // 60 % 60:02}"


def _encode_instant(text: str, zone: str | None) -> str | None:
    date_part = parse_date(text[:10])
    zoned_time = parse_zoned_time(text[11:])
    if not (date_part and zoned_time and text[10] in " T"):
        return None
    wall_time = datetime.combine(date_part, zoned_time[0])
    micros = (
        epoch_us(wall_time, zone)
        if zoned_time[1] is None
        else epoch_us(wall_time) - zoned_time[1] * 10**6
    )
    try:
        return iso_utc(EPOCH + timedelta(microseconds=micros))
    except OverflowError:
        return None


def format_interval(months: int, days: int, micros: int) -> str:
    years = int(months / 12)
    components = [(years, "year"), (months - 12 * years, "mon"), (days, "day")]
    parts = [
        f"{amount} {unit}{'' if amount == 1 else 's'}"
        for amount, unit in components
        if amount
    ]
    if micros or not parts:
        seconds, fraction = divmod(abs(micros), 10**6)
        time_text = f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"
        parts.append(
            "-" * (micros < 0)
            + time_text
            + (f".{fraction:06}".rstrip("0") if fraction else "")
        )
    prev_parts = ["", *parts]
    return " ".join(
        "+" * (prev_parts[i][:1] == "-" and part[0] != "-") + part
        for i, part in enumerate(parts)
    )


def encode_value(value, type_name: str, precision: int = 6, zone: str | None = None):
    """Encode a value from a typed table as it would appear in a parsed event."""
    if value is None:
        return None
    match type_name:
        case "time" | "timetz":
            encoded = encode_text(value, type_name, precision)
            return value if encoded is None else encoded
        case "date":
            return (value - EPOCH.date()).days
        case "timestamp":
            return epoch_us(value, zone) // (
                1000 if precision <= 3 and (zone or precision >= 0) else 1
            )
        case "timestamptz":
            return iso_utc(value.astimezone(UTC))
        case "numeric":
            return format(value, "f")
        case "interval":
            return format_interval(*(part or 0 for part in value.values()))
        case "bytea":
            return "\\x" + value.hex()
        case "json":
            return value if parse_json(value) is NOT_JSON else parse_json(value)
        case "hstore":
            return dict(value)
        case "float8":
            return Decimal(repr(value)) if math.isfinite(value) else json.dumps(value)
    return value


def encode_field(value, type_name: str | None, precision: int = 6):
    """Encode a field from an exported row image as it would appear in a parsed event."""
    if isinstance(value, JsonNumber) and type_name in ("numeric", "decimal"):
        return value.text
    encoded = encode_text(instance_or_none(value, str), type_name, precision)
    if encoded is None:
        return value
    return JsonNumber(str(encoded)) if isinstance(encoded, int) else encoded


def build_envelope(
    table: tuple[str, str],
    op: str,
    before,
    after,
    ts_ms: int = 1755871200000,
    **source_fields,
) -> dict:
    timestamps = {"ts_ms": ts_ms, "ts_us": f"{ts_ms}000", "ts_ns": f"{ts_ms}000000"}
    connector = {
        "version": "3.2.0.Final",
        "connector": "postgresql",
        "name": "PostgreSQL_server",
        "db": "db1",
    }
    source = {
        **timestamps,
        **connector,
        "schema": table[0],
        "table": table[1],
        **source_fields,
    }
    return {
        "payload": {
            "before": before,
            "after": after,
            **timestamps,
            "source": source,
            "op": op,
        }
    }
