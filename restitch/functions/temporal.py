"""Parsing and encoding of dates, times and intervals.

A *wall time* is a ``timestamp_ntz`` and an *instant* is a ``timestamp``. These expressions are independent of
the session time zone, so they avoid ``date_format`` and casts between the two types, which depend on it.
Unparseable strings return null and never fail the job.
"""

from __future__ import annotations

from restitch.functions.sql import literal, matches

# PostgreSQL's fractional-second precision for columns that do not declare one.
DEFAULT_PRECISION = 6

# Regex patterns for the supported date and time formats.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_FRACTION = r"(?:\.\d+)?"
_OFFSET = r"Z|[+-](?:[01]\d|2[0-3])(?::[0-5]\d){0,2}"
_ZONED_TIME = rf"\A\s*({_TIME_OF_DAY}){_FRACTION}({_OFFSET})?\s*\z"
_WALL_TIME = rf"\A\s*({_DATE}[ T]{_TIME_OF_DAY}{_FRACTION})(?:Z|[+-]\d\d:\d\d)?\s*\z"
_INSTANT = rf"\A\s*({_DATE}[ T]{_TIME_OF_DAY}{_FRACTION})({_OFFSET})?\s*\z"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _extract_group(text: str, pattern: str, group_index: int) -> str:
    """Extract a regex capture group, or null if the pattern or the group does not match."""
    return f"nullif(regexp_extract({text}, {literal(pattern)}, {group_index}), '')"


def _fraction_digits(text: str) -> str:
    """Extract the fractional-second digits, or an empty string if there are none."""
    return rf"regexp_extract({text}, '\\.(\\d+)', 1)"


def _normalise_offset(offset: str) -> str:
    """Normalise a supported UTC offset to signed HH:MM:SS."""
    return f"left(concat(replace({offset}, 'Z', '+00'), ':00:00'), 9)"


def parse_date(text: str) -> str:
    """Parse a strict YYYY-MM-DD date in years 0001 to 9999."""
    return f"IF({matches(text, _DATE)}, try_cast({text} AS DATE), NULL)"


def parse_wall_time(text: str) -> str:
    """Parse a wall time, allowing surrounding whitespace and extra fractional digits. An offset is ignored."""
    return f"try_cast({_extract_group(text, _WALL_TIME, 1)} AS TIMESTAMP_NTZ)"


def parse_instant(text: str, zone: str | None = None) -> str:
    """Parse a timestamp string to a UTC wall time, interpreting it in ``zone`` if it has no offset."""
    wall_time = f"try_cast({_extract_group(text, _INSTANT, 1)} AS TIMESTAMP_NTZ)"
    offset = f"CAST({_normalise_offset(_extract_group(text, _INSTANT, 2))} AS INTERVAL HOUR TO SECOND)"
    return f"coalesce({wall_time} - {offset}, {to_utc(wall_time, zone)})"


def to_utc(wall_time: str, zone: str | None) -> str:
    """Convert a wall time from ``zone`` to UTC. Times in a DST gap or overlap use the earlier offset."""
    return (
        f"convert_timezone({literal(zone)}, 'UTC', {wall_time})" if zone else wall_time
    )


def from_utc(wall_time: str, zone: str | None) -> str:
    """Convert a wall time from UTC to ``zone``."""
    return (
        f"convert_timezone('UTC', {literal(zone)}, {wall_time})" if zone else wall_time
    )


def epoch_micros(wall_time: str) -> str:
    """Convert a wall time, interpreted as UTC, to exact epoch microseconds."""
    return f"CAST(CAST({wall_time} - {_EPOCH} AS DECIMAL(18, 6)) * 1000000 AS BIGINT)"


def epoch_millis(wall_time: str) -> str:
    """Convert a wall time, interpreted as UTC, to epoch milliseconds, rounding toward negative infinity."""
    return (
        f"CAST(floor(CAST({wall_time} - {_EPOCH} AS DECIMAL(18, 6)) * 1000) AS BIGINT)"
    )


def from_epoch_micros(micros: str) -> str:
    """Convert epoch microseconds to a UTC wall time."""
    return f"timestampadd(MICROSECOND, {micros}, {_EPOCH})"


def encode_wall_time(wall_time: str, precision: int, zone: str | None = None) -> str:
    """Encode a wall time as epoch milliseconds for a precision of up to 3, otherwise as epoch microseconds.

    Without a zone, the value is interpreted as UTC and a negative precision is treated as unknown (microseconds).
    """
    use_millis = precision <= 3 if zone else 0 <= precision <= 3
    return (epoch_millis if use_millis else epoch_micros)(to_utc(wall_time, zone))


def wall_text_unit(text: str, precision: str) -> str:
    """Choose ``'ms'`` or ``'us'`` from the declared precision if it is 0 to 6, else from the fractional digits."""
    return f"""CASE
        WHEN {precision} BETWEEN 0 AND 3 THEN 'ms'
        WHEN {precision} BETWEEN 4 AND 6 THEN 'us'
        WHEN length({_fraction_digits(text)}) BETWEEN 1 AND 3 THEN 'ms'
        ELSE 'us'
    END"""


def encode_wall_text(text: str, precision: str, zone: str | None = None) -> str:
    """Encode a timestamp string like `encode_wall_time`. Without a zone, `wall_text_unit` determines the unit."""
    use_millis = (
        f"{precision} <= 3" if zone else f"{wall_text_unit(text, precision)} = 'ms'"
    )
    utc = to_utc(parse_wall_time(text), zone)
    return f"IF({use_millis}, {epoch_millis(utc)}, {epoch_micros(utc)})"


def encode_time(text: str, precision: str) -> str:
    """Encode HH:MM:SS[.f] as milliseconds since midnight for a precision of up to 3, otherwise as microseconds."""
    hours, minutes, seconds = (
        f"CAST(substr({text}, {start}, 2) AS BIGINT)" for start in (1, 4, 7)
    )
    fraction = f"CAST(rpad({_fraction_digits(text)}, 6, '0') AS BIGINT)"
    micros = f"({hours} * 3600 + {minutes} * 60 + {seconds}) * 1000000 + {fraction}"
    return f"IF({matches(text, _TIME_OF_DAY + _FRACTION)}, ({micros}) div IF({precision} <= 3, 1000, 1), NULL)"


def encode_zoned_time(text: str) -> str:
    """Format a time of day as HH:MM:SS[.ffffff][+HH:MM], preserving the original offset and its sign."""
    fraction = f"nullif(concat('.', rpad({_fraction_digits(text)}, 6, '0')), '.000000')"
    offset = f"left(replace({_normalise_offset(_extract_group(text, _ZONED_TIME, 2))}, '-00:00:00', '+00:00:00'), 6)"
    return f"concat({_extract_group(text, _ZONED_TIME, 1)}, concat_ws('', {fraction}, {offset}))"


def format_iso_utc(wall_time: str) -> str:
    """Format a UTC wall time as YYYY-MM-DDTHH:MM:SS[.ffffff]Z, or null outside years 0001 to 9999."""
    padded = f"concat(CAST({wall_time} AS STRING), '00000')"
    text = _extract_group(padded, rf"\A{_DATE} {_TIME_OF_DAY}(?:\.\d{{6}})?", 0)
    return f"concat(replace({text}, ' ', 'T'), 'Z')"


def encode_instant(instant: str) -> str:
    """Encode an instant as an ISO 8601 UTC string, falling back to a string cast outside years 0001 to 9999."""
    wall_time = from_epoch_micros(f"unix_micros({instant})")
    return f"coalesce({format_iso_utc(wall_time)}, CAST({wall_time} AS STRING))"


def encode_instant_text(text: str, zone: str | None = None) -> str:
    """Encode a timestamp string like `encode_instant`, interpreting it in ``zone`` if it has no offset."""
    return format_iso_utc(parse_instant(text, zone))


def classify_dst_transition(wall_time: str, zone: str) -> str:
    """Classify a wall time in ``zone`` as ``'skipped'`` (DST gap), ``'repeated'`` (DST overlap) or null (neither).

    Time zone conversion is slow, so the check only runs when the offset changes within 24 hours before or after.
    A time is in an overlap if it is also valid under the later offset.
    """
    day = "INTERVAL '24' HOUR"
    prev_day_utc = to_utc(f"{wall_time} - {day}", zone)
    next_day_utc = to_utc(f"{wall_time} + {day}", zone)
    utc = to_utc(wall_time, zone)
    later_offset_utc = f"({next_day_utc} - {day})"
    return f"""CASE
        WHEN {prev_day_utc} + {day} = {later_offset_utc} THEN NULL
        WHEN {from_utc(utc, zone)} <> {wall_time} THEN 'skipped'
        WHEN {later_offset_utc} <> {utc} AND {from_utc(later_offset_utc, zone)} = {wall_time} THEN 'repeated'
    END"""


def format_interval(months: str, days: str, micros: str) -> str:
    """Format an interval in PostgreSQL style, such as ``1 year 2 mons -3 days +04:00:00.5``."""
    years = f"({months} div 12)"
    rem_months = f"({months} % 12)"

    def format_part(amount: str, unit: str, follows_negative: str = "false") -> str:
        plus = f"IF({amount} > 0 AND {follows_negative}, '+', '')"
        return f"IF({amount} = 0, NULL, concat({plus}, {amount}, ' {unit}', IF({amount} = 1, '', 's')))"

    sign = f"CASE WHEN {micros} < 0 THEN '-' WHEN IF({days} = 0, {months}, {days}) < 0 THEN '+' ELSE '' END"
    time_text = f"""format_string('%02d:%02d:%02d.%06d', abs({micros} div 3600000000),
        abs({micros} div 60000000 % 60), abs({micros} div 1000000 % 60), abs({micros} % 1000000))"""
    trimmed = f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM {time_text}))"
    time = f"IF({micros} <> 0 OR ({months} = 0 AND {days} = 0), concat({sign}, {trimmed}), NULL)"
    parts = [
        format_part(years, "year"),
        format_part(rem_months, "mon"),
        format_part(days, "day", f"{months} < 0"),
        time,
    ]
    return f"concat_ws(' ', {', '.join(parts)})"
