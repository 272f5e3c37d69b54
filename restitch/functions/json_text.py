"""Strict, lossless JSON parsing built on Spark's variant type.

This module works around two limitations of Spark's parser. It stops after the first value, ignoring trailing
content, and it converts numbers of over 38 digits to doubles and discards the formatting of the rest. Here a
string is valid JSON only if it contains exactly one value, and numbers can be passed through the parser as
marker-prefixed strings to preserve every digit.

Three parser limits still apply, and input exceeding them is treated as invalid JSON: 999 levels of nesting,
50,000 characters per key, and 20 million characters per string.
"""

from __future__ import annotations

import json
import re
import secrets

from pyspark.sql import SparkSession

from restitch.functions.sql import literal

# Markers inserted before parsing. They never appear in results, and are generated randomly in each
# process so that input data cannot forge them.
_END_SENTINEL = f"end{secrets.token_hex(8)}"
_NUMBER_MARKER = f"number{secrets.token_hex(8)}:"
_NUMBER_MARKER_PREFIX = json.dumps(_NUMBER_MARKER)[:-1]

# Group 2 is the next number outside a string, group 1 is everything before it.
_NEXT_NUMBER = (
    r'\G((?:[^"0123456789-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
)

# A variant stores a number exactly if it has no exponent and at most this many digits.
_MAX_EXACT_DIGITS = 38
_INEXACT_NUMBER = rf"\d(?:[\d.]{{{_MAX_EXACT_DIGITS}}}|[eE][+-]?\d++\s*+(?:[,\]}}]|\z))"

# The parser rejects numbers longer than this many characters.
_MAX_NUMBER_LENGTH = 1_000
_LONG_NUMBER_PATTERN = rf"(?<!\d)\d{{{_MAX_NUMBER_LENGTH // 4}}}"

# Write explicit nulls, and nested timestamps at microsecond precision regardless of the session time zone.
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects, keeping the last value as PostgreSQL does.

    Spark exposes this only as a session setting, and otherwise treats such objects as malformed. Every
    operator that parses JSON calls this first.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_strict(text: str) -> str:
    """Parse ``text`` into a variant; null unless it is exactly one JSON value."""
    return _parse_with_sentinel(round_oversized_numbers(text))


def round_oversized_numbers(text: str) -> str:
    """Round each number that is too long for Spark's JSON functions to the nearest double."""
    nearest_double = (
        "replace(CAST(CAST(_piece AS DOUBLE) AS STRING), 'Infinity', '1e999')"
    )
    rounded = _rewrite_numbers(
        text, f"IF(length(_piece) > {_MAX_NUMBER_LENGTH}, {nearest_double}, _piece)"
    )
    may_be_oversized = f"octet_length({text}) > {_MAX_NUMBER_LENGTH} AND {text} RLIKE {literal(_LONG_NUMBER_PATTERN)}"
    return f"IF({may_be_oversized}, {rounded}, {text})"


def _parse_with_sentinel(text: str) -> str:
    """Parse ``text`` as the first element of an array whose second element is a sentinel.

    Trailing content is detected because it either makes the array malformed or shifts the sentinel.
    """
    sentinel = literal(json.dumps({_END_SENTINEL: 0}))
    sentinel_path = literal(f"$[1].{_END_SENTINEL}")
    parsed_array = f"try_parse_json(concat('[', {text}, ',', {sentinel}, ']'))"
    has_sentinel = f"variant_get(_sealed, {sentinel_path}) IS NOT NULL"
    return f"variant_get(get(filter(array({parsed_array}), _sealed -> {has_sentinel}), 0), '$[0]')"


def parse_lossless(text: str) -> str:
    """Parse like `parse_strict`, preserving each number verbatim as a marker-prefixed string."""
    replacement = "$1" + _NUMBER_MARKER_PREFIX.replace("\\", "\\\\") + '$2"'
    return _parse_with_sentinel(
        f"regexp_replace({text}, {literal(_NEXT_NUMBER)}, {literal(replacement)})"
    )


def needs_normalising(text: str) -> str:
    """Check for numbers that may lose precision. If false (the usual case), `parse_strict` matches `parse_normalised`."""
    return f"({text} RLIKE {literal(_INEXACT_NUMBER)})"


def parse_normalised(text: str) -> str:
    """Parse like `parse_strict`, ensuring ``to_json`` formats numbers identically if and only if they are equal."""
    return _parse_with_sentinel(
        f"IF({needs_normalising(text)}, {_rewrite_numbers(text, _normalise_number('_piece'))}, {text})"
    )


def _rewrite_numbers(text: str, replacement: str) -> str:
    """Replace each number with ``replacement``, padded with spaces. The expression sees the number as ``_piece``."""
    # These raw control characters are never valid in JSON, so one can safely delimit the numbers.
    sanitised = rf"replace({text}, '\u0001', '\u0002')"
    parts = rf"split(regexp_replace({sanitised}, {literal(_NEXT_NUMBER)}, '$1\u0001$2\u0001'), '\u0001')"
    return f"array_join(transform({parts}, (_piece, _place) -> IF(_place % 2 = 0, _piece, {replacement})), ' ')"


def _normalise_number(number: str) -> str:
    """Format a number in plain notation if it fits a variant, else as a marker-prefixed string with an exponent."""
    mantissa = f"substring_index(replace({number}, 'E', 'e'), 'e', 1)"
    exponent = f"try_cast(coalesce(nullif(substr({number}, length({mantissa}) + 2), ''), '0') AS BIGINT)"
    significant_digits = f"trim(LEADING '-0' FROM replace({mantissa}, '.', ''))"
    scale = (
        f"IF(contains({number}, '.'), length(substring_index({mantissa}, '.', -1)), 0)"
    )
    # The magnitude is 0.<digits> * 10^power.
    parts = f"""named_struct(
        'sign', IF(startswith({number}, '-'), '-', ''),
        'digits', trim(TRAILING '0' FROM {significant_digits}),
        'power', try_add({exponent}, length({significant_digits}) - {scale}))"""
    power = "CAST(_n.power AS INT)"
    formatted = f"""CASE
        WHEN _n.digits = '' THEN '0'
        WHEN _n.power IS NULL OR length(_n.digits) > {_MAX_EXACT_DIGITS}
            OR _n.power NOT BETWEEN length(_n.digits) - {_MAX_EXACT_DIGITS} AND {_MAX_EXACT_DIGITS}
            THEN concat({literal(_NUMBER_MARKER_PREFIX)}, coalesce(concat(_n.sign, _n.digits, 'e', _n.power), {number}), '"')
        WHEN _n.power <= 0 THEN concat(_n.sign, '0.', repeat('0', -{power}), _n.digits)
        WHEN _n.power >= length(_n.digits) THEN concat(_n.sign, rpad(_n.digits, {power}, '0'))
        ELSE concat(_n.sign, left(_n.digits, {power}), '.', substr(_n.digits, {power} + 1))
    END"""
    return f"transform(array({parts}), _n -> {formatted})[0]"


def canonicalise(text: str) -> str:
    """Convert ``text`` to a canonical string that is identical for equal JSON values; null for invalid JSON."""
    return f"to_json({parse_normalised(text)})"


def members(value: str) -> str:
    """Cast a variant object to a map of keys to variants; null for any other JSON type."""
    return f"try_cast({value} AS MAP<STRING, VARIANT>)"


def is_object(value: str) -> str:
    """Build a predicate for whether the variant is a JSON object. Never null."""
    return f"(try_cast({value} AS STRUCT<_: VARIANT>) IS NOT NULL)"


def is_present(value: str) -> str:
    """Build a predicate for whether the variant is neither missing nor JSON null. Never null."""
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def string_value(value: str) -> str:
    """Extract the value of a JSON string; null for any other JSON type."""
    return f"IF(schema_of_variant({value}) = 'STRING', CAST({value} AS STRING), NULL)"


def integer_value(value: str) -> str:
    """Extract a JSON integer that fits in 64 bits; null for anything else, such as ``1.0`` or ``"1"``."""
    return f"IF(schema_of_variant({value}) = 'BIGINT', CAST({value} AS BIGINT), NULL)"


def boolean_value(value: str) -> str:
    """Extract a JSON boolean; null for any other JSON type."""
    return f"IF(schema_of_variant({value}) = 'BOOLEAN', CAST({value} AS BOOLEAN), NULL)"


def lossless_kind(value: str, content: str) -> str:
    """Get the JSON type of a ``value`` in a `parse_lossless` document. ``content`` is the value cast to a string."""
    return f"""CASE
        WHEN {content} IS NULL THEN 'null'
        WHEN startswith({content}, {literal(_NUMBER_MARKER)}) THEN 'number'
        WHEN left({content}, 1) NOT IN ('{{', '[') AND {content} NOT IN ('true', 'false') THEN 'string'
        WHEN schema_of_variant({value}) = 'STRING' THEN 'string'
        ELSE decode(left({content}, 1), '{{', 'object', '[', 'array', 'boolean')
    END"""


def lossless_text(json_type: str, content: str) -> str:
    """Return ``content`` for strings and JSON text for any other `lossless_kind`, preserving numbers verbatim."""
    marked_number_pattern = literal(re.escape(_NUMBER_MARKER_PREFIX) + '([^"]*)"')
    return f"""CASE
        WHEN {json_type} IN ('string', 'boolean') THEN {content}
        WHEN {json_type} = 'number' THEN substr({content}, {len(_NUMBER_MARKER) + 1})
        ELSE coalesce(regexp_replace({content}, {marked_number_pattern}, '$1'), 'null')
    END"""


def to_json(value: str) -> str:
    """Serialise a struct, array or map to JSON with explicit nulls."""
    options = ", ".join(
        literal(part) for option in _WRITE_OPTIONS.items() for part in option
    )
    return f"to_json({value}, map({options}))"


def json_string(text: str) -> str:
    """Serialise ``text`` as a quoted JSON string; SQL null becomes the JSON literal ``null``."""
    return f"trim(BOTH '[]' FROM to_json(array({text})))"


def to_embedded_json(text: str) -> str:
    """Collapse ``text`` to a single line if it is valid JSON; otherwise quote it as a JSON string."""
    single_line = rf"replace(replace({text}, '\n', ' '), '\r', ' ')"
    return f"IF({parse_strict(text)} IS NULL, {json_string(text)}, {single_line})"
