"""Tests for JSON handling and column value encoding."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from restitch.functions import json_text
from restitch.functions.decoding import decode_row, extract_image_fields
from restitch.functions.encoding import encoded_image
from restitch.functions.sql import literal
from restitch.plans.spec import ColumnSpec, TableSpec
from tests.compare import assert_rows, create_df, rows_of
from tests.plain.values import NOT_JSON, parse_json

# Each case is (source type, precision, input SQL expression, expected JSON in the event).
TYPED_VALUES = [
    ("date", 6, "DATE'2025-08-22'", "20322"),
    ("DATE", 6, "DATE'1969-12-31'", "-1"),
    ("due_day", 6, "DATE'2025-08-22'", '"2025-08-22"'),
    ("_date", 6, "array(DATE'2025-08-22', NULL)", '["2025-08-22", null]'),
    ("timestamp", 6, "TIMESTAMP_NTZ'2025-08-22 14:00:00.123456'", "1755871200123456"),
    ("timestamp", 3, "TIMESTAMP_NTZ'1969-12-31 23:59:59.9995'", "-1"),
    ("timestamp", -1, "TIMESTAMP_NTZ'2025-08-22 14:00:00.12'", "1755871200120000"),
    ("timestamp", 3, "TIMESTAMP'2025-08-22 14:00:00.123Z'", "1755871200123"),
    (
        "timestamptz",
        0,
        "TIMESTAMP'2025-08-22 19:30:00.12+05:30'",
        '"2025-08-22T14:00:00.120000Z"',
    ),
    ("numeric", 6, "CAST(12.5 AS DECIMAL(12, 2))", '"12.50"'),
    ("numeric", 6, "CAST(0 AS DECIMAL(28, 10))", '"0.0000000000"'),
    ("interval", 6, "INTERVAL '1 02:03:04' DAY TO SECOND", '"1 day 02:03:04"'),
    ("interval", 6, "INTERVAL '-36' HOUR", '"-1 days -12:00:00"'),
    ("interval", 6, "INTERVAL '1-2' YEAR TO MONTH", '"1 year 2 mons"'),
    ("bytea", 6, "X'00FF'", '"\\\\x00ff"'),
    ("float8", 6, "double('-inf')", '"-Infinity"'),
    ("postal_place", 6, "named_struct('town', CAST(NULL AS STRING))", '{"town": null}'),
]
TEXT_VALUES = [
    ("date", 6, "'infinity'", '"infinity"'),
    ("time", 3, "'12:34:56.789'", "45296789"),
    ("time", 6, "'12:34:56.789012'", "45296789012"),
    ("time", 6, "CAST(NULL AS STRING)", "null"),
    ("timetz", 6, "'12:34:56.5+05:30'", '"12:34:56.500000+05:30"'),
    ("timetz", 6, "'12:34:56Z'", '"12:34:56+00:00"'),
    ("timestamp", 6, "'2025-08-22T14:00:00.1234567+05:30'", "1755871200123456"),
    ("timestamp", 6, "'2025-02-30 00:00:00'", '"2025-02-30 00:00:00"'),
    ("timestamp", -1, "'2025-08-22 14:00:00.12'", "1755871200120"),
    ("timestamp", -1, "'2025-08-22 14:00:00'", "1755871200000000"),
    ("timestamptz", 6, "'2025-08-22 19:30:00+05:30'", '"2025-08-22T14:00:00Z"'),
    ("interval", 6, "'1 day 02:03:04'", '"1 day 02:03:04"'),
    ("jsonb", 6, """'{"k": 1}'""", '{"k": 1}'),
]
NEW_YORK_VALUES = [
    ("timestamp", 3, "TIMESTAMP_NTZ'2025-03-09 02:30:00'", "1741505400000"),
    ("timestamp", 3, "'2025-11-02 01:30:00'", "1762061400000"),
    ("timestamp", -1, "TIMESTAMP_NTZ'2025-11-02 01:30:00'", "1762061400000"),
    ("timestamptz", 6, "TIMESTAMP_NTZ'2025-08-22 10:00:00'", '"2025-08-22T14:00:00Z"'),
]


@pytest.fixture(autouse=True, scope="module")
def repeated_names(spark):
    json_text.allow_duplicate_keys(spark)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("cases", "zone"),
    [(TYPED_VALUES, None), (TEXT_VALUES, None), (NEW_YORK_VALUES, "America/New_York")],
    ids=["typed", "text", "zoned"],
)
def test_values_encode_to_expected_json(spark, configure, cases, zone, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    df = spark.range(1).selectExpr(
        *(f"{case[2]} AS c{i}" for i, case in enumerate(cases))
    )
    columns = [
        ColumnSpec(f"c{i}", case[0], precision=case[1]) for i, case in enumerate(cases)
    ]
    image = (
        df.selectExpr("struct(*) AS row")
        .selectExpr(encoded_image("row", df.schema, columns, zone))
        .first()[0]
    )
    assert list(json.loads(image).values()) == [json.loads(case[3]) for case in cases]


def test_encode_decode_round_trip(spark):
    values = {
        ColumnSpec("small", "int2", ShortType()): -7,
        ColumnSpec("flag", "bool", BooleanType()): True,
        ColumnSpec("ratio", "float8", DoubleType()): float("inf"),
        ColumnSpec("amount", "numeric", DecimalType(38, 10)): Decimal(
            "-9999999999999999999999999999.0000000007"
        ),
        ColumnSpec("day", "date", DateType()): date(1, 1, 1),
        ColumnSpec("coarse", "timestamp", TimestampNTZType(), 3): datetime(
            1969, 12, 31, 23, 59, 59, 999000
        ),
        ColumnSpec("fine", "timestamp", TimestampNTZType()): datetime(
            2025, 3, 9, 2, 30, 0, 1
        ),
        ColumnSpec("instant", "timestamptz", TimestampType()): datetime(
            2025, 11, 2, 4, 0, 0, 5, tzinfo=UTC
        ),
        ColumnSpec("bytes", "bytea", BinaryType()): b"\0\xff",
        ColumnSpec("a.b `c`", "_text", ArrayType(StringType())): ["x", None],
    }
    table = TableSpec("s", "t", tuple(values))
    rows = [tuple(values.values()), (None,) * len(values)]
    image_expr = encoded_image("row", table.row_type, table.columns, "Asia/Kolkata")
    decoded_df = (
        create_df(spark, rows, table.row_type)
        .selectExpr("struct(*) AS row")
        .selectExpr(
            f"{extract_image_fields(json_text.parse_strict(image_expr), table.columns)} AS fields"
        )
        .selectExpr(f"{decode_row('fields', table.columns, 'Asia/Kolkata')} AS row")
    )
    assert_rows(decoded_df.select("row.*"), rows)


def test_json_validation_matches_python_parser(spark):
    # Generate synthetic JSON fragments, most of them malformed.
    tokens = [
        "{",
        "}",
        "[",
        "]",
        ",",
        ":",
        '"a"',
        '"',
        "1",
        "0",
        "-",
        ".",
        "e",
        " ",
        "null",
        '{"a":1}',
        "",
    ]
    texts = sorted({"".join(parts) for parts in product(tokens, repeat=4)})
    parsers = (
        json_text.parse_strict,
        json_text.parse_lossless,
        json_text.parse_normalised,
    )
    df = create_df(spark, zip(texts), "text STRING").repartition(8)
    df = df.selectExpr(
        "text",
        *(f"{parse('text')} IS NOT NULL AS {parse.__name__}" for parse in parsers),
    )
    assert_rows(df, ((text, *[parse_json(text) is not NOT_JSON] * 3) for text in texts))


def test_validates_json_edge_cases_up_to_max_depth(spark):
    # Synthetic inputs that reach the parser's limits or mimic its internal markers.
    digits = "7" * 1_001
    valid = [
        f'{{"n": {number}, "id": 1}}'
        for number in (digits, f"-0.{digits}", f"1e-{digits}", f'"{digits}"')
    ]
    valid += ['{"id": 1, "n": ' + "[" * 998 + "]" * 998 + "}"]
    malformed = [
        f'{{"n": {number}, "id": 1}}'
        for number in (f"0{digits}", f"{digits}.", f"0.{digits}e1e1")
    ]
    malformed += ['{"id": 1},{"\\u0000end":0}] junk']
    parsers = (
        json_text.parse_strict,
        json_text.parse_lossless,
        json_text.parse_normalised,
    )
    has_id_exprs = (
        f"variant_get({parse('text')}, '$.id') IS NOT NULL AS {parse.__name__}"
        for parse in parsers
    )
    result_df = create_df(spark, zip(valid + malformed), "text STRING").selectExpr(
        "text", *has_id_exprs
    )
    assert_rows(result_df, ((text, *[text in valid] * 3) for text in valid + malformed))


@pytest.mark.parametrize(
    ("document", "limit"),
    [
        ("repeat('[', n) || repeat(']', n)", 999),
        ("""'{"' || repeat('x', n) || '":1}'""", 50_000),
        ("""'"' || repeat('x', n) || '"'""", 20_000_000),
    ],
)
def test_parser_limits_match_documentation(spark, document, limit):
    df = (
        spark.range(limit, limit + 2)
        .selectExpr("CAST(id AS INT) AS n")
        .selectExpr("n", f"{document} AS text")
    )
    assert_rows(
        df.filter(f"{json_text.parse_strict('text')} IS NOT NULL").select("n"),
        [(limit,)],
    )


def test_each_numeric_value_has_a_unique_canonical_form(spark):
    literals = set()
    for sign, digits, power in product(
        "+-", ["0", "1", "15", "9" * 37, "9" * 38, "9" * 39], range(-41, 42)
    ):
        plain = format(Decimal(f"{sign}{digits}e{power}"), "f")
        padded = plain + ("0" if "." in plain else ".0")
        literals |= {
            plain,
            padded,
            f"{sign.strip('+')}{digits}e{power}",
            f"{sign.strip('+')}{digits}.0E{power:+}",
        }
    rows = rows_of(
        create_df(spark, zip(literals), "text STRING").selectExpr(
            "text", json_text.canonicalise("text")
        )
    )
    pairs = {(Decimal(text), canonical) for text, canonical in rows}
    assert (
        len(pairs)
        == len({value for value, _ in pairs})
        == len({canonical for _, canonical in pairs} - {None})
    )


@given(texts=st.lists(st.text(), min_size=30))
def test_sql_and_json_quoting_round_trips_arbitrary_text(spark, configure, texts):
    configure({"spark.sql.variable.substitute": "true"})
    texts = [*texts, "${spark.app.name}", "\\u0041", "'", "[]", "\\%"]
    df = spark.range(1).selectExpr(
        f"explode(array({', '.join(map(literal, texts))})) AS text"
    )
    assert [
        json.loads(text)
        for (text,) in rows_of(df.selectExpr(json_text.json_string("text")))
    ] == texts


def test_large_documents_are_parsed_without_truncation(spark):
    text = json.dumps(
        {"text": 'a\\"' * 200_000, "list": ["x"] * 100_000, "last": 1e300}
    )
    last_field_expr = (
        f"variant_get({json_text.parse_lossless('text')}, '$.last', 'string')"
    )
    assert (
        create_df(spark, [(text,)], "text STRING")
        .selectExpr(last_field_expr)
        .first()[0]
        .endswith("1e+300")
    )
