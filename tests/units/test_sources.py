"""Tests for reading restores from files, text exports and a database."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from restitch.functions.nested_text import as_json
from restitch.plans.spec import ColumnSpec, TableSpec
from restitch.sources.exports import FORMATS, ExportRestore, read_export, write_export
from restitch.sources.restores import (
    FileRestore,
    MissingColumnsError,
    MissingTableError,
    TableRestore,
    align_schemas,
)
from tests.compare import assert_rows, create_df, rows_of
from tests.odd_rows import TEXTS

TABLE = TableSpec(
    "s", "t", (ColumnSpec("id", "int8"), ColumnSpec("v", "text")), ("id",)
)
SCHEMA = "id BIGINT, v STRING"


def test_align_schemas_matches_by_name_and_casts_to_new_types(spark):
    old, new = align_schemas(
        create_df(spark, [("a", 0, 1)], "v STRING, dropped INT, id INT"),
        create_df(spark, [], SCHEMA),
    )
    assert old.dtypes == new.dtypes and rows_of(old) == [(1, "a")]


@pytest.mark.parametrize(
    ("old", "new"), [("12.3456BD", "12.35BD"), ("4294967297L", "1"), ("0.1D", "0.1F")]
)
def test_align_schemas_preserves_values_when_type_is_narrowed(spark, old, new):
    input_dfs = [spark.range(1).selectExpr(f"{value} AS v") for value in (old, new)]
    aligned = align_schemas(*input_dfs)
    assert aligned[0].dtypes == aligned[1].dtypes and list(
        map(rows_of, aligned)
    ) == list(map(rows_of, input_dfs))


def test_lossy_cast_raises_with_column_name(spark):
    new = create_df(spark, [], "v INT")
    assert rows_of(
        align_schemas(create_df(spark, [("7",), (None,)], "v STRING"), new)[0]
    ) == [(7,), (None,)]
    with pytest.raises(
        PySparkException,
        match="column v has values of type string that int cannot hold",
    ):
        align_schemas(create_df(spark, [("007",)], "v STRING"), new)[0].collect()


def test_column_missing_from_old_restore_raises_with_column_name(spark):
    with pytest.raises(MissingColumnsError, match="old restore: v"):
        align_schemas(
            create_df(spark, [], "id BIGINT, V STRING"), create_df(spark, [], SCHEMA)
        )


def test_missing_table_raises_with_table_name(spark, tmp_path):
    for restore in (
        FileRestore(str(tmp_path)),
        ExportRestore(str(tmp_path), "csv", {"s.t": SCHEMA}),
        TableRestore(),
    ):
        with pytest.raises(MissingTableError, match="s.t"):
            restore.read(spark, TABLE)


@pytest.mark.parametrize("format", FORMATS)
def test_export_round_trip_preserves_values(spark, tmp_path, format):
    schema = "first STRING, amount DECIMAL(28, 10), day DATE, at TIMESTAMP_NTZ, instant TIMESTAMP, last STRING"
    cases = [
        (None, None, None, None),
        (
            Decimal("-7E-9"),
            date(1, 1, 1),
            datetime(2025, 3, 9, 2, 30, 0, 1),
            datetime(2025, 11, 2, 5, 0, 0, 1, UTC),
        ),
        (
            Decimal(10**17),
            date(1582, 10, 10),
            datetime(1, 1, 1),
            datetime(1800, 1, 1, tzinfo=UTC),
        ),
    ]
    rows = [
        (text, *values, text)
        for text in [*TEXTS, "x" * 70_000, "\t", '\\"', "﻿a"]
        for values in cases
    ]
    df = create_df(spark, rows, schema)
    write_export(df, str(tmp_path / "export"), format)
    assert_rows(read_export(spark, str(tmp_path / "export"), format, df.schema), rows)


# Synthetic exports that are deliberately malformed.
@pytest.mark.parametrize(
    ("format", "content"),
    [
        ("csv", "id,v\n1,a\nseven,b\n"),
        ("csv", "id,v\n1,a\n2\n"),
        ("csv", "id,v\n1,a\n,b\n"),
        ("csv", "v,id\n1,2\n"),
        ("csv", 'id,v\n1,"a"b"\n'),
        ("json", '{"id": 1, "v": "a"}\n{"id": 2, "v'),
        ("json", '{"id": "seven", "v": "a"}\n'),
        ("json", '{"id": 1, "v": "a"}{"id": 2, "v": "b"}\n'),
        ("json", '{"id": 1, "v": "a"},{"id": 2, "v": "b"}\n'),
        ("json", '{"v": "a"}\n'),
        ("json", "null\n"),
    ],
)
def test_read_fails_on_malformed_record(spark, tmp_path, format, content):
    (tmp_path / "s/t").mkdir(parents=True)
    (tmp_path / "s/t/part").write_text(content)
    with pytest.raises((PySparkException, Py4JJavaError)):
        ExportRestore(str(tmp_path), format, {"s.t": SCHEMA}).read(
            spark, TABLE
        ).collect()


@pytest.mark.parametrize(
    ("type_name", "values"),
    [
        (
            "_text",
            {
                r'{a,"b c",NULL,"NULL","","\"\\,{}"}': [
                    "a",
                    "b c",
                    None,
                    "NULL",
                    "",
                    '"\\,{}',
                ],
                "{}": [],
            },
        ),
        (
            "_float8",
            {"[0:1][1:2]={{1.5,NULL},{NaN,-2e+30}}": [[1.5, None], ["NaN", -2e30]]},
        ),
        (
            "hstore",
            {
                r'"k"=>"v, \"=>", "NULL"=>NULL, ""=>""': {
                    "k": 'v, "=>',
                    "NULL": None,
                    "": "",
                },
                "": {},
            },
        ),
        (
            "spot",
            {
                r'("a ""b"" \\)",t)': {"name": 'a "b" \\)', "open": True},
                "(,)": {"name": None, "open": None},
            },
        ),
        (
            "_spot",
            {
                r'{"(\"\",f)",NULL,"(NULL,)"}': [
                    {"name": "", "open": False},
                    None,
                    {"name": "NULL", "open": None},
                ]
            },
        ),
    ],
)
def test_as_json_converts_nested_postgres_literals(spark, type_name, values):
    expr = as_json("text", type_name, {"spot": {"name": "text", "open": "bool"}})
    rows = rows_of(
        create_df(spark, zip([*values, None]), "text STRING").selectExpr(
            "text", f"{expr} AS written"
        )
    )
    assert {
        text: json_text and json.loads(json_text) for text, json_text in rows
    } == values | {None: None}
