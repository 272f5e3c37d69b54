"""Helpers for building small DataFrames and comparing them with expected rows, ignoring order."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.plain.values import frozen, parse_json


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting Python workers in each test."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def rows_of(frame: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, using Arrow to keep timestamps independent of the system time zone."""
    table = frame.toArrow() if isinstance(frame, DataFrame) else frame
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows(
    frame: DataFrame, expected: Iterable[Sequence], as_json: Sequence[str] = ()
) -> None:
    """Assert that the actual and expected rows are equal as multisets, after parsing the ``as_json`` columns."""
    json_mask = [name in as_json for name in frame.columns]
    actual_counts = Counter(
        frozen(
            [
                parse_json(value) if is_json and value else value
                for value, is_json in zip(row, json_mask, strict=True)
            ]
        )
        for row in rows_of(frame)
    )
    expected_counts = Counter(frozen(list(row)) for row in expected)
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=repr)[:3]}\n"
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )


def get_final_plan(frame: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffled_columns(frame: DataFrame) -> list[list[str]]:
    """Return the input column names of each shuffle in a DataFrame's physical plan."""
    plan = frame.sparkSession._jvm.PythonSQLUtils.explainString(
        frame._jdf.queryExecution(), "formatted"
    )
    return [
        re.findall(r"(\w+)#\d+", inputs)
        for inputs in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]
