"""Helpers for quoting and composing Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Quote ``name`` as an identifier. It may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote ``text`` as a string literal, guarding against escape sequences and variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def get_field(row: str, name: str) -> str:
    """Build a reference to the field ``name`` of the struct ``row``."""
    return f"{row}.{quoted(name)}"


def named_struct(fields: Mapping[str, str]) -> str:
    """Build a struct from the given field names and expressions."""
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with OR; false if there are none."""
    return "(" + (" OR ".join(conditions) or "false") + ")"


def all_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with AND; true if there are none."""
    return "(" + (" AND ".join(conditions) or "true") + ")"


def floor_div(value: str, divisor: int) -> str:
    """Divide integers, rounding toward negative infinity. Spark's ``div`` alone truncates toward zero."""
    return f"(({value}) div {divisor} - IF(({value}) % {divisor} < 0, 1, 0))"


def matches(text: str, pattern: str) -> str:
    """Build a predicate for a full regex match of ``text``. Unlike ``$``, this rejects a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def with_computed_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns that are evaluated exactly once per row. Each may reference earlier ones.

    Catalyst inlines a regular column's expression into every filter that references it, which would
    parse a JSON document once per predicate. Wrapping the expression in a generator prevents this.
    """
    for name, expression in expressions.items():
        df = df.selectExpr("*", f"explode(array({expression})) AS {name}")
    return df
