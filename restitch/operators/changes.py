"""Build change records and extract columns from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from restitch.functions.comparison import RowEquality
from restitch.functions.sql import get_field, quoted, named_struct

# The changed row: ``after`` for inserts and updates, ``before`` for deletes.
CHANGED_ROW = "coalesce(after, before)"


def changed_row_exprs(columns: Sequence[str]) -> list[str]:
    """Build select expressions that read each column from ``after``, or from ``before`` for deletes."""
    return [
        f"IF(after IS NULL, {get_field('before', name)}, {get_field('after', name)}) AS {quoted(name)}"
        for name in columns
    ]


def side_column_exprs(side: str, columns: Sequence[str]) -> list[str]:
    """Build select expressions for columns of ``before`` or ``after``, with aliases like ``before_amount``."""
    return [
        f"{get_field(side, name)} AS {quoted(f'{side}_{name}')}" for name in columns
    ]


def key_struct_expr(row: str, keys: Sequence[str]) -> str:
    """Build a struct expression from the key columns of the struct ``row``."""
    return named_struct({name: get_field(row, name) for name in keys})


def classify_changes(pairs: DataFrame, equality: RowEquality) -> DataFrame:
    """Add ``op`` to ``before``/``after`` pairs and drop unchanged ones. At least one side must be non-null."""
    return pairs.filter(
        f"before IS NULL OR after IS NULL OR {equality.differs()}"
    ).selectExpr(
        "CASE WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd' ELSE 'u' END AS op",
        "*",
    )


def as_changes(df: DataFrame, op: str) -> DataFrame:
    """Convert every row to an insert (``'c'``) or a delete (``'d'``)."""
    return to_one_sided_changes(df.selectExpr(f"'{op}' AS op", "struct(*) AS row"))


def to_one_sided_changes(df: DataFrame) -> DataFrame:
    """Convert ``op`` and the struct ``row`` to insert and delete change records."""
    return df.selectExpr(
        "op", "IF(op = 'd', row, NULL) AS before", "IF(op = 'c', row, NULL) AS after"
    )
