"""Reconcile and audit a set of changes: control totals, rekeyed rows and column-level change profiles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restitch.functions.comparison import RowEquality
from restitch.functions.sql import get_field, literal, quoted
from restitch.operators.changes import CHANGED_ROW, key_struct_expr
from restitch.operators.diff import (
    count_keyed_versions,
    has_duplicate_keys,
    join_on_key,
    join_versions,
)
from restitch.plans.spec import TableSpec

_FLOWS = ("old", "out", "in", "new")

# Codes for how a column differs within a row pair. A diff pattern has one code per column.
_SAME = "."
_SET = "s"
_CLEARED = "c"
_ALTERED = "a"
_PROFILE_COUNTS = (
    "pair_count",
    "set_count",
    "cleared_count",
    "altered_count",
    "sole_count",
)


def compute_control_totals(
    old: DataFrame, new: DataFrame, changes: DataFrame, by: Sequence[str], amount: str
) -> DataFrame:
    """Compute per-group row counts and sums of a decimal column, which must satisfy ``old - out + in = new``.

    ``out`` aggregates the changes' ``before`` rows and ``in`` their ``after`` rows. The ``old`` and ``new`` totals
    come directly from the restores, so a missing or duplicated change shows up as a group that does not balance.
    """
    group_cols = [quoted(name) for name in by]
    total_type = f"DECIMAL(38, {new.schema[amount].dataType.scale})"
    change_amounts = (
        changes.selectExpr("stack(2, 'out', before, 'in', after) AS (flow, row)")
        .filter("row IS NOT NULL")
        .selectExpr(
            *(get_field("row", name) for name in by),
            f"{get_field('row', amount)} AS _amount",
            "flow AS _flow",
        )
    )
    restore_amounts = [
        df.selectExpr(*group_cols, f"{quoted(amount)} AS _amount", f"'{flow}' AS _flow")
        for flow, df in (("old", old), ("new", new))
    ]
    agg_exprs = []
    for flow in _FLOWS:
        agg_exprs.append(f"count_if(_flow = '{flow}') AS {flow}_rows")
        agg_exprs.append(
            f"CAST(coalesce(sum(IF(_flow = '{flow}', _amount, NULL)), 0) AS {total_type}) AS {flow}_amount"
        )
    return (
        reduce(DataFrame.union, restore_amounts, change_amounts)
        .groupBy(*group_cols)
        .agg(*map(F.expr, agg_exprs))
    )


def find_rekeyed_rows(changes: DataFrame, table: TableSpec) -> DataFrame:
    """Return ``old_key`` and ``new_key`` for each delete/insert pair whose rows differ only in their key.

    Non-key values shared by multiple deletes or multiple inserts are ambiguous and are skipped. Ambiguity is
    detected by counting, so those rows are never joined.
    """
    equality = RowEquality(changes.select("after.*"), table.json_columns)
    value_cols = [
        F.expr(equality.comparable(name, get_field("row", name)))
        for name in table.value_names
    ]
    key_expr = key_struct_expr("row", table.keys)
    return (
        changes.filter("op <> 'u'")
        .selectExpr("op", f"{CHANGED_ROW} AS row")
        .groupBy(F.struct(*value_cols).alias("content"))
        .agg(
            F.expr(
                "count_if(op = 'd') = 1 AND count_if(op = 'c') = 1 AS is_unambiguous"
            ),
            F.expr(f"min({key_expr}) FILTER (WHERE op = 'd') AS old_key"),
            F.expr(f"min({key_expr}) FILTER (WHERE op = 'c') AS new_key"),
        )
        .filter("is_unambiguous")
        .select("old_key", "new_key")
    )


def profile_column_changes(
    old: DataFrame, new: DataFrame, table: TableSpec
) -> DataFrame:
    """Profile how each non-key column changes across row pairs with the same key.

    ``set_count`` counts changes from null to a value, ``cleared_count`` the reverse, and ``altered_count`` changes
    from one value to another. ``sole_count`` counts the pairs in which only that column differs.
    """
    equality = RowEquality(new, table.json_columns)
    columns = table.value_names
    if has_duplicate_keys(old, new, table.keys, table.json_columns):
        counts = _count_duplicate_key_differences(old, new, table, equality)
    else:
        pairs = join_on_key(
            old, new, table.keys, "inner", table.json_columns
        ).selectExpr("*", "1L AS copies")
        counts = _count_pair_differences(pairs, equality, columns)
    zero_counts = new.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "CAST(id AS INT) AS place", *(f"0L AS {metric}" for metric in _PROFILE_COUNTS)
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy("place")
        .agg(*(F.expr(f"sum({metric}) AS {metric}") for metric in _PROFILE_COUNTS))
        .selectExpr(
            f"array({', '.join(map(literal, columns))})[place] AS column_name",
            *_PROFILE_COUNTS,
        )
    )


def _count_pair_differences(
    pairs: DataFrame, equality: RowEquality, columns: Sequence[str]
) -> DataFrame:
    """Compute partial counts per column index (``place``), pre-aggregating the pairs by diff pattern."""
    diff_code_exprs = (
        f"""CASE WHEN NOT {equality.column_differs(name)} THEN '{_SAME}'
                 WHEN {get_field("before", name)} IS NULL THEN '{_SET}'
                 WHEN {get_field("after", name)} IS NULL THEN '{_CLEARED}' ELSE '{_ALTERED}' END"""
        for name in columns
    )
    return (
        pairs.selectExpr(f"concat({', '.join(diff_code_exprs)}) AS pattern", "copies")
        .groupBy("pattern")
        .agg(F.expr("sum(copies) AS pairs"))
        .selectExpr(
            "pairs",
            f"length(replace(pattern, '{_SAME}', '')) AS differences",
            "posexplode(split(pattern, '')) AS (place, mark)",
        )
        .selectExpr(
            "place",
            "pairs AS pair_count",
            f"IF(mark = '{_SET}', pairs, 0) AS set_count",
            f"IF(mark = '{_CLEARED}', pairs, 0) AS cleared_count",
            f"IF(mark = '{_ALTERED}', pairs, 0) AS altered_count",
            f"IF(mark <> '{_SAME}' AND differences = 1, pairs, 0) AS sole_count",
        )
    )


def _count_duplicate_key_differences(
    old: DataFrame, new: DataFrame, table: TableSpec, equality: RowEquality
) -> DataFrame:
    """Compute partial counts when keys are duplicated. Only keys with at most two distinct rows are paired."""
    version_counts = count_keyed_versions(old, new, table.keys, table.json_columns)
    versions = version_counts.selectExpr(
        "*", f"{key_struct_expr('row', table.keys)} AS key"
    )
    fanout_keys = versions.groupBy("key").count().filter("count > 2").select("key")
    pairs = join_versions(
        versions.join(fanout_keys, "key", "left_anti"), equality, table.keys, "inner"
    )
    return _count_pair_differences(pairs, equality, table.value_names).unionByName(
        _count_without_pairing(
            versions.join(fanout_keys, "key", "left_semi"), equality, table.value_names
        )
    )


def _count_without_pairing(
    versions: DataFrame, equality: RowEquality, columns: Sequence[str]
) -> DataFrame:
    """Compute partial counts from group sizes, without a join: a group of m old and n new rows has m * n pairs.

    A column is the only difference in pairs that match on all other columns but are not equal.
    """
    column_hashes = ", ".join(
        f"IF({get_field('row', name)} IS NULL, NULL, xxhash64({i}, {equality.fingerprint('row', [name])}))"
        for i, name in enumerate(columns)
    )
    exploded = (
        versions.selectExpr(
            "key", "old_copies", "new_copies", f"array({column_hashes}) AS cells"
        )
        .selectExpr(
            "*",
            "aggregate(cells, 0L, (total, cell) -> total ^ coalesce(cell, 0)) AS whole",
        )
        .selectExpr("* EXCEPT (cells)", "posexplode(cells) AS (place, value)")
    )
    count_aggs = [F.expr("sum(old_copies) AS olds"), F.expr("sum(new_copies) AS news")]
    by_value = (
        exploded.groupBy("key", "place", "value")
        .agg(*count_aggs)
        .groupBy("key", "place")
        .agg(
            F.expr("sum(IF(value IS NULL, olds, 0)) AS old_nulls"),
            F.expr("sum(IF(value IS NULL, news, 0)) AS new_nulls"),
            F.expr("sum(IF(value IS NULL, 0, olds)) AS old_values"),
            F.expr("sum(IF(value IS NULL, 0, news)) AS new_values"),
            F.expr("sum(IF(value IS NULL, 0, olds * news)) AS equal_values"),
        )
        .selectExpr(
            "place",
            "(old_nulls + old_values) * (new_nulls + new_values) AS pair_count",
            "old_nulls * new_values AS set_count",
            "old_values * new_nulls AS cleared_count",
            "old_values * new_values - equal_values AS altered_count",
        )
    )
    by_other_columns = (
        exploded.groupBy("key", "place", F.expr("whole ^ coalesce(value, 0)"))
        .agg(*count_aggs, F.expr("sum(old_copies * new_copies) AS equal_rows"))
        .selectExpr("place", "olds * news - equal_rows AS sole_count")
    )
    return by_value.unionByName(by_other_columns, allowMissingColumns=True)
