"""Key ranges: where two restores differ, and how to cut a table into pieces of equal size."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restitch.functions import json_text
from restitch.functions.comparison import RowEquality
from restitch.functions.sql import get_field, literal, quoted

# Rows picked as fences per range of `split_ranges`. The widest gap between them is 1% to 2% of a range.
BOUNDARIES_PER_RANGE = 1024


def find_changed_ranges(
    old: DataFrame,
    new: DataFrame,
    key: str,
    widths: Sequence[int],
    json_columns: Collection[str] = (),
) -> DataFrame:
    """Narrow down the ranges of a unique integer key in which two restores differ.

    Every occupied range of the first width is listed, and a narrower one only inside a wider one that differs.
    Rows are never joined: each is hashed where it is read, and equal rows cancel when the hashes of a narrowest
    range are combined. The wider levels are added up from those.
    """
    if not widths or any(
        wider <= narrower or wider % narrower for wider, narrower in pairwise(widths)
    ):
        raise ValueError("widths must decrease, and each must divide the one before it")

    fingerprint = RowEquality(new, json_columns).fingerprint("row")
    both = old.selectExpr("struct(*) AS row", "false AS is_new").union(
        new.selectExpr("struct(*)", "true")
    )
    leaves = (
        both.selectExpr(
            "is_new",
            f"CAST({get_field('row', key)} AS BIGINT) AS id",
            f"{fingerprint} AS fingerprint",
        )
        .groupBy(F.expr(f"{_range_start_expr('id', widths[-1])} AS leaf"))
        .agg(
            F.expr("count_if(NOT is_new) AS old_rows"),
            F.expr("count_if(is_new) AS new_rows"),
            F.expr("bit_xor(fingerprint) <> 0 AS differs"),
        )
    )
    levels = ", ".join(
        f"named_struct('width', {width:d}, 'parent_width', {parent:d})"
        for parent, width in pairwise([widths[0], *widths])
    )
    ranges = (
        leaves.selectExpr("*", f"inline(array({levels}))")
        .groupBy(
            "width",
            "parent_width",
            F.expr(f"{_range_start_expr('leaf', 'width')} AS range_start"),
        )
        .agg(
            F.expr("sum(old_rows) AS old_rows"),
            F.expr("sum(new_rows) AS new_rows"),
            F.expr("bool_or(differs) AS differs"),
        )
    )
    siblings = f"PARTITION BY width, {_range_start_expr('range_start', 'parent_width')}"
    return (
        ranges.selectExpr("*", f"bool_or(differs) OVER ({siblings}) AS parent_differs")
        .filter(f"width = {widths[0]:d} OR parent_differs")
        .drop("parent_width", "parent_differs")
    )


def rows_in_changed_ranges(
    rows: DataFrame, ranges: DataFrame, key: str, width: int
) -> DataFrame:
    """The rows that lie in a differing range of ``width``, out of stored `changed_ranges`.

    Few such ranges are broadcast, by their stored size, and then the rest of the table is never shuffled.
    """
    differing = ranges.filter(f"width = {width:d} AND differs").selectExpr(
        "range_start AS _range_start"
    )
    return rows.join(
        differing,
        F.expr(f"{_range_start_expr(quoted(key), width)} = _range_start"),
        "left_semi",
    )


def _range_start_expr(value: str, width: int | str) -> str:
    return f"{value} - pmod({value}, {width})"


def split_ranges(rows: DataFrame, keys: Sequence[str], ranges: int) -> DataFrame:
    """Cut rows into key ranges of near-equal size, each with ``range_no``, ``first_key`` and ``row_count``.

    Rows with the same key stay together, and there are fewer ranges only if there are fewer keys. Only the key
    columns are read, and they are neither sorted nor shuffled: a bounded number of keys is picked as fences, every
    row is counted into the cell that starts at its fence, and the cells are dealt out to the ranges in order.
    """
    keyed = rows.selectExpr(f"struct({', '.join(map(quoted, keys))}) AS key")
    fences, fence_count = _sample_boundaries(keyed, BOUNDARIES_PER_RANGE * ranges)
    cells = (
        keyed.groupBy(
            F.expr(f"{_binary_search_expr('key', fences, fence_count)} AS cell")
        )
        .agg(F.expr("count(*) AS row_count"))
        .selectExpr("*", f"get({fences}, cell - 1) AS first_key")
    )

    # From here on there is at most one row per fence, so unpartitioned windows are safe.
    in_order = "OVER (ORDER BY cell)"
    overall = "OVER ()"
    placed = cells.selectExpr(
        "*",
        f"row_number() {in_order} AS place",
        f"count(*) {overall} AS cell_count",
        f"(sum(row_count) {in_order} - row_count / 2) / sum(row_count) {overall} AS share",
    ).selectExpr("*", f"least({ranges:d}, cell_count) AS range_count")
    ideal = "IF(place = 1, 1, floor(share * range_count) + 1)"
    # No range may stay empty: numbers rise by at most one per cell, and early enough to reach the last.
    without_jumps = f"place + min({ideal} - place) {in_order}"
    range_no = (
        f"CAST(greatest({without_jumps}, range_count - cell_count + place) AS INT)"
    )
    return (
        placed.selectExpr("*", f"{range_no} AS range_no")
        .groupBy("range_no")
        .agg(
            F.expr("min(first_key) AS first_key"), F.expr("sum(row_count) AS row_count")
        )
    )


def _sample_boundaries(keyed: DataFrame, wanted: int) -> tuple[str, int]:
    """A constant sorted array of the lowest key and those of about ``wanted`` rows, picked by hash; and its size."""
    total, lowest = keyed.selectExpr(
        "count(*)", json_text.to_json("array(min(key))")
    ).first()
    picked = keyed.filter(f"pmod(xxhash64(key), {max(total // wanted, 1)}) = 0")
    count, others = picked.selectExpr(
        "size(collect_set(key))", json_text.to_json("collect_set(key)")
    ).first()
    array_type = literal(
        f"ARRAY<STRUCT<{keyed.schema['key'].dataType.toNullable().toDDL()}>>"
    )
    arrays = ", ".join(
        f"from_json({literal(text)}, {array_type})" for text in (lowest, others)
    )
    return f"sort_array(concat({arrays}))", count + 1


def _binary_search_expr(value: str, fences: str, limit: int) -> str:
    """How many of the at most ``limit`` sorted ``fences`` do not exceed ``value``, by binary search."""
    steps = ", ".join(str(1 << bit) for bit in reversed(range(limit.bit_length())))
    advance = f"IF(get({fences}, found + step - 1) <= {value}, found + step, found)"
    return f"aggregate(array({steps}), 0, (found, step) -> {advance})"
