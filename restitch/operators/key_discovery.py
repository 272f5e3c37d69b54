"""Discover minimal unique column combinations for exports that have no declared key.

Two rows that match on a set of columns rule out that set and all its subsets, so a key must contain a column
from their difference set. The search alternates between enumerating the minimal remaining candidates and
validating them in batches on the full dataset, which either confirms them or yields new difference sets. See Birnick
et al., "Hitting Set Enumeration with Partial Information for Unique Column Combination Discovery" (2020).

Values are hashed once. Most candidates are pruned by duplicates within one Arrow batch, which needs no shuffle. Only
the remaining candidates are shuffled for global validation, with the partition count scaled to the number of hashes.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restitch.functions.comparison import RowEquality
from restitch.functions.sql import any_of, get_field, literal, named_struct
from restitch.operators.skew import core_count
from restitch.storage.workspace import materialize_with_sum

ColumnSet = frozenset[int]

# Column sets validated per job. Each shuffles one small record per row; any others are deferred to the next job.
SETS_PER_PASS = 16
SETS_PER_LOCAL_PASS = 256

# Target number of hashes aggregated in memory per task, regardless of table size.
HASHES_PER_TASK = 500_000

_HALVES = ("high", "low")

# Duplicate groups sampled per non-unique column set. One is enough to make progress; more reduce the pass count.
_EXAMPLES_PER_SET = 64


def discover_keys(
    restores: Sequence[DataFrame], json_columns: Collection[str] = ()
) -> DataFrame:
    """Find every minimal set of columns that is unique within each restore.

    Returns ``key_columns`` (comma-separated names in table order), ``key_width`` and ``has_nulls``.
    """
    equality = RowEquality(restores[0], json_columns)
    names = equality.columns
    union_df = reduce(
        DataFrame.union,
        (
            restore.selectExpr("struct(*) AS row", f"{i} AS restore")
            for i, restore in enumerate(restores)
        ),
    )
    # Hash each value once per 64-bit half, seeded by column and half. A column set's hash is the XOR of these.
    hash_exprs = (
        f"{equality.fingerprint('row', [name], seed=2 * column_index + half_index)} AS {half}{column_index}"
        for half_index, half in enumerate(_HALVES)
        for column_index, name in enumerate(names)
    )
    cells, row_count = materialize_with_sum(
        union_df.selectExpr("restore", *hash_exprs), "cell-hashes", "1"
    )
    column_indices = frozenset(range(len(names)))
    candidates = {frozenset([i]) for i in column_indices}
    locally_checked: set[ColumnSet] = set()
    confirmed_keys: set[ColumnSet] = set()

    def apply_difference_sets(differences: Iterable[ColumnSet]) -> set[ColumnSet]:
        return reduce(_refine_candidates, sorted(differences, key=len), candidates)

    # Near-duplicate rows prune the most candidates, so look for them first by omitting a few columns at a time.
    batch = [
        column_indices.difference(range(i, len(names), SETS_PER_PASS))
        for i in sorted(column_indices)[:SETS_PER_PASS]
    ]
    local_differences = _find_local_difference_sets(cells, len(names), batch)
    batch = [
        columns
        for columns in batch
        if all(columns & difference for difference in local_differences)
    ]
    candidates = apply_difference_sets(
        local_differences | _differences(cells, row_count, len(names), batch)
    )
    while candidates - confirmed_keys:
        if batch := _smallest_column_sets(
            candidates - locally_checked, SETS_PER_LOCAL_PASS
        ):
            candidates = apply_difference_sets(
                _find_local_difference_sets(cells, len(names), batch)
            )
            locally_checked.update(batch)
        else:
            batch = _smallest_column_sets(candidates - confirmed_keys, SETS_PER_PASS)
            candidates = apply_difference_sets(
                _differences(cells, row_count, len(names), batch)
            )
            confirmed_keys |= candidates.intersection(batch)
    return _describe_keys(union_df, names, confirmed_keys)


def _smallest_column_sets(
    column_sets: Iterable[ColumnSet], count: int
) -> list[ColumnSet]:
    return sorted(column_sets, key=lambda columns: (len(columns), sorted(columns)))[
        :count
    ]


def _find_local_difference_sets(
    cells: DataFrame, width: int, column_sets: Sequence[ColumnSet]
) -> set[ColumnSet]:
    """Return the smallest difference set found for each column set that has duplicates within an Arrow batch."""

    def find_violations(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        remaining_sets = dict(enumerate(map(sorted, column_sets)))
        for record_batch in record_batches:
            values = np.array(
                [column.to_numpy() for column in record_batch.columns], np.int64
            )
            restore_ids = values[0]
            high_bits = values[1 : width + 1]
            low_bits = values[width + 1 :]
            for set_no, indices in list(remaining_sets.items()):
                hashes = restore_ids ^ np.bitwise_xor.reduce(low_bits[indices], axis=0)
                sort_order = np.argsort(hashes)
                matches = np.flatnonzero(
                    hashes[sort_order[1:]] == hashes[sort_order[:-1]]
                )[:_EXAMPLES_PER_SET]
                left = sort_order[matches]
                right = sort_order[matches + 1]
                diff_mask = (high_bits[:, left] != high_bits[:, right]) | (
                    low_bits[:, left] != low_bits[:, right]
                )
                diff_mask = diff_mask[
                    :,
                    ~diff_mask[indices].any(axis=0)
                    & (restore_ids[left] == restore_ids[right]),
                ]
                if diff_mask.size:
                    del remaining_sets[set_no]
                    smallest_difference = np.flatnonzero(
                        diff_mask[:, diff_mask.sum(axis=0).argmin()]
                    )
                    yield pa.record_batch(
                        {"set_no": [set_no], "varying": [smallest_difference]}
                    )

    violations = cells.mapInArrow(
        find_violations, "set_no BIGINT, varying ARRAY<BIGINT>"
    )
    smallest_differences = violations.groupBy("set_no").agg(
        F.expr("min_by(varying, size(varying)) AS varying")
    )
    return {frozenset(row.varying) for row in smallest_differences.collect()}


def _differences(
    cells: DataFrame, row_count: int, width: int, column_sets: Sequence[ColumnSet]
) -> set[ColumnSet]:
    """Return the difference sets from a sample of duplicate groups for each non-unique column set.

    Duplicate groups are found by shuffling only 128-bit hashes. A bounded sample is then joined back to the rows.
    The column sets must have passed `_find_local_difference_sets`, so that a group has at most one row per Arrow
    batch. There are then no hot keys, and map-side aggregation would only waste memory.
    """
    if not column_sets:
        return set()
    hashes = [
        named_struct(
            {
                half: " ^ ".join(["0L", *(f"{half}{i}" for i in indices)])
                for half in _HALVES
            }
        )
        for indices in column_sets
    ]
    exploded = cells.selectExpr(
        "*", f"posexplode(array({', '.join(hashes)})) AS (set_no, hash)"
    ).select("*", "hash.*")
    group_columns = ["set_no", "restore", *_HALVES]
    # Scan once per column set, so that a task buffers only one record per input row.
    scans = (
        cells.selectExpr("restore", f"{i} AS set_no", f"{expr} AS hash")
        for i, expr in enumerate(hashes)
    )
    num_partitions = max(
        core_count(cells.sparkSession), ceil(row_count * len(hashes) / HASHES_PER_TASK)
    )
    sampled_duplicates = (
        reduce(DataFrame.union, scans)
        .select("set_no", "restore", "hash.*")
        .repartition(num_partitions, *_HALVES)
        .groupBy(*group_columns)
        .count()
        .filter("count > 1")
        .groupBy("set_no", F.expr(f"pmod(low, {_EXAMPLES_PER_SET})"))
        .agg(F.expr("min_by(high, count) AS high"))
    )
    varying_exprs = ", ".join(
        f"IF(min(low{i}) = max(low{i}), NULL, {i})" for i in range(width)
    )
    violations = (
        exploded.join(
            F.broadcast(sampled_duplicates.select("high")), "high", "left_semi"
        )
        .groupBy(*group_columns)
        .agg(F.expr("count(*) AS size"), F.expr(f"array({varying_exprs}) AS varying"))
        .filter("size > 1")
    )
    return {
        frozenset(row.varying) - {None}
        for row in violations.select("varying").collect()
    }


def _refine_candidates(
    candidates: set[ColumnSet], difference: ColumnSet
) -> set[ColumnSet]:
    """Return the minimal column sets that contain a candidate and intersect ``difference``."""
    hitting_sets = {columns for columns in candidates if columns & difference}
    extended_sets = {
        columns | {i} for columns in candidates - hitting_sets for i in difference
    }
    return hitting_sets | {
        columns
        for columns in extended_sets
        if not any(other <= columns for other in hitting_sets)
    }


def _describe_keys(
    df: DataFrame, names: Sequence[str], keys: Iterable[ColumnSet]
) -> DataFrame:
    key_structs = []
    for key in sorted(map(sorted, keys)):
        columns = [names[i] for i in key]
        has_null_key = any_of(f"{get_field('row', name)} IS NULL" for name in columns)
        key_structs.append(
            named_struct(
                {
                    "key_columns": literal(",".join(columns)),
                    "key_width": str(len(columns)),
                    "has_nulls": f"count_if({has_null_key}) > 0",
                }
            )
        )
    result_type = (
        "ARRAY<STRUCT<key_columns: STRING, key_width: INT, has_nulls: BOOLEAN>>"
    )
    summary = df.agg(
        F.expr(f"CAST(array({', '.join(key_structs)}) AS {result_type}) AS keys")
    )
    return summary.selectExpr("inline(keys)")
