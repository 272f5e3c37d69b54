"""Compute the changes between two snapshots of a table.

Every diff takes ``old`` and ``new`` with the same columns and returns ``op``, ``before`` and ``after``.
Values are compared as defined in `restitch.functions.comparison`. A key that contains a null never matches.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restitch.functions.comparison import RowEquality
from restitch.functions.sql import any_of, get_field, quoted, named_struct
from restitch.operators.changes import (
    as_changes,
    classify_changes,
    to_one_sided_changes,
)
from restitch.operators.skew import repeat_rows
from restitch.plans.spec import TableSpec
from restitch.storage.workspace import materialize

# At this fraction, a key with 10,000 rows is almost certain to be sampled at least twice.
_HOT_KEY_SAMPLE_FRACTION = 0.001


def diff_table(
    old: DataFrame, new: DataFrame, table: TableSpec, null_safe_keys: bool = False
) -> DataFrame:
    """Diff a table, choosing the strategy based on the kind of key it has, if any."""
    if not table.keys:
        return diff_as_multisets(old, new, table.json_columns)
    if table.key_is_primary:
        return diff_by_primary_key(old, new, table.keys, table.json_columns)
    if not table.value_names:
        return diff_keys_only(old, new, table.json_columns, null_safe_keys)
    return diff_by_unique_key(old, new, table.keys, table.json_columns, null_safe_keys)


def diff_by_primary_key(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    json_columns: Collection[str] = (),
) -> DataFrame:
    """Diff by a unique, non-null key.

    Uses a single full outer join, so each side is read once, with no shuffle if both are bucketed by the
    key. Hashing the full key distributes rows evenly even if its first column is skewed.
    """
    pairs = join_on_key(old, new, keys, "full_outer", json_columns)
    return classify_changes(pairs, RowEquality(new, json_columns))


def diff_by_unique_key(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    json_columns: Collection[str] = (),
    null_safe_keys: bool = False,
) -> DataFrame:
    """Diff by a nullable key that may have duplicates in a corrupted restore.

    Rows with a null key are deleted and reinserted, or compared as multisets with ``null_safe_keys``.
    Either way they are excluded from the join, where they would all land in one partition. The key columns
    are scanned eagerly for duplicates; if there are any, every differing pair of rows is an update.
    """
    has_null_key = _any_null_expr(keys)
    old_keyed = old.filter(f"NOT {has_null_key}")
    new_keyed = new.filter(f"NOT {has_null_key}")
    diff_fn = (
        _diff_duplicate_keys
        if has_duplicate_keys(old, new, keys, json_columns)
        else diff_by_primary_key
    )
    changes = diff_fn(old_keyed, new_keyed, keys, json_columns)
    if null_safe_keys:
        return changes.union(
            diff_as_multisets(
                old.filter(has_null_key), new.filter(has_null_key), json_columns
            )
        )
    return changes.union(as_changes(old.filter(has_null_key), "d")).union(
        as_changes(new.filter(has_null_key), "c")
    )


def diff_as_multisets(
    old: DataFrame, new: DataFrame, json_columns: Collection[str] = ()
) -> DataFrame:
    """Diff without a key, emitting one insert or delete for each extra copy of a row."""
    count_mismatches = count_copies(old, new, json_columns).filter(
        "old_copies <> new_copies"
    )
    return _expand_copies(
        count_mismatches.selectExpr(
            "*",
            "IF(new_copies > old_copies, 'c', 'd') AS op",
            "abs(new_copies - old_copies) AS copies",
        )
    )


def diff_as_sets(
    old: DataFrame, new: DataFrame, json_columns: Collection[str] = ()
) -> DataFrame:
    """Diff a link table, emitting one insert or delete for each distinct row found on only one side."""
    unmatched = count_copies(old, new, json_columns).filter(
        "old_copies = 0 OR new_copies = 0"
    )
    return to_one_sided_changes(
        unmatched.selectExpr("row", "IF(old_copies = 0, 'c', 'd') AS op")
    )


def diff_keys_only(
    old: DataFrame,
    new: DataFrame,
    json_columns: Collection[str] = (),
    null_safe_keys: bool = False,
) -> DataFrame:
    """Diff a key-only table like `diff_by_unique_key`. Updates cannot occur, so an aggregation replaces the join."""
    has_null_key = any_of(f"{get_field('row', name)} IS NULL" for name in new.columns)

    def build_unmatched_expr(op: str, count_col: str, other_count_col: str) -> str:
        null_key_count = (
            f"{count_col} - {other_count_col}" if null_safe_keys else count_col
        )
        return f"named_struct('op', '{op}', 'copies', IF({has_null_key}, {null_key_count}, IF({other_count_col} = 0, {count_col}, 0)))"

    op_structs = f"{build_unmatched_expr('c', 'new_copies', 'old_copies')}, {build_unmatched_expr('d', 'old_copies', 'new_copies')}"
    row_counts = count_copies(old, new, json_columns)
    return _expand_copies(
        row_counts.selectExpr("*", f"inline(array({op_structs}))").filter("copies > 0")
    )


def inserts(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the inserts, reading only the key columns of ``old``."""
    return as_changes(_anti_join(new, old, keys), "c")


def deletes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the deletes, reading only the key columns of ``new``."""
    return as_changes(_anti_join(old, new, keys), "d")


def updates(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    json_columns: Collection[str] = (),
) -> DataFrame:
    """Return the updates, matching on a key that may have nulls or duplicates."""
    equality = RowEquality(new, json_columns)
    if not has_duplicate_keys(old, new, keys, json_columns):
        return classify_changes(
            join_on_key(old, new, keys, "inner", json_columns), equality
        )
    versions = count_keyed_versions(old, new, keys, json_columns)
    return _expand_pairs(join_versions(versions, equality, keys, "inner"), equality)


def find_changed_pairs(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    json_columns: Collection[str] = (),
) -> DataFrame:
    """Return ``before`` and ``after`` for matched rows that differ in ``columns``. An empty list returns no rows."""
    change_condition = RowEquality(new, json_columns).differs(columns=columns)
    return join_on_key(old, new, keys, "inner", json_columns).filter(change_condition)


def join_on_key(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    how: str,
    json_columns: Collection[str] = (),
) -> DataFrame:
    """Join ``old`` and ``new`` on their key and return the structs ``before`` and ``after``."""
    _require_same_columns(old, new)
    join_keys = _join_key_exprs(RowEquality(new, json_columns), keys)
    before_df = old.selectExpr(*join_keys.values(), "struct(*) AS before")
    after_df = new.selectExpr(*join_keys.values(), "struct(*) AS after")
    return before_df.join(after_df, list(join_keys), how).select("before", "after")


def has_duplicate_keys(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    json_columns: Collection[str] = (),
) -> bool:
    """Check either side for duplicate keys, ignoring keys with nulls. Runs a job over the key columns only."""
    keys_df = _keys_by_side(old, new, keys, json_columns)
    return _has_duplicate_rows(keys_df.filter(f"NOT {_any_null_expr(keys_df.columns)}"))


def has_hot_key(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    json_columns: Collection[str] = (),
) -> bool:
    """Estimate whether any key, including null, has enough rows to cause a straggler task in `diff_by_primary_key`.

    Scans the key columns and shuffles only a sample, so it may be used to choose a plan but must not affect results.
    """
    return _has_duplicate_rows(
        _keys_by_side(old, new, keys, json_columns).sample(
            _HOT_KEY_SAMPLE_FRACTION, seed=0
        )
    )


def count_copies(
    old: DataFrame, new: DataFrame, json_columns: Collection[str] = ()
) -> DataFrame:
    """Return each distinct ``row`` with ``old_copies``, ``new_copies`` and a ``row_hash`` for partitioning.

    Counts are aggregated map-side, so even a heavily duplicated row is shuffled only once per task. If equal
    rows have different representations, ``row`` uses the one from the side with more copies.
    """
    _require_same_columns(old, new)
    equality = RowEquality(new, json_columns)
    aliases = {name: f"c{i}" for i, name in enumerate(new.columns)}
    normalized_cols = [name for name in aliases if not equality.is_plain(name)]

    select_exprs = [
        f"{equality.comparable(name, quoted(name))} AS {alias}"
        for name, alias in aliases.items()
    ]
    agg_exprs = ["count_if(NOT is_new) AS old_copies", "count_if(is_new) AS new_copies"]
    row_fields = dict(aliases)
    if normalized_cols:
        select_exprs.append(
            f"{named_struct({name: quoted(name) for name in normalized_cols})} AS stored"
        )
        agg_exprs.append("first(stored) FILTER (WHERE NOT is_new) AS old_stored")
        agg_exprs.append("first(stored) FILTER (WHERE is_new) AS new_stored")
        row_fields |= {
            name: get_field("IF(new_copies > old_copies, new_stored, old_stored)", name)
            for name in normalized_cols
        }

    combined = old.selectExpr(*select_exprs, "false AS is_new").union(
        new.selectExpr(*select_exprs, "true AS is_new")
    )
    return (
        combined.groupBy(*aliases.values())
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            f"{named_struct(row_fields)} AS row",
            "old_copies",
            "new_copies",
            f"hash({', '.join(aliases.values())}) AS row_hash",
        )
    )


def count_keyed_versions(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    json_columns: Collection[str] = (),
) -> DataFrame:
    """Run `count_copies` on rows with no nulls in their key. The result is reused, so it is materialized eagerly."""
    keyed_dfs = (df.filter(f"NOT {_any_null_expr(keys)}") for df in (old, new))
    return materialize(count_copies(*keyed_dfs, json_columns), "row-versions")


def join_versions(
    versions: DataFrame, equality: RowEquality, keys: Sequence[str], how: str
) -> DataFrame:
    """Join the old and new rows from `count_keyed_versions` by key. ``copies`` is each pair's multiplicity."""
    join_keys = _join_key_exprs(equality, keys, row="row")
    before_df = versions.filter("old_copies > 0").selectExpr(
        *join_keys.values(), "row AS before", "old_copies", "row_hash AS old_hash"
    )
    after_df = versions.filter("new_copies > 0").selectExpr(
        *join_keys.values(), "row AS after", "new_copies", "row_hash AS new_hash"
    )
    return before_df.join(after_df, list(join_keys), how).selectExpr(
        "before",
        "after",
        "coalesce(old_copies, 1) * coalesce(new_copies, 1) AS copies",
        "hash(old_hash, new_hash) AS row_hash",
    )


def _diff_duplicate_keys(
    old: DataFrame, new: DataFrame, keys: Sequence[str], json_columns: Collection[str]
) -> DataFrame:
    """Diff by a non-unique key, deduplicating rows before the join so the work is bounded by the output size.

    Uses a left and a right join because adaptive query execution cannot split skewed partitions in a full outer join.
    """
    equality = RowEquality(new, json_columns)
    versions = count_keyed_versions(old, new, keys, json_columns)
    pairs = join_versions(versions, equality, keys, "left").union(
        join_versions(versions, equality, keys, "right").filter("before IS NULL")
    )
    return _expand_pairs(pairs, equality)


def _keys_by_side(
    old: DataFrame, new: DataFrame, keys: Sequence[str], json_columns: Collection[str]
) -> DataFrame:
    key_exprs = _join_key_exprs(RowEquality(new, json_columns), keys).values()
    return old.selectExpr(*key_exprs, "0 AS side").union(
        new.selectExpr(*key_exprs, "1 AS side")
    )


def _has_duplicate_rows(df: DataFrame) -> bool:
    return not df.groupBy(*df.columns).count().filter("count > 1").isEmpty()


def _anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key is not in ``right``, preserving column order."""
    key_cols = [quoted(name) for name in keys]
    return left.join(right.select(*key_cols), list(keys), "left_anti").selectExpr(
        *map(quoted, left.columns)
    )


def _expand_pairs(pairs: DataFrame, equality: RowEquality) -> DataFrame:
    return repeat_rows(classify_changes(pairs, equality), "copies", "row_hash").select(
        "op", "before", "after"
    )


def _expand_copies(row_counts: DataFrame) -> DataFrame:
    return to_one_sided_changes(repeat_rows(row_counts, "copies", "row_hash"))


def _any_null_expr(keys: Sequence[str]) -> str:
    return any_of(f"{quoted(name)} IS NULL" for name in keys)


def _join_key_exprs(
    equality: RowEquality, keys: Sequence[str], row: str | None = None
) -> dict[str, str]:
    """Map a positional alias for each join key column to the select expression that defines it."""
    if not keys:
        raise ValueError("rows cannot be matched without key columns")
    key_exprs = (
        equality.comparable(name, get_field(row, name) if row else quoted(name))
        for name in keys
    )
    return {f"key{i}": f"{expr} AS key{i}" for i, expr in enumerate(key_exprs)}


def _require_same_columns(old: DataFrame, new: DataFrame) -> None:
    if old.columns != new.columns:
        raise ValueError(
            f"the sides have different columns: {old.columns} and {new.columns}"
        )
