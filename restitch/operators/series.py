"""Changes and row versions across a whole series of restores of a table with a primary key.

A *series* holds the rows of all restores, numbered by ``snap``. It is shuffled by key once, instead of once
per pair of consecutive restores. A key has at most one row per restore, so every window partition is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restitch.functions.comparison import RowEquality
from restitch.functions.sql import get_field, quoted, named_struct
from restitch.operators.changes import classify_changes, key_struct_expr
from restitch.plans.spec import TableSpec


def list_restore_numbers(series_df: DataFrame) -> list[int]:
    """Return the restore numbers in a series in ascending order. Triggers a job that reads only ``snap``."""
    return series_df.selectExpr("sort_array(collect_set(snap))").first()[0]


def diff_series(
    series_df: DataFrame, table: TableSpec, restores: Sequence[int]
) -> DataFrame:
    """Return the changes between consecutive ``restores``, with ``key``, ``from_snap`` and ``to_snap``.

    Rows are shuffled as flat columns, with no column duplicated. The structs are built after the window.
    """
    aliases = _column_aliases(table.column_names)
    key_aliases = {name: aliases[name] for name in table.keys}
    key_window = f"OVER (PARTITION BY {', '.join(key_aliases.values())} ORDER BY step)"
    previous_row = named_struct(
        {name: f"lag({alias}) {key_window}" for name, alias in aliases.items()}
    )
    columns = (
        f"{quoted(name)} AS {aliases[name]}"
        for name in _order_strings_last(series_df, table.column_names)
    )
    windowed_df = _select_with_step(series_df, restores, *columns).selectExpr(
        "*",
        f"IF(lag(step) {key_window} = step - 1, {previous_row}, NULL) AS earlier",
        f"lead(step) {key_window} <=> step + 1 AS stays",
    )
    current_row = named_struct(aliases)
    upsert_pair = (
        f"named_struct('to_step', step, 'before', earlier, 'after', {current_row})"
    )
    delete_pair = f"named_struct('to_step', IF(stays, NULL, step + 1), 'before', {current_row}, 'after', NULL)"
    pairs_df = windowed_df.selectExpr(
        *key_aliases.values(), f"inline(array({upsert_pair}, {delete_pair}))"
    ).filter(f"to_step BETWEEN 1 AND {len(restores) - 1}")
    return classify_changes(pairs_df, _build_row_equality(series_df, table)).selectExpr(
        f"{named_struct(key_aliases)} AS key",
        f"{_snap_at_step_expr('to_step - 1', restores)} AS from_snap",
        f"{_snap_at_step_expr('to_step', restores)} AS to_snap",
        "op",
        "before",
        "after",
    )


def compose_changes(changes_df: DataFrame, table: TableSpec) -> DataFrame:
    """Collapse the successive changes of each ``key`` into one net change.

    ``op_path`` lists the ops ordered by ``to_snap``. ``op`` is the net operation from the first ``before`` to the
    last ``after``, and is null if the changes cancel out.

    Changes are grouped by the individual key columns to reuse the partitioning from `diff_series`. Grouping by
    the struct would trigger another shuffle.
    """
    equality = RowEquality(changes_df.select("after.*"), table.json_columns)
    key_aliases = _column_aliases(table.keys)
    return (
        changes_df.groupBy(
            *(
                F.expr(f"{get_field('key', name)} AS {alias}")
                for name, alias in key_aliases.items()
            )
        )
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(to_snap, op))).op, '') AS op_path"
            ),
            F.expr("min_by(before, to_snap) AS before"),
            F.expr("max_by(after, to_snap) AS after"),
        )
        .selectExpr(
            f"{named_struct(key_aliases)} AS key",
            "op_path",
            "before",
            "after",
            f"{equality.op()} AS op",
        )
    )


def build_version_history(
    series_df: DataFrame, table: TableSpec, restores: Sequence[int]
) -> DataFrame:
    """Build an SCD Type 2 history with one ``row`` per run of consecutive restores in which it is unchanged.

    ``valid_from`` is the run's first restore and ``valid_to`` the one after its last. ``ended_by`` indicates whether
    the row was then updated or deleted. The last two are null for a version still current in the final restore.
    """
    key_window = "OVER (PARTITION BY key ORDER BY step)"
    has_changed = _build_row_equality(series_df, table).differs("earlier", "row")
    version_starts_df = (
        _select_with_step(series_df, restores, f"{_row_struct_expr(table)} AS row")
        .selectExpr(f"{key_struct_expr('row', table.keys)} AS key", "row", "step")
        .selectExpr(
            "*",
            f"lag(step) {key_window} AS earlier_step",
            f"lag(row) {key_window} AS earlier",
            "max(step) OVER (PARTITION BY key) AS final_step",
        )
        .filter(f"NOT earlier_step <=> step - 1 OR {has_changed}")
    )
    versions_df = version_starts_df.selectExpr(
        "row",
        "step",
        f"coalesce(lead(earlier_step) {key_window}, final_step) + 1 AS end_step",
        f"lead(step) {key_window} AS next_start",
    )
    return versions_df.selectExpr(
        "row",
        f"{_snap_at_step_expr('step', restores)} AS valid_from",
        f"{_snap_at_step_expr('end_step', restores)} AS valid_to",
        f"CASE WHEN next_start = end_step THEN 'u' WHEN end_step < {len(restores)} THEN 'd' END AS ended_by",
    )


def get_history_updates(
    history_df: DataFrame, restore_df: DataFrame, snap: int, table: TableSpec
) -> DataFrame:
    """Return the versions that a new restore closes or opens in a `build_version_history` result."""
    open_versions_df = history_df.filter("valid_to IS NULL").selectExpr(
        "row AS before", "valid_from"
    )
    incoming_df = restore_df.selectExpr(f"{_row_struct_expr(table)} AS after")
    join_condition = " AND ".join(
        f"{get_field('before', name)} = {get_field('after', name)}"
        for name in table.keys
    )
    pairs_df = open_versions_df.join(
        incoming_df, F.expr(join_condition), "full_outer"
    ).selectExpr("*", f"{_build_row_equality(restore_df, table).op()} AS op")
    closed = f"named_struct('row', before, 'valid_from', valid_from, 'valid_to', {snap:d}, 'ended_by', op)"
    opened = f"named_struct('row', after, 'valid_from', {snap:d}, 'valid_to', NULL, 'ended_by', NULL)"
    return (
        pairs_df.filter("op IS NOT NULL")
        .selectExpr(f"inline(array({closed}, {opened}))")
        .filter("row IS NOT NULL")
    )


def _select_with_step(
    series_df: DataFrame, restores: Sequence[int], *columns: str
) -> DataFrame:
    """Filter to ``restores`` and select ``step``, the zero-based index of each row's restore, and ``columns``."""
    step_expr = f"CAST(array_position({_restore_array_expr(restores)}, snap) - 1 AS INT) AS step"
    return series_df.filter(F.col("snap").isin(list(restores))).selectExpr(
        step_expr, *columns
    )


def _column_aliases(names: Sequence[str]) -> dict[str, str]:
    """Map each column to a positional alias, since a table may have its own ``step`` or ``op`` column."""
    return {name: f"c{index}" for index, name in enumerate(names)}


def _order_strings_last(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Order string columns last for better compression: Spark stores string contents at the end of a row."""
    string_columns = {name for name, dtype in df.dtypes if dtype == "string"}
    return sorted(names, key=lambda name: name in string_columns)


def _snap_at_step_expr(step: str, restores: Sequence[int]) -> str:
    return f"get({_restore_array_expr(restores)}, {step})"


def _restore_array_expr(restores: Sequence[int]) -> str:
    return f"CAST(array({', '.join(f'{snap:d}' for snap in restores)}) AS ARRAY<INT>)"


def _row_struct_expr(table: TableSpec) -> str:
    return f"struct({', '.join(map(quoted, table.column_names))})"


def _build_row_equality(df: DataFrame, table: TableSpec) -> RowEquality:
    return RowEquality(
        df.selectExpr(*map(quoted, table.column_names)), table.json_columns
    )
