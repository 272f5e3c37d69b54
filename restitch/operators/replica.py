"""Apply changes to a table replica, roll them back, and reconcile them with the live feed.

A keyed replica consists of *versions*: a ``key``, its ``row`` (null once deleted), the ``op`` that wrote it,
and that change's ``origin``, ``ts_ms`` and ``seq_no``. The latest version of a key wins, so changes may
arrive out of order or more than once. Deleted keys are kept as tombstones, so that a late event cannot
recreate them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restitch.functions.comparison import RowEquality
from restitch.functions.sql import get_field, literal, quoted, named_struct
from restitch.operators.changes import CHANGED_ROW, key_struct_expr
from restitch.plans.spec import TableSpec

# A restored row has no timestamp and sorts as oldest. On equal timestamps a backfill takes precedence over the
# live feed, because it reflects all changes up to that time.
RECENCY = (
    "named_struct('ts_ms', ts_ms, 'is_backfill', origin = 'backfill', 'seq_no', seq_no)"
)

_NULL_BIGINT = "CAST(NULL AS BIGINT)"


def restore_to_versions(restore_df: DataFrame, table: TableSpec) -> DataFrame:
    """Convert the rows of a restore to the initial versions of a replica."""
    rows_df = restore_df.selectExpr(
        f"struct({', '.join(map(quoted, table.column_names))}) AS row"
    )
    return rows_df.selectExpr(
        f"{key_struct_expr('row', table.keys)} AS key",
        "row",
        "CAST(NULL AS STRING) AS op",
        "'restore' AS origin",
        f"{_NULL_BIGINT} AS ts_ms",
        f"{_NULL_BIGINT} AS seq_no",
    )


def changes_to_versions(
    changes_df: DataFrame, table: TableSpec, ts_ms: int
) -> DataFrame:
    """Convert backfill changes to versions with the backfill's timestamp."""
    return with_key(changes_df, table).selectExpr(
        "key",
        "after AS row",
        "op",
        "'backfill' AS origin",
        f"{ts_ms:d}L AS ts_ms",
        f"{_NULL_BIGINT} AS seq_no",
    )


def events_to_versions(events_df: DataFrame, origin: str = "live") -> DataFrame:
    """Convert events from `restitch.operators.feed.decode_valid_events` to versions."""
    return events_df.selectExpr(
        "key",
        "IF(op = 'd', NULL, row) AS row",
        "op",
        f"{literal(origin)} AS origin",
        "ts_ms",
        "seq_no",
    )


def with_key(changes_df: DataFrame, table: TableSpec) -> DataFrame:
    """Add ``key``, a struct of the changed row's key columns."""
    return changes_df.selectExpr(
        f"{key_struct_expr(CHANGED_ROW, table.keys)} AS key", "*"
    )


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest version of each key. Partial aggregation reduces hot keys before the shuffle."""
    latest = F.expr(
        f"max_by(struct(row, op, origin, ts_ms, seq_no), {RECENCY}) AS latest"
    )
    return versions_df.groupBy("key").agg(latest).select("key", "latest.*")


def filter_newer_versions(incoming_df: DataFrame, replica_df: DataFrame) -> DataFrame:
    """Return the incoming versions that would change the replica, without reading the replica's row values."""
    stored_df = replica_df.selectExpr("key", f"{RECENCY} AS stored_recency")
    return (
        get_latest_versions(incoming_df)
        .join(stored_df, "key", "left")
        .filter(f"stored_recency IS NULL OR {RECENCY} > stored_recency")
        .drop("stored_recency")
    )


def plan_rollback(
    changes_df: DataFrame, replica_df: DataFrame, table: TableSpec
) -> DataFrame:
    """Add ``key``, ``undo_op`` and ``outcome`` to the changes of a backfill being rolled back.

    The outcome is ``undone`` if the replica still matches the change's ``after`` state, ``already_undone`` if it
    matches the ``before`` state, and ``conflict`` otherwise. ``current`` is the replica's version.
    """
    equality = RowEquality(changes_df.select("after.*"), table.json_columns)
    current_df = replica_df.selectExpr(
        "key", "struct(row, op, origin, ts_ms, seq_no) AS current"
    )
    return (
        with_key(changes_df, table)
        .join(current_df, "key", "left")
        .selectExpr(
            "*",
            "CASE op WHEN 'c' THEN 'd' WHEN 'd' THEN 'c' ELSE 'u' END AS undo_op",
            f"""CASE WHEN {equality.same_state("current.row", "after")} THEN 'undone'
                     WHEN {equality.same_state("current.row", "before")} THEN 'already_undone'
                     ELSE 'conflict' END AS outcome""",
        )
    )


def build_rollback_versions(plan_df: DataFrame) -> DataFrame:
    """Build the versions that apply a `plan_rollback` result. They keep the stored timestamps, so later events win."""
    return plan_df.filter("outcome = 'undone'").selectExpr(
        "key",
        "before AS row",
        "undo_op AS op",
        "'rollback' AS origin",
        "current.ts_ms",
        "current.seq_no",
    )


def find_undelivered_changes(
    changes_df: DataFrame, events_df: DataFrame, table: TableSpec
) -> DataFrame:
    """Return the changes whose ``after`` state does not match the key's latest live event.

    Adds ``key``, ``last_seq_no`` and a ``reason``: ``no_event`` if the key has no event, otherwise ``stale``.
    """
    equality = RowEquality(changes_df.select("after.*"), table.json_columns)
    delivered_df = get_latest_versions(events_to_versions(events_df)).selectExpr(
        "key", "row AS delivered", "seq_no AS last_seq_no"
    )
    return (
        with_key(changes_df, table)
        .join(delivered_df, "key", "left")
        .filter(
            f"last_seq_no IS NULL OR NOT {equality.same_state('delivered', 'after')}"
        )
        .selectExpr(
            "* EXCEPT (delivered)",
            "IF(last_seq_no IS NULL, 'no_event', 'stale') AS reason",
        )
    )


def build_keyless_replica(df: DataFrame, table: TableSpec) -> DataFrame:
    """Build the replica of a keyless table: each distinct ``row``, its count in ``copies`` and ``net_change`` 0."""
    row_expr = f"struct({', '.join(map(quoted, table.column_names))})"
    return _sum_copies(
        df.selectExpr(f"{row_expr} AS row", "1L AS copies", "0L AS net_change"), table
    )


def apply_keyless_changes(
    replica_df: DataFrame, df: DataFrame, table: TableSpec
) -> DataFrame:
    """Apply the changes in ``df`` to a `build_keyless_replica` result and return the affected rows.

    Each insert increments ``copies`` and each delete decrements it. Deletes of missing copies have no effect, and
    a row's counters reset once it has no copies left.
    """
    delta = "IF(op = 'd', -1L, 1L)"
    row_identity = row_identity_expr(replica_df, table)
    deltas_df = _sum_copies(
        df.selectExpr(
            f"{CHANGED_ROW} AS row", f"{delta} AS copies", "0L AS net_change"
        ),
        table,
    )
    stored_df = replica_df.selectExpr(f"{row_identity} AS same", "struct(*) AS stored")
    return (
        deltas_df.selectExpr(f"{row_identity} AS same", "row", "copies AS added")
        .join(stored_df, "same", "left")
        .selectExpr(
            "coalesce(stored.row, row) AS row",
            "greatest(coalesce(stored.copies, 0) + added, 0) AS copies",
            "IF(coalesce(stored.copies, 0) + added > 0, coalesce(stored.net_change, 0) + added, 0) AS net_change",
        )
    )


def row_identity_expr(replica_df: DataFrame, table: TableSpec) -> str:
    """Build the join and grouping key that identifies equal rows of a `build_keyless_replica` result."""
    equality = RowEquality(replica_df.select("row.*"), table.json_columns)
    if all(map(equality.is_plain, equality.columns)):
        return "row"
    return named_struct(
        {
            name: equality.comparable(name, get_field("row", name))
            for name in equality.columns
        }
    )


def _sum_copies(df: DataFrame, table: TableSpec) -> DataFrame:
    totals = [F.expr("sum(copies) AS copies"), F.expr("sum(net_change) AS net_change")]
    if (row_identity := row_identity_expr(df, table)) == "row":
        return df.groupBy("row").agg(*totals)
    return (
        df.groupBy(F.expr(f"{row_identity} AS same"))
        .agg(F.expr("first(row) AS row"), *totals)
        .drop("same")
    )
