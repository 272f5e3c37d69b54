"""Topologically order the changes of a self-referencing table to satisfy a replica's foreign key constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from restitch.functions.sql import get_field
from restitch.operators.changes import CHANGED_ROW
from restitch.operators.skew import salted_join
from restitch.storage.workspace import materialize, materialize_with_sum

_PENDING = "IF(at_root, 0, 1)"


def order_by_parent(
    changes: DataFrame, id_column: str, parent_column: str
) -> DataFrame:
    """Assign a ``wave`` and ``root_id`` to each insert and delete, identified by ``op`` and ``id``.

    ``wave`` is the row's depth in its chain of ancestors with the same op, and ``root_id`` is that chain's root.
    Apply inserts in ascending wave order and deletes in descending order. Rows in or below a cycle get nulls.

    Uses pointer jumping: each iteration replaces a row's ancestor pointer with that ancestor's own pointer, so the
    iteration count is logarithmic in the depth. Only unresolved rows are rewritten, and the join is salted to avoid
    skew on shared ancestors. If an iteration resolves no rows, the remaining ones are in or below cycles.
    """
    nodes = materialize(
        changes.filter("op <> 'u'").selectExpr(
            "op",
            f"{get_field(CHANGED_ROW, id_column)} AS id",
            f"{get_field(CHANGED_ROW, parent_column)} AS parent",
        ),
        "hierarchy",
    )
    parents = nodes.selectExpr("op", "id AS parent", "true AS has_parent")
    has_predecessor = "has_parent IS NOT NULL AND parent <> id"
    # Rows without a parent use their own id as the join key, since null keys would all land in one partition.
    children = nodes.selectExpr("op", "id", "coalesce(parent, id) AS parent")
    initial_pointers = salted_join(
        children, parents, ["op", "parent"], "id", "left"
    ).selectExpr(
        "op",
        "id",
        f"IF({has_predecessor}, parent, id) AS ancestor",
        f"IF({has_predecessor}, 1L, 0L) AS distance",
        f"NOT ({has_predecessor}) AS at_root",
    )
    pointers, pending_count = materialize_with_sum(
        initial_pointers, "hierarchy", _PENDING
    )
    resolved_pointers = pointers.limit(0)
    while pending_count:
        next_pointers = _jump_pointers(
            pointers.filter("NOT at_root"), resolved_pointers.union(pointers)
        )
        resolved_pointers = resolved_pointers.union(pointers.filter("at_root"))
        pointers, next_pending_count = materialize_with_sum(
            next_pointers, "hierarchy", _PENDING
        )
        if next_pending_count == pending_count:
            break
        pending_count = next_pending_count
    return resolved_pointers.union(pointers).selectExpr(
        "op",
        "id",
        "CAST(IF(at_root, distance, NULL) AS INT) AS wave",
        "IF(at_root, ancestor, NULL) AS root_id",
    )


def _jump_pointers(pending_pointers: DataFrame, all_pointers: DataFrame) -> DataFrame:
    ancestors = all_pointers.selectExpr(
        "op", "id AS ancestor", "struct(ancestor, distance, at_root) AS above"
    )
    return salted_join(
        pending_pointers, ancestors, ["op", "ancestor"], "id"
    ).selectExpr(
        "op",
        "id",
        "above.ancestor",
        "distance + above.distance AS distance",
        "above.at_root",
    )
