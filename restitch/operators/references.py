"""Foreign key resolution across exported row images: dangling references and dependency ordering of changes.

Child and parent rows are never joined directly. Both sides are reduced to a *target*, a hash of the referenced table,
its columns and their values, so a row with millions of references costs no more than any other.

Foreign keys, changes and dependency edges grow with the database, but their files are small enough that Spark would
broadcast millions of rows. Joins between them therefore use a sort-merge hint.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from restitch.functions import json_text
from restitch.operators.images import with_members
from restitch.operators.skew import TableLookup, with_group_aggregates
from restitch.plans.spec import TABLE_ID
from restitch.storage.workspace import (
    materialize_with_sum,
    new_scratch_path,
    write_table,
)

_CHANGE_KEY = ["before_id", "after_id"]

# Edges are fixed-width, and this many take under 2 MB. Up to this limit, a pass may broadcast to save two shuffles.
MAX_BROADCAST_EDGES = 10_000


def get_valid_foreign_keys(
    foreign_keys_df: DataFrame, live_columns_df: DataFrame
) -> DataFrame:
    """Return the valid foreign keys with their resolved ``names`` and ``ref_names``.

    A key is valid if its two column lists are non-empty, equal in length and contain only live columns.
    """
    for prefix in ("", "ref_"):
        columns_df = live_columns_df.toDF(
            *(prefix + name for name in TABLE_ID), "columns"
        )
        names = f"transform({prefix}attnums, n -> get(filter(columns, c -> c.attnum = n), 0).name) AS {prefix}names"
        joined_df = foreign_keys_df.join(
            columns_df.hint("merge"), [prefix + name for name in TABLE_ID]
        )
        foreign_keys_df = joined_df.selectExpr("* EXCEPT (columns)", names)
    return foreign_keys_df.filter(
        "size(names) = size(ref_names) AND size(names) > 0"
    ).filter("forall(names || ref_names, name -> name IS NOT NULL)")


def extract_reference_targets(
    images_df: DataFrame, valid_keys_df: DataFrame
) -> DataFrame:
    """Return the ``target`` each image references per ``constraint_id``, and the targets it provides with a null id.

    Values are compared as parsed JSON. An image produces no row for a key if it is not a JSON object or is missing
    one of the key's values.
    """
    ref_key = "to_json(struct(ref_schema_name, ref_table_name, ref_names))"
    child_df = valid_keys_df.selectExpr(
        *TABLE_ID, f"struct(constraint_id, {ref_key} AS place, names) AS role"
    )
    parent_df = valid_keys_df.selectExpr(
        "ref_schema_name",
        "ref_table_name",
        f"struct(NULL AS constraint_id, {ref_key} AS place, ref_names AS names)",
    )
    roles_df = (
        child_df.union(parent_df)
        .groupBy(*TABLE_ID)
        .agg(F.collect_set("role").alias("roles"))
    )
    parsed_df = with_members(
        TableLookup(roles_df).join(images_df), json_text.parse_normalised("image")
    )
    complete_roles = f"filter(roles, r -> forall(r.names, name -> {json_text.is_present('members[name]')}))"
    digest = "unhex(sha2(r.place || to_json(transform(r.names, name -> members[name])), 256))"
    targets = f"transform({complete_roles}, r -> named_struct('constraint_id', r.constraint_id, 'target', {digest}))"
    return parsed_df.selectExpr("image_id", *TABLE_ID, "snap", f"inline({targets})")


def find_dangling_references(
    targets_df: DataFrame, old_snap: int, new_snap: int
) -> DataFrame:
    """Return references with no parent in the new snapshot, with a ``reason``: ``parent_gone`` or ``never_seen``.

    Only references from new images are checked. ``targets_df`` is read twice, so it should be materialized.
    """
    is_new = f"snap = {new_snap:d}"
    unmatched_df = with_group_aggregates(
        targets_df.filter(f"{is_new} OR snap = {old_snap:d} AND constraint_id IS NULL"),
        "target",
        "image_id",
        having="NOT is_held",
        is_held=F.expr(f"bool_or(constraint_id IS NULL AND {is_new})"),
        was_held=F.expr(f"bool_or(NOT {is_new})"),
    )
    return unmatched_df.filter("constraint_id IS NOT NULL").selectExpr(
        "constraint_id",
        "image_id",
        *TABLE_ID,
        "IF(was_held, 'parent_gone', 'never_seen') AS reason",
    )


def order_by_references(changes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Add ``wave``, the topological apply order, to the stored output of `restitch.operators.image_diff.diff_images`.

    An insert or update depends on the inserts of the rows it references. A delete depends on the deletes and updates
    of the rows that referenced it. Each pass assigns a wave to the unblocked changes and rewrites only the remaining
    edges. Changes that are in a cycle, or depend on one, stay blocked and get a null wave.
    """
    df = changes_df.selectExpr(
        *_CHANGE_KEY,
        "op",
        "stack(2, false, before_id, true, after_id) AS (is_new, image_id)",
    )
    is_dependent = "is_new = (constraint_id IS NOT NULL)"
    is_blocker = "is_new = (constraint_id IS NULL)"
    edges_df = (
        df.join(targets_df.hint("merge"), "image_id")
        .filter("constraint_id IS NOT NULL OR op <> 'u'")
        .groupBy(
            F.struct(*_CHANGE_KEY).alias("change"),
            F.struct("target", "is_new").alias("knot"),
        )
        .agg(
            F.expr(f"bool_or({is_dependent}) AS waits"),
            F.expr(f"bool_or({is_blocker}) AS blocks"),
        )
    )
    edges_df, num_edges = materialize_with_sum(edges_df, "ties", "1")
    waves_path = new_scratch_path(changes_df.sparkSession, "waves")
    for wave in count():
        metrics = Observation()
        marked_df = _mark_blocked_edges(edges_df, num_edges).observe(
            metrics, F.count_if("is_held_up").alias("held_up")
        )
        edges_df = (
            write_table(marked_df, f"{waves_path}/wave={wave}")
            .filter("is_held_up")
            .drop("is_held_up")
        )
        if metrics.get["held_up"] in (0, num_edges):
            break
        num_edges = metrics.get["held_up"]

    waves_df = changes_df.sparkSession.read.schema(
        f"{marked_df.schema.toDDL()}, wave INT"
    ).parquet(waves_path)
    last_wave_df = waves_df.groupBy("change").agg(
        F.expr("max(struct(wave, is_held_up)) AS last")
    )
    return changes_df.join(
        last_wave_df.hint("merge"), F.struct(*_CHANGE_KEY) == F.col("change"), "left"
    ).selectExpr(
        *changes_df.columns, "IF(last.is_held_up, NULL, coalesce(last.wave, 0)) AS wave"
    )


def _mark_blocked_edges(edges_df: DataFrame, num_edges: int) -> DataFrame:
    """Flag all edges of changes blocked by another change. A change has few edges, so its window is small."""
    is_small = num_edges <= MAX_BROADCAST_EDGES
    counts_df = with_group_aggregates(
        edges_df, "knot", "change", few_rows=is_small, blockers=F.count_if("blocks")
    )
    is_blocked = (
        "bool_or(waits AND blockers > CAST(blocks AS INT)) OVER (PARTITION BY change)"
    )
    return counts_df.selectExpr(
        "change", "knot", "waits", "blocks", f"{is_blocked} AS is_held_up"
    )
