"""Diff any number of tables at once using their exported row images.

Each image is parsed once and reduced to SHA-256 digests of its key and its live columns. Numbers are compared
by exact value and field order is ignored. The digests include the table name, so all tables share the same
few shuffles of narrow rows, and even the largest table is distributed evenly across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restitch.functions import json_text
from restitch.operators.images import project_images, with_members
from restitch.operators.skew import (
    TableLookup,
    explode_salts,
    salt,
    collect_salts,
    with_position,
)
from restitch.plans.spec import TABLE_ID
from restitch.storage.workspace import materialize, materialize_with_sum

# Duplicate images are ranked in blocks of 2^16 export lines to limit the number of rows each task sorts.
_BLOCK_BITS = 16

_DIGEST_BYTES = 32

# Key column names are embedded in the query plan. Skip image projection if a catalog has more distinct names than this.
_MOST_KEY_NAMES = 10_000


def digest_images(
    images: DataFrame, table_plans: DataFrame, keys_only: bool = False
) -> DataFrame:
    """Compute key and row digests for the images of the tables in ``table_plans``.

    The result contains ``image_id``, ``snap``, the table identifier, ``is_object``, ``has_key``, ``key_digest``
    (null if there is no key or a key column is null), ``row_digest`` and ``problem`` (the validation error, if any).

    With ``keys_only``, the last two columns are dropped and ``key_digest`` identifies a key only within its table:
    keys shorter than a digest are stored unhashed because, unlike digests, they compress. If joining to the plans
    requires shuffling the images, fields that are not part of any table's key are pruned first.
    """
    plans = table_plans.selectExpr(
        *TABLE_ID, "columns.name AS column_names", "key.name AS key_names"
    )
    lookup = TableLookup(plans)
    document_expr = json_text.parse_normalised("image")
    if (
        keys_only
        and lookup.shuffles_images
        and (key_names := lookup.distinct_items("key_names", _MOST_KEY_NAMES))
    ):
        images = project_images(images, document_expr, key_names)
        document_expr = f"coalesce(excerpt, {document_expr})"
    parsed = with_members(lookup.join(images), document_expr)
    missing_columns = "array_except(column_names, map_keys(members))"
    has_non_null_key = f"size(key_names) > 0 AND forall(key_names, name -> {json_text.is_present('members[name]')})"
    key_digest = _text_or_digest("key_names") if keys_only else _digest("key_names")
    digests = parsed.selectExpr(
        "image_id",
        *TABLE_ID,
        "snap",
        "members IS NOT NULL AS is_object",
        "size(key_names) > 0 AS has_key",
        f"IF({has_non_null_key}, {key_digest}, NULL) AS key_digest",
        f"{_digest('column_names')} AS row_digest",
        f"""CASE WHEN members IS NULL THEN 'is no JSON object'
                 WHEN size({missing_columns}) > 0 THEN concat('lacks the columns ', array_join({missing_columns}, ', '))
            END AS problem""",
    )
    return digests.drop("row_digest", "problem") if keys_only else digests


def _digest(names: str) -> str:
    struct_expr = (
        f"struct(schema_name, table_name, transform({names}, name -> members[name]))"
    )
    return f"unhex(sha2(to_json({struct_expr}), 256))"


def _text_or_digest(names: str) -> str:
    json_expr = f"to_json(transform({names}, name -> members[name]))"
    return f"IF(octet_length({json_expr}) < {_DIGEST_BYTES}, CAST({json_expr} AS BINARY), {_digest(names)})"


def find_failed_tables(digests: DataFrame) -> DataFrame:
    """Return the tables with invalid images, each with a ``reason`` that identifies its first invalid image."""
    return (
        digests.filter("problem IS NOT NULL")
        .groupBy(*TABLE_ID)
        .agg(
            F.expr("count(*) AS unusable"),
            F.expr("min(struct(image_id, problem)) AS first"),
        )
        .selectExpr(
            *TABLE_ID,
            "format_string('image %d %s (unusable images: %d)', first.image_id, first.problem, unusable) AS reason",
        )
    )


def diff_images(digests: DataFrame, old_snap: int, new_snap: int) -> DataFrame:
    """Return each table's changes as ``op``, ``before_id`` and ``after_id``, excluding failed tables.

    Images are grouped once by key, or by content for keyless tables. This resolves every group with at most one
    image per snapshot, and every keyless group with equal counts in both. Only the remaining groups need a second pass.
    ``digests`` is read more than once, so it should be materialized.
    """
    tagged = digests.filter(f"snap IN ({old_snap:d}, {new_snap:d})").selectExpr(
        "*", f"snap = {new_snap:d} AS is_new"
    )
    # An image with a null key column never matches another image, so it gets its own group.
    group_key = "IF(has_key, coalesce(key_digest, CAST(CAST(image_id AS STRING) AS BINARY)), row_digest) AS identity"
    valid = tagged.filter("problem IS NULL").select(
        "*", F.expr(group_key), salt("image_id")
    )
    groups, num_ambiguous = materialize_with_sum(
        _find_changed_groups(valid), "image-groups", "CAST(is_contested AS INT)"
    )

    op_expr = "CASE WHEN before_id IS NULL THEN 'c' WHEN after_id IS NULL THEN 'd' ELSE 'u' END AS op"
    changes = groups.filter("NOT is_contested").selectExpr(
        *TABLE_ID, op_expr, "before_id", "after_id"
    )
    if num_ambiguous:
        ambiguous_keys = explode_salts(
            groups.filter("is_contested").select("identity", "_salts")
        )
        images = materialize(
            valid.join(ambiguous_keys, ["identity", "_salt"], "left_semi"),
            "contested-images",
        )
        changes = changes.union(_diff_keyed_images(images.filter("has_key")))
        changes = changes.union(
            _to_one_sided_changes(_diff_keyless_images(images.filter("NOT has_key")))
        )
    # A struct join key gives the join its own shuffles, which lets AQE split a large table's skewed partition.
    failed_tables = find_failed_tables(tagged).select(
        F.struct(*TABLE_ID).alias("failed")
    )
    return changes.join(
        failed_tables, F.struct(*TABLE_ID) == F.col("failed"), "left_anti"
    )


def _find_changed_groups(images: DataFrame) -> DataFrame:
    """Return groups that differ between snapshots. ``is_contested`` flags those with multiple images in a snapshot."""
    return (
        images.groupBy("identity", *TABLE_ID)
        .agg(
            F.expr(
                "count_if(is_new) <> count_if(NOT is_new) OR min(row_digest) <> max(row_digest) AS differs"
            ),
            F.expr(
                "greatest(count_if(is_new), count_if(NOT is_new)) > 1 AS is_contested"
            ),
            F.expr("max(IF(is_new, NULL, image_id)) AS before_id"),
            F.expr("max(IF(is_new, image_id, NULL)) AS after_id"),
            collect_salts(),
        )
        .filter("differs")
    )


def _diff_keyed_images(images: DataFrame) -> DataFrame:
    """Diff the distinct row versions of each key, then join the changed versions back to their images.

    Deduplicating first avoids comparing identical images with the same key, however many there are. Full outer
    joins are avoided so that adaptive query execution (AQE) can split skewed keys.
    """
    old_images = images.filter("NOT is_new")
    new_images = images.filter("is_new")
    old_versions = old_images.selectExpr(
        "key_digest", "row_digest AS old_version"
    ).distinct()
    new_versions = new_images.selectExpr(
        "key_digest", "row_digest AS new_version"
    ).distinct()
    changed_versions = (
        old_versions.join(new_versions, "key_digest", "left").filter(
            "NOT old_version <=> new_version"
        )
        # Use the old digest as the join key for deleted rows. Like a null, it matches nothing, but it avoids
        # sending all deletes to the same partition.
        .selectExpr("old_version", "coalesce(new_version, old_version) AS new_version")
    )
    updates_and_deletes = (
        old_images.selectExpr(
            *TABLE_ID, "row_digest AS old_version", "image_id AS before_id"
        )
        .join(changed_versions, "old_version")
        .join(
            new_images.selectExpr("row_digest AS new_version", "image_id AS after_id"),
            "new_version",
            "left",
        )
        .selectExpr(
            *TABLE_ID, "IF(after_id IS NULL, 'd', 'u') AS op", "before_id", "after_id"
        )
    )
    inserts = new_images.join(
        old_images.select("key_digest").distinct(), "key_digest", "left_anti"
    )
    return updates_and_deletes.union(_to_one_sided_changes(inserts))


def _diff_keyless_images(images: DataFrame) -> DataFrame:
    """Return the images left unmatched after pairing equal old and new images one-to-one, lowest ``image_id`` first."""
    count_mismatches = (
        images.groupBy("row_digest")
        .agg(
            F.expr("count_if(NOT is_new) AS old_copies"),
            F.expr("count_if(is_new) AS new_copies"),
        )
        .filter("old_copies <> new_copies")
        .selectExpr(
            "row_digest",
            "new_copies > old_copies AS is_new",
            "least(old_copies, new_copies) AS cancelled",
        )
    )
    ranked_images = with_position(
        images.join(count_mismatches, ["row_digest", "is_new"]),
        group=["row_digest"],
        order="image_id",
        block=f"shiftright(image_id, {_BLOCK_BITS})",
    )
    return ranked_images.filter("position > cancelled")


def _to_one_sided_changes(images: DataFrame) -> DataFrame:
    return images.selectExpr(
        *TABLE_ID,
        "IF(is_new, 'c', 'd') AS op",
        "IF(is_new, NULL, image_id) AS before_id",
        "IF(is_new, image_id, NULL) AS after_id",
    )
