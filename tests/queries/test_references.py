"""Test dangling reference checks and cross-table change ordering by resolving every foreign key in pure Python."""

from collections import defaultdict
from itertools import count

from restitch.queries import checks, diffs, planning
from tests.compare import assert_rows, get_final_plan
from tests.plain.tables import group_by, table_of
from tests.plain.values import frozen


def resolve_foreign_keys(tables):
    """Yield (constraint ID, child image, parents across all restores), skipping invalid constraints and null keys."""
    images = group_by(
        (image for image in tables.images if image["fields"] is not None), table_of
    )

    def group_by_key(table, attnums):
        names = {column.attnum: column.name for column in tables.columns[table]}
        if attnums and set(attnums) <= set(names):
            return group_by(
                images[table],
                lambda image: frozen([image["fields"].get(names[n]) for n in attnums]),
            )
        return None

    for fk in tables.rows("cat_foreign_keys"):
        children = group_by_key(table_of(fk), fk["attnums"])
        parents = group_by_key(
            (fk["ref_schema_name"], fk["ref_table_name"]), fk["ref_attnums"]
        )
        if (
            children is not None
            and parents is not None
            and len(fk["attnums"]) == len(fk["ref_attnums"])
        ):
            for join_key in (join_key for join_key in children if None not in join_key):
                yield from (
                    (fk["constraint_id"], child, parents[join_key])
                    for child in children[join_key]
                )


def test_check_dangling_references(spark, tables):
    expected = []
    for constraint_id, child, parents in resolve_foreign_keys(tables):
        parent_snapshots = {parent["snap"] for parent in parents}
        if child["snap"] == 2 and 2 not in parent_snapshots:
            reason = "parent_gone" if 1 in parent_snapshots else "never_seen"
            expected.append(
                (constraint_id, child["image_id"], *table_of(child), reason)
            )
    assert_rows(checks.check_dangling_references(spark, tables.folder), expected)


def test_order_changes_across_tables(spark, tables):
    changes = [
        (*table, op, before and before["image_id"], after and after["image_id"])
        for table, table_changes in tables.image_changes.items()
        for op, before, after in table_changes or ()
    ]
    by_before_id, by_after_id = (
        group_by(changes, lambda change: change[index]) for index in (3, 4)
    )
    dependencies = defaultdict(set)
    for _, child, parents in resolve_foreign_keys(tables):
        for parent in parents:
            for change in by_after_id[child["image_id"]]:
                dependencies[change].update(
                    other
                    for other in by_after_id[parent["image_id"]]
                    if other[2] == "c"
                )
            for change in (
                other for other in by_before_id[parent["image_id"]] if other[2] == "d"
            ):
                dependencies[change].update(by_before_id[child["image_id"]])

    levels = {}
    for level in count():
        ready = [
            c
            for c in changes
            if c not in levels and levels.keys() >= dependencies[c] - {c}
        ]
        if not ready:
            break
        levels |= dict.fromkeys(ready, level)
    expected = ((*change, levels.get(change)) for change in changes)
    assert_rows(planning.order_changes_across_tables(spark, tables.folder), expected)


def test_duplicate_key_joins_do_not_rescan_image_digests(spark, tables, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    scans = [
        line
        for line in get_final_plan(diffs.diff_auto(spark, tables.folder)).splitlines()
        if "FileScan" in line
    ]
    assert sum("image-digests" in line for line in scans) <= 1
