"""Test end-to-end backfills and recovery drills against a pure Python reference implementation."""

from collections import Counter

import pytest

from restitch.jobs.tenants import run_tenant_backfill
from restitch.queries import backfills, drills
from restitch.queries.database import EVENTS, ZONE, Database
from tests.compare import assert_rows
from tests.plain.tables import diff, group_by, get_values, table_of, typed_content
from tests.plain.values import NOT_JSON, build_envelope, frozen, parse_json, scalar_text

STORED_TABLES = (
    "accounts",
    "ledger_lines",
    "role_grants",
    "access_log",
    "devices",
    "nation",
    "region",
)
TENANT_PUBLICATIONS = ["pub_tenants", "pub_billing"]


@pytest.fixture(scope="module")
def changes(tables):
    """Return (table, key string, change) for every change in the published tables that have stored data."""
    all_changes = []
    for table in tables.published(["pub1", "pub2"]):
        key_columns = tables.keys[table]
        for change in (
            tables.changes(table[1], key_columns) if table[1] in STORED_TABLES else ()
        ):
            key_values = [
                "" if change.row[name] is None else str(change.row[name])
                for name in key_columns
            ]
            all_changes.append(
                (table, "|".join(key_values) if key_columns else None, change)
            )
    return all_changes


def result_of(changes):
    """Return a table's status and insert, update and delete counts. Pass None for a failed table."""
    if changes is None:
        return "error", None, None, None
    counts = Counter(change.op for change in changes)
    return "sent" if counts else "no_differences", counts["c"], counts["u"], counts["d"]


def test_diff_many_tables(spark, tables, changes):
    expected = ((*table, change.op, row_key) for table, row_key, change in changes)
    assert_rows(backfills.diff_many_tables(spark, tables.folder), expected)


@pytest.mark.parametrize(
    ("query", "zone"),
    [(backfills.backfill_zoned, ZONE), (backfills.backfill_utc, None)],
)
def test_backfill_events(spark, tables, changes, query, zone):
    expected = []
    for table, row_key, change in changes:
        before, after = (
            tables.encoded(table[1], row, zone) for row in (change.before, change.after)
        )
        timestamps = (
            (after or before)[col.name]
            for col in tables.columns[table]
            if col.type_name == "timestamp"
        )
        expected.append(
            (
                *table,
                change.op,
                row_key,
                next(timestamps, None),
                build_envelope(table, change.op, before, after),
            )
        )
    assert_rows(query(spark, tables.folder), expected, as_json=["event_text"])


def test_run_summary(spark, tables, changes):
    expected = []
    for table in tables.published(["pub1", "pub2"]):
        name = ".".join(table)
        table_changes = [change for table_id, _, change in changes if table_id == table]
        if table[1] in STORED_TABLES:
            summary = (
                f"{name}: {len(table_changes)} rows sent"
                if table_changes
                else f"{name}: No differences"
            )
            expected.append(
                (*table, *result_of(table_changes), len(table_changes), summary)
            )
        else:
            expected.append(
                (
                    *table,
                    *result_of(None),
                    None,
                    f"{name}: Error - no stored source for {name}",
                )
            )
    assert_rows(backfills.run_summary(spark, tables.folder), expected)


def test_verify_backfill(spark, tables, changes):
    expected = []
    for table in tables.published(["pub1", "pub2"]):
        if table[1] in STORED_TABLES:
            (old, new), table_changes = tables.sides(table[1]), [
                c for table_id, _, c in changes if table_id == table
            ]
            removed = [c.before for c in table_changes if c.before]
            added = [c.after for c in table_changes if c.after]
            is_reconciled = Counter(map(typed_content, old + added)) == Counter(
                map(typed_content, new + removed)
            )
            status = "verified" if is_reconciled else "repeated_keys"
            expected.append(
                (*table, status, len(old), len(removed), len(added), len(new), 0, None)
            )
        else:
            expected.append((*table, "not_backfilled", *[None] * 6))
    assert_rows(backfills.verify_backfill(spark, tables.folder), expected)


def test_backfill_resume(spark, tables, changes):
    counts = Counter((*table, change.op) for table, _, change in changes)
    assert_rows(
        drills.backfill_resume(spark, tables.folder),
        ((*group, count) for group, count in counts.items()),
    )


def test_sink_publish_events(spark, tables):
    expected = ((*key, change.op, 1) for key, change in tables.ledger_changes().items())
    assert_rows(drills.sink_publish_events(spark, tables.folder), expected)


def test_stage_old_snapshot(spark, tables):
    published = {
        row["table_name"]
        for row in tables.rows("cat_publications")
        if row["schema_name"] == "public"
    }
    expected = []
    for name in published.intersection(STORED_TABLES):
        source_table = "accounts_old" if name == "accounts" else name
        columns = set(tables.sql(f"FROM {source_table} LIMIT 0").column_names) - {
            "snap"
        }
        expected.append(
            ("public_fdw", name, len(tables.rows(source_table, 1)), len(columns))
        )
    assert_rows(backfills.stage_old_snapshot(spark, tables.folder), expected)


def test_backfill_tenant_tables(spark, tables):
    expected = (
        (*table, *result_of(tables.image_changes[table]))
        for table in tables.published(TENANT_PUBLICATIONS)
    )
    assert_rows(backfills.backfill_tenant_tables(spark, tables.folder), expected)


def test_tenant_events_contain_encoded_live_columns(spark, tables, tmp_path):
    def encode(image, columns):
        return image and {name: tables.encoded_image(image)[name] for name in columns}

    expected = []
    for table in tables.published(TENANT_PUBLICATIONS):
        live_cols = [column.name for column in tables.columns[table]]
        for change in tables.image_changes[table] or ():
            event = build_envelope(
                table,
                change.op,
                encode(change.before, live_cols),
                encode(change.after, live_cols),
            )
            expected.append((encode(change.row, tables.keys[table]) or None, event))

    database = Database(spark, tables.folder)
    report_df = run_tenant_backfill(
        database.images(),
        database.catalog(),
        TENANT_PUBLICATIONS,
        EVENTS,
        str(tmp_path),
    )
    events_df = spark.read.schema("key STRING, value STRING").parquet(
        str(tmp_path / "events")
    )
    assert_rows(events_df, expected, as_json=["key", "value"])
    errors = [row.error for row in report_df.filter("status = 'error'").collect()]
    assert all(
        "is no JSON object" in error or "lacks the columns" in error for error in errors
    )


def expected_added_column_events(tables, table, old, new, defaults):
    """Yield the expected rows for one table, or nothing unless it has added columns with usable defaults."""
    columns = [column.name for column in tables.columns[table]]
    keys = tables.keys[table]
    if not old or any(image["fields"] is None for image in old + new):
        return
    old_cols = {name for image in old for name in image["fields"]}
    added = {
        col.name: defaults.get((table, col.attnum))
        for col in tables.columns[table]
        if col.name not in old_cols
    }
    old = [image | {"fields": image["fields"] | added} for image in old]
    if (
        not added
        or NOT_JSON in added.values()
        or any(set(columns) - set(image["fields"]) for image in old + new)
    ):
        return

    def normalize(image, excluded=()):
        return frozen(
            get_values(
                image["fields"], (name for name in columns if name not in excluded)
            )
        )

    for op, *images in diff(
        old,
        new,
        (lambda image: get_values(image["fields"], keys)) if keys else None,
        normalize,
    ):
        before, after = (
            image and {name: tables.encoded_image(image)[name] for name in columns}
            for image in images
        )
        old_value = before and scalar_text(before[next(iter(added))])
        only_added_changed = op == "u" and normalize(images[0], added) == normalize(
            images[1], added
        )
        image_ids = (image and image["image_id"] for image in images)
        yield *table, op, *image_ids, old_value, only_added_changed, build_envelope(
            table, op, before, after
        )


def test_backfill_widened_table(spark, tables):
    default_rows = tables.rows("cat_column_defaults")
    defaults = {
        (table_of(row), row["attnum"]): parse_json(row["default_json"])
        for row in default_rows
    }
    images = group_by(tables.images, lambda image: (table_of(image), image["snap"]))
    expected = []
    for table in tables.published(TENANT_PUBLICATIONS):
        expected += expected_added_column_events(
            tables, table, images[table, 1], images[table, 2], defaults
        )
    assert_rows(
        backfills.backfill_widened_table(spark, tables.folder),
        expected,
        as_json=["event_text"],
    )
