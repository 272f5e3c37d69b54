"""Tests for key uniqueness counts and shuffled columns. All row images, including malformed ones, are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from restitch.functions.json_text import parse_normalised
from restitch.operators import image_diff, skew
from restitch.operators.checks import profile_key_uniqueness
from restitch.operators.image_diff import digest_images
from restitch.operators.images import project_images
from restitch.plans.catalog import Catalog
from restitch.sources import schemas
from tests.compare import assert_rows, create_df, get_shuffled_columns

COLUMNS = ["id", "ID", "it's.odd", "note"]
KEYS = {"single": [1], "upper": [2], "double": [3, 1], "keyless": []}
LONG = "x" * 40


def make_images_with_ids(*values):
    return [f'{{"id": {value}, "note": {i}}}' for i, value in enumerate(values)]


# Each case is (table, row images in one restore, expected counts).
# The counts are (JSON objects, images missing a key, duplicate keys, excess rows).
CASES = [
    (
        "single",
        make_images_with_ids("1", "1.0", "10e-1", '"1"', "[1]", "true"),
        (6, 0, 1, 2),
    ),
    (
        "single",
        make_images_with_ids(
            "9" * 50, "9" * 50 + ".0", "9" * 49 + "8", 2**53, 2**53 + 1
        ),
        (5, 0, 1, 1),
    ),
    (
        "single",
        make_images_with_ids(
            '""', '" "', '"a"', '"A"', r'"\u0061"', r'"\u00e9"', r'"e\u0301"'
        ),
        (7, 0, 1, 1),
    ),
    (
        "single",
        make_images_with_ids(f'"{LONG}a"', f'"{LONG}a"', f'"{LONG}b"'),
        (3, 0, 1, 1),
    ),
    (
        "single",
        make_images_with_ids(*(f'"{LONG[:size]}"' for size in (27, 27, 28, 28, 29))),
        (5, 0, 2, 2),
    ),
    (
        "single",
        make_images_with_ids(
            '{"a": 1, "note": 2}', '{"note": 2, "a": 1.0}', '{"a": 1, "note": 3}'
        ),
        (3, 0, 1, 1),
    ),
    (
        "single",
        ["{}", '{"id": null}', '{"ID": 1}', '{"id": 2, "id": 1}', '{"id": 1}'],
        (5, 3, 1, 1),
    ),
    ("single", [None, "", "null", "[1]", '{"id": 1} x', '{"id": 1, "note": '], None),
    (
        "single",
        make_images_with_ids(r'"\ud83d\ude00"', '"\N{GRINNING FACE}"'),
        (2, 0, 1, 1),
    ),
    ("upper", ['{"id": 1, "ID": 1}', '{"id": 1, "ID": 2}'], (2, 0, 0, 0)),
    (
        "double",
        [
            f'{{"it\'s.odd": {a}, "id": {b}}}'
            for a, b in [(1, 23), (12, 3), (1, 23), (1, "null")]
        ],
        (4, 1, 1, 1),
    ),
    ("keyless", make_images_with_ids(1, 1), None),
    ("keyless", [r'{"\ud800": 1, "\ud801": 2}', r'{"\uD800": 1, "\uD801": 2}'], None),
    ("unknown", make_images_with_ids(1, 1), None),
    (None, make_images_with_ids(1, 1), None),
]


@pytest.fixture(scope="module")
def catalog(spark):
    columns = [
        ("s", table, n, name, "text", None, False, False)
        for table in KEYS
        for n, name in enumerate(COLUMNS, 1)
    ]
    flags = (True, True, True, False, False, False)
    indexes = [
        (n, "s", table, key, *flags)
        for n, (table, key) in enumerate(KEYS.items())
        if key
    ]
    return Catalog(
        create_df(spark, [("s", table) for table in KEYS], schemas.CATALOG_TABLES),
        create_df(spark, [], schemas.CATALOG_PUBLICATIONS),
        create_df(spark, columns, schemas.CATALOG_COLUMNS),
        create_df(spark, indexes, schemas.CATALOG_INDEXES),
    )


def create_images_df(spark, cases):
    rows = [
        (n, "s", case[0], snap, text)
        for snap, case in enumerate(cases)
        for n, text in enumerate(case[1])
    ]
    return create_df(spark, rows, schemas.ROW_IMAGES)


@pytest.mark.parametrize("limit", [10**6, 0], ids=["small catalog", "large catalog"])
@pytest.mark.parametrize("cases", [CASES, []], ids=["odd images", "no images"])
def test_keys_are_counted_by_parsed_json_value(
    spark, configure, monkeypatch, catalog, cases, limit
):
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    expected = [
        ("s", table, snap, *counts, not counts[2])
        for snap, (table, _, counts) in enumerate(cases)
        if counts
    ]
    assert_rows(
        profile_key_uniqueness(create_images_df(spark, cases), catalog), expected
    )


def test_only_long_keys_are_hashed(spark, catalog):
    images = create_images_df(
        spark, [("single", make_images_with_ids(7, f'"{LONG}"', "null"))]
    )
    digests = digest_images(images, catalog.table_plans(), keys_only=True)
    assert_rows(
        digests.selectExpr("image_id", "length(key_digest)"),
        [(0, len("[7]")), (1, 32), (2, None)],
    )


@pytest.mark.parametrize(("most_names", "is_cut"), [(3, True), (2, False)])
def test_projects_images_before_shuffle_within_key_name_limit(
    spark, monkeypatch, catalog, most_names, is_cut
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(image_diff, "_MOST_KEY_NAMES", most_names)
    images = create_images_df(
        spark,
        [(table, ['{"id": 1, "ID": 2, "it\'s.odd": 3, "note": 4}']) for table in KEYS],
    )
    digests = digest_images(images, catalog.table_plans(), keys_only=True)
    assert any("excerpt" in names for names in get_shuffled_columns(digests)) == is_cut
    assert_rows(
        digests.select("key_digest"), [(b"[1]",), (b"[2]",), (b"[3,1]",), (None,)]
    )


def test_projection_replaces_full_image(spark):
    images = create_images_df(
        spark,
        [("single", ['{"id": 1.0, "ID": 2, "note": 3}', '{"note": 3}', "[1]", None])],
    )
    projected_df = project_images(images, parse_normalised("image"), ["id"]).selectExpr(
        "image", "to_json(excerpt)"
    )
    assert_rows(
        projected_df, [(None, '{"id":1}'), (None, "{}"), (None, None), (None, None)]
    )


def test_uniqueness_check_does_not_read_column_types(spark, catalog):
    raise_on_read = F.raise_error("a type was read")
    columns = catalog.columns.repartition(2).withColumns(
        {
            "type_name": raise_on_read.cast("string"),
            "time_precision": raise_on_read.cast("int"),
        }
    )
    counts = profile_key_uniqueness(
        create_images_df(spark, [("single", make_images_with_ids(1, 1))]),
        replace(catalog, columns=columns),
    )
    assert_rows(counts, [("s", "single", 0, 2, 0, 1, 1, False)])
