"""Tests for catalog key selection, with one case per precedence rule."""

from restitch.plans.catalog import Catalog
from restitch.sources import schemas
from tests.compare import create_df

# Columns shared by every table, as (attnum, column_name, not_null, is_dropped).
COLUMNS = [
    (-1, "ctid", True, False),
    (1, "a", True, False),
    (2, "b", True, False),
    (3, "nullable", False, False),
    (4, "dropped", True, True),
]
DEFAULT_INDEX_FLAGS = {
    "primary": False,
    "unique": True,
    "valid": True,
    "partial": False,
    "expressions": False,
    "identity": False,
}


def make_index(*attnums, **flags):
    return list(attnums), *(DEFAULT_INDEX_FLAGS | flags).values()


# Each table's indexes, oldest first, and its expected key.
TABLES = {
    "primary key before replica identity": (
        [make_index(1, identity=True), make_index(2, primary=True)],
        ("b",),
    ),
    "replica identity before a narrower index": (
        [make_index(1), make_index(2, 3, identity=True)],
        ("b", "nullable"),
    ),
    "not null before a narrower index": ([make_index(3), make_index(1, 2)], ("a", "b")),
    "narrowest": ([make_index(1, 2), make_index(2)], ("b",)),
    "oldest": ([make_index(2), make_index(1)], ("b",)),
    "index order": ([make_index(3, 1)], ("nullable", "a")),
    "primary key without live columns": (
        [make_index(4, -1, primary=True), make_index(1)],
        ("a",),
    ),
    "nothing usable": (
        [
            make_index(1, valid=False),
            make_index(1, partial=True),
            make_index(0, 1, expressions=True),
            make_index(1, unique=False),
        ],
        (),
    ),
}


def test_key_selection_follows_precedence_rules(spark):
    indexes = [
        ("s", table, *index)
        for table, (table_indexes, _) in TABLES.items()
        for index in table_indexes
    ]
    columns = [
        ("s", table, attnum, name, "int4", None, *flags)
        for table in TABLES
        for attnum, name, *flags in COLUMNS
    ]
    memberships = [
        (publication, "s", table)
        for publication in ("one", "two")
        for table in [*TABLES, "gone"]
    ]
    catalog = Catalog(
        create_df(
            spark,
            [("s", table) for table in [*TABLES, "unpublished"]],
            schemas.CATALOG_TABLES,
        ),
        create_df(spark, memberships, schemas.CATALOG_PUBLICATIONS),
        create_df(spark, columns, schemas.CATALOG_COLUMNS),
        create_df(
            spark,
            [(index_id, *row) for index_id, row in enumerate(indexes)],
            schemas.CATALOG_INDEXES,
        ),
    )
    specs = list(catalog.table_specs(["one", "two"]))
    assert [(spec.name, spec.keys) for spec in specs] == sorted(
        (table, key) for table, (_, key) in TABLES.items()
    )
    assert all(spec.column_names == ["a", "b", "nullable"] for spec in specs)
    assert (
        catalog.published_tables([]).isEmpty()
        and catalog.published_tables(["ONE"]).isEmpty()
    )
