"""Example-based, property-based and query plan tests for the diff operators."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from restitch.operators import diff
from restitch.plans.spec import ColumnSpec, TableSpec
from tests.compare import assert_rows, get_final_plan, create_df, rows_of
from tests.plain import tables as plain

SCHEMA = "id INT, v STRING"
COLUMNS = (ColumnSpec("id", "int4"), ColumnSpec("v", "text"))
PRIMARY_KEY_TABLE = TableSpec("s", "t", COLUMNS, ("id",))
UNIQUE_KEY_TABLE = TableSpec("s", "t", COLUMNS, ("id",), key_is_primary=False)
ALL_KEY_TABLE = TableSpec("s", "t", COLUMNS, ("id", "v"), key_is_primary=False)
KEYLESS_TABLE = TableSpec("s", "t", COLUMNS)

ROWS_STRATEGY = st.lists(
    st.tuples(st.none() | st.integers(0, 12), st.sampled_from([None, "", "a", "A"])),
    min_size=25,
)


def collect_ops(changes):
    return "".join(sorted(op for (op,) in rows_of(changes.select("op"))))


@pytest.mark.parametrize(
    ("table", "old", "new", "expected"),
    [
        pytest.param(
            PRIMARY_KEY_TABLE, [(1, None)], [(1, None)], "", id="null equals null"
        ),
        pytest.param(
            PRIMARY_KEY_TABLE, [(1, None)], [(1, "")], "u", id="null is not empty text"
        ),
        pytest.param(PRIMARY_KEY_TABLE, [(1, "a")], [(2, "a")], "cd", id="changed key"),
        pytest.param(PRIMARY_KEY_TABLE, [], [(1, "a")], "c", id="empty old side"),
        pytest.param(
            UNIQUE_KEY_TABLE,
            [(None, "a")],
            [(None, "a")],
            "cd",
            id="null key matches nothing",
        ),
        pytest.param(
            KEYLESS_TABLE, [(1, "a")] * 3, [(1, "a")], "dd", id="fewer copies"
        ),
        pytest.param(KEYLESS_TABLE, [(1, "a")], [(1, "b")], "cd", id="keyless edit"),
    ],
)
def test_diff_emits_expected_operations(spark, table, old, new, expected):
    assert (
        collect_ops(
            diff.diff_table(
                create_df(spark, old, SCHEMA), create_df(spark, new, SCHEMA), table
            )
        )
        == expected
    )


def test_all_null_row_is_not_treated_as_missing(spark):
    old_df, new_df = (
        create_df(spark, [(None, None)] * row_count, SCHEMA) for row_count in (1, 2)
    )
    assert rows_of(diff.diff_as_multisets(old_df, new_df)) == [
        ("c", None, {"id": None, "v": None})
    ]


@pytest.mark.parametrize(
    "table",
    [UNIQUE_KEY_TABLE, ALL_KEY_TABLE, KEYLESS_TABLE],
    ids=["unique key", "all key", "no key"],
)
@given(old=ROWS_STRATEGY, new=ROWS_STRATEGY)
def test_diff_matches_reference_implementation(spark, table, old, new):
    old_rows, new_rows = (
        [{"id": id_, "v": v} for id_, v in side] for side in (old, new)
    )
    expected = plain.diff(
        old_rows,
        new_rows,
        (lambda row: plain.get_values(row, table.keys)) if table.keys else None,
    )
    assert_rows(
        diff.diff_table(
            create_df(spark, old, SCHEMA), create_df(spark, new, SCHEMA), table
        ),
        expected,
    )


@pytest.mark.parametrize(
    "table", [UNIQUE_KEY_TABLE, ALL_KEY_TABLE], ids=["unique key", "all key"]
)
def test_null_safe_diff_emits_exactly_the_changed_rows(spark, table):
    old = [(None, "same"), (None, "fewer"), (None, "fewer"), (1, "a"), (2, "b")]
    new = [(None, "same"), (None, "fewer"), (None, "added"), (1, "edited"), (2, "b")]
    changes = rows_of(
        diff.diff_table(
            create_df(spark, old, SCHEMA), create_df(spark, new, SCHEMA), table, True
        )
    )
    removed, added = (
        Counter(tuple(change[side].values()) for change in changes if change[side])
        for side in (1, 2)
    )
    assert (removed, added) == (
        Counter(old) - Counter(new),
        Counter(new) - Counter(old),
    )


def test_empty_column_list_yields_no_changed_pairs(spark):
    old_df = create_df(spark, [(1, "a")], SCHEMA)
    new_df = create_df(spark, [(1, "b")], SCHEMA)
    assert diff.find_changed_pairs(old_df, new_df, ["id"], columns=[]).isEmpty()


def test_nested_maps_and_variants_are_compared_by_value(spark):
    def make_df(entries, number):
        nested_expr = f"array(named_struct('m', map(1, map({entries}))))"
        return spark.sql(f"SELECT {nested_expr} AS deep, parse_json('{number}') AS v")

    old_df = make_df("'a', 1, 'b', 2", "1.0")
    assert (
        collect_ops(diff.diff_as_multisets(old_df, make_df("'b', 2, 'a', 1", "1")))
        == ""
    )
    assert (
        collect_ops(diff.diff_as_multisets(old_df, make_df("'b', 1, 'a', 2", "1")))
        == "cd"
    )


def test_rejects_mismatched_columns(spark):
    with pytest.raises(ValueError, match="different columns"):
        diff.diff_as_multisets(
            create_df(spark, [], SCHEMA), create_df(spark, [], "v STRING, id INT")
        )


def test_duplicate_rows_do_not_cause_join_explosion(spark):
    duplicates = spark.range(300_000).selectExpr("1 AS id", "'same' AS v")
    changes = diff.diff_table(
        duplicates,
        duplicates.union(create_df(spark, [(1, "other")], SCHEMA)),
        UNIQUE_KEY_TABLE,
    )
    assert rows_of(changes.groupBy("op").count()) == [("u", 300_000)]


@pytest.mark.parametrize(
    ("key", "is_hot"), [("id", False), ("7", True), ("NULL", True)]
)
def test_detects_hot_key_covering_a_third_of_rows(spark, key, is_hot):
    uniform_df = spark.range(90_000)
    assert (
        diff.has_hot_key(
            uniform_df,
            uniform_df.selectExpr(f"IF(id % 3 = 0, {key}, id) AS id"),
            ["id"],
        )
        == is_hot
    )


def test_primary_and_unique_key_diffs_agree_on_null_and_duplicate_keys(spark):
    old = create_df(
        spark, [(None, "a"), (1, "a"), (1, "a"), (1, "b"), (2, "a"), (2, "a")], SCHEMA
    )
    new = create_df(
        spark, [(None, "a"), (1, "a"), (1, "c"), (3, "a"), (3, "a")], SCHEMA
    )
    assert_rows(
        diff.diff_by_unique_key(old, new, ["id"]),
        rows_of(diff.diff_by_primary_key(old, new, ["id"])),
    )


@pytest.mark.parametrize(
    "table", [PRIMARY_KEY_TABLE, KEYLESS_TABLE], ids=["primary key", "no key"]
)
def test_each_side_is_scanned_once(spark, tmp_path, table):
    create_df(spark, [(1, "a"), (2, "b")], SCHEMA).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    assert (
        get_final_plan(
            diff.diff_table(df.filter("id = 1"), df.filter("id = 2"), table)
        ).count("FileScan")
        == 2
    )


def test_bucketed_restores_are_compared_without_a_shuffle(spark, tmp_path):
    for name in ("bucketed_old", "bucketed_new"):
        writer = create_df(spark, [(1, name)], SCHEMA).write.bucketBy(4, "id")
        writer.saveAsTable(name, path=str(tmp_path / name))
    changes = diff.diff_table(
        spark.table("bucketed_old"), spark.table("bucketed_new"), PRIMARY_KEY_TABLE
    )
    assert "Exchange" not in get_final_plan(changes)
