"""Tests for diffing a series of restores, covering handwritten cases and shuffle behavior."""

import pytest

from restitch.operators.series import compose_changes, diff_series
from restitch.plans.spec import ColumnSpec, TableSpec
from tests.compare import assert_rows, create_df, get_shuffled_columns

# These column names deliberately collide with the columns that the operators add.
SCHEMA = "op STRING, step INT, c0 STRING, snap INT"
COLUMNS = (
    ColumnSpec("op", "text"),
    ColumnSpec("step", "int4"),
    ColumnSpec("c0", "text"),
)
TABLE = TableSpec("s", "t", COLUMNS, ("step", "op"))
RESTORES = [10, 20, 40]
KEYS = {"filled key": ("k", 1), "partly null key": (None, 1), "null key": (None, None)}


def create_series_df(spark, snapshot_values, key=("k", 1)):
    return create_df(
        spark, [(*key, text, snap) for snap, text in snapshot_values], SCHEMA
    )


@pytest.mark.parametrize("key", KEYS.values(), ids=KEYS)
@pytest.mark.parametrize(
    ("held", "expected"),
    [
        pytest.param([], [], id="no rows"),
        pytest.param([(10, None), (20, None), (40, None)], [], id="null equals null"),
        pytest.param(
            [(10, None), (20, ""), (40, " ")],
            [(10, 20, "u", None, ""), (20, 40, "u", "", " ")],
            id="edits",
        ),
        pytest.param(
            [(10, "a"), (40, "a")],
            [(10, 20, "d", "a", None), (20, 40, "c", None, "a")],
            id="returns",
        ),
        pytest.param([(30, "a"), (None, "a")], [], id="outside the restores"),
        pytest.param(
            [(10, "a"), (20, "a"), (20, "a"), (40, "a")],
            [(10, 20, "c", None, "a"), (20, 40, "d", "a", None)],
            id="repeated row",
        ),
    ],
)
def test_diff_series_emits_full_before_and_after_rows(spark, key, held, expected):
    pk = dict(zip(("op", "step"), key, strict=True))
    expected_changes = (
        (
            pk,
            start,
            end,
            op,
            None if op == "c" else pk | {"c0": old},
            None if op == "d" else pk | {"c0": new},
        )
        for start, end, op, old, new in expected
    )
    assert_rows(
        diff_series(create_series_df(spark, held, key), TABLE, RESTORES),
        expected_changes,
    )


def test_diff_series_shuffles_flat_columns_once(spark):
    changes_df = diff_series(create_series_df(spark, [(10, "a")]), TABLE, RESTORES)
    assert get_shuffled_columns(changes_df) == [["step", "c1", "c0", "c2"]]


@pytest.mark.parametrize("key", KEYS.values(), ids=KEYS)
@pytest.mark.parametrize(
    ("held", "expected"),
    [
        pytest.param([], [], id="no rows"),
        pytest.param(
            [(20, "a")], [("cd", None, None, None)], id="inserted and deleted"
        ),
        pytest.param(
            [(10, None), (20, ""), (40, None)],
            [("uu", None, None, None)],
            id="changed back",
        ),
        pytest.param(
            [(10, "a"), (40, "A")],
            [("dc", "a", "A", "u")],
            id="put back with other values",
        ),
        pytest.param(
            [(10, "a"), (20, "a"), (20, "a"), (40, "a")],
            [("cd", None, None, None)],
            id="repeated row",
        ),
    ],
)
def test_compose_changes_returns_one_net_change_per_key(spark, key, held, expected):
    net_df = compose_changes(
        diff_series(create_series_df(spark, held, key), TABLE, RESTORES), TABLE
    )
    assert net_df.columns == ["key", "op_path", "before", "after", "op"]
    flat_df = net_df.selectExpr(
        "key.op",
        "key.step",
        "op_path",
        "before.c0 AS old",
        "after.c0 AS new",
        "op AS net_op",
    )
    assert_rows(flat_df, [(*key, *row) for row in expected])


def test_compose_changes_adds_no_extra_shuffle(spark):
    net_df = compose_changes(
        diff_series(create_series_df(spark, [(10, "a")]), TABLE, RESTORES), TABLE
    )
    assert get_shuffled_columns(net_df) == [["step", "c1", "c0", "c2"]]
