"""Tests for key discovery, range splitting, and the traffic and edit models, using synthetic data."""

import random
from collections import Counter
from itertools import combinations

import pytest

from restitch.operators import key_discovery
from restitch.operators.diff import diff_as_multisets, diff_table
from restitch.operators.edit_pairing import fit_edit_model, pair_edits
from restitch.operators.key_discovery import discover_keys
from restitch.operators.ranges import find_changed_ranges, split_ranges
from restitch.operators.traffic import with_expected_traffic
from restitch.plans.spec import ColumnSpec, TableSpec
from restitch.queries.database import DEVICES, Database
from restitch.storage.workspace import materialize
from tests.compare import assert_rows, create_df, rows_of


@pytest.mark.parametrize(
    ("seed", "size"),
    [(1, 12), (2, 40), (3, 3000)],
    ids=["many keys", "wide keys", "no key"],
)
def test_discover_keys_matches_brute_force_search(spark, seed, size):
    rng, names = random.Random(seed), "abcdef"
    domains = [[None, 0], [0, 1, 2], [None, 0, 1, 2], range(5), range(7), range(12)]
    snapshots = [
        [tuple(map(rng.choice, domains)) for _ in range(size)] for _ in range(2)
    ]
    keys = []
    for indices in (
        indices for width in range(1, 7) for indices in combinations(range(6), width)
    ):
        is_unique = all(
            len({tuple(row[i] for i in indices) for row in rows}) == size
            for rows in snapshots
        )
        if is_unique and not any(set(key) <= set(indices) for key in keys):
            keys.append(indices)
    nullable = {
        i
        for rows in snapshots
        for row in rows
        for i, value in enumerate(row)
        if value is None
    }
    expected = (
        (",".join(names[i] for i in key), len(key), bool(nullable & set(key)))
        for key in keys
    )
    schema = ", ".join(f"{name} INT" for name in names)
    assert_rows(
        discover_keys([create_df(spark, rows, schema) for rows in snapshots]), expected
    )


def test_discover_keys_handles_table_too_wide_for_one_pass(spark):
    constant_columns = [f"0 AS constant{i}" for i in range(30)]
    df = spark.range(100).selectExpr(
        "id % 10 AS ones", *constant_columns, "id div 10 AS tens"
    )
    assert_rows(discover_keys([df]), [("ones,tens", 2, False)])


@pytest.mark.parametrize("size", [2_000, 6_000])
def test_key_validation_task_count_scales_with_table_size(spark, monkeypatch, size):
    monkeypatch.setattr(key_discovery, "HASHES_PER_TASK", 200, raising=False)
    # Only the first and last rows share a `nearly` value, and they are never in the same chunk.
    df = spark.range(0, size, 1, 2).selectExpr("id", f"id % {size - 1} AS nearly")
    sc = spark.sparkContext
    job_group = f"keys of {size} rows"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert_rows(discover_keys([df]), [("id", 1, False)])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = (
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    )
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        >= 2 * size / 200
    )


def test_heavily_duplicated_key_candidate_is_not_shuffled(spark, monkeypatch):
    shuffled_candidates = set()
    original_differences = key_discovery._differences

    def differences_spy(*args):
        shuffled_candidates.update(args[-1])
        return original_differences(*args)

    monkeypatch.setattr(key_discovery, "_differences", differences_spy)
    assert_rows(
        discover_keys([spark.range(0, 100, 1, 2).selectExpr("id", "0 AS constant")]),
        [("id", 1, False)],
    )
    assert shuffled_candidates == {frozenset([0])}


@pytest.mark.parametrize(("values", "keys"), [([1], 1), ([1, 2], 1), ([1] * 50, 0)])
def test_single_column_is_key_only_if_unique(spark, values, keys):
    assert_rows(
        discover_keys([create_df(spark, zip(values), "a INT")]),
        [("a", 1, False)] * keys,
    )


@pytest.mark.parametrize("key_count", [1, 15, 16, 19])
def test_low_cardinality_keys_produce_no_empty_ranges(spark, key_count):
    rows = [
        (f"key {key:02}",)
        for key in range(key_count)
        for _ in range(2 if key < 9 else 1)
    ]
    ranges = sorted(
        rows_of(split_ranges(create_df(spark, rows, "name STRING"), ["name"], 16))
    )
    assert [range_no for range_no, *_ in ranges] == list(
        range(1, min(16, key_count) + 1)
    )
    assert (
        sum(size for *_, size in ranges) == len(rows)
        and max(size for *_, size in ranges) <= 4
    )


def test_ranges_are_balanced_with_skewed_leading_column(spark):
    df = spark.range(160_000).selectExpr(
        "IF(id % 3 = 0, 9007199254740993, id * id) AS owner", "id"
    )
    sizes = [size for *_, size in rows_of(split_ranges(df, ["owner", "id"], 16))]
    assert (
        len(sizes) == 16
        and sum(sizes) == 160_000
        and all(abs(size - 10_000) < 200 for size in sizes)
    )


def test_find_changed_ranges_rejects_non_divisible_widths(spark):
    with pytest.raises(ValueError, match="divide"):
        find_changed_ranges(spark.range(1), spark.range(1), "id", [100, 16])


def test_traffic_model_learns_weekly_seasonality(spark):
    def hourly_traffic(hour_no):
        return (100 + 10 * (hour_no % 24)) // (2 if hour_no // 24 % 7 in (2, 3) else 1)

    rows = [
        ("t", hour_no, hourly_traffic(hour_no), "train" if hour_no % 5 else "test")
        for hour_no in range(24 * 21)
    ]
    hourly_df = create_df(
        spark, rows, "topic STRING, hour_no BIGINT, observed BIGINT, hour_role STRING"
    )
    held_out = with_expected_traffic(hourly_df).filter("hour_role = 'test'").collect()
    assert all(
        row.expected == pytest.approx(row.observed, rel=0.05) for row in held_out
    )


def test_edits_are_paired_accurately_on_held_out_rows(spark):
    rng, num_columns = random.Random(7), 40
    base_rows = [[rng.randrange(5) for _ in range(num_columns)] for _ in range(3)]

    def mutate_row(values, num_changes):
        values = list(values)
        for i in rng.sample(range(num_columns), num_changes):
            values[i] = rng.randrange(10, 10_000)
        return tuple(values)

    def generate_restores():
        """Return old and new restores of similar rows, with IDs 0-199 updated, 200-399 deleted and 400-599 inserted."""
        rows = [mutate_row(rng.choice(base_rows), 6) for _ in range(600)]
        updated_rows = {
            id_: mutate_row(rows[id_], rng.randint(1, 3)) for id_ in range(200)
        }
        return dict(enumerate(rows[:400])), updated_rows | dict(
            enumerate(rows[400:], 400)
        )

    names = ["id", *(f"c{i}" for i in range(num_columns))]
    table = TableSpec(
        "s", "t", tuple(ColumnSpec(name, "int4") for name in names), ("id",)
    )
    schema = ", ".join(f"{name} INT" for name in names)
    keyed_dfs = (
        create_df(spark, [(id_, *row) for id_, row in side.items()], schema)
        for side in generate_restores()
    )
    model = fit_edit_model(diff_table(*keyed_dfs, table), table)

    old, new = generate_restores()
    keyless_dfs = (
        create_df(spark, [(None, *row) for row in side.values()], schema)
        for side in (old, new)
    )
    expected = {(old[id_], new[id_]) for id_ in range(200)}
    pairs = (
        pair_edits(diff_as_multisets(*keyless_dfs), table, model)
        .filter("outcome = 'paired'")
        .collect()
    )
    match_counts = Counter(
        (pair.before[1:], pair.after[1:]) in expected for pair in pairs
    )
    assert match_counts[True] >= 190 and match_counts[False] <= 4


def test_edits_of_held_out_devices_are_paired_or_reported_as_ambiguous(
    spark, data_root
):
    old, new = (
        df.filter("serial_no IS NOT NULL")
        for df in Database(spark, data_root / "sf0.1").pair(DEVICES)
    )
    held_out = "crc32(lower(serial_no)) % 2 = 0"
    model = fit_edit_model(
        diff_table(
            old.filter(f"NOT {held_out}"), new.filter(f"NOT {held_out}"), DEVICES
        ),
        DEVICES,
    )
    old, new = old.filter(held_out), new.filter(held_out)
    expected = {
        (row.before[1:], row.after[1:])
        for row in diff_table(old, new, DEVICES).filter("op = 'u'").collect()
    }

    keyless_dfs = (
        df.selectExpr("CAST(NULL AS STRING) AS serial_no", *DEVICES.value_names)
        for df in (old, new)
    )
    results = pair_edits(
        materialize(diff_as_multisets(*keyless_dfs), "changes"), DEVICES, model
    ).collect()
    paired = {
        (row.before[1:], row.after[1:]) for row in results if row.outcome == "paired"
    }
    ambiguous = {
        (row.before or row.after)[1:]
        for row in results
        if row.outcome == "ambiguous" and row.candidates
    }
    reported = {
        edit for edit in expected if edit in paired or not ambiguous.isdisjoint(edit)
    }
    assert len(expected) > 300 and len(paired & expected) >= max(
        0.95 * len(paired), 0.7 * len(expected)
    )
    assert len(reported) >= 0.95 * len(expected)
