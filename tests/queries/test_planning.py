"""Test planning queries against brute-force results, and estimates against their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations
from statistics import fmean

from restitch.queries import planning
from restitch.queries.diffs_sql import (
    ACCESS_LOG_CHANGES,
    LEDGER_CHANGES,
    ROLE_GRANT_CHANGES,
)
from tests.compare import assert_rows, rows_of
from tests.plain.feed import messages
from tests.plain.tables import LEDGER_KEY, LEDGER_VALUES, diff, group_by, get_values
from tests.plain.values import frozen, parse_json


def test_locate_changed_ranges(spark, tables):
    old, new = (
        [row["account_id"] for row in snapshot] for snapshot in tables.sides("accounts")
    )
    changed = [
        change.row["account_id"]
        for change in tables.changes("accounts", ["account_id"])
    ]
    expected = []
    for width in (1048576, 65536, 4096, 256, 16):
        old_counts, new_counts, diff_counts = (
            Counter(key // width for key in ids) for ids in (old, new, changed)
        )
        expected += [
            (width, i * width, old_counts[i], new_counts[i], i in diff_counts)
            for i in old_counts | new_counts
        ]
        old, new = (
            [key for key in ids if key // width in diff_counts] for ids in (old, new)
        )
    assert_rows(planning.locate_changed_ranges(spark, tables.folder), expected)


def test_diff_changed_ranges(spark, tables):
    expected = (
        (change.row["account_id"], change.op)
        for change in tables.changes("accounts", ["account_id"])
    )
    assert_rows(planning.diff_changed_ranges(spark, tables.folder), expected)


def test_discover_row_keys(spark, tables):
    def has_rows(clause):
        return (
            len(
                tables.sql(
                    f"SELECT 1 FROM ledger_lines WHERE snap IN (1, 2) {clause} LIMIT 1"
                )
            )
            > 0
        )

    keys = []
    for width in range(1, 9):
        for columns in combinations(LEDGER_KEY + LEDGER_VALUES, width):
            is_minimal = not any(set(key) <= set(columns) for key in keys)
            if is_minimal and not has_rows(
                f"GROUP BY snap, {', '.join(columns)} HAVING count(*) > 1"
            ):
                keys.append(columns)
    expected = (
        (",".join(key), len(key), any(has_rows(f"AND {name} IS NULL") for name in key))
        for key in keys
    )
    assert_rows(planning.discover_row_keys(spark, tables.folder), expected)


def test_split_table_ranges(spark, tables):
    keys = sorted(
        get_values(row, LEDGER_KEY)
        for snapshot in tables.sides("ledger_lines")
        for row in snapshot
    )
    ranges = sorted(rows_of(planning.split_table_ranges(spark, tables.folder)))
    assert [range_no for range_no, *_ in ranges] == list(
        range(1, min(16, len(set(keys))) + 1)
    )
    offset = 0
    for _, account_id, line_no, row_count in ranges:
        assert (
            keys[offset] == (account_id, line_no)
            and bisect_left(keys, keys[offset]) == offset
        )
        assert row_count > 0 and abs(row_count - len(keys) / 16) <= len(keys) / 200 + 4
        offset += row_count
    assert offset == len(keys)


def test_estimate_change_volume(spark, tables):
    diff_sql = {
        "ledger_lines": LEDGER_CHANGES,
        "role_grants": ROLE_GRANT_CHANGES,
        "access_log": ACCESS_LOG_CHANGES,
    }
    counts = Counter(
        (name, op)
        for name, sql in diff_sql.items()
        for op in tables.sql(sql)["op"].to_pylist()
    )
    expected = ((name, op, counts[name, op]) for name in diff_sql for op in "cud")
    assert_rows(planning.estimate_change_volume(spark, tables.folder), expected)


def test_hot_change_keys(spark, tables):
    counts = Counter(account_id for account_id, _ in tables.ledger_changes())
    estimates = dict(rows_of(planning.hot_change_keys(spark, tables.folder)))
    total = counts.total()
    assert {
        account_id for account_id, count in counts.items() if count >= total / 100
    } <= set(estimates)
    for account_id, estimate in estimates.items():
        assert (
            counts[account_id] >= total / 200
            and abs(estimate - counts[account_id]) <= total / 200
        )


def test_event_size_quantiles(spark, tables):
    by_topic = group_by(
        (msg for msg in messages(tables) if msg["body"] is not None),
        lambda msg: msg["topic"],
    )
    profiles = rows_of(planning.event_size_quantiles(spark, tables.folder))
    assert sorted(topic for topic, *_ in profiles) == sorted(by_topic)
    for topic, count, total_bytes, max_bytes, *quantiles in profiles:
        sizes = sorted(len(msg["body"].encode()) for msg in by_topic[topic])
        assert (count, total_bytes, max_bytes) == (
            len(sizes),
            sum(sizes),
            sizes[-1],
        ) and quantiles == sorted(quantiles)
        for probability, size in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(bisect_left(sizes, size) + 1, bisect_right(sizes, size) + 1)
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def test_estimate_touched_rows(spark, tables):
    keyed_messages = [msg for msg in messages(tables) if msg["message_key"] is not None]
    by_day = group_by(
        keyed_messages, lambda msg: (msg["topic"], msg["enqueued_at"].date())
    )
    estimates = sorted(rows_of(planning.estimate_touched_rows(spark, tables.folder)))
    assert [row[:3] for row in estimates] == [
        (*topic_day, len(by_day[topic_day])) for topic_day in sorted(by_day)
    ]
    seen_keys = {}
    for topic, day, _, daily_estimate, cumulative_estimate in estimates:
        daily_keys = {msg["message_key"] for msg in by_day[topic, day]}
        seen_keys[topic] = seen_keys.get(topic, set()) | daily_keys
        for estimate, keys in (
            (daily_estimate, daily_keys),
            (cumulative_estimate, seen_keys[topic]),
        ):
            assert abs(estimate - len(keys)) <= max(2, 0.05 * len(keys))


def test_estimate_missed_events(spark, tables):
    def to_epoch_hour(dt):
        return int(dt.timestamp()) // 3600

    observed = Counter(
        (msg["topic"], to_epoch_hour(msg["enqueued_at"])) for msg in messages(tables)
    )
    topics = {topic for topic, _ in observed}
    active_hours = {hour for _, hour in observed}
    splits = {
        hour: "silent" if hour not in active_hours else "train" if hour % 5 else "test"
        for hour in range(
            min(active_hours, default=0), max(active_hours, default=-1) + 1
        )
    }
    result = rows_of(planning.estimate_missed_events(spark, tables.folder))
    rows = sorted(
        (topic, to_epoch_hour(start), *rest) for topic, start, *rest in result
    )
    expected = [
        (topic, hour, splits[hour], observed[topic, hour])
        for topic in sorted(topics)
        for hour in splits
    ]
    assert [row[:4] for row in rows] == expected
    assert all(math.isfinite(predicted) and predicted >= 0 for *_, predicted in rows)

    def predict_baseline(topic, hour):
        train_hours = [h for h, split in splits.items() if split == "train"]
        same_time_of_day = [h for h in train_hours if h % 24 == hour % 24]
        return fmean(
            [observed[topic, h] for h in same_time_of_day or train_hours] or [0]
        )

    test_rows = [row for row in rows if row[2] == "test"]
    model_sse = sum((count - predicted) ** 2 for *_, count, predicted in test_rows)
    assert model_sse <= 1.25 * sum(
        (count - predict_baseline(topic, h)) ** 2 for topic, h, _, count, _ in test_rows
    )


def test_pair_keyless_edits_reports_each_changed_row_once(spark, tables):
    old, new = (
        [row for row in snapshot if row["serial_no"] is None]
        for snapshot in tables.sides("devices")
    )
    expected = Counter(
        (change.op, frozen(change.row)) for change in diff(old, new, key=None)
    )
    actual = Counter()
    for pair in planning.pair_keyless_edits(spark, tables.folder).collect():
        before, after = (
            image and parse_json(image)
            for image in (pair.before_image, pair.after_image)
        )
        assert (pair.outcome == "paired") == bool(before and after)
        assert (pair.outcome == "unmatched") == (pair.candidates == 0)
        if before and after:
            assert pair.changed_columns.split(",") == [
                name for name in before if before[name] != after[name]
            ]
            assert 0.5 < pair.probability <= 1
        actual.update(
            {
                (op, frozen(row)): pair.copies
                for op, row in (("d", before), ("c", after))
                if row
            }
        )
    assert actual == expected
