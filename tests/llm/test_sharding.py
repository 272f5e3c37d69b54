"""Tests for k-d tree sharding."""

import math
import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from restitch.llm.queries import document_shards
from restitch.llm.sharding import assign_shards, fit_shard_tree, write_shards
from tests.llm.corpus import read_stored_rows

SCHEMA = "doc_id LONG, size LONG, source STRING, x DOUBLE"


def fit_and_assign_shards(spark, rows, dimensions, **fit_options):
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'theirs' AS keys", "'theirs' AS Slot", "1 AS `a.b`"
    )
    return assign_shards(df, fit_shard_tree(df, dimensions, **fit_options))


def compute_shard_sizes(rows):
    totals = Counter()
    for row in rows:
        totals[row.shard] += row.size or 0
    return totals


def has_contiguous_slots(rows):
    counts = Counter(row.shard for row in rows)
    return {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in counts for slot in range(counts[shard])
    }


def test_splits_at_weighted_median(spark):
    rng = random.Random(3)
    rows = [(doc_id, rng.randint(1, 500), "s", rng.random()) for doc_id in range(400)]
    sorted_rows = sorted(rows, key=lambda row: row[3])
    half_size = sum(row[1] for row in rows) / 2
    best_split = min(
        range(len(rows)),
        key=lambda split: abs(sum(row[1] for row in sorted_rows[:split]) - half_size),
    )
    result = fit_and_assign_shards(
        spark, rows, ["source", "x"], shards=2, tolerance=0
    ).collect()
    assert {row.doc_id for row in result if row.shard == 0} == {
        row[0] for row in sorted_rows[:best_split]
    }


def test_shards_reach_target_size_with_skewed_keys(spark, tmp_path):
    rows = [
        (n, 10, "hot", 1.0) if n % 3 else (n, 10, f"s{n % 7}", float(n))
        for n in range(3_000)
    ]
    write_shards(
        fit_and_assign_shards(spark, rows, ["source", "x"], target_bytes=6_000),
        str(tmp_path / "shards"),
    )
    tables = [pq.read_table(tmp_path / f"shards/shard={shard}") for shard in range(5)]
    assert all(
        abs(len(table) - 600) <= 2
        and table["slot"].to_pylist() == list(range(len(table)))
        for table in tables
    )
    assert sum(map(len, tables)) == len(rows)


def test_splits_on_widest_dimension(spark):
    grid_df = spark.range(400).selectExpr(
        "id AS doc_id", "1 AS size", "id % 20 AS x", "1000 * (id div 20) AS y"
    )
    result = assign_shards(
        grid_df, fit_shard_tree(grid_df, ["x", "y"], shards=4)
    ).collect()
    assert all(row.shard == 2 * (row.x >= 10) + (row.y >= 10_000) for row in result)


def test_assigns_slots_to_all_edge_case_rows(spark):
    rows = [
        (None, None, None, None),
        (1, 5, "a", math.nan),
        (2, 10**12, "a", math.inf),
        (3, 0, "", -1e308),
    ]
    rows += [(4, 7, "b", 1e308)] * 3
    result = fit_and_assign_shards(spark, rows, ["x", "source"], shards=3)
    assert result.columns == [
        "doc_id",
        "size",
        "source",
        "x",
        "keys",
        "a.b",
        "shard",
        "slot",
    ]
    result = result.collect()
    assert len(result) == len(rows) and has_contiguous_slots(result)
    assert len({row.shard for row in result if row.doc_id == 4}) == 1


def test_shard_count_and_target_bytes_are_mutually_exclusive(spark):
    with pytest.raises(ValueError, match="either"):
        fit_and_assign_shards(spark, [], ["x"], shards=2, target_bytes=5)


def test_query_balances_all_documents_by_byte_size(spark, data_root):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_stored_rows(data_root / "sf0.01", "documents")
    }
    result = document_shards(spark, str(data_root / "sf0.01")).collect()
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in result) == sorted(expected)
    shard_sizes = compute_shard_sizes(result)
    assert set(shard_sizes) == set(range(24)) and has_contiguous_slots(result)
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= max(
        row.size for row in result
    )
