"""Tests for the positional index and benchmark contamination detection."""

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from restitch.llm.arrays import sizes_to_offsets
from restitch.llm.decontamination import (
    drop_contaminated,
    find_matches,
    summarize_matches,
)
from restitch.llm.postings import PositionalIndex, decode_positions, encode_positions
from restitch.llm.queries import CONTAMINATION_SQL, benchmark_contamination
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, create_documents_df

ITEM_SCHEMA = "item_id LONG, text STRING"


def generate_random_text(rng, num_words):
    return "".join(
        rng.choice(["a", "B", "c7", "É"]) + rng.choice([" ", ", ", "_", "\n"])
        for _ in range(num_words)
    )


RNG = random.Random(5)
ROWS = list(
    enumerate(
        [
            *(generate_random_text(RNG, RNG.randint(0, 50)) for _ in range(60)),
            *EDGE_CASE_TEXTS,
            "a " * 5_000,
        ]
    )
)
ROWS += [
    ROWS[3],
    (None, ROWS[4][1]),
    (3, "two words"),
    (200, "across the"),
    (201, "border"),
]
ITEMS = list(
    enumerate(
        [
            *(generate_random_text(RNG, num_words) for num_words in (3, 4, 5, 9, 20)),
            "a " * 30,
            "two, Words",
            None,
            "?",
        ]
    )
)
ITEMS += [ITEMS[1], (1, "x"), (None, "12345"), (30, "the border"), (31, "é É é")]


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def windows(text, size):
    words = terms(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size, 0) + 1)
    } - {()}


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    index_dir = str(tmp_path_factory.mktemp("index") / "postings")
    PositionalIndex.build(
        create_documents_df(spark, ROWS).repartitionByRange(2, "doc_id").sort("doc_id"),
        index_dir,
        900,
    )
    return PositionalIndex.open(spark, index_dir)


@settings(max_examples=100)
@given(st.lists(st.sets(st.integers(0, 2**31 - 1), min_size=1).map(sorted)))
def test_position_encoding_round_trips(position_lists):
    positions = np.array(sum(position_lists, []), np.int64)
    offsets = sizes_to_offsets([len(values) for values in position_lists])
    decoded = decode_positions(encode_positions(positions, offsets))
    assert (decoded[0].tolist(), decoded[1].tolist()) == (
        positions.tolist(),
        offsets.tolist(),
    )


@pytest.mark.parametrize("block_bytes", [10**6, 120])
def test_exact_search_matches_brute_force(spark, index, block_bytes):
    expected = Counter()
    for doc_id, text in ROWS:
        words, matched_positions, matched_item_ids = terms(text), set(), set()
        for item_id, item_text in ITEMS:
            for window in windows(item_text, 4):
                for start in (
                    n
                    for n in range(len(words))
                    if tuple(words[n : n + len(window)]) == window
                ):
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        expected[
            doc_id,
            len(words),
            len(matched_positions),
            tuple(sorted(matched_item_ids - {None})),
        ] += 1
    matches = find_matches(
        index,
        spark.createDataFrame(ITEMS, ITEM_SCHEMA),
        window=4,
        block_bytes=block_bytes,
    )
    assert (
        Counter(
            (*row[:3], tuple(row.item_ids))
            for row in summarize_matches(index, matches).collect()
        )
        == expected
    )


def test_proximity_search_matches_brute_force(spark, index):
    def has_proximity_match(window, words):
        spans = (
            iter(words[start : start + len(window) + 2]) for start in range(len(words))
        )
        return any(all(word in span for word in window) for span in spans)

    expected = {
        (doc_id, item_id)
        for doc_id, text in ROWS
        for item_id, item_text in ITEMS
        if any(
            has_proximity_match(window, terms(text)) for window in windows(item_text, 6)
        )
    }
    matches = find_matches(
        index, spark.createDataFrame(ITEMS, ITEM_SCHEMA), window=6, slop=2
    ).collect()
    assert {(row.doc_id, row.item_id) for row in matches} == expected


def test_matches_include_span_and_exact_flag(spark):
    documents = create_documents_df(
        spark,
        [(1, "so: one two three four. Then one two and three"), (2, "three two one")],
    )
    items = spark.createDataFrame(
        [("quiz", "One two three four")], "item_id STRING, text STRING"
    )
    matches = find_matches(PositionalIndex.build(documents), items, window=3, slop=1)
    actual = matches.select("doc_id", "item_id", "start", "stop", "exact").collect()
    assert sorted(actual) == [(1, "quiz", 1, 5, True), (1, "quiz", 6, 10, False)]


def test_only_contaminated_rows_are_dropped(spark):
    documents = create_documents_df(
        spark,
        [(1, "a leak"), (1, "clean"), (None, "LEAK!"), (None, "leaky"), (2, None)],
    )
    decontaminated = drop_contaminated(
        documents, spark.createDataFrame([(1, "leak")], ITEM_SCHEMA)
    )
    assert decontaminated.columns == documents.columns
    assert {row[:2] for row in decontaminated.collect()} == {
        (1, "clean"),
        (None, "leaky"),
        (2, None),
    }


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir / name}.parquet'")
    result = sorted(benchmark_contamination(spark, str(data_dir)).collect())
    assert result == sorted(conn.sql(CONTAMINATION_SQL).fetchall())
    assert any(row.contaminated for row in result)
