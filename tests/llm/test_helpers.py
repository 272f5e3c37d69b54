"""Tests for word splitting, chunking, sampling and connected components."""

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from restitch.llm import frames
from restitch.llm.arrays import sum_runs, slice_by_size, rebatch_by_key
from restitch.llm.components import connected_components, contract_to_stars
from restitch.llm.frames import (
    bounded_sample,
    sample_labelled_texts,
    filter_by_keys,
    keep_most_frequent,
    text_hash,
)
from restitch.llm.simhash import fingerprint
from restitch.llm.words import split_words
from tests.llm.corpus import create_documents_df, find_component_roots

TEXTS = st.lists(st.none() | st.text(st.sampled_from("ab \n\vé 東😀\0")))


@settings(max_examples=200)
@given(TEXTS)
def test_split_words_matches_regex(texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert words.values.to_pylist() == [
        word for doc_words in expected for word in doc_words
    ]


def test_slices_respect_size_limit_and_isolate_oversized_items():
    assert list(slice_by_size(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_empty_runs_sum_to_zero():
    assert sum_runs(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]
    assert sum_runs(np.zeros(0), np.array([0, 0])).tolist() == [0]


def test_key_groups_are_not_split_across_batches():
    batches = [
        pa.record_batch({"k": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2, 3], [3], [4])
    ]
    groups = [
        batch[group_slice]["k"].to_pylist()
        for batch, slices in rebatch_by_key(batches, "k")
        for group_slice in slices
    ]
    assert groups == [[1, 1, 1], [2], [3, 3], [4]]


def test_invalid_utf8_bytes_are_replaced(spark):
    # The first text intentionally contains invalid UTF-8.
    texts = spark.sql("VALUES (CAST(X'61FF62' AS STRING)), ('a�b') AS t(text)")
    actual, expected = texts.select(fingerprint(spark)).collect()
    assert actual == expected


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        bounded_sample(
            spark.range(0, 9_000, 1, num_partitions), "id", 50, 9_000
        ).collect()
        for num_partitions in (1, 5)
    )
    assert len(sample_a) == 50 and sample_a == sample_b


def test_labelled_samples_require_id_and_valid_label(spark):
    documents = create_documents_df(
        spark, [(1, "a"), (2, "a"), (3, None), (4, "d"), (5, "e"), (None, "f")]
    )
    label_rows = [(1, 1), (1, 1), (2, 1), (3, 0), (4, None), (5, 7), (None, 1)]
    labels = spark.createDataFrame(label_rows, "doc_id LONG, label INT")
    assert sorted(sample_labelled_texts(documents, labels, 10).collect()) == [
        ("", 0),
        ("a", 1),
    ]


def test_tied_counts_are_all_kept_or_all_dropped(spark):
    counts = spark.createDataFrame(
        [("a", 9), ("b", 5), ("c", 5), ("d", 1)], "word STRING, count LONG"
    )
    for limit, expected in ((0, ""), (2, "a"), (3, "abc")):
        assert {row.word for row in keep_most_frequent(counts, limit).collect()} == set(
            expected
        )


def test_filters_by_keys_without_broadcast_above_threshold(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 1)
    documents = create_documents_df(
        spark, [(1, "a"), (1, "b"), (None, "a"), (None, None)]
    )
    unmatched = filter_by_keys(
        documents, documents.filter("text = 'a'").select("doc_id", text_hash()), "anti"
    )
    assert {row[:2] for row in unmatched.collect()} == {(1, "b"), (None, None)}
    assert "Broadcast" not in unmatched._jdf.queryExecution().executedPlan().toString()


@settings(max_examples=100)
@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30))))
def test_star_contraction_preserves_connectivity(edges):
    nodes, roots = contract_to_stars(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    assert dict(zip(nodes, roots)) == {
        node: root for node, root in expected.items() if node != root
    }


def test_connected_components_of_long_chain_and_star_across_partitions(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2_000, leaf) for leaf in range(1_000, 1_300)),
        (601, 600),
        (600, 601),
    ]
    actual = connected_components(
        spark.createDataFrame([*edges, (500, 500)], "node LONG, other LONG")
    )
    assert dict(actual.collect()) == find_component_roots(
        {node for edge in edges for node in edge}, edges
    )
