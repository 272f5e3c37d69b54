"""Tests for SimHash fingerprints, vantage-point trees and near-duplicate grouping."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from restitch.llm.queries import near_duplicate_texts
from restitch.llm.simhash import drop_near_duplicates, fingerprint, group_fingerprints
from restitch.llm.vantage import find_close_pairs, plan_shards, route_to_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_tokenize,
    generate_text,
    find_component_roots,
    read_stored_rows,
)


def reference_fingerprint(text):
    words = reference_tokenize(text)
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_test_fingerprints(count):
    """Generate random fingerprints, their near neighbors, a chain of 3-bit flips and one dense cluster."""
    rng = random.Random(count)

    def flip_bits(point, num_bits, bit_width=64):
        return point ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    points = [rng.getrandbits(64) for _ in range(count)]
    points += [flip_bits(point, rng.randint(1, 5)) for point in points[: count // 2]]
    for _ in range(30):
        points.append(flip_bits(points[-1], 3))
    points += [
        flip_bits(points[0], rng.randint(1, 4), bit_width=32) for _ in range(count // 2)
    ]
    return np.unique(np.array(points, np.uint64))


def brute_force_close_pairs(points, max_distance):
    left, right = np.nonzero(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    )
    return set(zip(points[left].tolist(), points[right].tolist()))


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4])
def test_sharded_search_finds_all_close_pairs(max_distance):
    points = generate_test_fingerprints(2_000)
    actual_pairs = set()
    for tree in plan_shards(points[::10], 150, max_distance):
        for shard, members in route_to_shards(tree, points):
            for left, right in find_close_pairs(members, shard, max_distance):
                actual_pairs.update(
                    zip(
                        np.minimum(left, right).tolist(),
                        np.maximum(left, right).tolist(),
                    )
                )
    assert actual_pairs == brute_force_close_pairs(points, max_distance)


def test_shard_size_and_overlap_are_bounded():
    points = np.random.default_rng(1).integers(0, 2**64, 200_000, np.uint64)
    sizes = [
        len(members)
        for tree in plan_shards(points[:4_000], 256, 3)
        for _, members in route_to_shards(tree, points)
    ]
    assert max(sizes) < 1.5 * 256 * 50 and sum(sizes) < 5 * len(points)


def test_edge_case_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c d",
        "A  b\nc",
        "a a a a a b",
        generate_text(1, 20_000),
    ]
    actual = dict(
        create_documents_df(spark, list(enumerate(texts)))
        .select("doc_id", fingerprint(spark))
        .collect()
    )
    assert [actual[n] % 2**64 for n in range(len(texts))] == [
        reference_fingerprint(text) for text in texts
    ]


def test_groups_match_brute_force_across_many_shards(spark):
    points = generate_test_fingerprints(1_000)
    ids = dict(zip(points.tolist(), random.Random(2).sample(range(10**6), len(points))))
    expected = find_component_roots(
        ids.values(),
        [(ids[left], ids[right]) for left, right in brute_force_close_pairs(points, 3)],
    )
    duplicate_ids = [None, *range(10**6, 10**6 + 1_000)]
    expected |= dict.fromkeys(duplicate_ids, expected[ids[int(points[5])]])
    fingerprints = np.append(points, points[[5] * len(duplicate_ids)]).view(np.int64)
    fingerprints_df = spark.createDataFrame(
        pa.table(
            {"doc_id": [*ids.values(), *duplicate_ids], "fingerprint": fingerprints}
        )
    )
    result = (
        group_fingerprints(fingerprints_df, shard_size=300)
        .select("doc_id", "component_id")
        .collect()
    )
    assert len(result) == len(expected) and dict(result) == expected


def test_deduplication_keeps_one_row_per_group(spark):
    first, second, third, fourth = (generate_text(seed, 3_000) for seed in range(4))
    rows = [
        (5, first),
        (2, first + " more"),
        (None, first),
        (7, second),
        (7, second),
        (8, second),
    ]
    rows += [
        (None, third),
        (None, third + " "),
        (None, third),
        (5, fourth),
        (11, None),
        (10, ""),
        (12, " "),
    ]
    documents_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [(2, first + " more"), (7, second), (None, third), (5, fourth), (10, "")]
    assert Counter(
        (row.doc_id, row.text.strip()) for row in deduplicated_df.collect()
    ) == Counter(expected)


def test_query_matches_brute_force(spark, data_root):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_stored_rows(data_root / "sf0.001", "documents")
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    expected = [
        (n, f"{fingerprints[n]:016x}", root)
        for n, root in find_component_roots(fingerprints, edges).items()
    ]
    assert edges and sorted(
        near_duplicate_texts(spark, str(data_root / "sf0.001")).collect()
    ) == sorted(expected)
