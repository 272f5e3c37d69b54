"""Tests for E8 lattice hashing and near-duplicate embedding clustering."""

import math

import numpy as np
import pyarrow as pa
import pytest

from restitch.llm.embedding_dedup import group_embeddings
from restitch.llm.lattice import ROOTS, LatticeHashing, nearest_e8
from restitch.llm.queries import near_duplicate_embeddings
from tests.llm.corpus import find_component_roots, read_stored_rows


def generate_test_vectors():
    """Generate shuffled vectors covering several similarity patterns.

    Includes unrelated vectors, pairs above and below the similarity threshold, a dense cluster with outliers,
    a chain of similar vectors and exact duplicates.
    """
    rng = np.random.default_rng(7)
    base_vectors = rng.normal(size=(300, 64))
    perturbed = base_vectors[:150] + rng.normal(size=(150, 64)) * rng.uniform(
        0.15, 0.45, (150, 1)
    )
    cluster = base_vectors[200] + rng.normal(size=(250, 64)) * rng.choice(
        [0.08, 0.08, 0.27], (250, 1)
    )
    chain = [
        math.cos(step / 5) * base_vectors[201] + math.sin(step / 5) * base_vectors[202]
        for step in range(1, 20)
    ]
    vectors = np.vstack(
        [base_vectors, perturbed, cluster, chain, base_vectors[[0] * 40], cluster[:3]]
    ).astype(np.float32)
    return rng.permutation(vectors)


def normalize_vectors(vectors):
    vectors = np.asarray(vectors, np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_expected_rows(adjacency):
    np.fill_diagonal(adjacency, False)
    roots = find_component_roots(range(len(adjacency)), np.argwhere(adjacency).tolist())
    return [
        (n, adjacency[n].sum(), roots[n], roots[n] == n) for n in range(len(adjacency))
    ]


def collect_embedding_groups(spark, vectors, **options):
    table = pa.table(
        {
            "vec_id": np.arange(len(vectors)),
            "embedding": list(vectors),
            "node": ["theirs"] * len(vectors),
        }
    )
    return sorted(
        group_embeddings(
            spark.createDataFrame(table).repartition(3), **options
        ).collect()
    )


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(1).normal(0, 3, (2_000, 8))
    nearest = nearest_e8(points)
    assert len(ROOTS) == 240 and (nearest.sum(axis=1) % 2 == 0).all()
    assert set(map(frozenset, (nearest % 1).tolist())) == {
        frozenset([0.0]),
        frozenset([0.5]),
    }
    # A point lies in a lattice point's Voronoi cell iff no root vector moves the lattice point closer to it.
    assert ((points - nearest) @ ROOTS.T <= 1 + 1e-12).all()


@pytest.mark.parametrize("dimensions", [3, 64, 768])
def test_multi_probe_improves_recall_at_threshold(dimensions):
    assert LatticeHashing().recall_at(0.95, dimensions) > 0.96
    assert LatticeHashing(probes=0).recall_at(0.95, dimensions) < 0.8


def test_candidate_pairs_are_counted_once_across_tiles(spark):
    vectors = generate_test_vectors()
    unit_vectors = normalize_vectors(vectors)
    cells = LatticeHashing().cells(unit_vectors)
    is_candidate = np.array(
        [
            (probed_cells[None] == cells[:, :, :1]).any(axis=(1, 2))
            for probed_cells in cells
        ]
    )
    expected = build_expected_rows(
        (is_candidate | is_candidate.T) & (unit_vectors @ unit_vectors.T >= 0.95)
    )
    assert (
        collect_embedding_groups(spark, vectors, tile_side=40, core_sample=0)
        == expected
    )


def test_high_recall_and_no_false_positives_against_brute_force(spark):
    vectors = generate_test_vectors()
    expected = build_expected_rows(
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    )
    actual = collect_embedding_groups(spark, vectors, tile_side=40)
    for row, (_, expected_links, expected_root, _) in zip(
        actual, expected, strict=True
    ):
        assert (
            row.n_links <= expected_links
            and expected[row.component_id][2] == expected_root
        )
    assert sum(row.n_links for row in actual) >= 0.99 * sum(
        expected_row[1] for expected_row in expected
    )
    assert sum(
        row.component_id == expected_row[2]
        for row, expected_row in zip(actual, expected)
    ) >= 0.99 * len(vectors)


def test_dense_cluster_is_fully_connected_despite_low_recall_hashing(spark):
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=64) + rng.normal(size=(3_000, 64)) * 0.08
    actual = collect_embedding_groups(
        spark, cluster, hashing=LatticeHashing(tables=1, probes=0, width=0.5)
    )
    assert actual == [(n, len(cluster) - 1, 0, n == 0) for n in range(len(cluster))]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-310, 1e-310]),
        (None, [2.0, 2.1]),
    ]
    rows += [(30, [1.0, 1.0, 0.0]), (31, [-1.0, -1.0]), (40, [5.0]), (40, [5.0])]
    result = group_embeddings(
        spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>")
    ).collect()
    expected = [(n, 0, n, True) for n in [*range(12), 30, 31]] + [(40, 1, 40, True)] * 2
    expected += [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
    assert sorted(map(tuple, result), key=str) == sorted(expected, key=str)


def test_query_matches_brute_force(spark, data_root):
    rows = sorted(
        read_stored_rows(data_root / "sf0.001", "embeddings"),
        key=lambda row: row["vec_id"],
    )
    unit_vectors = normalize_vectors([row["embedding"] for row in rows])
    actual = near_duplicate_embeddings(spark, str(data_root / "sf0.001")).collect()
    assert sorted(actual) == build_expected_rows(unit_vectors @ unit_vectors.T >= 0.95)
