"""Group near-duplicate embeddings: `LatticeHashing` generates candidate pairs, verified by exact cosine similarity.

In each hash table, a vector is a *resident* of its home cell and a *visitor* of that cell and every cell it probes.
A cell's visitors are compared with its residents by matrix multiplication, in tiles of bounded size. Each tile emits
a link count and one spanning edge per vector instead of all pairs. To avoid double counting, a pair is counted only in
the first table where it collides.

Two kinds of hot group skip the quadratic all-pairs comparison. Exact duplicates are collapsed into one weighted vector.
For a cluster of near-duplicates too large for a tile, the vectors within half the threshold angle of its centroid form
a *core*, whose members are all linked by the triangle inequality.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restitch.llm.arrays import sizes_to_offsets, slice_by_size, rebatch_by_key
from restitch.llm.components import connected_components, contract_to_stars
from restitch.llm.frames import bounded_sample
from restitch.llm.lattice import LatticeHashing
from restitch.llm.tasks import Columns, map_batches
from restitch.llm.visits import PROBE_DTYPE, find_candidate_probes
from restitch.operators.skew import (
    explode_salts,
    salt,
    collect_salts,
    with_group_aggregates,
)
from restitch.storage.workspace import materialize, materialize_with_sum

SIMILARITY_THRESHOLD = 0.95
TILE_SIZE = 512
# Number of vectors sampled and collected to the driver to find core centroids.
CORE_SAMPLE_SIZE = 2_048

_MIN_CLUSTER_SIZE = 4
_HASH_BATCH_SIZE = 256
# Most tiles hold two or three vectors, so adjacent tiles are batched into one matrix product of up to this many rows.
_COMPARISON_BATCH_SIZE = 256


def group_embeddings(
    vectors: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    hashing: LatticeHashing = LatticeHashing(),
    *,
    tile_side: int = TILE_SIZE,
    core_sample: int = CORE_SAMPLE_SIZE,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each input row of ``vec_id`` and ``embedding``.

    Two rows are linked if their hashes collide and their double-precision cosine similarity is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and the row with that id is kept. Duplicate rows
    are linked to each other. Vectors that are null, empty or zero, or contain a null or non-finite value, are never
    linked, nor are vectors of different dimensions. Rows with a null id are linked as usual but never kept.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    rows = vectors.select(
        "vec_id", "embedding", _embedding_digest().alias("digest"), salt("vec_id")
    )
    distinct = (
        rows.filter(F.col("digest").isNotNull())
        .groupBy("digest", "embedding")
        .agg(
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
            collect_salts(),
        )
    )
    nodes, node_count = materialize_with_sum(
        distinct.withColumn("node", F.monotonically_increasing_id()), "vectors", "1"
    )

    sample = bounded_sample(
        nodes.select("digest", "embedding"), "digest", core_sample, node_count
    ).toArrow()
    min_cluster_size = max(
        _MIN_CLUSTER_SIZE, tile_side * len(sample) / max(node_count, 1)
    )
    search = _SimilaritySearch(
        hashing,
        threshold,
        _find_centroids(
            sample["embedding"].combine_chunks(), threshold, min_cluster_size
        ),
    )
    cell_edges = _find_cell_edges(nodes, node_count, search, tile_side)
    edges = materialize(
        cell_edges.union(_find_core_edges(nodes, search)), "vector-links"
    )

    components = connected_components(edges.select("node", "other"))
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    linked = (
        nodes.select("node", "first_id")
        .join(link_counts, "node")
        .join(components, "node")
    )
    linked = with_group_aggregates(linked, "root", "node", least=F.min("first_id"))
    results = nodes.join(
        linked.select("node", "links", "least"), "node", "left"
    ).selectExpr(
        "digest",
        "_salts",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(least, first_id) AS component_id",
    )
    valid = rows.join(explode_salts(results), ["digest", "_salt"]).select(
        "vec_id", "n_links", "component_id"
    )
    invalid = rows.filter(F.col("digest").isNull()).selectExpr("vec_id", "0L", "vec_id")
    return valid.union(invalid).withColumn(
        "kept", F.expr("(vec_id = component_id) IS TRUE")
    )


def _embedding_digest() -> Column:
    """Return a 128-bit hash of the embedding, or null if the embedding is invalid."""
    is_finite = "forall(embedding, x -> (abs(x) < double('inf')) IS TRUE)"
    hex_digest = " || ".join(
        f"lpad(hex(xxhash64({seed}, size(embedding), embedding)), 16, '0')"
        for seed in (1, 2)
    )
    return F.expr(
        f"IF({is_finite} AND exists(embedding, x -> x != 0), unhex({hex_digest}), NULL)"
    )


def _unit_vectors(embeddings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized vectors for each embedding dimension."""
    dims = pc.list_value_length(embeddings).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = (
            embeddings.take(indices)
            .flatten()
            .to_numpy()
            .reshape(-1, dim)
            .astype(np.float64)
        )
        # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_centroids(
    sample: pa.Array, threshold: float, min_cluster_size: float
) -> dict[int, np.ndarray]:
    """Return unit centroids of the sampled clusters with at least ``min_cluster_size`` members, keyed by dimension."""
    centroids_by_dim = {}
    for _, vectors in _unit_vectors(sample):
        adjacency = vectors @ vectors.T >= threshold
        centroids = []
        degrees = adjacency.sum(axis=1)
        while degrees.max() >= min_cluster_size:
            members = adjacency[degrees.argmax()].copy()
            centroids.append(vectors[members].mean(axis=0))
            degrees -= adjacency[:, members].sum(axis=1)
            adjacency[:, members] = False
        if centroids:
            centroids_by_dim[vectors.shape[1]] = centroids / np.linalg.norm(
                centroids, axis=1, keepdims=True
            )
    return centroids_by_dim


@dataclass(frozen=True)
class _SimilaritySearch:
    """Executor-side hashing, core assignment and comparison of vectors."""

    hashing: LatticeHashing
    threshold: float
    centres: dict[int, np.ndarray]

    def cores_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the first core containing each unit vector, or -1 if there is none."""
        dim = vectors.shape[1]
        if dim not in self.centres:
            return np.full(len(vectors), -1)
        in_core = (
            vectors @ self.centres[dim].T > math.sqrt((1 + self.threshold) / 2) + 1e-9
        )
        return np.where(in_core.any(axis=1), (dim << 32) + in_core.argmax(axis=1), -1)

    def members(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for indices, vectors in _unit_vectors(batch["embedding"]):
                core_ids = self.cores_of(vectors)
                core_rows = batch.take(indices[core_ids >= 0])
                yield {
                    "node": core_rows["node"],
                    "copies": core_rows["copies"],
                    "core": core_ids[core_ids >= 0],
                }

    def visits(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a `PROBE_DTYPE` record for each home cell and probed cell of each vector."""
        results = []
        for chunk in (
            batch.slice(start, _HASH_BATCH_SIZE)
            for start in range(0, len(batch), _HASH_BATCH_SIZE)
        ):
            for indices, vectors in _unit_vectors(chunk["embedding"]):
                cells = self.hashing.cells(vectors).T
                probe_idx, table_idx, _ = np.indices(cells.shape, sparse=True)
                probes = np.zeros(cells.shape, PROBE_DTYPE)
                probes["cell"], probes["table"], probes["lives"] = (
                    cells,
                    table_idx,
                    probe_idx == 0,
                )
                probes["node"], probes["core"] = chunk["node"].to_numpy()[
                    indices
                ], self.cores_of(vectors)
                results.append(probes.ravel())
        return np.concatenate(results)

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, _ in rebatch_by_key(batches, "tile"):
            for indices, vectors in _unit_vectors(batch["embedding"]):
                names = ["tile", "node", "copies", "table", "lives", "visits"]
                columns = [
                    batch[name].to_numpy(zero_copy_only=False)[indices]
                    for name in names
                ]
                rows = np.asarray(
                    np.rec.fromarrays(
                        [*columns, self.cores_of(vectors)], names=[*names, "core"]
                    )
                )
                tile_sizes = np.unique(rows["tile"], return_counts=True)[1]
                splits = sizes_to_offsets(tile_sizes)[
                    [
                        chunk.stop
                        for chunk in slice_by_size(tile_sizes, _COMPARISON_BATCH_SIZE)
                    ][:-1]
                ]
                results = map(
                    self._compare_tiles,
                    np.split(rows, splits),
                    np.split(vectors, splits),
                )
                if edges := [result for result in results if result is not None]:
                    yield dict(
                        zip(("node", "links", "other"), np.concatenate(edges, axis=1))
                    )

    def _compare_tiles(
        self, rows: np.ndarray, vectors: np.ndarray
    ) -> np.ndarray | None:
        """Return the node, link count and a node in the same component for each vector linked in these tiles."""
        matched, inverse = np.unique(
            self._close_pairs(rows, vectors), return_inverse=True
        )
        if not len(matched):
            return None
        rows = rows[matched]
        visitor_idx, resident_idx = self._first_meetings(
            rows, vectors[matched], *inverse.reshape(2, -1)
        )

        link_counts = np.zeros(len(rows), np.int64)
        parents = np.arange(len(rows))
        np.add.at(link_counts, visitor_idx, rows["copies"][resident_idx])
        np.add.at(link_counts, resident_idx, rows["copies"][visitor_idx])
        leaves, roots = contract_to_stars(visitor_idx, resident_idx)
        parents[leaves] = roots
        return np.stack([rows["node"], link_counts, rows["node"][parents]])[
            :, link_counts > 0
        ]

    def _close_pairs(self, rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return the visitor-resident pairs in each tile that meet the threshold, excluding pairs within a core."""
        visitors = np.flatnonzero(rows["visits"])
        residents = np.flatnonzero(rows["lives"])
        tiles = rows["tile"]
        groups = np.where(rows["core"] < 0, rows["node"], -1 - rows["core"])
        is_candidate = (tiles[visitors, None] == tiles[residents]) & (
            groups[visitors, None] != groups[residents]
        )
        row_idx, col_idx = np.nonzero(
            is_candidate & (vectors[visitors] @ vectors[residents].T >= self.threshold)
        )
        return np.stack([visitors[row_idx], residents[col_idx]])

    def _first_meetings(
        self,
        rows: np.ndarray,
        vectors: np.ndarray,
        visitor_idx: np.ndarray,
        resident_idx: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Drop pairs that collided in an earlier table. For mutual probes, keep the smaller node id as the visitor."""
        last_table = int(rows["table"].max())
        cells = self.hashing.cells(vectors, last_table + 1)
        for table in range(last_table):
            collides = _probes_home_cell(
                cells[:, table], visitor_idx, resident_idx
            ) | _probes_home_cell(cells[:, table], resident_idx, visitor_idx)
            is_new = ~collides | (rows["table"][visitor_idx] <= table)
            visitor_idx = visitor_idx[is_new]
            resident_idx = resident_idx[is_new]
        current_cells = cells[np.arange(len(rows)), rows["table"]]
        is_canonical = ~_probes_home_cell(current_cells, resident_idx, visitor_idx) | (
            rows["node"][visitor_idx] < rows["node"][resident_idx]
        )
        return visitor_idx[is_canonical], resident_idx[is_canonical]


def _probes_home_cell(
    cells: np.ndarray, visitor_idx: np.ndarray, resident_idx: np.ndarray
) -> np.ndarray:
    """Return whether the visitor probes the resident's home cell, for each pair of row indices."""
    return (cells[visitor_idx] == cells[resident_idx, :1]).any(axis=1)


def _find_core_edges(nodes: DataFrame, search: _SimilaritySearch) -> DataFrame:
    """Return each core member's ``node``, its count of ``links`` in the core, and the smallest member as ``other``."""
    schema = "node BIGINT, copies BIGINT, core BIGINT"
    members = materialize(
        map_batches(
            nodes.select("node", "copies", "embedding"), search.members, schema
        ),
        "cores",
    )
    with_core_stats = with_group_aggregates(
        members, "core", "node", size=F.sum("copies"), other=F.min("node")
    )
    return with_core_stats.selectExpr("node", "size - copies AS links", "other")


def _find_cell_edges(
    nodes: DataFrame, node_count: int, search: _SimilaritySearch, tile_side: int
) -> DataFrame:
    """Find edges within cells, counting probes first so embeddings are joined only for cells with candidate pairs."""
    probe_count = node_count * search.hashing.tables * (1 + search.hashing.probes)
    probes = with_group_aggregates(
        materialize(
            find_candidate_probes(
                nodes.select("node", "embedding"), search.visits, probe_count
            ),
            "visits",
        ),
        "cell",
        "node",
        having="residents > 0 AND visitors > 1",
        visitors=F.count("*"),
        residents=F.count_if("lives"),
        core_visitors=F.expr("IF(min(core) = max(core), count(core), 0)"),
        core_residents=F.expr(
            "IF(min(core) = max(core), count_if(lives AND core IS NOT NULL), 0)"
        ),
    )
    assignments = _assign_tiles(probes, tile_side).join(
        nodes.select("node", "copies", "embedding"), "node"
    )
    tiles = assignments.selectExpr(
        "node", "copies", "table", "embedding", "inline(seats)"
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", "node", "lives"
    )
    return map_batches(
        sorted_tiles, search.compare, "node BIGINT, links BIGINT, other BIGINT"
    )


def _assign_tiles(probes: DataFrame, tile_side: int) -> DataFrame:
    """Assign each probe to a row of tiles as a visitor and, in its home cell, a column of tiles as a resident.

    A cell's visitors and residents are each hash-partitioned into blocks of about ``tile_side`` rows. If exactly one
    core has members in the cell, they go into separate trailing blocks, which are never paired with each other.
    """
    in_core = "(core IS NOT NULL AND core_visitors > 0)"

    def build_block_exprs(role: str) -> list[str]:
        regular_blocks, core_blocks = (
            f"CAST(ceil(({size}) / {tile_side}) AS INT)"
            for size in (f"{role} - core_{role}", f"core_{role}")
        )
        bucket = f"pmod(hash(node), greatest(IF({in_core}, {core_blocks}, {regular_blocks}), 1))"
        return [
            f"IF({in_core}, {regular_blocks}, 0) + {bucket} AS own_{role}",
            f"{regular_blocks} + IF({in_core}, 0, {core_blocks}) AS {role}",
        ]

    visitor_tiles = """transform(array_repeat(0, residents), (_, block) -> struct(
        xxhash64(cell, own_visitors, block) AS tile, true AS visits, lives AND block = own_residents AS lives))"""
    resident_tiles = """transform(array_repeat(0, IF(lives, visitors, 0)), (_, block) -> IF(block = own_visitors, NULL,
        struct(xxhash64(cell, block, own_residents) AS tile, false AS visits, true AS lives)))"""
    return (
        probes.selectExpr(
            "cell",
            "node",
            "table",
            "lives",
            *build_block_exprs("visitors"),
            *build_block_exprs("residents"),
        )
        .selectExpr(
            "node",
            "table",
            f"{visitor_tiles} || array_compact({resident_tiles}) AS seats",
        )
        .filter("size(seats) > 0")
    )
