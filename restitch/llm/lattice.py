"""Multi-probe locality-sensitive hashing (LSH) of unit vectors using the E8 lattice (Jégou et al., 2008)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import numpy as np

# The 240 shortest vectors of E8. Each is the offset to a neighbouring cell that shares a face with the current one.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if np.count_nonzero(root) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each row of eight coordinates (Conway and Sloane, 1982).

    E8 is the integer points with an even sum, together with those points shifted by one half in every coordinate.
    """
    integer_points = _nearest_even_sum(points)
    half_integer_points = _nearest_even_sum(points - 0.5) + 0.5
    is_integer_nearer = np.square(points - integer_points).sum(axis=1) <= np.square(
        points - half_integer_points
    ).sum(axis=1)
    return np.where(is_integer_nearer[:, None], integer_points, half_integer_points)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_cols = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_cols] += np.where(
        points[odd_rows, max_error_cols] >= rounded[odd_rows, max_error_cols], 1, -1
    )
    return rounded


@dataclass(frozen=True)
class LatticeHashing:
    """LSH with ``tables`` independent hash tables, each using ``lattices`` random projections to eight dimensions.

    A cell (hash bucket) consists of one lattice point per projection. ``width`` sets the cell size: the projections of
    a unit vector have standard deviation ``1 / width``. Besides its home cell, a vector probes the ``probes`` cells
    across the nearest faces. More lattices reduce random collisions, which pays off from around a hundred million
    vectors, but require more tables for the same recall. Use `recall_at` to estimate the recall.
    """

    tables: int = 8
    lattices: int = 3
    probes: int = 6
    width: float = 2.2
    seed: int = 0

    def cells(self, vectors: np.ndarray, tables: int | None = None) -> np.ndarray:
        """Return the 64-bit keys of each unit vector's home cell and probed cells in the first ``tables`` tables."""
        tables = self.tables if tables is None else tables
        projections, shifts, multipliers, table_keys = _generate_hash_parameters(
            self, vectors.shape[1]
        )
        columns = slice(0, tables * self.lattices * 8)
        points = (vectors @ projections[:, columns] + shifts[columns]).reshape(-1, 8)
        lattice_points = nearest_e8(points)

        # Keys are linear in the doubled coordinates, so each neighbour's key is a constant offset from the home key.
        doubled = (
            (2 * lattice_points).astype(np.int64).reshape(len(vectors), tables, -1)
        )
        home_keys = (doubled * multipliers[:tables].reshape(tables, -1)).sum(
            axis=2, keepdims=True
        ) + table_keys[:tables, None]
        key_offsets = (multipliers[:tables] @ (2 * ROOTS).astype(np.int64).T).reshape(
            tables, -1
        )
        face_scores = ((points - lattice_points) @ ROOTS.T).reshape(
            len(vectors), tables, -1
        )
        keys = [home_keys]
        for _ in range(self.probes):
            nearest_face = face_scores.argmax(axis=2, keepdims=True)
            np.put_along_axis(face_scores, nearest_face, -np.inf, axis=2)
            keys.append(
                home_keys + key_offsets[np.arange(tables)[:, None], nearest_face]
            )
        return np.concatenate(keys, axis=2)

    def recall_at(self, cosine: float, dimensions: int, trials: int = 2_000) -> float:
        """Estimate recall as the fraction of random pairs with the given cosine that collide in at least one table."""
        rng = np.random.default_rng(self.seed)
        planes = np.linalg.qr(rng.normal(size=(trials, dimensions, 2))).Q
        left_keys = self.cells(planes[:, :, 0])
        right_keys = self.cells(planes @ [cosine, np.sqrt(1 - cosine**2)])
        return float(
            ((left_keys == right_keys[:, :, :1]) | (right_keys == left_keys[:, :, :1]))
            .any(axis=(1, 2))
            .mean()
        )


@lru_cache(maxsize=16)
def _generate_hash_parameters(
    hashing: LatticeHashing, dimensions: int
) -> tuple[np.ndarray, ...]:
    """Generate projections, shifts, key multipliers and table keys. Seeding makes them identical in every task."""
    rng = np.random.default_rng([hashing.seed, dimensions])
    size = hashing.tables * hashing.lattices * 8
    # Orthogonal directions distort distances less than independent ones.
    bases = np.linalg.qr(
        rng.normal(size=(-(-size // dimensions), dimensions, min(dimensions, size)))
    ).Q
    projections = np.hstack(list(bases))[:, :size] * np.sqrt(dimensions) / hashing.width
    keys = rng.integers(-(2**63), 2**63, size + hashing.tables)
    return (
        projections,
        rng.uniform(0, 2, size),
        keys[:size].reshape(hashing.tables, -1, 8),
        keys[size:],
    )
