"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming distance (Yianilos, 1993).

A node partitions fingerprints by their distance to its vantage point. By the triangle inequality, that distance differs
by at most ``reach`` for two fingerprints that are ``reach`` apart. Extending the inner branch ``reach`` past the radius
therefore keeps every close pair together in at least one branch, so no cross-branch comparisons are needed.

Distances between hashes concentrate around their mean, which makes a wide overlap expensive. However, one of the two
32-bit halves always contains at most half of a close pair's differing bits. One tree is therefore built per half. Its
nodes measure distance on that half with half the overlap, or on all bits where the half does not separate the points.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, count

import numpy as np

HALF_MASKS = (np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF << 32))

_ALL_BITS = HALF_MASKS[0] | HALF_MASKS[1]
_LEAF_SIZE = 512
_VANTAGE_CANDIDATES = 8
_SPLIT_SAMPLE_SIZE = 1_024
# Split a node only if its two branches together need less than this fraction of the node's pairwise comparisons.
_MAX_SPLIT_COST = 0.95


@dataclass(frozen=True)
class Split:
    """A split at Hamming distance ``radius`` from ``vantage``, measured on the bits in ``mask``."""

    vantage: np.uint64
    mask: np.uint64
    radius: int
    reach: int

    def divide(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the points in the inner and outer branches, which overlap by ``reach`` at the boundary."""
        distances = np.bitwise_count((points ^ self.vantage) & self.mask)
        return (
            points[distances <= self.radius + self.reach],
            points[distances > self.radius],
        )


@dataclass(frozen=True)
class Node:
    """A node in the upper levels of a tree. Each child is another node or a shard ID."""

    split: Split
    inner: Node | int
    outer: Node | int


def plan_shards(
    sample: np.ndarray, points_per_shard: int, max_distance: int
) -> list[Node | int]:
    """Build both trees' upper levels until each shard has at most ``points_per_shard`` samples or cannot be split.

    Shard IDs are even in the tree for the low 32 bits and odd in the tree for the high 32 bits.
    """

    def build_tree(
        points: np.ndarray, half_mask: np.uint64, shard_ids: Iterator[int]
    ) -> Node | int:
        split = (
            _choose_split(points, half_mask, max_distance)
            if len(points) > points_per_shard
            else None
        )
        if split is None:
            return next(shard_ids)
        return Node(
            split,
            *(
                build_tree(branch, half_mask, shard_ids)
                for branch in split.divide(points)
            ),
        )

    return [
        build_tree(sample, mask, count(first_id, len(HALF_MASKS)))
        for first_id, mask in enumerate(HALF_MASKS)
    ]


def route_to_shards(
    tree: Node | int, points: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Route points down the tree, yielding ``(shard_id, points)`` for each non-empty shard."""
    if not len(points):
        return
    if isinstance(tree, Node):
        inner, outer = tree.split.divide(points)
        yield from route_to_shards(tree.inner, inner)
        yield from route_to_shards(tree.outer, outer)
    else:
        yield tree, points


def find_close_pairs(
    points: np.ndarray, shard: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build the shard's subtree and yield batches of close pairs from each leaf. Pairs may appear more than once."""
    stack = [points]
    while stack:
        points = stack.pop()
        split = (
            _choose_split(points, HALF_MASKS[shard % len(HALF_MASKS)], max_distance)
            if len(points) > _LEAF_SIZE
            else None
        )
        if split:
            stack.extend(split.divide(points))
            continue
        blocks = [
            points[start : start + _LEAF_SIZE]
            for start in range(0, len(points), _LEAF_SIZE)
        ]
        for left_block, right_block in combinations_with_replacement(blocks, 2):
            is_close = (
                np.bitwise_count(left_block[:, None] ^ right_block) <= max_distance
            )
            left_indices, right_indices = np.divmod(
                np.flatnonzero(is_close), len(right_block)
            )
            if (
                is_distinct := left_block[left_indices] != right_block[right_indices]
            ).any():
                yield left_block[left_indices[is_distinct]], right_block[
                    right_indices[is_distinct]
                ]


def _choose_split(
    points: np.ndarray, half_mask: np.uint64, max_distance: int
) -> Split | None:
    """Choose the candidate vantage point, mask and radius that minimize comparisons, or None if no split helps."""
    sample = points[:: -(-len(points) // _SPLIT_SAMPLE_SIZE)]
    candidates = sample[:: -(-len(sample) // _VANTAGE_CANDIDATES)]
    best_split, best_cost = None, _MAX_SPLIT_COST
    for mask, overlap in ((half_mask, max_distance // 2), (_ALL_BITS, max_distance)):
        distances = np.bitwise_count((candidates[:, None] ^ sample) & mask)
        cdf = np.cumsum(
            [np.bincount(row, minlength=65 + overlap) for row in distances], axis=1
        ) / len(sample)
        costs = cdf[:, overlap:] ** 2 + (1 - cdf[:, :65]) ** 2
        row, radius = np.unravel_index(costs.argmin(), costs.shape)
        if costs[row, radius] < best_cost:
            best_split = Split(candidates[row], mask, int(radius), overlap)
            best_cost = costs[row, radius]
    return best_split
