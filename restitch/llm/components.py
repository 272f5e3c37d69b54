"""Connected components of a graph, using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restitch.llm.tasks import Columns, map_batches
from restitch.operators.skew import with_group_aggregates
from restitch.storage.workspace import materialize, materialize_with_sum

EDGE_SCHEMA = "node BIGINT, other BIGINT"

_BATCHES_PER_CONTRACTION = 100


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star, with one edge from every other node to the component's smallest node."""
    node_ids, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = node_indices[: len(src)]
    right = node_indices[len(src) :]
    parent = np.arange(len(node_ids))
    while (roots_differ := left != right).any():
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    is_child = parent != np.arange(len(node_ids))
    return node_ids[is_child], node_ids[parent[is_child]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``node``, ``other``) with its component's smallest node, as ``root``.

    Each iteration is materialized to the shared folder, so losing an executor costs at most one iteration. The
    iteration count is logarithmic in the longest path, and a high-degree node's edges are spread over many tasks.
    """
    while True:
        edges = materialize(
            map_batches(edges.distinct(), _contract, EDGE_SCHEMA), "links"
        )
        symmetric_edges = edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        nodes = symmetric_edges.groupBy("node").agg(
            F.min("other").alias("least"), F.max("other").alias("most")
        )
        # Convergence check: in a star forest, a node with a smaller neighbour has no other neighbours.
        nodes, unconverged_count = materialize_with_sum(
            nodes, "components", "CAST(least < node AND least < most AS INT)"
        )
        if not unconverged_count:
            return nodes.select("node", F.least("node", "least").alias("root"))
        edges = _small_star(_large_star(symmetric_edges))


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch_group in batched(batches, _BATCHES_PER_CONTRACTION):
        edges = pa.concat_batches(batch_group)
        src, dst = contract_to_stars(
            edges["node"].to_numpy(), edges["other"].to_numpy()
        )
        yield {"node": src, "other": dst}


def _large_star(symmetric_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    with_min_neighbour = with_group_aggregates(
        symmetric_edges, "node", "other", least=F.min("other")
    )
    return with_min_neighbour.filter("other > node").selectExpr(
        "other AS node", "least(node, least) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    with_min_neighbour = with_group_aggregates(
        edges, "node", "other", least=F.min("other")
    )
    return with_min_neighbour.selectExpr(
        "IF(other = least, node, other) AS node", "least AS other"
    )
