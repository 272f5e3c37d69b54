"""Pre-filter hash cell probes, keeping those that may produce a candidate pair of vectors.

Nearly all probes hit an empty cell. Probes are shuffled once, packed into binary blocks by cell bucket, and only
the few that pass the filter are expanded into rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from restitch.llm.arrays import rebatch_by_key
from restitch.llm.tasks import Columns, map_batches
from restitch.operators.skew import core_count

# ``lives`` marks a vector's home cell among those it probes in each hash table. ``core`` is negative if it is in no core.
PROBE_DTYPE = np.dtype(
    [
        ("cell", "<i8"),
        ("node", "<i8"),
        ("table", "<i2"),
        ("lives", "?"),
        ("core", "<i8"),
        ("exempt", "?"),
    ]
)
PROBES_PER_BUCKET = 2**20

_SCHEMA = "cell BIGINT, node BIGINT, table SMALLINT, lives BOOLEAN, core BIGINT"
_HOT_CELL_THRESHOLD = 8
_PLACEHOLDER = -1


def find_candidate_probes(
    vectors: DataFrame,
    generate_probes: Callable[[pa.RecordBatch], np.ndarray],
    num_probes: int,
) -> DataFrame:
    """Return the probes of cells that have a home probe and at least one other probe.

    ``num_probes`` is the total number of probes that ``generate_probes`` produces. The result has ``cell``, ``node``,
    ``table``, ``lives`` and a nullable ``core``. Probes of a hot cell are kept even if it has no home probe.
    Each task holds one bucket at a time, with at most about `PROBES_PER_BUCKET` probes.
    """
    num_buckets = max(
        core_count(vectors.sparkSession), math.ceil(num_probes / PROBES_PER_BUCKET)
    )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            partition_into_blocks(generate_probes(batch), num_buckets)
            for batch in filter(len, batches)
        )

    blocks = map_batches(vectors, build_blocks, "bucket BIGINT, block BINARY")
    return map_batches(
        blocks.repartition("bucket").sortWithinPartitions("bucket"),
        _filter_probes,
        _SCHEMA,
    )


def partition_into_blocks(probes: np.ndarray, num_buckets: int) -> Columns:
    """Partition probes by cell and serialize them into one ``block`` per ``bucket``.

    To avoid skew, probes of a hot cell bypass the filter and are salted across all buckets. The cell's original
    bucket gets one placeholder home probe, so that probes from other batches still find the cell occupied.
    """
    cells, cell_indices, counts = np.unique(
        probes["cell"], return_inverse=True, return_counts=True
    )
    is_hot = counts >= _HOT_CELL_THRESHOLD
    placeholders = np.zeros(is_hot.sum(), PROBE_DTYPE)
    placeholders["cell"], placeholders["node"], placeholders["lives"] = (
        cells[is_hot],
        _PLACEHOLDER,
        True,
    )
    all_probes = np.concatenate([probes, placeholders])
    all_probes["exempt"][: len(probes)] = is_hot[cell_indices]

    bucket_ids = (
        all_probes["cell"] + all_probes["exempt"] * all_probes["node"]
    ) % num_buckets
    order = np.argsort(bucket_ids, kind="stable")
    unique_buckets, starts = np.unique(bucket_ids[order], return_index=True)
    return {
        "bucket": unique_buckets,
        "block": [
            _serialize_probes(chunk)
            for chunk in np.split(all_probes.take(order), starts[1:])
        ],
    }


def _filter_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch, bucket_slices in rebatch_by_key(batches, "bucket"):
        for bucket_slice in bucket_slices:
            probes = _deserialize_probes(batch["block"][bucket_slice])
            _, cell_indices, counts = np.unique(
                probes["cell"], return_inverse=True, return_counts=True
            )
            has_candidates = (counts > 1) & (
                np.bincount(cell_indices, probes["lives"]) > 0
            )
            candidates = probes[
                (has_candidates[cell_indices] | probes["exempt"])
                & (probes["node"] != _PLACEHOLDER)
            ]
            columns = {
                name: np.ascontiguousarray(candidates[name])
                for name in PROBE_DTYPE.names
            }
            yield columns | {
                "core": pa.array(columns["core"], mask=columns["core"] < 0)
            }


def _serialize_probes(probes: np.ndarray) -> bytes:
    """Serialize probes as byte planes, which compress far better in the shuffle than contiguous records."""
    return probes.view(np.uint8).reshape(-1, PROBE_DTYPE.itemsize).T.tobytes()


def _deserialize_probes(blocks: pa.Array) -> np.ndarray:
    byte_planes = np.hstack(
        [
            np.frombuffer(block, np.uint8).reshape(PROBE_DTYPE.itemsize, -1)
            for block in blocks.to_pylist()
        ]
    )
    return np.frombuffer(byte_planes.T.tobytes(), PROBE_DTYPE)
