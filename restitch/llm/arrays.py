"""NumPy and Arrow helpers for vectorized processing of row batches within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the sizes of consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sum_runs(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum the rows of ``values`` within each run. Empty runs sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    nonempty_runs = np.flatnonzero(np.diff(offsets))
    sums[nonempty_runs] = np.add.reduceat(values, offsets[nonempty_runs], dtype=dtype)
    return sums


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized element gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and value offsets of a string or binary array."""
    binary_values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(binary_values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = binary_values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_values) + 1, 8 * binary_values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a ``string`` or ``binary`` array from a byte buffer and offsets. Inverse of `to_byte_buffer`."""
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per run of ``values``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch input sorted by ``key`` so that no group spans batches, and yield each batch with its group slices.

    Each group is buffered in memory in full, so the caller must bound group sizes.
    """
    buffered, boundaries = None, []
    for batch in filter(len, batches):
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        keys = buffered[key].to_numpy()
        boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        if len(boundaries) > 1:
            yield buffered[: boundaries[-1]], [
                slice(*pair) for pair in pairwise(boundaries)
            ]
            buffered = buffered[boundaries[-1] :]
    if boundaries:
        yield buffered, [slice(0, len(buffered))]
