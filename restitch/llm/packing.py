"""Packing pieces into training sequences by shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is built from a histogram of piece lengths, so its size depends on the sequence length rather than
the corpus size. It lists the length patterns to use and the number of sequences for each. Pieces are joined to the
plan on their length and their rank within that length.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restitch.functions.sql import quoted
from restitch.llm.tokens import ID_TYPE
from restitch.operators.skew import with_position

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "first_sequence",
    "first_offset",
    "repeats",
)
_PIECES_PER_BLOCK = 250
_MAX_BLOCKS = 2**16


class Pattern(NamedTuple):
    """A layout shared by ``count`` sequences of ``filled`` tokens, stored as ``runs`` of (length, repeats)."""

    filled: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, count: int) -> Pattern:
        """Return a pattern for ``count`` sequences with a piece appended. It must be no longer than earlier pieces."""
        *earlier_runs, (last_length, repeats) = self.runs
        runs = (
            (*earlier_runs, (last_length, repeats + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.filled + length, runs, count)


def plan_patterns(histogram: Mapping[int, int], max_length: int) -> list[Pattern]:
    """Assign lengths in descending order to the shortest packs, creating new packs when none has room."""
    packs: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0].filled + length <= max_length:
            shortest = heapq.heappop(packs)
            num_placed = min(remaining, shortest.count)
            heapq.heappush(packs, shortest.extended(length, num_placed))
            if num_placed < shortest.count:
                heapq.heappush(
                    packs, shortest._replace(count=shortest.count - num_placed)
                )
            remaining -= num_placed
        # Only a new pack has room for this length, so fill each one before creating the next.
        max_repeats = max_length // length
        for repeats, count in (
            (max_repeats, remaining // max_repeats),
            (remaining % max_repeats, 1),
        ):
            if repeats and count:
                heapq.heappush(
                    packs, Pattern(length * repeats, ((length, repeats),), count)
                )
    return sorted(packs, reverse=True)


def pack_pieces(pieces: DataFrame, max_length: int) -> DataFrame:
    """Add contiguous, 0-based ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length``.

    ``pieces`` is scanned more than once, so it should be materialized. Pieces of equal length are ranked in blocks by
    a hash of ``doc_id`` and ``start``, which is deterministic and avoids skew when most pieces have the same length.
    Duplicate rows are preserved. Raises `ValueError` if a length is null or outside 1 to ``max_length``.
    """
    valid_length = F.when(F.col("length").between(1, max_length), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {max_length}"
        )
    placements = F.broadcast(
        pieces.sparkSession.createDataFrame(
            _build_placements(plan_patterns(histogram, max_length))
        )
    )

    passthrough_columns = (
        F.col(quoted(name))
        for name in pieces.columns
        if name.lower() not in ("sequence_id", "offset")
    )
    piece_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "start"), 32)
    hashed = pieces.select(
        F.struct(*passthrough_columns).alias("piece"),
        "length",
        piece_hash.alias("draw"),
    )
    num_blocks = min(
        math.ceil(max(histogram.values(), default=1) / _PIECES_PER_BLOCK), _MAX_BLOCKS
    )
    ranked = with_position(
        hashed,
        ["length"],
        "draw, piece.doc_id, piece.start",
        f"draw div {2**32 // num_blocks}",
    )
    placed = ranked.join(placements, "length").filter(
        "position BETWEEN first_rank AND last_rank"
    )
    return placed.selectExpr(
        "piece.*",
        "first_sequence + (position - first_rank) div repeats AS sequence_id",
        "first_offset + (position - first_rank) % repeats * length AS offset",
    )


def assemble_sequences(packed: DataFrame, max_length: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` (padded to ``max_length``), ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.rpad(
        ids, max_length * ID_TYPE.itemsize, F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _build_placements(patterns: Sequence[Pattern]) -> pa.Table:
    """Build a lookup table with each pattern run's 1-based rank range and the sequence and offset of its first piece.

    Each length adds at most two patterns, and each pattern has fewer than ``sqrt(2 * max_length)`` runs.
    """
    placements = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += repeats * pattern.count
            placements.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    sequence_id,
                    offset,
                    repeats,
                )
            )
            offset += length * repeats
        sequence_id += pattern.count
    return pa.table(
        list(np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        names=_PLACEMENT_COLUMNS,
    )
