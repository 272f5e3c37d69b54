"""Find benchmark passages in a corpus by intersecting the posting lists of a `PositionalIndex`."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restitch.llm.arrays import (
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    slice_by_size,
    rebatch_by_key,
)
from restitch.llm.frames import filter_by_keys
from restitch.llm.postings import (
    DIRECTORY_TERM,
    PositionalIndex,
    decode_positions,
    extract_terms,
)
from restitch.llm.tasks import Columns, map_batches, text_column

WINDOW_WORDS = 10
# Approximate text size of each broadcast block of benchmark items. Each block requires one index scan.
BLOCK_BYTES = 16 * 2**20

_WINDOW_BATCH_SIZE = 2**16
_CANDIDATE_BATCH_SIZE = 2**19
_POSITION_STRIDE = 2**31


def find_matches(
    index: PositionalIndex,
    items: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the spans of indexed documents that match windows of the benchmark ``items`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. Items with null text or
    no words have no windows. ``slop`` allows up to that many intervening words in total, as long as the window's
    words stay in order. The shortest match around each occurrence of the window's rarest word is reported.

    Returns ``row``, ``doc_id`` and ``text_hash`` as in `PositionalIndex.documents`, then ``item_id``, the word
    positions ``start`` and ``stop`` (exclusive), and whether the match is ``exact``. Overlapping matches with the
    same item and ``exact`` value are merged. No match is dropped, regardless of how many documents share a passage.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop must not be negative")
    items = items.select("item_id", text_column()).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    queries = (
        _QueryBlock.of(items.filter(block_id == block).toArrow(), window, slop)
        for block in range(num_blocks)
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    return reduce(
        DataFrame.unionByName, (_search(index, block, id_type) for block in queries)
    )


def summarize_matches(index: PositionalIndex, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match) and sorted ``item_ids`` per indexed row.

    Null or empty text has zero words. Items with a null ID count toward ``n_hit`` but are omitted from ``item_ids``.
    """
    preceding = (
        Window.partitionBy("row")
        .orderBy("start", "stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = F.greatest(
        F.col("stop") - F.greatest("start", F.max("stop").over(preceding)), F.lit(0)
    )
    hits = (
        matches.select("row", "item_id", newly_covered.alias("fresh"))
        .groupBy("row")
        .agg(
            F.sum("fresh").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        index.documents()
        .join(hits, "row", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
        )
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, *, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop documents that match any window of a benchmark item, leaving the columns unchanged."""
    matches = find_matches(
        PositionalIndex.build(documents), items, window=window, slop=slop
    )
    return filter_by_keys(documents, matches, "anti")


@dataclass(frozen=True)
class _QueryBlock:
    """A block of benchmark items, with words dictionary-encoded as indices into ``terms``."""

    item_ids: pa.Array
    terms: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    window: int
    slop: int

    @classmethod
    def of(cls, items: pa.Table, window: int, slop: int) -> _QueryBlock:
        words = extract_terms(items["text"].combine_chunks())
        codes, terms = words.encode()
        return cls(
            items["item_id"].combine_chunks(), terms, codes, words.offsets, window, slop
        )

    def windows(
        self, is_present: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield item indices and term codes for windows whose terms are all present, batched by window length."""
        sizes = np.diff(self.offsets)
        lengths = np.minimum(sizes, self.window)
        missing_cumsum = sizes_to_offsets(~is_present[self.codes])
        for length in np.unique(lengths[lengths > 0]):
            counts = np.where(lengths == length, sizes - length + 1, 0)
            item_idx = sizes_to_run_ids(counts)
            starts = concat_ranges(self.offsets[:-1], counts)
            candidates = np.flatnonzero(
                missing_cumsum[starts + length] == missing_cumsum[starts]
            )
            for batch_start in range(0, len(candidates), _WINDOW_BATCH_SIZE):
                batch = candidates[batch_start : batch_start + _WINDOW_BATCH_SIZE]
                yield item_idx[batch], self.codes[
                    starts[batch, None] + np.arange(length)
                ].astype(np.int64)


class _Segment:
    """An index segment's document directory, with its query term postings as sorted, packed (term, position) keys."""

    def __init__(self, rows: pa.RecordBatch, terms: pa.Array):
        is_document = rows["row"].is_valid()
        self.directory = rows.filter(is_document).sort_by("row")
        self.starts = sizes_to_offsets(self.directory["n_words"].to_numpy())
        postings = rows.filter(pc.invert(is_document))
        codes = (
            pc.index_in(postings["term"].cast(pa.string()), value_set=terms)
            .to_numpy()
            .astype(np.int64)
        )
        order = np.argsort(codes)
        positions, offsets = decode_positions(postings["positions"].take(order))
        self.frequency = np.zeros(len(terms), np.int64)
        self.frequency[codes[order]] = np.diff(offsets)
        self._firsts = sizes_to_offsets(self.frequency) + 1
        self._keys = np.concatenate(
            [[-(2**62)], (sizes_to_run_ids(self.frequency) << 32) + positions, [2**62]]
        )

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1

    def occurrences(
        self, windows: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield matches as window indices, starts and stops. The rarest term gives candidates; the rest filter them."""
        by_rarity = np.argsort(self.frequency[windows], axis=1, kind="stable")
        rarest = windows[np.arange(len(windows)), by_rarity[:, 0]]
        for batch in slice_by_size(self.frequency[rarest], _CANDIDATE_BATCH_SIZE):
            sizes = self.frequency[rarest[batch]]
            window_idx = batch.start + sizes_to_run_ids(sizes)
            anchors = (
                self._keys[concat_ranges(self._firsts[rarest[batch]], sizes)]
                & 0xFFFFFFFF
            )
            for rank in range(1, windows.shape[1]):
                column = by_rarity[window_idx, rank]
                offset = column - by_rarity[window_idx, 0]
                earliest = anchors + offset - slop * (offset < 0)
                in_range = (
                    self._next(windows[window_idx, column], earliest) <= earliest + slop
                )
                window_idx = window_idx[in_range]
                anchors = anchors[in_range]
            first, last = self._tightest(
                windows[window_idx], by_rarity[window_idx, 0], anchors
            )
            is_match = (last - first < windows.shape[1] + slop) & (
                self.document_at(first) == self.document_at(last)
            )
            yield window_idx[is_match], first[is_match], last[is_match] + 1

    def _tightest(
        self, windows: np.ndarray, anchor_col: np.ndarray, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the shortest span by expanding from ``anchor_col`` to the nearest position of each successive word."""
        first = last = anchors
        for right_col, left_col in enumerate(reversed(range(windows.shape[1]))):
            last = np.where(
                right_col > anchor_col,
                self._next(windows[:, right_col], last + 1),
                last,
            )
            first = np.where(
                left_col < anchor_col,
                self._previous(windows[:, left_col], first - 1),
                first,
            )
        return first, last

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        base = terms << 32
        return np.minimum(
            self._keys[np.searchsorted(self._keys, base + positions)] - base,
            _POSITION_STRIDE,
        )

    def _previous(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        base = terms << 32
        return np.maximum(
            self._keys[np.searchsorted(self._keys, base + positions, side="right") - 1]
            - base,
            -_POSITION_STRIDE,
        )


def _search(index: PositionalIndex, queries: _QueryBlock, id_type: str) -> DataFrame:
    """Filter the index to the query terms' posting lists, repartition by segment, and search each segment."""
    spark = index.table.sparkSession
    query_terms = spark.createDataFrame(
        pa.table(
            {"term": pa.concat_arrays([queries.terms, pa.array([DIRECTORY_TERM])])}
        )
    )
    postings = (
        index.table.join(F.broadcast(query_terms), "term", "semi")
        .repartition("segment")
        .sortWithinPartitions("segment")
    )
    queries_bc = spark.sparkContext.broadcast(queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows, segments in rebatch_by_key(batches, "segment"):
            yield from (
                _search_segment(
                    _Segment(rows[segment], queries_bc.value.terms), queries_bc.value
                )
                for segment in segments
            )

    schema = f"row BIGINT, doc_id BIGINT, text_hash BIGINT, item_id {id_type}, start BIGINT, stop BIGINT, exact BOOLEAN"
    return map_batches(postings, search_partition, schema)


def _search_segment(segment: _Segment, queries: _QueryBlock) -> Columns:
    # Pack the item index and exact flag into the high bits of both endpoints, so spans merge only if they share both.
    spans = [np.zeros((2, 0), np.int64)]
    for item_idx, windows in queries.windows(segment.frequency > 0):
        for window_idx, start, stop in segment.occurrences(windows, queries.slop):
            group_key = (
                2 * item_idx[window_idx] + (stop - start == windows.shape[1])
            ) << 32
            spans.append(_merge_overlapping(group_key + start, group_key + stop))
    merged = _merge_overlapping(*np.concatenate(spans, axis=1))
    group_key, (start, stop) = merged[0] >> 32, merged & 0xFFFFFFFF
    doc_idx = segment.document_at(start)
    return {
        **{
            name: segment.directory[name].take(doc_idx)
            for name in ("row", "doc_id", "text_hash")
        },
        "item_id": queries.item_ids.take(group_key // 2),
        "start": start - segment.starts[doc_idx],
        "stop": stop - segment.starts[doc_idx],
        "exact": group_key % 2 == 1,
    }


def _merge_overlapping(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    starts, stops = np.sort(starts), np.sort(stops)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] >= stops[:-1]
    return np.stack([starts[is_span_start], stops[np.roll(is_span_start, -1)]])
