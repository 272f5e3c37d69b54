"""Pack messages, in order, into batches that respect a broker's size limit.

Packing is greedy: a message is added to the open batch if it fits, and otherwise starts a new one. Dividing a
running sum by the limit is not equivalent, since it overfills batches. The open batch's remaining capacity
(the ``room`` column) is the only packing state carried from one chunk of messages to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BATCH_BYTES = 1_048_576

# Event size in bytes, used wherever events are validated, stored or sent.
MESSAGE_BYTES = "(coalesce(octet_length(key), 0) + octet_length(value))"

# Remaining capacity before the first message. Negative so that even an empty message starts a batch.
NO_OPEN_BATCH = -1

# Consecutive sequence numbers per segment of a topic partition. Bounds memory use per task.
SEGMENT_SPAN = 1 << 22

_PARTITION_KEY = ["topic", "partition_no"]
_SEGMENT_KEY = [*_PARTITION_KEY, "segment"]
_SEGMENT_SCHEMA = "topic STRING, partition_no INT, segment BIGINT"


def find_batch_starts(
    sizes: np.ndarray, free_bytes: int, limit: int
) -> tuple[np.ndarray, int]:
    """Return a mask of batch starts and the last batch's remaining capacity. No size may exceed ``limit``."""
    offsets = _running_totals(sizes)
    starts = np.zeros(len(sizes), dtype=bool)
    max_offset = free_bytes
    while (index := np.searchsorted(offsets[1:], max_offset, side="right")) < len(
        sizes
    ):
        if sizes[index] > limit:
            raise ValueError(
                f"a message of {sizes[index]} bytes exceeds the batch limit of {limit} bytes"
            )
        starts[index] = True
        max_offset = offsets[index] + limit
    return starts, int(max_offset - offsets[-1])


def oversize_error_expr(size_expr: str, limit: int) -> str:
    """Return a SQL expression that formats the error message for an oversized event of ``size_expr`` bytes."""
    return f"format_string('an event of %d bytes exceeds the batch limit of {limit:d} bytes', {size_expr})"


def fail_on_oversized(events: DataFrame, limit: int) -> DataFrame:
    """Fail the job if an event exceeds the batch limit, reporting the event's size."""
    checked_value = f"IF({MESSAGE_BYTES} <= {limit:d}, value, raise_error({oversize_error_expr(MESSAGE_BYTES, limit)}))"
    return events.withColumn("value", F.expr(checked_value))


def assign_batch_numbers(events: DataFrame, limit: int = MAX_BATCH_BYTES) -> DataFrame:
    """Add ``batch_no`` and ``lane``, which together identify a batch of at most ``limit`` bytes (see `MESSAGE_BYTES`).

    Backfill events are unordered, so each Spark partition (``lane``) is batched independently, without a shuffle.
    Only event sizes are passed to Python. An event above the limit gets its own batch; see `fail_on_oversized`.
    """

    def compute_batch_numbers(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        free_bytes, batch_count = NO_OPEN_BATCH, 0
        for sizes in chunks:
            starts, free_bytes = find_batch_starts(
                np.minimum(sizes.to_numpy(), limit, dtype=np.int64), free_bytes, limit
            )
            yield pa.array(batch_count + np.cumsum(starts))
            batch_count += starts.sum()

    batch_no = F.arrow_udf(compute_batch_numbers, "BIGINT").asNondeterministic()(
        F.expr(MESSAGE_BYTES)
    )
    return events.withColumns({"batch_no": batch_no, "lane": F.spark_partition_id()})


def batch_by_partition(
    messages: DataFrame, limit: int, segment_span: int = SEGMENT_SPAN
) -> DataFrame:
    """Batch broker messages in ``seq_no`` order within each topic partition.

    Returns ``size_bytes``, ``batch_no`` and an ``outcome``: ``batched``, ``too_large`` for the first message in a
    partition that exceeds the limit, and ``unsent`` for all messages after it.

    Greedy packing is sequential, but a hot partition must not run as a single task. Partitions are split into
    segments, which are summarised in parallel: the end state for every possible starting capacity. A sequential
    scan of just the summaries finds each segment's actual starting state, then segments are packed in parallel.
    """
    message_sizes = (
        messages.filter("body IS NOT NULL")
        .selectExpr(
            *_PARTITION_KEY,
            f"seq_no div {segment_span:d} AS segment",
            "seq_no",
            "octet_length(body) AS size_bytes",
        )
        .distinct()
    )
    summaries = message_sizes.groupBy(*_SEGMENT_KEY).applyInArrow(
        lambda segment: _summarise_segment(segment, limit),
        f"""{_SEGMENT_SCHEMA}, total BIGINT, fails BOOLEAN,
            needs ARRAY<BIGINT>, opens ARRAY<BIGINT>, leaves ARRAY<BIGINT>""",
    )
    entry_states = (
        summaries.repartition(*_PARTITION_KEY)
        .sortWithinPartitions(*_SEGMENT_KEY)
        .mapInArrow(
            _compute_entry_states,
            f"{_SEGMENT_SCHEMA}, room BIGINT, opened BIGINT, failed BOOLEAN",
        )
    )
    return (
        message_sizes.groupBy(*_SEGMENT_KEY)
        .cogroup(entry_states.groupBy(*_SEGMENT_KEY))
        .applyInArrow(
            lambda segment, entry_state: _batch_segment(segment, entry_state, limit),
            f"{_SEGMENT_SCHEMA}, seq_no BIGINT, size_bytes INT, batch_no BIGINT, outcome STRING",
        )
        .select("seq_no", *_PARTITION_KEY, "size_bytes", "batch_no", "outcome")
    )


def _running_totals(sizes: np.ndarray) -> np.ndarray:
    """Return prefix sums: the byte offset of each message, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _sendable_sizes(sorted_messages: pa.Table, limit: int) -> np.ndarray:
    """Return the sizes of the messages before the first oversized one."""
    sizes = sorted_messages["size_bytes"].to_numpy()
    return sizes[np.logical_and.accumulate(sizes <= limit)]


def _summarise_segment(segment: pa.Table, limit: int) -> pa.Table:
    """Compute a segment's end state for each message that could be the first to start a new batch.

    Candidate i applies if the starting capacity is below ``needs[i]`` and at least the previous threshold. The
    segment then starts ``opens[i]`` batches and ends with ``leaves[i]`` bytes of remaining capacity.
    """
    sizes = _sendable_sizes(segment.sort_by("seq_no"), limit)
    offsets = _running_totals(sizes)

    # For a batch starting at each message, find where the next starts; then use pointer doubling to find the last.
    next_start = np.searchsorted(offsets[1:], offsets[:-1] + limit, side="right")
    hops = (next_start < len(sizes)).astype(np.int64)
    last_start = np.where(hops, next_start, np.arange(len(sizes)))
    while hops[last_start].any():
        hops = hops + hops[last_start]
        last_start = last_start[last_start]

    thresholds, first_starts = np.unique(
        offsets[1:][offsets[:-1] <= limit], return_index=True
    )
    summary = {
        "total": offsets[-1],
        "fails": len(sizes) < len(segment),
        "needs": thresholds,
        "opens": hops[first_starts] + 1,
        "leaves": offsets[last_start[first_starts]] + limit - offsets[-1],
    }
    return pa.table(
        {name: segment[name][:1] for name in _SEGMENT_KEY}
        | {name: [value] for name, value in summary.items()}
    )


def _compute_entry_states(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each segment's starting state from summaries sorted by topic, partition and segment."""
    partition_key = None
    free_bytes = NO_OPEN_BATCH
    batch_count = 0
    failed = False
    for chunk in chunks:
        state_rows = []
        for summary in chunk.to_pylist():
            if partition_key != (summary["topic"], summary["partition_no"]):
                partition_key = (summary["topic"], summary["partition_no"])
                free_bytes = NO_OPEN_BATCH
                batch_count = 0
                failed = False
            state_rows.append(
                {"room": free_bytes, "opened": batch_count, "failed": failed}
            )
            index = np.searchsorted(summary["needs"], free_bytes, side="right")
            if index == len(summary["needs"]):
                free_bytes -= summary["total"]
            else:
                free_bytes = summary["leaves"][index]
                batch_count = batch_count + summary["opens"][index]
            failed = failed or summary["fails"]
        states = pa.RecordBatch.from_pylist(state_rows)
        yield pa.record_batch(
            [*chunk.select(_SEGMENT_KEY).columns, *states.columns],
            [*_SEGMENT_KEY, *states.column_names],
        )


def _batch_segment(segment: pa.Table, entry_state: pa.Table, limit: int) -> pa.Table:
    (state,) = entry_state.to_pylist()
    sorted_messages = segment.sort_by("seq_no")
    batch_no = np.zeros(len(sorted_messages), dtype=np.int64)
    outcome = np.full(len(sorted_messages), "unsent", dtype=object)
    if not state["failed"]:
        starts, _ = find_batch_starts(
            _sendable_sizes(sorted_messages, limit), state["room"], limit
        )
        batch_no[: len(starts)] = state["opened"] + np.cumsum(starts)
        outcome[: len(starts)] = "batched"
        outcome[len(starts) : len(starts) + 1] = "too_large"
    with_batch_no = sorted_messages.append_column(
        "batch_no", pa.array(batch_no, mask=batch_no == 0)
    )
    return with_batch_no.append_column("outcome", pa.array(outcome, pa.string()))
