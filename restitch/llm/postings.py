"""A positional inverted index of a corpus, stored as a Parquet table.

The index is partitioned by document into segments, each covering a few megabytes of text. Building it requires no
shuffle, posting lists stay short even for the most frequent terms, and phrase matches never span segments. Positions
are word offsets within a segment; the segment's directory rows determine where each document starts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restitch.llm.arrays import (
    to_byte_buffer,
    from_bytes,
    sizes_to_offsets,
    concat_ranges,
)
from restitch.llm.frames import text_hash
from restitch.llm.tasks import Columns, map_chunks, text_column
from restitch.llm.words import Words, split_words
from restitch.storage.workspace import new_scratch_path, write_table

SEGMENT_BYTES = 8 * 2**20

# Sentinel term for directory rows. It cannot collide with a real term because words are never empty.
DIRECTORY_TERM = ""

_SCHEMA = "segment BIGINT, term STRING, positions BINARY, row BIGINT, doc_id BIGINT, text_hash BIGINT, n_words BIGINT"


@dataclass(frozen=True)
class PositionalIndex:
    """A stored index. Each segment has one ``positions`` row per ``term`` and one directory row per document."""

    table: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PositionalIndex:
        """Index every word in the documents and write the result to a new ``path`` (a scratch path by default)."""
        # Row numbers may differ between task attempts, but only one attempt's segments are committed.
        rows = documents.select(
            "doc_id",
            text_hash(),
            text_column(),
            F.monotonically_increasing_id().alias("row"),
        )
        segments = map_chunks(rows, _build_postings, _SCHEMA, segment_bytes)
        return cls(
            write_table(
                segments, path or new_scratch_path(documents.sparkSession, "postings")
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load an existing index so it can be reused for other benchmarks."""
        return cls(spark.read.schema(_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return a unique ``row`` number, ``doc_id``, ``text_hash`` and ``n_words`` for each indexed document."""
        return self.table.filter(F.col("row").isNotNull()).select(
            "row", "doc_id", "text_hash", "n_words"
        )


def extract_terms(texts: pa.Array) -> Words:
    """ASCII-lowercase the texts and tokenize them into runs of ASCII letters, digits and non-ASCII characters."""
    return split_words(
        pc.ascii_lower(texts),
        lambda character: character.isalnum() or not character.isascii(),
    )


def encode_positions(positions: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Delta-encode each ascending, non-empty list as varints (7 bits per byte; the high bit marks continuation)."""
    deltas = np.diff(positions, prepend=0)
    deltas[offsets[:-1]] = positions[offsets[:-1]]
    byte_widths = 1 + sum(
        (deltas >= 1 << bits).view(np.int8) for bits in (7, 14, 21, 28)
    )
    byte_offsets = sizes_to_offsets(byte_widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    write_offsets = byte_offsets[:-1]
    while len(deltas):
        has_more = deltas >= 128
        data[write_offsets] = (
            deltas.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        deltas, write_offsets = deltas[has_more] >> 7, write_offsets[has_more] + 1
    return from_bytes(data, byte_offsets[offsets], pa.binary())


def decode_positions(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_positions` into positions and list offsets."""
    data, byte_offsets = to_byte_buffer(encoded)
    last_byte_indices = np.flatnonzero(data < 128)
    shifted_payloads = (data & 127).astype(np.int64) << 7 * concat_ranges(
        0, np.diff(last_byte_indices, prepend=-1)
    )
    prefix_sums = sizes_to_offsets(shifted_payloads)
    offsets = np.searchsorted(last_byte_indices, byte_offsets)
    return (
        prefix_sums[last_byte_indices + 1]
        - np.repeat(prefix_sums[byte_offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def _build_postings(documents: pa.RecordBatch) -> Columns:
    words = extract_terms(documents["text"])
    codes, terms = words.encode()
    postings = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes)))
    positions = encode_positions(
        postings & 0xFFFFFFFF, sizes_to_offsets(np.bincount(codes))
    )
    directory = {name: documents[name] for name in ("row", "doc_id", "text_hash")} | {
        "n_words": pa.array(words.counts)
    }
    return {
        "segment": np.full(len(documents) + len(terms), documents["row"][0].as_py()),
        "term": pa.concat_arrays([pa.repeat(DIRECTORY_TERM, len(documents)), terms]),
        "positions": pa.concat_arrays(
            [pa.nulls(len(documents), pa.binary()), positions]
        ),
        **{
            name: pa.concat_arrays([values, pa.nulls(len(terms), values.type)])
            for name, values in directory.items()
        },
    }
