"""Tokenize documents and split the token IDs into segments that fit a training sequence."""

from __future__ import annotations

import os
import struct
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from restitch.llm.arrays import (
    to_byte_buffer,
    from_bytes,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
)
from restitch.llm.tasks import Columns, map_chunks, text_column
from restitch.llm.words import split_words

# Token IDs are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_SEGMENT_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
)

# Together these limits keep worker memory at around 200 MB.
_CHUNK_BYTES = 2 * 2**20
_REMEMBERED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 32

_PUNCTUATION = ".,;:!?"
_LATIN_LETTERS = frozenset(filter(str.isalpha, map(chr, range(256))))
_SPACING_PROBE = " It's 12 o'clock,  (naïve)\tcafé!\n\n- 3.5\r\n? \v東京\fend "
_LETTERS_PROBE = (
    "a",
    "The",
    "Zyxwvutsr,",
    "MiXeD.",
    "it's!",
    "naïve?!",
    "e.g.",
    "x1y;:",
)


class Encoder:
    """A caching wrapper around a ``tokenizers`` tokenizer, loaded once per worker.

    Probe strings determine which of two fast paths leave the token IDs unchanged. If the tokenizer discards whitespace,
    a text's IDs are the concatenation of its words' IDs, so each distinct word is encoded once and cached. If it is
    also case-insensitive and splits off trailing punctuation, variants of a word share a cache entry, and words of only
    ASCII letters go directly to the underlying model. Any other tokenizer encodes whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the per-text offsets. No special tokens are added."""
        if not self._drops_white_space:
            data, offsets = to_byte_buffer(
                pa.array(
                    [self._ids(text) for text in texts.to_pylist()], pa.large_binary()
                )
            )
            return data.view(ID_TYPE), offsets // ID_TYPE.itemsize
        words = split_words(texts)
        codes, vocabulary = words.encode()
        get_cached = self._remembered.get
        encode_word = self._by_parts if self._splits_plain_letters else self._recall
        ids = [
            get_cached(word) or encode_word(word)
            for word in vocabulary.to_numpy(zero_copy_only=False)
        ]
        data, offsets = to_byte_buffer(pa.array(ids, pa.large_binary()).take(codes))
        return data.view(ID_TYPE), offsets[words.offsets] // ID_TYPE.itemsize

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _added_tokens(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _drops_white_space(self) -> bool:
        probe = " ".join([_SPACING_PROBE, *self._added_tokens])
        return self._ids(probe) == b"".join(map(self._ids, probe.split()))

    @cached_property
    def _splits_plain_letters(self) -> bool:
        ids_match = all(
            self._by_parts(word) == self._ids(word)
            for word in [*_LETTERS_PROBE, *self._added_tokens]
        )
        self._remembered.clear()
        return ids_match

    def _ids(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return _pack_ids(encoding.ids)

    def _ids_of_letters(self, letters: str) -> bytes:
        return _pack_ids(
            [token.id for token in self._tokenizer.model.tokenize(letters)]
        )

    def _by_parts(self, word: str) -> bytes:
        stem = word.rstrip(_PUNCTUATION)
        if stem[-1:] not in _LATIN_LETTERS:
            return self._recall(word)
        ids = (
            self._recall(stem.lower(), is_plain=True)
            if stem.isascii() and stem.isalpha()
            else self._recall(stem)
        )
        return ids + self._recall(word[len(stem) :]) if stem != word else ids

    def _recall(self, word: str, is_plain: bool = False) -> bytes:
        if (ids := self._remembered.get(word)) is not None:
            return ids
        ids = self._ids_of_letters(word) if is_plain else self._ids(word)
        if len(self._remembered) >= _REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached early.
            for _ in range(_REMEMBERED_WORDS // 4):
                self._remembered.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._remembered[word] = ids
        return ids


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def tokenize_into_segments(
    documents: DataFrame, tokenizer_file: str | Path, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into segments of ``max_length`` IDs; the last may be shorter.

    Returns ``doc_id``, ``start`` (the segment's token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    (packed `ID_TYPE` bytes). A null or empty text yields one segment containing only ``eos_id``. The tokenizer file is
    read once on the driver and broadcast, so executors do not need a local copy.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(
        Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )

    def tokenize_chunk(chunk: pa.RecordBatch) -> Columns:
        ids, offsets = encoder.value.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        doc_lengths = np.diff(offsets) + 1
        segment_counts = -(-doc_lengths // max_length)
        doc_indices = sizes_to_run_ids(segment_counts)
        starts = concat_ranges(0, segment_counts) * max_length
        segment_lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
        return {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "start": starts,
            "length": segment_lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": from_bytes(
                ids, sizes_to_offsets(segment_lengths) * ID_TYPE.itemsize, pa.binary()
            ),
        }

    return map_chunks(
        documents.select("doc_id", text_column()),
        tokenize_chunk,
        _SEGMENT_SCHEMA,
        _CHUNK_BYTES,
    )
