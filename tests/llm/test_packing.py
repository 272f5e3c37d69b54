"""Tests for tokenization and histogram-based sequence packing."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from restitch.llm import tokens
from restitch.llm.packing import assemble_sequences, pack_pieces, plan_patterns
from restitch.llm.queries import TOKENIZER_FILE, packed_pieces
from restitch.llm.tokens import Encoder, tokenize_into_segments
from restitch.storage.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_stored_rows,
)

FRAGMENTS = [
    *" \n\t\x1c\u0085 .,'!1aZéÉΣİ́̌東😀",
    "J",
    "'s",
    "'LL",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def tokenizer_file(name=TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"]) / name


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 500)
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(5_000)
    ]
    ids, offsets = Encoder(tokenizer_file(name).read_text()).encode(pa.array(texts))
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=200)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30)))
def test_plan_matches_worst_fit_decreasing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        pack_lengths.sort()
        if pack_lengths and pack_lengths[0] + length <= 20:
            pack_lengths[0] += length
        else:
            pack_lengths.append(length)
    patterns = plan_patterns(histogram, 20)
    packed_histogram = Counter()
    for pattern in patterns:
        assert pattern.filled == sum(
            length * repeats for length, repeats in pattern.runs
        )
        packed_histogram.update(
            {length: repeats * pattern.count for length, repeats in pattern.runs}
        )
    assert packed_histogram == histogram
    assert sorted(
        pattern.filled for pattern in patterns for _ in range(pattern.count)
    ) == sorted(pack_lengths)


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_patterns({length: 10**9 + length**3 for length in range(1, 513)}, 512))
        <= 2 * 512
    )


def test_packed_sequences_preserve_all_document_segments(spark, ids_of):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, n) for n in range(40))]),
        (None, "no id"),
        (3, "x"),
    ]
    segments = materialize(
        tokenize_into_segments(
            create_documents_df(spark, rows), tokenizer_file(), 1, 16
        ),
        "pieces",
    )
    packed = pack_pieces(
        segments.selectExpr(
            "*", "1 AS Offset", "2 AS draw", "3 AS position", "4 AS `a.b`"
        ),
        16,
    )
    sequences = assemble_sequences(packed, 16, pad_id=7).collect()
    actual = Counter()
    for sequence in sequences:
        *segment_tokens, padding = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        assert padding.tolist() == [7] * (16 - sum(sequence.lengths))
        actual.update(zip(sequence.doc_ids, map(tuple, segment_tokens)))
    tokenized_docs = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, tuple(ids[start : start + 16]))
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 16)
    )
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )


def test_rejects_segments_with_oversized_or_null_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.sql(
                "VALUES (1, 0, 9), (2, 0, NULL), (3, 0, 8) AS t(doc_id, start, length)"
            ),
            8,
        )


def test_query_packs_each_token_once_with_low_padding(spark, data_root, ids_of):
    tokens_by_doc = {
        row["doc_id"]: ids_of(row["text"])
        for row in read_stored_rows(data_root / "sf0.001", "documents")
    }
    segments = packed_pieces(spark, str(data_root / "sf0.001")).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.start):
        token_ids = np.array(
            tokens_by_doc[segment.doc_id][
                segment.start : segment.start + segment.length
            ],
            "<u4",
        )
        assert segment.start == doc_offsets[
            segment.doc_id
        ] and segment.doc_tokens == len(tokens_by_doc[segment.doc_id])
        assert segment.ids_crc32 == zlib.crc32(token_ids)
        doc_offsets[segment.doc_id] += segment.length
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) >= 0.98 * 2048 * len(sequence_lengths)
