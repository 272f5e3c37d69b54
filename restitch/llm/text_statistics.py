"""Language-agnostic text quality statistics, transformed to be closer to normally distributed."""

from __future__ import annotations

import unicodedata
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from restitch.llm.arrays import to_byte_buffer, sum_runs
from restitch.llm.words import Words, classify_bytes, split_words

# The first three are log-transformed. The rest are ratios, with an arcsine square root transform to stabilize variance.
STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "letterless_words",
    "repeated_words",
    "stuttered_words",
    "repeated_trigrams",
    "repeated_lines",
)

_SENTENCE_MARKS = ".,;:?'\"()-‘’“”«»–—…¿。、，"
_SHORT_WORD_LENGTH = 3


class _CharClass(IntEnum):
    OTHER = 0
    CAPITAL = 1
    DIGIT = 2
    PUNCTUATION = 3
    SYMBOL = 4


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text. A text with no words gets all zeros."""
    words = split_words(texts)
    lines = split_words(texts, lambda character: character not in "\r\n")
    codes, vocabulary = words.encode()
    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    char_counts = sum_runs(word_lengths[codes], words.offsets)
    length_stats = [
        words.counts,
        _safe_ratio(char_counts, words.counts),
        _safe_ratio(words.counts, lines.counts),
    ]

    data, offsets = to_byte_buffer(texts)
    char_classes = classify_bytes(data, _classify_character) * (data & 0xC0 != 0x80)
    class_positions = (
        np.flatnonzero(char_classes == cls.value)
        for cls in _CharClass
        if cls is not _CharClass.OTHER
    )
    ratios = [
        _safe_ratio(np.diff(np.searchsorted(positions, offsets)), char_counts)
        for positions in class_positions
    ]

    has_no_alnum = ~pc.match_substring_regex(vocabulary, r"[\p{L}\p{N}]").to_numpy(
        zero_copy_only=False
    )
    text_indices = words.owners
    consecutive_repeats = text_indices[1:][
        (codes[1:] == codes[:-1]) & (text_indices[1:] == text_indices[:-1])
    ]
    feature_counts = [
        sum_runs((word_lengths <= _SHORT_WORD_LENGTH)[codes], words.offsets),
        sum_runs(has_no_alnum[codes], words.offsets),
        _count_duplicates(codes, text_indices, len(texts)),
        np.bincount(consecutive_repeats, minlength=len(texts)),
        _count_duplicates(*_encode_trigrams(codes, text_indices), len(texts)),
    ]
    ratios += [_safe_ratio(counts, words.counts) for counts in feature_counts] + [
        _duplicate_ratio(lines)
    ]
    return (
        np.column_stack([*np.log1p(length_stats), *np.arcsin(np.sqrt(ratios))])
        * (words.counts > 0)[:, None]
    )


def _classify_character(character: str) -> _CharClass:
    if character.isupper():
        return _CharClass.CAPITAL
    if character.isnumeric():
        return _CharClass.DIGIT
    if character in _SENTENCE_MARKS:
        return _CharClass.PUNCTUATION
    return (
        _CharClass.OTHER
        if character.isspace() or unicodedata.category(character)[0] in "LM"
        else _CharClass.SYMBOL
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _encode_trigrams(
    codes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a collision-free code and the text index for each word trigram that lies within a single text."""
    ngram_codes = codes[:-2]
    for next_codes in (codes[1:-1], codes[2:]):
        ngram_codes = np.unique(
            ngram_codes.astype(np.int64) << 32 | next_codes, return_inverse=True
        )[1]
    in_same_text = text_indices[:-2] == text_indices[2:]
    return ngram_codes[in_same_text], text_indices[2:][in_same_text]


def _count_duplicates(
    codes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count the duplicate codes in each text, excluding first occurrences."""
    pairs = np.sort(text_indices << 32 | codes)
    return np.bincount(pairs[1:][pairs[1:] == pairs[:-1]] >> 32, minlength=num_texts)


def _duplicate_ratio(lines: Words) -> np.ndarray:
    return _safe_ratio(
        _count_duplicates(lines.encode()[0], lines.owners, len(lines.counts)),
        lines.counts,
    )
