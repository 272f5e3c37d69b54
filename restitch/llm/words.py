"""Tokenize a batch of texts into words without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from restitch.llm.arrays import (
    to_byte_buffer,
    from_bytes,
    sizes_to_offsets,
    sizes_to_run_ids,
)

# The first code points that take three and four bytes in UTF-8.
_UTF8_WIDTH_THRESHOLDS = (0x800, 0x10000)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, in order. Text ``i`` spans ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.StringArray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return sizes_to_run_ids(self.counts)

    def encode(self) -> tuple[np.ndarray, pa.StringArray]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def is_not_blank(character: str) -> bool:
    """Return True unless ``character`` is one of the six ASCII whitespace characters."""
    return character not in " \t\n\v\f\r"


def classify_bytes(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Label each UTF-8 byte with the class of its character, calling ``classify`` once per distinct character."""
    ascii_table = bytes(classify(chr(code)) for code in range(128)).ljust(256, b"\0")
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii_indices = np.flatnonzero(data >= 128)
    if len(non_ascii_indices):
        code_points = np.frombuffer(
            data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        lookup = np.bincount(code_points)
        unique_code_points = np.flatnonzero(lookup)
        lookup[unique_code_points] = [
            classify(chr(code)) for code in unique_code_points.tolist()
        ]
        classes[non_ascii_indices] = np.repeat(
            lookup[code_points],
            2 + np.searchsorted(_UTF8_WIDTH_THRESHOLDS, code_points, side="right"),
        )
    return classes


def split_words(
    texts: pa.Array, is_word_character: Callable[[str], bool] = is_not_blank
) -> Words:
    """Split each text into maximal runs of word characters. Null texts produce no words."""
    data, text_offsets = to_byte_buffer(texts)
    in_word = classify_bytes(data, is_word_character).view(bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    return Words(
        from_bytes(data[in_word], sizes_to_offsets(ends - starts + 1), pa.string()),
        np.searchsorted(starts, text_offsets),
    )
