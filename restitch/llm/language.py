"""Word-based language identification with backoff to shorter and shorter character n-grams (Jauhiainen et al., 2016)."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restitch.llm.arrays import (
    to_byte_buffer,
    from_bytes,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    sum_runs,
    slice_by_size,
)
from restitch.llm.frames import keep_most_frequent
from restitch.llm.tasks import Columns, map_chunks, map_texts, text_column
from restitch.llm.words import Words, split_words
from restitch.storage.workspace import materialize

UNDETERMINED = "und"

# A feature unseen in a language is assigned a log frequency this far below that of the rarest known feature.
_PENALTY = 1.0
_WHOLE_WORD_SIZE = 0
_COUNTS_SCHEMA = "lang STRING, size INT, text STRING, count BIGINT"
_NGRAM_CHUNK_BYTES = 2**18


@dataclass(frozen=True)
class FrequencyTable:
    """A sparse (CSR) table of per-language log frequencies for words, or for n-grams of one size.

    The entries for feature ``i`` span ``offsets[i]`` to ``offsets[i + 1]``. ``gains`` are log frequencies relative to
    that of an unseen feature, so unseen features need no entry.
    """

    features: pa.StringArray
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def average_into(
        self, scores: np.ndarray, features: pa.Array, row_ids: np.ndarray
    ) -> np.ndarray:
        """Add the mean gains of each row's known features to ``scores`` in place. Return a mask of the matched rows."""
        feature_ids = (
            pc.index_in(features, value_set=self.features).fill_null(-1).to_numpy()
        )
        feature_ids, row_ids = feature_ids[feature_ids >= 0], row_ids[feature_ids >= 0]
        match_counts = np.bincount(row_ids, minlength=len(scores))
        sizes = self.offsets[feature_ids + 1] - self.offsets[feature_ids]
        entries = concat_ranges(self.offsets[feature_ids], sizes)
        entry_rows = np.repeat(row_ids, sizes)
        np.add.at(
            scores.ravel(),
            entry_rows * scores.shape[1] + self.languages[entries],
            self.gains[entries] / match_counts[entry_rows],
        )
        return match_counts > 0


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels, a word frequency table, and n-gram frequency tables keyed by size."""

    languages: tuple[str, ...]
    words: FrequencyTable
    ngrams: dict[int, FrequencyTable]

    def predict(self, texts: pa.Array) -> Columns:
        """Return ``lang_pred`` and ``score`` for a chunk of texts; see `identify_languages`."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words = _tokenize(texts)
        word_ids, vocabulary = words.encode()
        totals = np.column_stack(
            [
                sum_runs(gains[word_ids], words.offsets)
                for gains in self._score_words(vocabulary).T
            ]
        )
        # Words in a text are not independent, so divide the log odds by the square root of the word count.
        odds = np.exp(
            (totals - totals.max(axis=1, keepdims=True))
            / np.sqrt(np.maximum(words.counts, 1))[:, None]
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        predictions = np.where(has_letter, totals.argmax(axis=1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED])
        return {
            "lang_pred": labels.take(predictions),
            "score": has_letter / odds.sum(axis=1),
        }

    def _score_words(self, words: pa.Array) -> np.ndarray:
        scores = np.zeros((len(words), len(self.languages)))
        unseen = np.flatnonzero(
            ~self.words.average_into(scores, words, np.arange(len(words)))
        )
        for chunk in slice_by_size(
            pc.binary_length(words).to_numpy()[unseen], _NGRAM_CHUNK_BYTES
        ):
            unscored = unseen[chunk]
            for size in sorted(self.ngrams, reverse=True):
                ngrams, word_ids = _extract_ngrams(words.take(unscored), size)
                unscored = unscored[
                    ~self.ngrams[size].average_into(scores, ngrams, unscored[word_ids])[
                        unscored
                    ]
                ]
        return scores


def train_language_model(
    documents: DataFrame, *, longest_ngram: int = 4, max_features: int = 1_000_000
) -> LanguageModel:
    """Train a model from the per-language word and n-gram counts of all documents with a non-null ``lang``.

    Words are lowercased runs of letters. N-grams are counted once per distinct word, because they are only used to
    score rare words. The model is broadcast, so it is capped at ``max_features`` entries, split evenly across languages
    and feature sizes; pruned words are scored by their n-grams. Input rows are not deduplicated.
    """
    labelled = documents.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text_column()
    )
    word_counts = materialize(
        _sum_counts(map_chunks(labelled, _count_words, _COUNTS_SCHEMA)),
        "language-words",
    )
    ngram_counts = map_chunks(
        word_counts.select("lang", "text"),
        partial(_count_ngrams, longest_ngram),
        _COUNTS_SCHEMA,
        _NGRAM_CHUNK_BYTES,
    )
    counts = word_counts.unionByName(
        materialize(_sum_counts(ngram_counts), "language-ngrams")
    )

    totals = materialize(
        counts.groupBy("lang", "size").agg(F.sum("count").alias("total")),
        "language-totals",
    )
    group_count = totals.count()
    if group_count > max_features:
        raise ValueError(f"{max_features} features are too few for so many languages")
    top_features = keep_most_frequent(
        counts, max_features // max(group_count, 1), per=["lang", "size"]
    )
    log_frequency = F.log(F.col("count") / F.col("total")).alias("log_frequency")
    entries = (
        top_features.join(F.broadcast(totals), ["lang", "size"])
        .select("lang", "size", "text", log_frequency)
        .toArrow()
    )

    languages = pc.unique(entries["lang"]).sort()
    tables = {
        size: _build_frequency_table(
            entries.filter(pc.field("size") == size), languages
        )
        for size in range(longest_ngram + 1)
    }
    return LanguageModel(
        tuple(languages.to_pylist()), tables.pop(_WHOLE_WORD_SIZE), tables
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language by word frequency, and its confidence ``score`` from 0 to 1.

    Out-of-vocabulary words are scored by the mean over their longest known n-grams. Ties go to the language that sorts
    first, and text in an unknown script scores ``1 / len(model.languages)``. Text that is null or has no letters is
    labelled ``und`` with score 0, as is all text if the model has no languages.
    """
    return documents.withColumns(_prediction_columns(documents, model))


def keep_known_languages(
    documents: DataFrame, model: LanguageModel, min_margin: float = 0.1
) -> DataFrame:
    """Keep the documents written in one of the model's languages, leaving the schema unchanged.

    A document's score must exceed the uniform baseline by at least ``min_margin * (1 - baseline)``. Texts without
    letters are always dropped. If the model has no languages, all other documents are kept.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    baseline = 1 / len(model.languages)
    return documents.filter(
        _prediction_columns(documents, model)["score"]
        >= baseline + min_margin * (1 - baseline)
    )


def _prediction_columns(
    documents: DataFrame, model: LanguageModel
) -> dict[str, Column]:
    return map_texts(
        documents.sparkSession, model.predict, "lang_pred STRING, score DOUBLE"
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(
        pc.utf8_lower(texts), lambda char: unicodedata.category(char)[0] in "LM"
    )


def _extract_ngrams(words: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Return all n-grams of ``size`` characters and their word indices. Words are space-padded when ``size > 1``."""
    data, word_offsets = to_byte_buffer(
        pc.binary_join_element_wise("", words, "", " ") if size > 1 else words
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_starts = np.searchsorted(char_offsets, word_offsets)
    counts = np.maximum(np.diff(word_starts) - size + 1, 0)
    ngram_starts = concat_ranges(word_starts[:-1], counts)
    lengths = char_offsets[ngram_starts + size] - char_offsets[ngram_starts]
    return from_bytes(
        data[concat_ranges(char_offsets[ngram_starts], lengths)],
        sizes_to_offsets(lengths),
        pa.string(),
    ), sizes_to_run_ids(counts)


def _count_features(
    languages: pa.Array, features: pa.Array, row_ids: np.ndarray, size: int
) -> Columns:
    """Pre-aggregate feature counts by the language of their source rows before the shuffle."""
    languages = languages.dictionary_encode()
    features = features.dictionary_encode()
    language_count = len(languages.dictionary)
    pair_keys = (
        features.indices.to_numpy().astype(np.int64) * language_count
        + languages.indices.to_numpy()[row_ids]
    )
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    return {
        "lang": languages.dictionary.take(pair_keys % language_count),
        "size": pa.array(np.full(len(pair_keys), size, np.int32)),
        "text": features.dictionary.take(pair_keys // language_count),
        "count": pa.array(counts),
    }


def _count_words(documents: pa.RecordBatch) -> Columns:
    words = _tokenize(documents["text"])
    return _count_features(
        documents["lang"], words.values, words.owners, _WHOLE_WORD_SIZE
    )


def _count_ngrams(longest: int, words: pa.RecordBatch) -> Columns:
    tokens = words["text"].cast(pa.string())
    counts_by_size = [
        _count_features(words["lang"], *_extract_ngrams(tokens, size), size)
        for size in range(1, longest + 1)
    ]
    return {
        name: pa.concat_arrays([counts[name] for counts in counts_by_size])
        for name in counts_by_size[0]
    }


def _sum_counts(partial_counts: DataFrame) -> DataFrame:
    return partial_counts.groupBy("lang", "size", "text").agg(
        F.sum("count").alias("count")
    )


def _build_frequency_table(entries: pa.Table, languages: pa.Array) -> FrequencyTable:
    entries = entries.sort_by([("text", "ascending"), ("lang", "ascending")])
    features = entries["text"].combine_chunks().cast(pa.string()).dictionary_encode()
    log_frequencies = entries["log_frequency"].to_numpy()
    return FrequencyTable(
        features.dictionary,
        sizes_to_offsets(np.bincount(features.indices.to_numpy())),
        pc.index_in(entries["lang"], value_set=languages).to_numpy(),
        log_frequencies - log_frequencies.min(initial=0.0) + _PENALTY,
    )
