"""Text scoring with a log-bilinear language model and a unigram baseline trained on the same corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-sequence (EOS) token. The network
predicts a bounded set of symbols: the most frequent words, plus classes that group all other words by shape. A word's
probability within its class is proportional to its smoothed count. Counts are exact for the full vocabulary, which
remains a distributed table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restitch.llm.arrays import (
    to_byte_buffer,
    from_bytes,
    to_list_array,
    sizes_to_offsets,
    sum_runs,
    rebatch_by_key,
)
from restitch.llm.frames import keep_most_frequent
from restitch.llm.log_bilinear import Network, TrainingConfig
from restitch.llm.tasks import Columns, map_batches, map_chunks, map_texts, text_column
from restitch.llm.words import Words, split_words
from restitch.operators.skew import core_count
from restitch.storage.workspace import materialize

_SYMBOL_DTYPE = np.dtype("<u2")
_WORKER_GROWTH_FACTOR = 8
_TASKS_PER_CORE = 4
_PARTIAL_SCORES_SCHEMA = "n_tokens BIGINT, n_known BIGINT, by_counts DOUBLE, by_network DOUBLE, rare ARRAY<STRING>"


@dataclass(frozen=True)
class ModelSize:
    """Model size settings. Scoring a token costs about ``(words + classes) * dimensions`` multiplications.

    Counts for the ``broadcast_words`` most frequent words are broadcast; the rest are looked up with a join.
    """

    words: int = 512
    classes: int = 512
    context: int = 3
    dimensions: int = 16
    broadcast_words: int = 2**18

    def __post_init__(self) -> None:
        if (
            not 0 < self.classes <= 2**16 - self.words
            or self.words > self.broadcast_words
        ):
            raise ValueError(
                "a model needs a class, at most 65,536 symbols, and its words among the broadcast ones"
            )


@dataclass(frozen=True)
class Vocabulary:
    """The bounded subset of word counts that is broadcast to executors.

    ``words`` is sorted by descending count, and the first ``own_symbols`` words have dedicated symbols. These are
    followed by one class symbol per entry in ``shapes`` and a fallback class for all other shapes. A symbol's ``mass``
    is the sum of count + 1 over its words; each class gets an extra 1 shared by all its out-of-vocabulary words.
    """

    words: pa.StringArray
    counts: np.ndarray
    own_symbols: int
    shapes: pa.StringArray
    mass: np.ndarray

    def symbols_of(self, words: pa.Array) -> np.ndarray:
        """Return the symbol id of each word."""
        prefixes = pc.utf8_slice_codeunits(words, 0, 2)
        suffixes = pc.utf8_slice_codeunits(words, -1)
        shapes = pc.binary_join_element_wise(prefixes, suffixes, "")
        class_ids = pc.add(
            pc.index_in(shapes, value_set=self.shapes).fill_null(len(self.shapes)),
            self.own_symbols,
        )
        return pc.coalesce(
            pc.index_in(words, value_set=self.words[: self.own_symbols]), class_ids
        ).to_numpy()


@dataclass(frozen=True)
class TextModel:
    """A trained model. ``counts`` is the materialized (``word``, ``count``) table; ``tokens`` is the total count."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    vocabulary: Vocabulary
    network: Network


def train_text_model(
    documents: DataFrame,
    size: ModelSize = ModelSize(),
    config: TrainingConfig = TrainingConfig(),
    *,
    tokens_per_worker: int = 1_000_000,
    seed: int = 0,
) -> TextModel:
    """Count all tokens in the documents and train the network for one epoch.

    Documents are hash-partitioned across workers, with about ``tokens_per_worker`` tokens each. In each round, all
    workers start from the same network and their results are averaged. The first round uses a single worker so that
    later workers share an embedding space; each subsequent round uses eight times as many. The result is independent
    of input partitioning, up to floating-point rounding.

    Null texts are treated as empty. Rows with the same id and text all contribute to the counts, but are deduplicated
    for network training.
    """
    partial_counts = map_chunks(
        documents.select(text_column()), _count_tokens, "word STRING, count BIGINT"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        "token-counts",
    )
    num_tokens, num_distinct = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    vocabulary = _build_vocabulary(counts, num_tokens + num_distinct, size)
    network = Network.untrained(vocabulary.mass, size.context, size.dimensions, seed)

    num_workers = math.ceil(num_tokens / tokens_per_worker)
    encoded = map_texts(
        documents.sparkSession, partial(_encode, vocabulary), "symbols BINARY"
    )["symbols"]
    row_hash = F.xxhash64("doc_id", "text").alias("draw")
    sequences = materialize(
        documents.select(row_hash, encoded.alias("symbols")), "token-sequences"
    )
    assigned = sequences.withColumn(
        "worker", F.pmod("draw", F.lit(max(num_workers, 1))).cast("int")
    )
    first_worker = 0
    while worker_ids := range(
        first_worker, min(first_worker * _WORKER_GROWTH_FACTOR + 1, num_workers)
    ):
        network = _train_round(network, assigned, worker_ids, config, seed)
        first_worker = worker_ids.stop
    return TextModel(counts, num_tokens, num_distinct, vocabulary, network)


def score_texts(documents: DataFrame, model: TextModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities per row.

    ``score`` comes from the log-bilinear model. ``base_score`` comes from a unigram model with add-one smoothing and
    one extra outcome for out-of-vocabulary words. A null or empty text is scored as a single EOS token. Both scores
    are 0 if the model was trained on an empty corpus.
    """
    partial_scores = map_texts(
        documents.sparkSession,
        partial(_score, model.vocabulary, model.network),
        _PARTIAL_SCORES_SCHEMA,
    )
    scored = documents.select(
        "doc_id", *(column.alias(name) for name, column in partial_scores.items())
    )
    scored = materialize(
        scored.withColumn("row", F.monotonically_increasing_id()), "text-scores"
    )

    # Words that are frequent enough to skew this join were broadcast and have been counted already.
    rare_matches = scored.select("row", F.explode("rare").alias("word")).join(
        model.counts, "word"
    )
    corrections = rare_matches.groupBy("row").agg(
        F.count("*").alias("more_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("more"),
    )
    score_correction = F.coalesce("more", F.lit(0.0))
    total_mass = model.tokens + model.distinct_tokens + 1
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (
            F.col("by_counts")
            + score_correction
            - F.col("n_tokens") * math.log10(total_mass)
        ).alias("base_score"),
        (F.col("by_network") + score_correction).alias("score"),
    )


def _tokenize(texts: pa.Array) -> Words:
    """Split each text into words and append an EOS token, represented by the empty string."""
    words = split_words(pc.ascii_lower(texts))
    data, byte_offsets = to_byte_buffer(words.values)
    offsets_with_eos = np.insert(
        byte_offsets, words.offsets[1:], byte_offsets[words.offsets[1:]]
    )
    return Words(
        from_bytes(data, offsets_with_eos, pa.string()),
        sizes_to_offsets(words.counts + 1),
    )


def _count_tokens(documents: pa.RecordBatch) -> Columns:
    words, counts = pc.value_counts(_tokenize(documents["text"]).values).flatten()
    return {"word": words, "count": counts}


def _build_vocabulary(
    counts: DataFrame, total_mass: int, size: ModelSize
) -> Vocabulary:
    top_words = keep_most_frequent(counts, size.broadcast_words).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    symbol_words = top_words[: size.words]
    class_words = counts.join(
        F.broadcast(counts.sparkSession.createDataFrame(symbol_words)), "word", "anti"
    )
    mass_by_shape = class_words.groupBy(
        F.expr("left(word, 2) || right(word, 1) AS shape")
    ).agg(F.expr("sum(count + 1) AS mass"))
    classes = (
        mass_by_shape.orderBy(F.desc("mass"), "shape").limit(size.classes - 1).toArrow()
    )

    word_mass = symbol_words["count"].to_numpy() + 1
    class_mass = classes["mass"].to_numpy()
    class_mass = (
        np.append(class_mass, total_mass - word_mass.sum() - class_mass.sum()) + 1
    )
    words, shapes = (
        column.combine_chunks().cast(pa.string())
        for column in (top_words["word"], classes["shape"])
    )
    return Vocabulary(
        words,
        top_words["count"].to_numpy(),
        len(symbol_words),
        shapes,
        np.concatenate([word_mass, class_mass]),
    )


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> Columns:
    tokens = _tokenize(texts)
    codes, words = tokens.encode()
    symbols = vocabulary.symbols_of(words).astype(_SYMBOL_DTYPE)[codes]
    return {
        "symbols": from_bytes(
            symbols, tokens.offsets * _SYMBOL_DTYPE.itemsize, pa.binary()
        )
    }


def _train_round(
    network: Network,
    sequences: DataFrame,
    worker_ids: range,
    config: TrainingConfig,
    seed: int,
) -> Network:
    """Train the workers and average their states, weighted by token count. Each task pre-aggregates its workers."""
    broadcast_network = sequences.sparkSession.sparkContext.broadcast(network)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        weighted_sum = np.zeros(broadcast_network.value.state.size)
        num_tokens = 0
        for batch, groups in rebatch_by_key(batches, "worker"):
            for worker_rows in (batch[group] for group in groups):
                data, byte_offsets = to_byte_buffer(worker_rows["symbols"])
                symbols = data.view(_SYMBOL_DTYPE)
                worker_seed = seed + worker_rows["worker"][0].as_py()
                state = broadcast_network.value.trained_on(
                    symbols, byte_offsets // _SYMBOL_DTYPE.itemsize, config, worker_seed
                )
                weighted_sum += len(symbols) * state.ravel().astype(np.float64)
                num_tokens += len(symbols)
        if num_tokens:
            yield {
                "place": np.arange(len(weighted_sum)),
                "weighted": weighted_sum,
                "tokens": np.full(len(weighted_sum), num_tokens),
            }

    num_partitions = min(
        len(worker_ids), _TASKS_PER_CORE * core_count(sequences.sparkSession)
    )
    partitioned = sequences.filter(
        F.col("worker").between(worker_ids[0], worker_ids[-1])
    ).repartitionById(num_partitions, "worker")
    ordered = partitioned.distinct().sortWithinPartitions("worker", "draw")
    partial_sums = map_batches(
        ordered, train_partition, "place BIGINT, weighted DOUBLE, tokens BIGINT"
    )
    means = (
        partial_sums.groupBy("place")
        .agg(F.expr("CAST(sum(weighted) / sum(tokens) AS FLOAT) AS mean"))
        .toArrow()
    )
    if not len(means):
        return network
    return replace(
        network,
        state=means.sort_by("place")["mean"].to_numpy().reshape(network.state.shape),
    )


def _score(vocabulary: Vocabulary, network: Network, texts: pa.Array) -> Columns:
    """Score the texts, treating non-broadcast words as out-of-vocabulary, and return those words for later lookup."""
    tokens = _tokenize(texts)
    codes, words = tokens.encode()
    symbols = vocabulary.symbols_of(words)
    counts = np.append(vocabulary.counts, 0)[
        pc.index_in(words, value_set=vocabulary.words).fill_null(-1).to_numpy()
    ]
    is_rare = (counts == 0)[codes]
    rare_counts = sum_runs(is_rare, tokens.offsets, np.int64)
    emission_log_probs = np.log10((counts + 1) / vocabulary.mass[symbols])[codes]
    symbol_log_probs = network.log_probabilities(
        symbols[codes], tokens.offsets
    ) / math.log(10)
    return {
        "n_tokens": tokens.counts,
        "n_known": tokens.counts - rare_counts,
        "by_counts": sum_runs(np.log10(counts + 1)[codes], tokens.offsets),
        "by_network": sum_runs(symbol_log_probs + emission_log_probs, tokens.offsets),
        "rare": to_list_array(
            tokens.values.filter(is_rare), sizes_to_offsets(rare_counts)
        ),
    }
