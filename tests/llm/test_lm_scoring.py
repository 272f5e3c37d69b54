"""Tests for the log-bilinear language model and text scoring."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from restitch.llm.lm_scoring import ModelSize, score_texts, train_text_model
from restitch.llm.log_bilinear import Network, TrainingConfig
from restitch.llm.queries import text_probabilities
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    reference_tokenize,
    generate_text,
)

TRAINING_ROWS = list(
    enumerate(
        [
            *(generate_text(n, 200, lang) for n in range(20) for lang in SYLLABLES),
            *EDGE_CASE_TEXTS,
        ]
    )
)
TRAINING_ROWS += [TRAINING_ROWS[0], (None, "x x")]
SMALL_MODEL_SIZE = ModelSize(
    words=20, classes=30, context=2, dimensions=8, broadcast_words=100
)


def train(documents):
    return train_text_model(
        documents,
        SMALL_MODEL_SIZE,
        TrainingConfig(batch_size=32),
        tokens_per_worker=4_000,
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(create_documents_df(spark, TRAINING_ROWS))


def test_nce_gradient_matches_finite_differences():
    network = Network.untrained(np.arange(1.0, 6.0), context=2, dimensions=3, seed=1)
    contexts = np.array([[5, 5], [5, 1], [1, 1]])
    targets = np.array([1, 1, 4])
    noise_samples = np.array([0, 4, 4])

    def nce_objective(params):
        input_embeddings, position_weights, output_weights = network._split(params)
        scores = (
            input_embeddings[contexts].reshape(3, -1)
            @ position_weights
            @ output_weights[:, :-1].T
            + output_weights[:, -1]
        )
        log_odds = scores - np.log(len(noise_samples) * network.noise)
        return (
            -np.logaddexp(0, -log_odds[np.arange(3), targets]).sum()
            - np.logaddexp(0, log_odds[:, noise_samples]).sum()
        )

    weights = np.random.default_rng(2).normal(size=network.state.shape[1])
    numerical_gradient = [
        (nce_objective(weights + step) - nce_objective(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(weights, contexts, targets, noise_samples) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_network_learns_token_order_and_probabilities_sum_to_one():
    untrained = Network.untrained(np.ones(6), context=2, dimensions=8, seed=0)
    state = untrained.trained_on(
        np.arange(30_000) % 6,
        np.array([0, 30_000]),
        TrainingConfig(batch_size=64),
        seed=0,
    )
    network = Network(untrained.noise, 2, 8, state)
    continuations = np.array([[1, 2, next_symbol] for next_symbol in range(6)])
    probabilities = np.exp(
        network.log_probabilities(continuations.ravel(), np.arange(0, 19, 3))[2::3]
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5) and probabilities[3] > 0.9


@pytest.mark.parametrize("shift", [-200, 200])
def test_log_probabilities_are_numerically_stable_for_extreme_logits(shift):
    network = Network.untrained(np.arange(1.0, 5.0), 2, 3, seed=0)
    symbols = np.arange(4)
    offsets = np.array([0, 4])
    expected = network.log_probabilities(symbols, offsets)
    network._split(network.state[0])[2][:, -1] += shift
    assert network.log_probabilities(symbols, offsets) == pytest.approx(
        expected, abs=1e-3
    )


def test_counts_and_base_scores_are_exact_when_vocabulary_exceeds_broadcast_limit(
    spark, model
):
    counts = Counter(
        token
        for _, text in TRAINING_ROWS
        for token in [*reference_tokenize(text), None]
    )
    rows = [
        *TRAINING_ROWS[55:],
        (500, generate_text(500, 20_000) + " unheard-of"),
        (500, "unheard-of"),
    ]
    expected = []
    for doc_id, text in rows:
        frequencies = [counts[token] for token in [*reference_tokenize(text), None]]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in frequencies
        )
        expected.append(
            (
                str(doc_id),
                len(frequencies),
                sum(map(bool, frequencies)),
                pytest.approx(base_score),
            )
        )
    result = score_texts(create_documents_df(spark, rows), model).collect()
    assert model.tokens == counts.total() and len(model.vocabulary.words) <= 100 < len(
        counts
    )
    assert sorted((str(row.doc_id), *row[1:4]) for row in result) == sorted(
        expected, key=lambda row: row[:3]
    )


def test_word_probabilities_sum_to_one_per_symbol(model):
    counts = model.counts.toArrow().combine_chunks()
    vocabulary = model.vocabulary
    symbols = vocabulary.symbols_of(counts["word"].chunk(0))
    oov_mass = np.arange(len(vocabulary.mass)) >= vocabulary.own_symbols
    assert (
        np.bincount(symbols, counts["count"].to_numpy() + 1, len(oov_mass)) + oov_mass
        == vocabulary.mass
    ).all()


def test_text_grouped_by_language_scores_higher_than_shuffled_text(spark, model):
    words = " ".join(generate_text(77, 100, lang) for lang in SYLLABLES).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(1).sample(words, len(words)))),
    ]
    ordered, shuffled = sorted(
        score_texts(create_documents_df(spark, rows), model).collect()
    )
    assert (
        ordered.base_score == pytest.approx(shuffled.base_score)
        and ordered.score > ordered.base_score > shuffled.score
    )


def test_training_is_independent_of_partitioning(spark, model):
    retrained_model = train(
        create_documents_df(spark, TRAINING_ROWS[::-1]).repartition(5)
    )
    assert retrained_model.network.state == pytest.approx(model.network.state, rel=1e-4)


def test_model_trained_on_empty_corpus_scores_zero(spark):
    empty_model = train_text_model(create_documents_df(spark, []))
    scores = score_texts(
        create_documents_df(spark, [(1, "a b")]), empty_model
    ).collect()
    assert scores == [(1, 3, 0, 0, pytest.approx(0, abs=1e-6))]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    result = text_probabilities(spark, str(data_root / "sf0.01")).collect()
    held_out = [row for row in result if row.held_out]
    assert {row.train_tokens for row in result} == {
        sum(row.n_tokens for row in result if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )
