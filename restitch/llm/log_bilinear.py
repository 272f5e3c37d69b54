"""A log-bilinear network over a fixed set of symbols, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The predicted embedding is the sum of the context embeddings, each multiplied by a position-specific weight matrix. A
symbol's score is the dot product of its output embedding with the predicted embedding, plus its bias.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from restitch.llm.arrays import sizes_to_run_ids, concat_ranges

_INITIAL_SCALE = 0.1
_INITIAL_ACCUMULATOR = 1.0
_PREDICTION_BATCH_SIZE = 2**13
# Small enough for a batch of scores to fit in the CPU cache.
_SCORES_PER_BATCH = 2**15
_SAFE_LOG = 60


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch training with AdaGrad."""

    noise_samples: int = 32
    batch_size: int = 512
    learning_rate: float = 0.1


@dataclass(frozen=True)
class Network:
    """Model parameters and the ``noise`` distribution (the symbols' relative frequencies).

    ``state`` is a single array so that it can be averaged across workers. Row 0 holds the parameters and row 1 holds
    the AdaGrad accumulator (the running sum of squared gradients).
    """

    noise: np.ndarray
    context: int
    dimensions: int
    state: np.ndarray

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, context: int, dimensions: int, seed: int
    ) -> Network:
        """Initialise a network whose predictions approximate the given frequencies, which must be positive."""
        noise = frequencies / frequencies.sum()
        size = (2 * len(noise) + 1 + context * dimensions) * dimensions + len(noise)
        parameters = np.random.default_rng(seed).normal(0, _INITIAL_SCALE, size)
        network = cls(
            noise,
            context,
            dimensions,
            np.array([parameters, np.full(size, _INITIAL_ACCUMULATOR)], np.float32),
        )
        _, position_weights, output_embeddings = network._split(network.state[0])
        position_weights[:] = np.tile(np.eye(dimensions), (context, 1)) / context
        output_embeddings[:, -1] = np.log(noise)
        return network

    def log_probabilities(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each symbol in the sequences, normalised over all symbols."""
        input_embeddings, position_weights, output_embeddings = self._split(
            self.state[0]
        )
        histories = self._histories(symbols, offsets)
        log_probs = np.empty(len(symbols))
        for start in range(0, len(symbols), _PREDICTION_BATCH_SIZE):
            batch = slice(start, start + _PREDICTION_BATCH_SIZE)
            _, predicted = _predict(
                input_embeddings, position_weights, histories[batch]
            )
            scores = np.einsum(
                "ij,ij->i", predicted, output_embeddings.take(symbols[batch], axis=0)
            )
            log_probs[batch] = np.minimum(
                scores - _log_normalisers(predicted, output_embeddings), 0
            )
        return log_probs

    def trained_on(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        config: TrainingConfig,
        seed: int,
    ) -> np.ndarray:
        """Train for one epoch in shuffled order and return the new state, without modifying this network."""
        rng = np.random.default_rng(seed)
        state = self.state.copy()
        order = rng.permutation(len(symbols))
        histories = self._histories(symbols, offsets)[order]
        targets = symbols[order]
        batch_starts = range(0, len(targets), config.batch_size)
        noise_batches = rng.choice(
            len(self.noise), (len(batch_starts), config.noise_samples), p=self.noise
        )
        for start, noise_samples in zip(batch_starts, noise_batches):
            batch = slice(start, start + config.batch_size)
            gradient = self.gradient(
                state[0], histories[batch], targets[batch], noise_samples
            )
            state[1] += gradient * gradient
            state[0] += config.learning_rate * gradient / np.sqrt(state[1])
        return state

    def gradient(
        self,
        parameters: np.ndarray,
        histories: np.ndarray,
        targets: np.ndarray,
        noise_samples: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the noise-contrastive log likelihood. All targets share ``noise_samples``."""
        input_embeddings, position_weights, output_embeddings = self._split(parameters)
        context_vectors, predicted = _predict(
            input_embeddings, position_weights, histories
        )
        target_vectors = output_embeddings.take(targets, axis=0)
        noise_vectors = output_embeddings.take(noise_samples, axis=0)
        log_expected_counts = np.log(len(noise_samples) * self.noise, dtype=np.float32)
        grad_target_scores = _sigmoid(
            log_expected_counts[targets]
            - np.einsum("ij,ij->i", predicted, target_vectors)
        )[:, None]
        grad_noise_scores = -_sigmoid(
            predicted @ noise_vectors.T - log_expected_counts[noise_samples]
        )
        grad_predicted = (
            grad_target_scores * target_vectors + grad_noise_scores @ noise_vectors
        )[:, :-1]

        gradient = np.zeros_like(parameters)
        grad_input_embeddings, grad_position_weights, grad_output_embeddings = (
            self._split(gradient)
        )
        _scatter_add(
            grad_input_embeddings,
            histories.ravel(),
            grad_predicted @ position_weights.T,
        )
        grad_position_weights[:] = context_vectors.T @ grad_predicted
        _scatter_add(grad_output_embeddings, targets, grad_target_scores * predicted)
        _scatter_add(
            grad_output_embeddings, noise_samples, grad_noise_scores.T @ predicted
        )
        return gradient

    def _split(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the input embeddings, stacked position weights and output embeddings (bias column last)."""
        num_inputs = len(self.noise) + 1
        output_start = (num_inputs + self.context * self.dimensions) * self.dimensions
        input_weights = values[:output_start].reshape(-1, self.dimensions)
        return (
            input_weights[:num_inputs],
            input_weights[num_inputs:],
            values[output_start:].reshape(len(self.noise), -1),
        )

    def _histories(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the context window preceding each symbol. Sequences are left-padded with a dedicated symbol."""
        lengths = np.diff(offsets)
        window_starts = concat_ranges(
            offsets[:-1], lengths
        ) + self.context * sizes_to_run_ids(lengths)
        padded = np.full(
            len(symbols) + self.context * (len(lengths) + 1), len(self.noise), np.int32
        )
        padded[window_starts + self.context] = symbols
        return np.lib.stride_tricks.sliding_window_view(padded, self.context)[
            window_starts
        ]


def _predict(
    input_embeddings: np.ndarray, position_weights: np.ndarray, histories: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated context embeddings, and the predicted embeddings with a trailing 1 for the bias."""
    context_vectors = input_embeddings.take(histories, axis=0).reshape(
        len(histories), -1
    )
    return context_vectors, np.column_stack(
        [
            context_vectors @ position_weights,
            np.ones(len(context_vectors), context_vectors.dtype),
        ]
    )


def _log_normalisers(
    predicted: np.ndarray, output_embeddings: np.ndarray
) -> np.ndarray:
    """Compute the log-sum-exp of all symbol scores for each predicted embedding."""
    weights = np.ascontiguousarray(output_embeddings.T)
    ones = np.ones(len(output_embeddings), np.float32)
    batch_size = max(1, _SCORES_PER_BATCH // len(output_embeddings))
    sums = np.empty(len(predicted), np.float32)
    # Contrastive training keeps the sums near one, so the slower, numerically stable form is only a fallback.
    with np.errstate(over="ignore", divide="ignore"):
        for start in range(0, len(predicted), batch_size):
            scores = predicted[start : start + batch_size] @ weights
            sums[start : start + batch_size] = np.exp(scores, out=scores) @ ones
        log_sums = np.log(sums)
    needs_fallback = np.abs(log_sums) > _SAFE_LOG
    log_sums[needs_fallback] = np.logaddexp.reduce(
        predicted[needs_fallback] @ weights, axis=1
    )
    return log_sums


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add ``values`` to ``table`` at ``row_indices`` in place. Unlike ``np.add.at``, stays fast on unpickled arrays."""
    flat_indices = np.arange(table.size).reshape(table.shape).take(row_indices, axis=0)
    table += np.bincount(flat_indices.ravel(), values.ravel(), table.size).reshape(
        table.shape
    )
