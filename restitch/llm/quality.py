"""Quality scoring by regularised quadratic discriminant analysis (Friedman, 1989) on `compute_text_statistics`."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from restitch.llm.frames import sample_labelled_texts
from restitch.llm.tasks import Columns, map_chunks, map_texts
from restitch.llm.text_statistics import STATISTICS, compute_text_statistics

# Keeps the covariance positive definite when a feature is constant in the training data.
_MIN_VARIANCE = 1e-4
_MOMENTS_SHAPE = (2, len(STATISTICS) + 1, len(STATISTICS) + 1)


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal. ``whitening`` is the precomputed inverse of the covariance's Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        """Create a distribution from a mean and a positive definite covariance matrix."""
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Compute the log density of each row from its squared Mahalanobis distance."""
        squared_distances = np.square((points - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return (
            np.log(self.whitening.diagonal()).sum()
            - (squared_distances + len(self.mean) * math.log(math.tau)) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """The prior log odds of high quality, and the low- and high-quality distributions if both classes were seen."""

    prior_log_odds: float
    classes: tuple[Gaussian, Gaussian] | None

    def assess(self, texts: pa.Array) -> Columns:
        """Compute the ``score`` of each text; see `score_quality`."""
        features = compute_text_statistics(texts)
        log_odds = np.full(len(texts), self.prior_log_odds)
        if self.classes:
            low_quality, high_quality = self.classes
            log_odds += high_quality.log_density(features) - low_quality.log_density(
                features
            )
        return {"score": np.exp(-np.logaddexp(0, -log_odds)) * features.any(axis=1)}


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    pooling: float = 0.5,
    shrinkage: float = 0.05,
    max_rows: int = 40_000,
) -> QualityModel:
    """Fit a Gaussian to each class in ``labels``, which has columns ``doc_id`` and ``label`` (1 for high quality).

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk toward the diagonal of the
    overall covariance by ``shrinkage``. Training uses a uniform sample of at most ``max_rows`` labelled rows,
    deduplicates texts and skips those without words. Only aggregated moments are collected to the driver. If either
    class is missing, the model falls back to the smoothed prior, which is 0.5 when there are no labels.
    """
    partial_sums = map_chunks(
        sample_labelled_texts(documents, labels, max_rows),
        _compute_class_moments,
        "cell BIGINT, total DOUBLE",
    )
    moments = np.zeros(_MOMENTS_SHAPE)
    for flat_index, total in partial_sums.groupBy("cell").sum("total").collect():
        moments.flat[flat_index] = total
    return _fit_discriminant(moments, pooling, shrinkage)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the text is high quality. Null, empty and blank texts score 0."""
    return documents.withColumn("score", _score(documents, model))


def keep_high_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to documents scoring at least ``min_score``. Preserves the schema and requires no shuffle."""
    return documents.filter(_score(documents, model) >= min_score)


def _score(documents: DataFrame, model: QualityModel) -> Column:
    return map_texts(documents.sparkSession, model.assess, "score DOUBLE")["score"]


def _compute_class_moments(examples: pa.RecordBatch) -> Columns:
    """Compute each class's feature Gram matrix, with a leading intercept column to capture the count and sums."""
    features = compute_text_statistics(examples["text"])
    labels = examples["label"].to_numpy()
    design_matrix = np.column_stack([features.any(axis=1), features])
    totals = np.ravel(
        [
            design_matrix[labels == label].T @ design_matrix[labels == label]
            for label in (0, 1)
        ]
    )
    return {"cell": np.arange(len(totals)), "total": totals}


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    return averages[0, 1:], averages[1:, 1:] - np.outer(
        averages[0, 1:], averages[0, 1:]
    )


def _fit_discriminant(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    class_counts = moments[:, 0, 0]
    prior_log_odds = math.log((class_counts[1] + 1) / (class_counts[0] + 1))
    if not class_counts.all():
        return QualityModel(prior_log_odds, None)
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled = np.average(covariances, axis=0, weights=class_counts)
    diagonal = np.diag(
        shrinkage * _mean_and_covariance(moments.sum(axis=0))[1].diagonal()
        + _MIN_VARIANCE
    )
    regularised = [
        (1 - shrinkage) * ((1 - pooling) * covariance + pooling * pooled) + diagonal
        for covariance in covariances
    ]
    return QualityModel(prior_log_odds, tuple(map(Gaussian.of, means, regularised)))
