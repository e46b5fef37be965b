"""Text quality scoring with regularised quadratic discriminant analysis.

Each class is modelled as a Gaussian over a few document features. Its covariance is shrunk towards
the pooled covariance and a spherical target (Friedman, "Regularized Discriminant Analysis", 1989),
which keeps it invertible with few labels. The score is the sigmoid of the log-density difference.

Moments are aggregated in Spark over all labelled rows, without sampling.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import islice, pairwise
from math import log, log1p
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from duebook.llm.documents import document_id, document_text
from duebook.operators.skew import skew_join
from duebook.sources.scratch import materialize

_SENTENCE_PUNCTUATION = ".,;:'\"-()"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_PUNCTUATION,
    "".join(char for char in string.punctuation if char not in _SENTENCE_PUNCTUATION),
    "\n",
)
_CHARACTER_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHARACTER_CLASSES]
)

FEATURE_NAMES = (
    "words",
    "bytes_per_word",
    "vocabulary_growth",
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "line_breaks",
    "commonest_word",
    "stutters",
    "repeated_word_pairs",
    "repeated_lines",
)

# Smooth the ratios as if this much ordinary prose were appended to each text, so that very short
# texts (say, three words with one capital letter) do not produce extreme feature values.
_PADDING_WORDS = 20
_PADDING_BYTES = 120
_PADDING_LINES = 4


def text_statistics(text: bytes) -> np.ndarray:
    """Compute ``FEATURE_NAMES`` for a UTF-8 text: log-scaled sizes, then square roots of ratios."""
    words, lines = text.split(), text.splitlines()
    word_counts = Counter(words)
    n_words = len(words) + _PADDING_WORDS
    n_bytes = len(text) + _PADDING_BYTES
    size_features = [
        log1p(len(words)),
        log(n_bytes / n_words),
        log(len(word_counts) + _PADDING_WORDS) / log(n_words),
    ]
    ratio_features = [
        *(
            _CHARACTER_CLASS_MASKS
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / n_bytes
        ),
        max(word_counts.values(), default=0) / n_words,
        sum(map(eq, words, islice(words, 1, None))) / n_words,
        (max(len(words) - 1, 0) - len(set(pairwise(words)))) / n_words,
        (len(lines) - lines.count(b"") - len(set(lines) - {b""}))
        / (len(lines) + _PADDING_LINES),
    ]
    return np.concatenate([size_features, np.sqrt(ratio_features)])


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. ``whitener`` caches the covariance's inverse Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square((features - self.mean) @ self.whitener.T).sum(
            axis=1
        )
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class GaussianDiscriminant:
    bad: Gaussian
    good: Gaussian

    @classmethod
    def from_moments(
        cls,
        moments: Mapping[int, np.ndarray],
        pooling: float = 0.3,
        sphering: float = 0.05,
    ) -> GaussianDiscriminant:
        """Fit the model from each label's sum of outer products of ``[1, *features]``.

        ``pooling`` and ``sphering`` are the weights of the two shrinkage targets. If either class
        is missing, both share one density and every score is the smoothed prior of label 1.
        """
        counts = [moments[label][0, 0] if label in moments else 0.0 for label in (0, 1)]
        priors = [(count + 1) / (sum(counts) + 2) for count in counts]
        if not all(counts):
            zero_mean, spherical_cov = np.zeros(len(FEATURE_NAMES)), np.eye(
                len(FEATURE_NAMES)
            )
            return cls(
                *(Gaussian.of(zero_mean, spherical_cov, prior) for prior in priors)
            )

        def mean_and_covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            mean = sums[0, 1:] / sums[0, 0]
            return mean, sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)

        means, covariances = zip(
            mean_and_covariance(moments[0]), mean_and_covariance(moments[1])
        )
        pooled_cov = np.average(covariances, axis=0, weights=counts)
        # Scale the spherical target by each feature's variance, with a floor for constant features.
        spherical_cov = np.diag(
            np.diag(mean_and_covariance(moments[0] + moments[1])[1]) + 1e-4
        )
        shrunk_covs = [
            (1 - sphering) * ((1 - pooling) * class_cov + pooling * pooled_cov)
            + sphering * spherical_cov
            for class_cov in covariances
        ]
        return cls(*map(Gaussian.of, means, shrunk_covs, priors))

    def scores(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))


def _feature_column() -> Column:
    @arrow_udf("array<double>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text_statistics(text.as_py()) for text in texts], pa.list_(pa.float64())
        )

    return features_udf(document_text().cast("binary"))


def _score_column(model: GaussianDiscriminant, features_col: Column) -> Column:
    @arrow_udf("double")
    def score_udf(features: pa.Array) -> pa.Array:
        return pa.array(model.scores(_to_feature_matrix(features)))

    return score_udf(features_col)


def _compute_batch_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        design_matrix = np.insert(
            _to_feature_matrix(batch["statistics"]), 0, 1.0, axis=1
        )
        rows_by_label = [
            design_matrix[batch["label"].to_numpy() == label] for label in (0, 1)
        ]
        sums = np.array([rows.T @ rows for rows in rows_by_label]).ravel()
        yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})


def _extract_features(docs: DataFrame) -> DataFrame:
    return docs.select(document_id(), _feature_column().alias("statistics"))


def _fit_discriminant(
    features: DataFrame, labels: DataFrame, **shrinkage: float
) -> GaussianDiscriminant:
    """Fit the model, joining labels to the extracted features to avoid shuffling the text."""
    examples = skew_join(features, labels, ["doc_id"]).select("label", "statistics")
    partial_sums = examples.mapInArrow(
        _compute_batch_moments, "cell long, value double"
    )
    moments = np.zeros((2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1))
    for flat_idx, value in partial_sums.groupBy("cell").sum("value").collect():
        moments.flat[flat_idx] = value
    return GaussianDiscriminant.from_moments(dict(enumerate(moments)), **shrinkage)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, **shrinkage: float
) -> GaussianDiscriminant:
    """Fit on all documents with a row in ``labels``, as returned by ``get_training_labels``."""
    return _fit_discriminant(_extract_features(docs), labels, **shrinkage)


def score_quality(docs: DataFrame, labels: DataFrame, **shrinkage: float) -> DataFrame:
    """Fit a model as in ``fit_quality_model`` and score every row, reading each text once.

    Returns ``doc_id`` and ``score``, the probability of label 1. Scores depend only on the full
    text, so identical texts score the same and other columns are ignored. Null text is treated as
    empty and scored like a very short text. Rows with a null id are scored but excluded from
    training; duplicate rows are each used for training and scored. Empty input gives an empty
    result. With no labels, every score is 0.5.
    """
    features = materialize(_extract_features(docs), "text_statistics")
    model = _fit_discriminant(features, labels, **shrinkage)
    return features.select(
        "doc_id", _score_column(model, col("statistics")).alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: GaussianDiscriminant, min_score: float
) -> DataFrame:
    """Filter ``docs`` to the rows whose text scores at least ``min_score``."""
    return docs.filter(_score_column(model, _feature_column()) >= min_score)
