"""Document quality classification by regularised quadratic discriminant analysis (Friedman, 1989) of text statistics.

Good documents cluster tightly in feature space, while low-quality ones deviate in many directions. A separate
covariance matrix per class captures this, whereas a linear model can only separate along one direction.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from reelmart.llm.batches import sum_batch_vectors
from reelmart.llm.columns import doc_id, whole_text
from reelmart.llm.text_statistics import STATISTIC_NAMES, text_statistics_column
from reelmart.sources.scratch import materialize

# Weights for shrinking each class covariance toward the pooled covariance, and then toward the overall variances.
POOLING, SHRINKAGE = 0.5, 0.02
# Variance floor, so that a feature that was constant in training cannot dominate the score at inference.
MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian: mean, covariance Cholesky factor, and log prior minus half the log determinant."""

    mean: np.ndarray
    cholesky: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        cholesky = np.linalg.cholesky(covariance)
        return cls(mean, cholesky, np.log(prior) - np.log(cholesky.diagonal()).sum())

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the prior-weighted log density, up to a constant.

        Solving with the Cholesky factor whitens the features, which gives their Mahalanobis distances.
        """
        whitened = np.linalg.solve(self.cholesky, (features - self.mean).T)
        return self.log_weight - np.square(whitened).sum(axis=0) / 2


@dataclass(frozen=True)
class Discriminant:
    poor: Gaussian
    good: Gaussian

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(
                0, self.poor.log_density(features) - self.good.log_density(features)
            )
        )


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTIC_NAMES))


def measure_documents(documents: DataFrame) -> DataFrame:
    """Return each row's doc_id and `statistics`. Persist the result to fit and score with one scan of the texts."""
    return documents.select(
        doc_id(), text_statistics_column(whole_text()).alias("statistics")
    )


def fit_discriminant(
    features_df: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> Discriminant:
    """Fit the model from the first two moments of each class, using all rows that match a (doc_id, label) pair.

    If either class has no examples, both get the same density, so every score equals the Laplace-smoothed
    fraction of good examples.
    """
    augmented_dim = len(STATISTIC_NAMES) + 1

    def compute_class_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.insert(_to_feature_matrix(batch["statistics"]), 0, 1, axis=1)
        features_by_class = (
            augmented[batch["label"].to_numpy() == label] for label in (0, 1)
        )
        return np.ravel([features.T @ features for features in features_by_class])

    def compute_mean_cov(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        expected = moments / max(moments[0, 0], 1)
        return expected[0, 1:], expected[1:, 1:] - np.outer(
            expected[0, 1:], expected[0, 1:]
        )

    train_df = materialize(
        features_df.join(labels, "doc_id").select("statistics", "label")
    )
    class_moments = sum_batch_vectors(
        train_df, compute_class_moments, 2 * augmented_dim * augmented_dim
    ).reshape(2, augmented_dim, augmented_dim)
    counts = class_moments[:, 0, 0]
    overall_stats = compute_mean_cov(class_moments.sum(axis=0))
    means, covariances = zip(
        *(
            compute_mean_cov(moments) if counts.all() else overall_stats
            for moments in class_moments
        )
    )
    priors = (counts + 1) / (counts.sum() + 2)
    pooled_covs = (1 - pooling) * np.array(covariances) + pooling * np.average(
        covariances, axis=0, weights=priors
    )
    regularised_covs = (1 - shrinkage) * pooled_covs + np.diag(
        shrinkage * overall_stats[1].diagonal() + MIN_VARIANCE
    )
    return Discriminant(*map(Gaussian.of, means, regularised_covs, priors))


def _score(model: Discriminant, statistics: Column) -> Column:
    @arrow_udf("double")
    def predict_proba(batch: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(batch)))

    return predict_proba(statistics)


def score_quality(features_df: DataFrame, model: Discriminant) -> DataFrame:
    """Return each row's doc_id and `score`, the probability that the document is good.

    All statistics are 0 for an empty or NULL text.
    """
    return features_df.select("doc_id", _score(model, col("statistics")).alias("score"))


def drop_low_quality(
    documents: DataFrame, model: Discriminant, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score at or above the threshold. Requires no shuffle."""
    return documents.filter(
        _score(model, text_statistics_column(whole_text())) >= threshold
    )
