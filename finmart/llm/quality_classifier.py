"""Document quality scoring by regularised quadratic discriminant analysis of full-text statistics.

Each class is a Gaussian over transformed statistics. Its covariance is shrunk towards the pooled
covariance and the identity (Friedman, "Regularized Discriminant Analysis", 1989), which keeps it
invertible when a class is small or a statistic is constant within it.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from finmart.llm.arrays import list_column, flatten_list_array
from finmart.llm.text import TextBatch, compute_text_metrics
from finmart.llm.training import sample_labelled_docs, prior_log_odds, sigmoid

MAX_TRAINING_ROWS = 50_000

# Uppercase letters, digits, sentence punctuation, emphasis marks and markup symbols.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>{}[]=_~^\\",
)
_SHORT_WORD_BYTES = 3


def compute_text_statistics(batch: TextBatch) -> np.ndarray:
    """Return one feature row per text: log-transformed sizes and arcsine square root ratios.

    Both transforms are variance-stabilising: they make spread roughly independent of the mean.
    """
    word_counts = np.maximum(batch.word_counts, 1)
    word_lengths = batch.word_ends - batch.word_starts
    word_bytes = np.maximum(
        np.bincount(batch.text_of_word, word_lengths, len(batch)), 1
    )
    line_counts, duplicate_line_counts = batch.line_counts()
    line_counts = np.maximum(line_counts, 1)
    byte_counts = batch.byte_counts()
    is_adjacent_duplicate = (np.diff(batch.word_hashes) == 0) & (
        np.diff(batch.text_of_word) == 0
    )

    sizes = [word_counts, word_bytes / word_counts]
    ratios = [
        batch.distinct_word_counts() / word_counts,
        batch.repeated_word_counts(3) / word_counts,
        batch.count(batch.text_of_word[1:][is_adjacent_duplicate]) / word_counts,
        batch.count(batch.text_of_word[word_lengths <= _SHORT_WORD_BYTES])
        / word_counts,
        duplicate_line_counts / line_counts,
        *(
            byte_counts[:, list(chars.encode())].sum(axis=1) / word_bytes
            for chars in _CHARACTER_CLASSES
        ),
    ]
    return np.column_stack([*np.log(sizes), *np.arcsin(np.sqrt(ratios))])


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal with a prefactored covariance. ``whitener`` is the inverse of the
    Cholesky factor, so computing a Mahalanobis distance takes one triangular matrix product.
    """

    mean: np.ndarray
    whitener: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density of each point, up to a constant shared by all distributions."""
        squared_distances = (((points - self.mean) @ self.whitener.T) ** 2).sum(axis=1)
        return np.log(np.diag(self.whitener)).sum() - squared_distances / 2


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """A QDA model: the prior log odds of label 1, and a Gaussian per class if both were seen."""

    prior: float
    classes: tuple[Gaussian, Gaussian] | None = None

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row."""
        log_odds = np.full(len(features), self.prior)
        if self.classes:
            negative, positive = self.classes
            log_odds += positive.log_density(features) - negative.log_density(features)
        return sigmoid(log_odds)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality; 0 if null or without words.

        The score depends only on the text, so identical texts get identical scores.
        """

        def score_batch(batch: TextBatch) -> dict[str, np.ndarray]:
            return {
                "score": self.probabilities(compute_text_statistics(batch))
                * (batch.word_counts > 0)
            }

        return compute_text_metrics(text, score_batch, "score double")["score"]


def fit_discriminant(
    features: np.ndarray, labels: np.ndarray, pooling: float, ridge: float
) -> QuadraticDiscriminant:
    """Fit a QDA model, shrinking each class covariance by ``pooling`` towards the pooled
    covariance, then by ``ridge`` towards the identity in standardised feature space.
    """
    if not (0 <= pooling <= 1 and 0 < ridge <= 1):
        raise ValueError("pooling must be in [0, 1] and ridge in (0, 1]")
    groups = [features[labels == label] for label in (0, 1)]
    if not all(map(len, groups)):
        return QuadraticDiscriminant(prior_log_odds(labels))
    class_covs = [np.cov(group, rowvar=False, bias=True) for group in groups]
    pooled_cov = np.average(class_covs, axis=0, weights=list(map(len, groups)))
    variances = features.var(axis=0)
    scaled_identity = np.diag(np.where(variances > 1e-12, variances, 1.0))
    shrunk_covs = [
        (1 - ridge) * ((1 - pooling) * cov + pooling * pooled_cov)
        + ridge * scaled_identity
        for cov in class_covs
    ]
    negative, positive = (
        Gaussian.of(group.mean(axis=0), cov) for group, cov in zip(groups, shrunk_covs)
    )
    return QuadraticDiscriminant(prior_log_odds(labels), (negative, positive))


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    pooling: float = 0.75,
    ridge: float = 0.1,
) -> QuadraticDiscriminant:
    """Train on the full text of at most ``max_rows`` documents, joined to labels on ``doc_id``.

    Rows with a null label, a null id or no words are ignored. Unless both classes are present,
    the model predicts the smoothed prior of label 1, which is 0.5 when there are no labels.
    """

    def extract_features(batch: TextBatch) -> dict:
        return {
            "words": batch.word_counts,
            "statistics": list_column(compute_text_statistics(batch)),
        }

    metrics = compute_text_metrics(
        "text", extract_features, "words long, statistics array<double>"
    )
    sample = (
        sample_labelled_docs(docs, labels, max_rows, label)
        .select("draw", "label", metrics.alias("found"))
        .filter("found.words > 0")
        .select("draw", "label", "found.statistics")
        .orderBy("draw", "statistics")
        .limit(max_rows)
        .toArrow()
    )
    if not len(sample):
        return QuadraticDiscriminant(prior=0.0)
    features = flatten_list_array(sample["statistics"])[0].reshape(len(sample), -1)
    return fit_discriminant(features, sample["label"].to_numpy(), pooling, ridge)
