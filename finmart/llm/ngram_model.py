"""Logistic regression on hashed word and character n-grams, with calibrated probabilities.

Each feature is the relative frequency of a hash bucket among a text's n-grams of one type. The
margin is therefore a sum of mean weights: it does not grow with text length, and scoring needs no
counting or sorting.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from finmart.llm.arrays import lengths_to_offsets
from finmart.llm.text import TextBatch
from finmart.llm.training import prior_log_odds, sigmoid

WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (2, 3)
BUCKET_BITS = 16
NUM_FEATURES = (len(WORD_ORDERS) + len(CHARACTER_ORDERS)) << BUCKET_BITS

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NUM_FOLDS = 4
_MIN_EPOCHS = 3
_MIN_STEPS = 3000
_LEARNING_RATE = 4.0
_ADAGRAD_EPSILON = 1e-5
_L2_PENALTY = 1e-7

SparseRow = tuple[np.ndarray, np.ndarray]


def _iter_ngram_features(
    batch: TextBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(feature_ids, starts, counts)`` for each n-gram type.

    ``feature_ids`` has an entry for every position; ``starts`` and ``counts`` give each text's
    offset and n-gram count. N-grams that cross a text boundary fall outside these ranges.
    """
    texts = [text.decode(errors="replace") for text in batch.texts]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    sequences = [
        (batch.word_hashes.astype(np.uint32), batch.word_offsets, WORD_ORDERS),
        (code_points, lengths_to_offsets(list(map(len, texts))), CHARACTER_ORDERS),
    ]
    ngram_type = 0
    for tokens, offsets, orders in sequences:
        padded = np.append(tokens, np.zeros(max(orders), np.uint32))
        hashes = np.zeros(len(tokens) + 1, np.uint32)
        for order in range(1, max(orders) + 1):
            hashes = (
                hashes ^ padded[order - 1 : order + len(tokens)]
            ) * _HASH_MULTIPLIER
            if order in orders:
                feature_ids = (hashes >> (32 - BUCKET_BITS)) + (
                    ngram_type << BUCKET_BITS
                )
                yield feature_ids, offsets[:-1], np.maximum(
                    np.diff(offsets) - order + 1, 0
                )
                ngram_type += 1


def extract_sparse_features(batch: TextBatch) -> list[SparseRow]:
    """Return the indices and values of each text's non-zero features."""
    features_by_type = list(_iter_ngram_features(batch))
    rows = []
    for i in range(len(batch)):
        text_features = [
            feature_ids[starts[i] :][: counts[i]]
            for feature_ids, starts, counts in features_by_type
        ]
        unique_ids, frequencies = np.unique(
            np.concatenate(text_features), return_counts=True
        )
        totals = np.array(list(map(len, text_features)))[unique_ids >> BUCKET_BITS]
        rows.append((unique_ids, (frequencies / totals).astype(np.float32)))
    return rows


@dataclass(frozen=True)
class NgramModel:
    """Feature ``weights``, and the ``slope`` and ``intercept`` that map margins to log odds."""

    weights: np.ndarray
    slope: float
    intercept: float

    def margins(self, batch: TextBatch) -> np.ndarray:
        """Return the weighted sum of each text's features."""
        total = np.zeros(len(batch))
        for feature_ids, starts, counts in _iter_ngram_features(batch):
            spans = np.column_stack([starts, starts + counts]).ravel()
            sums = np.add.reduceat(
                self.weights.take(feature_ids), spans, dtype=np.float64
            )[::2]
            total += np.where(counts > 0, sums / np.maximum(counts, 1), 0)
        return total

    def probabilities(self, batch: TextBatch) -> np.ndarray:
        """Return the calibrated probability of label 1 for each text."""
        return sigmoid(self.slope * self.margins(batch) + self.intercept)


def fit_ngram_model(batches: Iterable[TextBatch], labels: np.ndarray) -> NgramModel:
    """Fit one model per stratified fold, average them and calibrate on out-of-fold margins."""
    if len(np.unique(labels)) < 2:
        return NgramModel(
            np.zeros(NUM_FEATURES, np.float32), 0.0, prior_log_odds(labels)
        )
    rows = [row for batch in batches for row in extract_sparse_features(batch)]
    folds = np.empty(len(rows), int)
    folds[np.argsort(labels, kind="stable")] = np.arange(len(rows)) % _NUM_FOLDS
    out_of_fold_margins = np.zeros(len(rows))
    mean_weights = np.zeros(NUM_FEATURES, np.float32)
    mean_bias = 0.0
    for fold in range(_NUM_FOLDS):
        weights, bias = _fit_adagrad(rows, labels, np.flatnonzero(folds != fold))
        for i in np.flatnonzero(folds == fold):
            feature_ids, values = rows[i]
            out_of_fold_margins[i] = weights[feature_ids] @ values + bias
        mean_weights += weights / _NUM_FOLDS
        mean_bias += bias / _NUM_FOLDS
    slope, intercept = platt_scaling(out_of_fold_margins, labels)
    return NgramModel(mean_weights, slope, intercept + slope * mean_bias)


def _fit_adagrad(
    rows: list[SparseRow], labels: np.ndarray, train_indices: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise the L2-regularised log loss on the rows at ``train_indices`` using AdaGrad.

    The bias is fixed at the prior. The features of each n-gram type sum to 1, so their weights
    can still shift the effective bias.
    """
    weights = np.zeros(NUM_FEATURES, np.float32)
    squared_grad_sums = np.full(NUM_FEATURES, _ADAGRAD_EPSILON, np.float32)
    bias = prior_log_odds(labels[train_indices])
    rng = np.random.default_rng(0)
    for _ in range(max(_MIN_EPOCHS, _MIN_STEPS // len(train_indices))):
        for i in rng.permutation(train_indices):
            feature_ids = rows[i][0].astype(np.intp)
            values = rows[i][1]
            active_weights = weights[feature_ids]
            error = float(sigmoid(active_weights @ values + bias) - labels[i])
            gradient = error * values + _L2_PENALTY * active_weights
            squared_grad_sums[feature_ids] = new_sums = (
                squared_grad_sums[feature_ids] + gradient * gradient
            )
            weights[feature_ids] = active_weights - _LEARNING_RATE * gradient / np.sqrt(
                new_sums
            )
    return weights, bias


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a sigmoid to the margins and return its slope and intercept (Platt, 1999).

    Targets are smoothed by the class sizes, so separable data doesn't give probabilities of 0 or 1.
    """
    num_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(params: np.ndarray) -> float:
        log_odds = design @ params
        return (np.logaddexp(0, log_odds) - targets * log_odds).sum()

    params = np.array([0.0, prior_log_odds(labels)])
    for _ in range(100):
        probs = sigmoid(design @ params)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + 1e-9 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, design.T @ (probs - targets))
        while log_loss(params - step) > log_loss(params):
            step /= 2
        params -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(params[0]), float(params[1])
