"""Shared text classifier utilities for labelled sampling, holdout splits and probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64


def is_held_out(doc_id: str, folds: int = 5) -> Column:
    """Return whether a document is in the evaluation fold, one of ``folds`` hash-based folds."""
    return crc32(col(doc_id).cast("string")) % folds == 0


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, label: str = "quality"
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids and return ``text``, ``label`` and ``draw``.

    ``draw`` is a hash of the id, and the ids with the lowest values are selected. Labels other
    than 0 and 1 are ignored, and conflicting labels resolve to 0. The labels are sampled first,
    so they can be broadcast and the corpus is never shuffled.
    """
    sampled_labels = (
        labels.select("doc_id", col(label).cast("int").alias("label"))
        .filter(col("label").isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text")
    return texts.join(broadcast(sampled_labels), "doc_id").select(
        "text", "label", "draw"
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -log_odds))


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of the positive class with add-one (Laplace) smoothing."""
    n_positive = int(labels.sum())
    return float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
