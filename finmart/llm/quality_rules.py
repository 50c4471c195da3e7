"""Quality filtering by length and repetition limits, then a threshold on an n-gram model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

from finmart.llm.ngram_model import NgramModel, fit_ngram_model
from finmart.llm.text import TextBatch, compute_text_metrics, iter_text_batches
from finmart.llm.training import sample_labelled_docs

MAX_TRAINING_ROWS = 5_000
MAX_TRAINING_BYTES = 16 * 1024 * 1024
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# ASCII whitespace and UTF-8 continuation bytes, excluded when counting code points in words.
_WHITESPACE_AND_CONTINUATION_BYTES = [*b" \t\n\v\f\r", *range(0x80, 0xC0)]
_RULE_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, probability double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for keeping a text: at least ``min_words`` words, at most ``max_repeat_percent``
    of them in repeated n-grams, and a quality probability of at least ``min_probability``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def train_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> NgramModel:
    """Train the n-gram model on a random sample of untruncated labelled texts. Sampling stops at
    ``max_rows`` texts or once their cumulative size reaches ``max_bytes``.

    Rows with a null label or id are ignored. Unless both classes are present, the model predicts
    the smoothed prior of label 1, which is 0.5 when there are no labels.
    """
    preceding_rows = Window.orderBy("draw", "text").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sample = (
        sample_labelled_docs(docs, labels, max_rows, label)
        .orderBy("draw", "text")
        .limit(max_rows)
        .withColumn("bytes_before", F.sum(octet_length("text")).over(preceding_rows))
        .filter(coalesce("bytes_before", lit(0)) < max_bytes)
        .toArrow()
    )
    return fit_ngram_model(
        iter_text_batches(sample["text"]), sample["label"].to_numpy()
    )


def apply_rules(
    text: Column | str,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> Column:
    """Evaluate the rules on the full text and return a struct of metrics with a ``kept`` flag.

    ``word_chars`` counts code points in words, ``n_symbols`` counts characters in ``SYMBOLS``,
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words in repeated trigrams. ``base_failed`` flags texts that are too short or repetitive;
    for the rest, ``kept`` depends on ``probability``. Null text is treated as empty, with counts
    of 0. The result depends only on the text, so identical texts get identical results.
    """

    def evaluate_batch(batch: TextBatch) -> dict[str, np.ndarray]:
        word_counts = batch.word_counts
        repeat_counts = batch.repeated_word_counts(REPEAT_WINDOW)
        is_repetitive = (
            100 * repeat_counts > thresholds.max_repeat_percent * word_counts
        )
        base_failed = (word_counts < thresholds.min_words) | is_repetitive
        byte_counts = batch.byte_counts()
        probability = model.probabilities(batch)
        return {
            "n_words": word_counts,
            "word_chars": np.delete(
                byte_counts, _WHITESPACE_AND_CONTINUATION_BYTES, axis=1
            ).sum(axis=1),
            "n_symbols": byte_counts[:, list(SYMBOLS)].sum(axis=1),
            "n_dup_lines": batch.line_counts()[1],
            "n_repeat_words": repeat_counts,
            "base_failed": base_failed,
            "kept": ~base_failed & (probability >= thresholds.min_probability),
            "probability": probability,
        }

    return compute_text_metrics(text, evaluate_batch, _RULE_RESULT_SCHEMA)
