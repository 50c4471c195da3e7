"""Vectorized word and line splitting and hashing for batches of texts.

Words are delimited by ASCII whitespace, and null text is treated as empty.
Words and lines are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from finmart.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    mix64,
    offsets_to_segment_ids,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays are about 20x the size of the text; small batches help CPU cache locality.
BATCH_BYTES = 256 * 1024
_MIN_BYTES_PER_TEXT = 128
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def word_count(text: Column | str) -> Column:
    """Return the number of words, computed in the JVM."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


class TextBatch:
    """Newline-terminated UTF-8 texts in a single buffer, with word offsets and hashes."""

    def __init__(self, texts: Sequence[bytes]):
        self.texts = texts
        self.offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        padded = b"\n".join([*texts, bytes(8)])
        self.data = np.frombuffer(padded, np.uint8, self.offsets[-1])
        self._eight_bytes_from = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        is_space = (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))
        boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
        self.word_starts = boundaries[0::2]
        self.word_ends = boundaries[1::2]
        self.word_offsets = np.searchsorted(self.word_starts, self.offsets)
        self.word_counts = np.diff(self.word_offsets)
        self.text_of_word = offsets_to_segment_ids(self.word_offsets)
        self.word_hashes = self._hash_spans(self.word_starts, self.word_ends)

    def __len__(self) -> int:
        return len(self.texts)

    def count(self, text_idx: np.ndarray) -> np.ndarray:
        """Count the occurrences of each text's index in ``text_idx``."""
        return np.bincount(text_idx, minlength=len(self))

    def byte_counts(self) -> np.ndarray:
        """Return a 256-bin histogram of byte values for each text."""
        return np.array(
            [
                np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                for text in self.texts
            ]
        )

    def line_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Count each text's non-blank lines and how many of them duplicate an earlier line."""
        ends = np.flatnonzero(self.data == 0x0A)
        starts = np.concatenate([[0], ends[:-1] + 1])
        first_word = np.searchsorted(self.word_starts, starts)
        nonblank = first_word < np.searchsorted(self.word_starts, ends)
        text_idx = self.text_of_word[first_word[nonblank]]
        counts = self.count(text_idx)
        return counts, counts - self._distinct(
            self._hash_spans(starts[nonblank], ends[nonblank]), text_idx
        )

    def distinct_word_counts(self) -> np.ndarray:
        """Count the distinct words in each text."""
        return self._distinct(self.word_hashes, self.text_of_word)

    def repeated_word_counts(self, window: int) -> np.ndarray:
        """Count the words in each text covered by a repeated n-gram of ``window`` words."""
        hashes = rolling_hashes(self.word_hashes, window)
        starts = np.flatnonzero(
            self.text_of_word[: len(hashes)] == self.text_of_word[window - 1 :]
        )
        keys = _text_scoped_keys(hashes[starts], self.text_of_word[starts])
        order = np.argsort(keys)
        duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
        repeat_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
        covered = np.zeros(len(self.word_hashes), bool)
        for offset in range(window):
            covered[repeat_starts + offset] = True
        return self.count(self.text_of_word[covered])

    def _distinct(self, hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        keys = _text_scoped_keys(hashes, text_idx)
        order = np.argsort(keys)
        duplicates = order[1:][np.diff(keys[order]) == 0]
        return self.count(text_idx) - self.count(text_idx[duplicates])

    def _hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash non-empty spans in 8-byte chunks, mixing in each chunk's distance from the end."""
        n_chunks = (ends - starts + 7) >> 3
        offsets = np.repeat(starts, n_chunks) + 8 * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        remaining = np.repeat(ends, n_chunks) - offsets
        chunks = (
            self._eight_bytes_from[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes = mix64(chunks + remaining.astype(np.uint64) * GOLDEN_GAMMA)
        return np.add.reduceat(hashes, lengths_to_offsets(n_chunks)[:-1])


def _text_scoped_keys(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Combine each hash with its text index so that keys match only within the same text."""
    return hashes + text_idx.astype(np.uint64) * GOLDEN_GAMMA


def iter_text_batches(
    texts: pa.Array | pa.ChunkedArray, *, lower: bool = False
) -> Iterator[TextBatch]:
    """Yield a string column in batches of about ``BATCH_BYTES``; ``lower`` affects only ASCII."""
    batch: list[bytes] = []
    buffered_bytes = 0
    for value in texts.cast(pa.large_binary()):
        text = value.as_py() or b""
        batch.append(text.lower() if lower else text)
        buffered_bytes += max(len(text), _MIN_BYTES_PER_TEXT)
        if buffered_bytes >= BATCH_BYTES:
            yield TextBatch(batch)
            batch, buffered_bytes = [], 0
    if batch:
        yield TextBatch(batch)


def compute_text_metrics(
    text: Column | str,
    metrics_fn: Callable[[TextBatch], Mapping[str, Sequence]],
    schema: str,
    *,
    lower: bool = False,
) -> Column:
    """Apply ``metrics_fn`` in Arrow batches and return a struct column of per-text metrics."""
    spark_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def compute_metrics(texts: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for batch in iter_text_batches(texts, lower=lower):
            metrics = metrics_fn(batch)
            columns = [
                pa.array(metrics[field.name], field.type) for field in arrow_type
            ]
            results.append(pa.StructArray.from_arrays(columns, fields=list(arrow_type)))
        return pa.concat_arrays(results)

    # Mark as nondeterministic so the optimizer won't copy the UDF into every filter on its result.
    return arrow_udf(compute_metrics, spark_type).asNondeterministic()(text)
