"""Tests for word and line statistics against a pure Python reference."""

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from finmart.llm.shingle_sets import build_shingle_sets
from finmart.llm.text import BATCH_BYTES, iter_text_batches
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words

TEXT_FRAGMENTS = [
    "a",
    "b",
    "é",
    "abcdefgh",
    "\x00",
    " ",
    " ",
    "\n",
    "\r",
    "\x1f",
    "\u00a0",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map(
    "".join
) | st.sampled_from(EDGE_CASE_TEXTS)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_counts_are_independent_of_other_texts_in_batch(texts):
    (batch,) = iter_text_batches(pa.array(texts, pa.string()))
    actual = zip(
        batch.word_counts,
        batch.distinct_word_counts(),
        *batch.line_counts(),
        batch.repeated_word_counts(3),
        map(len, build_shingle_sets(batch, 3)),
    )
    for text, counts in zip(texts, actual, strict=True):
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        ngrams = list(zip(words, words[1:], words[2:]))
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            n + offset
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(3)
        }
        assert counts == (
            len(words),
            len(set(words)),
            len(lines),
            len(lines) - len(set(lines)),
            len(repeated_positions),
            len(ngram_counts) or min(len(words), 1),
        )


def test_batch_size_is_bounded_without_splitting_texts():
    texts = ["word " * BATCH_BYTES, *[""] * 10_000]
    batches = list(iter_text_batches(pa.array(texts)))
    assert list(batches[0].word_counts) == [BATCH_BYTES]
    assert sum(map(len, batches)) == len(texts) and max(map(len, batches)) < 5_000
