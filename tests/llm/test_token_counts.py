"""Tests for token attribution against offsets from an independent tokenizer library."""

import os
import random
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from finmart.llm import queries
from finmart.llm.token_counts import (
    ATTRIBUTION_RULES,
    attribute_tokens,
    concat_fields_with_sections,
    line_sections,
)
from tests.helpers import rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, make_df, prose

SECTIONS_TYPE = "array<struct<name: string, length: int>>"


@pytest.fixture(scope="module")
def spans_of():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_assigns_tokens_to_sections_by_attribution_rule(spark, spans_of, rule):
    rng = random.Random(4)
    texts = [*EDGE_CASE_TEXTS, *(prose(rng, 12) for _ in range(30)), prose(rng, 30_000)]
    lengths_per_doc = [rng.choices([None, -1, 0, 1, 2, 3, 5, 11], k=14) for _ in texts]
    expected = []
    for doc_id, (text, lengths) in enumerate(zip(texts, lengths_per_doc)):
        sections = list(
            pairwise([0, *accumulate(max(length or 0, 0) for length in lengths)])
        )
        counts, spans = [[0, 0] for _ in sections], spans_of(text)
        for start, end in spans:
            overlaps = [min(end, high) - max(start, low) for low, high in sections]
            if candidates := [n for n, overlap in enumerate(overlaps) if overlap > 0]:
                max_overlap_idx = max(candidates, key=overlaps.__getitem__)
                section_idx = {"first": candidates[0], "last": candidates[-1]}.get(
                    rule, max_overlap_idx
                )
                counts[section_idx][0] += 1
                counts[section_idx][1] += len(candidates) > 1
        section_stats = [
            ("s", *section, *count) for section, count in zip(sections, counts)
        ]
        expected.append(
            (doc_id, len(spans), len(spans) - sum(n for n, _ in counts), section_stats)
        )

    rows = [
        (n, text, [("s", k) for k in lengths])
        for n, (text, lengths) in enumerate(zip(texts, lengths_per_doc))
    ]
    docs_df = make_df(spark, f"doc_id long, text string, found {SECTIONS_TYPE}", rows)
    assert rows_of(attribute_tokens(docs_df, col("found"), rule=rule)) == expected


def test_attributes_tokens_of_concatenated_text_to_fields(spark):
    rows = [(1, "inter", "national"), (1, "inter", "national"), (None, None, "body")]
    text, sections = concat_fields_with_sections(["text", "parts"], separator="")
    docs_df = make_df(spark, "doc_id int, text string, parts string", rows)
    result_df = attribute_tokens(docs_df, sections, text=text)
    assert rows_of(
        result_df, "doc_id", "n_tokens", "sections.n_tokens", "sections.n_crossing"
    ) == [
        (None, 1, [0, 1], [0, 0]),
        *[(1, 1, [0, 1], [0, 1])] * 2,
    ]


def test_handles_long_whitespace_null_sections_and_empty_input(spark):
    docs_df = make_documents(spark, [" " * 1_100_000 + "x"])
    null_sections = lit(None).cast(SECTIONS_TYPE)
    assert rows_of(attribute_tokens(docs_df, null_sections)) == [
        (0, 1_100_000, 1_100_000, [])
    ]
    assert attribute_tokens(docs_df.limit(0), line_sections("text")).isEmpty()


def test_job_accounts_for_every_token_and_character(spark, corpus_dir, spans_of):
    table = pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id")
    actual = rows_of(queries.token_counts(spark, corpus_dir))
    for text, (_, total, unattributed, sections) in zip(
        table["text"].to_pylist(), actual, strict=True
    ):
        assert (total, unattributed) == (len(spans_of(text)), 0)
        assert sum(section.n_tokens for section in sections) == total
        assert [text[s.start : s.end] for s in sections] == text.splitlines(
            keepends=True
        )
