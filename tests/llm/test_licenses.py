"""Test license detection against a brute-force check of every template in every window."""

import math
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from finmart.llm import queries
from finmart.llm.license_templates import TEMPLATES
from finmart.llm.licenses import BandingConfig, find_licenses, license_report
from tests.helpers import assert_same_rows, executed_plan, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    make_df,
    prose,
)


def get_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:]))


def best_containments(text):
    shingles, best_scores = get_shingles(text), {}
    for name, template_text in TEMPLATES:
        template_shingles = get_shingles(template_text)
        template_set = set(template_shingles)
        stride = 1 << (len(template_shingles) - 1).bit_length()
        for start in (
            range(0, len(shingles), stride) if template_set & set(shingles) else ()
        ):
            overlap = len(
                template_set.intersection(shingles[start : start + 2 * stride])
            )
            if 100 * overlap >= 80 * len(template_set):
                best_scores[name] = max(
                    best_scores.get(name, 0), overlap / len(template_set)
                )
    return best_scores


def test_lsh_retrieves_every_window_containing_a_template(spark):
    rng = random.Random(13)
    texts = [
        *EDGE_CASE_TEXTS,
        "rights reserved",
        "Licensed under the sea",
        "all rights reserved " * 300,
    ]
    texts.append(f"{prose(rng, 50_000)}\nALL RIGHTS RESERVED")
    for _, template_text in TEMPLATES:
        for num_edits in (0, 0, 1, 2):
            surrounding_texts = [prose(rng, rng.randrange(150)) for _ in range(2)]
            texts.append(
                f"\n{apply_random_edits(rng, template_text, num_edits)} ".join(
                    surrounding_texts
                )
            )
    matches = map(best_containments, texts)
    expected = [
        (doc_id, *match)
        for doc_id, best_scores in enumerate(matches)
        for match in best_scores.items()
    ]
    actual_df = find_licenses(make_documents(spark, texts))
    assert_same_rows(rows_of(actual_df, "doc_id", "license", "containment"), expected)
    assert sum(containment == 1 for *_, containment in expected) >= 2 * len(TEMPLATES)
    assert any(containment < 1 for *_, containment in expected)


def test_report_lists_every_doc_id_with_earliest_best_match(spark):
    notice = "One two: all rights reserved. Released under the MIT license; all rights reserved"
    rows = [(1, notice), (1, notice), (2, None), (None, "CC0 1.0 Universal")]
    conflicting_columns = dict.fromkeys(
        ["license", "window", "start", "held"], lit("x")
    )
    docs_df = make_df(spark, "doc_id long, text string", rows).withColumns(
        conflicting_columns
    )
    assert rows_of(
        license_report(docs_df), "doc_id", "licenses", "matches.word_offset"
    ) == [
        (None, ["CC0-1.0"], [0]),
        (1, ["All-Rights-Reserved", "MIT"], [2, 5]),
        (2, [], []),
    ]
    assert license_report(docs_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="at least 3 words"):
        find_licenses(docs_df, [("short", "two words")])


@pytest.mark.parametrize("window, size", [(2, 1), (8, 3), (64, 17), (16_384, 4_097)])
def test_banding_meets_worst_case_recall_guarantee(window, size):
    banding = BandingConfig.guaranteeing(window, [size], percent=80, recall=0.9999)
    min_overlap = math.ceil(0.8 * size)
    assert (
        banding.collision_probability(min_overlap / (window + size - min_overlap))
        >= 0.9999
    )
    assert banding.rows * banding.bands <= 512


def test_job_detects_licenses_without_python_udfs(spark, corpus_dir):
    report_df = queries.license_scan(spark, corpus_dir)
    assert not re.search("Python|Pandas|Arrow", executed_plan(report_df))
    rows = (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    expected = [(row["doc_id"], sorted(best_containments(row["text"]))) for row in rows]
    assert rows_of(report_df, "doc_id", "licenses") == expected and any(
        row[1] for row in expected
    )
