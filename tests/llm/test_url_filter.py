"""Tests for URL filter rules and the tree-based classifier. All URLs are synthetic."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from finmart.llm import queries
from finmart.llm.statements import URL_RULE_MATCHES
from finmart.llm.url_filter import entropy, filter_urls, train_url_model
from tests.helpers import assert_same_rows, rows_of
from tests.llm.corpus import make_df, sql_rows

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"
LABELLED_URLS_SCHEMA = "url string, blocked boolean"
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "HTTP://WWW.Example.NET/en/a?x=/de/#y",
    "http://example.net/EN/",
    "http://example.net",
    "http://example.net?/en/",
    "http://badexample.com/de/",
    "http://a.b.example.com/de/x://y",
    "http://ÉCOLE.org/fr/\nline",
    "http://example.net:8080/en/",
    "ftp://net/",
    "http://a.org/fr/" + "x1/" * 30_000,
]


def assert_matches_url_rules(actual, data_dir):
    rule_matches = [(*row[:4], row[3] and row[4]) for row in actual]
    assert rule_matches == sorted(sql_rows(data_dir, URL_RULE_MATCHES))


def test_job_applies_rules_and_blocks_unwanted_hosts(spark, corpus_dir):
    actual = rows_of(queries.url_filter(spark, corpus_dir))
    assert_matches_url_rules(actual, corpus_dir)
    model_verdicts = {
        ("-" in host, verdict)
        for _, host, _, rule, verdict, _ in actual
        if rule is None
    }
    assert model_verdicts == {(True, "block"), (False, "allow")}


def test_applies_rules_to_edge_case_urls(spark, tmp_path):
    ids = list(range(len(EDGE_CASE_URLS)))
    conflicting_columns = dict.fromkeys(
        ["host", "rule", "verdict", "features", "label"], ids
    )
    pages = pa.table({"page_id": ids, "url": EDGE_CASE_URLS, **conflicting_columns})
    pq.write_table(pages, tmp_path / "pages.parquet")
    assert_matches_url_rules(
        rows_of(queries.url_filter(spark, str(tmp_path))), tmp_path
    )


def test_model_classifies_unseen_urls_and_scores_edge_cases(spark):
    rng = random.Random(10)

    def make_url(blocked):
        name = "".join(rng.choices("aeinrst", k=rng.randrange(5, 10)))
        if not blocked:
            return f"https://{name}.{rng.choice(['example', 'test'])}/news/{name}.html"
        blocked_urls = [
            f"https://{rng.getrandbits(48):x}.example/news/{name}.html",
            f"https://{name}.invalid/news/{name}.html",
            f"https://{name}.test/go?a=1&b=2&c={name}",
        ]
        return rng.choice(blocked_urls)

    rows = [(make_url(n % 3 == 0), n % 3 == 0) for n in range(900)]
    train_df = make_df(
        spark, LABELLED_URLS_SCHEMA, [*rows[:600], (None, True), ("x", None)]
    )
    model = train_url_model(train_df, trees=8)
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        enumerate([*(url for url, _ in rows[600:]), *EDGE_CASE_URLS]),
    )
    actual = rows_of(filter_urls(pages_df, make_df(spark, RULES_SCHEMA, []), model))
    num_correct = sum(
        (row[4] == "block") == blocked for row, (_, blocked) in zip(actual, rows[600:])
    )
    assert (
        num_correct >= 294
        and all(0 <= row[5] <= 1 for row in actual)
        and len(actual) == 314
    )


def test_handles_tied_rules_duplicate_pages_and_empty_tables(spark):
    rules = [
        ("a.test", "/", "allow"),
        ("a.test", "/", "block"),
        ("test", "/xy", "allow"),
    ]
    rules_df = make_df(spark, RULES_SCHEMA, [*rules, *rules, ("a.test", None, "allow")])
    model = train_url_model(make_df(spark, LABELLED_URLS_SCHEMA, []))
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(1, "http://a.test/xy")] * 2 + [(None, "http://b.test/")]
    )
    assert rows_of(
        filter_urls(pages_df, rules_df, model), "page_id", "rule", "verdict"
    ) == [
        (None, None, "allow"),
        *[(1, "a.test/", "block")] * 2,
    ]
    assert filter_urls(pages_df.limit(0), rules_df, model).isEmpty()


def test_entropy(spark):
    result_df = spark.range(1).select(
        *[entropy(lit(text)) for text in ("", "aaa", "abé🙂", "aab")]
    )
    assert_same_rows(rows_of(result_df), [(0.0, 0.0, 2.0, math.log2(3) - 2 / 3)])
