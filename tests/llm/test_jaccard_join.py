"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from finmart.llm import queries
from finmart.llm.jaccard_join import JaccardJoin, drop_near_duplicates, jaccard_join
from finmart.llm.shingle_sets import SimilarityConfig, Tile, outline
from finmart.llm.statements import JACCARD_COMPONENTS
from finmart.llm.text import TextBatch
from tests.helpers import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    make_df,
    prose,
    sql_rows,
    split_words,
)


def get_shingles(text, length):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[n : n + length]) for n in range(max(len(words) - length + 1, 1))
    } - {()}


def make_edge_case_texts():
    rng = random.Random(1)
    base_text = prose(rng, 120)
    shared_passage = prose(rng, 90)
    long_text = prose(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 300),
        *[base_text] * 150,
        base_text.upper(),
    ]
    texts += [
        apply_random_edits(rng, base_text, rng.randrange(1, 6)) for _ in range(120)
    ]
    texts += [
        f"{shared_passage} {prose(rng, rng.randrange(1, 30))}" for _ in range(100)
    ]
    texts += [prose(rng, rng.randrange(1, 9)) for _ in range(40)]
    chain_words = split_words(prose(rng, 400))
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [" ".join(f"w{n}" for n in range(length)) for length in (19, 20, 23, 24)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 85), SimilarityConfig(5, 80, random_orders=3)]
)
def test_edges_and_components_match_brute_force(spark, similarity):
    texts = make_edge_case_texts()
    shingle_sets = [get_shingles(text, similarity.shingle_words) for text in texts]
    edges = {}
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        union_size = len(left) + len(right) - overlap
        if overlap and 100 * overlap >= similarity.percent * union_size:
            edges[left_id, right_id] = overlap / union_size
    roots = np.arange(len(texts))
    degrees = np.bincount(np.ravel(list(edges)), minlength=len(texts))
    for pair in edges:
        roots[roots == roots[list(pair)].max()] = roots[list(pair)].min()

    conflicting_columns = dict.fromkeys(
        ["set", "set_id", "n_shingles", "component_id", "size"], lit("x")
    )
    join = jaccard_join(
        make_documents(spark, texts).withColumns(conflicting_columns),
        similarity,
        block_sets=16,
    )
    assert rows_of(join.components()) == list(
        zip(range(len(texts)), map(len, shingle_sets), roots)
    )
    assert rows_of(join.link_counts()) == list(enumerate(degrees))
    representative_ids = {shingle_sets.index(shingles) for shingles in shingle_sets}
    assert rows_of(join.pairs()) == [
        (*pair, jaccard)
        for pair, jaccard in edges.items()
        if {*pair} <= representative_ids
    ]
    assert similarity.percent / 100 in edges.values()
    assert max(row["count"] for row in join.tiles().count().collect()) < 60


def test_dense_cluster_is_connected_with_linear_work(spark):
    rng = random.Random(15)
    base_text = prose(rng, 200)
    cluster_df = make_documents(
        spark, [apply_random_edits(rng, base_text, 1) for _ in range(3_000)]
    )
    join = jaccard_join(cluster_df, block_sets=32)
    original_forest = JaccardJoin._forest
    with mock.patch.object(
        JaccardJoin, "_forest", autospec=True, side_effect=original_forest
    ) as forest_spy:
        assert set(rows_of(join.components(), "component_id")) == {(0,)}

    def count_tile_rows(tiles):
        return sum(row["count"] for row in tiles.count().collect())

    assert (
        sum(count_tile_rows(call.args[1]) for call in forest_spy.call_args_list)
        < 12 * 3_000
    )
    assert count_tile_rows(join.tiles()) > 90 * 3_000


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (1, "a b c d e f", "first"),
        (1, "a b c d e f", "first"),
        (2, "A  B c d e F", "copy"),
        (3, "short", "same id"),
        (3, "a b c d e f", "same id"),
        (4, None, "null"),
        (5, "", "empty"),
        (None, "a b c d e f", "no id"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, "doc_id long, text string, component_id string", rows)
    )
    assert rows_of(deduplicated_df) == [rows[7], rows[0], rows[5], rows[6]]


def test_duplicate_id_keeps_compared_text_regardless_of_row_order(spark):
    short_text = "a b c d e f"
    long_text = "g h i j k l m n"
    rows = [
        (1, short_text, "x"),
        (2, short_text, "x"),
        (2, long_text, "y"),
        (2, long_text, "z"),
        (2, None, "x"),
    ]
    schema = "doc_id int, text string, text_hash string"
    results = [
        rows_of(drop_near_duplicates(make_df(spark, schema, input_rows)))
        for input_rows in (rows, rows[::-1])
    ]
    assert results[0] == results[1]
    assert [row[:2] for row in results[0]] == [(1, short_text), (2, long_text)]


def test_prefix_filter_never_prunes_sets_with_a_match():
    rng = random.Random(2)
    similarity = SimilarityConfig(1, 80)
    for size in range(1, 400):
        words = [str(rng.random()).encode() for _ in range(size)]
        pair = [b" ".join(words), b" ".join(words[: similarity.least_overlap(size)])]
        summaries = outline(TextBatch(pair), similarity)
        left_prefix, right_prefix = map(set, summaries["prefix"].to_pylist())
        assert len(left_prefix - right_prefix) <= summaries["private_limit"][0]
        assert len(right_prefix - left_prefix) <= summaries["private_limit"][1]


def test_additional_random_orders_prune_candidates_without_losing_matches():
    rng = np.random.default_rng(3)
    shingle_sets = [np.sort(rng.choice(60, 20, replace=False)) for _ in range(80)]
    shingle_sets += [shingles[:-1] for shingles in shingle_sets[:10]]
    constant_columns = dict.fromkeys(
        ["block", "low_block", "high_block", "copies"], [1] * len(shingle_sets)
    )
    prefixes = [
        shingles[: SimilarityConfig().prefix_length(len(shingles))]
        for shingles in shingle_sets
    ]
    table = pa.table(
        {
            "set_id": range(90),
            "shingles": shingle_sets,
            "rare_prefix": prefixes,
            **constant_columns,
        }
    )
    tiles = [
        Tile(table, SimilarityConfig(random_orders=num_orders))
        for num_orders in range(3)
    ]
    candidate_counts = [tile.candidates().sum() for tile in tiles]
    assert candidate_counts[0] > candidate_counts[1] > candidate_counts[2]
    assert [len(tile.pairs()) for tile in tiles] == [10] * 3


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = sorted(sql_rows(corpus_dir, JACCARD_COMPONENTS))
    assert rows_of(queries.ngram_jaccard_join(spark, corpus_dir)) == expected
