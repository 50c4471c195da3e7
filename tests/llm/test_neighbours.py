"""Test approximate nearest neighbour search against brute force."""

import math
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from finmart.llm import queries
from finmart.llm.neighbours import build_index
from finmart.llm.pstable import HashTables, tune_hash_tables, l2_normalize
from finmart.llm.reranking import BucketTile
from tests.helpers import assert_same_rows, rows_of
from tests.llm.corpus import make_df

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results, vectors, query_ids, k):
    unit_vectors = l2_normalize(vectors)
    hits = 0
    for query_id in query_ids:
        cosines = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        query_results = [row for row in results if row[0] == query_id]
        assert [row[1] for row in query_results] == list(range(1, k + 1))
        assert query_results == sorted(query_results, key=lambda row: (-row[3], row[2]))
        assert all(
            math.isclose(row[3], cosines[row[2]], abs_tol=1e-12)
            for row in query_results
        )
        cosines[query_id] = -2
        hits += len(
            {row[2] for row in query_results}
            & set(np.argsort(-cosines, kind="stable")[:k])
        )
    return hits / (k * len(query_ids))


def test_buckets_are_probed_by_ascending_boundary_distance():
    vector = np.array([[0.3, -1.2, 0.5]])
    lsh = replace(HashTables.draw(3, tables=1, hashes=4, width=1.5), probes=20)
    bucket_offsets = (l2_normalize(vector) @ lsh.directions[:, 0] + lsh.shifts)[0] % 1

    def score_perturbation(perturbation):
        return sum(
            {-1: offset, 0: 0, 1: 1 - offset}[delta] ** 2
            for delta, offset in zip(perturbation, bucket_offsets)
        )

    expected_buckets = [
        replace(lsh, shifts=lsh.shifts + perturbation).buckets(vector)[0, 0]
        for perturbation in sorted(
            product([-1, 0, 1], repeat=4), key=score_perturbation
        )[:20]
    ]
    assert list(lsh.probe_order(vector)[0, 0]) == expected_buckets


def test_tuning_adds_tables_only_when_savings_exceed_replication_cost():
    vectors = l2_normalize(np.random.default_rng(3).standard_normal((20_000, 48)))
    neighbour_indices = np.argsort(-vectors[:100] @ vectors.T, axis=1)[:, 1:6]
    sample = vectors[:100]
    query_indices = np.repeat(range(100), 5)
    neighbours = vectors[neighbour_indices.ravel()]
    settings = {"queries_per_row": 0.02, "table_counts": (4, 16), "recall": 0.95}
    for corpus_rows, expected_tables in ((20_000, 4), (10**9, 16)):
        lsh = tune_hash_tables(
            sample, query_indices, neighbours, corpus_rows=corpus_rows, **settings
        )
        hits = (
            lsh.probe_order(sample)[query_indices] == lsh.buckets(neighbours)[..., None]
        )
        assert lsh.tables == expected_tables and hits.any(axis=(1, 2)).mean() >= 0.95


@pytest.mark.parametrize("different_ids", [40, 4000])
def test_tile_returns_exact_top_k_from_probed_buckets(different_ids):
    rng = np.random.default_rng(different_ids)
    buckets, ids = np.minimum(rng.zipf(1.6, 600), 30), rng.integers(
        0, different_ids, 600
    )
    order = np.lexsort((ids, buckets))
    buckets, ids, vectors = (
        buckets[order],
        ids[order],
        rng.choice([-1.0, 1.0, 2.0], (600, 4)),
    )
    query_indices = rng.choice(600, 50, replace=False)
    probes = [rng.choice(35, rng.integers(12), replace=False) for _ in query_indices]

    expected = []
    for query_index, probed_buckets in zip(query_indices, probes):
        norms = np.linalg.norm(vectors, axis=1)
        cosines = vectors @ vectors[query_index] / (norms * norms[query_index])
        best_scores = {}
        for row in np.flatnonzero(
            np.isin(buckets, probed_buckets) & (ids != ids[query_index])
        ):
            best_scores[ids[row]] = max(cosines[row], best_scores.get(ids[row], -2))
        top_k = sorted(best_scores.items(), key=lambda item: (-item[1], item[0]))[:5]
        expected += [(ids[query_index], *item) for item in top_k]

    tile = BucketTile(buckets, ids, vectors)
    offsets = np.cumsum([0, *map(len, probes)])
    actual = tile.nearest(
        ids[query_indices], vectors[query_indices], np.concatenate(probes), offsets, 5
    )
    assert list(zip(*actual)) == expected
    assert not len(
        tile.nearest(ids[:1], vectors[:1], np.array([99]), np.array([0, 1]), 5)[0]
    )


def test_skewed_bucket_is_fully_searched_in_small_tiles(spark):
    rng = np.random.default_rng(5)
    centers = rng.standard_normal((30, 16))
    vectors = centers[rng.integers(30, size=900)] + 0.2 * rng.standard_normal((900, 16))
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] + 0.001 * rng.standard_normal((300, 16))
    vectors_df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    index = build_index(vectors_df, k=5)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    results = rows_of(index.search(queries_df, 5, tile_components=16 * 200))
    recall = compute_recall(results, vectors, range(0, 900, 20), 5)
    assert recall >= 0.9 and index.recall(queries_df, 5) == pytest.approx(recall)
    assert [row[2] for row in results if row[0] == 60] == [0, 3, 6, 9, 12]


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [1e200, 1e200]),
        (2, [-1e-200]),
        (3, [2.0, 0.0]),
        (3, [0.0, 2.0]),
    ]
    rows += [(0, [1.0, 0.0]), (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    conflicting_columns = dict.fromkeys(
        ["score", "rank", "query_id", "buckets", "cell"], lit("x")
    )
    vectors_df = make_df(spark, SCHEMA, rows).withColumns(conflicting_columns)
    results_df = build_index(vectors_df, k=5).search(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 5
    )
    assert_same_rows(
        rows_of(results_df), [(0, 1, 3, 1.0), (0, 2, 1, 0.5**0.5), (0, 3, 2, -1.0)]
    )


def test_empty_index_returns_no_results(spark):
    results_df = build_index(make_df(spark, SCHEMA, [])).search(
        make_df(spark, SCHEMA, [(1, [1.0, 2.0])]), 5
    )
    assert results_df.isEmpty() and results_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_single_vector_index_excludes_only_self_match(spark):
    index = build_index(make_df(spark, SCHEMA, [(1, [1.0, 0.0])]))
    results_df = index.search(
        make_df(spark, SCHEMA, [(1, [1.0, 0.0]), (2, [3.0, 0.0])]), 5
    )
    assert rows_of(results_df) == [(2, 1, 1, 1.0)]


def test_job_achieves_90_percent_recall(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    table = pq.read_table(data_dir / "embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    results = rows_of(queries.nearest_neighbours(spark, str(data_dir)))
    assert compute_recall(results, vectors, range(0, len(vectors), 50), 5) >= 0.9
