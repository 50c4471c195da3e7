"""Cosine nearest-neighbour search using multi-probe p-stable LSH with exact reranking.

Buckets are hash-partitioned into cells, and each query is routed only to the cells containing the
buckets it probes. To handle skew, a cell with too many vectors or queries is split into a grid of
tiles, so a hot bucket is searched in full across many tasks. Each tile scores its candidates
exactly and emits the top ``k`` per query.

Inputs have an integer ``vec_id`` and an ``embedding``; other columns are ignored. Rows are dropped
if the id is null or the vector is null, empty, all zeros or has a null or non-finite component.
Vectors are zero-padded to the largest indexed dimension, which queries must not exceed. Duplicate
ids are deduplicated by keeping the highest score. An empty index returns no results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from finmart.llm.arrays import list_column, flatten_list_array
from finmart.llm.pstable import HashTables, tune_hash_tables
from finmart.llm.reranking import BucketTile
from finmart.operators.frames import hash_prefixed_window
from finmart.runtime import checkpoint_to_parquet

TILE_COMPONENTS = 1 << 20
_QUERIES_PER_TILE = 4096
_ROWS_PER_BATCH = 64
_PAIRS_PER_BATCH = 1 << 21
_SCORED_PAIR_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class NeighbourIndex:
    """An LSH index: the hash tables and all ``size`` valid ``rows`` with their ``buckets``."""

    hashing: HashTables
    rows: DataFrame
    size: int

    def search(
        self, queries: DataFrame, k: int, *, tile_components: int = TILE_COMPONENTS
    ) -> DataFrame:
        """Return the ``k`` nearest neighbours of each query.

        The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score`` (cosine similarity).
        Ties go to the smaller id, and self-matches are excluded. Queries whose probes return fewer
        than ``k`` rows fall back to an exact scan.
        """
        valid_queries = filter_valid_vectors(queries)
        # Among identical vectors only the k + 1 smallest ids can reach the top k, so each task
        # drops the rest.
        duplicate_rank = dense_rank().over(
            hash_prefixed_window("embedding").orderBy("vec_id")
        )
        rows = checkpoint_to_parquet(
            self.rows.withColumn("place", duplicate_rank).filter(col("place") <= k + 1)
        )
        lsh_results = checkpoint_to_parquet(
            _search_index(replace(self, rows=rows), valid_queries, k, tile_components)
        )
        complete_ids = lsh_results.filter(col("rank") == k).select("query_id")
        fallback_queries = valid_queries.join(
            complete_ids, col("vec_id") == col("query_id"), "left_anti"
        )
        if fallback_queries.isEmpty():
            return lsh_results
        exact_index = _build_single_bucket_index(
            rows, self.size, self.hashing.dimensions
        )
        exact_results = _search_index(exact_index, fallback_queries, k, tile_components)
        return lsh_results.join(complete_ids, "query_id", "left_semi").unionByName(
            exact_results
        )

    def recall(self, queries: DataFrame, k: int) -> float:
        """Return the recall@k of :meth:`search` against a brute-force search."""
        exact_index = _build_single_bucket_index(
            self.rows, self.size, self.hashing.dimensions
        )
        ground_truth = _search_index(
            exact_index, filter_valid_vectors(queries), k, TILE_COMPONENTS
        )
        results = self.search(queries, k).select(
            "query_id", "vec_id", lit(1).alias("hit")
        )
        joined = ground_truth.join(results, ["query_id", "vec_id"], "left")
        hits, total = joined.agg(count("hit"), count("*")).first()
        return hits / total if total else 1.0


def build_index(
    embeddings: DataFrame,
    *,
    k: int = 10,
    recall: float = 0.98,
    table_counts: Sequence[int] = (4, 8, 16),
    queries_per_row: float = 0.02,
    sample_rows: int = 200,
) -> NeighbourIndex:
    """Build an LSH index over all valid rows, tuned to reach the target ``recall`` at ``k``.

    Tuning uses ``sample_rows`` sampled rows and their exact neighbours in the full dataset. It
    picks the value in ``table_counts`` with the lowest search cost for ``queries_per_row``.
    """
    if (
        min(k, sample_rows, *table_counts) < 1
        or not table_counts
        or queries_per_row <= 0
    ):
        raise ValueError(
            "k, sample_rows, table_counts and queries_per_row must be positive"
        )
    vectors = filter_valid_vectors(embeddings)
    size, dimensions = vectors.agg(count("*"), F.max(F.size("embedding"))).first()
    sample_df = vectors.orderBy(xxhash64("vec_id", "embedding")).limit(sample_rows)
    sample = (
        sample_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).toArrow()
    )
    sample = sample.sort_by("vec_id")
    if not size or not len(
        neighbours := _find_exact_neighbours(vectors, sample, k, dimensions)
    ):
        return _build_single_bucket_index(vectors, size, dimensions or 1)
    hash_tables = tune_hash_tables(
        _to_scaled_matrix(sample["embedding"], dimensions),
        np.searchsorted(sample["vec_id"].to_numpy(), neighbours["query_id"].to_numpy()),
        _to_scaled_matrix(neighbours["embedding"], dimensions),
        corpus_rows=size,
        queries_per_row=queries_per_row,
        table_counts=table_counts,
        recall=recall,
    )

    @arrow_udf("array<long>")
    def assign_buckets(column: pa.Array) -> pa.Array:
        return list_column(
            np.vstack(
                [
                    hash_tables.buckets(batch)
                    for batch in _iter_vector_batches(column, hash_tables)
                ]
            )
        )

    rows = checkpoint_to_parquet(
        vectors.withColumn("buckets", assign_buckets("embedding"))
    )
    return NeighbourIndex(hash_tables, rows, size)


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector, as cosine similarity requires."""
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return embeddings.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def _build_single_bucket_index(
    vectors: DataFrame, size: int, dimensions: int
) -> NeighbourIndex:
    hash_tables = HashTables.draw(dimensions, tables=1, hashes=0, width=1.0)
    bucket = int(hash_tables.buckets(np.ones((1, dimensions)))[0, 0])
    rows = vectors.withColumn("buckets", array(lit(bucket).cast("long")))
    return NeighbourIndex(hash_tables, rows, size)


def _find_exact_neighbours(
    vectors: DataFrame, sample: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Return ``query_id`` and ``embedding`` for the ``k`` exact neighbours of each sample row.

    The bounded sample is sent to every task, so the vectors are scored without being shuffled.
    """
    queries = sample.append_column(
        "buckets", list_column(np.zeros((len(sample), 1), np.int64))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(pa.table(batch), queries, k, dimensions).to_batches()

    candidates = vectors.withColumn("bucket", lit(0).cast("long")).mapInArrow(
        search_partition, _SCORED_PAIR_SCHEMA
    )
    # Small enough to broadcast: at most k rows per sample row.
    ground_truth = broadcast(checkpoint_to_parquet(_merge_top_k(candidates, k)))
    pairs = vectors.join(ground_truth, "vec_id").groupBy("query_id", "vec_id")
    return pairs.agg(F.min("embedding").alias("embedding")).toArrow()


def _search_index(
    index: NeighbourIndex, queries: DataFrame, k: int, tile_components: int
) -> DataFrame:
    hash_tables = index.hashing
    queries = queries if index.size else queries.limit(0)
    rows_per_tile = max(tile_components // hash_tables.dimensions, 1)
    num_cells = 2 * index.size * hash_tables.tables // rows_per_tile + 1
    indexed = index.rows.select(
        "vec_id", "embedding", explode("buckets").alias("bucket")
    )
    indexed = indexed.withColumn("cell", pmod("bucket", lit(num_cells)))
    routed_queries = checkpoint_to_parquet(
        queries.withColumn("visits", _probe_buckets_by_cell(hash_tables, num_cells))
    )
    probes = routed_queries.select("vec_id", "embedding", inline("visits"))

    def count_splits(df: DataFrame, max_rows: int, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(count("*") / max_rows).alias(output_col))

    grid = checkpoint_to_parquet(
        count_splits(indexed, rows_per_tile, "row").join(
            count_splits(probes, _QUERIES_PER_TILE, "column"), "cell"
        )
    )

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str):
        return (
            df.join(grid, "cell")
            .withColumn(salt_col, pmod(xxhash64("vec_id"), col(salt_col)) + 1)
            .withColumn(
                replica_col, explode(sequence(lit(1).cast("long"), replica_col))
            )
            .groupBy("cell", "row", "column")
        )

    top_k_per_tile = (
        group_by_tile(indexed, "row", "column")
        .cogroup(group_by_tile(probes, "column", "row"))
        .applyInArrow(
            lambda candidates, tile_queries: _rerank(
                candidates, tile_queries, k, hash_tables.dimensions
            ),
            _SCORED_PAIR_SCHEMA,
        )
    )
    return _merge_top_k(top_k_per_tile, k)


def _merge_top_k(scored_pairs: DataFrame, k: int) -> DataFrame:
    """Deduplicate candidates across tables and tiles, and keep the ranked top ``k`` per query."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        scored_pairs.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _probe_buckets_by_cell(hash_tables: HashTables, num_cells: int) -> Column:
    """Return the buckets to probe for ``embedding``, grouped by cell."""

    @arrow_udf("array<struct<cell: long, buckets: array<long>>>")
    def route_probes(column: pa.Array) -> pa.Array:
        routes = []
        for batch in _iter_vector_batches(column, hash_tables):
            for probe_order in hash_tables.probe_order(batch):
                buckets = probe_order.T.ravel()
                buckets = buckets[np.argsort(buckets % num_cells, kind="stable")]
                cell_ids, starts = np.unique(buckets % num_cells, return_index=True)
                bucket_groups = np.split(buckets, starts[1:])
                routes.append(list(zip(cell_ids.tolist(), bucket_groups)))
        route_type = pa.struct({"cell": pa.int64(), "buckets": pa.list_(pa.int64())})
        return pa.array(routes, pa.list_(route_type))

    return route_probes("embedding")


def _rerank(
    candidates: pa.Table, queries: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Return each query's top ``k`` candidates from the buckets it probes in one tile."""
    results = [[np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]]
    if len(candidates) and len(queries):
        candidates = candidates.sort_by(
            [("bucket", "ascending"), ("vec_id", "ascending")]
        )
        vectors = _to_scaled_matrix(candidates["embedding"], dimensions)
        tile = BucketTile(
            candidates["bucket"].to_numpy(), candidates["vec_id"].to_numpy(), vectors
        )
        for batch in queries.combine_chunks().to_batches(
            _PAIRS_PER_BATCH // len(candidates) + 1
        ):
            query_ids = batch["vec_id"].to_numpy()
            query_vectors = _to_scaled_matrix(batch["embedding"], dimensions)
            results.append(
                tile.nearest(
                    query_ids, query_vectors, *flatten_list_array(batch["buckets"]), k
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _iter_vector_batches(
    column: pa.Array, hash_tables: HashTables
) -> Iterator[np.ndarray]:
    for start in range(0, len(column), _ROWS_PER_BATCH):
        yield _to_scaled_matrix(
            column.slice(start, _ROWS_PER_BATCH), hash_tables.dimensions
        )


def _to_scaled_matrix(
    column: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert vectors to the rows of a zero-padded float64 matrix.

    Each row is scaled by a power of two so that squaring its components cannot overflow.
    """
    components, offsets = flatten_list_array(column)
    sizes = np.diff(offsets)
    if sizes.max() > dimensions:
        raise ValueError(
            f"a query has {sizes.max()} components, the index only {dimensions}"
        )
    matrix = np.zeros((len(sizes), dimensions))
    matrix[np.arange(dimensions) < sizes[:, None]] = components
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
