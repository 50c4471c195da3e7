"""Length-bucketed sequence batching with minimal padding.

Every sequence is padded to its bucket's length. The bucket lengths are chosen by dynamic
programming over the length histogram, which has at most ``max_length`` rows regardless of corpus
size. Within a bucket, sequences are shuffled and batched up to a token budget.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)

from finmart.llm.native import collection_literal, count_below, integer_divide
from finmart.operators.ranking import RankingSpec, rank_all, rank_groups
from finmart.runtime import checkpoint_to_parquet

_BUCKET_SCHEMA = (
    "padded_length long, batch_rows long, rows_before long, batches_before long"
)


def pack_sequences(
    docs: DataFrame,
    length: Column,
    *,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 32_768,
    seed: int = 0,
) -> DataFrame:
    """Split documents into sequences and return one row per sequence with its batch assignment.

    Documents longer than ``max_length`` tokens are split rather than truncated. ``doc_id``,
    ``copy``, ``token_offset`` and ``n_tokens`` identify a sequence's tokens; ``copy`` is a
    zero-based index among rows with the same id, including null. ``bucket``, ``padded_length``,
    ``batch_id`` and ``position`` give its assignment. Batch ids are contiguous, no batch exceeds
    ``token_budget`` including padding, and only the last batch in a bucket can be partial.

    A null, zero or negative ``length`` produces one row with 0 tokens and no bucket or batch.
    Empty input gives empty output, other columns are ignored, and the result is deterministic.
    """
    if buckets < 1 or not 1 <= max_length <= token_budget:
        raise ValueError("need a bucket, and 1 <= max_length <= token_budget")
    sequences = checkpoint_to_parquet(_split_into_sequences(docs, length, max_length))
    non_empty = sequences.filter("n_tokens > 0")
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    bounds = find_optimal_bucket_bounds(histogram, buckets)

    key_cols = [col(name) for name in ("doc_id", "copy", "token_offset")]
    ranking_spec = RankingSpec(
        [col("bucket"), xxhash64(lit(seed), *key_cols), *key_cols], "rank"
    )
    ranked = rank_all(
        non_empty.withColumn("bucket", count_below(bounds, col("n_tokens"))),
        ranking_spec,
    )
    layout = collection_literal(
        _plan_bucket_layout(histogram, bounds, token_budget),
        f"array<struct<{_BUCKET_SCHEMA}>>",
    )
    bucket_layout = get(layout, "bucket")
    index_in_bucket = col("rank") - 1 - bucket_layout["rows_before"]
    batched = ranked.select(
        *sequences.columns,
        "bucket",
        bucket_layout["padded_length"].alias("padded_length"),
        (
            bucket_layout["batches_before"]
            + integer_divide(index_in_bucket, bucket_layout["batch_rows"])
        ).alias("batch_id"),
        (index_in_bucket % bucket_layout["batch_rows"]).alias("position"),
    )
    return batched.unionByName(
        sequences.filter("n_tokens = 0"), allowMissingColumns=True
    )


def _split_into_sequences(
    docs: DataFrame, length: Column, max_length: int
) -> DataFrame:
    token_count = greatest(length.cast("long"), lit(0)).alias("tokens")
    doc_lengths = checkpoint_to_parquet(
        docs.select("doc_id", token_count, xxhash64("doc_id").alias("key"))
    )
    ranked = rank_groups(
        doc_lengths, ["key"], RankingSpec([col("doc_id"), col("tokens")], "number")
    )
    max_offset = greatest(col("tokens") - 1, lit(0))
    offsets = sequence(lit(0).cast("long"), max_offset, lit(max_length).cast("long"))
    return ranked.withColumn("token_offset", explode(offsets)).select(
        "doc_id",
        (col("number") - 1).alias("copy"),
        "token_offset",
        least(col("tokens") - col("token_offset"), lit(max_length)).alias("n_tokens"),
    )


def find_optimal_bucket_bounds(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending bucket lengths that minimise total padding.

    With ``cum_counts[i]`` sequences among the ``i`` shortest lengths, a bucket spanning ``i`` to
    ``j`` costs ``length[j] * (cum_counts[j] - cum_counts[i])`` tokens. Each choice of ``i`` is thus
    a line in ``length[j]``, and maintaining the lower envelope of these lines (the convex hull
    trick) takes one linear pass per bucket.
    """
    lengths = sorted(histogram)
    if len(lengths) <= buckets:
        return lengths
    cum_counts = [0, *accumulate(histogram[length] for length in lengths)]
    costs = [0, *(length * count for length, count in zip(lengths, cum_counts[1:]))]
    starts_by_bucket = []
    for _ in range(buckets - 1):
        costs, starts = _add_bucket(lengths, cum_counts, costs)
        starts_by_bucket.append(starts)
    ends = [len(lengths)]
    for starts in reversed(starts_by_bucket):
        ends.append(starts[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends) if end]


def _add_bucket(
    lengths: list[int], cum_counts: list[int], costs: list[int]
) -> tuple[list, list]:
    """Return each prefix's minimum token cost and last bucket start, given one more bucket."""

    def is_dominated(left: int, middle: int, right: int) -> bool:
        rise = costs[middle] - costs[left]
        run = cum_counts[middle] - cum_counts[left]
        return (
            rise * (cum_counts[right] - cum_counts[left])
            >= (costs[right] - costs[left]) * run
        )

    def split_cost(start: int, end: int) -> int:
        return costs[start] + lengths[end - 1] * (cum_counts[end] - cum_counts[start])

    envelope: deque[int] = deque()
    min_costs, starts = [0], [0]
    for end in range(1, len(cum_counts)):
        while len(envelope) > 1 and is_dominated(envelope[-2], envelope[-1], end - 1):
            envelope.pop()
        envelope.append(end - 1)
        while len(envelope) > 1 and split_cost(envelope[1], end) < split_cost(
            envelope[0], end
        ):
            envelope.popleft()
        min_costs.append(split_cost(envelope[0], end))
        starts.append(envelope[0])
    return min_costs, starts


def _plan_bucket_layout(
    histogram: Mapping[int, int], bounds: list[int], token_budget: int
) -> list[dict]:
    bucket_sizes = [0] * len(bounds)
    for length, count in histogram.items():
        bucket_sizes[bisect_left(bounds, length)] += count
    layout, row_offset, batch_offset = [], 0, 0
    for bound, size in zip(bounds, bucket_sizes):
        batch_rows = token_budget // bound
        layout.append(
            {
                "padded_length": bound,
                "batch_rows": batch_rows,
                "rows_before": row_offset,
                "batches_before": batch_offset,
            }
        )
        row_offset = row_offset + size
        batch_offset = batch_offset + (size + batch_rows - 1) // batch_rows
    return layout
