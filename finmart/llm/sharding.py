"""Contiguous sharding that minimizes the maximum shard size, using only DataFrame operations.

Groups are ordered by their first row. A shard capacity is feasible if greedy packing fits every
group, and binary search finds the minimum feasible capacity. The search avoids collecting all
groups: it uses a sparse index of group boundaries, treats unexplored ranges as splittable at any
offset, and queries Spark only for ranges that contain a split point. Once every split point is
on an actual group boundary, the capacity is exactly optimal.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    get,
    greatest,
    lit,
    struct,
    to_json,
    xxhash64,
)

from finmart.llm.native import collection_literal, count_below, integer_divide
from finmart.operators.lookup import aggregate_for_skew_join
from finmart.operators.ranking import RankingSpec, rank_all
from finmart.runtime import checkpoint_to_parquet

CELLS_PER_RANGE = 512


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    *,
    size: Column,
    group: Column,
    order: Column,
    cells: int = CELLS_PER_RANGE,
) -> DataFrame:
    """Add or replace ``shard`` and ``slot`` (the row number within the shard), both zero-based.

    Rows with the same ``group``, including null, share a shard regardless of size. Each group is
    sorted by ``order``, nulls last, with ties broken by content hash; duplicate rows each get a
    slot. Null and negative sizes count as 0. Trailing shards stay empty if the optimum doesn't
    need them, and empty input returns no rows. All columns are shuffled, so drop large ones and
    join them back with :func:`write_shards`. Each search iteration collects at most ``cells``
    rows per shard.
    """
    if num_shards < 1 or cells < 2:
        raise ValueError("there must be at least one shard and two cells")
    items = checkpoint_to_parquet(
        rows.select(
            struct("*").alias("row"),
            greatest(size.cast("long"), lit(0)).alias("size"),
            xxhash64(group.isNull(), group).alias("group"),
            order.alias("order"),
        )
    )
    spec = RankingSpec(
        [
            asc_nulls_last("first"),
            col("group"),
            asc_nulls_last("order"),
            col("content"),
        ],
        "rank",
        running_sums={"end": "size"},
        following={"next_group": "group"},
    )
    group_order = aggregate_for_skew_join(items, "group", F.min("order").alias("first"))
    content_hash = xxhash64(to_json("row"))
    ranked = rank_all(
        items.join(group_order, "group").withColumn("content", content_hash), spec
    )
    boundaries = checkpoint_to_parquet(
        ranked.filter(~col("group").eqNullSafe(col("next_group"))).select("end", "rank")
    )

    row_offsets = _compute_shard_row_offsets(boundaries, num_shards, cells)
    data_columns = [
        name for name in rows.columns if name.lower() not in ("shard", "slot")
    ]
    slot = (
        col("rank") - 1 - get(collection_literal(row_offsets, "array<long>"), "shard")
    )
    return ranked.withColumn("shard", count_below(row_offsets[1:], col("rank"))).select(
        *[col("row")[name].alias(name) for name in data_columns],
        "shard",
        slot.alias("slot"),
    )


def write_shards(
    docs: DataFrame, assignment: DataFrame, path: str, key: str = "doc_id"
) -> None:
    """Write ``docs`` to a new Parquet dataset partitioned by shard, consecutive slots per file.

    ``key`` must uniquely identify a row of ``docs``. Large shards are written by multiple tasks.
    """
    assigned = docs.drop("shard", "slot").join(
        assignment.select(key, "shard", "slot"), key
    )
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


class _GroupBoundaries:
    """Sparse index of known group end offsets, tracking which ones start an unexplored range."""

    def __init__(self, total: int):
        self.total = total
        self.ends = sorted({0, total})
        self.unexplored = {0} if total else set()

    def greedy_cuts(self, capacity: int, num_shards: int) -> list[int]:
        """Return each shard's end offset when shards are filled greedily up to ``capacity``."""
        splits = [0]
        for _ in range(num_shards):
            max_end = splits[-1] + capacity
            known_end = self.ends[bisect_right(self.ends, max_end) - 1]
            splits.append(max_end if known_end in self.unexplored else known_end)
        return splits[1:]

    def tightest_cuts(self, num_shards: int) -> list[int]:
        """Return the greedy split points for the minimum feasible capacity."""

        def is_feasible(capacity: int) -> bool:
            return self.greedy_cuts(capacity, num_shards)[-1] == self.total

        return self.greedy_cuts(
            bisect_left(range(self.total), True, key=is_feasible), num_shards
        )

    def stretches_around(self, splits: list[int]) -> list[tuple[int, int]]:
        """Return the unexplored ranges that contain a split point."""
        indices = {
            bisect_left(self.ends, split) for split in set(splits).difference(self.ends)
        }
        return [(self.ends[index - 1], self.ends[index]) for index in sorted(indices)]

    def explore(
        self, boundaries: DataFrame, ranges: list[tuple[int, int]], cells: int
    ) -> None:
        """Divide each range into ``cells`` bins and record each bin's first and last group end."""
        spans = [
            {"low": low, "high": high, "width": (high - low) // cells + 1}
            for low, high in ranges
        ]
        lookup = collection_literal(
            spans, "array<struct<low: long, high: long, width: long>>"
        )
        starts = [low for low, _ in ranges]
        end = col("end")
        stats = (
            boundaries.withColumn("span", get(lookup, count_below(starts, end) - 1))
            .filter(end < col("span.high"))
            .groupBy(
                "span.low", integer_divide(end - col("span.low"), col("span.width"))
            )
            .agg(
                F.min(end).alias("first"),
                F.max(end).alias("last"),
                count("*").alias("ends"),
            )
            .collect()
        )
        self.unexplored.difference_update(starts)
        self.unexplored.update(
            c.first for c in stats if c.ends > 2 and c.first < c.last
        )
        self.ends = sorted(
            {*self.ends, *(c.first for c in stats), *(c.last for c in stats)}
        )


def _compute_shard_row_offsets(
    boundaries: DataFrame, num_shards: int, cells: int
) -> list[int]:
    boundary_index = _GroupBoundaries(boundaries.agg(F.max("end")).first()[0] or 0)
    splits = boundary_index.tightest_cuts(num_shards)
    while ranges := boundary_index.stretches_around(splits):
        boundary_index.explore(boundaries, ranges, cells)
        splits = boundary_index.tightest_cuts(num_shards)
    split_ranks = (
        boundaries.filter(col("end").isin(splits)).groupBy("end").agg(F.max("rank"))
    )
    rank_by_split = dict(split_ranks.collect())
    return [0, *(rank_by_split.get(split, 0) for split in splits[:-1])]
