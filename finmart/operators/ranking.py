"""Ranks, running sums and lag/lead values that scale to skewed groups.

A standard window sorts each group in a single task. Here, large groups are range-partitioned
into consecutive slices and each slice is windowed independently. Per-slice aggregates then
propagate row counts, sums and boundary values across partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from finmart.operators.frames import join_null_safe
from finmart.runtime import checkpoint

SKEWED_GROUP_ROWS = 50_000
_SKEW_DETECTION_BUCKETS = 16_384


@dataclass(frozen=True)
class RankingSpec:
    """Window columns to add over a total ``order``. Mappings are output name to source column."""

    order: Sequence[Column]
    rank: str
    running_sums: Mapping[str, str] = field(default_factory=dict)
    preceding: Mapping[str, str] = field(default_factory=dict)
    following: Mapping[str, str] = field(default_factory=dict)


def rank_all(df: DataFrame, spec: RankingSpec) -> DataFrame:
    """Apply ``spec`` to all rows as a single group."""
    return _rank_in_slices(df.withColumn("_all", lit(0)), ["_all"], spec).drop("_all")


def rank_groups(
    df: DataFrame,
    keys: Sequence[str],
    spec: RankingSpec,
    skew_threshold: int = SKEWED_GROUP_ROWS,
) -> DataFrame:
    """Apply ``spec`` within each group of ``keys``, using null-safe key equality.

    Only potentially skewed groups are range-partitioned. Skew is detected by counting rows in a
    fixed number of hash buckets, so very little data is shuffled or collected.
    """
    bucket = pmod(xxhash64(*keys), lit(_SKEW_DETECTION_BUCKETS))
    bucket_sizes = dict(
        df.groupBy(bucket).count().filter(col("count") > skew_threshold).collect()
    )
    baseline_size = sum(bucket_sizes.values()) / _SKEW_DETECTION_BUCKETS
    skewed_ids = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > 2 * baseline_size
    ]
    if not skewed_ids:
        return _rank_with_window(df, keys, spec)
    unskewed_df = _rank_with_window(df.filter(~bucket.isin(skewed_ids)), keys, spec)
    return unskewed_df.unionByName(
        _rank_in_slices(df.filter(bucket.isin(skewed_ids)), keys, spec)
    )


def _rank_with_window(
    df: DataFrame, keys: Sequence[str], spec: RankingSpec
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*spec.order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns(
        {
            spec.rank: row_number().over(window).cast("long"),
            **{
                name: F.sum(src).over(running_window)
                for name, src in spec.running_sums.items()
            },
            **{name: lag(src).over(window) for name, src in spec.preceding.items()},
            **{name: lead(src).over(window) for name, src in spec.following.items()},
        }
    )


def _rank_in_slices(df: DataFrame, keys: Sequence[str], spec: RankingSpec) -> DataFrame:
    slice_keys = [*keys, "_slice"]
    partitioned_df = df.repartitionByRange(*keys, *spec.order).withColumn(
        "_slice", spark_partition_id()
    )
    next_marker = lead(lit(1)).over(
        Window.partitionBy(*slice_keys).orderBy(*spec.order)
    )
    # Range bounds vary between executions, so checkpoint to give both uses below the same slices.
    ranked_df = checkpoint(
        _rank_with_window(partitioned_df, slice_keys, spec).withColumn(
            "_last", next_marker.isNull()
        )
    )

    local_rank = col(spec.rank)
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = {spec.rank: F.sum(count("*")).over(preceding_window)}
    adjusted = {spec.rank: local_rank + coalesce(f"_carried.{spec.rank}", lit(0))}
    for name, src in spec.running_sums.items():
        carryover[name] = F.sum(F.sum(src)).over(preceding_window)
        adjusted[name] = coalesce(
            col(name) + col(f"_carried.{name}"), name, f"_carried.{name}"
        )
    for name, src in spec.preceding.items():
        carryover[name] = lag(max_by(src, local_rank)).over(slice_window)
        adjusted[name] = when(local_rank == 1, col(f"_carried.{name}")).otherwise(
            col(name)
        )
    for name, src in spec.following.items():
        carryover[name] = lead(min_by(src, local_rank)).over(slice_window)
        adjusted[name] = when(col("_last"), col(f"_carried.{name}")).otherwise(
            col(name)
        )

    summary_df = ranked_df.groupBy(*slice_keys).agg(
        struct(*[expr.alias(name) for name, expr in carryover.items()]).alias(
            "_carried"
        ),
        count("*").over(Window.partitionBy(*keys)).alias("_slices"),
    )
    # Safe to broadcast: each boundary splits at most one group, giving at most two summary rows
    # per range partition.
    split_groups_df = summary_df.filter(col("_slices") > 1)
    return join_null_safe(
        ranked_df, broadcast(split_groups_df), slice_keys, "left"
    ).select(*df.columns, *[expr.alias(name) for name, expr in adjusted.items()])
