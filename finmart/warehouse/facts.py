"""Upserts of staged sheets into fact tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from finmart.functions.dates import period_key
from finmart.model import PERIOD_COLUMN, Fact
from finmart.operators.grain import (
    get_complete_rows,
    get_current_rows,
    fact_date,
    fact_rows,
    latest_first_order,
)
from finmart.operators.lookup import with_surrogate_key, with_validation_flags
from finmart.operators.merge import MergePrecedence
from finmart.warehouse.keyed import upsert_rows
from finmart.warehouse.staging import Batch
from finmart.warehouse.store import Snapshot, Transaction

ROWS_PER_SLICE = 500_000
# Number of grain-key hash buckets used to count each month's rows and detect skew.
_SIZING_BUCKETS = 256


@dataclass(frozen=True)
class FactLoadResult:
    """The months affected by a fact upsert and its row counts by outcome."""

    fact: Fact
    periods: list[int]
    staged: int
    rejected: int
    inserted: int = 0
    updated: int = 0

    @property
    def superseded(self) -> int:
        return self.staged - self.rejected - self.inserted - self.updated


def upsert_fact(
    transaction: Transaction,
    fact: Fact,
    staged: DataFrame,
    batch: Batch,
    precedence: MergePrecedence = MergePrecedence.LAST_RUN,
) -> FactLoadResult:
    """Upsert a cleaned sheet into its fact table. Its dimension members must already be loaded.

    A row's month is part of its grain, so only keys in the affected months are read. If the
    grain also includes the measures, loading an older copy of a row updates its lineage but
    never moves its recency backwards.

    If the sheet overlaps existing months or has a skewed key, it is deduplicated before the
    surrogate key lookups. Otherwise, deduplication shares the shuffle that partitions the output.
    """
    bucket = pmod(xxhash64(*fact.grain), lit(_SIZING_BUCKETS))
    period_stats = (
        with_validation_flags(fact_rows(staged, fact), fact, transaction.dimension)
        .groupBy(period_key(fact_date(fact)).alias(PERIOD_COLUMN), bucket)
        .agg(F.count("*").alias("staged"), count_if("accepted").alias("accepted"))
        .groupBy(PERIOD_COLUMN)
        .agg(
            F.sum("staged").alias("staged"),
            F.sum("accepted").alias("accepted"),
            F.max("accepted").alias("fullest"),
        )
        .collect()
    )
    periods = [stats[PERIOD_COLUMN] for stats in period_stats if stats.accepted]
    staged_count = sum(stats.staged for stats in period_stats)
    rejected_count = staged_count - sum(stats.accepted for stats in period_stats)
    if not periods:
        return FactLoadResult(fact, periods, staged_count, rejected_count)
    max_skew = max(
        stats.fullest - stats.accepted // _SIZING_BUCKETS for stats in period_stats
    )
    sliced = max_skew <= ROWS_PER_SLICE and not transaction.folders(fact.table, periods)
    if sliced:
        versions_df = to_stored_schema(
            transaction, fact, batch.stamp(get_complete_rows(staged, fact))
        )
        period_counts = {stats[PERIOD_COLUMN]: stats.accepted for stats in period_stats}
        incoming_df = _deduplicate_in_slices(versions_df, fact, period_counts)
    else:
        incoming_df = to_stored_schema(
            transaction, fact, batch.stamp(get_current_rows(staged, fact))
        )
    counts = upsert_rows(
        transaction,
        fact.table,
        incoming_df,
        fact.stored_grain,
        periods,
        precedence,
        keep_recency=fact.measures_in_grain,
        sliced=sliced,
    )
    return FactLoadResult(
        fact, periods, staged_count, rejected_count, counts.inserted, counts.updated
    )


def to_stored_schema(snapshot: Snapshot, fact: Fact, rows: DataFrame) -> DataFrame:
    """Replace natural keys with surrogate keys in batch-stamped fact rows and add the period."""
    for link in fact.links:
        rows = with_surrogate_key(rows, link, snapshot.dimension)
    return rows.withColumn(PERIOD_COLUMN, period_key(fact_date(fact))).select(
        *fact.schema.names
    )


def _deduplicate_in_slices(
    df: DataFrame, fact: Fact, period_counts: Mapping[int, int]
) -> DataFrame:
    """Return the latest row per stored grain key, hash-partitioning each month into even slices."""
    slice_counts = {
        period: ceil(count / ROWS_PER_SLICE) for period, count in period_counts.items()
    }
    map_args = [
        lit(value) for entry in slice_counts.items() if entry[1] > 1 for value in entry
    ]
    num_slices = (
        coalesce(create_map(*map_args)[col(PERIOD_COLUMN)], lit(1))
        if map_args
        else lit(1)
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, ceil(sum(period_counts.values()) / ROWS_PER_SLICE)
    )
    grain_hash = F.hash(*fact.stored_grain)
    sliced_df = df.withColumn("_slice", pmod(grain_hash, num_slices))
    # Put the period first so the write can reuse this window's sort order.
    window = Window.partitionBy(PERIOD_COLUMN, "_slice", grain_hash, *fact.stored_grain)
    return (
        sliced_df.repartition(num_partitions, PERIOD_COLUMN, "_slice")
        .withColumn("_rank", row_number().over(window.orderBy(*latest_first_order(df))))
        .filter(col("_rank") == 1)
        .select(*df.columns)
    )
