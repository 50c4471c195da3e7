"""Keyed upserts into monthly partitions, with writes that scale with the change, not the table.

New keys are appended. Corrections are few but spread across all months, so applying them in place
would rewrite the whole table. They go to a small corrections table that is merged on read, and a
month is compacted only once it has accumulated enough of them.

A key must determine its period, and key comparisons are null-safe.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, greatest, lit, when

from finmart.model import PERIOD_COLUMN, RECENCY_COLUMNS
from finmart.operators.frames import join_null_safe, union_by_name
from finmart.operators.grain import recency_key
from finmart.operators.merge import MergePrecedence, replace_by_key
from finmart.runtime import checkpoint, run_concurrently
from finmart.warehouse.store import (
    FOLDER_COLUMN,
    Snapshot,
    Transaction,
    corrections_table,
)

# Compact a month once it exceeds one correction per this many rows. This bounds both write
# amplification and the proportion of corrections that readers have to join.
ROWS_PER_CORRECTION = 20


@dataclass(frozen=True)
class UpsertCounts:
    """The number of rows inserted and updated by an upsert."""

    inserted: int
    updated: int


@dataclass(frozen=True)
class PreparedUpsert:
    """A pending upsert. ``winners`` holds the rows to write, with inserts flagged by ``_new``.

    Downstream results can be computed from these rows while the write is in progress.
    """

    table: str
    keys: Sequence[str]
    periods: Collection[int]
    winners: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The rows to insert or update."""
        return self.winners.drop("_new")

    def applied_to(self, before: Snapshot, periods: Collection[int]) -> DataFrame:
        """Return the post-upsert rows of ``periods``, which must include this upsert's periods."""
        if not before.folders(self.table, periods):
            return self.rows
        inserts_df, updates_df = (
            self.winners.filter(cond).drop("_new") for cond in ("_new", "NOT _new")
        )
        existing_df = before.corrected(self.table, self.keys, periods)
        return replace_by_key(existing_df, updates_df, self.keys).unionByName(
            inserts_df
        )

    def write(self, transaction: Transaction) -> UpsertCounts:
        """Append new keys, store updates as corrections, and compact months over the threshold."""
        table = self.table
        keys = self.keys
        changes_df = self.winners
        period_stats = self._census(transaction).collect()
        updated_periods = {
            stats[PERIOD_COLUMN] for stats in period_stats if stats.updated
        }
        periods_to_compact = [
            stats[PERIOD_COLUMN]
            for stats in period_stats
            if (stats.pending + stats.updated) * ROWS_PER_CORRECTION > stats.stored
        ]
        is_deferred = ~col("_new") & ~col(PERIOD_COLUMN).isin(periods_to_compact)
        output_df, deferred_df = (
            changes_df.filter(cond).drop("_new") for cond in (~is_deferred, is_deferred)
        )
        if periods_to_compact:
            updated_keys = changes_df.filter(~col("_new") & ~is_deferred).select(*keys)
            existing_df = transaction.corrected(table, keys, periods_to_compact)
            output_df = join_null_safe(
                existing_df, updated_keys, keys, "left_anti"
            ).unionByName(output_df)
        replaced_folders = transaction.folders(table, periods_to_compact)
        _drop_corrections(transaction, table, periods_to_compact)
        writes = [
            partial(
                transaction.replace_partitions,
                table,
                output_df,
                replaced_folders,
                self.periods,
            )
        ]
        if deferred_periods := updated_periods.difference(periods_to_compact):
            deferred_table = corrections_table(table)
            deferred_keys = deferred_df.select(*keys)
            writes.append(
                partial(
                    replace_keys,
                    transaction,
                    deferred_table,
                    deferred_keys,
                    deferred_df,
                    deferred_periods,
                )
            )
        run_concurrently(transaction.spark, *writes)
        return UpsertCounts(
            *(
                sum(stats[kind] for stats in period_stats)
                for kind in ("inserted", "updated")
            )
        )

    def _census(self, snapshot: Snapshot) -> DataFrame:
        """Count stored rows, pending corrections, and this upsert's inserts and updates per period."""
        sources = [(self.winners, when(col("_new"), "inserted").otherwise("updated"))]
        for table, kind in (
            (self.table, "stored"),
            (corrections_table(self.table), "pending"),
        ):
            if snapshot.folders(table, self.periods):
                sources.append((snapshot.table(table, self.periods), lit(kind)))
        count_exprs = [
            count_if(col("kind") == kind).alias(kind)
            for kind in ("stored", "pending", "inserted", "updated")
        ]
        labeled_df = union_by_name(
            df.select(PERIOD_COLUMN, kind.alias("kind")) for df, kind in sources
        )
        return labeled_df.groupBy(PERIOD_COLUMN).agg(*count_exprs)


def prepare_upsert(
    snapshot: Snapshot,
    table: str,
    incoming_df: DataFrame,
    keys: Sequence[str],
    periods: Collection[int],
    precedence: MergePrecedence,
    *,
    keep_recency: bool = False,
) -> PreparedUpsert:
    """Match incoming rows against existing rows to determine the inserts and updates.

    ``incoming_df`` must have one row per key, all within ``periods``. With ``keep_recency``, an
    updated row keeps the later of its existing and incoming recency values.
    """
    df, is_new = incoming_df, lit(True)
    if snapshot.folders(table, periods):
        existing_df = snapshot.corrected(table, keys, periods)
        needs_recency = precedence == MergePrecedence.NEWEST_ROW or keep_recency
        recency = recency_key(existing_df) if needs_recency else lit(True)
        # Force a sort-merge join: stored keys compress so well that Spark would broadcast millions.
        existing_keys = existing_df.select(*keys, recency.alias("_stored")).hint(
            "merge"
        )
        df = join_null_safe(incoming_df, existing_keys, keys, "left")
        is_new = col("_stored").isNull()
        if precedence == MergePrecedence.NEWEST_ROW:
            df = df.filter(is_new | (recency_key(incoming_df) > col("_stored")))
        if keep_recency:
            max_recency = greatest(recency_key(incoming_df), "_stored")
            df = df.withColumns({name: max_recency[name] for name in RECENCY_COLUMNS})
    changes_df = checkpoint(df.select(*incoming_df.columns, is_new.alias("_new")))
    return PreparedUpsert(table, keys, periods, changes_df)


def upsert_rows(
    transaction: Transaction,
    table: str,
    incoming_df: DataFrame,
    keys: Sequence[str],
    periods: Collection[int],
    precedence: MergePrecedence,
    *,
    keep_recency: bool = False,
    sliced: bool = False,
) -> UpsertCounts:
    """Prepare an upsert with :func:`prepare_upsert` and write it.

    If none of ``periods`` exist yet, rows are written directly, without a shuffle if ``sliced``.
    """
    if not transaction.folders(table, periods):
        transaction.replace_partitions(table, incoming_df, [], periods, sliced=sliced)
        return UpsertCounts(
            inserted=transaction.table(table, periods).count(), updated=0
        )
    upsert = prepare_upsert(
        transaction,
        table,
        incoming_df,
        keys,
        periods,
        precedence,
        keep_recency=keep_recency,
    )
    return upsert.write(transaction)


def rewrite_periods(
    transaction: Transaction, table: str, rows: DataFrame, periods: Collection[int]
) -> None:
    """Overwrite ``periods`` with ``rows`` and drop their pending corrections."""
    transaction.replace_periods(table, rows, periods)
    _drop_corrections(transaction, table, periods)


def replace_keys(
    transaction: Transaction,
    table: str,
    affected_keys: DataFrame,
    rows: DataFrame,
    periods: Collection[int],
) -> None:
    """Replace the rows matching ``affected_keys`` with ``rows``, in a table without corrections.

    Only partitions that contain an affected key are rewritten.
    """
    keys, affected_folders = affected_keys.columns, []
    if folders := transaction.folders(table, periods):
        matched_df = join_null_safe(
            transaction.partitions(table, folders), affected_keys, keys, "left_semi"
        )
        affected_folders = [
            row[FOLDER_COLUMN]
            for row in matched_df.select(FOLDER_COLUMN).distinct().collect()
        ]
    if affected_folders:
        unchanged_df = join_null_safe(
            transaction.partitions(table, affected_folders),
            affected_keys,
            keys,
            "left_anti",
        )
        rows = rows.unionByName(unchanged_df.drop(FOLDER_COLUMN))
    transaction.replace_partitions(table, rows, affected_folders, periods)


def _drop_corrections(
    transaction: Transaction, table: str, periods: Collection[int]
) -> None:
    for period in transaction.parts(corrections_table(table)).keys() & set(
        map(str, periods)
    ):
        transaction.drop_part(corrections_table(table), period)
