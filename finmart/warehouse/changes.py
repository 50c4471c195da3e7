"""Differences between two warehouse snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from finmart.functions.dates import month_from_period
from finmart.functions.measures import to_money_total, total
from finmart.model import FACTS, PERIOD_COLUMN, Fact
from finmart.operators.frames import union_by_name
from finmart.warehouse.store import Snapshot, corrections_table


def fact_changes(old_snapshot: Snapshot, new_snapshot: Snapshot) -> DataFrame:
    """Return added and restated row counts and the change in the main amount, per fact and month.

    This shows which closed months were modified by later batches. Months with the same files in
    both snapshots aren't read, and months with only lineage changes are omitted.
    """
    return union_by_name(_diff_fact(old_snapshot, new_snapshot, fact) for fact in FACTS)


def _diff_fact(old_snapshot: Snapshot, new_snapshot: Snapshot, fact: Fact) -> DataFrame:
    periods = set()
    for table in (fact.table, corrections_table(fact.table)):
        old_parts, new_parts = old_snapshot.parts(table), new_snapshot.parts(table)
        periods |= {
            int(part)
            for part in old_parts | new_parts
            if old_parts.get(part) != new_parts.get(part)
        }
    measures = struct(*fact.measures)
    snapshot_dfs = [
        snapshot.fact(fact, periods).select(
            PERIOD_COLUMN, *fact.stored_grain, measures.alias(alias)
        )
        for snapshot, alias in ((old_snapshot, "old"), (new_snapshot, "new"))
    ]
    old, new = col("old"), col("new")
    amount_change = total(new[fact.main_amount]) - total(old[fact.main_amount])
    return (
        union_by_name(snapshot_dfs)
        .groupBy(PERIOD_COLUMN, *fact.stored_grain)
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .filter(~old.eqNullSafe(new))
        .groupBy(
            lit(fact.table).alias("fact"),
            month_from_period(col(PERIOD_COLUMN)).alias("month"),
        )
        .agg(
            count_if(old.isNull()).alias("added_rows"),
            count_if(old != new).alias("restated_rows"),
            to_money_total(amount_change).alias("amount_change"),
        )
    )
