"""Batch audit log and summary statistics for warehouse tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from finmart.functions.measures import total
from finmart.model import DIMENSIONS, FACTS, LONG, TEXT, Fact, build_schema
from finmart.operators.frames import create_literal_df, union_by_name
from finmart.warehouse.facts import FactLoadResult
from finmart.warehouse.staging import Batch
from finmart.warehouse.store import Snapshot, Transaction

AUDIT_TABLE = "batch_audit"

_COUNT_COLUMNS = ("staged", "rejected", "superseded", "inserted", "updated")


def record_batch(
    transaction: Transaction, batch: Batch, results: Sequence[FactLoadResult]
) -> None:
    """Append one audit row per loaded fact, skipping facts already recorded for this batch.

    The counts satisfy ``staged = rejected + superseded + inserted + updated``.
    """
    counts_df = create_literal_df(
        transaction.spark,
        build_schema({"fact": TEXT, **dict.fromkeys(_COUNT_COLUMNS, LONG)}),
        [
            (result.fact.table, *(getattr(result, name) for name in _COUNT_COLUMNS))
            for result in results
        ],
    )
    if AUDIT_TABLE in transaction:
        existing_df = transaction.table(AUDIT_TABLE).filter(
            col("batch_id") == batch.batch_id
        )
        counts_df = counts_df.join(existing_df, "fact", "left_anti")
    transaction.append(AUDIT_TABLE, batch.stamp(counts_df).coalesce(1))


def table_summary(
    snapshot: Snapshot, batch_id: str | None = None, facts: Collection[Fact] = FACTS
) -> DataFrame:
    """Return the row count of each dimension and fact, and the total of each fact's main amount.

    Empty tables are included. If ``batch_id`` is given, ``written_rows`` counts the rows last
    written by that batch.
    """
    batch_exprs = (
        [count_if(col("batch_id") == batch_id).alias("written_rows")]
        if batch_id
        else []
    )
    count_exprs = [count("batch_id").alias("row_count"), *batch_exprs]
    tables = {d.table: snapshot.dimension(d).select("batch_id") for d in DIMENSIONS}
    names_df = create_literal_df(
        snapshot.spark, build_schema({"table_name": TEXT}), zip(tables)
    )
    member_dfs = [df.withColumn("table_name", lit(name)) for name, df in tables.items()]

    def summarize_fact(fact: Fact) -> DataFrame:
        # Aggregate without a grouping key so Spark doesn't re-encode the wide decimal sum per row.
        name = lit(fact.table)
        amount = total(fact.main_amount).alias("amount_total")
        return snapshot.fact(fact).agg(name.alias("table_name"), *count_exprs, amount)

    dimension_summary = (
        union_by_name([names_df, *member_dfs]).groupBy("table_name").agg(*count_exprs)
    )
    return union_by_name([dimension_summary, *map(summarize_fact, facts)])
