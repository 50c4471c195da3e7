"""Jobs that upsert facts in two runs and return the stored rows with their dimension labels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from finmart.functions.dates import month_from_period
from finmart.functions.measures import total
from finmart.model import (
    BUDGET,
    BUSINESS_UNIT,
    COSTS,
    FACTS,
    PERIOD_COLUMN,
    RECEIVABLES,
    REVENUE,
    TARGETS,
    Fact,
)
from finmart.operators.frames import union_by_name
from finmart.operators.grain import received_before
from finmart.plans.runs import (
    FIRST_RUN,
    SECOND_RUN_FROM,
    load_in_two_runs,
    create_warehouse,
    split_into_two_runs,
)
from finmart.sources.sheets import read_sheets
from finmart.warehouse import withdrawal
from finmart.warehouse.dimensions import extend_dimensions
from finmart.warehouse.load import LoadOptions, clean_sheets, load_batch, reload_batch
from finmart.warehouse.staging import Batch
from finmart.warehouse.store import Snapshot
from finmart.warehouse.views import labelled_fact

# The rolled-back run covers rows received on or after this date and before SECOND_RUN_FROM.
FAULTY_RUN_FROM = date(2025, 1, 1)


def fact_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load gross and net revenue and taxes per day, business unit, client and contract type."""
    return _load_fact(spark, data_dir, REVENUE)


def fact_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load costs per day, category, expense type and cost center."""
    return _load_fact(spark, data_dir, COSTS)


def fact_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the budget per day, budget type and business unit."""
    return _load_fact(spark, data_dir, BUDGET)


def fact_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every reported state of each invoice; a repeated state updates only its lineage."""
    return _load_fact(spark, data_dir, RECEIVABLES)


def fact_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load targets for units seen in revenue or the budget in the same or an earlier run."""
    warehouse = create_warehouse(spark)
    sheets = read_sheets(spark, data_dir, [TARGETS.sheet, REVENUE.sheet, BUDGET.sheet])
    for batch, batch_sheets in split_into_two_runs(sheets):
        targets = {TARGETS.sheet.name: batch_sheets.pop(TARGETS.sheet.name)}
        with warehouse.transaction() as transaction:
            extend_dimensions(
                transaction, clean_sheets(batch_sheets), batch, [BUSINESS_UNIT]
            )
        load_batch(warehouse, targets, batch)
    return labelled_fact(warehouse.snapshot(), TARGETS, "batch_id")


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and verify all five fact tables; return row counts and totals per month and batch."""
    warehouse = load_in_two_runs(spark, data_dir, options=LoadOptions(verify=True))
    return _monthly_totals(warehouse.snapshot())


def withdraw_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three batches and roll back the second; return fact totals ``before`` and ``after``."""
    warehouse = create_warehouse(spark)
    sheets = read_sheets(spark, data_dir)
    in_first = received_before(FAULTY_RUN_FROM)
    in_last = ~received_before(SECOND_RUN_FROM)
    for batch_id, predicate in (
        ("r1", in_first),
        ("r2", ~in_first & ~in_last),
        ("r3", in_last),
    ):
        batch_sheets = {name: df.filter(predicate) for name, df in sheets.items()}
        load_batch(
            warehouse, batch_sheets, Batch(batch_id), LoadOptions(keep_versions=True)
        )
    before_rollback = warehouse.snapshot()
    withdrawal.withdraw_batch(warehouse, "r2")
    return union_by_name(
        _monthly_totals(snapshot).select(lit(label).alias("moment"), "*")
        for label, snapshot in (
            ("before", before_rollback),
            ("after", warehouse.snapshot()),
        )
    )


def reprocess_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load costs in two runs, then replay the first from staging as ``b3`` (last write wins)."""
    warehouse = load_in_two_runs(
        spark, data_dir, [COSTS.sheet], LoadOptions(keep_staged=True)
    )
    reload_batch(warehouse, FIRST_RUN, Batch("b3"))
    return labelled_fact(warehouse.snapshot(), COSTS, "batch_id")


def _load_fact(spark: SparkSession, data_dir: str, fact: Fact) -> DataFrame:
    snapshot = load_in_two_runs(spark, data_dir, [fact.sheet]).snapshot()
    return labelled_fact(snapshot, fact, "batch_id")


def _monthly_totals(snapshot: Snapshot) -> DataFrame:
    def select_amounts(fact: Fact) -> DataFrame:
        return snapshot.fact(fact).select(
            lit(fact.table).alias("fact"),
            month_from_period(col(PERIOD_COLUMN)).alias("month"),
            "batch_id",
            col(fact.main_amount).alias("amount"),
        )

    return (
        union_by_name(map(select_amounts, FACTS))
        .groupBy("fact", "month", "batch_id")
        .agg(count("*").alias("row_count"), total("amount").alias("amount_total"))
    )
