"""Jobs that backfill a stream from the delivery history and return its output table.

The history is written to the landing folder in three increments, with the oldest last to simulate
a late-arriving backlog. The stream stops after each increment and resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from finmart.model import (
    BUDGET,
    COSTS,
    DATED_FACTS,
    PERIOD_COLUMN,
    RECEIVABLES,
    REGISTER_SHEET,
    REVENUE,
    Fact,
)
from finmart.operators.grain import received_before
from finmart.plans.files import WORKBOOK_ARCHIVE, read_archive
from finmart.plans.runs import SECOND_RUN_FROM, create_warehouse
from finmart.runtime import map_concurrently, new_work_folder
from finmart.sources.landing import restore_archive
from finmart.sources.sheets import read_sheet, get_table_path
from finmart.streaming import loads, monitors
from finmart.warehouse.audit import table_summary
from finmart.warehouse.store import Snapshot, Warehouse
from finmart.warehouse.views import labelled_fact

# Data received before this date, or with no arrival timestamp, is treated as backlog.
BACKLOG_UNTIL = date(2024, 7, 1)

StreamStarter = Callable[[Warehouse, str], StreamingQuery]


def stream_workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load workbooks as they arrive and summarize the tables that don't depend on arrival order.

    Targets are excluded because they are rejected until their business unit is known.
    """
    archive_df = read_archive(spark, data_dir, WORKBOOK_ARCHIVE)

    def write_increment(predicate: Column, folder: str) -> None:
        restore_archive(archive_df.filter(predicate), folder)

    return table_summary(
        _backfill(spark, write_increment, loads.start_workbook_load), facts=DATED_FACTS
    )


def stream_revenue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed revenue rows into the fact table and return it with source row IDs."""
    start_stream = partial(loads.start_sheet_load, fact=REVENUE)
    return labelled_fact(
        _backfill_sheets(spark, data_dir, [REVENUE], start_stream), REVENUE, "row_id"
    )


def stream_revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and average ticket per business unit, computed by streaming."""
    snapshot = _backfill_sheets(spark, data_dir, [REVENUE], monitors.start_revenue_kpis)
    return snapshot.table(monitors.REVENUE_KPIS).drop(PERIOD_COLUMN)


def stream_overdue_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's overdue balance, updated as invoices become overdue or are paid."""
    snapshot = _backfill_sheets(
        spark, data_dir, [RECEIVABLES], monitors.start_overdue_balances
    )
    return snapshot.table(monitors.OVERDUE_BALANCES).drop(PERIOD_COLUMN)


def stream_budget_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business units that exceed their monthly cost budget, computed by streaming."""
    register_df = read_sheet(spark, data_dir, REGISTER_SHEET)
    start_stream = partial(monitors.start_budget_overruns, register=register_df)
    snapshot = _backfill_sheets(spark, data_dir, [COSTS, BUDGET], start_stream)
    return snapshot.table(monitors.BUDGET_OVERRUNS).drop(PERIOD_COLUMN)


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of incoming revenue and cost rows: total, blank, incomplete and late."""
    snapshot = _backfill_sheets(
        spark, data_dir, [REVENUE, COSTS], monitors.start_arrival_monitor
    )
    return snapshot.table(monitors.ARRIVALS)


def _backfill_sheets(
    spark: SparkSession,
    data_dir: str,
    facts: Sequence[Fact],
    start_stream: StreamStarter,
) -> Snapshot:
    def write_increment(predicate: Column, folder: str) -> None:
        def append_sheet_rows(fact: Fact) -> None:
            increment_df = read_sheet(spark, data_dir, fact.sheet).filter(predicate)
            increment_df.write.parquet(
                get_table_path(folder, fact.sheet.name), mode="append"
            )

        map_concurrently(spark, append_sheet_rows, facts)

    return _backfill(spark, write_increment, start_stream)


def _backfill(
    spark: SparkSession,
    write_increment: Callable[[Column, str], None],
    start_stream: StreamStarter,
) -> Snapshot:
    warehouse = create_warehouse(spark)
    folder = new_work_folder(spark, "landing")
    is_backlog = received_before(BACKLOG_UNTIL)
    is_latest = ~received_before(SECOND_RUN_FROM)
    for predicate in (~is_backlog & ~is_latest, is_latest, is_backlog):
        write_increment(predicate, folder)
        start_stream(warehouse, folder).awaitTermination()
    return warehouse.snapshot()
