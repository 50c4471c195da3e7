"""Helpers that split source data by arrival time to simulate incremental load runs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from finmart.model import FACT_SHEETS, Sheet
from finmart.operators.grain import received_before
from finmart.runtime import new_work_folder
from finmart.sources.sheets import read_sheets
from finmart.warehouse.load import LoadOptions, load_batch
from finmart.warehouse.staging import Batch
from finmart.warehouse.store import Warehouse

# Rows received before this date or at an unknown time go to the first run, the rest to the second.
SECOND_RUN_FROM = date(2025, 7, 1)
FIRST_RUN, SECOND_RUN = "b1", "b2"


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared directory."""
    return Warehouse(spark, new_work_folder(spark, "warehouse"))


def split_into_two_runs(
    sheets: Mapping[str, DataFrame], cutoff: date = SECOND_RUN_FROM
) -> Iterator[tuple[Batch, dict[str, DataFrame]]]:
    """Split rows by arrival time at ``cutoff`` and yield each run's batch and raw sheets."""
    in_first_run = received_before(cutoff)
    for batch_id, predicate in ((FIRST_RUN, in_first_run), (SECOND_RUN, ~in_first_run)):
        yield Batch(batch_id), {
            name: df.filter(predicate) for name, df in sheets.items()
        }


def load_in_one_run(
    spark: SparkSession, data_dir: str, sheets: Iterable[Sheet] = FACT_SHEETS
) -> Warehouse:
    """Create a warehouse and load all rows of ``sheets`` as a single batch."""
    warehouse = create_warehouse(spark)
    load_batch(warehouse, read_sheets(spark, data_dir, sheets))
    return warehouse


def load_in_two_runs(
    spark: SparkSession,
    data_dir: str,
    sheets: Iterable[Sheet] = FACT_SHEETS,
    options: LoadOptions = LoadOptions(),
) -> Warehouse:
    """Create a warehouse, load the first batch, then upsert the second."""
    warehouse = create_warehouse(spark)
    for batch, batch_sheets in split_into_two_runs(
        read_sheets(spark, data_dir, sheets)
    ):
        load_batch(warehouse, batch_sheets, batch, options)
    return warehouse
