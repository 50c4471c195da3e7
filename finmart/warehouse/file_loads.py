"""Batch loads from folders of workbooks or CSV extracts."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from finmart.model import SHEETS
from finmart.runtime import run_concurrently, checkpoint_to_parquet
from finmart.sources.blocks import data_rows, is_unreadable, unreadable_files
from finmart.sources.conform import accepted_rows, conform, invalid_rows
from finmart.sources.discovery import discover_layouts
from finmart.sources.extracts import CsvSettings, read_extracts
from finmart.sources.workbooks import read_workbooks
from finmart.warehouse.load import LoadOptions, finish_open_batch, open_batch
from finmart.warehouse.quarantine import (
    INVALID_ROWS_TABLE,
    UNREADABLE_FILES_TABLE,
    quarantine,
)
from finmart.warehouse.staging import DISCOVERED, Batch
from finmart.warehouse.store import Transaction, Warehouse

log = logging.getLogger(__name__)


def load_workbooks(
    spark: SparkSession,
    source_dir: str,
    warehouse_path: str,
    *,
    batch: Batch | None = None,
    options: LoadOptions = LoadOptions(),
    day_first: bool = False,
    every_sheet: bool = True,
) -> Batch:
    """Load all workbooks in ``source_dir`` into the warehouse as one batch.

    With ``every_sheet``, all sheets and columns are also staged as-is, including unrecognized ones.
    """
    blocks_df = read_workbooks(spark, source_dir, day_first=day_first)
    return load_blocks(
        blocks_df, warehouse_path, batch or Batch(), options, every_sheet=every_sheet
    )


def load_extracts(
    spark: SparkSession,
    source_dir: str,
    settings: CsvSettings | DataFrame,
    warehouse_path: str,
    *,
    batch: Batch | None = None,
    options: LoadOptions = LoadOptions(),
) -> Batch:
    """Load all CSV extracts in ``source_dir`` into the warehouse as one batch."""
    return load_blocks(
        read_extracts(spark, source_dir, settings),
        warehouse_path,
        batch or Batch(),
        options,
    )


def load_blocks(
    blocks_df: DataFrame,
    warehouse_path: str,
    batch: Batch,
    options: LoadOptions = LoadOptions(),
    *,
    every_sheet: bool = False,
) -> Batch:
    """Load any mix of parsed workbooks and extracts as one batch."""
    warehouse = Warehouse(blocks_df.sparkSession, warehouse_path)
    finish_open_batch(warehouse)
    with warehouse.transaction() as transaction:
        open_file_batch(transaction, blocks_df, batch, options, every_sheet=every_sheet)
    finish_open_batch(warehouse)
    return batch


def stage_workbooks(
    spark: SparkSession,
    source_dir: str,
    warehouse_path: str,
    *,
    batch: Batch | None = None,
    keep_earlier: bool = False,
    day_first: bool = False,
) -> Batch:
    """Stage all workbook sheets in ``source_dir``, recognized or not, without loading facts."""
    batch = batch or Batch()
    blocks_df = read_workbooks(spark, source_dir, day_first=day_first)
    rows = _repartition_by_sheet(data_rows(blocks_df, mark_sheets=True))
    with Warehouse(spark, warehouse_path).transaction() as transaction:
        run_concurrently(
            spark,
            partial(_stage_discovered_sheets, transaction, rows, batch, keep_earlier),
            partial(
                quarantine,
                transaction,
                UNREADABLE_FILES_TABLE,
                unreadable_files(rows),
                batch,
            ),
        )
    return batch


def open_file_batch(
    transaction: Transaction,
    blocks_df: DataFrame,
    batch: Batch,
    options: LoadOptions,
    *,
    every_sheet: bool = False,
) -> None:
    """Stage valid rows from parsed files, and quarantine invalid rows and unreadable files.

    Files are parsed once for all tables. A sheet in the input replaces its staging table even if
    it has no valid rows. Staging tables for sheets absent from the input are left unchanged.
    """
    raw_df = data_rows(blocks_df, mark_sheets=True)
    jobs = []
    if every_sheet:
        raw_df = _repartition_by_sheet(raw_df)
        conformed_df = checkpoint_to_parquet(conform(raw_df))
        keep_earlier = options.keep_staged
        jobs.append(
            partial(_stage_discovered_sheets, transaction, raw_df, batch, keep_earlier)
        )
    else:
        conformed_df = _repartition_by_sheet(conform(raw_df))
    rejection_reason = when(is_unreadable(), "unreadable_file").otherwise(
        col("problem")
    )
    counts = conformed_df.groupBy("sheet", rejection_reason).count().collect()
    for sheet, reason, count in counts:
        if reason:
            log.warning(
                "quarantining %d of %s in %s", count, reason, sheet or "the folder"
            )
    sheets = {
        sheet: accepted_rows(conformed_df, SHEETS[sheet])
        for sheet, _, _ in counts
        if sheet
    }
    run_concurrently(
        transaction.spark,
        partial(open_batch, transaction, sheets, batch, options),
        partial(
            quarantine,
            transaction,
            UNREADABLE_FILES_TABLE,
            unreadable_files(conformed_df),
            batch,
        ),
        partial(
            quarantine,
            transaction,
            INVALID_ROWS_TABLE,
            invalid_rows(conformed_df),
            batch,
        ),
        *jobs,
    )


def _repartition_by_sheet(rows: DataFrame) -> DataFrame:
    """Rebalance rows from many small files into evenly sized partitions by sheet."""
    return checkpoint_to_parquet(rows.hint("rebalance", "sheet"))


def _stage_discovered_sheets(
    transaction: Transaction, rows: DataFrame, batch: Batch, keep_earlier: bool
) -> None:
    DISCOVERED.write_layouts(
        transaction, discover_layouts(rows), batch, keep_earlier=keep_earlier
    )
