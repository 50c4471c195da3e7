"""Streaming warehouse loads.

A stream cannot control the order in which files arrive, so stored rows are overwritten only by
newer ones. The fact tables are therefore independent of file order, micro-batch boundaries and
restarts, and no row is dropped for arriving late.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from finmart.model import Fact
from finmart.operators.frames import union_by_name
from finmart.operators.merge import MergePrecedence
from finmart.quality.rejects import get_rejected_rows
from finmart.runtime import checkpoint, run_concurrently
from finmart.sources.landing import with_delivery_metadata, list_files, stream_files
from finmart.sources.workbooks import decode_workbooks
from finmart.streaming.runner import Pace, start_stream, stream_sheet
from finmart.warehouse.file_loads import open_file_batch
from finmart.warehouse.load import (
    LoadOptions,
    clean_sheets,
    finish_open_batch,
    open_batch,
)
from finmart.warehouse.quarantine import (
    UNREADABLE_FILES_TABLE,
    quarantine,
    rejected_rows_table,
)
from finmart.warehouse.staging import Batch
from finmart.warehouse.store import Snapshot, Transaction, Warehouse

_LOAD_OPTIONS = LoadOptions(precedence=MergePrecedence.NEWEST_ROW)


def start_workbook_load(
    warehouse: Warehouse, folder: str, pace: Pace = Pace(), *, day_first: bool = False
) -> StreamingQuery:
    """Start a stream that loads workbooks as they arrive in a landing folder.

    Each path is read once, so move files in only when fully written and give corrections new names.
    """

    def process_batch(
        transaction: Transaction, listing_df: DataFrame, batch: Batch
    ) -> None:
        file_dfs = [
            with_delivery_metadata(listing_df, folder),
            _unreported_empty_files(transaction, folder),
        ]
        blocks_df = decode_workbooks(
            checkpoint(union_by_name(file_dfs)), day_first=day_first
        )
        open_file_batch(transaction, blocks_df, batch, _LOAD_OPTIONS)

    stream_df = stream_files(warehouse.spark, folder, pace.files_per_increment)
    return start_stream(
        warehouse, "workbooks", stream_df, process_batch, pace, finish=finish_open_batch
    )


def start_sheet_load(
    warehouse: Warehouse, folder: str, fact: Fact, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that merges one sheet into its fact table and quarantines rejected rows."""
    sheet = fact.sheet

    def process_batch(
        transaction: Transaction, raw_df: DataFrame, batch: Batch
    ) -> None:
        rejected_df = get_rejected_rows(raw_df, fact, transaction.dimension)
        run_concurrently(
            warehouse.spark,
            partial(
                open_batch,
                transaction,
                clean_sheets({sheet.name: raw_df}),
                batch,
                _LOAD_OPTIONS,
            ),
            partial(
                quarantine, transaction, rejected_rows_table(sheet), rejected_df, batch
            ),
        )

    stream_df = stream_sheet(warehouse.spark, folder, sheet, pace)
    return start_stream(
        warehouse, sheet.name, stream_df, process_batch, pace, finish=finish_open_batch
    )


def _unreported_empty_files(snapshot: Snapshot, folder: str) -> DataFrame:
    """Return zero-byte files not yet reported as unreadable, as Spark's file streams skip them."""
    empty_files_df = list_files(snapshot.spark, folder).filter("length = 0")
    reported_df = snapshot.table(UNREADABLE_FILES_TABLE, empty=empty_files_df.schema)
    return empty_files_df.join(reported_df, "file_id", "left_anti")
