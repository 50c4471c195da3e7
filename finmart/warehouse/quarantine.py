"""Quarantine tables for files and rows that cannot be loaded, so nothing is silently dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame

from finmart.model import Sheet
from finmart.warehouse.staging import Batch
from finmart.warehouse.store import Transaction

UNREADABLE_FILES_TABLE = "quarantine_files"
INVALID_ROWS_TABLE = "quarantine_rows"


def rejected_rows_table(sheet: Sheet) -> str:
    """Return the quarantine table name for a sheet's raw rows rejected by the fact load."""
    return f"quarantine_{sheet.name}"


def quarantine(
    transaction: Transaction, table: str, rows: DataFrame, batch: Batch
) -> None:
    """Append a batch's ``rows``, if any, to a quarantine table. Idempotent per batch."""
    transaction.append(table, batch.stamp(rows).hint("rebalance"), part=batch.batch_id)
    if transaction.table(table, [batch.batch_id]).isEmpty():
        transaction.drop_part(table, batch.batch_id)
