"""The cost-center register table. Offices send only their own or changed entries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from finmart.model import (
    LINEAGE_COLUMNS,
    RECENCY_COLUMNS,
    REGISTER_KEY,
    REGISTER_SHEET,
    build_schema,
)
from finmart.operators.merge import MergePrecedence, upsert
from finmart.warehouse.staging import Batch
from finmart.warehouse.store import Snapshot, Transaction

REGISTER_TABLE = "cost_center_register"

_SCHEMA = build_schema({**REGISTER_SHEET.columns, **RECENCY_COLUMNS, **LINEAGE_COLUMNS})


def read_register(snapshot: Snapshot) -> DataFrame:
    """Read the current entry for each cost center. Empty before the first load."""
    return snapshot.table(REGISTER_TABLE, empty=_SCHEMA)


def upsert_register(
    transaction: Transaction,
    staged_df: DataFrame,
    batch: Batch,
    precedence: MergePrecedence,
) -> None:
    """Upsert cleaned entries into the register, leaving other cost centers unchanged."""
    incoming_df = batch.stamp(staged_df.dropna(subset=REGISTER_KEY)).select(
        *_SCHEMA.names
    )
    merged_df = upsert(
        read_register(transaction), incoming_df, REGISTER_KEY, precedence
    )
    transaction.replace(REGISTER_TABLE, merged_df)
