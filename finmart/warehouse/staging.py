"""Batches and the staging tables that store their cleaned rows."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from finmart.functions.dates import timestamp_ntz_literal
from finmart.runtime import map_concurrently
from finmart.warehouse.store import TABLE_COLUMN, Snapshot, Transaction


@dataclass(frozen=True)
class Batch:
    """A single load run. Defaults to a new UUID and the current UTC time."""

    batch_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    loaded_at: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add this batch's lineage columns as literals, so task retries write the same values."""
        return df.withColumns(
            {
                "batch_id": lit(self.batch_id),
                "loaded_at": timestamp_ntz_literal(self.loaded_at),
            }
        )


@dataclass(frozen=True)
class StagingArea:
    """Staging tables with a common name prefix: one table per sheet, one part per batch."""

    prefix: str

    def table(self, sheet: str) -> str:
        return self.prefix + sheet

    def write(
        self,
        transaction: Transaction,
        cleaned_sheets: Mapping[str, DataFrame],
        batch: Batch,
        *,
        keep_earlier: bool = False,
    ) -> None:
        """Add lineage columns to each cleaned sheet and write it to its staging table.

        Overwrites the table, or appends if ``keep_earlier`` is set. In both modes, staging the
        same batch ID again replaces that batch's rows instead of duplicating them.
        """
        write_table = transaction.append if keep_earlier else transaction.replace

        def stage_sheet(sheet: str) -> None:
            write_table(
                self.table(sheet),
                batch.stamp(cleaned_sheets[sheet]),
                part=batch.batch_id,
            )

        map_concurrently(transaction.spark, stage_sheet, cleaned_sheets)

    def write_layouts(
        self,
        transaction: Transaction,
        layouts: Iterable[tuple[Sequence[str], DataFrame]],
        batch: Batch,
        *,
        keep_earlier: bool = False,
    ) -> None:
        """Stage sheets like :meth:`write`, but with one job per layout.

        Each layout is a pair of sheet names and a DataFrame of their rows with a ``_sheet`` column.
        """

        def stage_layout(layout: tuple[Sequence[str], DataFrame]) -> None:
            sheets, df = layout
            tagged_df = batch.stamp(df).withColumn(
                TABLE_COLUMN, concat(lit(self.prefix), "_sheet")
            )
            tables = list(map(self.table, sheets))
            transaction.fill_tables(
                tables, tagged_df.drop("_sheet"), batch.batch_id, keep_earlier
            )

        map_concurrently(transaction.spark, stage_layout, layouts)

    def sheet_names(self, snapshot: Snapshot, batch_id: str | None = None) -> list[str]:
        """List the sheets in this staging area, optionally only those still staged for a batch."""
        return [
            name.removeprefix(self.prefix)
            for name in snapshot.table_names
            if name.startswith(self.prefix)
            and batch_id in (None, *snapshot.parts(name))
        ]

    def read_batch(self, snapshot: Snapshot, batch_id: str) -> dict[str, DataFrame]:
        """Read the sheets still staged for a batch without scanning other batches' files."""
        sheets = self.sheet_names(snapshot, batch_id)
        return {
            sheet: snapshot.table(self.table(sheet), [batch_id]) for sheet in sheets
        }


# Sheets conformed to their declared schemas; the source for dimension and fact loads.
STAGING = StagingArea("stg_")
# Sheets with the columns and types found in their source files.
DISCOVERED = StagingArea("sheet_")
