"""Load one batch in three steps: staging, dimensions, then facts.

Each step is a single commit. The first also marks the batch as open and the last closes it, so
an interrupted load can be resumed from the warehouse state alone, and readers never see a batch
applied to only some of the fact tables.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from finmart.model import FACTS, REGISTER_SHEET, Fact
from finmart.operators.cleaning import clean_sheet
from finmart.operators.merge import MergePrecedence
from finmart.runtime import map_concurrently
from finmart.sources.sheets import validate_sheet
from finmart.warehouse.audit import record_batch
from finmart.warehouse.constraints import validate_dimension_extension, validate_fact
from finmart.warehouse.dimensions import extend_dimensions
from finmart.warehouse.facts import FactLoadResult, upsert_fact
from finmart.warehouse.register import upsert_register
from finmart.warehouse.staging import STAGING, Batch
from finmart.warehouse.store import ConcurrentWrite, Snapshot, Transaction, Warehouse
from finmart.warehouse.versions import (
    add_versions,
    is_versioning_enabled,
    enable_versioning,
)

log = logging.getLogger(__name__)

_OPEN_BATCH = "open_batch"


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading a batch."""

    keep_staged: bool = False
    """Keep earlier batches in staging so they can be reprocessed."""

    keep_versions: bool = False
    """Keep every accepted row for lineage and batch withdrawal. Can only be enabled on a
    warehouse's first load, and then applies to all later loads."""

    precedence: MergePrecedence = MergePrecedence.LAST_RUN
    """Which row takes precedence when a grain key already exists."""

    verify: bool = False
    """Read the written tables back and validate their keys before each commit. The load keeps
    keys valid by construction, so this extra pass guards against external corruption."""


@dataclass(frozen=True)
class OpenBatch:
    """A batch that is staged under the ID ``staged_as`` but not yet loaded into the fact tables."""

    batch: Batch
    staged_as: str
    options: LoadOptions

    @classmethod
    def find(cls, snapshot: Snapshot) -> OpenBatch | None:
        metadata = snapshot.notes.get(_OPEN_BATCH)
        if metadata is None:
            return None
        batch = Batch(
            metadata["batch_id"], datetime.fromisoformat(metadata["loaded_at"])
        )
        return cls(batch, metadata["staged_as"], LoadOptions(**metadata["options"]))

    def note_in(self, transaction: Transaction) -> None:
        transaction.notes[_OPEN_BATCH] = {
            "batch_id": self.batch.batch_id,
            "loaded_at": self.batch.loaded_at.isoformat(),
            "staged_as": self.staged_as,
            "options": asdict(self.options),
        }


def clean_sheets(
    sheets: Mapping[str, DataFrame], *, day_first: bool = False
) -> dict[str, DataFrame]:
    """Validate raw sheets against their schemas and clean them for staging."""
    return {
        name: clean_sheet(validate_sheet(name, df), day_first=day_first)
        for name, df in sheets.items()
    }


def load_batch(
    warehouse: Warehouse,
    sheets: Mapping[str, DataFrame],
    batch: Batch | None = None,
    options: LoadOptions = LoadOptions(),
    *,
    day_first: bool = False,
) -> Batch:
    """Validate, clean and load raw sheets. Facts with no input sheet are left unchanged."""
    batch = batch or Batch()
    cleaned_sheets = clean_sheets(sheets, day_first=day_first)
    finish_open_batch(warehouse)
    with warehouse.transaction() as transaction:
        open_batch(transaction, cleaned_sheets, batch, options)
    finish_open_batch(warehouse)
    return batch


def reload_batch(
    warehouse: Warehouse,
    staged_as: str,
    batch: Batch | None = None,
    options: LoadOptions = LoadOptions(),
) -> Batch:
    """Reprocess an earlier batch's staged rows as a new batch."""
    batch = batch or Batch()
    finish_open_batch(warehouse)
    with warehouse.transaction() as transaction:
        if not STAGING.read_batch(transaction, staged_as):
            raise LookupError(f"batch {staged_as!r} is not in staging")
        OpenBatch(batch, staged_as, options).note_in(transaction)
    finish_open_batch(warehouse)
    return batch


def open_batch(
    transaction: Transaction,
    cleaned_sheets: Mapping[str, DataFrame],
    batch: Batch,
    options: LoadOptions,
) -> None:
    """Stage cleaned sheets for :func:`finish_open_batch` to load."""
    if pending := OpenBatch.find(transaction):
        raise RuntimeError(f"batch {pending.batch.batch_id!r} must be finished first")
    if options.keep_versions:
        enable_versioning(transaction)
    STAGING.write(transaction, cleaned_sheets, batch, keep_earlier=options.keep_staged)
    OpenBatch(batch, batch.batch_id, options).note_in(transaction)


def finish_open_batch(warehouse: Warehouse) -> Batch | None:
    """Load and return the open batch, or return ``None`` if there is none.

    Also used to recover from a failure: the dimension step is idempotent, and the fact step
    restarts from the last committed fact tables.
    """
    snapshot = warehouse.snapshot()
    pending = OpenBatch.find(snapshot)
    if pending is None:
        return None
    staged_sheets = STAGING.read_batch(snapshot, pending.staged_as)
    with warehouse.transaction() as transaction:
        _load_dimensions(transaction, staged_sheets, pending)
    with warehouse.transaction() as transaction:
        if OpenBatch.find(transaction) != pending:
            raise ConcurrentWrite(
                f"another job has closed batch {pending.batch.batch_id!r}"
            )
        _load_facts(transaction, staged_sheets, pending)
        if (register_df := staged_sheets.get(REGISTER_SHEET.name)) is not None:
            upsert_register(
                transaction, register_df, pending.batch, pending.options.precedence
            )
        del transaction.notes[_OPEN_BATCH]
    log.info(
        "batch %s committed as version %d", pending.batch.batch_id, transaction.version
    )
    return pending.batch


def abandon_open_batch(warehouse: Warehouse) -> Batch | None:
    """Abandon a batch that cannot be finished. Dimension members it added are not rolled back."""
    transaction = warehouse.transaction()
    pending = OpenBatch.find(transaction)
    if pending is None:
        return None
    del transaction.notes[_OPEN_BATCH]
    transaction.commit()
    return pending.batch


def _load_dimensions(
    transaction: Transaction, staged_sheets: Mapping[str, DataFrame], pending: OpenBatch
) -> None:
    extended_dimensions = extend_dimensions(transaction, staged_sheets, pending.batch)
    if pending.options.verify:
        validate_dimension_extension(transaction, extended_dimensions)


def _load_facts(
    transaction: Transaction, staged_sheets: Mapping[str, DataFrame], pending: OpenBatch
) -> None:
    def load_fact(fact: Fact) -> FactLoadResult:
        staged_df = staged_sheets[fact.sheet.name]
        batch = pending.batch
        options = pending.options
        result = upsert_fact(transaction, fact, staged_df, batch, options.precedence)
        if is_versioning_enabled(transaction):
            add_versions(transaction, fact, staged_df, batch)
        if options.verify:
            validate_fact(transaction, fact, transaction.fact(fact, result.periods))
        log.info(
            "%s: %d rows staged, %d rejected",
            fact.table,
            result.staged,
            result.rejected,
        )
        return result

    facts = [fact for fact in FACTS if fact.sheet.name in staged_sheets]
    if facts:
        record_batch(
            transaction,
            pending.batch,
            map_concurrently(transaction.spark, load_fact, facts),
        )
