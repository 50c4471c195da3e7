"""Warehouse maintenance: compact tables and find unreferenced folders."""

from __future__ import annotations

from functools import partial

from finmart.model import DIMENSIONS, FACTS
from finmart.runtime import run_concurrently
from finmart.warehouse.audit import AUDIT_TABLE
from finmart.warehouse.keyed import rewrite_periods
from finmart.warehouse.store import (
    SHARED_WRITES,
    Warehouse,
    corrections_table,
    get_write_version,
)

RETAINED_VERSIONS = 30


def compact(warehouse: Warehouse, max_parts: int = 16) -> list[str]:
    """Merge all corrections into the fact tables, and compact insert-only tables and monthly
    periods that span more than ``max_parts`` folders. Return the names of the rewritten tables.
    """
    transaction, jobs = warehouse.transaction(), {}
    for table in (AUDIT_TABLE, *(dimension.table for dimension in DIMENSIONS)):
        if len(transaction.parts(table)) > max_parts:
            df = transaction.table(table).hint("rebalance")
            jobs[table] = partial(transaction.replace, table, df)

    def find_fragmented_periods(table: str) -> set[str]:
        return {
            part
            for part, folders in transaction.parts(table).items()
            if len(folders) > max_parts
        }

    other_monthly_tables = set(filter(transaction.is_monthly, transaction.table_names))
    for fact in FACTS:
        other_monthly_tables -= {fact.table, corrections_table(fact.table)}
        if periods := find_fragmented_periods(fact.table).union(
            transaction.parts(corrections_table(fact.table))
        ):
            df = transaction.fact(fact, periods)
            jobs[fact.table] = partial(
                rewrite_periods, transaction, fact.table, df, periods
            )
    for table in sorted(other_monthly_tables):
        if periods := find_fragmented_periods(table):
            df = transaction.table(table, periods)
            jobs[table] = partial(transaction.replace_periods, table, df, periods)
    if jobs:
        run_concurrently(warehouse.spark, *jobs.values())
        transaction.commit()
    return list(jobs)


def _get_write_folder(folder: str) -> str:
    return "/".join(folder.split("/")[:2])


def find_unused_folders(
    warehouse: Warehouse, keep_versions: int = RETAINED_VERSIONS
) -> list[str]:
    """List folders used only by failed jobs or by snapshots older than the last ``keep_versions``.

    The library never deletes data; remove these folders with the storage system's own tools.
    Retain enough versions to cover every job that is still running.
    """
    latest_snapshot = warehouse.snapshot()
    min_version = max(latest_snapshot.version - max(keep_versions, 1) + 1, 1)
    retained_snapshots = [
        warehouse.snapshot(version)
        for version in range(min_version, latest_snapshot.version + 1)
    ]
    referenced_folders = {
        _get_write_folder(f)
        for s in retained_snapshots
        for table in s.table_names
        for f in s.folders(table)
    }
    return [
        warehouse.folder / f"{table}/{name}"
        for table in filter(
            warehouse.folder.exists, [*latest_snapshot.table_names, SHARED_WRITES]
        )
        for name in sorted(warehouse.folder.names_in(table))
        if f"{table}/{name}" not in referenced_folders
        and get_write_version(name) <= min_version
    ]
