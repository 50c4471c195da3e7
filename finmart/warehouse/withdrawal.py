"""Roll back a faulty batch from the fact tables, even if other batches were loaded after it."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc

from finmart.functions.dates import period_key
from finmart.model import FACTS, LONG, PERIOD_COLUMN, TEXT, Fact, build_schema
from finmart.operators.frames import join_null_safe, create_literal_df, union_by_name
from finmart.operators.grain import fact_date, first_per_key, latest_first_order
from finmart.operators.lookup import with_natural_key
from finmart.operators.merge import MergePrecedence, replace_by_key, prefilter_by_keys
from finmart.runtime import checkpoint, map_concurrently, checkpoint_to_parquet
from finmart.warehouse.facts import to_stored_schema
from finmart.warehouse.keyed import replace_keys
from finmart.warehouse.load import finish_open_batch
from finmart.warehouse.staging import Batch
from finmart.warehouse.store import (
    FOLDER_COLUMN,
    Snapshot,
    Transaction,
    Warehouse,
    corrections_table,
)
from finmart.warehouse.versions import read_versions, versions_table

WITHDRAWALS_TABLE = "batch_withdrawals"

_WITHDRAWAL_SCHEMA = build_schema(
    {"fact": TEXT, "restored_rows": LONG, "removed_rows": LONG}
)


def withdraw_batch(
    warehouse: Warehouse,
    batch_id: str,
    precedence: MergePrecedence = MergePrecedence.LAST_RUN,
) -> None:
    """Revert each fact row last written by a batch to the version it would have without it.

    Rows with no version from another batch are deleted. Other rows and all dimensions are
    unchanged. All five facts and the ``WITHDRAWALS_TABLE`` record are committed atomically, and
    the operation is idempotent. Versioning must be enabled, and ``precedence`` should match the
    one used to load the warehouse.
    """
    finish_open_batch(warehouse)
    transaction = warehouse.transaction()
    facts = [
        fact for fact in FACTS if batch_id in transaction.parts(versions_table(fact))
    ]
    if not facts:
        if batch_id in transaction.parts(WITHDRAWALS_TABLE):
            return
        raise LookupError(f"the warehouse keeps no versions of batch {batch_id!r}")

    def withdraw(fact: Fact) -> tuple[str, int, int]:
        return fact.table, *_withdraw_from_fact(transaction, fact, batch_id, precedence)

    counts_df = create_literal_df(
        warehouse.spark,
        _WITHDRAWAL_SCHEMA,
        map_concurrently(warehouse.spark, withdraw, facts),
    )
    audit_df = (
        Batch(batch_id).stamp(counts_df).withColumnRenamed("loaded_at", "withdrawn_at")
    )
    transaction.append(WITHDRAWALS_TABLE, audit_df.coalesce(1), part=batch_id)
    transaction.commit()


def _withdraw_from_fact(
    transaction: Transaction, fact: Fact, batch_id: str, precedence: MergePrecedence
) -> tuple[int, int]:
    """Withdraw a batch from one fact and return the restored and removed row counts.

    Each row is restored in the table that holds it, either the fact table or its corrections
    table, so only partitions containing rows from the batch are rewritten.
    """
    transaction.drop_part(versions_table(fact), batch_id)
    keys = fact.stored_grain
    is_from_batch = col("batch_id") == batch_id
    tables = (fact.table, corrections_table(fact.table))
    base_df, corrections_df = (
        transaction.partitions(table, transaction.folders(table), fact.schema)
        for table in tables
    )
    withdrawn_df = checkpoint_to_parquet(
        replace_by_key(base_df, corrections_df, keys)
        .filter(is_from_batch)
        .select(*keys, PERIOD_COLUMN, FOLDER_COLUMN)
    )
    if not (
        partition_counts := withdrawn_df.groupBy(FOLDER_COLUMN, PERIOD_COLUMN)
        .count()
        .collect()
    ):
        return 0, 0
    periods = sorted({row[PERIOD_COLUMN] for row in partition_counts})
    restored_df = checkpoint(
        _find_replacement_versions(
            transaction, fact, withdrawn_df.drop(PERIOD_COLUMN), periods, precedence
        )
    )
    restored_counts = Counter(
        dict(restored_df.groupBy(FOLDER_COLUMN).count().collect())
    )
    folders_with_deletes = {
        folder
        for folder, _, row_count in partition_counts
        if restored_counts[folder] < row_count
    }
    correction_folders_with_deletes = sorted(
        folders_with_deletes.intersection(
            transaction.folders(corrections_table(fact.table))
        )
    )

    def rewrite_partitions(table: str) -> None:
        folders = sorted(
            {row[FOLDER_COLUMN] for row in partition_counts}
            & set(transaction.folders(table))
        )
        if not folders:
            return
        existing_df = transaction.partitions(table, folders)
        output_dfs = [
            existing_df.filter(~is_from_batch),
            restored_df.filter(col(FOLDER_COLUMN).isin(folders)),
        ]
        if table == fact.table:
            # A correction from another batch still requires the base row it overrides.
            output_dfs.append(
                join_null_safe(
                    existing_df.filter(is_from_batch), corrections_df, keys, "left_semi"
                )
            )
        transaction.replace_partitions(
            table, union_by_name(output_dfs).drop(FOLDER_COLUMN), folders, periods
        )

    map_concurrently(transaction.spark, rewrite_partitions, tables)
    if correction_folders_with_deletes:
        # When a correction is deleted, also delete the base row it overrode.
        correction_keys_df = withdrawn_df.filter(
            col(FOLDER_COLUMN).isin(correction_folders_with_deletes)
        ).select(*keys)
        deleted_keys_df = join_null_safe(
            correction_keys_df, restored_df, keys, "left_anti"
        )
        empty_df = create_literal_df(transaction.spark, fact.schema)
        replace_keys(transaction, fact.table, deleted_keys_df, empty_df, periods)
    return (
        restored_counts.total(),
        sum(row["count"] for row in partition_counts) - restored_counts.total(),
    )


def _find_replacement_versions(
    snapshot: Snapshot,
    fact: Fact,
    withdrawn_df: DataFrame,
    periods: list[int],
    precedence: MergePrecedence,
) -> DataFrame:
    """Return the highest-precedence remaining version, if any, for each withdrawn grain key.

    Each result row includes the ``FOLDER_COLUMN`` of the row it replaces.
    """
    versions_df = read_versions(snapshot, fact).filter(
        period_key(fact_date(fact)).isin(periods)
    )
    sort_order = [desc("load_no"), *latest_first_order(versions_df)]
    if precedence == MergePrecedence.NEWEST_ROW:
        sort_order = [*latest_first_order(versions_df), asc("load_no")]
    natural_keys_df = withdrawn_df
    for link in fact.links:
        natural_keys_df = with_natural_key(natural_keys_df, link, snapshot.dimension)
    top_versions_df = first_per_key(
        prefilter_by_keys(versions_df, natural_keys_df, fact.grain),
        fact.grain,
        sort_order,
    )
    replacements_df = to_stored_schema(snapshot, fact, top_versions_df)
    return join_null_safe(
        replacements_df, withdrawn_df.hint("merge"), fact.stored_grain, "inner"
    )
