"""Insert-only loading of dimension tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofmonth, lit, month, year

from finmart.functions.dates import date_key
from finmart.model import DATE, DIMENSIONS, LONG, TEXT, Dimension, build_schema
from finmart.operators.frames import create_literal_df, union_by_name
from finmart.operators.members import (
    extract_distinct_members,
    get_dimension_sources,
    assign_new_member_ids,
)
from finmart.runtime import checkpoint, map_concurrently
from finmart.warehouse.staging import Batch
from finmart.warehouse.store import Snapshot, Transaction

_MEMBERS_SCHEMA = build_schema(
    {"dimension": TEXT, "member": TEXT, "first_batch": TEXT, "member_id": LONG}
)


def read_members(
    snapshot: Snapshot, dimensions: Collection[Dimension] = DIMENSIONS
) -> DataFrame:
    """Return the members of ``dimensions`` as one DataFrame, with the batch that inserted each."""
    member_dfs = [
        snapshot.dimension(dimension).select(
            lit(dimension.table).alias("dimension"),
            col(dimension.member_column).cast("string").alias("member"),
            col("batch_id").alias("first_batch"),
            col(dimension.id_column).cast("long").alias("member_id"),
        )
        for dimension in dimensions
        if dimension.table in snapshot
    ]
    return (
        union_by_name(member_dfs)
        if member_dfs
        else create_literal_df(snapshot.spark, _MEMBERS_SCHEMA)
    )


def extend_dimensions(
    transaction: Transaction,
    staged: Mapping[str, DataFrame],
    batch: Batch,
    dimensions: Collection[Dimension] = DIMENSIONS,
) -> list[Dimension]:
    """Append new members from the cleaned sheets and return the dimensions that were extended.

    Existing members are never rewritten, so their surrogate keys and lineage are stable.
    """
    sheet_links = get_dimension_sources(staged, dimensions).values()
    targets = [
        d
        for d in dimensions
        if any(link.dimension is d for links in sheet_links for link in links)
    ]
    if not targets:
        return []
    new_df = checkpoint(
        assign_new_member_ids(
            extract_distinct_members(staged, targets),
            read_members(transaction, targets),
        )
    )
    extended_tables = {
        row.dimension for row in new_df.select("dimension").distinct().collect()
    }
    extended_dimensions = [
        dimension for dimension in targets if dimension.table in extended_tables
    ]

    def append_members(dimension: Dimension) -> None:
        members_df = new_df.filter(col("dimension") == dimension.table)
        transaction.append(
            dimension.table, batch.stamp(_to_stored_schema(members_df, dimension))
        )

    map_concurrently(transaction.spark, append_members, extended_dimensions)
    return extended_dimensions


def _to_stored_schema(members_df: DataFrame, dimension: Dimension) -> DataFrame:
    if dimension is DATE:
        date = col("member").cast("date")
        columns = [date_key(date), date, year(date), month(date), dayofmonth(date)]
    else:
        columns = ["member_id", "member"]
    return members_df.select(*columns).toDF(*dimension.columns)
