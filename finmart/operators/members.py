"""Dimension member extraction and surrogate key assignment.

All dimensions are processed together as ``(dimension, member)`` rows, with dates formatted as
``yyyy-MM-dd``. Each sheet is therefore scanned once and all dimensions share their shuffles.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    get,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from finmart.model import DIMENSIONS, FACTS, Dimension, ForeignKey
from finmart.operators.frames import union_by_name
from finmart.operators.grain import natural_key_value

NUM_ID_BUCKETS = 16_384


def get_dimension_sources(
    sheets: Collection[str], dimensions: Collection[Dimension] = DIMENSIONS
) -> dict[str, list[ForeignKey]]:
    """Return the foreign keys that populate ``dimensions``, for each of ``sheets`` that has any."""
    fks_by_sheet = {
        fact.sheet.name: [
            fk for fk in fact.links if fk.feeds and fk.dimension in dimensions
        ]
        for fact in FACTS
    }
    return {
        sheet: fks for sheet, fks in fks_by_sheet.items() if fks and sheet in sheets
    }


def extract_distinct_members(
    cleaned_sheets: Mapping[str, DataFrame],
    dimensions: Collection[Dimension] = DIMENSIONS,
) -> DataFrame:
    """Return the distinct non-null members in cleaned sheets, including those in rejected rows.

    Dates and dimension names are converted to strings once per member rather than once per row.
    """
    tables = [dimension.table for dimension in dimensions]

    def to_member_struct(fk: ForeignKey):
        value = natural_key_value(fk)
        null_value = lit(None)
        return struct(
            lit(tables.index(fk.dimension.table)).alias("number"),
            (value if fk.is_date else null_value).cast("date").alias("day"),
            (null_value if fk.is_date else value).cast("string").alias("label"),
        )

    occurrences_df = union_by_name(
        cleaned_sheets[sheet].select(inline(array(*map(to_member_struct, fks))))
        for sheet, fks in get_dimension_sources(cleaned_sheets, dimensions).items()
    )
    # Spark would push an anti join below a plain distinct, shuffling every occurrence.
    # Joining on an aggregated column prevents that pushdown.
    members_df = (
        occurrences_df.filter(col("day").isNotNull() | col("label").isNotNull())
        .groupBy("number", "day", "label")
        .agg(F.max("number").alias("table_no"))
    )
    return members_df.select(
        get(lit(tables), "table_no").alias("dimension"),
        coalesce("label", col("day").cast("string")).alias("member"),
    )


def assign_new_member_ids(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the new incoming members, each with a ``member_id`` above its dimension's existing ids.

    Hash-based ids would collide once a dimension has billions of members, and a global row
    number would run in a single task. Instead, members are hashed into buckets that are numbered
    independently and interleaved. The ids are deterministic, so a retried task
    assigns the same ones.
    """
    new_members_df = incoming_df.join(
        existing_df.hint("merge"), ["member", "dimension"], "left_anti"
    )
    max_ids_df = existing_df.groupBy("dimension").agg(
        F.max("member_id").alias("last_id")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("lane", "dimension").orderBy("member")
    )
    offset = (rank_in_bucket.cast("long") - 1) * NUM_ID_BUCKETS + col("lane") + 1
    return (
        new_members_df.withColumn("lane", pmod(xxhash64("member"), lit(NUM_ID_BUCKETS)))
        .withColumn("offset", offset)
        # Safe to broadcast: one row per dimension.
        .join(broadcast(max_ids_df), "dimension", "left")
        .select(
            "dimension",
            "member",
            (coalesce("last_id", lit(0)) + col("offset")).alias("member_id"),
        )
    )
