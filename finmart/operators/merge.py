"""Upserts and related helpers for merging incoming rows into existing data."""

from __future__ import annotations

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from finmart.operators.frames import join_null_safe
from finmart.operators.grain import first_per_key, latest_first_order

# Maximum number of 64-bit words, one per row, in the broadcast prefilter bitmap.
SCREEN_WORDS = 2**18


class MergePrecedence(StrEnum):
    """Which row to keep when a key is in both the existing and the incoming data."""

    LAST_RUN = "last_run"
    """Keep the incoming row regardless of age, so reloading an old batch restores its values."""

    NEWEST_ROW = "newest_row"
    """Keep the most recently received row, so the result doesn't depend on load order."""


def upsert(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    precedence: MergePrecedence = MergePrecedence.LAST_RUN,
) -> DataFrame:
    """Upsert the latest incoming row for each key into ``existing_df``.

    Whole rows are replaced, so a null overwrites a value. Keys match null-safely and nothing is
    deleted. Deduplicating the incoming rows and merging them share a single shuffle.
    """
    combined_df = existing_df.withColumn("_arriving", lit(False)).unionByName(
        incoming_df.withColumn("_arriving", lit(True))
    )
    if precedence == MergePrecedence.LAST_RUN:
        order_by = [desc("_arriving"), *latest_first_order(combined_df)]
    else:
        order_by = [*latest_first_order(combined_df), asc("_arriving")]
    return first_per_key(combined_df, keys, order_by).drop("_arriving")


def replace_by_key(
    rows: DataFrame, replacements_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``replacements_df`` plus the ``rows`` that have no matching key in it."""
    unmatched_df = join_null_safe(
        rows, replacements_df.select(*keys), keys, "left_anti"
    )
    return unmatched_df.unionByName(replacements_df)


def prefilter_by_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all ``rows`` whose keys are in ``lookup_df``, plus all rows of false-positive keys.

    This avoids shuffling wide, mostly unmatched rows in an exact join. Only key hashes are
    shuffled; those on both sides set bits in a fixed-size bitmap, which is applied map-side like
    a Bloom filter. A saturated bitmap gives more false positives, but never false negatives.
    Keys must have the same types on both sides.
    """

    def word_index(hash_value: Column) -> Column:
        return pmod(shiftright(hash_value, 6), lit(SCREEN_WORDS))

    def bit_mask(hash_value: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), pmod(hash_value, 64).cast("int")
        )

    key_hash = xxhash64(*keys)
    matched_hash = col("_hash")
    row_hashes_df, lookup_hashes_df = (
        df.select(key_hash.alias("_hash")) for df in (rows, lookup_df)
    )
    bitmap_df = (
        row_hashes_df.join(lookup_hashes_df.hint("merge"), "_hash", "left_semi")
        .groupBy(word_index(matched_hash).alias("_word"))
        .agg(bit_or(bit_mask(matched_hash)).alias("_bits"))
    )
    is_bit_set = (word_index(key_hash) == col("_word")) & (
        bit_mask(key_hash).bitwiseAND(col("_bits")) != 0
    )
    return rows.join(broadcast(bitmap_df), is_bit_set, "left_semi")
