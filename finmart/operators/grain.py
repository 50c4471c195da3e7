"""Deduplication of cleaned sheets to the latest row per grain key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc_nulls_last,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from finmart.functions.dates import timestamp_ntz_literal
from finmart.model import (
    LINEAGE_COLUMNS,
    ORIGIN_COLUMNS,
    PROVENANCE_COLUMNS,
    RECENCY_COLUMNS,
    Fact,
    ForeignKey,
)
from finmart.operators.frames import all_of, hash_prefixed_window


def natural_key_value(fk: ForeignKey) -> Column:
    """Return the natural key that a cleaned sheet row references: a label or a date."""
    return col(fk.source).cast("date") if fk.is_date else col(fk.source)


def fact_rows(cleaned_df: DataFrame, fact: Fact) -> DataFrame:
    """Map a cleaned sheet's columns to the fact's column names, keeping provenance and lineage."""
    return cleaned_df.select(
        *[natural_key_value(fk).alias(fk.name) for fk in fact.links],
        *[col(source).alias(name) for name, source in fact.measures.items()],
        *[
            name
            for name in (*PROVENANCE_COLUMNS, *ORIGIN_COLUMNS, *LINEAGE_COLUMNS)
            if name in cleaned_df.columns
        ],
    )


def fact_date(fact: Fact) -> Column:
    """Return the booking date column of :func:`fact_rows`, or null for an undated fact."""
    return col(fact.dated_by.name) if fact.dated_by else lit(None).cast("date")


def has_required_keys(fact: Fact) -> Column:
    """Return a predicate matching :func:`fact_rows` rows with all required keys non-null."""
    return all_of(col(fk.name).isNotNull() for fk in fact.required_links)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop the rows with a null in any of ``keys``.

    Spark would push a ``where`` below the projection that cleans the keys, evaluating each
    cleaning expression twice. A generator filters in the same stage without predicate pushdown.
    """
    keys_not_null = all_of(col(key).isNotNull() for key in keys)
    non_key_columns = [name for name in df.columns if name not in keys]
    valid_df = df.select(
        inline(when(keys_not_null, array(struct(*keys)))), *non_key_columns
    )
    return valid_df.select(*df.columns)


def get_complete_rows(cleaned_df: DataFrame, fact: Fact) -> DataFrame:
    """Return the :func:`fact_rows` rows that have all required keys, without deduplicating."""
    return drop_null_keys(
        fact_rows(cleaned_df, fact), [fk.name for fk in fact.required_links]
    )


def latest_first_order(df: DataFrame) -> list[Column]:
    """Return a descending sort order by arrival time, file and row, with nulls last."""
    return [desc_nulls_last(name) for name in RECENCY_COLUMNS if name in df.columns]


def recency_key(df: DataFrame) -> Column:
    """Return a struct that is greatest for the row that :func:`latest_first_order` sorts first."""
    return struct(*[name for name in RECENCY_COLUMNS if name in df.columns])


def received_before(cutoff: date) -> Column:
    """Return a predicate matching rows received before ``cutoff`` or with no arrival time."""
    return col("received_at").isNull() | (
        col("received_at") < timestamp_ntz_literal(cutoff)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. Null keys are treated as equal.

    Spark applies a rank-1 filter on both sides of the shuffle, so each map task emits one row
    per key, however many duplicates a hot key has.
    """
    rank = row_number().over(hash_prefixed_window(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key. Older versions are discarded, never summed."""
    return first_per_key(df, keys, latest_first_order(df))


def get_current_rows(cleaned_df: DataFrame, fact: Fact) -> DataFrame:
    """Return the latest row per grain key, excluding rows missing a required key."""
    return latest_per_key(get_complete_rows(cleaned_df, fact), fact.grain)
