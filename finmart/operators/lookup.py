"""Dimension lookups between natural keys and surrogate keys.

Clients, units and cost centers grow with the data, so no dimension gets a broadcast hint.
Spark broadcasts those whose measured size is under its threshold. Otherwise it shuffles, and
adaptive query execution (AQE) splits skewed partitions across multiple tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from finmart.functions.dates import date_key
from finmart.model import Dimension, Fact, ForeignKey
from finmart.operators.grain import has_required_keys

# A callable that reads a dimension table, such as ``Snapshot.dimension``.
DimensionReader = Callable[[Dimension], DataFrame]


def with_surrogate_key(
    df: DataFrame, fk: ForeignKey, read_dimension: DimensionReader
) -> DataFrame:
    """Add the surrogate key for ``fk``. Unmatched rows are kept only if the key is optional.

    Date keys are derived from the date itself, so they need no join.
    """
    if fk.is_date:
        df = df.filter(col(fk.name).isNotNull()) if fk.required else df
        return df.withColumn(fk.id_column, date_key(col(fk.name)))
    return df.join(
        alias_dimension(read_dimension, fk), fk.name, "inner" if fk.required else "left"
    )


def with_natural_key(
    df: DataFrame, fk: ForeignKey, read_dimension: DimensionReader
) -> DataFrame:
    """Add the natural key (date or label) for a surrogate key, keeping unmatched rows."""
    return df.join(alias_dimension(read_dimension, fk), fk.id_column, "left")


def with_validation_flags(
    df: DataFrame, fact: Fact, read_dimension: DimensionReader
) -> DataFrame:
    """Flag rows ``complete`` if required keys are non-null, and ``accepted`` if they also resolve."""
    is_accepted = col("complete")
    flagged_df = df.withColumn("complete", has_required_keys(fact))
    for fk in fact.required_links:
        if not fk.feeds:
            lookup_key = f"_known_{fk.name}"
            lookup_df = read_dimension(fk.dimension).select(
                col(fk.dimension.member_column).alias(lookup_key)
            )
            flagged_df = flagged_df.join(
                lookup_df, col(fk.name) == col(lookup_key), "left"
            )
            is_accepted &= col(lookup_key).isNotNull()
    return flagged_df.select(*df.columns, "complete", is_accepted.alias("accepted"))


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute ``df.groupBy(key).agg(...)`` for joining back on a potentially skewed key.

    AQE splits a skewed join only if both sides come directly from a shuffle, and a plain
    aggregate would reuse its existing partitioning. Also grouping by the key's hash forces
    that shuffle without changing the result.
    """
    return df.groupBy(xxhash64(key).alias("_hash"), key).agg(*aggregates).drop("_hash")


def alias_dimension(read_dimension: DimensionReader, fk: ForeignKey) -> DataFrame:
    """Alias a dimension's columns to the foreign key's names, to support role-playing dimensions."""
    return read_dimension(fk.dimension).select(
        col(fk.dimension.id_column).alias(fk.id_column),
        col(fk.dimension.member_column).alias(fk.name),
    )
