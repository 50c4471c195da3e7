"""Helpers for creating, unioning, joining and aggregating DataFrames."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bool_or, col, grouping_id, lit, xxhash64
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns.

    Composite keys with matching types are prefixed with a hash, as in :func:`hash_prefixed_window`.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    if len(keys) > 1 and left.select(*keys).dtypes == right.select(*keys).dtypes:
        conditions.insert(
            0, xxhash64(*right_aliases) == xxhash64(*right_aliases.values())
        )
    return left.join(
        right.withColumnsRenamed(right_aliases), all_of(conditions), how
    ).drop(*right_aliases.values())


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation, so the optimizer knows its size."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def aggregate_with_subtotals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    *,
    cube: bool = False,
) -> DataFrame:
    """Compute a rollup or cube, with ``detail_level`` counting each row's grouping keys.

    Unlike Spark's built-in versions, this returns a grand total row even for empty input.
    """
    placeholder_df = create_literal_df(
        df.sparkSession, StructType().add("_real", "boolean"), [(False,)]
    )
    padded_df = union_by_name([df.withColumn("_real", lit(True)), placeholder_df])
    detail_level = (len(keys) - bit_count(grouping_id())).alias("detail_level")
    return (
        (padded_df.cube(*keys) if cube else padded_df.rollup(*keys))
        .agg(detail_level, *aggregates, bool_or("_real").alias("_real"))
        .where(col("_real") | (col("detail_level") == 0))
        .drop("_real")
    )


def hash_prefixed_window(*keys: str) -> WindowSpec:
    """Return a window equivalent to ``Window.partitionBy(keys)`` that sorts faster.

    Spark sorts by an 8-byte prefix of the first key and compares whole rows on ties. Dates and
    labels tie frequently; a leading hash of all keys rarely does.
    """
    return Window.partitionBy(F.hash(*keys), *keys)


def quoted_col(name: str) -> Column:
    """Reference a column by its escaped name; source headers may contain dots and backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))
