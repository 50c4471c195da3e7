"""Point-in-time totals as of past closing dates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lag,
    lit,
    sequence,
)

from finmart.functions.dates import month_from_index, month_index, date_to_month_index
from finmart.operators.grain import latest_per_key


@dataclass(frozen=True)
class Closings:
    """Month-start closing dates from ``first`` to ``last``, spaced ``every`` months apart."""

    first: date
    last: date
    every: int = 1

    def __post_init__(self) -> None:
        if self.first.day != 1 or self.last < self.first or self.every < 1:
            raise ValueError("closings start on the first of a month and run forwards")

    @property
    def count(self) -> int:
        return (
            date_to_month_index(self.last) - date_to_month_index(self.first)
        ) // self.every + 1

    def day(self, index: Column) -> Column:
        """Return the closing date at the given zero-based index."""
        return month_from_index(
            (index * self.every + date_to_month_index(self.first)).cast("int")
        )

    def first_after(self, timestamp: Column) -> Column:
        """Return the index of the first closing after ``timestamp``, or 0 for a null timestamp."""
        elapsed_periods = floor(
            (month_index(timestamp) - date_to_month_index(self.first)) / self.every
        )
        return greatest(elapsed_periods + 1, lit(0))

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per closing date, in the column ``as_of``."""
        return spark.range(self.count, numPartitions=1).select(
            self.day(col("id")).alias("as_of")
        )


def totals_as_of(
    versions_df: DataFrame,
    keys: Sequence[str],
    schedule: Closings,
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum ``measures`` over each key's latest version received before each closing date.

    Returns ``as_of``, the ``by`` columns (which must be determined by the keys) and the sums.
    Rows are not duplicated per closing: each version contributes its delta from the previous
    version, and only the aggregated deltas are carried forward.
    """
    indexed_df = versions_df.withColumn(
        "_closing", schedule.first_after(col("received_at"))
    )
    latest_df = latest_per_key(
        indexed_df.filter(col("_closing") < schedule.count), [*keys, "_closing"]
    )
    values = {name: coalesce(measure, lit(0)) for name, measure in measures.items()}
    # After deduplication, a key has at most one row per closing, however many versions it had.
    window = Window.partitionBy(*keys).orderBy("_closing")
    deltas_df = latest_df.select(
        "_closing",
        *by,
        *[
            (value - lag(value, 1, 0).over(window)).alias(name)
            for name, value in values.items()
        ],
    )
    sums = [F.sum(name).alias(name) for name in measures]
    remaining_closings = explode(sequence("_closing", lit(schedule.count - 1)))
    return (
        deltas_df.groupBy("_closing", *by)
        .agg(*sums)
        .withColumn("_closing", remaining_closings)
        .groupBy(schedule.day(col("_closing")).alias("as_of"), *by)
        .agg(*sums)
    )
