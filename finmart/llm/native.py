"""Literals and lookups as native Spark SQL expressions, for operators that avoid Python workers."""

from __future__ import annotations

import json
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    call_function,
    from_json,
    get,
    inline,
    lit,
    translate,
    when,
)


def collection_literal(value: Sequence | Mapping, sql_type: str) -> Column:
    """Encode a list or dictionary of any size as a single literal."""
    return from_json(lit(json.dumps(value)), sql_type)


def create_literal_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows."""
    return spark.range(0, 1, 1, 1).select(
        inline(collection_literal(rows, f"array<struct<{schema}>>"))
    )


def count_below(bounds: Sequence[int], value: Column) -> Column:
    """Count the ``bounds`` less than ``value`` by binary search. ``bounds`` must be ascending."""
    bounds_array = collection_literal(list(bounds), "array<long>")
    steps = [2**bit for bit in reversed(range(len(bounds).bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(bounds_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return aggregate(collection_literal(steps, "array<int>"), lit(0), advance)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, without losing precision above 2**53."""
    return call_function("div", dividend, divisor)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
