"""Checks for uniqueness and foreign key constraints, which Parquet doesn't enforce."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from finmart.model import Dimension, Fact
from finmart.operators.frames import any_of
from finmart.warehouse.dimensions import read_members
from finmart.warehouse.store import Snapshot, Transaction


class ConstraintViolation(RuntimeError):
    """Raised when written tables violate a model constraint, preventing the commit."""


def fact_violations(snapshot: Snapshot, fact: Fact, df: DataFrame) -> DataFrame:
    """Count total rows, rows with orphaned foreign keys, and duplicate grain keys in a stored fact."""
    grain_counts = df.groupBy(*fact.stored_grain).agg(count("*").alias("copies"))
    orphan_conditions = []
    for link in fact.links:
        foreign_key = col(link.id_column)
        id_alias = f"_known_{link.id_column}"
        dimension_ids = (
            snapshot.dimension(link.dimension)
            .select(link.dimension.id_column)
            .toDF(id_alias)
        )
        grain_counts = grain_counts.join(
            dimension_ids, foreign_key == col(id_alias), "left"
        )
        orphan_conditions.append(foreign_key.isNotNull() & col(id_alias).isNull())
    row_count, zero = col("copies"), lit(0)
    return grain_counts.agg(
        lit(fact.table).alias("fact"),
        coalesce(F.sum(row_count), zero).alias("fact_rows"),
        coalesce(F.sum(when(any_of(orphan_conditions), row_count)), zero).alias(
            "orphan_rows"
        ),
        count_if(row_count > 1).alias("doubled_grains"),
    )


def validate_fact(snapshot: Snapshot, fact: Fact, df: DataFrame) -> None:
    """Raise if the stored fact rows in ``df`` have duplicate grain keys or orphaned foreign keys."""
    violations = fact_violations(snapshot, fact, df).first()
    if violations.orphan_rows or violations.doubled_grains:
        raise ConstraintViolation(
            f"{fact.table} has {violations.orphan_rows} rows with unknown ids"
            f" and {violations.doubled_grains} doubled grains"
        )


def validate_dimensions(snapshot: Snapshot, dimensions: Collection[Dimension]) -> None:
    """Raise if any of ``dimensions`` has a duplicate member or surrogate key."""
    id_string = col("member_id").cast("string").alias("id")
    duplicate = (
        read_members(snapshot, dimensions)
        .unpivot("dimension", ["member", id_string], "kind", "value")
        .groupBy("dimension", "kind", "value")
        .count()
        .filter(col("count") > 1)
        .first()
    )
    if duplicate:
        raise ConstraintViolation(
            f"{duplicate.dimension} has the {duplicate.kind} {duplicate.value!r} more than once"
        )


def validate_dimension_extension(
    transaction: Transaction, dimensions: Collection[Dimension]
) -> None:
    """Raise unless the extended ``dimensions`` are unique and retain all existing members and keys."""
    validate_dimensions(transaction, dimensions)
    base_df = read_members(transaction.base, dimensions)
    current_df = read_members(transaction, dimensions)
    if missing := base_df.join(current_df, base_df.columns, "left_anti").first():
        raise ConstraintViolation(
            f"{missing.dimension} has lost or renumbered {missing.member!r}"
        )
