"""SCD Type 2 history of each cost center's business unit and parent.

An entry takes effect on its arrival date. Entries are deduplicated and costs are pre-aggregated
per center and day, so the size of every window partition is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from finmart.functions.measures import total
from finmart.model import RECENCY_COLUMNS
from finmart.operators.frames import union_by_name
from finmart.operators.merge import MergePrecedence, upsert
from finmart.warehouse.constraints import ConstraintViolation
from finmart.warehouse.store import Transaction

DAILY_ENTRIES = "cost_center_entries"
CENTER_HISTORY = "cost_center_history"


def update_history(transaction: Transaction, cleaned_df: DataFrame) -> None:
    """Apply cleaned register rows to the history, closing superseded versions and adding new ones.

    Each affected center's history is rebuilt from its stored daily entries, so rows may arrive
    out of order. Rows with a null arrival time are treated as a single day that sorts first.
    """
    incoming_df = cleaned_df.filter(col("centro_custo").isNotNull()).select(
        col("centro_custo").alias("cost_center"),
        col("received_at").cast("date").alias("day"),
        col("unidade_negocio").alias("business_unit"),
        col("centro_pai").alias("parent_center"),
        *RECENCY_COLUMNS,
    )
    existing_df = transaction.table(DAILY_ENTRIES, empty=incoming_df.schema)
    entries_df = upsert(
        existing_df, incoming_df, ["cost_center", "day"], MergePrecedence.NEWEST_ROW
    )
    transaction.replace(DAILY_ENTRIES, entries_df)

    affected_keys = incoming_df.select("cost_center").distinct()
    rebuilt_df = _build_versions(
        transaction.table(DAILY_ENTRIES).join(affected_keys, "cost_center", "left_semi")
    )
    history_df = transaction.table(CENTER_HISTORY, empty=rebuilt_df.schema)
    unchanged_df = history_df.join(affected_keys, "cost_center", "left_anti")
    transaction.replace(CENTER_HISTORY, union_by_name([unchanged_df, rebuilt_df]))
    validate_history(transaction.table(CENTER_HISTORY))


def _build_versions(entries_df: DataFrame) -> DataFrame:
    window = Window.partitionBy("cost_center").orderBy(asc_nulls_first("day"))
    attributes = struct("business_unit", "parent_center")
    flagged_df = entries_df.withColumn(
        "is_new", ~attributes.eqNullSafe(lag(attributes).over(window))
    )
    version_no = row_number().over(window)
    return flagged_df.filter("is_new").select(
        "cost_center",
        version_no.alias("version_no"),
        "business_unit",
        "parent_center",
        when(version_no > 1, col("day")).alias("valid_from"),
        lead("day").over(window).alias("valid_to"),
    )


def validate_history(history_df: DataFrame) -> None:
    """Raise unless each center's validity periods cover all dates without gaps or overlaps."""
    window = Window.partitionBy("cost_center").orderBy("version_no")
    start = col("valid_from")
    end = col("valid_to")
    is_contiguous = start.eqNullSafe(lag(end).over(window))
    only_last_is_open = end.isNull() == lead("version_no").over(window).isNull()
    is_valid = is_contiguous & only_last_is_open & coalesce(start < end, lit(True))
    if (
        invalid_row := history_df.withColumn("is_sound", is_valid)
        .filter("NOT is_sound")
        .first()
    ):
        raise ConstraintViolation(
            f"the periods of {invalid_row.cost_center!r} overlap or leave a gap"
        )


def with_cost_totals(history_df: DataFrame, costs_df: DataFrame) -> DataFrame:
    """Add ``cost_rows`` and ``total_costs`` for the current costs accrued in each validity period."""
    daily_costs = costs_df.groupBy("cost_center", col("accrual_date").alias("day")).agg(
        count("*").alias("rows"), total("amount").alias("amount")
    )
    version_starts = history_df.select(
        "cost_center",
        "version_no",
        col("valid_from").alias("day"),
        lit(0).alias("rows"),
    )
    running_window = Window.partitionBy("cost_center").orderBy(asc_nulls_first("day"))
    version_totals = (
        union_by_name([version_starts, daily_costs])
        .withColumn("version_no", F.max("version_no").over(running_window))
        .groupBy("cost_center", "version_no")
        .agg(F.sum("rows").alias("cost_rows"), total("amount").alias("total_costs"))
    )
    return history_df.join(version_totals, ["cost_center", "version_no"])
