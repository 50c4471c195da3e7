"""Rejected row reporting and amount reconciliation between source sheets and fact tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from finmart.functions.dates import month_of, parse_timestamp
from finmart.functions.measures import to_money_total, total
from finmart.functions.text import clean_label
from finmart.model import Dimension, Fact
from finmart.operators.cleaning import clean_sheet, drop_empty_rows, normalize_table
from finmart.operators.grain import fact_date, fact_rows, has_required_keys, recency_key
from finmart.operators.lookup import DimensionReader
from finmart.operators.members import extract_distinct_members, get_dimension_sources


def extract_members(sheets: Mapping[str, DataFrame]) -> DimensionReader:
    """Return a reader for the label dimension members that loading raw ``sheets`` would produce."""

    def read_dimension(dimension: Dimension) -> DataFrame:
        sources = get_dimension_sources(sheets, [dimension])
        cleaned_sheets = {name: normalize_table(sheets[name]) for name in sources}
        members_df = extract_distinct_members(cleaned_sheets, [dimension])
        return members_df.select(col("member").alias(dimension.member_column))

    return read_dimension


def get_rejected_rows(
    raw_df: DataFrame, fact: Fact, read_dimension: DimensionReader
) -> DataFrame:
    """Return the non-blank raw rows that fail validation for ``fact``, with all their columns.

    ``column_name`` is the first required column that fails and ``raw_value`` is its value. The
    ``reason`` is ``missing``, ``bad_date``, or ``unknown_unit`` for a target whose business unit
    isn't returned by ``read_dimension``.
    """
    df, failures = drop_empty_rows(raw_df), []
    for fk in fact.required_links:
        raw_value = col(fk.source)
        reason = when(raw_value.isNull(), "missing")
        if fk.is_date:
            reason = reason.when(parse_timestamp(raw_value).isNull(), "bad_date")
        elif not fk.feeds:
            members_df = (
                read_dimension(fk.dimension)
                .select(fk.dimension.member_column)
                .toDF(fk.name)
            )
            df = df.join(members_df, clean_label(raw_value) == col(fk.name), "left")
            reason = reason.when(col(fk.name).isNull(), "unknown_unit")
        failure = struct(
            lit(fk.source).alias("column_name"),
            reason.alias("reason"),
            raw_value.alias("raw_value"),
        )
        failures.append(when(reason.isNotNull(), array(failure)))
    return df.select(*raw_df.columns, inline(coalesce(*failures)))


def reconcile(raw_df: DataFrame, fact: Fact) -> DataFrame:
    """Break down a sheet's main amount by month into loaded, superseded and rejected totals."""
    fact_df = fact_rows(clean_sheet(raw_df), fact)
    grain_totals_df = fact_df.groupBy(*fact.grain).agg(
        F.sum(fact.main_amount).alias("staged"),
        max_by(fact.main_amount, recency_key(fact_df)).alias("newest"),
    )
    is_complete = has_required_keys(fact)
    return grain_totals_df.groupBy(
        lit(fact.sheet.name).alias("sheet"), month_of(fact_date(fact)).alias("month")
    ).agg(
        total("staged").alias("staged_amount"),
        total("newest", is_complete).alias("loaded_amount"),
        to_money_total(
            total("staged", is_complete) - total("newest", is_complete)
        ).alias("superseded_amount"),
        total("staged", ~is_complete).alias("rejected_amount"),
    )
