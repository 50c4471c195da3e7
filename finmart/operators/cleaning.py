"""Generic sheet cleaning, driven only by column names and types."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, isnan, lit
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from finmart.functions.dates import parse_timestamp
from finmart.functions.text import clean_label, standardize_field_name
from finmart.model import LINEAGE_COLUMNS, PROVENANCE_COLUMNS, TIME
from finmart.operators.frames import all_of, quoted_col

# Portuguese for "date". Any column name containing it is treated as a date, even "metadata".
DATE_COLUMN_KEYWORD = "data"


def is_date_column(name: str) -> bool:
    """Return whether the column name indicates a date column."""
    return DATE_COLUMN_KEYWORD in name.lower()


def get_sheet_fields(df: DataFrame) -> list[StructField]:
    """Return the source sheet's fields, excluding provenance and lineage columns."""
    return [
        field
        for field in df.schema
        if field.name not in {*PROVENANCE_COLUMNS, *LINEAGE_COLUMNS}
    ]


def is_blank_row(df: DataFrame) -> Column:
    """Return a predicate matching rows in which every sheet column is null or NaN."""
    return all_of(_is_empty(field) for field in get_sheet_fields(df))


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop blank rows. Whitespace, zero and unparseable dates don't count as blank."""
    return df.filter(~is_blank_row(df))


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop the sheet columns that are empty in every row. Triggers one scan to find them."""
    fields = get_sheet_fields(df)
    if not fields:
        return df
    non_empty_counts = df.agg(
        *[count_if(~_is_empty(field)) for field in fields]
    ).first()
    return df.drop(
        *[field.name for field, count in zip(fields, non_empty_counts) if not count]
    )


def normalize_table(
    df: DataFrame,
    *,
    day_first: bool = False,
    date_columns: Collection[str] | None = None,
) -> DataFrame:
    """Convert date columns to timestamps, and trim and lowercase all other string columns.

    Date columns are detected by name unless ``date_columns`` lists them. Unparseable dates
    become null; no other value does.
    """
    cleaned_columns = {}
    for field in get_sheet_fields(df):
        if (
            is_date_column(field.name)
            if date_columns is None
            else field.name in date_columns
        ):
            cleaned_columns[field.name] = _as_timestamp(field, day_first)
        elif isinstance(field.dataType, StringType):
            cleaned_columns[field.name] = clean_label(quoted_col(field.name))
    return df.withColumns(cleaned_columns)


def clean_sheet(df: DataFrame, *, day_first: bool = False) -> DataFrame:
    """Drop blank rows, then normalize. Rows that become blank during normalization are kept."""
    return normalize_table(drop_empty_rows(df), day_first=day_first)


def standardize_columns(df: DataFrame) -> DataFrame:
    """Give every column its standard name, refusing names that become equal or empty."""
    names = [standardize_field_name(name) for name in df.columns]
    name_counts = Counter(names)
    invalid_columns = [
        old for old, new in zip(df.columns, names) if not new or name_counts[new] > 1
    ]
    if invalid_columns:
        raise ValueError(
            f"columns without a standard name of their own: {invalid_columns}"
        )
    return df.toDF(*names)


def _is_empty(field: StructField) -> Column:
    column = quoted_col(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return column.isNull() | isnan(column)
    return column.isNull()


def _as_timestamp(field: StructField, day_first: bool) -> Column:
    if isinstance(field.dataType, StringType):
        return parse_timestamp(quoted_col(field.name), day_first)
    if isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType)):
        return quoted_col(field.name).cast(TIME)
    return lit(None).cast(TIME)
