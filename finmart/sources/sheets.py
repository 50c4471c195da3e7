"""Read and validate sheets delivered as Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType

from finmart.model import FACT_SHEETS, PROVENANCE_COLUMNS, SHEETS, TIME, Sheet
from finmart.operators.cleaning import is_date_column
from finmart.runtime import map_concurrently


class SchemaMismatch(ValueError):
    """Raised when a delivered table does not match its sheet's schema."""


def get_table_path(folder: str, name: str) -> str:
    """Return the path of a table in a delivery folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_sheet(spark: SparkSession, folder: str, sheet: Sheet) -> DataFrame:
    """Read a sheet's raw rows with its declared schema. Missing columns are read as null."""
    return spark.read.schema(sheet.schema).parquet(get_table_path(folder, sheet.name))


def read_sheets(
    spark: SparkSession, folder: str, sheets: Iterable[Sheet] = FACT_SHEETS
) -> dict[str, DataFrame]:
    """Read multiple sheets, keyed by sheet name."""
    return {sheet.name: read_sheet(spark, folder, sheet) for sheet in sheets}


def read_tables(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read delivered tables with schemas inferred from their files, for :func:`validate_sheet`."""

    def read_table(name: str) -> DataFrame:
        return spark.read.parquet(get_table_path(folder, name))

    return dict(zip(names, map_concurrently(spark, read_table, names), strict=True))


def validate_sheet(name: str, df: DataFrame) -> DataFrame:
    """Validate raw rows against the sheet's schema and add missing columns as nulls.

    Types must match so that no amount is silently rounded or lost; only date columns may arrive
    already parsed. ``row_id`` is required because it determines precedence between row versions.
    Unknown sheets and extra columns pass through unchanged.
    """
    if name not in SHEETS:
        return df
    expected = {**PROVENANCE_COLUMNS, **SHEETS[name].columns}
    actual = {field.name: field.dataType for field in df.schema}
    errors = [
        f"{column} is {dtype.simpleString()} instead of {expected[column].simpleString()}"
        for column, dtype in actual.items()
        if dtype != expected.get(column, dtype)
        and not (is_date_column(column) and dtype in (DateType(), TIME))
    ]
    if "row_id" not in actual:
        errors.append("row_id is missing")
    if actual.keys().isdisjoint(SHEETS[name].columns):
        errors.append("none of its columns is present")
    if errors:
        raise SchemaMismatch(f"sheet {name}: {'; '.join(errors)}")
    missing = {
        column: dtype for column, dtype in expected.items() if column not in actual
    }
    return df.withColumns(
        {column: lit(None).cast(dtype) for column, dtype in missing.items()}
    )
