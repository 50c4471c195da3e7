"""Helpers for building small sheet DataFrames and comparing results."""

import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DecimalType

from finmart.model import SHEETS, Sheet
from finmart.operators.frames import create_literal_df
from finmart.plans.sql import statement

# Map DuckDB type names to Spark type names where they differ.
_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "HUGEINT": "bigint",
    "TIMESTAMP": "timestamp_ntz",
}


def sheet(spark, spec: Sheet, *rows, received="2024-06-01", first_id=1) -> DataFrame:
    """Build a DataFrame for one delivery of a sheet, padding omitted trailing columns with nulls."""
    received_at = received and datetime.fromisoformat(received)
    data_types = list(spec.columns.values())

    def conform_row(row):
        padded = [*row, *[None] * (len(data_types) - len(row))]
        return [
            (
                Decimal(str(cell))
                if cell is not None and isinstance(data_type, DecimalType)
                else cell
            )
            for cell, data_type in zip(padded, data_types)
        ]

    records = [
        (row_id, "office.xlsx", received_at, *conform_row(row))
        for row_id, row in enumerate(rows, first_id)
    ]
    return create_literal_df(spark, spec.schema, records)


def rows_of(df: DataFrame, *columns) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, ignoring float values because they are inexact."""

    def row_sort_key(row):
        return [
            (0,) if v is None or isinstance(v, float) else (1, _sort_key(v))
            for v in row
        ]

    return sorted(rows, key=row_sort_key)


def _sort_key(value):
    return repr(value) if isinstance(value, list) else value


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
    return a == b


def sql_result(data_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    """Run one of the library's DuckDB statements and return its column names and rows."""
    columns, _, rows = _run_statement(data_dir, name)
    return columns, rows


def _run_statement(
    data_dir: str, name: str
) -> tuple[list[str], list[str], list[tuple]]:
    with duckdb.connect() as conn:
        for table in SHEETS:
            conn.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(
                table
            )
        result = conn.sql(statement(name))
        types = [
            _SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in result.types
        ]
        return result.columns, types, result.fetchall()


def assert_schema(df: DataFrame, columns: str) -> DataFrame:
    """Assert that column names and types match a DDL string such as ``"month date, rows bigint"``."""
    assert df.schema.simpleString() == DataType.fromDDL(columns).simpleString()
    return df


def assert_matches_sql(df: DataFrame, data_dir: str, name: str) -> None:
    columns, types, rows = _run_statement(data_dir, name)
    assert_same_rows(rows_of(df), rows)
    assert df.dtypes == list(zip(columns, types)), (df.dtypes, types)


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
