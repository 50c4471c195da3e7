"""Common intermediate format for decoded workbooks and CSV extracts.

A *block* is a bounded chunk of rows from one sheet, together with that sheet's headers. Headers
are therefore matched once per block instead of once per row, with no join needed regardless of
file size. An unreadable file is represented by a single block with a ``file_problem``.

Row 1 is the header row. ``cells`` holds a row's raw strings by position, with null for empty
cells. ``kinds`` marks cells as numbers, dates or booleans; without it, all cells are text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    arrays_zip,
    coalesce,
    col,
    get,
    inline,
    inline_outer,
    lit,
    shiftleft,
    size,
    transform,
    when,
    year,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType

from finmart.functions.dates import (
    FIRST_YEAR,
    LAST_YEAR,
    parse_timestamp,
    serial_to_timestamp,
)
from finmart.functions.measures import normalize_number, round_to_decimal
from finmart.functions.text import standard_name
from finmart.model import INTEGER, LONG, TEXT, TIME, build_schema

_TEXTS, _FLAG = ArrayType(TEXT), BooleanType()
ROW_SCHEMA = build_schema(
    {"row_no": LONG, "cells": _TEXTS, "kinds": _TEXTS, "malformed": _FLAG}
)
FILE_COLUMNS = {"file_id": LONG, "source_file": TEXT, "received_at": TIME}
BLOCK_SCHEMA = build_schema(
    {
        **FILE_COLUMNS,
        "file_problem": TEXT,
        "source_kind": TEXT,
        "sheet_no": INTEGER,
        "sheet_name": TEXT,
        "opens_sheet": _FLAG,
        "date1904": _FLAG,
        "day_first": _FLAG,
        "decimal_mark": TEXT,
        "thousands_mark": TEXT,
        "headers": _TEXTS,
        "rows": ArrayType(ROW_SCHEMA),
    }
)
_ROW_NUMBER_BITS = 40
# Higher than any workbook sheet number, so an extract is treated as newer than a workbook with
# the same file ID and arrival time.
EXTRACT_SHEET_NO = 2**22


@dataclass(frozen=True)
class Cell:
    """A cell of an exploded block, with typed accessors."""

    text: Column
    kind: Column

    @classmethod
    def at(cls, position: Column) -> Cell:
        """Return the cell at a zero-based position, or an empty cell if there is none."""
        position = position.cast("int")
        return cls(
            get("cells", position), coalesce(get("kinds", position), lit("text"))
        )

    @classmethod
    def named(cls, name: str) -> Cell:
        """The cell under the header with this standard name, in :func:`data_rows`."""
        return cls.at(array_position("names", name) - 1)

    def stored_time(self) -> Column:
        """Convert a workbook date cell, stored as a serial number or ISO string, to a timestamp."""
        from_serial = serial_to_timestamp(self.text.try_cast("double"), col("date1904"))
        return when(self.text.like("____-__-%"), self.text.try_cast(TIME)).otherwise(
            from_serial
        )

    def as_timestamp(self) -> Column:
        """Parse the cell as a timestamp; number and boolean cells yield null."""
        stored_timestamp = self.stored_time()
        is_valid_date = (self.kind == "date") & year(stored_timestamp).between(
            FIRST_YEAR, LAST_YEAR
        )
        parsed_timestamp = parse_timestamp(self.text, col("day_first"))
        return when(self.kind == "text", parsed_timestamp).when(
            is_valid_date, stored_timestamp
        )

    def as_measure(self, data_type: DataType) -> Column:
        """Parse the cell as an amount; null if empty, non-numeric or too big for ``data_type``."""
        normalized_text = normalize_number(
            self.text, col("decimal_mark"), col("thousands_mark")
        )
        number = when(self.kind == "number", self.text).when(
            self.kind == "text", normalized_text
        )
        return round_to_decimal(number, data_type)


def unreadable_files(decoded_df: DataFrame) -> DataFrame:
    """Return unreadable files and their errors, given blocks or rows derived from blocks."""
    return decoded_df.filter(is_unreadable()).select(*FILE_COLUMNS, "file_problem")


def is_unreadable() -> Column:
    """Return a predicate matching the placeholder block or row of an unreadable file."""
    return col("file_problem").isNotNull()


def header_cells(blocks_df: DataFrame) -> DataFrame:
    """Every non-empty header with its standard name, and whether its row has that name twice."""
    sheets_df = blocks_df.filter("opens_sheet").select(
        standard_name(col("sheet_name")).alias("sheet"),
        array_compact("headers").alias("headers"),
    )
    name = col("standard_name")
    return (
        sheets_df.withColumn("names", transform("headers", standard_name))
        .select("sheet", "names", inline(arrays_zip("headers", "names")))
        .toDF("sheet", "names", "header", "standard_name")
        .withColumn(
            "collides", size(F.filter("names", lambda other: other == name)) > 1
        )
        .drop("names")
    )


def data_rows(blocks_df: DataFrame, *, mark_sheets: bool = False) -> DataFrame:
    """Explode blocks into data rows, skipping header and blank rows.

    Adds the standard ``sheet`` name, the standard column ``names`` and a ``row_id`` that increases
    monotonically within a file. Unnamed columns and later duplicates of a name are ignored: their
    name is null and they are excluded from the blank row check. Each unreadable file is kept as
    one row with a null sheet, so a single pass yields both data and failures. With
    ``mark_sheets``, every sheet, even an empty one, also gets a marker row with a null ``row_no``.
    """

    def nullify_ignored_name(name: Column, position: Column) -> Column:
        return when(
            (name != "") & (array_position("names", name) == position + 1), name
        )

    def is_populated(name: Column, position: Column) -> Column:
        return name.isNotNull() & get("cells", position).isNotNull()

    standardized_df = (
        blocks_df.withColumn(
            "sheet", when(~is_unreadable(), standard_name(col("sheet_name")))
        )
        .withColumn("names", transform("headers", standard_name))
        .withColumn("names", transform("names", nullify_ignored_name))
    )
    has_values = size(F.filter("names", is_populated)) > 0
    row_id = shiftleft(col("sheet_no").cast(LONG), _ROW_NUMBER_BITS) + col("row_no")
    should_keep = is_unreadable() | (col("row_no") > 1) & (
        col("malformed") | has_values
    )
    rows = col("rows")
    if mark_sheets:
        rows_with_marker = array_append(
            coalesce(rows, array()), lit(None).cast(ROW_SCHEMA)
        )
        rows = when(col("opens_sheet"), rows_with_marker).otherwise(rows)
        should_keep |= col("row_no").isNull()
    exploded_df = standardized_df.select("*", inline_outer(rows)).drop("rows")
    return exploded_df.filter(should_keep).withColumn("row_id", row_id)
