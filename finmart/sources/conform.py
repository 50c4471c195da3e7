"""Clean rows from files with arbitrary layouts and conform them to the known sheet schemas."""

from __future__ import annotations

from collections import ChainMap, defaultdict
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    create_map,
    get,
    inline,
    lit,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, NumericType

from finmart.functions.text import clean_label, standard_name
from finmart.model import (
    FACTS,
    MONEY,
    ORIGIN_COLUMNS,
    PROVENANCE_COLUMNS,
    SHEETS,
    TEXT,
    TIME,
    Sheet,
)
from finmart.operators.cleaning import is_date_column
from finmart.operators.frames import any_of
from finmart.sources.blocks import Cell, is_unreadable

MALFORMED_RECORD = "malformed_record"
BAD_MEASURE = "bad_measure"

_ROW_LOCATION_COLUMNS = (*PROVENANCE_COLUMNS, "sheet", *ORIGIN_COLUMNS)


def conform(df: DataFrame, sheets: Collection[Sheet] = SHEETS.values()) -> DataFrame:
    """Clean and cast the :func:`~finmart.sources.blocks.data_rows` of all ``sheets`` in one pass.

    Columns are matched by standard name, and those missing from a file or sheet are null. Rows
    with a ``problem`` must not be loaded; they retain their ``headers`` and original ``cells``.
    Each unreadable file is kept as one row with a ``file_problem``.
    """

    def get_position(name: str) -> Column:
        sheet_has_column = col("sheet").isin(
            [sheet.name for sheet in sheets if name in sheet.columns]
        )
        return when(sheet_has_column, array_position("names", name) - 1)

    # Parse all columns of the same type with one array expression. A separate expression per
    # column would make the generated method too large for the JVM to compile.
    arrays, values, bad_measure_checks = {}, [], []
    for type_index, (data_type, names) in enumerate(_names_by_type(sheets).items()):
        array_name = f"_values_{type_index}"
        arrays[array_name] = transform(
            array(*map(get_position, names)), _get_cell_reader(data_type)
        )
        for index, name in enumerate(names):
            value = get(array_name, index)
            values.append(value.alias(name))
            if isinstance(data_type, NumericType):
                bad_measure_checks.append(
                    value.isNull() & Cell.at(get_position(name)).text.isNotNull()
                )
    problem = when(col("malformed"), MALFORMED_RECORD).when(
        any_of(bad_measure_checks), BAD_MEASURE
    )
    raw_columns = [
        when(col("problem").isNotNull(), col(name)).alias(name)
        for name in ("headers", "cells")
    ]
    return (
        df.filter(col("sheet").isin([sheet.name for sheet in sheets]) | is_unreadable())
        .withColumns(arrays)
        .withColumn("problem", problem)
        .select(
            *_ROW_LOCATION_COLUMNS, *values, "file_problem", "problem", *raw_columns
        )
    )


def accepted_rows(conformed_df: DataFrame, sheet: Sheet) -> DataFrame:
    """Return the valid rows of ``sheet``, ready for staging."""
    is_accepted = (col("sheet") == sheet.name) & col("problem").isNull()
    accepted_df = conformed_df.filter(is_accepted & col("row_no").isNotNull())
    return accepted_df.select(*PROVENANCE_COLUMNS, *ORIGIN_COLUMNS, *sheet.columns)


def invalid_rows(conformed_df: DataFrame) -> DataFrame:
    """Return the rows that cannot be loaded, with their source location and raw cell values."""
    invalid_df = conformed_df.filter(col("problem").isNotNull())
    return invalid_df.select(*_ROW_LOCATION_COLUMNS, "problem", "headers", "cells")


def records_with_amount(blocks_df: DataFrame) -> DataFrame:
    """Return all non-header records, including blank and malformed ones, with their main amount."""
    amount_map_entries = [
        lit(text)
        for fact in FACTS
        for text in (fact.sheet.name, fact.measures[fact.main_amount])
    ]
    column_name = try_element_at(
        create_map(*amount_map_entries), standard_name(col("sheet_name"))
    )
    position = array_position(transform("headers", standard_name), column_name) - 1
    amount = Cell.at(col("position")).as_measure(MONEY)
    return (
        blocks_df.withColumn("position", position)
        .select("*", inline("rows"))
        .filter(col("row_no") > 1)
        .select(
            "file_id",
            (col("row_no") - 1).alias("record_no"),
            "cells",
            "malformed",
            when(~col("malformed"), amount).alias("main_amount"),
        )
    )


def _names_by_type(sheets: Collection[Sheet]) -> dict[DataType, list[str]]:
    names = defaultdict(list)
    for name, data_type in ChainMap(*[sheet.columns for sheet in sheets]).items():
        names[TIME if is_date_column(name) else data_type].append(name)
    return names


def _get_cell_reader(data_type: DataType) -> Callable[[Column], Column]:
    """Return a function that parses the cell at a given position as ``data_type``."""

    def read_cell(position: Column) -> Column:
        cell = Cell.at(position)
        if data_type == TIME:
            value = cell.as_timestamp()
        else:
            value = (
                clean_label(cell.text)
                if data_type == TEXT
                else cell.as_measure(data_type)
            )
        return when(cell.text.isNotNull(), value)

    return read_cell
