"""Profiling of raw sheets and the effects of cleaning. Input sheets are keyed by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    struct,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, StructField

from finmart.functions.dates import parse_timestamp
from finmart.functions.text import clean_label
from finmart.indicators.sketches import SKETCH_BITS
from finmart.model import LONG, TEXT, ForeignKey, build_schema
from finmart.operators.cleaning import (
    DATE_COLUMN_KEYWORD,
    is_blank_row,
    is_date_column,
    get_sheet_fields,
)
from finmart.operators.frames import create_literal_df, union_by_name
from finmart.operators.members import get_dimension_sources
from finmart.sources.blocks import header_cells
from finmart.sources.discovery import unescape_column_name
from finmart.warehouse.staging import StagingArea
from finmart.warehouse.store import TABLE_COLUMN, Snapshot

Sheets = Mapping[str, DataFrame]

_STAGED_COLUMNS_SCHEMA = build_schema(
    {
        "sheet": TEXT,
        "column_name": TEXT,
        "is_date": BooleanType(),
        "row_count": LONG,
        "filled_count": LONG,
    }
)


def empty_rows_and_columns(sheets: Sheets) -> DataFrame:
    """Report completely empty rows and columns per sheet and source file."""

    def summarize_sheet(name: str, df: DataFrame) -> DataFrame:
        empty_columns = [
            when(count(field.name) == 0, field.name) for field in get_sheet_fields(df)
        ]
        is_blank = is_blank_row(df)
        return df.groupBy(lit(name).alias("sheet"), "source_file").agg(
            count_if(~is_blank).alias("kept_rows"),
            count_if(is_blank).alias("dropped_rows"),
            concat_ws(",", *empty_columns).alias("dropped_columns"),
        )

    return union_by_name(summarize_sheet(name, df) for name, df in sheets.items())


def profile_date_parsing(sheets: Sheets) -> DataFrame:
    """Compare month-first and day-first parsing of each distinct string in the date columns."""
    cells_df = union_by_name(
        df.withColumn("sheet", lit(name)).unpivot(
            "sheet", date_columns, "column_name", "raw_text"
        )
        for name, df in sheets.items()
        if (date_columns := list(filter(is_date_column, df.columns)))
    )
    text = col("raw_text")
    return (
        cells_df.filter(text.isNotNull())
        .groupBy("sheet", "column_name", "raw_text")
        .agg(count("*").alias("row_count"))
        .withColumn("parsed_at", parse_timestamp(text))
        .withColumn("parsed_day_first", parse_timestamp(text, day_first=True))
        .withColumn("ambiguous", ~col("parsed_at").eqNullSafe(col("parsed_day_first")))
    )


def label_variants(sheets: Sheets) -> DataFrame:
    """Count the raw spellings of each cleaned dimension member and report the most common one."""

    def unpivot_labels(name: str, foreign_keys: list[ForeignKey]) -> DataFrame:
        label_keys = [fk for fk in foreign_keys if not fk.is_date]
        columns = [col(fk.source).alias(fk.dimension.table) for fk in label_keys]
        return sheets[name].unpivot([], columns, "dimension", "spelling")

    cells_df = union_by_name(
        unpivot_labels(name, foreign_keys)
        for name, foreign_keys in get_dimension_sources(sheets).items()
    )
    spelling = col("spelling")
    return (
        cells_df.filter(spelling.isNotNull())
        .groupBy("dimension", "spelling")
        .agg(count("*").alias("cells"))
        .groupBy("dimension", clean_label(spelling).alias("member"))
        .agg(
            F.sum("cells").alias("cell_count"),
            count("*").alias("spellings"),
            F.min(struct(-col("cells"), spelling)).spelling.alias("usual_spelling"),
        )
    )


def column_profile(sheets: Sheets) -> DataFrame:
    """Profile each column's nulls, max length and approximate cardinality in one scan per sheet."""

    def build_column_stats(field: StructField) -> Column:
        value = col(field.name)
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)
        max_length = (
            F.max(length(value)) if field.dataType == TEXT else lit(None).cast("int")
        )
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            max_length.alias("max_length"),
            hll_sketch_estimate(sketch).alias("distinct_values"),
        )

    return union_by_name(
        df.agg(
            array(*map(build_column_stats, get_sheet_fields(df))).alias("columns")
        ).select(lit(name).alias("sheet"), inline("columns"))
        for name, df in sheets.items()
    )


def header_variants(blocks_df: DataFrame) -> DataFrame:
    """Each header spelling in decoded files, its standard name, and how often that collides."""
    is_date = col("standard_name").contains(DATE_COLUMN_KEYWORD).alias("is_date")
    return (
        header_cells(blocks_df)
        .groupBy("sheet", "header", "standard_name", is_date)
        .agg(count("*").alias("occurrences"), count_if("collides").alias("collisions"))
    )


def profile_staged_columns(snapshot: Snapshot, area: StagingArea) -> DataFrame:
    """Return the row count and non-null count for each sheet column of each staging table."""

    def profile_tables(tables: list[str], df: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(unescape_column_name(field.name)).alias("column_name"),
                lit(is_date_column(field.name)).alias("is_date"),
                count("batch_id").alias("row_count"),
                count(field.name).alias("filled_count"),
            )
            for field in get_sheet_fields(df.drop(TABLE_COLUMN))
        ]
        table_names_df = create_literal_df(
            snapshot.spark, build_schema({TABLE_COLUMN: TEXT}), zip(tables)
        )
        return (
            union_by_name([table_names_df, df])
            .groupBy(
                substr(col(TABLE_COLUMN), lit(len(area.prefix) + 1)).alias("sheet")
            )
            .agg(array(*column_stats).alias("columns"))
            .select("sheet", inline("columns"))
        )

    schema_groups = snapshot.tables_by_schema(
        [area.table(name) for name in area.sheet_names(snapshot)]
    )
    profile_dfs = [
        profile_tables(tables, df)
        for tables, df in schema_groups
        if get_sheet_fields(df.drop(TABLE_COLUMN))
    ]
    return union_by_name(
        [create_literal_df(snapshot.spark, _STAGED_COLUMNS_SCHEMA), *profile_dfs]
    )
