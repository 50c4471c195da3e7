"""Schema inference for sheets whose columns aren't known in advance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from finmart.model import LINEAGE_COLUMNS, PROVENANCE_COLUMNS
from finmart.operators.cleaning import is_date_column, normalize_table
from finmart.sources.blocks import Cell


def discover_layouts(df: DataFrame) -> list[tuple[list[str], DataFrame]]:
    """Split :func:`~finmart.sources.blocks.data_rows` into one cleaned table per inferred layout.

    Returns ``(sheet_names, table)`` pairs, with each row's sheet name in ``_sheet``. Columns are
    matched across files by standard name, and all-null columns are dropped. Each column uses the
    common type of its cells, falling back to text. A single job infers the columns of all sheets;
    only the layouts and sheet names are collected to the driver.
    """
    cell = Cell.at(col("position"))
    numeric_kind = when(cell.text.rlike(r"^-?\d{1,18}\z"), "integer").otherwise(
        "number"
    )
    cast_failed = coalesce(
        when(cell.kind == "date", cell.stored_time().isNull()),
        when(cell.kind == "number", cell.text.try_cast("double").isNull()),
        when(cell.kind == "boolean", cell.text.try_cast("boolean").isNull()),
    )
    kind = (
        when(cast_failed, "text")
        .when(cell.kind == "number", numeric_kind)
        .otherwise(cell.kind)
    )
    name = when(cell.text.isNotNull(), col("name"))
    column_info = when(col("name").isNotNull(), struct("position", "name", "kinds"))
    sorted_columns = sort_array(collect_list(column_info))
    layouts = (
        df.filter(col("sheet").isNotNull())
        .select("*", posexplode_outer("names").alias("position", "name"))
        .groupBy("sheet", name.alias("name"))
        .agg(
            F.min("position").alias("position"),
            sort_array(collect_set(kind)).alias("kinds"),
        )
        .groupBy("sheet")
        .agg(
            transform(
                sorted_columns, lambda column: column.dropFields("position")
            ).alias("columns")
        )
        .groupBy("columns")
        .agg(collect_list("sheet"))
        .collect()
    )

    def build_table(columns: list[Row], sheet_names: list[str]) -> DataFrame:
        values = [
            _read_typed_column(name, set(kinds)).alias(escape_column_name(name))
            for name, kinds in columns
        ]
        sheet_rows_df = df.filter(
            col("sheet").isin(sheet_names) & col("row_no").isNotNull()
        )
        return normalize_table(
            sheet_rows_df.select(
                col("sheet").alias("_sheet"), *PROVENANCE_COLUMNS, *values
            )
        )

    return [
        (sheet_names, build_table(columns, sheet_names))
        for columns, sheet_names in layouts
    ]


def escape_column_name(name: str) -> str:
    """Append an underscore if ``name`` collides with a provenance or lineage column."""
    return f"{name}_" if name in PROVENANCE_COLUMNS or name in LINEAGE_COLUMNS else name


def unescape_column_name(name: str) -> str:
    """The inverse of :func:`stored_name`; standard names never end in an underscore."""
    return name.removesuffix("_")


def _read_typed_column(name: str, kinds: set[str]) -> Column:
    cell = Cell.named(name)
    if is_date_column(name):
        return cell.as_timestamp()
    if kinds == {"date"}:
        return cell.stored_time()
    if kinds == {"boolean"}:
        return cell.text.cast("boolean")
    if kinds <= {"integer", "number"}:
        return cell.text.cast("double" if "number" in kinds else "long")
    return cell.text
