"""Distributed reader for XLSX workbooks.

A zipped workbook is not splittable, so each is decoded by a single task and parallelism comes from
the number of files. The format itself limits a sheet to about a million rows.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_if,
    get,
    inline,
    posexplode,
    size,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from finmart.functions.text import NULL_TOKENS
from finmart.sources import xlsx
from finmart.sources.blocks import BLOCK_SCHEMA, Cell
from finmart.sources.landing import list_files, get_read_task_count
from finmart.sources.storage import Storage

# Pickle the decoder by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

CELLS_PER_BLOCK = 50_000
MAX_WORKBOOK_BYTES = 2**31
MAX_BUFFERED_BYTES = 64 * 1024 * 1024


def read_workbooks(
    spark: SparkSession, folder: str, *, day_first: bool = False
) -> DataFrame:
    """Read every workbook in a landing folder into blocks."""
    return decode_workbooks(list_files(spark, folder), day_first=day_first)


def decode_workbooks(
    files_df: DataFrame,
    *,
    day_first: bool = False,
    null_words: Collection[str] = NULL_TOKENS,
    cells_per_block: int = CELLS_PER_BLOCK,
    max_bytes: int = MAX_WORKBOOK_BYTES,
    held_bytes: int = MAX_BUFFERED_BYTES,
) -> DataFrame:
    """Decode listed files into blocks. Each file is read completely or not at all.

    Blocks are buffered until the whole file has decoded successfully; if they exceed
    ``held_bytes``, the file is decoded a second time instead. Files larger than ``max_bytes`` are
    reported as unreadable.
    """
    schema = to_arrow_schema(BLOCK_SCHEMA)
    settings = {"day_first": day_first, "decimal_mark": ".", "thousands_mark": ""}

    def to_batch(file: dict, **block) -> pa.RecordBatch:
        row = {**file, "source_kind": "workbook", **settings, **block}
        return pa.RecordBatch.from_pylist([row], schema)

    def read_blocks(file: dict, content: bytes) -> Iterator[pa.RecordBatch]:
        workbook = xlsx.Workbook(content, null_words)
        for sheet_no, (name, part) in enumerate(workbook.sheets):
            sheet = {
                "sheet_no": sheet_no,
                "sheet_name": name,
                "date1904": workbook.date1904,
            }
            headers = []
            rows = []
            cell_count = 0
            is_first = True
            for row_no, cells, cell_types in workbook.rows(part):
                if cell_count >= cells_per_block:
                    yield to_batch(
                        file, **sheet, opens_sheet=is_first, headers=headers, rows=rows
                    )
                    rows, cell_count, is_first = [], 0, False
                headers = cells if row_no == 1 else headers
                rows.append((row_no, cells, cell_types, False))
                cell_count += len(cells)
            yield to_batch(
                file, **sheet, opens_sheet=is_first, headers=headers, rows=rows
            )

    def decode_file(storage: Storage, file: dict) -> Iterable[pa.RecordBatch]:
        if not 0 < file["length"] <= max_bytes:
            file_problem = (
                f"larger than {max_bytes} bytes" if file["length"] else "empty file"
            )
            return [to_batch(file, file_problem=file_problem)]
        with storage.open(file["path"]) as stream:
            content = stream.read()
        buffer, total_bytes = [], 0
        try:
            for block in read_blocks(file, content):
                total_bytes += block.get_total_buffer_size()
                if total_bytes <= held_bytes:
                    buffer.append(block)
        except xlsx.CORRUPT_FILE_ERRORS as error:
            return [to_batch(file, file_problem=f"not a whole workbook: {error!r}")]
        return buffer if total_bytes <= held_bytes else read_blocks(file, content)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage = Storage()
        for batch in batches:
            for file in batch.to_pylist():
                yield from decode_file(storage, file)

    return files_df.repartition(get_read_task_count(files_df)).mapInArrow(
        decode_partition, BLOCK_SCHEMA
    )


def typed_cells(blocks_df: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, including headers, with a value column per cell type."""
    rows_df = blocks_df.select("file_id", "sheet_name", "date1904", inline("rows"))
    cells_df = rows_df.select("*", posexplode("cells").alias("position", "text"))
    cell = Cell(col("text"), get("kinds", col("position")))
    return cells_df.where(cell.text.isNotNull()).select(
        "file_id",
        "sheet_name",
        col("row_no").cast("int"),
        (col("position") + 1).alias("column_no"),
        cell.kind.alias("cell_type"),
        when(cell.kind == "text", cell.text).alias("text_value"),
        when(cell.kind == "number", cell.text.try_cast("double")).alias("number_value"),
        when(cell.kind == "date", cell.stored_time()).alias("date_value"),
        when(cell.kind == "boolean", cell.text.try_cast("boolean")).alias(
            "boolean_value"
        ),
    )


def discover_schemas(blocks_df: DataFrame) -> DataFrame:
    """Return the header, non-null count and inferred type of every column that has a header.

    The type is inferred from all values: ``integer``, ``number``, ``date``, ``boolean`` or ``text``
    if they share one type, ``mixed`` if they don't, and ``empty`` if there are no values.
    """
    is_data_row = col("row_no") > 1
    cell_type = when(is_data_row, get("kinds", col("position")))
    has_fraction = (cell_type == "number") & (col("text").try_cast("double") % 1 != 0)
    inferred_type = (
        when(count_if(is_data_row) == 0, "empty")
        .when(size(collect_set(cell_type)) > 1, "mixed")
        .when((F.max(cell_type) == "number") & ~bool_or(has_fraction), "integer")
        .otherwise(F.max(cell_type))
    )
    return (
        blocks_df.select("file_id", "sheet_name", inline("rows"))
        .select("*", posexplode("cells").alias("position", "text"))
        .where(col("text").isNotNull())
        .groupBy("file_id", "sheet_name", (col("position") + 1).alias("column_no"))
        .agg(
            F.max(when(~is_data_row, col("text"))).alias("header"),
            count_if(is_data_row).alias("filled_cells"),
            inferred_type.alias("inferred_type"),
        )
        .where(col("header").isNotNull())
    )
