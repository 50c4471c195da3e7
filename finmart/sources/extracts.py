"""Distributed reader for CSV extracts of any size, with per-file reader settings.

Spark's CSV reader applies one encoding, separator and header to a whole scan, cannot split a file
with quoted line breaks, and can neither number records nor reject undecodable bytes. This reader
divides each file into splits and reads them in parallel, in two passes. The first pass validates
the encoding and counts records; a running total over these small summaries determines whether
each split starts inside quotes and the number of its first record. The second pass reads the raw
records, whose fields are then parsed in the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import asdict, dataclass, fields
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    format_string,
    get,
    last,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    translate,
    when,
)
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from finmart.functions.text import NULL_TOKENS, standard_name
from finmart.model import SHEETS
from finmart.sources import splits
from finmart.sources.blocks import BLOCK_SCHEMA, EXTRACT_SHEET_NO, is_unreadable
from finmart.sources.landing import BYTES_PER_TASK, list_files, get_read_task_count
from finmart.sources.storage import Storage

# Pickle the reader by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(splits)

ENCODINGS = ("UTF-8", "ISO-8859-1")
DECIMAL_MARKS = (".", ",")
RECORDS_PER_BLOCK = 5_000

_SEPARATOR_PATTERN = r'[^"\r\n]'
_QUOTED_PATTERN = rf'(?:"{splits.INSIDE_QUOTES_PATTERN}"?+)?+'
_FIELD_PATTERN = rf"<sep>({_QUOTED_PATTERN}[^<sep>]*+)"


@dataclass(frozen=True)
class CsvSettings:
    """CSV reader settings. Without ``sheet_name``, each file name must match exactly one sheet."""

    sheet_name: str | None = None
    text_encoding: str = "UTF-8"
    field_separator: str = ","
    decimal_mark: str = "."
    day_first: bool = False

    def __post_init__(self) -> None:
        is_supported = (
            self.text_encoding in ENCODINGS and self.decimal_mark in DECIMAL_MARKS
        )
        if not (
            is_supported and re.fullmatch(_SEPARATOR_PATTERN, self.field_separator)
        ):
            raise ValueError(f"unsupported reader settings: {self}")


SETTING_NAMES = [setting.name for setting in fields(CsvSettings)]


def read_extracts(
    spark: SparkSession, folder: str, settings: CsvSettings | DataFrame
) -> DataFrame:
    """Read every CSV extract in a landing folder into blocks."""
    return decode_extracts(list_files(spark, folder), settings)


def decode_extracts(
    files_df: DataFrame,
    settings: CsvSettings | DataFrame,
    *,
    null_words: Collection[str] = NULL_TOKENS,
    split_bytes: int = BYTES_PER_TASK,
) -> DataFrame:
    """Decode listed files into blocks. ``settings`` is shared or has one row per ``file_id``."""
    num_tasks = get_read_task_count(files_df)
    last_offset = when(is_unreadable(), 0).otherwise(col("length") - 1)
    splits_df = (
        _with_settings(files_df, settings)
        .withColumn("start", explode(sequence(lit(0), last_offset, lit(split_bytes))))
        .withColumn("end", col("start") + split_bytes)
    )
    resolved_df = _resolve_split_starts(
        _summarize_splits(splits_df.repartition(num_tasks))
    )
    headers = col("headers")

    def build_row(cells: Column, index: Column) -> Column:
        return struct(
            (col("records_before") + index + 1).alias("row_no"),
            cells.alias("cells"),
            lit(None).cast("array<string>").alias("kinds"),
            (size(cells) != size(headers)).alias("malformed"),
        )

    separator = format_string(r"\x{%x}", F.ascii("field_separator"))
    records = transform("block", lambda record: _parse_fields(record, null_words))
    return (
        _read_record_blocks(resolved_df.repartition(num_tasks))
        .withColumn(
            "field_pattern", replace(lit(_FIELD_PATTERN), lit("<sep>"), separator)
        )
        .withColumn("headers", _parse_fields(col("header_record"), null_words))
        .withColumns(
            {
                "source_kind": lit("csv"),
                "sheet_no": lit(EXTRACT_SHEET_NO),
                "opens_sheet": col("records_before") == 0,
                "date1904": lit(False),
                "thousands_mark": translate("decimal_mark", ".,", ",."),
                "rows": transform(records, build_row),
            }
        )
        .select(*BLOCK_SCHEMA.names)
    )


def _with_settings(files_df: DataFrame, settings: CsvSettings | DataFrame) -> DataFrame:
    """Add the reader settings, and ``file_problem`` for errors detectable before reading."""
    if isinstance(settings, DataFrame):
        files_df = files_df.join(
            settings.select("file_id", *SETTING_NAMES), "file_id", "left"
        )
    else:
        columns = {name: lit(value) for name, value in asdict(settings).items()}
        if settings.sheet_name is None:
            name = standard_name(substring_index("source_file", "/", -1))
            matches = array_distinct(regexp_extract_all(name, lit("|".join(SHEETS)), 0))
            columns["sheet_name"] = when(size(matches) == 1, get(matches, 0))
        files_df = files_df.withColumns(columns)
    is_supported = (
        col("text_encoding").isin(*ENCODINGS)
        & col("decimal_mark").isin(*DECIMAL_MARKS)
        & col("field_separator").rlike(rf"^{_SEPARATOR_PATTERN}\z")
    )
    file_problem = when(col("length") == 0, "empty file").when(
        ~is_supported.eqNullSafe(True), "missing or unsupported reader settings"
    )
    return files_df.withColumn("file_problem", file_problem)


def _widened(df: DataFrame, extra_columns_ddl: str) -> StructType:
    return StructType([*df.schema.toNullable(), *DataType.fromDDL(extra_columns_ddl)])


def _summarize_splits(splits_df: DataFrame) -> DataFrame:
    """First pass: add each split's summary, or set ``file_problem`` if decoding fails."""
    schema = _widened(splits_df, "records array<long>, ends_quoted array<boolean>")
    arrow_schema = to_arrow_schema(schema)

    def summarize_split(storage: Storage, split: dict) -> dict:
        if split["file_problem"]:
            return split
        reader = splits.SplitReader(storage, split)
        try:
            return split | reader.summarize(split["start"], split["end"])
        except UnicodeDecodeError:
            return split | {"file_problem": f"not valid {split['text_encoding']}"}

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        storage = Storage()
        for batch in batches:
            summaries = [summarize_split(storage, split) for split in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(summaries, arrow_schema)

    return splits_df.mapInArrow(summarize_partition, schema)


def _resolve_split_starts(summaries_df: DataFrame) -> DataFrame:
    """Add each split's quote state (``begins_quoted``) and record offset (``records_before``).

    A split either resets the quote state to a fixed value, preserves it, or flips it. The initial
    state is therefore the one set by the last reset, inverted by each flip since. Only the first
    split of an unreadable file is kept.
    """
    file_window = Window.partitionBy("path")
    preceding = file_window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    end_if_unquoted, end_if_quoted = (get("ends_quoted", case) for case in (0, 1))
    flip_count = count_if(end_if_unquoted & ~end_if_quoted).over(preceding)
    reset_state = when(
        end_if_unquoted == end_if_quoted, end_if_unquoted != col("flipped")
    )
    last_reset = coalesce(
        last(reset_state, ignorenulls=True).over(preceding), lit(False)
    )
    record_count = get("records", col("begins_quoted").cast("int"))
    name_error = when(
        col("sheet_name").isNull(), "its name holds no sheet's name, or several"
    )
    return (
        summaries_df.withColumn("flipped", flip_count % 2 == 1)
        .withColumn("begins_quoted", last_reset != col("flipped"))
        .withColumn(
            "records_before", coalesce(F.sum(record_count).over(preceding), lit(0))
        )
        .withColumn(
            "file_problem",
            coalesce(F.max("file_problem").over(file_window), name_error),
        )
        .where(~is_unreadable() | (col("start") == 0))
        .drop("records", "ends_quoted", "flipped")
    )


def _read_record_blocks(splits_df: DataFrame) -> DataFrame:
    """Second pass: return one row per ``block`` of raw records, and at least one row per file."""
    schema = _widened(splits_df, "header_record string, block array<string>")
    arrow_schema = to_arrow_schema(schema)

    def read_blocks(storage: Storage, split: dict) -> Iterator[dict]:
        offset = split["records_before"]
        if not split["file_problem"]:
            reader = splits.SplitReader(storage, split)
            header = next(reader.records(0, split["length"]), None)
            records = reader.records(
                split["start"], split["end"], split["begins_quoted"]
            )
            while block := list(islice(records, RECORDS_PER_BLOCK)):
                yield split | {
                    "header_record": header,
                    "records_before": offset,
                    "block": block,
                }
                offset += len(block)
        if split["start"] == offset == 0:
            yield split

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage = Storage()
        for batch in batches:
            for split in batch.to_pylist():
                for block in read_blocks(storage, split):
                    yield pa.RecordBatch.from_pylist([block], arrow_schema)

    return splits_df.mapInArrow(read_partition, schema)


def _parse_fields(record: Column, null_words: Collection[str]) -> Column:
    """Split a record into unquoted fields. Empty fields and ``null_words`` become null."""

    def unquote(field: Column) -> Column:
        quoted_text = regexp_extract(field, f'^"({splits.INSIDE_QUOTES_PATTERN})', 1)
        suffix = regexp_replace(field, f"^{_QUOTED_PATTERN}", "")
        unquoted = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unquoted).otherwise(field)

    raw_fields = regexp_extract_all(
        concat("field_separator", record), col("field_pattern")
    )
    return transform(
        transform(raw_fields, unquote),
        lambda field: when(~field.isin("", *null_words), field),
    )
