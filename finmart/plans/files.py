"""Jobs that restore archived workbooks or CSV extracts to a landing directory and process them."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, when

from finmart.model import REVENUE
from finmart.operators.frames import union_by_name
from finmart.plans.runs import create_warehouse, split_into_two_runs
from finmart.quality import deliveries
from finmart.quality.profiles import header_variants, profile_staged_columns
from finmart.runtime import (
    checkpoint,
    map_concurrently,
    new_work_folder,
    checkpoint_to_parquet,
)
from finmart.sources.blocks import data_rows, unreadable_files
from finmart.sources.conform import conform, invalid_rows, records_with_amount
from finmart.sources.extracts import decode_extracts, read_extracts
from finmart.sources.landing import list_files, restore_archive
from finmart.sources.sheets import get_table_path
from finmart.sources.workbooks import (
    decode_workbooks,
    discover_schemas,
    read_workbooks,
    typed_cells,
)
from finmart.warehouse.audit import table_summary
from finmart.warehouse.file_loads import (
    load_blocks,
    load_extracts,
    load_workbooks,
    stage_workbooks,
)
from finmart.warehouse.load import LoadOptions
from finmart.warehouse.quarantine import (
    INVALID_ROWS_TABLE,
    UNREADABLE_FILES_TABLE,
    quarantine,
)
from finmart.warehouse.staging import DISCOVERED, Batch
from finmart.warehouse.store import Snapshot
from finmart.warehouse.versions import lineage

log = logging.getLogger(__name__)

WORKBOOK_ARCHIVE = "workbook_files"
EXTRACT_ARCHIVE = "csv_files"


def read_archive(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an archive table: one row per source file, with its bytes and reader settings."""
    return spark.read.parquet(get_table_path(data_dir, name))


def workbooks_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load workbooks end to end and summarize each dimension and fact table."""
    warehouse = create_warehouse(spark)
    landing_dir = _restore_workbooks(spark, data_dir)
    load_workbooks(spark, landing_dir, warehouse.folder.location, every_sheet=False)
    return table_summary(warehouse.snapshot())


def workbooks_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all sheets and load the known ones in two runs; summarize all tables after each."""
    warehouse, summaries = create_warehouse(spark), []
    for batch, archives in split_into_two_runs(
        _read_archives(spark, data_dir, WORKBOOK_ARCHIVE)
    ):
        landing_dir = _restore_to_landing(archives[WORKBOOK_ARCHIVE])
        load_workbooks(spark, landing_dir, warehouse.folder.location, batch=batch)
        snapshot = warehouse.snapshot()
        batch_id = batch.batch_id
        summary_df = union_by_name(
            [table_summary(snapshot, batch_id), _staging_summary(snapshot, batch_id)]
        )
        summaries.append(summary_df.withColumn("after_run", lit(batch_id)))
    return union_by_name(summaries).select(
        *["after_run", "table_name", "row_count", "written_rows"],
        *["column_count", "filled_cells", "amount_total"],
    )


def warehouse_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load workbooks and extracts in two runs and return the lineage of every fact row version."""
    warehouse = create_warehouse(spark)
    for batch, archives in split_into_two_runs(
        _read_archives(spark, data_dir, WORKBOOK_ARCHIVE, EXTRACT_ARCHIVE)
    ):
        workbook_dir, extract_dir = map_concurrently(
            spark, _restore_to_landing, archives.values()
        )
        settings_df = archives[EXTRACT_ARCHIVE]
        blocks_df = union_by_name(
            [
                read_workbooks(spark, workbook_dir),
                read_extracts(spark, extract_dir, settings_df),
            ]
        )
        load_blocks(
            blocks_df, warehouse.folder.location, batch, LoadOptions(keep_versions=True)
        )
    return lineage(warehouse.snapshot())


def csv_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV extracts end to end and summarize each dimension and fact table."""
    warehouse = create_warehouse(spark)
    archive = read_archive(spark, data_dir, EXTRACT_ARCHIVE)
    load_extracts(
        spark, _restore_to_landing(archive), archive, warehouse.folder.location
    )
    return table_summary(warehouse.snapshot())


def workbooks_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every workbook sheet under its own name and profile the staged columns."""
    warehouse = create_warehouse(spark)
    stage_workbooks(
        spark, _restore_workbooks(spark, data_dir), warehouse.folder.location
    )
    return profile_staged_columns(warehouse.snapshot(), DISCOVERED)


def xlsx_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, type and value of every non-empty cell in the readable workbooks."""
    blocks_df = checkpoint(_read_workbook_blocks(spark, data_dir))
    _write_quarantine_tables(
        spark, {UNREADABLE_FILES_TABLE: unreadable_files(blocks_df)}
    )
    return typed_cells(blocks_df)


def xlsx_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the sheets, headers and column types of every workbook from its data."""
    return discover_schemas(_read_workbook_blocks(spark, data_dir))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record in the readable extracts, with its main amount and a malformed flag."""
    blocks_df = checkpoint_to_parquet(_read_extract_blocks(spark, data_dir))
    _write_quarantine_tables(
        spark, {UNREADABLE_FILES_TABLE: unreadable_files(blocks_df)}
    )
    return records_with_amount(blocks_df)


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard name of every header spelling in all files, with dates and collisions marked."""
    block_dfs = [
        _read_workbook_blocks(spark, data_dir),
        _read_extract_blocks(spark, data_dir),
    ]
    return header_variants(union_by_name(block_dfs))


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform revenue rows from all workbooks to one typed schema, flagging invalid measures."""
    df = checkpoint_to_parquet(
        conform(data_rows(_read_workbook_blocks(spark, data_dir)), [REVENUE.sheet])
    )
    _write_quarantine_tables(
        spark,
        {
            UNREADABLE_FILES_TABLE: unreadable_files(df),
            INVALID_ROWS_TABLE: invalid_rows(df),
        },
    )
    return df.filter(col("sheet") == REVENUE.sheet.name).select(
        "file_id",
        "sheet_name",
        col("row_no").cast("int"),
        *[
            col(fk.source).alias("accrual_at" if fk.is_date else fk.name)
            for fk in REVENUE.links
        ],
        *[col(source).alias(name) for name, source in REVENUE.measures.items()],
        col("problem").isNotNull().alias("bad_measure"),
    )


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readability, duplicate status and row counts by outcome per workbook and extract."""

    def build_report(archive_name: str) -> DataFrame:
        archive = read_archive(spark, data_dir, archive_name)
        files_df = list_files(spark, _restore_to_landing(archive))
        if archive_name == WORKBOOK_ARCHIVE:
            blocks_df = decode_workbooks(files_df)
        else:
            blocks_df = decode_extracts(files_df, archive)
        report_df = deliveries.delivery_report(files_df, conform(data_rows(blocks_df)))
        return report_df.select(lit(archive_name).alias("archive"), "*")

    return union_by_name(
        map_concurrently(spark, build_report, [WORKBOOK_ARCHIVE, EXTRACT_ARCHIVE])
    )


def _read_archives(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return {name: read_archive(spark, data_dir, name) for name in names}


def _staging_summary(snapshot: Snapshot, batch_id: str) -> DataFrame:
    """Return one summary row per non-empty staging table of source sheets."""
    is_in_batch = col("sheet").isin(DISCOVERED.sheet_names(snapshot, batch_id))
    return (
        profile_staged_columns(snapshot, DISCOVERED)
        .groupBy("sheet", "row_count")
        .agg(
            count("*").cast("int").alias("column_count"),
            F.sum("filled_count").alias("filled_cells"),
        )
        .withColumn("table_name", concat(lit("stg_"), "sheet"))
        .withColumn("written_rows", when(is_in_batch, col("row_count")).otherwise(0))
    )


def _restore_to_landing(archive: DataFrame) -> str:
    landing_dir = new_work_folder(archive.sparkSession, "landing")
    restore_archive(archive, landing_dir)
    return landing_dir


def _restore_workbooks(spark: SparkSession, data_dir: str) -> str:
    return _restore_to_landing(read_archive(spark, data_dir, WORKBOOK_ARCHIVE))


def _read_workbook_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_workbooks(spark, _restore_workbooks(spark, data_dir))


def _read_extract_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = read_archive(spark, data_dir, EXTRACT_ARCHIVE)
    return read_extracts(spark, _restore_to_landing(archive), archive)


def _write_quarantine_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> None:
    """Write quarantine tables to a new warehouse and log a warning for each non-empty table."""
    warehouse = create_warehouse(spark)
    batch = Batch()
    with warehouse.transaction() as transaction:

        def write_table(name: str) -> None:
            quarantine(transaction, name, tables[name], batch)
            if row_count := transaction.table(name).count():
                log.warning(
                    "%s in %s has %d rows", name, warehouse.folder.location, row_count
                )

        map_concurrently(spark, write_table, tables)
