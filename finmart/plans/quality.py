"""Data quality jobs that profile and validate the source sheets independently of loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from finmart.indicators.books import SheetFactSource
from finmart.model import CLIENT, DATED_FACTS, FACT_SHEETS, FACTS, Fact
from finmart.operators.frames import union_by_name
from finmart.plans.runs import create_warehouse
from finmart.quality import amounts, client_names, profiles, register, rejects
from finmart.runtime import map_concurrently
from finmart.sources.sheets import read_sheet, read_sheets
from finmart.warehouse.quarantine import quarantine, rejected_rows_table
from finmart.warehouse.staging import Batch


def drop_empty_rows_and_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fully empty rows and columns dropped from each source sheet before cleaning."""
    return profiles.empty_rows_and_columns(read_sheets(spark, data_dir))


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each date string is parsed, including unparseable and ambiguous values."""
    return profiles.profile_date_parsing(read_sheets(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw spellings normalized to each dimension member, and the most frequent one."""
    return profiles.label_variants(read_sheets(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, maximum string length and approximate distinct count for every raw column."""
    return profiles.column_profile(read_sheets(spark, data_dir))


def staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile loaded, superseded and rejected amounts per sheet and month."""
    return union_by_name(
        rejects.reconcile(read_sheet(spark, data_dir, fact.sheet), fact)
        for fact in DATED_FACTS
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that fail fact validation and return them with their rejection reasons."""
    sheets = read_sheets(spark, data_dir)
    batch = Batch()
    with create_warehouse(spark).transaction() as transaction:

        def quarantine_rejected_rows(fact: Fact) -> None:
            rejected_df = rejects.get_rejected_rows(
                sheets[fact.sheet.name], fact, rejects.extract_members(sheets)
            )
            quarantine(transaction, rejected_rows_table(fact.sheet), rejected_df, batch)

        map_concurrently(spark, quarantine_rejected_rows, FACTS)
    return union_by_name(
        transaction.table(rejected_rows_table(sheet)).withColumn(
            "sheet", lit(sheet.name)
        )
        for sheet in FACT_SHEETS
    ).select("sheet", "row_id", "source_file", "column_name", "reason", "raw_value")


def client_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group client names that differ only by accents, punctuation or typos."""
    get_members = rejects.extract_members(read_sheets(spark, data_dir))
    return client_names.client_name_groups(get_members(CLIENT))


def register_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cost centers that are unregistered, have no business unit, or form a hierarchy cycle."""
    return register.register_issues(SheetFactSource.from_folder(spark, data_dir))


def suspicious_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revenue and cost rows whose amount is a high outlier for their client or cost center."""
    return amounts.suspicious_amounts(SheetFactSource.from_folder(spark, data_dir))
