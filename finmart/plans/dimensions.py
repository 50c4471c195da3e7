"""Jobs that load dimensions incrementally in two runs; the second inserts only new members."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from finmart import model
from finmart.model import DIMENSIONS, SHEETS, Dimension
from finmart.operators.members import get_dimension_sources
from finmart.plans.runs import create_warehouse, split_into_two_runs
from finmart.sources.sheets import read_sheets
from finmart.warehouse.constraints import validate_dimension_extension
from finmart.warehouse.dimensions import extend_dimensions, read_members
from finmart.warehouse.load import clean_sheets
from finmart.warehouse.staging import STAGING
from finmart.warehouse.store import Snapshot


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each run, load all nine dimensions from staging, and return their members and IDs."""
    warehouse = create_warehouse(spark)
    for batch, sheets in split_into_two_runs(
        _read_source_sheets(spark, data_dir, DIMENSIONS)
    ):
        with warehouse.transaction() as transaction:
            STAGING.write(transaction, clean_sheets(sheets), batch)
        with warehouse.transaction() as transaction:
            staged = STAGING.read_batch(transaction, batch.batch_id)
            validate_dimension_extension(
                transaction, extend_dimensions(transaction, staged, batch)
            )
    return read_members(warehouse.snapshot())


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each accrual, issue and due date with its key and date parts, without filling gaps."""
    dates_df = _load_dimension(spark, data_dir, model.DATE).dimension(model.DATE)
    return dates_df.select(*model.DATE.columns, col("batch_id").alias("first_batch"))


def dim_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the client dimension from revenue and receivables."""
    return _get_dimension_members(spark, data_dir, model.CLIENT)


def dim_business_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the business unit dimension from revenue and the budget; targets add no members."""
    return _get_dimension_members(spark, data_dir, model.BUSINESS_UNIT)


def dim_contract_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the contract type dimension from revenue."""
    return _get_dimension_members(spark, data_dir, model.CONTRACT_TYPE)


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the category dimension from costs; the budget's "category" is a business unit."""
    return _get_dimension_members(spark, data_dir, model.CATEGORY)


def dim_expense_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the expense type dimension from costs."""
    return _get_dimension_members(spark, data_dir, model.EXPENSE_TYPE)


def dim_cost_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cost center dimension from costs; the register adds no members."""
    return _get_dimension_members(spark, data_dir, model.COST_CENTER)


def dim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the status dimension from receivables."""
    return _get_dimension_members(spark, data_dir, model.STATUS)


def dim_budget_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the budget type dimension from budget lines."""
    return _get_dimension_members(spark, data_dir, model.BUDGET_TYPE)


def _get_dimension_members(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    members_df = _load_dimension(spark, data_dir, dimension).dimension(dimension)
    first_batch = col("batch_id").alias("first_batch")
    return members_df.select(dimension.member_column, first_batch, dimension.id_column)


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> Snapshot:
    """Load one dimension directly from the sheets, reading only its source columns."""
    warehouse = create_warehouse(spark)
    for batch, sheets in split_into_two_runs(
        _read_source_sheets(spark, data_dir, [dimension])
    ):
        with warehouse.transaction() as transaction:
            extended = extend_dimensions(
                transaction, clean_sheets(sheets), batch, [dimension]
            )
            validate_dimension_extension(transaction, extended)
    return warehouse.snapshot()


def _read_source_sheets(
    spark: SparkSession, data_dir: str, dimensions: Collection[Dimension]
) -> dict[str, DataFrame]:
    return read_sheets(
        spark, data_dir, map(SHEETS.get, get_dimension_sources(SHEETS, dimensions))
    )
