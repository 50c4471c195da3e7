"""Jobs that compute a single indicator directly from the source sheets, or refresh a dashboard."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from finmart.indicators import (
    budget,
    costs,
    dashboards,
    hindsight,
    insights,
    profit,
    receivables,
    revenue,
    roll_rates,
    sketches,
)
from finmart.indicators.books import SheetFactSource
from finmart.model import BUDGET, COSTS, RECEIVABLES, REGISTER_SHEET, REVENUE
from finmart.operators.history import Closings
from finmart.plans.runs import SECOND_RUN_FROM, load_in_one_run, create_warehouse

QUARTER_STARTS = Closings(date(2023, 4, 1), date(2026, 4, 1), every=3)
MONTH_STARTS = Closings(date(2023, 2, 1), date(2026, 4, 1))


def gross_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross revenue per month."""
    return revenue.gross_revenue(SheetFactSource.from_folder(spark, data_dir))


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net revenue, taxes and the tax rate per month."""
    return revenue.net_revenue(SheetFactSource.from_folder(spark, data_dir))


def revenue_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month growth of net revenue."""
    return revenue.revenue_mom(SheetFactSource.from_folder(spark, data_dir))


def revenue_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth of monthly net revenue."""
    return revenue.revenue_yoy(SheetFactSource.from_folder(spark, data_dir))


def average_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly gross revenue per billed client."""
    return revenue.average_ticket(SheetFactSource.from_folder(spark, data_dir))


def revenue_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business unit's monthly revenue and its share of the monthly total."""
    return revenue.revenue_by_unit(SheetFactSource.from_folder(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-month moving average and the slope of each unit's net revenue."""
    return revenue.revenue_trend(SheetFactSource.from_folder(spark, data_dir))


def ytd_vs_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare year-to-date net revenue with the same period of the prior year."""
    return revenue.ytd_vs_prior_year(SheetFactSource.from_folder(spark, data_dir))


def client_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clients by net revenue, with cumulative shares."""
    return revenue.client_concentration(SheetFactSource.from_folder(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly net revenue change by new, returning, continuing and churned clients."""
    return revenue.revenue_bridge(SheetFactSource.from_folder(spark, data_dir))


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute client and revenue retention by monthly acquisition cohort."""
    return revenue.client_retention(SheetFactSource.from_folder(spark, data_dir))


def gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly margin after direct costs."""
    return profit.gross_margin(SheetFactSource.from_folder(spark, data_dir))


def ebitda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly earnings before financial costs and depreciation."""
    return profit.ebitda(SheetFactSource.from_folder(spark, data_dir))


def net_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net income and margin after all costs."""
    return profit.net_margin(SheetFactSource.from_folder(spark, data_dir))


def operating_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly operating costs and their share of net revenue."""
    return profit.operating_costs(SheetFactSource.from_folder(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue, costs, EBITDA and margins by month, by year and overall."""
    return profit.executive_summary(SheetFactSource.from_folder(spark, data_dir))


def unit_income_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly income statement for each business unit."""
    return profit.unit_income_statement(SheetFactSource.from_folder(spark, data_dir))


def client_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit per client after allocating each month's costs."""
    return profit.client_profitability(SheetFactSource.from_folder(spark, data_dir))


def expense_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate costs by category, expense type and cost center, with subtotals."""
    return costs.expense_breakdown(SheetFactSource.from_folder(spark, data_dir))


def costs_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly costs per business unit, mapped through the cost-center register."""
    return costs.costs_by_unit(SheetFactSource.from_folder(spark, data_dir))


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each cost center's monthly spending."""
    return costs.cost_outliers(SheetFactSource.from_folder(spark, data_dir))


def recurring_cost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect starts, stops and step changes in a center's recurring costs for contract review."""
    return costs.recurring_cost_changes(SheetFactSource.from_folder(spark, data_dir))


def cost_center_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up costs through the cost-center hierarchy."""
    return costs.cost_center_rollup(SheetFactSource.from_folder(spark, data_dir))


def actual_vs_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual revenue and costs with the budget, per month and business unit."""
    return budget.actual_vs_budget(SheetFactSource.from_folder(spark, data_dir))


def budget_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute company-wide monthly actual-to-budget ratios for revenue and costs."""
    return budget.budget_adherence(SheetFactSource.from_folder(spark, data_dir))


def target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each unit's annual margin, growth and average ticket with its targets."""
    return budget.target_attainment(SheetFactSource.from_folder(spark, data_dir))


def receivables_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every invoice."""
    return receivables.receivables_current(SheetFactSource.from_folder(spark, data_dir))


def delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overdue share of the invoiced amount, by due month."""
    return receivables.delinquency(SheetFactSource.from_folder(spark, data_dir))


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's outstanding balance by aging bucket."""
    return receivables.receivables_aging(SheetFactSource.from_folder(spark, data_dir))


def executive_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the top drivers of each month's change in the main indicators."""
    return insights.executive_insights(SheetFactSource.from_folder(spark, data_dir))


def approx_days_late_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of payment delays per due month."""
    return receivables.days_late_quantiles(SheetFactSource.from_folder(spark, data_dir))


def approx_billed_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a client sketch per unit and month, then estimate distinct clients from them alone."""
    versions_df = SheetFactSource.from_folder(spark, data_dir).versions(REVENUE)
    warehouse = create_warehouse(spark)
    with warehouse.transaction() as transaction:
        transaction.replace(
            sketches.SKETCH_TABLE, sketches.build_client_sketches(versions_df)
        )
    return sketches.estimate_billed_clients(
        warehouse.snapshot().table(sketches.SKETCH_TABLE)
    )


def revenue_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each revenue figure, with source file lineage."""
    return hindsight.revenue_versions(SheetFactSource.from_folder(spark, data_dir))


def revenue_restatements(
    spark: SparkSession, data_dir: str, since: date = SECOND_RUN_FROM
) -> DataFrame:
    """Return old and new values of revenue restated by data received on or after ``since``."""
    return hindsight.revenue_restatements(
        SheetFactSource.from_folder(spark, data_dir), since
    )


def revenue_as_of(
    spark: SparkSession, data_dir: str, closings: Closings = QUARTER_STARTS
) -> DataFrame:
    """Compute monthly revenue as known at each closing date (quarter starts by default)."""
    return hindsight.revenue_as_of(
        SheetFactSource.from_folder(spark, data_dir), closings
    )


def delinquency_history(
    spark: SparkSession, data_dir: str, closings: Closings = MONTH_STARTS
) -> DataFrame:
    """Compute point-in-time outstanding and overdue balances at the start of each month."""
    return hindsight.delinquency_history(
        SheetFactSource.from_folder(spark, data_dir), closings
    )


def days_sales_outstanding(
    spark: SparkSession, data_dir: str, closings: Closings = MONTH_STARTS
) -> DataFrame:
    """Compute DSO at the start of each month, based on the trailing quarter's billing."""
    return hindsight.days_sales_outstanding(
        SheetFactSource.from_folder(spark, data_dir), closings
    )


def receivables_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly transitions of outstanding balances between aging buckets or to paid."""
    return roll_rates.receivables_roll_rates(
        SheetFactSource.from_folder(spark, data_dir)
    )


def bad_debt_allowance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of each client's outstanding balance will become over 90 days past due."""
    return roll_rates.bad_debt_allowance(SheetFactSource.from_folder(spark, data_dir))


def collections_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly collections on each client's unpaid invoices for the next six months."""
    return roll_rates.collections_forecast(SheetFactSource.from_folder(spark, data_dir))


def budget_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each unit's full year after each month as YTD actuals plus the remaining budget."""
    return budget.budget_outlook(SheetFactSource.from_folder(spark, data_dir))


def executive_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse, refresh the executive dashboard, and return its monthly KPI cards."""
    sheets = [REVENUE.sheet, COSTS.sheet, BUDGET.sheet, RECEIVABLES.sheet]
    warehouse = load_in_one_run(spark, data_dir, sheets)
    dashboards.refresh_dashboard(warehouse, dashboards.EXECUTIVE)
    return warehouse.snapshot().table(dashboards.INDICATOR_CARDS)


def operational_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse, refresh the operational dashboard, and return its client scorecard."""
    sheets = [REVENUE.sheet, COSTS.sheet, RECEIVABLES.sheet, REGISTER_SHEET]
    warehouse = load_in_one_run(spark, data_dir, sheets)
    dashboards.refresh_dashboard(warehouse, dashboards.OPERATIONAL)
    return warehouse.snapshot().table(dashboards.CLIENT_SCORECARD)
