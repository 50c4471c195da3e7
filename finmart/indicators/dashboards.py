"""Materialized tables for the executive and operational dashboards.

A refresh reads one warehouse snapshot and replaces all of a dashboard's tables in a single
commit, so its panels are always consistent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from finmart.functions.measures import growth_rate, safe_divide, total
from finmart.indicators import budget, costs, profit, receivables, revenue
from finmart.indicators.books import FactSource, AggregatedFactSource
from finmart.indicators.policy import UNALLOCATED, Policy
from finmart.model import BUDGET
from finmart.operators.frames import union_by_name
from finmart.runtime import map_concurrently
from finmart.warehouse.store import Warehouse

Dashboard = Mapping[str, Callable[[FactSource], DataFrame]]

INDICATOR_CARDS = "executive_indicator_cards"
CLIENT_SCORECARD = "operational_client_scorecard"


def indicator_cards(facts: FactSource) -> DataFrame:
    """Return the headline indicators for each month with revenue or costs."""
    revenue_budget = facts.totals(BUDGET, "month", "budget_type").filter(
        col("budget_type") == facts.policy.revenue_budget_type
    )
    delinquency = receivables.delinquency(facts).withColumnRenamed("due_month", "month")
    cards = profit.monthly_results(facts)
    for metric_df, column in (
        (revenue.average_ticket(facts), "average_ticket"),
        (revenue_budget, "budget_amount"),
        (delinquency, "delinquency_rate"),
    ):
        cards = cards.join(metric_df.select("month", column), "month", "left")

    def compute_growth(months: int) -> Column:
        was_billed = col("average_ticket").isNotNull()
        prior_revenue = revenue.lag_by_months("net_revenue", months)
        return when(was_billed, growth_rate("net_revenue", prior_revenue))

    return cards.select(
        "month",
        "net_revenue",
        compute_growth(1).alias("mom_growth"),
        compute_growth(12).alias("yoy_growth"),
        "ebitda",
        "net_margin",
        "average_ticket",
        safe_divide("net_revenue", "budget_amount").alias("revenue_adherence"),
        "delinquency_rate",
    )


def client_scorecard(facts: FactSource) -> DataFrame:
    """Return revenue, profit and open balances for each client with revenue or invoices."""
    amount = col("amount")
    results = profit.client_results(facts).filter(col("client") != UNALLOCATED)
    invoices = facts.invoices().select(
        "client",
        when(facts.policy.is_unpaid(), amount).alias("unpaid"),
        when(facts.policy.is_overdue(), amount).alias("overdue"),
    )
    return (
        union_by_name([results, invoices])
        .groupBy("client")
        .agg(
            total("net_revenue").alias("net_revenue"),
            F.max("last_billed").alias("last_billed"),
            coalesce(F.sum("profit"), lit(0.0)).alias("profit"),
            total("unpaid").alias("unpaid_amount"),
            total("overdue").alias("overdue_amount"),
        )
    )


EXECUTIVE: Dashboard = {
    INDICATOR_CARDS: indicator_cards,
    "executive_revenue_trend": revenue.revenue_trend,
    "executive_budget_adherence": budget.budget_adherence,
    "executive_summary": profit.executive_summary,
}
OPERATIONAL: Dashboard = {
    CLIENT_SCORECARD: client_scorecard,
    "operational_expense_breakdown": costs.expense_breakdown,
    "operational_costs_by_unit": costs.costs_by_unit,
    "operational_delinquency": receivables.delinquency,
    "operational_ytd_vs_prior_year": revenue.ytd_vs_prior_year,
    "operational_cost_outliers": costs.cost_outliers,
}


def refresh_dashboard(
    warehouse: Warehouse, dashboard: Dashboard, policy: Policy = Policy()
) -> None:
    """Recompute and overwrite a dashboard's tables from the latest warehouse snapshot."""
    with warehouse.transaction() as transaction:
        facts = AggregatedFactSource(transaction.base, policy)

        def write_table(table: str) -> None:
            transaction.replace(table, dashboard[table](facts))

        map_concurrently(warehouse.spark, write_table, dashboard)
