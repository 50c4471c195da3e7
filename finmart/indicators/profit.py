"""Profit and margin indicators that combine revenue and costs.

Each fact table is aggregated to a common grain and the results are unioned. This avoids join
fan-out and keeps periods that have only revenue or only costs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, get, lit, month, year

from finmart.functions.measures import to_money_total, safe_divide, total
from finmart.indicators.books import FactSource
from finmart.indicators.costs import aggregate_costs_with_unit
from finmart.indicators.policy import COST_CLASSES, UNALLOCATED
from finmart.model import COSTS, REVENUE
from finmart.operators.frames import union_by_name, aggregate_with_subtotals
from finmart.runtime import checkpoint


def monthly_results(facts: FactSource) -> DataFrame:
    """Return the company's income statement and margins for each month with revenue or costs."""
    return _with_profit_metrics(
        _company_totals(facts)
        .groupBy("month")
        .agg(*_income_statement_aggregates(facts))
    )


def gross_margin(facts: FactSource) -> DataFrame:
    """Return monthly gross margin: net revenue less direct costs, as a share of net revenue."""
    return monthly_results(facts).select(
        "month", "net_revenue", "direct_costs", "gross_margin"
    )


def ebitda(facts: FactSource) -> DataFrame:
    """Return monthly earnings before financial costs and depreciation."""
    return monthly_results(facts).select(
        "month",
        "net_revenue",
        "direct_costs",
        "operating_expenses",
        "ebitda",
        "ebitda_margin",
    )


def net_margin(facts: FactSource) -> DataFrame:
    """Return monthly profit after all costs and its share of net revenue."""
    return monthly_results(facts).select(
        "month", "net_revenue", "total_costs", "net_result", "net_margin"
    )


def operating_costs(facts: FactSource) -> DataFrame:
    """Return monthly direct costs plus operating expenses, and their share of net revenue."""
    share = safe_divide("operating_costs", "net_revenue").alias("cost_share")
    return monthly_results(facts).select(
        "month", "operating_costs", "net_revenue", share
    )


def executive_summary(facts: FactSource) -> DataFrame:
    """Return revenue, costs, EBITDA and margins by month, by year and overall."""
    totals = _company_totals(facts).withColumns(
        {"year_no": year("month"), "month_no": month("month")}
    )
    rollup = aggregate_with_subtotals(
        totals, ["year_no", "month_no"], _income_statement_aggregates(facts)
    )
    return _with_profit_metrics(rollup).select(
        get(lit(["total", "year", "month"]), "detail_level").alias("period_level"),
        "year_no",
        "month_no",
        "gross_revenue",
        "net_revenue",
        "total_costs",
        "ebitda",
        "gross_margin",
        "net_margin",
    )


def unit_results(facts: FactSource) -> DataFrame:
    """Return :func:`monthly_results` broken down by business unit."""
    totals = [
        facts.totals(REVENUE, "month", "business_unit"),
        aggregate_costs_with_unit(facts, "month", "category"),
    ]
    income_statement = (
        union_by_name(totals)
        .groupBy("month", "business_unit")
        .agg(*_income_statement_aggregates(facts))
    )
    return _with_profit_metrics(income_statement)


def unit_income_statement(facts: FactSource) -> DataFrame:
    """Return each business unit's monthly income statement, from net revenue to net result."""
    return unit_results(facts).select(
        "month",
        "business_unit",
        "net_revenue",
        *COST_CLASSES,
        "net_result",
        "net_margin",
    )


def client_results(facts: FactSource) -> DataFrame:
    """Return :func:`client_profitability` with each client's ``last_billed`` date."""
    revenue = facts.totals(REVENUE, "month", "client")
    costs = facts.totals(COSTS, "month").withColumn("client", lit(UNALLOCATED))
    combined = checkpoint(
        union_by_name(
            [
                revenue.select("month", "client", "net_revenue", "last_day"),
                costs.select("month", "client", "amount"),
            ]
        )
    )
    allocation_rates = combined.groupBy("month").agg(
        safe_divide(total("amount"), total("net_revenue")).alias("rate")
    )
    allocated_cost = coalesce(col("net_revenue") * col("rate"), "amount", lit(0.0))
    return (
        # Safe to broadcast: one row per month.
        combined.join(broadcast(allocation_rates), "month")
        .filter((col("client") != UNALLOCATED) | col("rate").isNull())
        .groupBy("client")
        .agg(
            total("net_revenue").alias("net_revenue"),
            F.sum(allocated_cost).alias("allocated_costs"),
            (total("net_revenue") - F.sum(allocated_cost)).alias("profit"),
            F.max("last_day").alias("last_billed"),
        )
    )


def client_profitability(facts: FactSource) -> DataFrame:
    """Return profit per client, allocating each month's costs pro rata by net revenue.

    Costs have no client key. In months without net revenue they go to the client ``UNALLOCATED``.
    """
    return client_results(facts).drop("last_billed")


def _company_totals(facts: FactSource) -> DataFrame:
    return union_by_name(
        [facts.totals(REVENUE, "month"), facts.totals(COSTS, "month", "category")]
    )


def _income_statement_aggregates(facts: FactSource) -> list[Column]:
    cost_class = facts.policy.cost_class()
    return [
        total("gross_revenue").alias("gross_revenue"),
        total("net_revenue").alias("net_revenue"),
        *[total("amount", cost_class == name).alias(name) for name in COST_CLASSES],
    ]


def _with_profit_metrics(income_statement: DataFrame) -> DataFrame:
    """Add profit and margin columns derived from each row's totals; margins are never averaged."""
    net = col("net_revenue")
    operating_total = col("direct_costs") + col("operating_expenses")
    total_costs = operating_total + col("depreciation") + col("financial_costs")
    return income_statement.withColumns(
        {
            "operating_costs": to_money_total(operating_total),
            "total_costs": to_money_total(total_costs),
            "ebitda": to_money_total(net - operating_total),
            "net_result": to_money_total(net - total_costs),
            "gross_margin": safe_divide(net - col("direct_costs"), net),
            "ebitda_margin": safe_divide(net - operating_total, net),
            "net_margin": safe_divide(net - total_costs, net),
        }
    )
