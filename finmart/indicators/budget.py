"""Reports comparing actuals with budgets and targets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, month, sequence

from finmart.functions.measures import growth_rate, to_money_total, safe_divide, total
from finmart.indicators.books import FactSource
from finmart.indicators.costs import aggregate_costs_with_unit
from finmart.indicators.revenue import billing
from finmart.model import BUDGET, COSTS, REVENUE, TARGETS
from finmart.operators.frames import union_by_name

_UNIT_MONTH_KEYS = ("month", "business_unit")


def actual_vs_budget(source: FactSource) -> DataFrame:
    """Compare each unit's monthly net revenue and costs with its budget."""
    actuals = {
        source.policy.revenue_budget_type: _get_revenue_actuals(
            source, *_UNIT_MONTH_KEYS
        ),
        source.policy.cost_budget_type: aggregate_costs_with_unit(source, "month"),
    }
    variance = col("actual_amount") - col("budget_amount")
    return _compare_to_budget(source, actuals, *_UNIT_MONTH_KEYS).select(
        *_UNIT_MONTH_KEYS,
        "budget_type",
        "actual_amount",
        "budget_amount",
        to_money_total(variance).alias("variance_amount"),
        safe_divide(variance, "budget_amount").alias("variance_ratio"),
    )


def budget_adherence(source: FactSource) -> DataFrame:
    """Return the company-wide monthly actual-to-budget ratio for net revenue and costs."""
    actuals = {
        source.policy.revenue_budget_type: _get_revenue_actuals(source, "month"),
        source.policy.cost_budget_type: source.totals(COSTS, "month"),
    }
    adherence = safe_divide("actual_amount", "budget_amount").alias("adherence")
    return _compare_to_budget(source, actuals, "month").select(
        "month", "budget_type", "actual_amount", "budget_amount", adherence
    )


def budget_overruns(source: FactSource) -> DataFrame:
    """Return each unit's over-budget months, among those with both costs and a cost budget."""
    actuals = {
        source.policy.cost_budget_type: aggregate_costs_with_unit(source, "month")
    }
    overrun = col("actual_amount") - col("budget_amount")
    return (
        _compare_to_budget(source, actuals, *_UNIT_MONTH_KEYS)
        .filter(col("has_both") & (overrun > 0))
        .select(
            *_UNIT_MONTH_KEYS,
            col("actual_amount").alias("total_costs"),
            "budget_amount",
            to_money_total(overrun).alias("overrun"),
        )
    )


def budget_outlook(source: FactSource) -> DataFrame:
    """Return each unit's full-year outlook per monthly close: YTD actuals plus remaining budget."""
    monthly_df = actual_vs_budget(source).withColumn(
        "closed_months", explode(sequence(lit(1), lit(12)))
    )
    is_closed = month("month") <= col("closed_months")
    ytd_actual = total("actual_amount", is_closed)
    remaining_budget = total("budget_amount", ~is_closed)
    outlook = to_money_total(ytd_actual + remaining_budget)
    year_budget = total("budget_amount")
    year = F.year("month").alias("year_no")
    return monthly_df.groupBy(
        "business_unit", "budget_type", year, "closed_months"
    ).agg(
        ytd_actual.alias("actual_to_date"),
        remaining_budget.alias("remaining_budget"),
        outlook.alias("outlook_amount"),
        year_budget.alias("year_budget"),
        to_money_total(outlook - year_budget).alias("variance_amount"),
        safe_divide(outlook - year_budget, year_budget).alias("variance_ratio"),
    )


def target_attainment(source: FactSource) -> DataFrame:
    """Return each unit's yearly margin, growth and average ticket, with variances from target."""
    keys = ["business_unit", "year_no"]
    costs_df = (
        aggregate_costs_with_unit(source, "year_no")
        .groupBy(*keys)
        .agg(total("amount").alias("costs"))
    )
    prior_year_window = (
        Window.partitionBy("business_unit").orderBy("year_no").rangeBetween(-1, -1)
    )
    yearly_df = (
        billing(source, *keys)
        .join(costs_df, keys, "left")
        .select(
            *keys,
            safe_divide(
                col("net_revenue") - to_money_total("costs"), "net_revenue"
            ).alias("net_margin"),
            growth_rate(
                "net_revenue", F.max("net_revenue").over(prior_year_window)
            ).alias("growth"),
            "average_ticket",
        )
    )
    return yearly_df.join(source.current(TARGETS), "business_unit").select(
        *yearly_df.columns,
        (col("net_margin") - col("margin_target")).alias("margin_gap"),
        (col("growth") - col("growth_target")).alias("growth_gap"),
        (col("average_ticket") - col("avg_ticket_target")).alias("ticket_gap"),
    )


def _get_revenue_actuals(source: FactSource, *group_cols: str) -> DataFrame:
    return source.totals(REVENUE, *group_cols).withColumnRenamed(
        "net_revenue", "amount"
    )


def _compare_to_budget(
    source: FactSource, actuals: Mapping[str, DataFrame], *group_cols: str
) -> DataFrame:
    """Compare the actual ``amount`` with the budget, only for the budget types in ``actuals``."""
    budget_df = source.totals(BUDGET, *group_cols, "budget_type").filter(
        col("budget_type").isin(*actuals)
    )
    actual_dfs = [
        df.withColumn("budget_type", lit(name)) for name, df in actuals.items()
    ]
    return (
        union_by_name([budget_df, *actual_dfs])
        .groupBy(*group_cols, "budget_type")
        .agg(
            total("amount").alias("actual_amount"),
            total("budget_amount").alias("budget_amount"),
            ((count("amount") > 0) & (count("budget_amount") > 0)).alias("has_both"),
        )
    )
