"""Top drivers of the month-over-month change in the main indicators.

Ranking dimension members by raw change would select the largest contract type every month
simply because of its size. Members are therefore ranked by excess change: their change in the
direction of the company total *beyond* their proportional share of the company's change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    format_number,
    format_string,
    inline,
    lead,
    lit,
    row_number,
    signum,
    struct,
    translate,
    when,
)

from finmart.functions.dates import month_index, month_of
from finmart.functions.measures import to_money_total, safe_divide, total
from finmart.indicators.books import FactSource
from finmart.indicators.costs import aggregate_costs_with_unit
from finmart.model import BUDGET, DATED_FACTS, REVENUE
from finmart.operators.frames import union_by_name, hash_prefixed_window
from finmart.runtime import checkpoint, map_concurrently, small_tasks

_BREAKDOWN_KEYS = ["month", "indicator", "dimension"]


def executive_insights(facts: FactSource, per_month: int = 3) -> DataFrame:
    """Return up to ``per_month`` ranked insights per month and indicator, each with a headline.

    Net revenue is broken down by unit, client and contract type; costs by unit and category; EBITDA
    and revenue above budget by unit; and overdue amounts, in their due month, by client.
    """
    with small_tasks(
        facts.spark, sum(map_concurrently(facts.spark, facts.size, DATED_FACTS))
    ):
        member_changes = checkpoint(
            _compute_monthly_changes(_compute_contributions(facts))
        )
    company_totals = (
        member_changes.groupBy(*_BREAKDOWN_KEYS)
        .agg(
            total("previous_amount").alias("previous_total"),
            total("change").alias("total_change"),
            F.sum(F.abs("previous_amount")).alias("volume"),
            (bool_or("present") & bool_or("was_present")).alias("comparable"),
        )
        .filter(col("comparable") & (col("total_change") != 0))
    )
    weight = coalesce(safe_divide(F.abs("previous_amount"), "volume"), lit(0))
    excess = col("change") - weight * col("total_change")
    score = col("excess_change") * signum("total_change")
    # Spark applies the top-N limit in each map task before this window's shuffle.
    rank_window = Window.partitionBy("month", "indicator").orderBy(
        score.desc(), "dimension", "member"
    )
    return (
        # Safe to broadcast: one row per month and breakdown.
        member_changes.join(broadcast(company_totals), _BREAKDOWN_KEYS)
        .withColumn("excess_change", to_money_total(excess))
        .filter(score > 0)
        .withColumn("insight_rank", row_number().over(rank_window))
        .filter(col("insight_rank") <= per_month)
        .select(
            "month",
            "indicator",
            "insight_rank",
            "previous_total",
            "total_change",
            "dimension",
            "member",
            "previous_amount",
            "change",
            "excess_change",
            safe_divide("change", "total_change").alias("explained_share"),
        )
        .withColumn("headline", _format_headline())
    )


def _compute_contributions(facts: FactSource) -> DataFrame:
    """Compute each member's monthly amount in every breakdown, reading each fact table once."""
    policy = facts.policy
    net = col("net_revenue")
    amount = col("amount")
    lowers_ebitda = policy.cost_class().isin("direct_costs", "operating_expenses")
    revenue = _aggregate_breakdowns(
        facts.current(REVENUE).withColumn("month", month_of("accrual_date")),
        ("net_revenue", "business_unit", net),
        ("net_revenue", "client", net),
        ("net_revenue", "contract_type", net),
        ("ebitda", "business_unit", net),
        ("revenue_above_budget", "business_unit", net),
    )
    costs = _aggregate_breakdowns(
        aggregate_costs_with_unit(facts, "month", "category"),
        ("total_costs", "business_unit", amount),
        ("total_costs", "category", amount),
        ("ebitda", "business_unit", when(lowers_ebitda, -amount)),
    )
    budget_totals = facts.totals(BUDGET, "month", "business_unit", "budget_type")
    budget = _aggregate_breakdowns(
        budget_totals.filter(col("budget_type") == policy.revenue_budget_type),
        ("revenue_above_budget", "business_unit", -col("budget_amount")),
    )
    invoices = _aggregate_breakdowns(
        facts.invoices().withColumn("month", month_of("due_date")),
        ("overdue_amount", "client", when(policy.is_overdue(), amount)),
    )
    return union_by_name([revenue, costs, budget, invoices]).filter(
        col("month").isNotNull()
    )


def _aggregate_breakdowns(
    rows: DataFrame, *breakdowns: tuple[str, str, Column]
) -> DataFrame:
    """Sum each ``(indicator, dimension, amount)`` by month and member in a single aggregation."""
    dimensions = sorted({dimension for _, dimension, _ in breakdowns})
    aggregates = [
        when(
            col("dimension") == dimension,
            struct(lit(indicator).alias("indicator"), total(amount).alias("amount")),
        )
        for indicator, dimension, amount in breakdowns
    ]
    return (
        rows.unpivot(rows.columns, dimensions, "dimension", "member")
        .groupBy("month", "dimension", "member")
        .agg(array(*aggregates).alias("entries"))
        .select("month", "dimension", "member", inline("entries"))
        .filter(col("indicator").isNotNull())
    )


def _compute_monthly_changes(contributions: DataFrame) -> DataFrame:
    """Compute month-over-month change per member, including members that appear or disappear.

    A member has at most two contributions per month, so the ordered window uses little
    memory regardless of the number of members.
    """
    month_idx = col("index")
    member_window = hash_prefixed_window("indicator", "dimension", "member").orderBy(
        month_idx
    )
    windowed = contributions.withColumn("index", month_index("month")).withColumns(
        {
            "now": F.sum("amount").over(member_window.rangeBetween(0, 0)),
            "before": F.sum("amount").over(member_window.rangeBetween(-1, -1)),
            "gap": lead(month_idx).over(member_window) - month_idx,
        }
    )
    next_month_row = struct(
        add_months("month", 1).alias("month"),
        lit(None).alias("now"),
        col("now").alias("before"),
    )
    current_row = struct("month", "now", "before")
    has_next_month = col("gap") == 1
    output_rows = when(has_next_month, array(current_row)).otherwise(
        array(current_row, next_month_row)
    )
    return (
        windowed.filter(~col("gap").eqNullSafe(0))
        .select("indicator", "dimension", "member", inline(output_rows))
        .select(
            *_BREAKDOWN_KEYS,
            "member",
            to_money_total("before").alias("previous_amount"),
            to_money_total(to_money_total("now") - to_money_total("before")).alias(
                "change"
            ),
            col("now").isNotNull().alias("present"),
            col("before").isNotNull().alias("was_present"),
        )
    )


def _format_headline() -> Column:
    return format_string(
        "%s %s by %s; %s '%s' moved by %s, %s%% of that change",
        translate("indicator", "_", " "),
        when(col("total_change") > 0, "rose").otherwise("fell"),
        format_number(F.abs("total_change"), 2),
        translate("dimension", "_", " "),
        "member",
        format_number("change", 2),
        format_number(col("explained_share") * 100, 0),
    )
