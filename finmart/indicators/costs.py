"""Cost indicators: expense breakdowns, business unit attribution and anomaly detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from finmart.functions.dates import month_from_index, month_index
from finmart.functions.measures import to_money_total, safe_divide, total
from finmart.indicators.books import FactSource
from finmart.indicators.policy import UNALLOCATED
from finmart.model import COSTS
from finmart.operators.frames import union_by_name, aggregate_with_subtotals
from finmart.operators.graph import compute_subtree_totals
from finmart.runtime import checkpoint


def aggregate_costs_with_unit(facts: FactSource, *group_cols: str) -> DataFrame:
    """Sum costs by cost center and ``group_cols``, adding ``business_unit`` from the register.

    Costs are aggregated before the join, so a hot cost center key does not skew it.
    """
    return with_business_unit(facts.totals(COSTS, "cost_center", *group_cols), facts)


def with_business_unit(costs: DataFrame, facts: FactSource) -> DataFrame:
    """Add the ``business_unit`` of each ``cost_center``, defaulting to ``UNALLOCATED``."""
    unit_lookup = facts.register().select("cost_center", "business_unit")
    return costs.join(unit_lookup, "cost_center", "left").fillna(
        {"business_unit": UNALLOCATED}
    )


def costs_by_unit(facts: FactSource) -> DataFrame:
    """Return total costs and the cost center count per month and business unit."""
    return (
        aggregate_costs_with_unit(facts, "month")
        .groupBy("month", "business_unit")
        .agg(total("amount").alias("total_costs"), count("*").alias("cost_centers"))
    )


def expense_breakdown(facts: FactSource) -> DataFrame:
    """Return all-time costs by category, expense type and cost center, with subtotals."""
    dimensions = ["category", "expense_type", "cost_center"]
    aggregates = [
        total("amount").alias("amount"),
        coalesce(F.sum("fact_rows"), lit(0)).alias("fact_rows"),
    ]
    rollup = checkpoint(
        aggregate_with_subtotals(
            facts.totals(COSTS, *dimensions), dimensions, aggregates
        )
    )
    grand_total = rollup.filter(col("detail_level") == 0).select("amount").scalar()
    share = safe_divide("amount", grand_total).alias("total_share")
    return rollup.select("detail_level", *dimensions, "amount", "fact_rows", share)


def cost_outliers(facts: FactSource) -> DataFrame:
    """Return monthly totals more than 1.5 IQR below their cost center's Q1 or above its Q3."""
    # A cost center has one total per calendar month, so the collected array is bounded.
    centers = (
        facts.totals(COSTS, "cost_center", "month")
        .groupBy("cost_center")
        .agg(sort_array(collect_list(struct("amount", "month"))).alias("months"))
    )
    monthly_costs = centers.select(
        "cost_center",
        _quartile_times_four(col("months.amount"), 1).alias("low"),
        _quartile_times_four(col("months.amount"), 3).alias("high"),
        "months",
    ).select("cost_center", "low", "high", inline("months"))
    # Scaling by 8 makes both bounds whole cents, so comparisons at the boundary are exact.
    q1_x4 = col("low")
    q3_x4 = col("high")
    amount_x8 = col("amount") * 8
    margin_x8 = (q3_x4 - q1_x4) * 3
    direction = when(amount_x8 < q1_x4 * 2 - margin_x8, "low").when(
        amount_x8 > q3_x4 * 2 + margin_x8, "high"
    )
    return monthly_costs.select(
        "cost_center",
        "month",
        "amount",
        (q1_x4.cast("double") / 4).alias("q1"),
        (q3_x4.cast("double") / 4).alias("q3"),
        direction.alias("direction"),
    ).filter(col("direction").isNotNull())


def _quartile_times_four(sorted_values: Column, quartile: int) -> Column:
    """Return a linearly interpolated quartile, scaled by four to avoid division."""
    position_x4 = (size(sorted_values) - 1) * quartile
    lower, upper = (
        get(sorted_values, shiftright(pos, 2)) for pos in (position_x4, position_x4 + 3)
    )
    return lower * 4 + (upper - lower) * (position_x4 % 4).cast("byte")


def recurring_cost_changes(
    facts: FactSource, months: int = 3, step_percent: int = 20
) -> DataFrame:
    """Detect change points in each cost center's recurring costs, with totals before and after.

    Costs are recurring if booked in ``months`` consecutive months. A change is ``started`` or
    ``stopped`` if the equally long window on the other side has no costs. It is ``stepped_up`` or
    ``stepped_down`` if all monthly totals are positive and one window's minimum exceeds the
    other's maximum by more than ``step_percent``, so a one-month spike does not count. Months
    before the first cost, and from the latest ``received_at`` month onward (the last cost month
    if ``received_at`` is always null), are treated as unknown rather than empty.
    """
    totals = checkpoint(
        facts.current(COSTS)
        .groupBy("cost_center", month_index(COSTS.dated_by.name).alias("booked"))
        .agg(
            total("amount").alias("amount"),
            F.max(month_index("received_at")).alias("arrived"),
        )
    )
    booked_month = col("booked")
    change_month = col("turn")
    first_month = totals.agg(F.min(booked_month)).scalar()
    open_month = totals.agg(coalesce(F.max("arrived"), F.max(booked_month))).scalar()

    def summarize_window(name: str, in_window: Column) -> Column:
        amount = when(in_window, col("amount"))
        return struct(
            count(amount).alias("months"),
            F.min(amount).alias("low"),
            F.max(amount).alias("high"),
            total(amount).alias("amount"),
        ).alias(name)

    def exceeds_by_threshold(upper: Column, lower: Column) -> Column:
        is_recurring = (
            (upper["months"] == months)
            & (lower["months"] == months)
            & (lower["low"] > 0)
        )
        return is_recurring & (
            upper["low"] * 100 > lower["high"] * (100 + step_percent)
        )

    before, after = col("before"), col("after")
    change_type = (
        when((before["months"] == 0) & (after["months"] == months), "started")
        .when((before["months"] == months) & (after["months"] == 0), "stopped")
        .when(exceeds_by_threshold(after, before), "stepped_up")
        .when(exceeds_by_threshold(before, after), "stepped_down")
    )
    return (
        totals.withColumn(
            "turn", explode(sequence(booked_month - months + 1, booked_month + months))
        )
        .filter(change_month.between(first_month + months, open_month - months))
        .groupBy("cost_center", "turn")
        .agg(
            summarize_window("before", booked_month < change_month),
            summarize_window("after", booked_month >= change_month),
        )
        .select(
            "cost_center",
            month_from_index(change_month).alias("month"),
            change_type.alias("change"),
            before["amount"].alias("amount_before"),
            after["amount"].alias("amount_after"),
        )
        .dropna(subset="change")
    )


def build_cost_center_nodes(facts: FactSource) -> DataFrame:
    """Build one ``node`` per cost center in costs or the register, with own costs and attributes."""
    register = facts.register().withColumn("registered", lit(True))
    node_sources = [
        register,
        register.select(col("parent").alias("cost_center")).dropna(),
        facts.totals(COSTS, "cost_center"),
    ]
    return (
        union_by_name(node_sources)
        .groupBy(col("cost_center").alias("node"))
        .agg(
            F.max("parent").alias("parent"),
            F.max("business_unit").alias("business_unit"),
            (count("registered") > 0).alias("registered"),
            total("amount").alias("amount"),
        )
    )


def cost_center_rollup(facts: FactSource) -> DataFrame:
    """Return each cost center's own costs and its total including all descendants."""
    centers = build_cost_center_nodes(facts).withColumn("centers", lit(1).cast("long"))
    return compute_subtree_totals(centers, ["amount", "centers"]).select(
        col("node").alias("cost_center"),
        col("own.amount").alias("own_amount"),
        col("centers").alias("center_count"),
        to_money_total("amount").alias("total_amount"),
    )
