"""Revenue indicators: totals, growth, trends and breakdowns by business unit and client."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    lag,
    lead,
    lit,
    posexplode,
    regr_slope,
    sequence,
    when,
    year,
)

from finmart.functions.dates import month_from_index, month_index
from finmart.functions.measures import growth_rate, to_money_total, safe_divide, total
from finmart.indicators.books import FactSource
from finmart.model import REVENUE
from finmart.operators.ranking import RankingSpec, rank_all
from finmart.runtime import checkpoint


def lag_by_months(column: str, months: int) -> Column:
    """Return ``column`` lagged by ``months`` calendar months, or null if that month is missing.

    Expects one row per ``month``. The unpartitioned window is safe only because such input is small.
    """
    return F.max(column).over(
        Window.orderBy(month_index("month")).rangeBetween(-months, -months)
    )


def gross_revenue(facts: FactSource) -> DataFrame:
    """Return gross revenue and the fact row count per month."""
    return facts.totals(REVENUE, "month").select("month", "gross_revenue", "fact_rows")


def net_revenue(facts: FactSource) -> DataFrame:
    """Return monthly net revenue as reported, taxes, and taxes as a share of gross revenue."""
    tax_rate = safe_divide("taxes", "gross_revenue").alias("tax_rate")
    return facts.totals(REVENUE, "month").select(
        "month", "net_revenue", "taxes", tax_rate
    )


def revenue_mom(facts: FactSource) -> DataFrame:
    """Return month-over-month net revenue growth, comparing only consecutive calendar months."""
    return _compute_revenue_growth(facts, 1, "previous_net")


def revenue_yoy(facts: FactSource) -> DataFrame:
    """Return year-over-year net revenue growth for each month."""
    return _compute_revenue_growth(facts, 12, "prior_year_net")


def _compute_revenue_growth(
    facts: FactSource, months: int, prior_col: str
) -> DataFrame:
    return (
        facts.totals(REVENUE, "month")
        .select(
            "month",
            "net_revenue",
            lag_by_months("net_revenue", months).alias(prior_col),
        )
        .withColumn("growth", growth_rate("net_revenue", prior_col))
    )


def billing(facts: FactSource, *group_cols: str) -> DataFrame:
    """Return revenue, exact billed client count and gross revenue per client by ``group_cols``."""
    return (
        facts.totals(REVENUE, *group_cols, "client")
        .groupBy(*group_cols)
        .agg(
            total("gross_revenue").alias("gross_revenue"),
            total("net_revenue").alias("net_revenue"),
            count("*").alias("billed_clients"),
        )
        .withColumn("average_ticket", safe_divide("gross_revenue", "billed_clients"))
    )


def average_ticket(facts: FactSource) -> DataFrame:
    """Return monthly gross revenue per billed client, as source sheets have no invoice numbers."""
    return billing(facts, "month").drop("net_revenue")


def revenue_by_unit(facts: FactSource) -> DataFrame:
    """Return each business unit's monthly revenue and its share of the month's net revenue."""
    columns = ["month", "business_unit", "gross_revenue", "net_revenue"]
    unit_totals = checkpoint(
        facts.totals(REVENUE, "month", "business_unit").select(*columns)
    )
    # Broadcast the small monthly totals; a window would shuffle all units of a month to one task.
    monthly_totals = unit_totals.groupBy("month").agg(
        F.sum("net_revenue").alias("month_net")
    )
    return unit_totals.join(broadcast(monthly_totals), "month").select(
        *columns, safe_divide("net_revenue", "month_net").alias("net_share")
    )


def revenue_trend(facts: FactSource, months: int = 3) -> DataFrame:
    """Return each unit's monthly net revenue, moving average and least-squares monthly slope."""
    unit_window = Window.partitionBy("business_unit")
    month_idx = month_index("month")
    rolling_window = unit_window.orderBy(month_idx).rangeBetween(1 - months, 0)
    return facts.totals(REVENUE, "business_unit", "month").select(
        "business_unit",
        "month",
        "net_revenue",
        safe_divide(
            F.sum("net_revenue").over(rolling_window), count("*").over(rolling_window)
        ).alias("moving_average"),
        regr_slope("net_revenue", month_idx).over(unit_window).alias("slope"),
    )


def ytd_vs_prior_year(facts: FactSource) -> DataFrame:
    """Compare year-to-date net revenue with the prior-year period, zero-filling missing months."""
    month_idx = month_index("month")
    fill_end_idx = coalesce(
        lead(month_idx).over(Window.orderBy("month")) - 1, month_idx
    )
    gap_filled = (
        facts.totals(REVENUE, "month")
        .withColumn("covered", sequence(month_idx, fill_end_idx))
        .select("net_revenue", posexplode("covered").alias("gap", "index"))
        .select(
            month_from_index(col("index")).alias("month"),
            to_money_total(when(col("gap") == 0, col("net_revenue"))).alias(
                "net_revenue"
            ),
        )
    )
    ytd_window = Window.partitionBy(year("month")).orderBy("month")
    return (
        gap_filled.withColumn(
            "ytd_net", to_money_total(F.sum("net_revenue").over(ytd_window))
        )
        .withColumn("prior_ytd_net", to_money_total(lag_by_months("ytd_net", 12)))
        .withColumn("growth", growth_rate("ytd_net", "prior_ytd_net"))
    )


def client_concentration(facts: FactSource) -> DataFrame:
    """Rank all clients with positive net revenue and compute their cumulative revenue share."""
    totals = facts.totals(REVENUE, "client").filter(col("net_revenue") > 0)
    clients = checkpoint(totals.select("client", "net_revenue"))
    ranking = RankingSpec(
        order=[desc("net_revenue"), asc("client")],
        rank="revenue_rank",
        running_sums={"running_net": "net_revenue"},
    )
    grand_total = clients.agg(F.sum("net_revenue")).scalar()
    return rank_all(clients, ranking).select(
        "client",
        "net_revenue",
        "revenue_rank",
        safe_divide("net_revenue", grand_total).alias("net_share"),
        safe_divide("running_net", grand_total).alias("cumulative_share"),
    )


def revenue_bridge(facts: FactSource) -> DataFrame:
    """Break down monthly net revenue change by new, returning, continuing and churned clients.

    ``net_revenue = previous_net + new_net + returning_net + continuing_change - lost_net``.
    """
    client_window = Window.partitionBy("client").orderBy("month")
    net = col("net_revenue")
    month_idx = month_index("month")
    activity = facts.totals(REVENUE, "client", "month").select(
        "month",
        "net_revenue",
        (net - lag(net).over(client_window)).alias("change"),
        (month_idx - lag(month_idx).over(client_window)).alias("months_since"),
        (lead(month_idx).over(client_window) - month_idx).alias("months_until"),
    )
    # Explode each client-month into two rows: its own month and the next month's opening amount.
    is_current = col("ahead") == 0
    months_since = col("months_since")
    return (
        activity.withColumn("ahead", explode(lit([0, 1])))
        .groupBy(add_months("month", "ahead").alias("month"))
        .agg(
            total(net, ~is_current).alias("previous_net"),
            total(net, is_current & months_since.isNull()).alias("new_net"),
            total(net, is_current & (months_since > 1)).alias("returning_net"),
            total("change", is_current & (months_since == 1)).alias(
                "continuing_change"
            ),
            total(net, ~is_current & ~col("months_until").eqNullSafe(1)).alias(
                "lost_net"
            ),
            total(net, is_current).alias("net_revenue"),
        )
    )


def client_retention(facts: FactSource) -> DataFrame:
    """Return monthly client and net revenue retention for cohorts defined by first billed month.
    Months in which no client in a cohort was billed have no row.
    """
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    return (
        facts.totals(REVENUE, "client", "month")
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("client")))
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("clients"), total("net_revenue").alias("net_revenue"))
        .select(
            "*",
            safe_divide("clients", first("clients").over(cohort_window)).alias(
                "client_retention"
            ),
            safe_divide("net_revenue", first("net_revenue").over(cohort_window)).alias(
                "revenue_retention"
            ),
        )
    )
