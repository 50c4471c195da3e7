"""Point-in-time indicators and restatements. These require each row's full version history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    datediff,
    explode,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from finmart.functions.dates import month_of
from finmart.functions.measures import to_money_total, safe_divide, total
from finmart.indicators.books import FactSource
from finmart.model import INVOICE_KEY, RECEIVABLES, REVENUE
from finmart.operators.grain import latest_first_order, received_before, recency_key
from finmart.operators.history import Closings, totals_as_of
from finmart.operators.ranking import RankingSpec, rank_groups
from finmart.runtime import checkpoint_to_parquet


def revenue_versions(facts: FactSource) -> DataFrame:
    """Return every version of each revenue record with its source file, ranked latest first."""
    versions = checkpoint_to_parquet(
        facts.versions(REVENUE).drop("gross_revenue", "taxes")
    )
    ranking = RankingSpec(
        order=latest_first_order(versions),
        rank="recency_rank",
        preceding={"replaced_at": "received_at"},
        following={"previous_net": "net_revenue"},
    )
    ranked = rank_groups(versions, REVENUE.grain, ranking)
    return ranked.select(
        "row_id",
        "source_file",
        *REVENUE.grain,
        "net_revenue",
        col("recency_rank").cast("int"),
        "previous_net",
        "replaced_at",
    )


def revenue_restatements(facts: FactSource, since: date) -> DataFrame:
    """Return revenue records whose amounts were restated by rows received on or after ``since``."""
    versions = facts.versions(REVENUE)
    measures = struct(
        col("gross_revenue").alias("gross"), "taxes", col("net_revenue").alias("net")
    )
    before_cutoff = received_before(since)
    recency = recency_key(versions)
    comparison = versions.groupBy(*REVENUE.grain).agg(
        max_by(measures, when(before_cutoff, recency)).alias("old"),
        max_by(measures, when(~before_cutoff, recency)).alias("new"),
    )
    # Null fields compare equal inside structs, while a null struct makes the comparison null.
    return comparison.filter(col("old") != col("new")).select(
        *REVENUE.grain,
        *[
            col(f"{version}.{measure}").alias(f"{version}_{measure}")
            for version in ("old", "new")
            for measure in ("gross", "taxes", "net")
        ],
        to_money_total(to_money_total("new.net") - to_money_total("old.net")).alias(
            "net_change"
        ),
    )


def revenue_as_of(facts: FactSource, closings: Closings) -> DataFrame:
    """Return monthly revenue as of each closing, before later corrections and late-arriving rows."""
    versions = facts.versions(REVENUE).withColumn("month", month_of("accrual_date"))
    measures = {name: col(name) for name in ("gross_revenue", "net_revenue")}
    snapshots = totals_as_of(
        versions,
        REVENUE.grain,
        closings,
        {"fact_rows": lit(1), **measures},
        by=["month"],
    )
    return snapshots.select(
        "as_of",
        "month",
        "fact_rows",
        *[to_money_total(name).alias(name) for name in measures],
    )


def delinquency_history(facts: FactSource, closings: Closings) -> DataFrame:
    """Return unpaid and overdue balances as of each closing."""
    is_unpaid = facts.policy.is_unpaid()
    amount = col("amount")
    measures = {
        "unpaid_invoices": is_unpaid.cast("int"),
        "unpaid_amount": when(is_unpaid, amount),
        "overdue_amount": when(facts.policy.is_overdue(), amount),
    }
    snapshots = totals_as_of(
        facts.versions(RECEIVABLES), INVOICE_KEY, closings, measures
    )
    return (
        closings.days(facts.spark)
        .join(snapshots, "as_of", "left")
        .select(
            "as_of",
            coalesce("unpaid_invoices", lit(0)).alias("unpaid_invoices"),
            to_money_total("unpaid_amount").alias("unpaid_amount"),
            to_money_total("overdue_amount").alias("overdue_amount"),
            safe_divide("overdue_amount", "unpaid_amount").alias("overdue_share"),
        )
    )


def days_sales_outstanding(
    facts: FactSource, closings: Closings, months: int = 3
) -> DataFrame:
    """Return DSO at each closing, based on gross revenue over the trailing ``months`` months."""
    month_offset = explode(sequence(lit(1), lit(months)))
    trailing_revenue = (
        facts.totals(REVENUE, "month")
        .withColumn("ahead", month_offset)
        .groupBy(add_months("month", "ahead").alias("as_of"))
        .agg(total("gross_revenue").alias("recent_gross"))
    )
    period_days = datediff("as_of", add_months("as_of", -months))
    return (
        delinquency_history(facts, closings)
        .join(trailing_revenue, "as_of", "left")
        .select(
            "as_of",
            "unpaid_amount",
            to_money_total("recent_gross").alias("recent_gross"),
            (safe_divide("unpaid_amount", "recent_gross") * period_days).alias(
                "days_outstanding"
            ),
        )
    )
