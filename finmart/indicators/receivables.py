"""Receivables indicators: balances, delinquency and aging. None depend on the current date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    percentile_approx,
    struct,
)

from finmart.functions.dates import month_of
from finmart.functions.measures import safe_divide, total
from finmart.indicators.books import FactSource
from finmart.model import INVOICE_KEY, RECEIVABLES
from finmart.operators.grain import recency_key

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def receivables_current(facts: FactSource) -> DataFrame:
    """Return each invoice's latest state and the number of distinct states recorded for it."""
    states = facts.current(RECEIVABLES)
    return (
        states.groupBy(*INVOICE_KEY)
        .agg(
            max_by(struct("status", "days_late"), recency_key(states)).alias("state"),
            count("*").alias("state_count"),
        )
        .select(*INVOICE_KEY, "state.*", "state_count")
        .withColumn("is_overdue", facts.policy.is_overdue())
    )


def delinquency(facts: FactSource) -> DataFrame:
    """Return the share of the invoiced amount that is overdue and unpaid, by due month."""
    return (
        facts.invoices()
        .groupBy(month_of("due_date").alias("due_month"))
        .agg(
            count("*").alias("invoices"),
            total("amount").alias("total_amount"),
            total("amount", facts.policy.is_overdue()).alias("overdue_amount"),
        )
        .withColumn("delinquency_rate", safe_divide("overdue_amount", "total_amount"))
    )


def aging_buckets() -> dict[str, Column]:
    """Map each aging bucket name to its predicate on ``days_late``."""
    days_late = coalesce("days_late", lit(0))
    return {
        "not_late": days_late <= 0,
        "late_1_30": days_late.between(1, 30),
        "late_31_60": days_late.between(31, 60),
        "late_61_90": days_late.between(61, 90),
        "late_over_90": days_late > 90,
    }


def receivables_aging(facts: FactSource) -> DataFrame:
    """Return each client's unpaid balance, split by aging bucket."""
    return (
        facts.invoices()
        .filter(facts.policy.is_unpaid())
        .groupBy("client")
        .agg(
            count("*").alias("unpaid_invoices"),
            total("amount").alias("unpaid_amount"),
            *[
                total("amount", in_bucket).alias(name)
                for name, in_bucket in aging_buckets().items()
            ],
            F.max("days_late").alias("max_days_late"),
        )
    )


def overdue_balances(overdue_invoices: DataFrame) -> DataFrame:
    """Count and sum overdue invoices per client."""
    return overdue_invoices.groupBy("client").agg(
        count("*").alias("overdue_invoices"),
        total("amount").alias("overdue_amount"),
        F.max("days_late").alias("max_days_late"),
    )


def days_late_quantiles(facts: FactSource) -> DataFrame:
    """Estimate p50, p90 and p99 of ``days_late`` for late invoices, paid or not, by due month."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "days_late", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        facts.invoices()
        .filter(col("due_date").isNotNull() & (col("days_late") > 0))
        .groupBy(month_of("due_date").alias("due_month"))
        .agg(
            count("*").alias("late_invoices"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )
