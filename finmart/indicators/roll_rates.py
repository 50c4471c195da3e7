"""Roll rates between receivables aging buckets, with collections and bad debt forecasts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    explode,
    lead,
    least,
    lit,
    sequence,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType

from finmart.functions.dates import month_from_index, month_index
from finmart.functions.measures import safe_divide, total
from finmart.indicators.books import FactSource
from finmart.indicators.policy import Policy
from finmart.indicators.receivables import aging_buckets
from finmart.model import INVOICE_KEY, RECEIVABLES
from finmart.operators.frames import create_literal_df, hash_prefixed_window
from finmart.operators.grain import latest_per_key

PAID, DEFAULTED = "paid", "late_over_90"


def receivables_roll_rates(facts: FactSource) -> DataFrame:
    """Return the monthly invoice count and amount for each transition from an unpaid bucket.

    An invoice with no newer record stays in its bucket. ``roll_rate`` is the transition's share
    of the source bucket's opening balance for the month.
    """
    opening_balance = F.sum("amount").over(hash_prefixed_window("month", "from_band"))
    return _compute_monthly_transitions(facts).withColumn(
        "roll_rate", safe_divide("amount", opening_balance)
    )


def bad_debt_allowance(facts: FactSource) -> DataFrame:
    """Return the unpaid balance and expected defaults (over 90 days late) per client and bucket."""
    probabilities = default_probabilities(_collect_transition_counts(facts))
    probability_map = create_map(
        *[lit(item) for pair in probabilities.items() for item in pair]
    )
    return (
        _aggregate_unpaid_by_bucket(facts)
        .withColumn(
            "default_chance",
            coalesce(try_element_at(probability_map, "band"), lit(0.0)),
        )
        .withColumn("allowance", col("unpaid_amount") * col("default_chance"))
    )


def collections_forecast(facts: FactSource, months: int = 6) -> DataFrame:
    """Forecast each client's collections and remaining balance for each of the next ``months``.

    Assumes that currently unpaid invoices move between buckets at the historical transition rates.
    Future invoices are not included.
    """
    schema = DataType.fromDDL(
        "band string, months_ahead int, paying double, unpaid double"
    )
    # Small enough to broadcast: one row per bucket and month.
    probabilities_df = create_literal_df(
        facts.spark,
        schema,
        payment_probabilities(_collect_transition_counts(facts), months),
    )
    return (
        _aggregate_unpaid_by_bucket(facts)
        .join(broadcast(probabilities_df), "band")
        .groupBy("client", "months_ahead")
        .agg(
            F.sum(col("unpaid_amount") * col("paying")).alias("expected_amount"),
            F.sum(col("unpaid_amount") * col("unpaid")).alias("remaining_amount"),
        )
    )


def payment_probabilities(
    transitions: Iterable[tuple[str, str, int]], months: int
) -> Iterator[tuple[str, int, float, float]]:
    """Yield ``(bucket, months ahead, P(paid in that month), P(unpaid after that month))``.

    A bucket with no outgoing ``transitions`` is treated as an absorbing state.
    """
    buckets = [*aging_buckets(), PAID]
    counts = np.zeros((len(buckets), len(buckets)))
    for src, dst, count in transitions:
        counts[buckets.index(src), buckets.index(dst)] = count
    counts += np.diag(counts.sum(axis=1) == 0)
    transition_matrix = counts[:-1] / counts[:-1].sum(axis=1, keepdims=True)
    unpaid = np.eye(len(transition_matrix))
    for months_ahead in range(1, months + 1):
        paid = unpaid @ transition_matrix[:, -1]
        unpaid = unpaid @ transition_matrix[:, :-1]
        for bucket, p_paid, p_unpaid in zip(
            buckets[:-1], paid, unpaid.sum(axis=1), strict=True
        ):
            yield bucket, months_ahead, float(p_paid), float(p_unpaid)


def default_probabilities(
    transitions: Iterable[tuple[str, str, int]],
) -> dict[str, float]:
    """Return the probability of default for each bucket that can reach ``DEFAULTED``.

    These are the absorption probabilities of the Markov chain defined by the transition counts.
    """
    counts = {(src, dst): count for src, dst, count in transitions if src != DEFAULTED}
    at_risk = {DEFAULTED}
    while frontier := {src for src, dst in counts if dst in at_risk} - at_risk:
        at_risk |= frontier
    buckets = sorted(at_risk)
    coefficients = np.eye(len(buckets))
    for (src, dst), count in counts.items():
        if dst in at_risk:
            total_outgoing = sum(
                n for (origin, _), n in counts.items() if origin == src
            )
            coefficients[buckets.index(src), buckets.index(dst)] -= (
                count / total_outgoing
            )
    rhs = np.array([bucket == DEFAULTED for bucket in buckets], float)
    return dict(zip(buckets, np.linalg.solve(coefficients, rhs).tolist(), strict=True))


def _aging_bucket(policy: Policy) -> Column:
    bucket = coalesce(
        *[when(condition, name) for name, condition in aging_buckets().items()]
    )
    return when(policy.is_unpaid(), bucket).otherwise(PAID)


def _aggregate_unpaid_by_bucket(facts: FactSource) -> DataFrame:
    return (
        facts.invoices()
        .filter(facts.policy.is_unpaid())
        .groupBy("client", _aging_bucket(facts.policy).alias("band"))
        .agg(
            F.count("*").alias("unpaid_invoices"),
            total("amount").alias("unpaid_amount"),
        )
    )


def _collect_transition_counts(facts: FactSource) -> list[tuple[str, str, int]]:
    """Collect all-time invoice counts per transition, one row per pair of buckets."""
    return (
        _compute_monthly_transitions(facts)
        .groupBy("from_band", "to_band")
        .sum("invoices")
        .collect()
    )


def _compute_monthly_transitions(facts: FactSource) -> DataFrame:
    """Aggregate transition counts and amounts for every month from the first arrival to the last.

    A state is effective from the start of the month after it arrives until the next state takes
    effect. Identical intervals are aggregated before being exploded into months, which avoids
    one row per invoice per month.
    """
    arrival_month = month_index("received_at")
    first_month, last_month = (
        facts.arrivals(RECEIVABLES)
        .agg(F.min(arrival_month), F.max(arrival_month))
        .first()
    )
    first_month, last_month = (
        (0, -1) if first_month is None else (first_month, last_month)
    )
    versions_df = facts.versions(RECEIVABLES).withColumn(
        "since", coalesce(arrival_month + 1, lit(first_month))
    )
    invoice_window = hash_prefixed_window(*INVOICE_KEY).orderBy("since")
    bucket = _aging_bucket(facts.policy)
    intervals_df = (
        latest_per_key(versions_df, [*INVOICE_KEY, "since"])
        .select(
            "since",
            lead("since").over(invoice_window).alias("until"),
            bucket.alias("from_band"),
            lead(bucket).over(invoice_window).alias("next_band"),
            "amount",
        )
        .filter((col("from_band") != PAID) & (col("since") <= last_month))
        .groupBy("since", "until", "from_band", "next_band")
        .agg(F.count("*").alias("invoices"), total("amount").alias("amount"))
    )
    interval_end = col("until") - 1
    to_bucket = when(col("step") == interval_end, col("next_band")).otherwise(
        col("from_band")
    )
    return (
        intervals_df.withColumn(
            "step", explode(sequence("since", least(interval_end, lit(last_month))))
        )
        .withColumns({"month": month_from_index(col("step")), "to_band": to_bucket})
        .groupBy("month", "from_band", "to_band")
        .agg(F.sum("invoices").alias("invoices"), total("amount").alias("amount"))
    )
