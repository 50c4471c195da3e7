"""Late payment probability for new invoices, based on client payment history and amount."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    get,
    lit,
    log,
    log1p,
    pmod,
)

from finmart.indicators.books import FactSource
from finmart.model import INVOICE_KEY
from finmart.operators.lookup import aggregate_for_skew_join
from finmart.runtime import checkpoint

# Smoothing prior: each client starts with this many invoices at the company-wide late rate.
PRIOR_INVOICES = 4
NUM_FOLDS = 5
REGULARIZATION = 0.005


def late_payment_risk(fact_source: FactSource, cutoff: date) -> DataFrame:
    """Score the invoices issued on or after ``cutoff``, training on those due before it.

    ``is_late`` is returned for evaluation; a scored invoice's own label is never used.
    """
    invoices_df = checkpoint(
        fact_source.invoices().select(
            *INVOICE_KEY, "row_id", (col("days_late") > 0).alias("is_late")
        )
    )
    is_before_cutoff = (col("issue_date") < cutoff) & (col("due_date") < cutoff)
    history_df = invoices_df.filter(
        is_before_cutoff & col("is_late").isNotNull()
    ).withColumn("fold", pmod(F.hash(*INVOICE_KEY), lit(NUM_FOLDS)))
    scoring_df = invoices_df.filter(col("issue_date") >= cutoff)
    num_invoices, num_late, mean_log_amount = history_df.agg(
        count("*"), count_if("is_late"), avg(_log_amount())
    ).first()
    late_rate = (num_late + 1) / (num_invoices + 2)
    if num_late in (0, num_invoices):
        return scoring_df.select(
            "row_id", "is_late", lit(late_rate).alias("late_probability")
        )

    def log_odds_ratio(condition: Column) -> Column:
        smoothed_late = (
            count_if(condition & col("is_late")) + PRIOR_INVOICES * late_rate
        )
        smoothed_on_time = count_if(condition & ~col("is_late")) + PRIOR_INVOICES * (
            1 - late_rate
        )
        return log(smoothed_late / smoothed_on_time * ((1 - late_rate) / late_rate))

    # Train on an out-of-fold target encoding of the client. Including an invoice's own label
    # would leak the target and make the model rely far too much on this feature.
    encodings_df = aggregate_for_skew_join(
        history_df,
        "client",
        log_odds_ratio(lit(True)).alias("record"),
        array(
            *[log_odds_ratio(col("fold") != fold) for fold in range(NUM_FOLDS)]
        ).alias("without_fold"),
    )
    amount_feature = coalesce(_log_amount() - (mean_log_amount or 0.0), lit(0.0))
    training_df = history_df.join(encodings_df, "client").select(
        col("is_late").cast("double").alias("label"),
        array_to_vector(array(get("without_fold", "fold"), amount_feature)).alias(
            "features"
        ),
    )
    model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(training_df)
    client_coef, amount_coef = map(float, model.coefficients)
    logit = (
        coalesce("record", lit(0.0)) * client_coef
        + amount_feature * amount_coef
        + model.intercept
    )
    return scoring_df.join(encodings_df, "client", "left").select(
        "row_id", "is_late", (1 / (1 + exp(-logit))).alias("late_probability")
    )


def _log_amount() -> Column:
    return log1p(F.abs("amount"))
