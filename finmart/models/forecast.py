"""A monthly net revenue forecast for every business unit.

A single unit's history is too noisy to estimate seasonality, but units share the same pattern. So
trend and seasonality are fitted company-wide, and each unit gets its recent share of that curve.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    get,
    greatest,
    least,
    lit,
    median,
    posexplode,
    when,
)

from finmart.functions.dates import month_from_index, month_index, date_to_month_index
from finmart.functions.measures import to_money_total, total
from finmart.indicators.books import FactSource
from finmart.model import REVENUE
from finmart.runtime import checkpoint

# Monthly exponential decay factors for a unit's revenue share and for the company-wide curve.
SHARE_DECAY = 0.8
CURVE_DECAY = 0.99
# Monthly revenue is clipped to this multiple of the unit's median absolute monthly revenue.
SPIKE_LIMIT = 3
# Zero-revenue months added to each unit as a prior; many units seen only once are misspellings.
PRIOR_MONTHS = 0.2
# Shrinks trend and seasonality towards zero, which keeps the fit defined for short histories.
RIDGE_PENALTY = 0.2
# Months below this fraction of a typical month hold mostly misdated rows and are down-weighted.
LOW_VOLUME_MONTH_RATIO = 0.3
# Prevents overflow when the curve is extrapolated back to a row dated centuries ago.
_MAX_LOG_VALUE = 200


def revenue_forecast(
    fact_source: FactSource, start: date, months: int = 3
) -> DataFrame:
    """Forecast ``months`` months from ``start`` for the units billed in the preceding month.

    The model is fitted on all months before ``start``. ``actual_net`` is the recorded net
    revenue for each forecast month, or 0 if there is none yet.
    """
    month_offset = col("step")
    net_revenue = col("net_revenue")
    is_past = month_offset < 0
    median_revenue = median(when(is_past, F.abs(net_revenue))).over(
        Window.partitionBy("business_unit")
    )
    clip_limit = to_money_total(median_revenue * SPIKE_LIMIT)
    history_df = checkpoint(
        fact_source.totals(REVENUE, "business_unit", "month")
        .withColumn("step", month_index("month") - date_to_month_index(start))
        .filter(month_offset < months)
        .select(
            "business_unit",
            "step",
            "net_revenue",
            when(is_past, greatest(least(net_revenue, clip_limit), -clip_limit)).alias(
                "damped"
            ),
        )
    )
    # Safe to collect: one row per calendar month.
    company_totals = dict(
        history_df.filter(is_past).groupBy("step").agg(F.sum("damped")).collect()
    )
    past_months = -min(company_totals, default=-1)
    curve = _fit_seasonal_trend(
        np.array([float(company_totals.get(n, 0)) for n in range(-past_months, 0)]),
        months,
    )

    weights = SHARE_DECAY ** np.arange(past_months)[::-1]
    # The weighted curve summed from each month on: the share denominator for a unit starting then.
    exposure = (
        np.cumsum((weights * curve[:past_months])[::-1])[::-1]
        + PRIOR_MONTHS * curve[past_months - 1]
    )
    # Sum as decimals so that the result doesn't depend on row order.
    weighted_revenue = F.sum(
        (col("damped") * F.pow(SHARE_DECAY, -month_offset - 1)).cast("decimal(38,12)")
    )
    units_df = history_df.groupBy("business_unit").agg(
        (
            weighted_revenue / get(lit(exposure), F.min(month_offset) + past_months)
        ).alias("share"),
        bool_or(month_offset == -1).alias("active"),
        array(
            *[total(net_revenue, month_offset == offset) for offset in range(months)]
        ).alias("actuals"),
    )
    return (
        units_df.filter("active")
        .select(
            "business_unit", "share", posexplode("actuals").alias("ahead", "actual_net")
        )
        .select(
            "business_unit",
            month_from_index(col("ahead") + date_to_month_index(start)).alias("month"),
            "actual_net",
            (col("share") * get(lit(curve[past_months:]), "ahead")).alias(
                "forecast_net"
            ),
        )
    )


def _fit_seasonal_trend(totals: np.ndarray, horizon: int) -> np.ndarray:
    """Fit exponential trend times monthly seasonality to ``totals``; extend it ``horizon`` months."""
    time_steps = np.arange(-len(totals), horizon)
    observed_idx = np.flatnonzero(totals > 0)
    if not observed_idx.size:
        return np.ones(len(time_steps))
    amounts = totals[observed_idx]
    volume_ratio = np.minimum(
        amounts / (LOW_VOLUME_MONTH_RATIO * np.median(amounts[-12:])), 1
    )
    weights = volume_ratio**4 * CURVE_DECAY ** (observed_idx[-1] - observed_idx)
    design = np.column_stack(
        [np.ones(len(time_steps)), time_steps / 12, np.eye(12)[time_steps % 12]]
    )
    weighted_design = design[observed_idx].T * weights
    penalty = np.diag([0.0] + [RIDGE_PENALTY] * (design.shape[1] - 1))
    coefs = np.linalg.solve(
        weighted_design @ design[observed_idx] + penalty,
        weighted_design @ np.log(amounts),
    )
    return np.exp(np.clip(design @ coefs, -_MAX_LOG_VALUE, _MAX_LOG_VALUE))
