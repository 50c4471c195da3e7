"""Forecasting, risk scoring and segmentation jobs that fit models to the source sheets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from finmart.indicators.books import SheetFactSource
from finmart.models import forecast, late_payment, segments


def revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 10, 1)
) -> DataFrame:
    """Return each unit's forecast and actual net revenue for three months from ``start``."""
    return forecast.revenue_forecast(
        SheetFactSource.from_folder(spark, data_dir), start
    )


def late_payment_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Predict the late payment probability of each invoice issued on or after ``cutoff``."""
    return late_payment.late_payment_risk(
        SheetFactSource.from_folder(spark, data_dir), cutoff
    )


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into four segments by revenue, activity and ticket size."""
    return segments.client_segments(SheetFactSource.from_folder(spark, data_dir))
