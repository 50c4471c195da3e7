"""Forecast, risk score and segmentation tests covering holdout accuracy and data leakage."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from finmart.functions.dates import parse_timestamp
from finmart.indicators.books import SheetFactSource
from finmart.model import RECEIVABLES, REVENUE
from finmart.models.forecast import revenue_forecast
from finmart.models.late_payment import late_payment_risk
from finmart.models.segments import client_segments
from finmart.plans import predictions
from finmart.sources.sheets import read_sheet
from tests.helpers import assert_same_rows, rows_of, sheet, sql_result

SEPTEMBER = date(2025, 9, 1)
OCTOBER = date(2025, 10, 1)
JULY = date(2025, 7, 1)


@pytest.fixture(scope="module")
def large(sample_data):
    return str(sample_data / "sf0.1")


def make_books(spark, df):
    return SheetFactSource(spark, lambda _: df)


def get_september_net_by_unit(data_dir):
    _, rows = sql_result(data_dir, "revenue_by_unit")
    return {unit: net for month, unit, _, net, _ in rows if month == SEPTEMBER}


def test_forecast_outperforms_naive_last_month_baseline(spark, large):
    baseline_by_unit = get_september_net_by_unit(large)
    forecast_rows = rows_of(predictions.revenue_forecast(spark, large))
    absolute_error = sum(
        abs(float(actual) - forecast) for _, _, actual, forecast in forecast_rows
    )
    assert absolute_error < 0.9 * float(
        sum(
            abs(actual - baseline_by_unit[unit]) for unit, _, actual, _ in forecast_rows
        )
    )


def test_forecast_is_independent_of_future_data_and_partitioning(spark, sample_data):
    raw_df = read_sheet(spark, str(sample_data / "sf0.01"), REVENUE.sheet)
    history_df = raw_df.filter(
        parse_timestamp(col("data_competencia")) < OCTOBER
    ).repartition(5)
    with_future, without_future = (
        rows_of(revenue_forecast(make_books(spark, df), OCTOBER).drop("actual_net"))
        for df in (raw_df, history_df)
    )
    assert with_future == without_future


def test_forecast_uses_older_history_and_tolerates_outlier_dates(spark):
    def run_forecast(*older_months):
        recent_months = [(f"2025-{month:02}-01", 100) for month in range(1, 10)]
        sales = [
            (day, "Norte", "Acme", "Mensal", net, 0, net)
            for day, net in (*recent_months, *older_months)
        ]
        fact_source = make_books(spark, sheet(spark, REVENUE.sheet, *sales))
        return rows_of(revenue_forecast(fact_source, OCTOBER))[0][3]

    baseline = run_forecast()
    assert abs(run_forecast(("2021-10-01", 250)) - baseline) > 1
    assert run_forecast(("1700-01-01", 1)) == pytest.approx(baseline, rel=0.2)


def test_risk_model_outperforms_base_rate(spark, large):
    labelled_rows = [
        row for row in sql_result(large, "invoice_outcomes")[1] if None not in row
    ]
    base_rate = np.mean(
        [
            is_late
            for _, issued, due, is_late in labelled_rows
            if max(issued, due) < JULY
        ]
    )
    holdout_rows = [
        row for row in labelled_rows if row[1] >= JULY and row[2] < date(2025, 12, 1)
    ]
    scores = dict(rows_of(predictions.late_payment_risk(spark, large).drop("is_late")))
    squared_error = sum(
        (scores[row_id] - is_late) ** 2 for row_id, _, _, is_late in holdout_rows
    )
    assert squared_error < 0.95 * sum(
        (base_rate - is_late) ** 2 for *_, is_late in holdout_rows
    )


def test_risk_model_has_no_target_leakage_from_scored_invoices(spark):
    training_rows = [
        (client, f"2024-01-{day:02}", "2024-03-01", "Pago", 100, days_late)
        for client, days_late in (("Lenta", 9), ("Pontual", 0))
        for day in range(1, 21)
    ]

    def score_invoices(status, days_late):
        clients = ("Lenta", "Nova", "Pontual")
        scoring_rows = [
            (client, "2025-07-01", "2024-01-01", status, 100, days_late)
            for client in clients
        ]
        fact_source = make_books(
            spark, sheet(spark, RECEIVABLES.sheet, *scoring_rows, *training_rows)
        )
        return rows_of(
            late_payment_risk(fact_source, JULY), "row_id", "late_probability"
        )

    paid_scores = score_invoices("Pago", 0)
    assert_same_rows(score_invoices("Atrasado", 50), paid_scores)
    assert paid_scores[0][1] > paid_scores[1][1] > paid_scores[2][1]


def test_segment_inertia_does_not_exceed_revenue_quartile_baseline(spark, large):
    segment_rows = rows_of(predictions.client_segments(spark, large))
    assert len(segment_rows) >= 500
    net, month_counts, row_counts, segments = np.array(
        [row[1:] for row in segment_rows], dtype=float
    ).T
    features = np.log([net, month_counts, net / row_counts]).T
    features = (features - features.mean(0)) / features.std(0)

    def compute_squared_distances(labels):
        return np.array(
            [((features - features[labels == n].mean(0)) ** 2).sum(1) for n in range(4)]
        )

    def compute_inertia(labels):
        return sum(
            distances[labels == n].sum()
            for n, distances in enumerate(compute_squared_distances(labels))
        )

    assert (compute_squared_distances(segments).argmin(0) == segments).mean() >= 0.99
    assert compute_inertia(segments) <= compute_inertia(
        net.argsort().argsort() * 4 // len(net)
    )


@pytest.mark.parametrize(
    "nets, segments", [([7, 7, 7], [0, 0, 0]), ([900, 7, 7], [1, 0, 0])]
)
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    spark, nets, segments
):
    sales = [
        ("2024-01-05", "U", f"C{n}", "M", net, 0, net) for n, net in enumerate(nets)
    ]
    result_df = client_segments(make_books(spark, sheet(spark, REVENUE.sheet, *sales)))
    assert [row[-1] for row in rows_of(result_df)] == segments
