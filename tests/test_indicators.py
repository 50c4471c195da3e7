"""Indicator tests using datasets small enough to verify by hand."""

from collections import Counter
from datetime import date
from unittest import mock

import pytest

from finmart import runtime
from finmart.indicators import (
    budget,
    costs,
    insights,
    profit,
    receivables,
    revenue,
    roll_rates,
)
from finmart.indicators.books import SheetFactSource
from finmart.indicators.policy import Policy
from finmart.model import RECEIVABLES
from finmart.operators.frames import union_by_name
from finmart.plans import reports
from finmart.quality.amounts import suspicious_amounts
from tests.helpers import assert_same_rows, assert_schema, rows_of, sheet, sql_result

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def make_books(spark, policy=Policy(), **rows_by_sheet):
    return SheetFactSource(
        spark,
        lambda spec: sheet(spark, spec, *rows_by_sheet.get(spec.name, [])),
        policy,
    )


def make_sale_row(month, net, client="Acme", unit="Norte"):
    return (str(month), unit, client, "Mensal", net, 0, net)


def make_cost_row(month, amount, category="Pessoal", center="CC"):
    return (str(month), category, "Fixa", center, amount)


def test_mom_growth_is_null_after_missing_month(spark):
    sales = [
        make_sale_row(JANUARY, 100),
        make_sale_row(MARCH, 150),
        make_sale_row(date(2024, 4, 1), 300),
    ]
    result_df = revenue.revenue_mom(make_books(spark, faturamento=sales))
    assert [row[2:] for row in rows_of(result_df)] == [
        (None, None),
        (None, None),
        (150, 1.0),
    ]


def test_costs_are_allocated_by_net_revenue_or_left_unallocated(spark):
    sales = [
        make_sale_row(JANUARY, 75),
        make_sale_row(JANUARY, 25, "Beta"),
        make_sale_row(MARCH, 5),
        make_sale_row(MARCH, -5, "Beta"),
    ]
    cost_rows = [
        make_cost_row(JANUARY, 40),
        make_cost_row(FEBRUARY, 7),
        make_cost_row(MARCH, 2),
    ]
    result_df = profit.client_profitability(
        make_books(spark, faturamento=sales, custos_despesas=cost_rows)
    )
    assert rows_of(result_df) == [
        ("UNALLOCATED", 0, 9, -9),
        ("acme", 80, 30, 50),
        ("beta", 20, 10, 10),
    ]


def test_cost_total_at_threshold_is_not_an_outlier(spark):
    cost_rows = [
        make_cost_row(date(2024, month, 1), amount, center=center)
        for center, max_amount in (("On", 0.6), ("Over", 0.61))
        for month, amount in enumerate([0.1, 0.1, 0.2, 0.3, max_amount], 1)
    ]
    result_df = costs.cost_outliers(make_books(spark, custos_despesas=cost_rows))
    assert rows_of(result_df, "cost_center", "q1", "q3", "direction") == [
        ("over", 0.1, 0.3, "high")
    ]


def test_custom_policy_classifies_categories_and_statuses(spark):
    fact_source = make_books(
        spark,
        Policy(
            direct_categories=["cogs"],
            financial_categories=[],
            paid_statuses=["quitado"],
        ),
        faturamento=[make_sale_row(JANUARY, 100)],
        custos_despesas=[
            make_cost_row(JANUARY, 30, "COGS"),
            make_cost_row(JANUARY, 5, "Financeiro"),
        ],
        contas_receber=[
            ("A", None, None, "Quitado", 30, 5),
            ("A", None, None, "Pago", 10, 5),
        ],
    )
    assert rows_of(profit.ebitda(fact_source)) == [(JANUARY, 100, 30, 5, 65, 0.65)]
    assert rows_of(receivables.delinquency(fact_source)) == [(None, 2, 40, 10, 0.25)]


@pytest.mark.parametrize("statuses", ["pago", ["Pago"]])
def test_policy_rejects_bare_string_or_unnormalized_statuses(statuses):
    with pytest.raises((TypeError, ValueError), match="paid_statuses"):
        Policy(paid_statuses=statuses)


def test_insights_select_member_by_largest_change_not_largest_amount(spark):
    sales = [
        make_sale_row(JANUARY, 1000),
        make_sale_row(FEBRUARY, 1000),
        make_sale_row(MARCH, 990),
    ]
    sales.append(make_sale_row(FEBRUARY, 90, "Nova"))
    result_df = insights.executive_insights(make_books(spark, faturamento=sales))
    assert rows_of(
        result_df.filter("indicator = 'net_revenue'"), "month", "headline"
    ) == [
        (
            FEBRUARY,
            "net revenue rose by 90.00; client 'nova' moved by 90.00, 100% of that change",
        ),
        (
            MARCH,
            "net revenue fell by 100.00; client 'nova' moved by -90.00, 90% of that change",
        ),
    ]


def test_insights_scale_partitions_with_member_count(spark, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 10, raising=False)
    sales = [
        make_sale_row(month, n, f"c{n}")
        for n in range(100)
        for month in (JANUARY, MARCH)
    ]
    sales += [make_sale_row(FEBRUARY, 7, "c1")]
    checkpointed_dfs = []

    def capture_checkpoint(df):
        checkpointed_dfs.append(runtime.checkpoint(df))
        return checkpointed_dfs[-1]

    no_coalescing_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with runtime.session_settings(spark, no_coalescing_conf), mock.patch.object(
        insights, "checkpoint", capture_checkpoint
    ):
        original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
        fact_source = make_books(
            spark, faturamento=sales, custos_despesas=[make_cost_row(JANUARY, 5)]
        )
        insights.executive_insights(fact_source)
        assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
    assert checkpointed_dfs[0].rdd.getNumPartitions() == 20
    assert rows_of(
        checkpointed_dfs[0].filter("member = 'c9'"),
        "month",
        "previous_amount",
        "change",
    ) == [
        (JANUARY, 0, 9),
        (FEBRUARY, 9, -9),
        (MARCH, 0, 9),
        (date(2024, 4, 1), 9, -9),
    ]


def test_outlook_replaces_budget_with_actuals_for_closed_months(spark):
    budget_rows = [
        (str(month), "Receita", "Norte", 100) for month in (JANUARY, FEBRUARY, MARCH)
    ]
    sales = [make_sale_row(JANUARY, 130), make_sale_row(MARCH, 20)]
    result_df = budget.budget_outlook(
        make_books(spark, faturamento=sales, orcamento=budget_rows)
    )
    expected = [
        (1, 330, 0.1),
        (2, 230, -70 / 300),
        *[(n, 150, -0.5) for n in range(3, 13)],
    ]
    assert (
        rows_of(result_df, "closed_months", "outlook_amount", "variance_ratio")
        == expected
    )


def test_only_amounts_over_ten_times_the_median_are_suspicious(spark):
    amounts = [0, None, 1, 1, 2, -3, 25, -25.01]
    cost_rows = [
        make_cost_row(date(2024, 1, day), amount)
        for day, amount in enumerate(amounts, 1)
    ]
    sales = [
        make_sale_row(date(2024, 1, day), net)
        for day, net in enumerate([1, 1, 1, 900], 1)
    ]
    cost_rows.insert(0, make_cost_row(date(2024, 1, 3), 9_000))
    result_df = suspicious_amounts(
        make_books(spark, faturamento=sales, custos_despesas=cost_rows)
    )
    assert rows_of(result_df, "row_id", "group_rows", "median_amount") == [(9, 6, 2.5)]


def test_invoices_roll_forward_until_paid_or_defaulted(spark):
    def make_receivables_snapshot(received, *invoice_states):
        rows = [
            ("Acme", None, None, status, amount, days_late)
            for amount, status, days_late in invoice_states
        ]
        return sheet(spark, RECEIVABLES.sheet, *rows, received=received)

    snapshot_dfs = [
        make_receivables_snapshot(
            None, (10, "Em aberto", 0), (30, None, None), (60, "Em aberto", -2)
        ),
        make_receivables_snapshot("2024-01-31", (10, "Pago", 0)),
        make_receivables_snapshot("2024-02-01", (30, "Atrasado", 91)),
    ]
    fact_source = SheetFactSource(spark, lambda _: union_by_name(snapshot_dfs))
    assert rows_of(roll_rates.receivables_roll_rates(fact_source)) == [
        (JANUARY, "not_late", "not_late", 2, 90, 0.9),
        (JANUARY, "not_late", "paid", 1, 10, 0.1),
        (FEBRUARY, "not_late", "late_over_90", 1, 30, 1 / 3),
        (FEBRUARY, "not_late", "not_late", 1, 60, 2 / 3),
    ]
    assert_same_rows(
        rows_of(roll_rates.bad_debt_allowance(fact_source)),
        [
            ("acme", "late_over_90", 1, 30, 1.0, 30.0),
            ("acme", "not_late", 1, 60, 0.5, 30.0),
        ],
    )
    assert_same_rows(
        rows_of(roll_rates.collections_forecast(fact_source, months=2)),
        [("acme", 1, 12.0, 78.0), ("acme", 2, 7.2, 70.8)],
    )


def test_forecast_collections_plus_remaining_amount_equal_unpaid_balance(
    spark, data_dir
):
    schema = "client string, months_ahead int, expected_amount double, remaining_amount double"
    forecast_df = assert_schema(reports.collections_forecast(spark, data_dir), schema)
    totals_by_client = Counter()
    for client, months_ahead, expected, remaining in rows_of(forecast_df):
        totals_by_client[client] += expected + (remaining if months_ahead == 6 else 0)
    aging_rows = sql_result(data_dir, "receivables_aging")[1]
    assert_same_rows(
        totals_by_client.items(), [(row[0], float(row[2])) for row in aging_rows]
    )


def test_only_sustained_changes_in_recurring_costs_are_reported(spark):
    amounts_by_center = {
        "New": [None, None, None, 5, 5, 5],
        "Ended": [5, 5, 5],
        "Dearer": [10, 10, 10, 12.01, 13, 14],
        "Cheaper": [20, 20, 20, 1, 2, 3],
        "On the limit": [10, 10, 10, 12, 13, 14],
        "One dear month": [10, 10, 10, 99, 10, 10],
        "Paused": [5, 5, 5, None, None, 5],
    }
    cost_rows = [
        make_cost_row(date(2024, month, 1), amount, center=center)
        for center, amounts in amounts_by_center.items()
        for month, amount in enumerate(amounts, 1)
        if amount
    ]

    def get_cost_changes(received):
        fact_source = SheetFactSource(
            spark, lambda spec: sheet(spark, spec, *cost_rows, received=received)
        )
        return [row[:4] for row in rows_of(costs.recurring_cost_changes(fact_source))]

    april = date(2024, 4, 1)
    assert get_cost_changes("2024-07-01") == [
        ("cheaper", april, "stepped_down", 60),
        ("dearer", april, "stepped_up", 30),
        ("ended", april, "stopped", 15),
        ("new", april, "started", 0),
    ]
    assert get_cost_changes("2024-06-30") == []
