"""Streaming tests for corrections, restarts and replayed micro-batches."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from finmart.model import BUDGET, COSTS, RECEIVABLES, REGISTER_SHEET, REVENUE
from finmart.sources.sheets import get_table_path
from finmart.streaming import loads, monitors
from finmart.streaming.runner import Pace
from finmart.warehouse.audit import AUDIT_TABLE
from finmart.warehouse.quarantine import UNREADABLE_FILES_TABLE, rejected_rows_table
from finmart.warehouse.store import Transaction
from tests.helpers import rows_of, sheet
from tests.workbook_writer import build_workbook

SALE_KEY = ("2024-01-05", "Norte", "Acme", "Mensal")


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "landing").mkdir()
    return str(tmp_path / "landing")


@pytest.fixture
def deliver(spark, folder):
    def append_rows(fact, received, *rows):
        df = sheet(spark, fact.sheet, *rows, received=received).coalesce(1)
        df.write.parquet(get_table_path(folder, fact.sheet.name), mode="append")

    return append_rows


@pytest.fixture
def run_until_commit(monkeypatch):
    """Run a stream that fails right after a commit, before Spark checkpoints the micro-batch."""
    original_commit = Transaction.commit

    def commit_then_fail(transaction):
        original_commit(transaction)
        raise OSError("the process was stopped")

    def run(start_query):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Transaction, "commit", commit_then_fail)
            start_query().awaitTermination()

    return run


def test_interrupted_micro_batch_is_loaded_exactly_once(
    warehouse, folder, deliver, run_until_commit
):
    def start_query():
        return loads.start_sheet_load(warehouse, folder, REVENUE)

    deliver(REVENUE, "2024-03-01", (*SALE_KEY, 70), ("sem data", " Sul"), ())
    run_until_commit(start_query)
    assert warehouse.snapshot().fact(REVENUE).isEmpty()
    deliver(REVENUE, "2024-02-01", (*SALE_KEY, 100))
    start_query().awaitTermination()

    snapshot = warehouse.snapshot()
    assert rows_of(snapshot.fact(REVENUE), "gross_revenue", "batch_id") == [
        (70, "faturamento-0")
    ]
    rejected_df = snapshot.table(rejected_rows_table(REVENUE.sheet))
    assert rows_of(rejected_df, "reason", "unidade_negocio") == [("bad_date", " Sul")]
    audit_rows = rows_of(
        snapshot.table(AUDIT_TABLE), "staged", "rejected", "superseded", "inserted"
    )
    assert audit_rows == [(1, 0, 1, 0), (2, 1, 0, 1)]


def test_correction_updates_kpis_and_rewrites_only_affected_month(
    warehouse, folder, deliver
):
    deliver(REVENUE, "2024-03-01", (*SALE_KEY, 100), ("2024-02-05", *SALE_KEY[1:], 5))
    deliver(
        REVENUE,
        "2029-01-01",
        (*SALE_KEY, 70),
        ("2024-01-09", "Norte", "Beta", "Mensal", 30),
    )
    monitors.start_revenue_kpis(
        warehouse, folder, Pace(files_per_increment=1)
    ).awaitTermination()
    kpis_df = warehouse.snapshot().table(monitors.REVENUE_KPIS)
    assert rows_of(kpis_df, "period", "gross_revenue", "average_ticket") == [
        (202401, 100, 50.0),
        (202402, 5, 5.0),
    ]
    before, after = (warehouse.snapshot(n).parts(monitors.REVENUE_KPIS) for n in (1, 2))
    assert after["202402"] == before["202402"]


def test_payment_removes_client_from_overdue_balances(warehouse, folder, deliver):
    invoice = ("Acme", "2024-01-05", None)
    for received, status, expected in (
        ("2024-03-01", "Atrasado", [("acme", 1, 70, 9)]),
        ("2024-05-01", "Pago", []),
        ("2024-04-01", "Atrasado", []),
    ):
        deliver(RECEIVABLES, received, (*invoice, status, 70, 9))
        monitors.start_overdue_balances(warehouse, folder).awaitTermination()
        balances_df = warehouse.snapshot().table(monitors.OVERDUE_BALANCES)
        assert rows_of(balances_df.drop("period")) == expected


def test_invoice_for_another_client_does_not_rewrite_stored_balances(
    warehouse, folder, deliver
):
    for client in ("Acme", "Beta"):
        deliver(
            RECEIVABLES, "2024-03-01", (client, "2024-01-05", None, "Atrasado", 70, 9)
        )
    pace = Pace(files_per_increment=1)
    monitors.start_overdue_balances(warehouse, folder, pace).awaitTermination()
    before = warehouse.snapshot(1)
    after = warehouse.snapshot(2)
    assert all(
        {*before.folders(name)} < {*after.folders(name)} for name in before.table_names
    )


def test_budget_increase_clears_overrun(spark, warehouse, folder, deliver):
    register_df = sheet(spark, REGISTER_SHEET, ("CC", "Norte"))
    deliver(COSTS, "2024-02-01", ("2024-01-05", "Pessoal", "Fixa", "cc", 120))
    for received, budget_amount, expected in (
        ("2024-01-01", 100, [(20,)]),
        ("2024-03-01", 120, []),
    ):
        deliver(BUDGET, received, ("2024-01-01", "Custo", "Norte", budget_amount))
        monitors.start_budget_overruns(
            warehouse, folder, register_df
        ).awaitTermination()
        assert (
            rows_of(warehouse.snapshot().table(monitors.BUDGET_OVERRUNS), "overrun")
            == expected
        )


def test_cost_for_another_unit_does_not_rewrite_stored_overrun(
    spark, warehouse, folder, deliver
):
    register_df = sheet(
        spark, REGISTER_SHEET, ("N1", "Norte"), ("S1", "Sul"), ("S2", "Sul")
    )
    cost = ("2024-01-05", "Pessoal", "Fixa")
    budget = ("2024-01-01", "Custo")
    deliver(BUDGET, "2024-01-01", (*budget, "Norte", 100), (*budget, "Sul", 100))
    for rows in ([(*cost, "n1", 120), (*cost, "s1", 90)], [(*cost, "s2", 15)]):
        deliver(COSTS, "2024-02-01", *rows)
        monitors.start_budget_overruns(
            warehouse, folder, register_df
        ).awaitTermination()
    overruns_df = warehouse.snapshot().table(monitors.BUDGET_OVERRUNS)
    assert rows_of(overruns_df, "business_unit", "overrun") == [
        ("norte", 20),
        ("sul", 5),
    ]
    before, after = (
        warehouse.snapshot(n).folders(monitors.BUDGET_OVERRUNS) for n in (1, 2)
    )
    assert {*before} < {*after}


def test_arrivals_are_counted_exactly_once_after_restart(
    warehouse, folder, deliver, run_until_commit
):
    def start_query():
        return monitors.start_arrival_monitor(warehouse, folder, facts=[REVENUE])

    deliver(REVENUE, "2024-03-01", SALE_KEY, ())
    run_until_commit(start_query)
    deliver(REVENUE, "2024-03-01", ("2024-02-29",))
    start_query().awaitTermination()
    assert rows_of(warehouse.snapshot().table(monitors.ARRIVALS))[0][2:] == (3, 1, 1, 1)


def test_empty_file_is_quarantined_once(warehouse, folder):
    Path(folder, "empty.xlsx").write_bytes(b"")
    for name in ("a.xlsx", "b.xlsx"):
        Path(folder, name).write_bytes(build_workbook({"Notas": [["a"], [1]]}))
        loads.start_workbook_load(warehouse, folder).awaitTermination()
    unreadable_df = warehouse.snapshot().table(UNREADABLE_FILES_TABLE)
    assert rows_of(unreadable_df, "file_problem", "batch_id") == [
        ("empty file", "workbooks-0")
    ]


def test_ingests_file_with_old_modification_time(warehouse, folder):
    for name, mtime in (("new.xlsx", 1_800_000_000), ("old.xlsx", 1_500_000_000)):
        # Deliberately invalid workbook: its quarantine record proves the file was read.
        Path(folder, name).write_bytes(b"text")
        os.utime(Path(folder, name), (mtime, mtime))
        loads.start_workbook_load(warehouse, folder).awaitTermination()
    assert warehouse.snapshot().table(UNREADABLE_FILES_TABLE).count() == 2
