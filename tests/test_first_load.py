"""Tests for the initial load of new monthly partitions."""

from pathlib import Path
from unittest import mock

import pytest

from finmart.model import REVENUE
from finmart.warehouse import facts
from finmart.warehouse.load import load_batch
from finmart.warehouse.store import Transaction
from finmart.warehouse.views import labelled_fact
from tests.helpers import executed_plan, rows_of, sheet


@pytest.fixture
def load(warehouse, monkeypatch):
    """Provide a sales loader (50-row slices) that returns the fact's write plan and stored rows."""
    monkeypatch.setattr(facts, "ROWS_PER_SLICE", 50, raising=False)

    def load_sales(sales):
        rows = [(day, "Norte", client, "Mensal", gross) for day, client, gross in sales]
        original_write = Transaction._write
        with mock.patch.object(
            Transaction, "_write", autospec=True, side_effect=original_write
        ) as write_spy:
            raw_df = sheet(warehouse.spark, REVENUE.sheet, *rows)
            load_batch(warehouse, {REVENUE.sheet.name: raw_df})
        (written_df,) = [
            call.args[2]
            for call in write_spy.mock_calls
            if call.args[1] == REVENUE.table
        ]
        stored_df = labelled_fact(warehouse.snapshot(), REVENUE)
        return executed_plan(written_df), rows_of(stored_df, "client", "gross_revenue")

    return load_sales


def test_deduplicates_and_splits_large_partitions_in_one_shuffle(warehouse, load):
    sales = [("2024-01-05", f"c{n}", gross) for gross in (1, 2) for n in range(200)]
    plan, stored = load([*sales, ("2024-02-05", "a", 3), ("2024-02-06", "b", 4)])
    assert stored == sorted([("a", 3), ("b", 4), *((f"c{n}", 2) for n in range(200))])
    assert plan.count("Exchange hashpartitioning") == 1
    partitions = [
        Path(file).parent.name
        for file in warehouse.snapshot().fact(REVENUE).inputFiles()
    ]
    assert partitions.count("period=202401") > 1 == partitions.count("period=202402")


def test_deduplicates_hot_key_before_shuffle(load):
    plan, stored = load([("2024-01-05", "acme", gross) for gross in range(200)])
    assert stored == [("acme", 199)]
    assert "Partial" in plan.rpartition("Exchange hashpartitioning")[2]
