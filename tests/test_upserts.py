"""Tests for upsert writes, out-of-order batches and batch rollback."""

from itertools import permutations
from unittest import mock

import pytest
from pyspark.sql.functions import col, when

from finmart.indicators.books import WarehouseBooks
from finmart.model import RECEIVABLES, REGISTER_SHEET, REVENUE
from finmart.operators import merge
from finmart.runtime import checkpoint, map_concurrently
from finmart.warehouse import keyed, upkeep
from finmart.warehouse.center_history import (
    CENTER_HISTORY,
    validate_history,
    update_history,
)
from finmart.warehouse.changes import fact_changes
from finmart.warehouse.constraints import ConstraintViolation
from finmart.warehouse.load import LoadOptions, clean_sheets, load_batch
from finmart.warehouse.staging import Batch
from finmart.warehouse.store import Warehouse, corrections_table
from finmart.warehouse.views import labelled_fact, run_sql
from finmart.warehouse.withdrawal import WITHDRAWALS_TABLE, withdraw_batch
from tests.helpers import rows_of, sheet


def load_sales(warehouse, batch_id, sales, **options):
    rows = [
        ("2024-01-05", "Norte", client, "Mensal", gross)
        for client, gross in sales.items()
    ]
    sheets = {REVENUE.sheet.name: sheet(warehouse.spark, REVENUE.sheet, *rows)}
    load_batch(warehouse, sheets, Batch(batch_id), LoadOptions(**options))


def read_stored_sales(warehouse):
    sales_df = labelled_fact(warehouse.snapshot(), REVENUE, "batch_id")
    return rows_of(sales_df, "client", "gross_revenue", "batch_id")


def test_month_is_rewritten_only_after_corrections_accumulate(warehouse):
    sales = {f"c{n}": n for n in range(200)}
    load_sales(warehouse, "b1", sales)

    def upsert_and_count_written_rows(batch_id, changes):
        before = warehouse.snapshot()
        load_sales(warehouse, batch_id, changes)
        sales.update(changes)
        assert [row[:2] for row in read_stored_sales(warehouse)] == sorted(
            sales.items()
        )
        after = warehouse.snapshot()
        assert sum(fact_changes(before, after).first()[2:4]) == len(changes)
        return sum(
            after.partitions(
                name, {*after.folders(name)} - {*before.folders(name)}
            ).count()
            for name in after.table_names
            if name.startswith(REVENUE.table)
        )

    assert upsert_and_count_written_rows("b2", {"late": 1}) == 1
    with mock.patch.object(
        keyed, "checkpoint", side_effect=checkpoint
    ) as checkpoint_spy:
        assert upsert_and_count_written_rows("b3", {"c7": 70}) == 1
    assert upsert_and_count_written_rows("b4", {"c8": None, "c9": 90}) == 2
    assert upsert_and_count_written_rows("b5", {"c7": 71}) == 1
    total = run_sql(
        warehouse.snapshot(), "SELECT sum(gross_revenue) FROM fact_revenue"
    ).first()[0]
    assert total == sum(filter(None, sales.values()))
    assert (
        upsert_and_count_written_rows("b6", {f"c{n}": -n for n in range(20, 30)}) == 201
    )
    assert upsert_and_count_written_rows("b7", {"c7": 72}) == 1

    plan = (
        checkpoint_spy.call_args.args[0]
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.rindex("Join") < plan.index("WindowGroupLimit")

    before = read_stored_sales(warehouse)
    assert upkeep.compact(warehouse) == [REVENUE.table]
    assert not warehouse.snapshot().folders(corrections_table(REVENUE.table))
    assert read_stored_sales(warehouse) == before


def test_invoice_has_latest_status_regardless_of_batch_order(spark, tmp_path):
    status_updates = [
        ("2024-05-01", "Pago"),
        ("2024-04-01", "Atrasado"),
        ("2024-03-01", "Pago"),
    ]

    def load_and_get_status(updates):
        warehouse = Warehouse(
            spark, str(tmp_path / "_".join(received for received, _ in updates))
        )
        for received, status in updates:
            invoice = ("Acme", "2024-01-05", None, status, 70, 9)
            invoice_df = sheet(spark, RECEIVABLES.sheet, invoice, received=received)
            load_batch(warehouse, {RECEIVABLES.sheet.name: invoice_df})
        return rows_of(WarehouseBooks(warehouse.snapshot()).invoices(), "status")

    assert (
        map_concurrently(spark, load_and_get_status, permutations(status_updates))
        == [[("pago",)]] * 6
    )


def test_rollback_reverts_updates_and_inserts_but_keeps_later_batches(warehouse):
    load_sales(
        warehouse, "r1", {"restored": None, "later": 1, "apart": 1}, keep_versions=True
    )
    load_sales(warehouse, "r2", {"restored": 2, "later": 2, "removed": 2})
    load_sales(warehouse, "r3", {"later": 3})
    withdraw_batch(warehouse, "r2")
    version = warehouse.latest_version()
    withdraw_batch(warehouse, "r2")
    assert warehouse.latest_version() == version
    expected = [("apart", 1, "r1"), ("later", 3, "r3"), ("restored", None, "r1")]
    assert read_stored_sales(warehouse) == expected
    rollback_log_df = warehouse.snapshot().table(WITHDRAWALS_TABLE).drop("withdrawn_at")
    assert rows_of(rollback_log_df) == [(REVENUE.table, 1, 1, "r2")]
    withdraw_batch(warehouse, "r3")
    assert ("later", 1, "r1") in read_stored_sales(warehouse)


def test_rollback_rewrites_only_affected_partitions(warehouse):
    initial_sales = {f"c{n}": n for n in range(200)}
    load_sales(warehouse, "r1", initial_sales, keep_versions=True)
    initial_folders = warehouse.snapshot().folders(REVENUE.table)
    load_sales(warehouse, "r2", {"c1": -1, "c2": -2, "hidden": 5, "removed": 6})
    load_sales(warehouse, "r3", {"c2": 20, "hidden": 50})

    withdraw_batch(warehouse, "r2")
    assert {*initial_folders} <= {*warehouse.snapshot().folders(REVENUE.table)}
    initial_rows = sorted(
        (client, gross, "r1") for client, gross in initial_sales.items()
    )
    later_rows = [("c2", 20, "r3"), ("hidden", 50, "r3")]
    assert read_stored_sales(warehouse) == sorted(
        [row for row in initial_rows if row[0] != "c2"] + later_rows
    )

    withdraw_batch(warehouse, "r3")
    assert warehouse.snapshot().folders(REVENUE.table) == initial_folders
    assert read_stored_sales(warehouse) == initial_rows
    rollback_log_df = (
        warehouse.snapshot().table(WITHDRAWALS_TABLE).drop("fact", "withdrawn_at")
    )
    assert rows_of(rollback_log_df) == [(1, 1, "r2"), (1, 1, "r3")]


@pytest.mark.parametrize("words, most", [(merge.SCREEN_WORDS, 120), (1, 10_000)])
def test_key_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(merge, "SCREEN_WORDS", words)
    df = spark.range(10_000).withColumn("label", when(col("id") % 200 == 0, "a"))
    keys_df = df.filter("id % 100 = 0")
    candidate_rows = rows_of(merge.prefilter_by_keys(df, keys_df, ["id", "label"]))
    assert {*rows_of(keys_df)} <= {*candidate_rows}
    assert len(candidate_rows) == len({*candidate_rows}) <= most


def test_rejects_incomplete_version_history(warehouse):
    load_sales(warehouse, "r1", {"acme": 1})
    with pytest.raises(ValueError, match="first load"):
        load_sales(warehouse, "r2", {"acme": 2}, keep_versions=True)
    with pytest.raises(LookupError, match="no versions"):
        withdraw_batch(warehouse, "r1")


def test_late_arriving_register_entry_is_merged_into_history_in_order(spark, warehouse):
    for received, unit in (
        (None, "Norte"),
        ("2024-09-01", "Sul"),
        ("2024-03-01", "Sul"),
    ):
        raw_sheets = {
            REGISTER_SHEET.name: sheet(
                spark, REGISTER_SHEET, ("CC", unit), received=received
            )
        }
        with warehouse.transaction() as transaction:
            update_history(transaction, clean_sheets(raw_sheets)[REGISTER_SHEET.name])
    history_df = warehouse.snapshot().table(CENTER_HISTORY)
    validity_cols = [col(name).cast("string") for name in ("valid_from", "valid_to")]
    assert rows_of(history_df, "version_no", "business_unit", *validity_cols) == [
        (1, "norte", None, "2024-03-01"),
        (2, "sul", "2024-03-01", None),
    ]
    overlapping_df = history_df.withColumn("valid_to", history_df.valid_to + 1)
    for invalid_df in (history_df.filter("version_no = 1"), overlapping_df):
        with pytest.raises(ConstraintViolation, match="overlap or leave a gap"):
            validate_history(invalid_df)
