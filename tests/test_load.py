"""Warehouse load tests using small, hand-written batches."""

import pytest
from pyspark.sql.functions import col, lit

from finmart.indicators.books import WarehouseBooks
from finmart.model import (
    BUDGET,
    BUSINESS_UNIT,
    CATEGORY,
    CLIENT,
    COSTS,
    DIMENSIONS,
    FACTS,
    RECEIVABLES,
    REGISTER_SHEET,
    REVENUE,
    TARGETS,
)
from finmart.quality.integrity import integrity_report
from finmart.sources.sheets import SchemaMismatch
from finmart.warehouse import load
from finmart.warehouse.audit import AUDIT_TABLE
from finmart.warehouse.constraints import (
    ConstraintViolation,
    validate_dimension_extension,
)
from finmart.warehouse.dimensions import read_members
from finmart.warehouse.load import LoadOptions, load_batch
from finmart.warehouse.staging import STAGING, Batch
from finmart.warehouse.store import Warehouse
from finmart.warehouse.views import labelled_fact, run_sql
from tests.helpers import executed_plan, rows_of, sheet

SALE_KEY = ("2024-01-05", "Norte", "Acme", "Mensal")


def make_batch_sheets(spark, rows_by_fact):
    return {
        f.sheet.name: sheet(spark, f.sheet, *rows) for f, rows in rows_by_fact.items()
    }


def stored(snapshot, fact):
    return rows_of(labelled_fact(snapshot, fact, "batch_id"))


@pytest.fixture(scope="module")
def states(spark, tmp_path_factory):
    """Load two batches and return the warehouse snapshot after each."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    first_batch = {
        REVENUE: [
            ("2024-01-05 09:00:00", "Norte", "Acme", "Mensal", 100, 10, 90),
            ("1/5/2024", " NORTE", "acme\t", "mensal", 70, 7, 63),
            ("2024-03-01", "Norte", "O'Hara", "Mensal", 100, 10, 95),
            ("2024-03-02", "Sul", None, "Mensal", 1, 0, 1),
        ],
        BUDGET: [("2024-01-01", "Custo", "Marketing", 500)],
        RECEIVABLES: [
            ("Acme", "2024-01-05", "2024-02-05", "Atrasado", 70, 3),
            ("Acme", "sem data", None, None, 5),
        ],
        TARGETS: [("Sul", 0.2), ("Leste", 0.3)],
    }
    second_batch = {
        REVENUE: [
            (*SALE_KEY, 80, None, 80),
            ("2024-01-06", "Leste", "Acme", "Mensal", 1, 0, 1),
        ],
        RECEIVABLES: [
            ("Acme", "2024-01-05", "2024-02-05", "Pago", 70, 3),
            ("Acme", None, None, None, 5),
        ],
    }
    snapshots = []
    for batch_id, rows_by_fact in (("b1", first_batch), ("b2", second_batch)):
        sheets = {
            **make_batch_sheets(spark, rows_by_fact),
            "notas": spark.createDataFrame([(" Oi ",)], ["texto"]),
        }
        load_batch(warehouse, sheets, Batch(batch_id), LoadOptions(verify=True))
        snapshots.append(warehouse.snapshot())
    return snapshots


def test_deduplicates_revenue_by_grain_and_preserves_source_net(states):
    assert stored(states[0], REVENUE) == [
        (20240105, "norte", "acme", "mensal", 70, 7, 63, "b1"),
        (20240301, "norte", "o'hara", "mensal", 100, 10, 95, "b1"),
    ]


def test_upsert_overwrites_with_nulls_and_retains_unmatched_rows(states):
    assert stored(states[1], REVENUE) == [
        (20240105, "norte", "acme", "mensal", 80, None, 80, "b2"),
        (20240106, "leste", "acme", "mensal", 1, 0, 1, "b2"),
        (20240301, "norte", "o'hara", "mensal", 100, 10, 95, "b1"),
    ]


def test_unaffected_partitions_and_fact_tables_are_not_rewritten(states):
    before, after = (snapshot.parts(REVENUE.table) for snapshot in states)
    assert after["202403"] == before["202403"] and after["202401"] != before["202401"]
    assert states[1].parts(BUDGET.table) == states[0].parts(BUDGET.table)


def test_business_units_are_loaded_from_rejected_revenue_rows_and_budget_categories(
    states,
):
    units_df = states[0].dimension(BUSINESS_UNIT)
    assert rows_of(units_df, "business_unit") == [("marketing",), ("norte",), ("sul",)]
    assert states[0].dimension(CATEGORY).isEmpty()


def test_dimension_members_retain_surrogate_keys_and_original_batch_id(states):
    before, after = (set(rows_of(read_members(snapshot))) for snapshot in states)
    assert before < after
    assert {member[:3] for member in after - before} == {
        ("dim_business_unit", "leste", "b2"),
        ("dim_date", "2024-01-06", "b2"),
        ("dim_status", "pago", "b2"),
    }


def test_target_for_unknown_unit_is_dropped_and_not_backfilled(states):
    assert [row[0] for row in stored(states[1], TARGETS)] == ["sul"]


def test_receivables_upsert_keeps_status_history_and_is_null_safe(states):
    assert stored(states[1], RECEIVABLES) == [
        ("acme", None, None, None, 5, None, "b2"),
        ("acme", 20240105, 20240205, "atrasado", 70, 3, "b1"),
        ("acme", 20240105, 20240205, "pago", 70, 3, "b2"),
    ]


def test_audit_counts_reconcile_with_staged_rows(states):
    audit_df = states[1].table(AUDIT_TABLE).filter(col("fact") == REVENUE.table)
    columns = ["batch_id", "staged", "rejected", "superseded", "inserted", "updated"]
    assert rows_of(audit_df, *columns) == [("b1", 4, 1, 1, 2, 0), ("b2", 2, 0, 0, 1, 1)]


def test_unknown_sheet_is_cleaned_and_staged(states):
    assert rows_of(states[1].table(STAGING.table("notas")), "texto", "batch_id") == [
        ("oi", "b2")
    ]


def test_query_parameters_prevent_sql_injection(states):
    statement = "SELECT count(*) FROM v_revenue WHERE client = :client"
    for client, expected in (("o'hara", 1), ("x' or '1'='1", 0)):
        assert run_sql(states[1], statement, {"client": client}).first()[0] == expected


def test_date_filter_on_view_uses_dynamic_partition_pruning(states):
    result_df = run_sql(
        states[1], "SELECT client FROM v_revenue WHERE accrual_date > DATE '2024-02-01'"
    )
    assert "dynamicpruning" in executed_plan(result_df)
    assert rows_of(result_df) == [("o'hara",)]


def test_batch_load_is_idempotent_except_for_load_timestamps(spark, warehouse):
    sheets = make_batch_sheets(
        spark, {RECEIVABLES: [("Acme", None, None, None, 5), ("Acme", "1/2/2024")]}
    )
    contents = []
    for _ in range(2):
        load_batch(warehouse, sheets, Batch("b1"), LoadOptions(keep_staged=True))
        snapshot = warehouse.snapshot()
        tables = map(snapshot.table, snapshot.table_names)
        contents.append([rows_of(table.drop("loaded_at")) for table in tables])
    assert contents[0] == contents[1]


def test_register_retains_entries_missing_from_later_batch(spark, warehouse):
    for entries in (
        [("A", "Norte"), ("B", "Norte", "A"), (None, "Sul")],
        [(" b", "Sul")],
    ):
        load_batch(
            warehouse, {REGISTER_SHEET.name: sheet(spark, REGISTER_SHEET, *entries)}
        )
    register_df = WarehouseBooks(warehouse.snapshot()).register()
    assert rows_of(register_df) == [("a", "norte", None), ("b", "sul", None)]


def test_failed_load_commits_no_facts_and_resumes_on_next_load(
    spark, warehouse, monkeypatch
):
    def fail_costs_upsert(transaction, fact, *args):
        if fact is COSTS:
            raise OSError("the executor was lost")
        return original_upsert_fact(transaction, fact, *args)

    original_upsert_fact = load.upsert_fact
    rows_by_fact = {
        REVENUE: [(*SALE_KEY, 1)],
        COSTS: [("2024-01-05", "Pessoal", "Fixa", "CC", 2)],
    }
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(load, "upsert_fact", fail_costs_upsert)
        load_batch(warehouse, make_batch_sheets(spark, rows_by_fact), Batch("b1"))
    snapshot_after_failure = warehouse.snapshot()
    assert CLIENT.table in snapshot_after_failure and not any(
        fact.table in snapshot_after_failure for fact in FACTS
    )

    load_batch(
        warehouse, make_batch_sheets(spark, {REVENUE: [(*SALE_KEY, 9)]}), Batch("b2")
    )
    assert rows_of(warehouse.snapshot().fact(COSTS), "amount", "batch_id") == [
        (2, "b1")
    ]
    assert rows_of(warehouse.snapshot().fact(REVENUE), "gross_revenue", "batch_id") == [
        (9, "b2")
    ]
    assert load.finish_open_batch(warehouse) is None
    with pytest.raises(LookupError, match="not in staging"):
        load.reload_batch(warehouse, "b0")


def test_schema_mismatch_is_rejected_before_any_write(spark, warehouse):
    valid_df = sheet(spark, REVENUE.sheet, (*SALE_KEY, 1))
    for invalid_df, message in (
        (valid_df.withColumn("impostos", lit(0.5)), "impostos is double"),
        (valid_df.drop("row_id"), "row_id is missing"),
        (valid_df.select("row_id"), "none of its columns"),
    ):
        with pytest.raises(SchemaMismatch, match=message):
            load_batch(warehouse, {REVENUE.sheet.name: invalid_df})
    assert warehouse.latest_version() == 0


def test_integrity_violations_are_reported_and_fail_verified_load(spark, warehouse):
    sheets = {
        REVENUE.sheet.name: sheet(spark, REVENUE.sheet, (*SALE_KEY, 1)).drop("impostos")
    }
    load_batch(warehouse, sheets)
    with warehouse.transaction() as transaction:
        orphan_df = transaction.fact(REVENUE).withColumn(
            "client_id", lit(-1).cast("long")
        )
        transaction.replace_periods(REVENUE.table, orphan_df.union(orphan_df), [202401])
    report_df = integrity_report(warehouse.snapshot()).filter(
        col("fact") == REVENUE.table
    )
    assert rows_of(report_df, "fact_rows", "orphan_rows", "doubled_grains") == [
        (2, 2, 1)
    ]
    with pytest.raises(ConstraintViolation, match="unknown ids"):
        load_batch(warehouse, sheets, Batch("b2"), LoadOptions(verify=True))
    assert load.abandon_open_batch(warehouse).batch_id == "b2"
    assert load.finish_open_batch(warehouse) is None

    transaction = warehouse.transaction()
    transaction.append(
        CLIENT.table, transaction.dimension(CLIENT).withColumn("client", lit("x"))
    )
    with pytest.raises(ConstraintViolation, match="dim_client has the id"):
        validate_dimension_extension(transaction, DIMENSIONS)
    renumbered_df = transaction.base.dimension(CLIENT).withColumn(
        "client_id", col("client_id") + 1
    )
    transaction.replace(CLIENT.table, renumbered_df)
    with pytest.raises(ConstraintViolation, match="renumbered 'acme'"):
        validate_dimension_extension(transaction, DIMENSIONS)
