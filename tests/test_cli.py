"""End-to-end CLI tests, from file ingestion to report output."""

import json
import shutil
from collections import Counter
from unittest import mock

import pytest

from finmart.cli import REPORTS, main
from finmart.indicators import dashboards
from finmart.indicators.books import WarehouseBooks
from finmart.model import BUDGET, DATED_FACTS
from finmart.plans.sql import statement_names
from finmart.streaming.monitors import ARRIVALS
from finmart.warehouse.store import Snapshot, Warehouse
from tests.awkward import write_awkward_tables
from tests.helpers import assert_matches_sql, rows_of
from tests.workbook_writer import build_workbook


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return a directory of source tables and a warehouse loaded from it."""
    data_dir = tmp_path_factory.mktemp("tables")
    location = str(tmp_path_factory.mktemp("warehouse"))
    write_awkward_tables(data_dir, seed=11)
    assert main(["load-tables", location, str(data_dir), "--keep-versions"], spark) == 0
    return str(data_dir), Warehouse(spark, location)


@pytest.mark.parametrize("name", sorted(REPORTS.keys() & statement_names()))
def test_warehouse_report_matches_reference_sql(loaded, name):
    data_dir, warehouse = loaded
    assert_matches_sql(
        REPORTS[name](WarehouseBooks(warehouse.snapshot())), data_dir, name
    )


def test_refresh_scans_each_fact_once_and_commits_atomically(spark, loaded):
    data_dir, warehouse = loaded
    with warehouse.transaction() as transaction:
        transaction.replace("operational_delinquency", spark.range(3))
    with mock.patch.object(
        Snapshot, "fact", autospec=True, side_effect=Snapshot.fact
    ) as fact_spy:
        assert main(["refresh-dashboards", warehouse.folder.location], spark) == 0
    assert Counter(call.args[1] for call in fact_spy.call_args_list) == Counter(
        DATED_FACTS
    )
    snapshot = warehouse.snapshot()
    assert snapshot.version == transaction.version + 1
    statements = {
        dashboards.INDICATOR_CARDS: "executive_dashboard_refresh",
        dashboards.CLIENT_SCORECARD: "operational_dashboard_refresh",
        "executive_summary": "executive_summary",
    }
    for name in (*dashboards.EXECUTIVE, *dashboards.OPERATIONAL):
        statement = statements.get(name, name.partition("_")[2])
        assert_matches_sql(snapshot.table(name), data_dir, statement)


@pytest.mark.parametrize(
    "statement, command",
    [
        ("revenue_as_of", "as-known revenue 2023-04-01 2026-04-01 --every 3"),
        ("delinquency_history", "as-known delinquency 2023-02-01 2026-04-01"),
        ("revenue_restatements", "restatements 2025-07-01"),
    ],
)
def test_point_in_time_reports_match_reference_sql(
    spark, loaded, tmp_path, statement, command
):
    (data_dir, warehouse), (name, *arguments) = loaded, command.split()
    main(
        [
            name,
            warehouse.folder.location,
            *arguments,
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert_matches_sql(spark.read.parquet(str(tmp_path / "out")), data_dir, statement)


def test_check_passes_on_valid_warehouse(spark, loaded, capsys):
    assert main(["check", loaded[1].folder.location], spark) == 0
    assert "fact_receivables" in capsys.readouterr().out


def test_report_applies_policy_file_and_writes_csv(spark, loaded, tmp_path):
    policy_path = tmp_path / "policy.json"
    output_path = str(tmp_path / "report")
    policy_path.write_text(json.dumps({"direct_categories": ["none of them"]}))
    options = ["--policy", str(policy_path), "--output", output_path, "--format", "csv"]
    main(["report", loaded[1].folder.location, "gross_margin", *options], spark)
    assert set(rows_of(spark.read.csv(output_path, header=True), "direct_costs")) == {
        ("0.00",)
    }


def test_monitor_and_predict_run_on_loaded_warehouse(spark, loaded, tmp_path, capsys):
    data_dir, warehouse = loaded
    for name in ("faturamento", "custos_despesas"):
        (tmp_path / f"{name}.parquet").mkdir()
        shutil.copy(f"{data_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    main(["monitor", warehouse.folder.location, str(tmp_path), "arrivals"], spark)
    assert_matches_sql(
        warehouse.snapshot().table(ARRIVALS), data_dir, "stream_arrival_monitor"
    )
    main(["predict", warehouse.folder.location, "revenue", "2024-02-01"], spark)
    assert "2024-04-01" in capsys.readouterr().out


def test_loads_csv_and_workbooks_and_reprocesses_batch(
    spark, warehouse, tmp_path, capsys
):
    def run_command(command, *arguments):
        assert (
            main([command, warehouse.folder.location, *map(str, arguments)], spark) == 0
        )
        return rows_of(
            warehouse.snapshot().fact(BUDGET), "date_id", "budget_amount", "batch_id"
        )

    headers = ["Data_Competencia", "Tipo", "Categoria", "Valor_Orcado"]
    csv_dir = tmp_path / "extracts"
    workbook_dir = tmp_path / "workbooks"
    csv_dir.mkdir()
    workbook_dir.mkdir()
    lines = [";".join(headers), "03/04/2024;Custo;Sul;1.500,0"]
    (csv_dir / "orcamento-2024.csv").write_text("\n".join(lines))
    sheets = {"Orçamento": [headers, ["2024-04-03", "custo", "SUL", 9]]}
    (workbook_dir / "abril.xlsx").write_bytes(build_workbook(sheets))

    csv_options = ["--separator", ";", "--decimal-mark", ",", "--day-first"]
    assert run_command("load-csv", csv_dir, *csv_options, "--batch-id=a") == [
        (20240403, 1500, "a")
    ]
    assert run_command(
        "load-workbooks", workbook_dir, "--keep-staged", "--batch-id=b"
    ) == [(20240403, 9, "b")]
    assert run_command("reprocess", "a", "--batch-id=c") == [(20240403, 1500, "c")]
    capsys.readouterr()
    statement = "SELECT budget_amount FROM v_budget WHERE business_unit = :unit"
    run_command("sql", statement, "--parameter", "unit", "sul", "--version", 6)
    assert "9.00" in capsys.readouterr().out


def test_report_fails_on_missing_warehouse(spark, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["report", str(tmp_path), "ebitda"], spark)
