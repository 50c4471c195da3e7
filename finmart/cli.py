"""Load deliveries into a finance warehouse, look after it, and report from it."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from finmart.indicators import (
    budget,
    costs,
    dashboards,
    hindsight,
    insights,
    profit,
    receivables,
    revenue,
    roll_rates,
)
from finmart.indicators.books import WarehouseBooks
from finmart.indicators.policy import Policy
from finmart.model import DIMENSIONS, REGISTER_SHEET, SHEETS
from finmart.models import forecast, late_payment, segments
from finmart.operators.history import Closings
from finmart.quality.amounts import suspicious_amounts
from finmart.quality.integrity import integrity_report
from finmart.quality.register import register_issues
from finmart.runtime import checkpoint
from finmart.session import build_session
from finmart.sources.database import Database
from finmart.sources.extracts import DECIMAL_MARKS, ENCODINGS, CsvSettings
from finmart.sources.sheets import read_sheet, read_tables
from finmart.streaming import monitors
from finmart.streaming.loads import start_workbook_load
from finmart.streaming.runner import Pace
from finmart.warehouse import file_loads, load, publishing, upkeep, versions, withdrawal
from finmart.warehouse.audit import AUDIT_TABLE
from finmart.warehouse.changes import fact_changes
from finmart.warehouse.constraints import validate_dimensions
from finmart.warehouse.folder import Folder
from finmart.warehouse.staging import Batch
from finmart.warehouse.store import Snapshot, Warehouse
from finmart.warehouse.views import run_sql

Arguments = argparse.Namespace
CommandHandler = Callable[[Warehouse, Arguments], int | None]

REPORTS = {
    report.__name__: report
    for report in (
        revenue.gross_revenue,
        revenue.net_revenue,
        revenue.revenue_mom,
        revenue.revenue_yoy,
        revenue.average_ticket,
        revenue.revenue_by_unit,
        revenue.revenue_trend,
        revenue.ytd_vs_prior_year,
        revenue.client_concentration,
        revenue.revenue_bridge,
        revenue.client_retention,
        profit.gross_margin,
        profit.ebitda,
        profit.net_margin,
        profit.operating_costs,
        profit.executive_summary,
        profit.unit_income_statement,
        profit.client_profitability,
        costs.expense_breakdown,
        costs.costs_by_unit,
        costs.cost_outliers,
        costs.recurring_cost_changes,
        costs.cost_center_rollup,
        budget.actual_vs_budget,
        budget.budget_adherence,
        budget.budget_overruns,
        budget.budget_outlook,
        budget.target_attainment,
        receivables.receivables_current,
        receivables.delinquency,
        receivables.receivables_aging,
        receivables.days_late_quantiles,
        roll_rates.receivables_roll_rates,
        roll_rates.bad_debt_allowance,
        roll_rates.collections_forecast,
        hindsight.revenue_versions,
        insights.executive_insights,
        segments.client_segments,
        register_issues,
        suspicious_amounts,
    )
}
PREDICTIONS = {
    "revenue": forecast.revenue_forecast,
    "late-payment": late_payment.late_payment_risk,
}
HISTORICAL_REPORTS = {
    "revenue": hindsight.revenue_as_of,
    "delinquency": hindsight.delinquency_history,
    "days-outstanding": hindsight.days_sales_outstanding,
}
MONITORS = ("revenue", "overdue", "overruns", "arrivals")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("finmart").setLevel(logging.INFO)
    warehouse = Warehouse(spark or build_session(), arguments.warehouse)
    return arguments.command(warehouse, arguments) or 0


def load_workbooks(warehouse: Warehouse, arguments: Arguments) -> None:
    """Stage every sheet of a folder of XLSX workbooks and load the known ones, as one batch."""
    batch = file_loads.load_workbooks(
        warehouse.spark,
        arguments.folder,
        arguments.warehouse,
        batch=_build_batch(arguments),
        options=_build_load_options(arguments),
        day_first=arguments.day_first,
    )
    _show_audit(warehouse, batch)


def load_csv(warehouse: Warehouse, arguments: Arguments) -> None:
    """Load a folder of CSV extracts as one batch."""
    settings = CsvSettings(
        arguments.sheet,
        arguments.encoding,
        arguments.separator,
        arguments.decimal_mark,
        arguments.day_first,
    )
    batch = file_loads.load_extracts(
        warehouse.spark,
        arguments.folder,
        settings,
        arguments.warehouse,
        batch=_build_batch(arguments),
        options=_build_load_options(arguments),
    )
    _show_audit(warehouse, batch)


def load_tables(warehouse: Warehouse, arguments: Arguments) -> None:
    """Load the <sheet>.parquet tables of a folder as one batch."""
    folder = Folder(warehouse.spark, arguments.folder)
    names = [name for name in SHEETS if folder.exists(f"{name}.parquet")]
    if not names:
        raise SystemExit(
            f"{arguments.folder} holds none of the sheets {', '.join(SHEETS)}"
        )
    sheets = read_tables(warehouse.spark, arguments.folder, names)
    batch = _build_batch(arguments)
    options = _build_load_options(arguments)
    load.load_batch(warehouse, sheets, batch, options, day_first=arguments.day_first)
    _show_audit(warehouse, batch)


def stage_workbooks(warehouse: Warehouse, arguments: Arguments) -> None:
    """Stage every sheet of a folder of workbooks, known or not, without loading facts."""
    file_loads.stage_workbooks(
        warehouse.spark,
        arguments.folder,
        arguments.warehouse,
        day_first=arguments.day_first,
    )


def watch_workbooks(warehouse: Warehouse, arguments: Arguments) -> None:
    """Load the workbooks that are new in a folder, once or at every --interval."""
    pace = Pace(arguments.interval, arguments.files_per_increment)
    stream = start_workbook_load(
        warehouse, arguments.folder, pace, day_first=arguments.day_first
    )
    stream.awaitTermination()


def monitor(warehouse: Warehouse, arguments: Arguments) -> None:
    """Update a live indicator from new files in a folder's <sheet>.parquet tables."""
    folder = arguments.folder
    policy = arguments.policy
    pace = Pace(arguments.interval, arguments.files_per_increment)
    if arguments.name == "revenue":
        stream = monitors.start_revenue_kpis(warehouse, folder, pace)
    elif arguments.name == "overdue":
        stream = monitors.start_overdue_balances(warehouse, folder, pace, policy)
    elif arguments.name == "overruns":
        register = read_sheet(warehouse.spark, folder, REGISTER_SHEET)
        stream = monitors.start_budget_overruns(
            warehouse, folder, register, pace, policy
        )
    else:
        stream = monitors.start_arrival_monitor(warehouse, folder, pace)
    stream.awaitTermination()


def resume(warehouse: Warehouse, arguments: Arguments) -> None:
    """Finish the batch that a stopped load left open."""
    batch = (load.abandon_open_batch if arguments.abandon else load.finish_open_batch)(
        warehouse
    )
    print(f"closed batch {batch.batch_id}" if batch else "no batch is open")


def reprocess(warehouse: Warehouse, arguments: Arguments) -> None:
    """Load a staged batch again under a new batch id."""
    options = load.LoadOptions(verify=arguments.verify)
    batch = load.reload_batch(
        warehouse, arguments.staged_batch, _build_batch(arguments), options
    )
    _show_audit(warehouse, batch)


def withdraw(warehouse: Warehouse, arguments: Arguments) -> None:
    """Take a batch back out of the facts, restoring what it overwrote."""
    withdrawal.withdraw_batch(warehouse, arguments.batch)
    warehouse.snapshot().table(withdrawal.WITHDRAWALS_TABLE, [arguments.batch]).show(
        truncate=False
    )


def publish(warehouse: Warehouse, arguments: Arguments) -> None:
    """Bring the dimensions and facts in a relational database up to date."""
    database = Database(**json.loads(Path(arguments.connection).read_text("utf-8")))
    publishing.publish(_require_snapshot(warehouse), database, arguments.batch)


def check(warehouse: Warehouse, arguments: Arguments) -> int:
    """Show the integrity report, and fail if the stored tables are damaged."""
    snapshot = _require_snapshot(warehouse)
    findings = checkpoint(integrity_report(snapshot))
    findings.show()
    validate_dimensions(snapshot, DIMENSIONS)
    return 0 if findings.filter("orphan_rows + doubled_grains > 0").isEmpty() else 1


def refresh_dashboards(warehouse: Warehouse, arguments: Arguments) -> None:
    """Rebuild the tables of both dashboards from the latest state."""
    _require_snapshot(warehouse)
    tables = {**dashboards.EXECUTIVE, **dashboards.OPERATIONAL}
    dashboards.refresh_dashboard(warehouse, tables, arguments.policy)


def report(warehouse: Warehouse, arguments: Arguments) -> None:
    """Compute one indicator."""
    books = WarehouseBooks(
        _require_snapshot(warehouse, arguments.version), arguments.policy
    )
    _write_or_show(REPORTS[arguments.name](books), arguments)


def lineage(warehouse: Warehouse, arguments: Arguments) -> None:
    """Trace every version of every fact row back to its file, sheet and row."""
    _write_or_show(
        versions.lineage(_require_snapshot(warehouse, arguments.version)), arguments
    )


def as_known(warehouse: Warehouse, arguments: Arguments) -> None:
    """Show figures as they were known on the first days of earlier months."""
    books = WarehouseBooks(
        _require_snapshot(warehouse, arguments.version), arguments.policy
    )
    closings = Closings(arguments.first, arguments.last, arguments.every)
    _write_or_show(HISTORICAL_REPORTS[arguments.name](books, closings), arguments)


def restatements(warehouse: Warehouse, arguments: Arguments) -> None:
    """List the revenue figures that deliveries from a day on have changed."""
    books = WarehouseBooks(_require_snapshot(warehouse, arguments.version))
    _write_or_show(hindsight.revenue_restatements(books, arguments.since), arguments)


def predict(warehouse: Warehouse, arguments: Arguments) -> None:
    """Forecast each unit's revenue, or score the invoices issued, from a day on."""
    books = WarehouseBooks(_require_snapshot(warehouse, arguments.version))
    _write_or_show(PREDICTIONS[arguments.name](books, arguments.start), arguments)


def sql(warehouse: Warehouse, arguments: Arguments) -> None:
    """Run a statement over the tables and the v_<fact> views."""
    snapshot = _require_snapshot(warehouse, arguments.version)
    rows = run_sql(snapshot, arguments.statement, dict(arguments.parameter))
    _write_or_show(rows, arguments, sort=False)


def changes(warehouse: Warehouse, arguments: Arguments) -> None:
    """Show which months of which facts have changed since an earlier version."""
    later = _require_snapshot(warehouse, arguments.version)
    _write_or_show(fact_changes(warehouse.snapshot(arguments.since), later), arguments)


def tidy(warehouse: Warehouse, arguments: Arguments) -> None:
    """Compact scattered tables, and print the folders that may be deleted."""
    upkeep.compact(warehouse)
    for folder in upkeep.find_unused_folders(warehouse, arguments.keep_versions):
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="finmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: CommandHandler, *groups: Callable[[argparse.ArgumentParser], None]
    ):
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(command=run)
        sub.add_argument("warehouse", help="the warehouse's folder")
        for add_group in groups:
            add_group(sub)
        return sub.add_argument

    command(load_workbooks, _input, _loading, _keeping)
    command(load_tables, _input, _loading, _keeping)
    add = command(load_csv, _input, _loading, _keeping)
    add(
        "--sheet",
        help="the sheet that all files hold (default: taken from each file's name)",
    )
    add("--encoding", choices=ENCODINGS, default=CsvSettings.text_encoding)
    add("--separator", default=CsvSettings.field_separator)
    add("--decimal-mark", choices=DECIMAL_MARKS, default=CsvSettings.decimal_mark)
    command(stage_workbooks, _input)
    command(watch_workbooks, _input, _pacing)
    add = command(monitor, _pacing, _accounting)
    add("folder", help="the folder of delivered tables")
    add("name", choices=MONITORS)
    add = command(resume)
    add("--abandon", action="store_true", help="give the batch up instead")
    add = command(reprocess, _loading)
    add("staged_batch", help="the id of a batch that is still in staging")
    add = command(withdraw)
    add("batch", help="the id of the faulty batch")
    add = command(publish)
    add("connection", help="a JSON file with the JDBC url and its properties")
    add(
        "--batch",
        action="append",
        default=[],
        help="send only this batch's rows (default: all)",
    )
    command(check)
    command(refresh_dashboards, _accounting)
    add = command(report, _accounting, _reading)
    add("name", choices=REPORTS)
    command(lineage, _reading)
    add = command(as_known, _accounting, _reading)
    add("name", choices=HISTORICAL_REPORTS)
    add("first", type=date.fromisoformat)
    add("last", type=date.fromisoformat)
    add("--every", type=int, default=1, help="the months from one day to the next")
    add = command(restatements, _reading)
    add("since", type=date.fromisoformat)
    add = command(predict, _reading)
    add("name", choices=PREDICTIONS)
    add(
        "start",
        type=date.fromisoformat,
        help="only what lies before this day is learned from",
    )
    add = command(sql, _reading)
    add("statement")
    add("--parameter", nargs=2, action="append", default=[], metavar=("NAME", "VALUE"))
    add = command(changes, _reading)
    add(
        "since",
        type=int,
        help="the earlier version; every load logs the version it commits",
    )
    add = command(tidy)
    add("--keep-versions", type=int, default=upkeep.RETAINED_VERSIONS)
    return parser


def _input(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("folder", help="the folder of delivered files")
    parser.add_argument(
        "--day-first", action="store_true", help="read 03/04/2025 as 3 April"
    )


def _loading(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--batch-id", help="default: a fresh UUID")
    parser.add_argument(
        "--verify", action="store_true", help="check all keys before each commit"
    )


def _keeping(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--keep-staged", action="store_true", help="keep earlier batches staged"
    )
    hint = (
        "from the first load on, keep every version of a row for tracing and withdrawal"
    )
    parser.add_argument("--keep-versions", action="store_true", help=hint)


def _pacing(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--interval", help="such as '5 minutes' (default: stop when caught up)"
    )
    parser.add_argument("--files-per-increment", type=int)


def _accounting(parser: argparse.ArgumentParser) -> None:
    def policy_file(path: str) -> Policy:
        return Policy(**json.loads(Path(path).read_text("utf-8")))

    hint = "a JSON file naming cost classes, paid statuses and budget types"
    parser.add_argument("--policy", type=policy_file, default=Policy(), help=hint)


def _reading(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--version", type=int, help="read an earlier state of the warehouse"
    )
    parser.add_argument(
        "--output", help="write all rows to this new folder instead of a preview"
    )
    parser.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )


def _build_batch(arguments: Arguments) -> Batch:
    return Batch(arguments.batch_id) if arguments.batch_id else Batch()


def _build_load_options(arguments: Arguments) -> load.LoadOptions:
    return load.LoadOptions(
        keep_staged=arguments.keep_staged,
        keep_versions=arguments.keep_versions,
        verify=arguments.verify,
    )


def _require_snapshot(warehouse: Warehouse, version: int | None = None) -> Snapshot:
    if not warehouse.latest_version():
        raise SystemExit(f"there is no warehouse at {warehouse.folder.location}")
    return warehouse.snapshot(version)


def _show_audit(warehouse: Warehouse, batch: Batch) -> None:
    snapshot = warehouse.snapshot()
    if AUDIT_TABLE in snapshot:
        audit = snapshot.table(AUDIT_TABLE)
        audit.filter(audit.batch_id == batch.batch_id).show(truncate=False)


def _write_or_show(rows: DataFrame, arguments: Arguments, *, sort: bool = True) -> None:
    if arguments.output:
        rows.write.save(arguments.output, arguments.format, header=True)
    else:
        (rows.orderBy(*rows.columns) if sort else rows).show(truncate=False)
