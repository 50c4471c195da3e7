"""Streaming indicators, each stored in a table that is updated after every micro-batch.

A correction may arrive years late and must replace the original row, not add to it. No watermark
can bound that state, so it doesn't belong in Spark's state store. Each monitor instead keeps
its current rows in a table partitioned by month, upserts each micro-batch, and recomputes the
indicator only for the affected keys. Each running monitor needs its own warehouse.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from finmart.functions.dates import month_index, parse_timestamp, period_key
from finmart.indicators.books import FactSource
from finmart.indicators.budget import budget_overruns
from finmart.indicators.costs import aggregate_costs_with_unit, with_business_unit
from finmart.indicators.policy import Policy
from finmart.indicators.receivables import overdue_balances
from finmart.indicators.revenue import billing
from finmart.model import (
    BUDGET,
    COSTS,
    INVOICE_KEY,
    PERIOD_COLUMN,
    RECEIVABLES,
    REVENUE,
    Fact,
)
from finmart.operators.cleaning import is_blank_row, normalize_table
from finmart.operators.frames import any_of, union_by_name
from finmart.operators.grain import (
    get_complete_rows,
    fact_date,
    fact_rows,
    latest_per_key,
)
from finmart.operators.merge import MergePrecedence
from finmart.runtime import checkpoint, map_concurrently, run_concurrently
from finmart.streaming.runner import Pace, start_stream, stream_sheet
from finmart.warehouse.keyed import PreparedUpsert, prepare_upsert, replace_keys
from finmart.warehouse.staging import Batch
from finmart.warehouse.store import Snapshot, Transaction, Warehouse

REVENUE_KPIS = "live_revenue_kpis"
OVERDUE_BALANCES = "live_overdue_balances"
OVERDUE_INVOICES = "live_overdue_invoices"
BUDGET_OVERRUNS = "live_budget_overruns"
ARRIVALS = "live_arrivals"

_UNDATED_PERIOD = 0
_UNIT_PERIOD_KEYS = (PERIOD_COLUMN, "business_unit")

Upserts = Mapping[Fact, PreparedUpsert]


def start_revenue_kpis(
    warehouse: Warehouse, folder: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain each unit's monthly revenue, billed clients and average ticket in ``REVENUE_KPIS``."""

    def refresh(transaction: Transaction, upserts: Upserts) -> None:
        revenue_upsert = upserts[REVENUE]
        affected_keys = revenue_upsert.rows.select(*_UNIT_PERIOD_KEYS).distinct()
        state_df = revenue_upsert.applied_to(transaction.base, revenue_upsert.periods)
        affected_df = state_df.join(affected_keys, affected_keys.columns, "left_semi")
        kpis = billing(
            _MonitorState(warehouse.spark, {REVENUE: affected_df}),
            "month",
            "business_unit",
        )
        replace_keys(
            transaction,
            REVENUE_KPIS,
            affected_keys,
            _with_period(kpis),
            revenue_upsert.periods,
        )

    return _start_monitor(
        warehouse, folder, REVENUE_KPIS, {REVENUE: REVENUE.grain}, refresh, pace
    )


def start_overdue_balances(
    warehouse: Warehouse, folder: str, pace: Pace = Pace(), policy: Policy = Policy()
) -> StreamingQuery:
    """Maintain overdue invoices in ``OVERDUE_INVOICES`` and client totals in ``OVERDUE_BALANCES``."""

    def refresh(transaction: Transaction, upserts: Upserts) -> None:
        changed_df = upserts[RECEIVABLES].rows
        periods = upserts[RECEIVABLES].periods
        invoice_keys = changed_df.select(*INVOICE_KEY)
        overdue_df = changed_df.filter(policy.is_overdue())
        replace_keys(transaction, OVERDUE_INVOICES, invoice_keys, overdue_df, periods)
        client_keys = changed_df.select("client").distinct()
        client_invoices = transaction.table(OVERDUE_INVOICES).join(
            client_keys, "client", "left_semi"
        )
        balances = overdue_balances(client_invoices).withColumn(
            PERIOD_COLUMN, lit(_UNDATED_PERIOD)
        )
        replace_keys(
            transaction, OVERDUE_BALANCES, client_keys, balances, [_UNDATED_PERIOD]
        )

    keys_by_fact = {RECEIVABLES: INVOICE_KEY}
    return _start_monitor(
        warehouse, folder, OVERDUE_BALANCES, keys_by_fact, refresh, pace
    )


def start_budget_overruns(
    warehouse: Warehouse,
    folder: str,
    register: DataFrame,
    pace: Pace = Pace(),
    policy: Policy = Policy(),
) -> StreamingQuery:
    """Track the units that exceed their monthly cost budget in ``BUDGET_OVERRUNS``.

    Costs and budget are read as one stream, so a correction to either can remove an overrun.
    ``register`` is the raw cost-center register, which is assumed to be static.
    """
    register_df = normalize_table(register)

    def refresh(transaction: Transaction, upserts: Upserts) -> None:
        costs_upsert = upserts[COSTS]
        budget_upsert = upserts[BUDGET]
        periods = {*costs_upsert.periods, *budget_upsert.periods}
        changed_state = _MonitorState(
            warehouse.spark, {COSTS: costs_upsert.rows}, register_df
        )
        changes = (
            aggregate_costs_with_unit(changed_state, PERIOD_COLUMN),
            budget_upsert.rows,
        )
        affected_keys = checkpoint(
            union_by_name(df.select(*_UNIT_PERIOD_KEYS) for df in changes).distinct()
        )
        costs_df = with_business_unit(
            costs_upsert.applied_to(transaction.base, periods), changed_state
        )
        budget_df = budget_upsert.applied_to(transaction.base, periods)
        rows_by_fact = {
            COSTS: costs_df.join(
                affected_keys, affected_keys.columns, "left_semi"
            ).drop("business_unit"),
            BUDGET: budget_df.join(affected_keys, affected_keys.columns, "left_semi"),
        }
        overruns = budget_overruns(
            _MonitorState(warehouse.spark, rows_by_fact, register_df, policy)
        )
        replace_keys(
            transaction, BUDGET_OVERRUNS, affected_keys, _with_period(overruns), periods
        )

    keys_by_fact = {fact: fact.grain for fact in (COSTS, BUDGET)}
    return _start_monitor(
        warehouse, folder, BUDGET_OVERRUNS, keys_by_fact, refresh, pace
    )


def start_arrival_monitor(
    warehouse: Warehouse,
    folder: str,
    pace: Pace = Pace(),
    facts: Collection[Fact] = (REVENUE, COSTS),
) -> StreamingQuery:
    """Count total, blank, incomplete and late rows per sheet and arrival date in ``ARRIVALS``.

    A row is late if it arrives two or more calendar months after its fact date. Counts only
    increase and there is one row per sheet and day, so this is a plain streaming aggregation.
    """
    arrivals_df = union_by_name(
        _flag_arrivals(stream_sheet(warehouse.spark, folder, fact.sheet, pace), fact)
        for fact in facts
    )
    counts_df = arrivals_df.groupBy("sheet", "arrival_date").agg(
        count("*").alias("row_count"),
        *[
            count_if(flag).alias(f"{flag}_rows")
            for flag in ("blank", "incomplete", "late")
        ],
    )

    def process_batch(
        transaction: Transaction, batch_df: DataFrame, batch: Batch
    ) -> None:
        transaction.replace(ARRIVALS, batch_df)

    return start_stream(
        warehouse, ARRIVALS, counts_df, process_batch, pace, output_mode="complete"
    )


class _MonitorState(FactSource):
    """Fact source over the current rows a monitor uses to recompute part of its indicator."""

    def __init__(
        self,
        spark: SparkSession,
        rows: Mapping[Fact, DataFrame],
        register_entries: DataFrame | None = None,
        policy: Policy = Policy(),
    ) -> None:
        super().__init__(spark, policy)
        self._rows = rows
        self._register_entries = register_entries

    def current(self, fact: Fact) -> DataFrame:
        return self._rows[fact]

    def register_entries(self) -> DataFrame:
        if self._register_entries is None:
            raise LookupError("this monitor has no cost-center register")
        return self._register_entries


def _start_monitor(
    warehouse: Warehouse,
    folder: str,
    name: str,
    keys_by_fact: Mapping[Fact, Sequence[str]],
    refresh: Callable[[Transaction, Upserts], None],
    pace: Pace,
) -> StreamingQuery:
    """Start a stream that upserts each fact's latest row per key and runs ``refresh`` concurrently."""
    streams = {fact: _stream(warehouse, folder, fact, pace) for fact in keys_by_fact}

    def process_batch(
        transaction: Transaction, batch_df: DataFrame, batch: Batch
    ) -> None:
        def prepare_fact_upsert(fact: Fact) -> PreparedUpsert:
            fact_df = batch_df.filter(col("fact") == fact.name).select(
                *streams[fact].columns
            )
            return _prepare_state_upsert(
                transaction.base,
                f"{name}_{fact.name}",
                fact,
                fact_df,
                keys_by_fact[fact],
            )

        upserts = dict(
            zip(
                keys_by_fact,
                map_concurrently(warehouse.spark, prepare_fact_upsert, keys_by_fact),
            )
        )
        writes = [partial(upsert.write, transaction) for upsert in upserts.values()]
        run_concurrently(
            warehouse.spark, partial(refresh, transaction, upserts), *writes
        )

    stream_df = union_by_name(
        df.withColumn("fact", lit(fact.name)) for fact, df in streams.items()
    )
    return start_stream(warehouse, name, stream_df, process_batch, pace)


def _stream(warehouse: Warehouse, folder: str, fact: Fact, pace: Pace) -> DataFrame:
    """Stream only the raw columns a fact needs; Spark cannot prune a micro-batch after reading it."""
    columns = [*(link.source for link in fact.links), *fact.measures.values()]
    raw_df = stream_sheet(warehouse.spark, folder, fact.sheet, pace)
    return raw_df.select(*columns, "received_at", "row_id")


def _prepare_state_upsert(
    snapshot: Snapshot, table: str, fact: Fact, raw_df: DataFrame, keys: Sequence[str]
) -> PreparedUpsert:
    """Prepare an upsert of the micro-batch rows that are newer than those in the state ``table``."""
    cleaned_df = normalize_table(raw_df)
    period = period_key(fact_date(fact))
    periods = [
        row[0]
        for row in fact_rows(cleaned_df, fact).select(period).distinct().collect()
    ]
    latest_df = latest_per_key(get_complete_rows(cleaned_df, fact), keys).withColumn(
        PERIOD_COLUMN, period
    )
    return prepare_upsert(
        snapshot, table, latest_df, keys, periods, MergePrecedence.NEWEST_ROW
    )


def _with_period(monthly_df: DataFrame) -> DataFrame:
    return monthly_df.withColumn(PERIOD_COLUMN, period_key(col("month")))


def _flag_arrivals(raw_df: DataFrame, fact: Fact) -> DataFrame:
    event_time = parse_timestamp(col(fact.dated_by.source))
    required_columns = [
        event_time if link.is_date else col(link.source) for link in fact.required_links
    ]
    is_incomplete = any_of(column.isNull() for column in required_columns)
    months_late = month_index("received_at") - month_index(event_time)
    return raw_df.select(
        lit(fact.sheet.name).alias("sheet"),
        col("received_at").cast("date").alias("arrival_date"),
        is_blank_row(raw_df).alias("blank"),
        (is_incomplete & ~is_blank_row(raw_df)).alias("incomplete"),
        (months_late >= 2).alias("late"),
    )
