"""Sources of the current fact data that indicators are computed from.

Every indicator is written once against :class:`FactSource`, and returns the same result whether
it reads raw sheets or a warehouse that has loaded them.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, year

from finmart.functions.dates import date_from_key, month_of
from finmart.functions.measures import total
from finmart.indicators.policy import Policy
from finmart.model import (
    FACTS,
    INVOICE_KEY,
    RECEIVABLES,
    RECENCY_COLUMNS,
    REGISTER_KEY,
    REGISTER_SHEET,
    Fact,
    Sheet,
)
from finmart.operators.cleaning import normalize_table
from finmart.operators.frames import join_null_safe
from finmart.operators.grain import (
    get_complete_rows,
    get_current_rows,
    drop_null_keys,
    latest_per_key,
)
from finmart.operators.lookup import with_natural_key
from finmart.runtime import checkpoint_to_parquet
from finmart.sources.sheets import read_sheet
from finmart.warehouse.register import read_register
from finmart.warehouse.store import Snapshot
from finmart.warehouse.versions import is_versioning_enabled, read_versions
from finmart.warehouse.views import fact_view


class FactSource(ABC):
    """Provides each fact's current row per grain key, and the policy for classifying its labels."""

    def __init__(self, spark: SparkSession, policy: Policy) -> None:
        self.spark = spark
        self.policy = policy

    @abstractmethod
    def current(self, fact: Fact) -> DataFrame:
        """Return a fact's current rows with their date, label, measure and recency columns."""

    @abstractmethod
    def register_entries(self) -> DataFrame:
        """Return the cleaned cost-center register rows, which may include superseded entries."""

    def versions(self, fact: Fact) -> DataFrame:
        """Return all row versions with a complete grain key, if this source retains history."""
        raise LookupError("these books keep only current rows")

    def traced(self, fact: Fact) -> DataFrame:
        """Return the current rows, with their ``source_file`` if lineage is available."""
        return self.current(fact)

    def arrivals(self, fact: Fact) -> DataFrame:
        """Return ``received_at`` for every available row of a fact's sheet."""
        return self.versions(fact).select("received_at")

    def size(self, fact: Fact) -> int:
        """Estimate how many rows a report on this fact has to read."""
        return self.arrivals(fact).count()

    def totals(self, fact: Fact, *group_cols: str) -> DataFrame:
        """Sum a dated fact's measures, grouped by any of its labels, ``month`` and ``year_no``.

        The result also includes ``fact_rows`` and ``last_day``; Spark prunes unused columns.
        """
        return _aggregate_fact(
            self.current(fact), fact, col(fact.dated_by.name), group_cols
        )

    def invoices(self) -> DataFrame:
        """Return the latest record for each invoice, to avoid double counting."""
        return latest_per_key(self.current(RECEIVABLES), INVOICE_KEY)

    def register(self) -> DataFrame:
        """Return ``business_unit`` and ``parent`` from the latest entry per ``cost_center``."""
        entries_df = drop_null_keys(self.register_entries(), REGISTER_KEY)
        return latest_per_key(entries_df, REGISTER_KEY).select(
            col("centro_custo").alias("cost_center"),
            col("unidade_negocio").alias("business_unit"),
            col("centro_pai").alias("parent"),
        )


class SheetFactSource(FactSource):
    """Fact source that cleans and deduplicates the raw sheets from ``reader`` on every access."""

    def __init__(
        self,
        spark: SparkSession,
        reader: Callable[[Sheet], DataFrame],
        policy: Policy = Policy(),
    ) -> None:
        super().__init__(spark, policy)
        self._read = reader

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, policy: Policy = Policy()
    ) -> SheetFactSource:
        return cls(spark, partial(read_sheet, spark, folder), policy)

    def versions(self, fact: Fact) -> DataFrame:
        return get_complete_rows(normalize_table(self._read(fact.sheet)), fact)

    def arrivals(self, fact: Fact) -> DataFrame:
        return self._read(fact.sheet).select("received_at")

    def current(self, fact: Fact) -> DataFrame:
        return get_current_rows(normalize_table(self._read(fact.sheet)), fact)

    def invoices(self) -> DataFrame:
        return latest_per_key(self.versions(RECEIVABLES), INVOICE_KEY)

    def register_entries(self) -> DataFrame:
        return normalize_table(self._read(REGISTER_SHEET))


class WarehouseBooks(FactSource):
    """Fact source that reads a committed warehouse snapshot."""

    def __init__(self, snapshot: Snapshot, policy: Policy = Policy()) -> None:
        super().__init__(snapshot.spark, policy)
        self._snapshot = snapshot

    def current(self, fact: Fact) -> DataFrame:
        return fact_view(self._snapshot, fact)

    def versions(self, fact: Fact) -> DataFrame:
        return read_versions(self._snapshot, fact)

    def traced(self, fact: Fact) -> DataFrame:
        if not is_versioning_enabled(self._snapshot):
            return self.current(fact)
        join_keys = [*fact.grain, *RECENCY_COLUMNS, "batch_id"]
        files_df = (
            self.versions(fact)
            .groupBy(*join_keys)
            .agg(F.max("source_file").alias("source_file"))
        )
        return join_null_safe(self.current(fact), files_df, join_keys, "left")

    def register_entries(self) -> DataFrame:
        return read_register(self._snapshot)

    def size(self, fact: Fact) -> int:
        return self._snapshot.table(fact.table, empty=fact.schema).count()

    def totals(self, fact: Fact, *group_cols: str) -> DataFrame:
        """Aggregate by surrogate key before looking up labels, to avoid joining raw fact rows."""
        links = {link.name: link for link in fact.links if link.name in group_cols}
        keys = tuple(
            links[name].id_column if name in links else name for name in group_cols
        )
        totals_df = self._totals_by_ids(fact, keys)
        for link in links.values():
            totals_df = with_natural_key(
                totals_df, link, self._snapshot.dimension
            ).drop(link.id_column)
        return totals_df

    def _totals_by_ids(self, fact: Fact, keys: tuple[str, ...]) -> DataFrame:
        date_col = date_from_key(col(fact.dated_by.id_column))
        return _aggregate_fact(self._snapshot.fact(fact), fact, date_col, keys)


class AggregatedFactSource(WarehouseBooks):
    """Fact source that lets multiple reports share a single scan of each fact table.

    The first report to need a fact materializes its monthly totals, or its latest invoice records,
    and later reports reuse the result. Instances are thread-safe.
    """

    def __init__(self, snapshot: Snapshot, policy: Policy = Policy()) -> None:
        super().__init__(snapshot, policy)
        self._stored: dict[str, DataFrame] = {}
        self._locks = {
            name: Lock() for name in ("invoices", *(fact.name for fact in FACTS))
        }

    def invoices(self) -> DataFrame:
        return self._once("invoices", super().invoices)

    def _totals_by_ids(self, fact: Fact, keys: tuple[str, ...]) -> DataFrame:
        monthly_grain = (
            "month",
            *(link.id_column for link in fact.links if not link.is_date),
        )
        monthly_df = self._once(
            fact.name, partial(super()._totals_by_ids, fact, monthly_grain)
        )
        return _aggregate_fact(
            monthly_df, fact, col("last_day"), keys, F.sum("fact_rows")
        )

    def _once(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        with self._locks[name]:
            if name not in self._stored:
                self._stored[name] = checkpoint_to_parquet(compute())
            return self._stored[name]


def _aggregate_fact(
    df: DataFrame,
    fact: Fact,
    date_col: Column,
    group_cols: tuple[str, ...],
    count_expr: Column | None = None,
) -> DataFrame:
    period_fns = {"month": month_of, "year_no": year}
    keys = [
        period_fns[name](date_col).alias(name) if name in period_fns else name
        for name in group_cols
    ]
    return df.groupBy(*keys).agg(
        *[total(measure).alias(measure) for measure in fact.measures],
        (count("*") if count_expr is None else count_expr).alias("fact_rows"),
        F.max(date_col).alias("last_day"),
    )
