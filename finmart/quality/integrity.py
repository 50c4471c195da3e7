"""Data integrity checks for a loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from finmart.model import FACTS, REVENUE, Fact
from finmart.operators.frames import union_by_name
from finmart.operators.grain import fact_rows
from finmart.operators.lookup import with_validation_flags
from finmart.warehouse.constraints import fact_violations
from finmart.warehouse.staging import STAGING
from finmart.warehouse.store import Snapshot

INTEGRITY_METRICS = (
    "fact_rows",
    "incomplete_rows",
    "unknown_unit_rows",
    "net_mismatches",
    "orphan_rows",
    "doubled_grains",
)


def integrity_report(snapshot: Snapshot) -> DataFrame:
    """Return one row of ``INTEGRITY_METRICS`` per fact, with 0 for checks that don't apply.

    Rejected rows are counted from staging. Orphaned foreign keys and duplicate grain keys indicate
    corrupt warehouse tables; the other findings are source data issues for the sending offices.
    """
    is_net_mismatch = col("net_revenue") != col("gross_revenue") - col("taxes")
    metric_dfs = [
        *[fact_violations(snapshot, fact, snapshot.fact(fact)) for fact in FACTS],
        *[_count_rejected_rows(snapshot, fact) for fact in FACTS],
        snapshot.fact(REVENUE).agg(
            lit(REVENUE.table).alias("fact"),
            count_if(is_net_mismatch).alias("net_mismatches"),
        ),
    ]
    counts = [coalesce(F.sum(name), lit(0)).alias(name) for name in INTEGRITY_METRICS]
    return union_by_name(metric_dfs).groupBy("fact").agg(*counts)


def _count_rejected_rows(snapshot: Snapshot, fact: Fact) -> DataFrame:
    staged_df = snapshot.table(STAGING.table(fact.sheet.name), empty=fact.sheet.schema)
    is_complete = col("complete")
    return with_validation_flags(
        fact_rows(staged_df, fact), fact, snapshot.dimension
    ).agg(
        lit(fact.table).alias("fact"),
        count_if(~is_complete).alias("incomplete_rows"),
        count_if(is_complete & ~col("accepted")).alias("unknown_unit_rows"),
    )
