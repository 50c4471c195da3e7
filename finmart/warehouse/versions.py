"""Version history of every accepted fact row, with its source and batch.

Fact tables hold one row per grain key. If versioning is enabled on the first load, the warehouse
also retains every row version, so figures can be traced to their source and batches withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, StructType

from finmart.model import (
    FACTS,
    INTEGER,
    LINEAGE_COLUMNS,
    ORIGIN_COLUMNS,
    PROVENANCE_COLUMNS,
    TEXT,
    Fact,
    build_schema,
)
from finmart.operators.frames import union_by_name
from finmart.operators.grain import fact_rows, latest_first_order
from finmart.operators.lookup import with_validation_flags
from finmart.operators.ranking import RankingSpec, rank_groups
from finmart.runtime import map_concurrently
from finmart.warehouse.staging import Batch
from finmart.warehouse.store import Snapshot, Transaction

_VERSIONING_KEY = "keeps_versions"


def versions_table(fact: Fact) -> str:
    """Return the name of a fact's version history table, which has one part per batch."""
    return f"versions_{fact.name}"


def is_versioning_enabled(snapshot: Snapshot) -> bool:
    """Return whether the warehouse retains the full version history of its fact rows."""
    return snapshot.notes.get(_VERSIONING_KEY, False)


def enable_versioning(transaction: Transaction) -> None:
    """Enable versioning for this and all later loads.

    Raises ``ValueError`` if facts were already loaded without it, as the history would have a gap.
    """
    if not is_versioning_enabled(transaction) and any(
        fact.table in transaction for fact in FACTS
    ):
        raise ValueError("versions can only be kept from a warehouse's first load on")
    transaction.notes[_VERSIONING_KEY] = True


def add_versions(
    transaction: Transaction, fact: Fact, staged_df: DataFrame, batch: Batch
) -> None:
    """Append accepted staged rows to the fact's history. ``load_no`` increases with each load."""
    accepted_df = with_validation_flags(
        fact_rows(staged_df, fact), fact, transaction.dimension
    ).filter("accepted")
    versions_df = batch.stamp(accepted_df).withColumn(
        "load_no", lit(transaction.version)
    )
    transaction.append(
        versions_table(fact), versions_df.to(_schema(fact)), part=batch.batch_id
    )


def read_versions(snapshot: Snapshot, fact: Fact) -> DataFrame:
    """Read all versions of a fact's rows, with dates and labels instead of surrogate keys."""
    if not is_versioning_enabled(snapshot):
        raise LookupError(
            "this warehouse doesn't keep versions; its first load must ask for that"
        )
    return snapshot.table(versions_table(fact), empty=_schema(fact))


def lineage(snapshot: Snapshot) -> DataFrame:
    """Return every fact row version with its file, sheet, row and batch, ranked newest first."""

    def build_fact_lineage(fact: Fact) -> DataFrame:
        versions_df = read_versions(snapshot, fact)
        lead_columns = {"previous_amount": fact.main_amount}
        ranking = RankingSpec(
            latest_first_order(versions_df), "recency_rank", following=lead_columns
        )
        return rank_groups(versions_df, fact.grain, ranking).select(
            lit(fact.table).alias("fact"),
            "source_kind",
            "file_id",
            col("source_file").alias("file_name"),
            *["sheet_name", "row_no", "batch_id"],
            col(fact.main_amount).alias("amount"),
            col("recency_rank").cast("int"),
            "previous_amount",
        )

    return union_by_name(map_concurrently(snapshot.spark, build_fact_lineage, FACTS))


def _schema(fact: Fact) -> StructType:
    natural_keys = {
        link.name: DateType() if link.is_date else TEXT for link in fact.links
    }
    measures = {name: fact.schema[name].dataType for name in fact.measures}
    return build_schema(
        {
            **natural_keys,
            **measures,
            **PROVENANCE_COLUMNS,
            **ORIGIN_COLUMNS,
            **LINEAGE_COLUMNS,
            "load_no": INTEGER,
        }
    )
