"""Outlier detection for amounts, to catch errors such as a misplaced decimal separator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from finmart.functions.measures import safe_divide
from finmart.indicators.books import FactSource
from finmart.model import COSTS, REVENUE, Fact
from finmart.operators.frames import union_by_name
from finmart.operators.lookup import aggregate_for_skew_join
from finmart.operators.ranking import RankingSpec, rank_groups
from finmart.runtime import map_concurrently, checkpoint_to_parquet

_GROUP_COLUMN_BY_FACT = {REVENUE: "client", COSTS: "cost_center"}


def suspicious_amounts(
    fact_source: FactSource, factor: int = 10, min_rows: int = 5
) -> DataFrame:
    """Return current revenue and cost rows above ``factor`` times the client or cost center median.

    Compares absolute values, ignoring nulls, zeros and groups smaller than ``min_rows``. Medians
    are exact and computed without moving a whole group into one task. The output includes
    ``source_file`` if ``fact_source`` provides it, otherwise ``file_id``.
    """

    def find_outliers(fact: Fact) -> DataFrame:
        current_df = fact_source.traced(fact)
        amounts_df = checkpoint_to_parquet(
            current_df.filter(col(fact.main_amount) != 0).select(
                lit(fact.sheet.name).alias("sheet"),
                "row_id",
                "source_file" if "source_file" in current_df.columns else "file_id",
                "accrual_date",
                col(_GROUP_COLUMN_BY_FACT[fact]).alias("member"),
                col(fact.main_amount).alias("amount"),
            )
        )
        abs_amount = F.abs("amount")
        median = col("twice_median").cast("double") / 2
        return (
            amounts_df.join(_compute_group_medians(amounts_df), "member")
            .filter(
                (col("group_rows") >= min_rows)
                & (abs_amount * 2 > col("twice_median") * factor)
            )
            .select(
                *amounts_df.columns,
                "group_rows",
                median.alias("median_amount"),
                safe_divide(abs_amount, median).alias("times_median"),
            )
        )

    return union_by_name(
        map_concurrently(fact_source.spark, find_outliers, _GROUP_COLUMN_BY_FACT)
    )


def _compute_group_medians(df: DataFrame) -> DataFrame:
    """Return ``group_rows`` and ``twice_median`` per member; doubling avoids fractional cents."""
    abs_amounts_df = df.select("member", F.abs("amount").alias("size"), "row_id")
    ranked_df = rank_groups(
        abs_amounts_df, ["member"], RankingSpec([col("size"), col("row_id")], "place")
    )
    counts_df = aggregate_for_skew_join(df, "member", count("*").alias("group_rows"))
    midpoint_offset = F.abs(2 * col("place") - col("group_rows") - 1)
    return aggregate_for_skew_join(
        ranked_df.join(counts_df, "member").filter(midpoint_offset <= 1),
        "member",
        F.max("group_rows").alias("group_rows"),
        (F.min("size") + F.max("size")).alias("twice_median"),
    )
