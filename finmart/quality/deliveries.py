"""Ingestion results for each delivered file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, min_by, nullif, when

from finmart.operators.grain import recency_key
from finmart.operators.lookup import aggregate_for_skew_join
from finmart.runtime import checkpoint
from finmart.sources.blocks import FILE_COLUMNS
from finmart.sources.conform import BAD_MEASURE, MALFORMED_RECORD
from finmart.sources.landing import content_digest, get_read_task_count


def delivery_report(files_df: DataFrame, conformed_df: DataFrame) -> DataFrame:
    """Count usable and rejected rows per file, as feedback for the office that sent it.

    ``conformed_df`` is the output of :func:`~finmart.sources.conform.conform` for ``files_df``.
    For a duplicate file, ``copy_of`` is the ID of the earliest file with identical content.
    """
    digest = when(col("length") > 0, content_digest("path"))
    # Key empty files by file ID so they aren't reported as duplicates of each other.
    dedup_key = coalesce(digest, col("file_id").cast("string")).alias("digest")
    digests_df = checkpoint(
        files_df.repartition(get_read_task_count(files_df)).select(
            *FILE_COLUMNS, dedup_key
        )
    )
    earliest_file_id = min_by("file_id", recency_key(digests_df))
    originals_df = aggregate_for_skew_join(
        digests_df, "digest", earliest_file_id.alias("original")
    )
    problem = col("problem")
    conditions = {
        "usable_rows": col("sheet").isNotNull() & problem.isNull(),
        "malformed_rows": problem == MALFORMED_RECORD,
        "bad_measure_rows": problem == BAD_MEASURE,
    }
    file_stats_df = conformed_df.groupBy("file_id").agg(
        F.max("file_problem").alias("file_problem"),
        *[count_if(condition).alias(name) for name, condition in conditions.items()],
    )
    return (
        digests_df.join(originals_df, "digest")
        .join(file_stats_df, "file_id", "left")
        .fillna(0, list(conditions))
        .select(
            *FILE_COLUMNS,
            nullif("original", "file_id").alias("copy_of"),
            "file_problem",
            *conditions,
        )
    )
