"""Test every built-in corpus job on empty input tables."""

from pathlib import Path

import pyarrow.parquet as pq

from finmart.llm.__main__ import JOBS
from finmart.runtime import map_concurrently


def test_jobs_return_no_rows_for_empty_input(spark, corpus_dir, tmp_path):
    for table in ("documents", "labels", "embeddings", "pages"):
        schema = pq.read_schema(Path(corpus_dir, f"{table}.parquet"))
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")

    def count_output_rows(job):
        return job(spark.newSession(), str(tmp_path)).count()

    assert map_concurrently(spark, count_output_rows, JOBS.values()) == [0] * 10
