"""Run one corpus job over a folder of tables and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from finmart.llm import queries
from finmart.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.quality_rules,
        queries.quality_classifier,
        queries.url_filter,
        queries.license_scan,
        queries.ngram_jaccard_join,
        queries.nearest_neighbours,
        queries.token_counts,
        queries.source_mix,
        queries.balanced_shards,
        queries.length_buckets,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="python -m finmart.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("tables", help="the folder of <table>.parquet inputs")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](spark or build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
