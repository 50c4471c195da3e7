"""Test length bucket bounds against exhaustive search and verify batch invariants."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from finmart.llm.__main__ import main
from finmart.llm.packing import find_optimal_bucket_bounds, pack_sequences
from finmart.llm.statements import SOURCE_SIZES
from tests.helpers import rows_of
from tests.llm.corpus import make_df, sql_rows

HISTOGRAMS = st.dictionaries(
    st.integers(1, 40), st.integers(1, 30), min_size=1, max_size=11
)


@settings(deadline=None, max_examples=300)
@given(HISTOGRAMS, st.integers(1, 5))
def test_bucket_bounds_minimize_padding(histogram, num_buckets):
    def count_padded_tokens(bounds):
        return sum(
            n * min(b for b in bounds if b >= length) for length, n in histogram.items()
        )

    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    bounds = find_optimal_bucket_bounds(histogram, num_buckets)
    assert len(bounds) <= num_buckets and bounds == sorted(set(bounds))
    assert count_padded_tokens(bounds) == min(
        count_padded_tokens([*candidate, max_length]) for candidate in candidates
    )


def test_packs_each_token_once_and_fills_batches_regardless_of_partitioning(spark):
    rng = random.Random(12)
    rows = [(n, 17 if n % 3 == 0 else rng.randrange(1, 90)) for n in range(2_000)]
    rows += [
        (2_000, 10_000),
        (2_001, 0),
        (2_002, None),
        (None, 5),
        (None, 5),
        rows[1],
        rows[1],
    ]
    conflicting_columns = dict.fromkeys(["bucket", "copy", "rank", "key"], lit("x"))
    docs_df = make_df(spark, "doc_id long, n_tokens int", rows).withColumns(
        conflicting_columns
    )
    options = {"max_length": 64, "buckets": 5, "token_budget": 500}
    packed_df = pack_sequences(docs_df, col("n_tokens"), **options)
    assert rows_of(
        pack_sequences(docs_df.repartition(7), col("n_tokens"), **options)
    ) == rows_of(packed_df)

    token_counts = Counter()
    batches = defaultdict(list)
    sequences = packed_df.orderBy("token_offset").collect()
    for row in sequences:
        assert row.token_offset == token_counts[row.doc_id, row["copy"]]
        token_counts[row.doc_id, row["copy"]] += row.n_tokens
        batches[row.batch_id].append(row)
    expected = Counter((doc_id, length or 0) for doc_id, length in rows)
    assert (
        Counter((doc_id, length) for (doc_id, _), length in token_counts.items())
        == expected
    )
    assert {row.doc_id for row in batches.pop(None)} == {2_001, 2_002}
    assert sorted(batches) == list(range(len(batches)))
    bounds = find_optimal_bucket_bounds(
        Counter(row.n_tokens for row in sequences if row.n_tokens), 5
    )
    partial_batch_bounds = []
    for batch in batches.values():
        (bound,) = {min(b for b in bounds if b >= row.n_tokens) for row in batch}
        assert {(row.padded_length, bounds[row.bucket]) for row in batch} == {
            (bound, bound)
        }
        assert sorted(row.position for row in batch) == list(range(len(batch)))
        assert len(batch) * bound <= 500
        partial_batch_bounds += [bound] * (len(batch) < 500 // bound)
    assert len(partial_batch_bounds) == len(set(partial_batch_bounds))


def test_cli_job_packs_all_tokens(spark, corpus_dir, tmp_path):
    main(["length_buckets", corpus_dir, str(tmp_path / "batches")], spark)
    token_counts_df = (
        spark.read.parquet(str(tmp_path / "batches")).groupBy("doc_id").sum("n_tokens")
    )
    assert rows_of(token_counts_df) == sorted(
        row[:2] for row in sql_rows(corpus_dir, SOURCE_SIZES)
    )
