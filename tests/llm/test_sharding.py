"""Tests for minimax sharding against a dynamic programming reference solution."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, crc32, lit

from finmart.llm import queries
from finmart.llm.sharding import assign_shards, write_shards
from tests.helpers import executed_plan, rows_of
from tests.llm.corpus import make_df

ITEMS_SCHEMA = "doc_id long, group string, size long"


def shard_rows(df, num_shards, **options):
    columns = {"size": col("size"), "group": col("group"), "order": col("doc_id")}
    return assign_shards(df, num_shards, **columns, **options)


def assert_optimal(rows, num_shards):
    """Assert that the assignment is valid and minimizes the maximum shard size.

    ``rows`` holds ``(doc_id, group, size, shard, slot)`` tuples sorted by ``doc_id``.
    """
    group_sizes = Counter()
    shard_sizes = Counter()
    shard_by_group = {}
    for _, group, size, shard, _ in rows:
        group_sizes[group] += size or 0
        shard_sizes[shard] += size or 0
        assert (
            shard_by_group.setdefault(group, shard) == shard and 0 <= shard < num_shards
        )
    assert list(shard_by_group.values()) == sorted(shard_by_group.values())
    for shard, count in Counter(row[3] for row in rows).items():
        assert sorted(row[4] for row in rows if row[3] == shard) == list(range(count))
    optimal = prefix_sums = np.cumsum([0, *group_sizes.values()])
    for _ in range(num_shards - 1):
        optimal = np.maximum(
            optimal[None, :], prefix_sums[:, None] - prefix_sums[None, :]
        ).min(axis=1)
    assert max(shard_sizes.values()) == optimal[-1]


@pytest.mark.parametrize(
    "shards, hot_rows, unit, cells",
    [(7, 0, 10**12, 8), (5, 500, 1, 512), (1, 0, 1, 512)],
)
def test_minimizes_max_shard_size(spark, shards, hot_rows, unit, cells):
    rng = random.Random(shards)
    groups = [None] * hot_rows + [
        str(rng.randrange(900)) for _ in range(1500 - hot_rows)
    ]
    rng.shuffle(groups)
    sizes = [rng.choice([None, 0, 1, rng.randrange(900 * unit)]) for _ in groups]
    df = make_df(spark, ITEMS_SCHEMA, zip(range(1500), groups, sizes))
    assert_optimal(rows_of(shard_rows(df, shards, cells=cells)), shards)


def test_handles_duplicates_null_ids_column_conflicts_and_empty_input(spark):
    df = make_df(
        spark, ITEMS_SCHEMA, [(1, "a", 5), (1, "a", 5), (None, "b", 9), (2, "c", -4)]
    )
    conflicting_df = df.withColumns(
        dict.fromkeys(["row", "rank", "end", "shard"], lit("own"))
    )
    assert rows_of(
        shard_rows(conflicting_df, 8), "doc_id", "rank", "shard", "slot"
    ) == [
        (None, "own", 1, 0),
        (1, "own", 0, 0),
        (1, "own", 0, 1),
        (2, "own", 0, 2),
    ]
    assert shard_rows(df.limit(0), 8).isEmpty()


def test_job_colocates_duplicate_texts_without_python_udfs(spark, corpus_dir, tmp_path):
    assignment_df = queries.balanced_shards(spark, corpus_dir)
    assert not re.search("Python|Pandas|Arrow", executed_plan(assignment_df))
    table = pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id")
    texts = [text.encode() for text in table["text"].to_pylist()]
    actual = rows_of(assignment_df)
    assert [row[1:4] for row in actual] == [
        (len(t) + 1, zlib.crc32(t), "bytes") for t in texts
    ]
    assert_optimal(
        [(row[0], text, row[1], *row[4:6]) for row, text in zip(actual, texts)], 8
    )

    path = str(tmp_path / "shards")
    write_shards(
        queries.read_table(spark, corpus_dir, "documents"), assignment_df, path
    )
    stored = rows_of(spark.read.parquet(path), "doc_id", crc32("text"), "shard", "slot")
    assert stored == [(row[0], row[2], *row[4:6]) for row in actual]
