"""End-to-end pipeline tests on a corpus with known noise and duplicates, and on an empty corpus."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from finmart.llm.queries import read_table
from finmart.runtime import checkpoint_to_parquet
from tests.helpers import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    junk,
    prose,
    split_words,
)

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def write_tables(data_dir, texts, sources, quality_labels):
    ids = pa.array(range(len(texts)), pa.int64())
    docs = pa.table([ids, texts, sources], DOCUMENTS_SCHEMA)
    for name in ("kept", "score", "size", "copies", "component_id", "row"):
        docs = docs.append_column(name, ids)
    pq.write_table(docs, data_dir / "documents.parquet")
    pq.write_table(
        pa.table([ids[: len(quality_labels)], quality_labels], LABELS_SCHEMA),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(14)
    lengths = [int(60 * 60 ** rng.random()) for _ in range(300)]
    texts = [
        (prose if n % 4 else junk)(rng, num_words)
        for n, num_words in enumerate(lengths)
    ]
    texts.append(prose(rng, 20_000))
    clean_ids = [n for n in range(301) if n % 4 or n == 300]
    texts += [
        *[texts[1]] * 100,
        *(apply_random_edits(rng, texts[300], 9) for _ in range(3)),
    ]
    duplicate_ids = list(range(301, len(texts)))
    texts += EDGE_CASE_TEXTS
    sources = rng.choices(["big", "small", None], [6, 2, 2], k=len(texts))
    data_dir = write_tables(
        tmp_path, texts, sources, [int(n % 4 > 0) for n in range(200)]
    )

    stage_dfs = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(checkpoint_to_parquet(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs[:-1])
    input_rows, rule_filtered, classified, deduplicated, mixed = map(
        rows_of, stage_dfs[:-1]
    )
    assert (
        rule_filtered
        == classified
        == [input_rows[n] for n in clean_ids + duplicate_ids]
    )
    assert deduplicated == [input_rows[n] for n in clean_ids]
    copy_counts = Counter(mixed)
    assert set(copy_counts) < set(deduplicated) and 2 <= max(copy_counts.values()) <= 3
    expected_token_counts = [
        (row[0], count * len(split_words(row[1]))) for row, count in copy_counts.items()
    ]
    assert (
        rows_of(stage_dfs[-1].groupBy("doc_id").sum("n_tokens"))
        == expected_token_counts
    )


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    batches_df = corpus_pipeline.run(spark, write_tables(tmp_path, [], [], []))
    assert batches_df.isEmpty() and "batch_id" in batches_df.columns
