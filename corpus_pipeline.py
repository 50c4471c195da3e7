"""Turn raw documents into training batches: apply two quality filters, deduplicate, mix and pack.

Each stage takes the session, the previous stage's output and the table directory. All but the
last preserve the input schema. The two quality models are trained on the labelled rows of the
full ``documents`` table, since filtered input has few negative examples left.
Every stage accepts empty input and passes extra columns through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finmart.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from finmart.llm.packing import pack_sequences
from finmart.llm.quality_classifier import train_quality_classifier
from finmart.llm.quality_rules import apply_rules, train_quality_rules
from finmart.llm.queries import (
    MIN_QUALITY_SCORE,
    read_table,
    read_training_tables,
    plan_word_mix,
)
from finmart.llm.text import word_count
from finmart.runtime import checkpoint_to_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those that the n-gram model rejects."""
    model = train_quality_rules(*read_training_tables(spark, sf_dir))
    return docs.filter(apply_rules("text", model)["kept"])


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that have no words or score below the quality threshold."""
    model = train_quality_classifier(*read_training_tables(spark, sf_dir))
    return docs.filter(model.score("text") >= MIN_QUALITY_SCORE)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping each group's lowest id and all null-id rows."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target share, using a row up to three times."""
    _, plan = plan_word_mix(docs)
    return plan.apply(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the words of all rows, including repeats, into batches; skip rows with no words."""
    return pack_sequences(docs, word_count("text"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, checkpointing to Parquet after each one."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
