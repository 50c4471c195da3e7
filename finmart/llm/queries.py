"""Predefined corpus jobs. Each takes a Spark session and a directory of Parquet tables.

The tables are ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``,
``quality``), ``embeddings`` (``vec_id``, ``embedding``) and ``pages`` (``page_id``, ``url``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, md5, octet_length, unhex

from finmart.llm.jaccard_join import SimilarityConfig, jaccard_join
from finmart.llm.licenses import license_report
from finmart.llm.mixing import MixPlan, cyclic_weights, plan_mix
from finmart.llm.native import create_literal_table
from finmart.llm.neighbours import build_index
from finmart.llm.packing import pack_sequences
from finmart.llm.quality_classifier import train_quality_classifier
from finmart.llm.quality_rules import apply_rules, train_quality_rules
from finmart.llm.sharding import assign_shards
from finmart.llm.text import word_count
from finmart.llm.token_counts import attribute_tokens, line_sections
from finmart.llm.training import is_held_out
from finmart.llm.url_filter import filter_urls, generate_seed_labels, train_url_model
from finmart.runtime import checkpoint_to_parquet

MIN_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_training_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read all documents and the labels outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out("doc_id"))
    return read_table(spark, data_dir, "documents"), labels


def plan_word_mix(docs: DataFrame) -> tuple[DataFrame, MixPlan]:
    """Return each document's word count as ``size``, and a mix plan using ``SOURCE_WEIGHTS``."""
    doc_sizes = checkpoint_to_parquet(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    return doc_sizes, plan_mix(doc_sizes, cyclic_weights(doc_sizes, SOURCE_WEIGHTS))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with four-word shingle Jaccard similarity >= 85%."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_join(
        docs, SimilarityConfig(shingle_words=4, percent=85)
    ).components()


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's BPE tokens and attribute them to its heading and body lines."""
    return attribute_tokens(
        read_table(spark, data_dir, "documents"), line_sections("text")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of those whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return build_index(embeddings, k=5).search(
        embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on labels outside the held-out fold and score every document."""
    docs, labels = read_training_tables(spark, data_dir)
    score = train_quality_classifier(docs, labels).score("text")
    scored = docs.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to trees trained on seed labels."""
    pages = read_table(spark, data_dir, "pages")
    rules = create_literal_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return filter_urls(pages, rules, train_url_model(generate_seed_labels(pages)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance word counts across sources and report how many words each document contributes."""
    doc_sizes, plan = plan_word_mix(read_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.with_copies(doc_sizes).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the length and repetition rules, then the trained n-gram model, to every document."""
    docs, labels = read_training_tables(spark, data_dir)
    rule_results = apply_rules("text", train_quality_rules(docs, labels))
    return docs.select("doc_id", rule_results.alias("found")).select(
        "doc_id", "found.*"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the corpus into eight shards of near-equal byte size, co-locating identical texts.

    A document's size is its byte length plus one separator. Null text has 0 bytes and checksum 0.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("long") + 1).alias("size"),
        coalesce(crc32("text"), lit(0)).alias("text_crc32"),
        unhex(md5("text")).alias("digest"),
    )
    sharded = assign_shards(
        docs, 8, size=docs.size, group=docs.digest, order=docs.doc_id
    )
    return sharded.select(
        *["doc_id", "size", "text_crc32"],
        lit("bytes").alias("law"),
        *["shard", "slot"],
        lit(None).cast("int").alias("grown_shard"),
    )


def length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket and batch all documents by word count, minimising padding."""
    return pack_sequences(read_table(spark, data_dir, "documents"), word_count("text"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and their positions."""
    return license_report(read_table(spark, data_dir, "documents"))
