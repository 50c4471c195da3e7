"""Fuzzy matching of names within edit distance 1, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    octet_length,
    overlay,
    sequence,
    sha2,
    when,
)

from finmart.operators.frames import hash_prefixed_window

_DIGEST_LENGTH = 64


def compact_key(text: Column) -> Column:
    """Bound key size by hashing long strings with SHA-256, leaving short strings unchanged."""
    return when(octet_length(text) < _DIGEST_LENGTH, text).otherwise(sha2(text, 256))


def one_edit_links(names_df: DataFrame) -> DataFrame:
    """Return edges connecting all names within one insertion, deletion or substitution.

    ``names_df`` has one column of distinct strings over a-z and 0-9; edges connect their
    :func:`compact_key` values. Each name is expanded into itself and its single-character
    deletion variants. It is then linked to a full name equal to a variant, or otherwise to the
    minimum name key that yields the same variant at the same position. This produces the same
    connected components as pairwise comparison. Skew is bounded: at most 36 names per position
    can yield a given variant.
    """
    # Every character is one byte, so binary slicing avoids scanning for character offsets.
    name_bytes = col(names_df.columns[0]).cast("binary")
    position = col("position")
    variant = overlay(name_bytes, lit(b""), position, 1).cast("string")
    num_partitions = int(names_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants_df = (
        # Repartition explicitly: Spark sizes tasks by their input, ignoring the explode fan-out.
        names_df.repartition(num_partitions, *names_df.columns)
        .withColumn("name_key", compact_key(col(names_df.columns[0])))
        .withColumn("position", explode(sequence(lit(1), length(name_bytes) + 1)))
        .select(
            "name_key",
            "position",
            compact_key(variant).alias("stub"),
            (position > length(name_bytes)).alias("is_whole"),
        )
    )
    variant_window = hash_prefixed_window("stub")
    candidates_df = variants_df.select(
        "*",
        count("*").over(variant_window).alias("names"),
        F.max(when(col("is_whole"), col("name_key")))
        .over(variant_window)
        .alias("whole"),
    ).filter(col("names") > 1)
    min_key = F.min("name_key").over(hash_prefixed_window("stub", "position"))
    return candidates_df.select(
        "name_key", coalesce("whole", min_key).alias("linked_key")
    )
