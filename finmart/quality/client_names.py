"""Fuzzy matching of client names to find likely duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, when

from finmart.functions.text import normalize_label
from finmart.operators.graph import connected_components
from finmart.operators.lookup import aggregate_for_skew_join
from finmart.operators.similarity import compact_key, one_edit_links
from finmart.runtime import checkpoint

# Shorter names that differ by one character too often belong to different companies.
MIN_FUZZY_MATCH_LENGTH = 8


def client_name_groups(
    clients_df: DataFrame, min_length: int = MIN_FUZZY_MATCH_LENGTH
) -> DataFrame:
    """Label each distinct ``client`` with its group's size and lexicographically smallest name.

    Names match if they are at most one edit apart, ignoring accents, spaces and punctuation.
    Groups are the connected components of these matches.
    """
    normalized_name = col("folded")
    names_df = checkpoint(
        clients_df.select("client", normalize_label(col("client")).alias("folded"))
    )
    long_names_df = (
        names_df.filter(length(normalized_name) >= min_length)
        .select("folded")
        .distinct()
    )
    components_df = connected_components(one_edit_links(long_names_df))
    # If a name normalizes to "", use it as is: with no letters or digits, it matches no other key.
    node_key = when(normalized_name == "", col("client")).otherwise(
        compact_key(normalized_name)
    )
    members_df = checkpoint(
        names_df.withColumn("node", node_key)
        .join(components_df, "node", "left")
        .select("client", coalesce("root", "node").alias("group"))
    )
    groups_df = aggregate_for_skew_join(
        members_df,
        "group",
        F.min("client").alias("group_label"),
        count("*").alias("group_size"),
    )
    return members_df.join(groups_df, "group").select(
        "client", "group_label", "group_size"
    )
