"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

Two sets can only be similar if their prefixes intersect under a global shingle ordering. This
holds for any ordering, so each additional one prunes false positives without losing a match (Rong
et al., "Efficient and Scalable Processing of String Similarity Join", 2013). The steps:

1. Deduplicate identical sets, so any number of copies costs the same as one.
2. Prune sets whose hash-ordered prefix is mostly unique to them. This eliminates most of a corpus
   while shuffling only a fifth of its shingles.
3. Order shingles rarest first, using exact counts over the remaining sets, to keep boilerplate
   out of the prefixes.
4. Group sets that share a prefix shingle into tiles (block pairs) of bounded size. In each tile,
   intersect the rarest-first filter with the random-order filters, then verify the remaining
   candidate pairs against the full sets.

Pairs are only materialized on request. Otherwise a tile returns one row per matched set.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from finmart.llm.native import integer_divide
from finmart.llm.shingle_sets import SimilarityConfig, Tile, outline, whole_sets
from finmart.llm.text import compute_text_metrics
from finmart.operators.graph import connected_components
from finmart.operators.lookup import aggregate_for_skew_join
from finmart.runtime import session_settings, checkpoint_to_parquet

SETS_PER_BLOCK = 512
_SHINGLES_PER_SET = 1024
_BITMAP_WORD_BITS = 19
_STAGE_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each task holds several off-heap copies of a text batch, across the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@dataclass(frozen=True)
class JaccardJoin:
    """A prepared Jaccard self-join.

    ``members`` maps each ``doc_id`` to its ``n_shingles``, its ``set_id`` (the minimum id among
    the ``copies`` documents with an identical set) and its representative text's ``text_hash``.
    """

    members: DataFrame
    sets: DataFrame
    blocks: DataFrame
    similarity: SimilarityConfig
    block_sets: int

    def pairs(self) -> DataFrame:
        """Return similar pairs of distinct sets (``left_id`` < ``right_id``) with ``jaccard``."""
        schema = "left_id long, right_id long, jaccard double"
        return self._per_tile(self.tiles(), Tile.pairs, schema)

    def link_counts(self) -> DataFrame:
        """Return ``n_links`` per document: the number of other documents it matches directly."""
        forest_df = self._forest(self.tiles())
        neighbor_counts_df = forest_df.groupBy("set_id").agg(
            F.sum("partners").alias("others")
        )
        degree = col("copies") - 1 + coalesce("others", lit(0))
        joined_df = self.members.join(_stored(neighbor_counts_df), "set_id", "left")
        return joined_df.select("doc_id", degree.alias("n_links"))

    def components(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``component_id`` (the minimum reachable id)."""
        return self._connected().select("doc_id", "n_shingles", "component_id")

    def representatives(self) -> DataFrame:
        """Return the minimum ``doc_id`` of each component with its ``text_hash``."""
        return (
            self._connected()
            .filter("doc_id = component_id")
            .select("doc_id", "text_hash")
        )

    def _connected(self) -> DataFrame:
        """Return ``members`` with a ``component_id`` column.

        A large near-duplicate cluster has quadratically many edges, but few are needed to connect
        it. The first pass compares each set with only the first block of each blocking key, which
        takes linear work. The second pass compares the remaining blocks with each other, skipping
        sets that are already in the same large component.
        """
        initial_edges_df = self._forest(
            _group_into_tiles(self.sets, self.blocks, with_first_blocks=True)
        )
        roots_df = connected_components(initial_edges_df.select("set_id", "root"))
        remaining_df = self.blocks.filter("number > 0")
        if not remaining_df.isEmpty():
            reblocked_df = _assign_blocks(
                _stored(
                    _rekey_large_components(remaining_df, roots_df, self.block_sets)
                ),
                self.block_sets,
            )
            extra_edges_df = self._forest(
                _group_into_tiles(self.sets, reblocked_df)
            ).select("set_id", "root")
            roots_df = connected_components(roots_df.union(extra_edges_df))
        joined_df = self.members.join(roots_df, col("set_id") == col("node"), "left")
        return joined_df.withColumn("component_id", coalesce("root", "set_id"))

    def tiles(self) -> GroupedData:
        """Group sets into tiles so that every candidate pair is compared exactly once."""
        return _group_into_tiles(self.sets, self.blocks)

    def _forest(self, tiles: GroupedData) -> DataFrame:
        return self._per_tile(
            tiles, Tile.forest, "set_id long, root long, partners long"
        )

    def _per_tile(
        self, tiles: GroupedData, func: Callable[[Tile], pa.Table], schema: str
    ) -> DataFrame:
        similarity = self.similarity
        return tiles.applyInArrow(lambda table: func(Tile(table, similarity)), schema)


def jaccard_join(
    docs_df: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_sets: int = SETS_PER_BLOCK,
) -> JaccardJoin:
    """Prepare a similarity self-join on the full, ASCII-lowercased ``text`` of each document.

    A text with fewer words than a shingle yields one shingle. A null or wordless text yields none
    and matches nothing. ``doc_id`` must be an integer, and rows with a null id are skipped. Rows
    with the same id count as one document, represented by the largest set if their texts differ.
    Other columns are ignored. A tile holds about twice ``block_sets`` sets, or fewer if the sets
    are large.
    """
    texts_df = docs_df.select(col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )
    set_summary = compute_text_metrics(
        "text",
        partial(outline, similarity=similarity),
        "n_shingles long, fingerprint binary, private_limit long, prefix array<long>",
        lower=True,
    )
    metrics_df = texts_df.select("doc_id", _text_hash(), set_summary.alias("set"))
    summaries_df = _stored(metrics_df.select("doc_id", "text_hash", "set.*"))
    members_df = _stored(_group_identical_sets(summaries_df))
    sets_df = _stored(
        _build_full_shingle_sets(
            texts_df,
            _stored(_filter_candidate_sets(summaries_df, members_df)),
            similarity,
        )
    )
    blocking_keys_df = _stored(
        _assign_blocking_keys(
            _stored(_build_rarest_first_prefixes(sets_df, similarity))
        )
    )
    membership_df = members_df.select(
        "doc_id", "n_shingles", "set_id", "copies", "text_hash"
    )
    return JaccardJoin(
        membership_df,
        sets_df,
        _assign_blocks(blocking_keys_df, block_sets),
        similarity,
        block_sets,
    )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each near-duplicate cluster, with all columns.

    Rows with a null id and texts without words belong to no cluster and are kept. For a duplicate
    id, one row with the text that was compared is selected deterministically.
    """
    representatives_df = jaccard_join(docs_df, similarity).representatives()
    keyed_df = docs_df.select("doc_id", _text_hash(), struct("*").alias("row"))
    matched_df = keyed_df.join(
        representatives_df, representatives_df.columns, "left_semi"
    )
    tiebreaker = xxhash64(to_json(col("row").dropFields("text")))
    deduplicated_df = matched_df.groupBy(representatives_df.columns).agg(
        min_by("row", tiebreaker).alias("row")
    )
    return docs_df.filter(col("doc_id").isNull()).union(deduplicated_df.select("row.*"))


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _stored(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and clean up its shuffle files before the next stage."""
    with session_settings(df.sparkSession, _STAGE_SPARK_CONF):
        return checkpoint_to_parquet(df)


def _group_identical_sets(summaries_df: DataFrame) -> DataFrame:
    largest_set = F.max(
        struct("n_shingles", "fingerprint", "private_limit", "text_hash")
    )
    docs_df = (
        summaries_df.groupBy("doc_id")
        .agg(largest_set.alias("set"))
        .select("doc_id", "set.*")
    )
    fingerprint_groups_df = aggregate_for_skew_join(
        docs_df,
        "fingerprint",
        F.min("doc_id").alias("set_id"),
        count("*").alias("copies"),
    )
    is_empty = col("n_shingles") == 0
    return docs_df.join(fingerprint_groups_df, "fingerprint").withColumns(
        {
            "set_id": when(is_empty, col("doc_id")).otherwise(col("set_id")),
            "copies": when(is_empty, 1).otherwise(col("copies")),
        }
    )


def _filter_candidate_sets(summaries_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Keep the sets that share enough of their hash-ordered prefix to possibly have a match.

    A shingle is unique to one set (``private``) if its minimum and maximum ``doc_id`` are equal.
    Both aggregates combine map-side, so a passage that appears in every document shuffles only
    one row per shingle and task.
    """
    sets_df = members_df.filter(
        (col("doc_id") == col("set_id")) & (col("n_shingles") > 0)
    )
    unique_counts_df = (
        summaries_df.join(sets_df, ["doc_id", "fingerprint"], "left_semi")
        .select("doc_id", explode("prefix").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_owner"))
        .filter(col("doc_id") == col("last_owner"))
        .groupBy("doc_id")
        .agg(count("*").alias("private"))
    )
    return (
        sets_df.join(unique_counts_df, "doc_id", "left")
        .filter(coalesce("private", lit(0)) <= col("private_limit"))
        .select("doc_id", "fingerprint", "copies")
    )


def _build_full_shingle_sets(
    texts_df: DataFrame, candidates_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    shingle_set = compute_text_metrics(
        "text",
        partial(whole_sets, similarity=similarity),
        "fingerprint binary, shingles array<long>",
        lower=True,
    )
    return (
        _prefilter_by_bitmap(texts_df, candidates_df, "doc_id")
        .join(candidates_df, "doc_id")
        .distinct()
        .select("doc_id", "fingerprint", "copies", shingle_set.alias("set"))
        .filter(col("set.fingerprint") == col("fingerprint"))
        .select(col("doc_id").alias("set_id"), "copies", "set.shingles")
        .withColumn("size", size("shingles").cast("long"))
    )


def _prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Filter ``df`` before a shuffle, using a broadcast bitmap of the join keys in ``keys_df``.

    The bitmap has a fixed size. Saturation only increases the false positive rate.
    """
    key_hash = xxhash64(join_key)
    word_index = shiftrightunsigned(key_hash, 64 - _BITMAP_WORD_BITS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    is_set = (word_index == col("word")) & (bit_mask.bitwiseAND(col("bits")) != 0)
    return df.join(broadcast(bitmap_df), is_set, "left_semi")


def _count_shared_shingles(postings_df: DataFrame) -> DataFrame:
    """Return each ``shingle`` that occurs in multiple sets, with its frequency as ``sets``.

    Grouping by the bitwise complement forces a separate shuffle for the result. Without it, Spark
    would not split skewed shingles when joining back. Unlike an extra key, it adds no row width.
    """
    counts_df = (
        postings_df.groupBy(bitwise_not("shingle").alias("complement"))
        .count()
        .filter("count > 1")
    )
    return counts_df.select(
        bitwise_not("complement").alias("shingle"), col("count").alias("sets")
    )


def _build_rarest_first_prefixes(
    sets_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build each set's rarest-first prefix, keeping only shingles shared with another set."""
    postings_df = sets_df.select("set_id", explode("shingles").alias("shingle"))
    by_frequency_desc = sort_array(collect_list(struct("sets", "shingle")), asc=False)
    min_overlap = integer_divide(col("size") * similarity.percent + 99, lit(100))
    prefix = F.slice("shared.shingle", min_overlap.cast("int"), size("shared"))
    return (
        postings_df.join(_count_shared_shingles(postings_df), "shingle")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(by_frequency_desc.alias("shared"))
        .join(sets_df.select("set_id", "size"), "set_id")
        .filter(size("shared") >= min_overlap)
        .select("set_id", "size", prefix.alias("rare_prefix"))
    )


def _assign_blocking_keys(prefixes_df: DataFrame) -> DataFrame:
    """Use each set's most frequent prefix shingle as its blocking key (``home``).

    Near duplicates tend to get the same key, which only determines where sets are compared. Sets
    that share no prefix shingle are dropped.
    """
    postings_df = prefixes_df.select(
        "set_id", "size", explode("rare_prefix").alias("shingle")
    )
    return (
        postings_df.join(_count_shared_shingles(postings_df), "shingle")
        .groupBy("set_id", "size")
        .agg(
            F.max(struct("sets", "shingle"))["shingle"].alias("home"),
            collect_list("shingle").alias("rare_prefix"),
            lit(None).cast("long").alias("group"),
        )
    )


def _rekey_large_components(
    blocking_keys_df: DataFrame, roots_df: DataFrame, min_sets: int
) -> DataFrame:
    """Give each component with at least ``min_sets`` sets its own blocking key and ``group``."""
    components_df = blocking_keys_df.join(
        roots_df.withColumnRenamed("node", "set_id"), "set_id"
    )
    sizes_df = aggregate_for_skew_join(components_df, "root", count("*").alias("sets"))
    large_components_df = components_df.join(
        sizes_df.filter(col("sets") >= min_sets), "root"
    ).select("set_id", "root")
    blocking_key = when(col("root").isNull(), col("home")).otherwise(xxhash64("root"))
    return blocking_keys_df.join(large_components_df, "set_id", "left").select(
        "set_id",
        "size",
        "rare_prefix",
        blocking_key.alias("home"),
        col("root").alias("group"),
    )


def _assign_blocks(blocking_keys_df: DataFrame, block_sets: int) -> DataFrame:
    """Add each blocking key's block count (``blocks``) and each set's block index (``number``)."""
    load = F.sum(greatest(col("size") / _SHINGLES_PER_SET, lit(1)))
    block_counts_df = aggregate_for_skew_join(
        blocking_keys_df, "home", ceil(load / block_sets).alias("blocks")
    )
    block_index = pmod(xxhash64("set_id", "home"), col("blocks"))
    return _stored(
        blocking_keys_df.join(block_counts_df, "home").withColumn("number", block_index)
    )


def _group_into_tiles(
    sets_df: DataFrame, blocks_df: DataFrame, *, with_first_blocks: bool = False
) -> GroupedData:
    """Replicate each set to one tile per block that may contain a match outside its ``group``.

    ``with_first_blocks`` keeps only the tiles in which at least one of the two blocks has index 0.
    """
    postings_df = blocks_df.withColumn("shingle", explode("rare_prefix"))
    inverted_index_df = postings_df.select(
        "shingle", "home", "blocks", col("group").alias("theirs")
    ).distinct()
    candidate_keys_df = (
        postings_df.select("set_id", "group", "shingle")
        .join(inverted_index_df, "shingle")
        .filter(coalesce(col("group") != col("theirs"), lit(True)))
        .groupBy("set_id")
        .agg(collect_set(struct("home", "blocks")).alias("visits"))
    )

    def get_block_ids(candidate: Column) -> Column:
        last_index = candidate["blocks"] - 1
        if with_first_blocks:
            last_index = when(col("number") == 0, last_index).otherwise(0)
        indices = sequence(lit(0).cast("long"), last_index)
        return transform(indices, lambda index: xxhash64(candidate["home"], index))

    block_id = xxhash64("home", "number").alias("block")
    assignments_df = blocks_df.select("set_id", "rare_prefix", "number", block_id)
    return (
        _prefilter_by_bitmap(sets_df, blocks_df, "set_id")
        .join(assignments_df.join(candidate_keys_df, "set_id"), "set_id")
        .withColumn("other", explode(flatten(transform("visits", get_block_ids))))
        .select(
            least("block", "other").alias("low_block"),
            greatest("block", "other").alias("high_block"),
            *["block", "set_id", "copies", "rare_prefix", "shingles"],
        )
        .groupBy("low_block", "high_block")
    )
