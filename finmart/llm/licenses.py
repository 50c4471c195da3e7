"""License detection in native DataFrame operations: MinHash LSH, then a containment check.

Texts are tokenized into lowercase alphanumeric words and compared by three-word shingles. Each
template is matched against sliding windows two to four times its length with 50% overlap, so any
occurrence falls entirely within one window. A window that contains enough of a template therefore
has a known minimum Jaccard similarity with it, and the LSH bands are sized for that worst case.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    broadcast,
    col,
    collect_list,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from finmart.llm.license_templates import TEMPLATES
from finmart.llm.native import collection_literal, create_literal_table

SHINGLE_WORDS = 3
_WORD_PATTERN = r"[\p{L}\p{N}]+"
_MAX_HASHES = 512
_BANDING_SCHEMA = "window int, least_overlap int, rows int, bands int"


@dataclass(frozen=True)
class BandingConfig:
    """LSH parameters for windows of ``window`` shingles: ``bands`` bands of ``rows`` MinHashes.

    ``least_overlap`` is the minimum number of shared shingles needed to match any template that
    uses this window size.
    """

    window: int
    least_overlap: int
    rows: int
    bands: int

    @classmethod
    def guaranteeing(
        cls, window: int, template_sizes: Sequence[int], percent: int, recall: float
    ):
        """Return the most selective config that retrieves any match with probability ``recall``."""
        overlaps = [(size * percent + 99) // 100 for size in template_sizes]
        min_jaccard = min(
            overlap / (window + size - overlap)
            for size, overlap in zip(template_sizes, overlaps)
        )

        def bands_needed(rows: int) -> int:
            return math.ceil(math.log1p(-recall) / math.log1p(-(min_jaccard**rows)))

        rows = 1
        while (rows + 1) * bands_needed(rows + 1) <= _MAX_HASHES:
            rows += 1
        return cls(window, min(overlaps), rows, bands_needed(rows))

    def collision_probability(self, jaccard: float) -> float:
        """Return the probability that two sets of this similarity collide in at least one band."""
        return 1 - (1 - jaccard**self.rows) ** self.bands


def find_licenses(
    docs_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    percent: int = 80,
    recall: float = 0.9999,
) -> DataFrame:
    """Return the best template match for each ``doc_id`` and ``license``.

    A match is a window that contains at least ``percent`` percent of a template's shingles.
    ``templates`` are (license, text) pairs. They are broadcast, with at most 512 bands each at the
    default settings. Each row has the ``template`` index, the exact ``containment`` and the
    ``word_offset`` of the first matching shingle. Ties are broken by the earliest offset. Each
    match is retrieved with a probability of at least ``recall``.

    Null texts and texts under three words never match. Rows with the same id, including null,
    are reported together. Other columns are ignored.
    """
    if not (templates and 0 < percent <= 100 and 0 < recall < 1):
        raise ValueError("need templates, a percent in (0, 100] and a recall in (0, 1)")
    templates_df = _build_template_table(docs_df.sparkSession, templates)
    template_rows = templates_df.collect()
    if not all(row.wanted for row in template_rows):
        raise ValueError(f"every template needs at least {SHINGLE_WORDS} words")
    sizes_by_window: dict[int, list[int]] = {}
    for row in template_rows:
        sizes_by_window.setdefault(row.window, []).append(len(row.wanted))
    configs = [
        asdict(BandingConfig.guaranteeing(*entry, percent, recall))
        for entry in sizes_by_window.items()
    ]
    vocabulary = {shingle for row in template_rows for shingle in row.wanted}

    configs_df = broadcast(
        create_literal_table(docs_df.sparkSession, configs, _BANDING_SCHEMA)
    )
    lsh_index_df = templates_df.join(configs_df, "window").select(
        "template", "license", "wanted", explode(_band_keys("wanted")).alias("band")
    )
    windows_df = _build_sliding_windows(
        docs_df,
        collection_literal(configs, f"array<struct<{_BANDING_SCHEMA}>>"),
        vocabulary,
    )
    candidates_df = (
        windows_df.select(
            "doc_id", "start", "held", explode(_band_keys("held")).alias("band")
        )
        .join(broadcast(lsh_index_df.select("band", "template")), "band")
        .select("doc_id", "start", "held", "template")
        .distinct()
    )
    return _verify_candidates(
        candidates_df.join(broadcast(templates_df), "template"), percent
    )


def license_report(docs_df: DataFrame, **options) -> DataFrame:
    """Return sorted ``licenses`` and ``matches`` per distinct ``doc_id``, empty if none match."""
    match = struct("license", "template", "containment", "word_offset").alias("match")
    matches_df = find_licenses(docs_df, **options).select("doc_id", match)
    return (
        matches_df.unionByName(docs_df.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(sort_array(collect_list("match")).alias("matches"))
        .select("doc_id", col("matches.license").alias("licenses"), "matches")
    )


def _once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _shingle_hashes(text_col: str) -> Column:
    """Return the hash of each word shingle, in text order."""

    def hash_shingles(words: Column) -> Column:
        first_words = F.slice(
            words, 1, greatest(F.size(words) - SHINGLE_WORDS + 1, lit(0))
        )
        return transform(
            first_words,
            lambda word, index: xxhash64(
                word,
                *[get(words, index + offset) for offset in range(1, SHINGLE_WORDS)],
            ),
        )

    return _once(
        regexp_extract_all(lower(text_col), lit(_WORD_PATTERN), 0), hash_shingles
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each template's distinct shingles (``wanted``) and power-of-two ``window`` size."""
    rows = [
        {"template": index, "license": name, "text": text}
        for index, (name, text) in enumerate(templates)
    ]
    templates_df = create_literal_table(
        spark, rows, "template int, license string, text string"
    )
    length = F.size("shingles")
    window_size = when(length <= 1, 2).otherwise(
        F.pow(2, F.length(F.bin(length - 1)) + 1)
    )
    return templates_df.withColumn("shingles", _shingle_hashes("text")).select(
        "template",
        "license",
        array_distinct("shingles").alias("wanted"),
        window_size.cast("int").alias("window"),
    )


def _build_sliding_windows(
    docs_df: DataFrame, configs: Column, vocabulary: set[int]
) -> DataFrame:
    """Return sliding windows of each size, with their ``start`` offset and shingles (``held``).

    A window with fewer than ``least_overlap`` shingles from the combined template vocabulary
    cannot pass verification, so it is pruned before computing signatures. Recall is unaffected.
    """

    def build_windows(
        shingles: Column, hit_positions: Column, config: Column
    ) -> Column:
        width = config["window"]
        stride = shiftright(width, 1)

        def get_window_starts(position: Column, index: Column) -> Column:
            last_position = get(hit_positions, index + config["least_overlap"] - 1)
            start = position - position % stride
            starts = array(start - stride, start)
            return F.filter(
                starts, lambda offset: (offset >= 0) & (last_position < offset + width)
            )

        return transform(
            array_distinct(flatten(transform(hit_positions, get_window_starts))),
            lambda start: config.withField("start", start).withField(
                "held", F.slice(shingles, start + 1, width)
            ),
        )

    def build_all_windows(shingles: Column) -> Column:
        positions = transform(
            shingles, lambda shingle, index: when(shingle.isin(vocabulary), index)
        )
        return _once(
            array_compact(positions),
            lambda hit_positions: flatten(
                transform(
                    configs,
                    lambda config: build_windows(shingles, hit_positions, config),
                )
            ),
        )

    return docs_df.select(
        "doc_id", inline(_once(_shingle_hashes("text"), build_all_windows))
    )


def _band_keys(shingles_col: str) -> Column:
    """Return one key per MinHash signature band, using the row's :class:`BandingConfig` columns."""

    def hash_band(band: Column) -> Column:
        def minhash(seed: Column) -> Column:
            return array_min(
                transform(shingles_col, lambda shingle: xxhash64(shingle, seed))
            )

        first_seed = band * col("rows")
        signature = transform(
            sequence(first_seed, first_seed + col("rows") - 1), minhash
        )
        return xxhash64("window", signature)

    return transform(sequence(lit(1), "bands"), hash_band)


def _verify_candidates(candidates_df: DataFrame, percent: int) -> DataFrame:
    overlap = F.size("common")
    template_size = F.size("wanted")
    offset = col("start") + array_position("held", get("common", 0)) - 1
    sort_key = struct(
        (-overlap / template_size).alias("negated"),
        offset.alias("word_offset"),
        "template",
    )
    return (
        candidates_df.withColumn("common", array_intersect("held", "wanted"))
        .filter(100 * overlap >= percent * template_size)
        .groupBy("doc_id", "license")
        .agg(F.min(sort_key).alias("best"))
        .select(
            "doc_id",
            "license",
            "best.template",
            (-col("best.negated")).alias("containment"),
            "best.word_offset",
        )
    )
