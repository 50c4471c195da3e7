"""URL filtering: explicit rules first, then gradient-boosted trees on lexical features."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    size,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from finmart.llm.native import ascii_lower
from finmart.runtime import checkpoint_to_parquet

MAX_TRAINING_ROWS = 50_000
# Hostname keywords that indicate gambling, adult, pharmacy, advertising and spam sites.
UNWANTED_HOST_WORDS = (
    *("casino", "bet", "bets", "poker", "slots"),
    *("adult", "porn", "xxx"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam"),
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_SUFFIX_COLUMNS = ("host_suffix", "path_suffix")
_SMOOTHING_ROWS = 20
_TRAINING_ROWS_PER_TASK = 25_000


def _with_url_parts(df: DataFrame) -> DataFrame:
    """Parse ``url`` into ``host``, ``path``, ``query``, top-level domain and file extension."""
    url = coalesce("url", lit(""))
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    parsed = df.withColumns(
        {"url": url, "host": ascii_lower(host), "path": path, "query": query}
    )
    return parsed.withColumns(
        {
            "host_suffix": substring_index("host", ".", -1),
            "path_suffix": ascii_lower(regexp_extract("path", r"\.([^./]*)\z", 1)),
        }
    )


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy in bits, or 0 for empty text."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    bits = aggregate(array_distinct(split(text, "")), lit(0.0), add_entropy_term)
    return coalesce(when(length(text) > 0, bits), lit(0.0))


def _lexical_features() -> list[Column]:
    url, host, path, query = map(col, ("url", "host", "path", "query"))

    def count(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    lengths = [length(part) for part in (url, host, path, query, *_SUFFIX_COLUMNS)]
    depths = [count(path, "[^/]+"), count(host, r"[^.]+")]
    digit_ratios = [
        count(x, "[0-9]") / greatest(length(x), lit(1)) for x in (url, host)
    ]
    param_counts = [count(query, "[^&;]+"), count(query, "=[^&;]")]
    punctuation = [count(host, "-"), count(host, "[@:]"), count(url, "%")]
    entropies = [entropy(url), entropy(host)]
    return [*lengths, *depths, *digit_ratios, *entropies, *param_counts, *punctuation]


@dataclass(frozen=True)
class UrlModel:
    """A URL classifier with its training block rate, per-suffix statistics and GBT model.

    ``trees`` is ``None`` unless the training data contained both classes.
    """

    blocked_share: float
    suffix_statistics: dict[str, DataFrame]
    trees: GBTClassificationModel | None = None

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add the feature vector. Unseen suffixes get a count of 0 and the overall block rate."""
        features = _lexical_features()
        for suffix, statistics in self.suffix_statistics.items():
            # Small enough to broadcast: at most one row per training URL.
            df = df.join(broadcast(statistics), suffix, "left")
            features.append(coalesce(f"{suffix}_uses", lit(0)))
            features.append(coalesce(f"{suffix}_blocked", lit(self.blocked_share)))
        vector = array_to_vector(
            array(*[feature.cast("double") for feature in features])
        )
        return df.withColumn("features", vector)

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add ``block_probability``."""
        if self.trees is None:
            return df.withColumn("block_probability", lit(self.blocked_share))
        scored = self.trees.transform(self.with_features(df))
        return scored.withColumn("block_probability", vector_to_array("probability")[1])


def generate_seed_labels(
    pages: DataFrame, words: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Return ``url`` and a heuristic ``blocked`` label for an unlabelled crawl.

    A URL is blocked if its host contains one of ``words``. The words are not used as features,
    so the model learns the lexical patterns of such URLs instead.
    """
    pattern = "(?<![a-z])(?:{})(?![a-z])".format("|".join(map(re.escape, words)))
    parsed = _with_url_parts(pages.select("url").dropna())
    return parsed.select("url", col("host").rlike(pattern).alias("blocked"))


def train_url_model(
    labelled: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    trees: int = 20,
    depth: int = 3,
) -> UrlModel:
    """Fit a model on at most ``max_rows`` distinct rows of ``url`` and boolean ``blocked``.

    Rows containing nulls are ignored. With a single class, the model always predicts that class;
    with no training rows, it allows every URL.
    """
    rows = labelled.select("url", col("blocked").cast("double").alias("label")).dropna()
    sampled_urls = rows.distinct().orderBy(xxhash64("url"), "label").limit(max_rows)
    sample = checkpoint_to_parquet(_with_url_parts(sampled_urls))
    n_rows, prior = sample.agg(F.count("*"), coalesce(avg("label"), lit(0.0))).first()
    if prior in (0, 1):
        return UrlModel(prior, {})

    # Exclude rare suffixes from the target encoding, as they would leak their own rows' labels.
    smoothed_rate = (F.sum("label") + _SMOOTHING_ROWS * prior) / (
        F.count("*") + _SMOOTHING_ROWS
    )
    statistics = {
        suffix: sample.groupBy(suffix)
        .agg(
            F.count("*").alias(f"{suffix}_uses"),
            smoothed_rate.alias(f"{suffix}_blocked"),
        )
        .filter(col(f"{suffix}_uses") >= _SMOOTHING_ROWS)
        for suffix in _SUFFIX_COLUMNS
    }
    examples = (
        UrlModel(prior, statistics).with_features(sample).select("features", "label")
    )
    examples = checkpoint_to_parquet(examples).repartition(
        n_rows // _TRAINING_ROWS_PER_TASK + 1
    )
    classifier = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=0)
    return UrlModel(prior, statistics, classifier.fit(examples))


def filter_urls(
    pages: DataFrame, rules: DataFrame, model: UrlModel, *, threshold: float = 0.5
) -> DataFrame:
    """Classify each page's URL as ``allow`` or ``block``.

    Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    ``rules`` has a lowercase ``host``, a ``path`` and a ``verdict`` (``allow`` or ``block``). A
    rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest matching rule takes precedence; ties go to the longer host, then to ``block``. If no
    rule matches, the URL is blocked when ``block_probability`` is at least ``threshold``.

    A null ``url``, or one without ``://``, has an empty host and path and falls back to the model.
    Rules containing nulls are ignored. Duplicate rows are preserved; other columns are ignored.
    """
    scored = model.with_probability(_with_url_parts(pages.select("page_id", "url")))
    with_rules = _with_matching_rule(
        scored.select("page_id", "host", "path", "block_probability"), rules
    )
    model_verdict = when(col("block_probability") >= threshold, "block").otherwise(
        "allow"
    )
    return with_rules.select(
        "page_id",
        "host",
        "path",
        concat("rule.host", "rule.path").alias("rule"),
        coalesce("rule.verdict", model_verdict).alias("verdict"),
        "block_probability",
    )


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching ``rule``, using one join per distinct rule host depth (label count).

    The rule table can be any size: Spark uses runtime statistics to either broadcast it or split
    the partitions of skewed hosts.
    """
    rule = struct(
        (length("host") + length("path")).alias("length"),
        length("host").alias("host_length"),
        *["verdict", "host", "path"],
    )
    by_host = checkpoint_to_parquet(
        rules.select("host", "path", "verdict")
        .dropna()
        .groupBy(col("host").alias("domain"))
        .agg(collect_set(rule).alias("offered"))
        .withColumn("labels", size(split("domain", r"\.")))
    )
    df = urls.withColumn(
        "rule", lit(None).cast(by_host.schema["offered"].dataType.elementType)
    )
    for (depth,) in sorted(by_host.select("labels").distinct().collect()):
        rules_at_depth = by_host.filter(col("labels") == depth).drop("labels")
        matches = F.filter(
            "offered", lambda candidate: col("path").startswith(candidate["path"])
        )
        df = (
            df.withColumn("domain", substring_index("host", ".", -depth))
            .join(rules_at_depth, "domain", "left")
            .select(*urls.columns, greatest("rule", array_max(matches)).alias("rule"))
        )
    return df
