"""Mix sources to target weights with hash-based sampling, without sorting the corpus.

Each document has a deterministic pseudorandom sample key (``draw``). A source contributes all its
documents once per full epoch, plus an extra copy of those whose key is below a threshold. The
threshold comes from a histogram of sizes over the key's leading bits, refining only the bucket in
which the target is reached. Keys are the same for every budget, so a smaller mix is always a
subset of a larger one.

Inputs have ``doc_id``, ``source`` and a size. A null source counts as a separate source, and null
or negative sizes count as 0. Rows with the same id, including null, are sampled together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from finmart.llm.native import collection_literal, integer_divide
from finmart.operators.frames import union_by_name
from finmart.operators.ranking import RankingSpec, rank_all
from finmart.runtime import checkpoint_to_parquet

_SAMPLE_KEY_BITS = 60
_BITS_PER_PASS = 12
_PLAN_COLUMNS = ("source", "budget", "source_size", "target", "epochs")


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing sources.

    ``thresholds`` has one row per ``source`` and ``budget``, with ``source_size``, ``target``, the
    number of full ``epochs`` and the sampling ``threshold`` for the final partial epoch.
    """

    thresholds: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def with_copies(self, docs_df: DataFrame, budget: float = 1.0) -> DataFrame:
        """Add or replace ``source_size``, ``target`` and ``copies`` (the row's count in the mix).

        All three are 0 for a source that is not in the plan.
        """
        added_cols = ("source_size", "target", "copies")
        input_cols = [
            col("row")[name].alias(name)
            for name in docs_df.columns
            if name.lower() not in added_cols
        ]
        return self._decided(docs_df, budget).select(*input_cols, *added_cols)

    def apply(self, docs_df: DataFrame, budget: float = 1.0) -> DataFrame:
        """Return each row of ``docs_df``, unchanged, as many times as it is sampled."""
        repeats = explode(array_repeat(lit(True), col("copies").cast("int")))
        return self._decided(docs_df, budget).select("row", repeats).select("row.*")

    def _decided(self, docs_df: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(f"the plan is for the budgets {self.budgets}")
        plan_df = self.thresholds.filter(col("budget") == budget)
        keyed_df = docs_df.select(
            struct("*").alias("row"), _sample_key(self.seed).alias("draw")
        )
        copies = col("epochs") + (col("draw") < col("threshold")).cast("long")
        return (
            keyed_df.join(plan_df, col("row.source").eqNullSafe(col("source")), "left")
            .select("row", "source_size", "target", copies.alias("copies"))
            .fillna(0)
        )


def cyclic_weights(docs_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    sources_df = docs_df.select("source").distinct()
    ranked_df = rank_all(sources_df, RankingSpec([asc_nulls_last("source")], "rank"))
    index = pmod(col("rank") - 1, lit(len(weights))).cast("int")
    return ranked_df.select(
        "source",
        get(collection_literal(weights, "array<double>"), index).alias("weight"),
    )


def plan_mix(
    sizes_df: DataFrame,
    weights_df: DataFrame,
    *,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Allocate each budget, a fraction of the total ``size``, across sources by ``weight``.

    Targets are capped at ``max_epochs`` times the source size, and any excess is redistributed to
    the other sources. A source without a positive weight gets nothing, and multiple weights for a
    source are summed. Each source's sample is within half a document of its rounded target.
    ``sizes_df`` is scanned once per histogram pass, so it should be materialized. Empty input
    produces an empty plan.
    """
    if not budgets or min(budgets) < 0 or max_epochs < 1:
        raise ValueError(
            "budgets must not be negative, and max_epochs must be at least 1"
        )
    budgets = tuple(sorted(set(map(float, budgets))))
    size = greatest(col("size").cast("long"), lit(0))
    keyed_df = sizes_df.select(
        "source", size.alias("size"), _sample_key(seed).alias("draw")
    )
    is_valid_weight = (col("weight") > 0) & (col("weight") < float("inf"))
    sources_df = checkpoint_to_parquet(
        union_by_name(
            [
                keyed_df,
                weights_df.filter(is_valid_weight).select(
                    "source", col("weight").cast("double")
                ),
            ]
        )
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
        .fillna(0, ["source_size", "weight"])
    )
    targets_df = union_by_name(
        _compute_target_sizes(sources_df, budget, max_epochs) for budget in budgets
    )
    return MixPlan(
        checkpoint_to_parquet(_find_sampling_thresholds(keyed_df, targets_df)),
        budgets,
        seed,
    )


def _sample_key(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _SAMPLE_KEY_BITS)


def _compute_target_sizes(
    sources_df: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute targets by raising the size per unit of weight until no more sources are capped."""
    max_size = (col("source_size") * max_epochs).cast("double")
    size_per_weight, prev_num_uncapped = 0.0, None
    while True:
        is_capped = max_size <= col("weight") * size_per_weight
        remaining_budget, uncapped_weight, num_uncapped = sources_df.agg(
            F.sum("source_size") * budget
            - F.sum(when(is_capped, max_size).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(~is_capped),
        ).first()
        if not uncapped_weight or num_uncapped == prev_num_uncapped:
            target = least(max_size, col("weight") * size_per_weight)
            return sources_df.withColumns({"budget": lit(budget), "target": target})
        size_per_weight = max(remaining_budget / uncapped_weight, size_per_weight)
        prev_num_uncapped = num_uncapped


def _find_sampling_thresholds(keyed_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Find each target's threshold by narrowing its boundary bucket to a single sample key."""
    target_size = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    pending_df = targets_df.withColumns(
        {
            "epochs": integer_divide(target_size, epoch_size),
            "missing": target_size % epoch_size,
            "bucket": lit(0),
        }
    )
    resolved_dfs = [
        pending_df.filter("missing = 0").select(
            *_PLAN_COLUMNS, lit(0).alias("threshold")
        )
    ]
    pending_df = pending_df.filter("missing > 0")
    for shift in range(_SAMPLE_KEY_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        if pending_df.isEmpty():
            break
        boundaries_df = checkpoint_to_parquet(
            _refine_boundary_buckets(
                keyed_df, pending_df.select(*_PLAN_COLUMNS, "missing", "bucket"), shift
            )
        )
        has_single_key = col("lowest") == col("highest")
        round_up = (2 * col("missing") >= col("held")).cast("long")
        threshold = (col("lowest") + round_up).alias("threshold")
        resolved_dfs.append(
            boundaries_df.filter(has_single_key).select(*_PLAN_COLUMNS, threshold)
        )
        pending_df = boundaries_df.filter(~has_single_key)
    return union_by_name(resolved_dfs)


def _refine_boundary_buckets(
    keyed_df: DataFrame, pending_df: DataFrame, shift: int
) -> DataFrame:
    """Return the first sub-bucket of each ``bucket`` whose cumulative size exceeds ``missing``."""
    in_bucket = col("origin").eqNullSafe(col("source")) & (
        shiftright("draw", shift + _BITS_PER_PASS) == col("bucket")
    )
    histogram_df = (
        keyed_df.withColumnRenamed("source", "origin")
        .join(pending_df, in_bucket)
        .groupBy(*_PLAN_COLUMNS, "missing", shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("held"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    cumulative_size = F.sum("held").over(
        Window.partitionBy("source", "budget").orderBy("bucket")
    )
    remaining_df = histogram_df.withColumn(
        "missing", col("missing") - (cumulative_size - col("held"))
    )
    return remaining_df.filter((col("missing") >= 0) & (col("missing") < col("held")))
