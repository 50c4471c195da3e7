"""Test source mixing against a reference that sorts each source by its sampling hash."""

import random

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from finmart.llm import queries
from finmart.llm.mixing import cyclic_weights, plan_mix
from finmart.llm.statements import SOURCE_SIZES
from tests.helpers import assert_same_rows, rows_of
from tests.llm.corpus import make_df, sql_rows

SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def test_threshold_sampling_matches_full_sort_and_is_monotonic_in_budget(spark):
    rng = random.Random(11)
    sources = rng.choices(["hot", "B", "é", "", None], [80, 8, 8, 2, 2], k=30_000)
    rows = [(n, source, rng.randrange(1, 900)) for n, source in enumerate(sources)]
    docs_df = make_df(spark, SIZES_SCHEMA, rows)
    weights_df = cyclic_weights(docs_df, [1, 2, 3])
    assert rows_of(weights_df) == [(None, 2), ("", 1), ("B", 2), ("hot", 3), ("é", 1)]
    plan = plan_mix(docs_df, weights_df, budgets=[0.1, 1.0])
    sampling_hash = shiftrightunsigned(xxhash64(lit(0), "doc_id"), 4)
    mixes = [
        plan.with_copies(docs_df, budget).orderBy(sampling_hash).collect()
        for budget in plan.budgets
    ]
    assert all(
        small.copies <= large.copies <= 3 for small, large in zip(*mixes, strict=True)
    )
    for budget, mix in zip(plan.budgets, mixes):
        targets = {row.source: row.target for row in mix}
        assert sum(targets.values()) == pytest.approx(
            budget * sum(row[2] for row in rows)
        )
        for source, target in targets.items():
            source_rows = [row for row in mix if row.source == source]
            epochs, remaining = divmod(int(target + 0.5), source_rows[0].source_size)
            for row in source_rows:
                assert row.copies == epochs + (2 * remaining >= row.size)
                remaining -= row.size


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    rows = [
        (1, "a", 10),
        (2, "b", 90),
        (3, "zero", 0),
        (4, "zero", None),
        (5, "unweighted", 100),
    ]
    rows += [(6, "c", 200), (6, "c", 200), (None, "d", 400), (7, "d", -5)]
    docs_df = make_df(spark, SIZES_SCHEMA, rows).withColumns(
        dict.fromkeys(["row", "copies"], lit("own"))
    )
    weights = [(source, 1.0) for source in ("a", "b", "c", "d", "zero", "absent")]
    plan = plan_mix(
        docs_df, make_df(spark, WEIGHTS_SCHEMA, [*weights, ("unweighted", None)])
    )
    assert_same_rows(
        rows_of(
            plan.with_copies(docs_df).filter("size > 0"), "source", "target", "copies"
        ),
        [("a", 30.0, 3), ("b", 270.0, 3), *[("c", 350.0, 1)] * 2, ("d", 350.0, 1)]
        + [("unweighted", 0.0, 0)],
    )
    assert (
        rows_of(plan.apply(docs_df).filter("source = 'a'"))
        == [(1, "a", 10, "own", "own")] * 3
    )
    with pytest.raises(ValueError, match="budgets"):
        plan.apply(docs_df, 0.5)


def test_job_samples_each_source_within_half_a_document_of_target(spark, corpus_dir):
    actual = rows_of(queries.source_mix(spark, corpus_dir))
    assert [row[:3] for row in actual] == sorted(sql_rows(corpus_dir, SOURCE_SIZES))
    sources = sorted({row[5] for row in actual})
    weights = {source: n % 3 + 1 for n, source in enumerate(sources)}
    size_per_weight = sum(row[1] for row in actual) / sum(weights.values())
    for source, weight in weights.items():
        _, sizes, _, targets, sampled_sizes, *_ = zip(
            *[row for row in actual if row[5] == source]
        )
        assert targets[0] == pytest.approx(weight * size_per_weight)
        assert abs(sum(sampled_sizes) - targets[0]) <= max(sizes) / 2 + 1
