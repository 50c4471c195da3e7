"""Both quality models: exact counts, held-out accuracy, and odd input."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from finmart.llm import queries
from finmart.llm.ngram_model import (
    NUM_FEATURES,
    NgramModel,
    platt_scaling,
    extract_sparse_features,
)
from finmart.llm.quality_classifier import fit_discriminant, train_quality_classifier
from finmart.llm.quality_rules import apply_rules, train_quality_rules
from finmart.llm.statements import BASE_RULE_COUNTS
from finmart.llm.text import iter_text_batches
from finmart.llm.training import is_held_out, sigmoid
from tests.helpers import assert_same_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    junk,
    prose,
    sql_rows,
)

LABELS_SCHEMA = "doc_id long, quality int"


def write_tables(folder, flipped=()):
    chance = random.Random(6)
    texts = [
        (prose if n % 4 else junk)(chance, chance.randrange(60, 400))
        for n in range(200)
    ]
    texts += [*EDGE_CASE_TEXTS, prose(chance, 80_000), "spam and eggs " * 40, texts[1]]
    ids = list(range(len(texts)))
    clashing = dict.fromkeys(
        ["label", "quality", "score", "kept", "found", "draw"], ids
    )
    docs = pa.table({"doc_id": ids, "text": texts, **clashing})
    pq.write_table(docs, folder / "documents.parquet")
    quality = [int((n % 4 > 0) != (n in flipped)) for n in range(202)]
    labels = pa.table({"doc_id": [*range(203), None], "quality": [*quality, None, 0]})
    pq.write_table(labels, folder / "labels.parquet")
    return str(folder)


def held_out(spark, folder, result):
    labels = queries.read_table(spark, folder, "labels").filter(is_held_out("doc_id"))
    return result.join(labels, "doc_id")


def test_base_counts_match_their_statement(spark, corpus_dir, tmp_path):
    for folder in (corpus_dir, write_tables(tmp_path)):
        found = rows_of(queries.quality_rules(spark, folder))
        assert [row[:7] for row in found] == sorted(sql_rows(folder, BASE_RULE_COUNTS))
        assert all(kept == (not failed and p >= 0.5) for *_, failed, kept, p in found)


def test_the_ngram_model_is_right_and_calibrated_on_held_out_rows(spark, sample_data):
    folder = str(sample_data / "sf0.1")
    checked = held_out(spark, folder, queries.quality_rules(spark, folder)).filter(
        "NOT base_failed"
    )
    quality, kept, probability = np.array(
        rows_of(checked, "quality", "kept", "probability")
    ).T
    assert kept[quality == 1].mean() >= 0.99 and kept[quality == 0].mean() <= 0.03
    assert ((probability - quality) ** 2).mean() < 0.01


def test_the_discriminant_is_right_on_held_out_rows(spark, sample_data):
    folder = str(sample_data / "sf0.1")
    scored = held_out(spark, folder, queries.quality_classifier(spark, folder))
    quality, predicted, flagged = np.array(
        rows_of(scored, "quality", "predicted", "held_out")
    ).T
    assert (
        predicted[quality == 1].mean() >= 0.99
        and predicted[quality == 0].mean() <= 0.03
    )
    assert flagged.all()


def test_held_out_labels_change_no_score_and_odd_texts_get_one(spark, tmp_path):
    scores = rows_of(queries.quality_classifier(spark, write_tables(tmp_path)))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for *_, score, predicted in scores
    )
    assert [row[2] for row in scores[200:203]] == [0, 0, 0]
    assert scores[-1][2] == pytest.approx(scores[1][2])
    (tmp_path / "flipped").mkdir()
    flipped = write_tables(tmp_path / "flipped", {row[0] for row in scores if row[1]})
    assert_same_rows(rows_of(queries.quality_classifier(spark, flipped)), scores)


@pytest.mark.parametrize("labels, share", [([], 0.5), ([(0, 1), (0, 1), (1, 1)], 0.75)])
def test_without_both_classes_every_text_gets_the_smoothed_share(spark, labels, share):
    docs = make_documents(spark, ["some words", "other words"])
    labelled = make_df(spark, LABELS_SCHEMA, labels)
    scores = [
        train_quality_classifier(docs, labelled).score("text"),
        apply_rules("text", train_quality_rules(docs, labelled))["probability"],
    ]
    assert_same_rows(rows_of(docs.select(*scores)), [(share, share)] * 2)
    assert docs.limit(0).select(*scores).isEmpty()


def test_training_stops_at_its_bounds(spark):
    docs = make_documents(spark, ["ten bytes."] * 50)
    labels = make_df(spark, LABELS_SCHEMA, [(n, 1) for n in range(50)])
    for bound in ({"max_rows": 3}, {"max_bytes": 30}):
        assert sigmoid(
            train_quality_rules(docs, labels, **bound).intercept
        ) == pytest.approx(0.8)


def test_scores_equal_the_textbook_densities():
    random_points = np.random.default_rng(7)
    labels = np.arange(300) % 3 > 0
    points = random_points.standard_normal((300, 4)) @ random_points.random((4, 4))
    points[labels] = points[labels] * 0.5 + 1
    own = [np.cov(points[labels == n].T, bias=True) for n in (0, 1)]
    densities = []
    for n, spread in enumerate(own):
        spread = 0.7 * spread + 0.3 * (own[0] + 2 * own[1]) / 3
        spread = 0.9 * spread + 0.1 * np.diag(points.var(axis=0))
        offsets = points - points[labels == n].mean(axis=0)
        distances = (offsets @ np.linalg.inv(spread) * offsets).sum(axis=1)
        densities.append(
            (101, 201)[n] * np.exp(-distances / 2) / np.linalg.det(spread) ** 0.5
        )
    model = fit_discriminant(points, labels, pooling=0.3, ridge=0.1)
    assert model.probabilities(points) == pytest.approx(densities[1] / sum(densities))


def test_scoring_sees_the_features_that_training_saw():
    weights = np.random.default_rng(8).standard_normal(NUM_FEATURES).astype(np.float32)
    (batch,) = iter_text_batches(pa.array(EDGE_CASE_TEXTS))
    alone = [
        extract_sparse_features(*iter_text_batches(pa.array([text], pa.string())))[0]
        for text in EDGE_CASE_TEXTS
    ]
    expected = [weights[features] @ values for features, values in alone]
    assert NgramModel(weights, 1.0, 0.0).margins(batch) == pytest.approx(
        expected, abs=1e-5
    )


def test_calibration_recovers_the_true_log_odds():
    draws = np.random.default_rng(9)
    margins = 10 * draws.standard_normal(20_000)
    labels = draws.random(20_000) < sigmoid(0.2 * margins - 1)
    assert platt_scaling(margins, labels) == pytest.approx((0.2, -1), rel=0.05)
