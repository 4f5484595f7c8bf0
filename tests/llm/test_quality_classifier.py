"""Test the factorisation machine's pairwise interaction identity, gradient and held-out accuracy."""

from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from dosetally.llm.quality_classifier import (
    ClassifierSettings,
    FactorisationMachine,
    SparseRows,
    score_quality,
    train_quality_classifier,
)
from dosetally.llm.queries import quality_scores
from dosetally.llm.training import bounded_sample, split_weight_views
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import data_dir, make_df, read_table_rows

TINY_SETTINGS = ClassifierSettings(word_buckets=4, metadata_buckets=1, rank=3)
ROWS = SparseRows(
    np.r_[0, 3, 4, 8], np.r_[0, 2, 5, 1, 0, 3, 7, 14], np.linspace(-1, 2, 8)
)
LABELS_SCHEMA = "doc_id bigint, quality int"


def random_model():
    weights = np.random.default_rng(0).normal(
        0, 0.5, 1 + TINY_SETTINGS.features * (1 + TINY_SETTINGS.rank)
    )
    return FactorisationMachine(TINY_SETTINGS, weights)


def test_linear_time_score_matches_pairwise_sum():
    model = random_model()
    bias, linear, factors = split_weight_views(model.weights, [(1,), (15,), (3, 15)])
    for actual, start, end in zip(model.log_odds(ROWS), ROWS.bounds, ROWS.bounds[1:]):
        row = list(zip(ROWS.features[start:end], ROWS.values[start:end]))
        interactions = [
            factors[:, i] @ factors[:, j] * x * y
            for (i, x), (j, y) in combinations(row, 2)
        ]
        assert actual == pytest.approx(
            bias[0] + sum(linear[i] * x for i, x in row) + sum(interactions)
        )


def test_gradient_matches_finite_differences():
    model = random_model()
    labels = np.array([1, 0, 1])

    def loss(weights):
        log_odds = FactorisationMachine(TINY_SETTINGS, weights).log_odds(ROWS)
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    weights = model.weights
    deltas = 1e-6 * np.eye(len(model.weights))
    expected = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6 for delta in deltas
    ]
    assert model.gradient(ROWS, labels) == pytest.approx(expected, abs=1e-7)


def test_model_learns_word_metadata_interaction_and_round_trips(spark, tmp_path):
    # The label depends on the combination of text and site, which no linear model can express.
    rows = [
        (n, ["some recipe", "some source code"][n % 2], "ab"[n // 2 % 2])
        for n in range(400)
    ]
    targets = [int(n % 2 == n // 2 % 2) for n in range(400)]
    docs = make_df(spark, "doc_id bigint, text string, site string", rows)
    labels = make_df(spark, LABELS_SCHEMA, enumerate(targets[:300]))
    settings = ClassifierSettings(metadata=("site",), shard_rows=100)
    train_quality_classifier(docs, labels, settings).save(spark, f"{tmp_path}/model")
    model = FactorisationMachine.load(spark, f"{tmp_path}/model")
    assert model.settings == settings
    assert [row.predicted for row in collect_sorted_by_id(score_quality(docs, model))][
        300:
    ] == targets[300:]
    retrained_model = train_quality_classifier(docs.repartition(3), labels, settings)
    assert np.allclose(retrained_model.weights, model.weights, atol=1e-5)


def test_training_and_scoring_handle_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(100_000, 1)]
    rows = [(n, text, None if n < 2 else n - 4) for n, text in enumerate(texts)]
    rows += [rows[-1], (None, "a", 1)]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string, n_chars bigint", rows)
    )
    label_rows = [(0, 0), (3, 0), (3, 1), (4, None), (5, 7), (9, 1), (None, 1), (99, 0)]
    labels = make_df(spark, LABELS_SCHEMA, label_rows)
    model = train_quality_classifier(
        docs, labels, ClassifierSettings(metadata=("n_chars",))
    )
    scores = [row.score for row in collect_sorted_by_id(score_quality(docs, model))]
    assert len(scores) == 12 and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] < 0.3 < scores[9] == scores[10]


def test_scores_are_neutral_without_labels(spark):
    docs = documents(spark, ["some words", None])
    model = train_quality_classifier(docs, make_df(spark, LABELS_SCHEMA, []))
    scores = [row.score for row in collect_sorted_by_id(score_quality(docs, model))]
    assert scores == pytest.approx([0.5] * 2, 0.01)


def test_sample_is_bounded_and_deterministic(spark):
    ids = spark.range(10_000)
    sample = bounded_sample(ids, F.col("id"), 100).collect()
    assert len(sample) == 100
    assert bounded_sample(ids.repartition(3), F.col("id"), 100).collect() == sample


def test_query_is_accurate_on_held_out_rows_without_label_leakage(spark, tmp_path):
    corpus_dir = data_dir("sf0.01")
    rows = collect_sorted_by_id(quality_scores(spark, corpus_dir))
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    labels = {
        label["doc_id"]: label["quality"]
        for label in read_table_rows(corpus_dir, "labels")
    }
    for quality in (0, 1):
        predictions = [
            r.predicted for r in rows if r.held_out and labels.get(r.doc_id) == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0

    flipped = [
        (r.doc_id, labels[r.doc_id] ^ r.held_out) for r in rows if r.doc_id in labels
    ]
    make_df(spark, LABELS_SCHEMA, flipped).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    assert collect_sorted_by_id(quality_scores(spark, str(tmp_path))) == rows
