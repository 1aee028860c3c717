"""Tests for the additive model and the quality classifier, evaluated on held-out data."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm import jobs
from rowtide.llm.additive_model import AdditiveModel, BoostingConfig
from rowtide.llm.quality import drop_low_quality, fit_quality_model, quality_score
from rowtide.llm.quality_features import FEATURES, feature_matrix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    random_prose,
)


def make_low_quality_text(seed: int) -> str:
    """Generate deliberately low-quality test text: all caps, keyword-stuffed, or symbol-heavy."""
    words = random_prose(seed, 80).split()
    return ["!! ".join(words).upper(), " ".join(words[:3] * 30), "$$$ ".join(words)][
        seed % 3
    ]


def test_learning_an_interaction_requires_pairwise_terms():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def held_out_accuracy(model: AdditiveModel) -> float:
        return np.mean((model.probabilities(features[3000:]) >= 0.5) == labels[3000:])

    pairwise_model = AdditiveModel.fit(
        features[:3000], labels[:3000], BoostingConfig(pairs=1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert held_out_accuracy(pairwise_model) > 0.93
    assert (
        held_out_accuracy(
            AdditiveModel.fit(features[:3000], labels[:3000], BoostingConfig(pairs=0))
        )
        < 0.6
    )


def test_model_recovers_nonlinear_effects_from_noisy_labels():
    rng = np.random.default_rng(1)
    features = rng.uniform(-2, 2, (12_000, 3))
    true_probs = 1 / (
        1 + np.exp(2 * np.sin(2 * features[:, 0]) + features[:, 1] ** 2 - 1)
    )
    model = AdditiveModel.fit(
        features[:10_000], (rng.random(12_000) < true_probs)[:10_000].astype(float)
    )
    assert (
        np.abs(model.probabilities(features[10_000:]) - true_probs[10_000:]).mean()
        < 0.05
    )


def test_features_are_independent_of_batching():
    texts = [
        "The cat. the the dog\nThe cat. the the dog",
        *(text or "" for _, text in EDGE_CASE_ROWS[:-1]),
    ]
    batch_features = feature_matrix(pa.array(texts))
    assert np.array_equal(
        batch_features, np.vstack([feature_matrix(pa.array([text])) for text in texts])
    )
    expected = {
        "words": 10,
        "function_word_share": 0.6,
        "doubled_word_share": 0.2,
        "repeated_line_share": 0.5,
    }
    assert {
        name: batch_features[0, FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)


def test_model_fit_on_capped_sample_with_edge_cases_filters_held_out_documents(spark):
    rows = [
        (n, random_prose(n, 60 + n) if n % 4 else make_low_quality_text(n))
        for n in range(400)
    ]
    docs = make_documents(spark, rows + EDGE_CASE_ROWS)
    labels = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9006, 0),
        (9006, 1),
    ]
    model = fit_quality_model(
        docs,
        spark.createDataFrame(labels, "doc_id bigint, quality int"),
        max_examples=120,
    )

    filtered_df = drop_low_quality(docs, model)
    assert {
        n
        for (n,) in filtered_df.filter("doc_id BETWEEN 300 AND 399")
        .select("doc_id")
        .collect()
    } == {n for n in range(300, 400) if n % 4}
    assert_columns_preserved(filtered_df, docs)
    scores = dict(docs.select("doc_id", quality_score("text", model)).collect())
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[9001] == scores[9002]
    )


def test_keeps_all_documents_when_training_set_is_empty(spark):
    model = fit_quality_model(
        make_documents(spark, []),
        spark.createDataFrame([(1, 0)], "doc_id bigint, quality int"),
    )
    assert drop_low_quality(
        make_documents(spark, EDGE_CASE_ROWS), model
    ).count() == len(EDGE_CASE_ROWS)
    assert drop_low_quality(make_documents(spark, []), model).count() == 0


def test_job_predicts_held_out_labels(spark, data_dir):
    rows = (
        jobs.quality_scores(spark, data_dir)
        .join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.98
    )
