"""Tests for the quality classifier: k-NN voting, training sample limits, and accuracy on unseen documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from rowferry.llm.quality import (
    QualityModel,
    fit_quality_model,
    project_to_latent_space,
    score_quality,
    build_term_matrix,
    predict_knn,
)
from tests.llm.corpora import documents, edge_case_documents, random_text
from tests.support.compare import to_tuples


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_blockwise_knn_matches_brute_force():
    rng = np.random.default_rng(0)
    train, queries = (
        project_to_latent_space(rng.normal(size=(n_rows, 8)), np.eye(8))
        for n_rows in (5_000, 900)
    )
    model = QualityModel(np.eye(8), train, rng.integers(0, 2, len(train)))
    left, right = (
        rows / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
        for rows in (queries, train)
    )
    cosines = left @ right.T
    nearest = np.argsort(-cosines, axis=1)[:, :7]
    expected = np.average(
        model.labels[nearest],
        axis=1,
        weights=np.take_along_axis(cosines, nearest, 1) ** 4,
    )
    assert predict_knn(queries, model, 7, 4) == pytest.approx(expected, abs=1e-5)


def test_knn_includes_ties_and_ignores_negative_similarities():
    vectors = np.array([[1, 0], [1, 0], [1, 0], [-1, 0]], np.float32)
    model = QualityModel(np.eye(2), vectors, np.array([1, 0, 0, 1]))
    assert [predict_knn(vectors[:1], model, k, 2)[0] for k in (1, 9)] == pytest.approx(
        [1 / 3, 1 / 3]
    )


def test_term_matrix_is_independent_of_batching():
    texts = [text or "" for _, text in edge_case_documents()]
    assert np.array_equal(
        build_term_matrix(pa.array(texts)),
        np.vstack([build_term_matrix(pa.array([text])) for text in texts]),
    )


def test_classifies_unseen_documents_and_scores_edge_cases(spark):
    rng = random.Random(11)
    corruptions = (
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: " ".join(text.split()[:3] * 40),
    )
    texts = [random_text(rng, rng.randint(60, 300)) for _ in range(400)]
    rows = [
        (doc_id, text if doc_id % 3 else corruptions[doc_id % 2](text))
        for doc_id, text in enumerate(texts)
    ]
    label_rows = [
        *((i, int(i % 3 > 0)) for i in range(300)),
        (1, 1),
        (2, None),
        (None, 0),
        (9_007, 1),
        (777_777, 0),
    ]
    docs_df = documents(spark, rows + edge_case_documents())
    model = fit_quality_model(docs_df, labels(spark, label_rows), max_labelled=150)
    scores = to_tuples(score_quality(docs_df, model).select("doc_id", "text", "score"))

    assert len(model.labels) == 150 and len(scores) == docs_df.count()
    assert all(
        (score >= 0.7) == (doc_id % 3 > 0)
        for doc_id, _, score in scores
        if doc_id in range(300, 400)
    )
    assert all(0 <= score <= bool((text or "").strip()) for _, text, score in scores)


def test_score_is_zero_without_labels(spark):
    docs_df = documents(spark, [(1, "some words")])
    assert (
        score_quality(docs_df, fit_quality_model(docs_df, labels(spark, [])))
        .first()
        .score
        == 0
    )
