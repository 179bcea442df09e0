"""Test the quality classifier's kernel approximation, calibration and held-out accuracy."""

import random

import numpy as np
import pytest

from forecastlake.llm.quality import (
    FourierFeatures,
    document_statistics,
    fit_quality_model,
    isotonic_fit,
    score_quality,
)
from forecastlake.llm.queries import quality_scores
from forecastlake.session import create_local_df
from tests.helpers import read_rows
from tests.llm.corpus import (
    documents,
    random_text,
    with_clashing_columns,
    with_edge_case_rows,
)


def labels(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "doc_id BIGINT, quality INT")
    )


def test_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(scales, 20_000, seed=1)(points)[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.04)


def test_isotonic_fit_matches_minimax_formula():
    rng = np.random.default_rng(2)
    weights = rng.integers(1, 5, 15)
    sums = rng.binomial(weights, np.linspace(0.2, 0.8, 15))

    def mean(first, last):
        return sums[first : last + 1].sum() / weights[first : last + 1].sum()

    expected = [
        max(min(mean(a, b) for b in range(i, 15)) for a in range(i + 1))
        for i in range(15)
    ]
    assert isotonic_fit(sums, weights) == pytest.approx(expected)


def test_model_solves_ridge_normal_equations_and_scores_edge_cases(spark):
    rng = random.Random(5)
    texts = [random_text(rng, rng.randrange(30, 200)) for _ in range(60)]
    texts = [
        text if doc_id % 3 else text.upper().replace(" ", "!! ")
        for doc_id, text in enumerate(texts)
    ]
    rows = with_edge_case_rows([*texts, random_text(rng, 100_000)])
    label_by_id = {doc_id: int(doc_id % 3 > 0) for doc_id in range(45)}
    docs = documents(spark, rows)
    statistics = document_statistics(docs)
    model = fit_quality_model(
        statistics, labels(spark, [*label_by_id.items(), (1, 1), (50, None), (None, 0)])
    )

    examples = [row for row in statistics.collect() if row.doc_id in label_by_id]
    design = model.features(np.array([row.statistics for row in examples]))
    residuals = design @ model.weights - [label_by_id[row.doc_id] for row in examples]
    assert design.T @ residuals + 0.1 * model.weights == pytest.approx(0, abs=1e-8)

    scores = dict(docs.select("text", model.score_text("text")).collect())
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )
    assert [scores[text] > 0.5 for text in texts[45:]] == 5 * [False, True, True]


def test_empty_labels_reject_nothing_and_empty_input_returns_no_rows(spark):
    assert score_quality(
        documents(spark, [(1, "!!!")]), labels(spark, [])
    ).collect() == [(1, 1.0)]
    assert score_quality(documents(spark, []), labels(spark, [(1, 0)])).collect() == []


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")
    }
    scored = [
        row for row in quality_scores(spark, sample_dir).collect() if row.held_out
    ]
    cases = [
        (row, true_labels[row.doc_id]) for row in scored if row.doc_id in true_labels
    ]
    assert np.mean([row.predicted == label for row, label in cases]) >= 0.97
    assert np.mean([(row.score - label) ** 2 for row, label in cases]) <= 0.03
