"""Naive Bayes parameters and scores against values worked out apart from this library."""

from __future__ import annotations

import math

import pytest

from quaywise.operators.naive_bayes import fit_naive_bayes

FEATURES = ["x1", "x2", "x3", "x4"]
ROWS = [(0.0, 4.0, 1.0, 0.0, 1.0), (0.0, 3.0, 0.0, 1.0, 1.0), (0.0, 5.0, 1.0, 1.0, 0.0), (1.0, 0.0, 3.0, 4.0, 1.0), (1.0, 1.0, 2.5, 3.0, 1.5)]
#: Input and predicted class.
CASES = [((3.0, 0.0, 0.0, 1.0), 0), ((0.0, 2.0, 2.0, 0.0), 1), ((0.0, 0.0, 0.0, 0.0), 0), ((1.0, 1.0, 1.0, 1.0), 1)]


def test_parameters_and_predictions(spark):
    model = fit_naive_bayes(spark.createDataFrame(ROWS, ["label", *FEATURES]), "label", FEATURES, 1.0)
    assert [math.exp(p) for p in model.log_prior] == pytest.approx([4 / 7, 3 / 7])
    assert [math.exp(t) for t in model.log_theta[0]] == pytest.approx([13 / 22, 3 / 22, 3 / 22, 3 / 22])
    assert [math.exp(t) for t in model.log_theta[1]] == pytest.approx([2 / 20, 6.5 / 20, 8 / 20, 3.5 / 20])
    found = model.predict(spark.createDataFrame([c for c, _ in CASES], FEATURES), FEATURES).collect()
    assert {tuple(r[f] for f in FEATURES): r.prediction for r in found} == dict(CASES)
