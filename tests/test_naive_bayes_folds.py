"""Fold-wise Naive Bayes fitting against direct fits on each fold's complement."""

from __future__ import annotations

import pytest

from quaywise.operators.naive_bayes import fit_naive_bayes, fit_naive_bayes_folds


def test_fold_models_equal_fits_on_the_other_folds(spark):
    # Made-up rows: three folds, class 2.0 occurs only in fold 1, and fold 2 repeats a row.
    rows = [
        (0, 0.0, 1.0, 2.0),
        (0, 1.0, 0.0, 5.0),
        (1, 0.0, 3.0, 0.5),
        (1, 2.0, 7.0, 7.0),
        (1, 1.0, 2.5, 0.0),
        (2, 1.0, 4.0, 1.0),
        (2, 1.0, 4.0, 1.0),
        (2, 0.0, 0.0, 9.0),
    ]
    df = spark.createDataFrame(rows, "fold int, label double, a double, b double")
    models = fit_naive_bayes_folds(df, "label", ["a", "b"], "fold", smoothing=1.0)
    assert sorted(models) == [0, 1, 2]
    for fold, model in models.items():
        direct = fit_naive_bayes(df.where(f"fold <> {fold}"), "label", ["a", "b"], 1.0)
        assert model.labels == direct.labels
        assert model.class_counts == direct.class_counts
        assert model.log_prior == pytest.approx(direct.log_prior, abs=1e-12)
        for got, want in zip(model.log_theta, direct.log_theta):
            assert got == pytest.approx(want, abs=1e-12)
    # Only fold 1 holds class 2, so the model tested on fold 1 never saw it.
    assert 2.0 not in models[1].labels and 2.0 in models[0].labels
