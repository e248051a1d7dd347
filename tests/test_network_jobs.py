"""The network: fixed-weight fixture values, a NumPy re-computation of training, SQL checks."""

from __future__ import annotations

import numpy as np
import pytest

from quaywise.operators.mlp import DivergedError, fit_mlp, fixed_weights
from quaywise.plans import network as nw
from tests.compare import assert_same, duck_rows

XOR = [(0.0, 0.0, 0.0), (0.0, 1.0, 1.0), (1.0, 0.0, 1.0), (1.0, 1.0, 0.0)]


def _numpy_train(x, y, steps, lr=0.05, hidden=10):
    """Plain full-batch gradient descent on the squared loss, for comparison."""
    m = fixed_weights(hidden=hidden)
    w1, b1, w2, b2 = (np.array(v, dtype=float) for v in (m.w1, m.b1, m.w2, m.b2))
    y = y.reshape(-1, 1)
    n = len(x)
    losses = []
    for step in range(steps + 1):
        z = x @ w1 + b1
        h = np.maximum(z, 0)
        o = h @ w2 + b2
        losses.append(float(np.mean(np.sum((y - o) ** 2, axis=1))))
        if step == steps:
            break
        g = 2 * (o - y) / n
        back = (g @ w2.T) * (z > 0)
        w2, b2, w1, b1 = w2 - lr * h.T @ g, b2 - lr * g.sum(0), w1 - lr * x.T @ back, b1 - lr * back.sum(0)
    return losses, (w1, b1, w2, b2)


@pytest.mark.parametrize("partitions", [1, 3])
def test_xor_fixture(spark, partitions):
    df = spark.createDataFrame(XOR, ["x1", "x2", "label"])
    start = fixed_weights()
    point = spark.createDataFrame([(0.0, 1.0)], ["x1", "x2"])
    out0 = start.predict(point, ["x1", "x2"]).collect()[0]
    assert (out0.out1, out0.out2) == pytest.approx((1.318899706, 0.389583243), abs=1e-8)
    one = fit_mlp(df, ["x1", "x2"], "label", steps=1, init=start, partitions=partitions)
    assert one.losses == pytest.approx((2.235882111, 1.497919824), abs=1e-8)
    out1 = one.predict(point, ["x1", "x2"]).collect()[0]
    assert (out1.out1, out1.out2) == pytest.approx((1.298997414, 0.550647289), abs=1e-8)
    full = fit_mlp(df, ["x1", "x2"], "label", steps=100, init=start, partitions=partitions)
    assert full.losses[-1] == pytest.approx(0.006775116, abs=1e-8)
    out100 = full.predict(point, ["x1", "x2"]).collect()[0]
    assert (out100.out1, out100.out2) == pytest.approx((1.039571857, 0.930944230), abs=1e-8)


def test_divergence_is_reported(spark):
    # XOR inputs scaled by 10 with a far too large step, made up to force divergence.
    df = spark.createDataFrame([(10 * a, 10 * b, y) for a, b, y in XOR], ["x1", "x2", "label"])
    with pytest.raises(DivergedError):
        fit_mlp(df, ["x1", "x2"], "label", steps=100, learning_rate=50.0, init=fixed_weights())


def test_training_matches_numpy(spark, small_dir):
    _, rows = duck_rows(
        small_dir,
        """SELECT qtf_x1, qtf_x2, CASE qtf_qcno WHEN 'W101' THEN 0.0 ELSE 1.0 END FROM qc_measurements
           WHERE qtf_qcno IN ('W101', 'W102') AND isfinite(qtf_x1) AND isfinite(qtf_x2)""",
    )
    arr = np.array(rows, dtype=float)
    x = (arr[:, :2] - arr[:, :2].mean(0)) / arr[:, :2].std(0)
    losses, weights = _numpy_train(x, arr[:, 2], nw.STEPS)
    got = {r.step: r.loss for r in nw.mlp_train(spark, small_dir).collect()}
    assert len(got) == nw.STEPS + 1
    assert [got[i] for i in range(nw.STEPS + 1)] == pytest.approx(losses, rel=1e-9, abs=1e-12)
    model = nw.train_fixed(spark, small_dir)
    assert np.allclose(np.array(model.w1), weights[0], rtol=1e-9, atol=1e-12)


def test_machine_scores_beat_constant_output(spark, small_dir):
    rows = nw.training_rows(spark, small_dir)
    labels = [r.label for r in rows.select("label").collect()]
    p = sum(labels) / len(labels)
    from quaywise.operators.mlp import fit_mlp as fit, random_weights

    model = fit(rows, nw.INPUTS, "label", steps=nw.STEPS, init=random_weights(42), standardize=True)
    assert np.isfinite(model.losses[-1]) and model.losses[-1] < 2 * p * (1 - p) + 0.01
    out = nw.mlp_machine_scores(spark, small_dir)
    _, n = duck_rows(small_dir, "SELECT count(*) FROM score_cases WHERE isfinite(qtf_x1) AND isfinite(qtf_x2)")
    assert out.count() == n[0][0]


def test_machine_scores_keep_the_model_that_made_them(spark, small_dir, scratch_dir):
    scores = nw.mlp_machine_scores(spark, small_dir, root=f"{scratch_dir}/kept")
    kept = {(r.layer, r.row, r.col): r.value for r in spark.read.parquet(f"{scratch_dir}/kept/weights").collect()}
    mats = {k: np.array([[kept[k, i, j] for j in range(m)] for i in range(n)]) for k, n, m in (("w1", 2, 10), ("b1", 1, 10), ("w2", 10, 2), ("b2", 1, 2), ("mean", 1, 2), ("std", 1, 2))}
    _, cases = duck_rows(small_dir, "SELECT case_id, qtf_x1, qtf_x2 FROM score_cases WHERE isfinite(qtf_x1) AND isfinite(qtf_x2) ORDER BY 1")
    x = (np.array([c[1:] for c in cases]) - mats["mean"]) / mats["std"]
    expected = np.maximum(x @ mats["w1"] + mats["b1"], 0) @ mats["w2"] + mats["b2"]
    found = scores.orderBy("case_id").collect()
    assert [r.case_id for r in found] == [c[0] for c in cases]
    assert np.allclose([(r.out1, r.out2) for r in found], expected, rtol=1e-9, atol=1e-9)
    assert spark.read.parquet(f"{scratch_dir}/kept/losses").count() == nw.STEPS + 1


def test_settings_search_matches_numpy(spark, small_dir, scratch_dir):
    _, rows = duck_rows(
        small_dir,
        """SELECT qtf_x1, qtf_x2, CASE qtf_qcno WHEN 'W101' THEN 0.0 ELSE 1.0 END,
                  ('0x' || substr(md5('42|' || qtf_id), 1, 8))::BIGINT / 4294967296 < 0.6
           FROM qc_measurements WHERE qtf_qcno IN ('W101', 'W102') AND qtf_x1 >= 0 AND qtf_x2 >= 0 AND qtf_x1 < 99999 AND qtf_x2 < 99999""",
    )
    arr = np.array(rows, dtype=float)
    train = arr[:, 3] == 1
    x, y = (arr[:, :2] - arr[train, :2].mean(0)) / arr[train, :2].std(0), arr[:, 2]
    found = {(r.hidden, r.learning_rate): r for r in nw.network_settings_search(spark, small_dir, root=f"{scratch_dir}/kept").collect()}
    assert len(found) == 9
    tests = {}
    for (hidden, rate), r in found.items():
        with np.errstate(all="ignore"):
            losses, (w1, b1, w2, b2) = _numpy_train(x[train], y[train], nw.STEPS, rate, hidden)
            out = np.maximum(x[~train] @ w1 + b1, 0) @ w2 + b2
            test = np.mean(np.sum((y[~train, None] - out) ** 2, axis=1))
        if np.isfinite(losses[-1]) and np.isfinite(test):
            assert (r.train_loss, r.test_loss) == pytest.approx((losses[-1], test), rel=1e-6)
            tests[test, hidden, rate] = r
        else:
            assert r.train_loss is None and r.test_loss is None
    assert [k for k, r in found.items() if r.chosen] == [min(tests)[1:]]
    kept = spark.read.parquet(f"{scratch_dir}/kept/weights")
    assert kept.where("layer = 'b1'").count() == min(tests)[1] and kept.where("layer = 'mean'").count() == 2


CASES = [
    (nw.mlp_dense_layer, nw.MLP_DENSE_LAYER_SQL),
    (nw.mlp_loss, nw.MLP_LOSS_SQL),
    (nw.mlp_predict, nw.MLP_PREDICT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_network_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)
