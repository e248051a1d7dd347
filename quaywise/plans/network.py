"""Network jobs: regress the W101/W102 label from the first two timers, then score cases.

Training rows are the W101 (label 0) and W102 (label 1) cycles whose first
two timers are finite; repeated deliveries count as stored. Inputs are
standardised by the training rows' mean and population standard deviation,
which the model keeps and applies to the cases it scores.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.functions.columns import finite
from quaywise.operators.mlp import (
    MlpModel,
    fit_mlp,
    fit_networks,
    fixed_weights,
    loss_history,
    mean_losses,
    random_weights,
    squared_loss,
    standardization,
    weights_table,
)
from quaywise.operators.rows import limit_per_key
from quaywise.operators.split import keyed_split
from quaywise.plans.measurements import MACHINE, MACHINE_LABELS, labeled_rows, measurements
from quaywise.sources.stored import new_folder
from quaywise.sources.tables import read_table

INPUTS = ["qtf_x1", "qtf_x2"]
STEPS = 100
LEARNING_RATE = 0.05
#: Hidden units and learning rates that the settings search tries, each with each.
HIDDEN_SIZES = (5, 10, 20)
LEARNING_RATES = (0.01, 0.05, 0.2)
#: A timer that failed to stop shows this value.
STUCK_TIMER = 99999.0


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = labeled_rows(measurements(spark, folder).select(MACHINE, *INPUTS), MACHINE_LABELS)
    return rows.where(finite("qtf_x1") & finite("qtf_x2"))


def _fixed_standardised(spark: SparkSession, folder: str) -> tuple[DataFrame, MlpModel]:
    rows = training_rows(spark, folder)
    mean, std, _ = standardization(rows, INPUTS)
    model = fixed_weights()
    return rows, MlpModel(model.w1, model.b1, model.w2, model.b2, mean, std)


def mlp_dense_layer(spark: SparkSession, folder: str) -> DataFrame:
    """The hidden layer, ReLU(xW1 + b1) with the fixed weights, for every row with finite inputs."""
    model = fixed_weights()
    rows = measurements(spark, folder).where(finite("qtf_x1") & finite("qtf_x2"))
    hidden = model.hidden([F.col(c) for c in INPUTS])
    return rows.select("qtf_id", "qtf_loaded_at", F.array(*hidden).alias("hidden"))


def _sin_cos_sql(expr_x1: str, expr_x2: str) -> tuple[list[str], list[str]]:
    hidden = [
        f"greatest({expr_x1} * {math.sin(j + 1)!r} + {expr_x2} * {math.sin(10 + j + 1)!r} + 0.1, 0.0)"
        for j in range(10)
    ]
    outs = [
        " + ".join(f"h{j} * {math.cos(2 * j + k + 1)!r}" for j in range(10)) + " + 0.1" for k in range(2)
    ]
    return hidden, outs


_H, _O = _sin_cos_sql("qtf_x1", "qtf_x2")

MLP_DENSE_LAYER_SQL = f"""
SELECT qtf_id, qtf_loaded_at, [{", ".join(_H)}] AS hidden
FROM qc_measurements WHERE isfinite(qtf_x1) AND isfinite(qtf_x2)
"""


def mlp_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Loss of the fixed starting network over the standardised labelled rows."""
    rows, model = _fixed_standardised(spark, folder)
    return squared_loss(rows, model, INPUTS, "label")


_TRAIN_ROWS_SQL = """
r AS (SELECT CASE qtf_qcno WHEN 'W101' THEN 0.0 ELSE 1.0 END AS label, qtf_x1, qtf_x2 FROM qc_measurements
      WHERE qtf_qcno IN ('W101', 'W102') AND isfinite(qtf_x1) AND isfinite(qtf_x2)),
st AS (SELECT avg(qtf_x1) AS m1, stddev_pop(qtf_x1) AS s1, avg(qtf_x2) AS m2, stddev_pop(qtf_x2) AS s2 FROM r)
"""
_HS, _OS = _sin_cos_sql("z1", "z2")

MLP_LOSS_SQL = f"""
WITH {_TRAIN_ROWS_SQL},
z AS (SELECT label, (qtf_x1 - m1) / s1 AS z1, (qtf_x2 - m2) / s2 AS z2 FROM r, st),
h AS (SELECT label, {", ".join(f"{e} AS h{j}" for j, e in enumerate(_HS))} FROM z),
o AS (SELECT label, {_OS[0]} AS o1, {_OS[1]} AS o2 FROM h)
SELECT count(*) AS n_rows, avg((label - o1) * (label - o1) + (label - o2) * (label - o2)) AS loss FROM o
"""


def mlp_train(spark: SparkSession, folder: str) -> DataFrame:
    """Loss after each of 100 full-batch steps from the fixed starting weights (step 0 = start)."""
    return loss_history(spark, train_fixed(spark, folder))


def train_fixed(spark: SparkSession, folder: str) -> MlpModel:
    """The network trained from the fixed starting weights on standardised inputs."""
    rows = training_rows(spark, folder)
    return fit_mlp(
        rows, INPUTS, "label", steps=STEPS, learning_rate=LEARNING_RATE, init=fixed_weights(), standardize=True
    )


def score_cases(model: MlpModel, cases: DataFrame) -> DataFrame:
    """Both raw outputs for every case with finite inputs."""
    valid = cases.where(finite("qtf_x1") & finite("qtf_x2"))
    return model.predict(valid, INPUTS).select("case_id", "out1", "out2")


def mlp_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Raw outputs of the fixed starting network for every case (null for unusable inputs)."""
    model = fixed_weights()
    cases = read_table(spark, folder, "score_cases")
    ok = finite("qtf_x1") & finite("qtf_x2")
    scored = model.predict(cases, INPUTS)
    return scored.select(
        "case_id", F.when(ok, F.col("out1")).alias("out1"), F.when(ok, F.col("out2")).alias("out2")
    )


_HP, _ = _sin_cos_sql("qtf_x1", "qtf_x2")

MLP_PREDICT_SQL = f"""
WITH h AS (SELECT case_id, isfinite(qtf_x1) AND isfinite(qtf_x2) AS ok,
                  {", ".join(f"{e} AS h{j}" for j, e in enumerate(_HP))} FROM score_cases)
SELECT case_id, CASE WHEN ok THEN {_O[0]} END AS out1, CASE WHEN ok THEN {_O[1]} END AS out2 FROM h
"""


def mlp_fixed_init_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train from the fixed starting weights, then score every case with finite inputs."""
    return score_cases(train_fixed(spark, folder), read_table(spark, folder, "score_cases"))


def keep_model(spark: SparkSession, model: MlpModel, root: str) -> None:
    """Write a model as tables under ``root``: ``weights`` with the statistics that scale its inputs, and ``losses`` by step."""
    weights_table(spark, model).coalesce(1).write.parquet(f"{root}/weights")
    loss_history(spark, model).coalesce(1).write.parquet(f"{root}/losses")


def mlp_machine_scores(spark: SparkSession, folder: str, seed: int = 42, root: str | None = None) -> DataFrame:
    """Train from seeded random weights on standardised inputs, then score every case.

    The model and its losses are kept as tables under ``root``; without it they last as long as the application.
    """
    rows = training_rows(spark, folder)
    model = fit_mlp(
        rows, INPUTS, "label", steps=STEPS, learning_rate=LEARNING_RATE, init=random_weights(seed), standardize=True
    )
    keep_model(spark, model, root or new_folder(spark, "machine-network"))
    return score_cases(model, read_table(spark, folder, "score_cases"))


def network_settings_search(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Losses of the network for each hidden size and learning rate; ``chosen`` marks the smallest on held-out cycles.

    Three fifths of the W101 and W102 cycles, by a hash of their id, are for training. All settings are trained in the same
    pass over them. The chosen network is kept under ``root``, as by :func:`mlp_machine_scores`. Losses that are not finite
    are null, and no network is chosen if all are.
    """
    rows = labeled_rows(measurements(spark, folder).select("qtf_id", MACHINE, *INPUTS), MACHINE_LABELS)
    for c in INPUTS:
        rows = rows.where((F.col(c) >= 0) & (F.col(c) < STUCK_TIMER))
    rows = keyed_split(rows, ["qtf_id"])
    settings = list(product(HIDDEN_SIZES, LEARNING_RATES))
    starts = [fixed_weights(hidden=h) for h, _ in settings]
    models = fit_networks(rows.where("side = 'train'"), INPUTS, "label", starts, [r for _, r in settings], STEPS, standardize=True)
    table = []
    for (h, rate), model, test in zip(settings, models, mean_losses(rows.where("side = 'test'"), models, INPUTS, "label")):
        train = model.losses[-1]
        table.append((h, rate, *((train, test) if math.isfinite(train) and test is not None else (None, None))))
    best = min((k for k, r in enumerate(table) if r[3] is not None), key=lambda k: (table[k][3], *settings[k]), default=None)
    if best is not None:
        keep_model(spark, models[best], root or new_folder(spark, "chosen-network"))
    found = [(*r, k == best) for k, r in enumerate(table)]
    return spark.createDataFrame(found, "hidden long, learning_rate double, train_loss double, test_loss double, chosen boolean")


def train_on_sample(spark: SparkSession, folder: str, per_machine: int = 10, seed: int | None = None) -> MlpModel:
    """The network as first written: up to ``per_machine`` rows of W101 and of W102,
    unscaled inputs, unseeded starting weights, 100 steps."""
    rows = training_rows(spark, folder).withColumn(MACHINE, F.col("label"))
    sample = limit_per_key(rows, MACHINE, per_machine, [F.col("qtf_x1"), F.col("qtf_x2")])
    return fit_mlp(sample, INPUTS, "label", steps=STEPS, learning_rate=LEARNING_RATE, init=random_weights(seed))


def score_points(model: MlpModel, points: DataFrame) -> DataFrame:
    """Both raw outputs for each given input point (columns ``qtf_x1``, ``qtf_x2``)."""
    return model.predict(points, INPUTS)
