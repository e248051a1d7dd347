"""A small feed-forward network: ReLU hidden layer, linear outputs, squared error.

::

    Z = X W1 + b1      H = max(Z, 0)      O = H W2 + b2
    loss = (1/n) SUM_i SUM_k (y_i - O_ik)^2        every output regresses to the row's label

Training is full-batch gradient descent, all parameters updated at once::

    G  = (2/n) (O - y)          dW2 = H' G      db2 = column sums of G
    B  = (G W2') * [Z > 0]      dW1 = X' B      db1 = column sums of B
    p <- p - learning_rate * dp

Each step is one distributed pass: every partition of the cached training
rows turns its Arrow batches into NumPy arrays and emits one row of gradient
sums; Spark adds the rows up and only that single row of
``(n_in + 1) * hidden + (hidden + 1) * outputs`` numbers reaches the driver,
which updates the weights. Sums are divided by the global row count once, so
partitions of different sizes weigh correctly.

Scoring and the loss are plain column expressions with the weights as
literals (:mod:`quaywise.functions.layers`), evaluated inside the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaywise.functions.layers import dense, relu


# Training rows per partition of the cached training set.
ROWS_PER_PARTITION = 500_000


class DivergedError(ArithmeticError):
    """Raised when the training loss stops being a finite number."""


@dataclass(frozen=True)
class MlpModel:
    """Weights (``w1[i][j]`` input i to hidden j, ``w2[j][k]`` hidden j to output k),
    biases, the input standardisation (``mean``/``std``, or None) and the loss
    before each step and after the last one."""

    w1: tuple
    b1: tuple
    w2: tuple
    b2: tuple
    mean: tuple | None = None
    std: tuple | None = None
    losses: tuple = ()

    def scaled(self, inputs: Sequence[Column]) -> list[Column]:
        if self.mean is None:
            return list(inputs)
        return [(x - F.lit(m)) / F.lit(s) for x, m, s in zip(inputs, self.mean, self.std)]

    def hidden(self, inputs: Sequence[Column]) -> list[Column]:
        return dense(self.scaled(inputs), self.w1, self.b1, relu)

    def outputs(self, inputs: Sequence[Column]) -> list[Column]:
        return dense(self.hidden(inputs), self.w2, self.b2)

    def predict(self, df: DataFrame, feature_cols: Sequence[str], prefix: str = "out") -> DataFrame:
        """Add raw outputs ``<prefix>1..<prefix>K``; no softmax or class choice.

        The hidden layer is computed once per row in its own projection.
        """
        h = [f"__h{j}" for j in range(len(self.b1))]
        with_hidden = df.withColumns(dict(zip(h, self.hidden([F.col(c) for c in feature_cols]))))
        outs = dense([F.col(c) for c in h], self.w2, self.b2)
        return with_hidden.withColumns({f"{prefix}{k + 1}": o for k, o in enumerate(outs)}).drop(*h)


def fixed_weights(n_in: int = 2, hidden: int = 10, outputs: int = 2) -> MlpModel:
    """Deterministic start: ``W1[i][j] = sin(10i + j + 1)``, ``W2[j][k] = cos(2j + k + 1)``, biases 0.1."""
    w1 = tuple(tuple(math.sin(10 * i + j + 1) for j in range(hidden)) for i in range(n_in))
    w2 = tuple(tuple(math.cos(2 * j + k + 1) for k in range(outputs)) for j in range(hidden))
    return MlpModel(w1, (0.1,) * hidden, w2, (0.1,) * outputs)


def random_weights(seed: int | None, n_in: int = 2, hidden: int = 10, outputs: int = 2) -> MlpModel:
    """Standard normal weights from a seeded generator (fresh when ``seed`` is None), biases 0.1."""
    rng = np.random.default_rng(seed)
    w1 = rng.standard_normal((n_in, hidden))
    w2 = rng.standard_normal((hidden, outputs))
    return MlpModel(_tup(w1), (0.1,) * hidden, _tup(w2), (0.1,) * outputs)


def _tup(a: np.ndarray) -> tuple:
    return tuple(tuple(float(x) for x in row) for row in a)


def standardization(df: DataFrame, feature_cols: Sequence[str]) -> tuple[tuple, tuple, int]:
    """Mean and population standard deviation of each column, and the row count, in one pass."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(feature_cols)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(feature_cols)],
    ).collect()[0]
    means = tuple(float(row[f"m{i}"]) for i in range(len(feature_cols)))
    stds = tuple(float(row[f"s{i}"]) for i in range(len(feature_cols)))
    if any(s == 0 or not math.isfinite(s) for s in stds):
        raise ValueError(f"cannot standardise columns with spread {stds}")
    return means, stds, int(row["n"])


def squared_loss(df: DataFrame, model: MlpModel, feature_cols: Sequence[str], label_col: str) -> DataFrame:
    """One row: ``n_rows`` and the mean over rows of the summed squared output errors."""
    outs = model.outputs([F.col(c) for c in feature_cols])
    err = None
    for o in outs:
        term = (F.col(label_col) - o) * (F.col(label_col) - o)
        err = term if err is None else err + term
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(err).alias("loss"))


def _gradient_sums(networks: list[list[np.ndarray]], n_in: int):
    """A ``mapInArrow`` function emitting one row per partition: each network's summed loss, then its summed gradients."""

    def run(batches):
        sums = [[np.zeros(1), *(np.zeros_like(p) for p in network)] for network in networks]
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(n_in)])
            y = batch.column(n_in).to_numpy(zero_copy_only=False).reshape(-1, 1)
            # A network that diverges ends in infinite or undefined sums, which the caller checks.
            with np.errstate(over="ignore", invalid="ignore"):
                for (w1, b1, w2, b2), (loss, g_w1, g_b1, g_w2, g_b2) in zip(networks, sums):
                    z = x @ w1 + b1
                    h = np.maximum(z, 0.0)
                    diff = h @ w2 + b2 - y
                    loss += np.sum(diff * diff)
                    g = 2.0 * diff
                    g_w2 += h.T @ g
                    g_b2 += g.sum(axis=0)
                    back = (g @ w2.T) * (z > 0)
                    g_w1 += x.T @ back
                    g_b1 += back.sum(axis=0)
        flat = np.concatenate([part.ravel() for own in sums for part in own])
        yield pa.record_batch([pa.array([flat], pa.list_(pa.float64()))], ["sums"])

    return run


def _total_sums(rows: DataFrame, networks: list[list[np.ndarray]]) -> list[tuple[float, list[np.ndarray]]]:
    """Each network's loss and gradients summed over all rows, whose last column is the label."""
    # One short row per partition, that is per half a million training rows, reaches the driver.
    got = np.array([r.sums for r in rows.mapInArrow(_gradient_sums(networks, len(rows.columns) - 1), "sums array<double>").collect()])
    total = np.array([math.fsum(c) if np.abs(c).max() < 1e300 else math.inf for c in got.T])
    out = []
    for network in networks:
        loss, *parts = np.split(total[: 1 + sum(p.size for p in network)], np.cumsum([1, *(p.size for p in network[:-1])]))
        total = total[1 + sum(p.size for p in network) :]
        out.append((float(loss[0]), [g.reshape(p.shape) for g, p in zip(parts, network)]))
    return out


def _parameters(model: MlpModel) -> list[np.ndarray]:
    return [np.array(p, dtype=np.float64) for p in (model.w1, model.b1, model.w2, model.b2)]


def fit_networks(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    starts: Sequence[MlpModel],
    learning_rates: Sequence[float],
    steps: int = 100,
    standardize: bool = False,
    partitions: int | None = None,
) -> list[MlpModel]:
    """Train several networks over the same rows, all in one pass per step.

    Each start has its own learning rate. A network whose loss stops being finite is trained no further; that loss is its last.
    """
    rows = df.select(*[F.col(c).cast("double") for c in feature_cols], F.col(label_col).cast("double"))
    models = list(starts)
    if standardize:
        mean, std, n_known = standardization(rows, feature_cols)
        models = [replace(m, mean=mean, std=std) for m in models]
    scaled = rows.select(
        *[x.alias(f"x{i}") for i, x in enumerate(models[0].scaled([F.col(c) for c in feature_cols]))],
        F.col(label_col).alias("y"),
    )
    n_rows = n_known if standardize else scaled.count()
    if n_rows == 0:
        raise ValueError("no training rows")
    parts = partitions or math.ceil(n_rows / ROWS_PER_PARTITION)
    cached = scaled.repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    networks, losses = [_parameters(m) for m in models], [[] for _ in models]
    going = list(range(len(models)))
    try:
        for step in range(steps + 1):
            for k, (loss, gradients) in zip(going, _total_sums(cached, [networks[k] for k in going])):
                losses[k].append(loss / n_rows)
                if step < steps and math.isfinite(loss):
                    networks[k] = [p - learning_rates[k] * (g / n_rows) for p, g in zip(networks[k], gradients)]
            going = [k for k in going if math.isfinite(losses[k][-1])]
            if not going:
                break
    finally:
        cached.unpersist()
    return [
        replace(m, w1=_tup(w1), b1=tuple(b1.tolist()), w2=_tup(w2), b2=tuple(b2.tolist()), losses=tuple(own))
        for m, (w1, b1, w2, b2), own in zip(models, networks, losses)
    ]


def fit_mlp(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    hidden: int = 10,
    outputs: int = 2,
    steps: int = 100,
    learning_rate: float = 0.05,
    seed: int | None = 42,
    init: MlpModel | None = None,
    standardize: bool = False,
    partitions: int | None = None,
) -> MlpModel:
    """Train by ``steps`` full-batch gradient steps; returns a new model.

    ``init`` gives the starting weights (seeded standard normal draws
    otherwise). With ``standardize`` the inputs are centred and scaled by
    their mean and population standard deviation, which the model keeps and
    applies when scoring. Raises :class:`DivergedError` on a non-finite loss.
    """
    start = init or random_weights(seed, len(feature_cols), hidden, outputs)
    (model,) = fit_networks(df, feature_cols, label_col, [start], [learning_rate], steps, standardize, partitions)
    if not math.isfinite(model.losses[-1]):
        raise DivergedError(f"loss is {model.losses[-1]} after {len(model.losses) - 1} steps")
    return model


def mean_losses(df: DataFrame, models: Sequence[MlpModel], feature_cols: Sequence[str], label_col: str) -> list[float | None]:
    """The loss of several models with the same input statistics, in one pass; None where it is not finite or there are no rows."""
    inputs = [x.cast("double").alias(f"x{i}") for i, x in enumerate(models[0].scaled([F.col(c) for c in feature_cols]))]
    rows = df.select(*inputs, F.col(label_col).cast("double").alias("y"))
    n_rows = rows.count()
    if n_rows == 0:
        return [None] * len(models)
    found = [loss / n_rows for loss, _ in _total_sums(rows, [_parameters(m) for m in models])]
    return [loss if math.isfinite(loss) else None for loss in found]


def loss_history(spark, model: MlpModel) -> DataFrame:
    """The model's losses as a table: ``step`` (updates done) and ``loss``."""
    return spark.createDataFrame(
        [(i, float(v)) for i, v in enumerate(model.losses)],
        T.StructType([T.StructField("step", T.LongType()), T.StructField("loss", T.DoubleType())]),
    )


def weights_table(spark, model: MlpModel) -> DataFrame:
    """The model as a table: one row per parameter (``layer``, ``row``, ``col``, ``value``),
    plus the standardisation statistics as layer ``mean`` and ``std``."""
    rows = []
    for name, mat in (("w1", model.w1), ("w2", model.w2)):
        rows += [(name, i, j, float(v)) for i, r in enumerate(mat) for j, v in enumerate(r)]
    for name, vec in (("b1", model.b1), ("b2", model.b2), ("mean", model.mean or ()), ("std", model.std or ())):
        rows += [(name, 0, j, float(v)) for j, v in enumerate(vec)]
    return spark.createDataFrame(
        rows,
        T.StructType(
            [
                T.StructField("layer", T.StringType()),
                T.StructField("row", T.LongType()),
                T.StructField("col", T.LongType()),
                T.StructField("value", T.DoubleType()),
            ]
        ),
    )
