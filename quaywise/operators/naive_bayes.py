"""Multinomial Naive Bayes with additive smoothing, fitted and applied as DataFrame plans.

With ``K`` classes, ``D`` features, ``n`` training rows, ``n_c`` of them in
class ``c``, ``S_cj`` the sum of feature ``j`` over class ``c`` and smoothing
``s``::

    log_prior_c    = ln((n_c + s) / (n + K*s))
    log_theta_cj   = ln((S_cj + s) / (SUM_j S_cj + D*s))
    score_c(x)     = log_prior_c + SUM_j x_j * log_theta_cj
    prediction(x)  = the class with the greatest score; ties go to the lower label

Fitting is one grouped aggregation (``groupBy(label)`` with partial
aggregation on every map task), so its cost is one pass over the rows and its
result has one row per class. Only those ``K x D`` parameters reach the
driver. Scoring is then a projection with the parameters as literals: no
Python, no shuffle.

Two input shapes are supported:

* wide: one column per feature (:func:`fit_naive_bayes`, :meth:`NaiveBayesModel.predict`);
* long: one row per (row, feature, value) for sparse counts such as token
  counts of documents (:func:`fit_naive_bayes_long`, :func:`predict_long`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaywise.functions.columns import usable


class EmptyTrainingSetError(ValueError):
    """Raised when a classifier is fitted on no rows."""


class InvalidFeatureError(ValueError):
    """Raised when a feature is null, NaN or negative, which multinomial counts cannot be."""


@dataclass(frozen=True)
class NaiveBayesModel:
    """Fitted parameters. ``labels`` are sorted ascending; ``log_theta[c][j]`` pairs
    class ``labels[c]`` with feature ``features[j]``."""

    labels: tuple
    features: tuple
    class_counts: tuple
    log_prior: tuple
    log_theta: tuple
    smoothing: float

    def parameters(self, spark: SparkSession) -> DataFrame:
        """The model as a table: one row per (label, feature)."""
        rows = [
            (float(lab), str(feat), int(self.class_counts[c]), float(self.log_prior[c]), float(self.log_theta[c][j]))
            for c, lab in enumerate(self.labels)
            for j, feat in enumerate(self.features)
        ]
        schema = T.StructType(
            [
                T.StructField("label", T.DoubleType()),
                T.StructField("feature", T.StringType()),
                T.StructField("n_rows", T.LongType()),
                T.StructField("log_prior", T.DoubleType()),
                T.StructField("log_theta", T.DoubleType()),
            ]
        )
        return spark.createDataFrame(rows, schema)

    def score(self, label, inputs: Sequence[Column] | None = None) -> Column:
        """The score of class ``label`` for the feature columns (the model's names by default)."""
        c = self.labels.index(label)
        xs = inputs if inputs is not None else [F.col(f) for f in self.features]
        total = F.lit(float(self.log_prior[c]))
        for j, x in enumerate(xs):
            total = total + x * F.lit(float(self.log_theta[c][j]))
        return total

    def prediction(self, inputs: Sequence[Column] | None = None) -> Column:
        """The best class; on equal scores the lower label wins.

        ``greatest`` over (score, -label) structs picks the highest score and,
        among equal scores, the lowest label.
        """
        candidates = [
            F.struct(self.score(lab, inputs).alias("s"), F.lit(-float(lab)).alias("neg"))
            for lab in self.labels
        ]
        best = candidates[0] if len(candidates) == 1 else F.greatest(*candidates)
        return -best["neg"]

    def predict(
        self,
        df: DataFrame,
        inputs: Sequence[str] | None = None,
        prediction_col: str = "prediction",
        score_prefix: str | None = None,
        require_usable: bool = False,
    ) -> DataFrame:
        """Add the prediction (and optionally ``<prefix><label>`` score columns).

        With ``require_usable`` a row with a null, NaN or negative feature gets
        a null prediction instead of a score.
        """
        names = list(inputs) if inputs is not None else list(self.features)
        xs = [F.col(c) for c in names]
        pred = self.prediction(xs)
        if require_usable:
            ok = None
            for c in names:
                ok = usable(c) if ok is None else ok & usable(c)
            pred = F.when(ok, pred)
        out = df
        if score_prefix is not None:
            out = out.withColumns({f"{score_prefix}{_label_name(lab)}": self.score(lab, xs) for lab in self.labels})
        return out.withColumn(prediction_col, pred)


def _label_name(label) -> str:
    f = float(label)
    return str(int(f)) if f.is_integer() else str(label)


def fit_naive_bayes(
    df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    smoothing: float = 1.0,
) -> NaiveBayesModel:
    """Fit on the rows of ``df`` (one pass, one row per class reaches the driver).

    Raises :class:`EmptyTrainingSetError` without rows and
    :class:`InvalidFeatureError` when any feature is null, NaN or negative.
    """
    aggs = [F.count(F.lit(1)).alias("__n")]
    for j, c in enumerate(feature_cols):
        aggs.append(F.sum(F.col(c)).alias(f"__s{j}"))
        aggs.append(F.count_if(~usable(c)).alias(f"__bad{j}"))
    rows = df.groupBy(F.col(label_col).alias("__label")).agg(*aggs).collect()
    if any(r["__label"] is None for r in rows):
        raise InvalidFeatureError("null labels in the training rows")
    rows = sorted(rows, key=lambda r: r["__label"])
    if not rows:
        raise EmptyTrainingSetError("no training rows")
    bad = sum(r[f"__bad{j}"] for r in rows for j in range(len(feature_cols)))
    if bad:
        raise InvalidFeatureError(f"{bad} feature values are null, NaN or negative")
    labels = tuple(r["__label"] for r in rows)
    counts = tuple(int(r["__n"]) for r in rows)
    sums = [[float(r[f"__s{j}"]) for j in range(len(feature_cols))] for r in rows]
    return _build(labels, tuple(feature_cols), counts, sums, smoothing)


def fit_naive_bayes_folds(
    df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    fold_col: str,
    smoothing: float = 1.0,
) -> dict:
    """One model per fold, each fitted on the rows of all the other folds.

    A single aggregation by (fold, label) yields every fold's class counts and
    feature sums; only those ``folds x classes`` rows reach the driver, which
    adds up the other folds' rows for each model. Returns ``{fold: model}``;
    a fold with no rows in the other folds gets no model.
    """
    aggs = [F.count(F.lit(1)).alias("__n")]
    for j, c in enumerate(feature_cols):
        aggs.append(F.sum(F.col(c)).alias(f"__s{j}"))
        aggs.append(F.count_if(~usable(c)).alias(f"__bad{j}"))
    rows = df.groupBy(F.col(fold_col).alias("__fold"), F.col(label_col).alias("__label")).agg(*aggs).collect()
    if any(r["__label"] is None or r["__fold"] is None for r in rows):
        raise InvalidFeatureError("null labels or folds in the training rows")
    bad = sum(r[f"__bad{j}"] for r in rows for j in range(len(feature_cols)))
    if bad:
        raise InvalidFeatureError(f"{bad} feature values are null, NaN or negative")
    models = {}
    for fold in sorted({r["__fold"] for r in rows}):
        others = [r for r in rows if r["__fold"] != fold]
        labels = tuple(sorted({r["__label"] for r in others}))
        if not labels:
            continue
        counts = tuple(sum(int(r["__n"]) for r in others if r["__label"] == lab) for lab in labels)
        sums = [
            [math.fsum(float(r[f"__s{j}"]) for r in others if r["__label"] == lab) for j in range(len(feature_cols))]
            for lab in labels
        ]
        models[fold] = _build(labels, tuple(feature_cols), counts, sums, smoothing)
    return models


def _build(labels, features, counts, sums, smoothing) -> NaiveBayesModel:
    k = len(labels)
    d = len(features)
    n = sum(counts)
    s = float(smoothing)
    log_prior = tuple(math.log((nc + s) / (n + k * s)) for nc in counts)
    log_theta = tuple(
        tuple(math.log((sums[c][j] + s) / (sum(sums[c]) + d * s)) for j in range(d)) for c in range(k)
    )
    return NaiveBayesModel(labels, features, counts, log_prior, log_theta, s)


def fit_naive_bayes_long(
    rows: DataFrame,
    values: DataFrame,
    label_col: str,
    feature_col: str,
    value_col: str,
    features: Sequence,
    smoothing: float = 1.0,
) -> NaiveBayesModel:
    """Fit from long-format counts.

    ``rows`` has one row per training example with its ``label_col`` (it gives
    the class sizes); ``values`` has one row per non-zero (example, feature)
    value with ``label_col``, ``feature_col`` and ``value_col``. ``features``
    is the full, bounded feature list; absent features count as 0.
    """
    class_rows = rows.groupBy(F.col(label_col).alias("__label")).agg(F.count(F.lit(1)).alias("__n")).collect()
    class_rows = sorted(class_rows, key=lambda r: r["__label"])
    if not class_rows:
        raise EmptyTrainingSetError("no training rows")
    sums_rows = (
        values.groupBy(F.col(label_col).alias("__label"), F.col(feature_col).alias("__f"))
        .agg(F.sum(value_col).alias("__s"), F.count_if(~usable(value_col)).alias("__bad"))
        .collect()
    )
    if sum(r["__bad"] for r in sums_rows):
        raise InvalidFeatureError("feature values are null, NaN or negative")
    labels = tuple(r["__label"] for r in class_rows)
    index_of_label = {lab: i for i, lab in enumerate(labels)}
    index_of_feature = {f: j for j, f in enumerate(features)}
    sums = [[0.0] * len(features) for _ in labels]
    for r in sums_rows:
        if r["__label"] in index_of_label and r["__f"] in index_of_feature:
            sums[index_of_label[r["__label"]]][index_of_feature[r["__f"]]] += float(r["__s"])
    counts = tuple(int(r["__n"]) for r in class_rows)
    return _build(labels, tuple(features), counts, sums, smoothing)


def predict_long(
    spark: SparkSession,
    model: NaiveBayesModel,
    rows: DataFrame,
    values: DataFrame,
    row_key: str,
    feature_col: str,
    value_col: str,
    prediction_col: str = "prediction",
) -> DataFrame:
    """Predict for long-format examples: ``rows`` lists the examples by ``row_key``,
    ``values`` their non-zero (row_key, feature, value) entries.

    Each value is joined with the parameter table (``K x D`` rows) in the way
    Spark chooses by its size, and the products are summed per example and class. Examples without any value
    keep the class priors. Returns ``rows`` with ``prediction_col``.
    """
    k = len(model.labels)
    theta_rows = [
        (model.features[j], float(model.labels[c]), float(model.log_theta[c][j]))
        for c in range(k)
        for j in range(len(model.features))
    ]
    feature_type = values.schema[feature_col].dataType
    theta = spark.createDataFrame(
        theta_rows,
        T.StructType(
            [
                T.StructField("__f", feature_type),
                T.StructField("__label", T.DoubleType()),
                T.StructField("__theta", T.DoubleType()),
            ]
        ),
    )
    partial = (
        values.select(row_key, F.col(feature_col).alias("__f"), F.col(value_col).alias("__v"))
        .join(theta, "__f")
        .groupBy(row_key, "__label")
        .agg(F.sum(F.col("__v") * F.col("__theta")).alias("__dot"))
    )
    # One score per (example, class): the dot product where values exist, plus the prior.
    priors = F.create_map(*[x for c in range(k) for x in (F.lit(float(model.labels[c])), F.lit(float(model.log_prior[c])))])
    # Examples with no value at all still need every class, at score = prior.
    classes = F.array(*[F.lit(float(lab)) for lab in model.labels])
    base = rows.select(row_key, F.explode(classes).alias("__label"), F.lit(0.0).alias("__dot"))
    scored = (
        base.unionByName(partial)
        .groupBy(row_key, "__label")
        .agg(F.sum("__dot").alias("__dot"))
        .withColumn("__score", F.col("__dot") + priors[F.col("__label")])
    )
    best = scored.groupBy(row_key).agg(
        F.max(F.struct(F.col("__score").alias("s"), (-F.col("__label")).alias("neg"))).alias("__best")
    )
    return rows.join(best.select(row_key, (-F.col("__best.neg")).alias(prediction_col)), row_key, "left")
