"""Naive Bayes jobs that tell machines apart by the four timers of their work cycles.

The standard run labels W101 rows 0 and W102 rows 1, keeps rows whose four
timers are usable counts, splits them 60/40 by an md5 hash of the cycle id
(so re-delivered versions of a cycle stay on one side), fits multinomial
Naive Bayes with smoothing 1 on the training side and scores the test side.

The scan reads only the label and feature columns; the filter on machine
numbers is pushed into the Parquet reader. Fitting is one aggregation; the
test side is scored by a projection and counted by another aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaywise.functions.columns import TIMERS, all_usable, unit_hash, usable
from quaywise.operators.rows import label_expression
from quaywise.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes, fit_naive_bayes_folds
from quaywise.operators.split import keyed_split, random_split
from quaywise.plans.measurements import (
    BUSIEST,
    MACHINE,
    MACHINE_LABELS,
    MEASUREMENTS,
    labeled_rows,
    measurements,
    usable_timers,
)
from quaywise.session import materialize, release, report
from quaywise.sources.stored import new_folder
from quaywise.sources.tables import read_table, register_tables, scan

SPLIT_SEED = 42


@dataclass(frozen=True)
class ClassifierRun:
    """Everything one classifier run produces.

    ``summary`` is the one-row accuracy table, ``predictions`` the scored test
    rows, ``excluded`` a one-row count of labelled rows dropped for unusable
    timers and ``model`` the fitted parameters.
    """

    model: NaiveBayesModel
    predictions: DataFrame
    summary: DataFrame
    excluded: DataFrame


def prepare(
    df: DataFrame,
    mapping: dict,
    seed: int = SPLIT_SEED,
    key: str = MACHINE,
    feature_cols: list[str] = TIMERS,
    split_by: Sequence[str] = ("qtf_id",),
    valid: Column | None = None,
) -> DataFrame:
    """Labelled rows with a ``valid`` flag (all features usable, unless given) and a keyed ``side``."""
    rows = df.select(*dict.fromkeys([*split_by, key, *feature_cols])).where(F.col(key).isin(list(mapping)))
    rows = rows.withColumns({"label": label_expression(key, mapping), "valid": all_usable(feature_cols) if valid is None else valid})
    return keyed_split(rows, list(split_by), (0.6, 0.4), seed)


def classify(
    df: DataFrame,
    mapping: dict,
    feature_cols: list[str] = TIMERS,
    smoothing: float = 1.0,
    seed: int = SPLIT_SEED,
    key: str = MACHINE,
    split_by: Sequence[str] = ("qtf_id",),
    valid: Column | None = None,
) -> ClassifierRun:
    """Fit on the valid training rows, score the valid test rows, count the hits.

    Works on any table: ``mapping`` gives a class number to values of ``key``, and rows that agree in ``split_by`` stay
    on one side of the split.
    """
    rows = prepare(df, mapping, seed, key, feature_cols, split_by, valid)
    valid_rows = rows.where("valid")
    model = fit_naive_bayes(valid_rows.where(F.col("side") == "train"), "label", feature_cols, smoothing)
    test = valid_rows.where(F.col("side") == "test")
    predictions = model.predict(test, feature_cols, score_prefix="score_")
    summary = _summary(valid_rows, model, feature_cols)
    excluded = rows.agg(F.count_if(~F.col("valid")).alias("n_excluded"))
    return ClassifierRun(model, predictions, summary, excluded)


def _summary(valid: DataFrame, model: NaiveBayesModel, feature_cols: list[str]) -> DataFrame:
    """n_train, n_test, n_correct and accuracy from one pass over the valid rows."""
    pred = model.prediction([F.col(c) for c in feature_cols])
    is_test = F.col("side") == "test"
    n_test = F.count_if(is_test)
    n_correct = F.count_if(is_test & (pred == F.col("label")))
    return valid.agg(
        F.count_if(F.col("side") == "train").alias("n_train"),
        n_test.alias("n_test"),
        n_correct.alias("n_correct"),
        F.try_divide(n_correct.cast("double"), n_test.cast("double")).alias("accuracy"),
    )


def nb_machine_accuracy(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Held-out accuracy of telling W101's cycles from W102's.

    The measurement table is read by its catalog name. The model's parameters and the one-row result are written to new
    tables ``parameters`` and ``result`` under ``root``; without it they last as long as the application. The number of
    labelled rows left out for unusable timers is logged.
    """
    (name,) = register_tables(spark, folder, [MEASUREMENTS], global_views=True)
    run = classify(scan(spark, name), MACHINE_LABELS)
    root = root or new_folder(spark, "machine-accuracy")
    run.model.parameters(spark).write.parquet(f"{root}/parameters")
    run.summary.write.parquet(f"{root}/result")
    report("machine accuracy", run.excluded)
    return spark.read.parquet(f"{root}/result")


def split_unit_sql(key: str) -> str:
    """SQL for the keyed split's hash: the unit_hash of ``key`` with seed 42."""
    return f"('0x' || substr(md5('42|' || {key}::VARCHAR), 1, 8))::BIGINT / 4294967296.0"


# The timer filter shared by the classifiers' SQL statements: present, numbers and not negative.
_VALID_TIMERS_SQL = (
    "qtf_x1 >= 0 AND qtf_x2 >= 0 AND qtf_x3 >= 0 AND qtf_x4 >= 0\n"
    "    AND NOT isnan(qtf_x1) AND NOT isnan(qtf_x2) AND NOT isnan(qtf_x3) AND NOT isnan(qtf_x4)"
)


def _model_cols_sql(k: int) -> str:
    """Log priors ``p<c>`` and log weights ``t<c>_<j>`` as aggregates over a ``sums`` relation
    with one row per label (``label``, ``n``, ``s1`` to ``s4``)."""
    cols = []
    for c in range(k):
        cols.append(f"ln((max(n) FILTER (WHERE label = {c}) + 1.0) / (sum(n) + count(*))) AS p{c}")
        for j in range(1, 5):
            cols.append(
                f"ln((max(s{j}) FILTER (WHERE label = {c}) + 1.0) / "
                f"(max(s1 + s2 + s3 + s4) FILTER (WHERE label = {c}) + 4.0)) AS t{c}_{j}"
            )
    return ", ".join(cols)


def _scores_sql(k: int) -> str:
    """Class scores ``s<c>`` of a row ``l`` under a model row ``m``."""
    # A class without training rows has no parameters and can never be predicted.
    return ", ".join(
        f"coalesce(m.p{c} + l.x1 * m.t{c}_1 + l.x2 * m.t{c}_2 + l.x3 * m.t{c}_3 + l.x4 * m.t{c}_4, "
        f"'-inf'::DOUBLE) AS s{c}"
        for c in range(k)
    )


def _prediction_sql(k: int) -> str:
    """The best of the scores ``s<c>``; ties go to the lower label."""
    branches = []
    for c in range(k - 1):
        cond = " AND ".join(f"s{c} >= s{d}" for d in range(c + 1, k))
        branches.append(f"WHEN {cond} THEN {c}.0")
    return "CASE " + " ".join(branches) + f" ELSE {k - 1}.0 END"


def _naive_bayes_ctes(labelled_sql: str, k: int) -> str:
    """Common table expressions fitting and applying the classifier to ``labelled_sql``.

    ``labelled_sql`` yields ``qtf_id``, ``label`` (0 to k-1), ``x1`` to ``x4``
    and ``side``. ``model`` is one row of log priors ``p<c>`` and log weights
    ``t<c>_<j>``; ``scored`` holds the test rows with their prediction, ties
    going to the lower label.
    """
    return f"""
labelled AS ({labelled_sql}),
sums AS (
  SELECT label, count(*) AS n, sum(x1) AS s1, sum(x2) AS s2, sum(x3) AS s3, sum(x4) AS s4
  FROM labelled WHERE side = 'train' GROUP BY label),
model AS (SELECT {_model_cols_sql(k)} FROM sums),
scored AS (
  SELECT *, {_prediction_sql(k)} AS prediction
  FROM (SELECT l.qtf_id, l.label, {_scores_sql(k)} FROM labelled l, model m WHERE l.side = 'test'))
"""


def naive_bayes_sql(machines: list[str]) -> str:
    """Common table expressions stating the keyed-split classifier over ``machines``.

    ``labelled`` holds the valid rows with label (the machine's position in
    the list) and side; ``model`` and ``scored`` are as in :func:`_naive_bayes_ctes`.
    """
    cases = " ".join(f"WHEN '{m}' THEN {i}.0" for i, m in enumerate(machines))
    in_list = ", ".join(f"'{m}'" for m in machines)
    labelled = f"""
  SELECT qtf_id, CASE qtf_qcno {cases} END AS label,
         qtf_x1 AS x1, qtf_x2 AS x2, qtf_x3 AS x3, qtf_x4 AS x4,
         CASE WHEN {split_unit_sql('qtf_id')} < 0.6 THEN 'train' ELSE 'test' END AS side
  FROM qc_measurements
  WHERE qtf_qcno IN ({in_list})
    AND {_VALID_TIMERS_SQL}"""
    return _naive_bayes_ctes(labelled, len(machines))


NB_MACHINE_ACCURACY_SQL = f"""
WITH {naive_bayes_sql(["W101", "W102"])}
SELECT (SELECT count(*) FROM labelled WHERE side = 'train') AS n_train,
       count(*) AS n_test, count(*) FILTER (WHERE prediction = label) AS n_correct,
       count(*) FILTER (WHERE prediction = label) / count(*)::DOUBLE AS accuracy
FROM scored
"""

NB_TRAIN_SQL = f"""
WITH {naive_bayes_sql(["W101", "W102"])}, counts AS (SELECT label, n FROM sums)
SELECT c.label::DOUBLE AS label, 'qtf_x' || f.j AS feature, c.n AS n_rows,
  CASE c.label WHEN 0 THEN p0 ELSE p1 END AS log_prior,
  CASE WHEN c.label = 0 THEN [t0_1, t0_2, t0_3, t0_4][f.j] ELSE [t1_1, t1_2, t1_3, t1_4][f.j] END AS log_theta
FROM counts c, model, (VALUES (1), (2), (3), (4)) f(j)
"""

NB_PREDICT_SQL = f"""
WITH {naive_bayes_sql(["W101", "W102"])}
SELECT qtf_id, label::DOUBLE AS label, s0 AS score_0, s1 AS score_1, prediction::DOUBLE AS prediction FROM scored
"""

NB_CONFUSION_MATRIX_SQL = f"""
WITH {naive_bayes_sql(["W101", "W102"])}
SELECT label::DOUBLE AS label, prediction::DOUBLE AS prediction, count(*) AS n_rows
FROM scored GROUP BY ALL
"""

NB_MULTICLASS_MACHINES_SQL = f"""
WITH {naive_bayes_sql(["W101", "W102", "W103"])}
SELECT ['W101', 'W102', 'W103'][label::INT + 1] AS machine, count(*) AS n_test,
       count(*) FILTER (WHERE prediction = label) AS n_correct
FROM scored GROUP BY ALL
"""


def _pair_sql(a: str, b: str) -> str:
    return f"""SELECT * FROM (WITH {naive_bayes_sql([a, b])}
SELECT '{a}' AS machine_a, '{b}' AS machine_b, count(*) AS n_test,
       count(*) FILTER (WHERE prediction = label) AS n_correct,
       count(*) FILTER (WHERE prediction = label) / nullif(count(*), 0)::DOUBLE AS accuracy
FROM scored)"""


NB_PAIRWISE_MACHINES_SQL = "\nUNION ALL\n".join(_pair_sql(a, b) for a, b in combinations(BUSIEST, 2))

NB_SCORE_CASES_SQL = """
WITH labelled AS (
  SELECT CASE qtf_qcno WHEN 'W101' THEN 0 ELSE 1 END AS label,
         qtf_x1 AS x1, qtf_x2 AS x2, qtf_x3 AS x3, qtf_x4 AS x4
  FROM qc_measurements
  WHERE qtf_qcno IN ('W101', 'W102')
    AND qtf_x1 >= 0 AND qtf_x2 >= 0 AND qtf_x3 >= 0 AND qtf_x4 >= 0
    AND NOT isnan(qtf_x1) AND NOT isnan(qtf_x2) AND NOT isnan(qtf_x3) AND NOT isnan(qtf_x4)),
sums AS (SELECT label, count(*) AS n, sum(x1) AS s1, sum(x2) AS s2, sum(x3) AS s3, sum(x4) AS s4
         FROM labelled GROUP BY label),
m AS (SELECT label, ln((n + 1.0) / ((SELECT sum(n) FROM sums) + (SELECT count(*) FROM sums))) AS p,
             ln((s1 + 1.0) / (s1 + s2 + s3 + s4 + 4.0)) AS t1, ln((s2 + 1.0) / (s1 + s2 + s3 + s4 + 4.0)) AS t2,
             ln((s3 + 1.0) / (s1 + s2 + s3 + s4 + 4.0)) AS t3, ln((s4 + 1.0) / (s1 + s2 + s3 + s4 + 4.0)) AS t4
      FROM sums),
s AS (SELECT c.case_id,
        (SELECT p + c.qtf_x1 * t1 + c.qtf_x2 * t2 + c.qtf_x3 * t3 + c.qtf_x4 * t4 FROM m WHERE label = 0) AS s0,
        (SELECT p + c.qtf_x1 * t1 + c.qtf_x2 * t2 + c.qtf_x3 * t3 + c.qtf_x4 * t4 FROM m WHERE label = 1) AS s1,
        c.qtf_x1 >= 0 AND c.qtf_x2 >= 0 AND c.qtf_x3 >= 0 AND c.qtf_x4 >= 0 AND NOT isnan(c.qtf_x1)
          AND NOT isnan(c.qtf_x2) AND NOT isnan(c.qtf_x3) AND NOT isnan(c.qtf_x4) AS ok
      FROM score_cases c)
SELECT case_id, CASE WHEN ok THEN (CASE WHEN s0 >= s1 THEN 0.0 ELSE 1.0 END) END::DOUBLE AS prediction,
       CASE WHEN ok THEN (CASE WHEN s0 >= s1 THEN 'W101' ELSE 'W102' END) END AS machine
FROM s
"""


def _train_and_test(spark: SparkSession, folder: str, mapping: dict = MACHINE_LABELS):
    rows = prepare(measurements(spark, folder), mapping).where("valid")
    model = fit_naive_bayes(rows.where(F.col("side") == "train"), "label", TIMERS, 1.0)
    return model, rows.where(F.col("side") == "test")


def nb_train(spark: SparkSession, folder: str) -> DataFrame:
    """The W101/W102 model's parameters: one row per label and timer."""
    model, _ = _train_and_test(spark, folder)
    return model.parameters(spark)


def nb_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid test-side W101/W102 row with both class scores and its prediction."""
    model, test = _train_and_test(spark, folder)
    scored = model.predict(test, TIMERS, score_prefix="score_")
    for lab in (0.0, 1.0):
        name = f"score_{int(lab)}"
        if name not in scored.columns:
            scored = scored.withColumn(name, F.lit(None).cast("double"))
    return scored.select("qtf_id", "label", "score_0", "score_1", "prediction")


def nb_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows counted by true and predicted label."""
    model, test = _train_and_test(spark, folder)
    return (
        test.select("label", model.prediction([F.col(c) for c in TIMERS]).alias("prediction"))
        .groupBy("label", "prediction")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def nb_multiclass_machines(spark: SparkSession, folder: str) -> DataFrame:
    """Three-class model over W101, W102, W103: test rows and hits per machine."""
    mapping = {m: float(i) for i, m in enumerate(BUSIEST)}
    model, test = _train_and_test(spark, folder, mapping)
    names = F.create_map(*[x for m, i in mapping.items() for x in (F.lit(i), F.lit(m))])
    pred = model.prediction([F.col(c) for c in TIMERS])
    return test.groupBy(names[F.col("label")].alias("machine")).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(pred == F.col("label")).alias("n_correct"),
    )


def nb_pairwise_machines(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of the busiest machines, held-out accuracy of a two-class model.

    One scan labels every row of the three machines and splits it; each pair
    then fits on its own rows (one small aggregation each) and all pairs are
    scored in one final aggregation.
    """
    base = prepare(measurements(spark, folder), {m: float(i) for i, m in enumerate(BUSIEST)}).where("valid")
    base = base.withColumn(MACHINE, F.element_at(F.array(*[F.lit(m) for m in BUSIEST]), F.col("label").cast("int") + 1))
    sums = (
        base.where(F.col("side") == "train")
        .groupBy(MACHINE)
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in TIMERS])
        .collect()
    )
    by_machine = {r[MACHINE]: r for r in sums}
    parts = []
    for a, b in combinations(BUSIEST, 2):
        present = [(lab, by_machine[m]) for lab, m in ((0.0, a), (1.0, b)) if m in by_machine]
        model = _model_from_sums(present)
        pair = base.where(F.col(MACHINE).isin(a, b) & (F.col("side") == "test"))
        truth = F.when(F.col(MACHINE) == a, F.lit(0.0)).otherwise(F.lit(1.0))
        pred = model.prediction([F.col(c) for c in TIMERS]) if model else F.lit(None).cast("double")
        parts.append(pair.select(F.lit(a).alias("machine_a"), F.lit(b).alias("machine_b"), (pred == truth).alias("hit")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    out = stacked.groupBy("machine_a", "machine_b").agg(
        F.count(F.lit(1)).alias("n_test"), F.count_if("hit").alias("n_correct")
    )
    pairs = spark.createDataFrame(
        list(combinations(BUSIEST, 2)),
        T.StructType([T.StructField("machine_a", T.StringType()), T.StructField("machine_b", T.StringType())]),
    )
    return (
        pairs.join(out, ["machine_a", "machine_b"], "left")
        .fillna(0, subset=["n_test", "n_correct"])
        .withColumn(
            "accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double"))
        )
    )


def _model_from_sums(present) -> NaiveBayesModel | None:
    from quaywise.operators.naive_bayes import _build

    if not present:
        return None
    labels = tuple(lab for lab, _ in present)
    counts = tuple(int(r["n"]) for _, r in present)
    sums = [[float(r[c]) for c in TIMERS] for _, r in present]
    return _build(labels, tuple(TIMERS), counts, sums, 1.0)


def nb_score_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on every valid W101/W102 cycle and name the machine each new case resembles."""
    rows = labeled_rows(measurements(spark, folder).select(MACHINE, *TIMERS), MACHINE_LABELS)
    model = fit_naive_bayes(rows.where(usable_timers()), "label", TIMERS, 1.0)
    return score_cases_with(model, read_table(spark, folder, "score_cases"))


def score_cases_with(model: NaiveBayesModel, cases: DataFrame) -> DataFrame:
    """Prediction and machine name per case; both null when a timer is unusable."""
    scored = model.predict(cases, TIMERS, require_usable=True)
    machine = F.when(F.col("prediction") == 0.0, F.lit("W101")).when(F.col("prediction") == 1.0, F.lit("W102"))
    return scored.select("case_id", "prediction", machine.alias("machine"))


def nb_random_split_accuracy(spark: SparkSession, folder: str, seed: int | None = None) -> DataFrame:
    """The classifier as first written: a random 60/40 row split, then held-out accuracy.

    Unlike the keyed split, versions of one cycle may land on both sides and
    the split changes with the seed (a fresh one when ``seed`` is None).
    """
    rows = labeled_rows(measurements(spark, folder).select("qtf_id", MACHINE, *TIMERS), MACHINE_LABELS)
    rows = rows.where(usable_timers())
    if seed is None:
        import random

        seed = random.randrange(1 << 31)
    # The split is kept so that fitting and scoring see the same sides; it is dropped once the
    # one-row summary is computed.
    split = materialize(random_split(rows, (0.6, 0.4), seed))
    model = fit_naive_bayes(split.where(F.col("side") == "train"), "label", TIMERS, 1.0)
    summary = _summary(split, model, TIMERS)
    result = spark.createDataFrame(summary.collect(), summary.schema)
    release(split)
    return result


# Characters stripped from both ends of a machine number before it is matched.
NUMBER_PADDING = " \t\r\n"


def machine_number(c: str) -> Column:
    """A machine number as matched across tables: outer white space removed, upper case."""
    return F.upper(F.trim(F.col(c), F.lit(NUMBER_PADDING)))


def machine_kind_rows(spark: SparkSession, folder: str, seed: int = SPLIT_SEED) -> tuple[DataFrame, dict]:
    """Valid measurement rows of known machines, labelled by their machine's kind, with a keyed side.

    Numbers spelled with other case or outer white space still find their
    machine. The join lets Spark choose: the machine table is broadcast while
    it is below the session's broadcast threshold, and otherwise both sides
    are shuffled, with adaptive execution splitting the partitions of busy
    machines.
    """
    machines = read_table(spark, folder, "machines").select(machine_number("machine_no").alias("__no"), "kind")
    # One label per kind, in name order; the kinds are the few values of a small table's column.
    kinds = sorted(r[0] for r in machines.where(F.col("kind").isNotNull()).select("kind").distinct().collect())
    labels = {k: float(i) for i, k in enumerate(kinds)}
    rows = (
        measurements(spark, folder)
        .select("qtf_id", MACHINE, *TIMERS)
        .join(machines, machine_number(MACHINE) == F.col("__no"))
        .where(usable_timers())
        .select("qtf_id", label_expression("kind", labels).alias("label"), *TIMERS)
        .where(F.col("label").isNotNull())
    )
    return keyed_split(rows, ["qtf_id"], (0.6, 0.4), seed), labels


def nb_machine_kind_accuracy(spark: SparkSession, folder: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Per machine kind: training and test rows, correct test predictions and their share.

    One classifier tells all kinds apart by the four timers; the accuracy of a
    kind is the share of its test cycles predicted as that kind.
    """
    rows, labels = machine_kind_rows(spark, folder, seed)
    model = fit_naive_bayes(rows.where(F.col("side") == "train"), "label", TIMERS, 1.0)
    pred = model.prediction([F.col(c) for c in TIMERS])
    is_test = F.col("side") == "test"
    n_test = F.count_if(is_test)
    n_correct = F.count_if(is_test & (pred == F.col("label")))
    names = F.create_map(*[x for kind, label in labels.items() for x in (F.lit(label), F.lit(kind))])
    return (
        rows.groupBy("label")
        .agg(
            F.count_if(F.col("side") == "train").alias("n_train"),
            n_test.alias("n_test"),
            n_correct.alias("n_correct"),
            F.try_divide(n_correct.cast("double"), n_test.cast("double")).alias("accuracy"),
        )
        .select(names[F.col("label")].alias("kind"), "n_train", "n_test", "n_correct", "accuracy")
    )


# The machine kinds the machine table may hold, in name order (their labels 0 to 3).
MACHINE_KINDS = ["quay crane", "reach stacker", "straddle carrier", "yard crane"]

_KIND_PADDING_SQL = "' ' || chr(9) || chr(13) || chr(10)"
_KIND_CASES_SQL = " ".join(f"WHEN '{k}' THEN {i}.0" for i, k in enumerate(MACHINE_KINDS))
_KIND_NAMES_SQL = ", ".join(f"({i}.0, '{k}')" for i, k in enumerate(MACHINE_KINDS))

NB_MACHINE_KIND_ACCURACY_SQL = f"""
WITH {_naive_bayes_ctes(f'''
  SELECT q.qtf_id, CASE m.kind {_KIND_CASES_SQL} END AS label,
         q.qtf_x1 AS x1, q.qtf_x2 AS x2, q.qtf_x3 AS x3, q.qtf_x4 AS x4,
         CASE WHEN {split_unit_sql('q.qtf_id')} < 0.6 THEN 'train' ELSE 'test' END AS side
  FROM qc_measurements q
  JOIN machines m
    ON upper(trim(q.qtf_qcno, {_KIND_PADDING_SQL})) = upper(trim(m.machine_no, {_KIND_PADDING_SQL}))
  WHERE {_VALID_TIMERS_SQL.replace("qtf_x", "q.qtf_x")} AND m.kind IS NOT NULL''', len(MACHINE_KINDS))},
names(label, kind) AS (VALUES {_KIND_NAMES_SQL}),
per_label AS (
  SELECT label, count(*) FILTER (WHERE side = 'train') AS n_train, count(*) FILTER (WHERE side = 'test') AS n_test
  FROM labelled GROUP BY label),
hits AS (SELECT label, count(*) AS n_correct FROM scored WHERE prediction = label GROUP BY label)
SELECT kind, n_train, n_test, coalesce(n_correct, 0) AS n_correct,
       CASE WHEN n_test > 0 THEN coalesce(n_correct, 0) / n_test::DOUBLE END AS accuracy
FROM per_label JOIN names USING (label) LEFT JOIN hits USING (label)
"""


FOLDS = 5


def nb_keyed_cross_validation(spark: SparkSession, folder: str, k: int = FOLDS, seed: int = SPLIT_SEED) -> DataFrame:
    """Held-out accuracy of the W101/W102 classifier on each of ``k`` folds.

    A cycle's fold comes from the hash of its id, so every version of a cycle
    is tested in the same fold. All ``k`` models come from one aggregation,
    and every row is scored by the model that did not see its fold in one
    more pass.
    """
    rows = labeled_rows(measurements(spark, folder).select("qtf_id", MACHINE, *TIMERS), MACHINE_LABELS)
    rows = rows.where(usable_timers()).withColumn(
        "fold", F.floor(unit_hash("qtf_id", seed=seed) * F.lit(k)).cast("int")
    )
    models = fit_naive_bayes_folds(rows, "label", TIMERS, "fold")
    xs = [F.col(c) for c in TIMERS]
    pred = None
    n_train = None
    for fold, model in models.items():
        is_fold = F.col("fold") == fold
        trained_on = F.lit(sum(model.class_counts)).cast("bigint")
        pred = F.when(is_fold, model.prediction(xs)) if pred is None else pred.when(is_fold, model.prediction(xs))
        n_train = F.when(is_fold, trained_on) if n_train is None else n_train.when(is_fold, trained_on)
    hit = F.coalesce(pred == F.col("label"), F.lit(False))
    n = F.count(F.lit(1))
    return rows.groupBy("fold").agg(
        F.first(n_train).alias("n_train"),
        n.alias("n_test"),
        F.count_if(hit).alias("n_correct"),
        F.try_divide(F.count_if(hit).cast("double"), n.cast("double")).alias("accuracy"),
    )


NB_KEYED_CROSS_VALIDATION_SQL = f"""
WITH labelled AS (
  SELECT qtf_id, CASE qtf_qcno WHEN 'W101' THEN 0.0 WHEN 'W102' THEN 1.0 END AS label,
         qtf_x1 AS x1, qtf_x2 AS x2, qtf_x3 AS x3, qtf_x4 AS x4,
         floor({split_unit_sql('qtf_id')} * {FOLDS})::INTEGER AS fold
  FROM qc_measurements
  WHERE qtf_qcno IN ('W101', 'W102') AND {_VALID_TIMERS_SQL}),
folds AS (SELECT DISTINCT fold FROM labelled),
sums AS (
  SELECT f.fold, l.label, count(*) AS n, sum(l.x1) AS s1, sum(l.x2) AS s2, sum(l.x3) AS s3, sum(l.x4) AS s4
  FROM folds f JOIN labelled l ON l.fold <> f.fold GROUP BY f.fold, l.label),
model AS (SELECT fold, sum(n) AS n_train, {_model_cols_sql(2)} FROM sums GROUP BY fold),
scored AS (
  SELECT fold, n_train, label, {_prediction_sql(2)} AS prediction
  FROM (SELECT l.fold, m.n_train, l.label, {_scores_sql(2)} FROM labelled l JOIN model m USING (fold)))
SELECT fold, n_train, count(*) AS n_test, count(*) FILTER (WHERE prediction = label) AS n_correct,
       count(*) FILTER (WHERE prediction = label) / count(*)::DOUBLE AS accuracy
FROM scored GROUP BY fold, n_train
"""
