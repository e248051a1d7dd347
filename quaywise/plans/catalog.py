"""The classifier and the network on any catalog table, with key, classes and columns chosen per table."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.functions.columns import all_usable, finite
from quaywise.operators.mlp import MlpModel, fit_mlp, fixed_weights, weights_table
from quaywise.operators.rows import label_expression
from quaywise.plans.classify import classify, split_unit_sql
from quaywise.plans.network import LEARNING_RATE, STEPS
from quaywise.sources.tables import register_tables, scan


@dataclass(frozen=True)
class Task:
    """Two classes of a table's rows, told apart by numeric columns: ``classes`` are values of ``key``, labelled 0 and 1."""

    table: str
    key: str
    classes: tuple[str, str]
    columns: tuple[str, ...]

    @property
    def labels(self) -> dict[str, float]:
        return {name: float(i) for i, name in enumerate(self.classes)}


TASKS = [
    Task("qc_measurements", "qtf_qcno", ("W101", "W103"), ("qtf_x1", "qtf_x3")),
    Task("part", "p_type", ("ECONOMY", "STANDARD"), ("p_size", "p_retailprice")),
    Task("lineitem", "l_linestatus", ("F", "O"), ("l_quantity", "l_discount", "l_tax")),
]
PARTS = TASKS[1]


def all_finite(columns: Sequence[str]) -> Column:
    return reduce(Column.__and__, (finite(F.col(c).cast("double")) for c in columns))


def classify_tables(spark: SparkSession, tasks: dict[str, Task]) -> DataFrame:
    """Held-out accuracy of Naive Bayes for each task, by the catalog name of its table.

    Rows are split by the table's first column. Rows with a null, infinite or negative feature are left out.
    """
    results = []
    for name, task in tasks.items():
        table, columns = scan(spark, name), list(task.columns)
        numbers = table.withColumns({c: F.col(c).cast("double") for c in columns})
        valid = all_finite(columns) & all_usable(columns)
        run = classify(numbers, task.labels, columns, key=task.key, split_by=table.columns[:1], valid=valid)
        results.append(run.summary.select(F.lit(task.table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, results)


def classify_catalog_tables(spark: SparkSession, folder: str, result_table: str | None = None) -> DataFrame:
    """Naive Bayes on three tables of different kinds; the result is kept as a new catalog table, which is returned."""
    names = register_tables(spark, folder, [t.table for t in TASKS], global_views=True)
    result_table = result_table or f"classifier_accuracy_{uuid.uuid4().hex}"
    classify_tables(spark, dict(zip(names, TASKS, strict=True))).write.saveAsTable(result_table)
    return spark.table(result_table)


def _task_sql(task: Task, first_column: str) -> str:
    """The result of one task. The model's score is linear, so the difference of both classes' scores decides."""
    xs = [f"{c}::DOUBLE" for c in task.columns]
    n = range(len(xs))
    valid = " AND ".join(f"isfinite({x}) AND {x} >= 0" for x in xs)
    sums = ", ".join(f"sum(x{j}) FILTER (WHERE label = {c}) AS s{c}_{j}" for c in (0, 1) for j in n)
    totals = [" + ".join(f"s{c}_{j}" for j in n) for c in (0, 1)]
    scores = [
        f"ln((n{c} + 1) / (n0 + n1 + 2)) + " + " + ".join(f"x{j} * ln((s{c}_{j} + 1) / ({totals[c]} + {len(xs)}))" for j in n)
        for c in (0, 1)
    ]
    return f"""SELECT * FROM (
WITH r AS (SELECT CASE {task.key} WHEN '{task.classes[0]}' THEN 0 ELSE 1 END AS label, {split_unit_sql(first_column)} < 0.6 AS train,
             {", ".join(f"{x} AS x{j}" for j, x in enumerate(xs))}
           FROM {task.table} WHERE {task.key} IN {task.classes} AND {valid}),
m AS (SELECT count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1, {sums} FROM r WHERE train),
p AS (SELECT label, train, CASE WHEN {scores[0]} >= {scores[1]} THEN 0 ELSE 1 END AS prediction FROM r, m)
SELECT '{task.table}' AS table_name, count(*) FILTER (WHERE train) AS n_train, count(*) FILTER (WHERE NOT train) AS n_test,
       count(*) FILTER (WHERE NOT train AND prediction = label) AS n_correct,
       count(*) FILTER (WHERE NOT train AND prediction = label) / nullif(count(*) FILTER (WHERE NOT train), 0)::DOUBLE AS accuracy
FROM p)"""


CLASSIFY_CATALOG_TABLES_SQL = "\nUNION ALL\n".join(
    _task_sql(t, c) for t, c in zip(TASKS, ("qtf_id", "p_partkey", "l_orderkey"), strict=True)
)


def train_on_table(table: DataFrame, task: Task) -> MlpModel:
    """The network fitted to a table's two classes; the model keeps the statistics that its inputs are scaled by."""
    rows = table.where(F.col(task.key).isin(*task.classes) & all_finite(task.columns))
    rows = rows.withColumn("__label", label_expression(task.key, task.labels))
    start = fixed_weights(len(task.columns))
    return fit_mlp(rows, task.columns, "__label", steps=STEPS, learning_rate=LEARNING_RATE, init=start, standardize=True)


def network_catalog_table(spark: SparkSession, folder: str, model_table: str | None = None) -> DataFrame:
    """Train the network on economy and standard parts by size and price, then score all other parts.

    With ``model_table``, weights and scaling statistics are kept as a new catalog table of that name.
    """
    (name,) = register_tables(spark, folder, [PARTS.table], global_views=True)
    table = scan(spark, name)
    model = train_on_table(table, PARTS)
    if model_table:
        weights_table(spark, model).write.saveAsTable(model_table)
    others = table.where(F.coalesce(~F.col(PARTS.key).isin(*PARTS.classes), F.lit(True)) & all_finite(PARTS.columns))
    return model.predict(others, PARTS.columns).select("p_partkey", "out1", "out2")
