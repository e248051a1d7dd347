"""The toxicity model on texts made up here: held-out accuracy, unseen misspellings, odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quaywise.llm.toxicity import fit_toxicity, with_toxicity

SYLLABLES = ["ha", "crane", "mor", "ship", "lo", "win", "pa", "ri", "clou", "ta", "gree", "sev", "qui", "en"]
CALM = [a + b for a in SYLLABLES for b in SYLLABLES]
RUDE = ["blockhead", "numbskull", "nitwit"]


def text(rng: random.Random, rude: bool) -> str:
    words = [rng.choice(CALM) for _ in range(rng.randint(20, 120))]
    for _ in range(rude * 3):
        words.insert(rng.randrange(len(words)), rng.choice(RUDE))
    return " ".join(words)


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(2)
    rows = [(k, text(rng, k % 5 == 0), int(k % 5 == 0)) for k in range(2400)]
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows if k < 2100] + [(None, 1), (50000, 1), (7, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    # Made up misspellings, and odd rows.
    extra = [(9000, f"{text(rng, False)[:150]} blokhead nitwitt numbskul"), (9001, None), (9002, ""), (9003, "..."), (9004, "crane " * 50_000), (None, "ship")]
    docs = docs.unionByName(spark.createDataFrame(extra, docs.schema)).withColumn("score", F.lit("clash"))
    return {r.doc_id: r.score for r in with_toxicity(docs, model).collect()}


def test_held_out_texts(scored):
    right = [(scored[k] >= 0.3) == (k % 5 == 0) for k in range(2100, 2400)]
    assert sum(right) / len(right) > 0.97


def test_misspellings_and_odd_rows(scored):
    assert len(scored) == 2406 and all(0 <= s <= 1 for s in scored.values())
    assert scored[9000] > 0.5 and max(scored[k] for k in (9001, 9002, 9003, 9004, None)) < 0.3
    assert scored[9001] == scored[9002] == scored[9003]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a crane")], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert with_toxicity(docs, model).first().score < 0.01 and with_toxicity(docs.limit(0), model).count() == 0
