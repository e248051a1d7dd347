"""The corpus pipeline's stages on odd rows made up here."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, without_repeated_passages
from quaywise.sources.stored import stored
from tests.llm.test_toxicity import text

PASSAGE = text(random.Random(99), False)


def test_stages_keep_clean_documents_and_columns(spark, scratch_dir):
    rng = random.Random(6)
    clean = [(k, text(rng, False) + text(rng, False), k % 3) for k in range(1, 900)]
    rude = [(1000 + k, text(rng, True), 0) for k in range(150)]
    copies = [(2000, clean[0][1], 1), (2001, clean[1][1].replace(" ", "  ", 1), 1)]
    odd = [(3000, None, 0), (3001, None, 0), (None, "é " * 90, 0), (3002, f"é{clean[4][1][20:120]}é {text(rng, False)}", 0), (3003, PASSAGE, 0), (5, clean[4][1], 2)]
    docs = spark.createDataFrame([*clean, *rude, *copies, *odd], "doc_id long, text string, removed int")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(k, 0) for k, _, _ in clean] + [(k, 1) for k, _, _ in rude]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    left, ids = docs, {}
    for name, stage in STAGES:
        left = stored(stage(spark, left, scratch_dir), "stage")
        ids[name] = [r.doc_id for r in left.select("doc_id").collect()]
        if name != "packing":
            assert left.columns == docs.columns
    known = {k for k, _, _ in clean}
    # A few texts may fall on the wrong side of the toxicity threshold; nothing else is lost later.
    assert len(known - set(ids["toxicity"])) < 0.01 * len(known) and len({k for k, _, _ in rude} & set(ids["toxicity"])) < 10
    known &= set(ids["toxicity"])
    rest = {k for k, _, _ in rude} & set(ids["toxicity"])
    # Blank texts are near-duplicates of each other; repeated rows and copies count once.
    assert sorted(ids["near duplicates"], key=str) == sorted([*known, *rest, 3000, 3002, 3003, None], key=str)
    assert set(ids["benchmark passages"]) == {*known, *rest, 3000, 3002, None} == set(ids["packing"])
    assert left.agg(F.sum("length")).first()[0] > 1000


def test_stages_take_no_rows_and_very_long_texts(spark, scratch_dir):
    rng = random.Random(8)
    labelled = [(k, text(rng, k % 4 == 0)) for k in range(400)]
    spark.createDataFrame([(k, int(k % 4 == 0)) for k, _ in labelled], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame(labelled, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    long = " ".join(text(rng, False) for _ in range(4000))
    for rows in ([], [(1, long), (2, None)]):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        for _, stage in STAGES:
            docs = stored(stage(spark, docs, scratch_dir), "stage")
        assert {r.doc_id for r in docs.select("doc_id").collect()} == {k for k, _ in rows}


def test_only_characters_that_a_cut_leaves_incomplete_go(spark, scratch_dir):
    # Made up for the test: replacement characters that the text itself has, and a cut through the first bytes of é and è.
    passage = "The same words stand in both of these two texts, sixty bytes."
    rows = [(1, f"{passage}é"), (2, f"a\ufffdb {passage}è c\ufffd")]
    left = without_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch_dir)
    assert {r.doc_id: r.text for r in left.collect()} == {1: rows[0][1], 2: "a\ufffdb  c\ufffd"}
