"""Repeated passages against every 50-byte string, on rows made up here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quaywise.llm.repeats import LENGTH, without_repeats


def brute(docs):
    first = {}
    for key, data in sorted(docs):
        for i in range(len(data) - LENGTH + 1):
            first.setdefault(data[i : i + LENGTH], key)
    for key, data in docs:
        gone = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            if first[data[i : i + LENGTH]] < key:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        yield key, bytes(b for b, g in zip(data, gone, strict=True) if not g), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh é\n"])
def test_matches_every_string(spark, alphabet):
    rng = random.Random(len(alphabet))
    texts = ["".join(rng.choices(alphabet, k=rng.choice([0, 30, 49, 50, 51, 400]))) for _ in range(60)]
    for _ in range(150):
        a, b = rng.choice(texts), rng.choice(texts)
        i, j = sorted(rng.choices(range(len(a) + 1), k=2))
        texts.append(b[: rng.randint(0, 80)] + a[i:j] + b[rng.randint(0, 300) :])
    texts += ["", "ab" * 900, "ab" * 300 + "x", "a" * 200, texts[70], texts[5] * 9]
    rng.shuffle(texts)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumn("kept", F.lit("clash")).repartition(5)
    found = {r.doc_id: (bytes(r.kept), sum(x.end - x.start for x in r.removed), len(r.removed)) for r in without_repeats(docs).collect()}
    expected = {k: tuple(rest) for k, *rest in brute([(k, t.encode()) for k, t in enumerate(texts)])}
    assert found == expected and sum(e[1] for e in expected.values()) > 1000


def test_odd_rows(spark):
    long = " ".join(f"word{k}" for k in range(40_000))
    rows = [(1, long), (1, long), (2, None), (None, long), (None, None), (3, long[1000:200_000] + "!"), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id or 0, len(r.kept), len(r.removed)) for r in without_repeats(docs).collect()))
    assert found == [(0, 0, 0), (0, len(long), 0), (1, len(long), 0), (1, len(long), 0), (2, 0, 0), (3, 1, 1), (4, 0, 0)]
    assert without_repeats(docs.limit(0)).count() == 0
