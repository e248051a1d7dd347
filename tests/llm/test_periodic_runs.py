"""Periodic runs against their definition, on texts made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaywise.llm.periodic_runs import runs_of, with_periodic_runs


def brute(words, least, times):
    """(start, length, smallest period) of every run, in order of start and period."""
    found = {}
    for q in range(1, len(words) // times + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(least, times * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng, n, letters):
    """Words with copies of earlier stretches and stretches said over and over, some of them nested."""
    words = [rng.choice(letters) for _ in range(rng.randint(0, 5))]
    while len(words) < n:
        part = words[-rng.randint(1, 12) :] if words and rng.random() < 0.6 else [rng.choice(letters) for _ in range(rng.randint(1, 30))]
        words += (part * rng.randint(1, 9))[: rng.randint(1, 90)]
    return words[:n]


@pytest.mark.parametrize("least,times", [(24, 3), (1, 2), (10, 2), (5, 4)])
def test_runs_match_their_definition(least, times):
    rng = random.Random(least)
    texts = [repetitive(rng, rng.choice([0, 1, 23, 24, 25, 60, 150, 700]), [b"a", b"b", b"c", b"d"][: rng.randint(1, 4)]) for _ in range(150)]
    texts += [texts[5], texts[5], [b"x"] * 5000, [b"x", b"y"] * 40 + [b"x", b"z"] * 40]
    found = [[] for _ in texts]
    for text, *r in runs_of(texts, least, times).T.tolist():
        found[text].append(tuple(r))
    assert found == [brute(t, least, times) for t in texts] and any(len(f) > 1 for f in found)


def test_rows_keep_their_columns_and_lose_repetitions(spark):
    phrase = "Say it again, Sam. "
    rows = [(1, f"Once \t {phrase * 9}and done"), (2, None), (2, ""), (3, "no repetition here"), (3, "no repetition here"), (None, "é " * 30_000), (4, "Ab ab " * 11), (5, "Ab ab " * 12)]
    table = spark.createDataFrame(rows, "key long, text string").withColumn("runs", F.lit("clash")).withColumn("text copy", F.col("text"))
    found = with_periodic_runs(table)
    assert found.columns == ["key", "text", "text copy", "runs", "collapsed"]
    got = sorted(((r.key or 0, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()), key=str)
    expected = [(1, [(1, 36, 4)], f"Once {phrase}and done"), (2, [], ""), (2, [], ""), (3, [], rows[3][1]), (3, [], rows[3][1])]
    expected += [(0, [(0, 30_000, 1)], "é"), (4, [], ("Ab ab " * 11).strip()), (5, [(0, 24, 2)], "Ab ab")]
    assert got == sorted(expected, key=str)
    assert with_periodic_runs(table.limit(0)).count() == 0


def test_long_text_without_repetition():
    words = [str(w).encode() for w in np.random.default_rng(2).integers(0, 50, 100_000)]
    words[40_000:70_000] = words[40_000:50_000] * 3
    found = runs_of([words], 24, 3)
    assert (30_000 <= found[2]).any() and found[3][found[2] >= 30_000].tolist() == [10_000]
