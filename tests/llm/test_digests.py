"""Digests tell edited texts from unrelated ones."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quaywise.llm import digests
from quaywise.llm.digests import digest, likeness, text_digest, triplet_counts


def text(seed: int, n: int = 300) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 9))) for _ in range(n))


def test_edited_texts_are_nearer_than_others(spark):
    rows = [(text(k), text(k)[:1200] + text(k + 1000)[:500], text(k + 2000)) for k in range(40)] + [(None, "", "a"), ("", None, "a")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    df = df.select(*(text_digest(c).alias(c) for c in "abc")).select("a", "b", likeness("a", "b").alias("near"), likeness("a", "c").alias("far"), likeness("a", "a").alias("same"), likeness("a", F.lit(None)).alias("none"))
    found = df.collect()
    assert all(0 <= r.far < r.near - 0.2 and r.near <= 1 for r in found[:40])
    assert all(r.same == 1 and r.none is None for r in found)
    assert found[40].a == found[40].b == digest("") and found[40].near == 1


def test_pieces_count_every_triplet_once(monkeypatch):
    data = text(1).encode()
    whole = triplet_counts(data)
    monkeypatch.setattr(digests, "_PIECE", 97)
    assert (triplet_counts(data) == whole).all() and whole.sum() == len(data) * 6
