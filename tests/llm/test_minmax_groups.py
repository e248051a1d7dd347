"""Groups by common word pairs against all pairs, on texts made up here."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaywise.llm import minmax_groups
from quaywise.llm.jobs import word_pair_groups
from quaywise.llm.minmax_groups import ROWS, band_values, near_duplicate_sets
from tests.llm.test_duplicates import smallest_reachable


def pairs_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return set(zip(words, words[1:], strict=False)) if len(words) > 1 else {tuple(words)} if words else set()


def brute(texts):
    """Set size and component of every key."""
    sets = {k: pairs_of(t) for k, t in texts.items()}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    labels = smallest_reachable(sets, links)
    return {k: (len(s), labels[k]) for k, s in sets.items()}


# Small cells cut the large groups into many parts.
@pytest.mark.parametrize("cell", [8, 1000])
def test_groups_match_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(minmax_groups, "CELL", cell)
    rng = random.Random(cell)
    texts = [" ".join(f"w{rng.randint(0, 3000)}" for _ in range(rng.choice([1, 2, 3, 9, 30, 200]))) for _ in range(80)]
    # Chains: each text is an edit of an earlier one, so many are linked only through others.
    for _ in range(250):
        words = rng.choice(texts).split(" ")
        for _ in range(rng.randint(0, max(1, len(words) // 12))):
            words[rng.randrange(len(words))] = f"e{rng.randint(0, 99)}"
        texts.append(" ".join(words).replace("w1", rng.choice(["w1", "W1"])))
    # Copies of one text with 0 to 15 words replaced: about half are too far from most others.
    base = [f"b{k}" for k in range(150)]
    for k in range(120):
        words = list(base)
        for at in rng.sample(range(150), k % 16):
            words[at] = f"x{rng.randint(0, 9999)}"
        texts.append("\n ".join(words))
    texts += [None, "", " \n", "word", "WORD ", "a b", "A  b", texts[3] + " " + texts[4], "long " * 30_000, "long long"]
    rng.shuffle(texts)
    rows = [*enumerate(texts, -5)]
    table = spark.createDataFrame([*rows, rows[7], (None, "a b")], "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    found = near_duplicate_sets(table).collect()
    expected = brute(dict(rows))
    assert len(found) == len(rows) + 2 and [tuple(r) for r in found if r.doc_id is None] == [(None, 1, None)]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == expected
    assert near_duplicate_sets(table.limit(0)).count() == 0


def test_bands_agree_as_often_as_similarity_says():
    rng = np.random.default_rng(5)
    hits = []
    for _ in range(300):
        values = rng.integers(0, 1 << 63, 110, dtype=np.uint64)
        hits.append(np.mean(band_values(values[:100]) == band_values(values[10:])))
    # 90 of 110 shingles in common.
    assert np.mean(hits) == pytest.approx((90 / 110) ** ROWS, abs=0.02) and np.mean(np.array(hits) == 0) == 0


def test_query_matches_all_pairs(spark, odd_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    expected = {(k, n, c, k == c) for k, (n, c) in brute(docs).items()}
    assert {tuple(r) for r in word_pair_groups(spark, odd_dir).collect()} == expected
