"""SimHash groups and benchmark overlap against brute force, on rows made up here."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quaywise.operators.components import connected_components
from quaywise.llm.decontamination import benchmark_overlap
from quaywise.llm.simhash import close_links, near_duplicates


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    while True:
        moved = False
        for a, b in links:
            m = min(label[a], label[b])
            if label[a] != m or label[b] != m:
                label[a] = label[b] = m
                moved = True
        if not moved:
            return label


def sentence(rng, n):
    return " ".join(rng.choice(["alpha", "Beta", "gamma,", "délta", "x1", "of", "The", "end."]) + str(rng.randint(0, 30)) for _ in range(n))


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(200, 260)] + [(3, 3), (None, 5), (260, 7), (259, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    whole = smallest_reachable({n for e in links for n in e if n}, [e for e in links if None not in e])
    assert found == {n: c for n, c in whole.items() if n != c}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def brute_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [sentence(rng, rng.choice([1, 3, 4, 5, 60, 400])) for _ in range(60)]
    for t in texts[:40]:
        words = t.split(" ")
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = "edited"
            texts.append("  ".join(words))
    rows = [*enumerate([*texts, None, "", " \n", texts[0], texts[5] * 200])]
    df = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    found = near_duplicates(df).collect()
    prints = {k: brute_print(t) for k, t in rows}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    labels = smallest_reachable(prints, links)
    assert len(found) == len(rows) + 1 and len(set(labels.values())) < len(rows)
    assert all(r.fingerprint % 2**64 == prints[r.doc_id] and r.component_id == labels[r.doc_id] for r in found)
    assert near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("many", [300, 6000])
def test_large_bucket_keeps_every_link(spark, many):
    rng = np.random.default_rng(1)
    prints = {int(base ^ (1 << np.uint64(a)) ^ (1 << np.uint64(b))) for base, a, b in zip(rng.choice(rng.integers(0, 2**63, 3, dtype=np.uint64), many), rng.integers(0, 63, many), rng.integers(0, 63, many), strict=True)}
    rows = [*enumerate(sorted(prints))]
    links = close_links(spark.createDataFrame(rows, "node long, fingerprint long"), 4).collect()
    values = np.array([p for _, p in rows], np.uint64)
    true = [(i, j) for i in range(len(values)) for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 4).tolist() if j > i]
    assert smallest_reachable(range(len(rows)), [(r.a, r.b) for r in links]) == smallest_reachable(range(len(rows)), true)


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_overlap(text, items):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, ids = set(), set()
    for key, item in items:
        own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), item or ""))
        n = min(13, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1):
            if windows and tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                ids.add(key)
    return len(words), len(hit), ids


def test_overlap_matches_every_window(spark):
    rng = random.Random(11)
    items = [(str(k), sentence(rng, n)) for k, n in enumerate([1, 4, 5, 12, 13, 14, 20, 40, 40, 40])] + [("none", None), ("blank", " .,"), ("same", "word " * 20)]
    docs = []
    for k in range(150):
        part = (rng.choice(items)[1] or "").split(" ")
        a = rng.randrange(len(part))
        docs.append((k, f"{sentence(rng, rng.randint(0, 80))} {' ; '.join(part[a : a + rng.randint(8, 40)])} {sentence(rng, rng.randint(0, 50))}"))
    docs += [(200, None), (201, ""), (202, "word " * 12), (203, "word " * 5000), (None, items[7][1]), (None, "other"), (5, docs[5][1]), (204, items[1][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("n_words", F.lit(1))
    found = benchmark_overlap(table, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert sorted((r.doc_id or -1, r.n_words, r.n_hit, sorted(r.items)) for r in found) == sorted((k or -1, w, h, sorted(i)) for (k, t) in docs for w, h, i in [brute_overlap(t, items)])
    assert benchmark_overlap(table, spark.createDataFrame([], "item_id string, text string")).agg(F.sum("n_hit")).first()[0] == 0
