"""Common passages planted in texts made up here, and chains against all pairs."""

from __future__ import annotations

import random
from time import process_time

import numpy as np
from pyspark.sql import functions as F

from quaywise.llm.passages import GAP, GAP_COST, K, chains, common_passages, links


def text(rng, n):
    return [rng.choice("bcdfgl") + rng.choice("aeiou") + str(rng.randint(0, 400)) for _ in range(n)]


def test_best_chain_matches_all_predecessors():
    rng = random.Random(4)
    for _ in range(200):
        matches = sorted({(rng.randint(0, 60), rng.randint(0, 60)) for _ in range(rng.randint(1, 25))})
        scores = []
        for i, (p, q) in enumerate(matches):
            before = [scores[j] - GAP_COST * (p - x + q - y) for j, (x, y) in enumerate(matches[:i]) if 0 < p - x <= GAP and 0 < q - y <= GAP]
            scores.append(K + max([0, *before]))
        found = chains(matches)
        assert sorted(m for c in found for m in c) == matches
        assert all(a[0] < b[0] and a[1] < b[1] and b[0] - a[0] <= GAP for c in found for a, b in zip(c, c[1:], strict=False))
        best = K * len(found[0]) - GAP_COST * (sum(found[0][-1]) - sum(found[0][0]))
        assert abs(best - max(scores)) < 1e-9


def alike_around(a, b):
    """Whether 32 of 40 words in a row are equal, in line or else in order, compared one by one."""
    middle = a[8:-8]
    line = [x == y > 0 for x, y in zip(middle, b[8:-8], strict=True)]
    near = [x > 0 and x in b[k : k + 17] for k, x in enumerate(middle)]
    if any(sum(line[k : k + 40]) >= 32 for k in range(37)):
        return True
    if all(sum(near[k : k + 40]) < 32 for k in range(37)):
        return False
    lengths = [0] * (len(b) + 1)
    for x in middle:
        row = [0]
        for k, y in enumerate(b):
            row.append(lengths[k] + 1 if x == y > 0 else max(lengths[k + 1], row[-1]))
        lengths = row
    return lengths[-1] >= 32


def test_links_of_a_seed_match_all_pairs_compared_word_by_word():
    rng, rows = random.Random(7), []
    for group in range(12):
        source = [rng.randint(1, 255) for _ in range(92)]
        for _ in range(14):
            near = list(source)
            for _ in range(rng.randint(0, 30)):
                at = rng.choice([*range(44), *range(48, 92)])
                near[at] = rng.randint(1, 255)
            for _ in range(rng.randint(0, 3)):  # a word more or less, with the seed left in its place
                at = rng.randrange(44)
                near[:44] = ([*near[:at], 9, *near[at:44]])[1:] if rng.random() < 0.5 else [9, *near[:at], *near[at + 1 : 44]]
            if rng.random() < 0.2:
                start = rng.randint(1, 30)  # the text begins here
                near[:start] = [0] * start
            rows.append((group, rng.randint(0, 9), rng.randint(0, 3), near))
    groups, docs, before, near = (np.array(c) for c in zip(*rows, strict=True))
    near = near.astype(np.uint8)
    found = [p for i, j in links(groups, docs, before, near, 40, 0.8) for p in zip(i.tolist(), j.tolist(), strict=True)]
    pairs = [(i, j) for i in range(len(rows)) for j in range(len(rows)) if groups[i] == groups[j] and docs[i] > docs[j] and (before[i] != before[j] or before[i] == 0)]
    expected = {(i, j) for i, j in pairs if alike_around(near[i].tolist(), near[j].tolist())}
    assert len(found) == len(set(found))
    assert set(found) == expected
    assert 50 < len(expected) < len(pairs) - 50


def test_rows_that_meet_one_word_earlier_are_not_compared():
    n = 60_000
    near = np.random.default_rng(1).integers(1, 256, (n, 92), np.uint8)
    began = process_time()
    assert not list(links(np.zeros(n, np.int64), np.arange(n), np.full(n, 5), near, 40, 0.8))
    assert process_time() - began < 2


def test_planted_passages_are_found_and_others_not(spark):
    rng = random.Random(8)
    docs = {k: text(rng, rng.randint(0, 400)) for k in range(120)}
    planted = {}
    for k in range(120, 180):
        source = rng.choice([d for d in docs if d < 120 and len(docs[d]) > 150])
        a, n = rng.randint(0, 60), rng.randint(60, 90)
        passage = docs[source][a : a + n]
        for _ in range(k % 5):
            passage[rng.randrange(10, n - 10)] = "edited"
        before = text(rng, rng.randint(0, 100))
        docs[k], planted[k] = before + passage + text(rng, 50), (source, a, n, len(before))
    docs[180] = docs[120]
    rows = [(k, " ".join(w)) for k, w in docs.items()] + [(200, None), (201, ""), (None, " ".join(docs[120])), (202, "same " * 3000), (203, "same " * 3000), (5, " ".join(docs[5]))]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit("clash"))
    found = common_passages(table).collect()
    assert {r.doc_id for r in found} == {*planted, 180, 203}
    for k, (source, a, n, at) in planted.items():
        assert any(r.doc_id == k and r.other == source and abs(r.start - at) <= 3 and abs(r.end - at - n) <= 3 and abs(r.other_start - a) <= 3 for r in found)
    assert all(r.similarity >= 0.8 for r in found)
    assert common_passages(table.limit(0)).count() == 0


def test_second_passage_of_two_documents_is_found_however_far_from_the_first(spark):
    rng = random.Random(3)
    rows, first, second = [], text(rng, 100), text(rng, 100)
    for k, between in enumerate((10, 60, 300)):
        ours = [[f"{k}{w}" for w in passage] for passage in (first, second)]
        rows += [(2 * k + side, " ".join(ours[0] + text(rng, between) + ours[1])) for side in (0, 1)]
    found = common_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for k, between in enumerate((10, 60, 300)):
        covered = {w for r in found if r.doc_id == 2 * k + 1 and r.other == 2 * k for w in range(r.start, r.end)}
        assert covered >= {*range(100), *range(100 + between, 200 + between)}


def test_passages_of_forty_words_with_a_fifth_replaced(spark):
    rng = random.Random(5)
    rows, edited = [], {}
    for k in range(100):
        passage = text(rng, 40)
        # The ends stay, as a passage begins and ends with equal words.
        places = range(3, 39, 5) if k == 0 else rng.sample(range(1, 39), 8)
        changed = [f"new{w}" if i in places else w for i, w in enumerate(passage)]
        rows += [(2 * k, " ".join(text(rng, 50) + passage + text(rng, 50))), (2 * k + 1, " ".join(text(rng, 30) + changed + text(rng, 60)))]
        edited[2 * k + 1] = 2 * k
    found = common_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.other for r in found} == edited


def test_passage_is_found_whatever_earlier_documents_hold_its_seeds(spark):
    rng = random.Random(6)
    passage = text(rng, 60)
    changed = [*passage[:21], "changed", *passage[22:]]
    # Documents 1 to 4 have all of the passage's seeds, but never 40 words of it.
    parts = [passage[:35], passage[32:], changed[:30], changed[15:45]]
    rows = [(k, " ".join(text(rng, 50) + part + text(rng, 50))) for k, part in enumerate([*parts, passage, changed], 1)]
    found = common_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.other, r.end - r.start) for r in found] == [(6, 5, 60)]


def test_every_two_documents_with_a_passage_are_linked(spark):
    rng = random.Random(9)
    passage, docs = text(rng, 60), {}
    for k in range(12):
        own = [f"own{k}" if k % 3 and i % 20 == k else w for i, w in enumerate(passage)]
        docs[k] = text(rng, 30 + k) + own + text(rng, 50)
    rows = [(k, " ".join(w)) for k, w in docs.items()] + [(20, " ".join(docs[3]))]
    found = common_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other) for r in found} == {(a, b) for a in docs for b in docs if b < a} | {(20, 3)}
