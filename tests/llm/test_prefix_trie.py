"""The tree of shared first turns against a direct count, on conversations made up here."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from quaywise.llm import prefix_trie as trie_module
from quaywise.llm.prefix_trie import prefix_trie


def brute(conversations):
    """(depth, first, parent's first, conversations, children, leaves, saved words, keys that end there) of every node."""
    members = {}
    for key, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(key)
    children = {n: [m for m in members if len(m) == len(n) + 1 and m[: len(n)] == n] for n in members}

    def below(node):
        return [node, *(x for c in children[node] for x in below(c))]

    out = []
    for node, keys in members.items():
        words = [(len(members[m]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) for m in below(node) if m]
        leaves = sum(not children[m] for m in below(node))
        ends = sorted(k for k in keys if len(conversations[k]) == len(node))
        out.append((len(node), min(keys), min(members[node[:-1]]) if node else -1, len(keys), len(children[node]), leaves, sum(words), ends))
    return sorted(out)


def found(trie):
    ends = {r.node: sorted(r["keys"]) for r in trie.ends.groupBy("node").agg(F.collect_list("key").alias("keys")).collect()}
    return sorted(
        (r.depth, r.first, -1 if r.parent_first is None else r.parent_first, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, ends.get(r.node, []))
        for r in trie.nodes.collect()
    )


# With 3 members, most nodes are too crowded for one task; with 5000, none is.
@pytest.mark.parametrize("members", [1, 3, 5000])
def test_nodes_match_a_direct_count(spark, monkeypatch, members):
    monkeypatch.setattr(trie_module, "MEMBERS", members)
    monkeypatch.setattr(trie_module, "_TURNS", 50)
    rng = random.Random(members)
    said = [("user", "hello there"), ("user", ""), ("assistant", " two\twords "), ("", "one word"), ("assistant", "a b c d")]
    conversations = {k: [rng.choice(said[: 2 + k % 4]) for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 8]))] for k in range(-3, 120)}
    conversations |= {k: [said[0]] * 60 for k in range(200, 220)} | {300: [said[0]] * 61, 301: [said[0]] * 59 + [said[4]]}
    rows = [(k, i or None, r or None, t or None, "clash") for k, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rows += [(None, 0, "user", "no key", "clash")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string")
    keys = spark.createDataFrame([(k,) for k in [*conversations, None, 5]], "conv_id long")
    assert found(prefix_trie(table, keys)) == brute(conversations)


def test_role_and_text_are_kept_apart_and_empty_tables_have_no_nodes(spark):
    table = spark.createDataFrame([(1, 0, "a", "b"), (2, 0, "ab", ""), (3, 0, "", "ab"), (4, 0, "a", "b"), (4, 0, "a", "b")], "conv_id long, turn int, role string, text string")
    conversations = {1: [("a", "b")], 2: [("ab", "")], 3: [("", "ab")], 4: [("a", "b")] * 2}
    assert found(prefix_trie(table)) == brute(conversations)
    assert found(prefix_trie(table.limit(0))) == []
    assert found(prefix_trie(table.limit(0), table)) == brute({k: [] for k in conversations})
