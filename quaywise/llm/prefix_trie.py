"""Conversations as a tree of the turns that they begin with, by truncation peeling.

From the greatest depth up, the conversations that end at a depth join the nodes left over from below it, and equal ones
are merged into a node. Then each node loses its last turn, which makes it a candidate for its parent. So every node is
found and summed up once, however many conversations share it.

Subtrees of few different conversations are peeled whole, many in one task. The few nodes above them are too crowded for
that; there are never more than ``CROWDED`` of them, and they are peeled last.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywise.sources.stored import stored

#: Different conversations that share a node and are still peeled in one task.
MEMBERS = 5000
#: Nodes above those subtrees, at most. ``MEMBERS`` grows with the input to keep them so few.
CROWDED = 100_000
#: Turns peeled at a time, about.
_TURNS = 200_000
#: The node of no turns.
ROOT = b""

_NODE = "node binary, parent binary, depth long, first long, parent_first long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


@dataclass(frozen=True)
class Trie:
    """``nodes`` (see :func:`prefix_trie`) and ``ends``: the ``node`` at which each conversation (``key``) ends."""

    nodes: DataFrame
    ends: DataFrame


def peel(keys: np.ndarray, copies: np.ndarray, tops: np.ndarray, sizes: np.ndarray, nodes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Peel conversations down to the depth in ``tops``, where all that share a node must be present.

    ``nodes`` and ``words`` have one value for each turn: the number of the node that it leads to, and its words. Returns
    node, parent (-1 if given by its key), depth, smallest key, the parent's smallest key (-1 at the top) and the sums.
    """
    begins, by_size = np.cumsum(sizes) - sizes, np.argsort(sizes, kind="stable")
    ordered = sizes[by_size]
    # What is left from below: a conversation that shows the way up, the number of its node, and first key and sums.
    who, stats, out = np.zeros(0, np.int64), np.zeros((5, 0), np.int64), []
    for depth in range(int(ordered[-1]) if len(sizes) else 0, 0, -1):
        ended = by_size[np.searchsorted(ordered, depth) : np.searchsorted(ordered, depth, "right")]
        new = np.stack([keys[ended], copies[ended], *np.zeros((3, len(ended)), np.int64)])
        child = stats.copy()
        child[2] = 1
        all_who, rows = np.concatenate([who, ended]), np.concatenate([child, new], axis=1)
        if not len(all_who):
            continue
        node = nodes[begins[all_who] + depth - 1]
        order = np.argsort(node, kind="stable")
        heads = np.flatnonzero(np.diff(node[order], prepend=-1))
        first = np.minimum.reduceat(rows[0, order], heads)
        merged = np.concatenate([first[None], np.add.reduceat(rows[1:, order], heads, axis=1)])
        if len(who):
            # The nodes from below have met their parents.
            parent_of = np.empty(len(order), np.int64)
            parent_of[order] = np.repeat(first, np.diff(heads, append=len(order)))
            below = nodes[begins[who] + depth]
            out.append(np.stack([below, np.full(len(who), -1), np.full(len(who), depth + 1), stats[0], parent_of[: len(who)], *stats[1:]]))
        who, stats = all_who[order[heads]], merged
        stats[3] = np.where(stats[2] == 0, 1, stats[3])
        stats[4] += (stats[1] - 1) * words[begins[who] + depth - 1]
        top = tops[who] == depth
        if top.any():
            at = begins[who[top]] + depth - 1
            parent = nodes[at - 1] if depth > 1 else np.full(len(at), len(nodes))
            none = np.full(len(at), -1)
            out.append(np.stack([nodes[at], parent, none + depth + 1, stats[0, top], none, *stats[1:, top]]))
            who, stats = who[~top], stats[:, ~top]
    return tuple(np.concatenate(out, axis=1)) if out else (np.zeros(0, np.int64),) * 9


def _paths(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """``key`` and ``path`` of every conversation: for each turn, a digest of all up to it and the words of its text.

    Only digests of turns are shuffled. A conversation's are chained in order, one at a time.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    digest = F.unhex(F.md5(F.concat_ws(":", F.octet_length(said[0]), *said)))
    words = F.regexp_count(said[1], F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = turns.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(turn).alias("turn"), digest.alias("digest"), words.alias("words"))
    kind = pa.list_(pa.struct([("node", pa.binary()), ("words", pa.int64())]))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, path, done, size = None, [], [], 0

        def batch() -> pa.RecordBatch:
            return pa.record_batch([pa.array([k for k, _ in done], pa.int64()), pa.array([p for _, p in done], kind)], ["key", "path"])

        for some in batches:
            for own, digest, n in zip(*(some.column(c).to_pylist() for c in ("key", "digest", "words")), strict=True):
                if own != current:
                    if path:
                        done.append((current, path))
                    if size >= _TURNS:
                        yield batch()
                        done, size = [], 0
                    current, path = own, []
                path.append({"node": md5((path[-1]["node"] if path else ROOT) + digest).digest(), "words": n})
                size += 1
        if path:
            done.append((current, path))
        yield batch()

    ordered = rows.repartition("key").sortWithinPartitions("key", "turn", "digest")
    return ordered.mapInArrow(chain, "key long, path array<struct<node: binary, words: bigint>>")


def _peel_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peel rows (group, key, copies, top, path) in order of their group; a group is never parted."""

    def peeled(table: pa.Table) -> pa.RecordBatch:
        key, copies, top = (table.column(c).to_numpy() for c in ("key", "copies", "top"))
        path = table.column("path").combine_chunks()
        path = path.chunk(0) if isinstance(path, pa.ChunkedArray) else path
        turns = path.flatten()
        coded = turns.field("node").dictionary_encode()
        sizes = np.diff(path.offsets.to_numpy())
        node, parent, depth, first, above, *sums = peel(key, copies, top, sizes, coded.indices.to_numpy().astype(np.int64), turns.field("words").to_numpy())
        names = pa.concat_arrays([coded.dictionary, pa.array([ROOT], pa.binary())])
        # The number after the last turn stands for the node of no turns.
        parent = np.where(parent == len(turns), len(names) - 1, parent)
        columns = [names.take(pa.array(node)), names.take(pa.array(parent, mask=parent < 0)), pa.array(depth), pa.array(first), pa.array(above, mask=parent >= 0)]
        return pa.record_batch([*columns, *map(pa.array, sums)], ["node", "parent", "depth", "first", "parent_first", *_SUMS])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(len(b.column("path").flatten()) for b in waiting) >= _TURNS:
            table = pa.Table.from_batches(waiting)
            group = table.column("group").to_pylist()
            # The last group may go on in the next batch.
            end = group.index(group[-1])
            if end:
                yield peeled(table.slice(0, end))
                waiting = table.slice(end).to_batches()
    if waiting and sum(b.num_rows for b in waiting):
        yield peeled(pa.Table.from_batches(waiting))


def _peel_crowded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peel the crowded nodes, given with what ends at them or hangs below them: all in one task, the deepest first."""
    rows = sorted((r for b in batches for r in b.to_pylist()), key=lambda r: -r["depth"])
    by_node = {r["node"]: r for r in rows}
    for r in rows:
        r["n_leaves"] = r["n_leaves"] or 1
        r["saved_tokens"] += (r["n_convs"] - 1) * r["words"]
        if (parent := by_node.get(r["parent"])) is not None:
            parent["first"] = r["first"] if parent["first"] is None else min(parent["first"], r["first"])
            for name in _SUMS:
                parent[name] += 1 if name == "n_children" else r[name]
    names = ["node", "parent", "depth", "first", "parent_first", *_SUMS]
    kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 7]
    for r in rows:
        r["parent_first"] = None if r["parent"] is None else by_node[r["parent"]]["first"]
    yield pa.record_batch([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds, strict=True)], names)


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> Trie:
    """The tree of all sequences of turns (role and text) with which conversations begin, from the one without turns.

    ``nodes`` has one row for each: ``node`` (a digest of its turns), ``depth`` (their number), ``first`` (the smallest key
    among the conversations that begin so), ``parent_first`` (the same of its parent; null for the topmost node),
    ``n_convs`` (these conversations), ``n_children``, ``n_leaves`` (nodes without children in its subtree) and
    ``saved_tokens``: the words, summed over its subtree, that need not be processed again when shared turns are
    processed once. ``ends`` has the node at which each conversation ends.

    Turns are ordered by ``turn``, nulls first; ties by a digest of role and text. Repeated rows are turns of their own. A
    null role or text counts as empty. Rows with a null key are left out, and other columns ignored. ``conversations``
    lists further keys; those without a turn end at the topmost node. Without any conversation there are no nodes.
    """
    paths = _paths(turns, key, turn, role, text)
    if conversations is not None:
        ids = conversations.select(F.col(key).cast("long").alias("key")).where("key is not null").distinct()
        ids = ids.join(turns.select(F.col(key).cast("long").alias("key")).distinct(), "key", "left_anti")
        paths = paths.unionByName(ids.withColumn("path", F.array().cast("array<struct<node: binary, words: bigint>>")))
    paths = stored(paths.withColumn("end", F.coalesce(F.get("path", F.size("path") - 1)["node"], F.lit(ROOT))), "paths")
    # Equal conversations count once, as the one with the smallest key.
    alike = paths.groupBy("end").agg(F.min("key").alias("key"), F.count("*").alias("copies"))
    distinct = stored(paths.select("key", "path").join(alike, "key"), "conversations")

    steps = distinct.select("key", F.posexplode("path").alias("at", "step"), "path")
    parent = F.when(F.col("at") > 0, F.get("path", F.col("at") - 1)["node"]).otherwise(F.lit(ROOT))
    steps = steps.select("key", F.col("step.node").alias("node"), parent.alias("parent"), (F.col("at") + 1).cast("long").alias("depth"), F.col("step.words").alias("words"))
    n_steps = distinct.agg(F.sum(F.size("path"))).first()[0] or 0
    shared = steps.groupBy("node", "parent", "depth", "words").agg(F.count("*").alias("n")).where(F.col("n") > max(MEMBERS, n_steps // CROWDED)).drop("n")
    root = distinct.limit(1).select(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"))
    crowded = stored(shared.unionByName(root), "crowded")
    # Fewer than CROWDED + 1 nodes, by the threshold above.
    above = steps.join(F.broadcast(crowded.select("node")), "node", "left_semi").groupBy("key").agg(F.count("*").alias("above"))
    placed = distinct.join(above, "key", "left").withColumn("top", F.coalesce("above", F.lit(0)) + 1)
    groups = placed.where("top <= size(path)").select(F.expr("path[int(top - 1)].node").alias("group"), "key", "copies", "top", "path")
    peeled = stored(groups.repartition("group").sortWithinPartitions("group").mapInArrow(_peel_groups, _NODE), "nodes")

    tops = peeled.where("parent is not null")
    hanging = tops.select(F.col("parent").alias("node"), "first", "n_convs", F.lit(1).alias("n_children"), "n_leaves", "saved_tokens")
    ended = distinct.join(F.broadcast(crowded.select(F.col("node").alias("end"))), "end", "left_semi")
    ended = ended.select(F.col("end").alias("node"), F.col("key").alias("first"), F.col("copies").alias("n_convs"), *(F.lit(0).alias(c) for c in _SUMS[1:]))
    known = hanging.unionByName(ended).groupBy("node").agg(F.min("first").alias("first"), *(F.sum(c).alias(c) for c in _SUMS))
    known = crowded.join(known, "node", "left").fillna(0, list(_SUMS))
    upper = stored(known.coalesce(1).mapInArrow(_peel_crowded, _NODE), "crowded-nodes")
    parents = F.broadcast(upper.select(F.col("node").alias("parent"), F.col("first").alias("parent_first")))
    nodes = peeled.where("parent is null").unionByName(tops.drop("parent_first").join(parents, "parent")).unionByName(upper)
    return Trie(nodes.drop("parent"), paths.select(F.col("end").alias("node"), "key"))
