"""Near-duplicates by SimHash: 64-bit fingerprints of word shingles that differ in few bits.

Pairs within ``distance`` bits are found by the pigeonhole principle. The bits are cut into m blocks; two close
fingerprints agree on at least m - distance of them. For each choice of that many blocks, fingerprints that agree on
them meet in a bucket, where their distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaywise.operators.components import connected_components
from quaywise.llm.shingles import NOT_SPACE, shingle_hashes, words_of
from quaywise.sources.stored import stored

BITS = 64
#: Fingerprints compared with each other at a time; larger buckets are cut into cells for pairs of parts.
CELL = 2048

_LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray) -> int:
    """The bits that are set in more than half of the hashes."""
    if not len(hashes):
        return 0
    counts = np.zeros(BITS, np.int64)
    starts = np.arange(0, len(hashes), 255)
    for shift in range(8):
        # Eight counters of one byte each in an integer hold up to 255 hashes.
        lanes = np.add.reduceat(hashes >> np.uint64(shift) & _LANES, starts)
        counts[shift::8] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(sum(1 << k for k in np.flatnonzero(2 * counts > len(hashes)).tolist()))


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of a text; a text of fewer words is one shingle, and one without words gives 0."""
    words = words_of(text, NOT_SPACE)
    return majority_bits(shingle_hashes(words, min(shingle, len(words)))) if words else 0


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """``key`` and ``fingerprint`` (64 bits as a long) of every row; other columns are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(prints)], ["key", "fingerprint"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "key long, fingerprint long").withColumnRenamed("key", key)


def block_masks(n_prints: int, distance: int) -> list[int]:
    """The bits on which close fingerprints may agree, one mask for each choice of blocks.

    More blocks leave more bits in each choice. Their number follows the count of fingerprints, so that unrelated
    ones rarely share a bucket however many there are.
    """
    blocks = distance + 1
    while BITS * (blocks - distance) / blocks < np.log2(max(n_prints, 2)) and blocks < 2 * distance + 2:
        blocks += 1
    cuts = [BITS * k // blocks for k in range(blocks + 1)]
    each = [(1 << b) - (1 << a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return [sum(chosen) for chosen in combinations(each, blocks - distance)]


def linked_to_first(nodes: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Link every node to the smallest that it reaches over steps of at most ``distance`` bits."""
    order = np.argsort(nodes)
    nodes, prints = nodes[order], prints[order]
    while len(nodes) > 1:
        first, reached = int(nodes[0]), [prints[0]]
        nodes, prints = nodes[1:], prints[1:]
        while reached and len(nodes):
            near = np.bitwise_count(prints ^ reached.pop()) <= distance
            if near.any():
                yield from ((first, int(n)) for n in nodes[near])
                reached.extend(prints[near])
                nodes, prints = nodes[~near], prints[~near]


def close_links(classes: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the rows of ``classes`` (``node``, distinct ``fingerprint``) as their close pairs do."""
    masks = block_masks(classes.count(), distance)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.explode(F.array(*(F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(signed))))
    rows = classes.select("node", "fingerprint", keys.alias("k")).select("node", "fingerprint", "k.choice", "k.bits")
    rows = rows.withColumn("n", F.count("*").over(Window.partitionBy("choice", "bits"))).where("n > 1")
    # A large bucket is cut into parts; each pair of parts is a cell of its own.
    rows = rows.withColumn("parts", F.ceil(F.col("n") / CELL).cast("int"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cell = ["choice", "bits", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")]
    cells = rows.select(*cell, "node", "fingerprint").repartition("choice", "bits", "i", "j").groupBy("choice", "bits", "i", "j")
    cells = cells.agg(F.collect_list(F.struct("node", "fingerprint")).alias("members")).select("members.node", "members.fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links: list[tuple[int, int]] = []
            for nodes, prints in zip(batch.column(0), batch.column(1), strict=True):
                links += linked_to_first(nodes.values.to_numpy(), prints.values.to_numpy().view(np.uint64), distance)
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    return cells.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """Every row's ``key``, ``fingerprint`` (long) and ``component_id``, the smallest key that links lead to.

    Fingerprints that differ in at most ``distance`` bits are linked; equal ones always are, so exact copies count once
    in the search. Null, empty and blank texts all have fingerprint 0. Repeated rows stay. A row with a null key keeps
    its fingerprint and gets the component of its likes (null if they have no key either). Other columns are left out.
    """
    prints = stored(fingerprints(docs, key, text, shingle), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("node")), "classes")
    groups = connected_components(close_links(classes.where("node is not null"), distance))
    labels = classes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fingerprint").select(key, "fingerprint", "component_id")
