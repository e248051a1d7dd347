"""Near-duplicates by MinHash with the smallest and the greatest value of every permutation.

A text's set of word shingles is put through random permutations. Two sets have the same smallest value under one as often
as their similarity says, and the same greatest value too, so each permutation gives two signature values for one pass over
the set. Values are banded; texts that agree on a band are candidates, and candidates that lead to each other form a group.
Groups are small, or consist of real near-copies. Within them, whole sets are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from quaywise.llm.shingles import NOT_SPACE, words_of
from quaywise.operators.components import connected_components
from quaywise.sources.stored import stored

#: Values in a band, and bands: half of them of smallest values, half of greatest. A pair with similarity 0.8 is missed
#: once in 100,000 times, one with 0.85 once in 100 million times.
ROWS, BANDS = 8, 64
#: Texts, and shingles in all, that are compared with each other at a time, about. Larger groups are cut into parts.
CELL, CELL_SHINGLES = 1000, 4_000_000

_MULTIPLIERS = np.random.default_rng(42).integers(0, 1 << 32, ROWS * BANDS // 2, dtype=np.uint32) | np.uint32(1)
_MIX = np.random.default_rng(43).integers(0, 1 << 64, (ROWS, 1), dtype=np.uint64) | np.uint64(1)
_WORD = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, shingle: int) -> np.ndarray:
    """The distinct shingles of a text as ascending 64-bit hashes; a text of fewer words is one shingle."""
    words = words_of(text, NOT_SPACE)
    n = min(shingle, len(words))
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    # The number of words starts the hash, so a short text never equals a part of a longer one.
    found = np.full(len(words) - n + 1 if words else 0, n, np.uint64)
    for k in range(n):
        found = (found + hashes[k : k + len(found)]) * _WORD
        found ^= found >> np.uint64(32)
    return np.unique(found)


def band_values(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit value for each band of the signature of a set that is not empty."""
    values = shingles.astype(np.uint32)
    least = np.full(len(_MULTIPLIERS), 0xFFFFFFFF, np.uint32)
    greatest = np.zeros(len(_MULTIPLIERS), np.uint32)
    for at in range(0, len(values), 512):
        # Multiplying by an odd number permutes the 32-bit integers.
        permuted = _MULTIPLIERS[:, None] * values[None, at : at + 512]
        np.minimum(least, permuted.min(axis=1), out=least)
        np.maximum(greatest, permuted.max(axis=1), out=greatest)
    bands = np.concatenate([least, greatest]).reshape(BANDS, ROWS).T.astype(np.uint64)
    mixed = np.arange(BANDS, dtype=np.uint64)
    for row, factor in zip(bands, _MIX, strict=True):
        mixed = (mixed + row) * factor
        mixed ^= mixed >> np.uint64(29)
    return mixed


def signatures(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``key``, ``n_shingles``, ``same`` (a digest that equal sets share) and ``bands`` (null for an empty set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                sizes, same, bands = [], [], []
                for value in part.column(1):
                    found = shingle_set(value.as_py(), shingle)
                    sizes.append(len(found))
                    same.append(xxh3_128_digest(found.tobytes()))
                    bands.append(band_values(found).view(np.int64) if len(found) else None)
                columns = [part.column(0), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
                yield pa.record_batch(columns, ["key", "n_shingles", "same", "bands"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "key long, n_shingles long, same binary, bands array<long>")


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets have ``percent`` % of their union in common or more, as a matrix."""
    sizes = np.array([len(s) for s in sets])
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only shingles that several sets have take part, a few thousand at a time.
    several = holders > 1
    place = np.where(several, np.cumsum(several) - 1, -1)[column]
    row = np.repeat(np.arange(len(sets)), sizes)
    row, place = row[place >= 0], place[place >= 0]
    order = np.argsort(place, kind="stable")
    row, place = row[order], place[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(several.sum()), 4096):
        a, b = np.searchsorted(place, [start, start + 4096])
        has = np.zeros((len(sets), min(4096, int(several.sum()) - start)), np.float32)
        has[row[a:b], place[a:b] - start] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def links_to_first(nodes: np.ndarray, alike: np.ndarray) -> list[tuple[int, int]]:
    """Links from the smallest node of every connected group to its others."""
    links, left = [], np.ones(len(nodes), bool)
    for first in np.argsort(nodes).tolist():
        if not left[first]:
            continue
        left[first], reached = False, np.array([first])
        while len(reached):
            near = alike[reached].any(axis=0) & left
            left &= ~near
            reached = np.flatnonzero(near)
            links += [(int(nodes[first]), int(n)) for n in nodes[reached]]
    return links


def near_duplicate_sets(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 2, percent: int = 80) -> DataFrame:
    """Every row's ``key``, ``n_shingles`` and ``component_id``, the smallest key that links lead to.

    Texts are linked when the sets of their distinct shingles (runs of ``shingle`` words, A-Z as a-z) have ``percent`` % of
    their union in common or more. A text of fewer words is one shingle. Null, empty and blank texts have none and are
    linked with nothing. Equal sets count once in the search. Repeated rows stay. A row with a null key is left alone: its
    ``component_id`` is null. Other columns are left out.
    """
    prints = stored(signatures(docs, key, text, shingle), "signatures")
    classes = stored(prints.where("n_shingles > 0 and key is not null").groupBy("same").agg(F.min("key").alias("node")), "classes")
    nodes = prints.select(F.col("key").alias("node"), "n_shingles", "bands").join(classes.select("node"), "node", "left_semi")
    held = nodes.select("node", F.explode("bands").alias("band"))
    # Each band's texts are candidates of its smallest one.
    shared = stored(held.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last").drop("last"), "bands")
    candidates = connected_components(held.join(shared, "band").where("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")))
    members = candidates.unionByName(candidates.select(F.col("component").alias("node"), "component").distinct())
    members = members.join(nodes.select("node", "n_shingles").dropDuplicates(["node"]), "node")
    sizes = members.groupBy("component").agg(F.greatest(F.ceil(F.count("*") / CELL), F.ceil(F.sum("n_shingles") / CELL_SHINGLES)).cast("int").alias("parts"))
    members = members.join(sizes, "component").select("component", "node", "parts", F.expr("cast(pmod(xxhash64(node), parts) as int)").alias("part"))
    members = stored(members, "members")

    texts = docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text"))

    def compare(table: pa.Table) -> pa.Table:
        nodes, once = np.unique(table.column("node").to_numpy(), return_index=True)
        texts = table.column("text")
        links = links_to_first(nodes, similar([shingle_set(texts[i].as_py(), shingle) for i in once.tolist()], percent))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    def compared(cells: DataFrame) -> DataFrame:
        """Links between the nodes of each cell."""
        return stored(cells.join(texts, "node").groupBy("cell").applyInArrow(compare, "a long, b long"), "links")

    # Every part is compared within itself and with its group's first part.
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    own = F.when(F.col("part") == 0, every).otherwise(F.array("part"))
    links = compared(members.select("node", "component", F.explode(own).alias("i")).select("node", F.xxhash64("component", "i").alias("cell")))
    large = members.where("parts > 1")
    if not large.isEmpty():
        # Who is not joined to the largest component of a large group by now is compared with all of its parts.
        found = connected_components(links)
        now = large.join(found.select("node", F.col("component").alias("now")), "node", "left").withColumn("now", F.coalesce("now", "node"))
        counts = now.groupBy("component", "now").agg(F.count("*").alias("n")).groupBy("component").agg(F.max_by("now", F.struct("n", "now")).alias("main"))
        rest = stored(now.join(counts, "component").where("now != main").select("component", "node", "parts", "part"), "rest")
        blocks = rest.groupBy("component").agg(F.ceil(F.count("*") / CELL).cast("int").alias("blocks"))
        block = F.expr("cast(pmod(xxhash64(node, 1), blocks) as int)")
        across = rest.join(blocks, "component").select("node", "component", F.explode(every).alias("i"), block.alias("j"))
        along = large.join(blocks, "component").select("node", "component", F.col("part").alias("i"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"))
        links = links.unionByName(compared(across.unionByName(along).distinct().select("node", F.xxhash64("component", "i", "j").alias("cell"))))
    groups = connected_components(links)
    labels = classes.join(groups, "node", "left").select("same", F.coalesce("component", "node").alias("found"))
    rows = prints.select("key", "n_shingles", "same").join(labels, "same", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("found")).otherwise(F.col("key"))
    return rows.select(F.col("key").alias(key), "n_shingles", F.when(F.col("key").isNotNull(), own).alias("component_id"))
