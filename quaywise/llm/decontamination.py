"""Finding benchmark passages in documents by winnowing.

Of every ``WINDOW - K + 1`` neighbouring runs of K words, the one with the smallest hash is a fingerprint. A passage of
WINDOW words therefore always has a fingerprint in common with its copies. Documents and benchmark items are joined on
fingerprints, and each hit is extended word by word to the whole passage, which settles it exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywise.llm.shingles import ALPHANUMERIC, shingle_hashes, words_of
from quaywise.sources.stored import stored

K = 5
#: Words in a row that count as taken from an item; a shorter item counts as a whole.
WINDOW = 13


def winnowed(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of every window of neighbours, each once."""
    width = WINDOW - K + 1
    if len(hashes) <= width:
        return hashes.min(keepdims=True) if len(hashes) else hashes
    return np.unique(np.lib.stride_tricks.sliding_window_view(hashes, width).min(axis=1))


def fingerprints_of(words: list[bytes], short: list[int]) -> np.ndarray:
    """A document's fingerprints, and all its runs of the lengths that short items have."""
    runs = [winnowed(shingle_hashes(words, K)) if len(words) >= WINDOW else np.zeros(0, np.uint64)]
    return np.unique(np.concatenate([*runs, *(shingle_hashes(words, n) for n in short)]))


def _prints(rows: DataFrame, key: str, text: str, short: list[int] | None) -> DataFrame:
    """``key`` and ``print``; with ``short`` of a document, else of an item. Rows without fingerprints have none here."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for t in batch.column(1):
                words = words_of(t.as_py(), ALPHANUMERIC)
                found.append(fingerprints_of(words, ([len(words)] if 0 < len(words) < WINDOW else []) if short is None else short).view(np.int64))
            prints = pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)]).astype(np.int32), np.concatenate(found) if found else [])
            yield pa.record_batch([batch.column(0), prints], ["key", "prints"])

    rows = rows.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, prints array<long>").select("key", F.explode("prints").alias("print"))


class _Items:
    """The items that may occur in a document, by their runs of words."""

    def __init__(self, items: list[dict]):
        self.places = defaultdict(list)
        for item in items:
            words = words_of(item["text"], ALPHANUMERIC)
            run = K if len(words) >= WINDOW else len(words)
            for at, h in enumerate(shingle_hashes(words, run).tolist()):
                self.places[run, h].append((item["id"], words, at))

    def search(self, words: list[bytes]) -> tuple[int, list]:
        """How many words lie in passages taken from items, and the ids of those items."""
        hit, ids, done = np.zeros(len(words), bool), set(), {}
        for run in {run for run, _ in self.places}:
            hashes = shingle_hashes(words, run)
            seeds = np.flatnonzero(np.isin(hashes, np.array([h for r, h in self.places if r == run], np.uint64)))
            for at, h in zip(seeds.tolist(), hashes[seeds].tolist(), strict=True):
                for number, item, place in self.places[run, h]:
                    line = (id(item), at - place)
                    if done.get(line, -1) >= at:
                        continue
                    start, end, shift = at, at, place - at
                    while start > 0 and start + shift > 0 and words[start - 1] == item[start - 1 + shift]:
                        start -= 1
                    while end < len(words) and end + shift < len(item) and words[end] == item[end + shift]:
                        end += 1
                    done[line] = end
                    if end - start >= min(WINDOW, len(item)):
                        hit[start:end] = True
                        ids.add(number)
        return int(hit.sum()), list(ids)


def benchmark_overlap(docs: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id", text: str = "text") -> DataFrame:
    """For each document: ``key``, ``n_words``, ``n_hit`` (words inside a passage of 13 words from an item) and ``items``.

    Words are runs of letters and digits, A-Z as a-z. An item of fewer than 13 words has to occur whole. ``items`` lists
    the ids of occurring items, each once, in no order. Null and empty texts have no words and match nothing; so do items
    without words. Repeated rows stay, and rows with a null or shared key are told apart by their texts.
    """
    items = items.select(F.col(item_key).alias("item"), F.col(text).alias("item_text")).where("item is not null").distinct()
    prints = stored(_prints(items.withColumn("pair", F.struct("item", "item_text")), "pair", "item_text", None), "item-prints")
    lengths = items.select(F.size(F.split(F.trim(F.regexp_replace("item_text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")), " ")).alias("n"))
    # At most twelve lengths.
    short = [r.n for r in lengths.where(f"n < {WINDOW}").distinct().collect()]
    candidates = _prints(docs, key, text, short).join(prints.withColumnRenamed("key", "pair"), "print").select("key", "pair").distinct()
    candidates = candidates.groupBy("key").agg(F.collect_list(F.struct(F.col("pair.item").alias("id"), F.col("pair.item_text").alias("text"))).alias("found"))
    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    rows = rows.join(candidates, F.col("doc").eqNullSafe(F.col("key")), "left").select("doc", "text", "found")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hits, ids = [], [], []
            for t, found in zip(batch.column(1), batch.column(2), strict=True):
                words, found = words_of(t.as_py(), ALPHANUMERIC), found.as_py()
                n_hit, which = _Items(found).search(words) if found else (0, [])
                counts.append(len(words))
                hits.append(n_hit)
                ids.append(which)
            kind = pa.list_(batch.schema.field(2).type.value_type.field(0).type)
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(hits, pa.int64()), pa.array(ids, kind)], ["doc", "n_words", "n_hit", "items"])

    kinds = {f.name: f.dataType.simpleString() for f in [*rows.schema, *items.schema]}
    out = rows.mapInArrow(run, f"doc {kinds['doc']}, n_words long, n_hit long, items array<{kinds['item']}>")
    return out.withColumnRenamed("doc", key)
