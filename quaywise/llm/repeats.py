"""Removing passages that repeat across documents, byte by byte.

Every string of ``LENGTH`` bytes is assigned to a bucket by the smallest hash among the K-grams in it, so equal strings
meet wherever they stand. Neighbouring strings with the same smallest hash travel together as one short segment. In a
bucket, the Burrows-Wheeler transform of all its segments is built column by column: each round puts one more symbol of
every segment, from its end, into the transform and updates the common prefixes of neighbours. Suffixes with a common
prefix of ``LENGTH`` bytes are equal strings, and the smallest document among them keeps its copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaywise.llm.tokens import word_encoder
from quaywise.sources.stored import stored
from quaywise.session import partition_count

LENGTH = 50
K = 20
#: K-grams in a string; also the most strings that travel in one segment.
WIDTH = LENGTH - K + 1
#: Symbols in one transform, about. Segments with the same smallest hash are never parted.
COLLECTION = 1_000_000

_GROUP, _FLUSH = 1 << 18, 1 << 23
_SEGMENT = np.dtype([("doc", "<i8"), ("start", "<u4"), ("tag", "<u4"), ("strings", "u1")])


def window_minima(octets: np.ndarray) -> np.ndarray:
    """For every string of LENGTH bytes, the smallest hash of its K-grams."""
    value = octets.astype(np.uint64)
    for step in (1, 2):
        value = value[:-step] | value[step:] << np.uint64(8 * step)
    # value holds 4 bytes each; five of them make a K-gram.
    n = len(octets) - K + 1
    hashes = np.zeros(n, np.uint64)
    for at in range(0, K, 4):
        hashes = (hashes ^ value[at : at + n]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    reach = 1
    while 2 * reach <= WIDTH:
        hashes, reach = np.minimum(hashes[:-reach], hashes[reach:]), 2 * reach
    rest = WIDTH - reach
    return np.minimum(hashes[: len(hashes) - rest], hashes[rest:])


def gather(octets: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of some ranges in a row."""
    ends = np.cumsum(sizes)
    return octets[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)]


def segments_of(docs: list[int], texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' segments in order of their buckets: buckets, records and bytes."""
    octets = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    if len(octets) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, _SEGMENT), octets[:0]
    least = window_minima(octets)
    begins = np.cumsum(sizes) - sizes
    doc = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
    inside = np.arange(len(least)) + LENGTH <= (begins + sizes)[doc]
    change = np.ones(len(least), bool)
    change[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1]) | (inside[1:] != inside[:-1])
    runs = np.flatnonzero(change)
    lengths = np.diff(runs, append=len(least))
    runs, lengths = runs[inside[runs]], lengths[inside[runs]]
    # Periodic texts have long runs; they are cut.
    parts = -(-lengths // WIDTH)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(runs, parts) + nth * WIDTH
    strings = np.minimum(np.repeat(lengths, parts) - nth * WIDTH, WIDTH)
    mixed = least[starts] * np.uint64(0xD6E8FEB86659FD93)
    bucket = ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    starts, strings = starts[order], strings[order]
    found = np.zeros(len(starts), _SEGMENT)
    found["doc"] = np.array(docs, np.int64)[doc[starts]]
    found["start"] = starts - begins[doc[starts]]
    found["tag"] = mixed[order] & np.uint64(0xFFFFFFFF)
    found["strings"] = strings
    return bucket[order], found, gather(octets, starts, strings + LENGTH - 1)


def equal_strings(octets: np.ndarray, sizes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The smallest document of each string of LENGTH bytes in the segments; one row per segment, one column per string.

    ``octets`` has the segments in a row. The transform is extended from the segments' ends to their starts.
    """
    m, ends = len(sizes), np.cumsum(sizes)
    # Symbol 0 stands for "no byte before"; the others are numbered by rank.
    used = np.unique(octets)
    symbols = np.zeros(256, np.uint8 if len(used) < 256 else np.uint16)
    symbols[used] = np.arange(1, len(used) + 1)

    def before(which: np.ndarray, done: int) -> np.ndarray:
        """The symbol before the last ``done`` ones of some segments."""
        left = sizes[which] > done
        return np.where(left, symbols[octets[np.where(left, ends[which] - done - 1, 0)]], 0).astype(symbols.dtype)

    active = np.arange(m)
    transform, common, place = before(active, 0), np.zeros(m, np.uint8), np.arange(m)
    owner: list[tuple[np.ndarray, np.ndarray]] = []
    for done in range(1, int(sizes.max()) + 1):
        going = sizes[active] >= done
        active, place = active[going], place[going]
        # A suffix with symbol c before it leads to the suffix that starts with c; these keep their order.
        order = np.argsort(transform, kind="stable")
        finished = int(np.count_nonzero(transform == 0))
        order = order[finished:]
        rank = np.empty(len(transform), np.int64)
        rank[order] = np.arange(len(order))
        new = rank[place]
        touched = np.unique(np.concatenate([new, np.minimum(new + 1, len(order) - 1)]))
        same = (touched > 0) & (transform[order[touched]] == transform[order[touched - 1]])
        touched = touched[same]
        # Common prefix with the neighbour above: one more than the smallest between the two before.
        low, high = order[touched - 1] + 1, order[touched] + 1
        by_place = np.argsort(low, kind="stable")
        spans = np.stack([low[by_place], np.minimum(high[by_place], len(common) - 1)], axis=1).ravel()
        # The last element is outside of a range that ends there; it is taken in by hand.
        least = np.minimum.reduceat(common, spans)[::2] if len(spans) else common[:0]
        least = np.where(high[by_place] == len(common), np.minimum(least, common[-1]), least)
        grown = np.zeros(m + len(order), np.uint8)
        letters = np.zeros(m + len(order), transform.dtype)
        fresh = np.zeros(m + len(order), bool)
        place = new + m
        fresh[place] = True
        letters[~fresh], grown[~fresh] = transform, common
        letters[place] = before(active, done)
        counts = np.bincount(transform)[1:]
        firsts = (np.cumsum(counts) - counts)[counts > 0] + m
        grown[place] = 0
        grown[touched[by_place] + m] = np.minimum(least + 1, LENGTH)
        grown[firsts] = 0
        transform, common = letters, grown
    # Follow every segment once more from its end, now in the whole transform.
    order = np.argsort(transform, kind="stable")[np.count_nonzero(transform == 0) :]
    rank = np.empty(len(transform), np.int64)
    rank[order] = np.arange(m, m + len(order))
    strings = np.flatnonzero(common < LENGTH)
    group = np.cumsum(common < LENGTH) - 1
    smallest = np.full(len(transform), np.iinfo(np.int64).max)
    active, place = np.arange(m), np.arange(m)
    for done in range(1, int(sizes.max()) + 1):
        going = sizes[active] >= done
        active, place = active[going], rank[place[going]]
        if done >= LENGTH:
            smallest[place] = docs[active]
            owner.append((active, place))
    smallest = np.minimum.reduceat(smallest, strings)
    out = np.full((m, WIDTH), np.iinfo(np.int64).max)
    for done, (which, place) in enumerate(owner, LENGTH):
        out[which, sizes[which] - done] = smallest[group[place]]
    return out


def repeated_ranges(found: np.ndarray, octets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents and byte ranges covered by strings that a smaller document has too, for a bucket's segments."""
    sizes = found["strings"].astype(np.int64) + LENGTH - 1
    begins = np.cumsum(sizes) - sizes
    order = np.argsort(found["tag"], kind="stable")
    tags, docs = found["tag"][order], found["doc"][order]
    heads = np.flatnonzero(np.diff(tags, prepend=tags[:1] ^ np.uint32(1)))
    several = np.minimum.reduceat(docs, heads) != np.maximum.reduceat(docs, heads) if len(heads) else np.zeros(0, bool)
    order = order[np.repeat(several, np.diff(heads, append=len(order)))]
    out = [(np.zeros(0, np.int64),) * 3]
    tags, at = found["tag"][order], 0
    while at < len(order):
        # As many whole groups as make a collection.
        total = np.cumsum(sizes[order[at:]])
        end = min(len(order), at + max(1, int(np.searchsorted(total, COLLECTION))))
        end = int(np.searchsorted(tags, tags[end - 1], side="right"))
        some = order[at:end]
        at = end
        # Copies of a segment count once, with their smallest document.
        padded = np.zeros((len(some), WIDTH + LENGTH), np.uint8)
        cells = np.arange(WIDTH + LENGTH - 1) < sizes[some][:, None]
        padded[:, :-1][cells] = gather(octets, begins[some], sizes[some])
        padded[:, -1] = found["strings"][some]
        _, first, copy = np.unique(padded.view(f"V{WIDTH + LENGTH}").ravel(), return_index=True, return_inverse=True)
        docs = np.full(len(first), np.iinfo(np.int64).max)
        np.minimum.at(docs, copy, found["doc"][some])
        # A group whose copies are all alike needs no matching.
        kinds = found["tag"][some[first]]
        _, kind, count = np.unique(kinds, return_inverse=True, return_counts=True)
        smallest = np.where(np.arange(WIDTH) < found["strings"][some[first]][:, None], docs[:, None], np.iinfo(np.int64).max)
        differ = np.flatnonzero(count[kind] > 1)
        if len(differ):
            chosen = some[first[differ]]
            smallest[differ] = equal_strings(gather(octets, begins[chosen], sizes[chosen]), sizes[chosen], docs[differ])
        hit = smallest[copy] < found["doc"][some][:, None]
        some, hit = some[hit.any(axis=1)], hit[hit.any(axis=1)]
        # Strings of a segment start less than LENGTH apart, so its hits cover one range.
        start = found["start"][some].astype(np.int64)
        out.append((found["doc"][some], start + hit.argmax(axis=1), start + WIDTH - 1 - hit[:, ::-1].argmax(axis=1) + LENGTH))
    return tuple(np.concatenate(c) for c in zip(*out, strict=True))


def _packed(rows: list[tuple[int, bytes]], buckets: int) -> Iterator[pa.RecordBatch]:
    """Segments of some texts, compressed into one row for each bucket."""
    parts: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    group: list[tuple[int, bytes]] = []
    size = 0
    for k, row in enumerate(rows, 1):
        group.append(row)
        size += len(row[1])
        if size >= _GROUP or k == len(rows):
            bucket, found, octets = segments_of([d for d, _ in group], [t for _, t in group], buckets)
            heads = np.flatnonzero(np.diff(bucket, prepend=-1))
            ends = np.append(heads[1:], len(bucket))
            bytes_to = np.concatenate([[0], np.cumsum(found["strings"].astype(np.int64) + LENGTH - 1)])
            for a, b in zip(heads.tolist(), ends.tolist(), strict=True):
                parts.setdefault(int(bucket[a]), []).append((found[a:b].copy(), octets[bytes_to[a] : bytes_to[b]].copy()))
            group, size = [], 0
    press = zstandard.ZstdCompressor(level=3)
    while parts:
        bucket, some = parts.popitem()
        found = np.concatenate([f for f, _ in some])
        # Column by column, and documents as steps, compresses best.
        columns = [np.diff(found["doc"], prepend=0), found["start"], found["tag"], found["strings"]]
        data = press.compress(b"".join([*(c.tobytes() for c in columns), *(o.tobytes() for _, o in some)]))
        yield pa.record_batch([pa.array([bucket], pa.int32()), pa.array([len(found)], pa.int32()), pa.array([data], pa.binary())], ["bucket", "n", "data"])


def _unpacked(n: int, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    plain, found, at = zstandard.ZstdDecompressor().decompress(data), np.zeros(n, _SEGMENT), 0
    for name in ("doc", "start", "tag", "strings"):
        column = np.frombuffer(plain, found.dtype[name], n, at)
        found[name] = np.cumsum(column) if name == "doc" else column
        at += column.nbytes
    return found, np.frombuffer(plain, np.uint8, offset=at)


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Byte ranges ``start`` to ``end`` of each ``key`` that are covered by strings of a document with a smaller key.

    Ranges of a document may touch and overlap. Rows with a null key or text have none and cover none.
    """
    buckets = 4 * partition_count(docs.sparkSession)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker that has encoded texts before still remembers their words.
        word_encoder.cache_clear()
        rows, size = [], 0
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows.append((doc, value.as_py().encode()))
                size += len(rows[-1][1])
                if size >= _FLUSH:
                    yield from _packed(rows, buckets)
                    rows, size = [], 0
        yield from _packed(rows, buckets)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(c[i].as_py() for c in b.columns) for b in batches for i in range(b.num_rows))
        for _, some in groupby(rows, lambda r: r[0]):
            parts = [_unpacked(n, data) for _, n, data in some]
            found = repeated_ranges(np.concatenate([f for f, _ in parts]), np.concatenate([o for _, o in parts]))
            yield pa.record_batch([pa.array(c, pa.int64()) for c in found], ["key", "start", "end"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key is not null and octet_length(text) >= 50")
    segments = rows.mapInArrow(split, "bucket int, n int, data binary").repartition("bucket").sortWithinPartitions("bucket")
    return segments.mapInArrow(match, "key long, start long, end long").withColumnRenamed("key", key)


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """The ranges' union as separate ranges in order."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    heads = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return list(zip(starts[heads].tolist(), np.append(reach[heads[1:] - 1], reach[-1]).tolist(), strict=True))


def without_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", removed: str = "removed", kept: str = "kept", characters: bool = False
) -> DataFrame:
    """Add ``removed`` (the byte ranges that repeat, in order) and ``kept`` (the remaining bytes) to every row.

    Texts are taken as UTF-8 bytes; null counts as empty. Strings are judged on the input, whatever else is removed.
    With ``characters``, ``kept`` is a string: characters that a range leaves incomplete are gone too, and null stays null.
    Keys should be unique. Repeated rows stay and lose the same ranges. Rows with a null key are kept whole. Columns
    already named so are replaced; ``kept`` may be the text's own name.
    """
    names = [c for c in docs.columns if c not in (removed, kept)]
    ranges = stored(repeated_passages(docs, key, text), "repeats")
    ranges = ranges.groupBy(F.col(key).alias("__key")).agg(F.collect_list(F.struct("start", "end")).alias("__ranges"))
    read = [F.col(f"`{c}`") for c in names]
    rows = docs.select(*read, F.col(f"`{text}`").alias("__text")) if kept == text else docs.select(*read)
    source = "__text" if kept == text else text
    rows = rows.join(ranges, F.col(f"`{key}`") == F.col("__key"), "left").drop("__key")
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def rest_of(data: bytes, gone: list[tuple[int, int]]) -> bytes | str:
        edges = [0, *(e for r in gone for e in r), len(data)]
        parts = (data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
        return "".join(p.decode(errors="ignore") for p in parts) if characters else b"".join(parts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Slices bound the memory that the remaining texts take.
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                spans, rest = [], []
                for value, some in zip(part.column(source), part.column("__ranges"), strict=True):
                    gone = merged(some.values.field("start").to_numpy(), some.values.field("end").to_numpy()) if some.is_valid else []
                    value = value.as_py()
                    rest.append(None if characters and value is None else rest_of((value or "").encode(), gone))
                    spans.append([{"start": a, "end": b} for a, b in gone])
                columns = [*(part.column(c) for c in names), pa.array(spans, kind), pa.array(rest, pa.string() if characters else pa.binary())]
                yield pa.record_batch(columns, [*names, removed, kept])

    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    added = [T.StructField(removed, T.ArrayType(span)), T.StructField(kept, T.StringType() if characters else T.BinaryType())]
    return rows.mapInArrow(cut, T.StructType([*(docs.schema[c] for c in names), *added]))
