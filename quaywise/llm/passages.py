"""Finding passages that documents have in common, up to small edits.

Every run of K words is a seed. Where documents share a seed, the words around it are compared, as one byte each, with those
of all other holders; so a passage is found in every document that has it. The documents linked in this way are compared in
full: their common seeds are chained where they follow each other in both, with a cost for gaps,
chains are aligned word by word, and stretches that are long and alike enough are passages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywise.llm.shingles import ALPHANUMERIC, shingle_hashes, words_of
from quaywise.sources.stored import stored

#: If 8 words of 40 are replaced, at least one run of so many words is left.
K = 4
#: Words without a seed that a chain crosses at most.
GAP = 40
GAP_COST = 0.1
#: Holders of a seed that one task compares, about; more are dealt out in pairs of blocks.
BLOCK = 2000
#: Rows compared at a time.
_ROWS = 1 << 15
#: Pairs of rows compared at a time.
_PAIRS = 1 << 14


def common_seeds(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Places of equal seeds in two texts, the nth time in one with the nth in the other."""

    def numbered(hashes: np.ndarray) -> np.ndarray:
        order = np.argsort(hashes, kind="stable")
        heads = np.append(True, hashes[order][1:] != hashes[order][:-1])[: len(order)]
        nth = np.arange(len(order)) - np.maximum.accumulate(np.where(heads, np.arange(len(order)), 0))
        out = hashes.copy()
        out[order] += nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return out

    _, here, there = np.intersect1d(numbered(a), numbered(b), return_indices=True)
    return list(zip(here.tolist(), there.tolist(), strict=True))


def chains(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Chain (place here, place there) pairs that ascend in both; each pair is in one chain at most, best chains first.

    A chain scores K for each match, less GAP_COST for each word between matches on either side. Only matches within GAP
    words on both sides can follow each other, so a far one never stands in for a near one.
    """
    matches = sorted(set(matches))
    index = {m: i for i, m in enumerate(matches)}
    heres, theres = Counter(m[0] for m in matches), Counter(m[1] for m in matches)
    scores, before = [float(K)] * len(matches), [-1] * len(matches)
    first = 0
    for i, (here, there) in enumerate(matches):
        while here - matches[first][0] > GAP:
            first += 1
        near, direct = range(first, i), index.get((here - 1, there - 1))
        if direct is not None and heres[here - 1] == theres[there - 1] == 1:
            # Whatever else could come before this match could come before its direct neighbour too.
            near = (direct,)
        best = 0.0
        for j in near:
            x, y = matches[j]
            if x < here and 0 < there - y <= GAP and (gain := scores[j] - GAP_COST * (here - x + there - y)) > best:
                best, before[i] = gain, j
        scores[i] += best
    found, used = [], set()
    for i in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(matches[i])
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def equal_words(a: list[bytes], b: list[bytes], chain: list[tuple[int, int]]) -> np.ndarray:
    """Places (one row for each side) of equal words in order along a chain, and up to GAP words before and after it."""
    found: list[tuple[int, int]] = []

    def between(x: int, p: int, y: int, q: int, last: bool = False) -> None:
        if x >= p or y >= q:
            return
        n = min(p - x, q - y)
        # Replaced words leave the others in line, with the seed after the gap or, behind the last one, before it.
        i, j = (x, y) if last else (p - n, q - n)
        line = [(i + k, j + k) for k in range(n) if a[i + k] == b[j + k]]
        blocks = SequenceMatcher(None, a[x:p], b[y:q], autojunk=False).get_matching_blocks() if len(line) < n else []
        other = [(x + m.a + k, y + m.b + k) for m in blocks for k in range(m.size)]
        found.extend(max(line, other, key=len))

    x, y = max(0, chain[0][0] - GAP), max(0, chain[0][1] - GAP)
    for p, q in chain:
        between(x, p, y, q)
        skip = max(0, x - p, y - q)
        found += [(p + k, q + k) for k in range(skip, K)]
        x, y = max(x, p + K), max(y, q + K)
    between(x, min(len(a), x + GAP), y, min(len(b), y + GAP), last=True)
    return np.array(found).T


def alike(places: np.ndarray, words: int, least: float) -> Iterator[tuple[int, int, int, int, float]]:
    """Passages (start and end in both, similarity) among equal words in order, the longest first.

    Similarity is the share of equal words in the longer side. Ends that are mostly different are left out if enough remains.
    """
    parts = [places]
    while parts:
        part = parts.pop()
        n = part.shape[1]
        # From the kth to the lth equal word, both sides are alike enough if both of these grow by least - 1 or more.
        rise = np.arange(n) - least * part
        best = (0, 0)
        for k in range(n):
            if n - k <= best[1] - best[0] or n - k < least * words:
                break
            ends = np.flatnonzero((rise[:, k:] - rise[:, k : k + 1] >= least - 1 - 1e-9).all(axis=0))
            best = max(best, (k, k + int(ends[-1]) + 1), key=lambda r: r[1] - r[0])
        k, end = best
        if end - k < least * words or (part[:, end - 1] - part[:, k]).min() + 1 < words:
            continue
        # An equal word counts 1, a different one -1; the part with the largest sum has no different ends.
        some = part[:, k:end]
        sums = 2 * np.arange(end - k) - some.max(axis=0) + some.max(axis=0)[0]
        low = np.minimum.accumulate(sums)
        last = int((sums - low).argmax())
        first = int(sums[: last + 1].argmin())
        inner = some[:, first : last + 1]
        size = inner[:, -1] - inner[:, 0] + 1
        if size.min() >= words and inner.shape[1] >= least * size.max():
            k, end = k + first, k + last + 1
        (p, q), (x, y) = part[:, k].tolist(), (part[:, end - 1] + 1).tolist()
        yield p, x, q, y, (end - k) / max(x - p, y - q)
        parts += [part[:, :k], part[:, end:]]


def passages_of(a: list[bytes], b: list[bytes], anchors: list[tuple[int, int]], words: int, least: float) -> list[tuple[int, int, int, int, float]]:
    """Passages of two texts along their common seeds, and along the anchors' lines where ``a`` has none yet."""
    found: list[tuple[int, int, int, int, float]] = []
    seeds, others, covered = shingle_hashes(a, K), shingle_hashes(b, K), np.zeros(len(a), bool)

    def follow(matches: list[tuple[int, int]]) -> None:
        for chain in chains(matches):
            (p, q), (x, y) = chain[0], chain[-1]
            if any(s <= p and x + K <= e and t <= q and y + K <= f for s, e, t, f, _ in found):
                continue
            for s, e, t, f, part in alike(equal_words(a, b, chain), words, least):
                if not any(i <= s and e <= j and k <= t and f <= m for i, j, k, m, _ in found):
                    found.append((s, e, t, f, part))
                    covered[s:e] = True

    follow(common_seeds(seeds, others))
    for shift in sorted({q - p for p, q in anchors}):
        start, end = max(0, -shift), min(len(seeds), len(others) - shift)
        places = start + np.flatnonzero((seeds[start:end] == others[start + shift : end + shift]) & ~covered[start:end])
        if len(places):
            follow([(p, p + shift) for p in places.tolist()])
    return found


def common_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The length of the longest common subsequence of each row of ``a`` and the same row of ``b``, without zeros.

    All places of a row of ``a`` are bits of a few numbers: those where the length does not grow.
    """
    a = np.pad(a, ((0, 0), (0, -a.shape[1] % 64)))
    known, left = a > 0, np.full((a.shape[1] // 64, len(a)), ~np.uint64(0))
    for k in range(b.shape[1]):
        hits = np.packbits((a == b[:, k : k + 1]) & known, axis=1, bitorder="little").view("<u8").T
        carry = np.zeros(len(a), np.uint64)
        for part, hit in zip(left, hits, strict=True):
            added = (part & hit) + carry
            total = part + added
            # ``added`` itself runs over if all bits hit and one is carried.
            carry = ((total < part) | (added < carry)).astype(np.uint64)
            part[:] = total | part & ~hit
    return np.bitwise_count(~left).sum(axis=0, dtype=np.int64)


def unlike(near: np.ndarray, side: int, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Three stretches of words on each side of a seed, as sets of 64 bits: a row's own words, and those it offers to others.

    A passage around the seed has three whole stretches next to each other on the seed's two sides. A word of one row that is in
    no offered set is different in the two, so a few bit operations rule out most pairs.
    """
    size, end = side // 4, near.shape[1] - 2 * shift
    bits = np.where(near > 0, np.uint64(1) << (near % np.uint8(64)).astype(np.uint64), np.uint64(0))
    starts = [side - size * k for k in (1, 2, 3)] + [end - side + size * k for k in (0, 1, 2)]
    own = [np.bitwise_or.reduce(bits[:, shift + s : shift + s + size], axis=1) for s in starts]
    offered = [np.bitwise_or.reduce(bits[:, s : s + size + 2 * shift], axis=1) for s in starts]
    return np.array(own), ~np.array(offered)


def links(groups: np.ndarray, docs: np.ndarray, before: np.ndarray, near: np.ndarray, words: int, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a seed's holders, each with all rows of earlier documents whose words around the seed may be alike.

    Rows are in order of group. ``before`` is the seed one word earlier: where two rows have that in common too,
    they meet there, and a passage that begins here can begin there as well. Words are compared as bytes, so some pairs
    are not alike in full, but none that is gets lost.
    """
    shift, need = (near.shape[1] - 2 * words + K) // 2, ceil(least * words - 1e-9)
    # Rows with the same seed before them stand together, and each row meets only those that stand before all of these.
    order = np.lexsort((before, groups))
    groups, before = groups[order], before[order]
    heads = np.append(True, groups[1:] != groups[:-1])
    head = np.maximum.accumulate(np.where(heads, np.arange(len(groups)), 0))
    kinds = heads | np.append(True, before[1:] != before[:-1]) | (before == 0)
    others = np.maximum.accumulate(np.where(kinds, np.arange(len(groups)), 0)) - head
    ends = np.cumsum(others)
    if not ends[-1]:
        return
    met = np.isin(groups, groups[others > 0])
    own, lacking = (np.zeros((6, len(groups)), np.uint64) for _ in range(2))
    own[:, met], lacking[:, met] = unlike(near[order[met]], words - K, shift)

    def enough(hits: np.ndarray) -> np.ndarray:
        """Whether some ``words`` places in a row have as many hits as needed."""
        found = np.count_nonzero(hits, axis=1) >= need
        sums = np.cumsum(np.pad(hits[found], ((0, 0), (1, 0))), axis=1, dtype=np.int16)
        found[found] = (sums[:, words:] - sums[:, :-words]).max(axis=1) >= need
        return found

    for at in range(0, int(ends[-1]), _PAIRS):
        nth = np.arange(at, min(at + _PAIRS, int(ends[-1])))
        i = np.searchsorted(ends, nth, side="right")
        j = head[i] + nth - np.where(i > 0, ends[i - 1], 0)
        later = docs[order[i]] > docs[order[j]]
        i, j = np.where(later, i, j), np.where(later, j, i)
        lost = np.bitwise_count(own[:, i] & lacking[:, j])
        left, right = np.cumsum(lost[:3], axis=0, dtype=np.uint8), np.cumsum(lost[3:], axis=0, dtype=np.uint8)
        fewest = np.minimum(np.minimum(left[2], right[2]), np.minimum(left[1] + right[0], left[0] + right[1]))
        i, j = order[i], order[j]
        some = (fewest <= words - need) & (docs[i] != docs[j])
        i, j = i[some], j[some]
        a, b = near[i, shift : near.shape[1] - shift], near[j]
        alike_ = enough((a == b[:, shift : b.shape[1] - shift]) & (a > 0))
        # Added or missing words put the rest out of line.
        rest = np.flatnonzero(~alike_)
        a, b = a[rest], b[rest]
        hits = np.zeros(a.shape, bool)
        for k in range(2 * shift + 1):
            hits |= a == b[:, k : k + a.shape[1]]
        maybe = np.flatnonzero(enough(hits & (a > 0)))
        if len(maybe):
            alike_[rest[maybe]] = common_lengths(a[maybe], b[maybe]) >= need
        if alike_.any():
            yield i[alike_], j[alike_]


def common_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 40, similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``words`` words that a document shares with one of a smaller key.

    Columns: ``key``, ``start`` and ``end`` (words), ``other`` (the other document), ``other_start``, ``other_end`` and
    ``similarity``. Each passage is given with every earlier document that has it. Equal texts count once, as their first
    document; the others are linked to it only, as a whole. Words are runs of letters and digits, A-Z as a-z. Documents without such passages,
    with a null key, or with a null or short text have no row. Keys should be unique; repeated rows don't match each other.
    """
    reach, shift = words - K, words - ceil(similarity * words - 1e-9)
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).where("doc is not null and text is not null").dropDuplicates(["doc"])
    # Equal texts count once, as their first document; the others are linked to it as a whole.
    firsts = texts.groupBy(F.sha2("text", 256).alias("sum")).agg(F.min("doc").alias("first"))
    marked = stored(texts.withColumn("sum", F.sha2("text", 256)).join(firsts, "sum").select("doc", "text", "first"), "texts")
    distinct = marked.where("doc = first").select("doc", "text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                found = [np.unique(shingle_hashes(words_of(t.as_py(), ALPHANUMERIC), K)) for t in part.column(1)]
                keys = np.repeat(part.column(0).to_numpy(), [len(f) for f in found])
                yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(np.concatenate(found).view(np.int64))], ["doc", "seed"])

    seeds = distinct.mapInArrow(find, "doc long, seed long")
    shared = stored(seeds.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1"), "seeds")
    blocks = F.expr(f"cast(ceil(n / {BLOCK}) as int)").alias("blocks")
    held = stored(seeds.join(shared, "seed").groupBy("doc").agg(F.collect_list(F.struct("seed", blocks)).alias("seeds")), "held")

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side = reach + shift
        for batch in batches:
            for doc, value, some in zip(*(batch.column(c) for c in ("doc", "text", "seeds")), strict=True):
                own = words_of(value.as_py(), ALPHANUMERIC)
                hashes = shingle_hashes(own, K)
                known, blocks = (some.values.field(c).to_numpy() for c in ("seed", "blocks"))
                order = np.argsort(known)
                known, blocks = known[order], blocks[order]
                at = np.minimum(np.searchsorted(known, hashes.view(np.int64)), len(known) - 1)
                places = np.flatnonzero(known[at] == hashes.view(np.int64))
                codes = np.zeros(len(own) + 2 * side, np.uint8)
                codes[side : side + len(own)] = shingle_hashes(own, 1) % np.uint64(255) + np.uint64(1)
                near = np.lib.stride_tricks.sliding_window_view(codes, 2 * side + K)[places]
                # Repetitive texts have the same seed among the same words again and again.
                rows = np.concatenate([hashes[places, None].view(np.uint8), near], axis=1)
                _, once = np.unique(np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").ravel(), return_index=True)
                places, near = places[once], near[once]
                before = np.where(places > 0, hashes[places - 1], np.uint64(0)).view(np.int64)
                columns = [np.full(len(places), doc.as_py()), places, hashes[places].view(np.int64), blocks[at[places]], before]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
                data = pa.array([r.tobytes() for r in near], pa.binary())
                yield pa.record_batch([*(pa.array(c, k) for c, k in zip(columns, kinds, strict=True)), data], ["doc", "place", "seed", "blocks", "before", "near"])

    around = distinct.join(held, "doc").mapInArrow(surround, "doc long, place int, seed long, blocks int, before long, near binary")
    # Each two blocks of a frequent seed's holders meet in one group.
    own = F.expr("cast(pmod(xxhash64(doc), blocks) as int)")
    pair = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.least(b, own) * F.col("blocks") + F.greatest(b, own))
    dealt = around.withColumn("pair", F.explode(pair)).select(F.xxhash64("seed", "pair").alias("group"), "doc", "place", "before", "near")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(table: pa.Table) -> Iterator[pa.RecordBatch]:
            group, doc, place, before = (table.column(c).to_numpy() for c in ("group", "doc", "place", "before"))
            near = np.frombuffer(b"".join(table.column("near").to_pylist()), np.uint8).reshape(len(doc), -1)
            for i, j in links(group, doc, before, near, words, similarity):
                yield pa.record_batch([pa.array(c) for c in (doc[i], doc[j], place[i], place[j])], ["doc", "other", "place", "there"])

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= _ROWS:
                table = pa.Table.from_batches(waiting)
                group = table.column("group").to_numpy()
                # The last group may go on in the next batch.
                end = int(np.searchsorted(group, group[-1]))
                if end:
                    yield from linked(table.slice(0, end))
                    waiting = table.slice(end).to_batches()
        if waiting and sum(b.num_rows for b in waiting):
            yield from linked(pa.Table.from_batches(waiting))

    pairs = dealt.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "doc long, other long, place int, there int")
    # One anchor for each line that two documents have in common.
    pairs = pairs.groupBy("doc", "other", F.expr("there - place").alias("line")).agg(F.min("place").alias("place"))
    pairs = stored(pairs.groupBy("doc", "other").agg(F.collect_list(F.struct("place", F.expr("place + line").alias("there"))).alias("anchors")), "links")

    names = [key, "start", "end", "other", "other_start", "other_end", "similarity"]
    schema = f"`{key}` long, start long, end long, other long, other_start long, other_end long, similarity double"

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[]] * len(names)
        return pa.record_batch([pa.array(c, pa.float64() if n == "similarity" else pa.int64()) for n, c in zip(names, columns, strict=True)], names)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, other, anchors, a, b in zip(*(batch.column(c) for c in ("doc", "other", "anchors", "text", "other_text")), strict=True):
                lines = [(m["place"], m["there"]) for m in anchors.as_py()]
                found = passages_of(words_of(a.as_py(), ALPHANUMERIC), words_of(b.as_py(), ALPHANUMERIC), lines, words, similarity)
                rows += [(doc.as_py(), s, e, other.as_py(), t, f, x) for s, e, t, f, x in found]
            yield batch_of(rows)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(words_of(t.as_py(), ALPHANUMERIC)) for t in batch.column("text")]
            both = zip(batch.column("doc").to_pylist(), batch.column("first").to_pylist(), sizes, strict=True)
            yield batch_of([(doc, 0, n, first, 0, n, 1.0) for doc, first, n in both if n >= words])

    others = distinct.select(F.col("doc").alias("other"), F.col("text").alias("other_text"))
    return pairs.join(distinct, "doc").join(others, "other").mapInArrow(align, schema).unionByName(marked.where("doc > first").mapInArrow(whole, schema))
