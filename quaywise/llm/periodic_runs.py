"""Stretches of a text that repeat with a period, such as a phrase said over and over.

A run of period q agrees with itself q words on. For every q, such pairs of words are tested on a grid so sparse that the
grids of all periods together have about n log n points, and still every long enough run holds a point. From each pair that
agrees, the run is measured by two queries: how far do both places agree forwards, and how far backwards?

These queries are answered from a sample of suffixes, those that start at the places of a difference cover. Any two places
reach sampled ones after the same few words, which are compared one by one. The sampled suffixes are sorted, and the
smallest common prefix between two of them in that order, looked up in a sparse table, tells how far they agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Each difference modulo PERIOD is one between two members of COVER.
PERIOD, COVER = 13, (0, 1, 3, 9)
#: Words of short texts that are searched together, and points of the grid tested at a time.
_WORDS, _POINTS = 250_000, 1_000_000

_SAMPLED = np.isin(np.arange(PERIOD), COVER)
#: Steps from places i and j (modulo PERIOD) until both are sampled.
_STEPS = np.array([[next(s for s in range(PERIOD) if _SAMPLED[(i + s) % PERIOD] and _SAMPLED[(j + s) % PERIOD]) for j in range(PERIOD)] for i in range(PERIOD)])


class CommonExtensions:
    """How far a sequence agrees with itself from two places on.

    ``owner`` tells the text that each symbol belongs to. A text ends with a symbol that occurs nowhere else, so no two
    places of it agree beyond its end. Only places of the same text are compared.
    """

    def __init__(self, symbols: np.ndarray, owner: np.ndarray):
        self.symbols = np.concatenate([symbols, np.full(2 * PERIOD, -1)])
        places = np.flatnonzero(_SAMPLED[np.arange(len(symbols)) % PERIOD])
        m = len(places)
        # Blocks of PERIOD words get numbers; suffixes are compared block by block, in the order of these.
        blocks = owner[places].astype(np.uint64)
        for k in range(PERIOD):
            blocks = (blocks + self.symbols[places + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            blocks ^= blocks >> np.uint64(31)
        rank = np.unique(blocks, return_inverse=True)[1]
        # Sampled places that are PERIOD apart are len(COVER) apart in the sample.
        ranks, reach = [rank], 1
        while m and rank.max() < m - 1:
            after = np.zeros(m, np.int64)
            after[: max(0, m - reach * len(COVER))] = rank[reach * len(COVER) :] + 1
            rank, reach = np.unique(rank * np.int64(m + 1) + after, return_inverse=True)[1], 2 * reach
            ranks.append(rank)
        self.rank = rank
        self.index = np.zeros(len(self.symbols), np.int64)
        self.index[places] = np.arange(m)
        order = np.empty(m, np.int64)
        order[rank] = np.arange(m)
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int32)
        for k in range(len(ranks) - 2, -1, -1):
            inside = np.flatnonzero(np.maximum(a, b) < m)
            same = inside[ranks[k][a[inside]] == ranks[k][b[inside]]]
            common[same] += 1 << k
            a[same] += len(COVER) << k
            b[same] += len(COVER) << k
        self.least = [common]
        while 2 << (len(self.least) - 1) <= len(common):
            last, half = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray | int) -> np.ndarray:
        """How many of the next ``most`` words agree."""
        found, going = np.zeros(len(i), np.int64), np.arange(len(i))
        most = np.broadcast_to(most, i.shape)
        for k in range(PERIOD):
            going = going[most[going] > k]
            going = going[self.symbols[i[going] + k] == self.symbols[j[going] + k]]
            found[going] = k + 1
        return found

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The number of equal symbols from places ``i`` and ``j`` of the same text on, which must differ."""
        steps = _STEPS[i % PERIOD, j % PERIOD]
        found = self._compare(i, j, steps)
        on = np.flatnonzero(found == steps)
        i, j = i[on] + steps[on], j[on] + steps[on]
        a, b = self.rank[self.index[i]], self.rank[self.index[j]]
        a, b = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(b - a)[1] - 1
        blocks = np.zeros(len(on), np.int64)
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            blocks[at] = np.minimum(self.least[k][a[at]], self.least[k][b[at] - (1 << k)])
        agreed = PERIOD * blocks
        found[on] += agreed + self._compare(i + agreed, j + agreed, PERIOD)
        return found


def grid(sizes: np.ndarray, least: int, times: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, place and period of the points to test, for texts of some sizes, about _POINTS at a time.

    A run of period q and ``max(least, times * q)`` words agrees with itself in at least ``step`` places in a row.
    """
    longest = np.where(sizes >= least, sizes // times, 0)
    text = np.repeat(np.arange(len(sizes)), longest)
    period = np.arange(len(text)) - np.repeat(np.cumsum(longest) - longest, longest) + 1
    step = np.maximum(least - period, (times - 1) * period)
    points = -(-(sizes[text] - period) // step)
    ends = np.cumsum(points)
    at = 0
    while at < len(text):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + _POINTS)))
        some = points[at:to]
        nth = np.arange(some.sum()) - np.repeat(np.cumsum(some) - some, some)
        yield np.repeat(text[at:to], some), nth * np.repeat(step[at:to], some), np.repeat(period[at:to], some)
        at = to


def runs_of(texts: list[list[bytes]], least: int, times: int) -> np.ndarray:
    """Text, start, length and smallest period of all runs, a column each, in order of text, start and period."""
    sizes = np.array([len(t) for t in texts], np.int64)
    coded = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
    # Symbols of their own stand before, between and after the texts.
    begins = np.cumsum(sizes + 1) - sizes
    symbols = np.arange(sizes.sum() + len(texts) + 1) + len(coded)
    owner = np.repeat(np.arange(len(texts) + 1), np.append(sizes, 0) + 1)
    inside = np.ones(len(symbols), bool)
    inside[np.append(0, begins + sizes)] = False
    symbols[inside] = coded.indices.to_numpy()
    # A text's last symbol is the one after it.
    forwards = CommonExtensions(symbols, np.append(0, owner[:-1]))
    backwards = CommonExtensions(symbols[::-1], owner[::-1])
    found = [np.zeros((4, 0), np.int64)]
    for text, place, period in grid(sizes, least, times):
        i = begins[text] + place
        hit = np.flatnonzero(symbols[i] == symbols[i + period])
        text, place, period, i = text[hit], place[hit], period[hit], i[hit]
        after, before = forwards(i, i + period), backwards(len(symbols) - i, len(symbols) - i - period)
        length = before + after + period
        long = length >= np.maximum(least, times * period)
        found.append(np.unique(np.stack([text, place - before, length, period])[:, long], axis=1))
    found = np.unique(np.concatenate(found, axis=1), axis=1)
    # A run also has the multiples of its period; columns are in order, so the smallest comes first.
    new = np.append(True, (found[:3, 1:] != found[:3, :-1]).any(axis=0))[: found.shape[1]]
    found = found[:, new]
    return found[:, np.lexsort((found[3], found[1], found[0]))]


def with_periodic_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed", least: int = 24, times: int = 3) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row.

    A run is a stretch of at least ``least`` words and ``times`` (2 or more) periods, in which words one period apart are
    identical, and that can't be extended to either side. ``runs`` has the ``start`` (word number from 0), ``length`` and
    smallest ``period`` of each, in order of start and period. ``collapsed`` has the text's words, joined by spaces, without
    those that a run contains after its first period.

    Words are separated by white space (ASCII) and compared exactly. A null text counts as empty: no runs, and an empty
    ``collapsed``. Repeated rows stay. Columns already named so are replaced. A text is searched whole, in memory that
    grows with its length.
    """
    kept = [c for c in docs.columns if c not in (runs, collapsed)]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(part: pa.RecordBatch, texts: list[list[bytes]]) -> pa.RecordBatch:
        long = [k for k, words in enumerate(texts) if len(words) >= least]
        found = runs_of([texts[k] for k in long], least, times) if long else np.zeros((4, 0), np.int64)
        own: list[list[dict]] = [[] for _ in texts]
        gone: dict[int, np.ndarray] = {}
        for k, start, length, period in found.T.tolist():
            own[long[k]].append({"start": start, "length": length, "period": period})
            gone.setdefault(long[k], np.zeros(len(texts[long[k]]), bool))[start + period : start + length] = True
        rest = [b" ".join(words if k not in gone else [words[i] for i in np.flatnonzero(~gone[k]).tolist()]) for k, words in enumerate(texts)]
        return pa.record_batch([*(part.column(c) for c in kept), pa.array(own, kind), pa.array(rest, pa.binary()).cast(pa.string())], [*kept, runs, collapsed])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, start, size = [], 0, 0
            for k, value in enumerate(batch.column(text), 1):
                texts.append((value.as_py() or "").encode().split())
                size += len(texts[-1])
                if size >= _WORDS or k == batch.num_rows:
                    yield search(batch.slice(start, k - start), texts)
                    texts, start, size = [], k, 0

    span = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])
    added = [T.StructField(runs, T.ArrayType(span)), T.StructField(collapsed, T.StringType())]
    return docs.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(run, T.StructType([*(docs.schema[c] for c in kept), *added]))
