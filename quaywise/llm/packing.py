"""Packing examples into training sequences under several limits at once.

Each example asks for tokens, one segment, and loss-bearing tokens; each sequence has a limit on all three.
Sequences are filled one after another. The next example is the one whose demand, as shares of the limits,
has the largest dot product with what the sequence has left (the dot-product heuristic of vector bin packing).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Examples that wait to be packed at a time. Enough of them to find one for nearly every gap.
WAITING = 4096


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


class _Packer:
    """Fills sequences from waiting pieces (key row, start, ids, share of loss-bearing tokens)."""

    def __init__(self, limits: Limits, first_id: int, cut_above: int):
        self.limits, self.next_id, self.cut_above = limits, first_id, cut_above
        self.pieces: list[tuple] = []

    def fill(self, last: bool) -> Iterator[tuple]:
        """Full sequences, for as long as there is choice; with ``last``, until nothing waits."""
        limit = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        need = np.array([[len(p[2]) // 4, 1, p[3]] for p in self.pieces], float).reshape(-1, 3)
        share, waits = need / limit, np.ones(len(need), bool)
        left_over = 0 if last else WAITING // 2
        n = len(need)
        while n > left_over:
            left, offset, segment = limit.copy(), 0, 0
            while n:
                fits = waits & (need[:, 0] <= left[0]) & (need[:, 2] <= left[2]) if left[1] >= 1 else np.zeros(1, bool)
                if fits.any():
                    some = np.flatnonzero(fits)
                    i = int(some[(share[some] @ (left / limit)).argmax()])
                    waits[i] = False
                    n -= 1
                    piece = self.pieces[i]
                elif left[0] > self.cut_above and left[1] >= 1 and left[2] >= left[0]:
                    # Nothing fits whole: the largest waiting piece gives its first tokens and waits with the rest.
                    i = int(np.where(waits, need[:, 0], -1).argmax())
                    row, start, ids, loss = self.pieces[i]
                    cut = int(min(left[0], need[i, 0] - 1))
                    if cut < 1:
                        break
                    part = min(loss, cut)
                    piece = (row, start, ids[: 4 * cut], part)
                    self.pieces[i] = (row, start + cut, ids[4 * cut :], loss - part)
                    need[i] = [need[i, 0] - cut, 1, loss - part]
                    share[i] = need[i] / limit
                else:
                    break
                size = len(piece[2]) // 4
                yield (*piece, self.next_id, offset, segment)
                left -= [size, 1, piece[3]]
                offset, segment = offset + size, segment + 1
            if not segment:
                raise ValueError("an example asks for more than an empty sequence holds")
            self.next_id += 1
        self.pieces = [p for p, w in zip(self.pieces, waits, strict=True) if w]

    def add(self, row: tuple, ids: bytes, loss: int) -> Iterator[tuple]:
        """Cut an example at whole sequences; its tail waits."""
        step = min(self.limits.tokens, self.limits.loss_tokens)
        size, start = len(ids) // 4, 0
        while size - start >= step:
            part = min(loss, step)
            yield (row, start, ids[4 * start : 4 * (start + step)], part, self.next_id, 0, 0)
            self.next_id += 1
            start, loss = start + step, loss - part
        if start < size:
            self.pieces.append((row, start, ids[4 * start :], loss))


def pack(examples: DataFrame, ids: str = "ids", loss_tokens: str | None = None, limits: Limits | None = None, cut_above: int = 16) -> DataFrame:
    """Pack every example into sequences; one row per piece of an example.

    ``ids`` holds little-endian 32-bit token ids. ``loss_tokens`` counts an example's loss-bearing tokens, taken
    to come first, and at most as many as the example has; without it all bear loss. Longer examples than a sequence are cut; so is a waiting one when a
    gap of more than ``cut_above`` tokens is left that no whole one fits. Every id lands in exactly one piece.

    The other columns stay, followed by ``start`` (first id's place in the example), ``length``, ``sequence_id``,
    ``offset`` (the piece's place in the sequence), ``segment`` (its number there), ``loss_tokens`` and ``ids``.
    Columns of these names in the input are replaced. Examples with null or no ids have no piece. Repeated rows are
    packed as often as they come. Each partition packs its own rows, in bounded memory and without a shuffle.
    """
    limits = limits or Limits()
    added = ["start", "length", "sequence_id", "offset", "segment", "loss_tokens", "ids"]
    kept = [c for c in examples.columns if c not in (*added, ids, loss_tokens)]
    loss = F.expr(f"octet_length(`{ids}`) div 4") if loss_tokens is None else F.col(f"`{loss_tokens}`")
    rows = examples.select(*(F.col(f"`{c}`") for c in kept), loss.cast("long").alias("__loss"), F.col(f"`{ids}`").alias("__ids"))
    rows = rows.where("octet_length(__ids) > 0")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        packer = _Packer(limits, TaskContext.get().partitionId() << 33, cut_above)
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in kept]
            losses, values = batch.column("__loss").to_pylist(), batch.column("__ids")
            for i, loss in enumerate(losses):
                ids = values[i].as_py()
                yield from packer.add(tuple(c[i] for c in columns), ids, min(max(loss or 0, 0), len(ids) // 4))
                if len(packer.pieces) >= WAITING:
                    yield from packer.fill(last=False)
        yield from packer.fill(last=True)

    longs = [T.StructField(c, T.LongType()) for c in added[:-1]]
    schema = T.StructType([*(examples.schema[c] for c in kept), *longs, T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        pieces = packed(batches)
        while some := list(islice(pieces, 1024)):
            rows, starts, parts, losses, sequences, offsets, segments = zip(*some, strict=True)
            columns = [*zip(*rows, strict=True), starts, [len(p) // 4 for p in parts], sequences, offsets, segments, losses, parts]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return rows.mapInArrow(run, schema)
