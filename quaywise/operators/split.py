"""Train/test splits.

* :func:`random_split` draws each row's side independently. Given columns that
  state the row's position in its files, the draw is repeatable however the
  files are read; else it follows the partitioning.
* :func:`keyed_split` derives the side from an md5 hash of key columns, so it
  is the same on every run, engine and partitioning, and all rows sharing a
  key (for instance re-delivered versions of one work cycle) share a side.

Both add a ``side`` column in one pass instead of producing two DataFrames
that would each rescan the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywise.functions.columns import unit_hash


def _side_for(u: Column, weights: Sequence[float], names: Sequence[str]) -> Column:
    if len(weights) != len(names):
        raise ValueError("one name per weight is needed")
    if any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError("weights must be non-negative with a positive sum")
    total = float(sum(weights))
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = None
    for bound, name in zip(bounds, names):
        expr = F.when(u < F.lit(bound), F.lit(name)) if expr is None else expr.when(u < F.lit(bound), F.lit(name))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def random_split(
    df: DataFrame,
    weights: Sequence[float] = (0.6, 0.4),
    seed: int = 42,
    names: Sequence[str] = ("train", "test"),
    side_col: str = "side",
    position: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Give each row a side drawn with probabilities proportional to ``weights``.

    ``position`` names columns that tell rows apart, such as file name and row
    number, from which the draw is hashed.
    """
    draw = F.rand(seed) if position is None else unit_hash(*position, seed=seed)
    return df.withColumn(side_col, _side_for(draw, weights, names))


def keyed_split(
    df: DataFrame,
    key_cols: Sequence[str | Column],
    weights: Sequence[float] = (0.6, 0.4),
    seed: int | str = 42,
    names: Sequence[str] = ("train", "test"),
    side_col: str = "side",
) -> DataFrame:
    """Give each row the side its key hash falls in (see :func:`unit_hash`)."""
    return df.withColumn(side_col, _side_for(unit_hash(*key_cols, seed=seed), weights, names))
