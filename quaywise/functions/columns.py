"""Validity tests for timers and the repeatable hash used to split rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four timers of a work cycle, the classifiers' features.
TIMERS = ["qtf_x1", "qtf_x2", "qtf_x3", "qtf_x4"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable(c: str | Column) -> Column:
    """True when a measurement can be used as a count: present, a number, not negative.

    ``-0.0 >= 0`` holds, so negative zero is accepted. Never null.
    """
    x = _col(c)
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & (x >= F.lit(0.0)), F.lit(False))


def finite(c: str | Column) -> Column:
    """True when a value is present and a finite number. Never null."""
    x = _col(c)
    return F.coalesce(
        x.isNotNull()
        & ~F.isnan(x)
        & (x != F.lit(float("inf")))
        & (x != F.lit(float("-inf"))),
        F.lit(False),
    )


def all_usable(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [usable(c) for c in cols])


def any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def any_nan(cols: list[str]) -> Column:
    return F.coalesce(reduce(lambda a, b: a | b, [F.isnan(F.col(c)) for c in cols]), F.lit(False))


def any_negative(cols: list[str]) -> Column:
    return F.coalesce(
        reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in cols]),
        F.lit(False),
    )


def unit_hash(*keys: str | Column, seed: int | str = 42) -> Column:
    """A number in [0, 1) fixed by the key values, the same on every run and partitioning.

    The text ``seed|key1|key2...`` (integers in decimal) is hashed with md5;
    its first 8 hex digits, read as an unsigned 32-bit integer, are divided by
    2^32. Rows with equal keys always land on the same side of a split.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[_col(k).cast("string") for k in keys])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(4294967296.0)
