"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables.

Both results become lists of normalised tuples: doubles rounded to 6
decimals with -0.0 as 0.0, NaN as a marker, timestamps as UTC microseconds,
arrays as tuples. The lists are compared as multisets, or in order when the
query defines one.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int((v - _EPOCH) / dt.timedelta(microseconds=1))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, folder: str, sql: str, digits: int = 6, ordered: bool = False, columns: list[str] | None = None):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(folder, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if columns:
        idx = [s_cols.index(c) for c in columns]
        s_rows = [tuple(r[i] for i in idx) for r in s_rows]
        d_rows = [tuple(r[i] for i in idx) for r in d_rows]
    s = [tuple(_norm(v, digits) for v in r) for r in s_rows]
    d = [tuple(_norm(v, digits) for v in r) for r in d_rows]
    assert len(s) == len(d), f"row counts differ: spark {len(s)} vs sql {len(d)}"
    if not ordered:
        s = sorted(s, key=_sort_key)
        d = sorted(d, key=_sort_key)
    diffs = [(a, b) for a, b in zip(s, d) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"


def normalised(df, digits: int = 6) -> list[tuple]:
    """A Spark result as a sorted list of normalised tuples, for comparing two Spark results."""
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_sort_key)
