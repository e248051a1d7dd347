"""Row-level operators: key filters, label encoding, ordering, limits and stacking.

All are lazy DataFrame transformations. The two that number rows in an
order avoid a single-partition window:

* :func:`with_positions` sorts with a range-partitioned shuffle and offsets
  each sorted partition by the sizes of the ones before it, a table with one
  row per partition;
* :func:`limit_per_key` is a ``row_number`` window with a limit, which Spark
  runs as a ``WindowGroupLimit`` on each map partition before the shuffle, so
  a machine holding a third of all rows still ships only ``n`` rows per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaywise.sources.stored import stored


def filter_keys(df: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Rows whose ``key`` equals one of ``values`` exactly, in one scan.

    The ``IN`` predicate is pushed to the Parquet reader. Null keys never match.
    """
    return df.where(F.col(key).isin(list(values)))


def label_expression(key: str, mapping: Mapping[str, float]) -> Column:
    """The number chosen for each key value; null for keys not in the mapping."""
    expr = None
    for k, v in mapping.items():
        branch = F.lit(float(v))
        expr = F.when(F.col(key) == k, branch) if expr is None else expr.when(F.col(key) == k, branch)
    return expr.otherwise(F.lit(None).cast("double"))


def encode_labels(
    df: DataFrame, key: str, mapping: Mapping[str, float], label_col: str = "label"
) -> DataFrame:
    """Replace ``key`` by the class number ``mapping`` gives it; unmapped rows are dropped.

    The label column takes the key's place in the column order. Matching is
    exact: case and white space matter.
    """
    kept = filter_keys(df, key, list(mapping))
    cols = [label_expression(key, mapping).alias(label_col) if c == key else F.col(c) for c in df.columns]
    return kept.select(*cols)


def with_positions(df: DataFrame, order_by: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Sort ``df`` and number its rows 1..n in that order, without gaps.

    The sort is a range-partitioned shuffle. Its partitions are written to the shared folder as shards, whose rows are
    numbered one shard apart from the other. The row counts of the shards, one row each, tell how many rows lie before each
    shard. Nothing stays in the executors' memory; the shards go when the application ends.
    """
    place = F.monotonically_increasing_id()
    shards = df.orderBy(*order_by).withColumns({"__shard": F.shiftright(place, 33), "__nth": place.bitwiseAND((1 << 33) - 1)})
    shards = stored(shards, "sorted")
    before = F.sum("__n").over(Window.orderBy("__shard").rowsBetween(Window.unboundedPreceding, -1))
    index = shards.groupBy("__shard").agg(F.count(F.lit(1)).alias("__n")).select("__shard", F.coalesce(before, F.lit(0)).alias("__before"))
    pos = (F.col("__before") + F.col("__nth") + 1).cast("bigint").alias(pos_col)
    return shards.join(F.broadcast(index), "__shard").select(pos, *df.columns)


def limit_per_key(
    df: DataFrame, key: str, n: int, order_by: Sequence[Column], rn_col: str = "rn"
) -> DataFrame:
    """The first ``n`` rows of every non-null ``key`` in the given order, numbered 1..n.

    The ordering should be total for repeatable results; rows that tie on it
    take consecutive places in some order.
    """
    w = Window.partitionBy(key).orderBy(*order_by)
    return (
        df.where(F.col(key).isNotNull())
        .withColumn(rn_col, F.row_number().over(w).cast("bigint"))
        .where(F.col(rn_col) <= n)
    )


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, pos_col: str = "pos") -> DataFrame:
    """The ``k`` first rows in the given order, numbered 1..k.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each partition
    keeps its own best ``k`` and only those reach the final merge. The
    numbering then runs over at most ``k`` rows.
    """
    best = df.orderBy(*order_by).limit(k)
    w = Window.orderBy(*order_by)
    return best.select(F.row_number().over(w).cast("bigint").alias(pos_col), *df.columns)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates (a bag union)."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def count_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """One row: all rows and the rows for which ``predicate`` is true, in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.coalesce(predicate, F.lit(False))).alias("n_matching"),
    )
