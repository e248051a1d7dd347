"""Readable rules that tell classes apart: a small decision tree of limits on single columns.

Node 1 holds all rows. A split of node i sends rows whose ``feature`` is at most ``limit_value`` to node 2i and the others to
node 2i + 1. Impurity is 1 less the sum of the classes' squared shares (Gini); each split has the greatest gain there is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaywise.sources.stored import stored

#: Each class is a column of counts, so there can't be very many.
MOST_CLASSES = 100
#: Gains up to this count as none.
LEAST_GAIN = 1e-6


def node_of(splits: dict[int, tuple[str, float]], node: int = 1) -> Column:
    """The number of the unsplit node that a row ends in."""
    if node not in splits:
        return F.lit(node)
    feature, limit = splits[node]
    return F.when(F.col(feature) <= F.lit(limit), node_of(splits, 2 * node)).otherwise(node_of(splits, 2 * node + 1))


def best_splits(placed: DataFrame, features: Sequence[str], target: str, classes: Sequence[str]) -> dict[int, tuple[str, float]]:
    """The split with the greatest gain of every node in column ``node``, where there is one.

    Rows are added up by value first. The values are then put in order in many tasks, and each task's counts go on from
    those of the tasks before it, so a node's values never have to meet in one place.
    """
    names = [f"n{i}" for i in range(len(classes))]
    pairs = F.inline(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in features)))
    counts = placed.select("node", target, pairs).groupBy("node", "feature", "value")
    values = counts.agg(*(F.count_if(F.col(target) == k).alias(n) for n, k in zip(names, classes, strict=True)))
    ordered = stored(values.repartitionByRange("node", "feature", "value").withColumn("shard", F.spark_partition_id()), "values-in-order")

    group = Window.partitionBy("node", "feature")
    earlier = group.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = ordered.groupBy("node", "feature", "shard").agg(*(F.sum(n).alias(n) for n in names))
    offsets = [F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n in names]
    shards = shards.select("node", "feature", "shard", *offsets, *(F.sum(n).over(group).alias(f"{n}_all") for n in names))

    so_far = Window.partitionBy("node", "feature", "shard").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ordered.select("node", "feature", "shard", "value", *(F.sum(n).over(so_far).alias(n) for n in names)).join(shards, ["node", "feature", "shard"])
    parts = summed.select(
        "node",
        "feature",
        "value",
        F.array(*((F.col(n) + F.col(f"{n}_before")).cast("double") for n in names)).alias("below"),
        F.array(*(F.col(f"{n}_all").cast("double") for n in names)).alias("all"),
    ).withColumn("above", F.zip_with("all", "below", lambda a, b: a - b))

    def size(part: str) -> Column:
        return reduce(add, (F.col(part)[i] for i in range(len(names))))

    def purity(part: str) -> Column:
        """The sum of squared shares, weighted by rows."""
        return reduce(add, (F.col(part)[i] * F.col(part)[i] for i in range(len(names)))) / size(part)

    gain = (purity("below") + purity("above") - purity("all")) / size("all")
    best = parts.where(size("above") > 0).groupBy("node").agg(F.max(F.struct(gain.alias("gain"), "feature", "value")).alias("best"))
    return {r.node: (r.best.feature, r.best.value) for r in best.collect() if r.best.gain > LEAST_GAIN}


def fit_rules(rows: DataFrame, features: Sequence[str], target: str, levels: int = 3) -> DataFrame:
    """One row per node of a tree with ``levels`` levels of splits, fitted to all ``rows``.

    Columns: ``node``, ``feature`` and ``limit_value`` (null without a split), ``n_rows``, ``target`` (the node's most frequent
    class, the smallest of several) and ``n_target`` (its rows). Features must be numbers, not null or NaN; rows with a null
    class are left out. Without rows there are no nodes.
    """
    spark = rows.sparkSession
    rows = stored(rows.where(F.col(target).isNotNull()).select(target, *(F.col(c).cast("double").alias(c) for c in features)), "rule-rows")
    classes = sorted(r[0] for r in rows.select(target).distinct().limit(MOST_CLASSES + 1).collect())
    if len(classes) > MOST_CLASSES:
        raise ValueError(f"{target} has more than {MOST_CLASSES} classes")
    splits: dict[int, tuple[str, float]] = {}
    for level in range(levels if len(classes) > 1 else 0):
        found = best_splits(rows.withColumn("node", node_of(splits)).where(F.col("node") >= 2**level), features, target, classes)
        splits |= found
        if not found:
            break
    # A node's rows are those of the unsplit nodes below it.
    sizes: dict[int, Counter] = {}
    for node, name, n in rows.groupBy(node_of(splits), target).count().collect():
        while node:
            sizes.setdefault(node, Counter())[name] += n
            node //= 2
    table = []
    for node, counts in sorted(sizes.items()):
        name, n = min(counts.items(), key=lambda c: (-c[1], c[0]))
        table.append((node, *splits.get(node, (None, None)), counts.total(), name, n))
    return spark.createDataFrame(table, "node long, feature string, limit_value double, n_rows long, target string, n_target long")
