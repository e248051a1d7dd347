"""Groups of nodes that links connect, directly or through others."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywise.sources.stored import stored


#: Nodes with more links than this are joined apart from the others. It grows with the links, so that fewer than
#: ``HUBS`` nodes qualify.
HUB_LINKS, HUBS = 10_000, 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its group's smallest node) for each node of ``links`` (columns ``a``, ``b``) but the smallest ones.

    Links are rewired in rounds: every node hands its larger neighbours to its smallest one, then its smaller ones.
    Distances shrink fast, and each node ends with one link to its component. Both steps are an aggregation and a join.
    The links of nodes that have very many stay where they are in these joins and meet a broadcast of those few nodes.
    Links to itself or with a null are ignored.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a != b").distinct()
    edges, before = stored(edges, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nodes = both.groupBy("u").agg(F.min("v").alias("least"), F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("sum"))
        state = nodes.agg(F.sum("n"), F.sum("sum"), F.max("n")).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before, hubs = state, hubs_of(nodes, state[0], state[2])
        larger = joined(both.where("v > u"), nodes.select("u", F.least("least", "u").alias("m")), hubs)
        edges = larger.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        moved = joined(edges, edges.groupBy("u").agg(F.min("v").alias("m")), hubs)
        moved = moved.select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        edges = stored(moved.select("e.u", F.col("e.m").alias("v")).where("u != v").distinct(), "links")


def hubs_of(nodes: DataFrame, n_links: int, most: int) -> DataFrame | None:
    """``u`` of the ``nodes`` (``u``, ``n`` links) that have very many of all links; None if ``most``, the greatest n, isn't."""
    limit = max(HUB_LINKS, n_links // HUBS)
    return stored(nodes.where(F.col("n") > limit).select("u"), "hubs") if most > limit else None


def joined(rows: DataFrame, values: DataFrame, hubs: DataFrame | None) -> DataFrame:
    """Join ``rows`` with the row that ``values`` has for each ``u``; rows of ``hubs`` are not brought together."""
    if hubs is None:
        return rows.join(values, "u")
    few = values.join(F.broadcast(hubs), "u", "left_semi")
    return rows.join(F.broadcast(hubs), "u", "left_anti").join(values, "u").unionByName(rows.join(F.broadcast(few), "u"))


def strong_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes on circles of the directed ``links`` (``a`` to ``b``).

    Two nodes belong together when each leads to the other. Links that can't lie on a circle are dropped first. Then every
    node learns the smallest one that leads to it. Such a node's component are those, of all that learned of it, which lead
    back to it. Each step runs until nothing changes, and all of them again without the components found. Links to itself or
    with a null are ignored.
    """
    left = stored(links.where("a is not null and b is not null and a != b").select("a", "b").distinct(), "links")
    found = left.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)

    def until_stable(state: DataFrame, step: Callable[[DataFrame], DataFrame], measure: Column) -> DataFrame:
        before = None
        while (now := state.agg(measure).first()[0]) != before:
            before, state = now, stored(step(state), "step")
        return state

    def on_both_sides(edges: DataFrame) -> DataFrame:
        begins, ends = edges.select(F.col("a").alias("b")).distinct(), edges.select(F.col("b").alias("a")).distinct()
        return edges.join(begins, "b", "left_semi").join(ends, "a", "left_semi").select("a", "b")

    while True:
        edges = until_stable(left, on_both_sides, F.count("*"))
        if edges.isEmpty():
            return found
        nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()

        def forwards(known: DataFrame, edges: DataFrame = edges) -> DataFrame:
            told = edges.join(known.withColumnRenamed("node", "a"), "a").select(F.col("b").alias("node"), "least")
            return known.unionByName(told).groupBy("node").agg(F.min("least").alias("least"))

        least = until_stable(stored(nodes.withColumn("least", F.col("node")), "nodes"), forwards, F.sum(F.xxhash64("node", "least").cast("decimal(38,0)")))
        same = edges.join(least.toDF("a", "least"), "a").join(least.toDF("b", "other"), "b").where("least = other")
        same = stored(same.select("a", "b", "least"), "links")

        def backwards(back: DataFrame, same: DataFrame = same) -> DataFrame:
            more = same.join(back.toDF("b", "least"), ["b", "least"]).select(F.col("a").alias("node"), "least")
            return back.unionByName(more).distinct()

        back = until_stable(stored(least.where("node = least"), "nodes"), backwards, F.count("*"))
        found = found.unionByName(back.withColumnRenamed("least", "component"))
        gone = back.select("node")
        left = edges.join(gone.toDF("a"), "a", "left_anti").join(gone.toDF("b"), "b", "left_anti").select("a", "b")
        left = stored(left, "links")
