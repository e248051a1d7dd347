"""Directed property graphs as a pair of DataFrames, with degrees and PageRank.

A :class:`Graph` binds a vertex table (a unique, non-null ``id`` plus any
attributes) to an edge table (``src``, ``dst`` plus any attributes). Edges are
kept as given; :meth:`Graph.edge_status` tells which are usable, and the
ranking and degree methods work on the usable ones only (both ends known).

PageRank (fixed iterations, as in GraphX's static PageRank)::

    r0(v)       = 1
    r(t+1)(v)   = a + (1 - a) * SUM over edges u->v of r(t)(u) / outdeg(u)
    pagerank(v) = r(T)(v) * N / SUM over w of r(T)(w)

Parallel edges and self-loops each count. Sinks leak rank during the loop and
the final rescale restores the total to ``N``.

Plan. Parallel edges collapse first, and what is left meets the vertices once: one stored table of
``(src, dst, number, matching, status)`` feeds the counts, the degrees and the ranks. For the ranks it is cached
hash-partitioned by ``src``, and the vertices by ``id``. Each step then

1. joins the edges with what each vertex passes on, ``r / outdeg``. That comes from the step before,
   partitioned by vertex like the edges, so neither side moves;
2. sums per ``dst`` with partial aggregation on the map side, so a vertex receiving a third of all edges
   costs one partial sum per map task. This is the step's only shuffle;
3. joins the sums with the cached vertices, again without moving them.

The loop runs without adaptive execution: all its keys are spread evenly, and adaptive plans would make a job of
every stage and forget how the cached tables are partitioned.

Sources with a very large out-degree would put all their edges in one task
of step 1. Their edges are therefore kept apart, spread evenly, and meet a
broadcast of just those sources' ranks; the number of such sources is bounded by
``edges / threshold``, so that broadcast has a proven size bound.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywise.session import fixed_plans, materialize, partition_count, release
from quaywise.sources.stored import stored

# At most this many high-out-degree sources are ranked through a broadcast.
MAX_BROADCAST_SOURCES = 100_000
# Sources with more out-edges than this (or than edges / MAX_BROADCAST_SOURCES) are split out.
MIN_HOT_OUT_DEGREE = 100_000


class InvalidGraphError(ValueError):
    """Raised when vertex ids are null or repeated, which ranking cannot accept."""


def _pred(predicate: str | Column) -> Column:
    return F.expr(predicate) if isinstance(predicate, str) else predicate


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame

    def __post_init__(self):
        if "id" not in self.vertices.columns:
            raise ValueError("the vertex table needs an 'id' column")
        if not {"src", "dst"} <= set(self.edges.columns):
            raise ValueError("the edge table needs 'src' and 'dst' columns")

    # ----------------------------------------------------------------- checks
    def vertex_problems(self) -> DataFrame:
        """One row: null ids and ids that occur more than once (extra rows)."""
        per_id = self.vertices.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        return per_id.agg(
            F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).alias("n_null_ids"),
            F.coalesce(F.sum(F.when(F.col("id").isNotNull() & (F.col("n") > 1), F.col("n") - 1)), F.lit(0)).alias(
                "n_repeated_ids"
            ),
        )

    def check_vertices(self) -> None:
        """Raise :class:`InvalidGraphError` on null or repeated vertex ids."""
        row = self.vertex_problems().collect()[0]
        if row["n_null_ids"] or row["n_repeated_ids"]:
            raise InvalidGraphError(
                f"{row['n_null_ids']} null and {row['n_repeated_ids']} repeated vertex ids"
            )

    def _ids(self, name: str) -> DataFrame:
        return self.vertices.select(F.col("id").alias(name)).where(F.col(name).isNotNull())

    def edge_status(self, mark_self_loops: bool = False, status_col: str = "status") -> DataFrame:
        """Every edge with a status.

        ``null_endpoint`` when src or dst is null, else ``unknown_endpoint``
        when either is not a vertex id (exact comparison), else
        ``self_loop`` for src = dst if ``mark_self_loops``, else ``ok``.
        """
        src_known = self._ids("__s").withColumn("__sk", F.lit(True))
        dst_known = self._ids("__d").withColumn("__dk", F.lit(True))
        joined = self.edges.join(src_known, F.col("src") == F.col("__s"), "left").join(
            dst_known, F.col("dst") == F.col("__d"), "left"
        )
        status = F.when(F.col("src").isNull() | F.col("dst").isNull(), F.lit("null_endpoint")).when(
            F.col("__sk").isNull() | F.col("__dk").isNull(), F.lit("unknown_endpoint")
        )
        if mark_self_loops:
            status = status.when(F.col("src") == F.col("dst"), F.lit("self_loop"))
        status = status.otherwise(F.lit("ok"))
        return joined.select(*[F.col(c) for c in self.edges.columns], status.alias(status_col))

    def usable_edges(self) -> DataFrame:
        """Edges whose both ends are vertex ids (self-loops and parallel edges kept)."""
        return self._known_ends(self.edges)

    def _known_ends(self, edges: DataFrame) -> DataFrame:
        # The ends with the hottest keys go first: Spark can split them, as the next join moves the rows anyway.
        return edges.join(self._ids("__d"), F.col("dst") == F.col("__d"), "left_semi").join(
            self._ids("__s"), F.col("src") == F.col("__s"), "left_semi"
        )

    # ---------------------------------------------------------------- queries
    def edges_where(self, predicate: str | Column) -> DataFrame:
        return self.edges.where(_pred(predicate))

    def count_edges(self, predicate: str | Column, usable_only: bool = False) -> DataFrame:
        """One row: edges for which ``predicate`` is true."""
        e = self.usable_edges() if usable_only else self.edges
        return e.agg(F.count_if(F.coalesce(_pred(predicate), F.lit(False))).alias("n_edges"))

    def in_degrees(self) -> DataFrame:
        """Incoming edges per non-null ``dst``, edges taken as given; vertices without any are absent."""
        return (
            self.edges.where(F.col("dst").isNotNull())
            .groupBy(F.col("dst").alias("id"))
            .agg(F.count(F.lit(1)).alias("in_degree"))
        )

    def degrees(self) -> DataFrame:
        """In- and out-degree of every vertex over the usable edges (0 when none).

        One aggregation: each edge yields an 'out' row for src and an 'in' row
        for dst, each vertex a zero row.
        """
        ends = self.usable_edges().select(
            F.explode(
                F.array(
                    F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                    F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
                )
            ).alias("e")
        ).select("e.*")
        zeros = self.vertices.select("id", F.lit(0).alias("i"), F.lit(0).alias("o"))
        return (
            ends.unionByName(zeros)
            .groupBy("id")
            .agg(F.sum("i").cast("bigint").alias("in_degree"), F.sum("o").cast("bigint").alias("out_degree"))
        )

    def triplets(self, attrs: list[str]) -> DataFrame:
        """Usable edges with the named attributes of both ends as ``src_<a>`` and ``dst_<a>``."""
        src = self.vertices.select(F.col("id").alias("__s"), *[F.col(a).alias(f"src_{a}") for a in attrs])
        dst = self.vertices.select(F.col("id").alias("__d"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
        return (
            self.edges.join(src, F.col("src") == F.col("__s"))
            .join(dst, F.col("dst") == F.col("__d"))
            .drop("__s", "__d")
        )

    # ---------------------------------------------------------------- ranking
    def collapsed(self, predicate: str | Column | None = None) -> CollapsedGraph:
        """The graph with parallel edges as one, checked against the vertices once; see :class:`CollapsedGraph`."""
        matches = F.lit(False) if predicate is None else F.coalesce(_pred(predicate), F.lit(False))
        edges = self.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"), F.count_if(matches).alias("n_matching"))
        edges = stored(Graph(self.vertices, edges).edge_status(), "edges")

        def row(end: str, *values: str | int) -> Column:
            return F.struct(F.col(end).alias("id"), *((F.lit(v) if v in (0, 1) else F.col(v)).cast("long").alias(c) for c, v in zip("viok", values, strict=True)))

        # One aggregation: an edge counts at both of its ends, and a vertex adds a row of its own.
        ends = edges.where("status = 'ok'").select(F.inline(F.array(row("src", 0, 0, "n", 1), row("dst", 0, "n", 0, 0))))
        sums = ends.unionByName(self.vertices.select(row("id", 1, 0, 0, 0).alias("e")).select("e.*"))
        sums = sums.groupBy("id").agg(*(F.sum(c).alias(c) for c in "viok"))
        vertices = stored(sums.toDF("id", "n", "in_degree", "out_degree", "n_targets"), "vertices")
        return CollapsedGraph(vertices, edges)

    def pagerank(self, reset_probability: float = 0.01, max_iter: int = 20, checkpoint_every: int = 10, hot_out_degree: int | None = None) -> DataFrame:
        """``(id, pagerank)`` for every vertex after exactly ``max_iter`` steps.

        Vertex ids must be unique and non-null; edges with an unknown or null
        end are ignored.
        """
        return self.collapsed().ranked(reset_probability, max_iter, checkpoint_every, hot_out_degree).select("id", "pagerank")


@dataclass(frozen=True)
class CollapsedGraph:
    """``vertices`` (``id``, ``n`` rows with it, ``in_degree``, ``out_degree``, ``n_targets``) and ``edges``.

    ``edges`` has each pair of ``src`` and ``dst`` once: ``n`` parallel edges, ``n_matching`` of them with the property
    asked for, and their ``status`` as in :meth:`Graph.edge_status`. Degrees count usable edges only.
    """

    vertices: DataFrame
    edges: DataFrame

    def counts(self) -> DataFrame:
        """One row: usable edges with the property asked for, and edges left out for a null and for an unknown endpoint."""

        def total(column: str, status: str) -> Column:
            return F.coalesce(F.sum(F.when(F.col("status") == status, F.col(column))), F.lit(0))

        return self.edges.agg(
            total("n_matching", "ok").alias("n_matching_edges"),
            total("n", "null_endpoint").alias("n_null_endpoint"),
            total("n", "unknown_endpoint").alias("n_unknown_endpoint"),
        )

    def ranked(self, reset_probability: float = 0.01, max_iter: int = 20, checkpoint_every: int = 10, hot_out_degree: int | None = None) -> DataFrame:
        """``(id, in_degree, out_degree, pagerank)`` of every vertex after exactly ``max_iter`` steps."""
        found = self.vertices.agg(
            F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
            F.coalesce(F.sum(F.when(F.col("id").isNotNull(), F.col("n") - 1)), F.lit(0)).alias("n_repeated"),
            F.count(F.lit(1)).alias("n_ids"),
            F.coalesce(F.sum("n_targets"), F.lit(0)).alias("n_edges"),
            F.coalesce(F.max("n_targets"), F.lit(0)).alias("most"),
        ).first()
        if found["n_null"] or found["n_repeated"]:
            raise InvalidGraphError(f"{found['n_null']} null and {found['n_repeated']} repeated vertex ids")
        if not found["n_ids"]:
            return self.vertices.select("id", "in_degree", "out_degree", F.lit(None).cast("double").alias("pagerank"))
        threshold = hot_out_degree or max(MIN_HOT_OUT_DEGREE, math.ceil(found["n_edges"] / MAX_BROADCAST_SOURCES))
        spark = self.vertices.sparkSession
        parts = partition_count(spark)
        edges, hot, few = self.edges.where("status = 'ok'").select("src", "dst", "n"), None, None
        if found["most"] > threshold:
            # At most edges / threshold <= MAX_BROADCAST_SOURCES sources qualify. Their edges are never brought together.
            few = self.vertices.where(F.col("n_targets") > threshold).select(F.col("id").alias("src"))
            hot = materialize(edges.join(F.broadcast(few), "src", "left_semi").repartition(parts))
            edges = edges.join(F.broadcast(few), "src", "left_anti")
        with fixed_plans(spark):
            edges = materialize(edges.repartition(parts, "src"))
            vertices = materialize(self.vertices.select(F.col("id").alias("src"), "in_degree", "out_degree").repartition(parts, "src"))
            try:
                ranks = self._rank_loop(edges, vertices, hot, few, float(reset_probability), max_iter, checkpoint_every)
                total = ranks.agg(F.sum("r")).first()[0]
            finally:
                for kept in (edges, vertices, hot):
                    release(kept)
        rank = F.col("r") * F.lit(float(found["n_ids"])) / F.lit(total)
        return ranks.select(F.col("src").alias("id"), "in_degree", "out_degree", rank.alias("pagerank"))

    @staticmethod
    def _rank_loop(edges: DataFrame, vertices: DataFrame, hot: DataFrame | None, few: DataFrame | None, a: float, max_iter: int, checkpoint_every: int) -> DataFrame:
        ranks = vertices.withColumn("r", F.lit(1.0))
        for step in range(1, max_iter + 1):
            passed = ranks.where("out_degree > 0").select("src", (F.col("r") / F.col("out_degree")).alias("share"))
            given = edges.join(passed.hint("shuffle_hash"), "src")
            if hot is not None:
                some = F.broadcast(passed.join(F.broadcast(few), "src", "left_semi"))
                given = given.unionByName(hot.join(some, "src"))
            sums = given.groupBy(F.col("dst").alias("src")).agg(F.sum(F.col("share") * F.col("n")).alias("s"))
            received = F.lit(a) + F.lit(1.0 - a) * F.coalesce("s", F.lit(0.0))
            ranks = vertices.join(sums.hint("shuffle_hash"), "src", "left").select(*vertices.columns, received.alias("r"))
            # Steps are chained lazily. Every few of them the ranks are written out, so little is lost with an executor.
            if step == max_iter or step % checkpoint_every == 0:
                ranks = stored(ranks, "ranks")
        return ranks if max_iter else stored(ranks, "ranks")
