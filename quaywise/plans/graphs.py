"""Graph jobs over the machine relations, the person graph and order data.

* The machine graph: ``machines`` are the vertices, ``machine_links`` the
  directed relations between them (``rel`` says which kind).
* The machine graph seen from the measurements: every machine number that
  occurs in ``qc_measurements`` is a vertex carrying its cycle count and mean
  timers.
* The person graph: ``people`` and the ``relations`` between them.
* A trade graph from order data: customers and suppliers linked by large
  line items, useful as a graph that grows with the data.

Each ``*_SQL`` constant states a job's result in standard SQL over tables
registered under their names; PageRank is unrolled there as one common
table expression per step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.functions.columns import TIMERS
from quaywise.operators.components import strong_components
from quaywise.operators.graph import Graph
from quaywise.operators.rows import limit_per_key, top_k
from quaywise.plans.measurements import MACHINE, measurements
from quaywise.session import report
from quaywise.sources.stored import stored
from quaywise.sources.tables import read_table

RESET_PROBABILITY = 0.01
STEPS = 20


@dataclass(frozen=True)
class GraphReport:
    """A per-vertex table plus one-row side counts (``counts``) produced on the way."""

    table: DataFrame
    counts: DataFrame


def machine_graph(spark: SparkSession, folder: str) -> Graph:
    machines = read_table(spark, folder, "machines").withColumnRenamed("machine_no", "id")
    return Graph(machines, read_table(spark, folder, "machine_links"))


def person_graph(spark: SparkSession, folder: str) -> Graph:
    return Graph(read_table(spark, folder, "people"), read_table(spark, folder, "relations"))


def measurement_vertices(df: DataFrame) -> DataFrame:
    """One vertex per non-null machine number: its rows and the mean of each timer.

    Means skip null and NaN values and are null when none remain.
    """
    means = [F.avg(F.when(~F.isnan(c), F.col(c))).alias(f"mean_{c[-2:]}") for c in TIMERS]
    return (
        df.where(F.col(MACHINE).isNotNull())
        .groupBy(F.col(MACHINE).alias("id"))
        .agg(F.count(F.lit(1)).alias("n_rows"), *means)
    )


def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices from the measurement rows: id, row count, mean timers."""
    return measurement_vertices(measurements(spark, folder).select(MACHINE, *TIMERS))


GRAPH_VERTICES_SQL = """
SELECT qtf_qcno AS id, count(*) AS n_rows,
  avg(CASE WHEN NOT isnan(qtf_x1) THEN qtf_x1 END) AS mean_x1, avg(CASE WHEN NOT isnan(qtf_x2) THEN qtf_x2 END) AS mean_x2,
  avg(CASE WHEN NOT isnan(qtf_x3) THEN qtf_x3 END) AS mean_x3, avg(CASE WHEN NOT isnan(qtf_x4) THEN qtf_x4 END) AS mean_x4
FROM qc_measurements WHERE qtf_qcno IS NOT NULL GROUP BY qtf_qcno
"""


def graph_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Every machine relation with its status: ok, null_endpoint or unknown_endpoint."""
    g = machine_graph(spark, folder)
    return g.edge_status().select("link_id", "src", "dst", "rel", "status")


def graph_vertex_problems(spark: SparkSession, folder: str) -> DataFrame:
    """One row: null and repeated machine numbers in the vertex table."""
    return machine_graph(spark, folder).vertex_problems()


GRAPH_VALIDATE_SQL = """
SELECT l.link_id, l.src, l.dst, l.rel,
  CASE WHEN l.src IS NULL OR l.dst IS NULL THEN 'null_endpoint'
       WHEN s.machine_no IS NULL OR d.machine_no IS NULL THEN 'unknown_endpoint' ELSE 'ok' END AS status
FROM machine_links l LEFT JOIN machines s ON l.src = s.machine_no LEFT JOIN machines d ON l.dst = d.machine_no
"""


def graph_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Usable machine relations with kind and site of both machines."""
    g = machine_graph(spark, folder)
    return g.triplets(["kind", "site"]).select(
        "link_id", "src", "dst", "rel", "src_kind", "src_site", "dst_kind", "dst_site"
    )


GRAPH_TRIPLETS_SQL = """
SELECT l.link_id, l.src, l.dst, l.rel, s.kind AS src_kind, s.site AS src_site, d.kind AS dst_kind, d.site AS dst_site
FROM machine_links l JOIN machines s ON l.src = s.machine_no JOIN machines d ON l.dst = d.machine_no
"""


def graph_in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming relations per machine, relations taken as given."""
    return machine_graph(spark, folder).in_degrees()


GRAPH_IN_DEGREES_SQL = """
SELECT dst AS id, count(*) AS in_degree FROM machine_links WHERE dst IS NOT NULL GROUP BY dst
"""


def graph_filter_edges(spark: SparkSession, folder: str, predicate: str = "rel = 'same'") -> DataFrame:
    """Machine relations matching a predicate on their attributes."""
    return machine_graph(spark, folder).edges_where(predicate)


GRAPH_FILTER_EDGES_SQL = "SELECT * FROM machine_links WHERE rel = 'same'"


def graph_count_edges(spark: SparkSession, folder: str, predicate: str = "rel = 'same'") -> DataFrame:
    """One row: the machine relations matching a predicate."""
    return machine_graph(spark, folder).count_edges(predicate)


GRAPH_COUNT_EDGES_SQL = "SELECT count(*) AS n_edges FROM machine_links WHERE rel = 'same'"


def relation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Machine relations per kind as stored, every kind in one pass."""
    links = read_table(spark, folder, "machine_links")
    return links.groupBy("rel").agg(F.count(F.lit(1)).alias("n_edges"))


RELATION_COUNTS_SQL = "SELECT rel, count(*) AS n_edges FROM machine_links GROUP BY rel"


def graph_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """In- and out-degree of every machine over the usable relations."""
    return machine_graph(spark, folder).degrees()


GRAPH_DEGREES_SQL = """
WITH e AS (SELECT l.src, l.dst FROM machine_links l
           JOIN machines s ON l.src = s.machine_no JOIN machines d ON l.dst = d.machine_no)
SELECT m.machine_no AS id,
  (SELECT count(*) FROM e WHERE e.dst = m.machine_no) AS in_degree,
  (SELECT count(*) FROM e WHERE e.src = m.machine_no) AS out_degree
FROM machines m
"""


def pagerank_sql(vertices: str, edges: str, a: float = RESET_PROBABILITY, steps: int = STEPS) -> str:
    """Common table expressions ending in ``ranked(id, pagerank)``.

    ``vertices`` is SQL yielding ``id``; ``edges`` SQL yielding usable ``src, dst``.
    """
    ctes = [
        f"v AS ({vertices})",
        f"e AS ({edges})",
        "od AS (SELECT src, count(*) AS o FROM e GROUP BY src)",
        "ew AS (SELECT e.src, e.dst, 1.0 / od.o AS w FROM e JOIN od ON e.src = od.src)",
        "r0 AS (SELECT id, 1.0::DOUBLE AS r FROM v)",
    ]
    for t in range(1, steps + 1):
        ctes.append(
            f"r{t} AS MATERIALIZED (SELECT v.id, {a} + {1 - a} * coalesce(s.s, 0.0) AS r FROM v LEFT JOIN "
            f"(SELECT ew.dst, sum(p.r * ew.w) AS s FROM ew JOIN r{t - 1} p ON p.id = ew.src GROUP BY ew.dst) s "
            f"ON s.dst = v.id)"
        )
    ctes.append(
        f"ranked AS (SELECT id, r * (SELECT count(*) FROM v) / (SELECT sum(r) FROM r{steps}) AS pagerank FROM r{steps})"
    )
    return "WITH " + ",\n".join(ctes) + "\n"


_MACHINE_EDGES_SQL = (
    "SELECT l.src, l.dst FROM machine_links l "
    "JOIN machines s ON l.src = s.machine_no JOIN machines d ON l.dst = d.machine_no"
)


def graph_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of every machine over the usable relations (a = 0.01, 20 steps)."""
    return machine_graph(spark, folder).pagerank(RESET_PROBABILITY, STEPS)


GRAPH_PAGERANK_SQL = pagerank_sql("SELECT machine_no AS id FROM machines", _MACHINE_EDGES_SQL) + (
    "SELECT id, pagerank FROM ranked"
)


def graph_top_ranked(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most central machines by PageRank, ties by id."""
    ranks = graph_pagerank(spark, folder)
    return top_k(ranks, [F.col("pagerank").desc(), F.col("id").asc()], k).select("pos", "id", "pagerank")


GRAPH_TOP_RANKED_SQL = pagerank_sql("SELECT machine_no AS id FROM machines", _MACHINE_EDGES_SQL) + (
    "SELECT row_number() OVER (ORDER BY pagerank DESC, id) AS pos, id, pagerank FROM ranked "
    "ORDER BY pos LIMIT 10"
)


def graph_report(vertices: DataFrame, edges: DataFrame, count_predicate: str | None = None) -> GraphReport:
    """Vertex attributes with usable in-degree and PageRank.

    ``counts`` has one row: usable edges matching ``count_predicate`` (when
    given) and edges dropped for a null or an unknown endpoint.
    """
    graph = Graph(vertices, edges).collapsed(count_predicate)
    ranks = graph.ranked(RESET_PROBABILITY, STEPS).drop("out_degree")
    # Vertices without attributes are all there already.
    return GraphReport(ranks if vertices.columns == ["id"] else vertices.join(ranks, "id", "left"), graph.counts())


def logged(name: str, result: GraphReport) -> DataFrame:
    """The report's table, after its side counts were logged."""
    report(name, result.counts)
    return result.table


def machine_graph_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each machine seen in the measurements: cycles, mean timers, in-degree and PageRank.

    The number of relations of kind 'same', and of relations left out, is logged.
    """
    return logged("machine graph", machine_graph_report_run(spark, folder))


def machine_graph_report_run(spark: SparkSession, folder: str) -> GraphReport:
    # The graph reads its vertices several times; these are computed once.
    vertices = stored(measurement_vertices(measurements(spark, folder).select(MACHINE, *TIMERS)), "machines")
    links = read_table(spark, folder, "machine_links")
    return graph_report(vertices, links, "rel = 'same'")


_MEASURED_VERTICES_SQL = "SELECT DISTINCT qtf_qcno AS id FROM qc_measurements WHERE qtf_qcno IS NOT NULL"
_MEASURED_EDGES_SQL = (
    "SELECT l.src, l.dst FROM machine_links l "
    f"JOIN ({_MEASURED_VERTICES_SQL}) s ON l.src = s.id JOIN ({_MEASURED_VERTICES_SQL}) d ON l.dst = d.id"
)

MACHINE_GRAPH_REPORT_SQL = pagerank_sql(_MEASURED_VERTICES_SQL, _MEASURED_EDGES_SQL) + f"""
, attrs AS ({GRAPH_VERTICES_SQL})
SELECT a.*, (SELECT count(*) FROM e WHERE e.dst = a.id) AS in_degree, r.pagerank
FROM attrs a JOIN ranked r ON a.id = r.id
"""


def people_graph_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Person relations counted by status: ok, self_loop, unknown_endpoint, null_endpoint."""
    g = person_graph(spark, folder)
    return g.edge_status(mark_self_loops=True).groupBy("status").agg(F.count(F.lit(1)).alias("n_edges"))


PEOPLE_GRAPH_VALIDATE_SQL = """
SELECT CASE WHEN r.dst IS NULL OR r.src IS NULL THEN 'null_endpoint'
            WHEN s.id IS NULL OR d.id IS NULL THEN 'unknown_endpoint'
            WHEN r.src = r.dst THEN 'self_loop' ELSE 'ok' END AS status, count(*) AS n_edges
FROM relations r LEFT JOIN people s ON r.src = s.id LEFT JOIN people d ON r.dst = d.id GROUP BY 1
"""


def people_graph_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's in-degree and PageRank over the usable relations.

    The number of follow relations, and of relations left out, is logged.
    """
    return logged("person graph", people_graph_report_run(spark, folder))


def people_graph_report_run(spark: SparkSession, folder: str) -> GraphReport:
    people = read_table(spark, folder, "people").select("id")
    relations = read_table(spark, folder, "relations")
    return graph_report(people, relations, "relationship = 'follow'")


_PEOPLE_EDGES_SQL = "SELECT r.src, r.dst FROM relations r JOIN people s ON r.src = s.id JOIN people d ON r.dst = d.id"

PEOPLE_GRAPH_REPORT_SQL = pagerank_sql("SELECT id FROM people", _PEOPLE_EDGES_SQL) + """
, indeg AS (SELECT dst, count(*) AS n FROM e GROUP BY dst)
SELECT r.id, coalesce(i.n, 0) AS in_degree, r.pagerank FROM ranked r LEFT JOIN indeg i ON i.dst = r.id
"""


def trade_graph(spark: SparkSession, folder: str, min_quantity: float = 45) -> Graph:
    """Customers and suppliers linked by line items of at least ``min_quantity``.

    A returned item (flag 'R') links customer to supplier, any other item
    supplier to customer; each (src, dst) pair is one edge.
    """
    customers = read_table(spark, folder, "customer").select(F.concat(F.lit("c"), F.col("c_custkey").cast("string")).alias("id"))
    suppliers = read_table(spark, folder, "supplier").select(F.concat(F.lit("s"), F.col("s_suppkey").cast("string")).alias("id"))
    items = read_table(spark, folder, "lineitem").where(F.col("l_quantity") >= min_quantity)
    orders = read_table(spark, folder, "orders").select("o_orderkey", "o_custkey")
    joined = items.select("l_orderkey", "l_suppkey", "l_returnflag").join(
        orders, F.col("l_orderkey") == F.col("o_orderkey")
    )
    cust = F.concat(F.lit("c"), F.col("o_custkey").cast("string"))
    supp = F.concat(F.lit("s"), F.col("l_suppkey").cast("string"))
    returned = F.col("l_returnflag") == "R"
    edges = joined.select(
        F.when(returned, cust).otherwise(supp).alias("src"),
        F.when(returned, supp).otherwise(cust).alias("dst"),
    ).distinct()
    return Graph(customers.unionByName(suppliers), edges)


def trade_graph_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer and supplier with in-degree and PageRank in the trade graph."""
    return trade_graph(spark, folder).collapsed().ranked(RESET_PROBABILITY, STEPS).drop("out_degree")


_TRADE_VERTICES_SQL = (
    "SELECT 'c' || c_custkey::VARCHAR AS id FROM customer UNION ALL SELECT 's' || s_suppkey::VARCHAR FROM supplier"
)
_TRADE_EDGES_SQL = f"""
SELECT DISTINCT t.src, t.dst FROM (
  SELECT CASE WHEN l_returnflag = 'R' THEN 'c' || o_custkey::VARCHAR ELSE 's' || l_suppkey::VARCHAR END AS src,
         CASE WHEN l_returnflag = 'R' THEN 's' || l_suppkey::VARCHAR ELSE 'c' || o_custkey::VARCHAR END AS dst
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey WHERE l_quantity >= 45) t
JOIN ({_TRADE_VERTICES_SQL}) a ON t.src = a.id JOIN ({_TRADE_VERTICES_SQL}) b ON t.dst = b.id
"""

TRADE_GRAPH_PAGERANK_SQL = pagerank_sql(_TRADE_VERTICES_SQL, _TRADE_EDGES_SQL) + """
, indeg AS (SELECT dst, count(*) AS n FROM e GROUP BY dst)
SELECT r.id, coalesce(i.n, 0) AS in_degree, r.pagerank FROM ranked r LEFT JOIN indeg i ON i.dst = r.id
"""


def machine_graph_sampled_vertices(spark: SparkSession, folder: str, per_machine: int = 10) -> DataFrame:
    """The graph demo as first written: up to ten rows per machine become vertices.

    The sampled rows share their machine's id. Ranking needs one vertex per
    id, so the ids are collapsed for PageRank and each sampled row carries its
    machine's in-degree and rank. Edges are the machine relations between
    sampled machines.
    """
    rows = measurements(spark, folder).select(MACHINE, "qtf_id", *TIMERS)
    sample = limit_per_key(rows, MACHINE, per_machine, [F.col("qtf_id").asc()]).select(
        F.col(MACHINE).alias("id"), *TIMERS
    )
    sample = stored(sample, "sample")
    ids = sample.select("id").distinct()
    ranks = Graph(ids, read_table(spark, folder, "machine_links")).collapsed().ranked(RESET_PROBABILITY, STEPS)
    return sample.join(ranks.drop("out_degree"), "id")


# The relation kinds counted one by one; any other or missing kind counts as other.
PERSON_RELATION_KINDS = ["follow", "friend", "colleague"]


def people_graph_top_ranked(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most central people by PageRank (ties by id), with their name, usable
    in-degree and how many of those relations are of each kind.

    Kinds are matched after trimming and lower-casing. Only the relations into
    the ``k`` chosen people are counted: they meet a broadcast of those ``k``
    ids, and the count per person is pre-aggregated on every map task, so a
    person receiving a large share of all relations costs one partial row
    per task.
    """
    people = read_table(spark, folder, "people").select("id", "name")
    g = Graph(people, read_table(spark, folder, "relations"))
    top = top_k(g.pagerank(RESET_PROBABILITY, STEPS), [F.col("pagerank").desc(), F.col("id").asc()], k)
    kind = F.lower(F.trim(F.col("relationship")))
    counts = [F.count_if(kind == name).alias(f"n_{name}") for name in PERSON_RELATION_KINDS]
    other = F.count_if(kind.isNull() | ~kind.isin(*PERSON_RELATION_KINDS)).alias("n_other")
    into_top = g.edges.join(F.broadcast(top.select(F.col("id").alias("dst"))), "dst", "left_semi")
    received = (
        into_top.join(people.select(F.col("id").alias("src")), "src", "left_semi")
        .groupBy(F.col("dst").alias("id"))
        .agg(F.count(F.lit(1)).alias("in_degree"), *counts, other)
    )
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in received.columns if c != "id"]
    return (
        top.join(people, "id")
        .join(received, "id", "left")
        .select("pos", "id", "name", "pagerank", *filled)
        .orderBy("pos")
    )


_KIND_COUNTS_SQL = ", ".join(
    f"count(*) FILTER (WHERE lower(trim(r.relationship)) = '{name}') AS n_{name}" for name in PERSON_RELATION_KINDS
)
_KIND_LIST_SQL = ", ".join(f"'{name}'" for name in PERSON_RELATION_KINDS)

PEOPLE_GRAPH_TOP_RANKED_SQL = pagerank_sql("SELECT id FROM people", _PEOPLE_EDGES_SQL) + f"""
, top AS (
  SELECT row_number() OVER (ORDER BY pagerank DESC, id) AS pos, id, pagerank FROM ranked
  ORDER BY pagerank DESC, id LIMIT 10),
recv AS (
  SELECT r.dst, count(*) AS in_degree, {_KIND_COUNTS_SQL},
         count(*) FILTER (WHERE r.relationship IS NULL OR lower(trim(r.relationship)) NOT IN ({_KIND_LIST_SQL})) AS n_other
  FROM relations r JOIN people s ON r.src = s.id JOIN people d ON r.dst = d.id
  GROUP BY r.dst)
SELECT t.pos, t.id, p.name, t.pagerank, coalesce(in_degree, 0) AS in_degree,
       {", ".join(f"coalesce(n_{name}, 0) AS n_{name}" for name in PERSON_RELATION_KINDS)},
       coalesce(n_other, 0) AS n_other
FROM top t JOIN people p ON p.id = t.id LEFT JOIN recv ON recv.dst = t.id
ORDER BY t.pos
"""


def relief_circles(spark: SparkSession, folder: str) -> DataFrame:
    """Machines that hand work round in circles: each relieves the next until the work comes back.

    A circle is named by its smallest machine number; a machine that is in none forms one of its own.
    """
    graph = machine_graph(spark, folder)
    relieves = Graph(graph.vertices, graph.edges_where("rel = 'relieves'")).usable_edges()
    circles = strong_components(relieves.select(F.col("src").alias("a"), F.col("dst").alias("b"))).toDF("id", "circle_id")
    found = graph.vertices.select("id").join(circles, "id", "left").withColumn("circle_id", F.coalesce("circle_id", "id"))
    sizes = found.groupBy("circle_id").agg(F.count(F.lit(1)).alias("n_machines"))
    return found.join(sizes, "circle_id").select(F.col("id").alias("machine_no"), "circle_id", "n_machines")


RELIEF_CIRCLES_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM machine_links WHERE rel = 'relieves'
  AND src IN (SELECT machine_no FROM machines) AND dst IN (SELECT machine_no FROM machines)),
r AS (SELECT machine_no AS a, machine_no AS b FROM machines UNION SELECT r.a, e.dst FROM r JOIN e ON e.src = r.b)
SELECT x.a AS machine_no, min(x.b) AS circle_id, count(*) AS n_machines
FROM r x JOIN r y ON x.a = y.b AND x.b = y.a GROUP BY x.a
"""
