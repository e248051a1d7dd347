"""Graph operators on small hand-made graphs, and the graph jobs against their SQL."""

from __future__ import annotations

import pytest

from quaywise.operators.graph import Graph, InvalidGraphError
from quaywise.plans import graphs as g
from tests.compare import assert_same, duck_rows


def _ranks(df):
    return [round(r.pagerank, 9) for r in df.orderBy("id").collect()]


def test_pair_graph(spark):
    v = spark.createDataFrame([("a", "foo"), ("b", "bar")], ["id", "attr"])
    e = spark.createDataFrame([("a", "b", "foobar")], ["src", "dst", "rel"])
    graph = Graph(v, e)
    assert [(r.id, r.in_degree) for r in graph.in_degrees().collect()] == [("b", 1)]
    assert _ranks(graph.pagerank()) == pytest.approx([0.668896321, 1.331103679], abs=1e-8)


def test_machine_graph(spark):
    v = spark.createDataFrame([("W101",), ("W102",), ("W103",)], ["id"])
    e = spark.createDataFrame(
        [("W101", "W102", "same"), ("W101", "W103", "none"), ("W102", "W103", "same")], ["src", "dst", "rel"]
    )
    graph = Graph(v, e)
    assert sorted((r.id, r.in_degree) for r in graph.in_degrees().collect()) == [("W102", 1), ("W103", 2)]
    assert graph.count_edges("rel = 'same'").collect()[0][0] == 2
    assert _ranks(graph.pagerank()) == pytest.approx([0.548441056, 0.819919379, 1.631639565], abs=1e-8)


def test_people_graph_runs_exactly_twenty_steps(spark):
    v = spark.createDataFrame([("a", "Alice", 34), ("b", "Bob", 36), ("c", "Charlie", 30)], ["id", "name", "age"])
    e = spark.createDataFrame(
        [("a", "b", "friend"), ("b", "c", "follow"), ("c", "b", "follow")], ["src", "dst", "relationship"]
    )
    graph = Graph(v, e)
    assert graph.count_edges("relationship = 'follow'").collect()[0][0] == 2
    assert _ranks(graph.pagerank()) == pytest.approx([0.01, 1.090589011, 1.899410989], abs=1e-8)


@pytest.mark.parametrize("hot", [None, 1])
def test_parallel_edges_self_loop_sink_and_isolated(spark, hot):
    edges = spark.createDataFrame([(0, 1), (0, 1), (0, 2), (2, 2), (2, 3)], ["src", "dst"])
    four = Graph(spark.createDataFrame([(i,) for i in range(4)], ["id"]), edges)
    assert _ranks(four.pagerank(hot_out_degree=hot)) == pytest.approx(
        [0.526483323, 0.873962316, 1.386646929, 1.212907433], abs=1e-8
    )
    five = Graph(spark.createDataFrame([(i,) for i in range(5)], ["id"]), edges)
    ranks = _ranks(five.pagerank(hot_out_degree=hot))
    assert ranks == pytest.approx([0.581558889, 0.965387756, 1.531704449, 1.339790016, 0.581558889], abs=1e-8)
    assert sum(ranks) == pytest.approx(5.0)


def test_ranking_rejects_repeated_ids(spark):
    v = spark.createDataFrame([("a",), ("a",), ("b",)], ["id"])
    e = spark.createDataFrame([("a", "b")], ["src", "dst"])
    with pytest.raises(InvalidGraphError):
        Graph(v, e).pagerank()


def test_degrees_sum_to_usable_edges(spark, odd_dir):
    graph = g.machine_graph(spark, odd_dir)
    n_usable = graph.usable_edges().count()
    sums = graph.degrees().agg({"in_degree": "sum", "out_degree": "sum"}).collect()[0]
    assert sums[0] == n_usable and sums[1] == n_usable


CASES = [
    (g.graph_vertices, g.GRAPH_VERTICES_SQL, False),
    (g.graph_validate, g.GRAPH_VALIDATE_SQL, False),
    (g.graph_triplets, g.GRAPH_TRIPLETS_SQL, False),
    (g.graph_in_degrees, g.GRAPH_IN_DEGREES_SQL, False),
    (g.graph_filter_edges, g.GRAPH_FILTER_EDGES_SQL, False),
    (g.graph_count_edges, g.GRAPH_COUNT_EDGES_SQL, False),
    (g.relation_counts, g.RELATION_COUNTS_SQL, False),
    (g.graph_degrees, g.GRAPH_DEGREES_SQL, False),
    (g.graph_pagerank, g.GRAPH_PAGERANK_SQL, False),
    (g.graph_top_ranked, g.GRAPH_TOP_RANKED_SQL, True),
    (g.machine_graph_report, g.MACHINE_GRAPH_REPORT_SQL, False),
    (g.people_graph_validate, g.PEOPLE_GRAPH_VALIDATE_SQL, False),
    (g.people_graph_report, g.PEOPLE_GRAPH_REPORT_SQL, False),
    (g.people_graph_top_ranked, g.PEOPLE_GRAPH_TOP_RANKED_SQL, True),
    (g.trade_graph_pagerank, g.TRADE_GRAPH_PAGERANK_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_graph_job_matches_sql(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql, ordered=ordered)


def test_trade_graph_known_figures(spark, small_dir):
    out = g.trade_graph_pagerank(spark, small_dir)
    rows = out.collect()
    assert len(rows) == 160
    assert sum(r.in_degree for r in rows) == 595
    top = max(rows, key=lambda r: r.pagerank)
    assert top.id == "s2" and round(top.pagerank, 6) == 7.560146


def test_reports_count_kept_and_dropped_edges(spark, odd_dir):
    run = g.people_graph_report_run(spark, odd_dir)
    counts = run.counts.collect()[0]
    _, rows = duck_rows(
        odd_dir,
        """SELECT count(*) FILTER (WHERE s.id IS NOT NULL AND d.id IS NOT NULL AND r.relationship = 'follow'),
                  count(*) FILTER (WHERE r.src IS NULL OR r.dst IS NULL),
                  count(*) FILTER (WHERE r.src IS NOT NULL AND r.dst IS NOT NULL AND (s.id IS NULL OR d.id IS NULL))
           FROM relations r LEFT JOIN people s ON r.src = s.id LEFT JOIN people d ON r.dst = d.id""",
    )
    assert (counts.n_matching_edges, counts.n_null_endpoint, counts.n_unknown_endpoint) == rows[0]


def test_sampled_vertices_keep_up_to_ten_rows_per_machine(spark, small_dir):
    out = g.machine_graph_sampled_vertices(spark, small_dir)
    per_id = {r.id: r["count"] for r in out.groupBy("id").count().collect()}
    assert per_id and max(per_id.values()) <= 10
    ranks = {r.id: r.pagerank for r in out.select("id", "pagerank").distinct().collect()}
    assert sum(ranks.values()) == pytest.approx(len(ranks))


def test_edges_into_a_very_popular_vertex_are_split(spark, scratch_dir):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        vertices = spark.range(200_000)
        edges = vertices.selectExpr("id as src", "if(id % 2 = 0, 7, id) as dst").repartition(8)
        usable = Graph(vertices, edges).usable_edges()
        assert len(usable.collect()) == 200_000
        assert "skew=true" in usable._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
