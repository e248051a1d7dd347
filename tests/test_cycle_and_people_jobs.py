"""Cycle, people and catalog jobs against SQL, and exact medians and streamed relations on small rows."""

from __future__ import annotations

import os
import statistics
from datetime import datetime

import pytest

from quaywise.operators import components
from quaywise.plans import catalog, cycles, graphs, people
from quaywise.streaming import links
from tests.compare import assert_same, normalised

CASES = [
    (cycles.cycle_timer_outliers, cycles.CYCLE_TIMER_OUTLIERS_SQL),
    (cycles.machine_work_sessions, cycles.MACHINE_WORK_SESSIONS_SQL),
    (cycles.machine_stand_ins, cycles.MACHINE_STAND_INS_SQL),
    (people.colleague_groups, people.COLLEAGUE_GROUPS_SQL),
    (people.follow_suggestions, people.FOLLOW_SUGGESTIONS_SQL),
    (people.contact_closeness, people.CONTACT_CLOSENESS_SQL),
    (graphs.relief_circles, graphs.RELIEF_CIRCLES_SQL),
    (catalog.classify_catalog_tables, catalog.CLASSIFY_CATALOG_TABLES_SQL),
    (links.machine_daily_links, links.MACHINE_DAILY_LINKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    found = job(spark, folder)
    columns = ", ".join(found.columns)
    assert_same(found, folder, f"SELECT {columns} FROM ({sql})")


def test_exact_medians_of_ties_and_close_values(spark):
    groups = {"one": [3.5], "ties": [2.0] * 5 + [7.0] * 5, "close": [100 + i / 1000 for i in range(40)], "zero": [0.0, 0.0, 1e9]}
    rows = [(k, v) for k, values in groups.items() for v in values]
    found = cycles.exact_medians(spark.createDataFrame(rows, "k string, value double"), ["k"])
    assert {r.k: r.median for r in found.collect()} == pytest.approx({k: statistics.median(v) for k, v in groups.items()})


def test_streamed_relations_count_once_over_restarts_and_days_come_once(spark, mid_dir, scratch_dir):
    source, out, progress = (os.path.join(scratch_dir, d) for d in ("deliveries", "out", "progress"))
    stored = spark.read.parquet(os.path.join(mid_dir, "link_deliveries.parquet"))
    parts = stored.randomSplit([0.5, 0.5], 1)
    for part in parts:
        part.repartition(2).write.mode("append").parquet(source)
        query = links.run_machine_daily_links(spark, source, out, progress, bytes_per_batch=1)
        query.awaitTermination()
    whole = normalised(links.machine_daily_links(spark, mid_dir))
    assert whole and normalised(links.daily_links_table(spark, out)) == whole
    late = stored.dropDuplicates(["link_id"]).where("delivered_at - noted_at > interval 2 days").count()
    assert links.late_links(spark, out).first().n_late == late > 0
    middle = stored.selectExpr("timestamp_micros(cast(avg(unix_micros(noted_at)) as long))").first()[0]
    times = [None, datetime(middle.year, middle.month, middle.day), None]
    published = [normalised(links.daily_links_table(spark, out, a, b)) for a, b in zip(times, times[1:], strict=False)]
    assert all(published) and sorted(map(str, sum(published, []))) == sorted(map(str, whole))


def test_network_scores_every_other_part(spark, small_dir):
    found = catalog.network_catalog_table(spark, small_dir)
    parts = spark.read.parquet(os.path.join(small_dir, "part.parquet"))
    others = parts.where("p_type is null or p_type not in ('ECONOMY', 'STANDARD')").where("p_size is not null and p_retailprice is not null")
    rows = found.collect()
    assert len(rows) == others.count() > 0 and all(abs(r.out1) < 10 and abs(r.out2) < 10 for r in rows)


@pytest.mark.parametrize("hub_links", [20, 10_000])
def test_core_numbers_match_peeling(spark, small_dir, monkeypatch, hub_links):
    monkeypatch.setattr(components, "HUB_LINKS", hub_links)
    known = {r.id: set() for r in spark.read.parquet(os.path.join(small_dir, "people.parquet")).collect()}
    for r in spark.read.parquet(os.path.join(small_dir, "relations.parquet")).collect():
        if r.src != r.dst and r.src in known and r.dst in known:
            known[r.src].add(r.dst)
            known[r.dst].add(r.src)
    expected, left, k = {}, dict(known), 0
    while left:
        k = max(k, min(len(c & left.keys()) for c in left.values()))
        gone = [p for p, c in left.items() if len(c & left.keys()) <= k]
        expected |= dict.fromkeys(gone, k)
        left = {p: c for p, c in left.items() if p not in gone}
    found = people.people_core(spark, small_dir).collect()
    assert {r.id: (r.core_number, r.in_core) for r in found} == {p: (c, c == k) for p, c in expected.items()} and len(found) == len(expected)
