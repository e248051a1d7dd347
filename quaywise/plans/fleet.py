"""Jobs over the fleet's work: monthly reports, timers that change, busiest moments, and what machines did when related.

Each job takes the latest delivered version of every cycle. The ``*_SQL`` constants state the same results as SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaywise.functions.columns import TIMERS, finite, usable
from quaywise.plans.cycles import IDLE_SECONDS, MACHINE_WORK_SESSIONS_SQL, cycles, machine_work_sessions, timers_as_rows
from quaywise.plans.loading import MEASUREMENT_UPSERT_SQL
from quaywise.plans.measurements import MACHINE
from quaywise.session import report
from quaywise.sources.stored import stored
from quaywise.sources.tables import read_table

#: Times the expected spread by which two samples' distributions differ in one of a hundred cases by chance.
DRIFT = 1.63
#: Cells in which timers are counted, for each factor of e between two timers.
CELLS = 100


def plain_number(c: str) -> Column:
    """A machine number without outer white space and A-Z case."""
    return F.translate(F.btrim(F.col(c), F.lit(" \t\r\n")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def month_of(time: str) -> Column:
    return F.trunc(F.col(time).cast("date"), "month")


def fleet_month_report(spark: SparkSession, folder: str) -> DataFrame:
    """Work of each kind of machine by site and month (``level`` 3), by month and site (2), by month (1), and overall (0).

    Cycles are added up per machine number as written and month first, so only these short rows meet the machines and are
    added up again for each level. The number of cycles without a known machine is logged.
    """
    valid = {c: finite(c) & usable(c) for c in TIMERS}
    sums = [F.sum(F.when(ok, F.col(c))).alias(f"sum_{c[-2:]}") for c, ok in valid.items()] + [F.count_if(ok).alias(f"n_{c[-2:]}") for c, ok in valid.items()]
    work = cycles(spark, folder, with_machine=False).groupBy(MACHINE, month_of("qtf_time").alias("month")).agg(F.count("*").alias("n"), *sums)
    machines = read_table(spark, folder, "machines").groupBy(plain_number("machine_no").alias("plain"))
    machines = machines.agg(F.sort_array(F.collect_list(F.struct("machine_no", "site", "kind"))).alias("spelled"))
    # Of several machines, the one written exactly so counts, else the first.
    exact = F.get(F.filter("spelled", lambda m: m["machine_no"] == F.col(MACHINE)), F.lit(0))
    work = work.withColumn("plain", plain_number(MACHINE)).join(machines, "plain", "left")
    work = stored(work.withColumn("machine", F.coalesce(exact, F.get("spelled", F.lit(0)))).drop("spelled", "plain", MACHINE), "monthly-work")
    report("fleet by month", work.where("machine is null").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("cycles_without_machine")))
    levels = work.where("machine is not null").select("month", "machine.*", *(c for c in work.columns if c not in ("month", "machine"))).rollup("month", "site", "kind")
    means = [(F.sum(f"sum_{x}") / F.nullif(F.sum(f"n_{x}"), F.lit(0))).alias(f"mean_{x}") for x in ("x1", "x2", "x3", "x4")]
    found = levels.agg(F.grouping_id().alias("g"), F.count_distinct("machine_no").alias("n_machines"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_cycles"), *means)
    level = (3 - F.bit_count("g")).cast("long").alias("level")
    return found.where("n_cycles > 0").select(level, "month", "site", "kind", "n_machines", "n_cycles", *(f"mean_x{k}" for k in range(1, 5)))


_PLAIN_SQL = "translate(trim({0}, chr(32) || chr(9) || chr(10) || chr(13)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

FLEET_MONTH_REPORT_SQL = f"""
WITH c AS ({MEASUREMENT_UPSERT_SQL}),
j AS (SELECT c.*, m.*, row_number() OVER (PARTITION BY qtf_id ORDER BY (machine_no = qtf_qcno) DESC, machine_no) AS choice
      FROM c JOIN machines m ON {_PLAIN_SQL.format("qtf_qcno")} = {_PLAIN_SQL.format("machine_no")}),
k AS (SELECT *, date_trunc('month', qtf_time)::DATE AS month FROM j WHERE choice = 1)
SELECT 3 - (grouping(month) + grouping(site) + grouping(kind)) AS level, month, site, kind,
  count(DISTINCT machine_no) AS n_machines, count(*) AS n_cycles,
  {", ".join(f"avg(qtf_x{i}) FILTER (WHERE isfinite(qtf_x{i}) AND qtf_x{i} >= 0) AS mean_x{i}" for i in range(1, 5))}
FROM k GROUP BY ROLLUP (month, site, kind) HAVING count(*) > 0
"""


def machine_timer_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a machine's timer spread differently in a month than in the one before.

    ``distance`` is the greatest difference between the two months' cumulative shares (Kolmogorov-Smirnov). Values are
    counted in narrow cells first, which gives the difference at the end of each cell. Only cells in which it could be greater
    than at all ends have their values put in order. So no machine's values have to meet in one task, and most are only counted.
    """
    work = stored(cycles(spark, folder).select(MACHINE, month_of("qtf_time").alias("month"), *TIMERS), "timers")
    values = timers_as_rows(work, [MACHINE, "month"]).withColumn("cell", F.floor(CELLS * F.log1p("value")))
    group = [MACHINE, "feature", "month"]
    counted = values.groupBy(*group, "cell").agg(F.count("*").alias("n"), F.min("value").alias("least"), F.max("value").alias("most"))
    # A month's values count as the later ones for itself and as the earlier ones for the next month.
    roles = F.array(F.struct("month", F.lit(0).alias("is_b"), F.lit(1).alias("is_a")), F.struct(F.add_months("month", 1).alias("month"), F.lit(1).alias("is_b"), F.lit(0).alias("is_a")))
    cells = counted.select(MACHINE, "feature", "cell", "n", "least", "most", F.inline(roles)).groupBy(*group, "cell")
    cells = cells.agg(*(F.sum(F.col("n") * F.col(f"is_{c}")).alias(c) for c in "ba"), (F.min("least") < F.max("most")).alias("several"))
    whole = Window.partitionBy(*group)
    upto = whole.orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.withColumns({"b_end": F.sum("b").over(upto), "a_end": F.sum("a").over(upto), "n_before": F.sum("b").over(whole), "n_now": F.sum("a").over(whole)})
    cells = cells.where("n_before > 0 and n_now > 0").withColumn("away", F.abs(F.expr("a_end / n_now - b_end / n_before")))
    cells = stored(cells.withColumn("at_ends", F.max("away").over(whole)), "cells")
    # Where only one month has values, the difference is greatest at an end.
    most = F.greatest(F.expr("a_end / n_now - (b_end - b) / n_before"), F.expr("b_end / n_before - (a_end - a) / n_now"))
    unsure = cells.where(F.col("several") & (F.col("a") > 0) & (F.col("b") > 0) & (most > F.col("at_ends")))
    own = F.array(F.struct(F.col("month").alias("own"), F.lit(0).alias("is_b"), F.lit(1).alias("is_a")), F.struct(F.add_months("month", -1).alias("own"), F.lit(1).alias("is_b"), F.lit(0).alias("is_a")))
    known = [*group, "cell", "n_before", "n_now", (F.col("b_end") - F.col("b")).alias("b_below"), (F.col("a_end") - F.col("a")).alias("a_below")]
    inner = values.withColumnRenamed("month", "own").join(unsure.select(*known, F.inline(own)), [MACHINE, "feature", "own", "cell"])
    inner = inner.groupBy(*group, "cell", "value", "n_before", "n_now", "b_below", "a_below").agg(F.sum("is_b").alias("b"), F.sum("is_a").alias("a"))
    inside = Window.partitionBy(*group, "cell").orderBy("value")
    share = [(F.col(f"{c}_below") + F.sum(c).over(inside)) / F.col(n) for c, n in (("a", "n_now"), ("b", "n_before"))]
    away = inner.select(*group, "n_before", "n_now", F.abs(share[0] - share[1]).alias("away"))
    found = cells.select(away.columns).unionByName(away).groupBy(*group, "n_before", "n_now").agg(F.max("away").alias("distance"))
    limit = DRIFT * F.sqrt((F.col("n_before") + F.col("n_now")) / F.col("n_before") / F.col("n_now"))
    return found.withColumn("changed", F.col("distance") > limit)


MACHINE_TIMER_DRIFT_SQL = f"""
WITH c AS (SELECT * FROM ({MEASUREMENT_UPSERT_SQL}) WHERE qtf_qcno IS NOT NULL),
t AS (SELECT qtf_qcno, date_trunc('month', qtf_time)::DATE AS month,
             unnest(['qtf_x1', 'qtf_x2', 'qtf_x3', 'qtf_x4']) AS feature, unnest([qtf_x1, qtf_x2, qtf_x3, qtf_x4]) AS value FROM c),
v AS (SELECT * FROM t WHERE isfinite(value) AND value >= 0),
p AS (SELECT qtf_qcno, feature, month, value, 0 AS b, 1 AS a FROM v
      UNION ALL SELECT qtf_qcno, feature, (month + INTERVAL 1 MONTH)::DATE, value, 1, 0 FROM v),
s AS (SELECT *, sum(b) OVER g AS n_before, sum(a) OVER g AS n_now, sum(b) OVER o AS fb, sum(a) OVER o AS fa
      FROM p WINDOW g AS (PARTITION BY qtf_qcno, feature, month), o AS (PARTITION BY qtf_qcno, feature, month ORDER BY value)),
d AS (SELECT qtf_qcno, feature, month, n_before, n_now, max(abs(fa / n_now - fb / n_before)) AS distance
      FROM s WHERE n_before > 0 AND n_now > 0 GROUP BY ALL)
SELECT *, distance > 1.63 * sqrt((n_before + n_now) / (n_before * n_now)) AS changed FROM d
"""


def site_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """How many machines each site had at work on each day, and most at the same moment, and when first so many.

    Machines are at work from the first to the last cycle of a session. Only sessions are counted, not cycles.
    """
    machines = read_table(spark, folder, "machines").where("site is not null").select("site", F.col("machine_no").alias(MACHINE))
    days = F.explode(F.sequence(F.col("session_start").cast("date"), F.col("session_end").cast("date"))).alias("day")
    work = machine_work_sessions(spark, folder).join(machines, MACHINE).select("site", MACHINE, "session_start", "session_end", days)
    # At one moment, those who begin are counted before those who stop: both are at work.
    begins = F.struct(F.greatest("session_start", F.col("day").cast("timestamp")).alias("at"), F.lit(0).alias("stops"))
    stops = F.struct(F.col("session_end").alias("at"), F.lit(1).alias("stops"))
    moments = work.select("site", "day", MACHINE, F.inline(F.array(begins, stops)))
    order = Window.partitionBy("site", "day").orderBy("at", "stops").rowsBetween(Window.unboundedPreceding, 0)
    moments = moments.withColumn("busy", F.sum(1 - 2 * F.col("stops")).over(order))
    most = F.max(F.struct("busy", (-F.unix_micros("at")).alias("at")))
    found = moments.groupBy("site", "day").agg(F.count_distinct(MACHINE).alias("n_machines"), most.alias("most"))
    return found.select("site", "day", "n_machines", F.col("most.busy").alias("peak_machines"), F.timestamp_micros(-F.col("most.at")).alias("peak_at"))


SITE_PEAK_LOAD_SQL = f"""
WITH s AS (SELECT site, w.* FROM ({MACHINE_WORK_SESSIONS_SQL}) w JOIN machines ON machine_no = qtf_qcno WHERE site IS NOT NULL),
d AS (SELECT site, qtf_qcno, session_start, session_end,
             unnest(generate_series(date_trunc('day', session_start), session_end, INTERVAL 1 DAY)) AS day FROM s),
p AS (SELECT site, day, qtf_qcno, greatest(session_start, day) AS a, session_end AS b FROM d),
n AS (SELECT p.site, p.day, p.a, count(*) AS busy FROM (SELECT DISTINCT site, day, a FROM p) p
      JOIN p o ON o.site = p.site AND o.day = p.day AND o.a <= p.a AND o.b >= p.a GROUP BY ALL)
SELECT site, day::DATE AS day, (SELECT count(DISTINCT qtf_qcno) FROM p WHERE p.site = n.site AND p.day = n.day) AS n_machines,
       max(busy) AS peak_machines, arg_min(a, (-busy, a)) AS peak_at
FROM n GROUP BY site, n.day
"""


def relation_work_context(spark: SparkSession, folder: str) -> DataFrame:
    """The last cycle of both machines when a relation between them was noted, and whether both were at work.

    Cycles and relations are put in order together, machine by machine and day by day. Each day begins with the machine's
    last cycle from before, taken from one row a day, so a machine with very many cycles is spread over its days.
    """
    links = read_table(spark, folder, "machine_links")
    side = F.array(F.struct(F.lit("src").alias("side"), F.col("src").alias("machine")), F.struct(F.lit("dst").alias("side"), F.col("dst").alias("machine")))
    asked = links.select("link_id", F.col("noted_at").alias("at"), F.inline(side)).withColumn("cycle", F.lit(None).cast("long"))
    done = cycles(spark, folder).select(F.col(MACHINE).alias("machine"), F.col("qtf_time").alias("at"), F.col("qtf_id").alias("cycle"))
    rows = done.withColumns({"link_id": F.lit(None).cast("long"), "side": F.lit(None).cast("string")}).unionByName(asked)
    rows = stored(rows.where("at is not null").withColumn("day", F.col("at").cast("date")), "moments")
    last = F.when(F.col("cycle").isNotNull(), F.struct("at", "cycle"))
    earlier = Window.partitionBy("machine").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("machine", "day").agg(F.max(last).alias("last")).select("machine", "day", F.last("last", True).over(earlier).alias("last"))
    carried = carried.where("last is not null").select("machine", "day", "last.at", "last.cycle", *(F.lit(None).cast(t).alias(c) for c, t in (("link_id", "long"), ("side", "string"))))
    order = Window.partitionBy("machine", "day").orderBy("at", F.col("cycle").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.unionByName(carried).withColumn("last", F.last(last, True).over(order)).where("link_id is not null")
    idle = (F.unix_micros("at") - F.unix_micros("last.at")) / 1_000_000
    both = found.select("link_id", "side", F.col("last.cycle").alias("cycle"), idle.alias("idle")).groupBy("link_id")
    sides = [F.max(F.when(F.col("side") == s, F.col(c))).alias(f"{s}_{name}") for s in ("src", "dst") for c, name in (("cycle", "qtf_id"), ("idle", "idle_s"))]
    at_work = F.coalesce((F.col("src_idle_s") <= IDLE_SECONDS) & (F.col("dst_idle_s") <= IDLE_SECONDS), F.lit(False))
    return both.agg(*sides).withColumn("both_at_work", at_work)


RELATION_WORK_CONTEXT_SQL = f"""
WITH c AS (SELECT qtf_qcno, qtf_time, max(qtf_id) AS qtf_id FROM ({MEASUREMENT_UPSERT_SQL}) WHERE qtf_qcno IS NOT NULL GROUP BY ALL),
w AS (SELECT l.link_id, s.qtf_id AS src_qtf_id, date_diff('microsecond', s.qtf_time, noted_at) / 1e6 AS src_idle_s,
             d.qtf_id AS dst_qtf_id, date_diff('microsecond', d.qtf_time, noted_at) / 1e6 AS dst_idle_s
      FROM machine_links l ASOF LEFT JOIN c s ON l.src = s.qtf_qcno AND l.noted_at >= s.qtf_time
      ASOF LEFT JOIN c d ON l.dst = d.qtf_qcno AND l.noted_at >= d.qtf_time)
SELECT *, coalesce(src_idle_s <= 1800 AND dst_idle_s <= 1800, false) AS both_at_work FROM w
"""
