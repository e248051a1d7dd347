"""Jobs over work cycles: unusual timers, working sessions, machines that work alike, and rules for kinds of machine.

Each job takes the latest delivered version of every cycle. The ``*_SQL`` constants state the same results as SQL.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaywise.functions.columns import TIMERS, finite, usable
from quaywise.operators.rules import fit_rules
from quaywise.plans.loading import MEASUREMENT_UPSERT_SQL, latest_versions
from quaywise.plans.measurements import MACHINE, measurements
from quaywise.session import materialize
from quaywise.sources.tables import read_table

#: A timer is unusual when it is further from the median than this many median deviations.
DEVIATIONS = 5
#: A machine that stands idle for longer ends its session.
IDLE_SECONDS = 30 * 60
#: Machines listed as stand-ins for each machine.
STAND_INS = 3


def cycles(spark: SparkSession, folder: str, with_machine: bool = True) -> DataFrame:
    """The latest version of every work cycle; by default, of those with a machine number."""
    latest = latest_versions(measurements(spark, folder))
    return latest.where(F.col(MACHINE).isNotNull()) if with_machine else latest


def start_of(seconds: int, time: str) -> Column:
    """The start of the ``seconds`` long slot that a time falls in; slots are counted from 1970 in UTC."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / seconds) * seconds)


def timers_as_rows(df: DataFrame, kept: list[str | Column]) -> DataFrame:
    """One row for each finite timer that is not negative: the ``kept`` columns, ``feature`` and ``value``."""
    pairs = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in TIMERS))
    return df.select(*kept, F.inline(pairs)).where(finite("value") & usable("value"))


def cycle_timer_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Timers far outside their machine's spread in the same hour, for maintenance review.

    A machine's cycles of one hour meet in one task; there are never more than the machine can do in an hour.
    """
    values = timers_as_rows(cycles(spark, folder), ["qtf_id", MACHINE, start_of(3600, "qtf_time").alias("hour_start")])
    group = Window.partitionBy(MACHINE, "hour_start", "feature")
    spread = values.withColumns({"n_values": F.count("*").over(group), "median": F.median("value").over(group)})
    away = F.abs(F.col("value") - F.col("median"))
    spread = spread.withColumn("abs_deviation", F.median(away).over(group)).where(away > DEVIATIONS * F.col("abs_deviation"))
    return spread.select("qtf_id", "feature", MACHINE, "hour_start", "value", "n_values", "median", "abs_deviation")


def machine_kind_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Limits on single timers that tell the kinds of machine apart, as a tree of up to seven splits.

    Counts the latest version of each cycle whose four timers are finite and not negative, if its machine number is written as
    in the machine table. If that table names a machine twice, its first kind in order counts.
    """
    valid = reduce(Column.__and__, (finite(c) & usable(c) for c in TIMERS))
    kinds = read_table(spark, folder, "machines").groupBy(F.col("machine_no").alias(MACHINE)).agg(F.min("kind").alias("kind"))
    rules = fit_rules(cycles(spark, folder).where(valid).join(kinds, MACHINE), TIMERS, "kind")
    return rules.withColumnsRenamed({"n_rows": "n_cycles", "target": "kind", "n_target": "n_kind"})


_CYCLES_SQL = f"SELECT * FROM ({MEASUREMENT_UPSERT_SQL}) WHERE qtf_qcno IS NOT NULL"

CYCLE_TIMER_OUTLIERS_SQL = f"""
WITH c AS ({_CYCLES_SQL}),
t AS (SELECT qtf_id, qtf_qcno, date_trunc('hour', qtf_time) AS hour_start,
             unnest(['qtf_x1', 'qtf_x2', 'qtf_x3', 'qtf_x4']) AS feature, unnest([qtf_x1, qtf_x2, qtf_x3, qtf_x4]) AS value FROM c),
v AS (SELECT * FROM t WHERE isfinite(value) AND value >= 0),
m AS (SELECT *, count(*) OVER g AS n_values, median(value) OVER g AS median
      FROM v WINDOW g AS (PARTITION BY qtf_qcno, hour_start, feature)),
d AS (SELECT *, median(abs(value - median)) OVER (PARTITION BY qtf_qcno, hour_start, feature) AS abs_deviation FROM m)
SELECT qtf_id, feature, qtf_qcno, hour_start, value, n_values, median, abs_deviation
FROM d WHERE abs(value - median) > 5 * abs_deviation
"""


def machine_work_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """When each machine was at work: its cycles joined until it stands idle for over 30 minutes.

    Cycles of the same half hour are never parted, so they are added up first. A machine then has at most 48 rows a
    day to put in order, however many cycles it ran. Cycles without a time are left out.
    """
    slots = (
        cycles(spark, folder)
        .where("qtf_time is not null")
        .groupBy(MACHINE, start_of(IDLE_SECONDS, "qtf_time").alias("slot"))
        .agg(F.min("qtf_time").alias("first"), F.max("qtf_time").alias("last"), F.count("*").alias("n"))
    )
    in_order = Window.partitionBy(MACHINE).orderBy("slot")
    idle = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    slots = slots.withColumn("starts", F.coalesce(idle > IDLE_SECONDS * 1_000_000, F.lit(True)).cast("int"))
    slots = slots.withColumn("session", F.sum("starts").over(in_order))
    sessions = slots.groupBy(MACHINE, "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("n_cycles")
    )
    return sessions.drop("session")


MACHINE_WORK_SESSIONS_SQL = f"""
WITH c AS ({_CYCLES_SQL}),
g AS (SELECT *, coalesce(qtf_time - lag(qtf_time) OVER (PARTITION BY qtf_qcno ORDER BY qtf_time) > INTERVAL 30 MINUTE, true) AS starts FROM c),
s AS (SELECT *, sum(starts::INT) OVER (PARTITION BY qtf_qcno ORDER BY qtf_time ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT qtf_qcno, min(qtf_time) AS session_start, max(qtf_time) AS session_end, count(*) AS n_cycles
FROM s GROUP BY qtf_qcno, session
"""


def exact_medians(values: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """``keys`` and the exact ``median`` of each group's values, which are finite and not negative.

    Values are first counted in narrow cells (a thousandth wide), which tells the cells that hold the middle ranks. Only
    the distinct values in these are put in order, so a group with a large share of all rows is never sorted in one task.
    """
    celled = values.withColumn("cell", F.floor(1000 * F.log1p(value)))
    upto = Window.partitionBy(*keys).orderBy("cell")
    cells = celled.groupBy(*keys, "cell").agg(F.count("*").alias("n"))
    cells = cells.withColumns({"upto": F.sum("n").over(upto), "all": F.sum("n").over(Window.partitionBy(*keys))})
    ranks = F.array(F.expr("(all + 1) div 2"), F.expr("all div 2 + 1"))
    cells = cells.select(*keys, "cell", (F.col("upto") - F.col("n")).alias("below"), "upto", F.explode(ranks).alias("rank"))
    middle = cells.where("rank > below and rank <= upto").groupBy(*keys, "cell", "below").agg(F.collect_list("rank").alias("ranks"))
    counted = celled.groupBy(*keys, "cell", value).agg(F.count("*").alias("n")).join(middle, [*keys, "cell"])
    place = F.col("below") + F.sum("n").over(Window.partitionBy(*keys, "cell").orderBy(value))
    found = counted.withColumn("place", place).withColumn("rank", F.explode("ranks"))
    return found.where("rank <= place and rank > place - n").groupBy(*keys).agg(F.avg(value).alias("median"))


def nearest_peers(group: pd.DataFrame) -> pd.DataFrame:
    """The nearest other machines of every machine in a group, compared block by block."""
    group = group.sort_values("machine_no")
    names, points = group["machine_no"].to_numpy(), np.stack(group["profile"].to_numpy())
    out = []
    for i, name in enumerate(names):
        away = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
        away[i] = np.inf
        for pos, j in enumerate(np.argsort(away, kind="stable")[: min(STAND_INS, len(names) - 1)], 1):
            out.append((name, pos, names[j], away[j]))
    return pd.DataFrame(out, columns=["machine_no", "pos", "peer_no", "distance"])


def machine_stand_ins(spark: SparkSession, folder: str) -> DataFrame:
    """For each machine, the three of its kind and site whose median timers are most like its own.

    Each timer counts relative to its mean over all machines. The machines of one kind at one site, one short row each,
    meet in one task.
    """
    machines = read_table(spark, folder, "machines").select("machine_no", "kind", "site")
    valid = reduce(Column.__and__, (finite(c) & usable(c) for c in TIMERS))
    medians = exact_medians(timers_as_rows(cycles(spark, folder).where(valid), [MACHINE]), [MACHINE, "feature"])
    wide = medians.groupBy(F.col(MACHINE).alias("machine_no")).pivot("feature", TIMERS).agg(F.first("median"))
    profiles = materialize(machines.join(wide, "machine_no"), cut=True)
    means = profiles.agg(*(F.avg(c).alias(c) for c in TIMERS)).first()
    # A timer that is zero everywhere tells no machines apart.
    scaled = F.array(*(F.col(c) / F.lit(means[c] or 1.0) for c in TIMERS))
    peers = profiles.where("site is not null").select("machine_no", "kind", "site", scaled.alias("profile"))
    return peers.groupBy("kind", "site").applyInPandas(nearest_peers, "machine_no string, pos long, peer_no string, distance double")


MACHINE_STAND_INS_SQL = f"""
WITH c AS ({_CYCLES_SQL}),
m AS (SELECT machine_no, kind, site, median(qtf_x1) AS a, median(qtf_x2) AS b, median(qtf_x3) AS c, median(qtf_x4) AS d
      FROM c JOIN machines ON qtf_qcno = machine_no
      WHERE isfinite(qtf_x1) AND isfinite(qtf_x2) AND isfinite(qtf_x3) AND isfinite(qtf_x4)
        AND qtf_x1 >= 0 AND qtf_x2 >= 0 AND qtf_x3 >= 0 AND qtf_x4 >= 0 GROUP BY ALL),
s AS (SELECT avg(a) AS a, avg(b) AS b, avg(c) AS c, avg(d) AS d FROM m),
p AS (SELECT m.machine_no, o.machine_no AS peer_no,
        sqrt(((m.a - o.a) / s.a) ** 2 + ((m.b - o.b) / s.b) ** 2 + ((m.c - o.c) / s.c) ** 2 + ((m.d - o.d) / s.d) ** 2) AS distance
      FROM m JOIN m o ON m.kind IS NOT DISTINCT FROM o.kind AND m.site = o.site AND m.machine_no != o.machine_no, s)
SELECT machine_no, row_number() OVER (PARTITION BY machine_no ORDER BY distance, peer_no) AS pos, peer_no, distance
FROM p QUALIFY pos <= 3
"""
