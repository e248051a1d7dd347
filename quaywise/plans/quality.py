"""Profiles of the delivered measurement rows: validity, repeats, lateness, spread.

All are grouped aggregations with partial aggregation on the map side, so a
machine that holds a large share of the rows costs one pre-aggregated row per
map task in the shuffle, not its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.functions.columns import TIMERS, any_nan, any_negative, any_null, finite
from quaywise.operators.split import keyed_split, random_split as random_split_op
from quaywise.plans.measurements import MACHINE, MACHINE_LABELS, labeled_rows, measurements, usable_timers
from quaywise.session import partition_count

# A row is late when it was loaded more than this long after its work cycle.
LATE_AFTER_SECONDS = 2 * 24 * 3600
# Rows whose cycles one task groups, about. Nearly every row has a cycle of its own, so this bounds a task's memory.
ROWS_A_TASK = 500_000


def delay_micros():
    """Load time minus cycle time, in microseconds."""
    return F.unix_micros("qtf_loaded_at") - F.unix_micros("qtf_time")


def feature_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine number as stored: rows, and rows with unusable timers by reason."""
    df = measurements(spark, folder)
    return df.groupBy(MACHINE).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(usable_timers()).alias("n_valid"),
        F.count_if(any_null(TIMERS)).alias("n_null"),
        F.count_if(any_nan(TIMERS)).alias("n_nan"),
        F.count_if(any_negative(TIMERS)).alias("n_negative"),
    )


FEATURE_VALIDATION_REPORT_SQL = """
SELECT qtf_qcno, count(*) AS n_rows,
  count(*) FILTER (WHERE qtf_x1 >= 0 AND qtf_x2 >= 0 AND qtf_x3 >= 0 AND qtf_x4 >= 0
                   AND NOT isnan(qtf_x1) AND NOT isnan(qtf_x2) AND NOT isnan(qtf_x3) AND NOT isnan(qtf_x4)) AS n_valid,
  count(*) FILTER (WHERE qtf_x1 IS NULL OR qtf_x2 IS NULL OR qtf_x3 IS NULL OR qtf_x4 IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(qtf_x1) OR isnan(qtf_x2) OR isnan(qtf_x3) OR isnan(qtf_x4)) AS n_nan,
  count(*) FILTER (WHERE qtf_x1 < 0 OR qtf_x2 < 0 OR qtf_x3 < 0 OR qtf_x4 < 0) AS n_negative
FROM qc_measurements GROUP BY qtf_qcno
"""


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Work cycles delivered more than once: rows, distinct loads, first and last load.

    More rows are dealt over more tasks, so none of them needs more memory for a larger table.
    """
    df = measurements(spark, folder).select("qtf_id", "qtf_loaded_at")
    df = df.repartition(max(partition_count(spark), -(-df.count() // ROWS_A_TASK)), "qtf_id")
    return (
        df.groupBy("qtf_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("qtf_loaded_at").alias("n_versions"),
            F.min("qtf_loaded_at").alias("first_loaded_at"),
            F.max("qtf_loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("n_rows") >= 2)
    )


DUPLICATE_ROWS_REPORT_SQL = """
SELECT qtf_id, count(*) AS n_rows, count(DISTINCT qtf_loaded_at) AS n_versions,
       min(qtf_loaded_at) AS first_loaded_at, max(qtf_loaded_at) AS last_loaded_at
FROM qc_measurements GROUP BY qtf_id HAVING count(*) >= 2
"""


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine number as stored: rows loaded more than two days after their cycle."""
    df = measurements(spark, folder)
    delay = delay_micros()
    return df.groupBy(MACHINE).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay > F.lit(LATE_AFTER_SECONDS * 1_000_000)).alias("n_late"),
        (F.max(delay) / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )


LATE_ROWS_REPORT_SQL = """
SELECT qtf_qcno, count(*) AS n_rows,
  count(*) FILTER (WHERE epoch_us(qtf_loaded_at) - epoch_us(qtf_time) > 172800000000) AS n_late,
  max(epoch_us(qtf_loaded_at) - epoch_us(qtf_time)) / 3600000000.0 AS max_delay_hours
FROM qc_measurements GROUP BY qtf_qcno
"""


def random_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Each row sent to train or test with probability 0.6 / 0.4, repeatable for a seed however the files are read."""
    place = [F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")]
    df = measurements(spark, folder).select("qtf_id", "qtf_loaded_at", *place)
    return random_split_op(df, (0.6, 0.4), seed, position=["file", "row"]).drop("file", "row")


def keyed_split_rows(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Each row sent to train or test by an md5 hash of its cycle id."""
    df = measurements(spark, folder).select("qtf_id", "qtf_loaded_at")
    return keyed_split(df, ["qtf_id"], (0.6, 0.4), seed)


KEYED_SPLIT_SQL = """
SELECT qtf_id, qtf_loaded_at,
  CASE WHEN ('0x' || substr(md5('42|' || qtf_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.6
       THEN 'train' ELSE 'test' END AS side
FROM qc_measurements
"""


def feature_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population standard deviation of the network's two inputs over its training rows."""
    rows = labeled_rows(measurements(spark, folder).select(MACHINE, "qtf_x1", "qtf_x2"), MACHINE_LABELS)
    rows = rows.where(finite("qtf_x1") & finite("qtf_x2"))
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"mean_{c}") for c in ("qtf_x1", "qtf_x2")],
        *[F.stddev_pop(c).alias(f"std_{c}") for c in ("qtf_x1", "qtf_x2")],
    )
    return stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.col("n").alias("n"),
                        F.col(f"mean_{c}").alias("mean"),
                        F.col(f"std_{c}").alias("std"),
                    )
                    for c in ("qtf_x1", "qtf_x2")
                ]
            )
        ).alias("s")
    ).select("s.*")


FEATURE_STANDARDIZE_SQL = """
WITH r AS (SELECT qtf_x1, qtf_x2 FROM qc_measurements
           WHERE qtf_qcno IN ('W101', 'W102') AND isfinite(qtf_x1) AND isfinite(qtf_x2))
SELECT 'qtf_x1' AS feature, count(*) AS n, avg(qtf_x1) AS mean, stddev_pop(qtf_x1) AS std FROM r
UNION ALL
SELECT 'qtf_x2', count(*), avg(qtf_x2), stddev_pop(qtf_x2) FROM r
"""


def _timer_values(df: DataFrame) -> DataFrame:
    """One row per (machine, timer name, value) for the present, non-NaN timers."""
    long = df.select(
        MACHINE,
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in TIMERS])).alias(
            "t"
        ),
    ).select(MACHINE, "t.feature", "t.value")
    return long.where(F.col(MACHINE).isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))


def approx_feature_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each timer per machine.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    aggregation is partial on the map side; its rank error is at most
    ``n / accuracy``.
    """
    values = _timer_values(measurements(spark, folder).select(MACHINE, *TIMERS))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (
        values.groupBy(MACHINE, "feature")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            MACHINE,
            "feature",
            "n",
            F.col("q")[0].alias("q50"),
            F.col("q")[1].alias("q90"),
            F.col("q")[2].alias("q99"),
        )
    )


def approx_distinct_cycles(spark: SparkSession, folder: str, relative_sd: float = 0.01) -> DataFrame:
    """Per machine: stored rows (exact) and distinct cycles (HyperLogLog++ estimate)."""
    df = measurements(spark, folder).where(F.col(MACHINE).isNotNull())
    return df.groupBy(MACHINE).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("qtf_id", relative_sd).alias("approx_cycles"),
    )


def is_late() -> Column:
    """True for rows loaded more than :data:`LATE_AFTER_SECONDS` after their cycle."""
    return delay_micros() > F.lit(LATE_AFTER_SECONDS * 1_000_000)


def hourly_machine_stats(rows: DataFrame) -> DataFrame:
    """Per machine and hour of cycle time: on-time rows, the mean of each of their timers (NaN left out), and late rows.

    Works on a batch or a streaming DataFrame. Means come from sums and
    counts, so the aggregation combines partially on every map task.
    """
    sums = [F.sum(F.when(~is_late() & ~F.isnan(c), F.col(c))).alias(f"s_{c}") for c in TIMERS]
    counts = [F.count(F.when(~is_late() & ~F.isnan(c), F.col(c))).alias(f"c_{c}") for c in TIMERS]
    return (
        rows.groupBy(F.col(MACHINE), F.window("qtf_time", "1 hour").alias("w"))
        .agg(F.count_if(~is_late()).alias("n_rows"), F.count_if(is_late()).alias("n_late"), *sums, *counts)
        .select(
            F.col(MACHINE),
            F.col("w.start").alias("window_start"),
            "n_rows",
            *[F.try_divide(F.col(f"s_{c}"), F.col(f"c_{c}").cast("double")).alias(f"mean_x{c[-1]}") for c in TIMERS],
            "n_late",
        )
    )


def machine_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine and hour of cycle time, over the stored rows that arrived on time.

    The batch counterpart of the streaming hourly statistics: rows without a
    machine number or loaded more than two days after their cycle are left
    out, as the stream leaves them out.
    """
    rows = measurements(spark, folder).select(MACHINE, "qtf_time", "qtf_loaded_at", *TIMERS)
    return hourly_machine_stats(rows.where(~is_late() & F.col(MACHINE).isNotNull())).drop("n_late")


MACHINE_HOURLY_STATS_SQL = """
SELECT qtf_qcno, date_trunc('hour', qtf_time) AS window_start, count(*) AS n_rows,
  avg(CASE WHEN NOT isnan(qtf_x1) THEN qtf_x1 END) AS mean_x1, avg(CASE WHEN NOT isnan(qtf_x2) THEN qtf_x2 END) AS mean_x2,
  avg(CASE WHEN NOT isnan(qtf_x3) THEN qtf_x3 END) AS mean_x3, avg(CASE WHEN NOT isnan(qtf_x4) THEN qtf_x4 END) AS mean_x4
FROM qc_measurements
WHERE qtf_qcno IS NOT NULL AND epoch_us(qtf_loaded_at) - epoch_us(qtf_time) <= 172800000000
GROUP BY 1, 2
"""
