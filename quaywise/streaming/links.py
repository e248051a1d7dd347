"""Relations that machines receive per day and kind, as relation records are delivered."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quaywise.session import report
from quaywise.sources.tables import MACHINE_LINK_SCHEMA, read_table
from quaywise.streaming.jobs import BYTES_PER_BATCH, deliveries_of, finish, read_batches, read_deliveries, work_root, write_batch

LINK_DELIVERY_SCHEMA = T.StructType([*MACHINE_LINK_SCHEMA.fields, T.StructField("delivered_at", T.TimestampType())])
#: Relations delivered later than this after they were noted are left out.
LATE_AFTER_DAYS = 2
COUNTS_SCHEMA = "machine_no string, day date, rel string, late boolean, n_links long"


def daily_counts(relations: DataFrame) -> DataFrame:
    """Relations by receiving machine, UTC day and kind, late ones apart. Each relation has one row."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("noted_at") / 86400).cast("int"))
    delay = F.unix_micros("delivered_at") - F.unix_micros("noted_at")
    late = F.coalesce(delay > LATE_AFTER_DAYS * 86_400_000_000, F.lit(False))
    return relations.groupBy(F.col("dst").alias("machine_no"), day.alias("day"), "rel", late.alias("late")).agg(F.count("*").alias("n_links"))


def in_time(counts: DataFrame) -> DataFrame:
    return counts.where("not late and machine_no is not null").drop("late")


def machine_daily_links(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of all delivered relations, as a batch run."""
    return in_time(daily_counts(read_table(spark, folder, "link_deliveries").dropDuplicates(["link_id"])))


MACHINE_DAILY_LINKS_SQL = """
SELECT dst AS machine_no, noted_at::DATE AS day, rel, count(DISTINCT link_id) AS n_links FROM link_deliveries
WHERE dst IS NOT NULL AND delivered_at - noted_at <= INTERVAL 2 DAY GROUP BY ALL
"""


def run_machine_daily_links(
    spark: SparkSession, source: str, out_root: str, progress: str, available_now: bool = True, bytes_per_batch: int = BYTES_PER_BATCH
) -> StreamingQuery:
    """Count streamed relations once each; every batch writes the counts of the relations that are new in it.

    The stream remembers the id of every relation, so copies are found however far apart they arrive. A batch that runs
    again after a stop replaces its own counts.
    """
    new = read_deliveries(spark, source, LINK_DELIVERY_SCHEMA, bytes_per_batch).dropDuplicates(["link_id"])
    writer = new.writeStream.foreachBatch(lambda batch, n: write_batch(daily_counts(batch), f"{out_root}/counts", n))
    writer = writer.option("checkpointLocation", progress)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _counts(spark: SparkSession, out_root: str) -> DataFrame:
    found = read_batches(spark, f"{out_root}/counts")
    return spark.createDataFrame([], COUNTS_SCHEMA) if found is None else found


def daily_links_table(
    spark: SparkSession, out_root: str, delivered_from: datetime | None = None, delivered_until: datetime | None = None
) -> DataFrame:
    """The days that can no longer change.

    A day is final once all deliveries up to two days after its end were streamed. ``delivered_until`` says up to when
    deliveries are complete; without it the input has ended. Days that were final by ``delivered_from`` are left out, so
    calls with successive times publish every day once.
    """
    days = in_time(_counts(spark, out_root)).groupBy("machine_no", "day", "rel").agg(F.sum("n_links").alias("n_links"))
    final_at = F.timestamp_seconds((F.unix_date("day") + 1 + LATE_AFTER_DAYS).cast("long") * 86400)
    if delivered_until is not None:
        days = days.where(final_at < F.lit(delivered_until))
    return days if delivered_from is None else days.where(final_at >= F.lit(delivered_from))


def late_links(spark: SparkSession, out_root: str) -> DataFrame:
    """One row, ``n_late``: relations left out because they came too late."""
    return _counts(spark, out_root).where("late").agg(F.coalesce(F.sum("n_links"), F.lit(0)).alias("n_late"))


def stream_machine_daily_links(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The counts after streaming every delivery. With the ``root`` of an earlier run, only new deliveries are read."""
    root = root or work_root(spark, "machine-daily-links")
    finish(run_machine_daily_links(spark, deliveries_of(folder, "link_deliveries"), f"{root}/out", f"{root}/progress"))
    report("daily relations", late_links(spark, f"{root}/out"))
    return daily_links_table(spark, f"{root}/out")
