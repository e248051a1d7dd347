"""Structured Streaming jobs over delivered measurement, relation and case files.

Every job reads a folder of Parquet deliveries as a file stream with the
declared schema, records its progress in a checkpoint folder and writes its
results so that a restart after a stop neither loses nor doubles rows:

* per-batch outputs go to ``batch=<id>`` folders written in overwrite mode,
  so a batch replayed after a failure replaces its own earlier attempt;
* each batch adds its latest versions to the current measurement table (see
  :mod:`quaywise.sources.snapshots`), whose readers take the latest of all,
  so a batch added twice changes nothing;
* stateless scoring uses Spark's file sink, which commits each batch once.

``run_*`` functions start a query on caller-given folders and return the
:class:`~pyspark.sql.streaming.StreamingQuery`; ``*_table`` functions read the
result. The ``stream_*`` jobs run a query over a bounded folder to the end
(``availableNow``) and return its final result. Given the ``root`` of an earlier
run, they go on from where it stopped.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quaywise.functions.columns import TIMERS
from quaywise.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes
from quaywise.plans.classify import score_cases_with
from quaywise.plans.loading import ROW_KEY, current_measurements, rejection_reason, upsert_measurements
from quaywise.plans.measurements import MACHINE, MACHINE_LABELS, labeled_rows, usable_timers
from quaywise.plans.quality import LATE_AFTER_SECONDS, hourly_machine_stats
from quaywise.session import report
from quaywise.sources.stored import new_folder
from quaywise.sources.tables import (
    MACHINE_LINK_SCHEMA,
    MEASUREMENT_SCHEMA,
    SCORE_CASE_SCHEMA,
    read_table,
    table_path,
)

# Size of the files taken per micro-batch when reading a delivery folder; one file at least.
BYTES_PER_BATCH = 4 << 30


def work_root(spark: SparkSession, name: str) -> str:
    """A new folder for a job's outputs and progress in the session's shared folder; it lasts as long as the application."""
    return new_folder(spark, name)


def deliveries_of(folder: str, name: str) -> str:
    """A glob over table ``name`` under ``folder``: one Parquet file or a folder of them."""
    return f"{table_path(folder, name)}*"


def read_deliveries(spark: SparkSession, path: str, schema: T.StructType, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """A stream of the Parquet files under ``path`` (or matching it), oldest first."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(path)


def read_batches(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame | None:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema.add("batch", T.LongType()))
    try:
        return reader.parquet(root)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={batch_id}")


def finish(query: StreamingQuery) -> list:
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query.recentProgress


# ------------------------------------------------------------------ upsert
def run_measurement_upsert(
    spark: SparkSession, source: str, table_root: str, progress: str, available_now: bool = True
) -> StreamingQuery:
    """Merge each micro-batch of deliveries into the current table at ``table_root``.

    A batch writes only its own latest versions.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_measurements(spark, batch, table_root)

    stream = read_deliveries(spark, source, MEASUREMENT_SCHEMA)
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", progress)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_measurement_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The current measurement table after streaming every delivery through the merge."""
    root = root or work_root(spark, "measurement-upsert")
    finish(run_measurement_upsert(spark, deliveries_of(folder, "qc_measurements"), f"{root}/table", f"{root}/progress"))
    return current_measurements(spark, f"{root}/table")


# -------------------------------------------------------------- quarantine
def run_measurement_quarantine(
    spark: SparkSession, source: str, out_root: str, progress: str, available_now: bool = True
) -> StreamingQuery:
    """Validate streamed rows into ``<out_root>/clean`` and ``<out_root>/quarantine``.

    Copies of one delivery (same ``qtf_id`` and ``qtf_loaded_at``) are
    dropped by the stream's de-duplication state, however far apart they
    arrive. That state keeps one key per delivered row and so grows with the
    table; on a cluster, run the query with the RocksDB state store provider
    (``spark.sql.streaming.stateStore.providerClass``) so the keys live on
    executor disk rather than in memory.
    """
    def split(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("reason", rejection_reason()).persist()
        write_batch(flagged.where(F.col("reason").isNull()).drop("reason"), f"{out_root}/clean", batch_id)
        write_batch(flagged.where(F.col("reason").isNotNull()), f"{out_root}/quarantine", batch_id)
        flagged.unpersist()

    stream = read_deliveries(spark, source, MEASUREMENT_SCHEMA).dropDuplicates(ROW_KEY)
    writer = stream.writeStream.foreachBatch(split).option("checkpointLocation", progress)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def clean_table(spark: SparkSession, out_root: str) -> DataFrame:
    got = read_batches(spark, f"{out_root}/clean", T.StructType(MEASUREMENT_SCHEMA.fields[:]))
    if got is None:
        return spark.createDataFrame([], MEASUREMENT_SCHEMA)
    return got.drop("batch")


def quarantine_table(spark: SparkSession, out_root: str) -> DataFrame | None:
    got = read_batches(spark, f"{out_root}/quarantine")
    return None if got is None else got.drop("batch")


def stream_measurement_quarantine(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The clean table after streaming every delivery through validation."""
    root = root or work_root(spark, "measurement-quarantine")
    finish(run_measurement_quarantine(spark, deliveries_of(folder, "qc_measurements"), f"{root}/out", f"{root}/progress"))
    return clean_table(spark, f"{root}/out")


# ------------------------------------------------------------ hourly stats
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("qtf_qcno", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("mean_x1", T.DoubleType()),
        T.StructField("mean_x2", T.DoubleType()),
        T.StructField("mean_x3", T.DoubleType()),
        T.StructField("mean_x4", T.DoubleType()),
        T.StructField("n_late", T.LongType()),
    ]
)


def run_machine_hourly_stats(
    spark: SparkSession, source: str, out_root: str, progress: str, available_now: bool = True, bytes_per_batch: int = BYTES_PER_BATCH
) -> StreamingQuery:
    """Per machine and hour of cycle time: streamed cycles and mean timers.

    Rows loaded more than two days after their cycle are late: they are
    counted beside the statistics, not in them. Files may hold cycles of any
    age, so no hour is ever taken for finished because newer cycles were seen.
    The state is one row per machine and hour, as many as the result has.
    Each batch writes the hours it changed; :func:`hourly_stats_table`
    publishes them.
    """
    stats = hourly_machine_stats(read_deliveries(spark, source, MEASUREMENT_SCHEMA, bytes_per_batch))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_root}/updates", batch_id)

    writer = stats.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", progress)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_by_batch(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Newest version of each keyed row among per-batch update outputs."""
    cols = [c for c in updates.columns if c != "batch"]
    row = F.struct(*[F.col(c) for c in cols])
    return updates.groupBy(*keys).agg(F.max_by(row, "batch").alias("__r")).select("__r.*")


def _newest_hours(spark: SparkSession, out_root: str) -> DataFrame:
    got = read_batches(spark, f"{out_root}/updates", T.StructType(HOURLY_SCHEMA.fields[:]))
    if got is None:
        return spark.createDataFrame([], HOURLY_SCHEMA)
    return latest_by_batch(got, [MACHINE, "window_start"])


def hourly_stats_table(spark: SparkSession, out_root: str, loaded_from: datetime | None = None, loaded_until: datetime | None = None) -> DataFrame:
    """The hours that can no longer change.

    An hour is final once all deliveries loaded up to two days after its end
    were streamed. ``loaded_until`` is the load time up to which deliveries
    are complete; without it the input has ended and all hours are final.
    With ``loaded_from``, the hours that were final by then are left out, so
    calls with successive times publish every hour once.
    """
    final_at = F.col("window_start") + F.expr(f"make_dt_interval(0, 1, 0, {LATE_AFTER_SECONDS})")
    hours = _newest_hours(spark, out_root).where(F.col(MACHINE).isNotNull() & (F.col("n_rows") > 0)).drop("n_late")
    if loaded_until is not None:
        hours = hours.where(final_at <= F.lit(loaded_until))
    return hours if loaded_from is None else hours.where(final_at > F.lit(loaded_from))


def late_rows_left_out(spark: SparkSession, out_root: str) -> DataFrame:
    """One row, ``n_late``: how many streamed rows were loaded too late to count."""
    return _newest_hours(spark, out_root).agg(F.coalesce(F.sum("n_late"), F.lit(0)).alias("n_late"))


def stream_machine_hourly_stats(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Hourly per-machine statistics after streaming every delivery; the count of late rows is logged."""
    root = root or work_root(spark, "machine-hourly-stats")
    finish(run_machine_hourly_stats(spark, deliveries_of(folder, "qc_measurements"), f"{root}/out", f"{root}/progress"))
    report("machine hourly statistics", late_rows_left_out(spark, f"{root}/out"))
    return hourly_stats_table(spark, f"{root}/out")


# ------------------------------------------------------------ case scoring
def fit_case_model(spark: SparkSession, measurements: DataFrame) -> NaiveBayesModel:
    """The W101/W102 model fitted once on every valid cycle."""
    rows = labeled_rows(measurements.select(MACHINE, *TIMERS), MACHINE_LABELS)
    return fit_naive_bayes(rows.where(usable_timers()), "label", TIMERS, 1.0)


def run_case_scoring(
    spark: SparkSession, model: NaiveBayesModel, source: str, out: str, progress: str, available_now: bool = True
) -> StreamingQuery:
    """Score streamed cases into a Parquet file sink, each case committed once."""
    cases = read_deliveries(spark, source, SCORE_CASE_SCHEMA)
    writer = score_cases_with(model, cases).writeStream.format("parquet").option("path", out)
    writer = writer.option("checkpointLocation", progress)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_case_scoring(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every case scored by the stream."""
    model = fit_case_model(spark, read_table(spark, folder, "qc_measurements"))
    root = root or work_root(spark, "case-scoring")
    finish(run_case_scoring(spark, model, deliveries_of(folder, "score_cases"), f"{root}/out", f"{root}/progress"))
    return spark.read.parquet(f"{root}/out")


# --------------------------------------------------------- link in-degrees
def run_link_in_degrees(
    spark: SparkSession, source: str, out_root: str, progress: str, available_now: bool = True
) -> StreamingQuery:
    """Running count of incoming relations per machine; each batch writes the counts it changed."""
    links = read_deliveries(spark, source, MACHINE_LINK_SCHEMA)
    counts = (
        links.where(F.col("dst").isNotNull())
        .groupBy(F.col("dst").alias("id"))
        .agg(F.count(F.lit(1)).alias("in_degree"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_root}/updates", batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", progress)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


IN_DEGREE_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("in_degree", T.LongType())])


def in_degree_table(spark: SparkSession, out_root: str) -> DataFrame:
    got = read_batches(spark, f"{out_root}/updates", T.StructType(IN_DEGREE_SCHEMA.fields[:]))
    if got is None:
        return spark.createDataFrame([], IN_DEGREE_SCHEMA)
    return latest_by_batch(got, ["id"])


def stream_link_in_degrees(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Incoming relations per machine after streaming every relation record."""
    root = root or work_root(spark, "link-in-degrees")
    finish(run_link_in_degrees(spark, deliveries_of(folder, "machine_links"), f"{root}/out", f"{root}/progress"))
    return in_degree_table(spark, f"{root}/out")
