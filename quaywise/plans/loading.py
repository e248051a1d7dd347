"""Loading delivered measurement rows: validation into clean and quarantine tables, and upserts.

* :func:`load_measurements` reads a delivery with the declared schema (files
  that do not match are refused), keeps each distinct passing row once in the
  clean table and sets failing rows aside with their reason.
* :func:`upsert_measurements` merges deliveries into the current table, one
  row per work cycle, the latest delivered version winning.

Both are idempotent: rerunning after a stop rewrites the same output instead
of adding to it. Rows that share ``qtf_id`` and ``qtf_loaded_at`` are copies
of one delivery, so de-duplication keys on those two columns; it is an
aggregation with map-side combining, so a cycle delivered very many times
collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaywise.functions.columns import TIMERS
from quaywise.plans.measurements import ALL_COLUMNS, MACHINE
from quaywise.session import materialize, release
from quaywise.sources.snapshots import commit_part, last_version, part_count, read_parts
from quaywise.sources.stored import new_folder
from quaywise.sources.tables import MEASUREMENT_SCHEMA, read_declared, table_path

ROW_KEY = ["qtf_id", "qtf_loaded_at"]
#: Parts of the current table that readers merge, at most.
PARTS = 16


def rejection_reason() -> Column:
    """Why a row fails validation, or null when it passes."""
    reason = F.when(F.col(MACHINE).isNull(), F.lit("null machine number"))
    for c in TIMERS:
        reason = reason.when(F.col(c).isNull(), F.lit(f"null {c}"))
    for c in TIMERS:
        reason = reason.when(F.isnan(c), F.lit(f"NaN {c}"))
    for c in TIMERS:
        reason = reason.when(F.col(c) < 0, F.lit(f"negative {c}"))
    return reason


def validated(df: DataFrame) -> DataFrame:
    """The rows with a ``reason`` column (null for passing rows)."""
    return df.withColumn("reason", rejection_reason())


def rejected_rows(df: DataFrame) -> DataFrame:
    """Failing rows with their reason, each distinct row once."""
    return validated(df).where(F.col("reason").isNotNull()).dropDuplicates(ROW_KEY)


def load_measurements(
    spark: SparkSession, source_path: str, clean_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Validate a delivery and write the clean and quarantine tables; returns both as read back.

    Each load replaces what readers see of both tables, so running it again changes nothing.
    """
    # Rows are read, checked and rid of copies once; then each goes to its table.
    rows = materialize(validated(read_declared(spark, source_path, MEASUREMENT_SCHEMA)).dropDuplicates(ROW_KEY))
    commit_part(spark, clean_path, rows.where("reason is null").drop("reason"), whole=True)
    commit_part(spark, quarantine_path, rows.where("reason is not null"), whole=True)
    release(rows)
    reasons = T.StructType([*MEASUREMENT_SCHEMA.fields, T.StructField("reason", T.StringType())])
    return read_parts(spark, clean_path, MEASUREMENT_SCHEMA), read_parts(spark, quarantine_path, reasons)


def measurement_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the delivered rows into the tables ``clean`` and ``quarantine`` under ``root``; returns the clean one.

    Without ``root``, the tables last as long as the application.
    """
    root = root or new_folder(spark, "measurement-load")
    return load_measurements(spark, table_path(folder, "qc_measurements"), f"{root}/clean", f"{root}/quarantine")[0]


MEASUREMENT_LOAD_SQL = """
SELECT DISTINCT * FROM qc_measurements
WHERE qtf_qcno IS NOT NULL AND qtf_x1 >= 0 AND qtf_x2 >= 0 AND qtf_x3 >= 0 AND qtf_x4 >= 0
  AND NOT isnan(qtf_x1) AND NOT isnan(qtf_x2) AND NOT isnan(qtf_x3) AND NOT isnan(qtf_x4)
"""


def latest_versions(df: DataFrame) -> DataFrame:
    """One row per ``qtf_id``: the one with the greatest ``qtf_loaded_at``.

    Among rows loaded at the same time, the greatest by its other columns counts, so running a task again never
    changes the choice.
    """
    row = F.struct("qtf_loaded_at", *[c for c in ALL_COLUMNS if c not in ("qtf_id", "qtf_loaded_at")])
    return df.groupBy("qtf_id").agg(F.max(row).alias("__row")).select("qtf_id", "__row.*").select(*ALL_COLUMNS)


def current_measurements(spark: SparkSession, table_root: str) -> DataFrame:
    """The table at ``table_root``: the latest version of every cycle merged into it."""
    parts = read_parts(spark, table_root, MEASUREMENT_SCHEMA)
    if part_count(spark, table_root) == 1:
        # A part has each cycle once.
        return parts
    return spark.createDataFrame([], MEASUREMENT_SCHEMA) if parts is None else latest_versions(parts)


def upsert_measurements(spark: SparkSession, deliveries: DataFrame, table_root: str) -> DataFrame:
    """Merge ``deliveries`` into the current table at ``table_root``.

    Only the deliveries' own latest versions are written. Readers keep the latest version of each cycle, so neither an
    older version nor the same deliveries again change the table. Every ``PARTS`` merges the table is written as a whole.
    """
    commit_part(spark, table_root, latest_versions(deliveries.select(*ALL_COLUMNS)))
    if part_count(spark, table_root) > PARTS:
        read = last_version(spark, table_root)
        commit_part(spark, table_root, current_measurements(spark, table_root), whole=True, read=read)
    return current_measurements(spark, table_root)


def measurement_upsert(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """The current measurement table after merging every delivered row into it.

    Without ``table_root``, a new table is made that lasts as long as the application.
    """
    delivered = read_declared(spark, table_path(folder, "qc_measurements"), MEASUREMENT_SCHEMA)
    return upsert_measurements(spark, delivered, table_root or new_folder(spark, "measurements"))


MEASUREMENT_UPSERT_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY qtf_id ORDER BY qtf_loaded_at DESC NULLS LAST,
    {", ".join(f"{c} DESC NULLS LAST" for c in ALL_COLUMNS if c not in ("qtf_id", "qtf_loaded_at"))}) AS rn FROM qc_measurements)
WHERE rn = 1
"""
