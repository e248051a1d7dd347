"""Jobs over the measurement table: reading, selecting, ordering, sampling and stacking rows.

Each job takes the session and the folder holding the tables and returns a
lazy DataFrame. The constants ending in ``_SQL`` state the same results as
standard SQL over tables registered under their names; the test suite
compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.functions.columns import TIMERS, finite, usable
from quaywise.operators.rows import (
    count_rows as count_rows_op,
    encode_labels as encode_labels_op,
    filter_keys,
    limit_per_key as limit_per_key_op,
    top_k as top_k_op,
    union_all as union_all_op,
    with_positions,
)
from quaywise.session import report
from quaywise.sources.tables import query, read_table, register_tables, scan

MEASUREMENTS = "qc_measurements"
MACHINE = "qtf_qcno"
# The two machines the classifiers tell apart, with the class number each gets.
MACHINE_LABELS = {"W101": 0.0, "W102": 1.0}
# The three busiest machines.
BUSIEST = ["W101", "W102", "W103"]
ALL_COLUMNS = [
    "qtf_id",
    "qtf_qcno",
    "qtf_x1",
    "qtf_x2",
    "qtf_x3",
    "qtf_x4",
    "qtf_time",
    "qtf_loaded_at",
    "qtf_note",
]

# The classifier's per-machine query: one machine's rows in ascending order of the third timer.
MACHINE_ROWS_QUERY = (
    "SELECT * FROM IDENTIFIER(:table) WHERE qtf_qcno = :machine ORDER BY qtf_x3"
)


def measurements(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MEASUREMENTS)


def x3_order() -> list:
    """qtf_x3 ascending, nulls first and NaN after numbers, ties by cycle id and load."""
    return [F.col("qtf_x3").asc_nulls_first(), F.col("qtf_id").asc(), F.col("qtf_loaded_at").asc()]


def catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All stored measurement rows with all columns, read by qualified catalog name."""
    (name,) = register_tables(spark, folder, [MEASUREMENTS], global_views=True)
    return scan(spark, name)


CATALOG_SCAN_SQL = "SELECT * FROM qc_measurements"


def sql_query(spark: SparkSession, folder: str, machine: str = "W101") -> DataFrame:
    """The classifier's parameterised query for one machine, with each row's place in its order."""
    register_tables(spark, folder, [MEASUREMENTS])
    rows = query(spark, MACHINE_ROWS_QUERY, table=MEASUREMENTS, machine=machine)
    return with_positions(rows, x3_order())


SQL_QUERY_SQL = """
SELECT row_number() OVER (ORDER BY qtf_x3 ASC NULLS FIRST, qtf_id, qtf_loaded_at) AS pos, *
FROM qc_measurements WHERE qtf_qcno = 'W101'
"""


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The machine number and the four timers of every row."""
    return measurements(spark, folder).select(MACHINE, *TIMERS)


PROJECT_COLUMNS_SQL = "SELECT qtf_qcno, qtf_x1, qtf_x2, qtf_x3, qtf_x4 FROM qc_measurements"


def filter_by_key(spark: SparkSession, folder: str, machines: tuple = ("W101", "W102")) -> DataFrame:
    """Rows of a set of machines, exact match, in one scan."""
    return filter_keys(measurements(spark, folder), MACHINE, list(machines))


FILTER_BY_KEY_SQL = "SELECT * FROM qc_measurements WHERE qtf_qcno IN ('W101', 'W102')"


def rename_column(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in vertex shape: the machine number as ``id`` beside the four timers."""
    return measurements(spark, folder).select(MACHINE, *TIMERS).withColumnsRenamed({MACHINE: "id"})


RENAME_COLUMN_SQL = "SELECT qtf_qcno AS id, qtf_x1, qtf_x2, qtf_x3, qtf_x4 FROM qc_measurements"


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """W101 rows labelled 0, W102 rows labelled 1, other machines dropped."""
    df = measurements(spark, folder).select("qtf_id", MACHINE, *TIMERS)
    return encode_labels_op(df, MACHINE, MACHINE_LABELS)


ENCODE_LABELS_SQL = """
SELECT qtf_id, CASE qtf_qcno WHEN 'W101' THEN 0.0 ELSE 1.0 END::DOUBLE AS label,
       qtf_x1, qtf_x2, qtf_x3, qtf_x4
FROM qc_measurements WHERE qtf_qcno IN ('W101', 'W102')
"""


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All rows and the rows of machine W101, in one pass."""
    return count_rows_op(measurements(spark, folder), F.col(MACHINE) == "W101")


COUNT_ROWS_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE qtf_qcno = 'W101') AS n_matching FROM qc_measurements
"""


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The whole table in ascending order of the third timer, each row numbered."""
    df = measurements(spark, folder).select("qtf_id", MACHINE, *TIMERS, "qtf_loaded_at")
    return with_positions(df, x3_order()).drop("qtf_loaded_at")


SORT_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY qtf_x3 ASC NULLS FIRST, qtf_id, qtf_loaded_at) AS pos,
       qtf_id, qtf_qcno, qtf_x1, qtf_x2, qtf_x3, qtf_x4
FROM qc_measurements
"""


def limit_rows(spark: SparkSession, folder: str, machine: str = "W101", n: int = 10) -> DataFrame:
    """Any ``n`` rows of one machine, as the graph and network demos sample them."""
    return (
        filter_keys(measurements(spark, folder), MACHINE, [machine])
        .select("qtf_id", MACHINE, *TIMERS)
        .limit(n)
    )


def limit_per_key(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of every machine by cycle id and load time."""
    df = measurements(spark, folder)
    order = [F.col("qtf_id").asc(), F.col("qtf_loaded_at").asc()]
    return limit_per_key_op(df, MACHINE, n, order).select(MACHINE, "rn", "qtf_id", *TIMERS)


LIMIT_PER_KEY_SQL = """
SELECT qtf_qcno, rn, qtf_id, qtf_x1, qtf_x2, qtf_x3, qtf_x4 FROM (
  SELECT *, row_number() OVER (PARTITION BY qtf_qcno ORDER BY qtf_id, qtf_loaded_at) AS rn
  FROM qc_measurements WHERE qtf_qcno IS NOT NULL) WHERE rn <= 10
"""


def top_k(spark: SparkSession, folder: str, machine: str = "W101", k: int = 20) -> DataFrame:
    """The ``k`` rows of one machine with the smallest third timer."""
    rows = filter_keys(measurements(spark, folder), MACHINE, [machine])
    return top_k_op(rows, x3_order(), k)


TOP_K_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY qtf_x3 ASC NULLS FIRST, qtf_id, qtf_loaded_at) AS pos, *
  FROM qc_measurements WHERE qtf_qcno = 'W101') WHERE pos <= 20
"""


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of W101, W102 and W103, selected separately and stacked as a bag."""
    df = measurements(spark, folder).select(MACHINE, *TIMERS)
    return union_all_op(*[filter_keys(df, MACHINE, [m]) for m in BUSIEST])


UNION_ALL_SQL = """
SELECT qtf_qcno, qtf_x1, qtf_x2, qtf_x3, qtf_x4 FROM qc_measurements WHERE qtf_qcno = 'W101'
UNION ALL SELECT qtf_qcno, qtf_x1, qtf_x2, qtf_x3, qtf_x4 FROM qc_measurements WHERE qtf_qcno = 'W102'
UNION ALL SELECT qtf_qcno, qtf_x1, qtf_x2, qtf_x3, qtf_x4 FROM qc_measurements WHERE qtf_qcno = 'W103'
"""


def labeled_rows(df: DataFrame, mapping: dict | None = None) -> DataFrame:
    """Rows of the mapped machines with their label in place of the machine number."""
    return encode_labels_op(df, MACHINE, mapping or MACHINE_LABELS)


def labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    """W101/W102 rows as (label, four-timer feature array); rows with a null or NaN timer left out.

    The number of rows left out is logged.
    """
    report("labelled points", labeled_points_excluded(spark, folder))
    rows = labeled_rows(measurements(spark, folder).select("qtf_id", MACHINE, *TIMERS))
    present = None
    for c in TIMERS:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        present = ok if present is None else present & ok
    return rows.where(present).select(
        "qtf_id", "label", F.array(*[F.col(c) for c in TIMERS]).alias("features")
    )


def labeled_points_excluded(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the W101/W102 rows left out of :func:`labeled_points` for a null or NaN timer."""
    rows = labeled_rows(measurements(spark, folder).select("qtf_id", MACHINE, *TIMERS))
    missing = None
    for c in TIMERS:
        bad = F.col(c).isNull() | F.isnan(F.col(c))
        missing = bad if missing is None else missing | bad
    return rows.agg(F.count_if(F.coalesce(missing, F.lit(True))).alias("n_excluded"))


LABELED_POINTS_SQL = """
SELECT qtf_id, CASE qtf_qcno WHEN 'W101' THEN 0.0 ELSE 1.0 END::DOUBLE AS label,
       [qtf_x1, qtf_x2, qtf_x3, qtf_x4]::DOUBLE[] AS features
FROM qc_measurements WHERE qtf_qcno IN ('W101', 'W102')
  AND qtf_x1 IS NOT NULL AND NOT isnan(qtf_x1) AND qtf_x2 IS NOT NULL AND NOT isnan(qtf_x2)
  AND qtf_x3 IS NOT NULL AND NOT isnan(qtf_x3) AND qtf_x4 IS NOT NULL AND NOT isnan(qtf_x4)
"""


def feature_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """W101/W102 rows as the network's two-element input array beside the label."""
    rows = labeled_rows(measurements(spark, folder).select("qtf_id", MACHINE, "qtf_x1", "qtf_x2"))
    return rows.where(finite("qtf_x1") & finite("qtf_x2")).select(
        "qtf_id", F.array("qtf_x1", "qtf_x2").alias("features"), "label"
    )


FEATURE_ARRAYS_SQL = """
SELECT qtf_id, [qtf_x1, qtf_x2]::DOUBLE[] AS features,
       CASE qtf_qcno WHEN 'W101' THEN 0.0 ELSE 1.0 END::DOUBLE AS label
FROM qc_measurements WHERE qtf_qcno IN ('W101', 'W102') AND isfinite(qtf_x1) AND isfinite(qtf_x2)
"""


def usable_timers():
    """True when all four timers are present, numbers and not negative."""
    ok = None
    for c in TIMERS:
        ok = usable(c) if ok is None else ok & usable(c)
    return ok
