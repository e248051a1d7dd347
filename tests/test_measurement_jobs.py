"""Measurement-table jobs against their SQL statements, on a clean and a dirty table set."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quaywise.functions.columns import TIMERS
from quaywise.plans import classify, loading, measurements as m, quality as q
from quaywise.sources.snapshots import part_count, read_parts
from quaywise.sources.tables import MEASUREMENT_SCHEMA, SchemaMismatchError
from tests.compare import assert_same, duck_rows

CASES = [
    (m.catalog_scan, m.CATALOG_SCAN_SQL, False),
    (m.sql_query, m.SQL_QUERY_SQL, True),
    (m.project_columns, m.PROJECT_COLUMNS_SQL, False),
    (m.filter_by_key, m.FILTER_BY_KEY_SQL, False),
    (m.rename_column, m.RENAME_COLUMN_SQL, False),
    (m.encode_labels, m.ENCODE_LABELS_SQL, False),
    (m.count_rows, m.COUNT_ROWS_SQL, False),
    (m.sort_rows, m.SORT_ROWS_SQL, True),
    (m.limit_per_key, m.LIMIT_PER_KEY_SQL, False),
    (m.top_k, m.TOP_K_SQL, True),
    (m.union_all, m.UNION_ALL_SQL, False),
    (m.labeled_points, m.LABELED_POINTS_SQL, False),
    (m.feature_arrays, m.FEATURE_ARRAYS_SQL, False),
    (q.feature_validation_report, q.FEATURE_VALIDATION_REPORT_SQL, False),
    (q.duplicate_rows_report, q.DUPLICATE_ROWS_REPORT_SQL, False),
    (q.late_rows_report, q.LATE_ROWS_REPORT_SQL, False),
    (q.machine_hourly_stats, q.MACHINE_HOURLY_STATS_SQL, False),
    (q.keyed_split_rows, q.KEYED_SPLIT_SQL, False),
    (q.feature_standardize, q.FEATURE_STANDARDIZE_SQL, False),
    (classify.nb_machine_accuracy, classify.NB_MACHINE_ACCURACY_SQL, False),
    (classify.nb_train, classify.NB_TRAIN_SQL, False),
    (classify.nb_predict, classify.NB_PREDICT_SQL, False),
    (classify.nb_confusion_matrix, classify.NB_CONFUSION_MATRIX_SQL, False),
    (classify.nb_multiclass_machines, classify.NB_MULTICLASS_MACHINES_SQL, False),
    (classify.nb_machine_kind_accuracy, classify.NB_MACHINE_KIND_ACCURACY_SQL, False),
    (classify.nb_keyed_cross_validation, classify.NB_KEYED_CROSS_VALIDATION_SQL, False),
    (classify.nb_pairwise_machines, classify.NB_PAIRWISE_MACHINES_SQL, False),
    (classify.nb_score_cases, classify.NB_SCORE_CASES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql, ordered=ordered)


def test_limit_rows_takes_stored_w101_rows(spark, odd_dir):
    out = m.limit_rows(spark, odd_dir).collect()
    _, stored = duck_rows(
        odd_dir, "SELECT qtf_id, qtf_qcno, qtf_x1, qtf_x2, qtf_x3, qtf_x4 FROM qc_measurements WHERE qtf_qcno = 'W101'"
    )
    assert len(out) == min(10, len(stored))
    pool = [tuple(r) for r in stored]
    for row in out:
        t = tuple(row)
        match = [p for p in pool if all((a == b) or (a != a and b != b) for a, b in zip(p, t))]
        assert match, f"{t} is not a stored W101 row"
        pool.remove(match[0])


def test_random_split_is_repeatable_and_near_weights(spark, odd_dir):
    a = q.random_split(spark, odd_dir, seed=7)
    b = q.random_split(spark, odd_dir, seed=7)
    ra = sorted((r.qtf_id, str(r.qtf_loaded_at), r.side) for r in a.collect())
    rb = sorted((r.qtf_id, str(r.qtf_loaded_at), r.side) for r in b.collect())
    assert ra == rb
    n = len(ra)
    n_train = sum(1 for r in ra if r[2] == "train")
    assert abs(n_train - 0.6 * n) <= 4 * (0.24 * n) ** 0.5


def test_random_split_does_not_depend_on_how_files_are_read(spark, mid_dir):
    def sides(split_bytes: str) -> list:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        out = q.random_split(spark, mid_dir)
        return out.rdd.getNumPartitions(), sorted((r.qtf_id, str(r.qtf_loaded_at), r.side) for r in out.collect())

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        whole, parts = sides("128m"), sides("64k")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert whole[0] < parts[0] and whole[1] == parts[1]


def test_keyed_split_keeps_versions_together(spark, odd_dir):
    out = q.keyed_split_rows(spark, odd_dir)
    assert out.count() > 0
    assert out.select("qtf_id", "side").distinct().groupBy("qtf_id").count().where("count > 1").count() == 0


def test_labeled_points_reports_excluded_rows(spark, odd_dir):
    n_excluded = m.labeled_points_excluded(spark, odd_dir).collect()[0][0]
    _, rows = duck_rows(
        odd_dir,
        """SELECT count(*) FROM qc_measurements WHERE qtf_qcno IN ('W101','W102') AND NOT (
           coalesce(NOT isnan(qtf_x1), false) AND coalesce(NOT isnan(qtf_x2), false)
           AND coalesce(NOT isnan(qtf_x3), false) AND coalesce(NOT isnan(qtf_x4), false))""",
    )
    assert n_excluded == rows[0][0]


def test_approx_quantiles_within_rank_bound(spark, odd_dir):
    out = {(r.qtf_qcno, r.feature): r for r in q.approx_feature_quantiles(spark, odd_dir).collect()}
    _, rows = duck_rows(
        odd_dir,
        """SELECT qtf_qcno, feature, list(value ORDER BY value) FROM (
             UNPIVOT qc_measurements ON qtf_x1, qtf_x2, qtf_x3, qtf_x4 INTO NAME feature VALUE value)
           WHERE qtf_qcno IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) GROUP BY ALL""",
    )
    assert len(out) == len(rows)
    for machine, feature, values in rows:
        got = out[(machine, feature)]
        n = len(values)
        assert got.n == n
        for p, v in ((0.5, got.q50), (0.9, got.q90), (0.99, got.q99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not a value of {machine} {feature}"
            assert any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)


def test_approx_distinct_cycles_within_five_percent(spark, odd_dir):
    out = {r.qtf_qcno: r for r in q.approx_distinct_cycles(spark, odd_dir).collect()}
    _, rows = duck_rows(
        odd_dir,
        "SELECT qtf_qcno, count(*), count(DISTINCT qtf_id) FROM qc_measurements WHERE qtf_qcno IS NOT NULL GROUP BY 1",
    )
    assert len(out) == len(rows)
    for machine, n_rows, exact in rows:
        assert out[machine].n_rows == n_rows
        assert abs(out[machine].approx_cycles - exact) <= 0.05 * exact


def test_accuracy_run_keeps_parameters_and_result_and_logs_rows_left_out(spark, small_dir, scratch_dir, caplog):
    with caplog.at_level("INFO", "quaywise"):
        out = classify.nb_machine_accuracy(spark, small_dir, root=f"{scratch_dir}/run")
    assert spark.read.parquet(f"{scratch_dir}/run/result").collect() == out.collect()
    assert spark.read.parquet(f"{scratch_dir}/run/parameters").count() == 8
    _, rows = duck_rows(small_dir, f"""SELECT count(*) FILTER (WHERE NOT coalesce({" AND ".join(f"{c} >= 0 AND NOT isnan({c})" for c in TIMERS)}, false))
        FROM qc_measurements WHERE qtf_qcno IN ('W101', 'W102')""")
    assert f"n_excluded = {rows[0][0]}" in caplog.text


def test_load_writes_clean_and_quarantined_rows_once_however_often_it_runs(spark, odd_dir, scratch_dir):
    for _ in range(2):
        clean = loading.measurement_load(spark, odd_dir, root=scratch_dir)
    assert_same(clean, odd_dir, loading.MEASUREMENT_LOAD_SQL)
    reasons = StructType([*MEASUREMENT_SCHEMA.fields, StructField("reason", StringType())])
    rejected = read_parts(spark, f"{scratch_dir}/quarantine", reasons)
    assert rejected.count() == loading.rejected_rows(m.measurements(spark, odd_dir)).count() > 0
    assert rejected.where("reason is null").isEmpty()


def test_load_refuses_files_of_another_layout(spark, scratch_dir):
    spark.range(3).withColumnRenamed("id", "qtf_id").write.parquet(f"{scratch_dir}/qc_measurements.parquet")
    with pytest.raises(SchemaMismatchError):
        loading.measurement_load(spark, scratch_dir)


def test_merges_write_their_own_rows_and_survive_any_order_and_compaction(spark, odd_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(loading, "PARTS", 3)
    rows = m.measurements(spark, odd_dir)
    table = f"{scratch_dir}/table"
    parts = rows.randomSplit([1.0] * 5, 3)
    counts = []
    for part in [*parts, parts[0]]:
        loading.upsert_measurements(spark, part, table)
        counts.append(part_count(spark, table))
    # The fourth merge makes the table whole again.
    assert counts == [1, 2, 3, 1, 2, 3]
    assert_same(loading.current_measurements(spark, table), odd_dir, loading.MEASUREMENT_UPSERT_SQL)


def test_duplicates_of_more_rows_are_dealt_over_more_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(q, "ROWS_A_TASK", 100, raising=False)
    time = F.timestamp_seconds(1767225600 + F.col("id")).alias("qtf_time")
    rows = spark.range(4000).select((F.col("id") % 1500).alias("qtf_id"), F.lit("M1").alias("qtf_qcno"), *(F.lit(1.0).alias(c) for c in TIMERS), time, time.alias("qtf_loaded_at"), F.lit("").alias("qtf_note"))
    rows.write.parquet(f"{scratch_dir}/qc_measurements.parquet")
    found = q.duplicate_rows_report(spark, scratch_dir)
    assert_same(found, scratch_dir, q.DUPLICATE_ROWS_REPORT_SQL)
    assert found.select(F.spark_partition_id()).distinct().count() > 30
