"""Streaming jobs against their batch counterparts, including a restart and a full replay."""

from __future__ import annotations

import os
from datetime import datetime

from quaywise.plans import loading, quality
from quaywise.streaming import jobs
from tests.compare import normalised


def _run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def test_hourly_stats_stream_equals_batch(spark, odd_dir):
    streamed = jobs.stream_machine_hourly_stats(spark, odd_dir)
    assert normalised(streamed) == normalised(quality.machine_hourly_stats(spark, odd_dir))


def test_hourly_stats_of_shuffled_files_lose_no_row_and_publish_each_hour_once(spark, mid_dir, scratch_dir):
    source, out = os.path.join(scratch_dir, "deliveries"), os.path.join(scratch_dir, "out")
    stored = spark.read.parquet(os.path.join(mid_dir, "qc_measurements.parquet"))
    stored.repartition(5).write.parquet(source)
    query = jobs.run_machine_hourly_stats(spark, source, out, os.path.join(scratch_dir, "progress"), bytes_per_batch=1)
    _run(query)
    assert len([d for d in os.listdir(os.path.join(out, "updates")) if d.startswith("batch=")]) >= 5
    whole = normalised(quality.machine_hourly_stats(spark, mid_dir))
    assert normalised(jobs.hourly_stats_table(spark, out)) == whole
    assert jobs.late_rows_left_out(spark, out).first().n_late == stored.where(quality.is_late()).count() > 0
    # Published in three steps of complete deliveries, every hour comes once.
    times = [None, datetime(2026, 3, 1), datetime(2026, 5, 1), None]
    parts = [normalised(jobs.hourly_stats_table(spark, out, a, b)) for a, b in zip(times, times[1:], strict=False)]
    assert all(parts) and sorted(map(str, sum(map(list, parts), []))) == sorted(map(str, whole))


def test_upsert_stream_equals_batch_after_restart_and_replay(spark, odd_dir, scratch_dir):
    # Deliveries split into several files, so the stream merges them over several batches.
    source = os.path.join(scratch_dir, "deliveries")
    spark.read.parquet(os.path.join(odd_dir, "qc_measurements.parquet")).repartition(3).write.parquet(source)
    table = os.path.join(scratch_dir, "table")
    progress = os.path.join(scratch_dir, "progress")
    _run(jobs.run_measurement_upsert(spark, source, table, progress))
    first = normalised(loading.current_measurements(spark, table))
    assert first == normalised(loading.measurement_upsert(spark, odd_dir))
    # A restart from the same progress finds nothing new.
    _run(jobs.run_measurement_upsert(spark, source, table, progress))
    assert normalised(loading.current_measurements(spark, table)) == first
    # Replaying every delivery into the same table changes nothing either.
    _run(jobs.run_measurement_upsert(spark, source, table, os.path.join(scratch_dir, "progress-again")))
    assert normalised(loading.current_measurements(spark, table)) == first


def test_quarantine_stream_keeps_the_batch_clean_rows(spark, odd_dir):
    streamed = jobs.stream_measurement_quarantine(spark, odd_dir)
    assert normalised(streamed) == normalised(loading.measurement_load(spark, odd_dir))


def test_registered_streams_go_on_from_an_earlier_run(spark, odd_dir, scratch_dir):
    for job in (jobs.stream_measurement_quarantine, jobs.stream_link_in_degrees, jobs.stream_case_scoring):
        root = os.path.join(scratch_dir, job.__name__)
        first = normalised(job(spark, odd_dir, root))
        assert first and normalised(job(spark, odd_dir, root)) == first
