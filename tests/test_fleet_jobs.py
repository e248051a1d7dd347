"""Fleet jobs against SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quaywise.plans import fleet
from quaywise.sources.stored import stored
from tests.compare import assert_same

CASES = [
    (fleet.fleet_month_report, fleet.FLEET_MONTH_REPORT_SQL),
    (fleet.machine_timer_drift, fleet.MACHINE_TIMER_DRIFT_SQL),
    (fleet.site_peak_load, fleet.SITE_PEAK_LOAD_SQL),
    (fleet.relation_work_context, fleet.RELATION_WORK_CONTEXT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    found = job(spark, folder)
    assert found.count() > 0
    assert_same(found, folder, f"SELECT {', '.join(found.columns)} FROM ({sql})")


def test_timer_drift_keeps_no_more_rows_than_cycles(spark, scratch_dir, monkeypatch):
    kept = []

    def counted(df, name):
        kept.append(stored(df, name))
        return kept[-1]

    monkeypatch.setattr(fleet, "stored", counted)
    n = 6000
    timers = [F.round(20 + 10 * F.rand(k) + (F.col("id") % 3 == 0).cast("int") * F.rand(9), 3).alias(f"qtf_x{k}") for k in range(1, 5)]
    time = F.timestamp_seconds(1767225600 + F.col("id") * 900).alias("qtf_time")
    rows = spark.range(n).select(F.col("id").alias("qtf_id"), F.lit("M1").alias("qtf_qcno"), *timers, time, time.alias("qtf_loaded_at"), F.lit("").alias("qtf_note"))
    rows.write.parquet(f"{scratch_dir}/qc_measurements.parquet")
    found = fleet.machine_timer_drift(spark, scratch_dir)
    assert found.count() == 8
    assert_same(found, scratch_dir, f"SELECT {', '.join(found.columns)} FROM ({fleet.MACHINE_TIMER_DRIFT_SQL})")
    assert max(k.count() for k in kept) <= n
