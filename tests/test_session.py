"""Loops with fixed plans: joins of cached, partitioned tables move only what was aggregated; settings come back."""

from __future__ import annotations

from pyspark.sql import functions as F

from quaywise.session import fixed_plans, materialize, release


def test_join_with_an_aggregate_on_the_key_exchanges_only_the_aggregate(spark):
    # Made-up edges and per-key values.
    edges = spark.createDataFrame([(i % 7, (i * 3) % 7, 1.0) for i in range(50)], "src long, dst long, w double")
    values = spark.createDataFrame([(i, float(i)) for i in range(7)], "src long, r double")
    with fixed_plans(spark):
        kept = materialize(edges.repartition(8, "src"))
        joined = kept.join(values.groupBy("src").agg(F.sum("r").alias("r")).hint("shuffle_hash"), "src")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        # Behind the cache there is one more, which ran once.
        moved = plan.replace("REPARTITION_BY_NUM", "").count("ENSURE_REQUIREMENTS")
        got = sorted((r.src, r.dst, r.r) for r in joined.collect())
        release(kept)
    assert "ShuffledHashJoin" in plan and moved == 1
    assert got == sorted((i % 7, (i * 3) % 7, float(i % 7)) for i in range(50))
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
