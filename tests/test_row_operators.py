"""Numbering rows in an order across partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from quaywise.operators.rows import with_positions


def test_positions_follow_the_order_and_nothing_stays_persisted(spark):
    # Made-up values with ties broken by id, spread over several partitions.
    rows = [(i, float((i * 37) % 11)) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, v double").repartition(5)
    persisted = spark.sparkContext._jsc.getPersistentRDDs().size()
    numbered = with_positions(df, [F.col("v").asc(), F.col("id").asc()])
    got = [(r.pos, r.id) for r in numbered.orderBy("pos").collect()]
    want = sorted(rows, key=lambda r: (r[1], r[0]))
    assert [p for p, _ in got] == list(range(1, len(rows) + 1))
    assert [i for _, i in got] == [i for i, _ in want]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == persisted
    assert with_positions(df.limit(0), [F.col("v")]).count() == 0
