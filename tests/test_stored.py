"""Tables written once and read again."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from quaywise.sources.stored import stored


def test_python_gets_large_values_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["size"])

    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    values = spark.range(0, 200, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("value"))
    found = [r["size"] for r in stored(values.mapInArrow(sizes, "size long"), "sizes").collect()]
    assert sum(found) > 20_000_000 and max(found) < 5_000_000
    assert spark.conf.get(key) == before
