"""Session-level helpers: where durable intermediate data goes, and lineage cuts.

Iterative jobs (PageRank, network training) build on their own previous
results. Their lineage is cut with ``DataFrame.checkpoint()``, which writes to
the shared folder the cluster names in ``spark.checkpoint.dir``; that copy
survives the loss of any executor. When no such folder is configured, the
intermediate result is persisted instead: the lineage then stays intact, so a
lost block is recomputed rather than lost.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, or ``None`` when there is none.

    Reads ``spark.checkpoint.dir`` from the session configuration and hands it
    to the SparkContext if the context does not know it yet.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def report(job: str, counts: DataFrame) -> None:
    """Log a job's side counts, such as rows that it left out; ``counts`` has one row."""
    logging.getLogger("quaywise").info("%s: %s", job, ", ".join(f"{k} = {v}" for k, v in counts.first().asDict().items()))


def materialize(df: DataFrame, cut: bool = False) -> DataFrame:
    """Compute ``df`` once and keep it for the following steps.

    With ``cut`` and a configured checkpoint folder, the result is written
    there and its lineage dropped (``checkpoint``). Otherwise it is persisted
    in memory and on disk and the lineage is kept for recovery.
    """
    spark = df.sparkSession
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if cut and checkpoint_dir(spark):
        # The checkpoint job reads the persisted copy instead of recomputing it.
        kept.count()
        saved = kept.checkpoint(eager=True)
        kept.unpersist()
        return saved
    kept.count()
    return kept


def release(df: DataFrame | None) -> None:
    """Drop a persisted intermediate result (a no-op for checkpointed ones)."""
    if df is not None and df.is_cached:
        df.unpersist()


#: Settings for :func:`fixed_plans`. Without stage numbers in its names, generated code is compiled for one step only.
_FIXED = {"spark.sql.adaptive.enabled": "false", "spark.sql.codegen.useIdInClassName": "false"}


@contextmanager
def fixed_plans(spark: SparkSession) -> Iterator[None]:
    """Plan what runs inside without adaptive execution.

    Loops over evenly spread keys gain by it: their steps run as one job, share their generated code, and cached tables keep
    their partitioning.
    """
    before = {name: spark.conf.get(name) for name in _FIXED}
    for name, value in _FIXED.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def partition_count(spark: SparkSession) -> int:
    """The number of partitions a shuffle produces before any adaptive coalescing."""
    initial = spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
