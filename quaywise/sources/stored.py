"""Tables that a job writes once and reads again.

They go to the shared folder the session names in ``spark.checkpoint.dir``, so a lost executor never
takes an intermediate result with it, and are removed when the application ends.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from quaywise.session import checkpoint_dir

#: How a table is written. A batch of large values would otherwise take a whole partition's memory, in Spark and in Python.
_WRITING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own in the shared folder; a local session without one gets a temporary folder."""
    root = checkpoint_dir(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quaywise-"))
        root = spark.sparkContext.getCheckpointDir()
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return the written table.

    The shuffle files behind it are deleted as soon as it is written, so a job's steps don't add up on disk. Python functions
    in it get batches of about 4 MB.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    before = {name: spark.conf.get(name) for name in _WRITING}
    for name, value in _WRITING.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)
