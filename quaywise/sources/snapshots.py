"""Tables that grow by appended parts, with a commit log.

Each merge adds one part with the changed rows only; readers take the newest version of every row over all parts. From
time to time a part holds the whole table, and the parts before it are no longer read. A part counts once its log row
exists, so a job stopped while writing leaves the table as it was. Nothing is ever overwritten or deleted, so readers
that started earlier are safe; parts that are no longer read can be removed by whoever owns the folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = "version long, part string, whole boolean"


def _parts(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Version and name of the parts that make up the table, oldest first: the last whole one and those after it."""
    log = spark.read.schema(_LOG_SCHEMA).parquet
    try:
        rows = log(f"{root.rstrip('/')}/_log")
    except AnalysisException as problem:
        # Any other fault must not make a table look empty.
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    last_whole = F.max(F.when(F.col("whole"), F.col("version"))).over(Window.partitionBy())
    kept = rows.withColumn("since", last_whole).where("version > since or whole and version = since").orderBy("version")
    return [(r.version, r.part) for r in kept.collect()]


def part_count(spark: SparkSession, root: str) -> int:
    """How many parts a reader has to merge; 0 for a table without any."""
    return len(_parts(spark, root))


def last_version(spark: SparkSession, root: str) -> int:
    """The version of the newest part; 0 for a table without any."""
    return max((version for version, _ in _parts(spark, root)), default=0)


def read_parts(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """All rows of the parts that make up the table, or None when it has none yet."""
    paths = [f"{root.rstrip('/')}/{part}" for _, part in _parts(spark, root)]
    return spark.read.schema(schema).parquet(*paths) if paths else None


def commit_part(spark: SparkSession, root: str, df: DataFrame, whole: bool = False, read: int | None = None) -> None:
    """Write ``df`` as the table's next part and record it. The first part is always a whole one.

    A whole part made from the table itself takes the version that was ``read`` for it. It replaces the parts up to that
    one, and none that another writer has added since.
    """
    before, name = last_version(spark, root), f"part-{uuid.uuid4().hex}"
    df.write.parquet(f"{root.rstrip('/')}/{name}")
    row = (before + 1 if read is None else read, name, whole or not before)
    spark.createDataFrame([row], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_log")
