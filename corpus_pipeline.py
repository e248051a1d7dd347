"""From raw documents to training sequences: the stages of corpus preparation, each over all that the one before kept.

Every stage takes (spark, docs, folder) and returns documents with their columns, the last one packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.llm.jobs import TOXIC, contaminated, near_duplicate_groups, pack_documents, with_toxicity_of
from quaywise.llm.repeats import without_repeats
from quaywise.sources.stored import stored
from quaywise.sources import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents taken for toxic. Null and empty texts stay."""
    scored = with_toxicity_of(docs, spark, folder, to="__score")
    return scored.where((F.col("__score") < TOXIC) | (F.length(F.coalesce(F.trim("text"), F.lit(""))) == 0)).drop("__score")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest ``doc_id`` of each group of near-duplicates, once. Rows without an id stay.

    All null, empty and blank texts are one group.
    """
    groups = near_duplicate_groups(docs.where("doc_id is not null"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__first")).distinct()
    kept = docs.join(first, F.col("doc_id") == F.col("__first")).drop("__first").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut 50-byte strings that an earlier document has. Characters that a cut leaves incomplete go too; null texts stay null."""
    left, cut = without_repeats(docs, removed="__removed", kept="text", characters=True), F.size("__removed") > 0
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(cut, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more are benchmark passages. Null and empty texts have none and stay."""
    found = contaminated(docs, read_table(spark, folder, "benchmark")).where("contaminated").select(F.col("doc_id").alias("__found")).distinct()
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("__found")), "left_anti")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens. Null and empty texts take their end mark only."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark passages", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
