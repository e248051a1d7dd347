"""The text jobs over a folder of tables: each takes (spark, folder) and returns a result per document or page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.llm.decontamination import benchmark_overlap
from quaywise.llm.html_text import with_main_text
from quaywise.llm.minmax_groups import near_duplicate_sets
from quaywise.llm.packing import Limits, pack
from quaywise.llm.passages import common_passages
from quaywise.llm.repeats import without_repeats
from quaywise.llm.simhash import near_duplicates
from quaywise.sources.stored import new_folder
from quaywise.llm.token_files import read_token_files, write_token_files
from quaywise.llm.tokens import with_token_ids
from quaywise.llm.toxicity import fit_toxicity, with_toxicity
from quaywise.sources import read_table

PACKING_TOKENIZER = "word_bpe_49k.json"
CORPUS_TOKENIZER = "byte_bpe_50k.json"
#: Ends each document's ids.
END_ID = 2
SEQUENCE = Limits(tokens=4096, segments=256, loss_tokens=4096)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 4096 tokens: one row for each piece, with its place and a checksum of its ids."""
    ids = with_token_ids(docs.select("doc_id", "text"), "text", PACKING_TOKENIZER, END_ID)
    pieces = pack(ids.withColumn("doc_tokens", F.expr("cast(octet_length(ids) div 4 as long)")), limits=SEQUENCE)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "segment")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(read_table(spark, folder, "documents"))


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents, in ascending ``doc_id``, to compressed files and list what they hold.

    The files go to a new place in the shared folder. Per document: ids before it, its ids, and their checksum.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    path = new_folder(spark, "token-files")
    write_token_files(with_token_ids(ordered, "text", CORPUS_TOKENIZER, END_ID), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Fingerprints of 4-word shingles, linked when at most 4 bits differ."""
    return near_duplicates(docs, shingle=4, distance=4)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates that it belongs to."""
    found = near_duplicate_groups(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents with their benchmark passages; contaminated ones have them in a twentieth of their words or more."""
    return benchmark_overlap(docs, items).withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs in benchmark items, and in which."""
    found = contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), "contaminated")


#: Documents that score this much are taken for toxic.
TOXIC = 0.3


def held_out() -> Column:
    """A quarter of the documents, by a checksum of their ids, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def with_toxicity_of(docs: DataFrame, spark: SparkSession, folder: str, to: str = "score") -> DataFrame:
    """Score ``docs`` with a model trained on the folder's labelled documents outside the held-out quarter."""
    labels = read_table(spark, folder, "labels").where(~held_out())
    return with_toxicity(docs, fit_toxicity(read_table(spark, folder, "documents"), labels), to=to)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, and whether it is taken for toxic."""
    scored = with_toxicity_of(read_table(spark, folder, "documents").select("doc_id", "text"), spark, folder)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = with_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that occur in an earlier one."""
    found = without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.expr("aggregate(removed, 0L, (n, r) -> n + r.end - r.start)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 40 words and more that documents share with earlier ones, up to a fifth of the words edited."""
    return common_passages(read_table(spark, folder, "documents"), words=40, similarity=0.8)


def word_pair_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that have four fifths of their word pairs in common; the smallest id of each is kept."""
    found = near_duplicate_sets(read_table(spark, folder, "documents"), shingle=2, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
