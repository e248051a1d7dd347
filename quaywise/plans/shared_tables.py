"""The classifier on other tables: line items as a stand-in measurement table, and documents.

* Line items: return flag A (label 0) against N (label 1) from four numeric
  columns, split by an md5 hash of the item's key columns. The features
  barely differ between flags, so accuracy near one half is the right answer.
* Documents: the language of a document from counts of the 200 tokens that
  occur most often in the training documents. This is a problem the
  classifier can learn, so its accuracy shows that fitting and scoring work.
  Token counts stay in long form (one row per document and vocabulary token)
  and meet the model through a join with its bounded parameter table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.functions.columns import unit_hash
from quaywise.operators.naive_bayes import fit_naive_bayes_long, predict_long
from quaywise.plans.classify import classify, split_unit_sql
from quaywise.session import materialize, release
from quaywise.sources.tables import read_table

ITEM_FEATURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
ITEM_KEY = ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey"]
FLAG_LABELS = {"A": 0.0, "N": 1.0}
VOCABULARY_SIZE = 200


def lineitem_nb_accuracy(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Held-out accuracy of telling return flag A from N by four numeric columns."""
    items = read_table(spark, folder, "lineitem")
    return classify(items, FLAG_LABELS, ITEM_FEATURES, seed=seed, key="l_returnflag", split_by=ITEM_KEY).summary


_ITEM_SPLIT = (
    "('0x' || substr(md5('42|' || l_orderkey::VARCHAR || '|' || l_linenumber::VARCHAR || '|' "
    "|| l_partkey::VARCHAR || '|' || l_suppkey::VARCHAR), 1, 8))::BIGINT / 4294967296.0"
)

LINEITEM_NB_ACCURACY_SQL = f"""
WITH labelled AS (
  SELECT CASE l_returnflag WHEN 'A' THEN 0 ELSE 1 END AS label,
         l_quantity AS x1, l_extendedprice AS x2, l_discount AS x3, l_tax AS x4,
         CASE WHEN {_ITEM_SPLIT} < 0.6 THEN 'train' ELSE 'test' END AS side
  FROM lineitem WHERE l_returnflag IN ('A', 'N')
    AND l_quantity >= 0 AND l_extendedprice >= 0 AND l_discount >= 0 AND l_tax >= 0
    AND NOT isnan(l_quantity) AND NOT isnan(l_extendedprice) AND NOT isnan(l_discount) AND NOT isnan(l_tax)),
sums AS (SELECT label, count(*) AS n, sum(x1) AS s1, sum(x2) AS s2, sum(x3) AS s3, sum(x4) AS s4
         FROM labelled WHERE side = 'train' GROUP BY label),
m AS (SELECT label, ln((n + 1.0) / ((SELECT sum(n) FROM sums) + (SELECT count(*) FROM sums))) AS p,
             ln((s1 + 1.0) / (s1 + s2 + s3 + s4 + 4.0)) AS t1, ln((s2 + 1.0) / (s1 + s2 + s3 + s4 + 4.0)) AS t2,
             ln((s3 + 1.0) / (s1 + s2 + s3 + s4 + 4.0)) AS t3, ln((s4 + 1.0) / (s1 + s2 + s3 + s4 + 4.0)) AS t4
      FROM sums),
s AS (SELECT l.label,
        (SELECT p + l.x1 * t1 + l.x2 * t2 + l.x3 * t3 + l.x4 * t4 FROM m WHERE label = 0) AS s0,
        (SELECT p + l.x1 * t1 + l.x2 * t2 + l.x3 * t3 + l.x4 * t4 FROM m WHERE label = 1) AS s1
      FROM labelled l WHERE side = 'test')
SELECT (SELECT count(*) FROM labelled WHERE side = 'train') AS n_train, count(*) AS n_test,
       count(*) FILTER (WHERE (CASE WHEN s0 >= s1 THEN 0 ELSE 1 END) = label) AS n_correct,
       count(*) FILTER (WHERE (CASE WHEN s0 >= s1 THEN 0 ELSE 1 END) = label) / count(*)::DOUBLE AS accuracy
FROM s
"""


def document_tokens(docs: DataFrame) -> DataFrame:
    """One row per token occurrence: text lower-cased and split on runs of white space."""
    words = F.explode(F.split(F.lower(F.col("text")), r"(?U)\s+"))
    return docs.select("doc_id", "lang", "side", words.alias("token")).where(F.col("token") != "")


def documents_lang_nb(spark: SparkSession, folder: str, seed: int = 42, vocabulary: int = VOCABULARY_SIZE) -> DataFrame:
    """Held-out accuracy of predicting a document's language from its vocabulary token counts."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    docs = docs.withColumn("side", F.when(unit_hash("doc_id", seed=seed) < 0.6, "train").otherwise("test"))
    tokens = document_tokens(docs)
    top = (
        tokens.where(F.col("side") == "train")
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("token"))
        .limit(vocabulary)
    )
    vocab_list = [r[0] for r in top.collect()]
    # The vocabulary has at most `vocabulary` rows, so it is broadcast. Only its tokens are
    # counted per document, and those counts are kept for fitting and scoring.
    vocab = spark.createDataFrame([(t,) for t in vocab_list], "token string")
    counts = materialize(
        tokens.join(F.broadcast(vocab), "token", "left_semi")
        .groupBy("doc_id", "lang", "side", "token")
        .agg(F.count(F.lit(1)).cast("double").alias("n"))
    )
    langs = sorted(r[0] for r in docs.where(F.col("side") == "train").select("lang").distinct().collect())
    index = F.create_map(*[x for i, lang in enumerate(langs) for x in (F.lit(lang), F.lit(float(i)))])
    train_docs = docs.where(F.col("side") == "train").select("doc_id", index[F.col("lang")].alias("label"))
    train_counts = counts.where(F.col("side") == "train").select(index[F.col("lang")].alias("label"), "token", "n")
    model = fit_naive_bayes_long(train_docs, train_counts, "label", "token", "n", vocab_list, 1.0)
    test_docs = docs.where(F.col("side") == "test").select("doc_id", "lang")
    test_counts = counts.where(F.col("side") == "test").select("doc_id", "token", "n")
    scored = predict_long(spark, model, test_docs, test_counts, "doc_id", "token", "n")
    names = F.create_map(*[x for i, lang in enumerate(langs) for x in (F.lit(float(i)), F.lit(lang))])
    hit = names[F.col("prediction")] == F.col("lang")
    n = F.count(F.lit(1))
    summary = scored.agg(
        n.alias("n_test"),
        F.count_if(hit).alias("n_correct"),
        F.try_divide(F.count_if(hit).cast("double"), n.cast("double")).alias("accuracy"),
    )
    # The one-row summary is computed before the kept token counts are dropped.
    result = spark.createDataFrame(summary.collect(), summary.schema)
    release(counts)
    return result


def flag_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Line items as a stand-in machine table: one vertex per return flag with its
    row count and mean quantity."""
    items = read_table(spark, folder, "lineitem").select("l_returnflag", "l_quantity")
    return (
        items.where(F.col("l_returnflag").isNotNull())
        .groupBy(F.col("l_returnflag").alias("id"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(F.when(~F.isnan("l_quantity"), F.col("l_quantity"))).alias("mean_quantity"))
    )


__all__ = ["documents_lang_nb", "flag_vertices", "lineitem_nb_accuracy", "split_unit_sql"]
