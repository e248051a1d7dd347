"""Jobs over the relations between people: groups of colleagues, and whom to follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaywise.operators.components import connected_components, hubs_of, joined
from quaywise.operators.graph import Graph
from quaywise.operators.rows import limit_per_key
from quaywise.session import fixed_plans
from quaywise.sources.stored import stored
from quaywise.sources.tables import read_table

#: People suggested to each person, at most.
SUGGESTIONS = 10


def related(spark: SparkSession, folder: str, relationship: str) -> DataFrame:
    """``src`` and ``dst`` of the relations of one kind, spelled exactly so, between known people."""
    relations = read_table(spark, folder, "relations").where(F.col("relationship") == relationship).select("src", "dst")
    return Graph(read_table(spark, folder, "people").select("id"), relations).usable_edges()


def colleague_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every person's group of colleagues, named by its smallest id, and the group's size.

    People belong together when a chain of colleague relations joins them, whichever way each points.
    """
    found = connected_components(related(spark, folder, "colleague").toDF("a", "b"))
    people = read_table(spark, folder, "people").select("id").distinct()
    people = people.join(found, F.col("id") == F.col("node"), "left").select("id", F.coalesce("component", "id").alias("group_id"))
    return people.join(people.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select("id", "group_id", "group_size")


COLLEAGUE_GROUPS_SQL = """
WITH RECURSIVE l AS (
  SELECT src AS a, dst AS b FROM relations WHERE relationship = 'colleague' AND src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
  UNION SELECT dst, src FROM relations WHERE relationship = 'colleague' AND src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)),
r AS (SELECT id, id AS reached FROM people UNION SELECT r.id, l.b FROM r JOIN l ON l.a = r.reached)
SELECT id, min(reached) AS group_id, count(*) AS group_size FROM r GROUP BY id
"""


def follow_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten people for each person to follow: those followed by most of the people they follow.

    Paths over one person are counted before they are shuffled. The relations that exist already take part in the same
    aggregation, which rules them out without another join.
    """
    follows = related(spark, folder, "follow").where("src != dst").distinct()
    onward = follows.select(F.col("src").alias("dst"), F.col("dst").alias("suggested_id"))
    paths = follows.join(onward, "dst").where("src != suggested_id").select("src", "suggested_id", F.lit(1).alias("path"))
    known = follows.select("src", F.col("dst").alias("suggested_id"), F.lit(None).cast("int").alias("path"))
    candidates = (
        paths.unionByName(known)
        .groupBy(F.col("src").alias("id"), "suggested_id")
        .agg(F.count("path").alias("n_common"), F.count_if(F.col("path").isNull()).alias("known"))
        .where("known = 0")
    )
    best = limit_per_key(candidates, "id", SUGGESTIONS, [F.col("n_common").desc(), F.col("suggested_id")], "pos")
    return best.select("id", F.col("pos").cast("long").alias("pos"), "suggested_id", "n_common")


FOLLOW_SUGGESTIONS_SQL = """
WITH f AS (SELECT DISTINCT src, dst FROM relations WHERE relationship = 'follow' AND src != dst
             AND src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)),
c AS (SELECT a.src AS id, b.dst AS suggested_id, count(*) AS n_common FROM f a JOIN f b ON a.dst = b.src
      WHERE a.src != b.dst AND (a.src, b.dst) NOT IN (SELECT (src, dst) FROM f) GROUP BY ALL)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY n_common DESC, suggested_id) AS pos, suggested_id, n_common
FROM c QUALIFY pos <= 10
"""


def contacts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Who knows whom, in both directions (``u``, ``v``); everybody's number ``n`` of contacts; and who has very many.

    Two known people are contacts when any relation joins them. People without contacts are left out.
    """
    relations = read_table(spark, folder, "relations").where("src != dst")
    pairs = relations.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
    pairs = Graph(read_table(spark, folder, "people").select("id"), pairs).usable_edges()
    both = stored(pairs.toDF("u", "v").unionByName(pairs.toDF("v", "u")), "contacts")
    numbers = stored(both.groupBy("u").agg(F.count("*").alias("n")), "numbers")
    total, most = numbers.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0))).first()
    return both, numbers, hubs_of(numbers, total, most)


def contact_closeness(spark: SparkSession, folder: str) -> DataFrame:
    """How many pairs of a person's contacts know each other, and their share of all such pairs.

    Each contact is kept at the end that has fewer contacts. So even a person whom everybody knows keeps few, and every three
    people who all know each other are found once.
    """
    both, numbers, hubs = contacts(spark, folder)
    sized = joined(both, numbers, hubs).select(F.col("v").alias("u"), F.struct("n", "u").alias("a"))
    sized = joined(sized, numbers, hubs).select("a", F.struct("n", "u").alias("b")).where("a < b")
    kept = stored(sized, "kept")
    wedges = kept.join(kept.withColumnRenamed("b", "c"), "a").where("b < c")
    closed = wedges.join(kept.select(F.col("a").alias("b"), F.col("b").alias("c")), ["b", "c"], "left_semi")
    linked = closed.select(F.explode(F.array("a.u", "b.u", "c.u")).alias("u")).groupBy("u").agg(F.count("*").alias("linked"))
    people = read_table(spark, folder, "people").select(F.col("id").alias("u"))
    found = people.join(numbers, "u", "left").join(linked, "u", "left").fillna(0, ["n", "linked"])
    closeness = F.when(F.col("n") > 1, 2 * F.col("linked") / (F.col("n") * (F.col("n") - 1)))
    return found.select(F.col("u").alias("id"), F.col("n").alias("n_contacts"), F.col("linked").alias("n_linked_pairs"), closeness.alias("closeness"))


CONTACT_CLOSENESS_SQL = """
WITH r AS (SELECT src, dst FROM relations WHERE src != dst AND src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)),
c AS (SELECT src AS a, dst AS b FROM r UNION SELECT dst, src FROM r),
n AS (SELECT a AS id, count(*) AS n FROM c GROUP BY a),
t AS (SELECT x.a AS id, count(*) AS n FROM c x JOIN c y ON x.a = y.a AND x.b < y.b JOIN c z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT p.id, coalesce(n.n, 0) AS n_contacts, coalesce(t.n, 0) AS n_linked_pairs,
       CASE WHEN n.n > 1 THEN coalesce(t.n, 0) / (n.n * (n.n - 1) / 2) END AS closeness
FROM people p LEFT JOIN n ON n.id = p.id LEFT JOIN t ON t.id = p.id
"""

#: Rounds of estimates between two looks at whether anything still changes.
ROUNDS = 4


def people_core(spark: SparkSession, folder: str) -> DataFrame:
    """How far inside the network each person stands, and who belongs to its core.

    A person's core number is the greatest k such that some group has them in it and gives each member k contacts inside. It
    starts as the number of contacts. In each round it falls to the greatest k for which k contacts have k or more, until
    nothing changes. Contacts are counted by their number first, so nobody's contacts have to meet in one task.
    """
    both, numbers, hubs = contacts(spark, folder)
    core, before = numbers.select("u", F.col("n").alias("k")), None
    known = both.select(F.col("v").alias("u"), F.col("u").alias("person"))
    while (now := core.agg(F.sum("k")).first()[0]) != before:
        before = now
        with fixed_plans(spark):
            for _ in range(ROUNDS):
                counted = joined(known, core, hubs).groupBy("person", "k").agg(F.count("*").alias("n"))
                upto = Window.partitionBy("person").orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, 0)
                best = counted.select(F.col("person").alias("u"), F.least("k", F.sum("n").over(upto)).alias("k"))
                core = best.groupBy("u").agg(F.max("k").alias("k"))
            core = stored(core, "core")
    found = read_table(spark, folder, "people").select(F.col("id").alias("u")).join(core, "u", "left").fillna(0, ["k"])
    most = core.agg(F.coalesce(F.max("k"), F.lit(0))).first()[0]
    return found.select(F.col("u").alias("id"), F.col("k").alias("core_number"), (F.col("k") == most).alias("in_core"))
