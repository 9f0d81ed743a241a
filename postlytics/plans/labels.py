"""Human sentiment labels: consensus and agreement with the lexicon scorer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators.labels import consensus
from postlytics.plans.frames import posts
from postlytics.plans.sentiment import scored
from postlytics.operators.posts import with_clean_text
from postlytics.plans.sql import SCORED_POSTS_CTE
from postlytics.sources.tables import read_table


def label_consensus(spark: SparkSession, base: str) -> DataFrame:
    """One agreed label per annotated post (null on a tie for most votes)."""
    return consensus(read_table(spark, base, "post_labels"))


LABEL_CONSENSUS_SQL = """
WITH l AS (SELECT DISTINCT post_id, annotator, lower(trim(label)) AS label
           FROM post_labels WHERE label IS NOT NULL),
votes AS (SELECT post_id, label, count(*) AS v FROM l GROUP BY ALL),
per_post AS (SELECT post_id, sum(v) AS annotators, max(v) AS votes FROM votes GROUP BY post_id),
top AS (SELECT v.post_id, v.label FROM votes v JOIN per_post p ON v.post_id = p.post_id AND v.v = p.votes),
winner AS (SELECT post_id, CASE WHEN count(*) = 1 THEN min(label) END AS label FROM top GROUP BY post_id)
SELECT p.post_id, w.label, CAST(p.votes AS BIGINT) AS votes, CAST(p.annotators AS BIGINT) AS annotators,
       p.votes / p.annotators AS agreement
FROM per_post p JOIN winner w USING (post_id)
"""


def lexicon_label_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts of lexicon labels against human consensus labels.

    Only labelled posts are scored: the decoded posts are semi-joined to the
    consensus first (AQE broadcasts the consensus when it is small), then
    each post is kept once.
    """
    human = label_consensus(spark, base).where(F.col("label").isNotNull()).select(
        "post_id", F.col("label").alias("human_label"))
    p = posts(spark, base).select("post_id", "text").join(human.select("post_id"), "post_id", "left_semi")
    p = p.dropDuplicates(["post_id"])
    lex = scored(spark, base, with_clean_text(p)).select("post_id", F.col("label").alias("lexicon_label"))
    return (human.join(lex, "post_id").groupBy("human_label", "lexicon_label")
            .agg(F.count(F.lit(1)).alias("posts")))


LEXICON_LABEL_AGREEMENT_SQL = "WITH " + SCORED_POSTS_CTE + """,
l AS (SELECT DISTINCT post_id, annotator, lower(trim(label)) AS label
      FROM post_labels WHERE label IS NOT NULL),
votes AS (SELECT post_id, label, count(*) AS v FROM l GROUP BY ALL),
per_post AS (SELECT post_id, max(v) AS top FROM votes GROUP BY post_id),
top AS (SELECT v.post_id, v.label FROM votes v JOIN per_post p ON v.post_id = p.post_id AND v.v = p.top),
human AS (SELECT post_id, min(label) AS human_label FROM top GROUP BY post_id HAVING count(*) = 1),
lex AS (SELECT post_id, any_value(label) AS lexicon_label FROM polarity GROUP BY post_id)
SELECT h.human_label, x.lexicon_label, count(*) AS posts
FROM human h JOIN lex x USING (post_id) GROUP BY ALL
"""
