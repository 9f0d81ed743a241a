"""Reply threads: from each post up to the one that started it all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.config import shared_root
from postlytics.plans.frames import posts
from postlytics.plans.sql import DECODED_POSTS_CTE
from postlytics.sources.tables import read_table


def thread_roots(links: DataFrame) -> DataFrame:
    """The root of every answering post: post_id, root_id and depth, the links between them.

    ``links`` leads from each post_id, unique, to one smaller reply_to_id. Every
    round doubles the distance that posts look up, so a chain of a thousand
    replies takes ten rounds. Posts that have found their root take no part in
    further rounds except as steps of others.
    """
    shared_root(links.sparkSession)
    up = links.select("post_id", F.col("reply_to_id").alias("root_id"), F.lit(1).alias("depth"))
    starts = links.select(F.col("reply_to_id").alias("root_id")).distinct().join(links.select(F.col("post_id").alias("root_id")), "root_id", "left_anti")
    up = up.join(starts.withColumn("found", F.lit(True)), "root_id", "left").select("post_id", "root_id", "depth", F.coalesce("found", F.lit(False)).alias("found")).checkpoint()
    while not up.where("not found").isEmpty():
        above = up.select(F.col("post_id").alias("root_id"), F.col("root_id").alias("next"), F.col("depth").alias("more"), F.col("found").alias("next_found"))
        moved = up.where("not found").join(above, "root_id").select("post_id", F.col("next").alias("root_id"), (F.col("depth") + F.col("more")).alias("depth"), F.col("next_found").alias("found"))
        up = up.where("found").unionByName(moved).checkpoint()
    return up.drop("found")


def reply_threads(spark: SparkSession, base: str) -> DataFrame:
    """Posts, depth and distinct authors of every reply thread, named by its root.

    Posts that the log does not hold count in posts and depth but add no
    author. Links that don't lead to an older post are ignored.
    """
    links = read_table(spark, base, "post_replies").where("reply_to_id < post_id").dropDuplicates(["post_id"]).select("post_id", "reply_to_id")
    found = thread_roots(links)
    members = found.unionByName(found.select(F.col("root_id").alias("post_id"), "root_id").distinct().withColumn("depth", F.lit(0)))
    authors = posts(spark, base).select("post_id", "screen_name").distinct().join(members, "post_id").select("root_id", "screen_name").distinct()
    threads = members.groupBy("root_id").agg(F.count(F.lit(1)).alias("posts"), F.max("depth").alias("depth"))
    named = authors.groupBy("root_id").agg(F.count(F.lit(1)).alias("authors"))
    return threads.join(named, "root_id", "left").select("root_id", "posts", "depth", F.coalesce("authors", F.lit(0)).alias("authors"))


REPLY_THREADS_SQL = "WITH RECURSIVE " + DECODED_POSTS_CTE + """,
links AS (SELECT DISTINCT post_id, reply_to_id FROM post_replies WHERE reply_to_id < post_id),
members AS (
  SELECT DISTINCT reply_to_id AS post_id, reply_to_id AS root_id, 0 AS depth FROM links WHERE reply_to_id NOT IN (SELECT post_id FROM links)
  UNION ALL
  SELECT l.post_id, m.root_id, m.depth + 1 FROM members m JOIN links l ON l.reply_to_id = m.post_id)
SELECT root_id, count(DISTINCT m.post_id) AS posts, max(depth) AS depth, count(DISTINCT p.screen_name) AS authors
FROM members m LEFT JOIN posts p USING (post_id) GROUP BY root_id
"""
