"""Decoding, routing, deduplication and data-quality reports of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.config import DEFAULT_REGION, TOPIC_ALL, TOPIC_GEO, Region
from postlytics.functions.geo import region_decision
from postlytics.functions.time import utc_day, utc_hour
from postlytics.operators.posts import one_per_record, with_location
from postlytics.plans.frames import kept_posts, parsed, posts
from postlytics.plans.sql import DECODED_POSTS_CTE, IN_REGION_SQL, KEPT_POSTS_CTE
from postlytics.sources.payload import POST_COLUMNS


def decode_posts(spark: SparkSession, base: str) -> DataFrame:
    """Typed post rows of both topics, one per landed post record."""
    return one_per_record(posts(spark, base).select(*POST_COLUMNS))


DECODE_POSTS_SQL = "WITH " + DECODED_POSTS_CTE + """
SELECT record_id, topic, ts, post_id, created_at, lang, screen_name, text, point, ring FROM posts
"""


def reject_report(spark: SparkSession, base: str) -> DataFrame:
    """Records that are not usable posts, counted by topic and reason."""
    rejects = parsed(spark, base).where(~F.col("is_post")).select("record_id", "topic", "reason")
    return one_per_record(rejects).groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("n"))


REJECT_REPORT_SQL = "WITH " + DECODED_POSTS_CTE + """,
reasons AS (
  SELECT r.record_id, r.topic,
         CASE WHEN r.value IS NULL THEN 'null_value'
              WHEN NOT json_valid(r.value) THEN 'not_json'
              WHEN json_type(r.value) = 'OBJECT'
                   AND (json_exists(r.value, '$.limit') OR json_exists(r.value, '$.delete')) THEN 'notice'
              ELSE 'not_post' END AS reason
  FROM records r ANTI JOIN posts p USING (record_id))
SELECT topic, reason, count(*) AS n FROM reasons GROUP BY topic, reason
"""


def geo_routing(spark: SparkSession, base: str) -> DataFrame:
    """All-posts records whose payload carries non-null coordinates, unchanged."""
    routed = parsed(spark, base, TOPIC_ALL).where(F.col("has_coordinates")).select("record_id", "ts", "value")
    return one_per_record(routed)


GEO_ROUTING_SQL = """
WITH records AS (SELECT DISTINCT record_id, topic, ts, value FROM post_log WHERE topic = 'posts_all'),
objs AS (SELECT record_id, ts, value,
                CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
         FROM records)
SELECT record_id, ts, value FROM objs
WHERE json_exists(j, '$.coordinates') AND json_type(j, '$.coordinates') <> 'NULL'
"""


def _first_record_per_post(df: DataFrame) -> DataFrame:
    """One row per post_id: its earliest record (ties by record_id) and the
    number of distinct records.

    Both steps aggregate partially before their shuffle, so copies and
    resends of one post collapse map-side even if one post had a large
    share of all rows."""
    per_record = df.groupBy("post_id", "record_id").agg(F.min("ts").alias("ts"))
    first = per_record.groupBy("post_id").agg(
        F.min(F.struct("ts", "record_id")).alias("_first"),
        F.count(F.lit(1)).alias("n_records"))
    return first.select("post_id", F.col("_first.record_id").alias("record_id"),
                        F.col("_first.ts").alias("ts"), "n_records")


def dedupe_posts(spark: SparkSession, base: str) -> DataFrame:
    """One row per post of the all-posts topic: its first record and how many
    records carried it."""
    return _first_record_per_post(posts(spark, base, TOPIC_ALL).select("post_id", "record_id", "ts"))


DEDUPE_POSTS_SQL = "WITH " + DECODED_POSTS_CTE + """
SELECT post_id, arg_min(record_id, (ts, record_id)) AS record_id, min(ts) AS ts,
       count(DISTINCT record_id) AS n_records
FROM posts WHERE topic = 'posts_all' GROUP BY post_id
"""


def deleted_ids(spark: SparkSession, base: str) -> DataFrame:
    """Post ids named by delete notices in either topic."""
    return (parsed(spark, base).where(F.col("deleted_id").isNotNull())
            .select(F.col("deleted_id").alias("post_id")).distinct())


def apply_delete_notices(spark: SparkSession, base: str) -> DataFrame:
    """Unique posts with every post named by a delete notice removed.

    The anti join is planned at run time: AQE broadcasts the notice ids when
    their measured size is small and keeps a shuffle join otherwise.
    """
    unique = dedupe_posts(spark, base).select("post_id", "record_id", "ts")
    return unique.join(deleted_ids(spark, base), "post_id", "left_anti")


APPLY_DELETE_NOTICES_SQL = "WITH " + DECODED_POSTS_CTE + """,
deleted AS (
  SELECT DISTINCT TRY_CAST(json_extract_string(j, '$.delete.status.id') AS BIGINT) AS post_id
  FROM parsed WHERE json_type(j, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')),
firsts AS (
  SELECT post_id, arg_min(record_id, (ts, record_id)) AS record_id, min(ts) AS ts
  FROM posts WHERE topic = 'posts_all' GROUP BY post_id)
SELECT * FROM firsts WHERE post_id NOT IN (SELECT post_id FROM deleted WHERE post_id IS NOT NULL)
"""


def language_mix(spark: SparkSession, base: str) -> DataFrame:
    """Posts of the all-posts topic per declared language, as given."""
    langs = one_per_record(posts(spark, base, TOPIC_ALL).select("record_id", "lang"))
    return langs.groupBy("lang").agg(F.count(F.lit(1)).alias("posts"))


LANGUAGE_MIX_SQL = "WITH " + DECODED_POSTS_CTE + """
SELECT lang, count(*) AS posts FROM posts WHERE topic = 'posts_all' GROUP BY lang
"""


def geotag_share(spark: SparkSession, base: str) -> DataFrame:
    """Daily count of posts and of those with an exact point or a usable place."""
    p = posts(spark, base, TOPIC_ALL).select(
        "record_id", utc_day(F.col("ts")).alias("day"),
        F.col("point").isNotNull().cast("long").alias("_pt"),
        (F.coalesce(F.size("ring"), F.lit(0)) >= 4).cast("long").alias("_pl"))
    daily = one_per_record(p).groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("_pt").alias("with_point"), F.sum("_pl").alias("with_place"))
    return daily.withColumn("share", F.col("with_point") / F.col("posts"))


GEOTAG_SHARE_SQL = "WITH " + DECODED_POSTS_CTE + """
SELECT CAST(ts AS DATE) AS day, count(*) AS posts, count(point) AS with_point,
       count(*) FILTER (WHERE len(ring) >= 4) AS with_place,
       count(point) / count(*) AS share
FROM posts WHERE topic = 'posts_all' GROUP BY 1
"""


def region_filter_report(spark: SparkSession, base: str, region: Region = DEFAULT_REGION) -> DataFrame:
    """How the region rule decides on the posts of each topic."""
    d = posts(spark, base).select(
        "record_id", "topic", region_decision(F.col("point"), F.col("ring"), region).alias("decision"))
    return one_per_record(d).groupBy("topic", "decision").agg(F.count(F.lit(1)).alias("n"))


REGION_FILTER_REPORT_SQL = "WITH " + DECODED_POSTS_CTE + """
SELECT topic,
  CASE WHEN point IS NOT NULL THEN
         CASE WHEN point[1] BETWEEN -0.2287 AND -0.0294 AND point[2] BETWEEN 51.4110 AND 51.5755
              THEN 'point_in' ELSE 'point_out' END
       WHEN ring IS NOT NULL THEN
         CASE WHEN (""" + IN_REGION_SQL + """) THEN 'place_overlap' ELSE 'place_outside' END
       ELSE 'no_location' END AS decision,
  count(*) AS n
FROM posts GROUP BY ALL
"""


def geo_topic_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Geotagged posts missing from the geotagged topic, and geotagged-topic
    posts missing from the all-posts topic. One shuffle keyed by post_id."""
    p = posts(spark, base).select("post_id", "topic", "ts", "point")
    is_all, is_geo = F.col("topic") == TOPIC_ALL, F.col("topic") == TOPIC_GEO
    per_post = p.groupBy("post_id").agg(
        F.max(is_all & F.col("point").isNotNull()).alias("_all_geotagged"),
        F.min(F.when(is_all, F.col("ts"))).alias("_all_ts"),
        F.min(F.when(is_geo, F.col("ts"))).alias("_geo_ts"))
    missing_geo = per_post.where(F.col("_all_geotagged") & F.col("_geo_ts").isNull()).select(
        "post_id", F.lit("missing_geo").alias("issue"), F.col("_all_ts").alias("first_ts"))
    missing_all = per_post.where(F.col("_geo_ts").isNotNull() & F.col("_all_ts").isNull()).select(
        "post_id", F.lit("missing_all").alias("issue"), F.col("_geo_ts").alias("first_ts"))
    return missing_geo.unionByName(missing_all)


GEO_TOPIC_RECONCILE_SQL = "WITH " + DECODED_POSTS_CTE + """,
per_post AS (
  SELECT post_id,
         bool_or(topic = 'posts_all' AND point IS NOT NULL) AS all_geotagged,
         min(ts) FILTER (WHERE topic = 'posts_all') AS all_ts,
         min(ts) FILTER (WHERE topic = 'posts_geo') AS geo_ts
  FROM posts GROUP BY post_id)
SELECT post_id, 'missing_geo' AS issue, all_ts AS first_ts FROM per_post WHERE all_geotagged AND geo_ts IS NULL
UNION ALL
SELECT post_id, 'missing_all', geo_ts FROM per_post WHERE geo_ts IS NOT NULL AND all_ts IS NULL
"""


def late_record_report(spark: SparkSession, base: str, late_seconds: int = 60) -> DataFrame:
    """Hourly arrival-delay profile of post records per topic."""
    p = posts(spark, base).where(F.col("created_at").isNotNull()).select(
        "record_id", "topic", utc_hour(F.col("ts")).alias("hour"),
        ((F.unix_micros("ts") - F.unix_micros("created_at")) / F.lit(1e6)).alias("delay"))
    return one_per_record(p).groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("delay") > late_seconds, 1)).alias("late"),
        F.max("delay").alias("max_delay_s"))


LATE_RECORD_REPORT_SQL = "WITH " + DECODED_POSTS_CTE + """,
d AS (SELECT topic, date_trunc('hour', ts) AS hour,
             (epoch_us(ts) - epoch_us(created_at)) / 1e6 AS delay
      FROM posts WHERE created_at IS NOT NULL)
SELECT topic, hour, count(*) AS records, count(*) FILTER (WHERE delay > 60) AS late,
       max(delay) AS max_delay_s
FROM d GROUP BY topic, hour
"""


def locate_posts(spark: SparkSession, base: str) -> DataFrame:
    """One location per kept post: its exact point, else its place centre."""
    located = with_location(kept_posts(spark, base)).select("record_id", "post_id", "lon", "lat", "source")
    return one_per_record(located)


LOCATE_POSTS_SQL = "WITH " + KEPT_POSTS_CTE + """
SELECT record_id, post_id,
  CASE WHEN point IS NOT NULL THEN point[1]
       WHEN len(ring) >= 4 THEN (ring[1][1] + ring[2][1] + ring[3][1] + ring[4][1]) / 4 END AS lon,
  CASE WHEN point IS NOT NULL THEN point[2]
       WHEN len(ring) >= 4 THEN (ring[1][2] + ring[2][2] + ring[3][2] + ring[4][2]) / 4 END AS lat,
  CASE WHEN point IS NOT NULL THEN 'point' WHEN len(ring) >= 4 THEN 'place' END AS source
FROM kept
"""
