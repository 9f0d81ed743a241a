"""Sentiment of posts: scores, the map feed and sentiment reports.

Scoring runs inside the scan stage (see ``operators.sentiment``), before
copies of a record are collapsed, so the deduplicating shuffle carries the
narrow scored rows rather than post texts wherever the text is not needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.config import (
    DEFAULT_AS_OF, DEFAULT_LANGUAGES, DEFAULT_REGION, DEFAULT_WEEK_START, DEFAULT_WINDOW_SECONDS,
    TOPIC_ALL, TOPIC_GEO, Region, to_utc,
)
from postlytics.functions.geo import grid_cell, point_in_region, point_lat, point_lon
from postlytics.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE, VERY_NEGATIVE, VERY_POSITIVE
from postlytics.functions.text import HASHTAG, MENTION, pieces, token_kind
from postlytics.functions.time import utc_day, utc_hour
from postlytics.operators.posts import one_per_record, with_clean_text, with_location, with_place_centre
from postlytics.operators.sentiment import mean_label, score
from postlytics.plans.frames import kept_posts, lexicon, modifiers, posts, window_bounds
from postlytics.plans.sql import SCORED_KEPT_CTE, SCORED_POSTS_CTE, SCORED_TOKENS_CTE


def scored(spark: SparkSession, base: str, df: DataFrame, clean: str = "clean") -> DataFrame:
    """Add polarity and label, scored with the base folder's lexicon."""
    return score(df, lexicon(spark, base), modifiers(spark, base), clean=clean)


def post_polarity(spark: SparkSession, base: str) -> DataFrame:
    """Polarity and label of every decoded post record, both topics."""
    p = with_clean_text(posts(spark, base).select("record_id", "post_id", "text"))
    out = scored(spark, base, p).select("record_id", "post_id", "polarity", "label")
    return one_per_record(out)


POST_POLARITY_SQL = "WITH " + SCORED_POSTS_CTE + """
SELECT record_id, post_id, polarity, label FROM polarity
"""


def enrich_posts(spark: SparkSession, base: str, region: Region = DEFAULT_REGION,
                 languages: Sequence[str] = DEFAULT_LANGUAGES) -> DataFrame:
    """Author, place centre, clean text and sentiment of every kept post."""
    k = with_place_centre(kept_posts(spark, base, TOPIC_ALL, region=region, languages=languages))
    out = scored(spark, base, k).select(
        "record_id", "post_id", "ts", "screen_name", "lat", "lon", F.col("clean").alias("text"),
        "polarity", "label")
    return one_per_record(out)


ENRICH_POSTS_SQL = "WITH " + SCORED_KEPT_CTE + """
SELECT k.record_id, k.post_id, k.ts, k.screen_name,
  CASE WHEN len(k.ring) >= 4 THEN (k.ring[1][2] + k.ring[2][2] + k.ring[3][2] + k.ring[4][2]) / 4 END AS lat,
  CASE WHEN len(k.ring) >= 4 THEN (k.ring[1][1] + k.ring[2][1] + k.ring[3][1] + k.ring[4][1]) / 4 END AS lon,
  k.clean AS text, p.polarity, p.label
FROM kept k JOIN polarity p USING (record_id)
"""


def _map_rows(spark: SparkSession, base: str, start: datetime | None = None, stop: datetime | None = None,
              region: Region = DEFAULT_REGION, languages: Sequence[str] = DEFAULT_LANGUAGES) -> DataFrame:
    p = posts(spark, base, TOPIC_GEO, start, stop)
    p = p.where(F.col("point").isNotNull() & F.col("lang").isin(list(languages))
                & point_in_region(F.col("point"), region))
    p = with_clean_text(p).select(
        "record_id", "post_id", "ts", "screen_name",
        point_lon(F.col("point")).alias("lon"), point_lat(F.col("point")).alias("lat"), "clean")
    return scored(spark, base, p).withColumnRenamed("clean", "text")


def sentiment_map(spark: SparkSession, base: str, region: Region = DEFAULT_REGION,
                  languages: Sequence[str] = DEFAULT_LANGUAGES) -> DataFrame:
    """Located, scored feed of geotagged kept posts, one row per record."""
    return one_per_record(_map_rows(spark, base, region=region, languages=languages))


SENTIMENT_MAP_ROWS_CTE = SCORED_POSTS_CTE + """,
map_rows AS (
  SELECT g.record_id, g.post_id, g.ts, g.screen_name, g.point[1] AS lon, g.point[2] AS lat,
         regexp_replace(g.text, '[^\\x00-\\x7F]', '', 'g') AS text, p.polarity, p.label
  FROM posts g JOIN polarity p USING (record_id)
  WHERE g.topic = 'posts_geo' AND g.point IS NOT NULL AND g.lang IN ('en')
    AND g.point[1] BETWEEN -0.2287 AND -0.0294 AND g.point[2] BETWEEN 51.4110 AND 51.5755)
"""

SENTIMENT_MAP_SQL = "WITH " + SENTIMENT_MAP_ROWS_CTE + """
SELECT * FROM map_rows
"""


def feed_backfill(spark: SparkSession, base: str, start: datetime | str = DEFAULT_WEEK_START,
                  stop: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """The sentiment feed's rows for [start, stop), rebuilt from the log."""
    rows = _map_rows(spark, base, to_utc(start), to_utc(stop))
    return one_per_record(rows.select("record_id", "ts", "lon", "lat", "polarity", "label"))


FEED_BACKFILL_SQL = "WITH " + SENTIMENT_MAP_ROWS_CTE + """
SELECT record_id, ts, lon, lat, polarity, label FROM map_rows
WHERE ts >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-09 00:00:00+00'
"""


def recent_points(spark: SparkSession, base: str, as_of: datetime | str = DEFAULT_AS_OF,
                  span_seconds: int = 3600) -> DataFrame:
    """Sentiment points of the last ``span`` before ``as_of``."""
    start, stop = window_bounds(as_of, span_seconds)
    rows = _map_rows(spark, base, start, stop)
    return one_per_record(rows.select("record_id", "lon", "lat", "polarity", "label"))


RECENT_POINTS_SQL = "WITH " + SENTIMENT_MAP_ROWS_CTE + """
SELECT record_id, lon, lat, polarity, label FROM map_rows
WHERE ts >= TIMESTAMPTZ '2026-03-08 23:00:00+00' AND ts < TIMESTAMPTZ '2026-03-09 00:00:00+00'
"""


def located_sentiment_feed(spark: SparkSession, base: str) -> DataFrame:
    """All kept posts located by exact point or else place centre, scored.

    Location and score are columns of the same kept row, so no join is
    needed to bring them together.
    """
    k = with_location(kept_posts(spark, base)).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    out = scored(spark, base, k).select("record_id", "ts", "lon", "lat", "source", "polarity", "label")
    return one_per_record(out)


LOCATED_SENTIMENT_FEED_SQL = "WITH " + SCORED_KEPT_CTE + """,
located AS (
  SELECT record_id, ts,
    CASE WHEN point IS NOT NULL THEN point[1]
         WHEN len(ring) >= 4 THEN (ring[1][1] + ring[2][1] + ring[3][1] + ring[4][1]) / 4 END AS lon,
    CASE WHEN point IS NOT NULL THEN point[2]
         WHEN len(ring) >= 4 THEN (ring[1][2] + ring[2][2] + ring[3][2] + ring[4][2]) / 4 END AS lat,
    CASE WHEN point IS NOT NULL THEN 'point' ELSE 'place' END AS source
  FROM kept)
SELECT l.record_id, l.ts, l.lon, l.lat, l.source, p.polarity, p.label
FROM located l JOIN polarity p USING (record_id)
WHERE l.lon IS NOT NULL AND l.lat IS NOT NULL
"""


def place_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Posts, mean polarity and centre of each named place."""
    k = with_place_centre(kept_posts(spark, base, extra=("place_id",))).where(F.col("place_id").isNotNull())
    rows = one_per_record(scored(spark, base, k).select("record_id", "place_id", "polarity", "lat", "lon"))
    return rows.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("polarity").alias("mean_polarity"),
        F.max("lat").alias("lat"), F.max("lon").alias("lon"))


PLACE_SENTIMENT_SQL = "WITH " + SCORED_KEPT_CTE + """
SELECT k.place_id, count(*) AS posts, avg(p.polarity) AS mean_polarity,
  max(CASE WHEN len(k.ring) >= 4 THEN (k.ring[1][2] + k.ring[2][2] + k.ring[3][2] + k.ring[4][2]) / 4 END) AS lat,
  max(CASE WHEN len(k.ring) >= 4 THEN (k.ring[1][1] + k.ring[2][1] + k.ring[3][1] + k.ring[4][1]) / 4 END) AS lon
FROM kept k JOIN polarity p USING (record_id)
WHERE k.place_id IS NOT NULL GROUP BY k.place_id
"""


def _label_counts():
    return [F.count(F.when(F.col("label") == lab, 1)).alias(lab.replace(" ", "_"))
            for lab in (VERY_POSITIVE, POSITIVE, NEUTRAL, NEGATIVE, VERY_NEGATIVE)]


def sentiment_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Hourly count, mean polarity and label counts of kept posts."""
    k = kept_posts(spark, base).select("record_id", utc_hour(F.col("ts")).alias("hour"), "clean")
    rows = one_per_record(scored(spark, base, k).select("record_id", "hour", "polarity", "label"))
    return rows.groupBy("hour").agg(F.count(F.lit(1)).alias("posts"), F.avg("polarity").alias("mean_polarity"),
                                    *_label_counts())


SENTIMENT_BY_HOUR_SQL = "WITH " + SCORED_KEPT_CTE + """
SELECT date_trunc('hour', k.ts) AS hour, count(*) AS posts, avg(p.polarity) AS mean_polarity,
  count(*) FILTER (WHERE p.label = 'very positive') AS very_positive,
  count(*) FILTER (WHERE p.label = 'positive') AS positive,
  count(*) FILTER (WHERE p.label = 'neutral') AS neutral,
  count(*) FILTER (WHERE p.label = 'negative') AS negative,
  count(*) FILTER (WHERE p.label = 'very negative') AS very_negative
FROM kept k JOIN polarity p USING (record_id) GROUP BY 1
"""


def _token_sentiment(spark, base, kind, as_of, window_seconds):
    start, stop = window_bounds(as_of, window_seconds)
    k = kept_posts(spark, base, TOPIC_ALL, start, stop)
    tags = F.array_distinct(F.filter(pieces(F.col("clean")), lambda p: token_kind(p) == kind))
    k = k.select("record_id", "clean", tags.alias("_tokens")).where(F.size("_tokens") > 0)
    rows = one_per_record(scored(spark, base, k).select("record_id", "_tokens", "polarity"))
    per_token = rows.select(F.explode("_tokens").alias("token"), "polarity")
    return per_token.groupBy("token").agg(F.count(F.lit(1)).alias("posts"), F.avg("polarity").alias("mean_polarity"))


def hashtag_sentiment(spark: SparkSession, base: str, as_of: datetime | str = DEFAULT_AS_OF,
                      window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Mean polarity of the kept posts using each hashtag in the window."""
    return _token_sentiment(spark, base, HASHTAG, as_of, window_seconds)


def influencer_sentiment(spark: SparkSession, base: str, as_of: datetime | str = DEFAULT_AS_OF,
                         window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Mean polarity of the kept posts mentioning each account in the window."""
    return _token_sentiment(spark, base, MENTION, as_of, window_seconds)


def _token_sentiment_sql(kind: str) -> str:
    return "WITH " + SCORED_TOKENS_CTE + f""",
used AS (SELECT DISTINCT record_id, token FROM tokens
         WHERE kind = '{kind}' AND ts >= TIMESTAMPTZ '2026-03-08 00:00:00+00'
           AND ts < TIMESTAMPTZ '2026-03-09 00:00:00+00')
SELECT u.token, count(*) AS posts, avg(p.polarity) AS mean_polarity
FROM used u JOIN polarity p USING (record_id) GROUP BY u.token
"""


HASHTAG_SENTIMENT_SQL = _token_sentiment_sql("hashtag")
INFLUENCER_SENTIMENT_SQL = _token_sentiment_sql("mention")


def _cells(rows: DataFrame, cell: str) -> DataFrame:
    return rows.withColumn("grid_x", grid_cell(F.col("lon"), cell)).withColumn("grid_y", grid_cell(F.col("lat"), cell))


def area_sentiment(spark: SparkSession, base: str, as_of: datetime | str = DEFAULT_AS_OF,
                   window_seconds: int = DEFAULT_WINDOW_SECONDS, cell: str = "0.01") -> DataFrame:
    """Posts, mean polarity and label per grid cell over the window."""
    start, stop = window_bounds(as_of, window_seconds)
    rows = one_per_record(_map_rows(spark, base, start, stop).select("record_id", "lon", "lat", "polarity"))
    cells = _cells(rows, cell).withColumn("_h", F.round(F.col("polarity") * 100).cast("long"))
    agg = cells.groupBy("grid_x", "grid_y").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("polarity").alias("mean_polarity"), F.sum("_h").alias("_hs"))
    return agg.select("grid_x", "grid_y", "posts", "mean_polarity",
                      mean_label(F.col("_hs"), F.col("posts")).alias("label"))


AREA_SENTIMENT_SQL = "WITH " + SENTIMENT_MAP_ROWS_CTE + """,
cells AS (
  SELECT CAST(floor(CAST(lon AS DECIMAL(20,10)) / 0.01) AS INTEGER) AS grid_x,
         CAST(floor(CAST(lat AS DECIMAL(20,10)) / 0.01) AS INTEGER) AS grid_y,
         polarity, CAST(round(polarity * 100) AS BIGINT) AS h
  FROM map_rows
  WHERE ts >= TIMESTAMPTZ '2026-03-08 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-09 00:00:00+00'),
agg AS (SELECT grid_x, grid_y, count(*) AS posts, avg(polarity) AS mean_polarity, sum(h) AS hs
        FROM cells GROUP BY ALL),
rounded AS (SELECT *, sign(hs) * ((2 * abs(hs) + posts) // (2 * posts)) AS mh FROM agg)
SELECT grid_x, grid_y, posts, mean_polarity,
  CASE WHEN mh > 60 THEN 'very positive' WHEN mh > 10 THEN 'positive'
       WHEN mh < -60 THEN 'very negative' WHEN mh < -10 THEN 'negative' ELSE 'neutral' END AS label
FROM rounded
"""


def area_sentiment_hourly(spark: SparkSession, base: str, cell: str = "0.01") -> DataFrame:
    """Posts, mean polarity and positive/negative counts per hour and cell."""
    rows = one_per_record(_map_rows(spark, base).select("record_id", "ts", "lon", "lat", "polarity", "label"))
    cells = _cells(rows, cell).withColumn("hour", utc_hour(F.col("ts")))
    return cells.groupBy("hour", "grid_x", "grid_y").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("polarity").alias("mean_polarity"),
        F.count(F.when(F.col("label").isin(POSITIVE, VERY_POSITIVE), 1)).alias("positive"),
        F.count(F.when(F.col("label").isin(NEGATIVE, VERY_NEGATIVE), 1)).alias("negative"))


AREA_SENTIMENT_HOURLY_SQL = "WITH " + SENTIMENT_MAP_ROWS_CTE + """
SELECT date_trunc('hour', ts) AS hour,
       CAST(floor(CAST(lon AS DECIMAL(20,10)) / 0.01) AS INTEGER) AS grid_x,
       CAST(floor(CAST(lat AS DECIMAL(20,10)) / 0.01) AS INTEGER) AS grid_y,
       count(*) AS posts, avg(polarity) AS mean_polarity,
       count(*) FILTER (WHERE label IN ('positive', 'very positive')) AS positive,
       count(*) FILTER (WHERE label IN ('negative', 'very negative')) AS negative
FROM map_rows GROUP BY ALL
"""


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def polarity_quantiles(spark: SparkSession, base: str, quantiles: Sequence[float] = QUANTILES,
                       accuracy: int = 10000) -> DataFrame:
    """Approximate daily quantiles of kept-post polarity.

    ``percentile_approx`` keeps a bounded summary per day and group, merged
    across tasks; with the default accuracy the rank error is at most
    1/10000 of the day's count.
    """
    k = kept_posts(spark, base).select("record_id", utc_day(F.col("ts")).alias("day"), "clean")
    rows = one_per_record(scored(spark, base, k).select("record_id", "day", "polarity"))
    qs = list(quantiles)
    per_day = rows.groupBy("day").agg(F.percentile_approx("polarity", qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return per_day.select("day", F.explode(pairs).alias("_p")).select(
        "day", F.col("_p.q").cast("double").alias("q"), F.col("_p.value").alias("value"))
