"""The legacy sentiment feed: parsing, map markers and label checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.sentiment import label_from_polarity
from postlytics.sources.legacy_feed import parse_feed
from postlytics.sources.tables import read_table

# Map marker style per sentiment label: (label, stroke colour, fill colour,
# popup title). Opacity and radius are the same for every marker.
MARKER_STYLES = [
    ("very positive", "#50cc1b", "#8bde68", "Very Positive"),
    ("positive", "#68dea3", "#c7fce2", "Positive"),
    ("neutral", "#ede742", "#fcfab3", "Neutral"),
    ("negative", "#3810eb", "#8b73f5", "Negative"),
    ("very negative", "#f01111", "#f54040", "Very Negative"),
]
MARKER_OPACITY = 0.5
MARKER_RADIUS = 200


def _messages(spark: SparkSession, base: str) -> DataFrame:
    """Feed messages, one per feed_offset (redelivered copies collapsed)."""
    return read_table(spark, base, "legacy_feed").dropDuplicates(["feed_offset"])


def parse_legacy_feed(spark: SparkSession, base: str) -> DataFrame:
    """Longitude, latitude, polarity and label of each parseable message."""
    parsed = parse_feed(_messages(spark, base))
    return parsed.where("parsed").select("feed_offset", "ts", "lon", "lat", "polarity", "label")


def unparsed_feed_messages(spark: SparkSession, base: str) -> DataFrame:
    """Side output of parse_legacy_feed: messages in neither form."""
    return parse_feed(_messages(spark, base)).where(~F.col("parsed")).select("feed_offset", "ts", "value")


PARSE_LEGACY_FEED_SQL = r"""
WITH m AS (SELECT DISTINCT feed_offset, ts, value FROM legacy_feed),
t AS (
  SELECT feed_offset, ts, value,
    regexp_extract(value, '^\(\s*\[\s*([-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*,\s*([-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\]\s*,\s*\(\s*([-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*,\s*''([^'']*)''\s*\)\s*\)$',
                   ['lon', 'lat', 'pol', 'label']) AS g,
    regexp_full_match(value, '\(\s*\[\s*([-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*,\s*([-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\]\s*,\s*\(\s*([-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*,\s*''([^'']*)''\s*\)\s*\)') AS is_tuple,
    CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM m)
SELECT feed_offset, ts, CAST(g.lon AS DOUBLE) AS lon, CAST(g.lat AS DOUBLE) AS lat,
       CAST(g.pol AS DOUBLE) AS polarity, g.label AS label
FROM t WHERE is_tuple
UNION ALL
SELECT feed_offset, ts, CAST(json_extract_string(j, '$.lon') AS DOUBLE), CAST(json_extract_string(j, '$.lat') AS DOUBLE),
       CAST(json_extract_string(j, '$.polarity') AS DOUBLE), json_extract_string(j, '$.label')
FROM t WHERE NOT is_tuple
  AND json_type(j, '$.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(j, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(j, '$.polarity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(j, '$.label') = 'VARCHAR'
"""


def sentiment_markers(spark: SparkSession, base: str) -> DataFrame:
    """A map marker per feed message, styled by its label; unknown labels
    (any other spelling or case) get no marker.

    The style table has five rows, so it is broadcast.
    """
    styles = spark.createDataFrame(MARKER_STYLES, "label string, stroke string, fill string, title string")
    feed = parse_legacy_feed(spark, base)
    marked = feed.join(F.broadcast(styles), "label", "inner")
    popup = F.concat(F.col("title"), F.lit(", "), F.col("polarity").cast("string"))
    return marked.select(
        "feed_offset", "lon", "lat", "polarity", "label", "stroke", "fill",
        F.lit(MARKER_OPACITY).alias("opacity"), F.lit(MARKER_RADIUS).cast("int").alias("radius"),
        popup.alias("popup"))


SENTIMENT_MARKERS_SQL = "WITH parsed AS (" + PARSE_LEGACY_FEED_SQL + r"""),
styles(label, stroke, fill, title) AS (VALUES
  ('very positive', '#50cc1b', '#8bde68', 'Very Positive'),
  ('positive', '#68dea3', '#c7fce2', 'Positive'),
  ('neutral', '#ede742', '#fcfab3', 'Neutral'),
  ('negative', '#3810eb', '#8b73f5', 'Negative'),
  ('very negative', '#f01111', '#f54040', 'Very Negative'))
SELECT p.feed_offset, p.lon, p.lat, p.polarity, p.label, s.stroke, s.fill,
       0.5 AS opacity, CAST(200 AS INTEGER) AS radius,
       s.title || ', ' || CAST(p.polarity AS VARCHAR) AS popup
FROM parsed p JOIN styles s ON p.label = s.label
"""


def feed_label_check(spark: SparkSession, base: str) -> DataFrame:
    """Feed messages whose label differs from the label their polarity implies."""
    feed = parse_legacy_feed(spark, base).withColumn("expected", label_from_polarity(F.col("polarity")))
    return feed.where(F.col("label") != F.col("expected")).select("feed_offset", "polarity", "label", "expected")


FEED_LABEL_CHECK_SQL = "WITH parsed AS (" + PARSE_LEGACY_FEED_SQL + r"""),
e AS (SELECT feed_offset, polarity, label,
        CASE WHEN polarity > 0.60 THEN 'very positive' WHEN polarity > 0.10 THEN 'positive'
             WHEN polarity < -0.60 THEN 'very negative' WHEN polarity < -0.10 THEN 'negative'
             ELSE 'neutral' END AS expected
      FROM parsed)
SELECT * FROM e WHERE label <> expected
"""
