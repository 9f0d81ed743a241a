"""Sentiment of named places from points that carry no place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.plans.feed import PARSE_LEGACY_FEED_SQL, parse_legacy_feed
from postlytics.plans.frames import posts
from postlytics.plans.sql import DECODED_POSTS_CTE

# Cells of grid level 0 are this many degrees wide; each further level halves them.
_WIDEST = 1024.0
_LEVELS = 40


def place_extents(spark: SparkSession, base: str) -> DataFrame:
    """The box around all rings of four vertices or more that posts give for a place: place_id, west, south, east, north."""
    rings = posts(spark, base, extra=("place_id",)).where("place_id is not null and size(ring) >= 4").select("place_id", "ring")
    edges = {"west": F.array_min(_axis(0)), "south": F.array_min(_axis(1)), "east": F.array_max(_axis(0)), "north": F.array_max(_axis(1))}
    boxes = rings.select("place_id", *(edge.alias(name) for name, edge in edges.items()))
    return boxes.groupBy("place_id").agg(F.min("west").alias("west"), F.min("south").alias("south"), F.max("east").alias("east"), F.max("north").alias("north"))


def _axis(i: int) -> Column:
    return F.transform("ring", lambda vertex: vertex[i])


def points_in_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """Every pair of a point (``lon``, ``lat``) and a place whose extent holds it, edges included.

    Places overlap and differ in size. Each gets the finest grid whose cells
    are no smaller than itself, so it touches four cells at most. A point looks
    into one cell of each grid in use, and only places of that cell are compared.
    """
    size = F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"))
    level = F.when(size > 0, F.least(F.floor(F.log2(_WIDEST / size)), F.lit(_LEVELS))).otherwise(_LEVELS).cast("int")
    leveled = places.withColumn("level", level)
    # At most _LEVELS numbers, whatever the number of places.
    levels = [row["level"] for row in leveled.select("level").distinct().collect()]

    def cell(at: str, level_: Column) -> Column:
        return F.floor(F.col(at) * F.pow(F.lit(2.0), level_) / _WIDEST)

    inner = (leveled.withColumn("x", F.explode(F.sequence(cell("west", F.col("level")), cell("east", F.col("level")))))
             .withColumn("y", F.explode(F.sequence(cell("south", F.col("level")), cell("north", F.col("level"))))))
    looking = points.withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
    looking = looking.withColumns({"x": cell("lon", F.col("level")), "y": cell("lat", F.col("level"))})
    inside = F.col("lon").between(F.col("west"), F.col("east")) & F.col("lat").between(F.col("south"), F.col("north"))
    return looking.join(inner, ["level", "x", "y"]).where(inside)


def feed_place_mood(spark: SparkSession, base: str) -> DataFrame:
    """Messages of the previous feed inside each named place, and their mean polarity.

    Places overlap, such as a district and its city; a point counts in each.
    Messages at the same position meet the places once.
    """
    feed = parse_legacy_feed(spark, base).groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("points"), F.sum("polarity").alias("polarity"))
    found = points_in_places(feed, place_extents(spark, base)).groupBy("place_id")
    return found.agg(F.sum("points").alias("points"), (F.sum("polarity") / F.sum("points")).alias("mean_polarity"))


FEED_PLACE_MOOD_SQL = "WITH " + DECODED_POSTS_CTE + """,
vertices AS (SELECT place_id, unnest(ring) AS v FROM posts WHERE place_id IS NOT NULL AND len(ring) >= 4),
extents AS (SELECT place_id, min(v[1]) AS west, max(v[1]) AS east, min(v[2]) AS south, max(v[2]) AS north FROM vertices GROUP BY place_id),
feed AS (""" + PARSE_LEGACY_FEED_SQL.replace("WITH m AS", "WITH messages AS").replace("FROM m)", "FROM messages)") + """)
SELECT place_id, count(*) AS points, avg(polarity) AS mean_polarity
FROM feed JOIN extents ON lon BETWEEN west AND east AND lat BETWEEN south AND north GROUP BY place_id
"""
