"""Points of the sentiment feed in standard web-map tiles.

At zoom level z the world is a square of 2^z by 2^z tiles. Stored points are
clustered along a curve that visits the tiles of every level one after another
(the bits of both tile numbers in turn), so any tile of any level is one stretch
of the curve, and one copy of the points serves all levels.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.plans.sentiment import SENTIMENT_MAP_ROWS_CTE, sentiment_map

MAX_ZOOM = 18
# Stored points of one tile of this level share a folder.
FOLDER_ZOOM = 13
POINTS_SCHEMA = "record_id bigint, lon double, lat double, polarity double, label string, place_on_curve bigint, folder bigint"


def _tile(zoom) -> tuple[Column, Column]:
    """Tile numbers of a point, eastwards and southwards, at a zoom level."""
    lat = F.radians("lat")
    south = (1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / math.pi) / 2
    return tuple(F.floor(at * F.pow(F.lit(2.0), zoom)).cast("int") for at in ((F.col("lon") + 180) / 360, south))


def feed_map_tiles(spark: SparkSession, base: str) -> DataFrame:
    """Every point of the sentiment feed in its tile of every zoom level."""
    points = sentiment_map(spark, base).select("record_id", "lon", "lat", "polarity", "label")
    leveled = points.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(MAX_ZOOM))))
    x, y = _tile(F.col("zoom"))
    return leveled.select("zoom", x.alias("tile_x"), y.alias("tile_y"), "record_id", "lon", "lat", "polarity", "label")


FEED_MAP_TILES_SQL = "WITH " + SENTIMENT_MAP_ROWS_CTE + """
SELECT CAST(z AS INTEGER) AS zoom, CAST(floor((lon + 180) / 360 * pow(2, z)) AS INTEGER) AS tile_x,
       CAST(floor((1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 * pow(2, z)) AS INTEGER) AS tile_y,
       record_id, lon, lat, polarity, label
FROM map_rows, range(19) AS levels(z)
"""


def _spread(number: Column) -> Column:
    """The bits of a number, each followed by a free one."""
    out = number.cast("long")
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        out = out.bitwiseOR(F.shiftleft(out, shift)).bitwiseAND(mask)
    return out


def _on_curve(x: Column, y: Column) -> Column:
    return _spread(x).bitwiseOR(F.shiftleft(_spread(y), 1))


def write_tiles(points: DataFrame, path: str) -> None:
    """Store points (record_id, lon, lat, polarity, label) so that ``read_tile`` reads little else than their tile."""
    placed = points.select("record_id", "lon", "lat", "polarity", "label", _on_curve(*_tile(F.lit(MAX_ZOOM))).alias("place_on_curve"))
    placed = placed.withColumn("folder", F.shiftright("place_on_curve", 2 * (MAX_ZOOM - FOLDER_ZOOM)))
    ordered = placed.repartitionByRange("place_on_curve").sortWithinPartitions("folder", "place_on_curve")
    ordered.write.mode("overwrite").partitionBy("folder").parquet(path)


def read_tile(spark: SparkSession, path: str, zoom: int, x: int, y: int) -> DataFrame:
    """The stored points of one tile."""
    first = sum((x >> bit & 1) << 2 * bit | (y >> bit & 1) << 2 * bit + 1 for bit in range(zoom)) << 2 * (MAX_ZOOM - zoom)
    last = first + (1 << 2 * (MAX_ZOOM - zoom)) - 1
    below = 2 * (MAX_ZOOM - FOLDER_ZOOM)
    points = spark.read.schema(POINTS_SCHEMA).parquet(path)
    found = points.where(F.col("folder").between(first >> below, last >> below) & F.col("place_on_curve").between(first, last))
    return found.select("record_id", "lon", "lat", "polarity", "label")
