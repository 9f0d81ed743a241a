"""Post-level operators: decoding, deduplication and the keep rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.config import DEFAULT_LANGUAGES, DEFAULT_REGION, Region
from postlytics.functions.geo import in_region, place_centre_lat, place_centre_lon, point_lat, point_lon
from postlytics.functions.text import clean_text
from postlytics.sources.payload import decoded_posts, parse_records


def one_per_record(df: DataFrame) -> DataFrame:
    """Collapse redelivered copies: rows sharing a record_id are one record.

    Copies are identical rows, so any one of them stands for the record. The
    shuffle is keyed by record_id, which never concentrates: a record has
    only a few copies.
    """
    return df.dropDuplicates(["record_id"])


def posts_of(records: DataFrame, topic: str | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Decoded post rows of landed records, optionally of one topic.

    The topic filter is applied to the raw records so it reaches the scan.
    """
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    return decoded_posts(parse_records(records), list(extra))


def keep_rule(region: Region = DEFAULT_REGION, languages: Sequence[str] = DEFAULT_LANGUAGES) -> Column:
    """Language exactly in ``languages`` and location in the region."""
    return F.col("lang").isin(list(languages)) & in_region(F.col("point"), F.col("ring"), region)


def kept(posts: DataFrame, region: Region = DEFAULT_REGION,
         languages: Sequence[str] = DEFAULT_LANGUAGES) -> DataFrame:
    """Posts that pass the language and region rule."""
    return posts.where(keep_rule(region, languages))


def with_clean_text(posts: DataFrame, name: str = "clean") -> DataFrame:
    return posts.withColumn(name, clean_text(F.col("text")))


def with_place_centre(posts: DataFrame) -> DataFrame:
    return (posts.withColumn("lat", place_centre_lat(F.col("ring")))
            .withColumn("lon", place_centre_lon(F.col("ring"))))


def with_location(posts: DataFrame) -> DataFrame:
    """lon, lat and source: the exact point if any, else the place centre."""
    has_point = F.col("point").isNotNull()
    c_lon, c_lat = place_centre_lon(F.col("ring")), place_centre_lat(F.col("ring"))
    return posts.select(
        "*",
        F.when(has_point, point_lon(F.col("point"))).otherwise(c_lon).alias("lon"),
        F.when(has_point, point_lat(F.col("point"))).otherwise(c_lat).alias("lat"),
        F.when(has_point, F.lit("point")).when(c_lon.isNotNull(), F.lit("place")).alias("source"),
    )
