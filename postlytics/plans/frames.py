"""Frames that several plans start from."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.config import (
    DEFAULT_LANGUAGES, DEFAULT_REGION, DEFAULT_WINDOW_SECONDS, TOPIC_ALL, Region, to_utc, ts_literal,
)
from postlytics.operators.posts import kept, posts_of, with_clean_text
from postlytics.sources.decoded import read_decoded_log, use_decoded
from postlytics.sources.payload import decoded_posts, parse_records
from postlytics.sources.tables import post_log, read_table, spread


def landed(spark: SparkSession, base: str, topic: str | None = None,
           start: datetime | None = None, stop: datetime | None = None) -> DataFrame:
    """Raw records, with topic and time filters that reach the Parquet scan."""
    df = post_log(spark, base)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    if start is not None:
        df = df.where(F.col("ts") >= ts_literal(start))
    if stop is not None:
        df = df.where(F.col("ts") < ts_literal(stop))
    return spread(df)


def window_bounds(as_of: datetime | str, window_seconds: int = DEFAULT_WINDOW_SECONDS):
    """[start, stop) of the trailing window that ends at ``as_of``."""
    stop = to_utc(as_of)
    return stop - timedelta(seconds=window_seconds), stop


def _decoded(spark: SparkSession, base: str, topic: str | None, start: datetime | None,
             stop: datetime | None) -> DataFrame:
    """The decoded log with topic, day and time filters (partition pruning
    on topic and day, row-group skipping on ts)."""
    df = read_decoded_log(spark, base)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    if start is not None:
        df = df.where((F.col("day") >= F.lit(to_utc(start).date())) & (F.col("ts") >= ts_literal(start)))
    if stop is not None:
        df = df.where((F.col("day") <= F.lit(to_utc(stop).date())) & (F.col("ts") < ts_literal(stop)))
    return df.drop("day")


def parsed(spark: SparkSession, base: str, topic: str | None = None,
           start: datetime | None = None, stop: datetime | None = None) -> DataFrame:
    """Landed records with their parsed columns (see ``parse_records``),
    from the decoded log when the session asks for it."""
    if use_decoded(spark):
        return _decoded(spark, base, topic, start, stop)
    return parse_records(landed(spark, base, topic, start, stop))


def posts(spark: SparkSession, base: str, topic: str | None = None,
          start: datetime | None = None, stop: datetime | None = None,
          extra: Sequence[str] = ()) -> DataFrame:
    """Decoded post rows (copies of a record not yet collapsed)."""
    if use_decoded(spark):
        return decoded_posts(_decoded(spark, base, topic, start, stop), list(extra))
    return posts_of(landed(spark, base, None, start, stop), topic, extra)


def kept_posts(spark: SparkSession, base: str, topic: str = TOPIC_ALL,
               start: datetime | None = None, stop: datetime | None = None,
               region: Region = DEFAULT_REGION, languages: Sequence[str] = DEFAULT_LANGUAGES,
               extra: Sequence[str] = ()) -> DataFrame:
    """Kept posts of a topic with their clean text (copies not collapsed)."""
    return with_clean_text(kept(posts(spark, base, topic, start, stop, extra), region, languages))


def lexicon(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sentiment_lexicon")


def modifiers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sentiment_modifiers")
