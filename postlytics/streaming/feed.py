"""The live sentiment feed: one JSON message per geotagged kept post.

The feed is a table of days (see ``parts``), so that a damaged stretch can be
repaired from the landed log while the stream goes on.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlytics.config import DEFAULT_LANGUAGES, DEFAULT_REGION, TOPIC_GEO, Region, to_utc, ts_literal
from postlytics.functions.geo import point_in_region, point_lat, point_lon
from postlytics.operators.posts import posts_of, with_clean_text
from postlytics.operators.sentiment import lexicon_maps, score_with_maps
from postlytics.streaming.parts import PartTable
from postlytics.streaming.sources import DEFAULT_DEDUPE_HORIZON, record_stream, unique_records

FEED_MESSAGE_SCHEMA = "lon double, lat double, polarity double, label string"


def feed_table(feed_path: str) -> PartTable:
    return PartTable(feed_path.rstrip("/"), "record_id bigint, ts timestamp, value string", ("record_id",))


def as_messages(points: DataFrame) -> DataFrame:
    """Feed messages of located, scored posts."""
    return points.select("record_id", "ts", F.to_json(F.struct("lon", "lat", "polarity", "label")).alias("value"))


def feed_messages(records: DataFrame, scores: tuple[Column, Column], region: Region = DEFAULT_REGION,
                  languages: Sequence[str] = DEFAULT_LANGUAGES) -> DataFrame:
    """record_id, ts and the JSON message of each geotagged kept post."""
    p = posts_of(records, TOPIC_GEO)
    p = p.where(F.col("point").isNotNull() & F.col("lang").isin(list(languages))
                & point_in_region(F.col("point"), region))
    p = with_clean_text(p).select("record_id", "ts", point_lon(F.col("point")).alias("lon"),
                                  point_lat(F.col("point")).alias("lat"), "clean")
    scored = score_with_maps(p, scores[0], scores[1])
    return as_messages(scored)


def start_sentiment_feed(spark: SparkSession, source: str, lexicon: DataFrame, modifiers: DataFrame,
                         feed_path: str, checkpoint: str, trigger: str = "2 seconds",
                         available_now: bool = False, max_files_per_trigger: int | None = None,
                         fmt: str = "parquet", sink_format: str | None = None, sink_options: dict | None = None,
                         horizon: str | None = DEFAULT_DEDUPE_HORIZON, region: Region = DEFAULT_REGION,
                         languages: Sequence[str] = DEFAULT_LANGUAGES) -> StreamingQuery:
    """Append one message per geotagged kept post to the feed, exactly once.

    Scoring is stateless: the lexicon is shipped inside the plan as maps,
    so the stream needs no join or aggregation. Each batch goes to the feed's
    table as a whole; a repeated batch replaces itself. With another
    ``sink_format`` (a message bus, say), messages go there instead, with its options.
    """
    scores = lexicon_maps(lexicon, modifiers)
    if scores is None:
        raise ValueError("lexicon too large to score a stream; use the batch backfill")
    records = unique_records(record_stream(spark, source, TOPIC_GEO, max_files_per_trigger, fmt), horizon)
    messages = feed_messages(records, scores, region, languages)
    writer = messages.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.format(sink_format) if sink_format else writer.foreachBatch(feed_table(feed_path).append)
    for k, v in (sink_options or {}).items():
        writer = writer.option(k, v)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def start_feed_preview(spark: SparkSession, source: str, lexicon: DataFrame, modifiers: DataFrame,
                       preview, checkpoint: str, trigger: str = "2 seconds", available_now: bool = False,
                       max_files_per_trigger: int | None = None, fmt: str = "parquet",
                       horizon: str | None = DEFAULT_DEDUPE_HORIZON) -> StreamingQuery:
    """A second query over the same source printing the first rows of each
    batch of feed messages (``preview`` is a ``PreviewSink``)."""
    scores = lexicon_maps(lexicon, modifiers)
    records = unique_records(record_stream(spark, source, TOPIC_GEO, max_files_per_trigger, fmt), horizon)
    writer = (feed_messages(records, scores).writeStream.foreachBatch(preview.sink("sentiment"))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_feed(spark: SparkSession, feed_path: str) -> DataFrame:
    """The feed's messages decoded: record_id, ts, lon, lat, polarity, label."""
    raw = feed_table(feed_path).read(spark)
    return raw.select("record_id", "ts", F.from_json("value", FEED_MESSAGE_SCHEMA).alias("m")).select(
        "record_id", "ts", "m.lon", "m.lat", "m.polarity", "m.label")


def repair_feed(spark: SparkSession, feed_path: str, points: DataFrame, start: datetime | str, stop: datetime | str) -> None:
    """Make the live feed hold exactly ``points`` (see ``sentiment_map``) for start <= ts < stop.

    Missing messages are added, wrong ones corrected and stray ones removed.
    All others stay as they are. The stream may go on meanwhile: a message
    that it writes later is left out if the repair has already added it.
    """
    start, stop = to_utc(start), to_utc(stop)
    if start >= stop:
        return
    within = (F.col("ts") >= ts_literal(start)) & (F.col("ts") < ts_literal(stop))
    last = (stop - timedelta(microseconds=1)).date()
    days = [str(start.date() + timedelta(days=i)) for i in range((last - start.date()).days + 1)]
    feed_table(feed_path).rewrite(spark, days, lambda held: held.where(~within).unionByName(as_messages(points.where(within))))
