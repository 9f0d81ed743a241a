"""Streaming reads of landed post records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.config import TOPIC_ALL, TOPIC_GEO
from postlytics.streaming.seen import OFFSET_BITS, first_deliveries

RECORD_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# How far behind the newest arrival a first delivery may still arrive; None sets no limit.
DEFAULT_DEDUPE_HORIZON: str | None = None


def record_stream(spark: SparkSession, source: str | DataFrame, topic: str | None = None,
                  max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Records landed as files in ``source`` (schema given, never inferred).

    ``fmt`` may be any file format with the same four columns. ``source`` may
    also be a stream of such records, for example ``broker_records``.
    """
    if isinstance(source, DataFrame):
        return source if topic is None else source.where(F.col("topic") == topic)
    reader = spark.readStream.format(fmt).schema(RECORD_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(source)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return df


MESSAGE_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def broker_stream(spark: SparkSession, topics: Sequence[str], starting: str = "earliest", fmt: str = "kafka",
                  options: dict | None = None, schema: str | None = None) -> DataFrame:
    """Messages of a broker's topics as a stream.

    ``starting`` is where a new stream begins (``earliest``, ``latest`` or the
    connector's JSON of offsets); one that has run goes on where it stopped.
    ``options`` go to the source as they are, for example
    ``kafka.bootstrap.servers`` or ``maxOffsetsPerTrigger``. Spark's Kafka source
    brings its own schema; a source of files needs ``schema`` (``MESSAGE_SCHEMA``).
    """
    reader = spark.readStream.format(fmt).options(subscribe=",".join(topics), startingOffsets=starting).options(**options or {})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load().where(F.col("topic").isin(list(topics)))


def broker_records(messages: DataFrame, topics: Sequence[str] = (TOPIC_ALL, TOPIC_GEO)) -> DataFrame:
    """Records from the columns of Spark's Kafka source: record_id, topic, ts, value, partition and offset.

    A message is identified by topic, partition and offset, which its record_id
    holds side by side: the topic's place in ``topics`` (new ones belong at the
    end), 15 bits of partition and 40 of offset. Numbers that don't fit fail.
    """
    number = F.array_position(F.array(*map(F.lit, topics)), F.col("topic")) - 1
    partition, offset = F.col("partition").cast("long"), F.col("offset")
    fits = number.between(0, 255) & partition.between(0, (1 << 15) - 1) & offset.between(0, (1 << OFFSET_BITS) - 1)
    record_id = F.shiftleft(F.shiftleft(number, 15) + partition, OFFSET_BITS) + offset
    return messages.select(
        F.when(fits, record_id).otherwise(F.raise_error(F.lit("topic, partition or offset out of range"))).alias("record_id"), "topic",
        F.col("timestamp").alias("ts"), F.col("value").cast("string").alias("value"), "partition", "offset")


def unique_records(records: DataFrame, horizon: str | None = DEFAULT_DEDUPE_HORIZON) -> DataFrame:
    """Drop redelivered copies across micro-batches.

    By default no first delivery is lost however late it comes; the state holds
    ranges of the ids seen (see ``first_deliveries``). With a ``horizon``, a
    record further behind the newest ts is dropped, whether it is a copy or not.
    """
    if horizon is None:
        return first_deliveries(records)
    return records.withWatermark("ts", horizon).dropDuplicatesWithinWatermark(["record_id"])
