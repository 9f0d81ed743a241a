"""Reports on the health of producers and live streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlytics.sources.tables import post_log, read_table

# How long a producer pauses after hitting its rate limit.
RATE_LIMIT_PAUSE = 900
REFRESH_MS = 2000
LEADERBOARDS = ("live_trending", "live_influencers")
PROGRESS = ("name string, runId string, batchId bigint, timestamp string, numInputRows bigint, inputRowsPerSecond double, "
            "durationMs struct<addBatch: double, triggerExecution: bigint>")


def producer_outages(spark: SparkSession, base: str, pause: int = RATE_LIMIT_PAUSE) -> DataFrame:
    """Silences of a topic of at least ``pause`` seconds between two records, whatever these hold.

    Time is cut into stretches of that length. Two records of one stretch are
    never far enough apart, so only the first and last record of each stretch
    matter, and these few are compared in order.
    """
    stretch = F.floor(F.unix_micros("ts") / (pause * 1_000_000))
    ends = post_log(spark, base).groupBy("topic", stretch.alias("stretch")).agg(F.min("ts").alias("silent_to"), F.max("ts").alias("last"))
    before = F.lag("last").over(Window.partitionBy("topic").orderBy("stretch"))
    micros = F.unix_micros("silent_to") - F.unix_micros("silent_from")
    return (ends.withColumn("silent_from", before).where(micros >= pause * 1_000_000)
            .select("topic", "silent_from", "silent_to", (micros / 1_000_000).alias("seconds")))


PRODUCER_OUTAGES_SQL = """
WITH seen AS (SELECT DISTINCT topic, ts FROM post_log),
pairs AS (SELECT topic, lag(ts) OVER (PARTITION BY topic ORDER BY ts) AS silent_from, ts AS silent_to FROM seen)
SELECT *, (epoch_us(silent_to) - epoch_us(silent_from)) / 1000000 AS seconds FROM pairs
WHERE epoch_us(silent_to) - epoch_us(silent_from) >= 900000000
"""


def stream_latency_report(spark: SparkSession, base: str) -> DataFrame:
    """Latency and input rate of every batch of the live leaderboards.

    Reads the progress events that the streams log (see
    ``streaming.progress``). Events that ran no batch are left out; of several
    for one batch, the newest counts.
    """
    events = read_table(spark, base, "stream_progress").select("event_id", F.from_json("value", PROGRESS).alias("e"))
    ran = events.where(F.col("e.name").isin(*LEADERBOARDS) & F.col("e.runId").isNotNull() & F.col("e.batchId").isNotNull()
                       & F.col("e.durationMs.addBatch").isNotNull())
    newest = ran.groupBy("e.runId", "e.batchId").agg(F.max_by("e", "event_id").alias("e"))
    latency = F.col("e.durationMs.triggerExecution")
    return newest.select(
        "e.name", F.col("e.runId").alias("run_id"), F.col("e.batchId").alias("batch_id"), F.to_timestamp("e.timestamp").alias("started"),
        F.col("e.numInputRows").alias("input_rows"), F.col("e.inputRowsPerSecond").alias("input_rate"),
        latency.alias("latency_ms"), (latency <= REFRESH_MS).alias("in_time"))


STREAM_LATENCY_REPORT_SQL = """
WITH e AS (SELECT event_id, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j FROM stream_progress),
ran AS (
  SELECT event_id, j->>'$.name' AS name, j->>'$.runId' AS run_id, CAST(j->>'$.batchId' AS BIGINT) AS batch_id,
         CAST(replace(replace(j->>'$.timestamp', 'T', ' '), 'Z', '') AS TIMESTAMP) AS started, CAST(j->>'$.numInputRows' AS BIGINT) AS input_rows,
         CAST(j->>'$.inputRowsPerSecond' AS DOUBLE) AS input_rate, CAST(j->>'$.durationMs.triggerExecution' AS BIGINT) AS latency_ms
  FROM e WHERE j->>'$.name' IN ('live_trending', 'live_influencers') AND j->>'$.durationMs.addBatch' IS NOT NULL)
SELECT name, run_id, batch_id, started, input_rows, input_rate, latency_ms, latency_ms <= 2000 AS in_time
FROM ran WHERE run_id IS NOT NULL AND batch_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, batch_id ORDER BY event_id DESC) = 1
"""
