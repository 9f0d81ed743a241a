"""The streaming application: both leaderboards and the sentiment feed.

One streaming query reads the landing folder, drops redelivered copies
once, and hands each micro-batch to both outputs: the batch is persisted,
the leaderboards take its all-posts records and the feed its geotagged
records, and the batch is released. Each output is written to a
``batch_id=N`` folder with overwrite, so a replayed batch rewrites exactly
what it wrote before.

Run it with spark-submit on a cluster::

    spark-submit -m postlytics.streaming.app --source <landing folder> \
        --tables <folder of lexicon tables> --state <shared state folder>

It runs until stopped and resumes from its checkpoint under the state
folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlytics.functions.text import HASHTAG, MENTION
from postlytics.operators.sentiment import lexicon_maps
from postlytics.sources.tables import read_table
from postlytics.streaming.feed import feed_messages, feed_table, read_feed
from postlytics.streaming.leaderboards import LeaderboardProcessor, current_leaderboard
from postlytics.streaming.preview import PreviewSink
from postlytics.streaming.sources import record_stream, unique_records


class AppProcessor:
    """The ``foreachBatch`` body of the application."""

    def __init__(self, state_dir: str, scores, preview: PreviewSink | None = None):
        state = state_dir.rstrip("/")
        self.boards = LeaderboardProcessor(f"{state}/leaderboards", scores=scores, preview=preview)
        self.feed = feed_table(f"{state}/feed")
        self.scores = scores
        self.preview = preview

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.count()
            self.boards(batch, batch_id)
            messages = feed_messages(batch, self.scores)
            self.feed.append(messages, batch_id)
            if self.preview is not None:
                self.preview.show("sentiment", messages, batch_id)
        finally:
            batch.unpersist()


def start_stream_app(spark: SparkSession, source: str, tables: str, state_dir: str,
                     trigger: str = "2 seconds", available_now: bool = False,
                     max_files_per_trigger: int | None = None, preview_rows: int | None = None,
                     fmt: str = "parquet") -> StreamingQuery:
    """Start the application's streaming query and return it running."""
    state = state_dir.rstrip("/")
    lexicon = read_table(spark, tables, "sentiment_lexicon")
    modifiers = read_table(spark, tables, "sentiment_modifiers")
    scores = lexicon_maps(lexicon, modifiers)
    if scores is None:
        raise ValueError("lexicon too large to score a stream; use the batch backfill")
    preview = PreviewSink(f"{state}/previews", preview_rows) if preview_rows else None
    records = unique_records(record_stream(spark, source, None, max_files_per_trigger, fmt))
    writer = (records.writeStream.foreachBatch(AppProcessor(state, scores, preview))
              .option("checkpointLocation", f"{state}/checkpoints/app"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def run_stream_app(spark: SparkSession, source: str, tables: str, state_dir: str, **kwargs) -> None:
    """Start the application and block until it stops.

    With ``available_now`` it processes what has landed and stops;
    otherwise it runs until it fails or is stopped.
    """
    query = start_stream_app(spark, source, tables, state_dir, **kwargs)
    query.awaitTermination()


def app_outputs(spark: SparkSession, state_dir: str) -> DataFrame:
    """What the application currently publishes: output, rows, as_of."""
    state = state_dir.rstrip("/")
    parts = []
    for kind in (HASHTAG, MENTION):
        board = current_leaderboard(spark, f"{state}/leaderboards", kind)
        parts.append(board.agg(F.count(F.lit(1)).alias("rows"), F.max("as_of").alias("as_of"))
                     .select(F.lit(f"{kind}_leaderboard").alias("output"), "rows", "as_of"))
    feed = read_feed(spark, f"{state}/feed")
    parts.append(feed.agg(F.count(F.lit(1)).alias("rows"), F.max("ts").alias("as_of"))
                 .select(F.lit("sentiment_feed").alias("output"), "rows", "as_of"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--source", required=True, help="folder the post records land in")
    parser.add_argument("--tables", required=True, help="folder holding sentiment_lexicon and sentiment_modifiers")
    parser.add_argument("--state", required=True, help="shared folder for checkpoints and outputs")
    parser.add_argument("--trigger", default="2 seconds")
    parser.add_argument("--available-now", action="store_true", help="process what has landed, then stop")
    parser.add_argument("--preview-rows", type=int, default=None, help="print this many rows per batch")
    args = parser.parse_args(argv)
    spark = (SparkSession.builder.appName("postlytics-stream-app")
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.sql.streaming.stateStore.providerClass",
                     "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
             .getOrCreate())
    run_stream_app(spark, args.source, args.tables, args.state, trigger=args.trigger,
                   available_now=args.available_now, preview_rows=args.preview_rows)
    return 0


if __name__ == "__main__":
    sys.exit(main())
