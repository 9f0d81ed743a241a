"""Live 24-hour leaderboards refreshed every micro-batch.

Design (panes, after "No Pane, No Gain", Li et al., SIGMOD Record 2005):

1. Redelivered copies are dropped by a watermarked streaming deduplication
   keyed by record_id; its state lives in the query checkpoint.
2. Each micro-batch is parsed once. Every record adds one arrival to the
   2-second pane of its ts, and every hashtag or mention of a kept post adds
   one occurrence to that pane; a single aggregate writes these counts.
3. as_of is the end of the pane holding the newest arrival seen. The
   snapshot sums the panes inside [as_of - 24 h, as_of) and takes the top
   ``n`` per kind. A kind whose window is empty keeps its previous snapshot.
4. Every ``compact_every`` batches the panes still inside the window are
   rewritten as one folder. A snapshot reads that folder plus the batches
   after it, so the work per batch is bounded by the window's panes.

The store does not grow: folders are slots that later batches overwrite once
nothing needs them. Batches take ``SLOTS`` pane folders in turn, compactions and
snapshots two each, so the newest complete one is never overwritten. A
replayed batch writes its own slot again.

A record arriving late still counts while its pane lies in the window,
because panes are keyed by the record's own arrival time, not the batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlytics.config import (
    DEFAULT_LANGUAGES, DEFAULT_PANE_SECONDS, DEFAULT_REGION, DEFAULT_TOP_N, DEFAULT_WINDOW_SECONDS, TOPIC_ALL,
    Region, path_exists,
)
from postlytics.functions.text import HASHTAG, MENTION, clean_text, pieces, token_kind
from postlytics.operators.leaderboard import top_n_per_group
from postlytics.operators.posts import keep_rule, posts_of, with_clean_text, with_place_centre
from postlytics.operators.sentiment import score_with_maps
from postlytics.operators.tokens import pane_start
from postlytics.sources.tables import spread
from postlytics.sources.payload import parse_records
from postlytics.streaming.preview import PreviewSink
from postlytics.streaming.sources import record_stream, unique_records
from postlytics.streaming.store import complete_slots, slot_path, write_slot

SNAPSHOT_SCHEMA = "as_of timestamp, rank int, token string, n bigint"
PANE_SCHEMA = "pane_start timestamp, kind string, token string, n bigint, batch bigint"
SLOTS = 64
ARRIVAL = "_arrival"


def enrich_batch(batch: DataFrame, region: Region, languages: Sequence[str],
                 scores: tuple[Column, Column] | None) -> DataFrame:
    """Kept posts of one batch with clean text, place centre and, when
    lexicon maps are given, polarity and label."""
    posts = with_place_centre(with_clean_text(posts_of(batch, TOPIC_ALL).where(keep_rule(region, languages))))
    posts = posts.select("record_id", "post_id", "ts", "screen_name", "lat", "lon", "clean")
    if scores is not None:
        posts = score_with_maps(posts, scores[0], scores[1])
    return posts


def batch_pane_counts(batch: DataFrame, kinds: Sequence[str], pane_seconds: int,
                      region: Region, languages: Sequence[str]) -> DataFrame:
    """Arrivals and token occurrences per pane of one batch, in one pass.

    Each record contributes an arrival entry and, when it is a kept post,
    one entry per hashtag or mention piece of its clean text.
    """
    parsed = parse_records(batch.where(F.col("topic") == TOPIC_ALL))
    keep = F.col("is_post") & keep_rule(region, languages)
    clean = clean_text(F.col("text"))
    tokens = F.filter(F.transform(pieces(clean), lambda p: F.struct(token_kind(p).alias("kind"), p.alias("token"))),
                      lambda e: e["kind"].isin(*kinds))
    empty = F.array().cast("array<struct<kind:string,token:string>>")
    entries = F.concat(F.array(F.struct(F.lit(ARRIVAL).alias("kind"), F.lit("").alias("token"))),
                       F.when(keep, tokens).otherwise(empty))
    rows = parsed.select(pane_start(F.col("ts"), pane_seconds).alias("pane_start"), F.explode(entries).alias("e"))
    return rows.groupBy("pane_start", "e.kind", "e.token").agg(F.count(F.lit(1)).alias("n")).select(
        "pane_start", "kind", "token", "n")


class LeaderboardProcessor:
    """The ``foreachBatch`` body of the live leaderboards."""

    def __init__(self, state_dir: str, kinds: Sequence[str] = (HASHTAG, MENTION),
                 n: int = DEFAULT_TOP_N, pane_seconds: int = DEFAULT_PANE_SECONDS,
                 window_seconds: int = DEFAULT_WINDOW_SECONDS, region: Region = DEFAULT_REGION,
                 languages: Sequence[str] = DEFAULT_LANGUAGES, scores: tuple[Column, Column] | None = None,
                 preview: PreviewSink | None = None, compact_every: int = 30, files_per_batch: int = 4):
        self.state_dir = state_dir.rstrip("/")
        self.kinds = tuple(kinds)
        self.n = n
        self.pane_seconds = pane_seconds
        self.window_seconds = window_seconds
        self.region = region
        self.languages = tuple(languages)
        self.scores = scores
        self.preview = preview
        if not 0 < compact_every <= SLOTS // 2:
            raise ValueError(f"compact_every must be from 1 to {SLOTS // 2}")
        self.compact_every = compact_every
        self.files_per_batch = files_per_batch
        self._newest_us: int | None = None
        self._clock_batch: int | None = None
        # The last batch that each compaction slot holds, and the published board of each kind.
        self._compacted: dict[int, int] = {}
        self._boards: dict[str, list[tuple]] = {}

    @property
    def panes_root(self) -> str:
        return f"{self.state_dir}/panes"

    @property
    def compacted_root(self) -> str:
        return f"{self.state_dir}/compacted"

    @property
    def snapshots_root(self) -> str:
        return f"{self.state_dir}/snapshots"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = spread(batch)
        # A batch that the caller has persisted must stay so: outputs after this one would otherwise remove copies again.
        own = self.preview is not None and not batch.storageLevel.useMemory
        if own:
            batch = batch.persist()
            batch.count()
        if self.preview is not None:
            self.preview.show("enriched", enrich_batch(batch, self.region, self.languages, self.scores), batch_id)
        # The newest arrival of the all-posts topic is observed while the pane
        # counts are written, so the clock costs no job of its own.
        clock = Observation(f"clock-{batch_id}")
        observed = batch.where(F.col("topic") == TOPIC_ALL).observe(clock, F.max(F.unix_micros("ts")).alias("newest"))
        counts = batch_pane_counts(observed, self.kinds, self.pane_seconds, self.region, self.languages)
        # A batch's pane counts are small; a few files per batch keep the
        # store from filling with tiny files at a 2-second trigger.
        write_slot(counts.withColumn("batch", F.lit(batch_id).cast("long")).coalesce(self.files_per_batch), self.panes_root, batch_id % SLOTS)
        if own:
            batch.unpersist()
        newest = clock.get.get("newest")
        self._advance_clock(spark, batch_id, newest)
        if newest is not None:
            # Without new arrivals as_of and every count stay as they were,
            # so the published snapshot is still current.
            self.publish(spark, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(spark, batch_id)

    # -- the clock ---------------------------------------------------------

    def _advance_clock(self, spark: SparkSession, batch_id: int, batch_newest_us: int | None) -> None:
        """Start of the pane holding the newest arrival over batches <=
        batch_id. Kept in memory; after a restart it is read once from the
        newest compaction and the batches after it."""
        pane_us = self.pane_seconds * 1_000_000
        if self._clock_batch != batch_id - 1:
            self._resume(spark, batch_id)
            self._newest_us = self._panes(spark, batch_id - 1).where(F.col("kind") == ARRIVAL).agg(
                F.max(F.unix_micros("pane_start"))).first()[0]
        if batch_newest_us is not None:
            pane = batch_newest_us - batch_newest_us % pane_us
            self._newest_us = pane if self._newest_us is None else max(self._newest_us, pane)
        self._clock_batch = batch_id

    def _resume(self, spark: SparkSession, batch_id: int) -> None:
        """Read what an earlier run has stored before ``batch_id``."""
        held = {slot: self._read(spark, [slot_path(self.compacted_root, slot)]).agg(F.max("batch")).first()[0]
                for slot in complete_slots(spark, self.compacted_root)}
        self._compacted = {slot: upto for slot, upto in held.items() if upto is not None and upto < batch_id}
        self._boards = {}
        for row in _newest_snapshot(spark, self.state_dir).collect():
            self._boards.setdefault(row["kind"], []).append(tuple(row))

    # -- reading the pane store --------------------------------------------

    def _read(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        if not paths:
            return spark.createDataFrame([], PANE_SCHEMA)
        return spark.read.schema(PANE_SCHEMA).parquet(*paths)

    def _panes(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Panes of all batches up to ``batch_id``: the newest compaction before it and the batches after that."""
        earlier = {upto: slot for slot, upto in self._compacted.items() if upto < batch_id}
        upto = max(earlier, default=-1)
        paths = [slot_path(self.compacted_root, earlier[upto])] if earlier else []
        paths += [slot_path(self.panes_root, b % SLOTS) for b in range(max(upto + 1, batch_id - SLOTS + 1), batch_id + 1)]
        panes = self._read(spark, [path for path in paths if path_exists(spark, path + "/_SUCCESS")])
        return panes.where(F.col("batch").between(upto, batch_id))

    def _window(self, spark: SparkSession, batch_id: int) -> tuple[DataFrame, Column] | None:
        if self._newest_us is None:
            return None
        pane_us = self.pane_seconds * 1_000_000
        as_of_us = self._newest_us + pane_us
        as_of = F.timestamp_micros(F.lit(as_of_us))
        start = F.timestamp_micros(F.lit(as_of_us - self.window_seconds * 1_000_000))
        return self._panes(spark, batch_id).where((F.col("pane_start") >= start) & (F.col("pane_start") < as_of)), as_of

    # -- publishing and compaction -----------------------------------------

    def publish(self, spark: SparkSession, batch_id: int) -> None:
        """Write one complete snapshot of every non-empty kind."""
        window = self._window(spark, batch_id)
        if window is None:
            return
        panes, as_of = window
        counts = panes.where(F.col("kind").isin(*self.kinds)).groupBy("kind", "token").agg(F.sum("n").alias("n"))
        boards = top_n_per_group(counts, ["kind"], self.n).select("kind", as_of.alias("as_of"), "rank", "token", "n")
        # At most n rows of each kind.
        found: dict[str, list[tuple]] = {}
        for row in boards.collect():
            found.setdefault(row["kind"], []).append(tuple(row))
        self._boards |= found
        rows = [row for board in self._boards.values() for row in board]
        if rows:
            slots = complete_slots(spark, self.snapshots_root)
            write_slot(spark.createDataFrame(rows, f"kind string, {SNAPSHOT_SCHEMA}").coalesce(1), self.snapshots_root, 1 - slots[-1] if slots else 0)
        if self.preview is not None:
            for kind in self.kinds:
                board = current_leaderboard(spark, self.state_dir, kind)
                self.preview.show(f"{kind}_leaderboard", board, batch_id, order=["rank"])

    def compact(self, spark: SparkSession, batch_id: int) -> None:
        """Rewrite the panes still inside the window as one folder; the window always holds the newest arrival."""
        window = self._window(spark, batch_id)
        if window is None:
            return
        merged = window[0].groupBy("pane_start", "kind", "token").agg(F.sum("n").alias("n"))
        slot = batch_id // self.compact_every % 2
        write_slot(merged.withColumn("batch", F.lit(batch_id).cast("long")), self.compacted_root, slot)
        self._compacted[slot] = batch_id


def start_live_leaderboards(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
                            trigger: str = "2 seconds", available_now: bool = False,
                            max_files_per_trigger: int | None = None, fmt: str = "parquet", name: str | None = None,
                            **processor_args) -> StreamingQuery:
    """Start the streaming query that keeps both leaderboards current.

    ``name`` is its name in progress events; two queries that run at the same
    time need different ones.
    """
    processor = LeaderboardProcessor(state_dir, **processor_args)
    horizon = f"{processor.window_seconds} seconds"
    records = unique_records(record_stream(spark, source, TOPIC_ALL, max_files_per_trigger, fmt), horizon)
    writer = (records.writeStream.foreachBatch(processor).option("checkpointLocation", checkpoint)
              .queryName(name or ("live_influencers" if processor.kinds == (MENTION,) else "live_trending")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def current_leaderboard(spark: SparkSession, state_dir: str, kind: str) -> DataFrame:
    """The newest published snapshot of one kind: as_of, rank, token, n."""
    return _newest_snapshot(spark, state_dir).where(F.col("kind") == kind).drop("kind")


def _newest_snapshot(spark: SparkSession, state_dir: str) -> DataFrame:
    root, schema = f"{state_dir.rstrip('/')}/snapshots", f"kind string, {SNAPSHOT_SCHEMA}"
    slots = complete_slots(spark, root)
    return spark.read.schema(schema).parquet(slot_path(root, slots[-1])) if slots else spark.createDataFrame([], schema)
