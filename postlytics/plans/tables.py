"""Tables the jobs maintain, as versioned folders.

There is no table format with MERGE here, so a maintained table is a folder
of versions ``<root>/version=N``. A job reads the newest complete version
(one with a ``_SUCCESS`` marker), computes the next one and writes it to a
new folder; an existing version is never modified, so readers see a whole
version or none, and a job that fails part-way leaves the table as it was.
Append-only tables are folders of parts ``<root>/part=N`` that are read
together.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.config import TOPIC_ALL, to_utc, ts_literal
from postlytics.operators.posts import one_per_record
from postlytics.plans.frames import parsed
from postlytics.plans.leaderboards import token_occurrences
from postlytics.plans.posts import _first_record_per_post, decode_posts, deleted_ids, geo_routing
from postlytics.plans.sentiment import located_sentiment_feed
from postlytics.plans.frames import posts as decoded
from postlytics.streaming.store import numbered_folders as _numbered
from postlytics.streaming.store import write_batch


def current_version(spark: SparkSession, root: str) -> int | None:
    versions = _numbered(spark, root, "version")
    return versions[-1] if versions else None


def read_current(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest complete version (empty with ``schema`` if none)."""
    v = current_version(spark, root)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/version={v}")


def write_next_version(spark: SparkSession, df: DataFrame, root: str) -> int:
    v = (current_version(spark, root) or 0) + 1
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/version={v}")
    return v


def read_parts(spark: SparkSession, root: str, schema: str) -> DataFrame:
    parts = _numbered(spark, root, "part")
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root.rstrip('/')}/part={p}" for p in parts])


def append_new(spark: SparkSession, df: DataFrame, root: str, key: Sequence[str], schema: str) -> int:
    """Append the rows whose key the table does not hold yet, as a new part.

    Running the same append twice adds nothing the second time. Returns the
    number of rows appended.
    """
    parts = _numbered(spark, root, "part")
    # The existing parts are listed here, before the new part is written, so
    # the anti join never sees the rows it is appending.
    existing = read_parts(spark, root, schema).select(*key)
    new = df.dropDuplicates(list(key)).join(existing, list(key), "left_anti")
    path = f"{root.rstrip('/')}/part={(parts[-1] + 1) if parts else 0}"
    new.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).count()


POSTS_SCHEMA = ("record_id bigint, topic string, ts timestamp, post_id bigint, created_at timestamp, lang string, "
                "screen_name string, text string, point array<double>, ring array<array<double>>")
REJECTS_SCHEMA = "record_id bigint, topic string, ts timestamp, reason string"


def decode_job(spark: SparkSession, base: str, posts_root: str, rejects_root: str) -> tuple[int, int]:
    """Append decoded posts and rejected records (with their reason) of the
    landed log to their tables, idempotent by record_id."""
    rejects = one_per_record(parsed(spark, base).where(~F.col("is_post"))
                             .select("record_id", "topic", "ts", "reason"))
    return (append_new(spark, decode_posts(spark, base), posts_root, ["record_id"], POSTS_SCHEMA),
            append_new(spark, rejects, rejects_root, ["record_id"], REJECTS_SCHEMA))


GEO_TOPIC_SCHEMA = "record_id bigint, ts timestamp, value string"
OCCURRENCES_SCHEMA = "record_id bigint, pos int, ts timestamp, screen_name string, kind string, token string"
LOCATED_FEED_SCHEMA = "record_id bigint, ts timestamp, lon double, lat double, source string, polarity double, label string"


def route_geotagged(spark: SparkSession, base: str, topic_root: str) -> int:
    """Append the landed records with exact coordinates to the folder of the
    geotagged topic, each once. Returns how many were new."""
    return append_new(spark, geo_routing(spark, base), topic_root, ["record_id"], GEO_TOPIC_SCHEMA)


def store_occurrences(spark: SparkSession, base: str, occurrences_root: str) -> int:
    """Append the hashtags and mentions of landed posts to the table that
    counts and reports share, each once. Returns how many were new."""
    return append_new(spark, token_occurrences(spark, base), occurrences_root, ["record_id", "pos"], OCCURRENCES_SCHEMA)


def append_located_feed(spark: SparkSession, base: str, feed_root: str) -> int:
    """Append the landed posts with a point or place to the located sentiment
    feed, each once. Returns how many were new."""
    return append_new(spark, located_sentiment_feed(spark, base), feed_root, ["record_id"], LOCATED_FEED_SCHEMA)


def publish_snapshot(board: DataFrame, root: str, snapshot_id: int) -> bool:
    """Write a leaderboard (or several, e.g. both kinds' arrays) as one
    snapshot folder; an empty board publishes nothing, so readers keep the
    previous snapshot. Returns whether a snapshot was written."""
    board = board.coalesce(1).persist()
    try:
        if board.isEmpty():
            return False
        write_batch(board, root, snapshot_id)
        return True
    finally:
        board.unpersist()


FEED_SCHEMA = "record_id bigint, ts timestamp, lon double, lat double, polarity double, label string"


def replace_feed_range(spark: SparkSession, rows: DataFrame, feed_root: str,
                       start: datetime | str, stop: datetime | str) -> int:
    """Replace the feed's rows with start <= ts < stop by ``rows``; rows of
    other ranges are kept. Rerunning with the same rows gives the same
    content. Returns the version written."""
    lo, hi = ts_literal(to_utc(start)), ts_literal(to_utc(stop))
    current = read_current(spark, feed_root, FEED_SCHEMA)
    outside = current.where((F.col("ts") < lo) | (F.col("ts") >= hi))
    inside = rows.where((F.col("ts") >= lo) & (F.col("ts") < hi)).select(*[c.split()[0] for c in FEED_SCHEMA.split(", ")])
    return write_next_version(spark, outside.unionByName(inside), feed_root)


UNIQUE_POSTS_SCHEMA = "post_id bigint, record_id bigint, ts timestamp, n_records bigint"
RECORDS_SCHEMA = "post_id bigint, record_id bigint, ts timestamp"
NOTICES_SCHEMA = "post_id bigint"


def maintain_unique_posts(spark: SparkSession, base: str, state_root: str, apply_notices: bool = True) -> int:
    """Merge the landed log's posts into a table of unique posts by post_id
    and, with ``apply_notices``, remove every post named by a delete notice,
    whenever it arrived.

    The post records and the notices are kept as append-only tables, so a
    notice that arrives before its post still removes it, and a record
    delivered twice is counted once. Returns the version written.
    """
    state = state_root.rstrip("/")
    records = decoded(spark, base, TOPIC_ALL).select("post_id", "record_id", "ts")
    append_new(spark, records, f"{state}/records", ["record_id"], RECORDS_SCHEMA)
    append_new(spark, deleted_ids(spark, base), f"{state}/notices", ["post_id"], NOTICES_SCHEMA)
    all_records = read_parts(spark, f"{state}/records", RECORDS_SCHEMA)
    notices = read_parts(spark, f"{state}/notices", NOTICES_SCHEMA)
    unique = _first_record_per_post(all_records)
    if apply_notices:
        unique = unique.join(notices, "post_id", "left_anti")
    return write_next_version(spark, unique, f"{state}/unique_posts")


PANES_SCHEMA = "pane_start timestamp, kind string, token string, n bigint"


def leaderboard_from_panes(spark: SparkSession, panes_root: str, kind: str, as_of: datetime | str,
                           window_seconds: int = 86400, n: int = 10) -> DataFrame:
    """A leaderboard computed from a stored pane table (the newest version
    written by ``write_next_version(pane_token_counts(...))``) instead of
    the raw log: panes inside [as_of - window, as_of) are summed, so any
    instant on the pane grid is answered from pre-aggregated counts."""
    from datetime import timedelta

    from postlytics.operators.leaderboard import top_n
    stop = to_utc(as_of)
    start = stop - timedelta(seconds=window_seconds)
    panes = read_current(spark, panes_root, PANES_SCHEMA)
    window = panes.where((F.col("kind") == kind) & (F.col("pane_start") >= ts_literal(start))
                         & (F.col("pane_start") < ts_literal(stop)))
    counts = window.groupBy("token").agg(F.sum("n").alias("n"))
    return top_n(counts, n).select(ts_literal(stop).alias("as_of"), "rank", "token", "n")
