"""Hashtag and mention leaderboards, token tables and token reports.

Every count goes through the same steps: kept posts (language and region
rule), clean text, pieces between single spaces, hashtag or mention tokens,
redelivered copies collapsed on (record_id, pos), then a partial and final
aggregate. Windows select records by arrival time ``ts`` and the filter
reaches the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.config import (
    DEFAULT_AS_OF, DEFAULT_LANGUAGES, DEFAULT_PANE_SECONDS, DEFAULT_REGION, DEFAULT_TOP_N,
    DEFAULT_WEEK_START, DEFAULT_WINDOW_SECONDS, TOPIC_ALL, Region, to_utc, ts_literal,
)
from postlytics.functions.text import HASHTAG, MENTION, mention_target, pieces, token_kind
from postlytics.functions.time import utc_day
from postlytics.operators.leaderboard import leaderboard_arrays as pack_arrays
from postlytics.operators.leaderboard import top_n, top_n_per_group
from postlytics.operators.posts import one_per_record
from postlytics.operators.tokens import distinct_occurrences, occurrences, pane_counts, pane_start, token_counts
from postlytics.operators.windows import count_changes, instants_of_panes
from postlytics.plans.frames import kept_posts, window_bounds
from postlytics.plans.sql import KEPT_TOKENS_CTE


def kept_occurrences(spark: SparkSession, base: str, kind: str | None = None,
                     start: datetime | None = None, stop: datetime | None = None,
                     keep: Sequence[str] = ("record_id", "ts"),
                     region: Region = DEFAULT_REGION, languages: Sequence[str] = DEFAULT_LANGUAGES,
                     extra: Sequence[str] = ()) -> DataFrame:
    """Distinct token occurrences of kept all-posts records."""
    posts = kept_posts(spark, base, TOPIC_ALL, start, stop, region, languages, extra)
    occ = occurrences(posts, keep=tuple(keep))
    if kind is not None:
        occ = occ.where(F.col("kind") == kind)
    return distinct_occurrences(occ)


def leaderboard(spark: SparkSession, base: str, kind: str, as_of: datetime | str = DEFAULT_AS_OF,
                window_seconds: int = DEFAULT_WINDOW_SECONDS, n: int = DEFAULT_TOP_N,
                region: Region = DEFAULT_REGION, languages: Sequence[str] = DEFAULT_LANGUAGES) -> DataFrame:
    """Top ``n`` tokens of one kind over [as_of - window, as_of)."""
    start, stop = window_bounds(as_of, window_seconds)
    occ = kept_occurrences(spark, base, kind, start, stop, ("record_id",), region, languages)
    board = top_n(token_counts(occ).drop("kind"), n)
    return board.select(ts_literal(stop).alias("as_of"), "rank", "token", "n")


def trending_hashtags(spark: SparkSession, base: str, as_of: datetime | str = DEFAULT_AS_OF,
                      window_seconds: int = DEFAULT_WINDOW_SECONDS, n: int = DEFAULT_TOP_N,
                      region: Region = DEFAULT_REGION, languages: Sequence[str] = DEFAULT_LANGUAGES) -> DataFrame:
    """Top ten hashtags of kept posts in the 24 hours before ``as_of``."""
    return leaderboard(spark, base, HASHTAG, as_of, window_seconds, n, region, languages)


def top_influencers(spark: SparkSession, base: str, as_of: datetime | str = DEFAULT_AS_OF,
                    window_seconds: int = DEFAULT_WINDOW_SECONDS, n: int = DEFAULT_TOP_N,
                    region: Region = DEFAULT_REGION, languages: Sequence[str] = DEFAULT_LANGUAGES) -> DataFrame:
    """Top ten mentioned accounts of kept posts in the 24 hours before ``as_of``."""
    return leaderboard(spark, base, MENTION, as_of, window_seconds, n, region, languages)


def _board_sql(kind: str, start: str, stop: str, n: int = 10) -> str:
    return "WITH " + KEPT_TOKENS_CTE + f""",
counts AS (SELECT token, count(*) AS n FROM tokens
           WHERE kind = '{kind}' AND ts >= TIMESTAMPTZ '{start}+00' AND ts < TIMESTAMPTZ '{stop}+00'
           GROUP BY token)
SELECT TIMESTAMPTZ '{stop}+00' AS as_of, CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank,
       token, n
FROM counts QUALIFY rank <= {n}
"""


TRENDING_HASHTAGS_SQL = _board_sql("hashtag", "2026-03-08 00:00:00", "2026-03-09 00:00:00")
TOP_INFLUENCERS_SQL = _board_sql("mention", "2026-03-08 00:00:00", "2026-03-09 00:00:00")


def leaderboard_arrays(spark: SparkSession, base: str, as_of: datetime | str = DEFAULT_AS_OF,
                       window_seconds: int = DEFAULT_WINDOW_SECONDS, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Both leaderboards as parallel Label and Count arrays, one row per kind.

    Both kinds come from one scan and one aggregate; each kind's top ``n``
    is then packed in rank order.
    """
    start, stop = window_bounds(as_of, window_seconds)
    occ = kept_occurrences(spark, base, None, start, stop, ("record_id",))
    board = top_n_per_group(token_counts(occ), ["kind"], n)
    packed = pack_arrays(board, ["kind"])
    return packed.select("kind", ts_literal(stop).alias("as_of"), "Label", "Count")


LEADERBOARD_ARRAYS_SQL = "WITH " + KEPT_TOKENS_CTE + """,
counts AS (SELECT kind, token, count(*) AS n FROM tokens
           WHERE ts >= TIMESTAMPTZ '2026-03-08 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-09 00:00:00+00'
           GROUP BY kind, token),
ranked AS (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY n DESC, token) AS rank FROM counts
           QUALIFY rank <= 10)
SELECT kind, TIMESTAMPTZ '2026-03-09 00:00:00+00' AS as_of,
       list(token ORDER BY rank) AS "Label", list(n ORDER BY rank) AS "Count"
FROM ranked GROUP BY kind
"""


def rank_movement(spark: SparkSession, base: str, as_of: datetime | str = DEFAULT_AS_OF,
                  lag_seconds: int = 3600, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                  n: int = DEFAULT_TOP_N) -> DataFrame:
    """Hashtag top ten now against the one ``lag`` earlier.

    One scan covers both windows; each token's two counts come from one
    aggregate with conditional sums.
    """
    stop = to_utc(as_of)
    before = stop - timedelta(seconds=lag_seconds)
    start = before - timedelta(seconds=window_seconds)
    occ = kept_occurrences(spark, base, HASHTAG, start, stop, ("record_id", "ts"))
    now_start = ts_literal(stop - timedelta(seconds=window_seconds))
    counts = occ.groupBy("token").agg(
        F.count(F.when(F.col("ts") >= now_start, 1)).alias("n"),
        F.count(F.when(F.col("ts") < ts_literal(before), 1)).alias("n_before"))
    now = top_n(counts.where(F.col("n") > 0).select("token", "n"), n)
    prev = top_n(counts.where(F.col("n_before") > 0).select("token", F.col("n_before").alias("n")), n)
    return (now.select("token", F.col("rank").alias("rank_now"), F.col("n").alias("n_now"))
            .join(prev.select("token", F.col("rank").alias("rank_before"), F.col("n").alias("n_before")),
                  "token", "full_outer"))


RANK_MOVEMENT_SQL = """
WITH now AS (""" + _board_sql("hashtag", "2026-03-08 00:00:00", "2026-03-09 00:00:00") + """),
prev AS (""" + _board_sql("hashtag", "2026-03-07 23:00:00", "2026-03-08 23:00:00") + """)
SELECT coalesce(now.token, prev.token) AS token, now.rank AS rank_now, now.n AS n_now,
       prev.rank AS rank_before, prev.n AS n_before
FROM now FULL OUTER JOIN prev ON now.token = prev.token
"""


def daily_trending(spark: SparkSession, base: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top hashtags and mentions of each UTC calendar day."""
    occ = kept_occurrences(spark, base, None, keep=("record_id", "ts"))
    counts = token_counts(occ.withColumn("day", utc_day(F.col("ts"))), by=("day",))
    return top_n_per_group(counts, ["day", "kind"], n).select("day", "kind", "rank", "token", "n")


DAILY_TRENDING_SQL = "WITH " + KEPT_TOKENS_CTE + """,
counts AS (SELECT CAST(ts AS DATE) AS day, kind, token, count(*) AS n FROM tokens GROUP BY ALL)
SELECT day, kind, CAST(row_number() OVER (PARTITION BY day, kind ORDER BY n DESC, token) AS INTEGER) AS rank,
       token, n
FROM counts QUALIFY rank <= 10
"""


def trending_per_area(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Top three hashtags of each place over the whole log."""
    occ = kept_occurrences(spark, base, HASHTAG, keep=("record_id", "place_id"), extra=("place_id",))
    counts = token_counts(occ.where(F.col("place_id").isNotNull()), by=("place_id",))
    return top_n_per_group(counts, ["place_id"], n).select("place_id", "rank", "token", "n")


TRENDING_PER_AREA_SQL = "WITH " + KEPT_TOKENS_CTE + """,
counts AS (SELECT place_id, token, count(*) AS n FROM tokens
           WHERE kind = 'hashtag' AND place_id IS NOT NULL GROUP BY ALL)
SELECT place_id, CAST(row_number() OVER (PARTITION BY place_id ORDER BY n DESC, token) AS INTEGER) AS rank,
       token, n
FROM counts QUALIFY rank <= 3
"""


def _event_time_occurrences(spark, base, as_of, window_seconds, lateness_seconds):
    stop = to_utc(as_of)
    # A record can only be on time if it arrived before as_of + lateness.
    occ = kept_occurrences(spark, base, HASHTAG, None, stop + timedelta(seconds=lateness_seconds),
                           ("record_id", "ts", "created_at"))
    start_c, stop_c = ts_literal(stop - timedelta(seconds=window_seconds)), ts_literal(stop)
    occ = occ.where((F.col("created_at") >= start_c) & (F.col("created_at") < stop_c))
    delay = F.unix_micros("ts") - F.unix_micros("created_at")
    return occ.withColumn("too_late", delay > F.lit(lateness_seconds * 1_000_000))


def event_time_trending(spark: SparkSession, base: str, as_of: datetime | str = DEFAULT_AS_OF,
                        window_seconds: int = DEFAULT_WINDOW_SECONDS, lateness_seconds: int = 3600,
                        n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top hashtags by creation time, discarding records later than ``lateness``."""
    occ = _event_time_occurrences(spark, base, as_of, window_seconds, lateness_seconds)
    board = top_n(token_counts(occ.where(~F.col("too_late"))).drop("kind"), n)
    return board.select(ts_literal(to_utc(as_of)).alias("as_of"), "rank", "token", "n")


def too_late_records(spark: SparkSession, base: str, as_of: datetime | str = DEFAULT_AS_OF,
                     window_seconds: int = DEFAULT_WINDOW_SECONDS, lateness_seconds: int = 3600) -> DataFrame:
    """Side output of event_time_trending: kept posts discarded as too late,
    with or without a hashtag and however late they arrived."""
    stop = to_utc(as_of)
    start_c, stop_c = ts_literal(stop - timedelta(seconds=window_seconds)), ts_literal(stop)
    kept = kept_posts(spark, base).where((F.col("created_at") >= start_c) & (F.col("created_at") < stop_c))
    delay = F.unix_micros("ts") - F.unix_micros("created_at")
    late = kept.where(delay > lateness_seconds * 1_000_000).select("record_id").distinct()
    return late.agg(F.count(F.lit(1)).alias("records"))


EVENT_TIME_TRENDING_SQL = "WITH " + KEPT_TOKENS_CTE.replace(
    "SELECT record_id, ts, screen_name, place_id,", "SELECT record_id, ts, created_at, screen_name, place_id,") + """,
counts AS (SELECT token, count(*) AS n FROM tokens
           WHERE kind = 'hashtag' AND created_at >= TIMESTAMPTZ '2026-03-08 00:00:00+00'
             AND created_at < TIMESTAMPTZ '2026-03-09 00:00:00+00'
             AND epoch_us(ts) - epoch_us(created_at) <= 3600000000
           GROUP BY token)
SELECT TIMESTAMPTZ '2026-03-09 00:00:00+00' AS as_of,
       CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank, token, n
FROM counts QUALIFY rank <= 10
"""


def token_totals(spark: SparkSession, base: str) -> DataFrame:
    """Running totals of every hashtag and mention over the whole log."""
    return token_counts(kept_occurrences(spark, base, None, keep=("record_id",)))


TOKEN_TOTALS_SQL = "WITH " + KEPT_TOKENS_CTE + """
SELECT kind, token, count(*) AS n FROM tokens GROUP BY kind, token
"""


def token_occurrences(spark: SparkSession, base: str) -> DataFrame:
    """Every hashtag and mention occurrence of kept posts, with its author."""
    occ = kept_occurrences(spark, base, None, keep=("record_id", "ts", "screen_name"))
    return occ.select("record_id", "pos", "ts", "screen_name", "kind", "token")


TOKEN_OCCURRENCES_SQL = "WITH " + KEPT_TOKENS_CTE + """
SELECT record_id, CAST(pos AS INTEGER) AS pos, ts, screen_name, kind, token FROM tokens
"""


def pane_token_counts(spark: SparkSession, base: str, pane_seconds: int = DEFAULT_PANE_SECONDS) -> DataFrame:
    """Occurrences per epoch-aligned pane, kind and token."""
    occ = kept_occurrences(spark, base, None, keep=("record_id", "ts"))
    return pane_counts(occ, pane_seconds).select("pane_start", "kind", "token", "n")


PANE_TOKEN_COUNTS_SQL = "WITH " + KEPT_TOKENS_CTE + """
SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 2000000) AS pane_start, kind, token, count(*) AS n
FROM tokens GROUP BY ALL
"""


def hourly_trending_series(spark: SparkSession, base: str, first: datetime | str = DEFAULT_WEEK_START + timedelta(hours=1),
                           last: datetime | str = DEFAULT_AS_OF, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                           n: int = DEFAULT_TOP_N) -> DataFrame:
    """Both leaderboards at every whole hour from ``first`` to ``last``.

    Counts are reduced to hourly panes first; each pane then reaches the 24
    hourly instants whose window holds it, so the expansion is over pane
    counts, never over posts.
    """
    first_t, last_t = to_utc(first), to_utc(last)
    occ = kept_occurrences(spark, base, None, first_t - timedelta(seconds=window_seconds), last_t,
                           ("record_id", "ts"))
    hourly = pane_counts(occ, 3600)
    series = instants_of_panes(hourly, 3600, window_seconds, ts_literal(first_t), ts_literal(last_t))
    return top_n_per_group(series, ["as_of", "kind"], n).select("as_of", "kind", "rank", "token", "n")


HOURLY_TRENDING_SERIES_SQL = "WITH " + KEPT_TOKENS_CTE + """,
instants AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 01:00:00+00', TIMESTAMPTZ '2026-03-09 00:00:00+00',
                                           INTERVAL 1 HOUR)) AS as_of),
counts AS (SELECT i.as_of, t.kind, t.token, count(*) AS n
           FROM instants i JOIN tokens t ON t.ts >= i.as_of - INTERVAL 24 HOUR AND t.ts < i.as_of
           GROUP BY ALL)
SELECT as_of, kind, CAST(row_number() OVER (PARTITION BY as_of, kind ORDER BY n DESC, token) AS INTEGER) AS rank,
       token, n
FROM counts QUALIFY rank <= 10
"""


def token_count_changes(spark: SparkSession, base: str, pane_seconds: int = DEFAULT_PANE_SECONDS,
                        window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Each 2-second grid instant at which a token's trailing 24-hour count
    changes, with the new count (0 when the token leaves the window)."""
    occ = kept_occurrences(spark, base, None, keep=("record_id", "ts"))
    panes = pane_counts(occ, pane_seconds)
    return count_changes(panes, pane_seconds, window_seconds)


TOKEN_COUNT_CHANGES_SQL = "WITH " + KEPT_TOKENS_CTE + """,
panes AS (SELECT epoch_us(ts) - epoch_us(ts) % 2000000 AS p, kind, token, count(*) AS n FROM tokens GROUP BY ALL),
events AS (
  SELECT kind, token, p + 2000000 AS t, n AS d FROM panes
  UNION ALL
  SELECT kind, token, p + 86400000000 + 2000000 AS t, -n AS d FROM panes),
net AS (SELECT kind, token, t, sum(d) AS d FROM events GROUP BY ALL HAVING sum(d) <> 0)
SELECT kind, token, make_timestamp(t) AS as_of,
       CAST(sum(d) OVER (PARTITION BY kind, token ORDER BY t) AS BIGINT) AS n
FROM net
"""


def author_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per-author posts, hashtags and mentions written, first and last post."""
    posts = kept_posts(spark, base)
    ps = pieces(F.col("clean"))
    per_record = posts.select(
        "record_id", "screen_name", "ts",
        F.size(F.filter(ps, lambda p: token_kind(p) == HASHTAG)).alias("_h"),
        F.size(F.filter(ps, lambda p: token_kind(p) == MENTION)).alias("_m"))
    return one_per_record(per_record).groupBy("screen_name").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("_h").cast("long").alias("hashtags"),
        F.sum("_m").cast("long").alias("mentions"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


AUTHOR_ACTIVITY_SQL = "WITH " + KEPT_TOKENS_CTE + """,
per_author AS (SELECT screen_name, count(*) AS posts, min(ts) AS first_ts, max(ts) AS last_ts
               FROM kept GROUP BY screen_name),
tok AS (SELECT screen_name, count(*) FILTER (WHERE kind = 'hashtag') AS hashtags,
               count(*) FILTER (WHERE kind = 'mention') AS mentions FROM tokens GROUP BY screen_name)
SELECT a.screen_name, a.posts, coalesce(t.hashtags, 0) AS hashtags, coalesce(t.mentions, 0) AS mentions,
       a.first_ts, a.last_ts
FROM per_author a LEFT JOIN tok t USING (screen_name)
"""


def hashtag_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """Number of kept records in which two different hashtags appear together.

    The pairs of a record are built inside its row from its sorted set of
    distinct hashtags, then counted with a partial aggregate; nothing is
    grouped per token before counting.
    """
    posts = kept_posts(spark, base)
    tags = F.array_sort(F.array_distinct(F.filter(pieces(F.col("clean")), lambda p: token_kind(p) == HASHTAG)))
    per_record = one_per_record(posts.select("record_id", tags.alias("tags")).where(F.size("tags") > 1))
    idx = F.sequence(F.lit(0), F.size("tags") - 1)
    pairs = F.flatten(F.transform(idx, lambda i: F.transform(
        F.slice(F.col("tags"), i + 2, F.size("tags")),
        lambda b: F.struct(F.get(F.col("tags"), i).alias("token_a"), b.alias("token_b")))))
    exploded = per_record.select(F.explode(pairs).alias("p")).select("p.token_a", "p.token_b")
    return exploded.groupBy("token_a", "token_b").agg(F.count(F.lit(1)).alias("n"))


HASHTAG_COOCCURRENCE_SQL = "WITH " + KEPT_TOKENS_CTE + """,
tags AS (SELECT DISTINCT record_id, token FROM tokens WHERE kind = 'hashtag')
SELECT a.token AS token_a, b.token AS token_b, count(*) AS n
FROM tags a JOIN tags b ON a.record_id = b.record_id AND a.token < b.token
GROUP BY ALL
"""


def mention_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Weighted mention edges from author to mentioned account, lower-cased."""
    occ = kept_occurrences(spark, base, MENTION, keep=("record_id", "screen_name"))
    edges = occ.select(F.lower("screen_name").alias("source"), mention_target(F.col("token")).alias("target"))
    return edges.where(F.col("target").isNotNull()).groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))


MENTION_PAIRS_SQL = "WITH " + KEPT_TOKENS_CTE + """,
e AS (SELECT lower(screen_name) AS source, lower(regexp_extract(token, '^@([A-Za-z0-9_]*)', 1)) AS target
      FROM tokens WHERE kind = 'mention')
SELECT source, target, count(*) AS n FROM e WHERE target <> '' GROUP BY ALL
"""


def hashtag_bursts(spark: SparkSession, base: str, as_of: datetime | str = DEFAULT_AS_OF,
                   window_seconds: int = DEFAULT_WINDOW_SECONDS, ratio: float = 3.0,
                   min_count: int = 5) -> DataFrame:
    """Hashtags whose count in the last hour before ``as_of`` is at least
    ``ratio`` times their mean hourly count over the ``window`` before that
    hour, and at least ``min_count``: an early sign of a new trend.

    Columns: token, n_last_hour, mean_hourly_before, ratio (null when the
    hashtag did not occur before the hour). One scan, one aggregate.
    """
    stop = to_utc(as_of)
    hour_start = stop - timedelta(hours=1)
    start = hour_start - timedelta(seconds=window_seconds)
    occ = kept_occurrences(spark, base, HASHTAG, start, stop, ("record_id", "ts"))
    hours_before = window_seconds / 3600.0
    counts = occ.groupBy("token").agg(
        F.count(F.when(F.col("ts") >= ts_literal(hour_start), 1)).alias("n_last_hour"),
        F.count(F.when(F.col("ts") < ts_literal(hour_start), 1)).alias("_before"))
    mean = F.col("_before") / F.lit(hours_before)
    return (counts.where((F.col("n_last_hour") >= min_count)
                         & (F.col("n_last_hour") >= F.lit(ratio) * mean))
            .select("token", "n_last_hour", mean.alias("mean_hourly_before"),
                    F.when(F.col("_before") > 0, F.col("n_last_hour") / mean).alias("ratio")))


HASHTAG_BURSTS_SQL = "WITH " + KEPT_TOKENS_CTE + """,
c AS (SELECT token,
             count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2026-03-08 23:00:00+00') AS n_last_hour,
             count(*) FILTER (WHERE ts < TIMESTAMPTZ '2026-03-08 23:00:00+00') / 24.0 AS mean_hourly_before
      FROM tokens
      WHERE kind = 'hashtag' AND ts >= TIMESTAMPTZ '2026-03-07 23:00:00+00' AND ts < TIMESTAMPTZ '2026-03-09 00:00:00+00'
      GROUP BY token)
SELECT token, n_last_hour, mean_hourly_before,
       CASE WHEN mean_hourly_before > 0 THEN n_last_hour / mean_hourly_before END AS ratio
FROM c WHERE n_last_hour >= 5 AND n_last_hour >= 3.0 * mean_hourly_before
"""


def mention_reciprocity(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of accounts that mention each other, with the weight each way.

    One row per unordered pair (account_a < account_b) with n_ab mentions of
    b by a and n_ba mentions of a by b; self-mentions are left out. The
    edge table is joined with itself on the reversed edge, an equi-join on
    both accounts.
    """
    edges = mention_pairs(spark, base).where(F.col("source") != F.col("target"))
    back = edges.select(F.col("source").alias("target"), F.col("target").alias("source"), F.col("n").alias("n_back"))
    both = edges.join(back, ["source", "target"]).where(F.col("source") < F.col("target"))
    return both.select(F.col("source").alias("account_a"), F.col("target").alias("account_b"),
                       F.col("n").alias("n_ab"), F.col("n_back").alias("n_ba"))


MENTION_RECIPROCITY_SQL = "WITH " + KEPT_TOKENS_CTE + """,
e AS (SELECT lower(screen_name) AS source, lower(regexp_extract(token, '^@([A-Za-z0-9_]*)', 1)) AS target
      FROM tokens WHERE kind = 'mention'),
p AS (SELECT source, target, count(*) AS n FROM e WHERE target <> '' AND source <> target GROUP BY ALL)
SELECT a.source AS account_a, a.target AS account_b, a.n AS n_ab, b.n AS n_ba
FROM p a JOIN p b ON a.source = b.target AND a.target = b.source
WHERE a.source < a.target
"""
