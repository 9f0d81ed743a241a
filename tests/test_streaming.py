"""Streaming jobs: results equal the batch reports after restarts, with
redelivered copies spread over several files."""

from __future__ import annotations

import os
import shutil
import time

import pyarrow.parquet as pq
import pytest

from postlytics.functions.text import HASHTAG, MENTION
from postlytics.plans.leaderboards import top_influencers, trending_hashtags
from postlytics.plans.sentiment import sentiment_map
from postlytics.streaming.feed import read_feed, start_sentiment_feed
from postlytics.streaming.leaderboards import LeaderboardProcessor, current_leaderboard, start_live_leaderboards
from postlytics.streaming.preview import PreviewSink
from postlytics.streaming.raw_ingest import read_raw_table, start_raw_ingest
from tests.tables import IN_BOX, RING_IN, payload, utc, write_lexicon, write_post_log

FILES = [
    [(1, "posts_all", "2026-03-02 10:00:00", payload(1, "good #a #a @x", point=IN_BOX)),
     (2, "posts_geo", "2026-03-02 10:00:00", payload(1, "good #a #a @x", point=IN_BOX)),
     (3, "posts_all", "2026-03-02 11:00:00", payload(2, "#b @y @y", ring=RING_IN)),
     (4, "posts_all", "2026-03-02 11:30:00", "{oops")],
    [(1, "posts_all", "2026-03-02 10:00:00", payload(1, "good #a #a @x", point=IN_BOX)),
     (5, "posts_all", "2026-03-02 20:00:00", payload(3, "not good #b #c", point=IN_BOX)),
     (6, "posts_geo", "2026-03-02 20:00:00", payload(3, "not good #b #c", point=IN_BOX)),
     (7, "posts_all", "2026-03-02 19:00:00", payload(4, "late #c @x", ring=RING_IN))],
    [(8, "posts_all", "2026-03-03 12:00:00", payload(5, "very nice #c #d", point=IN_BOX)),
     (9, "posts_geo", "2026-03-03 12:00:00", payload(5, "very nice #c #d", point=IN_BOX)),
     (6, "posts_geo", "2026-03-02 20:00:00", payload(3, "not good #b #c", point=IN_BOX)),
     (10, "posts_all", "2026-03-03 12:00:01", payload(6, "#d", lang="fr", point=IN_BOX))],
]


def _rows(i):
    return [(r, t, utc(ts), v) for r, t, ts, v in FILES[i]]


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stream"))
    tables = os.path.join(root, "tables")
    write_post_log(tables, [row for i in range(len(FILES)) for row in _rows(i)])
    write_lexicon(tables)
    staged = os.path.join(root, "staged")
    for i in range(len(FILES)):
        write_post_log(staged, _rows(i), name=f"part-{i}")
    return root, tables, staged


def _land(staged: str, landing: str, i: int) -> None:
    os.makedirs(landing, exist_ok=True)
    shutil.copy(os.path.join(staged, f"part-{i}.parquet"), os.path.join(landing, f"part-{i}.parquet"))
    time.sleep(0.05)


def _newest_pane_end(tables: str):
    ts = pq.read_table(os.path.join(tables, "post_log.parquet")).to_pandas()
    newest = ts[ts.topic == "posts_all"].ts.max()
    micros = int(newest.value // 1000)
    return (micros - micros % 2_000_000 + 2_000_000) / 1e6


def test_live_leaderboards_survive_restart(spark, folders, tmp_path):
    root, tables, staged = folders
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    for i in range(2):
        _land(staged, landing, i)
    start_live_leaderboards(spark, landing, state, state + "/_ck", available_now=True, max_files_per_trigger=1,
                            compact_every=2).awaitTermination()
    _land(staged, landing, 2)
    start_live_leaderboards(spark, landing, state, state + "/_ck", available_now=True, max_files_per_trigger=1,
                            compact_every=2).awaitTermination()
    from datetime import datetime, timezone
    as_of = datetime.fromtimestamp(_newest_pane_end(tables), tz=timezone.utc)
    for kind, report in ((HASHTAG, trending_hashtags), (MENTION, top_influencers)):
        live = [(r.rank, r.token, r.n) for r in current_leaderboard(spark, state, kind).orderBy("rank").collect()]
        batch = [(r.rank, r.token, r.n) for r in report(spark, tables, as_of=as_of).orderBy("rank").collect()]
        assert live == batch and live


def test_feed_exactly_once_across_restart(spark, folders, tmp_path):
    root, tables, staged = folders
    landing, state = str(tmp_path / "landing"), str(tmp_path / "feed")
    lex = spark.read.parquet(os.path.join(tables, "sentiment_lexicon.parquet"))
    mods = spark.read.parquet(os.path.join(tables, "sentiment_modifiers.parquet"))
    for i in range(3):
        _land(staged, landing, i)
        start_sentiment_feed(spark, landing, lex, mods, state + "/feed", state + "/_ck",
                             available_now=True).awaitTermination()
    got = sorted(tuple(r) for r in read_feed(spark, state + "/feed").collect())
    expected = sorted(tuple(r) for r in sentiment_map(spark, tables)
                      .select("record_id", "ts", "lon", "lat", "polarity", "label").collect())
    assert got == expected and len(got) == 3


def test_raw_ingest_exactly_once(spark, folders, tmp_path):
    root, tables, staged = folders
    landing, state = str(tmp_path / "landing"), str(tmp_path / "raw")
    for i in range(3):
        _land(staged, landing, i)
        start_raw_ingest(spark, landing, state + "/raw", state + "/_ck", available_now=True).awaitTermination()
    got = sorted(tuple(r) for r in read_raw_table(spark, state + "/raw").collect())
    expected = sorted({(r, t, utc(ts).replace(tzinfo=None), v) for f in FILES for r, t, ts, v in f})
    assert [(g[0], g[1], g[3]) for g in got] == [(e[0], e[1], e[3]) for e in expected]


def test_result_does_not_depend_on_batch_boundaries(spark, folders, tmp_path):
    root, tables, staged = folders
    landing, state = str(tmp_path / "one"), str(tmp_path / "state-one")
    write_post_log(landing, [row for i in range(len(FILES)) for row in _rows(i)], name="all")
    start_live_leaderboards(spark, landing, state, state + "/_ck", available_now=True).awaitTermination()
    from datetime import datetime, timezone
    as_of = datetime.fromtimestamp(_newest_pane_end(tables), tz=timezone.utc)
    live = [(r.rank, r.token, r.n) for r in current_leaderboard(spark, state, HASHTAG).orderBy("rank").collect()]
    batch = [(r.rank, r.token, r.n) for r in trending_hashtags(spark, tables, as_of=as_of).orderBy("rank").collect()]
    assert live == batch


def test_replayed_batch_does_not_double_count(spark, folders, tmp_path):
    from postlytics.streaming.leaderboards import LeaderboardProcessor
    from postlytics.streaming.sources import RECORD_SCHEMA
    root, tables, staged = folders
    state = str(tmp_path / "replay")
    batch = spark.createDataFrame(_rows(0) + _rows(1)[1:], RECORD_SCHEMA)
    processor = LeaderboardProcessor(state)
    processor(batch, 0)
    first = sorted(tuple(r) for r in current_leaderboard(spark, state, HASHTAG).collect())
    LeaderboardProcessor(state)(batch, 0)
    again = sorted(tuple(r) for r in current_leaderboard(spark, state, HASHTAG).collect())
    assert first == again and first


def test_stream_app_publishes_all_outputs(spark, folders, tmp_path, capsys):
    from postlytics.streaming.app import app_outputs, run_stream_app
    from postlytics.streaming.preview import read_previews
    root, tables, staged = folders
    landing, state = str(tmp_path / "landing"), str(tmp_path / "app")
    for i in range(3):
        _land(staged, landing, i)
    run_stream_app(spark, landing, tables, state, available_now=True, max_files_per_trigger=1, preview_rows=10)
    outputs = {r.output: r.rows for r in app_outputs(spark, state).collect()}
    assert outputs == {"hashtag_leaderboard": 3, "mention_leaderboard": 1, "sentiment_feed": 3}
    previews = {r.stream for r in read_previews(spark, state + "/previews").collect()}
    assert previews == {"enriched", "hashtag_leaderboard", "mention_leaderboard", "sentiment"}
    assert "-- enriched, batch 0" in capsys.readouterr().out


def test_previewed_leaderboards_keep_the_callers_batch(spark, folders, tmp_path):
    batch = spark.read.parquet(f"{folders[1]}/post_log.parquet").repartition(spark.sparkContext.defaultParallelism).persist()
    batch.count()
    LeaderboardProcessor(f"{tmp_path}/boards", preview=PreviewSink(f"{tmp_path}/previews"))(batch, 0)
    assert batch.storageLevel.useMemory
    batch.unpersist()
