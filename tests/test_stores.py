"""Stored outputs: repairs beside a running stream, expiry, purging, and runs that break off."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from postlytics.functions.text import HASHTAG, MENTION
from postlytics.plans import retention
from postlytics.plans.leaderboards import pane_token_counts, token_occurrences, trending_hashtags
from postlytics.plans.sentiment import sentiment_map
from postlytics.streaming import leaderboards
from postlytics.streaming.app import app_outputs, run_stream_app
from postlytics.streaming.feed import as_messages, feed_table, read_feed, repair_feed, start_sentiment_feed
from postlytics.streaming.parts import PartTable
from postlytics.streaming.store import complete_slots
from tests.tables import IN_BOX, RING_IN, payload, utc, write_lexicon, write_post_log


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def numbers(spark, *pairs):
    return spark.createDataFrame([(k, datetime(2026, 3, day)) for k, day in pairs], "k long, ts timestamp")


@pytest.fixture
def table(scratch):
    return PartTable(f"{scratch}/table", "k long, ts timestamp", ("k",))


def test_rewrite_replaces_parts_and_takes_later_batches(spark, table):
    assert table.read(spark).count() == 0 and table.parts(spark) == []
    table.append(numbers(spark, (1, 2), (2, 2), (3, 3)), 0)
    table.append(numbers(spark, (4, 2)), 1)
    table.append(numbers(spark, (4, 2)), 1)  # a repeated batch
    table.rewrite(spark, ["2026-03-02", "2026-03-05"], lambda held: held.where("k != 2").union(numbers(spark, (9, 2))))
    # The stream comes to 9 only now.
    table.append(numbers(spark, (9, 2), (10, 2), (11, 5)), 2)
    assert [k for k, _ in rows(table.read(spark))] == [1, 3, 4, 9, 10, 11]
    assert table.parts(spark) == ["2026-03-02", "2026-03-03", "2026-03-05"]
    table.rewrite(spark, ["2026-03-03"], lambda held: held.where("false"))
    assert [k for k, _ in rows(table.read(spark))] == [1, 4, 9, 10, 11]
    assert table.clear_replaced(spark) > 0 == table.clear_replaced(spark)
    assert [k for k, _ in rows(table.read(spark))] == [1, 4, 9, 10, 11]


def test_a_part_is_not_read_by_one_task(spark, table):
    table.append(numbers(spark, *((k, 2) for k in range(50))), 0)
    for _ in range(2):
        read = table.read(spark)
        assert "hashpartitioning(in_part" not in read._jdf.queryExecution().executedPlan().toString()
        assert read.count() == 50
        table.rewrite(spark, ["2026-03-02"], lambda held: held)


def test_broken_off_rewrite_has_no_effect(spark, table):
    table.append(numbers(spark, (1, 2), (2, 3)), 0)
    before = rows(table.read(spark))
    with pytest.raises(Exception, match="outside the rewritten parts"):
        table.rewrite(spark, ["2026-03-02"], lambda held: held.union(numbers(spark, (7, 4))))
    assert rows(table.read(spark)) == before
    # Rows were written, but the run ended before it said so.
    numbers(spark, (8, 2)).selectExpr("*", "'2026-03-02' in_part").write.partitionBy("in_part").parquet(
        f"{table.root}/rewrites/rewrite=0", mode="overwrite")
    assert rows(table.read(spark)) == before
    table.rewrite(spark, ["2026-03-02"], lambda held: held)
    assert rows(table.read(spark)) == before


def test_feed_is_repaired_while_the_stream_goes_on(spark, scratch):
    """Made-up posts of three days. Some messages are lost and altered after the first run; the stream writes more after the repair."""
    posts = [(i, "posts_geo", utc("2026-03-02 12:00:00") + timedelta(hours=6 * i), payload(i, "good" if i % 2 else "awful", point=IN_BOX)) for i in range(12)]
    write_post_log(f"{scratch}/tables", posts)
    write_lexicon(f"{scratch}/tables")
    lexicon, modifiers = (spark.read.parquet(f"{scratch}/tables/sentiment_{name}.parquet") for name in ("lexicon", "modifiers"))

    def run():
        start_sentiment_feed(spark, f"{scratch}/landing", lexicon, modifiers, f"{scratch}/feed", f"{scratch}/checkpoint", available_now=True).awaitTermination()

    write_post_log(f"{scratch}/landing", posts[:8], "a")
    run()
    points = sentiment_map(spark, f"{scratch}/tables").select("record_id", "ts", "lon", "lat", "polarity", "label")
    right = rows(points)
    assert rows(read_feed(spark, f"{scratch}/feed")) == right[:8]
    days = [f"2026-03-0{day}" for day in (2, 3, 4)]
    feed_table(f"{scratch}/feed").rewrite(spark, days, lambda held: held.where("record_id % 3 > 0").withColumn("record_id", held.record_id + 100 * (held.record_id % 3 - 1)))
    assert rows(read_feed(spark, f"{scratch}/feed")) != right[:8]
    repair_feed(spark, f"{scratch}/feed", points, "2026-03-02 00:00:00", "2026-03-03 13:00:00")
    for _ in range(2):  # a range that adjoins, twice, and beyond what the stream has read
        repair_feed(spark, f"{scratch}/feed", points, "2026-03-03 13:00:00", "2026-03-09 00:00:00")
    assert rows(read_feed(spark, f"{scratch}/feed")) == right
    write_post_log(f"{scratch}/landing", posts[6:], "b")
    run()
    assert rows(read_feed(spark, f"{scratch}/feed")) == right


def test_application_keeps_late_geotagged_posts(spark, scratch):
    write_lexicon(f"{scratch}/tables")
    for i, day in enumerate(["2026-03-05", "2026-03-06", "2026-03-02"]):
        post = payload(i, "good #tag", point=IN_BOX)
        write_post_log(f"{scratch}/landing", [(10 * i, "posts_all", utc(f"{day} 10:00:00"), post), (10 * i + 1, "posts_geo", utc(f"{day} 10:00:00"), post)], f"part-{i}")
        run_stream_app(spark, f"{scratch}/landing", f"{scratch}/tables", f"{scratch}/state", available_now=True)
    assert {r.output: r.rows for r in app_outputs(spark, f"{scratch}/state").collect()}["sentiment_feed"] == 3


@pytest.fixture
def log(spark, scratch):
    """Posts of three days, some deleted by notices before and after them, and one sent twice."""
    values = [payload(i, f"good #a #{'bcd'[i % 3]} @x", point=IN_BOX if i % 2 else None, ring=RING_IN) for i in range(30)]
    start = utc("2026-03-06 01:30:00")
    posts = [(i, "posts_all", start + timedelta(minutes=97 * i, seconds=i), value) for i, value in enumerate(values)]
    posts += [(100 + i, "posts_geo", ts, value) for i, _, ts, value in posts if i % 2]
    posts += [(200, "posts_all", start + timedelta(hours=60), values[3])]
    notices = [(300 + i, "posts_all", start + timedelta(hours=i), '{"delete": {"status": {"id": %d}}}' % post) for i, post in enumerate([3, 3, 8, 29, 999])]
    write_lexicon(f"{scratch}/all")
    write_lexicon(f"{scratch}/left")
    write_post_log(f"{scratch}/all", posts + notices)
    gone = [f'"id": {i},' for i in (3, 8, 29)]
    write_post_log(f"{scratch}/left", [row for row in posts if not any(x in row[3] for x in gone)])
    return scratch


def filled(spark, root, base):
    occurrences, panes, feed = retention.occurrence_table(f"{root}/occurrences"), retention.pane_table(f"{root}/panes"), feed_table(f"{root}/feed")
    occurrences.append(token_occurrences(spark, base), 0)
    panes.append(retention.as_panes(pane_token_counts(spark, base)), 0)
    feed.append(as_messages(sentiment_map(spark, base)), 0)
    return occurrences, panes, feed


def test_expired_panes_become_hourly_totals(spark, log):
    tables = [filled(spark, f"{log}/{name}", f"{log}/all")[1] for name in "ab"]
    before = rows(tables[0].read(spark).groupBy("kind", "token").sum("n"))
    for as_of in ("2026-03-07 20:15:00", "2026-03-08 09:47:30", "2026-03-08 09:47:30"):
        retention.expire_panes(spark, tables[0], as_of)
    retention.expire_panes(spark, tables[1], "2026-03-08 09:47:30")
    kept = tables[0].read(spark)
    assert rows(kept) == rows(tables[1].read(spark)) and rows(kept.groupBy("kind", "token").sum("n")) == before
    assert {r.seconds for r in kept.where("start < '2026-03-07 09:00:00'").collect()} == {3600}
    board = {r.token: r.n for r in trending_hashtags(spark, f"{log}/all", as_of="2026-03-08 09:47:30").collect()}
    window = kept.where("seconds = 2 and kind = 'hashtag' and start < '2026-03-08 09:47:30'").groupBy("token").sum("n")
    assert {r[0]: r[1] for r in window.collect()} == board


@pytest.mark.parametrize("expired", [False, True])
def test_deleted_posts_leave_no_trace(spark, log, expired):
    stores, expected = filled(spark, f"{log}/stored", f"{log}/all"), filled(spark, f"{log}/expected", f"{log}/left")
    if expired:
        retention.expire_panes(spark, stores[1], "2026-03-08 09:47:30")
        retention.expire_panes(spark, expected[1], "2026-03-08 09:47:30")
    report = rows(retention.purge_deleted_posts(spark, f"{log}/all", *stores))
    assert report == [(3, 3, 6, 1), (8, 1, 3, 0), (29, 2, 3, 1)]
    for store, wanted in zip(stores, expected):
        assert rows(store.read(spark)) == rows(wanted.read(spark))
    assert [r[2:] for r in rows(retention.purge_deleted_posts(spark, f"{log}/all", *stores))] == [(0, 0)] * 3


def test_live_leaderboards_reuse_their_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr(leaderboards, "SLOTS", 6)
    schema = "record_id long, topic string, ts timestamp, value string"
    processor = leaderboards.LeaderboardProcessor(f"{scratch}/state", compact_every=3)
    posts = []
    for i in range(20):
        posts.append((i, "posts_all", utc("2026-03-02 00:00:00") + timedelta(hours=3 * i), payload(i, f"#t{i % 4} #all" + " @x" * (i < 2), point=IN_BOX)))
        if i in (4, 9, 15):  # restarts that repeat the last batch
            processor = leaderboards.LeaderboardProcessor(f"{scratch}/state", compact_every=3)
            processor(spark.createDataFrame(posts[-2:-1], schema), i - 1)
        processor(spark.createDataFrame(posts[-1:], schema), i)
    write_post_log(f"{scratch}/tables", posts)
    board = leaderboards.current_leaderboard(spark, f"{scratch}/state", HASHTAG)
    assert rows(board) == rows(trending_hashtags(spark, f"{scratch}/tables", as_of=posts[-1][2] + timedelta(seconds=2)))
    # No mention is left in the window, so their last board stays.
    assert [r.n for r in leaderboards.current_leaderboard(spark, f"{scratch}/state", MENTION).collect()] == [1]
    assert [len(os.listdir(f"{scratch}/state/{name}")) for name in ("panes", "compacted", "snapshots")] == [6, 2, 2]
    assert len(complete_slots(spark, f"{scratch}/state/snapshots")) == 2
