"""Trailing 24-hour windows: hand cases and a brute-force change series."""

from __future__ import annotations

from datetime import timedelta

import pytest

from postlytics.plans import leaderboards as L
from tests.tables import IN_BOX, payload, utc, write_post_log

POSTS = [
    ("2024-01-01 00:00:00", "#a #a #b"),
    ("2024-01-01 00:00:01", "#b"),
    ("2024-01-01 12:00:00", "#b #c"),
    ("2024-01-02 00:00:00", "#c"),
]


@pytest.fixture(scope="module")
def window_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("windows"))
    rows = [(i, "posts_all", utc(ts), payload(1000 + i, text, point=IN_BOX)) for i, (ts, text) in enumerate(POSTS)]
    rows.append((0, "posts_all", utc(POSTS[0][0]), rows[0][3]))  # a redelivered copy counts once
    write_post_log(folder, rows)
    return folder


@pytest.mark.parametrize("as_of,expected", [
    ("2024-01-01 00:00:02", [("#a", 2), ("#b", 2)]),
    ("2024-01-02 00:00:00", [("#b", 3), ("#a", 2), ("#c", 1)]),
    ("2024-01-02 00:00:02", [("#c", 2), ("#b", 1)]),
    ("2024-01-03 00:00:02", []),
])
def test_sliding_leaderboard(spark, window_dir, as_of, expected):
    board = L.trending_hashtags(spark, window_dir, as_of=as_of).orderBy("rank").collect()
    assert [(r.token, r.n) for r in board] == expected
    assert [r.rank for r in board] == list(range(1, len(expected) + 1))


def test_count_changes_equal_brute_force(spark, window_dir):
    got = {(r.token, r.as_of.replace(tzinfo=None)): r.n
           for r in L.token_count_changes(spark, window_dir).collect()}
    occ = [(utc(ts).replace(tzinfo=None), tok) for ts, text in POSTS for tok in text.split(" ")]
    start = utc("2023-12-31 23:59:58").replace(tzinfo=None)
    expected = {}
    prev = {}
    t = start
    end = utc("2024-01-03 00:00:10").replace(tzinfo=None)
    step = timedelta(seconds=2)
    while t <= end:
        for tok in {"#a", "#b", "#c"}:
            c = sum(1 for ts, x in occ if x == tok and t - timedelta(hours=24) <= ts < t)
            if c != prev.get(tok, 0):
                expected[(tok, t)] = c
            prev[tok] = c
        t += step
    assert got == expected


def test_hourly_series_matches_single_instants(spark, window_dir):
    series = L.hourly_trending_series(spark, window_dir, first="2024-01-01 01:00:00", last="2024-01-02 06:00:00")
    rows = series.where("kind = 'hashtag' and as_of = timestamp'2024-01-02 00:00:00'").orderBy("rank").collect()
    single = L.trending_hashtags(spark, window_dir, as_of="2024-01-02 00:00:00").orderBy("rank").collect()
    assert [(r.token, r.n) for r in rows] == [(r.token, r.n) for r in single]


def test_hashtag_bursts_on_built_log(spark, tmp_path):
    folder = str(tmp_path / "bursts")
    rows = []
    rid = 0
    # Made-up posts: #steady once an hour for a day, #burst only in the last hour.
    for h in range(24):
        rows.append((rid, "posts_all", utc("2026-03-07 23:30:00") + timedelta(hours=h), payload(rid, "#steady", point=IN_BOX)))
        rid += 1
    for m in range(6):
        rows.append((rid, "posts_all", utc("2026-03-08 23:05:00") + timedelta(minutes=m), payload(rid, "#burst #steady", point=IN_BOX)))
        rid += 1
    write_post_log(folder, rows)
    got = {r.token: (r.n_last_hour, r.ratio) for r in L.hashtag_bursts(spark, folder).collect()}
    assert set(got) == {"#burst", "#steady"}
    assert got["#burst"] == (6, None)
    assert got["#steady"] == (6, 6.0)
