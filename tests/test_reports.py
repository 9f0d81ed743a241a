"""Places, tiles, threads, outages and stream latency on small made-up tables."""

from __future__ import annotations

import math
import random
from datetime import timedelta

from postlytics.plans.monitoring import producer_outages, stream_latency_report
from postlytics.plans.places import points_in_places
from postlytics.plans.threads import reply_threads
from postlytics.plans.tiles import read_tile, write_tiles
from postlytics.streaming.leaderboards import start_live_leaderboards
from postlytics.streaming.progress import ProgressLog
from tests.tables import IN_BOX, payload, utc, write_post_log


def test_points_in_overlapping_places(spark):
    pick = random.Random(6)
    places = [("world", -180.0, -90.0, 180.0, 90.0), ("point", 0.5, 51.5, 0.5, 51.5), ("edge", 0.25, 51.25, 0.5, 51.5)]
    for i in range(60):
        west, south, size = pick.uniform(-1, 1), pick.uniform(51, 52), 10 ** pick.uniform(-4, 0.5)
        places.append((f"p{i}", west, south, west + size, south + size * pick.random()))
    points = [(0.5, 51.5), (0.25, 51.25), (-180.0, 90.0)] + [(pick.uniform(-1, 1), pick.uniform(51, 52)) for _ in range(300)]
    found = points_in_places(spark.createDataFrame(points, "lon double, lat double"),
                             spark.createDataFrame(places, "place_id string, west double, south double, east double, north double"))
    expected = {(x, y, place) for x, y in points for place, west, south, east, north in places if west <= x <= east and south <= y <= north}
    got = [(r.lon, r.lat, r.place_id) for r in found.collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()


def test_threads_of_any_shape(spark, scratch):
    pick = random.Random(7)
    parent = {i: i - 1 for i in range(1001, 1400)}  # one long exchange
    parent |= {i: 2000 for i in range(2001, 2100)} | {i: pick.randrange(3000, i) for i in range(3001, 3200, 2)}
    spark.createDataFrame([*parent.items(), *list(parent.items())[:50], (5, 5), (6, 9)], "post_id long, reply_to_id long").write.parquet(f"{scratch}/post_replies.parquet")
    posts = [(i, "posts_all", utc("2026-03-02 00:00:00"), payload(i, "x", screen_name=f"a{i % 7}")) for i in (1000, 1001, 1008, 1399, 3000, 7000)]
    write_post_log(scratch, posts)
    threads: dict[int, dict] = {}
    for post in parent.keys() | set(parent.values()):
        root, depth = post, 0
        while root in parent:
            root, depth = parent[root], depth + 1
        threads.setdefault(root, {})[post] = depth
    expected = {(root, len(found), max(found.values()), len({i % 7 for i, *_ in posts if i in found})) for root, found in threads.items()}
    assert {tuple(r) for r in reply_threads(spark, scratch).collect()} == expected


def test_a_tile_is_read_from_few_files(spark, scratch):
    pick = random.Random(8)
    points = [(i, pick.uniform(-0.22, -0.03), pick.uniform(51.42, 51.57), 0.5, "positive") for i in range(3000)]
    write_tiles(spark.createDataFrame(points, "record_id long, lon double, lat double, polarity double, label string"), f"{scratch}/tiles")

    def tile(lon, lat, zoom):
        lat = math.radians(lat)
        return int((lon + 180) / 360 * 2 ** zoom), int((1 - math.log(math.tan(lat) + 1 / math.cos(lat)) / math.pi) / 2 * 2 ** zoom)

    for zoom in (0, 9, 12, 13, 15, 18):
        x, y = tile(*points[0][1:3], zoom)
        assert {r.record_id for r in read_tile(spark, f"{scratch}/tiles", zoom, x, y).collect()} == {p[0] for p in points if tile(*p[1:3], zoom) == (x, y)}
    plan = read_tile(spark, f"{scratch}/tiles", 13, *tile(*points[0][1:3], 13))
    plan.collect()
    metrics = plan._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    assert metrics.apply("numFiles").value() <= 2 < len(spark.read.parquet(f"{scratch}/tiles").inputFiles())


def test_silences(spark, scratch):
    times = {"posts_all": [0, 10, 10, 909.5, 1809.5, 2709.499999, 9000], "posts_geo": [500, 5000.25]}
    start = utc("2026-03-02 00:07:00")
    write_post_log(scratch, [(i, topic, start + timedelta(seconds=s), None) for topic, seconds in times.items() for i, s in enumerate(seconds)])
    got = {(r.topic, r.seconds) for r in producer_outages(spark, scratch).collect()}
    assert got == {("posts_all", 900.0), ("posts_all", 6290.500001), ("posts_geo", 4500.25)}


def test_latency_of_a_live_run(spark, scratch):
    write_post_log(f"{scratch}/landing", [(1, "posts_all", utc("2026-03-02 00:00:00"), payload(1, "#a", point=IN_BOX))])
    log = ProgressLog(spark, f"{scratch}/stream_progress.parquet")
    spark.streams.addListener(log)
    try:
        start_live_leaderboards(spark, f"{scratch}/landing", f"{scratch}/state", f"{scratch}/checkpoint", available_now=True).awaitTermination()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(30_000)
    finally:
        spark.streams.removeListener(log)
    log.flush()
    row = stream_latency_report(spark, scratch).where("input_rows > 0").first()
    assert (row.name, row.batch_id, row.input_rows) == ("live_trending", 0, 1) and row.latency_ms > 0 and row.in_time == (row.latency_ms <= 2000)
