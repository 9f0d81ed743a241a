"""Maintained tables: idempotent appends, range replacement, snapshots and
merges with delete notices."""

from __future__ import annotations

import json

from postlytics.plans import tables as T
from postlytics.plans.sentiment import feed_backfill
from tests.tables import IN_BOX, RING_IN, payload, utc, write_lexicon, write_post_log


def test_decode_job_is_idempotent(spark, sf0001, tmp_path):
    posts_root, rejects_root = str(tmp_path / "posts"), str(tmp_path / "rejects")
    first = T.decode_job(spark, sf0001, posts_root, rejects_root)
    second = T.decode_job(spark, sf0001, posts_root, rejects_root)
    assert first[0] > 0 and first[1] > 0 and second == (0, 0)
    assert T.read_parts(spark, posts_root, T.POSTS_SCHEMA).count() == first[0]


def test_appending_jobs_add_each_row_once(spark, tmp_path):
    """Made-up posts land in two deliveries, the second of which repeats a record."""
    def post(record, text, **where):
        return record, "posts_all", utc("2026-03-03 10:00:00"), payload(record, text, **where)

    deliveries = [str(tmp_path / "first"), str(tmp_path / "second")]
    write_post_log(deliveries[0], [post(1, "great #day with @ann", point=IN_BOX), post(2, "only a place #day", ring=RING_IN)])
    write_post_log(deliveries[1], [post(1, "great #day with @ann", point=IN_BOX), post(3, "awful @bob", point=IN_BOX)])
    for base in deliveries:
        write_lexicon(base)
    jobs = {T.route_geotagged: (T.GEO_TOPIC_SCHEMA, [1, 1, 0], [1, 3]),
            T.store_occurrences: (T.OCCURRENCES_SCHEMA, [3, 1, 0], [1, 1, 2, 3]),
            T.append_located_feed: (T.LOCATED_FEED_SCHEMA, [2, 1, 0], [1, 2, 3])}
    for job, (schema, added, records) in jobs.items():
        root = str(tmp_path / job.__name__)
        assert [job(spark, base, root) for base in [*deliveries, deliveries[0]]] == added
        assert sorted(r.record_id for r in T.read_parts(spark, root, schema).collect()) == records


def test_replace_feed_range_keeps_other_ranges(spark, sf001, tmp_path):
    root = str(tmp_path / "feed")
    whole = feed_backfill(spark, sf001)
    T.replace_feed_range(spark, whole, root, "2026-03-02 00:00:00", "2026-03-09 00:00:00")
    day = feed_backfill(spark, sf001, "2026-03-04 00:00:00", "2026-03-05 00:00:00")
    for _ in range(2):
        T.replace_feed_range(spark, day, root, "2026-03-04 00:00:00", "2026-03-05 00:00:00")
    got = sorted(tuple(r) for r in T.read_current(spark, root, T.FEED_SCHEMA).collect())
    assert got == sorted(tuple(r) for r in whole.collect())
    emptied = T.replace_feed_range(spark, day.limit(0), root, "2026-03-04 00:00:00", "2026-03-05 00:00:00")
    left = T.read_current(spark, root, T.FEED_SCHEMA)
    assert emptied >= 4
    assert left.count() == whole.count() - day.count()


def test_publish_snapshot_skips_empty(spark, tmp_path):
    root = str(tmp_path / "snap")
    board = spark.createDataFrame([(1, "#a", 3)], "rank int, token string, n long")
    assert T.publish_snapshot(board, root, 0)
    assert not T.publish_snapshot(board.limit(0), root, 1)


def test_notice_before_post_removes_it(spark, tmp_path):
    base1, base2, state = str(tmp_path / "l1"), str(tmp_path / "l2"), str(tmp_path / "state")
    t = utc("2026-03-03 10:00:00")
    # Made-up records: a delete notice lands before the post it names.
    write_post_log(base1, [(1, "posts_geo", t, json.dumps({"delete": {"status": {"id": 7}}})),
                           (2, "posts_all", t, payload(8, "#keep", point=IN_BOX))])
    write_post_log(base2, [(3, "posts_all", t, payload(7, "#gone", point=IN_BOX)),
                           (2, "posts_all", t, payload(8, "#keep", point=IN_BOX)),
                           (4, "posts_all", utc("2026-03-03 09:00:00"), payload(8, "#keep", point=IN_BOX))])
    T.maintain_unique_posts(spark, base1, state)
    T.maintain_unique_posts(spark, base2, state)
    rows = {r.post_id: r for r in T.read_current(spark, state + "/unique_posts", T.UNIQUE_POSTS_SCHEMA).collect()}
    assert set(rows) == {8}
    assert rows[8].record_id == 4 and rows[8].n_records == 2
    T.maintain_unique_posts(spark, base2, state, apply_notices=False)
    merged = {r.post_id for r in T.read_current(spark, state + "/unique_posts", T.UNIQUE_POSTS_SCHEMA).collect()}
    assert merged == {7, 8}


def test_leaderboard_from_stored_panes(spark, sf001, tmp_path):
    from postlytics.plans.leaderboards import pane_token_counts, top_influencers
    root = str(tmp_path / "panes")
    T.write_next_version(spark, pane_token_counts(spark, sf001), root)
    for as_of in ("2026-03-09 00:00:00", "2026-03-05 13:00:00"):
        stored = [tuple(r) for r in T.leaderboard_from_panes(spark, root, "mention", as_of).orderBy("rank").collect()]
        direct = [tuple(r) for r in top_influencers(spark, sf001, as_of=as_of).orderBy("rank").collect()]
        assert stored == direct and stored
