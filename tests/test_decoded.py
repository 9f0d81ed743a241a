"""Reports read from the decoded log equal the same reports parsed from the
raw log, and their DuckDB statements."""

from __future__ import annotations

import os
import shutil
from datetime import date

import pytest

from postlytics.plans import labels, leaderboards, posts, sentiment
from postlytics.sources.decoded import USE_DECODED, read_decoded_log, write_decoded_log
from tests.oracle import assert_same
from tests.tables import payload, utc, write_post_log

CASES = [
    (posts.decode_posts, posts.DECODE_POSTS_SQL),
    (posts.reject_report, posts.REJECT_REPORT_SQL),
    (posts.geo_routing, posts.GEO_ROUTING_SQL),
    (posts.apply_delete_notices, posts.APPLY_DELETE_NOTICES_SQL),
    (leaderboards.trending_hashtags, leaderboards.TRENDING_HASHTAGS_SQL),
    (leaderboards.trending_per_area, leaderboards.TRENDING_PER_AREA_SQL),
    (leaderboards.event_time_trending, leaderboards.EVENT_TIME_TRENDING_SQL),
    (leaderboards.hourly_trending_series, leaderboards.HOURLY_TRENDING_SERIES_SQL),
    (sentiment.enrich_posts, sentiment.ENRICH_POSTS_SQL),
    (sentiment.sentiment_map, sentiment.SENTIMENT_MAP_SQL),
    (sentiment.recent_points, sentiment.RECENT_POINTS_SQL),
    (labels.lexicon_label_agreement, labels.LEXICON_LABEL_AGREEMENT_SQL),
]


@pytest.fixture(scope="module")
def decoded_base(spark, odd, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("decoded"))
    for name in os.listdir(odd):
        if name.endswith(".parquet") and name.split(".")[0] in (
                "post_log", "post_labels", "sentiment_lexicon", "sentiment_modifiers"):
            shutil.copy(os.path.join(odd, name), os.path.join(base, name))
    write_decoded_log(spark, base)
    return base


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_from_decoded_log(spark, decoded_base, plan, sql):
    spark.conf.set(USE_DECODED, "true")
    try:
        df = plan(spark, decoded_base)
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "from_json" not in text
        assert assert_same(df, decoded_base, sql) > 0
    finally:
        spark.conf.set(USE_DECODED, "false")


def test_busy_day_is_split_and_other_days_stay(spark, scratch):
    """Made-up posts: one busy day with redelivered copies, then a new day that is added later."""
    def rows(day, ids):
        return [(i, "posts_all", utc(f"2026-03-0{day} 10:00:00"), payload(i, f"word {i} " * 20)) for i in ids]

    write_post_log(scratch, rows(2, range(2000)) + rows(2, range(50)) + rows(3, [9000]))
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    for name, size in small.items():
        spark.conf.set(name, size)
    try:
        out = write_decoded_log(spark, scratch)
    finally:
        for name in small:
            spark.conf.unset(name)
    busy = f"{out}/topic=posts_all/day=2026-03-02"
    before = sorted(os.listdir(busy))
    assert len([name for name in before if name.endswith(".parquet")]) > 1
    write_post_log(scratch, rows(2, [1]) + rows(3, [9000, 9001]) + rows(4, [9002]))
    write_decoded_log(spark, scratch, since=date(2026, 3, 3))
    assert sorted(os.listdir(busy)) == before
    ids = [r.record_id for r in read_decoded_log(spark, scratch).select("record_id").collect()]
    assert sorted(ids) == [*range(2000), 9000, 9001, 9002]
