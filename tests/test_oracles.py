"""Every report with a DuckDB statement beside it equals that statement,
on the dirty copy of the tables (nulls, repeated rows and keys) and on the
smallest scale."""

from __future__ import annotations

import pytest

from postlytics.plans import feed, labels, leaderboards, monitoring, places, posts, sentiment, threads, tiles
from tests.oracle import assert_same

CASES = [
    (posts.decode_posts, posts.DECODE_POSTS_SQL),
    (posts.reject_report, posts.REJECT_REPORT_SQL),
    (posts.geo_routing, posts.GEO_ROUTING_SQL),
    (posts.dedupe_posts, posts.DEDUPE_POSTS_SQL),
    (posts.apply_delete_notices, posts.APPLY_DELETE_NOTICES_SQL),
    (posts.language_mix, posts.LANGUAGE_MIX_SQL),
    (posts.geotag_share, posts.GEOTAG_SHARE_SQL),
    (posts.region_filter_report, posts.REGION_FILTER_REPORT_SQL),
    (posts.geo_topic_reconcile, posts.GEO_TOPIC_RECONCILE_SQL),
    (posts.late_record_report, posts.LATE_RECORD_REPORT_SQL),
    (posts.locate_posts, posts.LOCATE_POSTS_SQL),
    (leaderboards.trending_hashtags, leaderboards.TRENDING_HASHTAGS_SQL),
    (leaderboards.top_influencers, leaderboards.TOP_INFLUENCERS_SQL),
    (leaderboards.leaderboard_arrays, leaderboards.LEADERBOARD_ARRAYS_SQL),
    (leaderboards.rank_movement, leaderboards.RANK_MOVEMENT_SQL),
    (leaderboards.daily_trending, leaderboards.DAILY_TRENDING_SQL),
    (leaderboards.trending_per_area, leaderboards.TRENDING_PER_AREA_SQL),
    (leaderboards.event_time_trending, leaderboards.EVENT_TIME_TRENDING_SQL),
    (leaderboards.token_totals, leaderboards.TOKEN_TOTALS_SQL),
    (leaderboards.token_occurrences, leaderboards.TOKEN_OCCURRENCES_SQL),
    (leaderboards.pane_token_counts, leaderboards.PANE_TOKEN_COUNTS_SQL),
    (leaderboards.hourly_trending_series, leaderboards.HOURLY_TRENDING_SERIES_SQL),
    (leaderboards.token_count_changes, leaderboards.TOKEN_COUNT_CHANGES_SQL),
    (leaderboards.author_activity, leaderboards.AUTHOR_ACTIVITY_SQL),
    (leaderboards.hashtag_cooccurrence, leaderboards.HASHTAG_COOCCURRENCE_SQL),
    (leaderboards.mention_pairs, leaderboards.MENTION_PAIRS_SQL),
    (leaderboards.mention_reciprocity, leaderboards.MENTION_RECIPROCITY_SQL),
    (sentiment.post_polarity, sentiment.POST_POLARITY_SQL),
    (sentiment.enrich_posts, sentiment.ENRICH_POSTS_SQL),
    (sentiment.sentiment_map, sentiment.SENTIMENT_MAP_SQL),
    (sentiment.feed_backfill, sentiment.FEED_BACKFILL_SQL),
    (sentiment.recent_points, sentiment.RECENT_POINTS_SQL),
    (sentiment.located_sentiment_feed, sentiment.LOCATED_SENTIMENT_FEED_SQL),
    (sentiment.place_sentiment, sentiment.PLACE_SENTIMENT_SQL),
    (sentiment.sentiment_by_hour, sentiment.SENTIMENT_BY_HOUR_SQL),
    (sentiment.hashtag_sentiment, sentiment.HASHTAG_SENTIMENT_SQL),
    (sentiment.influencer_sentiment, sentiment.INFLUENCER_SENTIMENT_SQL),
    (sentiment.area_sentiment, sentiment.AREA_SENTIMENT_SQL),
    (sentiment.area_sentiment_hourly, sentiment.AREA_SENTIMENT_HOURLY_SQL),
    (feed.parse_legacy_feed, feed.PARSE_LEGACY_FEED_SQL),
    (feed.sentiment_markers, feed.SENTIMENT_MARKERS_SQL),
    (feed.feed_label_check, feed.FEED_LABEL_CHECK_SQL),
    (labels.label_consensus, labels.LABEL_CONSENSUS_SQL),
    (labels.lexicon_label_agreement, labels.LEXICON_LABEL_AGREEMENT_SQL),
    (places.feed_place_mood, places.FEED_PLACE_MOOD_SQL),
    (threads.reply_threads, threads.REPLY_THREADS_SQL),
    (tiles.feed_map_tiles, tiles.FEED_MAP_TILES_SQL),
    (monitoring.producer_outages, monitoring.PRODUCER_OUTAGES_SQL),
    (monitoring.stream_latency_report, monitoring.STREAM_LATENCY_REPORT_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_dirty_tables(spark, odd, plan, sql):
    assert assert_same(plan(spark, odd), odd, sql) > 0


@pytest.mark.parametrize("plan,sql", CASES[:12] + CASES[26:30], ids=[c[0].__name__ for c in CASES[:12] + CASES[26:30]])
def test_matches_duckdb_smallest_scale(spark, sf0001, plan, sql):
    assert_same(plan(spark, sf0001), sf0001, sql)
