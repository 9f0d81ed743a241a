"""Physical plans: filters reach the scan, the payload is parsed once, and
no Python runs in the batch reports."""

from __future__ import annotations

import pytest

from postlytics.plans import leaderboards, posts, sentiment


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_reaches_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(leaderboards.trending_hashtags(spark, sf0001))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "GreaterThanOrEqual(ts," in pushed and "LessThan(ts," in pushed and "EqualTo(topic,posts_all)" in pushed


@pytest.mark.parametrize("plan", [posts.decode_posts, leaderboards.trending_hashtags, leaderboards.token_totals,
                                  sentiment.enrich_posts, sentiment.sentiment_map, sentiment.post_polarity])
def test_payload_parsed_once_and_no_python(spark, sf0001, plan):
    text = _plan(plan(spark, sf0001))
    assert text.count("from_json") == 1
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in text


def test_top_n_is_not_a_full_sort(spark, sf0001):
    text = _plan(leaderboards.trending_hashtags(spark, sf0001))
    assert "TakeOrderedAndProject" in text
