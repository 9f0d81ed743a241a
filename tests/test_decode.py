"""Decoding landed records: typed posts, reject reasons, routing, notices."""

from __future__ import annotations

import json

import pytest

from postlytics.plans import posts as P
from postlytics.sources.payload import parse_records
from tests.tables import IN_BOX, RING_IN, payload, utc, write_post_log

T0 = utc("2026-03-05 12:00:00")


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("decode"))
    rows = [
        (1, "posts_all", T0, payload(101, "hello #a", point=IN_BOX, ring=RING_IN, created_ms=1772712000000)),
        (1, "posts_all", T0, payload(101, "hello #a", point=IN_BOX, ring=RING_IN, created_ms=1772712000000)),
        (2, "posts_all", T0, "{oops"),
        (3, "posts_all", T0, ""),
        (4, "posts_all", T0, "  "),
        (5, "posts_all", T0, None),
        (6, "posts_all", T0, "null"),
        (7, "posts_all", T0, "[]"),
        (8, "posts_all", T0, "{}"),
        (9, "posts_all", T0, json.dumps({"limit": {"track": 5}})),
        (10, "posts_geo", T0, json.dumps({"delete": {"status": {"id": 102}}})),
        (11, "posts_all", T0, json.dumps({"id": "103", "text": "x", "user": {"screen_name": "a"}})),
        (12, "posts_all", T0, json.dumps({"id": 104, "text": 5, "user": {"screen_name": "a"}})),
        (13, "posts_all", T0, json.dumps({"id": 105, "text": "x", "user": "a"})),
        (14, "posts_all", T0, json.dumps({"id": 106, "text": "x", "user": {"screen_name": "a"},
                                          "coordinates": {"coordinates": [1, 2, 3]}, "timestamp_ms": "12a"})),
        (15, "posts_all", T0, json.dumps({"id": 107, "text": "x", "coordinates": {"coordinates": [0.5, 51.0]}})),
        (16, "posts_all", T0, payload(102, "to be deleted", ring=RING_IN)),
        (17, "posts_all", utc("2026-03-05 12:00:05"), payload(101, "hello #a", point=IN_BOX, ring=RING_IN)),
        (18, "posts_all", T0, json.dumps({"id": 108, "text": "x", "user": {"screen_name": "a"}, "coordinates": None})),
    ]
    write_post_log(folder, rows)
    return folder


def test_decoded_posts(spark, log_dir):
    rows = {r.record_id: r for r in P.decode_posts(spark, log_dir).collect()}
    assert sorted(rows) == [1, 14, 16, 17, 18]
    assert rows[1].post_id == 101 and rows[1].point == IN_BOX and rows[1].ring == RING_IN
    assert rows[1].created_at is not None and rows[14].created_at is None
    assert rows[14].point is None and rows[16].point is None


def test_reject_reasons(spark, log_dir):
    got = {(r.topic, r.reason): r.n for r in P.reject_report(spark, log_dir).collect()}
    assert got == {("posts_all", "not_json"): 3, ("posts_all", "null_value"): 1,
                   ("posts_all", "not_post"): 7, ("posts_all", "notice"): 1, ("posts_geo", "notice"): 1}


def test_geo_routing(spark, log_dir):
    got = sorted(r.record_id for r in P.geo_routing(spark, log_dir).collect())
    assert got == [1, 14, 15, 17]


def test_dedupe_and_delete_notices(spark, log_dir):
    first = {r.post_id: (r.record_id, r.n_records) for r in P.dedupe_posts(spark, log_dir).collect()}
    assert first[101] == (1, 2)
    kept = {r.post_id for r in P.apply_delete_notices(spark, log_dir).collect()}
    assert 102 not in kept and 101 in kept


def test_fields_are_checked_one_by_one(spark):
    """Made-up payloads in which one field has an unexpected type, or other text follows the object."""
    post = '"id": 5, "text": "hi", "user": {"screen_name": "a"}'
    ring = '"place": {"id": "p", "bounding_box": {"coordinates": [[[1, "x"], [2, 3]]]}}'
    cases = [
        ("{%s, \"place\": \"Camden\"}" % post, None, None), ("{%s, %s}" % (post, ring), None, None),
        ("{%s, \"lang\": 7, \"timestamp_ms\": 1}" % post, None, None), (" {%s}\n" % post, None, None),
        ("{%s} x" % post, "not_json", None), ("{%s}{}" % post, "not_json", None), ("{%s},{}" % post, "not_json", None),
        ('{"delete": {"status": {"id": 9}}, "id": "text"}', "notice", 9), ('{"id": "5", "text": "hi"}', "not_post", None),
        ("null", "not_post", None), ("[]", "not_post", None), ("", "not_json", None), (None, "null_value", None)]
    rows = [(i, "posts_all", None, value) for i, (value, *_) in enumerate(cases)]
    got = parse_records(spark.createDataFrame(rows, "record_id long, topic string, ts timestamp, value string")).orderBy("record_id").collect()
    assert [(r.reason, r.deleted_id) for r in got] == [(reason, deleted) for _, reason, deleted in cases]
    assert all(r.ring is None and r.post_id == 5 for r in got[:4])
