"""Credentials: the listed kinds against plain patterns, and sharing among owners.

All keys here are made up for the tests.
"""

import re

from postlytics.llm.secrets import find_secrets

SHARED = "Zk3vQ9xLm2Rt7Wb5Yc8N"
OWN = "Pq4sT8uVw1XyZ6aB3cD9"


def rows():
    texts = [f'é password = "{OWN}" and hex 0123456789abcdef0', f"see {SHARED}", f"see {SHARED} AKIA{'Q2' * 8}", None, "",
             "secret=token: abcdefghijklmnop", f"alone {OWN[::-1]}", "TOKEN='short' api_key:" + "x" * 12, "a" * 100_000]
    return [(i, t, f"o{i}", "r") for i, t in enumerate(texts)]


def test_finds_credentials_and_who_shares_them(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, owner string, repository string")
    got = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert got[0] == [("assign", 2, 34, True), ("hex", 44, 61, True)]
    assert got[1] == []  # random, but two owners hold it
    assert got[2] == [("access", 25, 45, True)]
    assert got[3] == got[4] == got[5] == []
    assert got[6] == [("random", 6, 26, True)]
    assert got[7] == [("assign", 14, 34, True)]
    assert [s[0] for s in got[8]] == ["hex"]
    assert find_secrets(docs.where("false")).count() == 0


def test_listed_kinds_match_plain_patterns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("doc_id", "text", "source owner", "lang repository")
    found = {r.doc_id: r.secrets for r in find_secrets(docs).collect()}
    assert len(found) == docs.count()
    for row in docs.collect():
        wanted = [(m.start(), m.end()) for m in re.finditer("[0-9a-f]+", row.text or "") if len(m[0]) >= 16]
        assert [(s.start, s.end) for s in found[row.doc_id] if s.kind == "hex"] == wanted
