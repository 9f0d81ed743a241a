"""Targets against repeated resharing, and the mix against its targets."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from postlytics.llm.mixing import mix_sources, mixed_documents, source_slots


def targets(sizes, weights=(3, 1, 2)):
    """Reshare what is above the limit until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not full:
            return out | share
        for s in full:
            out[s] = 2 * sizes[s]
            left -= out[s]
        open_ -= full
    return out


def rows():
    return [(i, None if i % 11 == 0 else f"s{min(i % 7, 4)}", None if i % 13 == 0 else " w\n" * (i * 37 % 200)) for i in range(400)] + [
        (900, "empty", ""), (901, "é", "one  two")]


def test_sources_meet_their_targets(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, source string, text string").withColumn("size", F.lit("clash"))
    got = {r.doc_id: r for r in mix_sources(docs.repartition(3)).collect()}
    again = {r.doc_id: r for r in mix_sources(docs.repartition(5)).collect()}
    assert got == again and len(got) == len(rows())
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, source, text in rows():
        n = len((text or "").split())
        assert got[i]["size"] == n and got[i].taken <= 2 * n
        sizes[source] += n
        taken[source] += got[i].taken
    for i, source, _ in rows():
        assert got[i].target == pytest.approx(targets(sizes)[source])
        assert got[i].source_size == sizes[source]
        assert taken[source] == pytest.approx(got[i].target, abs=0.5)


def test_small_sources_of_a_large_corpus_meet_their_targets(spark):
    """Made-up corpus of 12 million words, with 30 sources of 20 words."""
    docs = spark.range(42).selectExpr("id AS doc_id", "if(id < 12, 'large', concat('small', id)) AS source", "repeat('w ', if(id < 12, 1000000, 20)) AS text")
    taken = mix_sources(docs).where("doc_id >= 12").collect()
    assert [(r.taken, r.target) for r in taken] == [(40, 40)] * 30


def test_any_stretch_of_the_mix_keeps_the_shares(spark):
    docs = spark.range(900).selectExpr("id AS doc_id", "concat('s', if(id < 600, 0, id % 3)) AS source", "repeat('w ', 10) AS text")
    order = [r.source for r in mixed_documents(docs, block=10).collect()]
    for at in range(0, len(order) - 100, 50):
        for source in set(order):
            assert order[at:at + 100].count(source) == pytest.approx(100 * order.count(source) / len(order), abs=3)


def test_slots_follow_golden_ratio_points(spark):
    shares = {"a": 0.5, "b": 0.125, "c": 0.375}
    targets = spark.createDataFrame([(k, 800 * v) for k, v in shares.items()] + [("none", 0.0)], "key string, target double")
    got, seen = sorted(source_slots(targets, 9000).collect()), defaultdict(int)
    assert [r.slot for r in got] == list(range(9000))
    for r in got:
        point = (r.slot + 0.5) * (5 ** 0.5 - 1) / 2 % 1
        assert r.key == ("a" if point < 0.5 else "b" if point < 0.625 else "c")
        assert r.block == seen[r.key]
        seen[r.key] += 1
        assert abs(seen[r.key] - (r.slot + 1) * shares[r.key]) < 4


def test_mixed_documents_hold_the_words_taken(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, source string, text string")
    counts = defaultdict(int)
    for r in mixed_documents(docs).collect():
        counts[r.doc_id] += len(r.text.split())
    assert counts == {r.doc_id: r.taken for r in mix_sources(docs).where("taken > 0").collect()}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mix_sources(docs).count() == mixed_documents(docs).count() == 0
