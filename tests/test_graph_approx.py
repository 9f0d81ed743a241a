"""Graph algorithms against brute force, and the stated bounds of the
approximate reports."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from postlytics.operators.approx import heavy_hitters
from postlytics.operators.graph import connected_components, pagerank
from postlytics.plans import sentiment


def _power_iteration(edges, damping=0.85):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    ix = {n: i for i, n in enumerate(nodes)}
    v = len(nodes)
    m = np.zeros((v, v))
    out = np.zeros(v)
    for s, d, w in edges:
        m[ix[d], ix[s]] += w
        out[ix[s]] += w
    x = np.full(v, 1.0 / v)
    for _ in range(5000):
        nz = out > 0
        y = (1 - damping) / v + damping * (m[:, nz] @ (x[nz] / out[nz]) + x[~nz].sum() / v)
        if np.abs(y - x).sum() < 1e-15:
            return dict(zip(nodes, y))
        x = y
    return dict(zip(nodes, x))


def test_pagerank_with_dangling_nodes(spark):
    edges = [("a", "b", 3.0), ("b", "c", 1.0), ("c", "a", 1.0), ("c", "d", 2.0), ("e", "a", 1.0), ("a", "a", 1.0)]
    df = spark.createDataFrame(edges, "src string, dst string, w double")
    got = {r.node: r.score for r in pagerank(df).collect()}
    expected = _power_iteration(edges)
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-9


def test_component_labels_are_not_broadcast(spark, monkeypatch):
    plans = []
    frame = type(spark.range(1))
    checkpoint = frame.checkpoint

    def kept(df):
        done = checkpoint(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return done

    monkeypatch.setattr(frame, "checkpoint", kept)
    connected_components(spark.createDataFrame([(i, i + 1) for i in range(20)], "src long, dst long"))
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)


def test_components_equal_union_find(spark):
    rnd = random.Random(7)
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    extra = [(f"m{rnd.randrange(30):02d}", f"m{rnd.randrange(30):02d}") for _ in range(25)]
    edges = chain[::-1] + extra + [("z", "y")]
    got = {r.node: r.label for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    assert got == {n: find(n) for n in parent}


def test_heavy_hitter_bounds(spark):
    rnd = random.Random(3)
    tokens = [f"#t{min(int(rnd.paretovariate(1.2)), 400)}" for _ in range(20000)] + ["#hot"] * 7000
    rnd.shuffle(tokens)
    df = spark.createDataFrame([(t,) for t in tokens], "token string").repartition(16)
    k = 20
    est = {r.token: r.n for r in heavy_hitters(df, k).collect()}
    exact = {}
    for t in tokens:
        exact[t] = exact.get(t, 0) + 1
    total = len(tokens)
    for t, n in est.items():
        assert exact[t] <= n <= exact[t] + total / (k + 1)
    tenth = sorted(exact.values(), reverse=True)[9]
    for t, c in exact.items():
        if c >= tenth + 2 * total / (k + 1):
            assert t in est


def test_polarity_quantiles_rank_law(spark, odd):
    from postlytics.operators.posts import one_per_record
    q = sentiment.polarity_quantiles(spark, odd).collect()
    rows = one_per_record(sentiment.enrich_posts(spark, odd)).select(F.to_date("ts").alias("day"), "polarity")
    by_day = {}
    for r in rows.collect():
        by_day.setdefault(r.day, []).append(r.polarity)
    assert len(q) == 5 * len(by_day)
    for r in q:
        vals = by_day[r.day]
        n = len(vals)
        assert r.value in vals
        assert sum(v < r.value for v in vals) <= (r.q + 0.01) * n
        assert sum(v <= r.value for v in vals) >= (r.q - 0.01) * n
