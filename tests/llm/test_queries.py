"""The reports' digests against plain Python over the same tables."""

import hashlib
import re

from postlytics.llm import queries


def texts(spark, base):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}


def test_secrets(spark, sf001):
    assign = re.compile(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    got = {r.doc_id: r for r in queries.secrets(spark, sf001).collect()}
    wanted = texts(spark, sf001)
    assert got.keys() == wanted.keys()
    for i, text in wanted.items():
        spans = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[2]) >= 12]
        spans += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        listed = ",".join(s for *_, s in sorted(spans))
        row = got[i]
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == j for _, k, _ in spans) for j in range(3)]
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(","))


def test_benchmark_contamination(spark, sf001):
    for row in queries.benchmark_contamination(spark, sf001).where("n_items = 0").collect():
        assert (row.n_hit, row.contaminated, row.items_sha256) == (0, False, hashlib.sha256(b"").hexdigest())
