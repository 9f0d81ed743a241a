"""Near-duplicate classes against a comparison of all pairs, and signatures against true similarity."""

import random

import numpy as np
import pyarrow as pa
import pytest

from postlytics.llm.near_duplicates import dart_signatures, elements, near_duplicate_classes


def by_brute_force(rows):
    shingles = {}
    for i, text in rows:
        words = (text or "").encode().split()
        shingles[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    of = {i: i for i, _ in rows}

    def root(i):
        while of[i] != i:
            i = of[i]
        return i

    ids = sorted(shingles)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            x, y = shingles[a], shingles[b]
            if x and y and min(len(x), len(y)) >= 0.8 * max(len(x), len(y)) and len(x & y) >= 0.8 * len(x | y):
                low, high = sorted((root(a), root(b)))
                of[high] = low
    return {i: root(i) for i in ids}


def test_made_up_copies(spark):
    """Made-up texts with exact copies, edited copies in large and small groups, short, empty and null texts."""
    pick = random.Random(8)
    rows = []
    for group in range(25):
        text = [f"w{pick.randrange(3000)}" for _ in range(pick.randrange(3, 400))]
        for _ in range(60 if group == 0 else pick.randrange(1, 5)):
            copy = list(text)
            for _ in range(pick.randrange(0, 1 + len(text) // 60)):
                copy[pick.randrange(len(copy))] = "edited"
            rows.append((len(rows) * 7 % 1009, " ".join(copy)))
    rows += [(2000, None), (2001, ""), (2002, " "), (2003, "one"), (2004, " one "), (2005, "one two"), (2006, "again " * 9000), (2007, "again " * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == by_brute_force(rows)


def test_look_alike_families(spark):
    """Made-up families from one template: any two texts share bands, but only members of a family are near duplicates."""
    pick = random.Random(4)
    template = [f"w{i}" for i in range(4000)]
    rows = []
    for family in range(50):
        shared = pick.sample(range(0, 4000, 5), 18)
        for member in range(2):
            text = list(template)
            for at in pick.sample(range(0, 4000, 5), 40):
                text[at] = f"member{family}-{member}"
            for at in shared:
                text[at] = f"family{family}"
            rows.append((member * 50 + family, " ".join(text)))
    expected = by_brute_force(rows)
    assert len(set(expected.values())) == 50
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == expected


def test_landed_documents(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(spark.read.parquet(f"{sf001}/documents.parquet")).collect()}
    assert got == by_brute_force(rows)


@pytest.mark.parametrize("by_count", [False, True])
def test_signatures_agree_as_often_as_texts_do(by_count):
    """Averaged over many made-up pairs whose shingles repeat differently."""
    pick = random.Random(1)
    off = []
    for _ in range(60):
        a = [f"{pick.randrange(10 ** 6)}" for _ in range(200)] + ["x"] * pick.randrange(100)
        b = a[pick.randrange(60):] + ["x"] * pick.randrange(100)
        key, bounds = elements(pa.array([" ".join(a), " ".join(b)]), by_count)
        x, y = set(key[:bounds[1]].tolist()), set(key[bounds[1]:].tolist())
        signature = dart_signatures(key, bounds)
        off.append((signature[0] == signature[1]).mean() - len(x & y) / len(x | y))
    assert abs(np.mean(off)) < 0.02


def test_no_documents(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
