"""Benchmark passages against a direct search for every window."""

import random
import re

import pytest

from postlytics.llm import contamination
from postlytics.llm.contamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_brute_force(docs, items, window=13):
    wanted = {}
    for item, text in items:
        words = words_of(text)
        n = min(window, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            wanted.setdefault(tuple(words[i:i + n]), set()).add(str(item))
    out = {}
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for window_words, owners in wanted.items():
            n = len(window_words)
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) == window_words:
                    hit.update(range(i, i + n))
                    found |= owners
        out[doc_id] = (len(words), len(hit), sorted(found))
    return out


@pytest.mark.parametrize("block_bytes", [contamination.BLOCK_BYTES, 300])
def test_matches_a_direct_search(spark, monkeypatch, block_bytes):
    """Made-up items of many lengths, planted in made-up documents; also with several blocks of items."""
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    pick = random.Random(3)
    vocabulary = [f"v{i}" for i in range(60)] + ["Über", "It's", "ABC"]
    items = [(i, " ".join(pick.choice(vocabulary) for _ in range(n))) for i, n in enumerate([1, 2, 3, 5, 12, 13, 14, 30, 40, 40])]
    items += [(3, "v1 v1 v1 v1"), (50, None), (51, " .. "), (52, items[7][1])]
    docs = []
    for i in range(150):
        text = [pick.choice(vocabulary + ["x", "y", "z"] * 40) for _ in range(pick.randrange(0, 700 if i % 10 == 0 else 60))]
        if i % 3 == 0:
            text[len(text) // 2:len(text) // 2] = (pick.choice(items)[1] or "").upper().split()
        docs.append((i, pick.choice([" ", ", ", "\n"]).join(text)))
    docs += [(900, None), (901, ""), (902, items[8][1] * 2)]
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                               spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == by_brute_force(docs, items)


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_contamination(docs, none).collect()] == [(1, 2, 0, [])]
    assert find_contamination(docs.where("false"), none).count() == 0
