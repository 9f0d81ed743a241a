"""Spelling variants against comparing all pairs of words."""

import random
import re
import zlib
from collections import Counter

import pytest

from postlytics.llm import spelling
from postlytics.llm.spelling import count_words, merged, near_words, spelling_variants


def near(a, b):
    if len(a) < len(b):
        a, b = b, a
    at = next((i for i in range(len(b)) if a[i] != b[i]), len(b))
    return a != b and (a[at + 1:] == b[at:] if len(a) == len(b) + 1 else len(a) == len(b) and a[at + 1:] == b[at + 1:])


@pytest.fixture
def words():
    """Made-up words of few syllables, their misspellings, and long runs of one letter."""
    pick = random.Random(3)
    found = {"".join(pick.choices(["an", "en", "tion", "a", "é", "the", "ÿs"], k=pick.randint(3, 6))) for _ in range(400)}
    for word in sorted(found):
        at = pick.randrange(len(word))
        found |= {word[:at] + pick.choice("anÿ") + word[at:], word[:at] + word[at + 1:], word[:at] + pick.choice("tz") + word[at + 1:]}
    found |= {"a" * n for n in (7, 8, 9, 11, 58, 59, 60, 61, 62, 63, 300, 301)} | {"a" * 30 + "b" + "a" * 30, "a" * 31 + "b" + "a" * 31, "b" + "a" * 299}
    return {word: pick.choice([2, 3, 40, 500, 9000]) for word in sorted(found) if len(word) >= 7}


@pytest.mark.parametrize("frequent", [2, 24])
def test_equals_comparing_all_words(spark, words, monkeypatch, frequent):
    monkeypatch.setattr(spelling, "_FREQUENT", frequent)
    rows = spark.createDataFrame([(word, n, "x") for word, n in words.items()], "word string, n long, near string").repartition(3)
    expected = {word: [other for other in words if near(word, other)] for word in words}
    assert sum(map(len, expected.values())) > 1000
    forms = {}
    for word, others in expected.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        forms[word] = best if best and words[best] >= 10 * words[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    got = {r.word: tuple(r) for r in spelling_variants(rows).collect()}
    assert got == {word: (word, forms[word], root(word), n, len(expected[word]), words.get(forms[word])) for word, n in words.items()}


def test_merged_lists_leave_no_common_place():
    pick = random.Random(1)
    for _ in range(500):
        size = pick.randint(3, 61)
        length = [pick.randint(1, size - 1) for _ in range(size - 1)] + [1]
        taken = merged(length, size)
        assert not set.intersection(*({(at + i) % size for i in range(length[at])} for at in taken))


def test_counts_words_of_whole_texts(spark):
    texts = ["Überall überall ÜBERALL", None, "", "a1b don't", "mistake " * 5000, "x" * 200_000]
    rows = [(i, texts[i % len(texts)]) for i in range(200)] + [(None, "word")]
    expected = Counter()
    for i, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            h = zlib.crc32(f"{i}:{word}".encode())
            expected[word if h % 31 else word[:h % len(word)] + word[h % len(word) + 1:]] += 1
    del expected[""]
    got = {r.word: r.n for r in count_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == expected and len(got) > 10
    assert count_words(spark.createDataFrame(rows, "doc_id long, text string"), mistyped=0).where("word = 'mistake'").first().n > 5000


def test_no_words(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert near_words(empty).count() == 0 and spelling_variants(empty).count() == 0
