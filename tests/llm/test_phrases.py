"""Phrase mining against counting every phrase of every piece."""

import random
import re
from collections import Counter

import pytest

from postlytics.llm import phrases
from postlytics.llm.phrases import mine_phrases


def by_hand(rows, min_count, top):
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                count.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    found = {}
    for (lang, *words), a in count.items():
        if len(words) < 2 or a < min_count:
            continue
        if any(100 * n >= 80 * a and longer[0] == lang and f" {' '.join(words)} " in f" {' '.join(longer[1:])} "
               for longer, n in count.items() if n >= min_count and len(longer) - 1 > len(words)):
            continue
        cuts = [(2_000_000 * a // (count[(lang, *words[:k])] + count[(lang, *words[k:])]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), count[(lang, *words[:k])], count[(lang, *words[k:])]))
    return {(lang, i + 1, phrase.decode(), -a, l, r, total[lang], -score)
            for lang, rows in found.items() for i, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top])}


@pytest.fixture
def rows():
    pick = random.Random(5)
    words = ["New", "york", "city", "of", "the", "a", "é", "Éa", "日本", "x\0y", "don't", "(b)"]
    texts = [" ".join(pick.choices(words, weights=range(12, 0, -1), k=pick.randint(0, 60))) for _ in range(120)]
    texts = [t.replace(" a ", pick.choice([" a ", ". ", "\n", "\t ", " , "])) for t in texts]
    odd = [None, "", " ", ".", "one two three four five. " * 9, "of", "a " * 40, "a " * 40]
    return [(pick.choice(["en", "de", None]), t) for t in texts + odd] + [("und", "new york city of the")] * 7


@pytest.mark.parametrize("chunk", [60, 8 << 20])
def test_equals_counting_all_phrases(spark, rows, monkeypatch, chunk):
    monkeypatch.setattr(phrases, "_CHUNK", chunk)
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n long, prefix string")
    got = {tuple(r) for r in mine_phrases(docs.repartition(5), min_count=5, top=40).collect()}
    assert len(got) > 60 and got == by_hand(rows, 5, 40)


def test_without_words(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert mine_phrases(spark.createDataFrame([("en", None), (None, "")], "lang string, text string")).count() == 0
