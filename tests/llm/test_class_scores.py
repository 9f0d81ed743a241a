"""Word counts against plain Python; the class model on documents it has not seen."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlytics.llm import class_scores
from postlytics.llm.class_scores import exchange_clusters, score_texts


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def by_brute_force(rows):
    counts = Counter(t for _, text, training in rows if training for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    return {i: (len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)), total,
                sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens(text))) for i, text, _ in rows}


@pytest.mark.parametrize("share", [class_scores.FREQUENT_SHARE, 0.02])
def test_word_counts(spark, sf0001, monkeypatch, share):
    """With few frequent words, most counts come from the buckets."""
    monkeypatch.setattr(class_scores, "FREQUENT_SHARE", share)
    monkeypatch.setattr(class_scores, "BUCKET_BYTES", 100_000)
    rows = [(r.doc_id, r.text, r.doc_id % 3 > 0) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    rows += [(-1, None, True), (-2, "", True), (-3, "Só é  só\n", False), (-4, "unseen " * 3000, False)]
    rows += [(-5, "one\0word \0", True), (-6, "one word one\0word", False)]  # made up: texts with NUL characters
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean").repartition(3)
    got = {r.doc_id: r for r in score_texts(docs, F.col("training")).collect()}
    wanted = by_brute_force(rows)
    assert got.keys() == wanted.keys()
    for i, (n, known, total, base) in wanted.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (n, known, total)
        assert got[i].base_score == pytest.approx(base, abs=1e-6)


def test_classes_predict_unseen_texts_better_than_counts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    scored = score_texts(docs, F.col("doc_id") % 10 > 0).where("doc_id % 10 = 0")
    base, score = scored.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.97 * base and score < 0


def test_every_frequent_word_has_a_class_of_its_own(spark):
    """Made-up text of 3000 words with one ending, in which words of two kinds take turns."""
    pick = np.random.default_rng(1)
    texts = [" ".join(f"{kind}{i}zz" for pair in pick.integers(0, 1500, (1000, 2)) for kind, i in zip("ab", pair)) for _ in range(220)]
    scored = score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.lit(True))
    gain, = scored.agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()
    assert gain == pytest.approx(math.log10(2), abs=0.02)


def test_clusters_separate_what_follows_what():
    """Made-up sequence in which even units only follow odd ones."""
    pick = np.random.default_rng(1)
    follow = pick.integers(5, 50, (12, 12)) * (np.add.outer(np.arange(12), np.arange(12)) % 2)
    of = exchange_clusters(follow.astype(float), 2)
    assert len(set(of[::2])) == len(set(of[1::2])) == 1 and of[0] != of[1]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = score_texts(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0) and row.score < 0
    assert score_texts(docs.where("false"), F.lit(True)).count() == 0
