"""Repeated passages against a direct search over every window."""

import random

import pytest
from pyspark.sql.functions import lit

from postlytics.llm.repeated_passages import remove_repeated_passages


def by_brute_force(rows, window):
    seen, gone = {}, {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        gone[doc_id] = set()
        for i in range(len(words) - window + 1):
            if tuple(words[i:i + window]) in seen:
                gone[doc_id].update(range(i, i + window))
            seen.setdefault(tuple(words[i:i + window]), (doc_id, i))
    return {d: (b" ".join(w for i, w in enumerate((t or "").encode().split()) if i not in gone[d]).decode(),
                len((t or "").encode().split()), len(gone[d])) for d, t in rows}


def corpus():
    """Made-up texts: shared passages, whole copies, one repeated word, blanks of every kind, empty and null."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["é x", "日本", "a\x1cb"]
    passages = [[pick.choice(words) for _ in range(n)] for n in (19, 20, 21, 60)]
    rows = []
    for i in range(120):
        text = [pick.choice(words) for _ in range(pick.randrange(0, 90))]
        for _ in range(pick.randrange(3)):
            at = pick.randrange(len(text) + 1)
            text[at:at] = pick.choice(passages)
        rows.append((i * 7 % 120, pick.choice([" ", "\n", "  \t", "\x0b"]).join(text)))
    rows += [(200, None), (201, ""), (202, " \n "), (203, "same " * 500), (204, "same " * 19), (205, rows[3][1] + " "),
             (206, rows[3][1]), (-5, rows[4][1])]
    return rows


@pytest.mark.parametrize("window", [20, 8])
def test_matches_a_search_over_every_window(spark, window):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", lit(1))
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeated_passages(docs.repartition(5), window).collect()}
    assert got == by_brute_force(rows, window)


def test_a_row_given_twice_does_not_repeat_itself(spark):
    text = " ".join(map(str, range(50)))
    got = remove_repeated_passages(spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")).collect()
    assert [(r.text, r.n_removed) for r in got] == [(text, 0)] * 2


def test_no_documents(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_nul_is_part_of_its_word(spark):
    """Made-up texts: a passage comes back after a word with NUL characters."""
    passage = " ".join(f"w{i}" for i in range(200))
    docs = spark.createDataFrame([(1, passage), (2, f"a\0b\0c {passage} end")], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs).collect()}
    assert got == {1: (200, 0, passage), 2: (202, 200, "a\0b\0c end")}
