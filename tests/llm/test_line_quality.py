"""Quality counts against plain Python; the line model against labels it has not seen and brute force."""

import itertools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from postlytics.llm import line_quality
from postlytics.llm.line_quality import LineModel, Lines, decode, good_documents, judge_quality, train

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", "\n", "a\n\na\n", "one two\tthree\r\none two\tthree\r\n x ", "é#| " * 30, "a b c d e f a b c d e g " * 2,
         "line\n \nline\n \nline", "x\n", "y", "no end", " two blanks  in\x0ba row\x0c\n", "日本 語\x1cz"] + [
             "\n".join(" ".join(str((i * j) % 7) for j in range(i % 9)) for i in range(k)) for k in range(12)]


def counts(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n")]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_dup_lines": sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines)), "n_repeat_words": len(repeated)}


def test_counts_match_plain_python():
    lines = Lines(pa.array(TEXTS, pa.string()))
    for i, text in enumerate(TEXTS):
        assert {k: int(v[i]) for k, v in lines.counts.items()} == counts(text), repr(text)


def test_decoding_finds_the_best_of_all_sequences():
    pick = np.random.default_rng(2)
    lines = Lines(pa.array(["a b\n# #\nc\nd d", "x", "1\n2\n3"], pa.string()))
    model = LineModel(pick.normal(size=(2, lines.features.shape[1])), pick.normal(size=(2, 2)))
    score, got = lines.features @ model.features.T, decode(model, lines)
    for a, b in zip(lines.first[:-1], lines.first[1:]):
        def total(way):
            return sum(score[a + i, y] for i, y in enumerate(way)) + sum(model.steps[y] for y in zip(way, way[1:]))
        assert tuple(got[a:b]) == max(itertools.product((0, 1), repeat=b - a), key=total)


def test_separates_documents_it_was_not_trained_on(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    judged = judge_quality(docs, labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1"), "doc_id")
    good, bad = (judged.where(F.col("quality") == q).agg(F.avg((F.col("content_share") >= line_quality.MIN_CONTENT_SHARE).cast("int"))).first()[0] for q in (1, 0))
    assert good > 0.97 and bad < 0.35, (good, bad)


def test_label_changes_within_a_document(spark):
    """Made-up prose and shouted symbols, trained on documents of one kind each."""
    prose = "The river rose after a week of rain and the lower road was closed {} times."
    noise = "BUY!! NOW!! $$$ {} ### CLICK!! HERE!! %%% WIN!!"
    rows = [(i, "\n".join((prose if i % 3 else noise).format(i * 10 + j) for j in range(1 + i % 7))) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = train(docs, docs.selectExpr("doc_id", "int(doc_id % 3 > 0) AS quality"), 1000)
    good, bad = ([line.format(i) for i in range(3)] for line in (prose, noise))
    mixed = {"\n".join(good + bad): [1, 1, 1, 0, 0, 0], "\n".join(bad + good): [0, 0, 0, 1, 1, 1],
             "\n".join(x for pair in zip(good, bad) for x in pair): [1, 0, 1, 0, 1, 0]}
    for text, labels in mixed.items():
        assert decode(model, Lines(pa.array([text]))).tolist() == labels


def test_good_documents_are_those_judged_good(spark, sf0001):
    docs, labels = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("documents", "labels"))
    odd = spark.createDataFrame([(None, "a b c d e f g h i j k"), (None, None), (1, "")], "doc_id long, text string")
    docs = docs.unionByName(odd, allowMissingColumns=True).withColumn("n_words", F.lit("clash"))
    good = good_documents(docs, labels)
    assert good.columns == docs.columns
    kept = judge_quality(docs, labels).where("kept")
    assert sorted(str(r.doc_id) for r in good.collect()) == sorted(str(r.doc_id) for r in kept.collect())
    assert good_documents(docs.where("false"), labels).count() == 0


def test_without_labels_only_the_counts_decide(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k"), (2, None), (3, "a")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.doc_id: r.kept for r in judge_quality(docs, none).collect()} == {1: True, 2: False, 3: False}
    assert judge_quality(docs.where("false"), none).count() == 0
