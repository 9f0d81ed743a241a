"""Folding of made-up event logs, and escaping of control strings."""

import itertools

from pyspark.sql import functions as F

from postlytics.llm.chat_format import CONTROL, escape, fold_events, parse, render, summarise, unescape

EVENTS = "conv_id long, message long, role string, seq long, kind string, text string"


def test_folds_deltas_edits_and_regenerations(spark):
    log = [(1, 0, "user", 0, "delta", "Hi"), (1, 0, "user", 1, "delta", " you"), (1, 0, "user", 1, "delta", " you"),
           (1, 1, "assistant", 0, "delta", "bad"), (1, 1, "assistant", 5, "regenerate", "x"), (1, 1, "assistant", 9, "delta", "b"),
           (1, 1, "assistant", 8, "delta", "a"), (1, 2, "user", 0, "delta", "old"), (1, 2, "user", 1, "edit", "new"), (1, 2, "user", 2, "delta", "!"),
           (2, 0, None, 0, "delta", None), (2, 1, "user", 0, "regenerate", None)]
    got = {(r.conv_id, r.message): (r.role, r.text) for r in fold_events(spark.createDataFrame(log[::-1], EVENTS)).collect()}
    assert got == {(1, 0): ("user", "Hi you"), (1, 1): ("assistant", "ab"), (1, 2): ("user", "new!"), (2, 0): (None, ""), (2, 1): ("user", "")}


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    parts = ["\\", "\\.", "\\/", ".", "<", "[INST]", "</s>", "<|im_end|>", "\\-", "\n", "é"]
    texts = ["".join(p) for n in (1, 2, 3) for p in itertools.product(parts, repeat=n)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, escaped in rows.select("text", escape(F.col("text"))).collect():
        assert unescape(escaped) == text and not any(c in escaped for c in CONTROL)
    messages = rows.select(F.lit(1).alias("conv_id"), F.lit(1).alias("message"), F.col("text").alias("role"), "text")
    assert {parse(r.piece) for r in render(messages).collect()} == {(t, t) for t in texts}


def test_no_events(spark):
    assert summarise(render(fold_events(spark.createDataFrame([], EVENTS)))).count() == 0
