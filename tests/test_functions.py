"""Column helpers: token rules, geometry, labels and lexicon scoring."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlytics.config import DEFAULT_REGION
from postlytics.functions.geo import in_region, place_centre_lat, place_centre_lon, region_decision
from postlytics.functions.sentiment import label_from_hundredths, label_from_polarity
from postlytics.functions.text import clean_text
from postlytics.operators.sentiment import lexicon_maps, score_with_joins, score_with_maps
from postlytics.operators.tokens import occurrences
from tests.tables import TEST_LEXICON, TEST_MODIFIERS

TOKEN_CASES = [
    ("#a  #b", ["#a", "#b"]),
    ("#A #a #a", ["#A", "#a", "#a"]),
    ("#a, #a!", ["#a,", "#a!"]),
    ("hi\n#a #b\n#c", ["#b\n#c"]),
    ("# @ ## @@", ["##", "@@"]),
    ("#café #日本", ["#caf"]),
    ("\U0001F600#x", ["#x"]),
    ("a #y", []),
    ("RT @bob: (@al) a@b.c", ["@bob:"]),
    ("", []),
    (None, []),
]


def test_token_rules(spark):
    rows = [(i, t) for i, (t, _) in enumerate(TOKEN_CASES)]
    df = spark.createDataFrame(rows, "record_id long, text string").withColumn("clean", clean_text(F.col("text")))
    got = {}
    for r in occurrences(df, keep=("record_id",)).orderBy("record_id", "pos").collect():
        got.setdefault(r.record_id, []).append(r.token)
    for i, (_, expected) in enumerate(TOKEN_CASES):
        assert got.get(i, []) == expected, TOKEN_CASES[i]


def test_token_positions_count_empty_pieces(spark):
    df = spark.createDataFrame([(1, " #a  @b ")], "record_id long, clean string")
    got = [(r.pos, r.kind, r.token) for r in occurrences(df, keep=("record_id",)).orderBy("pos").collect()]
    assert got == [(1, "hashtag", "#a"), (3, "mention", "@b")]


LABEL_CASES = [(1.00, "very positive"), (0.61, "very positive"), (0.60, "positive"), (0.11, "positive"),
               (0.10, "neutral"), (0.00, "neutral"), (-0.10, "neutral"), (-0.11, "negative"),
               (-0.60, "negative"), (-0.61, "very negative"), (-1.00, "very negative")]


def test_labels(spark):
    df = spark.createDataFrame(LABEL_CASES, "p double, expected string")
    out = df.select("expected", label_from_polarity(F.col("p")).alias("a"),
                    label_from_hundredths(F.round(F.col("p") * 100).cast("long")).alias("b")).collect()
    for r in out:
        assert r.a == r.expected and r.b == r.expected


POLARITY_CASES = [("good", 0.50), ("very good", 0.65), ("not good", -0.25), ("very Excellent", 1.00),
                  ("awful!", -1.00), ("slow but nice", 0.05), ("not dull", 0.10), ("very slow and dull", -0.30),
                  ("tuesday", 0.00), ("", 0.00)]


@pytest.fixture(scope="module")
def test_tables(spark):
    return (spark.createDataFrame(TEST_LEXICON, "word string, score int"),
            spark.createDataFrame(TEST_MODIFIERS, "word string, factor int"))


def test_polarity_cases_both_plans(spark, test_tables):
    lex, mods = test_tables
    posts = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(POLARITY_CASES)], "record_id long, clean string")
    maps = lexicon_maps(lex, mods)
    by_maps = {r.record_id: r.polarity for r in score_with_maps(posts, *maps).collect()}
    by_joins = {r.record_id: r.polarity for r in score_with_joins(posts, lex, mods).collect()}
    for i, (text, expected) in enumerate(POLARITY_CASES):
        assert by_maps[i] == expected, text
        assert by_joins[i] == expected, text


@settings(max_examples=12, deadline=None)
@given(st.lists(st.sampled_from(["very", "not", "good", "awful", "nice", "dull", "slow", "excellent", "x", "'s"]),
                max_size=12))
def test_polarity_bounded_and_plans_agree(spark, test_tables, words):
    lex, mods = test_tables
    posts = spark.createDataFrame([(1, " ".join(words))], "record_id long, clean string")
    a = score_with_maps(posts, *lexicon_maps(lex, mods)).first()
    b = score_with_joins(posts, lex, mods).first()
    assert -1.0 <= a.polarity <= 1.0
    assert (a.polarity, a.label) == (b.polarity, b.label)


def test_geometry(spark):
    ring4 = [[-0.25, 51.25], [-0.25, 51.75], [0.0, 51.75], [0.0, 51.25]]
    ring5 = ring4 + [[-0.25, 51.25]]
    far = [[1.0, 52.0], [1.0, 53.0], [2.0, 53.0], [2.0, 52.0]]
    rows = [
        (1, None, ring4), (2, None, ring5), (3, None, ring4[:3]), (4, None, None),
        (5, [-0.2287, 51.4110], None), (6, [0.5, 51.5], ring4), (7, None, far),
    ]
    df = spark.createDataFrame(rows, "id int, point array<double>, ring array<array<double>>")
    out = {r.id: r for r in df.select(
        "id", place_centre_lat(F.col("ring")).alias("lat"), place_centre_lon(F.col("ring")).alias("lon"),
        in_region(F.col("point"), F.col("ring"), DEFAULT_REGION).alias("kept"),
        region_decision(F.col("point"), F.col("ring"), DEFAULT_REGION).alias("decision")).collect()}
    assert (out[1].lat, out[1].lon) == (51.5, -0.125)
    assert (out[2].lat, out[2].lon) == (51.5, -0.125)
    assert out[3].lat is None and out[4].lat is None
    assert out[5].kept and out[5].decision == "point_in"
    assert not out[6].kept and out[6].decision == "point_out"
    assert out[3].kept and out[3].decision == "place_overlap"
    assert not out[4].kept and out[4].decision == "no_location"
    assert not out[7].kept and out[7].decision == "place_outside"


@settings(max_examples=10, deadline=None)
@given(st.text(max_size=40))
def test_cleaning_is_idempotent_and_ascii(spark, text):
    r = spark.createDataFrame([(text,)], "t string").select(
        clean_text(F.col("t")).alias("once"), clean_text(clean_text(F.col("t"))).alias("twice")).first()
    assert r.once == r.twice
    assert all(ord(c) < 128 for c in r.once)


def test_labels_are_monotonic(spark):
    hundredths = list(range(-100, 101))
    df = spark.createDataFrame([(h,) for h in hundredths], "h long")
    order = ["very negative", "negative", "neutral", "positive", "very positive"]
    labels = [r.label for r in df.orderBy("h").select(label_from_hundredths(F.col("h")).alias("label")).collect()]
    ranks = [order.index(x) for x in labels]
    assert ranks == sorted(ranks)
