"""Scoring posts with a word lexicon and modifier table.

Two plans give the same numbers:

* ``score_with_maps`` turns both tables into map literals and scores each
  post with array expressions inside the scan stage -- no shuffle at all.
  It is chosen when the lexicon and modifiers are small enough to ship
  inside the plan; their size is counted before they are collected.
* ``score_with_joins`` explodes words and joins the tables, then regroups
  by record. It handles lexicons of any size at the cost of two shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.functions.sentiment import (
    HIT_LIMIT, NO_MODIFIER, hundredths_of_hits, hundredths_to_polarity, label_from_hundredths,
    rounded_mean_hundredths, sentiment_hits,
)
from postlytics.functions.text import words

# Largest table, in entries, that is shipped inside the plan as a map.
MAX_MAP_ENTRIES = 100_000


def _as_map(table: DataFrame, key: str, value: str, limit: int) -> Column | None:
    n = table.count()
    if n > limit:
        return None
    rows = table.select(key, value, bucket_of(F.col(key), buckets_for(n)).alias("_b")).collect()
    return hashed_lookup_table(rows, buckets_for(n))


def buckets_for(entries: int) -> int:
    """Number of hash buckets: a power of two at least the entry count."""
    b = 1
    while b < max(entries, 1):
        b *= 2
    return b


def bucket_of(word: Column, buckets: int) -> Column:
    return F.pmod(F.hash(word), F.lit(buckets))


def hashed_lookup_table(rows, buckets: int) -> Column:
    """A constant hash table: an array of small maps indexed by the word's
    hash bucket. Spark looks keys up in a map by scanning them, so one map
    of the whole lexicon would cost a scan per word; with a bucket index
    each lookup compares against about one key."""
    per_bucket: list[list[tuple[str, int]]] = [[] for _ in range(buckets)]
    for word, val, bucket in rows:
        per_bucket[bucket].append((word, int(val)))
    maps = [F.map_from_arrays(F.lit([w for w, _ in entries]).cast("array<string>"),
                              F.lit([v for _, v in entries]).cast("array<int>"))
            for entries in per_bucket]
    return F.array(*maps)


def lexicon_maps(lexicon: DataFrame, modifiers: DataFrame,
                 limit: int = MAX_MAP_ENTRIES) -> tuple[Column, Column] | None:
    """Map literals word -> score and word -> factor, or None when either
    table is too large to ship inside the plan."""
    lex = _as_map(lexicon, "word", "score", limit)
    if lex is None:
        return None
    mods = _as_map(modifiers, "word", "factor", limit)
    if mods is None:
        return None
    return lex, mods


def score_with_maps(posts: DataFrame, lex: Column, mods: Column, clean: str = "clean") -> DataFrame:
    # The hit array is its own column so the optimizer computes it once
    # rather than once per use in the rounding formula.
    return (posts.withColumn("_hits", sentiment_hits(F.col(clean), lex, mods))
            .withColumn("_h", hundredths_of_hits(F.col("_hits"))).drop("_hits")
            .withColumn("polarity", hundredths_to_polarity(F.col("_h")))
            .withColumn("label", label_from_hundredths(F.col("_h")))
            .drop("_h"))


def score_with_joins(posts: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                     key: str = "record_id", clean: str = "clean") -> DataFrame:
    """Scores by exploding words; ``key`` must identify a post row."""
    w = posts.select(key, F.posexplode(words(F.col(clean))).alias("pos", "word"))
    prev = posts.select(key, F.posexplode(words(F.col(clean))).alias("pos", "prev")) \
        .withColumn("pos", F.col("pos") + 1)
    hits = (w.join(lexicon.select("word", "score"), "word")
            .join(prev, [key, "pos"], "left")
            .join(modifiers.select(F.col("word").alias("prev"), "factor"), "prev", "left"))
    raw = F.col("score").cast("long") * F.coalesce(F.col("factor"), F.lit(NO_MODIFIER)).cast("long")
    hit = F.least(F.greatest(raw, F.lit(-HIT_LIMIT)), F.lit(HIT_LIMIT))
    sums = hits.groupBy(key).agg(F.sum(hit).alias("_s"), F.count(F.lit(1)).alias("_n"))
    h = rounded_mean_hundredths(F.coalesce(F.col("_s"), F.lit(0)), F.coalesce(F.col("_n"), F.lit(0)), 100)
    return (posts.join(sums, key, "left")
            .withColumn("_h", h)
            .withColumn("polarity", hundredths_to_polarity(F.col("_h")))
            .withColumn("label", label_from_hundredths(F.col("_h")))
            .drop("_h", "_s", "_n"))


def score(posts: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
          clean: str = "clean", key: str = "record_id") -> DataFrame:
    """Add polarity (double, two decimals) and label to each post row."""
    maps = lexicon_maps(lexicon, modifiers)
    if maps is not None:
        return score_with_maps(posts, maps[0], maps[1], clean)
    return score_with_joins(posts, lexicon, modifiers, key, clean)


def mean_label(polarity_hundredths_sum: Column, count: Column) -> Column:
    """Label of a group's mean polarity, rounded to hundredths exactly."""
    return label_from_hundredths(rounded_mean_hundredths(polarity_hundredths_sum, count, 1))
