"""Majority vote over annotators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def consensus(labels: DataFrame) -> DataFrame:
    """One row per post_id with at least one label.

    Labels are trimmed and lower-cased, null labels ignored, and repeated
    (post_id, annotator) rows count once. ``label`` is the most frequent
    label, or null when two or more labels tie for most frequent.

    Each step aggregates partially before its shuffle, so repeated exports
    collapse map-side.
    """
    clean = (labels.where(F.col("label").isNotNull())
             .select("post_id", "annotator", F.lower(F.trim("label")).alias("label")))
    per_annotator = clean.groupBy("post_id", "annotator").agg(F.first("label").alias("label"))
    per_label = per_annotator.groupBy("post_id", "label").agg(F.count(F.lit(1)).alias("v"))
    per_post = per_label.groupBy("post_id").agg(
        F.sum("v").alias("annotators"),
        F.max("v").alias("votes"),
        F.max_by("label", "v").alias("_top"),
        F.collect_list(F.col("v")).alias("_vs"))
    top_count = F.size(F.filter("_vs", lambda x: x == F.col("votes")))
    return per_post.select(
        "post_id",
        F.when(top_count == 1, F.col("_top")).alias("label"),
        F.col("votes").cast("long").alias("votes"),
        F.col("annotators").cast("long").alias("annotators"),
        (F.col("votes") / F.col("annotators")).alias("agreement"))
