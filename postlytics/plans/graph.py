"""The mention graph: influence ranking and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators.graph import connected_components, pagerank
from postlytics.plans.leaderboards import mention_pairs


def mention_rank(spark: SparkSession, base: str, damping: float = 0.85) -> DataFrame:
    """Accounts ranked by stationary PageRank over weighted mention edges."""
    edges = mention_pairs(spark, base).select(F.col("source").alias("src"), F.col("target").alias("dst"),
                                              F.col("n").cast("double").alias("w"))
    return pagerank(edges, damping).select(F.col("node").alias("account"), "score")


def mention_communities(spark: SparkSession, base: str) -> DataFrame:
    """Each account with the smallest account name of its mention component."""
    edges = mention_pairs(spark, base).select(F.col("source").alias("src"), F.col("target").alias("dst"))
    return connected_components(edges).select(F.col("node").alias("account"), F.col("label").alias("community"))


