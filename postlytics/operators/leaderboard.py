"""Top-n rankings with a deterministic tie rule (count desc, token asc)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(counts: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows by count, ties by ascending token, with rank 1..k.

    Planned as TakeOrderedAndProject: each task keeps its own top ``n`` and
    only those reach the final merge, so no full sort and no skew.
    """
    order = list(order or [F.col("n").desc(), F.col("token").asc()])
    top = counts.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(counts: DataFrame, group: Sequence[str], n: int,
                    order: Sequence[Column] | None = None) -> DataFrame:
    """Top ``n`` rows within each group, with rank 1..k per group.

    The rank filter lets Spark insert a WindowGroupLimit before the shuffle,
    so each task forwards at most ``n`` rows per group.
    """
    order = list(order or [F.col("n").desc(), F.col("token").asc()])
    w = Window.partitionBy(*group).orderBy(*order)
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n))


def leaderboard_arrays(board: DataFrame, group: Sequence[str]) -> DataFrame:
    """Pack ranked rows into parallel Label and Count arrays in rank order.

    Each group holds at most the leaderboard size, so collecting is bounded.
    """
    packed = board.groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct("rank", "token", "n"))).alias("_rows"))
    return packed.select(
        *group,
        F.transform("_rows", lambda r: r["token"]).alias("Label"),
        F.transform("_rows", lambda r: r["n"]).alias("Count"),
    )
