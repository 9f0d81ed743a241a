"""Trailing-window counts over pre-aggregated panes.

A 24-hour window sliding by 2 seconds is never expanded row by row: counts
are first reduced to panes, and a pane contributes to a contiguous range of
instants. Series over many instants come from +n / -n events at the ends of
that range and a running sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_trailing_window(ts: Column, as_of: Column, window_seconds: int) -> Column:
    """as_of - window <= ts < as_of."""
    start = as_of - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(window_seconds))
    return (ts >= start) & (ts < as_of)


def add_seconds(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds * 1_000_000).cast("long"))


def instants_of_panes(panes: DataFrame, pane_seconds: int, window_seconds: int,
                      first: Column, last: Column) -> DataFrame:
    """Spread pane counts to every grid instant whose trailing window holds
    the pane; grid step = pane length. Suits coarse grids (hours), where a
    pane reaches window / pane instants.

    Input: pane_start, kind, token, n. Output: as_of, kind, token, n summed.
    """
    steps = window_seconds // pane_seconds
    offsets = F.sequence(F.lit(1), F.lit(steps))
    spread = panes.select(
        F.explode(offsets).alias("_k"), "pane_start", "kind", "token", "n")
    spread = spread.select(
        F.timestamp_micros(F.unix_micros("pane_start") + F.col("_k").cast("long") * (pane_seconds * 1_000_000)).alias("as_of"),
        "kind", "token", "n")
    return (spread.where((F.col("as_of") >= first) & (F.col("as_of") <= last))
            .groupBy("as_of", "kind", "token").agg(F.sum("n").alias("n")))


def count_changes(panes: DataFrame, pane_seconds: int, window_seconds: int,
                  bucket_seconds: int = 86400) -> DataFrame:
    """Every grid instant at which a token's trailing count changes.

    A pane starting at p is inside the window of the instants
    p + step .. p + window, so it adds +n at p + step and -n at
    p + window + step. Summing events per instant and dropping zero sums
    leaves the change points; a running sum turns them into counts.

    The running sum is split in two phases so a hot token is not one task:
    events are summed per (token, day bucket), prefix offsets of the buckets
    are computed on that small table, and each bucket then runs its own
    running sum plus its offset.
    """
    step = pane_seconds
    up = panes.select("kind", "token", add_seconds(F.col("pane_start"), step).alias("as_of"), F.col("n").alias("d"))
    down = panes.select("kind", "token", add_seconds(F.col("pane_start"), window_seconds + step).alias("as_of"),
                        (-F.col("n")).alias("d"))
    events = (up.unionByName(down).groupBy("kind", "token", "as_of").agg(F.sum("d").alias("d"))
              .where(F.col("d") != 0))
    bucket_us = bucket_seconds * 1_000_000
    micros = F.unix_micros("as_of")
    events = events.withColumn("_bucket", micros - F.pmod(micros, F.lit(bucket_us).cast("long")))
    totals = events.groupBy("kind", "token", "_bucket").agg(F.sum("d").alias("_bucket_total"))
    before = Window.partitionBy("kind", "token").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("kind", "token", "_bucket",
                            F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset"))
    running = Window.partitionBy("kind", "token", "_bucket").orderBy("as_of").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = events.withColumn("_run", F.sum("d").over(running))
    return (within.join(offsets, ["kind", "token", "_bucket"])
            .select("kind", "token", "as_of", (F.col("_run") + F.col("_offset")).cast("long").alias("n")))
