"""Stored outputs kept in bounds: old panes become hourly totals, and what stems from deleted posts goes.

The stores are tables of days (see ``streaming.parts``), so a job that breaks
off changes nothing, and running it again gives the same result.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlytics.config import DEFAULT_AS_OF, DEFAULT_PANE_SECONDS, DEFAULT_WINDOW_SECONDS, shared_dir, to_utc, ts_literal
from postlytics.operators.tokens import pane_counts
from postlytics.plans.frames import parsed
from postlytics.streaming.parts import PartTable

HOUR = 3600


def pane_table(root: str) -> PartTable:
    """Counts per pane (``seconds`` long) and, once expired, per hour. Counts of later batches add up."""
    return PartTable(root, "start timestamp, seconds int, kind string, token string, n bigint", (), "date(start)")


def occurrence_table(root: str) -> PartTable:
    return PartTable(root, "record_id bigint, pos int, ts timestamp, screen_name string, kind string, token string", ("record_id", "pos"))


def as_panes(counts: DataFrame, pane_seconds: int = DEFAULT_PANE_SECONDS) -> DataFrame:
    """Rows of a pane table from pane counts (see ``pane_token_counts``)."""
    return counts.select(F.col("pane_start").alias("start"), F.lit(pane_seconds).alias("seconds"), "kind", "token", "n")


def expire_panes(spark: SparkSession, table: PartTable, as_of: datetime | str = DEFAULT_AS_OF,
                 window_seconds: int = DEFAULT_WINDOW_SECONDS) -> None:
    """Turn panes that no leaderboard from ``as_of`` on needs into totals per UTC hour, and delete them.

    A total covers only the expired panes of its hour; the rest joins it when
    it expires. Days without expired panes are left alone.
    """
    start = ts_literal(to_utc(as_of) - timedelta(seconds=window_seconds))
    expired = (F.col("seconds") < HOUR) & (F.col("start") < start)
    days = [str(row[0]) for row in table.read(spark).where(expired).select(F.to_date("start")).distinct().toLocalIterator()]

    def shorten(held: DataFrame) -> DataFrame:
        old = expired | (F.col("seconds") == HOUR)
        totals = held.where(old).groupBy(F.date_trunc("hour", "start").alias("start"), F.lit(HOUR).alias("seconds"), "kind", "token").agg(F.sum("n").alias("n"))
        return held.where(~old).unionByName(totals)

    if days:
        table.rewrite(spark, days, shorten)
    table.clear_replaced(spark)


def purge_deleted_posts(spark: SparkSession, base: str, occurrences: PartTable, panes: PartTable, feed: PartTable,
                        pane_seconds: int = DEFAULT_PANE_SECONDS) -> DataFrame:
    """Remove what stems from posts that a delete notice names, from three stored outputs.

    Occurrences and feed messages of such posts go; the panes and hourly totals
    of their days are counted anew from the occurrences that remain. It does not
    matter whether the notice came before or after the post. Returns one row per deleted
    post that was landed: post_id, records, occurrences and feed_messages (rows
    removed by this run).
    """
    gone = _saved(_deleted_records(spark, base), "deleted-records")
    found = occurrences.read(spark).join(gone, "record_id").select("post_id", F.to_date("ts").alias("day"), F.lit(1).alias("occurrence"), F.lit(0).alias("message"))
    found = found.unionByName(feed.read(spark).join(gone, "record_id").select(
        "post_id", F.to_date("ts").alias("day"), F.lit(0).alias("occurrence"), F.lit(1).alias("message")))
    removed = _saved(found.groupBy("post_id", "day").agg(F.sum("occurrence").alias("occurrences"), F.sum("message").alias("messages")), "removed-rows")
    days, feed_days = ([str(row["day"]) for row in removed.where(f"{column} > 0").select("day").distinct().toLocalIterator()]
                       for column in ("occurrences", "messages"))
    if days:
        # The panes come first: if the run breaks off, the next one still finds the occurrences that tell their days.
        left = occurrences.read(spark, days).join(gone, "record_id", "left_anti")
        panes.rewrite(spark, days, lambda held: _recounted(held, pane_counts(left, pane_seconds), pane_seconds))
        occurrences.rewrite(spark, days, lambda held: held.join(gone, "record_id", "left_anti"))
    if feed_days:
        feed.rewrite(spark, feed_days, lambda held: held.join(gone, "record_id", "left_anti"))
    sums = removed.groupBy("post_id").agg(F.sum("occurrences").alias("occurrences"), F.sum("messages").alias("feed_messages"))
    report = gone.groupBy("post_id").agg(F.count(F.lit(1)).alias("records")).join(sums, "post_id", "left")
    return report.select("post_id", "records", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("occurrences", "feed_messages")))


def _deleted_records(spark: SparkSession, base: str) -> DataFrame:
    """post_id and record_id of all post records, in either topic, of deleted posts; the log is parsed once."""
    notice = F.struct(F.col("deleted_id").alias("post_id"), F.lit(None).cast("long").alias("record_id"))
    post = F.struct(F.when(F.col("is_post"), F.col("post_id")).alias("post_id"), "record_id")
    marks = parsed(spark, base).select(F.explode(F.array(notice, post)).alias("m")).select("m.*").where("post_id is not null").distinct()
    named = F.max(F.col("record_id").isNull()).over(Window.partitionBy("post_id"))
    return marks.withColumn("named", named).where("named and record_id is not null").drop("named")


def _recounted(held: DataFrame, counts: DataFrame, pane_seconds: int) -> DataFrame:
    """Rows of a pane table with the given counts. An hourly total has what its hour's remaining panes don't have."""
    key = ["start", "kind", "token"]
    panes = held.where(F.col("seconds") == pane_seconds).drop("n").join(counts.withColumnRenamed("pane_start", "start"), key).select(held.columns)
    hour = [F.date_trunc("hour", "start").alias("start"), "kind", "token"]
    in_panes = panes.groupBy(*hour).agg(F.sum("n").alias("in_panes"))
    in_all = counts.withColumnRenamed("pane_start", "start").groupBy(*hour).agg(F.sum("n").alias("in_all"))
    totals = held.where(F.col("seconds") == HOUR).drop("n").join(in_all, key).join(in_panes, key, "left")
    totals = totals.withColumn("n", F.col("in_all") - F.coalesce("in_panes", F.lit(0))).where("n > 0")
    return panes.unionByName(totals.select(held.columns))


def _saved(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once, so that later changes of the stores don't change them."""
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
