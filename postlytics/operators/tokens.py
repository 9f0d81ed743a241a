"""Hashtag and mention occurrences, counts and panes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.functions.text import pieces, token_kind


def occurrences(posts: DataFrame, clean: str = "clean", keep: tuple[str, ...] = ("record_id", "ts")) -> DataFrame:
    """One row per hashtag or mention piece of each post.

    Columns: ``keep`` columns, pos (0-based index of the piece among the
    pieces of the clean text, empty pieces included), kind and token. The
    explode is pipelined with the filter inside one codegen stage, so
    non-token pieces are never materialised.
    """
    exploded = posts.select(*keep, F.posexplode(pieces(F.col(clean))).alias("pos", "token"))
    return (exploded.withColumn("kind", token_kind(F.col("token")))
            .where(F.col("kind").isNotNull())
            .select(*keep, F.col("pos").cast("int").alias("pos"), "kind", "token"))


def distinct_occurrences(occ: DataFrame) -> DataFrame:
    """Drop occurrences repeated by redelivered copies of a record.

    Deduplicating the narrow occurrence rows, keyed by (record_id, pos), moves
    far less data through the shuffle than deduplicating whole posts.
    """
    return occ.dropDuplicates(["record_id", "pos"])


def token_counts(occ: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per (by..., kind, token); a partial aggregate runs before
    the shuffle, so a hot token costs one row per map task."""
    return occ.groupBy(*by, "kind", "token").agg(F.count(F.lit(1)).alias("n"))


def pane_start(ts: Column, pane_seconds: int) -> Column:
    """Start of the pane of ``pane_seconds`` aligned to the Unix epoch."""
    micros = F.unix_micros(ts)
    length = F.lit(pane_seconds * 1_000_000).cast("long")
    return F.timestamp_micros(micros - F.pmod(micros, length))


def pane_counts(occ: DataFrame, pane_seconds: int) -> DataFrame:
    """Occurrence counts per pane, kind and token."""
    return token_counts(occ.withColumn("pane_start", pane_start(F.col("ts"), pane_seconds)), by=("pane_start",))
