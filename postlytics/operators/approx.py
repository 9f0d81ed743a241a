"""Bounded-memory heavy hitters: mergeable per-task top-k summaries.

Each task counts its own tokens with pandas (vectorised) and keeps only its
``k`` most frequent tokens plus a threshold: the largest count among the
tokens it dropped. A token missing from a task's summary occurred there at
most that threshold many times. Summing, per candidate token, its kept
counts and the thresholds of the tasks that dropped it gives an estimate
``n`` with ``c <= n <= c + N / (k + 1)``, where ``N`` is the number of
occurrences: a task's threshold is at most its occurrences divided by
``k + 1``. With ``k = 1000`` the error is below 0.001 N. Only summaries, at
most ``k + 1`` rows per task, are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "task long, token string, cnt long, thr long"


def _summaries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        for batch in batches:
            c = batch["token"].value_counts()
            counts = c if counts is None else counts.add(c, fill_value=0)
        ctx = TaskContext.get()
        task = ctx.partitionId() if ctx else 0
        if counts is None or counts.empty:
            return
        ordered = counts.sort_values(ascending=False, kind="stable")
        kept, dropped = ordered.iloc[:k], ordered.iloc[k:]
        thr = int(dropped.max()) if len(dropped) else 0
        yield pd.DataFrame({"task": task, "token": kept.index.astype(str), "cnt": kept.values.astype("int64"),
                            "thr": thr})
        # A row with a null token carries the threshold of a task whose
        # summary kept every token it saw, so every task reports one.
        yield pd.DataFrame({"task": [task], "token": [None], "cnt": [0], "thr": [thr]})
    return summarise


def heavy_hitters(tokens: DataFrame, k: int = 1000) -> DataFrame:
    """Candidate tokens with over-estimates ``n`` (see module docstring).

    Input: a ``token`` column, one row per occurrence. Output: token, n.
    """
    summ = tokens.select("token").mapInPandas(_summaries(k), SUMMARY_SCHEMA)
    summ = summ.checkpoint()
    thresholds = summ.where(F.col("token").isNull()).select("task", "thr")
    total_thr = thresholds.agg(F.coalesce(F.sum("thr"), F.lit(0))).first()[0]
    kept = summ.where(F.col("token").isNotNull())
    per_token = kept.groupBy("token").agg(F.sum("cnt").alias("_present"), F.sum("thr").alias("_present_thr"))
    return per_token.select(
        "token", (F.col("_present") + F.lit(total_thr) - F.col("_present_thr")).cast("long").alias("n"))
