"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.config import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once as Parquet and read back.

    Several readers then share one computation, and a lost executor costs
    only the tasks it ran, as the files outlive it.
    """
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(rows: DataFrame, within: list[str], part: str, order: list[str], value: str, name: str) -> DataFrame:
    """Adds the sum of ``value`` over all earlier rows of the same group.

    Rows are ordered by ``part``, then ``order``. Only the totals of the parts
    meet in one place; the rows of a group are summed part by part, however
    large it is. The key columns must not be null.
    """
    parts = rows.groupBy(*within, part).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*within).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(*within, part, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inner = Window.partitionBy(*within, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_inner", F.coalesce(F.sum(value).over(inner), F.lit(0))).join(before, [*within, part])
            .withColumn(name, F.col("_before") + F.col("_inner")).drop("_before", "_inner"))
