"""Table access by name under a base folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def post_log(spark: SparkSession, base: str) -> DataFrame:
    """The landed records of both post topics: record_id, topic, ts, value."""
    return read_table(spark, base, "post_log")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over at least as many tasks as there are cores.

    Decoding JSON is the costly step of every job. A large input arrives in
    many splits and is left alone; a table stored in a few large row groups
    would otherwise be parsed by a handful of tasks while the rest idle, so
    it is dealt round-robin to ``defaultParallelism`` partitions first.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
