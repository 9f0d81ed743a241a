"""Folders written once per micro-batch, and readers of their newest
complete version.

Every write goes to ``<root>/batch_id=<N>`` with overwrite, so replaying a
batch after a failure rewrites the same folder and never duplicates rows.
A folder counts as complete once Spark's job commit has written its
``_SUCCESS`` marker; readers take the newest complete one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postlytics.config import hadoop_path, path_exists


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(batch_path(root, batch_id))


def numbered_folders(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers N of the folders ``<root>/<prefix>=N`` that hold a
    ``_SUCCESS`` marker, ascending."""
    if not path_exists(spark, root):
        return []
    p, fs = hadoop_path(spark, root)
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def complete_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids under ``root`` whose folder has a ``_SUCCESS`` marker."""
    return numbered_folders(spark, root, "batch_id")


def latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest complete batch folder under ``root`` (empty if none)."""
    ids = complete_batches(spark, root)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(root, ids[-1]))


def slot_path(root: str, slot: int) -> str:
    return f"{root.rstrip('/')}/slot={slot}"


def write_slot(df: DataFrame, root: str, slot: int) -> None:
    """Write one of a fixed number of folders, over what it held before."""
    df.write.mode("overwrite").parquet(slot_path(root, slot))


def complete_slots(spark: SparkSession, root: str) -> list[int]:
    """Slots with a ``_SUCCESS`` marker, the one written last at the end."""
    if not path_exists(spark, root):
        return []
    p, fs = hadoop_path(spark, root)
    markers = fs.globStatus(hadoop_path(spark, f"{root.rstrip('/')}/slot=*/_SUCCESS")[0])
    return [slot for _, slot in sorted((m.getModificationTime(), int(m.getPath().getParent().getName().split("=")[1])) for m in markers)]
