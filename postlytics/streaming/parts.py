"""A table that a stream appends to and that jobs may rewrite in parts.

Its rows lie in parts, such as the days of their ts. A stream writes each
micro-batch to a folder of its own under ``batches``. A rewrite replaces whole
parts: it writes their new rows under ``rewrites``, then, under ``covers``, which
parts these are and up to which batch it has read them. From then on, readers
take these parts from there and add only later batches. No file that another
job may be writing or reading is changed, so a stream goes on during a rewrite,
and a rewrite that breaks off has no effect and can be repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.config import path_exists
from postlytics.streaming.store import complete_batches, numbered_folders, write_batch

_COVERS = "in_part string, upto bigint"


@dataclass(frozen=True)
class PartTable:
    """``part`` is an SQL expression for the part of a row. ``key`` are the columns that identify it, none where all rows count."""

    root: str
    schema: str
    key: tuple[str, ...]
    part: str = "date(ts)"

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of one batch; writing the same batch again replaces it."""
        write_batch(self._placed(rows), f"{self.root}/batches", batch_id, ["in_part"])

    def read(self, spark: SparkSession, parts: Sequence[str] | None = None) -> DataFrame:
        """All rows, or those of some parts."""
        return self._read(spark, self._newest_batch(spark), parts).drop("in_part")

    def parts(self, spark: SparkSession) -> list[str]:
        """The parts that have rows."""
        rows = self._read(spark, self._newest_batch(spark)).select("in_part").distinct()
        return sorted(row["in_part"] for row in rows.toLocalIterator())

    def rewrite(self, spark: SparkSession, parts: Sequence[str], change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the rows of some parts by what ``change`` makes of them; it must leave them in these parts.

        Only one rewrite may run at a time.
        """
        number = max(self._rewrites(spark), default=-1) + 1
        newest = self._newest_batch(spark)
        rows = self._placed(change(self._read(spark, newest, parts).drop("in_part")))
        inside = F.when(F.col("in_part").isin(list(parts)), True).otherwise(F.raise_error(F.lit("a row outside the rewritten parts")))
        rows.where(inside).write.mode("overwrite").partitionBy("in_part").parquet(f"{self.root}/rewrites/rewrite={number}")
        covers = spark.createDataFrame([(part, newest) for part in parts], _COVERS)
        covers.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/covers/rewrite={number}")

    def clear_replaced(self, spark: SparkSession) -> int:
        """Overwrite what newer rewrites have replaced with empty files, and return in how many folders.

        No reader may still be using the state before the newest rewrite.
        """
        current = self._current(spark)
        batches = complete_batches(spark, f"{self.root}/batches")
        old = [f"{self.root}/batches/batch_id={batch}/in_part={part}" for part, (_, upto) in current.items() for batch in batches if batch <= upto]
        old += [f"{self.root}/rewrites/rewrite={number}/in_part={part}" for part, (newest, _) in current.items()
                for number in self._rewrites(spark) if number < newest]
        # An emptied folder has a marker of its own.
        full = [path for path in old if path_exists(spark, path) and not path_exists(spark, f"{path}/_SUCCESS")]
        for path in full:
            spark.createDataFrame([], self.schema).coalesce(1).write.mode("overwrite").parquet(path)
        return len(full)

    def _placed(self, rows: DataFrame) -> DataFrame:
        columns = rows.sparkSession.createDataFrame([], self.schema).columns
        return rows.select(*columns, F.expr(self.part).cast("string").alias("in_part"))

    def _newest_batch(self, spark: SparkSession) -> int:
        return max(complete_batches(spark, f"{self.root}/batches"), default=-1)

    def _rewrites(self, spark: SparkSession) -> list[int]:
        return numbered_folders(spark, f"{self.root}/covers", "rewrite")

    def _current(self, spark: SparkSession) -> dict[str, tuple[int, int]]:
        """For each rewritten part, its newest rewrite and the last batch that this has read."""
        found: dict[str, tuple[int, int]] = {}
        for number in self._rewrites(spark):
            covers = spark.read.schema(_COVERS).parquet(f"{self.root}/covers/rewrite={number}")
            found |= {row["in_part"]: (number, row["upto"]) for row in covers.toLocalIterator()}
        return found

    def _read(self, spark: SparkSession, newest: int, parts: Sequence[str] | None = None) -> DataFrame:
        wanted = F.lit(True) if parts is None else F.col("in_part").isin(list(parts))
        batches = self._load(spark, "batches", "batch_id").where(wanted & (F.col("batch_id") <= newest))
        # One row for each rewritten part. Sent to all tasks, as a join by part would bring the rows of a whole part to one task.
        current = F.broadcast(spark.createDataFrame([(part, *at) for part, at in self._current(spark).items()], "in_part string, rewrite bigint, upto bigint"))
        rewritten = self._load(spark, "rewrites", "rewrite").where(wanted).join(current, ["in_part", "rewrite"], "left_semi").drop("rewrite")
        batches = batches.join(current, "in_part", "left")
        # The stream may come late to a row that a rewrite already took from the stream's source.
        later = batches.where("batch_id > upto")
        if self.key:
            later = later.join(rewritten.select(*self.key), list(self.key), "left_anti")
        added = batches.where("upto is null").unionByName(later)
        return added.select(rewritten.columns).unionByName(rewritten)

    def _load(self, spark: SparkSession, folder: str, number: str) -> DataFrame:
        schema, path = f"{self.schema}, {number} bigint, in_part string", f"{self.root}/{folder}"
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
