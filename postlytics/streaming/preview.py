"""Operator previews: the first rows of each micro-batch of a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.config import path_exists
from postlytics.streaming.store import write_batch

PREVIEW_SCHEMA = "stream string, batch_id bigint, row_no int, row string"


class PreviewSink:
    """Prints the first ``rows`` rows of each batch of a named stream and
    keeps them, as JSON text, under ``<root>/<stream>/batch_id=N``.

    The limit is the point of a preview; the streams themselves are never
    cut.
    """

    def __init__(self, root: str, rows: int = 10):
        self.root = root.rstrip("/")
        self.rows = rows

    def show(self, name: str, df: DataFrame, batch_id: int, order: list[str] | None = None) -> None:
        if order:
            df = df.orderBy(*order)
        head = df.limit(self.rows)
        print(f"-- {name}, batch {batch_id}")
        head.show(self.rows, truncate=60)
        kept = head.select(F.to_json(F.struct(*df.columns)).alias("row")).coalesce(1)
        kept = kept.select(F.lit(name).alias("stream"), F.lit(batch_id).cast("long").alias("batch_id"),
                           F.monotonically_increasing_id().cast("int").alias("row_no"), "row")
        write_batch(kept, f"{self.root}/{name}", batch_id)

    def sink(self, name: str):
        """A ``foreachBatch`` function previewing a whole stream.

        The batch is read in full first: a stateful stream commits its state
        only when every partition of the batch has been processed.
        """
        def preview(df: DataFrame, batch_id: int) -> None:
            df = df.persist()
            try:
                df.count()
                self.show(name, df, batch_id)
            finally:
                df.unpersist()
        return preview


def read_previews(spark: SparkSession, root: str) -> DataFrame:
    """All kept preview rows: stream, batch_id, row_no, row."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], PREVIEW_SCHEMA)
    return (spark.read.option("recursiveFileLookup", "true").schema(PREVIEW_SCHEMA)
            .parquet(root).select("stream", "batch_id", "row_no", "row"))
