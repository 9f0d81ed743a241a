"""Progress events of running streams, kept for latency reports."""

from __future__ import annotations

import threading
import time
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener


class ProgressLog(StreamingQueryListener):
    """Appends the progress events of all queries to a table: event_id, ts and value, the event as JSON.

    Register it with ``spark.streams.addListener``. Events are written
    ``at_once`` many at a time, and the rest when a query ends.
    """

    def __init__(self, spark: SparkSession, path: str, at_once: int = 50):
        self.spark, self.path, self.at_once = spark, path, at_once
        self.events: list[tuple] = []
        self.lock = threading.Lock()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        with self.lock:
            self.events.append((time.time_ns() // 1000, datetime.now(timezone.utc), event.progress.json))
        if len(self.events) >= self.at_once:
            self.flush()

    def onQueryTerminated(self, event) -> None:
        self.flush()

    def flush(self) -> None:
        """Write the events that are held."""
        with self.lock:
            events, self.events = self.events, []
        if events:
            rows = self.spark.createDataFrame(events, "event_id bigint, ts timestamp, value string")
            rows.coalesce(1).write.mode("append").parquet(self.path)
