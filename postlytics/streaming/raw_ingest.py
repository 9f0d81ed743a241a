"""Landing every raw record of both topics unchanged, exactly once.

Records come from landed files or straight from a message broker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postlytics.config import TOPIC_ALL, TOPIC_GEO
from postlytics.streaming.seen import first_deliveries
from postlytics.streaming.sources import DEFAULT_DEDUPE_HORIZON, broker_records, record_stream, unique_records


def start_raw_ingest(spark: SparkSession, source: str | DataFrame, raw_table: str, checkpoint: str,
                     trigger: str | None = "2 seconds", available_now: bool = False,
                     max_files_per_trigger: int | None = None,
                     horizon: str | None = DEFAULT_DEDUPE_HORIZON) -> StreamingQuery:
    """Append each distinct record (record_id, topic, ts, value byte for
    byte) to a Parquet table. The file sink's commit log and the query
    checkpoint make the output exactly once across stops and restarts."""
    records = unique_records(record_stream(spark, source, None, max_files_per_trigger), horizon)
    writer = (records.writeStream.format("parquet").option("path", raw_table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def start_broker_ingest(messages: DataFrame, raw_table: str, checkpoint: str, topics: Sequence[str] = (TOPIC_ALL, TOPIC_GEO),
                        trigger: str = "2 seconds", available_now: bool = False) -> StreamingQuery:
    """Land the messages of a broker (see ``broker_stream``) as records, each topic, partition and offset once.

    The table has the columns that all other jobs read, record_id, topic, ts
    and value, and each record's partition and offset. A message without a
    value keeps a null. After a stop, the stream goes on where it was.
    """
    records = first_deliveries(broker_records(messages, topics))
    writer = records.writeStream.format("parquet").option("path", raw_table).option("checkpointLocation", checkpoint).outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def read_raw_table(spark: SparkSession, raw_table: str) -> DataFrame:
    """The raw table as committed by the sink (uncommitted files ignored)."""
    return spark.read.parquet(raw_table).select("record_id", "topic", "ts", "value")
