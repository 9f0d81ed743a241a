"""Messages of a broker, landed once each. Files with the columns of Spark's Kafka source stand in for the connector."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from pyspark.sql import functions as F

from postlytics.streaming.raw_ingest import start_broker_ingest
from postlytics.streaming.seen import add_to_ranges, first_deliveries
from postlytics.streaming.sources import MESSAGE_SCHEMA, broker_records, broker_stream

AT = datetime(2026, 3, 8, 12, 0, 0, 123456)


def test_ranges_hold_what_was_seen():
    pick = random.Random(2)
    ranges, seen = np.zeros((0, 2), np.int64), set()
    for _ in range(60):
        numbers = np.array([pick.randrange(300) for _ in range(pick.randrange(12))], np.int64)
        new, ranges = add_to_ranges(ranges, numbers)
        assert new.tolist() == [x not in seen and x not in numbers[:i] for i, x in enumerate(numbers.tolist())]
        seen |= set(numbers.tolist())
        assert [x for a, b in ranges.tolist() for x in range(a, b)] == sorted(seen)
        assert (ranges[1:, 0] > ranges[:-1, 1]).all()


def test_each_message_lands_once_across_restarts(spark, scratch):
    """Made-up messages: copies within a batch and days later, empty and null values, bytes that are no text."""
    first = [(b"1", b"{}", "posts_all", 0, i, AT) for i in range(3000)]
    deliveries = [first, first[10:20] * 2 + [(b"1", b"{}", "posts_geo", 0, 5, AT), (None, None, "posts_all", 1, 5, AT), (None, b"", "posts_all", 7, 5, AT)],
                  [(None, "é #Tag ".encode(), "posts_all", 0, 9000, AT - timedelta(days=90)), (None, b"x", "other", 0, 1, AT)] + first[:5],
                  [(None, b"\xff\x00{", "posts_all", 0, 3001, AT), (None, b"late", "posts_all", 0, 3000, AT - timedelta(days=9))]]
    for rows in deliveries:
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/broker")
        messages = broker_stream(spark, ["posts_all", "posts_geo"], fmt="parquet", schema=MESSAGE_SCHEMA,
                                 options={"path": f"{scratch}/broker", "maxFilesPerTrigger": 1})
        start_broker_ingest(messages, f"{scratch}/raw", f"{scratch}/checkpoint", available_now=True).awaitTermination()
    raw = spark.read.parquet(f"{scratch}/raw")
    got = {(r.topic, r.partition, r.offset): (r.ts, r.bytes) for r in raw.selectExpr("*", "cast(value as binary) bytes").collect()}
    expected = {(m[2], m[3], m[4]): (m[5], m[1]) for rows in deliveries for m in rows if m[2] != "other"}
    assert got == expected and raw.count() == len(expected) == raw.select("record_id").distinct().count()
    state = spark.read.format("statestore").load(f"{scratch}/checkpoint").selectExpr("sum(length(value.groupState.seen)) bytes").first().bytes
    assert state < 500  # over 3000 messages


def _first_deliveries(spark, scratch, **lanes):
    """Records of the next micro-batch by task."""
    shares = []
    records = first_deliveries(spark.readStream.schema("record_id long").parquet(f"{scratch}/landing"), **lanes)
    query = records.writeStream.foreachBatch(lambda rows, _: shares.extend(rows.groupBy(F.spark_partition_id()).count().collect()))
    query.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return [share["count"] for share in shares]


def test_tasks_share_a_large_batch_about_equally(spark, scratch):
    spark.range(400_000).selectExpr("id as record_id").write.parquet(f"{scratch}/landing")
    spark.conf.set("spark.sql.shuffle.partitions", 12)
    try:
        shares = _first_deliveries(spark, scratch)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 4)
    assert sum(shares) == 400_000 and len(shares) == 12 and max(shares) < 2 * 400_000 / 12


def test_a_stream_keeps_its_lanes(spark, scratch):
    for start, lanes in ((0, 8), (2000, 8), (0, 16)):
        spark.range(start, start + 3000).selectExpr("id as record_id").write.mode("append").parquet(f"{scratch}/landing")
        if lanes == 8:
            assert sum(_first_deliveries(spark, scratch, lanes=lanes)) == (3000 if start == 0 else 2000)
    with pytest.raises(Exception, match="began with 8 lanes"):
        _first_deliveries(spark, scratch, lanes=16)


def test_numbers_that_do_not_fit_fail(spark):
    wide = spark.createDataFrame([(None, b"", "posts_all", 1 << 15, 1, AT)], MESSAGE_SCHEMA)
    with pytest.raises(Exception, match="out of range"):
        broker_records(wide).collect()
