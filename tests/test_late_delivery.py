"""Records that arrive late: landed all the same, and counted where a report leaves them out."""

from datetime import datetime, timedelta

import pytest

from postlytics.plans.leaderboards import too_late_records
from postlytics.streaming.raw_ingest import read_raw_table, start_raw_ingest
from tests.tables import IN_BOX, payload, utc, write_post_log


@pytest.mark.parametrize("files_per_batch", [1, 10])
def test_raw_ingest_keeps_every_record(spark, scratch, files_per_batch):
    newest = datetime(2026, 3, 8, 12)
    for number, days in enumerate([0, 1, 5, 0]):  # the last file repeats the first
        row = [(number % 3, "posts_all", newest - timedelta(days=days), f"value {number % 3}")]
        (spark.createDataFrame(row, "record_id long, topic string, ts timestamp, value string")
         .coalesce(1).write.mode("append").parquet(f"{scratch}/landing"))
    start_raw_ingest(spark, f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/checkpoint", available_now=True,
                     max_files_per_trigger=files_per_batch).awaitTermination()
    assert sorted(r.record_id for r in read_raw_table(spark, f"{scratch}/raw").collect()) == [0, 1, 2]


def test_too_late_records_counts_posts_without_hashtags_and_later_arrivals(spark, scratch):
    created = int(utc("2026-03-08 10:00:00").timestamp() * 1000)
    arrivals = [("#tag on time", "2026-03-08 10:30:00"), ("#tag late", "2026-03-08 12:00:00"),
                ("late without a tag", "2026-03-08 12:00:00"), ("#tag days late", "2026-03-12 12:00:00")]
    rows = [(i, "posts_all", utc(ts), payload(i, text, point=IN_BOX, created_ms=created)) for i, (text, ts) in enumerate(arrivals)]
    write_post_log(scratch, rows + rows[1:2])
    assert too_late_records(spark, scratch, as_of="2026-03-09 00:00:00").first().records == 3
