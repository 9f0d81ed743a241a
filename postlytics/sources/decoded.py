"""The landed log decoded once into columns, for reports to share.

Parsing JSON is the costly step of every report. ``write_decoded_log``
parses each landed record once and writes all parsed columns as Parquet,
partitioned by topic and UTC day and sorted by arrival time within each
file, so a report reads only the columns it needs, prunes days outside its
window and skips row groups by ts. Redelivered copies are left out. Reports use it when the session sets
``postlytics.source.decoded`` to ``true``; otherwise they parse the raw log.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.config import ts_literal
from postlytics.functions.time import utc_day
from postlytics.sources.payload import parse_records
from postlytics.sources.tables import post_log

DECODED_NAME = "post_log_decoded"
USE_DECODED = "postlytics.source.decoded"


def decoded_path(base: str) -> str:
    return os.path.join(base, DECODED_NAME)


def use_decoded(spark: SparkSession) -> bool:
    return (spark.conf.get(USE_DECODED, "false") or "false").lower() == "true"


def write_decoded_log(spark: SparkSession, base: str, out_base: str | None = None, since: date | None = None) -> str:
    """Parse ``<base>/post_log`` once into ``<out_base>/post_log_decoded``.

    With ``since``, only records from that UTC day on are parsed. Days found
    in the input are replaced, all others stay as they are.
    """
    out = decoded_path(out_base or base)
    log = post_log(spark, base)
    if since is not None:
        log = log.where(F.col("ts") >= ts_literal(since.isoformat()))
    records = parse_records(log.distinct()).withColumn("day", utc_day(F.col("ts")))
    # Rebalancing gives small days one file and splits a busy day over many tasks.
    (records.hint("rebalance", "topic", "day").sortWithinPartitions("topic", "day", "ts")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("topic", "day").parquet(out))
    return out


def read_decoded_log(spark: SparkSession, base: str) -> DataFrame:
    """The decoded log: the columns of ``parse_records`` plus ``day``."""
    return spark.read.parquet(decoded_path(base))
