"""Defaults shared by the jobs, and small session helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Region:
    """Axis-aligned area of interest in degrees; edges belong to the area."""

    west: float
    south: float
    east: float
    north: float


# Area of interest of the service: central part of the metropolitan area,
# as [west, south, east, north] in degrees of longitude and latitude.
DEFAULT_REGION = Region(west=-0.2287, south=51.4110, east=-0.0294, north=51.5755)

# Languages kept by the subscription.
DEFAULT_LANGUAGES = ("en",)

# Leaderboard defaults: a 24-hour window refreshed every 2 seconds, ten entries.
DEFAULT_WINDOW_SECONDS = 24 * 3600
DEFAULT_PANE_SECONDS = 2
DEFAULT_TOP_N = 10

# End of the landed week; the default instant of the windowed reports.
DEFAULT_AS_OF = datetime(2026, 3, 9, 0, 0, 0, tzinfo=timezone.utc)
DEFAULT_WEEK_START = datetime(2026, 3, 2, 0, 0, 0, tzinfo=timezone.utc)

TOPIC_ALL = "posts_all"
TOPIC_GEO = "posts_geo"


def ts_literal(value: datetime | str) -> Column:
    """A timestamp literal that does not depend on the session time zone."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    text = value.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.lit(text).cast("timestamp")


def to_utc(value: datetime | str) -> datetime:
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def build_session(master: str = "local[*]", app: str = "postlytics",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, no web UI)."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir is not None:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any file system Spark can reach."""
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job state.

    It is ``spark.checkpoint.dir``, or the checkpoint directory already set
    on the context. Only a local session without either gets a private
    temporary folder; on a cluster the setting is required, because a
    machine-local folder would not survive losing the machine.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root.rstrip("/") + "/rdd")
        return root
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0].removesuffix("/rdd")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    root = tempfile.mkdtemp(prefix="postlytics-")
    sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the shared root."""
    return shared_root(spark).rstrip("/") + f"/{name}-{uuid.uuid4().hex[:12]}"
