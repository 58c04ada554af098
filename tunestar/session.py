"""Session helpers: recommended settings and the shared folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. Adaptive execution re-plans joins from
# measured sizes (turning small sides into broadcasts), coalesces small shuffle
# partitions and splits skewed ones, which the hot track and hot customer need.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tunestar", driver_memory: str = "8g") -> SparkSession:
    """Create or reuse a local session with the recommended settings."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", driver_memory)
               .config("spark.ui.enabled", "false"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    On a cluster this is ``spark.checkpoint.dir``, a folder every executor can
    reach. Only a local session may name none; it gets a fresh local folder, which
    is registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        configured = tempfile.mkdtemp(prefix="tunestar-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def state_dir(spark: SparkSession) -> str:
    """The shared folder for what outlives a session: stored tables, progress, stream positions.

    Spark gives each application a new work folder inside ``spark.checkpoint.dir``; this
    is that folder itself, so a later application finds what an earlier one has stored.
    """
    return work_dir(spark).rsplit("/", 1)[0]


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it was running,
    because later steps read files that every executor can reach.
    """
    spark = frame.sparkSession
    path = f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each write in this block as soon as it is done.

    They otherwise stay on the executors' disks until the driver collects its garbage.
    """
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)
