"""Session helpers: UTC clock, adaptive execution and a shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "runway", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Create or reuse a session configured the way the jobs expect.

    Times are interpreted in UTC and adaptive query execution is on, so
    shuffle partitions are coalesced and skewed joins split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All calendar logic (dates, hours, weekday names) is defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the folder the cluster configured (``spark.checkpoint.dir`` or an
    earlier ``setCheckpointDir``). Only a local session without one gets a
    fresh temporary folder; on a cluster, executors could not share it, so a
    missing setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="runway-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def evenly_dealt(df: DataFrame, keys: list[str]) -> DataFrame:
    """The rows dealt out by ``keys`` into a multiple of the session's cores.

    Files of equal size give equal tasks to all who read them, so no core waits
    for the last task in each of many passes.
    """
    return df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism, *keys)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows, written below the checkpoint root and read back.

    What follows is planned with their own size and columns, reads only what it needs,
    and a lost executor doesn't bring back the work that made them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
