"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from runway.session import scratch_path

DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def without_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries run in this context delete their shuffle files when they end; otherwise those of all steps stay on disk."""
    before = spark.conf.get(DELETE_SHUFFLES)
    spark.conf.set(DELETE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(DELETE_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The table, written to the shared folder and read back.

    Later steps start from the written files, so a lost executor costs no earlier
    step, and the shuffles behind them are no longer needed.
    """
    path = scratch_path(df.sparkSession, name)
    with without_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
