"""A keyed table in parts, of which each micro-batch rewrites only those it touches.

A micro-batch writes the new content of its parts below ``data/v=<batch id>`` and
then their names to ``parts/v=<batch id>``. The newest version of every part makes
up the table. Nothing that is read is ever overwritten: a micro-batch replayed
after a failure reads the versions before its own and writes its own again, and
one that failed before it named its parts left no trace in the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class PartedTable:
    """``part`` gives the name of a row's part; equal keys must have equal parts."""

    def __init__(self, spark: SparkSession, path: str, part: Column):
        self.spark = spark
        self.path = path.rstrip("/")
        self.part = F.coalesce(F.nullif(part.cast("string"), F.lit("")), F.lit("none"))
        spark.createDataFrame([], "part string").write.mode("ignore").parquet(f"{self.path}/parts/v=-1")

    def touched(self, rows: DataFrame) -> list[str]:
        """The names of the parts that hold the given rows."""
        return sorted(r[0] for r in rows.select(self.part).distinct().collect())

    def newest(self, before: int | None = None) -> dict[str, int]:
        """The newest version of each part, of those older than ``before`` when given."""
        named = self.spark.read.schema("part string, v int").parquet(f"{self.path}/parts").where("part is not null")
        if before is not None:
            named = named.where(F.col("v") < before)
        return {r.part: r.v for r in named.groupBy("part").agg(F.max("v").alias("v")).collect()}

    def read(self, before: int | None = None, parts: list[str] | None = None) -> DataFrame | None:
        """The table, or the given parts of it; None if there are no rows yet."""
        paths = [f"{self.path}/data/v={v}/part={part}" for part, v in sorted(self.newest(before).items())
                 if parts is None or part in parts]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, rows: DataFrame, parts: list[str], version: int) -> None:
        """Replace the given parts, which must be those of ``rows``, by the rows."""
        (rows.withColumn("part", self.part).hint("rebalance", "part")
         .write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/data/v={version}"))
        names = self.spark.createDataFrame([(part,) for part in parts], "part string")
        names.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/parts/v={version}")
