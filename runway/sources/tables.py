"""Access to the stored and landed tables of one data folder.

Each table is a Parquet dataset named ``<name>.parquet`` below the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runway.session import use_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """A glob that a file stream source accepts for a table stored as one file or a folder."""
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


class Tables:
    """Lazy readers for the tables of one folder; every read is a pruned Parquet scan."""

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.root, name))

    def schema(self, name: str):
        return self.read(name).schema

    @property
    def airports(self) -> DataFrame:
        return self.read("airports")

    @property
    def airport_uploads(self) -> DataFrame:
        return self.read("airport_uploads")

    @property
    def flight_records(self) -> DataFrame:
        return self.read("flight_records")

    @property
    def weather_payloads(self) -> DataFrame:
        return self.read("weather_payloads")

    @property
    def tracked_flights(self) -> DataFrame:
        return self.read("tracked_flights")

    @property
    def prediction_messages(self) -> DataFrame:
        return self.read("prediction_messages")

    @property
    def interactions(self) -> DataFrame:
        return self.read("interactions")

    @property
    def route_requests(self) -> DataFrame:
        return self.read("route_requests")
