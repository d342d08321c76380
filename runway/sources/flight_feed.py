"""Landed vendor flight records -> typed flight rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.functions.times import parse_iso_utc

FLIGHT_COLUMNS = [
    "flight_id", "airline_name", "airline_icao_code", "airline_iata_code",
    "sched_dep_time", "actual_dep_time", "sched_arr_time", "actual_arr_time",
    "origin_iata", "dest_iata", "delay_min", "status",
]
FLIGHT_KEY = ["flight_id", "sched_dep_time", "origin_iata", "dest_iata"]


def normalize_flight_feed(records: DataFrame) -> DataFrame:
    """Flatten vendor records into the twelve flight columns plus seq, landed_at and feed.

    Codes, flight numbers and airline names are upper-cased without trimming.
    Times are ISO text read as UTC; bad or missing text gives NULL. A reported
    delay of 0 is kept. Empty status is NULL. Live (timetable) rows without a
    usable scheduled departure are dropped; history rows are kept for the checks.
    """
    dep, arr = F.col("departure"), F.col("arrival")
    rows = records.select(
        F.col("seq"), F.col("landed_at"), F.col("feed"),
        F.upper(F.col("flight.iataNumber")).alias("flight_id"),
        F.upper(F.col("airline.name")).alias("airline_name"),
        F.upper(F.col("airline.icaoCode")).alias("airline_icao_code"),
        F.upper(F.col("airline.iataCode")).alias("airline_iata_code"),
        parse_iso_utc(dep.getField("scheduledTime")).alias("sched_dep_time"),
        parse_iso_utc(dep.getField("actualTime")).alias("actual_dep_time"),
        parse_iso_utc(arr.getField("scheduledTime")).alias("sched_arr_time"),
        parse_iso_utc(arr.getField("actualTime")).alias("actual_arr_time"),
        F.upper(dep.getField("iataCode")).alias("origin_iata"),
        F.upper(arr.getField("iataCode")).alias("dest_iata"),
        dep.getField("delay").cast("int").alias("delay_min"),
        F.when(F.col("status") != "", F.col("status")).alias("status"),
    )
    return rows.where((F.col("feed") != "live") | F.col("sched_dep_time").isNotNull())
