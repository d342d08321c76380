"""Landed weather payloads -> one row per airport-hour reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.functions.numeric import nan_to_null
from runway.functions.times import parse_day_hour

# Vendor field -> our unit-bearing name, in the order of the weather table.
MEASURES = [
    ("visibility", "visibility_km"),
    ("precip", "precip_mm"),
    ("precipprob", "precip_prob_pct"),
    ("windspeed", "wind_speed_kmph"),
    ("winddir", "wind_dir_deg"),
    ("temp", "temp_c"),
    ("humidity", "humidity_pct"),
    ("pressure", "pressure_mb"),
    ("cloudcover", "cloud_cover_pct"),
]
MEASURE_COLUMNS = [name for _, name in MEASURES]
WEATHER_KEY = ["location", "airport_icao", "airport_iata", "datetime"]


def normalize_weather_feed(payloads: DataFrame, positions: bool = False) -> DataFrame:
    """Expand ``days[].hours[]`` into readings with nine measures.

    A NULL or empty day list, or a NULL hour list, yields nothing. The time is
    the day text plus the hour text read as UTC; malformed text such as
    '24:00:00' gives a NULL time (the row is kept here and rejected on ingest).
    NaN measures become NULL; zeros are kept. With ``positions`` the day and
    hour indexes are kept so readings of one payload can be ordered.
    """
    days = payloads.select(
        "fetch_id", "landed_at",
        F.col("resolved_address").alias("location"),
        F.col("icao_code").alias("airport_icao"),
        F.col("iata_code").alias("airport_iata"),
        F.posexplode("days").alias("day_pos", "day"))
    hours = days.select(
        "fetch_id", "landed_at", "location", "airport_icao", "airport_iata", "day_pos",
        F.col("day.datetime").alias("day_text"),
        F.posexplode("day.hours").alias("hour_pos", "hour"))
    cols = [
        "fetch_id", "landed_at", "location", "airport_icao", "airport_iata",
        "day_text", F.col("hour.datetime").alias("hour_text"),
        parse_day_hour(F.col("day_text"), F.col("hour.datetime")).alias("datetime"),
    ]
    cols += [nan_to_null(F.col("hour").getField(src).cast("double")).alias(dst) for src, dst in MEASURES]
    if positions:
        cols += ["day_pos", "hour_pos"]
    return hours.select(*cols)
