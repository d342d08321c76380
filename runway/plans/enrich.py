"""Flights with the weather at both ends: the nearest reading to departure and arrival.

The flagship batch job. Cleaned flights meet the weather features through two
as-of joins (origin at scheduled departure, destination at scheduled arrival),
each within two hours either way, the earlier reading on a tie. A flight
without a scheduled arrival keeps NULL destination weather.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.operators.asof import asof_join
from runway.plans.flights import CLEAN_COLUMNS, clean_flights_from, flight_table, with_keys
from runway.plans.weather import FEATURE_COLUMNS, weather_features_for, weather_table
from runway.session import evenly_dealt, stored
from runway.sources.flight_feed import FLIGHT_KEY
from runway.sources.tables import Tables

NEAREST_TOLERANCE = timedelta(hours=2)
LOOKBACK_TOLERANCE = timedelta(hours=5)
ORIGIN_COLUMNS = [f"origin_{c}" for c in FEATURE_COLUMNS]
DEST_COLUMNS = [f"dest_{c}" for c in FEATURE_COLUMNS]
ENRICHED_COLUMNS = CLEAN_COLUMNS + ORIGIN_COLUMNS + DEST_COLUMNS + ["unique_key", "route"]


def attach_origin_weather(flights: DataFrame, features: DataFrame, tolerance=NEAREST_TOLERANCE,
                          direction: str = "nearest", columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    return asof_join(flights, features, left_key="origin_iata", left_time="sched_dep_time",
                     right_key="airport_iata", right_time="datetime", right_columns=columns,
                     prefix="origin_", tolerance=tolerance, direction=direction)


def attach_dest_weather(flights: DataFrame, features: DataFrame, tolerance=NEAREST_TOLERANCE,
                        columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    return asof_join(flights, features, left_key="dest_iata", left_time="sched_arr_time",
                     right_key="airport_iata", right_time="datetime", right_columns=columns,
                     prefix="dest_", tolerance=tolerance, direction="nearest")


def enriched_flights(tables: Tables, keep: list[str] | None = None) -> DataFrame:
    """Cleaned flights with both ends' weather, flight key and route.

    ``keep`` carries extra flight-table columns (for example the delay) for
    training jobs, so they need no join back to the flight table.
    """
    return enrich_from(flight_table(tables), weather_features_for(tables), keep)


def enrich_from(flights: DataFrame, features: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``enriched_flights`` for a given flight table and weather features."""
    return with_weather(clean_flights_from(flights, keep=keep), features, keep)


def with_weather(clean: DataFrame, features: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cleaned flights with both ends' weather, flight key, route and the columns ``keep``."""
    both = attach_dest_weather(attach_origin_weather(clean, features), features)
    both = with_keys(both.drop("origin_datetime", "dest_datetime"))
    return both.select(*ENRICHED_COLUMNS, *(keep or []))


def stored_with_weather(clean: DataFrame, features: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``with_weather``, stored in even parts for jobs that read it many times.

    The flights are stored first, as the two as-of joins read them four times.
    """
    flights = stored(clean, "clean-flights")
    return stored(evenly_dealt(with_weather(flights, features, keep), FLIGHT_KEY), "training-frame")


def matched_times(flights: DataFrame, features: DataFrame) -> DataFrame:
    """Cleaned flights with the times of the readings that ``enriched_flights`` matches, for run counts."""
    clean = clean_flights_from(flights)
    return attach_dest_weather(attach_origin_weather(clean, features, columns=[]), features, columns=[])


# ---------------------------------------------------------------- jobs

def flights_with_weather(spark: SparkSession, root: str) -> DataFrame:
    """One row per cleaned flight with origin and destination weather, flight key and route."""
    return enriched_flights(Tables(spark, root))


def asof_origin_weather(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    clean = clean_flights_from(flight_table(t))
    joined = attach_origin_weather(clean, weather_features_for(t))
    return joined.select(*FLIGHT_KEY, "origin_datetime", *ORIGIN_COLUMNS)


def asof_dest_weather(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    clean = clean_flights_from(flight_table(t))
    joined = attach_dest_weather(clean, weather_features_for(t))
    return joined.select(*FLIGHT_KEY, "sched_arr_time", "dest_datetime", *DEST_COLUMNS)


def asof_weather_lookback(spark: SparkSession, root: str, lookback=LOOKBACK_TOLERANCE) -> DataFrame:
    """Latest origin reading in [departure - lookback, departure]; never a later reading."""
    t = Tables(spark, root)
    clean = clean_flights_from(flight_table(t))
    joined = attach_origin_weather(clean, weather_features_for(t), tolerance=lookback, direction="backward")
    return joined.select(*FLIGHT_KEY, "origin_datetime", *ORIGIN_COLUMNS)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of a scoring run in one aggregate: rows after each cleaning step and weather coverage.

    Flight rows carry one flag per cleaning step; cleaned flights carry their
    matched reading times; weather rows are counted alongside through a union,
    so one pass produces the single summary row.
    """
    from runway.plans.defaults import DOMESTIC_AIRPORTS, EXCLUDED_AIRLINES

    t = Tables(spark, root)
    flights = flight_table(t, ["airline_name", "airline_icao_code", "airline_iata_code", "sched_arr_time"])
    name = F.col("airline_name")
    airline_ok = name.isNull() | ~name.isin(EXCLUDED_AIRLINES)
    domestic_ok = airline_ok & F.col("origin_iata").isin(DOMESTIC_AIRPORTS) & F.col("dest_iata").isin(DOMESTIC_AIRPORTS)
    self_ok = domestic_ok & (F.col("origin_iata") != F.col("dest_iata"))
    sched_ok = self_ok & F.col("sched_dep_time").isNotNull()
    steps = flights.select(F.lit(1).alias("flight"), airline_ok.alias("a"), domestic_ok.alias("d"),
                           self_ok.alias("s"), sched_ok.alias("u"))
    matched = matched_times(flights, weather_features_for(t)).select(
        F.col("origin_datetime").isNotNull().alias("o"), F.col("dest_datetime").isNotNull().alias("w"))
    weather = weather_table(t).select(F.lit(1).alias("reading"))
    rows = steps.unionByName(matched, allowMissingColumns=True).unionByName(weather, allowMissingColumns=True)
    return rows.agg(
        F.count("flight").alias("flights_read"),
        F.count_if(F.col("a")).alias("after_airline_filter"),
        F.count_if(F.col("d")).alias("after_domestic_filter"),
        F.count_if(F.col("s")).alias("after_self_route_filter"),
        F.count_if(F.col("u")).alias("after_unscheduled_filter"),
        F.count("reading").alias("weather_rows"),
        F.count_if(F.col("o")).alias("with_origin_weather"),
        F.count_if(F.col("w")).alias("with_dest_weather"))
