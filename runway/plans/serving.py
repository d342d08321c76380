"""Answering travellers in bulk: schedules, menus, the matching flight and its prediction's verdict.

A request names an origin city, a destination city, an airline and a time of
day. Cities match airports without case or surrounding space, and a city may
have several airports. Every request is resolved with equi-joins on
(origin airport, destination airport, UTC day), so the whole request table is
answered in one job instead of one query per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.functions.keys import flight_key
from runway.functions.text import city_key, shorten, strip
from runway.functions.times import hhmm
from runway.functions.verdict import delay_verdict
from runway.plans.airports import city_airports, ranked_cities_from
from runway.plans.flights import flight_table
from runway.plans.predictions import latest_by_key, prediction_table
from runway.sources.tables import Tables

SCHEDULE_KEY = ["request_id", "flight_id", "sched_dep_time", "origin_iata", "dest_iata"]


def _pos(order_cols) -> Window:
    return Window.partitionBy("request_id").orderBy(*order_cols)


def schedule_order() -> list:
    """Departure, then airline (NULL last), then flight number."""
    return [F.col("sched_dep_time"), F.col("airline_name").asc_nulls_last(), F.col("flight_id")]


def schedule_rows(requests: DataFrame, flights: DataFrame, airports: DataFrame, chosen: bool = False) -> DataFrame:
    """Each request's flights on the UTC day it was asked, with the request's choices carried along.

    With ``chosen``, only those of the chosen airline at exactly the chosen HH:mm:00. Both are
    then join keys, so a request doesn't meet all flights of a busy route.
    """
    ca = city_airports(airports)
    origins = ca.select(F.col("city_key").alias("__oc"), F.col("iata_code").alias("origin_iata"))
    dests = ca.select(F.col("city_key").alias("__dc"), F.col("iata_code").alias("dest_iata"))
    req = requests.select("request_id", "asked_at", F.col("airline_name").alias("req_airline"),
                          F.col("dep_time").alias("req_time"),
                          city_key(F.col("origin_city")).alias("__oc"), city_key(F.col("dest_city")).alias("__dc"),
                          F.to_date("asked_at").alias("__day"))
    pairs = req.join(origins, "__oc").join(dests, "__dc")
    f = flights.select("flight_id", "sched_dep_time", "origin_iata", "dest_iata", "airline_name",
                       "airline_iata_code", F.to_date("sched_dep_time").alias("__day"))
    keys = ["origin_iata", "dest_iata", "__day"]
    if chosen:
        keys += ["__airline", "__time"]
        pairs = pairs.withColumns({"__airline": F.upper(strip(F.col("req_airline"))),
                                   "__time": F.concat(F.col("req_time"), F.lit(":00.000000"))})
        f = f.withColumns({"__airline": F.upper(strip(F.col("airline_name"))),
                           "__time": F.date_format("sched_dep_time", "HH:mm:ss.SSSSSS")})
    rows = pairs.join(f, keys)
    return rows.select("request_id", "asked_at", "req_airline", "req_time", "flight_id", "sched_dep_time",
                       "origin_iata", "dest_iata", "airline_name", "airline_iata_code")


def upcoming_rows(schedule: DataFrame) -> DataFrame:
    """Flights whose departure, cut to the minute, is strictly after the time of asking."""
    return schedule.where(F.date_trunc("minute", F.col("sched_dep_time")) > F.col("asked_at"))


def _airline_match() -> F.Column:
    return F.upper(strip(F.col("airline_name"))) == F.upper(strip(F.col("req_airline")))


def first_matches(requests: DataFrame, flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per request, the first upcoming flight of the chosen airline at exactly the chosen HH:mm:00."""
    rows = upcoming_rows(schedule_rows(requests, flights, airports, chosen=True))
    order = F.struct("sched_dep_time", F.col("airline_name"), "flight_id")
    best = rows.groupBy("request_id").agg(F.min_by(F.struct("flight_id", "sched_dep_time", "origin_iata", "dest_iata",
                                                            "airline_iata_code", "airline_name"), order).alias("__f"))
    return best.select("request_id", "__f.*")


def _names(df: DataFrame, airports: DataFrame) -> DataFrame:
    o = airports.select(F.col("iata_code").alias("__oi"), F.col("name").alias("origin_airport_name"))
    d = airports.select(F.col("iata_code").alias("__di"), F.col("name").alias("dest_airport_name"))
    out = df.join(o, df["origin_iata"] == o["__oi"], "left").join(d, F.col("dest_iata") == d["__di"], "left")
    return out.drop("__oi", "__di")


def answers_from(requests: DataFrame, flights: DataFrame, airports: DataFrame, history: DataFrame) -> DataFrame:
    """One answer per request: its flight, airport names, time of day, stored prediction and verdict."""
    first = first_matches(requests, flights, airports)
    resolved = requests.select("request_id").join(first, "request_id", "left")
    resolved = _names(resolved, airports)
    resolved = resolved.withColumn("unique_key", flight_key(F.col("airline_iata_code"), F.col("sched_dep_time"),
                                                            F.col("origin_iata"), F.col("dest_iata")))
    latest = latest_by_key(history)
    joined = resolved.join(latest, F.upper(resolved["unique_key"]) == latest["key_upper"], "left")
    return joined.select("request_id", "flight_id", "sched_dep_time", "origin_iata", "dest_iata", "airline_name",
                         "origin_airport_name", "dest_airport_name", hhmm(F.col("sched_dep_time")).alias("dep_time"),
                         "unique_key", "stage", "prediction",
                         delay_verdict(F.col("stage"), F.col("prediction")).alias("verdict"))


def route_airline_rows(upcoming: DataFrame) -> DataFrame:
    rows = upcoming.where(F.col("airline_name").isNotNull()).groupBy("request_id", "airline_name") \
        .agg(F.min("sched_dep_time").alias("first_departure"))
    return rows.select("request_id", "airline_name", "first_departure",
                       F.row_number().over(_pos(["first_departure", "airline_name"])).cast("int").alias("pos"))


def departure_time_rows(upcoming: DataFrame) -> DataFrame:
    rows = upcoming.where(_airline_match()).select("request_id", hhmm(F.col("sched_dep_time")).alias("dep_time")).distinct()
    return rows.select("request_id", "dep_time", F.row_number().over(_pos(["dep_time"])).cast("int").alias("pos"))


def _requests_job(spark, root):
    t = Tables(spark, root)
    return t, schedule_rows(t.route_requests, flight_table(t), t.airports)


# ---------------------------------------------------------------- jobs

def search_schedule(spark: SparkSession, root: str) -> DataFrame:
    _, rows = _requests_job(spark, root)
    return rows.select(*SCHEDULE_KEY, "airline_name",
                       F.row_number().over(_pos(schedule_order())).cast("int").alias("pos"))


def upcoming_flights(spark: SparkSession, root: str) -> DataFrame:
    _, rows = _requests_job(spark, root)
    return upcoming_rows(rows).select(*SCHEDULE_KEY, "airline_name",
                                      F.row_number().over(_pos(schedule_order())).cast("int").alias("pos"))


def schedule_with_airports(spark: SparkSession, root: str) -> DataFrame:
    t, rows = _requests_job(spark, root)
    named = _names(rows, t.airports)
    return named.select(*SCHEDULE_KEY, "airline_name", "origin_airport_name", "dest_airport_name",
                        hhmm(F.col("sched_dep_time")).alias("dep_time"))


def route_airlines(spark: SparkSession, root: str) -> DataFrame:
    _, rows = _requests_job(spark, root)
    return route_airline_rows(upcoming_rows(rows))


def airline_departure_times(spark: SparkSession, root: str) -> DataFrame:
    _, rows = _requests_job(spark, root)
    return departure_time_rows(upcoming_rows(rows))


def first_matching_flight(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return first_matches(t.route_requests, flight_table(t), t.airports).select(
        "request_id", "flight_id", "sched_dep_time", "origin_iata", "dest_iata", "airline_iata_code")


def lookup_predictions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    answers = answers_from(t.route_requests, flight_table(t), t.airports, prediction_table(t))
    return answers.select("request_id", "unique_key", "stage", "prediction")


def answer_requests(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    answers = answers_from(t.route_requests, flight_table(t), t.airports, prediction_table(t))
    if output:
        answers.write.mode("overwrite").parquet(output)
    return answers


def paginate_options(spark: SparkSession, root: str, page_size: int = 2) -> DataFrame:
    """Every option list split into pages, with a has-next flag and shortened labels."""
    t = Tables(spark, root)
    upcoming = upcoming_rows(schedule_rows(t.route_requests, flight_table(t), t.airports))
    cities = ranked_cities_from(t.airports).select(F.lit("city").alias("list_type"), F.lit("all").alias("list_id"),
                                                   "pos", F.col("city").alias("label"))
    airlines = route_airline_rows(upcoming).select(F.lit("airline").alias("list_type"),
                                                   F.col("request_id").cast("string").alias("list_id"), "pos",
                                                   F.col("airline_name").alias("label"))
    times = departure_time_rows(upcoming).select(F.lit("time").alias("list_type"),
                                                 F.col("request_id").cast("string").alias("list_id"), "pos",
                                                 F.col("dep_time").alias("label"))
    items = cities.unionByName(airlines).unionByName(times)
    page = F.floor((F.col("pos") - 1) / F.lit(page_size)).cast("int")
    last = F.max("pos").over(Window.partitionBy("list_type", "list_id"))
    last_page = F.floor((last - 1) / F.lit(page_size)).cast("int")
    return items.select("list_type", "list_id", "pos", page.alias("page"), shorten(F.col("label")).alias("label"),
                        (page < last_page).alias("has_next"))


def build_route_menus(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Per city pair and day: airlines by first departure, each with its sorted departure times."""
    t = Tables(spark, root)
    ca = city_airports(t.airports)
    o = ca.select(F.col("city_key").alias("origin_city"), F.col("iata_code").alias("__o"))
    d = ca.select(F.col("city_key").alias("dest_city"), F.col("iata_code").alias("__d"))
    f = flight_table(t).where(F.col("airline_name").isNotNull())
    rows = f.join(o, f["origin_iata"] == o["__o"]).join(d, F.col("dest_iata") == d["__d"])
    grouped = (rows.groupBy("origin_city", "dest_city", F.to_date("sched_dep_time").alias("flight_date"), "airline_name")
               .agg(F.min("sched_dep_time").alias("__first"),
                    F.array_sort(F.collect_set(hhmm(F.col("sched_dep_time")))).alias("dep_times")))
    order = Window.partitionBy("origin_city", "dest_city", "flight_date").orderBy("__first", "airline_name")
    menus = grouped.select("origin_city", "dest_city", "flight_date", "airline_name",
                           F.row_number().over(order).cast("int").alias("airline_position"), "dep_times")
    if output:
        menus.write.mode("overwrite").partitionBy("flight_date").parquet(output)
    return menus
