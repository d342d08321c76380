"""The flight table and the flight-level transformations built on it.

Ingest: normalise landed records, drop records whose destination is not a
known airport, check the table's rules (rejects keep their reasons) and keep
the record with the largest ``seq`` per flight key, so live and history
versions of one flight merge and a newer NULL replaces an older value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.functions.keys import flight_key, route_key
from runway.functions.times import hour_of, minutes_between, month_name, time_block, to_instant, weekday_name
from runway.operators.rules import code_lookup, failed_rules, split_by_reasons
from runway.operators.upsert import keep_by_order, upsert_latest
from runway.plans.defaults import DELAYED_MINUTES, DOMESTIC_AIRPORTS, EXCLUDED_AIRLINES, SEVERE_MINUTES
from runway.sources.flight_feed import FLIGHT_COLUMNS, FLIGHT_KEY, normalize_flight_feed
from runway.sources.tables import Tables

TABLE_COLUMNS = FLIGHT_COLUMNS + ["feed", "last_seq"]
CLEAN_COLUMNS = [
    "flight_id", "airline_name", "airline_icao_code", "airline_iata_code", "sched_dep_time",
    "sched_arr_time", "origin_iata", "dest_iata", "sched_dep_month", "sched_dep_dow",
    "sched_dep_hour", "sched_dep_time_block",
]
# What ``clean_flights_from`` needs of the flight table besides its key.
CLEAN_INPUTS = ["airline_name", "airline_icao_code", "airline_iata_code", "sched_arr_time"]
# Rules of the flight table, in reporting order: required columns.
REQUIRED = ["flight_id", "airline_name", "airline_icao_code", "airline_iata_code",
            "sched_dep_time", "origin_iata", "dest_iata"]


# ---------------------------------------------------------------- ingest

def known_destinations(normalized: DataFrame, airports: DataFrame) -> DataFrame:
    """Feed rows whose destination is a stored airport's IATA code; the origin is not checked."""
    codes = code_lookup(airports, "iata_code", "__dest")
    return normalized.join(codes, normalized["dest_iata"] == codes["__dest"], "left_semi")


def with_flight_checks(normalized: DataFrame, airports: DataFrame) -> DataFrame:
    """Adds ``reasons``: every rule of the flight table the row breaks, in a fixed order."""
    origins = code_lookup(airports, "iata_code", "__o")
    dests = code_lookup(airports, "iata_code", "__d")
    joined = (normalized
              .join(origins, normalized["origin_iata"] == origins["__o"], "left")
              .join(dests, F.col("dest_iata") == dests["__d"], "left"))
    rules = [(f"{c}_null", F.col(c).isNull()) for c in REQUIRED]
    rules += [("origin_iata_unknown", F.col("origin_iata").isNotNull() & F.col("__o_known").isNull()),
              ("dest_iata_unknown", F.col("dest_iata").isNotNull() & F.col("__d_known").isNull())]
    return joined.select(*normalized.columns, failed_rules(rules).alias("reasons"))


def flight_table_from(records: DataFrame, airports: DataFrame, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(flight table, rejected records with reasons) from landed records.

    ``columns`` limits the table to its key and these columns. Spark can't leave out parts of
    the rows among which the newest is chosen, so jobs that need few columns name them.
    """
    normalized = normalize_flight_feed(records)
    checked = with_flight_checks(known_destinations(normalized, airports), airports)
    accepted, rejected = split_by_reasons(checked)
    rows = accepted.select(*FLIGHT_COLUMNS, "feed", F.col("seq").alias("last_seq"))
    if columns is not None:
        rows = rows.select(*FLIGHT_KEY, *columns, "last_seq")
    return keep_by_order(rows, FLIGHT_KEY, ["last_seq"]), rejected


def upsert_flight_batch(current: DataFrame, records: DataFrame, airports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply landed records to a flight table: the largest seq per key wins whole."""
    incoming, rejected = flight_table_from(records, airports)
    return upsert_latest(current, incoming, FLIGHT_KEY, ["last_seq"]), rejected


def flight_table(tables: Tables, columns: list[str] | None = None) -> DataFrame:
    return flight_table_from(tables.flight_records, tables.airports, columns)[0]


# ---------------------------------------------------------------- filters and features

def exclude_airlines(flights: DataFrame, excluded=EXCLUDED_AIRLINES) -> DataFrame:
    """Drop flights of excluded airlines by exact name; a NULL airline is kept."""
    return flights.where(F.col("airline_name").isNull() | ~F.col("airline_name").isin(list(excluded)))


def domestic_flights(flights: DataFrame, domestic=DOMESTIC_AIRPORTS) -> DataFrame:
    """Flights with both ends in the domestic set; NULL codes never match."""
    d = list(domestic)
    return flights.where(F.col("origin_iata").isin(d) & F.col("dest_iata").isin(d))


def drop_self_routes(flights: DataFrame) -> DataFrame:
    return flights.where(F.col("origin_iata") != F.col("dest_iata"))


def drop_unscheduled(flights: DataFrame) -> DataFrame:
    return flights.where(F.col("sched_dep_time").isNotNull())


def with_calendar(flights: DataFrame, midnight_block: str | None = None) -> DataFrame:
    """Month and weekday names, hour and part of day of the scheduled departure (UTC)."""
    dep = F.col("sched_dep_time")
    return (flights
            .withColumn("sched_dep_month", month_name(dep))
            .withColumn("sched_dep_dow", weekday_name(dep))
            .withColumn("sched_dep_hour", hour_of(dep))
            .withColumn("sched_dep_time_block", time_block(F.col("sched_dep_hour"), midnight_block)))


def with_labels(flights: DataFrame, delayed: int = DELAYED_MINUTES, severe: int = SEVERE_MINUTES) -> DataFrame:
    """Delay in minutes (reported, else actual minus scheduled departure) and the two labels."""
    label = F.coalesce(F.col("delay_min").cast("double"),
                       minutes_between(F.col("actual_dep_time"), F.col("sched_dep_time")))
    return (flights
            .withColumn("label_delay_min", label)
            .withColumn("is_delayed", F.when(label.isNotNull(), (label > delayed).cast("int")))
            .withColumn("is_severe", F.when(label.isNotNull(), (label > severe).cast("int"))))


def clean_flights_from(flights: DataFrame, keep: list[str] | None = None,
                       domestic=DOMESTIC_AIRPORTS, excluded=EXCLUDED_AIRLINES) -> DataFrame:
    """Scoring-ready flights: excluded airlines, non-domestic and self routes removed.

    Outcome columns (status, delay, actual times) are dropped; ``keep`` names
    extra columns to carry for training jobs.
    """
    kept = drop_unscheduled(drop_self_routes(domestic_flights(exclude_airlines(flights, excluded), domestic)))
    return with_calendar(kept).select(*CLEAN_COLUMNS, *(keep or []))


def with_keys(df: DataFrame) -> DataFrame:
    """Flight key (links predictions) and route."""
    return (df.withColumn("unique_key", flight_key(F.col("airline_iata_code"), F.col("sched_dep_time"),
                                                   F.col("origin_iata"), F.col("dest_iata")))
            .withColumn("route", route_key(F.col("origin_iata"), F.col("dest_iata"))))


# ---------------------------------------------------------------- jobs

def ingest_flight_feeds(spark: SparkSession, root: str, output: str | None = None,
                        rejects: str | None = None) -> DataFrame:
    """The keyed flight table; optionally written, with rejected records and their reasons."""
    t = Tables(spark, root)
    table, rejected = flight_table_from(t.flight_records, t.airports)
    if output:
        table.write.mode("overwrite").parquet(output)
    if rejects:
        rejected.write.mode("overwrite").parquet(rejects)
    return table


def normalize_flight_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize_flight_feed(Tables(spark, root).flight_records)


def known_destinations_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return known_destinations(normalize_flight_feed(t.flight_records), t.airports)


def check_constraints(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Every normalised record with ``accepted`` and the list of rules it breaks."""
    t = Tables(spark, root)
    checked = with_flight_checks(normalize_flight_feed(t.flight_records), t.airports)
    if rejects:
        checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(rejects)
    return checked.select("seq", (F.size("reasons") == 0).alias("accepted"), "reasons")


def upsert_flights(spark: SparkSession, root: str, cutoff="2025-07-01T00:00:00Z",
                   output: str | None = None) -> DataFrame:
    """The table built from records landed before ``cutoff``, then the rest applied as one batch."""
    t = Tables(spark, root)
    c = to_instant(cutoff)
    records = t.flight_records
    current, _ = flight_table_from(records.where(F.col("landed_at") < c), t.airports)
    nxt, _ = upsert_flight_batch(current, records.where(F.col("landed_at") >= c), t.airports)
    if output:
        nxt.write.mode("overwrite").parquet(output)
    return nxt


def exclude_airlines_job(spark: SparkSession, root: str, excluded=EXCLUDED_AIRLINES) -> DataFrame:
    return exclude_airlines(flight_table(Tables(spark, root)), excluded)


def domestic_flights_job(spark: SparkSession, root: str, domestic=DOMESTIC_AIRPORTS) -> DataFrame:
    return domestic_flights(flight_table(Tables(spark, root)), domestic)


def clean_flights(spark: SparkSession, root: str, domestic=DOMESTIC_AIRPORTS,
                  excluded=EXCLUDED_AIRLINES) -> DataFrame:
    return clean_flights_from(flight_table(Tables(spark, root)), domestic=domestic, excluded=excluded)


def delay_labels(spark: SparkSession, root: str) -> DataFrame:
    labelled = with_labels(flight_table(Tables(spark, root)))
    return labelled.select(*FLIGHT_KEY, "label_delay_min", "is_delayed", "is_severe")
