"""Reports for the people who run the service: punctuality, disruptions, weather coverage, scoring runs and the deployed classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.plans.flights import flight_table, with_keys, with_labels
from runway.plans.predictions import checked_records, latest_by_key, prediction_table
from runway.plans.weather import weather_table
from runway.sources.envelopes import decode_lenient
from runway.sources.tables import Tables


def route_delay_report(spark: SparkSession, root: str) -> DataFrame:
    """Delay rate and mean delay per route, airline and month of scheduled departure, over all stored flights."""
    flights = with_labels(flight_table(Tables(spark, root)))
    return (flights.groupBy(F.concat_ws("-", "origin_iata", "dest_iata").alias("route"), "airline_name",
                            F.trunc("sched_dep_time", "month").alias("month"))
            .agg(F.count("*").alias("flights"), F.count("label_delay_min").alias("labelled_flights"),
                 F.avg("is_delayed").alias("delay_rate"), F.avg("label_delay_min").alias("mean_delay_min")))


def weather_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Stored and missing hours of each airport on each day of the period that has any weather."""
    t = Tables(spark, root)
    readings = weather_table(t).select("airport_iata", F.to_date("datetime").alias("day"), F.hour("datetime").alias("hour"))
    stored = readings.groupBy("airport_iata", "day").agg(F.collect_set("hour").alias("hours"))
    period = readings.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    if period["first"] is None:
        return stored.select("airport_iata", "day", F.size("hours").alias("hours_stored"), F.col("hours").alias("missing_hours")).limit(0)
    days = F.explode(F.sequence(F.lit(period["first"]), F.lit(period["last"]))).alias("day")
    wanted = t.airports.select(F.col("iata_code").alias("airport_iata"), days)
    hours = F.coalesce("hours", F.array().cast("array<int>"))
    return wanted.join(stored, ["airport_iata", "day"], "left").select(
        "airport_iata", "day", F.size(hours).alias("hours_stored"),
        F.array_except(F.sequence(F.lit(0), F.lit(23)), hours).alias("missing_hours"))


def prediction_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the share of flights whose latest prediction is stage 2, beside the delay rate of the same flights."""
    t = Tables(spark, root)
    latest = latest_by_key(prediction_table(t)).select("key_upper", F.col("stage").alias("predicted_stage"))
    flights = with_keys(with_labels(flight_table(t))).withColumn("key_upper", F.upper("unique_key"))
    daily = (flights.join(latest, "key_upper").groupBy(F.to_date("sched_dep_time").alias("day"))
             .agg(F.count("*").alias("predicted_flights"), F.avg((F.col("predicted_stage") == 2).cast("int")).alias("stage2_share"),
                  F.count("is_delayed").alias("labelled_flights"), F.avg("is_delayed").alias("observed_delay_rate")))
    return daily.withColumn("drift", F.col("stage2_share") - F.col("observed_delay_rate"))


def scoring_run_report(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Scored, failed and invalid predictions of each day's scoring runs, and how many flights they flagged as late.

    A prediction that was delivered again counts once. Failed ones carry no outcome; invalid
    ones would not enter the prediction history. Predictions without a valid time share one row.
    """
    records = decode_lenient(Tables(spark, root).prediction_messages)[0].select(
        "unique_key", "stage", "prediction", "predicted_at").distinct()
    failed = F.col("prediction").isNull()
    scored = ~failed & (F.size("reasons") == 0)
    report = checked_records(records).groupBy(F.to_date("predicted_at").alias("run_date")).agg(
        F.count("*").alias("total"), F.count_if(scored).alias("scored"), F.count_if(failed).alias("failed"),
        F.count_if(~failed & ~scored).alias("invalid"), F.count_if(scored & (F.col("stage") == 2)).alias("flagged_late"))
    if output:
        report.write.parquet(output)
        return spark.read.parquet(output)
    return report


def disruptions(labelled: DataFrame, least_delay: float = 15.0, spread: float = 2.0, days: int = 28, least_days: int = 14) -> DataFrame:
    """Runs of days on which an airport's departures were far later than usual there.

    A day stands out when its mean delay exceeds ``least_delay`` minutes and the mean of
    the daily means of the ``days`` before by ``spread`` of their standard deviations, given at
    least ``least_days`` of them. Later flights never change the judgement of an earlier day.
    Flights are summed per day first, so the windows hold one row for each day of an airport.
    """
    daily = labelled.groupBy(F.col("origin_iata").alias("airport_iata"), F.to_date("sched_dep_time").alias("day")).agg(
        F.count("*").alias("flights"), F.sum("label_delay_min").alias("delay"), F.sum("is_severe").alias("severe"))
    daily = daily.withColumns({"mean": F.col("delay") / F.col("flights"), "number": F.unix_date("day")})
    before = Window.partitionBy("airport_iata").orderBy("number").rangeBetween(-days, -1)
    usual = daily.withColumns({"known": F.count("mean").over(before), "usual": F.avg("mean").over(before),
                               "deviation": F.stddev_samp("mean").over(before)})
    limit = F.greatest(F.lit(least_delay), F.col("usual") + spread * F.col("deviation"))
    late = usual.where((F.col("known") >= least_days) & (F.col("mean") - limit >= 1e-9))
    run = F.col("number") - F.row_number().over(Window.partitionBy("airport_iata").orderBy("number"))
    return late.withColumn("run", run).groupBy("airport_iata", "run").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.sum("flights").alias("flights"),
        (F.sum("delay") / F.sum("flights")).alias("mean_delay_min"), (F.sum("severe") / F.sum("flights")).alias("severe_share"),
        F.min_by("usual", "day").alias("usual_delay_min")).drop("run")


def airport_disruptions(spark: SparkSession, root: str) -> DataFrame:
    """Disruptions in the departures of all stored flights with a known delay."""
    return disruptions(with_labels(flight_table(Tables(spark, root))).where("label_delay_min IS NOT NULL"))
