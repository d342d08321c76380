"""Model inputs: fitted delay encodings, route activity, ordinal codes and the 53-value vector.

Encoders are fitted on training flights only (scheduled departure before the
cutoff) and applied to every flight, as one ``pyspark.ml`` pipeline that can be
saved and reloaded with identical output.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.functions.numeric import sanitize
from runway.functions.times import to_instant
from runway.functions.weather import weather_index
from runway.operators.encoders import (all_present, OrdinalEncoder, RouteActivity, SmoothedMeanEncoder, TargetMeanEncoder,
                                       _FittedReader, _FittedWriter)
from runway.operators.ranges import count_in_range
from runway.plans.defaults import SMOOTHING_K, TRAIN_CUTOFF
from runway.plans.enrich import enriched_flights, stored_with_weather
from runway.plans.flights import CLEAN_INPUTS, clean_flights_from, flight_table, with_keys, with_labels
from runway.plans.weather import weather_features_for
from runway.session import stored
from runway.sources.flight_feed import FLIGHT_KEY
from runway.sources.tables import Tables

TARGET_GROUPINGS = ["route", "airline_name", "airline_name+route", "sched_dep_month", "sched_dep_dow",
                    "sched_dep_time_block"]
TARGET_OUTPUTS = ["route_adj_delay_mean", "airline_adj_delay_mean", "route_airline_adj_delay_mean",
                  "sched_dep_month_enc", "sched_dep_dow_enc", "sched_dep_time_block_enc"]
ORDINAL_INPUTS = ["airline_name", "origin_rain_intensity", "dest_rain_intensity"]
ORDINAL_OUTPUTS = ["airline_name_code", "origin_rain_intensity_code", "dest_rain_intensity_code"]
WEATHER_FEATURES = ["visibility_km", "precip_mm", "precip_prob_pct", "wind_speed_kmph", "wind_dir_deg", "temp_c",
                    "humidity_pct", "pressure_mb", "cloud_cover_pct", "wind_speed_prev1h", "wind_speed_3h_mean",
                    "precip_3h_sum", "visibility_3h_mean", "low_visibility_flag", "high_wind_flag",
                    "high_humidity_flag", "rain_intensity", "wind_u", "wind_v"]
FEATURE_NAMES = (["airline_name"] + [f"origin_{c}" for c in WEATHER_FEATURES] + [f"dest_{c}" for c in WEATHER_FEATURES]
                 + TARGET_OUTPUTS + ["temp_diff", "visibility_diff", "wind_speed_diff", "precip_prob_diff",
                                     "origin_weather_index", "dest_weather_index", "route_freq", "is_busy_route"])
DIFFS = [("temp_diff", "temp_c"), ("visibility_diff", "visibility_km"), ("wind_speed_diff", "wind_speed_kmph"),
         ("precip_prob_diff", "precip_prob_pct")]


class FeatureVector(Transformer, MLReadable, MLWritable):
    """The 53 ordered model inputs as doubles, with NULL, NaN and infinities as 0.0.

    Categorical inputs are replaced by their ordinal codes; differentials and
    weather indexes are computed before sanitising, so one missing side gives 0.
    In 'columns' mode the output is the flight key, labels and 53 named
    columns; in 'vector' mode every input column is kept and the inputs are
    added as one ``features`` vector for a classifier.
    """

    outputMode = Param(Params._dummy(), "outputMode", "'columns' or 'vector'", TypeConverters.toString)

    def __init__(self, outputMode: str = "columns"):
        super().__init__()
        self._setDefault(outputMode="columns")
        self._set(outputMode=outputMode)

    def write(self):
        self.scalars, self.tables = {}, {}
        return _FittedWriter(self)

    @classmethod
    def read(cls):
        return _FittedReader(cls)

    @staticmethod
    def inputs(df: DataFrame) -> list:
        """The model inputs in their order, as doubles that may be missing or not finite."""
        source = {"airline_name": F.col("airline_name_code"),
                  "origin_rain_intensity": F.col("origin_rain_intensity_code"),
                  "dest_rain_intensity": F.col("dest_rain_intensity_code")}
        for name, base in DIFFS:
            source[name] = F.col(f"origin_{base}") - F.col(f"dest_{base}")
        for end in ("origin", "dest"):
            source[f"{end}_weather_index"] = weather_index(F.col(f"{end}_wind_speed_kmph"),
                                                           F.col(f"{end}_precip_prob_pct"),
                                                           F.col(f"{end}_cloud_cover_pct"))
        return [source.get(name, F.col(name) if name in df.columns else F.lit(None)).cast("double") for name in FEATURE_NAMES]

    def _transform(self, df: DataFrame) -> DataFrame:
        inputs = self.inputs(df)
        if self.getOrDefault("outputMode") == "vector":
            # Cleaned as one array: 53 such expressions make a generated method too long for Java to compile.
            # Spark does not compile ``transform``, so only rows with a NaN (the largest number to Spark) or an infinity go through it.
            rows = df.withColumn("features", F.array(*(F.coalesce(x, F.lit(0.0)) for x in inputs)))
            finite = (F.array_max("features") < float("inf")) & (F.array_min("features") > float("-inf"))
            return rows.withColumn("features", array_to_vector(F.when(finite, F.col("features")).otherwise(F.transform("features", sanitize))))
        keep = [c for c in df.columns if c in FLIGHT_KEY + ["unique_key", "label_delay_min", "is_delayed", "is_severe"]]
        return df.select(*keep, *[sanitize(x).alias(n) for x, n in zip(inputs, FEATURE_NAMES)])


def feature_stages(k: float = SMOOTHING_K) -> list:
    """Smoothed delay -> group means -> route activity -> ordinal codes."""
    return [
        SmoothedMeanEncoder(groupCols=["airline_name", "route"], valueCol="delay_min",
                            outputCol="adjusted_delay_min", k=k),
        TargetMeanEncoder(groupings=TARGET_GROUPINGS, outputCols=TARGET_OUTPUTS, valueCol="adjusted_delay_min"),
        RouteActivity(),
        OrdinalEncoder(inputCols=ORDINAL_INPUTS, outputCols=ORDINAL_OUTPUTS),
    ]


def feature_pipeline(k: float = SMOOTHING_K, output_mode: str = "columns") -> Pipeline:
    """The fitted encoders followed by the 53-value feature vector."""
    return Pipeline(stages=feature_stages(k) + [FeatureVector(outputMode=output_mode)])


def training_frame(tables: Tables) -> DataFrame:
    """Flights with weather, carrying the delay and labels, stored because fitting reads them several times."""
    outcome = ["delay_min", "actual_dep_time"]
    clean = with_labels(clean_flights_from(flight_table(tables, CLEAN_INPUTS + outcome), keep=outcome)).drop("actual_dep_time")
    readings = stored(weather_features_for(tables), "weather-features")
    return stored_with_weather(clean, readings, ["delay_min", "label_delay_min", "is_delayed", "is_severe"])


def train_rows(rows: DataFrame, cutoff=TRAIN_CUTOFF) -> DataFrame:
    return rows.where(F.col("sched_dep_time") < to_instant(cutoff))


def fit_features(rows: DataFrame, cutoff=TRAIN_CUTOFF, k: float = SMOOTHING_K) -> PipelineModel:
    return feature_pipeline(k).fit(train_rows(rows, cutoff))


def _stage(model: PipelineModel, upto: int, rows: DataFrame) -> DataFrame:
    out = rows
    for stage in model.stages[:upto]:
        out = stage.transform(out)
    return out


# ---------------------------------------------------------------- jobs

def smoothed_delay_encoding(spark: SparkSession, root: str, cutoff=TRAIN_CUTOFF, k: float = SMOOTHING_K) -> DataFrame:
    rows = training_frame(Tables(spark, root))
    model = SmoothedMeanEncoder(valueCol="delay_min", k=k).fit(train_rows(rows, cutoff))
    return model.transform(rows).select(*FLIGHT_KEY, "adjusted_delay_min")


def target_mean_encoding(spark: SparkSession, root: str, cutoff=TRAIN_CUTOFF) -> DataFrame:
    rows = training_frame(Tables(spark, root))
    model = fit_features(rows, cutoff)
    return _stage(model, 2, rows).select(*FLIGHT_KEY, *TARGET_OUTPUTS)


def route_activity(spark: SparkSession, root: str, cutoff=TRAIN_CUTOFF) -> DataFrame:
    rows = training_frame(Tables(spark, root))
    model = RouteActivity().fit(train_rows(rows, cutoff))
    return model.transform(rows).select(*FLIGHT_KEY, "route_freq", "is_busy_route")


def ordinal_encode(spark: SparkSession, root: str, cutoff=TRAIN_CUTOFF) -> DataFrame:
    rows = training_frame(Tables(spark, root))
    model = OrdinalEncoder(inputCols=ORDINAL_INPUTS, outputCols=ORDINAL_OUTPUTS).fit(train_rows(rows, cutoff))
    return model.transform(rows).select(*FLIGHT_KEY, *ORDINAL_OUTPUTS)


def flight_features(spark: SparkSession, root: str, cutoff=TRAIN_CUTOFF, model_path: str | None = None) -> DataFrame:
    """The 53-value input of every domestic flight; the fitted pipeline is saved when a path is given."""
    rows = training_frame(Tables(spark, root))
    model = fit_features(rows, cutoff)
    if model_path:
        model.write().overwrite().save(model_path)
    return model.transform(rows).select(*FLIGHT_KEY, "unique_key", *FEATURE_NAMES)


def chronological_split(spark: SparkSession, root: str, cutoff=TRAIN_CUTOFF) -> DataFrame:
    """Labelled flights with weather, 'train' before the cutoff and 'test' from it on."""
    rows = enriched_flights(Tables(spark, root), keep=["delay_min", "actual_dep_time"])
    labelled = with_labels(rows).where(F.col("label_delay_min").isNotNull())
    split = F.when(F.col("sched_dep_time") < to_instant(cutoff), F.lit("train")).otherwise(F.lit("test"))
    return labelled.select(*FLIGHT_KEY, split.alias("split"))


def _totals_before(totals: DataFrame, keys: list[str], bucket: timedelta) -> DataFrame:
    """(keys, time, earlier_sum, earlier_n): totals of all strictly earlier times of the same keys.

    ``totals`` has the sum and number ``n`` of each time. Running sums inside a time bucket are
    added to those of the buckets before it, so a window holds the distinct times of one bucket.
    """
    slot = F.floor(F.unix_micros("time") / F.lit(bucket // timedelta(microseconds=1)))
    totals = totals.groupBy(*keys, "time").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n")).withColumn("slot", slot)
    inside = Window.partitionBy(*keys, "slot").orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*keys).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = totals.groupBy(*keys, "slot").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n"))
    slots = slots.select(*keys, "slot", *(F.coalesce(F.sum(c).over(across), F.lit(0)).alias(f"before_{c}") for c in ("sum", "n")))
    return totals.join(slots, [*keys, "slot"]).select(
        *keys, "time", *((F.col(f"before_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(f"earlier_{c}")
                         for c in ("sum", "n")))


def time_aware_encoding_from(rows: DataFrame, k: float = SMOOTHING_K, bucket: timedelta = timedelta(days=1),
                             group_cols=("airline_name", "route"), value: str = "delay_min",
                             out: str = "time_aware_delay_enc") -> DataFrame:
    """Smoothed group delay from strictly earlier departures only.

    For a flight at t, the prior g and the group's n and m use only rows with
    a departure strictly before t and a known delay. Delays are summed per group and
    distinct time first, and the rows get their totals by a join, so no task
    holds all flights of a day.
    """
    keys = list(group_cols)
    per_time = rows.groupBy(*keys, F.col("sched_dep_time").alias("time")).agg(
        F.sum(F.col(value).cast("double")).alias("sum"), F.count(value).alias("n")).withColumn("sum", F.coalesce("sum", F.lit(0.0)))
    overall = _totals_before(per_time, [], bucket).toDF("sched_dep_time", "__all_sum", "__all_n")
    of_group = _totals_before(per_time.where(all_present(keys)), keys, bucket).toDF(*keys, "sched_dep_time", "__own_sum", "__own_n")
    both = rows.join(overall, "sched_dep_time", "left").join(of_group, [*keys, "sched_dep_time"], "left")
    n = F.coalesce("__own_n", F.lit(0)).cast("double")
    prior = F.try_divide("__all_sum", "__all_n")
    smoothed = n / (n + F.lit(float(k))) * F.try_divide("__own_sum", n) + F.lit(float(k)) / (n + F.lit(float(k))) * prior
    return both.select(*rows.columns, F.when(n == 0, prior).otherwise(smoothed).cast("double").alias(out))


def time_aware_encoding(spark: SparkSession, root: str, k: float = SMOOTHING_K) -> DataFrame:
    """The encoding of every cleaned flight. Weather adds no flights and no delays, so it isn't joined."""
    flights = with_keys(clean_flights_from(flight_table(Tables(spark, root)), keep=["delay_min"]))
    return time_aware_encoding_from(flights, k).select(*FLIGHT_KEY, "time_aware_delay_enc")


def concurrent_departures(spark: SparkSession, root: str, window: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Other cleaned departures from the same origin within the window either side (inclusive)."""
    clean = clean_flights_from(flight_table(Tables(spark, root))).select(*FLIGHT_KEY)
    counted = count_in_range(clean, key="origin_iata", time="sched_dep_time", lower=-window, upper=window,
                             out="concurrent_departures", exclude_self=True)
    return counted.select(*FLIGHT_KEY, "concurrent_departures")


def origin_stress(spark: SparkSession, root: str, window: timedelta = timedelta(hours=3)) -> DataFrame:
    """Cleaned departures from the origin in [t - window, t), from schedules only."""
    clean = clean_flights_from(flight_table(Tables(spark, root))).select(*FLIGHT_KEY)
    counted = count_in_range(clean, key="origin_iata", time="sched_dep_time", lower=-window,
                             upper=-timedelta(microseconds=1), out="origin_departures_3h")
    return counted.select(*FLIGHT_KEY, "origin_departures_3h")
