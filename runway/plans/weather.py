"""The hourly weather table and the nineteen weather features per reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.functions.numeric import round_half_even_scaled
from runway.functions.times import to_instant
from runway.functions.weather import direction_mod, flag, rain_intensity, wind_u, wind_v
from runway.operators.rules import failed_rules, split_by_reasons
from runway.operators.upsert import keep_by_order
from runway.sources.tables import Tables
from runway.sources.weather_feed import MEASURE_COLUMNS, WEATHER_KEY, normalize_weather_feed

TABLE_COLUMNS = WEATHER_KEY + MEASURE_COLUMNS + ["first_landed_at", "last_fetch_id"]
# Hidden ordering columns kept with a stored table so later batches can be merged.
ORDER_COLUMNS = ["__landed_at", "__fetch_id", "__day_pos", "__hour_pos"]
FEATURE_COLUMNS = MEASURE_COLUMNS + [
    "wind_speed_prev1h", "wind_speed_3h_mean", "precip_3h_sum", "visibility_3h_mean",
    "low_visibility_flag", "high_wind_flag", "high_humidity_flag", "rain_intensity", "wind_u", "wind_v",
]
WIND_OUTLIER_KMPH = 100.0


def checked_readings(payloads: DataFrame, airports: DataFrame) -> DataFrame:
    """Readings with ``reasons``: unparseable time, NULL key column, or unknown (ICAO, IATA) pair."""
    readings = normalize_weather_feed(payloads, positions=True)
    pairs = (airports.select(F.col("icao_code").alias("__icao"), F.col("iata_code").alias("__iata"))
             .distinct().withColumn("__known", F.lit(True)))
    joined = readings.join(pairs, (readings["airport_icao"] == pairs["__icao"])
                           & (readings["airport_iata"] == pairs["__iata"]), "left")
    rules = [("datetime_unparseable", F.col("datetime").isNull()),
             ("location_null", F.col("location").isNull()),
             ("airport_icao_null", F.col("airport_icao").isNull()),
             ("airport_iata_null", F.col("airport_iata").isNull()),
             ("airport_unknown", F.col("airport_icao").isNotNull() & F.col("airport_iata").isNotNull()
              & F.col("__known").isNull())]
    return joined.select(*readings.columns, failed_rules(rules).alias("reasons"))


def _as_table_rows(accepted: DataFrame) -> DataFrame:
    return accepted.select(
        *WEATHER_KEY, *MEASURE_COLUMNS,
        F.col("landed_at").alias("first_landed_at"), F.col("fetch_id").alias("last_fetch_id"),
        F.col("landed_at").alias("__landed_at"), F.col("fetch_id").alias("__fetch_id"),
        F.col("day_pos").alias("__day_pos"), F.col("hour_pos").alias("__hour_pos"))


def _merge(rows: DataFrame) -> DataFrame:
    """The latest reading per key (by landing time, then fetch id) wins all nine measures."""
    rows = rows.withColumnRenamed("first_landed_at", "__first")
    merged = keep_by_order(rows, WEATHER_KEY, ORDER_COLUMNS,
                           extra={"first_landed_at": F.min("__first")})
    return merged.select(*TABLE_COLUMNS, *ORDER_COLUMNS)


def stored_weather_from(payloads: DataFrame, airports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(weather table with hidden merge-order columns, rejected readings with reasons)."""
    accepted, rejected = split_by_reasons(checked_readings(payloads, airports))
    return _merge(_as_table_rows(accepted)), rejected


def upsert_weather_batch(current: DataFrame, payloads: DataFrame, airports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply landed payloads to a stored weather table (one that keeps the merge-order columns)."""
    accepted, rejected = split_by_reasons(checked_readings(payloads, airports))
    return _merge(current.unionByName(_as_table_rows(accepted))), rejected


def public(table: DataFrame) -> DataFrame:
    return table.select(*TABLE_COLUMNS)


def weather_table(tables: Tables) -> DataFrame:
    return public(stored_weather_from(tables.weather_payloads, tables.airports)[0])


def weather_features_from(weather: DataFrame, wind_outlier: float = WIND_OUTLIER_KMPH) -> DataFrame:
    """Nineteen features per reading, computed per airport in time order.

    Order matters: wind above the outlier limit becomes NULL, then every
    measure is forward-filled (leading NULLs stay), then the previous row's
    wind, three-row means (rounded to 3 places) and the three-row precipitation
    sum are taken, then missing precipitation becomes 0 for the rain band, the
    direction is folded into [0, 360) for the wind vector, and flags are set.
    Frames count rows, not hours. All windows share one shuffle by airport,
    whose size is bounded by the hours of the covered period.
    """
    w = Window.partitionBy("airport_iata").orderBy("datetime")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last3 = w.rowsBetween(-2, Window.currentRow)
    wind = F.col("wind_speed_kmph")
    base = weather.select("airport_iata", "airport_icao", "datetime",
                          *[c for c in MEASURE_COLUMNS if c != "wind_speed_kmph"],
                          F.when(wind <= F.lit(wind_outlier), wind).alias("wind_speed_kmph"))
    filled = base.select("airport_iata", "airport_icao", "datetime",
                         *[F.last(c, ignorenulls=True).over(running).alias(c) for c in MEASURE_COLUMNS])
    rolled = filled.select(
        "*",
        F.lag("wind_speed_kmph", 1).over(w).alias("wind_speed_prev1h"),
        round_half_even_scaled(F.avg("wind_speed_kmph").over(last3)).alias("wind_speed_3h_mean"),
        F.sum("precip_mm").over(last3).alias("precip_3h_sum"),
        round_half_even_scaled(F.avg("visibility_km").over(last3)).alias("visibility_3h_mean"))
    direction = direction_mod(F.col("wind_dir_deg"))
    speed = F.col("wind_speed_kmph")
    out = (rolled
           .withColumn("precip_mm", F.coalesce(F.col("precip_mm"), F.lit(0.0)))
           .withColumn("wind_dir_deg", direction)
           .withColumn("low_visibility_flag", flag(F.col("visibility_km") < 2))
           .withColumn("high_wind_flag", flag(speed > 50))
           .withColumn("high_humidity_flag", flag(F.col("humidity_pct") > 60))
           .withColumn("rain_intensity", rain_intensity(F.col("precip_mm")))
           .withColumn("wind_u", wind_u(speed, F.col("wind_dir_deg")))
           .withColumn("wind_v", wind_v(speed, F.col("wind_dir_deg"))))
    return out.select("airport_iata", "airport_icao", "datetime", *FEATURE_COLUMNS)


def weather_features_for(tables: Tables) -> DataFrame:
    return weather_features_from(weather_table(tables))


# ---------------------------------------------------------------- jobs

def ingest_weather_feeds(spark: SparkSession, root: str, output: str | None = None,
                         rejects: str | None = None) -> DataFrame:
    """The keyed hourly weather table; optionally written, with rejected readings."""
    t = Tables(spark, root)
    table, rejected = stored_weather_from(t.weather_payloads, t.airports)
    if output:
        table.write.mode("overwrite").parquet(output)
    if rejects:
        rejected.write.mode("overwrite").parquet(rejects)
    return public(table)


def normalize_weather_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize_weather_feed(Tables(spark, root).weather_payloads)


def upsert_weather(spark: SparkSession, root: str, cutoff="2025-07-01T00:00:00Z",
                   output: str | None = None) -> DataFrame:
    """The table of payloads landed before ``cutoff``, then the later payloads applied as one batch."""
    t = Tables(spark, root)
    c = to_instant(cutoff)
    payloads = t.weather_payloads
    current, _ = stored_weather_from(payloads.where(F.col("landed_at") < c), t.airports)
    nxt, _ = upsert_weather_batch(current, payloads.where(F.col("landed_at") >= c), t.airports)
    if output:
        nxt.write.mode("overwrite").parquet(output)
    return public(nxt)


def weather_features(spark: SparkSession, root: str) -> DataFrame:
    return weather_features_for(Tables(spark, root))
