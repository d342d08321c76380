"""Golden cases on small built rows: weather features, the as-of join and boundary rules."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from runway.functions.text import shorten
from runway.functions.times import parse_iso_utc, time_block
from runway.functions.verdict import delay_verdict
from runway.functions.weather import rain_intensity, wind_u, wind_v
from runway.operators.asof import asof_join
from runway.operators.upsert import keep_by_order, upsert_latest
from runway.plans import enrich
from runway.plans.flights import with_labels
from runway.plans.weather import weather_features_from

DAY = datetime(2025, 3, 1)


def _weather(spark):
    rows = [(DAY.replace(hour=6), 10.0, None, 10.0), (DAY.replace(hour=7), 120.0, 0.2, None),
            (DAY.replace(hour=8), 55.0, 2.5, 1.5), (DAY.replace(hour=12), 100.0, None, 2.0)]
    df = spark.createDataFrame(rows, "datetime timestamp, wind_speed_kmph double, precip_mm double, visibility_km double")
    cols = {"airport_iata": F.lit("LOS"), "airport_icao": F.lit("DNMM"), "precip_prob_pct": F.lit(10.0),
            "wind_dir_deg": F.lit(90.0), "temp_c": F.lit(25.0), "humidity_pct": F.lit(50.0),
            "pressure_mb": F.lit(1010.0), "cloud_cover_pct": F.lit(20.0)}
    return df.withColumns(cols)


def test_weather_features_golden(spark):
    out = weather_features_from(_weather(spark)).orderBy("datetime").collect()
    assert [r.wind_speed_kmph for r in out] == [10.0, 10.0, 55.0, 100.0]
    assert [r.wind_speed_prev1h for r in out] == [None, 10.0, 10.0, 55.0]
    assert [r.wind_speed_3h_mean for r in out] == [10.0, 10.0, 25.0, 55.0]
    assert [None if r.precip_3h_sum is None else round(r.precip_3h_sum, 6) for r in out] == [None, 0.2, 2.7, 5.2]
    assert [r.visibility_3h_mean for r in out] == [10.0, 10.0, 7.167, 4.5]
    assert [r.rain_intensity for r in out] == ["none", "none", "light", "light"]
    assert [r.high_wind_flag for r in out] == [0, 0, 1, 1]
    assert [r.low_visibility_flag for r in out] == [0, 0, 1, 0]


def test_nearest_asof_golden(spark):
    readings = weather_features_from(_weather(spark)).where(F.hour("datetime").isin(6, 7, 8, 12))
    deps = [(3, 59), (4, 0), (6, 30), (6, 31), (10, 0), (14, 0), (14, 1)]
    flights = spark.createDataFrame([(f"F{i}", "LOS", DAY.replace(hour=h, minute=m)) for i, (h, m) in enumerate(deps)]
                                    + [("FN", "LOS", None), ("FX", None, DAY)],
                                   "flight_id string, origin_iata string, sched_dep_time timestamp")
    out = asof_join(flights, readings, left_key="origin_iata", left_time="sched_dep_time", right_key="airport_iata",
                    right_time="datetime", right_columns=["wind_speed_kmph"], prefix="origin_",
                    tolerance=timedelta(hours=2), bucket=timedelta(hours=3))
    got = {r.flight_id: (r.origin_datetime.hour if r.origin_datetime else None) for r in out.collect()}
    assert got == {"F0": None, "F1": 6, "F2": 6, "F3": 7, "F4": 8, "F5": 12, "F6": None, "FN": None, "FX": None}


def test_boundaries(spark):
    df = spark.createDataFrame([(h,) for h in [0, 1, 5, 6, 11, 12, 17, 18, 23]], "h int")
    assert [r[0] for r in df.select(time_block(F.col("h"))).collect()] == [
        None, "Night", "Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening"]
    p = spark.createDataFrame([(x,) for x in [None, 0.2, 0.21, 2.5, 7.6, 50.0, 50.1]], "p double")
    assert [r[0] for r in p.select(rain_intensity(F.col("p"))).collect()] == [
        "none", "none", "light", "light", "moderate", "heavy", "very_heavy"]
    w = spark.createDataFrame([(d,) for d in [0.0, 90.0, 450.0, -90.0]], "d double")
    uv = [(round(r[0], 9) + 0.0, round(r[1], 9) + 0.0) for r in
          w.select(wind_u(F.lit(10.0), F.pmod("d", F.lit(360.0))), wind_v(F.lit(10.0), F.pmod("d", F.lit(360.0)))).collect()]
    assert uv == [(0.0, -10.0), (-10.0, 0.0), (-10.0, 0.0), (10.0, 0.0)]
    t = spark.createDataFrame([("2025-10-17t11:20:00.000",), ("junk",)], "s string")
    assert [r[0] for r in t.select(parse_iso_utc(F.col("s"))).collect()] == [datetime(2025, 10, 17, 11, 20), None]
    v = spark.createDataFrame([(1, 0), (2, 0), (2, 1), (None, None)], "s int, p int")
    assert [r[0] for r in v.select(delay_verdict(F.col("s"), F.col("p"))).collect()] == [
        "ON_TIME", "MINOR_DELAY", "SEVERE_DELAY", "NO_PREDICTION"]
    lab = spark.createDataFrame([(d,) for d in [15, 16, 30, 31]], "delay_min int").withColumns(
        {"actual_dep_time": F.lit(None).cast("timestamp"), "sched_dep_time": F.lit(None).cast("timestamp")})
    assert [(r.is_delayed, r.is_severe) for r in with_labels(lab).collect()] == [(0, 0), (1, 0), (1, 0), (1, 1)]
    s = spark.createDataFrame([("x" * 19,), ("y" * 20,)], "s string")
    assert [r[0] for r in s.select(shorten(F.col("s"))).collect()] == ["x" * 19, "y" * 16 + "..."]


def test_upsert_newer_null_wins_and_is_idempotent(spark):
    cur = spark.createDataFrame([("F1", 20, 1)], "k string, delay int, seq long")
    inc = spark.createDataFrame([("F1", None, 2), ("F2", 5, 3)], "k string, delay int, seq long")
    once = upsert_latest(cur, inc, ["k"], ["seq"])
    twice = upsert_latest(once, inc, ["k"], ["seq"])
    assert sorted(map(tuple, once.collect())) == [("F1", None, 2), ("F2", 5, 3)]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    first = keep_by_order(inc.unionByName(cur), ["k"], ["seq"], latest=False)
    assert sorted(map(tuple, first.collect())) == [("F1", 20, 1), ("F2", 5, 3)]


def test_run_summary_chooses_the_newest_record_without_columns_it_does_not_count(spark, sf0001):
    plan = enrich.run_summary(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "sched_arr_time" in plan and "actual_arr_time" not in plan
