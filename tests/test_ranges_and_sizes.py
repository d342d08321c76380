"""Range counts on built rows, and the planned size of fitted tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F
from runway.operators.ranges import count_in_range
from runway.plans.enrich import stored_with_weather
from runway.plans.features import FEATURE_NAMES, FeatureVector
from runway.plans.flights import CLEAN_COLUMNS
from runway.plans.weather import FEATURE_COLUMNS

MINUTE = timedelta(minutes=1)


def _departures(spark):
    midnight = datetime(2025, 3, 2)
    minutes = [-31, -30, 0, 0, 30, 31]
    rows = [(i, "AAA", midnight + m * MINUTE) for i, m in enumerate(minutes)]
    return spark.createDataFrame(rows + [(6, "BBB", midnight), (7, None, midnight), (8, "AAA", None)],
                                 "id int, origin string, at timestamp")


def test_both_edges_count_and_the_row_itself_does_not(spark):
    out = count_in_range(_departures(spark), key="origin", time="at", lower=-30 * MINUTE, upper=30 * MINUTE,
                         out="n", exclude_self=True)
    assert {r.id: r.n for r in out.collect()} == {0: 1, 1: 3, 2: 3, 3: 3, 4: 3, 5: 1, 6: 0, 7: None, 8: None}


def test_half_open_range_leaves_out_rows_at_the_same_time(spark):
    out = count_in_range(_departures(spark), key="origin", time="at", lower=-30 * MINUTE,
                         upper=-timedelta(microseconds=1), out="n")
    assert {r.id: r.n for r in out.collect()} == {0: 0, 1: 1, 2: 1, 3: 1, 4: 2, 5: 1, 6: 0, 7: None, 8: None}


def test_stored_flights_of_one_busy_route_lie_in_even_parts(spark):
    # invented flights, all at the same time on one route
    times = {"sched_dep_time": "timestamp'2025-03-02 10:00:00'", "sched_arr_time": "timestamp'2025-03-02 11:00:00'"}
    text = {"flight_id": "concat('F', id)", "origin_iata": "'LOS'", "dest_iata": "'ABV'", "sched_dep_hour": "10", **times}
    flights = spark.range(8000).selectExpr(*(f"{text.get(c, repr('X'))} AS {c}" for c in CLEAN_COLUMNS))
    readings = spark.range(1).selectExpr("'LOS' AS airport_iata", "timestamp'2025-03-02 09:30:00' AS datetime",
                                         *(f"1.0D AS {c}" for c in FEATURE_COLUMNS))
    found = stored_with_weather(flights, readings)
    parts = [r["count"] for r in found.groupBy(F.input_file_name()).count().collect()]
    assert sum(parts) == found.where("origin_temp_c = 1 AND dest_temp_c IS NULL").count() == 8000
    assert len(parts) == 4 * spark.sparkContext.defaultParallelism and max(parts) < 2 * min(parts)


def test_feature_vector_has_the_finite_values_of_the_columns(spark):
    odd = ["NULL", "double('NaN')", "double('Infinity')", "double('-Infinity')", "-2.5D", "id"]
    codes = {"airline_name": "airline_name_code", "origin_rain_intensity": "origin_rain_intensity_code",
             "dest_rain_intensity": "dest_rain_intensity_code"}
    rows = spark.range(3).selectExpr(*(f"{odd[i % 6]} AS {codes.get(c, c)}" for i, c in enumerate(FEATURE_NAMES)))
    vectors = FeatureVector("vector").transform(rows).select("features")
    columns = FeatureVector("columns").transform(rows)
    assert [tuple(r.features) for r in vectors.collect()] == [tuple(r) for r in columns.collect()]
    assert all(x not in (None, float("inf"), float("-inf")) and x == x for r in columns.collect() for x in r)
