"""The flight, weather and enrichment jobs agree with their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from runway.plans import core_sql, enrich, flights, weather
from tests.conftest import assert_same, duck

CASES = [
    ("normalize_flight_feed", flights.normalize_flight_feed_job, core_sql.NORMALIZE_FLIGHT_FEED_SQL),
    ("check_constraints", flights.check_constraints, core_sql.CHECK_CONSTRAINTS_SQL),
    ("known_destinations", flights.known_destinations_job, core_sql.KNOWN_DESTINATIONS_SQL),
    ("ingest_flight_feeds", flights.ingest_flight_feeds, core_sql.INGEST_FLIGHT_FEEDS_SQL),
    ("exclude_airlines", flights.exclude_airlines_job, core_sql.EXCLUDE_AIRLINES_SQL),
    ("domestic_flights", flights.domestic_flights_job, core_sql.DOMESTIC_FLIGHTS_SQL),
    ("clean_flights", flights.clean_flights, core_sql.CLEAN_FLIGHTS_SQL),
    ("delay_labels", flights.delay_labels, core_sql.DELAY_LABELS_SQL),
    ("normalize_weather_feed", weather.normalize_weather_feed_job, core_sql.NORMALIZE_WEATHER_FEED_SQL),
    ("ingest_weather_feeds", weather.ingest_weather_feeds, core_sql.INGEST_WEATHER_FEEDS_SQL),
    ("weather_features", weather.weather_features, core_sql.WEATHER_FEATURES_SQL),
    ("asof_origin_weather", enrich.asof_origin_weather, core_sql.ASOF_ORIGIN_WEATHER_SQL),
    ("asof_dest_weather", enrich.asof_dest_weather, core_sql.ASOF_DEST_WEATHER_SQL),
    ("asof_weather_lookback", enrich.asof_weather_lookback, core_sql.ASOF_WEATHER_LOOKBACK_SQL),
    ("flights_with_weather", enrich.flights_with_weather, core_sql.FLIGHTS_WITH_WEATHER_SQL),
    ("run_summary", enrich.run_summary, core_sql.RUN_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)
