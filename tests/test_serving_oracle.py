"""Traveller-facing jobs agree with their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from runway.plans import serving, serving_sql
from tests.conftest import assert_same, duck

CASES = [
    ("search_schedule", serving.search_schedule, serving_sql.SEARCH_SCHEDULE_SQL),
    ("upcoming_flights", serving.upcoming_flights, serving_sql.UPCOMING_FLIGHTS_SQL),
    ("schedule_with_airports", serving.schedule_with_airports, serving_sql.SCHEDULE_WITH_AIRPORTS_SQL),
    ("route_airlines", serving.route_airlines, serving_sql.ROUTE_AIRLINES_SQL),
    ("airline_departure_times", serving.airline_departure_times, serving_sql.AIRLINE_DEPARTURE_TIMES_SQL),
    ("first_matching_flight", serving.first_matching_flight, serving_sql.FIRST_MATCHING_FLIGHT_SQL),
    ("lookup_predictions", serving.lookup_predictions, serving_sql.LOOKUP_PREDICTIONS_SQL),
    ("answer_requests", serving.answer_requests, serving_sql.ANSWER_REQUESTS_SQL),
    ("paginate_options", serving.paginate_options, serving_sql.PAGINATE_OPTIONS_SQL),
    ("build_route_menus", serving.build_route_menus, serving_sql.BUILD_ROUTE_MENUS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)
