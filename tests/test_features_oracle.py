"""Encodings, the feature vector and congestion counts agree with their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from runway.plans import features, features_sql
from tests.conftest import assert_same, duck

CASES = [
    ("smoothed_delay_encoding", features.smoothed_delay_encoding, features_sql.SMOOTHED_DELAY_ENCODING_SQL),
    ("target_mean_encoding", features.target_mean_encoding, features_sql.TARGET_MEAN_ENCODING_SQL),
    ("route_activity", features.route_activity, features_sql.ROUTE_ACTIVITY_SQL),
    ("ordinal_encode", features.ordinal_encode, features_sql.ORDINAL_ENCODE_SQL),
    ("flight_features", features.flight_features, features_sql.FLIGHT_FEATURES_SQL),
    ("chronological_split", features.chronological_split, features_sql.CHRONOLOGICAL_SPLIT_SQL),
    ("time_aware_encoding", features.time_aware_encoding, features_sql.TIME_AWARE_ENCODING_SQL),
    ("concurrent_departures", features.concurrent_departures, features_sql.CONCURRENT_DEPARTURES_SQL),
    ("origin_stress", features.origin_stress, features_sql.ORIGIN_STRESS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)
