"""Rows made up for cases in which data could get lost: odd messages, empty days, taken codes, quiet streams."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from runway.functions.times import to_instant
from runway.plans import airports, monitoring
from runway.sources.tables import Tables


def test_a_rejected_upload_lists_every_reason(spark, sf0001):
    rows = [("f", "csv", "airport", i, *r, "XX", None) for i, r in enumerate([
        ("First", "QQQ1", "QQ1", "1", "1"), ("Bad", "QQQ1", "QQ1", "99", "1"), ("Later", "QQQ2", "QQ1", "1", "1")])]
    table = Tables(spark, sf0001)
    uploads = spark.createDataFrame(rows, "file_name string, file_format string, file_kind string, row_num int, name string, "
                                    "icao_code string, iata_code string, latitude_deg string, longitude_deg string, "
                                    "country_code string, city_served string")
    _, rejects = airports.load_airport_rows(uploads, table.airports)
    taken = ["ICAO code already taken by an earlier row", "IATA code already taken by an earlier row"]
    assert {r.row_num: r.reasons for r in rejects.collect()} == {1: ["Latitude must be between -90 and 90", *taken], 2: taken[1:]}


def test_a_datetime_without_a_zone_is_utc(spark):
    assert spark.range(1).select(F.unix_seconds(to_instant(datetime(2025, 1, 1)))).first()[0] == 1735689600


def test_reports_cover_all_flights_days_and_hours(spark, folder):
    from runway.plans.flights import flight_table

    tables = Tables(spark, folder)
    report = monitoring.route_delay_report(spark, folder)
    assert report.agg(F.sum("flights")).first()[0] == flight_table(tables).count()
    coverage = monitoring.weather_coverage(spark, folder)
    assert coverage.where("hours_stored + size(missing_hours) != 24").isEmpty()
    assert coverage.select("airport_iata").distinct().count() == tables.airports.select("iata_code").distinct().count()
    drift = monitoring.prediction_drift(spark, folder)
    assert drift.where("stage2_share < 0 OR stage2_share > 1 OR labelled_flights > predicted_flights").isEmpty()
    assert not drift.isEmpty()
