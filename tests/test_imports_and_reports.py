"""Uploaded files of all shapes, the monitoring reports, and models whose stages share features. All rows are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from runway.plans import airports, monitoring, monitoring_sql
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("job,sql", [(monitoring.scoring_run_report, monitoring_sql.SCORING_RUN_REPORT_SQL),
                                     (monitoring.airport_disruptions, monitoring_sql.AIRPORT_DISRUPTIONS_SQL)])
def test_reports_match_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)


def test_disruptions_are_unbroken_runs_of_late_days(spark):
    delays = [5 + i % 2 for i in range(20)] + [60, 90, 5, 200, 5]
    rows = [("AAA", i, float(d), int(d > 60)) for i, d in enumerate(delays) for _ in range(2)]
    flights = spark.createDataFrame(rows, "origin_iata string, n int, label_delay_min double, is_severe int").withColumn(
        "sched_dep_time", F.expr("timestamp'2025-01-01 23:00:00' + make_interval(0, 0, 0, n)"))
    found = monitoring.disruptions(flights).orderBy("start_day").collect()
    assert [(str(r.start_day), str(r.end_day), r.flights, r.mean_delay_min, r.severe_share) for r in found] == [
        ("2025-01-21", "2025-01-22", 4, 75.0, 0.5), ("2025-01-24", "2025-01-24", 2, 200.0, 1.0)]
    assert found[0].usual_delay_min == 5.5


@pytest.fixture
def uploads(tmp_path):
    folder = tmp_path / "uploads"
    folder.mkdir()
    (folder / "a.csv").write_text(' ICAO  Code ,Name,"iata code",Longitude_Deg,latitude  deg,remark\r\n'
                                  'zzaa,"North, ""Old""\nField",z1a,7.5,1,x\r\nzzab,,z1b,500,1\r\n', encoding="utf-8")
    (folder / "B.JSON").write_text(json.dumps({"name": "One", "icao_code": "ZZAC", "iata_code": "Z1C", "latitude_deg": 3,
                                               "longitude_deg": 4.5, "country_code": "GH"}))
    (folder / "c.json").write_text(json.dumps([{"icao": "zzaa", "city_served": "Early"}, {"city_served": "Late", "icao": " zzaa"}]))
    (folder / "d.csv").write_text("City Served,ICAO,airport name\nThere,ZZAC,\n")
    (folder / "notes.txt").write_text("name\nnothing\n")
    return str(folder)


def test_import_adds_airports_then_cities_and_keeps_rejects(spark, uploads, tmp_path, sf001):
    stored = spark.read.parquet(f"{sf001}/airports.parquet")
    table = airports.import_upload_files(stored, uploads, output=f"{tmp_path}/table", rejects=f"{tmp_path}/rejects")
    new = {r.icao_code: (r.iata_code, r.city, r.country_code) for r in table.where("icao_code LIKE 'ZZA%'").collect()}
    assert new == {"ZZAA": ("Z1A", "Late", "NG"), "ZZAC": ("Z1C", "There", "GH")} and table.count() == stored.count() + 2
    bad = spark.read.parquet(f"{tmp_path}/rejects/records").collect()
    assert [(r.file_name, r.row_num, r.reasons) for r in bad] == [
        ("a.csv", 2, ["Name is required", "Longitude must be between -180 and 180"])]
    assert spark.read.parquet(f"{tmp_path}/rejects/files").count() == 1
