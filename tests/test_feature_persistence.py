"""Fitted feature pipelines save and reload with identical output, and fit only on training rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from runway.plans import features
from runway.sources.tables import Tables
from tests.conftest import rows_of


def test_flight_features_round_trip(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="runway-fp-"), "pipeline")
    out = features.flight_features(spark, sf001, model_path=path)
    rows = features.training_frame(Tables(spark, sf001))
    again = PipelineModel.load(path).transform(rows).select(*out.columns)
    assert rows_of(out.collect()) == rows_of(again.collect())


def test_encodings_ignore_rows_after_cutoff(spark, sf001):
    rows = features.training_frame(Tables(spark, sf001))
    cutoff = "2025-10-01T00:00:00Z"
    base = features.fit_features(rows, cutoff).transform(rows)
    changed = rows.withColumn("delay_min", F.when(F.col("sched_dep_time") >= F.lit("2025-10-01").cast("timestamp"),
                                                  F.lit(999)).otherwise(F.col("delay_min")))
    other = features.fit_features(changed, cutoff).transform(rows)
    assert rows_of(base.collect()) == rows_of(other.collect())
