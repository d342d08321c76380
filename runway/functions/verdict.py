"""The traveller-facing verdict of a stored prediction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def delay_verdict(stage: Column, prediction: Column) -> Column:
    """(1, 0) on time, (2, 0) under 30 minutes late, (2, 1) 30 minutes or more, else none."""
    return (F.when((stage == 1) & (prediction == 0), F.lit("ON_TIME"))
            .when((stage == 2) & (prediction == 0), F.lit("MINOR_DELAY"))
            .when((stage == 2) & (prediction == 1), F.lit("SEVERE_DELAY"))
            .otherwise(F.lit("NO_PREDICTION")))
