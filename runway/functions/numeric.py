"""Numeric cleaning: NaN handling, decimal parsing and feature sanitising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runway.functions.text import strip


def nan_to_null(x: Column) -> Column:
    """NaN is a missing value; Spark would otherwise compare it as larger than any number."""
    return F.when(~F.isnan(x), x)


def finite_or_null(x: Column) -> Column:
    """NULL for NaN and for positive or negative infinity."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def parse_number(text: Column) -> Column:
    """Decimal text as a double; unparseable text, NaN and infinities give NULL."""
    s = strip(text)
    return F.when(s.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"),
                  finite_or_null(s.try_cast("double")))


def sanitize(x: Column) -> Column:
    """Model inputs: NULL, NaN and infinities become 0.0; everything is a double.

    One comparison does it, as NaN is larger than infinity in Spark.
    """
    d = x.cast("double")
    return F.when(F.abs(d) < F.lit(float("inf")), d).otherwise(F.lit(0.0))


def round_half_even_scaled(x: Column, places: int = 3) -> Column:
    """Round by scaling, rounding half to even, and scaling back (NumPy's rule)."""
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)
