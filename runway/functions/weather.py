"""Weather bands, vectors and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds (mm, inclusive) of the rain bands, in order: none, light, moderate, heavy.
RAIN_BANDS = [(0.2, "none"), (2.5, "light"), (7.6, "moderate"), (50.0, "heavy")]
RAIN_ABOVE = "very_heavy"


def rain_intensity(precip_mm: Column) -> Column:
    """Band of a precipitation amount; a NULL amount counts as 0."""
    p = F.coalesce(precip_mm, F.lit(0.0))
    expr = None
    for bound, name in RAIN_BANDS:
        cond = p <= F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(RAIN_ABOVE))


def direction_mod(deg: Column) -> Column:
    """Wind direction folded into [0, 360)."""
    return F.pmod(deg, F.lit(360.0))


def wind_u(speed: Column, deg: Column) -> Column:
    """East-west wind component: -speed * sin(direction)."""
    return -speed * F.sin(F.radians(deg))


def wind_v(speed: Column, deg: Column) -> Column:
    """North-south wind component: -speed * cos(direction)."""
    return -speed * F.cos(F.radians(deg))


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 otherwise (NULL input gives 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def weather_index(wind: Column, precip_prob: Column, cloud: Column) -> Column:
    """0.4 wind + 0.3 precipitation probability + 0.3 cloud cover; NULL if any is NULL."""
    return F.lit(0.4) * wind + F.lit(0.3) * precip_prob + F.lit(0.3) * cloud
