"""Keys that link flights, routes and predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runway.functions.times import iso_z


def flight_key(airline_iata: Column, sched_dep: Column, origin: Column, dest: Column) -> Column:
    """'{airline IATA}_{departure yyyy-MM-ddTHH:mm:ssZ}_{origin}_{dest}'; NULL if any part is NULL.

    The key carries no flight number, so two flights can share it.
    """
    return F.concat(airline_iata, F.lit("_"), iso_z(sched_dep), F.lit("_"), origin, F.lit("_"), dest)


def route_key(origin: Column, dest: Column) -> Column:
    """Directional route 'ORIGIN-DEST'."""
    return F.concat(origin, F.lit("-"), dest)
