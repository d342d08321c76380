"""Time parsing and formatting. Every result is a UTC instant or UTC text."""

from __future__ import annotations

from datetime import timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 text as the feeds send it: 'T' or 't' between date and time,
# an optional fraction and an optional trailing 'Z'.
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"

ISO_Z_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
ISO_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def parse_iso_utc(text: Column) -> Column:
    """Parse feed timestamps as UTC; missing, empty or malformed text gives NULL.

    Text without a zone is read as UTC whatever the session zone is, by
    appending 'Z' before the cast.
    """
    up = F.upper(text)
    zoned = F.when(up.endswith("Z"), up).otherwise(F.concat(up, F.lit("Z")))
    return F.when(up.rlike(ISO_PATTERN), zoned.try_cast("timestamp"))


def parse_day_hour(day_text: Column, hour_text: Column) -> Column:
    """'yyyy-MM-dd' plus 'HH:mm:ss' as a UTC instant, NULL when either is malformed."""
    joined = F.concat(day_text, F.lit(" "), hour_text, F.lit("Z"))
    return F.when(
        day_text.rlike(r"^\d{4}-\d{2}-\d{2}$") & hour_text.rlike(r"^\d{2}:\d{2}:\d{2}$"),
        F.try_to_timestamp(joined, F.lit("yyyy-MM-dd HH:mm:ssX")))


def iso_z(ts: Column) -> Column:
    """Instant as 'yyyy-MM-ddTHH:mm:ssZ' (seconds precision), the flight-key format."""
    return F.date_format(ts, ISO_Z_FORMAT)


def iso_micros(ts: Column) -> Column:
    """Instant as ISO-8601 UTC text with microseconds, lossless for round trips."""
    return F.date_format(ts, ISO_MICROS_FORMAT)


def hhmm(ts: Column) -> Column:
    """Time of day as 'HH:mm' in UTC."""
    return F.date_format(ts, "HH:mm")


def month_name(ts: Column) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(ts, "MMMM")


def weekday_name(ts: Column) -> Column:
    """Full English weekday name, e.g. 'Wednesday'."""
    return F.date_format(ts, "EEEE")


def time_block(hour: Column, midnight: str | None = None) -> Column:
    """Part of day for an hour 0-23.

    Hours 1-5 are Night, 6-11 Morning, 12-17 Afternoon and 18-23 Evening.
    Hour 0 falls outside the bins and is NULL unless ``midnight`` names a block.
    """
    block = (F.when((hour >= 1) & (hour <= 5), F.lit("Night"))
             .when((hour >= 6) & (hour <= 11), F.lit("Morning"))
             .when((hour >= 12) & (hour <= 17), F.lit("Afternoon"))
             .when((hour >= 18) & (hour <= 23), F.lit("Evening")))
    if midnight is not None:
        block = F.when(hour == 0, F.lit(midnight)).otherwise(block)
    return block


def minutes_between(later: Column, earlier: Column) -> Column:
    """Signed minutes from ``earlier`` to ``later``, fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000.0)


def to_instant(value) -> Column:
    """A literal instant from ISO text or a datetime, read as UTC."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return parse_iso_utc(F.lit(value))
    if getattr(value, "tzinfo", None) is None and hasattr(value, "hour"):
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")


def hour_of(ts: Column) -> Column:
    """Hour 0-23 in UTC."""
    return F.hour(ts)
