"""Text cleaning for uploaded files and feed codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Leading or trailing runs of tab, line feed, vertical tab, form feed, carriage return
# and Unicode space separators (which include the plain space).
WHITESPACE_EDGES = r"^[\t\n\x0B\f\r\p{Z}]+|[\t\n\x0B\f\r\p{Z}]+$"


def strip(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks, Unicode spaces)."""
    return F.regexp_replace(text, WHITESPACE_EDGES, "")


def strip_or_null(text: Column) -> Column:
    """Stripped text, with empty text as NULL."""
    s = strip(text)
    return F.when(s != "", s)


def is_blank(text: Column) -> Column:
    """True when the text is NULL or only white space."""
    return text.isNull() | (strip(text) == "")


def clean_code(text: Column) -> Column:
    """Airport or airline code as stored: stripped and upper-cased."""
    return F.upper(strip(text))


def city_key(text: Column) -> Column:
    """A city name compared without case or surrounding space."""
    return F.lower(strip(text))


def shorten(label: Column, limit: int = 20, keep: int = 16) -> Column:
    """Labels of ``limit`` or more characters become the first ``keep`` plus '...'."""
    return F.when(F.length(label) >= limit,
                  F.concat(F.substring(label, 1, keep), F.lit("..."))).otherwise(label)
