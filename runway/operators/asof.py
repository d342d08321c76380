"""As-of join: attach to each left row the nearest (or latest earlier) right row within a tolerance.

Spark has no public as-of join, so it is composed from a union and window
functions, with no pairing of rows inside a time range:

* Left rows with the same key and time have the same match. It is looked for once
  per distinct time, so the windows hold times and readings, never the left
  rows themselves, and these get their match by a join on key and time.
* Right rows are tagged with the time bucket they fall in and copied into any
  neighbouring bucket that lies within the tolerance. Every left time then finds
  all of its candidates inside its own (key, bucket) partition, so a hot key is
  spread over many buckets instead of one task.
* Left times and right rows are unioned and ordered by time, right rows first at
  equal times. ``last(reading, ignorenulls)`` over an ascending frame gives the
  latest reading at or before each left time; the same over a descending frame
  gives the earliest reading at or after it.
* The nearer of the two wins, the earlier one on a tie, and the tolerance is
  applied. Left rows whose key or time is NULL stay unmatched.

Each right row should be unique per (key, time); the whole matched row travels
as one struct so columns of different readings never mix.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _micros(td: timedelta) -> int:
    return int(round(td.total_seconds() * 1_000_000))


def asof_join(left: DataFrame, right: DataFrame, *, left_key: str, left_time: str,
              right_key: str, right_time: str, right_columns: list[str], prefix: str,
              tolerance: timedelta, direction: str = "nearest",
              bucket: timedelta = timedelta(days=1),
              matched_time_name: str | None = None) -> DataFrame:
    """Left rows with ``prefix``-named columns of their matched right row (NULL without one).

    ``direction`` is 'nearest' (either side, the earlier on a tie) or 'backward'
    (latest right time at or before the left time). Both ends of the tolerance
    are inclusive. The left row count is kept exactly.
    """
    if direction not in ("nearest", "backward"):
        raise ValueError("direction must be 'nearest' or 'backward'")
    tol = _micros(tolerance)
    width = _micros(bucket)
    if width <= 0:
        raise ValueError("bucket must be positive")
    matched_time_name = matched_time_name or f"{prefix}{right_time}"
    left_cols = left.columns

    usable = F.col(left_key).isNotNull() & F.col(left_time).isNotNull()
    lt = F.unix_micros(F.col("__at"))
    lefts = (left.where(usable).select(F.col(left_key).alias("__k"), F.col(left_time).alias("__at")).distinct()
             .select("__k", "__at", lt.alias("__t"), F.lit(1).alias("__side"), F.floor(lt / F.lit(width)).alias("__b")))

    rt = F.unix_micros(F.col(right_time))
    reading = F.struct(F.col(right_time).alias("__time"), *[F.col(c) for c in right_columns])
    first_bucket = F.floor((rt - F.lit(tol if direction == "nearest" else 0)) / F.lit(width))
    last_bucket = F.floor((rt + F.lit(tol)) / F.lit(width))
    rights = (right.where(F.col(right_key).isNotNull() & F.col(right_time).isNotNull())
              .select(F.col(right_key).alias("__k"), rt.alias("__t"), F.lit(0).alias("__side"),
                      F.explode(F.sequence(first_bucket, last_bucket)).alias("__b"),
                      reading.alias("__r")))

    both = lefts.unionByName(rights, allowMissingColumns=True)
    part = Window.partitionBy("__k", "__b")
    up = part.orderBy("__t", "__side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = both.withColumn("__prev", F.last("__r", ignorenulls=True).over(up))
    d_prev = F.col("__t") - F.unix_micros(F.col("__prev.__time"))
    if direction == "nearest":
        down = part.orderBy(F.col("__t").desc(), "__side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        both = both.withColumn("__next", F.last("__r", ignorenulls=True).over(down))
        d_next = F.unix_micros(F.col("__next.__time")) - F.col("__t")
        take_prev = F.col("__prev").isNotNull() & (F.col("__next").isNull() | (d_prev <= d_next))
        chosen = F.when(take_prev, F.col("__prev")).otherwise(F.col("__next"))
        dist = F.when(take_prev, d_prev).otherwise(d_next)
    else:
        chosen = F.col("__prev")
        dist = d_prev
    matched = (both.where(F.col("__side") == 1)
               .select("__k", "__at", F.when(dist <= F.lit(tol), chosen).alias("__m")))

    joined = left.join(matched, (F.col(left_key) == F.col("__k")) & (F.col(left_time) == F.col("__at")), "left")
    return joined.select(*left_cols, F.col("__m.__time").alias(matched_time_name),
                         *[F.col(f"__m.{c}").alias(f"{prefix}{c}") for c in right_columns])
