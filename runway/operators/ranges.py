"""Counting rows of the same key inside a time range around each row.

Rows are first counted per key and distinct time, so the range frames run over
those counts and never over the rows of a busy key. The counts are bucketed by
time and copied into every bucket that can see them; each time then sums its
range frame inside its own (key, bucket) partition, and the rows get the sum by
a join on key and time. The result is exact for any bucket width.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _micros(td: timedelta) -> int:
    return int(round(td.total_seconds() * 1_000_000))


def count_in_range(df: DataFrame, *, key: str, time: str, lower: timedelta, upper: timedelta,
                   out: str, exclude_self: bool = False,
                   bucket: timedelta = timedelta(days=1)) -> DataFrame:
    """Add ``out``: rows with the same key and time in [t + lower, t + upper], both inclusive.

    Use ``upper = -1 microsecond`` for a half-open range ending before t. With
    ``exclude_self`` the row itself is not counted (other rows at the same time
    are). Rows with a NULL key or time get NULL.
    """
    lo, hi, width = _micros(lower), _micros(upper), _micros(bucket)
    t = F.col("__t")
    per_time = (df.where(F.col(key).isNotNull() & F.col(time).isNotNull())
                .groupBy(F.col(key).alias("__k"), F.col(time).alias("__time")).agg(F.count(F.lit(1)).alias("__w"))
                .withColumn("__t", F.unix_micros("__time")))
    spread = per_time.withColumn("__b", F.explode(F.sequence(F.floor((t - F.lit(max(hi, 0))) / F.lit(width)),
                                                             F.floor((t - F.lit(min(lo, 0))) / F.lit(width)))))
    frame = Window.partitionBy("__k", "__b").orderBy("__t").rangeBetween(lo, hi)
    own = 1 if exclude_self and lo <= 0 <= hi else 0
    counted = (spread.withColumn("__n", F.coalesce(F.sum("__w").over(frame), F.lit(0)) - F.lit(own))
               .where(F.col("__b") == F.floor(t / F.lit(width))).select("__k", "__time", "__n"))
    return (df.join(counted, (F.col(key) == F.col("__k")) & (F.col(time) == F.col("__time")), "left")
            .select(*df.columns, F.col("__n").cast("bigint").alias(out)))
