"""Streams equal their batch jobs across micro-batches and a restart; chat state follows its rules."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from runway.plans import flights
from runway.streaming import chat


def _split(spark, src: str, order: str, parts: int, into: str) -> list[str]:
    """Write a table as ``parts`` files in ``order``, each in its own folder (for staged arrival)."""
    df = spark.read.parquet(src)
    bounded = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order)))
    folders = []
    for i in range(1, parts + 1):
        path = os.path.join(into, f"part{i:02d}")
        bounded.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        folders.append(path)
    return folders


def _stage(folders, upto, into):
    """Expose the first ``upto`` parts in one folder a stream can read."""
    os.makedirs(into, exist_ok=True)
    for f in folders[:upto]:
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                target = os.path.join(into, f"{os.path.basename(f)}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(f, name), target)


def _brute_dedupe(pdf: pd.DataFrame) -> set:
    kept = set()
    for mid, g in pdf.sort_values("received_at").groupby("message_id"):
        opened = None
        for t in g["received_at"]:
            if opened is None or t >= opened + pd.Timedelta(minutes=10):
                kept.add((mid, t))
                opened = t
    return kept


def test_dedupe_matches_brute_force_across_batches(spark, sf001):
    work = tempfile.mkdtemp(prefix="runway-stream-")
    parts = _split(spark, f"{sf001}/interactions.parquet", "received_at", 4, os.path.join(work, "i"))
    landing = os.path.join(work, "il")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ck")
    _stage(parts, 2, landing)
    chat.dedupe_messages(spark, sf001, output=out, checkpoint=ckpt, source=landing, max_files_per_trigger=1)
    _stage(parts, 4, landing)
    got = chat.dedupe_messages(spark, sf001, output=out, checkpoint=ckpt, source=landing, max_files_per_trigger=1)
    pdf = spark.read.parquet(f"{sf001}/interactions.parquet").select("message_id", "received_at").toPandas()
    assert {(r.message_id, pd.Timestamp(r.received_at)) for r in got.collect()} == _brute_dedupe(pdf)
