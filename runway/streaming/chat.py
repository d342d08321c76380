"""The chat bot's message log as a stream without redeliveries.

Per message id, the first delivery opens a ten-minute period; later
deliveries inside it are dropped (without extending it) and one at or after
its end opens a new period. The open periods live in ``applyInPandasWithState``
and expire by event time. Ids share a state in groups, as most are delivered
once or twice and a Python call for each would cost far more than its rows.
"""

from __future__ import annotations

from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from runway.session import scratch_path
from runway.sources import schemas
from runway.sources.tables import stream_path
from runway.streaming.tables import _run, file_stream

PERIOD = timedelta(minutes=10)
MESSAGE_GROUPS = 1024
MESSAGE_COLUMNS = ["message_id", "user_id", "sent_at", "received_at", "msg_type", "button_id", "body"]


def _dedupe_groups(period_us: int):
    def run(key, frames, state):
        if state.hasTimedOut:
            state.remove()
            return
        opened = dict(zip(*state.get)) if state.exists else {}
        rows = pd.concat(list(frames), ignore_index=True).sort_values("received_at", kind="stable")
        micros = rows["received_at"].astype("datetime64[us]").astype("int64")
        keep = []
        for i, message, t in zip(rows.index, rows["message_id"], micros):
            if message not in opened or t >= opened[message] + period_us:
                keep.append(i)
                opened[message] = t
        # No later row is older than the watermark, so periods that ended before it can't drop any.
        ended = state.getCurrentWatermarkMs() * 1000 - period_us
        opened = {message: t for message, t in opened.items() if t > ended}
        if opened:
            state.update((list(opened), list(opened.values())))
            state.setTimeoutTimestamp((max(opened.values()) + period_us) // 1000 + 1)
        elif state.exists:
            state.remove()
        if keep:
            yield rows.loc[keep, MESSAGE_COLUMNS]
    return run


def dedupe_stream(messages: DataFrame, period: timedelta = PERIOD, lateness: str = "10 minutes") -> DataFrame:
    """Drop redeliveries of a message id inside the ten-minute period its kept delivery opened."""
    period_us = int(period.total_seconds() * 1_000_000)
    return (messages.withWatermark("received_at", lateness)
            .withColumn("message_group", F.pmod(F.xxhash64("message_id"), F.lit(MESSAGE_GROUPS)))
            .groupBy("message_group")
            .applyInPandasWithState(_dedupe_groups(period_us), schemas.INTERACTIONS,
                                    "message_ids array<string>, opened array<long>", "append",
                                    GroupStateTimeout.EventTimeTimeout))


def dedupe_messages(spark: SparkSession, root: str, output: str | None = None, checkpoint: str | None = None,
                    source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Kept interactions after redelivery removal, from a stream over the message log."""
    output = output or scratch_path(spark, "deduped-messages")
    checkpoint = checkpoint or scratch_path(spark, "deduped-messages-checkpoint")
    stream = file_stream(spark, source or stream_path(root, "interactions"), schemas.INTERACTIONS,
                         max_files_per_trigger)
    _run(dedupe_stream(stream).writeStream.format("parquet").outputMode("append").option("path", output), checkpoint)
    return spark.read.schema(schemas.INTERACTIONS).parquet(output)
