"""Conversation state of each chat user, from the message log read as a stream.

A user's button presses write the state: the step and the chosen origin,
destination, airline and time. A write ten minutes or more after the previous one
starts from an empty state; texts and paging buttons change nothing and do not
extend the session. Picking a time writes only if the chosen flight has a stored
prediction, which is looked up for all picks at once.

Messages are folded in the order in which they were sent, whatever the order in
which they arrive. The presses of a day are therefore kept with each user's state
and folded again when another one comes in. Presses with ten minutes or more
between them can't influence each other, so each such stretch is folded on its own and
even a very active user is spread over many tasks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.plans.flights import flight_table
from runway.plans.predictions import prediction_table
from runway.plans.serving import answers_from
from runway.session import scratch_path, stored
from runway.sources import schemas
from runway.sources.tables import Tables, stream_path
from runway.streaming.chat import PERIOD, dedupe_stream
from runway.streaming.tables import _run, file_stream
from runway.streaming.versions import PartedTable

STEPS = {"btn_yes": "SELECTING_ORIGIN", "btn_no": "IDLE", "sel_origin_": "SELECTING_DESTINATION",
         "sel_dest_": "SELECTING_AIRLINE", "sel_airline_": "SELECTING_TIME", "sel_time_": "IDLE"}
CHOICES = {"origin": "sel_origin_", "destination": "sel_dest_", "airline": "sel_airline_", "chosen_time": "sel_time_"}
STATE_COLUMNS = ["user_id", "step", *CHOICES, "last_write_at", "expires_at"]
KEPT = timedelta(days=1)
USER_PARTS = 64
_STATE = "struct<step:string,origin:string,destination:string,airline:string,chosen_time:string,last_write_at:timestamp>"


def state_presses(messages: DataFrame) -> DataFrame:
    """(user_id, sent_at, message_id, button, value) of the presses that can write the state, each once."""
    button = F.coalesce(*(F.when(F.col("button_id").startswith(b) if b.endswith("_") else F.col("button_id") == b, F.lit(b))
                          for b in STEPS))
    pressed = messages.select("user_id", "sent_at", "message_id", "button_id", button.alias("button"))
    value = F.when(F.col("button").endswith("_"), F.translate(F.expr("substring(button_id, length(button) + 1)"), "_", " "))
    return (pressed.where(F.col("button").isNotNull() & F.col("user_id").isNotNull())
            .select("user_id", "sent_at", "message_id", "button", value.alias("value")).distinct())


def _in_stretches(presses: DataFrame, period: timedelta) -> DataFrame:
    """The presses with ``stretch``, the start of the run of presses without a gap of ``period`` around them.

    Presses in the same slot of one period have no such gap, so gaps are looked for between slots only.
    """
    slot = F.expr(f"unix_micros(sent_at) div {period // timedelta(microseconds=1)}")
    slots = presses.groupBy("user_id", slot.alias("slot")).agg(F.min("sent_at").alias("first"), F.max("sent_at").alias("last"))
    order = Window.partitionBy("user_id").orderBy("slot")
    previous = F.lag("last").over(order)
    starts = slots.withColumn("start", F.when(previous.isNull() | (F.col("first") >= previous + F.lit(period)), F.col("first")))
    starts = starts.select("user_id", "slot", F.last("start", ignorenulls=True).over(order).alias("stretch"))
    return presses.withColumn("slot", slot).join(starts, ["user_id", "slot"]).drop("slot")


def _with_answers(presses: DataFrame, flights: DataFrame, airports: DataFrame, history: DataFrame) -> DataFrame:
    """The presses with ``answered``: whether a time pick, with the choices before it, leads to a stored prediction."""
    earlier = (Window.partitionBy("user_id", "stretch").orderBy("sent_at", "message_id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    chosen = {name: F.last(F.when(F.col("button") == button, F.col("value")), ignorenulls=True).over(earlier)
              for name, button in CHOICES.items() if name != "chosen_time"}
    pick = F.concat_ws("|", "user_id", "message_id", F.unix_micros("sent_at"))
    presses = presses.withColumn("pick", F.when(F.col("button") == "sel_time_", pick))
    asked = (presses.withColumns(chosen).where("pick is not null and origin is not null and destination is not null and airline is not null")
             .select(F.col("pick").alias("request_id"), F.col("sent_at").alias("asked_at"), F.col("origin").alias("origin_city"),
                     F.col("destination").alias("dest_city"), F.col("airline").alias("airline_name"), F.col("value").alias("dep_time")))
    answered = (answers_from(asked, flights, airports, history).where("verdict != 'NO_PREDICTION'")
                .select(F.col("request_id").alias("pick"), F.lit(True).alias("answered")))
    return presses.join(answered, "pick", "left").drop("pick")


def _next(period: timedelta):
    """The state after one press."""
    def after(state: Column, press: Column) -> Column:
        open_ = F.coalesce(press["sent_at"] < state["last_write_at"] + F.lit(period), F.lit(False))
        complete = open_ & state["origin"].isNotNull() & state["destination"].isNotNull() & state["airline"].isNotNull()
        step = F.element_at(F.create_map(*(F.lit(x) for pair in STEPS.items() for x in pair)), press["button"])
        choices = [F.when(press["button"] == button, press["value"]).when(open_, state[name]).alias(name)
                   for name, button in CHOICES.items()]
        written = F.struct(step.alias("step"), *choices, press["sent_at"].alias("last_write_at"))
        return F.when((press["button"] != "sel_time_") | (complete & press["answered"]), written).otherwise(state)
    return after


def fold_presses(presses: DataFrame, flights: DataFrame, airports: DataFrame, history: DataFrame,
                 period: timedelta = PERIOD) -> DataFrame:
    """Per user: the state after all presses (NULL if none wrote it) and ``presses``, those that later ones may be folded with.

    These are the presses of the user's last day and of the stretch that holds the last write.
    """
    presses = _in_stretches(presses, period)
    ordered = F.array_sort(F.collect_list(F.struct("sent_at", "message_id", "button", "value",
                                                   F.coalesce("answered", F.lit(False)).alias("answered"))))
    folded = (_with_answers(presses, flights, airports, history).groupBy("user_id", "stretch").agg(ordered.alias("run"))
              .select("user_id", "stretch", F.element_at("run", -1)["sent_at"].alias("newest"),
                      F.aggregate("run", F.lit(None).cast(_STATE), _next(period)).alias("state")))
    written = F.when(F.col("state.last_write_at").isNotNull(), F.col("stretch"))
    users = folded.groupBy("user_id").agg(F.max_by("state", written).alias("state"), F.max(written).alias("written"),
                                          F.max("newest").alias("newest"))
    since = users.select("user_id", F.least("written", F.col("newest") - F.lit(KEPT)).alias("since"))
    kept = (presses.join(since, "user_id").where("sent_at >= since").groupBy("user_id")
            .agg(F.collect_list(F.struct("sent_at", "message_id", "button", "value")).alias("presses")))
    return users.join(kept, "user_id").select(
        "user_id", "state.*", (F.col("state.last_write_at") + F.lit(period)).alias("expires_at"), "presses")


def session_state(spark: SparkSession, root: str, table_dir: str | None = None, checkpoint: str | None = None,
                  source: str | DataFrame | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each user's current conversation state; the same however the log is split into micro-batches.

    A message may arrive up to a day after later ones of its user. Users are spread over
    64 parts of the stored table, of which a micro-batch rewrites those with new presses.
    """
    t = Tables(spark, root)
    flights, history = stored(flight_table(t), "session-flights"), stored(prediction_table(t), "session-predictions")
    table = PartedTable(spark, table_dir or scratch_path(spark, "session-state"),
                        F.pmod(F.xxhash64("user_id"), F.lit(USER_PARTS)))
    stream = dedupe_stream(file_stream(spark, source or stream_path(root, "interactions"), schemas.INTERACTIONS,
                                       max_files_per_trigger))

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Stored, as each reading of the batch would run the stateful removal of redeliveries again.
        new = stored(state_presses(batch), "session-presses")
        parts = table.touched(new)
        if not parts:
            return
        before = table.read(before=batch_id, parts=parts)
        if before is not None:
            new = before.select("user_id", F.inline("presses")).unionByName(new).distinct()
        table.write(fold_presses(new, flights, t.airports, history), parts, batch_id)

    _run(stream.writeStream.foreachBatch(apply), checkpoint or scratch_path(spark, "session-state-checkpoint"))
    latest = table.read()
    if latest is None:
        latest = fold_presses(state_presses(spark.createDataFrame([], schemas.INTERACTIONS)), flights, t.airports, history)
    return latest.where("last_write_at is not null").select(*STATE_COLUMNS)
