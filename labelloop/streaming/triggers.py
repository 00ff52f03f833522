"""Retraining triggers from annotation webhooks, debounced per project.

An ``ANNOTATION_CREATED`` event fires when its project has at least
``min_annotations`` distinct annotated tasks so far and the project's last
firing is at least ``debounce_s`` seconds earlier.  The count never resets
and suppressed events do not move the clock.

Which task is new is state of the stream itself: a de-duplication by
``(project, task)`` lets the first event of each task through, and Spark
keeps the known tasks in its checkpointed state store, so a micro-batch
touches only the tasks it holds.  The per-project count and last firing are
a small table versioned by micro-batch beside the sink; a batch reads the
version of the batch before it and writes its own, so a replayed batch
recomputes the same result.  Inside a batch the count is a running sum over
new tasks; only the debounce, which depends on earlier firings, runs per
project in ``applyInPandas`` over that batch's candidate events.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labelloop.sources.annotations import parse_webhooks
from labelloop.streaming.sinks import read_batches, write_batch

CREATED = "ANNOTATION_CREATED"
FIRES_SCHEMA = "project_id bigint, event_id bigint, received_at timestamp, annotated bigint"
STATE_SCHEMA = "project_id bigint, annotated bigint, last_fire timestamp"
#: A task id that stands for no task; such events count as never new, as those without one.
NO_TASK = -1


def counted_events(events: DataFrame) -> DataFrame:
    """Created-annotation events with a project; unreadable bodies are skipped."""
    parsed = parse_webhooks(events)
    return parsed.filter(F.col("valid") & (F.col("action") == CREATED) & F.col("project_id").isNotNull()) \
        .select("event_id", "received_at", "project_id", "task_id")


def with_new_tasks(stream: DataFrame) -> DataFrame:
    """Counted events, and a row with ``new_task`` for each task never seen before, kept as stream state."""
    events = counted_events(stream).repartition("project_id", "task_id")

    def rows(part: DataFrame, new_task: bool) -> DataFrame:
        # aliases leave both parts the same shuffle below, so the stream is read and parsed once
        return part.select(*[F.col(c).alias(c) for c in part.columns], F.lit(new_task).alias("new_task"))

    return rows(events, False).unionByName(rows(events.dropDuplicates(["project_id", "task_id"]), True))


def mark_new_tasks(batch: DataFrame) -> DataFrame:
    """The events of one batch of ``with_new_tasks``, with ``is_new`` = 1 on the earliest event of each new task."""
    in_task = Window.partitionBy("project_id", "task_id").orderBy(
        F.desc("new_task"), F.asc_nulls_last("received_at"), F.asc_nulls_last("event_id"))
    follows_new = F.lag("new_task", 1, False).over(in_task)
    return batch.withColumn("is_new", F.when(F.col("task_id") != NO_TASK, follows_new.cast("int")).otherwise(0)) \
        .filter(~F.col("new_task")).drop("new_task")


def debounce(debounce_s: float, min_annotations: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["received_at", "event_id"], kind="mergesort")
        last = frame["prior_last_fire"].iloc[0]
        last = None if pd.isna(last) else last
        out = []
        for row in frame.itertuples(index=False):
            if row.annotated < min_annotations:
                continue
            if last is None or (row.received_at - last).total_seconds() >= debounce_s:
                out.append((row.project_id, row.event_id, row.received_at, row.annotated))
                last = row.received_at
        return pd.DataFrame(out, columns=["project_id", "event_id", "received_at", "annotated"])
    return run


def process_batch(marked: DataFrame, state: DataFrame, min_annotations: int = 50,
                  debounce_s: float = 60.0):
    """(fires, new project state) for one batch of marked events and the state before it."""
    order = [F.col("received_at"), F.col("event_id")]
    joined = marked.join(state.select("project_id", F.col("annotated").alias("_prior"),
                                      F.col("last_fire").alias("prior_last_fire")), "project_id", "left")
    w = Window.partitionBy("project_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    counted = joined.withColumn("annotated", (F.coalesce("_prior", F.lit(0)) + F.sum("is_new").over(w))
                                .cast("bigint"))
    candidates = counted.filter(F.col("annotated") >= min_annotations) \
        .select("project_id", "event_id", "received_at", "annotated", "prior_last_fire")
    fires = candidates.groupBy("project_id").applyInPandas(debounce(debounce_s, min_annotations), FIRES_SCHEMA)
    totals = counted.groupBy("project_id").agg(F.max("annotated").alias("annotated"))
    last_fire = fires.groupBy("project_id").agg(F.max("received_at").alias("_lf"))
    new_state = totals.join(last_fire, "project_id", "left") \
        .join(state.select("project_id", F.col("last_fire").alias("_old")), "project_id", "left") \
        .select("project_id", "annotated", F.coalesce("_lf", "_old").alias("last_fire"))
    carried = state.join(new_state.select("project_id"), "project_id", "left_anti")
    return fires, new_state.unionByName(carried)


def start_triggers(stream: DataFrame, root: str, checkpoint: str, min_annotations: int = 50,
                   debounce_s: float = 60.0, available_now: bool = True) -> StreamingQuery:
    """Start the trigger stream; firings and project state go to tables under ``root``."""
    spark = stream.sparkSession

    def deliver(batch: DataFrame, batch_id: int) -> None:
        marked = mark_new_tasks(batch).persist()
        states = read_batches(spark, f"{root}/state", STATE_SCHEMA).filter(F.col("batch") < batch_id)
        top = states.agg(F.max("batch")).first()[0]
        state = states.filter(F.col("batch") == F.lit(top)).drop("batch") if top is not None \
            else spark.createDataFrame([], STATE_SCHEMA)
        fires, new_state = process_batch(marked, state, min_annotations, debounce_s)
        write_batch(fires, f"{root}/fires", batch_id)
        write_batch(new_state, f"{root}/state", batch_id)
        marked.unpersist()

    writer = with_new_tasks(stream).writeStream.foreachBatch(deliver) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def firings(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/fires", FIRES_SCHEMA).drop("batch")
