"""Replay of the automation: which follow-up runs stored events would have started, and why.

Three sources ask for runs: the daily drift check, the accumulation gate four times a day, and
annotation webhooks.  Each depends on what it did before, so each is first reduced by Spark to
the few rows between which something can change.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelloop.functions.ranking import bucketed_running_sum
from labelloop.functions.scoring import label_text
from labelloop.operators import drift
from labelloop.plans.rounds import batch_rejection
from labelloop.session import cut_lineage, table, work_dir
from labelloop.streaming.triggers import FIRES_SCHEMA, counted_events, debounce

CHECK_HOURS = 6
REQUEST = ["requested_at", "trigger_type", "cause"]


def drift_requests(severity: DataFrame) -> DataFrame:
    """Runs requested by the drift check at 03:00 on the day after each day of ``severity``."""
    runs = F.when(F.col("action") == "trigger_active_learning", F.array(F.lit("al_on_medium_drift"), F.lit("ct_on_drift"))) \
        .when(F.col("action") == "rollback_and_retrain", F.array(F.lit("rollback"), F.lit("ct_on_drift")))
    at = F.date_add("day", 1).cast("timestamp") + F.expr("INTERVAL 3 HOURS")
    return severity.select(at.alias("requested_at"), F.explode(runs).alias("trigger_type"), F.col("day").cast("string").alias("cause"))


# --- accumulation ---------------------------------------------------------------------

def consumed_files(pseudo: DataFrame, existing_count: int = 20000) -> DataFrame:
    """The ledger of a replay: every source file that a passing check consumed, with that check's time.

    A file is pending from its latest row on.  A check without new files since the last one decides
    as that did, so only checks that find new files are replayed.  The gate looks at label
    counts alone: a row per check and label is all that leaves Spark, four checks a day.
    """
    spark, period = pseudo.sparkSession, CHECK_HOURS * 3_600_000_000
    due = F.timestamp_micros((F.ceil(F.unix_micros(F.max("timestamp")) / F.lit(period)) * period).cast("bigint"))
    files = cut_lineage(pseudo.groupBy("source_file").agg(due.alias("due")))
    per_file = pseudo.groupBy("source_file", label_text("class_name", "predicted_class").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    arrived = per_file.join(files, "source_file").groupBy(F.unix_micros("due").alias("due"), "label").agg(F.sum("n").alias("n")).orderBy("due")
    new: dict[int, Counter] = {}
    for r in arrived.collect():
        new.setdefault(r["due"], Counter())[r["label"]] += r["n"]
    pending, waiting, consumed = Counter(), [], []
    for check, labels in new.items():
        pending.update(labels)
        waiting.append(check)
        n = sum(pending.values())
        if batch_rejection(n, max(pending.values()) / n, existing_count) is None:
            consumed += [(arrival, check) for arrival in waiting]
            existing_count += n
            pending, waiting = Counter(), []
    checks = spark.createDataFrame(consumed, "due bigint, checked bigint").select(
        F.timestamp_micros("due").alias("due"), F.timestamp_micros("checked").alias("consumed_at"))
    return files.join(F.broadcast(checks), "due").select("source_file", "consumed_at")


def accumulation_requests(ledger: DataFrame) -> DataFrame:
    """One retraining run per passing check, caused by the smallest file that it consumed."""
    return ledger.groupBy(F.col("consumed_at").alias("requested_at")).agg(F.min("source_file").alias("cause")) \
        .select("requested_at", F.lit("ct_on_accumulation").alias("trigger_type"), "cause")


# --- webhooks -----------------------------------------------------------------------------

def labelling_firings(events: DataFrame, min_annotations: int = 50, debounce_s: int = 60) -> DataFrame:
    """The firings that the trigger stream would give for all ``events``, worked out at once.

    The running count of annotated tasks is summed by the hour.  An event that follows a pause of
    ``debounce_s`` always fires, whatever came before, so events are cut at such pauses and each
    burst is debounced alone.  The pauses are found between spans of that length, of
    which a project has a limited number however many events it gets.
    """
    first = Window.partitionBy("project_id", "task_id").orderBy("received_at", "event_id")
    counted = counted_events(events)
    known = counted.filter("task_id IS NOT NULL").withColumn("is_new", (F.row_number().over(first) == 1).cast("int"))
    marked = known.unionByName(counted.filter("task_id IS NULL").withColumn("is_new", F.lit(0)))
    summed = bucketed_running_sum(marked, ["project_id"], F.date_trunc("hour", "received_at"), [F.col("received_at"), F.col("event_id")], ["is_new"])
    able = cut_lineage(summed.filter(F.col("is_new_cum") >= min_annotations).select(
        "project_id", "event_id", "received_at", F.col("is_new_cum").cast("bigint").alias("annotated"),
        F.floor(F.unix_micros("received_at") / F.lit(debounce_s * 1_000_000)).alias("span")))
    order = Window.partitionBy("project_id").orderBy("span")
    spans = able.groupBy("project_id", "span").agg(F.min("received_at").alias("low"), F.max("received_at").alias("high"))
    # a span is as long as the shortest pause, so no pause lies within one
    pause = F.unix_micros("low") - F.unix_micros(F.lag("high").over(order)) >= debounce_s * 1_000_000
    bursts = spans.withColumn("starts", F.coalesce(pause, F.lit(True)).cast("int")).withColumn("burst", F.sum("starts").over(order)) \
        .select("project_id", "span", "burst")
    return able.join(bursts, ["project_id", "span"]).withColumn("prior_last_fire", F.lit(None).cast("timestamp")) \
        .select("project_id", "burst", "event_id", "received_at", "annotated", "prior_last_fire") \
        .groupBy("project_id", "burst").applyInPandas(debounce(debounce_s, min_annotations), FIRES_SCHEMA)


def labelling_requests(fires: DataFrame) -> DataFrame:
    return fires.select(F.col("received_at").alias("requested_at"), F.lit("ct_on_labeling").alias("trigger_type"), F.col("event_id").cast("string").alias("cause"))


def automation_replay_job(spark: SparkSession, root: str) -> DataFrame:
    """Every run that the three sources would have requested; the ledger of consumed files is written."""
    path = f"{work_dir(spark, 'automation')}/consumed"
    consumed_files(table(spark, root, "pseudo_labels")).write.parquet(path)
    ledger = spark.read.schema("source_file string, consumed_at timestamp").parquet(path)
    fires = labelling_firings(table(spark, root, "annotation_events"))
    return drift_requests(drift.drift_severity_job(spark, root)).select(*REQUEST) \
        .unionByName(accumulation_requests(ledger)).unionByName(labelling_requests(fires))
