"""Live hourly counts of predictions per route, with mean uncertainty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labelloop.streaming.sinks import latest_per_key, read_batches, write_batch

METRICS_SCHEMA = "window_start timestamp, route string, predictions bigint, mean_uncertainty double"


def _window(ts: str, window: str, slide: str | None):
    return F.window(ts, window, slide) if slide else F.window(ts, window)


def route_counts(stream: DataFrame, window: str = "1 hour", lateness: str = "4 days",
                 slide: str | None = None) -> DataFrame:
    """Per window of ``ts`` (tumbling, or sliding by ``slide``) and logged route: predictions and mean uncertainty.

    Rows up to ``lateness`` behind the latest ``ts`` still count; each
    ``pred_id`` counts once (its copies share ``ts``, so the de-duplication
    state is bounded by the same watermark).
    """
    rows = stream.withWatermark("ts", lateness).dropDuplicates(["pred_id", "ts"])
    return rows.groupBy(_window("ts", window, slide).alias("w"), F.col("routing_decision").alias("route")) \
        .agg(F.count(F.lit(1)).alias("predictions"), F.avg("uncertainty_score").alias("mean_uncertainty")) \
        .select(F.col("w.start").alias("window_start"), "route", "predictions", "mean_uncertainty")


REQUEST_SCHEMA = "window_start timestamp, job string, requests bigint, errors bigint, error_rate double"


def request_counts(stream: DataFrame, window: str = "5 minutes", lateness: str = "10 minutes",
                   slide: str | None = None) -> DataFrame:
    """Live serving health per job and window: requests, server errors and their share.

    Scrapes of ``/metrics`` are left out; ``req_id`` is unique, so no
    de-duplication state is kept.
    """
    rows = stream.withWatermark("ts", lateness).filter(F.col("handler") != "/metrics")
    return rows.groupBy(_window("ts", window, slide).alias("w"), "job").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").between(500, 599)).alias("errors")) \
        .select(F.col("w.start").alias("window_start"), "job", "requests", "errors",
                (F.col("errors") / F.col("requests")).alias("error_rate"))


def start_request_metrics(stream: DataFrame, sink_root: str, checkpoint: str, available_now: bool = True,
                          **params) -> StreamingQuery:
    """Start the request-health stream in update mode; each batch writes the windows it changed."""
    writer = request_counts(stream, **params).writeStream.outputMode("update") \
        .foreachBatch(lambda batch, batch_id: write_batch(batch, sink_root, batch_id)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_request_metrics(spark: SparkSession, sink_root: str) -> DataFrame:
    return latest_per_key(read_batches(spark, sink_root, REQUEST_SCHEMA), ["window_start", "job"])


def start_metrics(stream: DataFrame, sink_root: str, checkpoint: str, available_now: bool = True,
                  **params) -> StreamingQuery:
    """Start the metrics stream in update mode; each batch writes the windows it changed."""
    writer = route_counts(stream, **params).writeStream.outputMode("update") \
        .foreachBatch(lambda batch, batch_id: write_batch(batch, sink_root, batch_id)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_metrics(spark: SparkSession, sink_root: str) -> DataFrame:
    """The latest value of every (window, route) written so far."""
    return latest_per_key(read_batches(spark, sink_root, METRICS_SCHEMA), ["window_start", "route"])
