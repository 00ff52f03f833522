"""Score and route arriving predictions; log all of them and accumulate confident ones."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labelloop.functions import scoring
from labelloop.streaming.sinks import read_batches, write_batch

LOG_SCHEMA = ("pred_id bigint, ts timestamp, logged_at timestamp, confidence double, uncertainty double, "
              "route string, image_ref string, predicted_class int, class_name string, model_version string")


def routed(stream: DataFrame, auto_threshold: float = 0.95, uncertainty_threshold: float = 0.5) -> DataFrame:
    """Predictions with entropy uncertainty and a route; logged scores are ignored."""
    u = scoring.entropy_uncertainty("probabilities")
    return stream.select("pred_id", "ts", "logged_at", "confidence", u.alias("uncertainty"),
                         scoring.route("confidence", u, auto_threshold, uncertainty_threshold).alias("route"),
                         "image_ref", "predicted_class", "class_name", "model_version")


def not_yet_logged(batch: DataFrame, log: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose prediction ``log`` lacks, each once.

    Re-flushed copies carry the same flush time, so only the log's days that the
    batch touches are read.  A row counts however late it arrives.
    """
    days = [r[0] for r in batch.select("day").distinct().collect()]
    known = log.filter(F.col("day").isin(days)).select(F.col("pred_id").alias("_known"))
    return batch.dropDuplicates(["pred_id"]).join(known, F.col("pred_id").eqNullSafe(F.col("_known")), "left_anti")


def start_routing(stream: DataFrame, log_root: str, pseudo_root: str, checkpoint: str,
                  available_now: bool = True, **params) -> StreamingQuery:
    """Start the routing stream: every routed row to the log, confident ones with images to pseudo-labels."""
    spark = stream.sparkSession

    def deliver(batch: DataFrame, batch_id: int) -> None:
        # its days and its rows are both needed: kept on disk, so the source is read and scored once
        batch = batch.withColumn("day", F.coalesce(F.to_date("logged_at"), F.lit("1970-01-01").cast("date"))) \
            .persist(StorageLevel.DISK_ONLY)
        # a replayed batch replaces its own earlier output, so that is not compared
        earlier = read_batches(spark, log_root, f"{LOG_SCHEMA}, day date").filter(F.col("batch") < batch_id)
        new = not_yet_logged(batch, earlier).persist()
        write_batch(new, log_root, batch_id, ["day"])
        write_batch(new.drop("day").filter((F.col("route") == scoring.AUTO_ACCUMULATE) & scoring.nonempty("image_ref")),
                    pseudo_root, batch_id)
        new.unpersist()
        batch.unpersist()

    writer = routed(stream, **params).writeStream.foreachBatch(deliver) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def routing_log(spark: SparkSession, log_root: str) -> DataFrame:
    """The routed rows delivered so far, each prediction once."""
    return read_batches(spark, log_root, f"{LOG_SCHEMA}, day date").drop("batch", "day")
