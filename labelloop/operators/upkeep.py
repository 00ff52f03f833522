"""Upkeep of stored data: the prediction history by request day, and images that are unused or missing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelloop.functions.scoring import nonempty
from labelloop.operators.assembly import resolve_ref
from labelloop.session import table, work_dir
from labelloop.sources.annotations import task_image

# --- prediction history ----------------------------------------------------------


def read_history(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    """The stored history: the prediction columns, the request ``day`` and the date each row was ``delivered``."""
    days = [T.StructField("day", T.DateType()), T.StructField("delivered", T.DateType())]
    return spark.read.schema(T.StructType([*columns.fields, *days])).parquet(path)


def apply_delivery(predictions: DataFrame, delivery: dt.date, path: str) -> list[dt.date]:
    """Add the predictions flushed on ``delivery`` (a UTC date) to the history; returns the request days written.

    The history is laid out by request day and, within it, by delivery, so a delivery only ever
    writes folders of its own, and only for request days of which the history lacks rows.  Running
    it again adds what an interrupted run left out, and otherwise writes nothing.  Of copies
    of a prediction, that of the first delivery applied stays.
    """
    spark, start = predictions.sparkSession, dt.datetime.combine(delivery, dt.time())
    # a range of times reaches the scan, a date of each row would not
    rows = predictions.filter((F.col("logged_at") >= F.lit(start)) & (F.col("logged_at") < F.lit(start + dt.timedelta(days=1)))) \
        .withColumns({"day": F.to_date("ts"), "delivered": F.lit(delivery)})
    touched = [r["day"] for r in rows.select("day").distinct().collect()]
    held = read_history(spark, path, predictions.schema).filter(F.col("day").isin(touched)).select("pred_id", "day", "delivered")
    lacking = [r["day"] for r in rows.select("pred_id", "day").join(held, ["pred_id", "day"], "left_anti").select("day").distinct().collect()]
    if lacking:
        elsewhere = held.filter(F.col("delivered") != F.lit(delivery)).select("pred_id", "day")
        rows.filter(F.col("day").isin(lacking)).join(elsewhere, ["pred_id", "day"], "left_anti").dropDuplicates(["pred_id"]) \
            .select(*predictions.columns, "day", "delivered").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "delivered").parquet(path)
    return sorted(lacking)


def history_report(history: DataFrame) -> DataFrame:
    """Per request day: rows, those delivered on a later date, the number of deliveries and the last one."""
    return history.groupBy("day", "delivered").agg(F.count(F.lit(1)).alias("n")).groupBy("day").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("delivered") > F.col("day"), F.col("n")).otherwise(0)).alias("late_rows"),
        F.count(F.lit(1)).alias("deliveries"), F.max("delivered").alias("last_delivery"))


def prediction_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply every delivery to a new history, oldest first, and report its request days."""
    predictions, path = table(spark, root, "predictions"), work_dir(spark, "prediction-history")
    for row in predictions.select(F.to_date("logged_at").alias("d")).distinct().orderBy("d").collect():
        apply_delivery(predictions, row["d"], path)
    return history_report(read_history(spark, path, predictions.schema))


# --- stored images ---------------------------------------------------------------

def storage_audit(payloads: DataFrame, predictions: DataFrame, pseudo: DataFrame, samples: DataFrame, tasks: DataFrame) -> DataFrame:
    """Stored images that nothing refers to, and images that labels or tasks need but storage lacks.

    A logged prediction keeps an image in use, but does not need it.  An image stored without
    content counts as missing where it is needed.
    """
    served = predictions.select("image_ref", F.lit(0).alias("needs"))
    needed = [df.select("image_ref", F.lit(1).alias("needs")) for df in (pseudo, samples, tasks.select(resolve_ref(task_image()).alias("image_ref")))]
    named = served
    for part in needed:
        named = named.unionByName(part)
    references = named.filter(nonempty("image_ref")).groupBy("image_ref").agg(F.sum("needs").alias("references"))
    stored = payloads.select("image_ref", F.length("content").cast("bigint").alias("bytes"), "uploaded_at")
    state = F.when(F.col("references").isNull(), "unused") \
        .when((F.col("references") > 0) & (F.coalesce("bytes", F.lit(0)) == 0), "missing")
    return stored.join(references, "image_ref", "full_outer").withColumn("state", state).filter("state IS NOT NULL") \
        .select("image_ref", "state", "bytes", F.coalesce("references", F.lit(0)).alias("references"), "uploaded_at")


def storage_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return storage_audit(*(table(spark, root, name) for name in ("payloads", "predictions", "pseudo_labels", "samples", "annotation_tasks")))
