"""Offline classification of stored images, as the prediction service would do it."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelloop.functions.scoring import entropy_uncertainty, route
from labelloop.operators import images, training, transforms
from labelloop.session import cut_lineage, table, work_dir
from labelloop.sources.storage import write_records

#: The model's input, and the cells on each side whose mean colours it looks at.
INPUT_SIZE, CELLS = 224, 8


def checked_images(payloads: DataFrame) -> DataFrame:
    """image_ref, reject_reason and, for usable images, ``picture``: equal pixels of equal size share it."""
    area = F.col("width").cast("bigint") * F.col("height")
    decoded = F.coalesce((F.length("pixels") == area * 3) & (F.col("width") > 0) & (F.col("height") > 0), F.lit(False))
    picture = F.sha2(F.concat(F.encode(F.concat_ws("x", "width", "height", F.lit("")), "utf-8"), "pixels"), 256)
    rejected = images.payload_reason(F.col("content"))
    return payloads.select("image_ref", "pixels", "width", "height", F.when(rejected.isNotNull(), rejected).when(~decoded, F.lit("undecodable")).alias("reject_reason")) \
        .withColumn("picture", F.when(F.col("reject_reason").isNull(), picture))


def image_features(checked: DataFrame, size: int = INPUT_SIZE, cells: int = CELLS) -> DataFrame:
    """Features of every distinct picture: the mean of ``cells`` x ``cells`` parts of its normalized model input."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tensors = transforms.eval_tensors(*(batch.column(c).to_pylist() for c in ("pixels", "width", "height")), size)
            means = [t.reshape(3, cells, size // cells, cells, size // cells).mean(axis=(2, 4)).ravel().tolist() for t in tensors]
            yield pa.RecordBatch.from_arrays([batch.column("picture"), pa.array(means, pa.list_(pa.float32()))], names=["picture", "features"])
    # the shuffle that finds copies also spreads the work over all tasks
    distinct = checked.filter("picture IS NOT NULL").select("picture", "pixels", "width", "height").dropDuplicates(["picture"])
    return distinct.mapInArrow(run, "picture string, features array<float>")


def batch_inference(payloads: DataFrame, samples: DataFrame, log_root: str, round_num: int = 5) -> DataFrame:
    """Classify every stored image with a model trained on the labelled images of ``round_num``.

    Every class name with a usable image is a class, in byte order.  Copies of a picture are
    scored once, so they get equal results.  Accepted images are appended to the prediction log
    at ``log_root`` with the version of the model.
    """
    checked = checked_images(payloads)
    features = cut_lineage(image_features(checked))
    refs = cut_lineage(checked.select("image_ref", "reject_reason", "picture"))
    shown = samples.filter(F.col("round_num") == round_num).select("sample_id", "class_name", "image_ref") \
        .join(refs.filter("picture IS NOT NULL").select("image_ref", "picture"), "image_ref")
    classes = cut_lineage(shown.select("class_name").distinct().withColumn("label", (F.row_number().over(Window.orderBy("class_name")) - 1).cast("int")))
    n_classes, version = classes.count(), training.model_version(round_num, 0, {"input": INPUT_SIZE, "cells": CELLS})
    if n_classes > 1:
        model = training.fit_classifier(shown.join(classes, "class_name").join(features, "picture"), classes=n_classes)
        scored = training.score(model, features, version).select("picture", "probabilities", "predicted_class", "confidence")
    else:  # one class is certain, none predicts nothing
        certain = F.lit(1.0 if n_classes else None).cast("double")
        scored = features.select("picture", F.when(certain.isNotNull(), F.array(certain)).alias("probabilities"),
                                 F.when(certain.isNotNull(), 0).cast("int").alias("predicted_class"), certain.alias("confidence"))
    named = cut_lineage(scored.join(classes.withColumnRenamed("label", "predicted_class"), "predicted_class", "left"))
    unsure = entropy_uncertainty("probabilities")
    results = refs.join(named, "picture", "left").select(
        "image_ref", "reject_reason", "probabilities", "predicted_class", "class_name", "confidence",
        unsure.alias("uncertainty"), route(F.col("confidence"), unsure).alias("route"))
    write_records(results.filter("reject_reason IS NULL").select(
        F.current_timestamp().alias("ts"), F.current_timestamp().alias("logged_at"), "predicted_class", "class_name", "confidence", "probabilities",
        F.lit(version).alias("model_version"), F.col("uncertainty").alias("uncertainty_score"), F.col("route").alias("routing_decision"), "image_ref"),
        log_root, F.col("logged_at"))
    return results


def batch_inference_job(spark: SparkSession, root: str) -> DataFrame:
    return batch_inference(table(spark, root, "payloads"), table(spark, root, "samples"), f"{work_dir(spark, 'inference')}/predictions")
