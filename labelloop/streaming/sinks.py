"""Idempotent micro-batch sinks.

Every micro-batch writes its rows to its own folder ``batch=<id>`` with
overwrite, so a batch that is replayed after a restart replaces its own
earlier output instead of adding to it; readers take the union of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={int(batch_id)}"


def write_batch(df: DataFrame, root: str, batch_id: int, partitions: list[str] | None = None) -> None:
    df.write.mode("overwrite").partitionBy(*partitions or []).parquet(batch_path(root, batch_id))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batches written under ``root`` (empty with ``schema`` if none), with ``batch``."""
    if not _exists(spark, root):
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("int"))
    return spark.read.schema(f"{schema}, batch int").option("basePath", root).parquet(root)


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """For an update-mode sink: the row of the highest batch for each key."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return updates.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "batch")
