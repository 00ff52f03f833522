"""Prediction logs stored as JSON Lines objects under date folders.

Lines are parsed with Spark's strict JSON parser into a variant, so a bare
``NaN``, single quotes and truncated objects count as malformed, and each
field is taken only when its JSON type fits (a class index may also be
written as numeric text).  The malformed share is checked on the written
table, so the lines are parsed once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloop.functions.strict_json import json_object, not_blank
from labelloop.session import table, work_dir

MAX_MALFORMED = 0.1
#: Date folder of an object key: ``.../YYYY-MM-DD/<name>`` or ``.../date=YYYY-MM-DD/<name>``.
DATE_FOLDER = r"(?:^|/)(?:date=)?(\d{4}-\d{2}-\d{2})/[^/]+$"
PREDICTION_COLUMNS = ["line_id", "object_key", "date", "ts", "predicted_class", "class_name",
                      "confidence", "probabilities", "model_version", "mlflow_run_id",
                      "uncertainty_score", "routing_decision"]
_NUMERIC = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
#: Types of a list that holds numbers and nulls only.
_NUMBERS = r"^ARRAY<(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\s*\d+\)|VOID)>$"


class MalformedLogError(ValueError):
    """Too many malformed lines in the selected log objects."""


def date_window(as_of: str, lookback_days: int) -> tuple[str, str]:
    end = dt.date.fromisoformat(as_of)
    return (end - dt.timedelta(days=lookback_days - 1)).isoformat(), end.isoformat()


def select_objects(lines: DataFrame, as_of: str, lookback_days: int = 1,
                   suffixes: tuple[str, ...] = (".jsonl",)) -> DataFrame:
    """Lines of log objects (by suffix) whose date folder is in the window, with that ``date``."""
    start, end = date_window(as_of, lookback_days)
    folder = F.regexp_extract("object_key", DATE_FOLDER, 1)
    d = F.when(folder != "", folder).try_cast("date")
    is_log = F.lit(False)
    for suffix in suffixes:
        is_log = is_log | F.col("object_key").endswith(suffix)
    return lines.filter(is_log).withColumn("date", d) \
        .filter(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def _kind(v: Column, path: str) -> Column:
    """JSON type of the field at ``path`` (null when absent)."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _typed(v: Column, path: str, kinds: tuple[str, ...], to: str) -> Column:
    k = _kind(v, path)
    ok = F.lit(False)
    for name in kinds:
        ok = ok | k.startswith(name)
    return F.when(ok, F.try_variant_get(v, path, to))


def parse_predictions(lines: DataFrame) -> DataFrame:
    """Non-blank lines with ``malformed`` and the typed prediction fields."""
    staged = lines.filter(not_blank(F.col("line"))).withColumn("_v", json_object(F.col("line")))
    v = F.col("_v")
    malformed = v.isNull()
    numeric = _NUMERIC + ("DECIMAL",)
    klass = F.coalesce(_typed(v, "$.predicted_class", ("BIGINT", "INT", "SMALLINT", "TINYINT"), "int"),
                       F.when(_kind(v, "$.predicted_class") == "STRING",
                              F.try_variant_get(v, "$.predicted_class", "string").try_cast("int")))
    stamp = F.when(_kind(v, "$.timestamp") == "STRING",
                   F.try_variant_get(v, "$.timestamp", "string").try_cast("timestamp"))
    probs = F.when(_kind(v, "$.probabilities").rlike(_NUMBERS),
                   F.try_variant_get(v, "$.probabilities", "array<double>"))
    return staged.select(
        "line_id", "object_key", "date", malformed.alias("malformed"),
        stamp.alias("ts"), klass.alias("predicted_class"),
        _typed(v, "$.class_name", ("STRING",), "string").alias("class_name"),
        _typed(v, "$.confidence", numeric, "double").alias("confidence"),
        probs.alias("probabilities"),
        _typed(v, "$.model_version", ("STRING",), "string").alias("model_version"),
        _typed(v, "$.mlflow_run_id", ("STRING",), "string").alias("mlflow_run_id"),
        _typed(v, "$.uncertainty_score", numeric, "double").alias("uncertainty_score"),
        _typed(v, "$.routing_decision", ("STRING",), "string").alias("routing_decision"))


def _remove(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def ingest_logs(lines: DataFrame, as_of: str, lookback_days: int, path: str,
                max_malformed: float = MAX_MALFORMED) -> DataFrame:
    """Parse the window's lines into ``path`` (partitioned by date) and return the good rows.

    Fails with :class:`MalformedLogError`, leaving nothing behind, when
    malformed lines exceed ``max_malformed`` of the non-blank lines.
    """
    spark = lines.sparkSession
    parsed = parse_predictions(select_objects(lines, as_of, lookback_days))
    parsed.write.mode("overwrite").partitionBy("malformed", "date").parquet(path)
    written = spark.read.schema(parsed.schema).parquet(path)
    c = written.agg(F.count(F.lit(1)).alias("n"), F.count_if("malformed").alias("bad")).first()
    if c["n"] and c["bad"] / c["n"] > max_malformed:
        _remove(spark, path)
        raise MalformedLogError(f"{c['bad']} of {c['n']} non-blank lines are malformed "
                                f"(limit {max_malformed:.0%})")
    return written.filter(~F.col("malformed")).select(*PREDICTION_COLUMNS)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_log_objects(spark: SparkSession, root: str, as_of: str, lookback_days: int = 1,
                     pattern: str = "*.jsonl") -> DataFrame:
    """Raw lines of the log objects (``pattern``) under ``root`` for the window, both folder layouts.

    Only the window's date folders are listed; days without a folder are
    skipped.  ``object_key`` is the path below ``root``.
    """
    start, end = date_window(as_of, lookback_days)
    d0, d1 = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    days = [(d0 + dt.timedelta(days=i)).isoformat() for i in range((d1 - d0).days + 1)]
    base = root.rstrip("/")
    paths = [p for day in days for p in (f"{base}/{day}", f"{base}/date={day}") if _exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], "line_id bigint, object_key string, line string")
    # the two folder layouts must not be read as partition columns
    raw = spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").text(paths) \
        .select(F.col("_metadata.file_path").alias("_path"), F.col("value").alias("line"))
    key = F.regexp_replace("_path", r"^.*?(?=(date=)?\d{4}-\d{2}-\d{2}/[^/]+$)", "")
    return raw.select(F.monotonically_increasing_id().alias("line_id"), key.alias("object_key"), "line")


def log_ingest_job(spark: SparkSession, root: str, as_of: str = "2026-03-30",
                   lookback_days: int = 1) -> DataFrame:
    return ingest_logs(table(spark, root, "log_lines"), as_of, lookback_days,
                       work_dir(spark, "prediction-logs"))


BASELINE_SCHEMA = "row_id bigint, predicted_class string, confidence double, model_version string"


def read_baseline(spark: SparkSession, path: str, max_malformed: float = MAX_MALFORMED) -> DataFrame:
    """The drift baseline: a Parquet table, or JSON Lines parsed as strictly as the logs.

    In JSON Lines the class may be written as a number or as text and is kept
    as text; blank lines are skipped, and more than ``max_malformed`` of
    malformed lines fails the read.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    staged = spark.read.text(path).filter(not_blank(F.col("value"))).withColumn("_v", json_object(F.col("value"))) \
        .withColumn("_bad", F.col("_v").isNull())
    c = staged.agg(F.count(F.lit(1)).alias("n"), F.count_if("_bad").alias("bad")).first()
    if c["n"] and c["bad"] / c["n"] > max_malformed:
        raise MalformedLogError(f"{c['bad']} of {c['n']} baseline lines are malformed")
    v = F.col("_v")
    klass = F.when(_kind(v, "$.predicted_class").isin("STRING", "BIGINT", "INT", "SMALLINT", "TINYINT"),
                   F.try_variant_get(v, "$.predicted_class", "string"))
    return staged.filter(~F.col("_bad")).select(
        F.monotonically_increasing_id().alias("row_id"), klass.alias("predicted_class"),
        _typed(v, "$.confidence", _NUMERIC + ("DECIMAL",), "double").alias("confidence"),
        _typed(v, "$.model_version", ("STRING",), "string").alias("model_version"))
