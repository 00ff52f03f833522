"""Stored files of a running deployment: writing them without loss, and importing them into tables.

Records are JSON Lines in one folder per UTC date; the labelling tool's export is JSON arrays in
one folder per project.  Text, nulls and microseconds return exactly; JSON has no non-finite
numbers, so those become null.  Other files in the folders (a README) are no data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelloop.functions.scoring import nonempty
from labelloop.functions.strict_json import json_object
from labelloop.sources.annotations import TASK_SCHEMA, task_image
from labelloop.sources.logs import MAX_MALFORMED, MalformedLogError, not_blank

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
PREDICTION_SCHEMA = (
    "pred_id bigint, ts timestamp, logged_at timestamp, predicted_class int, class_name string, confidence double, "
    "probabilities array<double>, model_version string, mlflow_run_id string, uncertainty_score double, "
    "routing_decision string, image_ref string, instance string")
PSEUDO_LABEL_SCHEMA = (
    "pl_id bigint, timestamp timestamp, predicted_class int, class_name string, confidence double, "
    "probabilities array<double>, model_version string, image_ref string, source_file string")
#: Tasks in one array of the export.
ARRAY_TASKS = 1000


def finite(value: Column, kind: T.DataType) -> Column:
    """``value`` with null in place of every number that is not finite, at any depth."""
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return F.when(F.abs(value) < float("inf"), value)  # NaN counts as larger than infinity
    if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, (T.DoubleType, T.FloatType, T.ArrayType, T.StructType)):
        return F.transform(value, lambda v: finite(v, kind.elementType))
    if isinstance(kind, T.StructType):
        return F.when(value.isNotNull(), F.struct(*[finite(value[f.name], f.dataType).alias(f.name) for f in kind]))
    return value


def write_records(rows: DataFrame, root: str, day: Column) -> None:
    """Append ``rows`` as JSON Lines under ``root/date=YYYY-MM-DD/``."""
    rows.select(*[finite(F.col(f.name), f.dataType).alias(f.name) for f in rows.schema], F.to_date(day).alias("date")) \
        .write.mode("append").partitionBy("date").option("ignoreNullFields", "false").option("timestampFormat", TIME_FORMAT).json(root)


def write_export(tasks: DataFrame, root: str) -> None:
    """Append tasks as JSON arrays under ``root/project=<id>/``; a large project fills many files."""
    record = F.struct(*[finite(F.col(f.name), f.dataType).alias(f.name) for f in tasks.schema])
    text = F.to_json(record, {"ignoreNullFields": "false", "timestampFormat": TIME_FORMAT})
    chunks = tasks.groupBy("project_id").agg(F.ceil(F.count(F.lit(1)) / ARRAY_TASKS).alias("chunks"))
    arrays = tasks.select("project_id", text.alias("task"), F.xxhash64("id").alias("_h")).join(chunks, "project_id") \
        .groupBy(F.col("project_id").alias("project"), F.expr("pmod(_h, chunks)")).agg(F.collect_list("task").alias("tasks"))
    arrays.select("project", F.concat(F.lit("["), F.array_join("tasks", ",\n"), F.lit("]")).alias("value")) \
        .write.mode("append").partitionBy("project").option("maxRecordsPerFile", 1).text(root)


def parse_options(corrupt: str) -> dict[str, str]:
    return {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt, "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false"}


def read_records(spark: SparkSession, root: str, schema: str, pattern: str = "*.json*") -> DataFrame:
    """Every non-blank line of the JSON Lines files below ``root``: ``record``, ``file``, and ``unreadable``
    where it is no JSON object of the schema."""
    lines = spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").text(root) \
        .select("value", F.col("_metadata.file_path").alias("file")).filter(not_blank(F.col("value")))
    parsed = lines.select("value", "file", F.from_json("value", f"{schema}, _unreadable string", parse_options("_unreadable")).alias("record"))
    return parsed.select("file", F.col("record").dropFields("_unreadable").alias("record"),
                         (F.col("record._unreadable").isNotNull() | json_object(F.col("value")).isNull()).alias("unreadable"))


def read_export(spark: SparkSession, root: str) -> DataFrame:
    """Every task of the export's arrays below ``root``, in the shape of :func:`read_records`; an array that
    cannot be read counts as one unreadable record."""
    reader = spark.read.schema(f"{TASK_SCHEMA}, _unreadable string").options(**parse_options("_unreadable"))
    tasks = reader.option("multiLine", "true").option("pathGlobFilter", "{*.json*,part-*}").option("recursiveFileLookup", "true") \
        .json(f"{root.rstrip('/')}/project=*")
    names = [f.name for f in tasks.schema if f.name != "_unreadable"]
    return tasks.select(F.lit(None).cast("string").alias("file"), F.struct(*names).alias("record"), F.col("_unreadable").isNotNull().alias("unreadable"))


def import_records(records: DataFrame, path: str, day: str | None = None, max_malformed: float = MAX_MALFORMED) -> DataFrame:
    """Write the readable records as a table at ``path``, partitioned by the UTC date of ``day`` if given.

    Lines are counted while they are written.  Fails when more than ``max_malformed`` of them are unreadable.
    """
    seen = Observation()
    rows = records.observe(seen, F.count(F.lit(1)).alias("lines"), F.count_if("unreadable").alias("unreadable")) \
        .filter(~F.col("unreadable")).select("record.*")
    if day:
        rows = rows.withColumn("date", F.to_date(day))
    (rows.write.mode("errorifexists").partitionBy("date") if day else rows.write.mode("errorifexists")).parquet(path)
    lines, unreadable = seen.get["lines"], seen.get["unreadable"]
    if lines and unreadable / lines > max_malformed:
        raise MalformedLogError(f"{unreadable} of {lines} non-blank lines are unreadable (limit {max_malformed:.0%})")
    return records.sparkSession.read.schema(rows.schema).parquet(path)


def import_summary(imported: DataFrame, source: str, day: Column, key: str, image: Column, confidence: Column) -> DataFrame:
    """Rows, distinct ids and images, and mean confidence of an imported table per date."""
    return imported.select(day.alias("date"), F.col(key).alias("id"), image.alias("image"), confidence.alias("confidence")).groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids"),
        F.count_distinct(F.when(nonempty("image"), F.col("image"))).alias("images"), F.avg("confidence").alias("mean_confidence")) \
        .select(F.lit(source).alias("source"), "date", "rows", "ids", "images", "mean_confidence")


def import_storage(spark: SparkSession, logs: str, pseudo_labels: str, export: str, out: str, max_malformed: float = MAX_MALFORMED) -> DataFrame:
    """Import a deployment's prediction logs, pseudo-label batches and labelling export.

    Writes one table for each below ``out`` and returns their contents per source and date.
    """
    predictions = import_records(read_records(spark, logs, PREDICTION_SCHEMA), f"{out}/prediction_log", "logged_at", max_malformed)
    pseudo = import_records(read_records(spark, pseudo_labels, PSEUDO_LABEL_SCHEMA), f"{out}/pseudo_label", None, max_malformed)
    tasks = import_records(read_export(spark, export), f"{out}/labelling_export", None, max_malformed)
    nothing = F.lit(None).cast("double")
    return import_summary(predictions, "prediction_log", F.col("date"), "pred_id", F.col("image_ref"), F.col("confidence")) \
        .unionByName(import_summary(pseudo, "pseudo_label", F.to_date("timestamp"), "pl_id", F.col("image_ref"), F.col("confidence"))) \
        .unionByName(import_summary(tasks, "labelling_export", F.to_date("created_at"), "id", task_image(), nothing))
