"""The monitoring round: drift of recent predictions, gate, severity and follow-up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloop.operators import drift
from labelloop.session import table, work_dir

SCHEMA = ("status string, current_rows bigint, drift_score double, detected boolean, "
          "gate_passed boolean, severity string, action string, retrain_requested boolean")


def window_filter(col: str, as_of: str, lookback_days: int):
    end = dt.date.fromisoformat(as_of)
    start = end - dt.timedelta(days=lookback_days - 1)
    d = F.to_date(col)
    return (d >= F.lit(start.isoformat()).cast("date")) & (d <= F.lit(end.isoformat()).cast("date"))


def monitoring_round(predictions: DataFrame, baseline: DataFrame, as_of: str,
                     lookback_days: int = 1, threshold: float = 0.3, low: float = 0.3,
                     high: float = 0.6, report_path: str | None = None,
                     requests_path: str | None = None) -> DataFrame:
    """One summary row: ``skipped`` on empty input, else drift, gate, severity and action.

    Severity and action are set only when the gate fails; medium and high
    severity request retraining, appended as a row to ``requests_path``.
    With ``report_path`` both distributions and the per-column results are
    published under the run date.
    """
    spark = predictions.sparkSession
    recent = predictions.filter(window_filter("logged_at", as_of, lookback_days))
    cur = drift.current_predictions(recent, F.lit(as_of).cast("date"), "day")
    n_cur = cur.count()
    if n_cur == 0 or baseline.isEmpty():
        return spark.createDataFrame([("skipped", None, None, None, None, None, None, None)], SCHEMA)
    if report_path:
        drift.drift_report(cur, baseline, as_of, report_path)
    d = drift.detect_drift(cur, baseline, "day")
    score, detected = F.col("drift_score"), F.col("detected")
    passed = score < F.lit(threshold)
    sev, action = drift.severity(detected, score, low, high)
    sev = F.when(~passed, sev)
    action = F.when(~passed, action)
    row = d.select(
        F.lit("completed").alias("status"), F.lit(n_cur).cast("bigint").alias("current_rows"),
        score.alias("drift_score"), detected.alias("detected"), passed.alias("gate_passed"),
        sev.alias("severity"), action.alias("action"),
        F.coalesce(sev.isin("medium", "high"), F.lit(False)).alias("retrain_requested")).first()
    result = spark.createDataFrame([tuple(row)], SCHEMA)
    if requests_path and row["retrain_requested"]:
        spark.createDataFrame([("ct_on_drift", as_of, row["severity"], row["action"], row["drift_score"])],
                              "trigger_type string, run_date string, severity string, action string, "
                              "drift_score double") \
            .withColumn("requested_at", F.current_timestamp()).write.mode("append").parquet(requests_path)
    return result


def monitoring_round_job(spark: SparkSession, root: str, as_of: str = "2026-03-30") -> DataFrame:
    run = work_dir(spark, "monitoring")
    return monitoring_round(table(spark, root, "predictions"), table(spark, root, "drift_baseline"),
                            as_of, report_path=f"{run}/report", requests_path=f"{run}/retrain-requests")
