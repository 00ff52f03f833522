"""Releases: promoting challengers through all gates, and replaying automatic rollbacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelloop.operators import drift, serving, training
from labelloop.session import table, work_dir

ROLLBACK = "rollback_and_retrain"


def holders(versions: DataFrame, alias: str) -> DataFrame:
    """Per model, its highest version with ``alias``; of equal versions, the smallest run."""
    best = F.min(F.struct((-F.col("version")).alias("v"), "run_id"))
    return versions.filter(F.array_contains("aliases", alias)).groupBy("model_name").agg(best.alias("b")) \
        .select("model_name", (-F.col("b.v")).alias("version"), F.col("b.run_id").alias("run_id"))


def move_champion(versions: DataFrame, champions: DataFrame) -> DataFrame:
    """The registry with each model of ``champions`` (model_name, version, run_id) led by that version only.

    Other aliases, other columns and models that are not listed stay as they are.
    """
    listed = champions.select("model_name", F.col("version").alias("_version"), F.col("run_id").alias("_run"))
    chosen = (F.col("version") == F.col("_version")) & (F.col("run_id") == F.col("_run"))
    held = F.array_contains("aliases", "champion")
    aliases = F.when(chosen & ~F.coalesce(held, F.lit(False)), F.array_append(F.coalesce("aliases", F.array().cast("array<string>")), F.lit("champion"))) \
        .when(F.col("_version").isNotNull() & ~chosen & held, F.array_remove("aliases", "champion")).otherwise(F.col("aliases"))
    return versions.join(listed, "model_name", "left").withColumn("aliases", aliases).select(*versions.columns)


def release_round(versions: DataFrame, epochs: DataFrame, requests: DataFrame, out: str, start: str = "2026-03-15T10:00:00Z") -> DataFrame:
    """Take every challenger through the training, champion and canary gates and promote those that pass all.

    Writes the registry with the moved aliases to ``out/model_versions`` and every decision with
    its reason to ``out/decisions``.  A promoted challenger keeps its alias, but does not beat
    itself, so a second run on the written registry promotes nothing.
    """
    runs = training.run_summary(epochs)
    challenger, champion = holders(versions, "challenger"), holders(versions, "champion")
    pair = challenger.withColumn("aliases", F.array(F.lit("challenger"))).unionByName(champion.withColumn("aliases", F.array(F.lit("champion"))))
    trained = training.training_gate(runs).select("run_id", F.col("passed").alias("trained"), "failures")
    compared = training.champion_gate(pair, runs).select("model_name", F.col("passed").alias("better"), F.col("reason_code").alias("comparison"))
    canary = serving.canary_rollout(requests, start).first()
    stopped = F.when(~F.coalesce("trained", F.lit(False)), "training_gate").when(~F.col("better"), "champion_gate") \
        .when(F.lit(canary["verdict"] == "rolled_back"), "canary")
    reason = F.when(F.col("trained").isNull(), "no_epochs").when(~F.col("trained"), F.array_join("failures", ",")) \
        .when(~F.col("better"), F.col("comparison")).when(F.lit(canary["verdict"] == "rolled_back"), F.lit(canary["reason_code"])).otherwise(F.col("comparison"))
    decisions = challenger.join(trained, "run_id", "left").join(compared, "model_name") \
        .join(champion.select("model_name", F.col("version").alias("champion_before")), "model_name", "left") \
        .select("model_name", "run_id", F.col("version").alias("challenger_version"), "champion_before",
                F.when(stopped.isNull(), F.col("version")).otherwise(F.col("champion_before")).alias("champion_after"),
                stopped.isNull().alias("promoted"), stopped.alias("stopped_at"), reason.alias("reason"))
    decisions.write.mode("errorifexists").parquet(f"{out}/decisions")
    decided = versions.sparkSession.read.schema(decisions.schema).parquet(f"{out}/decisions")
    winners = decided.filter("promoted").select("model_name", F.col("challenger_version").alias("version"), "run_id")
    move_champion(versions, winners).write.mode("errorifexists").parquet(f"{out}/model_versions")
    return decided.drop("run_id", "reason")


def release_round_job(spark: SparkSession, root: str) -> DataFrame:
    return release_round(table(spark, root, "model_versions"), table(spark, root, "run_epochs"), table(spark, root, "requests"), work_dir(spark, "release"))


def rollback_replay(severity: DataFrame, versions: DataFrame, model_name: str, out: str) -> DataFrame:
    """The model's champion before and after each day, if every day of high drift had rolled it back.

    ``severity`` has a row per day with its action.  Every rollback steps down to the next lower
    version, so the champion follows from the number of rollbacks so far.  Writes the registry as it
    would be after the last day to ``out/model_versions``.
    """
    model = versions.filter(F.col("model_name") == model_name)
    start = holders(model, "champion").first()
    below = model.filter(F.col("version") <= (start["version"] if start else None)).groupBy("version").agg(F.min("run_id").alias("run_id"))
    line = below.agg(F.reverse(F.array_sort(F.collect_list(F.struct("version", "run_id")))).alias("line")).first()["line"]
    ladder = F.array(*[F.lit(v["version"]) for v in line]).cast("array<int>")
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hit = (F.col("action") == ROLLBACK).cast("int")

    def holder(rollbacks: Column) -> Column:
        return F.get(ladder, F.least(rollbacks, F.lit(max(len(line) - 1, 0))).cast("int"))
    days = severity.withColumn("n", F.sum(hit).over(so_far)).select(
        "day", "action", holder(F.col("n") - hit).alias("champion_before"), holder(F.col("n")).alias("champion_after"))
    days = days.withColumn("rolled_back", ~F.col("champion_before").eqNullSafe(F.col("champion_after")))
    days.write.mode("errorifexists").parquet(f"{out}/days")
    replayed = versions.sparkSession.read.schema(days.schema).parquet(f"{out}/days")
    last = replayed.agg(F.max_by("champion_after", "day").alias("version")).filter("version IS NOT NULL")
    move_champion(versions, last.join(below, "version").withColumn("model_name", F.lit(model_name))) \
        .write.mode("errorifexists").parquet(f"{out}/model_versions")
    return replayed


def rollback_replay_job(spark: SparkSession, root: str, model_name: str = "trailcam-resnet") -> DataFrame:
    return rollback_replay(drift.drift_severity_job(spark, root), table(spark, root, "model_versions"), model_name, work_dir(spark, "rollback"))
