"""Training runs, model gates and model promotion.

Epoch metrics, registry rows and stored model outputs are aggregated per
run, model or round; promotion replays each model's versions in order.
Training itself fits an MLlib multinomial logistic regression on the sample
embeddings, which is distributed (tree aggregation of gradients) and needs
no data on the driver.
"""

from __future__ import annotations

import hashlib
import json
import time

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelloop.functions.scoring import argmax
from labelloop.operators.assembly import stratified_split
from labelloop.session import shared_path, table, work_dir

CLASSES = 10
PROBABILITY_FLOOR = 1e-15


# --- stored model outputs ------------------------------------------------------------

def evaluate_classifier(samples: DataFrame, by: str = "round_num") -> DataFrame:
    """Mean cross-entropy (probabilities floored at 1e-15) and accuracy per group.

    A group without any row that has probabilities is an error.
    """
    p = F.col("probabilities")
    rows = samples.filter(p.isNotNull())
    out = rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(-F.log(F.greatest(F.get(p, F.col("label")), F.lit(PROBABILITY_FLOOR)))).alias("loss"),
        F.avg((argmax(p) == F.col("label")).cast("double")).alias("accuracy"))
    missing = samples.select(by).distinct().join(out.select(by), by, "left_anti")
    if not missing.isEmpty():
        raise ValueError(f"groups without probabilities: {[r[0] for r in missing.collect()[:10]]}")
    return out


# --- runs ----------------------------------------------------------------------------

def run_summary(epochs: DataFrame) -> DataFrame:
    """Last-epoch metrics and the best validation accuracy of every run."""
    rows = epochs.dropDuplicates()
    last = F.max_by(F.struct("train_loss", "train_accuracy", "val_loss", "val_accuracy"), "epoch")
    va = F.col("val_accuracy")
    best_at = F.min_by("epoch", F.when(va.isNotNull(), F.struct((-va).alias("a"), F.col("epoch"))))
    out = rows.groupBy("run_id").agg(
        F.count_distinct("epoch").cast("int").alias("epochs"), last.alias("_last"),
        F.max(va).alias("best_val_accuracy"), best_at.cast("int").alias("best_epoch"))
    return out.select("run_id", "epochs", "_last.*", "best_val_accuracy", "best_epoch")


def training_gate(runs: DataFrame, min_val_accuracy: float = 0.7,
                  max_overfit_gap: float = 0.15) -> DataFrame:
    """Every failure of every run: accuracy below the minimum, then overfitting."""
    gap = F.col("val_loss") - F.col("train_loss")
    low = F.coalesce("best_val_accuracy", F.lit(0.0)) < F.lit(min_val_accuracy)
    over = gap.isNotNull() & (gap > F.lit(max_overfit_gap))
    failures = F.array_compact(F.array(F.when(low, F.lit("accuracy_too_low")),
                                       F.when(over, F.lit("overfit"))))
    return runs.select("run_id", "best_val_accuracy", gap.alias("gap"),
                       (F.size(failures) == 0).alias("passed"), failures.alias("failures"))


def _has_alias(name: str):
    return F.array_contains(F.col("aliases"), F.lit(name))


def champion_gate(versions: DataFrame, runs: DataFrame, margin: float = 0.0) -> DataFrame:
    """Challenger against champion, per model: missing metric, no champion, better, not better."""
    metric = runs.select("run_id", F.col("best_val_accuracy").alias("metric"))
    challengers = versions.filter(_has_alias("challenger")).join(metric, "run_id", "left") \
        .select("model_name", F.col("version").alias("challenger_version"),
                F.col("metric").alias("challenger_metric"))
    champions = versions.filter(_has_alias("champion")).join(metric, "run_id", "left") \
        .select("model_name", F.col("version").alias("champion_version"),
                F.col("metric").alias("champion_metric"))
    j = challengers.join(champions, "model_name", "left")
    ch, cp = F.col("challenger_metric"), F.col("champion_metric")
    reason = F.when(ch.isNull(), F.lit("missing_challenger_metric")) \
        .when(F.col("champion_version").isNull() | cp.isNull(), F.lit("no_champion")) \
        .when(ch > cp + F.lit(margin), F.lit("better")).otherwise(F.lit("not_better"))
    return j.select("model_name", "challenger_version", "champion_version", "challenger_metric",
                    "champion_metric", reason.isin("no_champion", "better").alias("passed"),
                    reason.alias("reason_code"))


def champion_history(versions: DataFrame, runs: DataFrame, gate: DataFrame,
                     margin: float = 0.0) -> DataFrame:
    """Champion after each version, promoting eligible versions only on improvement.

    With ``margin == 0`` the champion's metric is the running maximum of the
    eligible metrics, so windows suffice.  With a margin the outcome depends
    on earlier promotions and each model's versions are folded in order.
    """
    info = runs.select("run_id", "best_val_accuracy").join(gate.select("run_id", "passed"), "run_id")
    v = versions.select("model_name", "version", "run_id").join(info, "run_id", "left")
    bva = F.col("best_val_accuracy")
    v = v.withColumn("eligible", F.coalesce(F.col("passed") & bva.isNotNull(), F.lit(False)))
    if margin == 0.0:
        w = Window.partitionBy("model_name").orderBy("version")
        before = w.rowsBetween(Window.unboundedPreceding, -1)
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        best_before = F.max(F.when(F.col("eligible"), bva)).over(before)
        promoted = F.col("eligible") & (best_before.isNull() | (bva > best_before))
        v = v.withColumn("promoted", promoted)
        return v.select("model_name", "version", "eligible", "promoted",
                        F.last(F.when(F.col("promoted"), F.col("version")), ignorenulls=True)
                        .over(upto).alias("champion_after"))
    steps = v.groupBy("model_name").agg(F.array_sort(F.collect_list(
        F.struct("version", "eligible", F.col("best_val_accuracy").alias("m")))).alias("s"))
    start = F.struct(F.lit(None).cast("int").alias("cv"), F.lit(None).cast("double").alias("cm"),
                     F.array().cast("array<struct<version:int,eligible:boolean,promoted:boolean,"
                                    "champion_after:int>>").alias("out"))

    def step(acc, x):
        promote = x["eligible"] & (acc["cv"].isNull() | (x["m"] > acc["cm"] + F.lit(margin)))
        cv = F.when(promote, x["version"]).otherwise(acc["cv"])
        cm = F.when(promote, x["m"]).otherwise(acc["cm"])
        row = F.struct(x["version"].alias("version"), x["eligible"].alias("eligible"),
                       promote.alias("promoted"), cv.alias("champion_after"))
        return F.struct(cv.alias("cv"), cm.alias("cm"), F.array_append(acc["out"], row).alias("out"))

    folded = steps.select("model_name", F.explode(F.aggregate("s", start, step)["out"]).alias("r"))
    return folded.select("model_name", "r.*")


def promote(versions: DataFrame, winners: DataFrame) -> DataFrame:
    """The registry after ``winners`` (model_name, version) became their models' champions.

    A model has one champion: its earlier one loses the alias, and the winner is no
    longer a challenger.  Models without a winner stay as they are.
    """
    won = winners.groupBy("model_name").agg(F.max("version").alias("_won"))
    held = F.coalesce("aliases", F.array().cast("array<string>"))
    others = F.array_remove(held, "champion")
    aliases = F.when(F.col("_won").isNull(), F.col("aliases")) \
        .when(F.col("version") == F.col("_won"), F.array_append(F.array_remove(others, "challenger"), F.lit("champion"))) \
        .otherwise(others)
    return versions.join(won, "model_name", "left").withColumn("aliases", aliases).select(*versions.columns)


def challengers(versions: DataFrame) -> DataFrame:
    return versions.filter(_has_alias("challenger")).select("model_name", "version")


def rollback_target(versions: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Highest version below the champion's, per model with a champion.

    That version may never have passed a gate.  With ``history`` (the output
    of :func:`champion_history`) the target is instead the champion that held
    the title before the current one.
    """
    champs = versions.filter(_has_alias("champion")).select(
        "model_name", F.col("version").alias("champion_version"))
    if history is not None:
        before = history.join(champs, "model_name") \
            .filter((F.col("version") < F.col("champion_version")) & F.col("champion_after").isNotNull()
                    & (F.col("champion_after") != F.col("champion_version"))) \
            .groupBy("model_name").agg(F.max_by("champion_after", "version").alias("rollback_version"))
        return champs.join(before, "model_name", "left") \
            .select("model_name", "champion_version", "rollback_version")
    below = versions.select("model_name", "version").join(champs, "model_name") \
        .filter(F.col("version") < F.col("champion_version")) \
        .groupBy("model_name").agg(F.max("version").alias("rollback_version"))
    return champs.join(below, "model_name", "left") \
        .select("model_name", "champion_version", "rollback_version")


def resolve_model_version(predictions: DataFrame, versions: DataFrame, model_name: str) -> DataFrame:
    """Replace an alias written as the version (``@champion``) by the version that holds it.

    Aliases are read from the registry as it is now; other version texts are
    kept as written.
    """
    holders = versions.filter(F.col("model_name") == F.lit(model_name)).select(
        F.explode("aliases").alias("alias"), F.col("version").cast("string").alias("_resolved")) \
        .select(F.concat(F.lit("@"), "alias").alias("model_version"), "_resolved")
    return predictions.join(F.broadcast(holders), "model_version", "left") \
        .withColumn("model_version", F.coalesce("_resolved", "model_version")).drop("_resolved")


def round_summary(samples: DataFrame) -> DataFrame:
    """Per round: size, additions, removals, stored-model accuracy, and first/last/best."""
    ids = samples.select("round_num", "sample_id").distinct()
    rounds = samples.groupBy("round_num").agg(F.count(F.lit(1)).alias("rows"))
    prev = ids.select((F.col("round_num") + 1).alias("round_num"), "sample_id")
    added = ids.join(prev, ["round_num", "sample_id"], "left_anti").groupBy("round_num") \
        .agg(F.count(F.lit(1)).alias("added"))
    removed = prev.join(ids, ["round_num", "sample_id"], "left_anti").groupBy("round_num") \
        .agg(F.count(F.lit(1)).alias("removed"))
    acc = evaluate_classifier(samples).select("round_num", "accuracy")
    per = rounds.join(added, "round_num", "left").join(removed, "round_num", "left") \
        .join(acc, "round_num", "left") \
        .select("round_num", "rows", F.coalesce("added", F.lit(0)).alias("added"),
                F.coalesce("removed", F.lit(0)).alias("removed"), "accuracy")
    # one row per round: windows over this small table are cheap
    w = Window.orderBy("round_num").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    best = F.max_by(F.struct("accuracy", (-F.col("round_num")).alias("r")),
                    F.struct("accuracy", (-F.col("round_num")).alias("r"))).over(w)
    first = F.first("accuracy").over(w)
    last = F.last("accuracy").over(w)
    return per.select(
        "round_num", "rows", F.col("added").cast("bigint").alias("added"),
        F.col("removed").cast("bigint").alias("removed"), "accuracy",
        first.alias("first_accuracy"), last.alias("last_accuracy"),
        best["accuracy"].alias("best_accuracy"), (-best["r"]).cast("int").alias("best_round"),
        (last - first).alias("improvement"))


# --- fitting and scoring ----------------------------------------------------------------

def fit_classifier(train: DataFrame, max_iter: int = 100, reg_param: float = 1e-4,
                   features: str = "features", label: str = "label",
                   classes: int | None = None) -> LogisticRegressionModel:
    """Multinomial logistic regression on an ``array<float>`` feature column.

    With ``classes`` the model has that many outputs even when ``train`` lacks some of
    them; by default the largest label of ``train`` decides.
    """
    known = {"ml_attr": {"type": "nominal", "num_vals": classes}} if classes else {}
    data = train.select(array_to_vector(F.col(features).cast("array<double>")).alias("fv"),
                        F.col(label).cast("double").alias("y", metadata=known))
    lr = LogisticRegression(featuresCol="fv", labelCol="y", family="multinomial",
                            maxIter=max_iter, regParam=reg_param, elasticNetParam=0.0)
    return lr.fit(data)


def class_count(samples: DataFrame) -> int:
    """Classes of the whole dataset: any round's labels and earlier score vectors count."""
    return samples.agg(F.greatest(F.max("label") + 1, F.max(F.size("probabilities")))).first()[0]


def fit_best_classifier(train: DataFrame, val: DataFrame, reg_params=(1e-4, 1e-2, 1e-1),
                        max_iter: int = 100):
    """Fit one candidate per regularization and keep the best on ``val``.

    Candidates are ranked by validation accuracy, then by lower validation
    loss; returns ``(model, reg_param, accuracy, loss)``.
    """
    best = None
    for reg in reg_params:
        model = fit_classifier(train, max_iter, reg)
        m = score(model, val, "candidate").agg(
            F.avg((F.col("predicted_class") == F.col("label")).cast("double")).alias("accuracy"),
            F.avg(-F.log(F.greatest(F.get("probabilities", F.col("label")),
                                    F.lit(PROBABILITY_FLOOR)))).alias("loss")).first()
        key = (m["accuracy"] or 0.0, -(m["loss"] or float("inf")))
        if best is None or key > best[0]:
            best = (key, model, reg, m["accuracy"], m["loss"])
    return best[1], best[2], best[3], best[4]


def score(model: LogisticRegressionModel, df: DataFrame, version: str,
          features: str = "features") -> DataFrame:
    """Probabilities, argmax class, its probability and the model version of every row."""
    staged = df.withColumn("fv", array_to_vector(F.col(features).cast("array<double>")))
    scored = model.transform(staged).withColumn("probabilities", vector_to_array("probability"))
    idx = argmax("probabilities")
    return scored.drop("fv", "rawPrediction", "probability", "prediction") \
        .withColumn("predicted_class", idx) \
        .withColumn("confidence", F.get("probabilities", idx)) \
        .withColumn("model_version", F.lit(version))


def split_round(samples: DataFrame, round_num: int, train_fraction: float = 0.8,
                seed: int = 42) -> DataFrame:
    rows = samples.filter(F.col("round_num") == F.lit(round_num))
    return stratified_split(rows, "class_name", ["sample_id"], train_fraction, seed)


def model_version(round_num: int, seed: int, params: dict) -> str:
    """A version text fixed by the training inputs."""
    digest = hashlib.sha1(json.dumps({"round": round_num, "seed": seed, **params},
                                     sort_keys=True).encode()).hexdigest()[:12]
    return f"logreg-r{round_num}-{digest}"


def train_classifier(samples: DataFrame, round_num: int = 5, seed: int = 42,
                     model_root: str | None = None, runs_path: str | None = None,
                     max_iter: int = 100, reg_param: float = 1e-4):
    """Fit on the round's train split; return (model, version, split rows).

    The model is saved under ``model_root/<run_id>`` and one metrics row per
    fit is appended to the runs table at ``runs_path``.
    """
    spark = samples.sparkSession
    split = split_round(samples, round_num, seed=seed)
    params = {"max_iter": max_iter, "reg_param": reg_param}
    version = model_version(round_num, seed, params)
    model = fit_classifier(split.filter(F.col("split") == "train"), max_iter, reg_param, classes=class_count(samples))
    run_id = f"{version}-{int(time.time() * 1000)}"
    if model_root:
        model.write().overwrite().save(f"{model_root}/{run_id}")
    if runs_path:
        scored = score(model, split, version)
        metrics = scored.groupBy("split").agg(
            F.avg(-F.log(F.greatest(F.get("probabilities", F.col("label")),
                                    F.lit(PROBABILITY_FLOOR)))).alias("loss"),
            F.avg((F.col("predicted_class") == F.col("label")).cast("double")).alias("accuracy"))
        m = {r["split"]: r for r in metrics.collect()}
        row = (run_id, version, round_num, 1,
               m["train"]["loss"] if "train" in m else None,
               m["train"]["accuracy"] if "train" in m else None,
               m["val"]["loss"] if "val" in m else None,
               m["val"]["accuracy"] if "val" in m else None,
               model.summary.totalIterations)
        spark.createDataFrame([row], "run_id string, model_version string, round_num int, epoch int, "
                                     "train_loss double, train_accuracy double, val_loss double, "
                                     "val_accuracy double, iterations int") \
            .write.mode("append").parquet(runs_path)
    return model, version, split


def train_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    model, version, split = train_classifier(
        table(spark, root, "samples"), 5, 42, model_root=shared_path(spark, "models"),
        runs_path=shared_path(spark, "runs"))
    val = split.filter(F.col("split") == "val")
    return score(model, val, version).select(
        "sample_id", "label", F.col("predicted_class").alias("predicted_label"), "probabilities")


def score_samples_job(spark: SparkSession, root: str) -> DataFrame:
    samples = table(spark, root, "samples")
    model, version, _ = train_classifier(samples, 5, 42, model_root=shared_path(spark, "models"))
    return score(model, samples, version).select(
        "sample_id", "round_num", "probabilities", "predicted_class", "confidence", "model_version")


def evaluate_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    return evaluate_classifier(table(spark, root, "samples"))


def run_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return run_summary(table(spark, root, "run_epochs"))


def training_gate_job(spark: SparkSession, root: str) -> DataFrame:
    return training_gate(run_summary(table(spark, root, "run_epochs")))


def champion_gate_job(spark: SparkSession, root: str) -> DataFrame:
    return champion_gate(table(spark, root, "model_versions"),
                         run_summary(table(spark, root, "run_epochs")))


def champion_history_job(spark: SparkSession, root: str) -> DataFrame:
    runs = run_summary(table(spark, root, "run_epochs"))
    return champion_history(table(spark, root, "model_versions"), runs, training_gate(runs))


def rollback_target_job(spark: SparkSession, root: str) -> DataFrame:
    return rollback_target(table(spark, root, "model_versions"))


def round_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return round_summary(table(spark, root, "samples"))


def score_external(df: DataFrame, make_predict_fn, version: str, n_features: int,
                   features: str = "features", batch_size: int = 1024) -> DataFrame:
    """Score rows with a model from outside MLlib, in Arrow batches.

    ``make_predict_fn`` is called once per Python worker and returns a
    function from a ``(batch, n_features)`` float array to a ``(batch,
    K)`` array of class probabilities (for example an ONNX or NumPy model);
    it runs through ``predict_batch_udf``, so rows move in batches of
    ``batch_size``.  Adds ``probabilities``, ``predicted_class``,
    ``confidence`` and ``model_version``.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql import types as T

    predict = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.DoubleType()),
                                batch_size=batch_size, input_tensor_shapes=[[n_features]])
    scored = df.withColumn("probabilities", predict(F.col(features).cast("array<double>")))
    idx = argmax("probabilities")
    return scored.withColumn("predicted_class", idx) \
        .withColumn("confidence", F.get("probabilities", idx)) \
        .withColumn("model_version", F.lit(version))
