"""The loop's rounds: select for labelling, accumulate, train, retrain and clean.

Each round composes the operators into one pass of the loop and returns a
small result table; gates decide whether later steps run.  Follow-up
actions (labelling tasks, retraining requests, snapshots, ledgers) are rows
written to tables under the session's shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloop.functions.scoring import HUMAN_REVIEW, label_text, nonempty
from labelloop.functions.topk import top_k_distinct
from labelloop.operators import assembly, drift, images, labels, training, transforms, versioning
from labelloop.operators.serving import promotion_allowed
from labelloop.plans.monitoring import window_filter
from labelloop.session import cut_lineage, table, work_dir


# --- active learning ------------------------------------------------------------------------------

def review_candidates(predictions: DataFrame, as_of: str, lookback_days: int = 1) -> DataFrame:
    """Distinct predictions routed exactly to human review, flushed in the window."""
    rows = predictions.filter((F.col("routing_decision") == HUMAN_REVIEW)
                              & window_filter("logged_at", as_of, lookback_days))
    return rows.select("pred_id", "image_ref", "class_name", "confidence", "uncertainty_score",
                       F.coalesce("uncertainty_score", F.lit(0.0)).alias("score")) \
        .dropDuplicates(["pred_id"])


def write_labeling_tasks(selected: DataFrame, path: str) -> int:
    """One JSON task per row, with the image, the predicted class and its confidence."""
    task = F.to_json(F.struct(
        F.struct(F.col("image_ref").alias("image")).alias("data"),
        F.array(F.struct(F.col("class_name").alias("predicted_class"),
                         F.col("confidence").alias("score"))).alias("predictions"),
        F.struct(F.col("pred_id"), F.col("rank")).alias("meta")))
    selected.select(task.alias("value")).write.mode("overwrite").text(path)
    return selected.sparkSession.read.text(path).count()


def active_learning_round(predictions: DataFrame, as_of: str, lookback_days: int = 1,
                          budget: int = 100, tasks_path: str | None = None,
                          report_path: str | None = None) -> DataFrame:
    """The ``budget`` most uncertain review candidates of the window, written as tasks."""
    spark = predictions.sparkSession
    pool = review_candidates(predictions, as_of, lookback_days)
    selected = top_k_distinct(pool, "pred_id", "score", budget).select(
        "rank", "pred_id", "image_ref", "class_name", "confidence", "uncertainty_score")
    if tasks_path is None:
        return selected
    path = f"{tasks_path}/tasks"
    selected.write.mode("overwrite").parquet(f"{tasks_path}/selected")
    chosen = spark.read.parquet(f"{tasks_path}/selected")
    written = write_labeling_tasks(chosen, path) if not chosen.isEmpty() else 0
    if report_path:
        spark.createDataFrame([(pool.count(), chosen.count(), written)],
                              "pool_size bigint, selected bigint, tasks_written bigint") \
            .write.mode("overwrite").parquet(report_path)
    return chosen


def active_learning_round_job(spark: SparkSession, root: str, as_of: str = "2026-03-30") -> DataFrame:
    run = work_dir(spark, "active-learning")
    return active_learning_round(table(spark, root, "predictions"), as_of, 1, 100,
                                 tasks_path=run, report_path=f"{run}/report")


# --- accumulation ----------------------------------------------------------------------------------

ACCUMULATION_SCHEMA = ("passed boolean, reason_code string, n bigint, top_label string, top_share double, "
                       "files_consumed bigint, retrain_requested boolean")


def batch_rejection(n: int, top_share: float | None, existing_count: int, max_ratio: float = 0.3,
                    min_samples: int = 50, max_class_share: float = 0.8) -> str | None:
    """Why a batch of ``n`` pseudo-labels may not join the training set; the first failure wins."""
    if n < min_samples:
        return "too_few_samples"
    if top_share > max_class_share:
        return "class_imbalance"
    return "ratio_exceeded" if n / (existing_count + n) > max_ratio else None


def accumulation_round(pseudo: DataFrame, existing_count: int, ledger_path: str,
                       requests_path: str | None = None, max_ratio: float = 0.3,
                       min_samples: int = 50, max_class_share: float = 0.8) -> DataFrame:
    """Gate all pending pseudo-labels as one batch; on a pass retire their files.

    A pass appends the batch's distinct files to the ledger at
    ``ledger_path`` and one retraining request to ``requests_path``; a
    rejected batch stays pending.
    """
    spark = pseudo.sparkSession
    pending = assembly.pending_pseudo_labels(pseudo, assembly.read_ledger(spark, ledger_path))
    rows = pending.select("source_file", label_text("class_name", "predicted_class").alias("label"))
    per_label = rows.groupBy("label").agg(F.count(F.lit(1)).alias("c"))
    s = per_label.agg(F.sum("c").alias("n"),
                      F.min(F.struct((-F.col("c")).alias("nc"), F.col("label").alias("l"))).alias("top")) \
        .first()
    n = int(s["n"] or 0)
    top_label = s["top"]["l"] if s["top"] else None
    top_share = (-s["top"]["nc"] / n) if n else None
    reason = batch_rejection(n, top_share, existing_count, max_ratio, min_samples, max_class_share)
    passed = reason is None
    files = 0
    if passed:
        batch_files = pending.select("source_file").distinct()
        files = batch_files.count()
        assembly.record_consumed(batch_files, ledger_path)
        if requests_path:
            spark.createDataFrame([("ct_on_accumulation", n, files)],
                                  "trigger_type string, samples bigint, files bigint") \
                .withColumn("requested_at", F.current_timestamp()) \
                .write.mode("append").parquet(requests_path)
    return spark.createDataFrame([(passed, reason, n, top_label, top_share, files, passed)],
                                 ACCUMULATION_SCHEMA)


def accumulation_round_job(spark: SparkSession, root: str, existing_count: int = 20000) -> DataFrame:
    run = work_dir(spark, "accumulation")
    return accumulation_round(table(spark, root, "pseudo_labels"), existing_count,
                              f"{run}/ledger", f"{run}/retrain-requests")


# --- training ---------------------------------------------------------------------------------------

TRAINING_SCHEMA = ("status string, round_num int, rows bigint, train_rows bigint, health_score double, "
                   "health_passed boolean, model_version string, train_accuracy double, val_accuracy double, "
                   "val_loss double, label_issues bigint, audit_error string")


def _split_metrics(scored: DataFrame) -> dict:
    m = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(-F.log(F.greatest(F.get("probabilities", F.col("label")),
                                F.lit(training.PROBABILITY_FLOOR)))).alias("loss"),
        F.avg((F.col("predicted_class") == F.col("label")).cast("double")).alias("accuracy")).collect()
    return {r["split"]: r for r in m}


def training_round(samples: DataFrame, payloads: DataFrame, round_num: int = 5,
                   run_label_validation: bool = False, min_health_score: float = 0.5,
                   seed: int = 42) -> DataFrame:
    """G1 on the train split's images, then fit; an optional label audit never fails the round."""
    spark = samples.sparkSession
    split = training.split_round(samples, round_num, seed=seed)
    split = cut_lineage(split)
    train = split.filter(F.col("split") == "train")
    train_images = payloads.join(train.select("image_ref").distinct(), "image_ref", "left_semi")
    health = images.health_gate(images.health_flags(train_images), min_health_score).first()
    rows, n_train = split.count(), train.count()
    if not health["passed"]:
        return spark.createDataFrame([("failed_health", round_num, rows, n_train, health["health_score"],
                                       False, None, None, None, None, None, None)], TRAINING_SCHEMA)
    model = training.fit_classifier(train)
    version = training.model_version(round_num, seed, {"round": "training"})
    m = _split_metrics(training.score(model, split, version))
    issues, error = None, None
    if run_label_validation:
        try:
            audited = labels.audited_rows(split)
            labels.validate_probabilities(audited)
            issues = labels.label_issues(audited).count()
        except Exception as exc:  # the audit is advisory
            error = f"{type(exc).__name__}: {exc}"
    return spark.createDataFrame([(
        "completed", round_num, rows, n_train, health["health_score"], True, version,
        m["train"]["accuracy"] if "train" in m else None, m["val"]["accuracy"] if "val" in m else None,
        m["val"]["loss"] if "val" in m else None, issues, error)], TRAINING_SCHEMA)


def training_round_job(spark: SparkSession, root: str) -> DataFrame:
    return training_round(table(spark, root, "samples"), table(spark, root, "payloads"),
                          run_label_validation=True)


# --- retraining ---------------------------------------------------------------------------------------

RETRAINING_SCHEMA = ("status string, stopped_at string, reason string, rows bigint, train_rows bigint, "
                     "val_rows bigint, health_score double, data_hash string, model_version string, "
                     "val_accuracy double, gap double, champion_metric double, promoted boolean, "
                     "classes int, unlabelled_rows bigint")

PIXEL_FEATURES = 8


def named_labels(rows: DataFrame, pseudo: DataFrame | None) -> DataFrame:
    """Rows with ``class_name``, the label as lower-case text; null for a blank label.

    A pseudo-label without a name carries its class index; it gets the name that the
    other pseudo-labels of that index have most often.
    """
    name = F.col("label")
    if pseudo is not None:
        names = pseudo.filter(nonempty("class_name")).groupBy(F.col("predicted_class").cast("string").alias("label")) \
            .agg(F.mode("class_name", deterministic=True).alias("_name"))
        rows, name = rows.join(names, "label", "left"), F.coalesce("_name", "label")
    return rows.withColumn("class_name", F.nullif(F.lower(F.trim(name)), F.lit(""))).drop("_name")


def pixel_features(rows: DataFrame, payloads: DataFrame, size: int = PIXEL_FEATURES) -> DataFrame:
    """Rows joined to their decodable image, with normalized ``size x size`` RGB as features."""
    tensors = transforms.preprocess_images(
        payloads.join(rows.select("image_ref").distinct(), "image_ref", "left_semi"), size)
    return rows.join(tensors.select("image_ref", F.col("tensor").alias("features")), "image_ref")


def retraining_round(tasks: DataFrame | None, pseudo: DataFrame | None, payloads: DataFrame,
                     epochs: DataFrame, versions: DataFrame, model_name: str, round_num: int,
                     run_root: str, min_health_score: float = 0.5, margin: float = 0.0,
                     seed: int = 42, canary: DataFrame | None = None) -> DataFrame:
    """Merge, split, G1, version, train, G2, G3 and promote; stop at the first failed gate.

    Every label text is a class of its own.  A promotion writes the registry with the new
    version as champion to ``run_root/model_versions``; a ``canary`` verdict that is not
    ``rolled_out`` withholds it.
    """
    spark = payloads.sparkSession

    def stop(stage, reason, **kw):
        values = {"status": "failed" if stage else "skipped", "stopped_at": stage, "reason": reason, **kw}
        cols = [c.split(" ")[0] for c in RETRAINING_SCHEMA.split(", ")]
        return spark.createDataFrame([tuple(values.get(c) for c in cols)], RETRAINING_SCHEMA)

    rows = assembly.training_set(tasks, pseudo, payloads, seed=seed)
    rows = cut_lineage(named_labels(rows, pseudo).drop("label").filter("class_name IS NOT NULL"))
    sources = assembly.merge_labels(None if tasks is None else assembly.human_rows(tasks),
                                    None if pseudo is None else assembly.pseudo_rows(pseudo))
    n, unlabelled = rows.count(), sources.filter("label IS NULL OR trim(label) = ''").count()
    if n == 0:
        return stop(None, "no_labelled_rows", rows=0, unlabelled_rows=unlabelled)
    indexer = StringIndexer(inputCol="class_name", outputCol="label", stringOrderType="alphabetAsc").fit(rows)
    rows, classes = indexer.transform(rows).withColumn("label", F.col("label").cast("int")), len(indexer.labels)
    train_rows = rows.filter(F.col("split") == "train")
    n_train, n_val = train_rows.count(), n - train_rows.count()
    train_images = payloads.join(train_rows.select("image_ref").distinct(), "image_ref", "left_semi")
    health = images.health_gate(images.health_flags(train_images), min_health_score).first()
    base = {"rows": n, "train_rows": n_train, "val_rows": n_val, "health_score": health["health_score"],
            "classes": classes, "unlabelled_rows": unlabelled}
    if not health["passed"]:
        return stop("health_gate", "health_below_minimum", **base)
    snap = f"{run_root}/dataset"
    rows.write.mode("errorifexists").parquet(snap)
    data_hash = versioning.fingerprint(spark.read.parquet(snap).withColumn("_r", F.lit(round_num)),
                                       ["_r"]).first()["data_hash"]
    base["data_hash"] = data_hash
    featured = pixel_features(spark.read.parquet(snap), payloads)
    model = training.fit_classifier(featured.filter(F.col("split") == "train"), classes=classes)
    version = training.model_version(round_num, seed, {"data": data_hash})
    m = _split_metrics(training.score(model, featured, version))
    val_acc = m["val"]["accuracy"] if "val" in m else None
    run_id = f"{version}-{uuid.uuid4().hex[:8]}"
    run = spark.createDataFrame([(run_id, 1, m["train"]["loss"] if "train" in m else None,
                                  m["train"]["accuracy"] if "train" in m else None,
                                  m["val"]["loss"] if "val" in m else None, val_acc)],
                                "run_id string, epoch int, train_loss double, train_accuracy double, "
                                "val_loss double, val_accuracy double")
    model.write().overwrite().save(f"{run_root}/model")
    gate = training.training_gate(training.run_summary(run)).first()
    base.update(model_version=version, val_accuracy=val_acc, gap=gate["gap"])
    if not gate["passed"]:
        return stop("training_gate", ",".join(gate["failures"]), **base)
    summary = training.run_summary(epochs)
    champ = versions.filter((F.col("model_name") == model_name)
                            & F.array_contains("aliases", "champion")).join(summary, "run_id", "left") \
        .select("best_val_accuracy").first()
    champ_metric = champ["best_val_accuracy"] if champ else None
    better = champ_metric is None or (val_acc is not None and val_acc > champ_metric + margin)
    base["champion_metric"] = champ_metric
    if not better:
        return stop("champion_gate", "not_better", **base)
    if canary is not None and not promotion_allowed(canary):
        return stop("canary", "rolled_back", **base)
    latest = versions.filter(F.col("model_name") == model_name).agg(F.max("version")).first()[0] or 0
    new = spark.createDataFrame([(run_id, model_name, latest + 1)], "run_id string, model_name string, version int")
    registry = versions.unionByName(new.withColumn("created_at", F.current_timestamp()).withColumn("status", F.lit("READY")),
                                    allowMissingColumns=True)
    training.promote(registry, new).write.mode("errorifexists").parquet(f"{run_root}/model_versions")
    base["promoted"] = True
    return spark.createDataFrame([tuple({"status": "completed", **base}.get(c.split(" ")[0])
                                        for c in RETRAINING_SCHEMA.split(", "))], RETRAINING_SCHEMA)


def retraining_round_job(spark: SparkSession, root: str) -> DataFrame:
    versions = table(spark, root, "model_versions")
    name = versions.groupBy("model_name").count().orderBy(F.desc("count"), "model_name").first()["model_name"]
    return retraining_round(assembly.try_table(spark, root, "annotation_tasks"),
                            assembly.try_table(spark, root, "pseudo_labels"),
                            table(spark, root, "payloads"), table(spark, root, "run_epochs"),
                            versions, name, 6, work_dir(spark, "retraining"))


# --- cleaning ---------------------------------------------------------------------------------------

CLEANING_SCHEMA = ("round int, rows_before bigint, images_removed bigint, labels_removed bigint, "
                   "rows_after bigint, val_accuracy double, data_hash string, drift_share double, "
                   "promoted boolean, champion_round int")


def cleaning_rounds(dataset: DataFrame, payloads: DataFrame, root: str, rounds: int = 10,
                    max_label_removals: int = 100, seed: int = 42) -> DataFrame:
    """Repeatedly drop bad images, train, drop likely wrong labels, snapshot and compare.

    Each round's cleaned set is written under ``root`` (cutting the lineage);
    label cleaning uses the round model's probabilities and starts in round 2;
    drift compares each round's class probabilities with the previous round's;
    the model is promoted when its validation accuracy beats every earlier one.
    """
    spark = dataset.sparkSession
    bad = cut_lineage(images.health_flags(payloads).filter("any_issue").select("image_ref"))
    current = dataset.select("sample_id", "image_ref", "class_name", "label", "features")
    results, best, champion, previous = [], None, None, None
    before = current.count()
    for r in range(1, rounds + 1):
        kept = cut_lineage(current.join(bad, "image_ref", "left_anti").select(*current.columns))
        n_kept = kept.count()
        split = cut_lineage(assembly.stratified_split(kept, "class_name", ["sample_id"], 0.8, seed))
        model = training.fit_classifier(split.filter(F.col("split") == "train"))
        scored = cut_lineage(training.score(model, split, f"cleaning-{r}"))
        m = _split_metrics(scored)
        val_acc = m["val"]["accuracy"] if "val" in m else None
        cleaned = kept
        if r >= 2:
            audited = scored.select("sample_id", "label", "probabilities")
            issues = labels.label_issues(audited).select("sample_id").orderBy("sample_id") \
                .limit(max_label_removals)
            cleaned = kept.join(issues, "sample_id", "left_anti").select(*current.columns)
        path = f"{root}/round={r}"
        cleaned.write.mode("errorifexists").parquet(path)
        cleaned = spark.read.parquet(path)
        after = cleaned.count()
        fp = versioning.fingerprint(cleaned.withColumn("_r", F.lit(r)), ["_r"]).first()
        probs = scored.select(F.lit(r).alias("round_num"), "probabilities")
        share = None
        if previous is not None:
            d = drift.round_drift(previous.unionByName(probs))
            share = d.agg(F.avg(F.col("drifted").cast("double"))).first()[0]
        previous = probs
        promoted = val_acc is not None and (best is None or val_acc > best)
        if promoted:
            best, champion = val_acc, r
        results.append((r, before, before - n_kept, n_kept - after, after, val_acc,
                        fp["data_hash"] if fp else None, share, promoted, champion))
        current, before = cleaned, after
    return spark.createDataFrame(results, CLEANING_SCHEMA)


def cleaning_rounds_job(spark: SparkSession, root: str, round_num: int = 5) -> DataFrame:
    data = table(spark, root, "samples").filter(F.col("round_num") == F.lit(round_num))
    return cleaning_rounds(data, table(spark, root, "payloads"), work_dir(spark, "cleaning"))
