"""Scoring, routing, review pools and top-k selection over the prediction log.

The log is append-only and a flush can be written twice; copies share
``pred_id`` and are identical, so each job de-duplicates on ``pred_id`` after
pruning to the columns it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelloop.functions import scoring
from labelloop.functions.topk import top_k_distinct
from labelloop.session import table


def distinct_predictions(predictions: DataFrame, *cols: str) -> DataFrame:
    """One row per ``pred_id`` with the given columns."""
    keep = ["pred_id", *[c for c in cols if c != "pred_id"]]
    return predictions.select(*keep).dropDuplicates(["pred_id"])


# --- uncertainty and routing -------------------------------------------------

def entropy_uncertainty(predictions: DataFrame) -> DataFrame:
    """Normalized entropy of each prediction's probability vector."""
    return distinct_predictions(predictions, "probabilities").select(
        "pred_id", scoring.entropy_uncertainty("probabilities").alias("uncertainty"))


def margin_uncertainty(predictions: DataFrame) -> DataFrame:
    """One minus the gap between the two largest probabilities."""
    return distinct_predictions(predictions, "probabilities").select(
        "pred_id", scoring.margin_uncertainty("probabilities").alias("uncertainty"))


def route_predictions(predictions: DataFrame, auto_threshold: float = 0.95,
                      uncertainty_threshold: float = 0.5) -> DataFrame:
    """Route each logged prediction from its confidence and logged uncertainty."""
    return distinct_predictions(predictions, "confidence", "uncertainty_score").select(
        "pred_id",
        scoring.route("confidence", "uncertainty_score", auto_threshold,
                      uncertainty_threshold).alias("route"))


def review_pool(predictions: DataFrame) -> DataFrame:
    """Logged predictions routed to human review, each once."""
    cols = ["ts", "logged_at", "image_ref", "class_name", "confidence", "uncertainty_score"]
    return distinct_predictions(
        predictions.filter(F.col("routing_decision") == scoring.HUMAN_REVIEW), *cols)


def pseudo_label_rows(predictions: DataFrame) -> DataFrame:
    """Auto-accumulated predictions as pseudo-labelled training rows."""
    rows = predictions.filter(
        (F.col("routing_decision") == scoring.AUTO_ACCUMULATE) & scoring.nonempty("image_ref"))
    return distinct_predictions(
        rows, "image_ref", "class_name", "predicted_class", "confidence", "model_version"
    ).select("pred_id", "image_ref",
             scoring.label_text("class_name", "predicted_class", "unknown").alias("label"),
             "confidence", "model_version")


def softmax_prediction(logits: DataFrame, class_names: list[str] | None,
                       keys: tuple[str, ...] = ("sample_id", "round_num"),
                       logits_col: str = "logits") -> DataFrame:
    """Probabilities, predicted class, its name and confidence from logits.

    The name is null when no names are given or the index has none.
    """
    names = F.array(*[F.lit(n) for n in (class_names or [])]).cast("array<string>")
    probs = logits.select(*keys, scoring.softmax(logits_col).alias("probabilities"))
    idx = scoring.argmax("probabilities")
    return probs.select(
        *keys, "probabilities",
        idx.alias("predicted_class"),
        F.get(names, idx).alias("class_name"),
        F.get("probabilities", idx).alias("confidence"))


# --- counts -----------------------------------------------------------------

def class_distribution(predictions: DataFrame) -> DataFrame:
    """Predictions per model version and class label (name, else index text)."""
    rows = distinct_predictions(predictions, "model_version", "class_name", "predicted_class")
    return rows.groupBy(
        "model_version",
        F.coalesce("class_name", F.col("predicted_class").cast("string")).alias("label"),
    ).agg(F.count(F.lit(1)).alias("predictions"))


def routing_summary(predictions: DataFrame) -> DataFrame:
    """Predictions and mean logged uncertainty per UTC day and logged route."""
    rows = distinct_predictions(predictions, "ts", "routing_decision", "uncertainty_score")
    return rows.groupBy(F.to_date("ts").alias("day"), F.col("routing_decision").alias("route")) \
        .agg(F.count(F.lit(1)).alias("predictions"),
             F.avg("uncertainty_score").alias("mean_uncertainty"))


#: Upper bounds of the cumulative histograms, as the serving metrics use them.
CONFIDENCE_BOUNDS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99, 1.0]
UNCERTAINTY_BOUNDS = [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]


def _bound_text(b: float) -> str:
    return f"{b:g}"


def score_histogram(predictions: DataFrame) -> DataFrame:
    """Cumulative ``<=`` buckets with count and sum for confidence and uncertainty.

    One aggregation pass computes every bucket (partial aggregates per task),
    then the single result row is exploded into one row per bucket.
    """
    rows = distinct_predictions(predictions, "confidence", "uncertainty_score")
    specs = [("confidence", "confidence", CONFIDENCE_BOUNDS),
             ("uncertainty_score", "uncertainty_score", UNCERTAINTY_BOUNDS)]
    aggs, stack = [], []
    for i, (metric, col, bounds) in enumerate(specs):
        v = F.col(col)
        aggs += [F.count(v).alias(f"n{i}"), F.sum(v).alias(f"s{i}")]
        for j, b in enumerate(bounds):
            aggs.append(F.count_if(v <= F.lit(b)).alias(f"c{i}_{j}"))
            stack.append((metric, _bound_text(b), f"c{i}_{j}", i))
        stack.append((metric, "+Inf", f"n{i}", i))
    wide = rows.agg(*aggs)
    entries = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(le).alias("le"), F.col(c).alias("cumulative"),
                 F.col(f"n{i}").alias("total_count"),
                 F.coalesce(F.col(f"s{i}"), F.lit(0.0)).alias("total_sum"))
        for m, le, c, i in stack]))
    return wide.select(entries.alias("e")).select("e.*")


# --- selection --------------------------------------------------------------

def select_uncertain(predictions: DataFrame, budget: int = 100) -> DataFrame:
    """The ``budget`` most uncertain distinct predictions (null score counts as 0)."""
    scored = predictions.select(
        "pred_id", F.coalesce("uncertainty_score", F.lit(0.0)).alias("score"))
    return top_k_distinct(scored, "pred_id", "score", budget) \
        .select("rank", "pred_id", "score")


def select_uncertain_daily(predictions: DataFrame, budget: int = 100) -> DataFrame:
    """Per UTC flush day, the ``budget`` most uncertain review candidates."""
    scored = predictions.filter(F.col("routing_decision") == scoring.HUMAN_REVIEW).select(
        F.to_date("logged_at").alias("day"), "pred_id",
        F.coalesce("uncertainty_score", F.lit(0.0)).alias("score"))
    return top_k_distinct(scored, "pred_id", "score", budget, by=["day"]) \
        .select("day", "rank", "pred_id", "score")


def select_diverse(pool: DataFrame, budget: int = 20, diversity_weight: float = 0.7,
                   key: str = "pred_id", score: str = "u") -> DataFrame:
    """Greedy selection of uncertain yet spread-out candidates, in pick order.

    ``z`` is the min-max scaled score.  The first pick is the largest ``z``; each
    next pick maximizes ``(1 - w) z + w * min |z - z_picked|``, ties to the lower
    key.  For ``w < 0.5`` that objective always prefers the largest remaining
    ``z``, but the greedy loop is kept general: one small aggregation job per
    pick over the cached ``(key, z)`` pool, with the picks passed as literals.
    """
    spark = pool.sparkSession
    w = min(1.0, max(0.0, float(diversity_weight)))
    schema = f"pick_order int, {key} bigint, z double"
    if budget <= 0:
        return spark.createDataFrame([], schema)
    base = pool.select(key, F.col(score).cast("double").alias("u"))
    stats = base.agg(F.min("u").alias("lo"), F.max("u").alias("hi"),
                     F.count(F.lit(1)).alias("n")).first()
    if not stats["n"]:
        return spark.createDataFrame([], schema)
    lo, hi, n = stats["lo"], stats["hi"], stats["n"]
    spread = hi - lo
    if spread < 1e-12:
        first = base.orderBy(key).limit(budget)
        return first.select(
            F.row_number().over(Window.orderBy(key)).cast("int").alias("pick_order"),
            key, F.lit(0.0).alias("z"))
    zed = base.select(key, ((F.col("u") - F.lit(lo)) / F.lit(spread)).alias("z"))
    if budget >= n or w == 0.0:
        return top_k_distinct(zed, key, "z", budget, rank="pick_order") \
            .select("pick_order", key, "z")
    zed = zed.persist()
    try:
        picks: list[tuple[int, float]] = []
        best = zed.agg(F.max(F.struct(F.col("z"), -F.col(key))).alias("b")).first()["b"]
        picks.append((-best[1], best[0]))
        while len(picks) < budget:
            zs = [F.abs(F.col("z") - F.lit(zp)) for _, zp in picks]
            nearest = zs[0] if len(zs) == 1 else F.least(*zs)
            objective = F.lit(1.0 - w) * F.col("z") + F.lit(w) * nearest
            rest = zed.filter(~F.col(key).isin([p for p, _ in picks]))
            best = rest.agg(F.max(F.struct(objective, -F.col(key), F.col("z"))).alias("b")) \
                .first()["b"]
            if best is None:
                break
            picks.append((-best[1], best[2]))
    finally:
        zed.unpersist()
    rows = [(i + 1, pid, z) for i, (pid, z) in enumerate(picks)]
    return spark.createDataFrame(rows, schema)


AUTO_THRESHOLDS = [*(k / 10 for k in range(1, 10)), 0.95, 0.99, 1.0]
REVIEW_THRESHOLDS = [k / 10 for k in range(1, 10)]


def threshold_tuning(samples: DataFrame, auto: Sequence[float] = tuple(AUTO_THRESHOLDS),
                     review: Sequence[float] = tuple(REVIEW_THRESHOLDS)) -> DataFrame:
    """What each pair of routing thresholds would have done with every round's samples.

    A row is counted once, by the number of thresholds of either kind that it reaches; each
    pair of thresholds then adds up those few counts.
    """
    def reached(value: Column, bounds: Sequence[float]) -> Column:
        return F.size(F.filter(F.array(*[F.lit(float(b)) for b in bounds]), lambda b: value >= b))
    rows = samples.filter(F.size("probabilities") > 0)
    cells = rows.groupBy("round_num", reached(F.array_max("probabilities"), auto).alias("_auto"),
                         reached(scoring.entropy_uncertainty("probabilities"), review).alias("_review")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.coalesce(scoring.argmax("probabilities") == F.col("label"), F.lit(False))).alias("wrong"))
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(a).cast("decimal(3,2)").alias("a"), F.lit(r).cast("decimal(3,2)").alias("r"))
                      for i, a in enumerate(auto) for j, r in enumerate(review)])
    is_auto, is_review = F.col("_auto") > F.col("p.i"), F.col("_review") > F.col("p.j")
    out = cells.withColumn("p", F.explode(pairs)).groupBy("round_num", F.col("p.a").alias("auto_threshold"), F.col("p.r").alias("review_threshold")).agg(
        F.sum(F.when(is_auto, F.col("n")).otherwise(0)).alias("auto_rows"), F.sum(F.when(is_auto, F.col("wrong")).otherwise(0)).alias("wrong_auto"),
        F.sum(F.when(~is_auto & is_review, F.col("n")).otherwise(0)).alias("review_rows"),
        F.sum(F.when(~is_auto & ~is_review, F.col("n")).otherwise(0)).alias("discard_rows"))
    precision = F.when(F.col("auto_rows") > 0, (F.col("auto_rows") - F.col("wrong_auto")) / F.col("auto_rows"))
    return out.select("round_num", "auto_threshold", "review_threshold", "auto_rows", "wrong_auto", precision.alias("auto_precision"), "review_rows", "discard_rows")


def threshold_tuning_job(spark: SparkSession, root: str) -> DataFrame:
    return threshold_tuning(table(spark, root, "samples"))


# --- jobs over the stored tables ---------------------------------------------

def review_pool_job(spark: SparkSession, root: str) -> DataFrame:
    return review_pool(table(spark, root, "predictions"))


def route_predictions_job(spark: SparkSession, root: str) -> DataFrame:
    return route_predictions(table(spark, root, "predictions"))


def entropy_uncertainty_job(spark: SparkSession, root: str) -> DataFrame:
    return entropy_uncertainty(table(spark, root, "predictions"))


def margin_uncertainty_job(spark: SparkSession, root: str) -> DataFrame:
    return margin_uncertainty(table(spark, root, "predictions"))


def pseudo_label_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return pseudo_label_rows(table(spark, root, "predictions"))


def class_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return class_distribution(table(spark, root, "predictions"))


def routing_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return routing_summary(table(spark, root, "predictions"))


def score_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return score_histogram(table(spark, root, "predictions"))


def select_uncertain_job(spark: SparkSession, root: str) -> DataFrame:
    return select_uncertain(table(spark, root, "predictions"), budget=100)


def select_uncertain_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return select_uncertain_daily(table(spark, root, "predictions"), budget=100)


def select_diverse_job(spark: SparkSession, root: str) -> DataFrame:
    preds = table(spark, root, "predictions")
    pool = preds.filter(F.col("routing_decision") == scoring.HUMAN_REVIEW).select(
        "pred_id", F.coalesce("uncertainty_score", F.lit(0.0)).alias("u")
    ).dropDuplicates(["pred_id"])
    return select_diverse(pool, budget=20, diversity_weight=0.7)


#: Logged scores carry four decimals: a recomputed score matches within half a unit of the last one.
LOGGED_SCORE_TOLERANCE = 6e-5


def routing_audit(predictions: DataFrame, tolerance: float = LOGGED_SCORE_TOLERANCE,
                  auto_threshold: float = 0.95,
                  uncertainty_threshold: float = 0.5) -> DataFrame:
    """Per logged model version: which uncertainty the server logged and which thresholds it routed by.

    ``entropy_share`` and ``margin_share`` are the shares of rows with a
    logged score that equals the recomputed entropy or margin score up to the
    logged precision;
    the confidence and uncertainty bounds bracket the thresholds the logged
    routes imply; ``disagreements`` counts rows the default thresholds
    would route differently.  One aggregation pass over distinct predictions.
    """
    rows = distinct_predictions(predictions, "model_version", "probabilities", "confidence",
                                "uncertainty_score", "routing_decision")
    u = F.col("uncertainty_score")
    ent = scoring.entropy_uncertainty("probabilities")
    mar = scoring.margin_uncertainty("probabilities")
    route = F.col("routing_decision")
    default = scoring.route("confidence", "uncertainty_score", auto_threshold, uncertainty_threshold)
    return rows.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.when(u.isNotNull(), (F.abs(u - ent) <= tolerance).cast("double"))).alias("entropy_share"),
        F.avg(F.when(u.isNotNull(), (F.abs(u - mar) <= tolerance).cast("double"))).alias("margin_share"),
        F.min(F.when(route == scoring.AUTO_ACCUMULATE, F.col("confidence"))).alias("min_auto_confidence"),
        F.max(F.when(route.isin(scoring.HUMAN_REVIEW, scoring.DISCARD), F.col("confidence")))
        .alias("max_other_confidence"),
        F.min(F.when(route == scoring.HUMAN_REVIEW, u)).alias("min_review_uncertainty"),
        F.max(F.when(route == scoring.DISCARD, u)).alias("max_discard_uncertainty"),
        F.count_if(route.isNotNull() & default.isNotNull() & (route != default)).alias("disagreements"))


def routing_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return routing_audit(table(spark, root, "predictions"))
