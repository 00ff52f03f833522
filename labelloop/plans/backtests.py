"""Backtests on stored dataset rounds: did new data help, does choosing uncertain images pay, which labels look wrong.

All of them fit the library's classifier on embedding features and judge it on rows that it
has not seen, pictures included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelloop.functions.scoring import entropy_uncertainty, nonempty
from labelloop.operators import labels, training
from labelloop.operators.assembly import HUMAN_LABEL, split_hash, stratified_split
from labelloop.session import cut_lineage, table, work_dir

FEATURES = 8
CLASSES = 10


def usable(features: str = "features", length: int = FEATURES) -> Column:
    """True for a vector of ``length`` finite numbers."""
    # NaN counts as larger than infinity
    return F.coalesce((F.size(features) == length) & F.forall(features, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))), F.lit(False))


def latest_round(samples: DataFrame) -> DataFrame:
    """The samples of the highest round, each once."""
    top = samples.agg(F.max("round_num")).first()[0]
    return samples.filter(F.col("round_num") == F.lit(top).cast("int")).dropDuplicates(["sample_id"])


def accuracy(model, test: DataFrame) -> float | None:
    """Share of ``test`` whose likeliest class is the label; null without rows."""
    return training.score(model, test, "").agg(F.avg((F.col("predicted_class") == F.col("label")).cast("double"))).first()[0]


# --- rounds --------------------------------------------------------------------------

def picture_key() -> Column:
    """What may not be on both sides of a test: the image, or the sample where it has none."""
    return F.when(nonempty("image_ref"), F.concat(F.lit("ref:"), F.col("image_ref"))).otherwise(F.concat(F.lit("id:"), F.col("sample_id")))


def human_test_set(samples: DataFrame) -> DataFrame:
    """The validation part of the people's labels in the highest round."""
    human = latest_round(samples).filter((F.col("source") == HUMAN_LABEL) & usable())
    return stratified_split(human, "class_name", ["sample_id"]).filter("split = 'val'").drop("split")


def round_backtest(samples: DataFrame, test: DataFrame) -> DataFrame:
    """Fit one classifier per round and test all of them on ``test``.

    Rows of any round that are a test row, or show the image of one, are held back from training.
    """
    spark = samples.sparkSession
    ids = test.select("sample_id").distinct().withColumn("_same", F.lit(True))
    pictures = test.select(picture_key().alias("_picture")).distinct().withColumn("_shown", F.lit(True))
    rows = samples.select("round_num", "sample_id", "label", "features", picture_key().alias("_picture"), usable().alias("usable")) \
        .join(ids, "sample_id", "left").join(pictures, "_picture", "left") \
        .select("round_num", "label", "features", "usable", F.coalesce("_same", "_shown", F.lit(False)).alias("held"))
    rows = cut_lineage(rows)
    counts = rows.groupBy("round_num").agg(F.count_if(F.expr("usable AND NOT held")).alias("train_rows"), F.count_if(F.expr("usable AND held")).alias("held_back"),
                                           F.max("label").alias("top")).orderBy("round_num").collect()
    test_rows, classes = test.count(), max([CLASSES, *(r["top"] + 1 for r in counts)])
    results, before = [], None
    for r in counts:
        share = None
        if r["train_rows"] and test_rows:
            train = rows.filter((F.col("round_num") == r["round_num"]) & F.expr("usable AND NOT held"))
            share = accuracy(training.fit_classifier(train, classes=classes), test)
        gain = share - before if share is not None and before is not None else None
        results.append((r["round_num"], r["train_rows"], r["held_back"], test_rows, share, gain))
        before = share
    return spark.createDataFrame(results, "round_num int, train_rows bigint, held_back bigint, test_rows bigint, accuracy double, gain double")


def round_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """Backtest of all rounds; the test set is written, so that later rounds can be tested on it."""
    samples, path = table(spark, root, "samples"), f"{work_dir(spark, 'round-backtest')}/test"
    human_test_set(samples).write.parquet(path)
    return round_backtest(samples, spark.read.schema(samples.schema).parquet(path))


# --- labelling -----------------------------------------------------------------------

def labeling_backtest(samples: DataFrame, budget: int = 100, steps: int = 10, seed: int = 42) -> DataFrame:
    """Accuracy after each purchase of ``budget`` labels, choosing uncertain images or random ones.

    The latest round is split into a test set and a pool whose labels are unknown until bought.
    Both strategies start with the same random purchase.  What is bought is bounded by the budget
    and the steps; the pool is scored and ranked as a whole, by Spark, at every step.
    """
    spark = samples.sparkSession
    rows = latest_round(samples).filter(usable()).select("sample_id", "class_name", "label", "features")
    rows = cut_lineage(stratified_split(rows, "class_name", ["sample_id"], seed=seed).drop("class_name"))
    test, pool = rows.filter("split = 'val'"), rows.filter("split = 'train'").drop("split")
    classes = max(CLASSES, (rows.agg(F.max("label")).first()[0] or 0) + 1)
    drawn = pool.withColumn("_h", split_hash(seed, F.lit("purchase"), "sample_id")).orderBy("_h", "sample_id").limit(budget * (steps + 1))
    drawn = cut_lineage(drawn.withColumn("nth", F.row_number().over(Window.orderBy("_h", "sample_id"))).drop("_h"))

    def learn(bought: DataFrame) -> tuple:
        """(model, rows bought, accuracy); nothing is learned from no rows."""
        n = bought.count()
        model = training.fit_classifier(bought.coalesce(1), classes=classes) if n else None
        return model, n, accuracy(model, test) if n else None
    chosen = drawn.filter(F.col("nth") <= budget).drop("nth")
    first = learn(chosen)
    uncertain, random = first, first
    results = [("uncertain", 0, *first[1:]), ("random", 0, *first[1:])]
    for step in range(1, steps + 1):
        if random[1] == budget * step:  # else the pool is sold out
            random = learn(drawn.filter(F.col("nth") <= budget * (step + 1)))
            rest = pool.join(F.broadcast(chosen.select("sample_id")), "sample_id", "left_anti")
            most = training.score(uncertain[0], rest, "").withColumn("u", entropy_uncertainty("probabilities")) \
                .orderBy(F.desc("u"), "sample_id").limit(budget).select(*chosen.columns)
            chosen = cut_lineage(chosen.unionByName(most))
            uncertain = learn(chosen)
        results += [("uncertain", step, *uncertain[1:]), ("random", step, *random[1:])]
    return spark.createDataFrame(results, "strategy string, step int, labelled_rows bigint, accuracy double")


def labeling_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    return labeling_backtest(table(spark, root, "samples"))


# --- wrong labels -----------------------------------------------------------------------

def out_of_fold_audit(samples: DataFrame, folds: int = 5, seed: int = 42, classes: int = CLASSES) -> DataFrame:
    """Probabilities of every sample of the latest round from a model that saw neither it nor its image.

    ``flagged`` marks labels that are likely wrong, given these probabilities.  Fails where a label
    is not a class, or where a fold leaves nothing to train on.
    """
    group = F.when(nonempty("image_ref"), split_hash(seed, "image_ref")).otherwise(split_hash(seed, "sample_id"))
    rows = cut_lineage(latest_round(samples).filter(usable()).select(
        "sample_id", "label", "features", F.pmod(group, F.lit(folds)).cast("int").alias("fold")))
    sizes = {r["fold"]: r for r in rows.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce(~F.col("label").between(0, classes - 1), F.lit(True))).alias("bad")).collect()}
    bad, total = sum(r["bad"] for r in sizes.values()), sum(r["n"] for r in sizes.values())
    if bad:
        raise ValueError(f"{bad} rows have a label that is not a class from 0 to {classes - 1}")
    if len(sizes) < 2:
        raise ValueError(f"nothing is left to train on: {total} usable rows in {len(sizes)} folds")
    judged = None
    for fold in sorted(sizes):
        model = training.fit_classifier(rows.filter(F.col("fold") != fold), classes=classes)
        part = training.score(model, rows.filter(F.col("fold") == fold), "").select("sample_id", "label", "fold", "probabilities")
        judged = part if judged is None else judged.unionByName(part)
    judged = cut_lineage(judged)
    flagged = labels.label_issues(judged).select("sample_id", F.lit(True).alias("flagged"))
    return judged.join(flagged, "sample_id", "left").select(
        "sample_id", "label", "fold", "probabilities", F.get("probabilities", F.col("label")).alias("quality"), F.coalesce("flagged", F.lit(False)).alias("flagged"))


def out_of_fold_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return out_of_fold_audit(table(spark, root, "samples"))
