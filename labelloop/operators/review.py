"""Label review: disagreeing annotators, pictures with several labels, faulty pseudo-label batches and wrong pseudo-labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloop.functions.scoring import nonempty
from labelloop.operators.assembly import HUMAN_LABEL, PSEUDO_LABEL, attach_payloads_to_tasks, batch_imbalance
from labelloop.session import table, work_dir
from labelloop.sources.annotations import task_image


# --- annotators ----------------------------------------------------------------

def plain_label(label: Column | str) -> Column:
    """A label in lower case and without white space around it; null where nothing is left."""
    return F.nullif(F.regexp_replace(F.lower(label), r"(?U)^\s+|\s+$", ""), F.lit(""))


def choice(result: Column) -> Column:
    """The first choice of the first result that has any, as a plain label."""
    chosen = F.filter(result, lambda r: F.size(r["value"]["choices"]) > 0)
    return plain_label(F.get(F.get(chosen, 0)["value"]["choices"], 0))


def counted_labels(tasks: DataFrame) -> DataFrame:
    """How often each annotator gave each label to each task; annotations without either don't count."""
    return tasks.select(F.col("id").alias("task_id"), F.explode("annotations").alias("a")) \
        .select("task_id", F.col("a.completed_by").alias("annotator"), choice(F.col("a.result")).alias("label")) \
        .filter("annotator IS NOT NULL AND label IS NOT NULL").groupBy("task_id", "annotator", "label").agg(F.count(F.lit(1)).alias("n"))


def annotator_agreement(counted: DataFrame) -> DataFrame:
    """Per annotator, the pairs with other people's annotations of the same task and how many agree.

    Pairs are never built: an annotation meets all others of its task (or of its task and label)
    but those of its own annotator, and each of these is a count.
    """
    task = counted.groupBy("task_id").agg(F.sum("n").alias("in_task"))
    own = counted.groupBy("task_id", "annotator").agg(F.sum("n").alias("own"))
    label = counted.groupBy("task_id", "label").agg(F.sum("n").alias("in_label"))
    met = counted.join(task, "task_id").join(own, ["task_id", "annotator"]).join(label, ["task_id", "label"])
    out = met.groupBy("annotator").agg(
        F.sum("n").alias("annotations"), F.sum(F.col("n") * (F.col("in_task") - F.col("own"))).alias("pairs"),
        F.sum(F.col("n") * (F.col("in_label") - F.col("n"))).alias("agreed"))
    return out.withColumn("agreement", F.when(F.col("pairs") > 0, F.col("agreed") / F.col("pairs")))


def disputed_tasks(counted: DataFrame) -> DataFrame:
    """Tasks to which different annotators gave different labels, with the annotators of each label."""
    labels = counted.groupBy("task_id", "label").agg(F.sort_array(F.collect_set("annotator")).alias("annotators"))
    return labels.groupBy("task_id").agg(
        F.sort_array(F.collect_list(F.struct("label", "annotators"))).alias("labels"),
        F.size(F.array_distinct(F.flatten(F.collect_list("annotators")))).alias("people")) \
        .filter((F.size("labels") > 1) & (F.col("people") > 1)).drop("people")


def annotator_agreement_job(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of all annotators; the disputed tasks are written for another review."""
    tasks = table(spark, root, "annotation_tasks")
    counted = counted_labels(tasks)
    disputed_tasks(counted).join(tasks.select(F.col("id").alias("task_id"), "project_id", task_image().alias("image")), "task_id") \
        .write.parquet(f"{work_dir(spark, 'agreement')}/disputed")
    return annotator_agreement(counted)


# --- conflicting labels ------------------------------------------------------------

def with_picture(rows: DataFrame, payloads: DataFrame) -> DataFrame:
    """The rows that name an image, with the picture it shows as ``_shown``.

    A picture is a stored content, or a reference where nothing is stored, so rows with equal
    references or equal bytes meet.
    """
    stored = payloads.filter(F.length("content") > 0).groupBy("image_ref").agg(F.min(F.sha2("content", 256)).alias("_content"))
    return rows.filter(nonempty("image_ref")).join(stored, "image_ref", "left") \
        .withColumn("_shown", F.coalesce("_content", F.concat(F.lit("ref:"), F.col("image_ref")))).drop("_content")


def label_conflicts(samples: DataFrame, payloads: DataFrame) -> DataFrame:
    """Samples of a round that show one picture under different class names.

    ``picture`` is the smallest reference of the group.
    """
    shown = with_picture(samples, payloads)
    votes = shown.groupBy("round_num", "_shown", "class_name").agg(F.count(F.lit(1)).alias("votes"), F.min("image_ref").alias("_ref"))
    groups = votes.groupBy("round_num", "_shown").agg(
        F.min("_ref").alias("picture"), F.sum("votes").alias("group_size"), F.count(F.lit(1)).alias("classes")).filter("classes > 1")
    return shown.select("round_num", "sample_id", "class_name", "_shown").join(groups, ["round_num", "_shown"]) \
        .join(votes.drop("_ref"), ["round_num", "_shown", "class_name"]) \
        .select("round_num", "sample_id", "class_name", "picture", "group_size", "classes", "votes")


def relabelling_tasks(conflicts: DataFrame) -> DataFrame:
    """One task per picture in conflict, with all names it bears in any round."""
    return conflicts.groupBy(F.col("picture").alias("image_ref")).agg(F.sort_array(F.collect_set("class_name")).alias("class_names"))


def write_rounds_without(samples: DataFrame, removed: DataFrame, path: str) -> None:
    """Write every round without the samples in ``removed`` (round_num, sample_id)."""
    samples.join(removed.select("round_num", "sample_id").distinct(), ["round_num", "sample_id"], "left_anti") \
        .write.mode("errorifexists").partitionBy("round_num").parquet(path)


def label_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Samples in conflict; the rounds without them and the relabelling tasks are written."""
    out, samples = work_dir(spark, "conflicts"), table(spark, root, "samples")
    label_conflicts(samples, table(spark, root, "payloads")).write.parquet(f"{out}/conflicts")
    conflicts = spark.read.parquet(f"{out}/conflicts")
    write_rounds_without(samples, conflicts, f"{out}/samples")
    relabelling_tasks(conflicts).write.parquet(f"{out}/tasks")
    return conflicts


# --- recall ---------------------------------------------------------------------------

def batch_recall(pseudo: DataFrame, samples: DataFrame) -> DataFrame:
    """Pseudo-labelled samples whose image a faulty batch named, in every round.

    A batch is faulty where one class dominates it.  Of several faulty batches that name an
    image, the one with the smallest file name is given.
    """
    faulty = batch_imbalance(pseudo).filter("imbalanced").select("source_file", "top_class")
    named = pseudo.filter(nonempty("image_ref")).select("image_ref", "source_file").join(faulty, "source_file") \
        .groupBy("image_ref").agg(F.min(F.struct("source_file", "top_class")).alias("b"))
    return samples.filter(F.col("source") == PSEUDO_LABEL).join(named, "image_ref") \
        .select("round_num", "sample_id", "image_ref", "class_name", "b.source_file", "b.top_class")


def recall_report(samples: DataFrame, recalled: DataFrame) -> DataFrame:
    """Samples before, recalled and after, per round."""
    gone = recalled.groupBy("round_num").agg(F.count(F.lit(1)).alias("recalled"))
    return samples.groupBy("round_num").agg(F.count(F.lit(1)).alias("before")).join(gone, "round_num", "left") \
        .fillna(0, ["recalled"]).withColumn("after", F.col("before") - F.col("recalled"))


def batch_recall_job(spark: SparkSession, root: str) -> DataFrame:
    """Recalled samples; the rounds without them and the report are written."""
    out, samples = work_dir(spark, "recall"), table(spark, root, "samples")
    batch_recall(table(spark, root, "pseudo_labels"), samples).write.parquet(f"{out}/recalled")
    recalled = spark.read.parquet(f"{out}/recalled")
    write_rounds_without(samples, recalled, f"{out}/samples")
    recall_report(samples, recalled).write.parquet(f"{out}/report")
    return recalled


# --- pseudo-labels against people -------------------------------------------------------

#: What annotators choose when they cannot tell; it names no class.
NO_OPINION = "unsure"


def human_opinions(samples: DataFrame, tasks: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per picture that people labelled, the label they agree on, or null where they differ.

    Of a sample, only the label of its latest round counts.
    """
    latest = samples.filter(F.col("source") == HUMAN_LABEL).groupBy("sample_id") \
        .agg(F.max_by(F.struct("image_ref", F.col("class_name").alias("label")), "round_num").alias("s")).select("s.*")
    given = latest.unionByName(attach_payloads_to_tasks(tasks, payloads).select("image_ref", "label")) \
        .withColumn("label", plain_label("label")).filter(F.col("label") != NO_OPINION)
    return with_picture(given, payloads).groupBy("_shown").agg(F.min("label").alias("low"), F.max("label").alias("high")) \
        .select("_shown", F.when(F.col("low") == F.col("high"), F.col("low")).alias("human_label"))


def check_pseudo_labels(pseudo: DataFrame, opinions: DataFrame, payloads: DataFrame) -> DataFrame:
    """The named pseudo-labels whose picture people agree on, with ``human_label`` and ``correct``."""
    named = with_picture(pseudo.filter(plain_label("class_name").isNotNull()), payloads)
    return named.join(opinions.filter("human_label IS NOT NULL"), "_shown").drop("_shown") \
        .withColumn("correct", plain_label("class_name") == F.col("human_label"))


def pseudo_label_precision(pseudo: DataFrame, checked: DataFrame) -> DataFrame:
    """Per model version and predicted class, how many pseudo-labels there are, were checked and are right."""
    by = ["model_version", "predicted_class"]
    found = checked.groupBy(*by).agg(F.lit(0).cast("bigint").alias("n"), F.count(F.lit(1)).alias("c"), F.count_if("correct").alias("r"))
    every = pseudo.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.lit(0).cast("bigint").alias("c"), F.lit(0).cast("bigint").alias("r"))
    return every.unionByName(found).groupBy(*by).agg(F.sum("n").alias("pseudo_labels"), F.sum("c").alias("checked"), F.sum("r").alias("correct")) \
        .withColumn("precision", F.when(F.col("checked") > 0, F.col("correct") / F.col("checked")))


def pseudo_label_precision_job(spark: SparkSession, root: str) -> DataFrame:
    """Precision of all pseudo-labels; the wrong ones are written with the label that people gave."""
    out, payloads = work_dir(spark, "precision"), table(spark, root, "payloads")
    pseudo = table(spark, root, "pseudo_labels").dropDuplicates(["pl_id"])
    opinions = human_opinions(table(spark, root, "samples"), table(spark, root, "annotation_tasks"), payloads)
    check_pseudo_labels(pseudo, opinions, payloads).write.parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    checked.filter("NOT correct").drop("correct").write.parquet(f"{out}/wrong")
    return pseudo_label_precision(pseudo, checked)
