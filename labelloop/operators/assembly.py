"""Training-set assembly: label sources, payload lookup, splits, gates and ledgers.

Human labels come from the labelling export, pseudo-labels from the confident
predictions the serving path accumulated.  Rows are narrow (ids, refs and
label text) until the very last join to the payload table, so the shuffles
move ids rather than image bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelloop.functions.ranking import bucketed_row_number
from labelloop.functions.scoring import label_text, nonempty
from labelloop.session import table, work_dir
from labelloop.sources.annotations import annotation_labels

HUMAN_LABEL = "human_label"
PSEUDO_LABEL = "pseudo_label"
DEFAULT_BUCKET = "trailcam-labeled"
#: Layout of a written training set; labels stay text even when they look numeric.
TRAINING_SET_SCHEMA = "source string, origin_id bigint, image_ref string, split string, label string"


# --- payload references -------------------------------------------------------

def resolve_ref(ref: Column | str, default_bucket: str = DEFAULT_BUCKET) -> Column:
    """Normalize an image reference to ``s3://bucket/key``.

    ``s3://`` refs are kept; an http(s) URL whose path contains ``/data/`` maps
    to the default bucket plus the text after ``/data/``; anything else is a
    bare key in the default bucket.
    """
    r = F.col(ref) if isinstance(ref, str) else ref
    prefix = F.lit(f"s3://{default_bucket}/")
    is_http = F.lower(r).startswith("http://") | F.lower(r).startswith("https://")
    after_data = F.substring_index(r, "/data/", -1)
    return F.when(r.startswith("s3://"), r) \
        .when(is_http & r.contains("/data/"), F.concat(prefix, after_data)) \
        .when(r.isNotNull(), F.concat(prefix, r))


def attach_payloads(labels: DataFrame, payloads: DataFrame, ref: str = "image_ref",
                    keep_content: bool = False) -> DataFrame:
    """Inner-join rows to stored payloads on ``ref``; drop missing or empty content.

    Only ``image_ref`` and the content length cross the shuffle unless
    ``keep_content`` asks for the bytes too.
    """
    cols = [F.col("image_ref").alias(ref), F.length("content").cast("bigint").alias("content_size")]
    if keep_content:
        cols.append("content")
    stored = payloads.filter(F.col("content").isNotNull() & (F.length("content") > 0)).select(*cols)
    return labels.join(stored, ref, "inner")


def attach_payloads_to_tasks(tasks: DataFrame, payloads: DataFrame,
                             default_bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Human labels of the export with their resolved image and payload size."""
    labels = annotation_labels(tasks).select(
        "task_id", resolve_ref("image", default_bucket).alias("image_ref"), "label")
    return attach_payloads(labels, payloads).select("task_id", "image_ref", "label", "content_size")


# --- label sources ------------------------------------------------------------

def human_rows(tasks: DataFrame) -> DataFrame:
    """Human labels as training rows: source, origin_id, image_ref, label."""
    return annotation_labels(tasks).select(
        F.lit(HUMAN_LABEL).alias("source"), F.col("task_id").alias("origin_id"),
        F.col("image").alias("image_ref"), "label")


def pseudo_rows(pseudo: DataFrame) -> DataFrame:
    """Pseudo-labels with an image as training rows; repeats are kept."""
    return pseudo.filter(nonempty("image_ref")).select(
        F.lit(PSEUDO_LABEL).alias("source"), F.col("pl_id").alias("origin_id"),
        "image_ref", label_text("class_name", "predicted_class").alias("label"))


def merge_labels(human: DataFrame | None, pseudo: DataFrame | None) -> DataFrame:
    """Bag union of human and pseudo rows; one missing source is tolerated."""
    parts = [p for p in (human, pseudo) if p is not None]
    if not parts:
        raise ValueError("no label source is available: both human and pseudo labels are absent")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def try_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A table, or ``None`` when it cannot be read (a failed label source)."""
    try:
        df = table(spark, root, name)
        df.schema  # resolves the path
        return df
    except Exception:
        return None


# --- splits -------------------------------------------------------------------

def split_hash(seed: int, *ids: Column | str) -> Column:
    """A seeded 64-bit hash: the pseudo-random order of rows within a class."""
    return F.xxhash64(F.lit(int(seed)), *ids)


def stratified_split(df: DataFrame, by: str, ids: Sequence[str], train_fraction: float = 0.8,
                     seed: int = 42, split: str = "split") -> DataFrame:
    """Per ``by`` group of ``n`` rows, exactly ``t`` rows become ``train``, the rest ``val``.

    ``t = max(1, floor(n * f))``, less one when that is ``n > 1``.  Membership is
    the ``t`` lowest seeded hashes of ``ids``.  Ranks come from the bucketed
    helper, so one dominant class is still ranked by many tasks.
    """
    h = split_hash(seed, *ids)
    staged = df.withColumn("_h", h)
    counts = staged.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    t = F.greatest(F.lit(1), F.floor(F.col("_n") * F.lit(float(train_fraction))).cast("bigint"))
    t = F.when((t == F.col("_n")) & (F.col("_n") > 1), t - 1).otherwise(t)
    quotas = counts.select(by, t.alias("_t"))
    ranked = bucketed_row_number(staged, [by], F.shiftright("_h", 57),
                                 [F.col("_h"), *[F.col(i) for i in ids]], name="_r")
    return ranked.join(quotas, by) \
        .withColumn(split, F.when(F.col("_r") <= F.col("_t"), "train").otherwise("val")) \
        .drop("_h", "_r", "_t")


# --- counts -------------------------------------------------------------------

def dataset_summary(samples: DataFrame, round_col: str = "round_num") -> DataFrame:
    """Rows per round in total, by source and by class, in one grouping-sets pass."""
    rolled = samples.groupingSets(
        [[round_col], [round_col, "source"], [round_col, "class_name"]],
        round_col, "source", "class_name",
    ).agg(F.count(F.lit(1)).alias("rows"),
          F.grouping_id().alias("_g"))
    return rolled.select(
        round_col,
        F.when(F.col("_g") == 3, "total").when(F.col("_g") == 1, "source")
        .otherwise("class_name").alias("dimension"),
        F.when(F.col("_g") == 3, "all").when(F.col("_g") == 1, F.col("source"))
        .otherwise(F.col("class_name")).alias("value"),
        "rows")


def label_counts_gate(labelled: DataFrame, by: Sequence[str], existing_count: int,
                      max_ratio: float = 0.3, min_samples: int = 50,
                      max_class_share: float = 0.8) -> DataFrame:
    """Gate a batch of labelled rows per ``by`` group; the first failure wins.

    ``labelled`` has a ``label`` column; rows count as they are.  Counting is a
    two-level aggregate (group and label, then group), so a hot label is
    pre-aggregated map-side.
    """
    by = list(by)
    per_label = labelled.groupBy(*by, "label").agg(F.count(F.lit(1)).alias("c"))
    agg = per_label.groupBy(*by).agg(
        F.sum("c").alias("n"),
        F.min(F.struct((-F.col("c")).alias("nc"), F.col("label").alias("l"))).alias("top"),
        F.map_from_entries(F.collect_list(F.struct("label", "c"))).alias("distribution"))
    n = F.col("n")
    share = F.col("top.nc") * F.lit(-1.0) / n
    ratio = n / (F.lit(int(existing_count)).cast("double") + n)
    reason = F.when(n < F.lit(min_samples), "too_few_samples") \
        .when(share > F.lit(float(max_class_share)), "class_imbalance") \
        .when(ratio > F.lit(float(max_ratio)), "ratio_exceeded")
    return agg.select(
        *by, n.cast("bigint").alias("n"), F.col("top.l").alias("top_label"),
        share.alias("top_share"), reason.isNull().alias("passed"), reason.alias("reason_code"),
        "distribution")


def pseudo_label_gate(pseudo: DataFrame, existing_count: int = 5000, max_ratio: float = 0.3,
                      min_samples: int = 50) -> DataFrame:
    """Gate each UTC day's pseudo-labels for size, class balance and training-set share."""
    rows = pseudo.select(F.to_date("timestamp").alias("day"),
                         label_text("class_name", "predicted_class").alias("label"))
    return label_counts_gate(rows, ["day"], existing_count, max_ratio, min_samples)


def batch_imbalance(pseudo: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Flag flushed batches (source files) where one class holds more than ``threshold``."""
    per_class = pseudo.groupBy("source_file", "predicted_class").agg(F.count(F.lit(1)).alias("c"))
    agg = per_class.groupBy("source_file").agg(
        F.sum("c").alias("rows"),
        F.min(F.struct((-F.col("c")).alias("nc"), F.col("predicted_class").alias("k"))).alias("top"))
    share = -F.col("top.nc") / F.col("rows")
    return agg.select("source_file", F.col("rows").cast("bigint"),
                      F.col("top.k").alias("top_class"), share.alias("top_share"),
                      (share > F.lit(float(threshold))).alias("imbalanced"))


def cap_per_class(df: DataFrame, per_class: int, by: str = "class_name",
                  key: str = "sample_id") -> DataFrame:
    """The ``per_class`` lowest ``key`` rows of each class.

    A constant rank limit is planned as a partial ``WindowGroupLimit`` before
    the shuffle, so a dominant class is trimmed to ``per_class`` rows per task
    before it moves.
    """
    w = Window.partitionBy(by).orderBy(key)
    return df.withColumn("rank", F.row_number().over(w).cast("int")) \
        .filter(F.col("rank") <= per_class)


# --- consumed-file ledger -----------------------------------------------------

def record_consumed(files: DataFrame, ledger_path: str, col: str = "source_file") -> int:
    """Append the distinct consumed files to the ledger table; returns how many."""
    distinct = files.select(col).filter(F.col(col).isNotNull()).distinct()
    distinct.write.mode("append").parquet(ledger_path)
    return distinct.sparkSession.read.parquet(ledger_path).select(col).distinct().count()


def read_ledger(spark: SparkSession, ledger_path: str | None) -> DataFrame:
    """The consumed files so far; an unwritten ledger is empty."""
    empty = spark.createDataFrame([], "source_file string")
    if not ledger_path:
        return empty
    try:
        return spark.read.parquet(ledger_path).select("source_file")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or an empty one
            raise  # a ledger that can't be read must not send consumed labels back into training
        return empty


def pending_pseudo_labels(pseudo: DataFrame, ledger: DataFrame) -> DataFrame:
    """Pseudo-label rows whose source file is not in the ledger; files retire whole."""
    return pseudo.join(ledger.select("source_file").distinct(), "source_file", "left_anti")


# --- jobs ---------------------------------------------------------------------

def cap_per_class_job(spark: SparkSession, root: str) -> DataFrame:
    samples = table(spark, root, "samples").filter(F.col("round_num") == 5)
    return cap_per_class(samples.select("sample_id", "class_name"), 100) \
        .select("sample_id", "class_name", "rank")


def attach_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    return attach_payloads_to_tasks(table(spark, root, "annotation_tasks"),
                                    table(spark, root, "payloads"))


def merge_labels_job(spark: SparkSession, root: str) -> DataFrame:
    tasks = try_table(spark, root, "annotation_tasks")
    pseudo = try_table(spark, root, "pseudo_labels")
    return merge_labels(None if tasks is None else human_rows(tasks),
                        None if pseudo is None else pseudo_rows(pseudo))


def stratified_split_job(spark: SparkSession, root: str) -> DataFrame:
    samples = table(spark, root, "samples").filter(F.col("round_num") == 5) \
        .select("sample_id", "class_name")
    return stratified_split(samples, "class_name", ["sample_id"], 0.8, 42) \
        .select("sample_id", "class_name", "split")


def dataset_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return dataset_summary(table(spark, root, "samples"))


def pseudo_label_gate_job(spark: SparkSession, root: str) -> DataFrame:
    return pseudo_label_gate(table(spark, root, "pseudo_labels"), existing_count=5000)


def batch_imbalance_job(spark: SparkSession, root: str) -> DataFrame:
    return batch_imbalance(table(spark, root, "pseudo_labels"))


def training_set(tasks: DataFrame | None, pseudo: DataFrame | None, payloads: DataFrame,
                 train_fraction: float = 0.8, seed: int = 42,
                 default_bucket: str = DEFAULT_BUCKET, human_wins: bool = False,
                 human_only_val: bool = False) -> DataFrame:
    """Merged rows with a stored, non-empty image, split per label.

    Human refs are resolved to the payload bucket; pseudo refs are used as they
    are.  Repeated rows are counted and split as separate rows, so each row
    gets a position among its copies before hashing.  By default a sample can
    appear from both sources and pseudo-labels can land in ``val``;
    ``human_wins`` drops pseudo rows whose image has a human label, and
    ``human_only_val`` keeps every pseudo row in ``train`` and splits only the
    human rows.
    """
    human = None if tasks is None else human_rows(tasks).withColumn(
        "image_ref", resolve_ref("image_ref", default_bucket))
    pseudo_part = None if pseudo is None else pseudo_rows(pseudo)
    if human_wins and human is not None and pseudo_part is not None:
        pseudo_part = pseudo_part.join(human.select("image_ref").distinct(), "image_ref", "left_anti") \
            .select(*human.columns)
    merged = merge_labels(human, pseudo_part)
    stored = attach_payloads(merged, payloads).drop("content_size")
    copy = Window.partitionBy("source", "origin_id", "image_ref", "label").orderBy("label")
    numbered = stored.withColumn("_copy", F.row_number().over(copy))
    cols = ["source", "origin_id", "image_ref", "label", "split"]
    if human_only_val:
        humans = numbered.filter(F.col("source") == HUMAN_LABEL)
        others = numbered.filter(F.col("source") != HUMAN_LABEL).withColumn("split", F.lit("train"))
        split = stratified_split(humans, "label", ["source", "origin_id", "_copy"], train_fraction, seed)
        return split.select(*cols).unionByName(others.select(*cols))
    return stratified_split(numbered, "label", ["source", "origin_id", "_copy"],
                            train_fraction, seed).drop("_copy").select(*cols)


def write_training_set(rows: DataFrame, path: str) -> DataFrame:
    """Replace the set at ``path``, laid out by split and label; returns its counts.

    The label is stored as a column too: a folder name cannot tell an empty label from none.
    """
    rows.withColumn("label_folder", F.url_encode("label")).write.mode("overwrite").partitionBy("split", "label_folder").parquet(path)
    written = rows.sparkSession.read.schema(TRAINING_SET_SCHEMA).parquet(path)
    return written.groupingSets([[], ["source"], ["label", "split"]], "source", "label", "split") \
        .agg(F.count(F.lit(1)).alias("rows"))


def training_set_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the next training set, write it, and return its rows."""
    rows = training_set(try_table(spark, root, "annotation_tasks"),
                        try_table(spark, root, "pseudo_labels"),
                        table(spark, root, "payloads"))
    path = work_dir(spark, "training-set")
    write_training_set(rows, f"{path}/set").write.mode("overwrite").parquet(f"{path}/report")
    return spark.read.schema(TRAINING_SET_SCHEMA).parquet(f"{path}/set") \
        .select("source", "origin_id", "image_ref", "label", "split")
