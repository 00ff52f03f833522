"""Label audits: label quality, the confident joint and likely label errors.

After Northcutt, Jiang and Chuang, "Confident Learning" (JAIR 2021).  Every
step is a column expression over the probability vector or an aggregate over
the ``K x K`` count table, which has at most ``K^2`` rows per audited group:

* per-class thresholds ``t[j]`` are one ``groupBy(label)`` and are joined
  back as one array per group;
* each row's likely true class is an ``aggregate`` over its vector;
* calibration to class sizes is exact integer arithmetic (floor plus
  largest remainder) on the small count table;
* pruning by noise rate expands a row only to the classes with a non-zero
  quota for its label, then ranks inside margin-range buckets, so one large
  class is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelloop.functions.ranking import bucketed_row_number
from labelloop.functions.scoring import argmax
from labelloop.session import cut_lineage, table, work_dir

TOLERANCE = 1e-9
#: Buckets of the pruning margin ``p[j] - p[i]`` in [-1, 1].
MARGIN_BUCKETS = 64


#: Largest per-group table (thresholds, quotas) shipped whole to every task.
BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``limit`` rows, else unchanged.

    These tables have one row per audited group and class (or class pair), so
    their size follows the caller's grouping; above the limit the join is left
    to the planner, which shuffles both sides.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def audited_rows(samples: DataFrame, round_num: int | None = None) -> DataFrame:
    rows = samples.filter(F.col("probabilities").isNotNull())
    if round_num is not None:
        rows = rows.filter(F.col("round_num") == F.lit(round_num))
    return rows


def validate_probabilities(rows: DataFrame) -> None:
    """Fail on empty input, ragged vectors, entries outside [0, 1] or bad label indices."""
    p = F.col("probabilities")
    bad_entry = F.exists(p, lambda x: x.isNull() | F.isnan(x) | (x < 0) | (x > 1))
    bad_label = F.col("label").isNull() | (F.col("label") < 0) | (F.col("label") >= F.size(p))
    s = rows.agg(F.count(F.lit(1)).alias("n"), F.min(F.size(p)).alias("lo"),
                 F.max(F.size(p)).alias("hi"), F.count_if(bad_entry).alias("bad_entry"),
                 F.count_if(bad_label).alias("bad_label")).first()
    if not s["n"]:
        raise ValueError("no labelled rows with probabilities")
    if s["lo"] != s["hi"]:
        raise ValueError(f"probability vectors differ in length ({s['lo']} to {s['hi']})")
    if s["bad_entry"]:
        raise ValueError(f"{s['bad_entry']} rows have probabilities outside [0, 1]")
    if s["bad_label"]:
        raise ValueError(f"{s['bad_label']} rows have a label that is not a class index")


def label_quality(rows: DataFrame) -> DataFrame:
    """Self-confidence ``p[label]`` of every row."""
    return rows.select("sample_id", "label", F.get("probabilities", F.col("label")).alias("quality"))


def class_thresholds(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group, the array ``t`` with ``t[j]`` = mean ``p[j]`` over rows labelled ``j``, for every entry of the vectors."""
    by = list(by)
    per = rows.groupBy(*by, "label").agg(F.avg(F.get("probabilities", F.col("label"))).alias("t"),
                                             F.max(F.size("probabilities")).alias("k"))
    arr = F.transform(F.sequence(F.lit(0), F.col("_k") - 1),
                      lambda j: F.element_at(F.col("_m"), j))
    return per.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("label", "t"))).alias("_m"), F.max("k").alias("_k")) \
        .select(*by, arr.alias("thresholds"))


def likely_class(p: Column, t: Column) -> Column:
    """Class with the largest ``p[j]`` among ``p[j] >= t[j] - tol``; lowest ``j`` on ties."""
    start = F.struct(F.lit(None).cast("int").alias("j"), F.lit(None).cast("double").alias("p"))

    def step(acc, j):
        pj, tj = F.get(p, j), F.get(t, j)
        ok = tj.isNotNull() & (pj >= tj - F.lit(TOLERANCE))
        better = ok & (acc["p"].isNull() | (pj > acc["p"]))
        return F.when(better, F.struct(j.alias("j"), pj.alias("p"))).otherwise(acc)

    return F.aggregate(F.sequence(F.lit(0), F.size(p) - 1), start, step)["j"]


def with_likely_class(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    by = list(by)
    t = class_thresholds(rows, by)
    if by:
        # one row per group: materialized so its size check and its join read it once
        t = cut_lineage(t)
        joined = rows.join(bounded_broadcast(t), by)
    else:
        # one group: its K thresholds travel as a literal array
        values = t.first()["thresholds"]
        joined = rows.withColumn("thresholds", F.array(
            *[F.lit(v).cast("double") for v in values]).cast("array<double>"))
    return joined.withColumn("true_label", likely_class(F.col("probabilities"), F.col("thresholds")))


def confident_joint(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Calibrated counts ``C[given][true]`` per group, with ``t[true]``.

    Row ``i`` is scaled to the number of rows labelled ``i``: floors of the
    exact shares, then the leftover units to the largest remainders, ties to
    the lowest ``j``.  Only non-zero cells are returned.
    """
    return _calibrated(with_likely_class(rows, list(by)), list(by))


def _calibrated(scored: DataFrame, by: list[str]) -> DataFrame:
    n_i = scored.groupBy(*by, "label").agg(F.count(F.lit(1)).alias("n_i"))
    raw = scored.filter(F.col("true_label").isNotNull()) \
        .groupBy(*by, F.col("label").alias("given_label"), "true_label", "thresholds") \
        .agg(F.count(F.lit(1)).alias("raw"))
    wi = Window.partitionBy(*by, "given_label")
    cells = raw.join(n_i.withColumnRenamed("label", "given_label"), [*by, "given_label"]) \
        .withColumn("s_i", F.sum("raw").over(wi))
    num = F.col("n_i") * F.col("raw")
    cells = cells.withColumn("base", F.floor(num / F.col("s_i")).cast("bigint")) \
        .withColumn("rem", F.pmod(num, F.col("s_i"))) \
        .withColumn("left", F.col("n_i") - F.sum("base").over(wi))
    order = Window.partitionBy(*by, "given_label").orderBy(F.desc("rem"), F.asc("true_label"))
    cells = cells.withColumn("count", F.col("base") + F.when(
        F.row_number().over(order) <= F.col("left"), F.lit(1)).otherwise(F.lit(0)))
    return cells.filter(F.col("count") > 0).select(
        *by, F.col("given_label").cast("int").alias("given_label"),
        F.col("true_label").cast("int").alias("true_label"), F.col("count").cast("bigint").alias("count"),
        F.get("thresholds", F.col("true_label")).alias("threshold"))


FILTERS = ("prune_by_noise_rate", "prune_by_class", "both", "confident_learning", "predicted_neq_given")
#: Buckets of the label quality ``p[label]`` in [0, 1], for ranking inside a class.
QUALITY_BUCKETS = 64


def _noise_rate_picks(base: DataFrame, cj: DataFrame, by: list[str]) -> DataFrame:
    """Per off-diagonal cell ``(i, j)``, the ``C[i][j]`` rows labelled ``i`` with the largest ``p[j] - p[i]``."""
    p = F.col("probabilities")
    quotas = cj.groupBy(*by, F.col("given_label").alias("label")).agg(
        F.map_from_entries(F.collect_list(F.struct("true_label", "count"))).alias("quota"))
    expanded = base.drop("thresholds", "true_label").join(bounded_broadcast(quotas), [*by, "label"]) \
        .select(*by, "sample_id", "label", "probabilities",
                F.explode(F.map_keys("quota")).alias("j"), "quota") \
        .withColumn("limit", F.element_at("quota", F.col("j"))) \
        .withColumn("margin", F.get(p, F.col("j")) - F.get(p, F.col("label")))
    bucket = F.least(F.floor((F.lit(1.0) - F.col("margin")) * F.lit(MARGIN_BUCKETS / 2.0)),
                     F.lit(MARGIN_BUCKETS - 1)).cast("int")
    ranked = bucketed_row_number(expanded, [*by, "label", "j"], bucket,
                                 [F.desc("margin"), F.asc("sample_id")])
    return ranked.filter(F.col("rank") <= F.col("limit")).select(*by, "sample_id").distinct()


def _class_picks(base: DataFrame, cj: DataFrame, by: list[str]) -> DataFrame:
    """Per label, as many lowest-quality rows as its off-diagonal total (ties to the lower id)."""
    quality = F.get("probabilities", F.col("label"))
    totals = cj.groupBy(*by, F.col("given_label").alias("label")).agg(F.sum("count").alias("limit"))
    rows = base.select(*by, "sample_id", "label", quality.alias("q")).join(bounded_broadcast(totals),
                                                                             [*by, "label"])
    bucket = F.least(F.floor(F.col("q") * F.lit(QUALITY_BUCKETS)), F.lit(QUALITY_BUCKETS - 1)).cast("int")
    ranked = bucketed_row_number(rows, [*by, "label"], bucket, [F.asc("q"), F.asc("sample_id")])
    return ranked.filter(F.col("rank") <= F.col("limit")).select(*by, "sample_id")


def label_issues(rows: DataFrame, by: Sequence[str] = (),
                 filter_by: str = "prune_by_noise_rate") -> DataFrame:
    """Rows whose given label is likely wrong: ``(*by, sample_id, label, quality)``.

    ``prune_by_noise_rate`` takes, per off-diagonal cell ``(i, j)``, the
    ``C[i][j]`` rows labelled ``i`` with the largest ``p[j] - p[i]`` (ties to
    the lower ``sample_id``); ``prune_by_class`` takes, per label, as many
    lowest-quality rows as the label's off-diagonal total; ``both`` is their
    intersection; ``confident_learning`` flags the rows counted off the
    diagonal of the confident joint; ``predicted_neq_given`` flags rows whose
    argmax differs from the label.  A row whose argmax equals its label is
    never flagged.
    """
    by = list(by)
    if filter_by not in FILTERS:
        raise ValueError(f"unknown filter_by {filter_by!r}; expected one of {FILTERS}")
    if filter_by == "predicted_neq_given":
        p = F.col("probabilities")
        flagged = rows.select(*by, "sample_id", "label", "probabilities").filter(argmax(p) != F.col("label"))
        return flagged.select(*by, "sample_id", "label", F.get(p, F.col("label")).alias("quality"))
    return _issues(scored_rows(rows, by), by, filter_by)


def scored_rows(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows with thresholds and likely true class, materialized once for all audit modes."""
    by = list(by)
    return cut_lineage(with_likely_class(rows.select(*by, "sample_id", "label", "probabilities"), by))


def _issues(base: DataFrame, by: list[str], filter_by: str, cj: DataFrame | None = None) -> DataFrame:
    """One audit mode over already scored rows (see :func:`label_issues`)."""
    p = F.col("probabilities")
    not_argmax = argmax(p) != F.col("label")
    quality = F.get(p, F.col("label")).alias("quality")
    if filter_by == "predicted_neq_given":
        return base.filter(not_argmax).select(*by, "sample_id", "label", quality)
    if filter_by == "confident_learning":
        off = base.filter(F.col("true_label").isNotNull() & (F.col("true_label") != F.col("label")))
        return off.filter(not_argmax).select(*by, "sample_id", "label", quality)
    if cj is None:
        cj = cut_lineage(_calibrated(base, by).filter(F.col("given_label") != F.col("true_label")))
    if filter_by == "prune_by_noise_rate":
        taken = _noise_rate_picks(base, cj, by)
    elif filter_by == "prune_by_class":
        taken = _class_picks(base, cj, by)
    else:
        taken = _noise_rate_picks(base, cj, by).join(_class_picks(base, cj, by), [*by, "sample_id"], "left_semi")
    flagged = base.join(taken, [*by, "sample_id"], "left_semi").filter(not_argmax)
    return flagged.select(*by, "sample_id", "label", quality)


def label_issues_all_modes(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flagged rows of every audit mode, with a ``mode`` column; rows are scored once."""
    by = list(by)
    base = scored_rows(rows, by)
    cj = cut_lineage(_calibrated(base, by).filter(F.col("given_label") != F.col("true_label")))
    parts = [_issues(base, by, mode, cj).withColumn("mode", F.lit(mode)) for mode in FILTERS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def label_report(samples: DataFrame) -> DataFrame:
    """Per round: samples, flagged issues, issue rate and mean label quality."""
    rows = audited_rows(samples)
    issues = label_issues(rows, ["round_num"]).groupBy("round_num") \
        .agg(F.count(F.lit(1)).alias("issues"))
    per = rows.groupBy("round_num").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg(F.get("probabilities", F.col("label"))).alias("mean_quality"))
    out = per.join(issues, "round_num", "left").withColumn("issues", F.coalesce("issues", F.lit(0)))
    return out.select("round_num", "samples", F.col("issues").cast("bigint").alias("issues"),
                      (F.col("issues") / F.greatest(F.col("samples"), F.lit(1))).alias("issue_rate"),
                      "mean_quality")


def drop_label_issues(samples: DataFrame, round_num: int, max_remove: int = 100,
                      report_path: str | None = None, order: str = "id") -> DataFrame:
    """The round's rows without ``max_remove`` of its flagged samples.

    By default removal follows id order, not severity; ``order="quality"``
    removes the lowest-quality issues first (ties to the lower id).  The
    removed count is written to ``report_path`` when given.
    """
    round_rows = samples.filter(F.col("round_num") == F.lit(round_num))
    rows = audited_rows(round_rows)
    validate_probabilities(rows)
    issues = label_issues(rows)
    if order == "id":
        flagged = issues.select("sample_id").orderBy("sample_id").limit(max_remove)
    elif order == "quality":
        flagged = issues.orderBy("quality", "sample_id").limit(max_remove).select("sample_id")
    else:
        raise ValueError(f"unknown removal order {order!r}")
    if report_path:
        spark = samples.sparkSession
        removed = flagged.count()
        spark.createDataFrame([(round_num, removed, max_remove)],
                              "round_num int, removed bigint, max_remove int") \
            .write.mode("overwrite").parquet(report_path)
    return round_rows.join(F.broadcast(flagged), "sample_id", "left_anti").select("sample_id", "label")


# --- jobs ---------------------------------------------------------------------------------

def _checked(spark: SparkSession, root: str, round_num: int) -> DataFrame:
    rows = audited_rows(table(spark, root, "samples"), round_num)
    validate_probabilities(rows)
    return rows


def label_quality_job(spark: SparkSession, root: str, round_num: int = 5) -> DataFrame:
    return label_quality(_checked(spark, root, round_num))


def confident_joint_job(spark: SparkSession, root: str, round_num: int = 5) -> DataFrame:
    return confident_joint(_checked(spark, root, round_num))


def label_issues_job(spark: SparkSession, root: str, round_num: int = 5) -> DataFrame:
    return label_issues(_checked(spark, root, round_num))


def label_report_job(spark: SparkSession, root: str) -> DataFrame:
    return label_report(table(spark, root, "samples"))


def drop_label_issues_job(spark: SparkSession, root: str, round_num: int = 5,
                          max_remove: int = 100) -> DataFrame:
    return drop_label_issues(table(spark, root, "samples"), round_num, max_remove,
                             report_path=work_dir(spark, "label-removals"))


def label_audit_modes(samples: DataFrame) -> DataFrame:
    """Per round and audit mode: samples flagged as likely wrong labels, and their share."""
    rows = audited_rows(samples)
    sizes = rows.groupBy("round_num").agg(F.count(F.lit(1)).alias("samples"))
    counts = label_issues_all_modes(rows, ["round_num"]).groupBy("round_num", "mode") \
        .agg(F.count(F.lit(1)).alias("issues"))
    modes = sizes.select("round_num", F.explode(F.array(*[F.lit(m) for m in FILTERS])).alias("mode"), "samples")
    out = modes.join(counts, ["round_num", "mode"], "left").withColumn("issues", F.coalesce("issues", F.lit(0)))
    return out.select("round_num", "mode", "samples", F.col("issues").cast("bigint").alias("issues"),
                      (F.col("issues") / F.col("samples")).alias("issue_rate"))


def label_audit_modes_job(spark: SparkSession, root: str) -> DataFrame:
    return label_audit_modes(table(spark, root, "samples"))
