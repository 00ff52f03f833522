"""Dataset versions as content fingerprints, manifests and diffs.

A row digest is the SHA-256 of the row's JSON text (field names, nulls and
array elements included).  The dataset hash combines the digests of all
rows by order-independent sums of four 60-bit chunks, carried as
``decimal(38,0)`` so no sum can overflow, plus the row count: a plain
partial-and-final aggregate that no partitioning or row order changes, and
that any added, removed, repeated or changed row alters except with
negligible probability.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelloop.session import table, work_dir

CHUNKS = 4


def row_digest(cols: Sequence[str]) -> Column:
    """SHA-256 hex digest of the row's JSON text."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}), 256)


def _chunk(d: Column, i: int) -> Column:
    return F.conv(F.substring(d, 1 + 15 * i, 15), 16, 10).cast("decimal(38,0)")


def fingerprint(df: DataFrame, by: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """``rows`` and ``data_hash`` per ``by`` group over ``cols`` (default: all others)."""
    by = list(by)
    cols = list(cols) if cols is not None else [c for c in df.columns if c not in by]
    staged = df.select(*by, row_digest(cols).alias("_d"))
    sums = [F.sum(_chunk(F.col("_d"), i)).alias(f"_s{i}") for i in range(CHUNKS)]
    agg = staged.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), *sums)
    text = F.concat_ws(":", F.col("rows").cast("string"),
                       *[F.col(f"_s{i}").cast("string") for i in range(CHUNKS)])
    return agg.select(*by, "rows", F.sha2(text, 256).alias("data_hash"))


def record_manifest(df: DataFrame, by: Sequence[str], path: str) -> DataFrame:
    """Write the fingerprint of each group to ``path`` and return the written table."""
    fingerprint(df, by).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def verify_snapshot(current: DataFrame, manifest: DataFrame, checks: DataFrame,
                    by: str = "round_num") -> DataFrame:
    """``matches`` for each ``(by, against_<by>)`` pair of ``checks``."""
    now = fingerprint(current, [by]).select(by, F.col("rows").alias("_n"), F.col("data_hash").alias("_h"))
    rec = manifest.select(F.col(by).alias(f"against_{by.split('_')[0]}"),
                          F.col("rows").alias("_rn"), F.col("data_hash").alias("_rh"))
    against = f"against_{by.split('_')[0]}"
    j = checks.join(now, by, "left").join(rec, against, "left")
    same = F.coalesce((F.col("_n") == F.col("_rn")) & (F.col("_h") == F.col("_rh")), F.lit(False))
    return j.select(by, against, same.alias("matches"))


def same_rows(current: DataFrame, snapshot: DataFrame) -> bool:
    """Exact check that two tables hold the same multiset of rows (``exceptAll`` both ways)."""
    cols = current.columns
    other = snapshot.select(*cols)
    return current.exceptAll(other).isEmpty() and other.exceptAll(current).isEmpty()


def diff_snapshots(df: DataFrame, key: str = "sample_id", by: str = "round_num") -> DataFrame:
    """Added, deleted and modified keys of each round against the round before.

    Rows are compared as whole structs with null-safe equality, so arrays are
    compared element by element and nulls equal nulls.
    """
    cols = [c for c in df.columns if c not in (by, key)]
    cur = df.select(by, key, F.struct(*cols).alias("_v"))
    rounds = df.select(by).distinct()
    prev = df.select((F.col(by) + 1).alias(by), key, F.struct(*cols).alias("_p")) \
        .join(rounds, by, "left_semi")
    j = cur.join(prev, [by, key], "full_outer").join(rounds, by, "left_semi")
    change = F.when(F.col("_p").isNull(), F.lit("added")) \
        .when(F.col("_v").isNull(), F.lit("deleted")) \
        .when(~F.col("_v").eqNullSafe(F.col("_p")), F.lit("modified"))
    has_previous = rounds.select((F.col(by) + 1).alias(by))
    return j.join(has_previous, by, "left_semi") \
        .select(by, key, change.alias("change")).filter(F.col("change").isNotNull())


def fingerprint_job(spark: SparkSession, root: str) -> DataFrame:
    return fingerprint(table(spark, root, "samples"), ["round_num"])


def diff_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    return diff_snapshots(table(spark, root, "samples"))


STAGES = ["pre-clean", "post-image-clean", "post-label-clean"]


def lineage(snapshots: DataFrame, by: str = "round_num") -> DataFrame:
    """Chain snapshot fingerprints in (round, stage) order with ``previous_hash``.

    ``snapshots`` has ``by``, ``stage``, ``sample_count`` and ``data_hash``;
    it holds one row per snapshot, so the ordering window is over a small table.
    """
    order = F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("stage"))
    w = Window.orderBy(F.col(by), order)
    return snapshots.withColumn("previous_hash", F.lag("data_hash").over(w))


def snapshot_stages(samples: DataFrame, payloads: DataFrame,
                    max_label_removals: int = 100) -> DataFrame:
    """All rounds' rows at each cleaning stage, with a ``stage`` column.

    ``post-image-clean`` drops rows whose image has any issue; from the second
    round on, ``post-label-clean`` also drops the round's lowest-id label issues.
    """
    from labelloop.operators import images, labels

    bad = images.health_flags(payloads).filter("any_issue").select("image_ref")
    cols = samples.columns
    post_image = samples.join(bad, "image_ref", "left_anti").select(*cols)
    # rounds after the first: a window over the few distinct round numbers
    rounds = samples.select("round_num").distinct()
    after_first = rounds.withColumn("_i", F.row_number().over(Window.orderBy("round_num"))) \
        .filter(F.col("_i") > 1).select("round_num")
    issues = labels.label_issues(labels.audited_rows(samples), ["round_num"])
    w = Window.partitionBy("round_num").orderBy("sample_id")
    removed = issues.select("round_num", "sample_id") \
        .withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= max_label_removals)
    later = post_image.join(after_first, "round_num", "left_semi")
    post_label = later.join(removed, ["round_num", "sample_id"], "left_anti").select(*cols)
    return samples.withColumn("stage", F.lit(STAGES[0])) \
        .unionByName(post_image.withColumn("stage", F.lit(STAGES[1]))) \
        .unionByName(post_label.withColumn("stage", F.lit(STAGES[2])))


def snapshot_lineage(samples: DataFrame, payloads: DataFrame, root: str, run_id: str,
                     max_label_removals: int = 100) -> DataFrame:
    """Write every (round, stage) snapshot once and chain their fingerprints.

    All snapshots are one write, partitioned by round and stage and tagged
    with ``run_id``; an existing ``root`` is never overwritten, so a snapshot
    is immutable.  Fingerprints are computed from the written table.
    """
    staged = snapshot_stages(samples, payloads, max_label_removals).withColumn("run_id", F.lit(run_id))
    staged.write.mode("errorifexists").partitionBy("round_num", "stage").parquet(root)
    written = samples.sparkSession.read.parquet(root).filter(F.col("run_id") == F.lit(run_id))
    fp = fingerprint(written.drop("run_id"), ["round_num", "stage"])
    return lineage(fp.withColumnRenamed("rows", "sample_count")) \
        .select("round_num", "stage", "sample_count", "data_hash", "previous_hash")


def snapshot_lineage_job(spark: SparkSession, root: str) -> DataFrame:
    import uuid
    run_id = f"lineage-{uuid.uuid4().hex[:12]}"
    return snapshot_lineage(table(spark, root, "samples"), table(spark, root, "payloads"),
                            f"{work_dir(spark, 'lineage')}/snapshots", run_id)
