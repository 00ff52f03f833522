"""Splits, merges and pseudo-label gates."""

import pytest
from pyspark.sql import functions as F

from labelloop.operators import assembly


def test_split_sizes_per_class(spark):
    rows = [(f"c{n}", i) for n in (1, 2, 5, 10) for i in range(n)]
    df = spark.createDataFrame(rows, "class_name string, k int").withColumn(
        "sample_id", F.monotonically_increasing_id())
    out = assembly.stratified_split(df, "class_name", ["sample_id"], 0.8, 42)
    counts = {(r["class_name"], r["split"]): r["count"] for r in out.groupBy("class_name", "split").count().collect()}
    assert counts.get(("c1", "train")) == 1 and counts.get(("c1", "val")) is None
    assert (counts[("c2", "train")], counts[("c2", "val")]) == (1, 1)
    assert (counts[("c5", "train")], counts[("c5", "val")]) == (4, 1)
    assert (counts[("c10", "train")], counts[("c10", "val")]) == (8, 2)


def test_split_is_seeded_and_stable(spark):
    df = spark.range(200).select(F.col("id").alias("sample_id"), F.lit("a").alias("class_name"))
    a = assembly.stratified_split(df, "class_name", ["sample_id"], 0.8, 42).filter("split = 'val'")
    b = assembly.stratified_split(df.repartition(7), "class_name", ["sample_id"], 0.8, 42).filter("split = 'val'")
    c = assembly.stratified_split(df, "class_name", ["sample_id"], 0.8, 7).filter("split = 'val'")
    def ids(d):
        return sorted(r["sample_id"] for r in d.collect())

    assert ids(a) == ids(b) and ids(a) != ids(c) and len(ids(a)) == 40


def test_merge_tags_sources_and_keeps_repeats(spark):
    human = spark.createDataFrame([("human_label", 1, "s3://b/1.jpg", "cat"), ("human_label", 2, "s3://b/2.jpg", "dog")],
                                  "source string, origin_id bigint, image_ref string, label string")
    pseudo = spark.createDataFrame([("pseudo_label", 7, "s3://b/7.jpg", "cat")] * 2,
                                   "source string, origin_id bigint, image_ref string, label string")
    merged = assembly.merge_labels(human, pseudo)
    assert merged.count() == 4 and merged.select("label").distinct().count() == 2
    assert assembly.merge_labels(None, pseudo).count() == 2
    with pytest.raises(ValueError):
        assembly.merge_labels(None, None)


@pytest.mark.parametrize("counts, existing, reason", [
    ({"cat": 30, "dog": 30, "bird": 30}, 500, None),
    ({"cat": 10, "dog": 10}, 500, "too_few_samples"),
    ({"cat": 90, "dog": 10}, 5000, "class_imbalance"),
    ({"cat": 40, "dog": 40, "bird": 40}, 100, "ratio_exceeded")])
def test_label_counts_gate(spark, counts, existing, reason):
    rows = [(k,) for k, n in counts.items() for _ in range(n)]
    df = spark.createDataFrame(rows, "label string").withColumn("g", F.lit(1))
    out = assembly.label_counts_gate(df, ["g"], existing).first()
    assert out["reason_code"] == reason and out["passed"] == (reason is None)


def _train_size(n):
    t = max(1, int(n * 0.8))
    return n - 1 if t == n and n > 1 else t


def test_training_set_sizes_per_label(spark):
    from tables import sf
    out = assembly.training_set_build_job(spark, sf("0.01"))
    counts = {}
    for r in out.groupBy("label", "split").count().collect():
        counts.setdefault(r["label"], {})[r["split"]] = r["count"]
    assert counts
    for label, c in counts.items():
        n = c.get("train", 0) + c.get("val", 0)
        assert c.get("train", 0) == _train_size(n), label


def test_stratified_split_job_sizes(spark):
    from tables import sf
    out = assembly.stratified_split_job(spark, sf("0.01"))
    rows = out.groupBy("class_name").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "train").alias("t"))
    for r in rows.collect():
        assert r["t"] == _train_size(r["n"])
    assert out.count() == out.select("sample_id").distinct().count()


def test_training_set_options(spark):
    from tables import sf
    from labelloop.session import table
    root = sf("0.01")
    tasks, pseudo, payloads = (table(spark, root, t) for t in ("annotation_tasks", "pseudo_labels", "payloads"))
    plain = assembly.training_set(tasks, pseudo, payloads)
    only = assembly.training_set(tasks, pseudo, payloads, human_only_val=True)
    assert only.filter("source = 'pseudo_label' AND split = 'val'").count() == 0
    assert only.count() == plain.count()
    wins = assembly.training_set(tasks, pseudo, payloads, human_wins=True)
    human_refs = wins.filter("source = 'human_label'").select("image_ref")
    assert wins.filter("source = 'pseudo_label'").join(human_refs, "image_ref", "left_semi").count() == 0
