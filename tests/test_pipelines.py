"""Snapshots, planted corruptions and augmentation on the stored tables."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tables import sf
from labelloop.operators import versioning
from labelloop.session import table


def test_snapshot_lineage_chains_fingerprints(spark, tmp_path):
    samples = table(spark, sf("0.01"), "samples")
    out = versioning.snapshot_lineage(samples, table(spark, sf("0.01"), "payloads"),
                                      str(tmp_path / "snaps"), "run-1").orderBy("round_num", "stage").collect()
    rounds = sorted({r["round_num"] for r in out})
    assert len(out) == 3 * len(rounds) - 1
    order = {"pre-clean": 0, "post-image-clean": 1, "post-label-clean": 2}
    seq = sorted(out, key=lambda r: (r["round_num"], order[r["stage"]]))
    assert seq[0]["previous_hash"] is None
    assert all(b["previous_hash"] == a["data_hash"] for a, b in zip(seq, seq[1:]))
    fp = {r["round_num"]: r["data_hash"] for r in versioning.fingerprint(samples, ["round_num"]).collect()}
    assert all(r["data_hash"] == fp[r["round_num"]] for r in seq if r["stage"] == "pre-clean")
    written = spark.read.parquet(str(tmp_path / "snaps"))
    assert written.select("run_id").distinct().collect()[0][0] == "run-1"


def test_column_drift_agrees_with_detect_drift(spark):
    from labelloop.operators import drift
    root = sf("0.01")
    cols = {(r["day"], r["column"]): r["score"] for r in drift.column_drift_job(spark, root).collect()}
    for r in drift.detect_drift_job(spark, root).collect():
        assert cols[(r["day"], "confidence")] == r["confidence_score"]
        assert abs(cols[(r["day"], "predicted_class")] - r["class_score"]) < 1e-12
    assert {c for _, c in cols} == {"predicted_class", "confidence", "model_version"}


def test_audit_modes_agree_with_label_report(spark):
    from labelloop.operators import labels
    samples = table(spark, sf("0.01"), "samples")
    modes = {(r["round_num"], r["mode"]): r["issues"] for r in labels.label_audit_modes(samples).collect()}
    for r in labels.label_report(samples).collect():
        assert modes[(r["round_num"], "prune_by_noise_rate")] == r["issues"]
        assert modes[(r["round_num"], "both")] <= r["issues"]
