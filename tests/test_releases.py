"""Promotion, rollback, offline inference and label review on small made-up tables."""

import datetime as dt
import random
from itertools import combinations

from labelloop.operators import review
from labelloop.plans import inference, releases

VERSIONS = "run_id string, model_name string, version int, created_at timestamp, aliases array<string>, status string"
T0 = dt.datetime(2026, 3, 15, 10, 1)


def registry(spark, rows):
    return spark.createDataFrame([(r, m, v, T0, a, "READY") for r, m, v, a in rows], VERSIONS)


def held(path, spark):
    return {(r["model_name"], r["version"], r["run_id"]): r["aliases"] for r in spark.read.parquet(path).collect()}


def test_a_second_release_promotes_nothing(spark, tmp_path):
    versions = registry(spark, [("a1", "a", 1, ["champion", "old"]), ("a2", "a", 2, ["challenger"]), ("b1", "b", 1, ["champion"]), ("b2", "b", 2, ["challenger"]),
                                ("c1", "c", 1, ["challenger"]), ("d1", "d", 3, ["challenger"]), ("d0", "d", 3, ["challenger"]), ("e1", "e", 1, [])])
    epochs = spark.createDataFrame([(r, 1, 0.5, 0.9, 0.5, a, T0) for r, a in [("a1", 0.8), ("a2", 0.9), ("b1", 0.9), ("b2", 0.8), ("d0", 0.9), ("d1", 0.1)]],
                                   "run_id string, epoch int, train_loss double, train_accuracy double, val_loss double, val_accuracy double, logged_at timestamp")
    quiet = spark.createDataFrame([(1, T0, "inference-api", "i", "/predict", "POST", 200, 0.1)],
                                  "req_id long, ts timestamp, job string, instance string, handler string, method string, status int, duration_s double")
    failing = quiet.unionByName(quiet.selectExpr("req_id + 1 AS req_id", "ts", "'inference-canary' AS job", "instance", "handler", "method", "500 AS status", "duration_s"))

    def run(table, requests, name):
        rows = releases.release_round(table, epochs, requests, str(tmp_path / name)).collect()
        return {r["model_name"]: (r["challenger_version"], r["champion_before"], r["champion_after"], r["promoted"], r["stopped_at"]) for r in rows}
    assert run(versions, failing, "stopped")["a"] == (2, 1, 1, False, "canary")
    assert held(str(tmp_path / "stopped/model_versions"), spark)["a", 1, "a1"] == ["champion", "old"]
    assert run(versions, quiet, "first") == {
        "a": (2, 1, 2, True, None), "b": (2, 1, 1, False, "champion_gate"), "c": (1, None, None, False, "training_gate"), "d": (3, None, 3, True, None)}
    after = held(str(tmp_path / "first/model_versions"), spark)
    assert after["a", 1, "a1"] == ["old"] and after["a", 2, "a2"] == ["challenger", "champion"] and after["b", 1, "b1"] == ["champion"]
    assert after["d", 3, "d0"] == ["challenger", "champion"] and after["d", 3, "d1"] == ["challenger"] and after["e", 1, "e1"] == []
    again = run(spark.read.parquet(str(tmp_path / "first/model_versions")), quiet, "second")
    assert not any(r[3] for r in again.values()) and held(str(tmp_path / "second/model_versions"), spark) == after


def test_rollbacks_step_down_to_the_lowest_version(spark, tmp_path):
    versions = registry(spark, [("r2", "m", 2, []), ("r5", "m", 5, ["champion"]), ("r4", "m", 4, ["x"]), ("r9", "m", 9, ["challenger"]), ("o", "other", 1, ["champion"])])
    actions = ["log_only", "rollback_and_retrain", "trigger_active_learning", "rollback_and_retrain", "rollback_and_retrain"]
    days = spark.createDataFrame([(dt.date(2026, 3, 1 + i), "x", a) for i, a in enumerate(actions)], "day date, severity string, action string")
    rows = releases.rollback_replay(days, versions, "m", str(tmp_path / "m")).orderBy("day").collect()
    assert [(r["champion_before"], r["champion_after"], r["rolled_back"]) for r in rows] == [(5, 5, False), (5, 4, True), (4, 4, False), (4, 2, True), (2, 2, False)]
    after = held(str(tmp_path / "m/model_versions"), spark)
    assert after["m", 2, "r2"] == ["champion"] and after["m", 5, "r5"] == [] and after["other", 1, "o"] == ["champion"]
    none = releases.rollback_replay(days, versions, "missing", str(tmp_path / "n")).collect()
    assert all(r["champion_before"] is None and r["champion_after"] is None and not r["rolled_back"] for r in none)


def test_equal_pictures_get_equal_results(spark, tmp_path):
    def picture(shade, w=6, h=4):
        return bytes([shade, shade, 255 - shade]) * (w * h)
    head = b"\x89PNG\r\n\x1a\n"
    rows = [(f"p{i}", head + bytes([i]), 6, 4, picture((0, 80, 250)[i % 3])) for i in range(12)]
    rows += [("short", b"\x89P", 6, 4, picture(1)), ("none", None, 6, 4, picture(1)), ("cut", head, 6, 4, picture(1)[:-1]), ("bare", head, None, 4, picture(1)), ("flat", head, 0, 4, b"")]
    payloads = spark.createDataFrame(rows, "image_ref string, content binary, width int, height int, pixels binary")
    samples = spark.createDataFrame([(i, 5, f"p{i}", ("dark", "", "Light ")[i % 3]) for i in range(6)] + [(9, 5, "cut", "unseen"), (10, 4, "p1", "old")],
                                    "sample_id long, round_num int, image_ref string, class_name string")
    found = {r["image_ref"]: r for r in inference.batch_inference(payloads, samples, str(tmp_path / "log")).collect()}
    assert {k: found[k]["reject_reason"] for k in ("short", "none", "cut", "bare", "flat", "p0")} == {
        "short": "too_small", "none": "missing", "cut": "undecodable", "bare": "undecodable", "flat": "undecodable", "p0": None}
    for i in range(12):
        assert found[f"p{i}"][2:] == found[f"p{i % 3}"][2:] and found[f"p{i}"]["class_name"] == ("dark", "", "Light ")[i % 3]
        assert len(found[f"p{i}"]["probabilities"]) == 3 and abs(sum(found[f"p{i}"]["probabilities"]) - 1) < 1e-9
    assert found["p1"]["predicted_class"] == 0 and found["cut"]["route"] is None
    assert spark.read.json(str(tmp_path / "log")).count() == 12


def test_agreement_counts_every_pair_once_for_each_side(spark):
    rng = random.Random(4)
    given = [(t, rng.randint(1, 4), rng.choice("abc")) for t in range(30) for _ in range(rng.randint(0, 6))]
    counted = spark.createDataFrame(given, "task_id long, annotator long, label string").groupBy("task_id", "annotator", "label").count().withColumnRenamed("count", "n")
    pairs = [(x, y) for x, y in combinations(given, 2) if x[0] == y[0] and x[1] != y[1]]
    found = {r["annotator"]: (r["annotations"], r["pairs"], r["agreed"]) for r in review.annotator_agreement(counted).collect()}
    assert found == {a: (sum(g[1] == a for g in given), sum(a in (x[1], y[1]) for x, y in pairs), sum(a in (x[1], y[1]) and x[2] == y[2] for x, y in pairs))
                     for a in {g[1] for g in given}}
    disputed = {r["task_id"] for r in review.disputed_tasks(counted).collect()}
    assert disputed == {x[0] for x, y in pairs if x[2] != y[2]}


def test_faulty_batches_are_recalled_from_every_round(spark):
    pseudo = spark.createDataFrame([(i, 1 if i < 9 else i % 3, f"s3://{i % 12}", "b" if i < 9 else "a") for i in range(20)] + [(99, 1, "", "b"), (98, 2, "s3://1", "0")],
                                   "pl_id long, predicted_class int, image_ref string, source_file string")
    samples = spark.createDataFrame([(r, i, f"s3://{i}", "fox", s) for r in (1, 2) for i, s in [(0, "pseudo_label"), (1, "pseudo_label"), (2, "human_label"), (10, "pseudo_label")]]
                                    + [(2, 50, "", "fox", "pseudo_label")], "round_num int, sample_id long, image_ref string, class_name string, source string")
    recalled = review.batch_recall(pseudo, samples)
    assert sorted(tuple(r) for r in recalled.collect()) == sorted((r, i, f"s3://{i}", "fox", "0" if i == 1 else "b", 2 if i == 1 else 1) for r in (1, 2) for i in (0, 1))
    assert {r["round_num"]: (r["before"], r["recalled"], r["after"]) for r in review.recall_report(samples, recalled).collect()} == {1: (4, 2, 2), 2: (5, 2, 3)}
