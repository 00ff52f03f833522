"""Drift statistics against brute-force NumPy, both plans, and the gate and severity rules."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelloop.operators import drift


def brute(ref, cur):
    ref, cur = np.sort(ref), np.sort(cur)
    xs = np.unique(np.concatenate([ref, cur]))
    fr = np.searchsorted(ref, xs, side="right") / len(ref)
    fc = np.searchsorted(cur, xs, side="right") / len(cur)
    d = np.abs(fr - fc)
    return d.max(), float((d[:-1] * np.diff(xs)).sum())


def _frames(spark, ref, groups):
    r = spark.createDataFrame([(float(v),) for v in ref], "v double")
    c = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "g string, v double")

    return r, c


@pytest.mark.parametrize("merged_limit", [50_000_000, 0])
def test_ecdf_statistics_match_brute_force(spark, merged_limit):
    rng = np.random.default_rng(3)
    ref = np.round(rng.normal(0.5, 0.1, 300), 2)
    groups = {"same": ref.copy(), "shift": np.round(rng.normal(0.6, 0.1, 200), 2),
              "tiny": np.array([0.5]), "wide": np.round(rng.uniform(-1, 2, 150), 3)}
    r, c = _frames(spark, ref, groups)
    out = {row["g"]: row for row in drift.ecdf_statistics(r, c, [], ["g"],
                                                           max_merged_rows=merged_limit).collect()}
    for g, vs in groups.items():
        d, w = brute(ref, vs)
        assert out[g]["ks_d"] == pytest.approx(d, abs=1e-12)
        assert out[g]["w1"] == pytest.approx(w, abs=1e-9)
        assert (out[g]["n"], out[g]["m"]) == (len(ref), len(vs))


def test_identical_and_shifted(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(0, 1, 60)
    groups = {"same": base, "far": base + 10}
    r, c = _frames(spark, base, groups)
    stats = drift.numeric_tests(drift.ecdf_statistics(r, c, [], ["g"]))
    out = {row["g"]: row for row in stats.collect()}
    assert out["same"]["ks_score"] == pytest.approx(1.0) and not out["same"]["ks_drifted"]
    assert out["far"]["ks_drifted"] and out["far"]["w_drifted"]


def test_ks_pvalue_series(spark):
    ys = [0.0, 0.3, 0.8, 1.0, 1.36, 2.5]
    df = spark.createDataFrame([(y,) for y in ys], "y double")
    got = [r["p"] for r in df.select(drift.ks_pvalue(F.col("y")).alias("p")).collect()]
    for y, p in zip(ys, got):
        exact = 1.0 if y == 0 else 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * y * y) for k in range(1, 2000))
        assert p == pytest.approx(min(1.0, max(0.0, exact)), abs=1e-9)


def test_chi_square_survival():
    assert drift.chi2_sf(0.0, 9) == 1.0
    assert drift.chi2_sf(16.919, 9) == pytest.approx(0.05, abs=1e-4)
    assert drift.chi2_sf(3.841, 1) == pytest.approx(0.05, abs=1e-4)


def test_unseen_category_gives_zero_p(spark):
    ref = spark.createDataFrame([("1",)] * 50 + [("2",)] * 50, "cat string")
    cur = spark.createDataFrame([("d", "1")] * 50 + [("d", "3")] * 1, "g string, cat string")
    row = drift.categorical_tests(drift.category_statistics(ref, cur, [], ["g"])).first()
    assert row["chi_score"] == 0.0 and row["chi_drifted"]


@pytest.mark.parametrize("score, passed", [(0.1, True), (0.3, False), (0.5, False)])
def test_gate(spark, score, passed):
    df = spark.createDataFrame([(1, score)], "d int, drift_score double")
    assert drift.drift_gate(df, "d").first()["passed"] is passed


@pytest.mark.parametrize("score, detected, severity", [
    (0.2, True, "low"), (0.3, True, "medium"), (0.45, True, "medium"), (0.6, True, "high"),
    (0.8, True, "high"), (0.9, False, "low")])
def test_severity(spark, score, detected, severity):
    df = spark.createDataFrame([(1, score, detected)], "d int, drift_score double, detected boolean")
    assert drift.drift_severity(df, "d").first()["severity"] == severity


def test_drift_table_dispatch_and_decision(spark):
    rng = np.random.default_rng(9)
    base = [(float(x), int(k), "a" if k % 2 else "b") for x, k in zip(rng.normal(0, 1, 400), rng.integers(0, 3, 400))]
    cur = [("same", *r) for r in base[:200]] + [("far", x + 10, 2, "b") for x, _, _ in base[:200]]
    b = spark.createDataFrame(base, "x double, k int, s string")
    c = spark.createDataFrame(cur, "g string, x double, k int, s string")
    assert drift.column_kinds(b, ["x", "k", "s"]) == {"x": "numeric", "k": "categorical", "s": "categorical"}
    results, summary = drift.drift_table(c, b, "g")
    tests = {(r["g"], r["column"]): r["test"] for r in results.collect()}
    assert tests[("far", "x")] == "ks" and tests[("far", "k")] == "chi_square" and tests[("far", "s")] == "z_test"
    out = {r["g"]: r for r in summary.collect()}
    assert out["same"]["drift_score"] == 0 and not out["same"]["detected"]
    assert out["far"]["drifted_columns"] == 3 and out["far"]["detected"]


def test_monitoring_round_requests_retraining_on_high_drift(spark, tmp_path):
    import datetime as dt
    from labelloop.plans.monitoring import monitoring_round
    rng = np.random.default_rng(2)
    t = dt.datetime(2026, 3, 30, 12, tzinfo=dt.timezone.utc)
    base = spark.createDataFrame([(i, str(i % 10), float(c), "4") for i, c in enumerate(rng.uniform(0.8, 1.0, 300))],
                                 "row_id bigint, predicted_class string, confidence double, model_version string")
    cur = spark.createDataFrame([(i, t, t, i % 2, float(c)) for i, c in enumerate(rng.uniform(0.2, 0.5, 200))],
                                "pred_id bigint, ts timestamp, logged_at timestamp, predicted_class int, confidence double")
    out = monitoring_round(cur, base, "2026-03-30", report_path=str(tmp_path / "r"),
                           requests_path=str(tmp_path / "q")).first()
    assert out["status"] == "completed" and out["severity"] == "high" and out["retrain_requested"]
    assert spark.read.parquet(str(tmp_path / "q")).count() == 1
    empty = monitoring_round(cur.filter("pred_id < 0"), base, "2026-03-30").first()
    assert empty["status"] == "skipped" and empty["drift_score"] is None
