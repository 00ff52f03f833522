"""Backtests and the automation replay, on small made-up tables and against plain loops."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from labelloop.functions.scoring import label_text
from labelloop.plans import automation, backtests

SAMPLES = "sample_id bigint, round_num int, image_ref string, class_name string, label int, source string, features array<float>, probabilities array<double>"
T0 = dt.datetime(2026, 3, 1)


def made_up_samples(spark, n=150, rounds=(1, 2), seed=1):
    """Three well separated classes; every seventh sample shares an image with the one before it."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        label, vector = i % 3, [rng.gauss(0, 0.3) for _ in range(8)]
        vector[label] += 3
        ref = "" if i % 10 == 0 else f"s3://{i - (i % 7 == 1)}"
        rows += [(i, r, ref, "abc"[label], label, "pseudo_label" if i % 4 == 0 else "human_label", vector, None) for r in rounds if r == rounds[-1] or i % 2]
    rows.append((n, rounds[-1], "s3://bad", "a", 0, "human_label", [float("nan")] * 8, None))
    rows.append((n + 1, rounds[-1], "s3://short", "a", 0, "human_label", [1.0], None))
    return spark.createDataFrame(rows, SAMPLES)


def test_rounds_are_tested_on_rows_and_images_they_never_saw(spark):
    samples = made_up_samples(spark)
    test = backtests.human_test_set(samples).cache()
    rows, tested = samples.filter(backtests.usable()).collect(), test.collect()
    ids, refs = {t["sample_id"] for t in tested}, {t["image_ref"] for t in tested} - {""}
    assert {t["source"] for t in tested} == {"human_label"} and {t["round_num"] for t in tested} == {2}
    found = backtests.round_backtest(samples, test).orderBy("round_num").collect()
    for r in found:
        held = sum(x["round_num"] == r["round_num"] and (x["sample_id"] in ids or x["image_ref"] in refs) for x in rows)
        assert (r["held_back"], r["train_rows"] + r["held_back"]) == (held, sum(x["round_num"] == r["round_num"] for x in rows))
        assert r["test_rows"] == len(tested) and r["accuracy"] > 0.9
    assert found[0]["gain"] is None and found[1]["gain"] == found[1]["accuracy"] - found[0]["accuracy"]
    none = backtests.round_backtest(samples, test.limit(0)).collect()
    assert all(r["accuracy"] is None and r["test_rows"] == 0 and r["held_back"] == 0 for r in none)
    assert backtests.round_backtest(samples.limit(0), test).count() == 0


def test_both_strategies_buy_until_the_pool_is_sold_out(spark):
    found = {(r["strategy"], r["step"]): r for r in backtests.labeling_backtest(made_up_samples(spark), budget=40, steps=4).collect()}
    pool = 3 * 40  # four fifths of 50 usable rows in each class
    assert {k: r["labelled_rows"] for k, r in found.items()} == {(s, i): min(40 * (i + 1), pool) for s in ("uncertain", "random") for i in range(5)}
    assert found["uncertain", 0]["accuracy"] == found["random", 0]["accuracy"]
    assert found["uncertain", 4]["accuracy"] == pytest.approx(found["random", 4]["accuracy"]) and found["random", 4]["accuracy"] > 0.9
    empty = backtests.labeling_backtest(made_up_samples(spark).limit(0), steps=2).collect()
    assert len(empty) == 6 and all(r["labelled_rows"] == 0 and r["accuracy"] is None for r in empty)


def test_no_row_is_judged_by_a_model_that_saw_it(spark):
    samples = made_up_samples(spark)
    before = {r["sample_id"]: r for r in backtests.out_of_fold_audit(samples).collect()}
    changed = samples.withColumn("label", F.when(F.col("sample_id") == 31, 2).otherwise(F.col("label"))).cache()
    after = {r["sample_id"]: r for r in backtests.out_of_fold_audit(changed).collect()}
    assert before[31]["probabilities"] == pytest.approx(after[31]["probabilities"]) and after[31]["label"] == 2
    assert after[31]["flagged"] and not before[31]["flagged"] and after[31]["quality"] == after[31]["probabilities"][2]
    assert any(before[i]["probabilities"] != after[i]["probabilities"] for i in before if before[i]["fold"] != before[31]["fold"])
    assert set(before) == set(range(150))
    assert all(len(r["probabilities"]) == 10 and abs(sum(r["probabilities"]) - 1) < 1e-6 for r in before.values())
    assert all(before[i]["fold"] == before[i - 1]["fold"] for i in range(8, 150, 7) if i % 10 and (i - 1) % 10)
    with pytest.raises(ValueError, match="not a class"):
        backtests.out_of_fold_audit(samples.replace(2, 10, ["label"]))
    with pytest.raises(ValueError, match="nothing is left"):
        backtests.out_of_fold_audit(samples.filter("sample_id = 3"))


def test_replayed_checks_consume_what_a_loop_over_all_checks_would(spark):
    rng = random.Random(3)
    rows = []
    for f in range(40):
        start, one_sided = T0 + dt.timedelta(hours=rng.choice([6 * rng.randint(0, 30), rng.uniform(0, 200)])), f % 3 == 0
        rows += [(start - dt.timedelta(minutes=i), "fox" if one_sided else rng.choice(["fox", "owl", "", None]), i % 3, f"batch-{rng.randint(0, 9)}{f}") for i in range(rng.randint(5, 60))]
    pseudo = spark.createDataFrame(rows, "timestamp timestamp, class_name string, predicted_class int, source_file string")
    labelled = pseudo.select("timestamp", "source_file", label_text("class_name", "predicted_class").alias("label")).collect()
    arrival = defaultdict(lambda: dt.datetime.min)
    for r in labelled:
        arrival[r["source_file"]] = max(arrival[r["source_file"]], r["timestamp"])
    expected, existing, at = {}, 300, T0 - dt.timedelta(days=2)
    while at < T0 + dt.timedelta(days=12):
        counts = Counter(r["label"] for r in labelled if arrival[r["source_file"]] <= at and r["source_file"] not in expected)
        n = sum(counts.values())
        if n >= 50 and max(counts.values()) / n <= 0.8 and n / (existing + n) <= 0.3:
            expected |= {f: at for f, t in arrival.items() if t <= at and f not in expected}
            existing += n
        at += dt.timedelta(hours=6)
    ledger = automation.consumed_files(pseudo, 300)
    assert expected and {r["source_file"]: r["consumed_at"] for r in ledger.collect()} == expected
    assert {(r["requested_at"], r["cause"]) for r in automation.accumulation_requests(ledger).collect()} == {
        (at, min(f for f, t in expected.items() if t == at)) for at in expected.values()}
    assert automation.consumed_files(pseudo.limit(0)).count() == 0


def test_firings_found_at_once_equal_a_loop_over_all_events(spark):
    rng, at, events = random.Random(5), T0, []
    for i in range(700):
        at += dt.timedelta(seconds=rng.choice([0, 1, 7, 20, 60, 59.999999, 300]))
        task = "null" if i % 50 == 0 else str(rng.randint(1, 90))
        events.append((i, at, f'{{"action": "ANNOTATION_CREATED", "task": {{"id": {task}}}, "project": {rng.randint(1, 2)}}}'))
    events.append((1000, at, '{"action": "ANNOTATION_CREATED", "pro'))  # cut off on purpose
    table = spark.createDataFrame(events, "event_id bigint, received_at timestamp, body string")
    seen, last, expected = defaultdict(set), {}, []
    for r in sorted(automation.counted_events(table).collect(), key=lambda r: (r["received_at"], r["event_id"])):
        p = r["project_id"]
        seen[p] |= {r["task_id"]} - {None}
        if len(seen[p]) >= 50 and (p not in last or (r["received_at"] - last[p]).total_seconds() >= 60):
            expected.append((p, r["event_id"], r["received_at"], len(seen[p])))
            last[p] = r["received_at"]
    assert len(expected) > 20 and sorted(tuple(r) for r in automation.labelling_firings(table).collect()) == sorted(expected)


def test_drift_requests_name_the_day_that_caused_them(spark):
    days = spark.createDataFrame([(dt.date(2026, 3, 30), "x", "log_only"), (dt.date(2026, 3, 31), "x", "rollback_and_retrain"), (dt.date(2026, 3, 1), "x", "trigger_active_learning")],
                                 "day date, severity string, action string")
    early, late = dt.datetime(2026, 3, 2, 3), dt.datetime(2026, 4, 1, 3)
    assert {tuple(r) for r in automation.drift_requests(days).collect()} == {
        (early, "al_on_medium_drift", "2026-03-01"), (early, "ct_on_drift", "2026-03-01"), (late, "rollback", "2026-03-31"), (late, "ct_on_drift", "2026-03-31")}
