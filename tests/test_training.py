"""Run summaries, gates, promotion replay and the fitted classifier."""

import pytest
from pyspark.sql import functions as F

from tables import sf
from labelloop.operators import training
from labelloop.session import table

RUN = "run_id string, best_val_accuracy double, train_loss double, val_loss double"


@pytest.mark.parametrize("row, failures", [
    (("a", 0.87, 0.2, 0.3), []), (("b", 0.58, 0.2, 0.3), ["accuracy_too_low"]),
    (("c", 0.9, 0.1, 0.5), ["overfit"]), (("d", 0.9, None, 0.5), []),
    (("e", 0.5, 0.1, 0.5), ["accuracy_too_low", "overfit"]), (("f", None, 0.1, 0.1), ["accuracy_too_low"])])
def test_training_gate(spark, row, failures):
    out = training.training_gate(spark.createDataFrame([row], RUN)).first()
    assert out["failures"] == failures and out["passed"] == (not failures)


def _registry(spark, challenger_metric, champion_metric, has_champion=True):
    versions = [("r1", "m", 1, None, ["champion"] if has_champion else [], "READY"),
                ("r2", "m", 2, None, ["challenger"], "READY")]
    v = spark.createDataFrame(versions, "run_id string, model_name string, version int, created_at timestamp, "
                                        "aliases array<string>, status string")
    runs = spark.createDataFrame([("r1", champion_metric), ("r2", challenger_metric)],
                                 "run_id string, best_val_accuracy double")
    return v, runs


@pytest.mark.parametrize("challenger, champion, margin, has_champion, reason", [
    (0.90, 0.85, 0.0, True, "better"), (0.80, 0.85, 0.0, True, "not_better"),
    (0.86, 0.85, 0.02, True, "not_better"), (0.80, None, 0.0, False, "no_champion"),
    (None, 0.85, 0.0, True, "missing_challenger_metric")])
def test_champion_gate(spark, challenger, champion, margin, has_champion, reason):
    v, runs = _registry(spark, challenger, champion, has_champion)
    out = training.champion_gate(v, runs, margin).first()
    assert out["reason_code"] == reason and out["passed"] == (reason in ("better", "no_champion"))


def test_champion_history_with_margin_folds_promotions(spark):
    metrics = [0.70, 0.74, 0.76, 0.80]
    v = spark.createDataFrame([(f"r{i}", "m", i + 1) for i in range(4)], "run_id string, model_name string, version int")
    runs = spark.createDataFrame([(f"r{i}", m) for i, m in enumerate(metrics)], "run_id string, best_val_accuracy double")
    gate = spark.createDataFrame([(f"r{i}", True) for i in range(4)], "run_id string, passed boolean")
    plain = {r["version"]: r["champion_after"] for r in training.champion_history(v, runs, gate).collect()}
    folded = {r["version"]: r["champion_after"] for r in training.champion_history(v, runs, gate, 0.05).collect()}
    assert plain == {1: 1, 2: 2, 3: 3, 4: 4}
    assert folded == {1: 1, 2: 1, 3: 3, 4: 3}


def test_run_summary_dedupes_and_breaks_ties_low(spark):
    rows = [("r", 1, 1.0, 0.5, 1.1, 0.6), ("r", 1, 1.0, 0.5, 1.1, 0.6), ("r", 2, 0.8, 0.6, 1.0, 0.7),
            ("r", 3, None, 0.7, 0.9, 0.7), ("r", 4, 0.5, 0.8, 0.9, None)]
    df = spark.createDataFrame(rows, "run_id string, epoch int, train_loss double, train_accuracy double, "
                                     "val_loss double, val_accuracy double")
    out = training.run_summary(df).first()
    assert (out["epochs"], out["best_val_accuracy"], out["best_epoch"], out["val_accuracy"]) == (4, 0.7, 2, None)


def test_classifier_laws(spark):
    samples = table(spark, sf("0.1"), "samples")
    model, version, split = training.train_classifier(samples, 5, 42)
    val = split.filter(F.col("split") == "val")
    scored = training.score(model, val, version).collect()
    assert len(scored) == val.count() == len({r["sample_id"] for r in scored})
    assert all(abs(sum(r["probabilities"]) - 1) < 1e-6 and len(r["probabilities"]) == 10 for r in scored)
    if split.count() >= 1000:
        acc = sum(r["predicted_class"] == r["label"] for r in scored) / len(scored)
        assert acc >= 0.6


def test_rollback_to_previous_champion(spark):
    v = spark.createDataFrame([("r1", "m", 1, ["x"]), ("r2", "m", 2, []), ("r3", "m", 3, ["champion"])],
                              "run_id string, model_name string, version int, aliases array<string>")
    history = spark.createDataFrame([("m", 1, True, True, 1), ("m", 2, False, False, 1), ("m", 3, True, True, 3)],
                                    "model_name string, version int, eligible boolean, promoted boolean, "
                                    "champion_after int")
    assert training.rollback_target(v).first()["rollback_version"] == 2
    assert training.rollback_target(v, history).first()["rollback_version"] == 1


def test_alias_versions_are_resolved(spark):
    v = spark.createDataFrame([("m", 7, ["champion"]), ("m", 8, ["challenger"])],
                              "model_name string, version int, aliases array<string>")
    p = spark.createDataFrame([(1, "@champion"), (2, "5"), (3, "")], "pred_id bigint, model_version string")
    out = {r["pred_id"]: r["model_version"] for r in training.resolve_model_version(p, v, "m").collect()}
    assert out == {1: "7", 2: "5", 3: ""}


def test_external_model_scores_in_batches(spark):
    import numpy as np

    def _linear_model():
        weights = np.arange(24, dtype=np.float64).reshape(8, 3) / 10.0

        def predict(x):
            z = x @ weights
            z = z - z.max(axis=1, keepdims=True)
            e = np.exp(z)
            return e / e.sum(axis=1, keepdims=True)

        return predict

    rows = [(i, [float((i * j) % 5) / 5 for j in range(8)]) for i in range(50)]
    df = spark.createDataFrame(rows, "sample_id bigint, features array<float>")
    out = {r["sample_id"]: r for r in training.score_external(df, _linear_model, "ext-1", 8, batch_size=7).collect()}
    model = _linear_model()
    for i, f in rows:
        want = model(np.array([f], dtype=np.float64))[0]
        got = out[i]
        assert np.allclose(got["probabilities"], want) and got["predicted_class"] == int(np.argmax(want))
        assert got["model_version"] == "ext-1"


def test_best_candidate_is_kept(spark):
    samples = table(spark, sf("0.01"), "samples")
    split = training.split_round(samples, 5)
    train, val = split.filter("split = 'train'"), split.filter("split = 'val'")
    model, reg, acc, loss = training.fit_best_classifier(train, val, reg_params=(1e-4, 10.0))
    single = training.score(training.fit_classifier(train, reg_param=10.0), val, "v") \
        .agg(F.avg((F.col("predicted_class") == F.col("label")).cast("double"))).first()[0]
    assert reg in (1e-4, 10.0) and acc >= single


def test_model_knows_classes_that_its_round_lacks(spark):
    rows = [(i, 5 if i < 90 else 4, f"c{i % 9 if i < 90 else 9}", i % 9 if i < 90 else 9, [float(i % 9), 1.0], None) for i in range(100)]
    samples = spark.createDataFrame(rows, "sample_id bigint, round_num int, class_name string, label int, "
                                          "features array<float>, probabilities array<double>")
    model, version, _ = training.train_classifier(samples, 5, max_iter=5)
    vectors = [r["probabilities"] for r in training.score(model, samples.drop("probabilities"), version).collect()]
    assert all(len(v) == 10 and abs(sum(v) - 1) < 1e-9 for v in vectors)
