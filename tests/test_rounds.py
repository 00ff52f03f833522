"""Training rounds end to end on small made-up images, and what each gate stops."""

import numpy as np
import pytest

from labelloop.operators import training
from labelloop.plans import rounds

VERSIONS = "run_id string, model_name string, version int, created_at timestamp, aliases array<string>, status string"
EPOCHS = "run_id string, epoch int, train_loss double, train_accuracy double, val_loss double, val_accuracy double"
COLOURS = {"civet": (200, 60, 60), "marten": (60, 200, 60), "stoat": (60, 60, 200)}


@pytest.fixture(scope="module")
def labelled(spark):
    """Pseudo-labels and images of three classes told apart by colour."""
    rng = np.random.default_rng(3)
    images, labels = [], []
    for i in range(150):
        name = list(COLOURS)[i % 3]
        pixels = np.clip(np.array(COLOURS[name]) + rng.normal(0, 25, (8, 8, 3)), 0, 255).astype(np.uint8).tobytes()
        images.append((f"s3://b/{i}", bytearray(pixels), 8, 8, bytearray(pixels)))
        # some rows carry only the index of their class, one has no label at all
        labels.append((i, None if i % 10 == 0 else name.upper(), i % 3, f"s3://b/{i}", "f"))
    labels.append((999, None, None, "s3://b/0", "f"))
    pseudo = spark.createDataFrame(labels, "pl_id bigint, class_name string, predicted_class int, image_ref string, source_file string")
    return pseudo, spark.createDataFrame(images, "image_ref string, content binary, width int, height int, pixels binary")


def _retrain(spark, labelled, root, champion_accuracy=0.5, **params):
    pseudo, payloads = labelled
    versions = spark.createDataFrame([("old", "m", 4, None, ["champion"], "READY"), ("other", "n", 9, None, ["champion"], "READY")], VERSIONS)
    epochs = spark.createDataFrame([("old", 1, 0.1, 0.9, 0.1, champion_accuracy)], EPOCHS)
    return rounds.retraining_round(None, pseudo, payloads, epochs, versions, "m", 2, str(root), **{"min_health_score": 0.0, **params}).first()


def test_retraining_promotes_a_better_model(spark, labelled, tmp_path):
    out = _retrain(spark, labelled, tmp_path)
    assert (out["status"], out["promoted"], out["classes"]) == ("completed", True, 3)
    assert out["rows"] + out["unlabelled_rows"] == 151 and out["unlabelled_rows"] == 1
    registry = {(r["model_name"], r["version"]): r["aliases"] for r in spark.read.parquet(f"{tmp_path}/model_versions").collect()}
    assert registry == {("m", 4): [], ("m", 5): ["champion"], ("n", 9): ["champion"]}


@pytest.mark.parametrize("stage, params", [("health_gate", {"min_health_score": 1.01}), ("champion_gate", {"champion_accuracy": 1.0}),
                                           ("canary", {"canary": "rolled_back"})])
def test_each_gate_withholds_promotion(spark, labelled, tmp_path, stage, params):
    if "canary" in params:
        params = {"canary": spark.createDataFrame([(params["canary"],)], "verdict string")}
    out = _retrain(spark, labelled, tmp_path, **params)
    assert (out["stopped_at"], out["promoted"]) == (stage, None)
    assert not (tmp_path / "model_versions").exists()


def test_promote_moves_the_alias_within_a_model(spark):
    versions = spark.createDataFrame([("a", "m", 1, None, ["champion", "stable"], ""), ("b", "m", 2, None, ["challenger"], ""),
                                      ("c", "n", 1, None, None, "")], VERSIONS)
    out = {r["run_id"]: r["aliases"] for r in training.promote(versions, training.challengers(versions)).collect()}
    assert out == {"a": ["stable"], "b": ["champion"], "c": None}


def _samples(spark, labelled):
    """The labelled images as one round of samples with their mean colour as features."""
    rows = [(i, 1, r["image_ref"], list(COLOURS)[i % 3], i % 3, [float(x) / 255 for x in np.frombuffer(r["pixels"], np.uint8).reshape(-1, 3).mean(0)])
            for i, r in enumerate(labelled[1].orderBy("image_ref").collect()) for i in [int(r["image_ref"].rsplit("/", 1)[1])]]
    return spark.createDataFrame(rows, "sample_id bigint, round_num int, image_ref string, class_name string, label int, features array<float>")


def test_training_round_survives_a_failing_audit(spark, labelled):
    samples = _samples(spark, labelled)  # without stored probabilities, which the audit needs
    out = rounds.training_round(samples, labelled[1], 1, run_label_validation=True, min_health_score=0.0).first()
    assert out["status"] == "completed" and out["val_accuracy"] > 0.9 and out["audit_error"]
    assert rounds.training_round(samples, labelled[1], 1, min_health_score=1.01).first()["status"] == "failed_health"


def test_cleaning_rounds_chain_their_row_counts(spark, labelled, tmp_path):
    out = rounds.cleaning_rounds(_samples(spark, labelled), labelled[1], str(tmp_path / "c"), rounds=2).orderBy("round").collect()
    assert [r["round"] for r in out] == [1, 2] and out[0]["rows_before"] == 150
    assert all(r["rows_before"] - r["images_removed"] - r["labels_removed"] == r["rows_after"] for r in out)
    assert out[1]["rows_before"] == out[0]["rows_after"] and out[0]["champion_round"] == 1
