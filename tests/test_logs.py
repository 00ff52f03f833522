"""Strict log parsing, the malformed-share limit and both folder layouts."""

import json

import pytest
from pyspark.sql import functions as F

from labelloop.sources import logs

SCHEMA = "line_id bigint, object_key string, line_no int, line string"


def _good(i):
    return json.dumps({"timestamp": "2026-03-29T10:00:00+00:00", "predicted_class": 3, "class_name": "empty",
                       "confidence": 0.9, "probabilities": [0.1, 0.9], "model_version": "4",
                       "uncertainty_score": 0.2, "routing_decision": "discard", "extra": i})


def _lines(spark, texts, key="predictions/2026-03-29/a.jsonl"):
    return spark.createDataFrame([(i, key, i + 1, t) for i, t in enumerate(texts)], SCHEMA)


def test_one_bad_line_in_twenty(spark, tmp_path):
    texts = [_good(i) for i in range(19)] + ['{"confidence": NaN}', "", "   "]
    out = logs.ingest_logs(_lines(spark, texts), "2026-03-29", 1, str(tmp_path / "t"))
    assert out.count() == 19


def test_too_many_bad_lines_fail(spark, tmp_path):
    texts = [_good(0)] + ["{'a': 1}"] * 5 + ['{"a": 1'] * 4
    with pytest.raises(logs.MalformedLogError):
        logs.ingest_logs(_lines(spark, texts), "2026-03-29", 1, str(tmp_path / "t"))


def test_types_and_layouts(spark, tmp_path):
    odd = json.dumps({"timestamp": "not a time", "predicted_class": "7", "class_name": 5, "confidence": "0.5"})
    rows = [(0, "predictions/2026-03-29/a.jsonl", 1, odd), (1, "predictions/date=2026-03-29/b.jsonl", 1, _good(1)),
            (2, "predictions/2026-03-29/README.txt", 1, _good(2)), (3, "predictions/2026-03-20/c.jsonl", 1, _good(3))]
    out = {r["line_id"]: r for r in logs.ingest_logs(spark.createDataFrame(rows, SCHEMA), "2026-03-29", 1,
                                                     str(tmp_path / "t")).collect()}
    assert set(out) == {0, 1}
    assert out[0]["predicted_class"] == 7 and out[0]["class_name"] is None
    assert out[0]["confidence"] is None and out[0]["ts"] is None
    assert out[1]["probabilities"] == [0.1, 0.9] and str(out[1]["date"]) == "2026-03-29"


def test_reading_object_files(spark, tmp_path):
    root = tmp_path / "predictions"
    for folder in ("2026-03-28", "date=2026-03-29"):
        (root / folder).mkdir(parents=True)
        (root / folder / "x.jsonl").write_text(_good(0) + "\n" + _good(1) + "\n")
        (root / folder / "README.txt").write_text("not a log\n")
    lines = logs.read_log_objects(spark, str(root), "2026-03-29", lookback_days=2)
    keys = sorted({r["object_key"] for r in lines.collect()})
    assert keys == ["2026-03-28/x.jsonl", "date=2026-03-29/x.jsonl"] and lines.count() == 4


def test_baseline_from_json_lines(spark, tmp_path):
    path = tmp_path / "baseline.jsonl"
    lines = [json.dumps({"predicted_class": i % 3 if i % 2 else str(i % 3), "confidence": 0.5 + i / 100}) for i in range(19)]
    path.write_text("\n".join(lines + ["", '{"confidence": NaN}']) + "\n")
    rows = logs.read_baseline(spark, str(path)).collect()
    assert len(rows) == 19 and {r["predicted_class"] for r in rows} == {"0", "1", "2"}
    bad = tmp_path / "bad.jsonl"
    bad.write_text("\n".join(["{'a': 1}"] * 5 + lines[:5]) + "\n")
    with pytest.raises(logs.MalformedLogError):
        logs.read_baseline(spark, str(bad))


def test_only_whole_objects_are_good_lines(spark, tmp_path):
    """Deliberately damaged log lines, made up for the test."""
    good = _good(0)
    bad = [good + " garbage", good + good, good + "] x", "[" + good + "]", '"text"', "{"]
    texts = [good, "\t" + good + "\r", *bad, "\t", "\r", " "]
    out = logs.parse_predictions(_lines(spark, texts).withColumn("date", F.lit(None).cast("date"))).collect()
    assert {r["line_id"]: r["malformed"] for r in out} == {i: i >= 2 for i in range(2 + len(bad))}


def test_lists_of_mixed_types_are_null(spark, tmp_path):
    texts = [json.dumps({"probabilities": p}) for p in ([0.1, "0.9"], ["0.1"], [1, 0], [0.25, None], [], [0.5, 1])]
    out = logs.ingest_logs(_lines(spark, texts), "2026-03-29", 1, str(tmp_path / "t")).collect()
    assert {r["line_id"]: r["probabilities"] for r in out} == {0: None, 1: None, 2: [1, 0], 3: [0.25, None], 4: [], 5: [0.5, 1]}


def test_window_without_days_has_no_rows(spark, tmp_path):
    out = logs.ingest_logs(_lines(spark, [_good(0)]), "2025-01-01", 1, str(tmp_path / "t"))
    assert out.columns == logs.PREDICTION_COLUMNS and out.count() == 0
