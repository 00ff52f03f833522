"""Imports of stored files.  All records and images here are made up for the tests."""

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from labelloop.operators import assembly
from labelloop.sources import storage
from labelloop.sources.logs import MalformedLogError

T0 = dt.datetime(2026, 3, 1, 23, 59, 59, 123456)
TEXTS = ["", None, " x ", "line\nbreak\r\n\ttab", "é日👍🏽 ", '"quoted" \\ {}', "null"]


def predictions(spark):
    rows = [(i, T0, T0 + dt.timedelta(hours=i), 1, t, v, [0.5, v], "4", t, 0.1, "discard", t, "a")
            for i, (t, v) in enumerate(zip(TEXTS, [0.1 + 0.2, float("nan"), float("inf"), None, 1e-300, -0.0, 0.5]))]
    return spark.createDataFrame(rows + rows[:2], storage.PREDICTION_SCHEMA)


def test_records_return_as_they_were(spark, tmp_path):
    rows = predictions(spark)
    storage.write_records(rows, str(tmp_path / "logs"), F.col("logged_at"))
    for folder in (tmp_path / "logs").glob("date=*"):
        (folder / "README.txt").write_text("no data\n{\n")
    back = storage.import_records(storage.read_records(spark, str(tmp_path / "logs"), storage.PREDICTION_SCHEMA), str(tmp_path / "table"), "logged_at")

    def plain(row):
        return tuple(None if isinstance(v, float) and abs(v) not in (0.0, 1e-300, 0.5, 0.1, 0.1 + 0.2) else v for v in (*row[:6], *(row[6] or ()), *row[7:13]))
    assert sorted(map(repr, map(plain, back.collect()))) == sorted(map(repr, map(plain, rows.collect())))
    assert (tmp_path / "table" / "date=2026-03-02").is_dir()


def test_export_returns_as_it_was(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "ARRAY_TASKS", 2)
    rows = [(i, i % 2, T0, {"image": t, "image_url": None} if i else None,
             [{"id": 1, "completed_by": None, "created_at": T0, "was_cancelled": False,
               "result": [{"from_name": "a", "to_name": "b", "type": "c", "value": {"choices": [t, "x"]}}]}] if i % 3 else [], []) for i, t in enumerate(TEXTS)]
    tasks = spark.createDataFrame(rows, storage.TASK_SCHEMA)
    storage.write_export(tasks, str(tmp_path / "export"))
    assert all(isinstance(json.loads(p.read_text()), list) for p in (tmp_path / "export").glob("*/part-*"))
    records = storage.read_export(spark, str(tmp_path / "export"))
    assert sorted(map(repr, records.select("record.*").collect())) == sorted(map(repr, tasks.collect()))


def test_training_sets_keep_empty_labels_and_replace_earlier_ones(spark, tmp_path):
    path = str(tmp_path / "set")
    for labels in (["a", "b", "c"], ["", "x/y", None]):
        rows = spark.createDataFrame([("human_label", i, "r", "train", t) for i, t in enumerate(labels)], assembly.TRAINING_SET_SCHEMA)
        assembly.write_training_set(rows, path).collect()
        back = spark.read.schema(assembly.TRAINING_SET_SCHEMA).parquet(path)
        assert {r["origin_id"]: r["label"] for r in back.collect()} == dict(enumerate(labels))
