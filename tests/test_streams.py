"""Streams equal their batch result across a restart, on small made-up inputs."""

import datetime as dt
import json

from pyspark.sql import functions as F

from labelloop.streaming import metrics, route, triggers

PRED = ("pred_id bigint, ts timestamp, logged_at timestamp, predicted_class int, class_name string, "
        "confidence double, probabilities array<double>, model_version string, mlflow_run_id string, "
        "uncertainty_score double, routing_decision string, image_ref string, instance string")
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _pred(i, day, p, conf, ref="s3://b/x.jpg"):
    t = T0 + dt.timedelta(days=day, minutes=i)
    return (i, t - dt.timedelta(hours=i % 30), t, 0, "badger", conf, p, "4", "r", 0.3, "discard", ref, "i1")


def _write(spark, rows, path):
    spark.createDataFrame(rows, PRED).coalesce(1).write.mode("overwrite").parquet(path)


def test_route_stream_restart(spark, tmp_path):
    day0 = [_pred(1, 0, [0.97, 0.03], 0.97), _pred(2, 0, [0.5, 0.5], 0.5), _pred(3, 0, [0.8, 0.2], None)]
    day1 = [_pred(4, 1, [0.99, 0.01], 0.99, ref=""), _pred(5, 1, [0.7, 0.3], 0.7), _pred(5, 1, [0.7, 0.3], 0.7)]
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _write(spark, day0, f"{src}/d0")
    for _ in range(2):
        stream = spark.readStream.schema(PRED).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
        route.start_routing(stream, f"{out}/log", f"{out}/pseudo", f"{out}/ck").awaitTermination()
        _write(spark, day1, f"{src}/d1")
    log = {r["pred_id"]: r["route"] for r in route.routing_log(spark, f"{out}/log").collect()}
    assert log == {1: "auto_accumulate", 2: "human_review", 3: None, 4: "auto_accumulate", 5: "human_review"}
    pseudo = spark.read.parquet(f"{out}/pseudo")
    assert sorted(r["pred_id"] for r in pseudo.collect()) == [1]


def test_late_predictions_are_logged_once(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    late = _pred(3, 0, [0.9, 0.1], 0.96)
    parts = [[_pred(1, 0, [0.5, 0.5], 0.5)], [_pred(2, 20, [0.5, 0.5], 0.5)], [late, _pred(1, 0, [0.5, 0.5], 0.5)], [late]]
    for i, part in enumerate(parts):
        _write(spark, part, f"{src}/d{i}")
        stream = spark.readStream.schema(PRED).parquet(f"{src}/*")
        route.start_routing(stream, f"{out}/log", f"{out}/pseudo", f"{out}/ck").awaitTermination()
    assert sorted(r["pred_id"] for r in route.routing_log(spark, f"{out}/log").collect()) == [1, 2, 3]
    assert [r["pred_id"] for r in spark.read.parquet(f"{out}/pseudo").collect()] == [3]


def test_routing_reads_each_arrival_once(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    rows = [_pred(i, i % 3, [0.97, 0.03], 0.97) for i in range(12)]
    _write(spark, rows + rows[:2], f"{src}/d0")
    reads = spark.sparkContext.accumulator(0)

    def version(value):
        reads.add(1)
        return value

    stream = spark.readStream.schema(PRED).parquet(f"{src}/*").withColumn("model_version", F.udf(version)("model_version"))
    route.start_routing(stream, f"{out}/log", f"{out}/pseudo", f"{out}/ck").awaitTermination()
    assert sorted(r["pred_id"] for r in spark.read.parquet(f"{out}/pseudo").collect()) == list(range(12))
    assert reads.value == len(rows) + 2


def test_metrics_stream_counts_each_prediction_once(spark, tmp_path):
    rows = [_pred(i, i % 3, [0.6, 0.4], 0.6) for i in range(30)]
    rows += rows[:4]
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    for d in range(3):
        _write(spark, [r for r in rows if r[2].day == d + 1], f"{src}/d{d}")
        stream = spark.readStream.schema(PRED).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
        metrics.start_metrics(stream, f"{out}/sink", f"{out}/ck").awaitTermination()
    got = {(r["window_start"], r["route"]): r["predictions"] for r in metrics.current_metrics(spark, f"{out}/sink").collect()}
    batch = spark.createDataFrame(rows, PRED).dropDuplicates(["pred_id"]) \
        .groupBy(F.window("ts", "1 hour").start.alias("w"), "routing_decision").count().collect()
    assert got == {(r["w"], r["routing_decision"]): r["count"] for r in batch}


EVENT = "event_id bigint, received_at timestamp, body string"


def _event(i, seconds, task, project=7, action="ANNOTATION_CREATED"):
    # made-up webhook bodies for the test
    body = json.dumps({"action": action, "task": {"id": task} if i % 2 else task, "project": project})
    return (i, T0 + dt.timedelta(seconds=seconds), body)


def _expected(events, min_annotations=50, debounce=60):
    seen, last, fires = set(), None, []
    for i, t, body in sorted(events, key=lambda e: (e[1], e[0])):
        try:
            b = json.loads(body)
        except ValueError:
            continue
        if b.get("action") != "ANNOTATION_CREATED":
            continue
        task = b["task"]["id"] if isinstance(b["task"], dict) else b["task"]
        seen.add(task)
        if len(seen) >= min_annotations and (last is None or (t - last).total_seconds() >= debounce):
            fires.append(i)
            last = t
    return fires


def test_triggers_debounce_across_restart(spark, tmp_path):
    events = [_event(i, i * 2, task=i % 55) for i in range(1, 200)]
    events += [(500, T0 + dt.timedelta(seconds=101), '{"action": "ANNOTATION_CREATED", "task": 1'),
               _event(501, 150, 3, action="ANNOTATION_UPDATED")]
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    first = [e for e in events if e[1] < T0 + dt.timedelta(seconds=200)]
    second = [e for e in events if e[1] >= T0 + dt.timedelta(seconds=200)]
    for part, name in ((first, "a"), (second, "b")):
        spark.createDataFrame(part, EVENT).coalesce(1).write.parquet(f"{src}/{name}")
        stream = spark.readStream.schema(EVENT).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
        triggers.start_triggers(stream, f"{out}/state", f"{out}/ck").awaitTermination()
    got = sorted(r["event_id"] for r in triggers.firings(spark, f"{out}/state").collect())
    assert got == sorted(_expected(events))


def test_each_task_is_new_once_at_its_earliest_event(spark, tmp_path, capsys):
    # in the first part, task 1 has its earliest event last; None and -1 are events without a task
    first = [_event(2, 30, 1), _event(3, 20, 1), _event(4, 20, 2), _event(1, 10, 1), _event(6, 5, None), _event(8, 5, -1)]
    second = [_event(10, 1, 1), _event(12, 60, 3), _event(14, 60, 3), _event(16, 60, 3, project=8), _event(18, 60, None)]
    marked, read, src = {}, 0, str(tmp_path / "src")
    for part, name in ((first, "a"), (second, "b")):
        spark.createDataFrame(part, EVENT).repartition(3).write.parquet(f"{src}/{name}")
        stream = triggers.with_new_tasks(spark.readStream.schema(EVENT).parquet(f"{src}/*"))
        query = stream.writeStream.option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).foreachBatch(
            lambda batch, _: marked.update({r["event_id"]: r["is_new"] for r in triggers.mark_new_tasks(batch).collect()})).start()
        query.awaitTermination()
        read += sum(p.numInputRows for p in query.recentProgress)
    assert marked == {1: 1, 2: 0, 3: 0, 4: 1, 6: 0, 8: 0, 10: 0, 12: 1, 14: 0, 16: 1, 18: 0}
    assert read == len(first + second)
    stream.explain()
    assert "InPandas" not in capsys.readouterr().out


REQ = "req_id bigint, ts timestamp, job string, instance string, handler string, method string, status int, duration_s double"


def test_request_metrics_stream_with_sliding_windows(spark, tmp_path):
    rows = [(i, T0 + dt.timedelta(minutes=i), "inference-api" if i % 3 else "inference-canary", "i1",
             "/metrics" if i % 7 == 0 else "/predict", "POST", 503 if i % 5 == 0 else 200, 0.1) for i in range(40)]
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    for part, name in ((rows[:20], "a"), (rows[20:], "b")):
        spark.createDataFrame(part, REQ).coalesce(1).write.parquet(f"{src}/{name}")
        stream = spark.readStream.schema(REQ).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
        metrics.start_request_metrics(stream, f"{out}/sink", f"{out}/ck", window="10 minutes",
                                      slide="5 minutes").awaitTermination()
    got = {(r["window_start"], r["job"]): (r["requests"], r["errors"])
           for r in metrics.current_request_metrics(spark, f"{out}/sink").collect()}
    batch = spark.createDataFrame(rows, REQ).filter("handler <> '/metrics'") \
        .groupBy(F.window("ts", "10 minutes", "5 minutes").start.alias("w"), "job") \
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") >= 500).alias("e")).collect()
    assert got == {(r["w"], r["job"]): (r["n"], r["e"]) for r in batch}
