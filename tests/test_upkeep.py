"""The prediction history, unused and missing images, and pseudo-labels checked against people."""

import datetime as dt

from labelloop.operators import review, upkeep

PREDICTIONS = "pred_id bigint, ts timestamp, logged_at timestamp, image_ref string, score double"


def at(day, hour=12):
    return dt.datetime(2026, 3, day, hour)


def files_of(path):
    return {str(p): p.stat().st_mtime_ns for p in path.rglob("*.parquet")}


def test_a_delivery_writes_only_days_that_lack_its_rows(spark, tmp_path):
    rows = [(1, at(1), at(1, 13), "a", 0.5), (1, at(1), at(1, 13), "a", 0.5), (2, at(1, 23), at(2, 0), "b", None), (3, at(2), at(2, 13), None, 0.1),
            (4, at(1), at(3), "c", 0.2), (5, at(3), at(3), "d", 0.3), (1, at(1), at(3), "a", 0.5)]
    predictions, path = spark.createDataFrame(rows, PREDICTIONS), str(tmp_path)
    days = [dt.date(2026, 3, d) for d in (1, 2, 3)]
    assert [upkeep.apply_delivery(predictions, d, path) for d in days] == [days[:1], days[:2], [days[0], days[2]]]

    def stored():
        return sorted((tuple(r) for r in upkeep.read_history(spark, path, predictions.schema).collect()), key=str)
    complete, files = stored(), files_of(tmp_path)
    assert [r[0] for r in complete] == [1, 2, 3, 4, 5] and {r[:5] for r in complete} == set(rows) - {rows[-1]}
    assert [tuple(r) for r in upkeep.history_report(upkeep.read_history(spark, path, predictions.schema)).orderBy("day").collect()] == [
        (days[0], 3, 2, 3, days[2]), (days[1], 1, 0, 1, days[1]), (days[2], 1, 0, 1, days[2])]
    assert [upkeep.apply_delivery(predictions, d, path) for d in (days[2], days[0], dt.date(2026, 4, 1))] == [[], [], []]
    assert files_of(tmp_path) == files  # nothing was written again

    # an interrupted delivery: one of its days was never written
    (tmp_path / "day=2026-03-01/delivered=2026-03-03").rename(tmp_path / "_lost")
    assert len(stored()) == 4
    assert upkeep.apply_delivery(predictions, days[2], path) == [days[0]] and stored() == complete


def test_images_in_use_are_neither_unused_nor_missing(spark):
    payloads = spark.createDataFrame([("s3://served", b"1", at(1)), ("s3://idle", b"123", at(2)), ("s3://blank", b"", at(3)), ("s3://none", None, at(4)),
                                      ("s3://kept", b"1", at(5)), ("s3://trailcam-labeled/k", b"1", at(6)), ("s3://served-none", None, at(7))],
                                     "image_ref string, content binary, uploaded_at timestamp")

    def refs(*values):
        return spark.createDataFrame([(v,) for v in values], "image_ref string")
    tasks = spark.createDataFrame([(("", "https://tool/data/k"),), ((None, None),), (None,), (("gone", "x"),)], "data struct<image:string,image_url:string>")
    found = upkeep.storage_audit(payloads, refs("s3://served", "s3://never-stored", "s3://served-none", "", None), refs("s3://blank", "s3://blank", ""), refs("s3://kept", "s3://blank", "s3://absent"), tasks)
    assert {tuple(r) for r in found.collect()} == {
        ("s3://idle", "unused", 3, 0, at(2)), ("s3://none", "unused", None, 0, at(4)), ("s3://blank", "missing", 0, 3, at(3)),
        ("s3://absent", "missing", None, 1, None), ("s3://trailcam-labeled/gone", "missing", None, 1, None)}


def test_pseudo_labels_are_checked_where_people_agree(spark):
    payloads = spark.createDataFrame([("s3://a", b"x"), ("s3://copy-of-a", b"x"), ("s3://b", b"y"), ("s3://empty", b""), ("s3://empty2", b"")], "image_ref string, content binary")
    samples = spark.createDataFrame([
        (1, 1, "s3://a", "owl", "human_label"), (1, 2, "s3://a", " Fox\n", "human_label"), (1, 3, "s3://a", "owl", "pseudo_label"),
        (2, 1, "s3://b", "fox", "human_label"), (3, 1, "s3://b", "owl", "human_label"), (4, 1, "s3://unstored", "lynx", "human_label"),
        (5, 1, "s3://unstored", "Unsure", "human_label"), (6, 1, "s3://empty", "fox", "human_label"), (7, 1, "", "fox", "human_label")],
        "sample_id bigint, round_num int, image_ref string, class_name string, source string")
    tasks = spark.createDataFrame([], "id bigint, project_id bigint, data struct<image:string,image_url:string>, annotations array<struct<result:array<struct<value:struct<choices:array<string>>>>>>")
    pseudo = spark.createDataFrame([
        (1, "s3://copy-of-a", "FOX", 0), (2, "s3://a", "owl", 0), (3, "s3://b", "fox", 0), (4, "s3://unstored", "lynx", 1), (5, "s3://empty2", "fox", 2),
        (6, "", "fox", 2), (7, "s3://a", " ", 2), (8, "s3://a", None, 2)], "pl_id bigint, image_ref string, class_name string, predicted_class int").selectExpr("*", "'m' AS model_version")
    checked = review.check_pseudo_labels(pseudo, review.human_opinions(samples, tasks, payloads), payloads)
    assert {(r["pl_id"], r["human_label"], r["correct"]) for r in checked.collect()} == {(1, "fox", True), (2, "fox", False), (4, "lynx", True)}
    assert {tuple(r) for r in review.pseudo_label_precision(pseudo, checked).collect()} == {("m", 0, 3, 2, 1, 0.5), ("m", 1, 1, 1, 1, 1.0), ("m", 2, 4, 0, 0, None)}
