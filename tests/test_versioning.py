"""Fingerprints, diffs and manifests."""

from pyspark.sql import functions as F

from labelloop.operators import versioning

SCHEMA = "round_num int, sample_id bigint, label int, features array<float>, note string"


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _hash(df):
    return {r["round_num"]: (r["rows"], r["data_hash"]) for r in versioning.fingerprint(df, ["round_num"]).collect()}


def test_fingerprint_ignores_order_and_partitioning(spark):
    rows = [(1, i, i % 3, [float(i), 0.5], None if i % 4 else "x") for i in range(50)]
    a = _df(spark, rows)
    b = _df(spark, list(reversed(rows))).repartition(7)
    assert _hash(a) == _hash(b)


def test_fingerprint_sees_every_change(spark):
    rows = [(1, i, i % 3, [float(i), 0.5], None) for i in range(20)]
    base = _hash(_df(spark, rows))[1]
    changed = rows[:5] + [(1, 5, 1, [5.0, 0.25], None)] + rows[6:]
    repeated = rows + [rows[0]]
    nulled = rows[:1] + [(1, 1, 1, [1.0, 0.5], "")] + rows[2:]
    for other in (changed, repeated, rows[1:], nulled):
        assert _hash(_df(spark, other))[1] != base


def test_diff_of_identical_rounds_is_empty(spark):
    rows = [(r, i, 1, [1.0], None) for r in (1, 2) for i in range(5)]
    assert versioning.diff_snapshots(_df(spark, rows)).count() == 0


def test_diff_kinds(spark):
    rows = [(1, 1, 1, [1.0], None), (1, 2, 1, [1.0], None), (2, 2, 1, [1.0, 2.0], None), (2, 3, 0, [0.0], None)]
    out = {(r["round_num"], r["sample_id"]): r["change"] for r in versioning.diff_snapshots(_df(spark, rows)).collect()}
    assert out == {(2, 1): "deleted", (2, 2): "modified", (2, 3): "added"}


def test_manifest_round_trip(spark, tmp_path):
    df = _df(spark, [(r, i, 1, [float(r)], None) for r in (1, 2) for i in range(3)])
    manifest = versioning.record_manifest(df, ["round_num"], str(tmp_path / "manifest"))
    checks = spark.createDataFrame([(1, 1), (2, 2), (2, 1)], "round_num int, against_round int")
    out = {(r["round_num"], r["against_round"]): r["matches"] for r in versioning.verify_snapshot(df, manifest, checks).collect()}
    assert out == {(1, 1): True, (2, 2): True, (2, 1): False}


def test_same_rows_is_exact(spark):
    a = _df(spark, [(1, i, 1, [1.0], None) for i in range(4)])
    assert versioning.same_rows(a, a.repartition(3))
    assert not versioning.same_rows(a, a.union(a.limit(1)))
