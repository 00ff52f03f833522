"""Label audits on hand-built probability tables."""

import random

import pytest
from pyspark.sql import functions as F

from labelloop.operators import labels


def _rows(n, k=3, flip=0, seed=1):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        y = i % k
        p = [0.05] * k
        p[y] = 1 - 0.05 * (k - 1)
        given = (y + 1) % k if i < flip else y
        jitter = rng.uniform(-0.01, 0.01)
        p[y] += jitter
        p[(y + 1) % k] -= jitter
        out.append((i, given, p))
    return out


def test_clean_labels_have_no_issues(spark):
    df = spark.createDataFrame(_rows(100), "sample_id bigint, label int, probabilities array<double>")
    assert labels.label_issues(df).count() == 0
    q = labels.label_quality(df).agg(F.avg("quality")).first()[0]
    assert q > 0.8


def test_flipped_labels_are_found(spark):
    df = spark.createDataFrame(_rows(200, flip=40), "sample_id bigint, label int, probabilities array<double>")
    flagged = {r["sample_id"] for r in labels.label_issues(df).collect()}
    assert flagged and flagged <= set(range(40))


def test_calibrated_rows_sum_to_class_sizes(spark):
    df = spark.createDataFrame(_rows(200, flip=40), "sample_id bigint, label int, probabilities array<double>")
    cj = labels.confident_joint(df)
    per_given = {r["given_label"]: r["s"] for r in cj.groupBy("given_label").agg(F.sum("count").alias("s")).collect()}
    sizes = {r["label"]: r["count"] for r in df.groupBy("label").count().collect()}
    assert per_given == sizes


@pytest.mark.parametrize("rows", [
    [],
    [(1, 0, [0.5, 0.5]), (2, 0, [0.3, 0.3, 0.4])],
    [(1, 0, [1.2, -0.2])],
    [(1, 3, [0.5, 0.5])]])
def test_malformed_input_is_rejected(spark, rows):
    df = spark.createDataFrame(rows, "sample_id bigint, label int, probabilities array<double>")
    with pytest.raises(ValueError):
        labels.validate_probabilities(df)


def test_removal_follows_id_order(spark):
    samples = spark.createDataFrame(
        [(1, i, g, p) for i, g, p in _rows(200, flip=40)] + [(1, 999, 0, None)],
        "round_num int, sample_id bigint, label int, probabilities array<double>")
    flagged = sorted(r["sample_id"] for r in labels.label_issues(labels.audited_rows(samples, 1)).collect())
    kept = {r["sample_id"] for r in labels.drop_label_issues(samples, 1, max_remove=3).collect()}
    assert not kept & set(flagged[:3]) and set(flagged[3:]) <= kept and 999 in kept


def _brute_modes(rows, k):
    import numpy as np
    ids = np.array([r[0] for r in rows])
    y = np.array([r[1] for r in rows])
    p = np.array([r[2] for r in rows])
    t = np.array([p[y == j, j].mean() for j in range(k)])
    ok = p >= t - 1e-9
    masked = np.where(ok, p, -1.0)
    true = np.where(ok.any(axis=1), masked.argmax(axis=1), -1)
    C = np.zeros((k, k), int)
    for i in range(k):
        for j in range(k):
            C[i, j] = ((y == i) & (true == j)).sum()
    cal = np.zeros_like(C)
    for i in range(k):
        n_i, s_i = (y == i).sum(), C[i].sum()
        if s_i == 0:
            continue
        base = (n_i * C[i]) // s_i
        rem = (n_i * C[i]) % s_i
        left = n_i - base.sum()
        order = sorted(range(k), key=lambda j: (-rem[j], j))
        for j in order[:left]:
            base[j] += 1
        cal[i] = base
    not_argmax = p.argmax(axis=1) != y
    noise = set()
    for i in range(k):
        for j in range(k):
            if i != j and cal[i, j] > 0:
                idx = np.where(y == i)[0]
                order = sorted(idx, key=lambda r: (-(p[r, j] - p[r, i]), ids[r]))
                noise |= set(order[:cal[i, j]])
    by_class = set()
    for i in range(k):
        idx = np.where(y == i)[0]
        order = sorted(idx, key=lambda r: (p[r, i], ids[r]))
        by_class |= set(order[:cal[i].sum() - cal[i, i]])
    cl = set(np.where((true >= 0) & (true != y))[0])

    def keep(s):
        return {int(ids[r]) for r in s if not_argmax[r]}

    return {"prune_by_noise_rate": keep(noise), "prune_by_class": keep(by_class),
            "both": keep(noise & by_class), "confident_learning": keep(cl),
            "predicted_neq_given": {int(ids[r]) for r in range(len(ids)) if not_argmax[r]}}


@pytest.mark.parametrize("mode", list(labels.FILTERS))
def test_every_mode_matches_brute_force(spark, mode):
    import numpy as np
    rng = np.random.default_rng(4)
    rows = []
    for i in range(300):
        y = int(rng.integers(0, 4))
        p = rng.dirichlet(np.ones(4) * 0.7)
        p[y] += 0.6
        p = p / p.sum()
        given = int(rng.integers(0, 4)) if i % 5 == 0 else y
        rows.append((i, given, [float(x) for x in p]))
    df = spark.createDataFrame(rows, "sample_id bigint, label int, probabilities array<double>")
    got = {r["sample_id"] for r in labels.label_issues(df, filter_by=mode).collect()}
    assert got == _brute_modes(rows, 4)[mode]


def test_classes_beyond_ten_can_be_likely(spark):
    rows = [(i, i % 12, [0.9 if j == i % 12 else 0.01 for j in range(12)]) for i in range(120)]
    rows.append((120, 0, [0.9 if j == 11 else 0.01 for j in range(12)]))
    df = spark.createDataFrame(rows, "sample_id bigint, label int, probabilities array<double>")
    assert [r["sample_id"] for r in labels.label_issues(df).collect()] == [120]
