"""Canary rules and serving metrics on hand-built request rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from labelloop.operators import serving


@pytest.mark.parametrize("champion, canary, p_champion, p_canary, reason", [
    (0.01, 0.10, 0.1, 0.1, "error_ceiling"), (0.01, 0.02, 0.1, 0.1, "error_ratio"),
    (0.0, 0.01, 0.1, 0.1, None), (0.01, 0.01, 0.1, 0.2, "latency_ratio"), (0.01, None, 0.1, 0.5, None)])
def test_canary_rules(spark, champion, canary, p_champion, p_canary, reason):
    df = spark.createDataFrame([(champion, canary, p_champion, p_canary)], "a double, b double, c double, d double")
    got = df.select(serving.canary_rules(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("r")).first()["r"]
    assert got == reason


def _requests(spark, rows):
    t0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    data = [(i, t0 + dt.timedelta(seconds=s), job, "i1", handler, "POST", status, dur)
            for i, (s, job, handler, status, dur) in enumerate(rows)]
    return spark.createDataFrame(data, "req_id bigint, ts timestamp, job string, instance string, handler string, "
                                       "method string, status int, duration_s double")


def test_error_rate_excludes_metrics_scrapes(spark):
    rows = [(1, "inference-api", "/predict", 200, 0.1), (2, "inference-api", "/predict", 503, 0.1),
            (3, "inference-api", "/metrics", 500, 0.1), (4, "inference-api", "/health", 200, None)]
    out = serving.error_rate(_requests(spark, rows)).first()
    assert (out["requests"], out["errors"]) == (3, 1)


def test_bucket_quantile_interpolates(spark):
    rows = [(i, "inference-api", "/predict", 200, d) for i, d in enumerate([0.02, 0.04, 0.06, 0.2])]
    out = serving.latency_quantiles(_requests(spark, rows), qs=(0.5,)).first()
    # two of four requests are at or below 0.05: the median is the 0.05 bound
    assert out["p50"] == pytest.approx(0.05)


def test_p99_is_an_observed_value(spark):
    rows = [(i, job, "/predict", 200, float(i)) for i in range(100) for job in ("inference-api",)]
    rows += [(200, "inference-canary", "/predict", 200, 1.0)]
    out = serving.canary_gate(_requests(spark, rows)).first()
    assert out["champion_p99"] == 98.0 and out["canary_p99"] == 1.0


def test_approximate_quantiles_bounded_rank_error(spark):
    from tables import sf
    from labelloop.session import table
    requests = table(spark, sf("0.01"), "requests")
    approx = serving.latency_quantiles_approx(requests, accuracy=1000)
    rows = requests.filter((F.col("handler") == "/predict") & F.col("duration_s").isNotNull()) \
        .withColumn("hour_start", F.window("ts", "1 hour").start)
    ranked = rows.join(approx, ["job", "hour_start"]).groupBy("job", "hour_start", "requests").agg(
        F.count_if(F.col("duration_s") <= F.col("p95")).alias("below"))
    for r in ranked.collect():
        assert abs(r["below"] - 0.95 * r["requests"]) <= r["requests"] / 1000 + 1
