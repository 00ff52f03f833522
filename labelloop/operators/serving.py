"""Serving health from raw request and orchestration events.

Counts are exact: every metric aggregates the events themselves in tumbling
or per-minute windows, instead of sampling counters.  Sliding windows are
built from per-minute partial aggregates, so raw events are grouped once and
only small per-minute rows are expanded to the windows that contain them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelloop.functions.ranking import bucketed_running_sum
from labelloop.operators.training import challengers, promote
from labelloop.session import cut_lineage, table, work_dir

CHAMPION_JOB = "inference-api"
CANARY_JOB = "inference-canary"
METRICS_HANDLER = "/metrics"
PREDICT_HANDLER = "/predict"

#: Upper bounds of the request-latency histogram, in seconds, as the serving
#: metrics define them; a final +Inf bucket follows.
LATENCY_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0]


def is_server_error(status: Column | str = "status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return s.between(500, 599)


def served(requests: DataFrame) -> DataFrame:
    """Requests other than metrics scrapes."""
    return requests.filter(F.col("handler") != METRICS_HANDLER)


def window_start(ts: str, duration: str) -> Column:
    """Start of the tumbling window of ``duration`` (aligned to the epoch) holding ``ts``."""
    return F.window(ts, duration).start


def exact_quantile(rows: DataFrame, keys: list[str], col: str = "duration_s", q: float = 0.99,
                   bounds: list[float] | None = None, name: str = "p99") -> DataFrame:
    """Per key: the smallest non-null value with at least ``q`` of the values at or below it.

    Exact without holding a group's values in one buffer; see
    :func:`exact_quantile_weighted`.
    """
    ones = rows.filter(F.col(col).isNotNull()).select(*keys, col, F.lit(1).alias("_w"))
    return exact_quantile_weighted(ones, keys, col, "_w", q, bounds, name)


# --- rates ---------------------------------------------------------------------

def request_rate(requests: DataFrame, window: str = "5 minutes", seconds: int = 300) -> DataFrame:
    """Requests per second, all and 5xx, per job and tumbling window."""
    return served(requests).groupBy("job", window_start("ts", window).alias("window_start")).agg(
        (F.count(F.lit(1)) / F.lit(float(seconds))).alias("rate_all"),
        (F.count_if(is_server_error()) / F.lit(float(seconds))).alias("rate_5xx"))


def error_rate(requests: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Server-error share per job and tumbling window with traffic."""
    return served(requests).groupBy("job", window_start("ts", window).alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_server_error()).alias("errors"),
    ).withColumn("error_rate", F.col("errors") / F.col("requests"))


# --- latency ---------------------------------------------------------------------

def bucket_quantile(cumulative: list[Column], bounds: list[float], total: Column,
                    q: float) -> Column:
    """Quantile from cumulative bucket counts, interpolated as a metrics store does.

    The first bucket whose cumulative count reaches ``q * total`` is
    interpolated linearly from the previous bound (0 for the first); in the
    overflow bucket the last finite bound is returned.
    """
    rank = total * F.lit(float(q))
    expr = F.lit(float(bounds[-1]))
    for i in range(len(bounds) - 1, -1, -1):
        lower = 0.0 if i == 0 else bounds[i - 1]
        below = F.lit(0) if i == 0 else cumulative[i - 1]
        inside = cumulative[i] - below
        value = F.lit(lower) + F.lit(bounds[i] - lower) * (rank - below) / inside
        expr = F.when(cumulative[i] >= rank, value).otherwise(expr)
    return expr


def latency_quantiles(requests: DataFrame, qs=(0.5, 0.95, 0.99),
                      bounds: list[float] | None = None, window: str = "1 hour") -> DataFrame:
    """Bucket-interpolated latency quantiles of ``/predict`` per job and window."""
    bounds = bounds or LATENCY_BOUNDS
    rows = requests.filter((F.col("handler") == PREDICT_HANDLER) & F.col("duration_s").isNotNull())
    d = F.col("duration_s")
    counts = rows.groupBy("job", window_start("ts", window).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count_if(d <= F.lit(b)).alias(f"_c{i}") for i, b in enumerate(bounds)])
    cum = [F.col(f"_c{i}") for i in range(len(bounds))]
    names = [f"p{int(round(q * 100))}" for q in qs]
    return counts.select("job", "hour_start", "requests", *[
        bucket_quantile(cum, bounds, F.col("requests"), q).alias(n) for q, n in zip(qs, names)])


def latency_quantiles_approx(requests: DataFrame, qs=(0.5, 0.95, 0.99), accuracy: int = 1000,
                             window: str = "1 hour") -> DataFrame:
    """Raw latency quantiles of ``/predict`` with rank error at most ``1/accuracy`` of n.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across tasks, so no group is ever collected.
    """
    rows = requests.filter((F.col("handler") == PREDICT_HANDLER) & F.col("duration_s").isNotNull())
    names = [f"p{int(round(q * 100))}" for q in qs]
    out = rows.groupBy("job", window_start("ts", window).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("duration_s", list(qs), accuracy).alias("_q"))
    return out.select("job", "hour_start", "requests",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


# --- orchestration ---------------------------------------------------------------

def failures(events: DataFrame) -> DataFrame:
    """Failed triggers with a real error class."""
    ec = F.col("error_class")
    return events.filter((F.col("status") == "failed") & ec.isNotNull() & (ec != "") & (ec != "none"))


def trigger_failures(events: DataFrame, window: str = "1 hour") -> DataFrame:
    """Failures per window, trigger type, job and error class; rollbacks flagged."""
    return failures(events).groupBy(
        window_start("ts", window).alias("hour_start"), "trigger_type", "job", "error_class",
    ).agg(F.count(F.lit(1)).alias("failures")) \
        .withColumn("is_rollback", F.col("trigger_type") == "rollback")


# --- canary --------------------------------------------------------------------------

def canary_rules(champion_error: Column, canary_error: Column, champion_p99: Column,
                 canary_p99: Column, max_error: float = 0.05, max_error_ratio: float = 1.5,
                 max_latency_ratio: float = 1.3, null_passes_on: Column | None = None) -> Column:
    """Reason code of a failed canary check, null on a pass; rules apply in order."""
    skip = null_passes_on if null_passes_on is not None else (canary_error.isNull() | canary_p99.isNull())
    return F.when(skip, F.lit(None).cast("string")) \
        .when(canary_error > F.lit(max_error), "error_ceiling") \
        .when((champion_error > 0) & (canary_error / champion_error > F.lit(max_error_ratio)),
              "error_ratio") \
        .when((champion_p99 > 0) & (canary_p99 / champion_p99 > F.lit(max_latency_ratio)),
              "latency_ratio")


def exact_quantile_weighted(counts: DataFrame, keys: list[str], col: str, weight: str, q: float = 0.99,
                            bounds: list[float] | None = None, name: str = "p99") -> DataFrame:
    """Exact ``q`` quantile per key of values that carry a count ``weight``.

    Values are reduced to counts per key (a partial aggregate), cumulated
    inside value ranges (the latency histogram bounds) with per-range
    offsets, and the first value whose cumulative share reaches ``q`` is
    kept, so no task holds a whole group's values.
    """
    bounds = bounds or LATENCY_BOUNDS
    v = F.col(col)
    merged = counts.groupBy(*keys, col).agg(F.sum(weight).alias("_c"))
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    staged = merged.withColumn("_b", F.size(F.filter(arr, lambda b: b < v)))
    cum = bucketed_running_sum(staged, keys, "_b", [v], ["_c"])
    totals = merged.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    reached = cum.join(totals, keys).filter(F.col("_c_cum") / F.col("_n") >= F.lit(float(q)))
    return reached.groupBy(*keys).agg(F.min(col).alias(name))


def _job_metrics(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and job: error share and exact p99 of durations."""
    errors = rows.groupBy(*keys, "job").agg(
        (F.count_if(is_server_error()) / F.count(F.lit(1))).alias("error"))
    per_job = errors.join(exact_quantile(rows, [*keys, "job"]), [*keys, "job"], "left")
    def pick(job: str, c: str) -> Column:
        return F.max(F.when(F.col("job") == job, F.col(c)))

    return per_job.groupBy(*keys).agg(
        pick(CHAMPION_JOB, "error").alias("champion_error"),
        pick(CANARY_JOB, "error").alias("canary_error"),
        pick(CHAMPION_JOB, "p99").alias("champion_p99"),
        pick(CANARY_JOB, "p99").alias("canary_p99"),
        F.max(F.when(F.col("job") == CANARY_JOB, F.lit(True))).alias("canary_seen"))


def canary_gate(requests: DataFrame, window: str = "5 minutes", max_error: float = 0.05,
                max_error_ratio: float = 1.5, max_latency_ratio: float = 1.3) -> DataFrame:
    """Champion against canary error and p99 in every tumbling window with traffic."""
    rows = served(requests).withColumn("window_start", window_start("ts", window))
    m = _job_metrics(rows, ["window_start"])
    reason = canary_rules(F.col("champion_error"), F.col("canary_error"), F.col("champion_p99"),
                          F.col("canary_p99"), max_error, max_error_ratio, max_latency_ratio)
    return m.select("window_start", "champion_error", "canary_error", "champion_p99",
                    "canary_p99", reason.isNull().alias("passed"), reason.alias("reason_code"))


def canary_checks(requests: DataFrame, start: str, duration_min: int = 30, interval_s: int = 120,
                  lookback_s: int = 300, max_error: float = 0.05, max_error_ratio: float = 1.5,
                  max_latency_ratio: float = 1.3) -> DataFrame:
    """Each periodic check ``i`` at ``start + i * interval`` over the trailing lookback.

    A request belongs to every check whose ``(t - lookback, t]`` holds it; it
    is expanded only to those (at most ``lookback / interval + 1``) checks.
    """
    spark = requests.sparkSession
    n_checks = max(1, (duration_min * 60) // interval_s)
    start_us = F.unix_micros(F.to_timestamp(F.lit(start)))
    step = F.lit(interval_s * 1_000_000)
    x = F.unix_micros("ts") - start_us
    first = F.ceil(x / step).cast("int")
    last = (F.ceil((x + F.lit(lookback_s * 1_000_000)) / step) - 1).cast("int")
    lo, hi = F.greatest(first, F.lit(1)), F.least(last, F.lit(n_checks))
    window_lo = F.to_timestamp(F.lit(start)) - F.expr(f"INTERVAL {lookback_s} SECONDS")
    window_hi = F.to_timestamp(F.lit(start)) + F.expr(f"INTERVAL {n_checks * interval_s} SECONDS")
    rows = served(requests).filter((F.col("ts") > window_lo) & (F.col("ts") <= window_hi)) \
        .withColumn("_lo", lo).withColumn("_hi", hi).filter(F.col("_lo") <= F.col("_hi")) \
        .withColumn("check", F.explode(F.sequence("_lo", "_hi")))
    m = _job_metrics(rows, ["check"])
    checks = spark.range(1, n_checks + 1).select(F.col("id").cast("int").alias("check"))
    m = checks.join(m, "check", "left")
    reason = canary_rules(F.col("champion_error"), F.col("canary_error"), F.col("champion_p99"),
                          F.col("canary_p99"), max_error, max_error_ratio, max_latency_ratio,
                          null_passes_on=F.col("canary_seen").isNull())
    return m.withColumn("reason_code", reason)


def canary_verdict(checks: DataFrame, n_checks: int) -> DataFrame:
    """``rolled_back`` at the first failed check, else ``rolled_out`` after all checks."""
    first = checks.filter(F.col("reason_code").isNotNull()).agg(
        F.min_by(F.struct("check", "reason_code"), "check").alias("f"))
    failed = F.col("f").isNotNull()
    return first.select(
        F.when(failed, "rolled_back").otherwise("rolled_out").alias("verdict"),
        F.when(failed, F.col("f.check")).otherwise(F.lit(n_checks)).cast("int").alias("checks_run"),
        F.col("f.check").cast("int").alias("failed_check"),
        F.col("f.reason_code").alias("reason_code"))


def canary_rollout(requests: DataFrame, start: str = "2026-03-15T10:00:00Z",
                   duration_min: int = 30, interval_s: int = 120) -> DataFrame:
    """Roll the canary out, or back at its first failed periodic check."""
    n_checks = max(1, (duration_min * 60) // interval_s)
    return canary_verdict(canary_checks(requests, start, duration_min, interval_s), n_checks)


def rollouts_by_instance(requests: DataFrame, duration_min: int = 30, interval_s: int = 120, lookback_s: int = 300) -> DataFrame:
    """Verdict of every canary rollout, for the job and for each of its instances.

    Rollouts follow one another without a gap, so their checks lie on one grid of ``interval_s`` and all
    rollouts are judged in one pass.  Durations are counted per instance once; the job's quantiles come
    from the same counts.
    """
    step, back, checks = interval_s * 1_000_000, lookback_s * 1_000_000, duration_min * 60 // interval_s
    at = F.unix_micros("ts")
    due = F.sequence(F.ceil(at / F.lit(step)), F.ceil((at + F.lit(back)) / F.lit(step)) - 1)
    counts = served(requests).filter(F.col("job").isin(CHAMPION_JOB, CANARY_JOB)).withColumn("check", F.explode(due)) \
        .groupBy("check", "job", "instance", "duration_s").agg(F.count(F.lit(1)).alias("n"), F.count_if(is_server_error()).alias("errors"))
    whole = F.struct(F.lit("job").alias("scope"), F.col("job").alias("name"))
    part = F.struct(F.lit("instance").alias("scope"), F.col("instance").alias("name"))
    scoped = counts.withColumn("s", F.explode(F.when(F.col("job") == CANARY_JOB, F.array(whole, part)).otherwise(F.array(whole)))).select("check", "job", "s.*", "duration_s", "n", "errors")
    keys = ["check", "job", "scope", "name"]
    p99 = exact_quantile_weighted(scoped.filter("duration_s IS NOT NULL"), keys, "duration_s", "n")
    measured = scoped.groupBy(*keys).agg((F.sum("errors") / F.sum("n")).alias("error")).join(p99, keys, "left")
    champion = measured.filter(F.col("job") == CHAMPION_JOB).select("check", F.col("error").alias("champion_error"), F.col("p99").alias("champion_p99"))
    reason = canary_rules(F.col("champion_error"), F.col("error"), F.col("champion_p99"), F.col("p99"))
    judged = measured.filter(F.col("job") == CANARY_JOB).join(champion, "check", "left").withColumn("reason", reason)
    number = F.pmod(F.col("check") - 1, F.lit(checks)) + 1
    first = F.min(F.when(F.col("reason").isNotNull(), F.struct(number.cast("int").alias("failed_check"), "reason")))
    return judged.groupBy(F.timestamp_micros((F.col("check") - number) * step).alias("started_at"), "scope", "name").agg(first.alias("f")).select(
        "started_at", "scope", "name", F.when(F.col("f").isNotNull(), "rolled_back").otherwise("rolled_out").alias("verdict"),
        "f.failed_check", F.col("f.reason").alias("reason_code"))


def canary_by_instance_job(spark: SparkSession, root: str) -> DataFrame:
    return rollouts_by_instance(table(spark, root, "requests"))


def promotion_allowed(verdict: DataFrame) -> bool:
    """A rolled-back canary withholds promotion of the new champion."""
    row = verdict.select("verdict").first()
    return row is not None and row["verdict"] == "rolled_out"


# --- alerts -----------------------------------------------------------------------------

#: Alert rules: name, the per-tick series it reads, threshold, ticks it must hold.
ALERT_RULES = [
    ("high_error_rate", "error_rate", 0.05, 5),
    ("high_latency", "p99", 2.0, 10),
    ("trigger_failure", "trigger_failures", 0.0, 1),
    ("rollback_failure", "rollback_failures", 0.0, 1),
]


def _ceil_minute(ts: str) -> Column:
    """The first whole minute at or after ``ts``: the first tick whose window holds it."""
    floor = F.date_trunc("minute", ts)
    return F.when(F.col(ts) == floor, floor).otherwise(floor + F.expr("INTERVAL 1 MINUTE"))


def alert_series(requests: DataFrame, trigger_events: DataFrame, error_window_min: int = 5,
                 failure_window_min: int = 1) -> DataFrame:
    """Per-tick values ``(series, job, tick, value)`` of every alert input.

    Requests are reduced to per-minute partial counts before being expanded to
    the ticks whose trailing window holds them; only p99 needs the raw
    ``/predict`` durations, expanded to their five ticks.
    """
    req = requests.withColumn("_tick", _ceil_minute("ts"))
    expand = F.explode(F.sequence(F.lit(0), F.lit(error_window_min - 1)))
    per_min = served(req).groupBy("job", "_tick").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_server_error()).alias("e"))
    err = per_min.withColumn("_k", expand) \
        .withColumn("tick", F.col("_tick") + F.make_dt_interval(mins=F.col("_k"))) \
        .groupBy("job", "tick").agg((F.sum("e") / F.sum("n")).alias("value")) \
        .withColumn("series", F.lit("error_rate"))
    lat_rows = req.filter((F.col("handler") == PREDICT_HANDLER) & F.col("duration_s").isNotNull()) \
        .groupBy("job", "_tick", "duration_s").agg(F.count(F.lit(1)).alias("_m")) \
        .withColumn("_k", expand) \
        .withColumn("tick", F.col("_tick") + F.make_dt_interval(mins=F.col("_k")))
    lat = exact_quantile_weighted(lat_rows, ["job", "tick"], "duration_s", "_m", 0.99, name="value") \
        .withColumn("series", F.lit("p99"))
    fails = failures(trigger_events).withColumn("_tick", _ceil_minute("ts"))
    fexp = F.explode(F.sequence(F.lit(0), F.lit(failure_window_min - 1)))
    fail = fails.withColumn("_k", fexp) \
        .withColumn("tick", F.col("_tick") + F.make_dt_interval(mins=F.col("_k"))) \
        .groupBy(F.when(F.col("trigger_type") == "rollback", "rollback_failures")
                 .otherwise("trigger_failures").alias("series"), "tick") \
        .agg(F.count(F.lit(1)).cast("double").alias("value")) \
        .withColumn("job", F.lit(None).cast("string"))
    series = err.unionByName(lat).unionByName(fail)
    return series


def alert_episodes(series: DataFrame, first_tick, last_tick, rules=None) -> DataFrame:
    """Firing episodes: runs of consecutive true ticks at least as long as the rule asks.

    Only true ticks are kept; a missing tick is false and ends a run.  Runs are
    found with the gaps-and-islands trick (tick index minus row number), per
    rule and job, so a task holds one series' true ticks at most.
    """
    rules = rules or ALERT_RULES
    spark = series.sparkSession
    rule_df = spark.createDataFrame(rules, "rule string, series string, threshold double, hold int")
    first_lit = F.lit(first_tick).cast("timestamp")
    last_lit = F.lit(last_tick).cast("timestamp")
    true_ticks = series.filter((F.col("tick") >= first_lit) & (F.col("tick") <= last_lit)) \
        .join(F.broadcast(rule_df), "series") \
        .filter(F.col("value") > F.col("threshold")) \
        .withColumn("_i", (F.unix_seconds("tick") / 60).cast("bigint"))
    w = Window.partitionBy("rule", "job").orderBy("_i")
    islands = true_ticks.withColumn("_island", F.col("_i") - F.row_number().over(w)) \
        .groupBy("rule", "job", "_island", "hold").agg(
            F.min("tick").alias("_start"), F.max("tick").alias("_end"), F.count(F.lit(1)).alias("_len"))
    fired = islands.filter(F.col("_len") >= F.col("hold"))
    resolved = F.col("_end") + F.expr("INTERVAL 1 MINUTE")
    return fired.select(
        "rule", "job",
        (F.col("_start") + F.make_dt_interval(mins=F.col("hold") - 1)).alias("fired_at"),
        F.when(resolved <= last_lit, resolved).alias("resolved_at"))


def alerts(requests: DataFrame, trigger_events: DataFrame) -> DataFrame:
    """Evaluate the alert rules each minute, from the first to the last minute holding an event."""
    bounds = requests.select("ts").unionByName(trigger_events.select("ts")).agg(
        F.date_trunc("minute", F.min("ts")).alias("a"),
        F.date_trunc("minute", F.max("ts")).alias("b")).first()
    if bounds["a"] is None:
        return requests.sparkSession.createDataFrame(
            [], "rule string, job string, fired_at timestamp, resolved_at timestamp")
    return alert_episodes(alert_series(requests, trigger_events), bounds["a"], bounds["b"])


# --- jobs --------------------------------------------------------------------------------

def request_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return request_rate(table(spark, root, "requests"))


def error_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return error_rate(table(spark, root, "requests"))


def latency_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return latency_quantiles(table(spark, root, "requests"))


def latency_quantiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return latency_quantiles_approx(table(spark, root, "requests"))


def trigger_failures_job(spark: SparkSession, root: str) -> DataFrame:
    return trigger_failures(table(spark, root, "trigger_events"))


def canary_gate_job(spark: SparkSession, root: str) -> DataFrame:
    return canary_gate(table(spark, root, "requests"))


def canary_rollout_job(spark: SparkSession, root: str) -> DataFrame:
    """Decide the rollout and write the registry that follows: challengers take over unless rolled back."""
    verdict = cut_lineage(canary_rollout(table(spark, root, "requests")))
    versions = table(spark, root, "model_versions")
    if promotion_allowed(verdict):
        versions = promote(versions, challengers(versions))
    versions.write.parquet(f"{work_dir(spark, 'canary-rollout')}/model_versions")
    return verdict


def alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return alerts(table(spark, root, "requests"), table(spark, root, "trigger_events"))
