"""Distribution drift of served predictions against a reference sample.

Numeric columns are compared by the Kolmogorov-Smirnov statistic and the
Wasserstein-1 distance of their empirical CDFs, categorical columns by
Pearson's chi-square (or a pooled two-proportion z-test for two categories)
and the Jensen-Shannon distance.  Small references (``n <= 1000``) use the
p-value tests, larger ones the distances.

Both ECDF statistics are computed exactly without copying the baseline
into every group and without a window over a whole group:

* values are reduced to value counts first (map-side partial aggregation);
* the baseline CDF and its running integral ``I(x)`` are built once per
  reference, with running sums inside value-range buckets plus per-bucket
  offsets;
* every current point looks up the last reference point at or below it
  (an as-of lookup, again bucketed by value range), which gives
  ``F_ref(c)``, ``F_ref(c-)`` and ``I(c)``;
* between two consecutive current points ``F_cur`` is constant, so the KS
  maximum sits at the interval ends and the Wasserstein integral over the
  interval is closed-form in ``I`` at the interval ends and at the point
  where ``F_ref`` crosses ``F_cur`` (a second as-of lookup on CDF levels).

No task ever holds more than one value range of one reference or group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelloop.functions.ranking import bucketed_running_sum
from labelloop.session import cut_lineage, table

#: Reference size up to which p-value tests are used instead of distances.
SMALL_REFERENCE = 1000
P_VALUE_ALPHA = 0.05
DISTANCE_THRESHOLD = 0.1
SHARE_THRESHOLD = 0.5
#: Value-range buckets that spread one reference or group over many tasks.
RANGE_BUCKETS = 64


# --- p-values ---------------------------------------------------------------------

def ks_pvalue(y: Column) -> Column:
    """Kolmogorov tail ``Q(y) = 2 sum_k (-1)^(k-1) exp(-2 k^2 y^2)``, capped to [0, 1].

    For ``y < 1`` the equivalent theta-function form converges in a few terms
    where the alternating series needs thousands; for ``y >= 1`` the terms
    beyond ``k = 12`` are below ``exp(-288)``.
    """
    small = F.lit(1.0) - F.lit(math.sqrt(2 * math.pi)) / y * sum(
        F.exp(F.lit(-((2 * k - 1) ** 2) * math.pi ** 2 / 8.0) / (y * y)) for k in range(1, 8))
    large = F.lit(2.0) * sum(
        F.lit(float((-1) ** (k - 1))) * F.exp(F.lit(-2.0 * k * k) * y * y) for k in range(1, 13))
    q = F.when(y <= 0, F.lit(1.0)).when(y < 1, small).otherwise(large)
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), q))


def _upper_gamma_q(s: float, x: float) -> float:
    """Regularized upper incomplete gamma ``Q(s, x)`` (series / continued fraction)."""
    if x <= 0:
        return 1.0
    lg = math.lgamma(s)
    if x < s + 1:
        term = total = 1.0 / s
        a = s
        for _ in range(10000):
            a += 1
            term *= x / a
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-x + s * math.log(x) - lg))
    b = x + 1 - s
    c = 1e300
    d = 1 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - s)
        b += 2
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return min(1.0, math.exp(-x + s * math.log(x) - lg) * h)


def chi2_sf(stat: float | None, df: float | None) -> float | None:
    """Survival function of the chi-square distribution."""
    if stat is None or df is None:
        return None
    if df <= 0:
        return 1.0 if stat <= 0 else 0.0
    return _upper_gamma_q(df / 2.0, stat / 2.0)


def normal_two_sided(z: float | None) -> float | None:
    """Two-sided normal tail ``P(|Z| >= |z|)``."""
    return None if z is None else math.erfc(abs(z) / math.sqrt(2.0))


def _none_if_nan(x):
    return None if x is None or x != x else x


# Applied only to the one result row per group and column, in Arrow batches.
@F.pandas_udf(T.DoubleType())
def _chi2_udf(stat: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([chi2_sf(_none_if_nan(a), _none_if_nan(b)) for a, b in zip(stat, df)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def _normal_udf(z: pd.Series) -> pd.Series:
    return pd.Series([normal_two_sided(_none_if_nan(v)) for v in z], dtype="float64")


# --- numeric ECDF statistics ----------------------------------------------------------

def finite(c: str) -> Column:
    v = F.col(c)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def _with_reference(df: DataFrame, stats: DataFrame, rk: list[str], how: str = "inner") -> DataFrame:
    """Attach per-reference statistics.

    With reference keys this is an equi-join on them.  A single reference
    (no keys) has one statistics row, which travels as literals; joining on a
    constant key would be planned as a nested-loop join.
    """
    if rk:
        return df.join(stats, rk, how)
    row = stats.first()
    if row is None and how == "inner":
        df = df.filter(F.lit(False))
    values = [None if row is None else row[c] for c in stats.columns]
    return df.select("*", *[F.lit(v).cast(stats.schema[c].dataType).alias(c)
                            for c, v in zip(stats.columns, values)])


def _pair_with_groups(groups: DataFrame, ref_counts: DataFrame, rk: list[str],
                      gk: list[str]) -> DataFrame:
    """Reference value counts repeated for every group compared with that reference.

    Keyed references join their groups on the keys.  A single reference is
    repeated over the collected group keys, whose number the caller has
    checked.
    """
    if rk:
        return groups.join(ref_counts, rk)
    keys = [tuple(r) for r in groups.collect()]
    types = {k: groups.schema[k].dataType for k in gk}
    structs = [F.struct(*[F.lit(v).cast(types[k]).alias(k) for k, v in zip(gk, key)]) for key in keys]
    if not structs:
        return ref_counts.filter(F.lit(False)).select(*[F.lit(None).cast(types[k]).alias(k) for k in gk],
                                                      "v", "r")
    return ref_counts.select(F.explode(F.array(*structs)).alias("_g"), "v", "r").select("_g.*", "v", "r")


def _range_bounds(values: DataFrame, buckets: int) -> list[float]:
    qs = [i / buckets for i in range(1, buckets)]
    row = values.agg(F.percentile_approx("v", qs, 10000).alias("q")).first()
    return sorted(set(row["q"] or []))


def _range_bucket(bounds: list[float], col: str = "v") -> Column:
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    return F.size(F.filter(arr, lambda b: b <= F.col(col))).cast("int")


def _level_bucket(level: Column, buckets: int) -> Column:
    return F.least(F.floor(level * F.lit(buckets)), F.lit(buckets - 1)).cast("int")


def _last_before(df: DataFrame, keys: list[str], bucket: str, order: list[Column],
                 payload: str, out: str, inclusive_ref: Column) -> DataFrame:
    """``out`` = last non-null ``payload`` at or before each row in ``order`` within ``keys``.

    Rows are windowed inside (keys, bucket); the last payload of all earlier
    buckets comes from a per-bucket summary, which is one row per bucket.
    """
    w = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    per_bucket = df.filter(inclusive_ref).groupBy(*keys, bucket).agg(
        F.max_by(payload, F.struct(*order)).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    # every bucket needs a carry row, also those without reference points
    buckets = df.select(*keys, bucket).distinct()
    allb = buckets.join(per_bucket, [*keys, bucket], "left")
    carry = allb.select(*keys, bucket, F.last("_last", ignorenulls=True).over(wb).alias("_carry"))
    return df.withColumn("_in", F.last(payload, ignorenulls=True).over(w)) \
        .join(carry, [*keys, bucket], "left") \
        .withColumn(out, F.coalesce("_in", "_carry")).drop("_in", "_carry")


def _first_after(df: DataFrame, keys: list[str], bucket: str, order: list[Column],
                 payload: str, out: str, inclusive_ref: Column) -> DataFrame:
    """``out`` = first non-null ``payload`` at or after each row in ``order`` within ``keys``."""
    w = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(
        Window.currentRow, Window.unboundedFollowing)
    per_bucket = df.filter(inclusive_ref).groupBy(*keys, bucket).agg(
        F.min_by(payload, F.struct(*order)).alias("_first"))
    buckets = df.select(*keys, bucket).distinct()
    allb = buckets.join(per_bucket, [*keys, bucket], "left")
    wb = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(1, Window.unboundedFollowing)
    carry = allb.select(*keys, bucket, F.first("_first", ignorenulls=True).over(wb).alias("_carry"))
    return df.withColumn("_in", F.first(payload, ignorenulls=True).over(w)) \
        .join(carry, [*keys, bucket], "left") \
        .withColumn(out, F.coalesce("_in", "_carry")).drop("_in", "_carry")


def _next_in_order(df: DataFrame, keys: list[str], bucket: str, order: str,
                   payload: str, out: str) -> DataFrame:
    """``out`` = ``payload`` of the next row in ``order`` within ``keys`` (null for the last)."""
    w = Window.partitionBy(*keys, bucket).orderBy(order)
    firsts = df.groupBy(*keys, bucket).agg(F.min_by(payload, F.col(order)).alias("_first"))
    wb = Window.partitionBy(*keys).orderBy(bucket)
    carry = firsts.select(*keys, bucket, F.lead("_first").over(wb).alias("_carry"))
    return df.withColumn("_in", F.lead(payload).over(w)) \
        .join(carry, [*keys, bucket], "left") \
        .withColumn(out, F.coalesce("_in", "_carry")).drop("_in", "_carry")


#: Most reference rows the merged plan may pair with groups (groups x reference values).
MAX_MERGED_ROWS = 50_000_000


def ecdf_statistics(ref: DataFrame, cur: DataFrame, ref_keys: Sequence[str],
                    group_keys: Sequence[str], buckets: int = RANGE_BUCKETS,
                    max_merged_rows: int = MAX_MERGED_ROWS) -> DataFrame:
    """Exact KS statistic and Wasserstein-1 distance per group.

    ``ref`` has ``ref_keys`` and a finite double ``v``; ``cur`` has
    ``group_keys``, ``ref_keys`` and ``v``.  Each group is compared with the
    reference of the same ``ref_keys``.  Returns ``group_keys``, ``ref_keys``,
    ``n``, ``m``, ``ks_d``, ``w1`` (not normalized) and ``ref_std``.

    When the baseline value counts paired with their groups stay within
    ``max_merged_rows`` (checked on the small count tables), both CDFs are
    taken from one merged running sum per group.  Beyond that the baseline
    is never paired with groups: :func:`ecdf_statistics_asof` looks each
    current point up in the baseline CDF instead.
    """
    rk, gk = list(ref_keys), list(group_keys)
    # value counts are read by several branches: materialize them once
    ref_counts = cut_lineage(ref.groupBy(*rk, "v").agg(F.count(F.lit(1)).alias("r")))
    cur_counts = cut_lineage(cur.groupBy(*gk, *rk, "v").agg(F.count(F.lit(1)).alias("c")))
    groups = cur_counts.select(*gk, *rk).distinct()
    per_ref = ref_counts.groupBy(*rk).agg(F.count(F.lit(1)).alias("_nv"))
    if rk:
        paired = groups.join(per_ref, rk).agg(F.sum("_nv")).first()[0] or 0
    else:
        paired = groups.count() * ref_counts.count()
    ref_stats = reference_stats(ref, rk)
    if paired > max_merged_rows:
        return ecdf_statistics_asof(ref_counts, cur_counts, rk, gk, buckets, ref_stats=ref_stats)
    keys = [*gk, *rk]
    ref_side = _pair_with_groups(groups, ref_counts, rk, gk).select(
        *keys, "v", "r", F.lit(0).cast("bigint").alias("c"))
    cur_side = cur_counts.select(*keys, "v", F.lit(0).cast("bigint").alias("r"), "c")
    points = ref_side.unionByName(cur_side).groupBy(*keys, "v").agg(F.sum("r").alias("r"), F.sum("c").alias("c"))
    bounds = _range_bounds(cur_counts.select("v").unionByName(ref_counts.select("v")), buckets)
    points = points.withColumn("_b", _range_bucket(bounds))
    totals = cur_counts.groupBy(*keys).agg(F.sum("c").alias("m"))
    cum = bucketed_running_sum(points, keys, "_b", [F.col("v")], ["r", "c"])
    cum = _next_in_order(cum, keys, "_b", "v", "v", "next_v")
    cum = _with_reference(cum.join(totals, keys), ref_stats, rk)
    gap = F.abs(F.col("r_cum") / F.col("n") - F.col("c_cum") / F.col("m"))
    return cum.groupBy(*keys).agg(
        F.first("n").alias("n"), F.first("m").alias("m"), F.first("ref_std").alias("ref_std"),
        F.max(gap).alias("ks_d"),
        F.sum(F.coalesce(gap * (F.col("next_v") - F.col("v")), F.lit(0.0))).alias("w1"))


def reference_stats(ref: DataFrame, rk: list[str]) -> DataFrame:
    """Size and population standard deviation of each reference."""
    return ref.groupBy(*rk).agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("v").alias("ref_std"))


def ecdf_statistics_asof(ref: DataFrame, cur: DataFrame, ref_keys: Sequence[str],
                         group_keys: Sequence[str], buckets: int = RANGE_BUCKETS,
                         ref_stats: DataFrame | None = None) -> DataFrame:
    """The same statistics as :func:`ecdf_statistics`, without pairing the baseline with groups.

    With ``ref_stats`` the inputs are already value counts (``r`` and ``c``)
    and ``ref_stats`` holds each reference's size and spread.
    """
    rk, gk = list(ref_keys), list(group_keys)
    if ref_stats is not None:
        ref_counts, cur_counts = ref, cur
    else:
        ref_stats = reference_stats(ref, rk)
        ref_counts = ref.groupBy(*rk, "v").agg(F.count(F.lit(1)).alias("r"))
        cur_counts = cur.groupBy(*gk, *rk, "v").agg(F.count(F.lit(1)).alias("c"))
    bounds = _range_bounds(ref_counts.select("v").unionByName(cur_counts.select("v")), buckets)
    b = _range_bucket(bounds)

    # reference CDF and running integral I(x) of F_ref at each reference point
    rc = _with_reference(ref_counts.withColumn("_b", b), ref_stats.select(*rk, "n"), rk)
    rc = bucketed_running_sum(rc, rk, "_b", [F.col("v")], ["r"])
    rc = _next_in_order(rc, rk, "_b", "v", "v", "next_v")
    rc = rc.withColumn("seg", F.coalesce(
        F.col("r_cum") / F.col("n") * (F.col("next_v") - F.col("v")), F.lit(0.0)))
    rc = bucketed_running_sum(rc, rk, "_b", [F.col("v")], ["seg"])
    rc = rc.withColumn("I", F.col("seg_cum") - F.col("seg"))
    rc = rc.select(*rk, "v", "r", "r_cum", "n", "I", "_b", "next_v")
    ref_top = rc.filter(F.col("next_v").isNull()).select(
        *rk, F.col("v").alias("r_max"), F.col("I").alias("I_max"))

    # as-of by value: last reference point at or below each current point
    ref_pts = rc.select(*rk, "v", "_b", F.lit(0).alias("_tag"),
                        *[F.lit(None).cast(cur_counts.schema[k].dataType).alias(k) for k in gk],
                        F.lit(None).cast("bigint").alias("c"),
                        F.struct(F.col("v").alias("rv"), "r", "r_cum", "I").alias("_p"))
    cur_pts = cur_counts.withColumn("_b", b).select(
        *rk, "v", "_b", F.lit(1).alias("_tag"), *gk, "c",
        F.lit(None).cast(ref_pts.schema["_p"].dataType).alias("_p"))
    both = ref_pts.unionByName(cur_pts)
    both = _last_before(both, rk, "_b", [F.col("v"), F.col("_tag")], "_p", "_asof",
                        F.col("_tag") == 0)
    pts = _with_reference(both.filter(F.col("_tag") == 1), ref_stats, rk)
    a = pts.select(
        *gk, *rk, "v", "c", "_b", "n", "ref_std",
        F.coalesce(F.col("_asof.r_cum"), F.lit(0)).alias("R_le"),
        (F.coalesce(F.col("_asof.r_cum"), F.lit(0))
         - F.when(F.col("_asof.rv") == F.col("v"), F.col("_asof.r")).otherwise(F.lit(0))).alias("R_lt"),
        F.when(F.col("_asof").isNull(), F.lit(0.0)).otherwise(
            F.col("_asof.I") + F.col("_asof.r_cum") / F.col("n") * (F.col("v") - F.col("_asof.rv"))
        ).alias("I_c"))

    # current CDF and the next current point of each group
    keys = [*gk, *rk]
    m = cur_counts.groupBy(*keys).agg(F.sum("c").alias("m"))
    a = bucketed_running_sum(a.join(m, keys), keys, "_b", [F.col("v")], ["c"])
    a = a.withColumn("lvl", F.col("c_cum") / F.col("m")) \
        .withColumn("lvl_prev", (F.col("c_cum") - F.col("c")) / F.col("m"))
    a = _next_point(a, keys)

    # as-of by CDF level: first reference point whose level reaches the current level
    lb = buckets
    ref_lv = rc.select(*rk, (F.col("r_cum") / F.col("n")).alias("level"), F.lit(1).alias("_tag"),
                       F.struct(F.col("v").alias("xv"), F.col("I").alias("xI")).alias("_x"))
    cur_lv = a.select(*rk, F.col("lvl").alias("level"), F.lit(0).alias("_tag"),
                      F.lit(None).cast(ref_lv.schema["_x"].dataType).alias("_x"),
                      *[F.col(k) for k in gk], "v")
    ref_lv = ref_lv.select(*rk, "level", "_tag", "_x",
                           *[F.lit(None).cast(cur_counts.schema[k].dataType).alias(k) for k in gk],
                           F.lit(None).cast("double").alias("v"))
    lv = ref_lv.unionByName(cur_lv).withColumn("_lb", _level_bucket(F.col("level"), lb))
    lv = _first_after(lv, rk, "_lb", [F.col("level"), F.col("_tag")], "_x", "_cross",
                      F.col("_tag") == 1)
    cross = lv.filter(F.col("_tag") == 0).select(*gk, *rk, "v", "_cross")
    a = _with_reference(a.join(cross, [*gk, *rk, "v"], "left"), ref_top, rk, "left")

    c, lvl, Ic = F.col("v"), F.col("lvl"), F.col("I_c")
    r_max, I_max = F.col("r_max"), F.col("I_max")
    # I(x) for x at or beyond the last reference point grows with slope 1
    last_end = F.greatest(c, r_max)
    I_last_end = F.when(r_max > c, I_max).otherwise(Ic)
    nxt = F.coalesce(F.col("_next.nv"), last_end)
    I_nxt = F.coalesce(F.col("_next.nI"), I_last_end)
    xs, I_xs = F.col("_cross.xv"), F.col("_cross.xI")
    xp = F.when(xs < c, c).when(xs > nxt, nxt).otherwise(xs)
    I_xp = F.when(xs < c, Ic).when(xs > nxt, I_nxt).otherwise(I_xs)
    w_term = lvl * (xp - c) - (I_xp - Ic) + (I_nxt - I_xp) - lvl * (nxt - xp)
    w_term = w_term + F.when(F.col("c_cum") == F.col("c"), Ic).otherwise(F.lit(0.0))
    n = F.col("n")
    d_term = F.greatest(F.abs(F.col("R_le") / n - lvl), F.abs(F.col("R_lt") / n - F.col("lvl_prev")))
    return a.groupBy(*gk, *rk).agg(
        F.first("n").alias("n"), F.first("m").alias("m"), F.first("ref_std").alias("ref_std"),
        F.max(d_term).alias("ks_d"), F.sum(w_term).alias("w1"))


def _next_point(a: DataFrame, keys: list[str]) -> DataFrame:
    return _next_in_order(
        a.withColumn("_np", F.struct(F.col("v").alias("nv"), F.col("I_c").alias("nI"))),
        keys, "_b", "v", "_np", "_next").drop("_np")


def numeric_tests(stats: DataFrame, small_reference: int = SMALL_REFERENCE) -> DataFrame:
    """Add ``ks_score``, ``ks_drifted``, ``w_score``, ``w_drifted`` and ``numeric_test``."""
    n, m = F.col("n").cast("double"), F.col("m").cast("double")
    p = ks_pvalue(F.col("ks_d") * F.sqrt(n * m / (n + m)))
    w = F.greatest(F.col("w1"), F.lit(0.0)) / F.greatest(F.coalesce("ref_std", F.lit(0.0)), F.lit(0.001))
    return stats.withColumn("ks_score", p) \
        .withColumn("ks_drifted", F.col("ks_score") < F.lit(P_VALUE_ALPHA)) \
        .withColumn("w_score", w) \
        .withColumn("w_drifted", F.col("w_score") >= F.lit(DISTANCE_THRESHOLD)) \
        .withColumn("numeric_test", F.when(F.col("n") <= small_reference, F.lit("ks"))
                    .otherwise(F.lit("wasserstein")))


# --- categorical statistics ----------------------------------------------------------

def category_statistics(ref: DataFrame, cur: DataFrame, ref_keys: Sequence[str],
                        group_keys: Sequence[str]) -> DataFrame:
    """Chi-square, two-proportion z and Jensen-Shannon inputs per group.

    ``ref`` and ``cur`` carry a non-null string ``cat``.  Reference categories a
    group never shows are accounted for in closed form (they add their
    expected count to chi-square and ``P ln 2 / 2`` to the divergence), so the
    reference is joined only on the categories a group does show.
    """
    rk, gk = list(ref_keys), list(group_keys)
    rcount = ref.groupBy(*rk, "cat").agg(F.count(F.lit(1)).alias("rc"))
    rtot = rcount.groupBy(*rk).agg(F.sum("rc").alias("n"), F.count(F.lit(1)).alias("k_ref"))
    ccount = cur.groupBy(*gk, *rk, "cat").agg(F.count(F.lit(1)).alias("cc"))
    keys = [*gk, *rk]
    ctot = ccount.groupBy(*keys).agg(F.sum("cc").alias("m"))
    j = _with_reference(ccount.join(ctot, keys).join(rcount, [*rk, "cat"], "left"), rtot, rk)
    P = F.col("rc") / F.col("n")
    Q = F.col("cc") / F.col("m")
    e = F.col("m") * P
    shared = F.col("rc").isNotNull()
    ln2 = math.log(2.0)
    js_term = F.when(shared, 0.5 * P * F.log(2 * P / (P + Q)) + 0.5 * Q * F.log(2 * Q / (P + Q)) - 0.5 * ln2 * P) \
        .otherwise(0.5 * ln2 * Q)
    chi_term = F.when(shared, (F.col("cc") - e) * (F.col("cc") - e) / e - e)
    agg = j.groupBy(*keys).agg(
        F.first("n").alias("n"), F.first("m").alias("m"), F.first("k_ref").alias("k_ref"),
        F.count_if(~shared).alias("unseen"),
        F.count(F.lit(1)).alias("k_cur"),
        F.count_if(shared).alias("k_shared"),
        F.sum(chi_term).alias("_chi"),
        F.sum(js_term).alias("_js"),
        # counts of one category on both sides, for the two-category z-test
        F.min_by(F.struct("cat", "rc", "cc"), "cat").alias("_first"))
    k_union = F.col("k_ref") + F.col("unseen")
    chi = F.coalesce("_chi", F.lit(0.0)) + F.col("m")
    jsd = F.greatest(F.lit(0.5 * ln2) + F.col("_js"), F.lit(0.0))
    return agg.select(*keys, "n", "m", "k_ref", "unseen", k_union.alias("k_union"),
                      chi.alias("chi_stat"), F.sqrt(jsd).alias("js_distance"), "_first")


def categorical_tests(stats: DataFrame, first_ref: DataFrame | None = None,
                      small_reference: int = SMALL_REFERENCE) -> DataFrame:
    """Add ``chi_score``/``chi_drifted``, ``js_score``/``js_drifted``, ``z_score`` and ``categorical_test``."""
    chi_p = F.when(F.col("unseen") > 0, F.lit(0.0)).otherwise(
        _chi2_udf(F.col("chi_stat"), (F.col("k_ref") - 1).cast("double")))
    # two-proportion z on the first category of the union (the other is its complement)
    x1 = F.coalesce(F.col("_first.rc"), F.lit(0)).cast("double")
    x2 = F.coalesce(F.col("_first.cc"), F.lit(0)).cast("double")
    n, m = F.col("n").cast("double"), F.col("m").cast("double")
    pooled = (x1 + x2) / (n + m)
    se = F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
    z = F.when(se > 0, (x1 / n - x2 / m) / se).otherwise(F.lit(0.0))
    two = F.col("k_union") == 2
    out = stats.withColumn("chi_score", chi_p) \
        .withColumn("chi_drifted", F.col("chi_score") < F.lit(P_VALUE_ALPHA)) \
        .withColumn("z_score", _normal_udf(z)) \
        .withColumn("js_score", F.col("js_distance")) \
        .withColumn("js_drifted", F.col("js_score") >= F.lit(DISTANCE_THRESHOLD)) \
        .withColumn("categorical_test", F.when(F.col("n") > small_reference, F.lit("jensen_shannon"))
                    .when(two, F.lit("z_test")).otherwise(F.lit("chi_square")))
    return out


# --- inputs ----------------------------------------------------------------------------

def current_predictions(predictions: DataFrame, group: Column, name: str) -> DataFrame:
    """One row per ``pred_id`` with the group, class text and confidence."""
    return predictions.select("pred_id", group.alias(name), "predicted_class", "confidence") \
        .dropDuplicates(["pred_id"])


def numeric_side(df: DataFrame, col: str, keys: Sequence[str] = ()) -> DataFrame:
    return df.filter(finite(col)).select(*keys, F.col(col).cast("double").alias("v"))


def class_side(df: DataFrame, col: str, keys: Sequence[str] = ()) -> DataFrame:
    c = F.col(col)
    text = c.cast("string") if not isinstance(df.schema[col].dataType, T.StringType) else c
    return df.filter(c.isNotNull()).select(*keys, text.alias("cat"))


# --- jobs --------------------------------------------------------------------------------

def numeric_drift(current: DataFrame, baseline: DataFrame, group: str,
                  col: str = "confidence") -> DataFrame:
    """Both numeric tests per group: rows (group, test, score, drifted, n, m)."""
    stats = numeric_tests(ecdf_statistics(
        numeric_side(baseline, col), numeric_side(current, col, [group]), [], [group]))
    rows = F.explode(F.array(
        F.struct(F.lit("ks").alias("test"), F.col("ks_score").alias("score"),
                 F.col("ks_drifted").alias("drifted")),
        F.struct(F.lit("wasserstein").alias("test"), F.col("w_score").alias("score"),
                 F.col("w_drifted").alias("drifted"))))
    return stats.select(group, rows.alias("t"), "n", "m").select(group, "t.*", "n", "m")


def categorical_drift(current: DataFrame, baseline: DataFrame, group: str,
                      col: str = "predicted_class") -> DataFrame:
    """Chi-square and Jensen-Shannon per group: rows (group, test, score, drifted)."""
    stats = categorical_tests(category_statistics(
        class_side(baseline, col), class_side(current, col, [group]), [], [group]))
    rows = F.explode(F.array(
        F.struct(F.lit("chi_square").alias("test"), F.col("chi_score").alias("score"),
                 F.col("chi_drifted").alias("drifted")),
        F.struct(F.lit("jensen_shannon").alias("test"), F.col("js_score").alias("score"),
                 F.col("js_drifted").alias("drifted"))))
    return stats.select(group, rows.alias("t")).select(group, "t.*")


def detect_drift(current: DataFrame, baseline: DataFrame, group: str,
                 share_threshold: float = SHARE_THRESHOLD,
                 small_reference: int = SMALL_REFERENCE) -> DataFrame:
    """Per group: the test and score of each column, drifted share and the decision.

    The test per column follows the baseline's non-null count.
    """
    num = numeric_tests(ecdf_statistics(
        numeric_side(baseline, "confidence"), numeric_side(current, "confidence", [group]), [], [group]),
        small_reference)
    cat = categorical_tests(category_statistics(
        class_side(baseline, "predicted_class"), class_side(current, "predicted_class", [group]), [], [group]),
        small_reference=small_reference)
    conf = num.select(group, F.col("numeric_test").alias("confidence_test"),
                      F.when(F.col("numeric_test") == "ks", F.col("ks_score"))
                      .otherwise(F.col("w_score")).alias("confidence_score"),
                      F.when(F.col("numeric_test") == "ks", F.col("ks_drifted"))
                      .otherwise(F.col("w_drifted")).alias("_cd"))
    t = F.col("categorical_test")
    z_drift = F.col("z_score") < F.lit(P_VALUE_ALPHA)
    klass = cat.select(group, t.alias("class_test"),
                       F.when(t == "chi_square", F.col("chi_score"))
                       .when(t == "z_test", F.col("z_score"))
                       .otherwise(F.col("js_score")).alias("class_score"),
                       F.when(t == "chi_square", F.col("chi_drifted"))
                       .when(t == "z_test", z_drift)
                       .otherwise(F.col("js_drifted")).alias("_kd"))
    groups = current.select(group).distinct()
    out = groups.join(klass, group, "left").join(conf, group, "left")
    drifted = F.coalesce(F.col("_kd").cast("int"), F.lit(0)) + F.coalesce(F.col("_cd").cast("int"), F.lit(0))
    score = drifted / F.lit(2.0)
    return out.select(group, "class_test", "class_score", "confidence_test", "confidence_score",
                      score.alias("drift_score"),
                      (score >= F.lit(share_threshold)).alias("detected"))


def drift_gate(drift: DataFrame, group: str, threshold: float = 0.3) -> DataFrame:
    """Passes only when the drift score is strictly below ``threshold``."""
    return drift.select(group, "drift_score", (F.col("drift_score") < F.lit(threshold)).alias("passed"))


def severity(detected: Column, score: Column, low: float = 0.3, high: float = 0.6) -> tuple[Column, Column]:
    sev = F.when(~detected | (score < F.lit(low)), F.lit("low")) \
        .when(score < F.lit(high), F.lit("medium")).otherwise(F.lit("high"))
    action = F.when(sev == "low", F.lit("log_only")) \
        .when(sev == "medium", F.lit("trigger_active_learning")).otherwise(F.lit("rollback_and_retrain"))
    return sev, action


def drift_severity(drift: DataFrame, group: str, low: float = 0.3, high: float = 0.6) -> DataFrame:
    sev, action = severity(F.col("detected"), F.col("drift_score"), low, high)
    return drift.select(group, sev.alias("severity"), action.alias("action"))


def probability_columns(samples: DataFrame) -> DataFrame:
    """Long form ``(round_num, column, v)`` of the class-probability columns."""
    rows = samples.filter(F.col("probabilities").isNotNull()).select(
        "round_num", F.posexplode("probabilities").alias("i", "v"))
    return rows.select("round_num", F.format_string("class_%d_prob", F.col("i")).alias("column"),
                       F.col("v").cast("double").alias("v")).filter(finite("v"))


def round_drift(samples: DataFrame,
                small_reference: int = SMALL_REFERENCE) -> DataFrame:
    """Drift of every class-probability column of round ``r`` against round ``r - 1``."""
    long = probability_columns(samples)
    ref = long.select(F.col("round_num").alias("ref_round"), "column", "v")
    cur = long.select("round_num", (F.col("round_num") - 1).alias("ref_round"), "column", "v")
    ref_rounds = ref.select("ref_round").distinct()
    cur = cur.join(ref_rounds, "ref_round", "left_semi")
    stats = numeric_tests(ecdf_statistics(ref, cur, ["ref_round", "column"], ["round_num"]),
                          small_reference)
    ks = F.col("numeric_test") == "ks"
    return stats.select("round_num", "column", F.col("numeric_test").alias("test"),
                        F.when(ks, F.col("ks_score")).otherwise(F.col("w_score")).alias("score"),
                        F.when(ks, F.col("ks_drifted")).otherwise(F.col("w_drifted")).alias("drifted"))


def distributions(current: DataFrame, baseline: DataFrame, buckets: int = 20) -> DataFrame:
    """Both sides' bucket counts and shares of ``confidence`` and ``predicted_class``."""
    def conf(df, side):
        v = F.col("confidence")
        b = F.least(F.floor(v * F.lit(buckets)), F.lit(buckets - 1)).cast("bigint").cast("string")
        return df.filter(finite("confidence")).select(
            F.lit("confidence").alias("column"), F.lit(side).alias("side"), b.alias("bucket"))

    def klass(df, side):
        c = F.col("predicted_class")
        return df.filter(c.isNotNull()).select(
            F.lit("predicted_class").alias("column"), F.lit(side).alias("side"),
            c.cast("string").alias("bucket"))

    parts = conf(baseline, "reference").unionByName(conf(current, "current")) \
        .unionByName(klass(baseline, "reference")).unionByName(klass(current, "current"))
    counts = parts.groupBy("column", "side", "bucket").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column", "side")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(w))


def _predictions_by_day(spark: SparkSession, root: str) -> DataFrame:
    return current_predictions(table(spark, root, "predictions"), F.to_date("logged_at"), "day")


def numeric_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return numeric_drift(_predictions_by_day(spark, root), table(spark, root, "drift_baseline"), "day")


def categorical_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return categorical_drift(_predictions_by_day(spark, root), table(spark, root, "drift_baseline"), "day")


def detect_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return detect_drift(_predictions_by_day(spark, root), table(spark, root, "drift_baseline"), "day")


def drift_gate_job(spark: SparkSession, root: str) -> DataFrame:
    return drift_gate(detect_drift_job(spark, root), "day")


def drift_severity_job(spark: SparkSession, root: str) -> DataFrame:
    return drift_severity(detect_drift_job(spark, root), "day")


def round_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return round_drift(table(spark, root, "samples"))


def drift_by_version_job(spark: SparkSession, root: str) -> DataFrame:
    cur = current_predictions(table(spark, root, "predictions"), F.col("model_version"), "model_version")
    drift = detect_drift(cur, table(spark, root, "drift_baseline"), "model_version")
    rows = cur.groupBy("model_version").agg(F.count(F.lit(1)).alias("rows"))
    return drift.join(rows, "model_version").select(
        "model_version", "rows", "class_test", "class_score", "confidence_test",
        "confidence_score", "drift_score", "detected")


def drift_report(current: DataFrame, baseline: DataFrame, run_date: str, path: str) -> DataFrame:
    """Write both distributions and the per-column drift results for ``run_date``.

    Two tables land under ``path``: ``distributions`` and ``results``, each
    partitioned by ``date``; the written distributions are returned.
    """
    dist = distributions(current, baseline).withColumn("date", F.lit(run_date).cast("date"))
    dist.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("date").parquet(f"{path}/distributions")
    day = current.withColumn("_day", F.lit(run_date).cast("date"))
    results = detect_drift(day, baseline, "_day").withColumnRenamed("_day", "date")
    long = results.select("date", F.explode(F.array(
        F.struct(F.lit("predicted_class").alias("column"), F.col("class_test").alias("test"),
                 F.col("class_score").alias("score")),
        F.struct(F.lit("confidence").alias("column"), F.col("confidence_test").alias("test"),
                 F.col("confidence_score").alias("score")))).alias("r"),
        "drift_score", "detected").select("date", "r.*", "drift_score", "detected")
    long.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("date").parquet(f"{path}/results")
    written = current.sparkSession.read.parquet(f"{path}/distributions")
    return written.filter(F.col("date") == F.lit(run_date).cast("date")) \
        .select("column", "side", "bucket", "rows", "share")


def drift_report_job(spark: SparkSession, root: str, as_of: str = "2026-03-30") -> DataFrame:
    from labelloop.session import work_dir
    preds = table(spark, root, "predictions").filter(F.to_date("logged_at") == F.lit(as_of).cast("date"))
    cur = current_predictions(preds, F.to_date("logged_at"), "day")
    return drift_report(cur, table(spark, root, "drift_baseline"), as_of, work_dir(spark, "drift-report"))


#: Columns with at most this many distinct values are compared as categories.
CATEGORICAL_MAX_DISTINCT = 5


def column_kinds(baseline: DataFrame, columns: Sequence[str],
                 max_distinct: int = CATEGORICAL_MAX_DISTINCT) -> dict[str, str]:
    """``numeric`` or ``categorical`` per column: not numeric, or few distinct values, is categorical.

    One aggregation estimates every numeric column's distinct count with a
    HyperLogLog sketch, which is exact at the handful of values that matter here
    and never holds a column's values.
    """
    kinds = {}
    numeric = [c for c in columns if isinstance(baseline.schema[c].dataType, T.NumericType)]
    for c in columns:
        if c not in numeric:
            kinds[c] = "categorical"
    if numeric:
        row = baseline.agg(*[F.approx_count_distinct(c).alias(c) for c in numeric]).first()
        for c in numeric:
            kinds[c] = "categorical" if row[c] <= max_distinct else "numeric"
    return kinds


def drift_table(current: DataFrame, baseline: DataFrame, group: str, columns: Sequence[str] | None = None,
                kinds: dict[str, str] | None = None, share_threshold: float = SHARE_THRESHOLD,
                small_reference: int = SMALL_REFERENCE) -> tuple[DataFrame, DataFrame]:
    """Per-column drift results and the per-group decision for any columns.

    ``columns`` defaults to the columns present on both sides (except the
    group); ``kinds`` overrides :func:`column_kinds`.  Returns
    ``(results, summary)``: results are ``(group, column, test, score,
    drifted)``, the summary ``(group, drifted_columns, columns, drift_score,
    detected)``.
    """
    cols = list(columns) if columns is not None else \
        [c for c in baseline.columns if c in current.columns and c != group]
    kinds = {**column_kinds(baseline, cols), **(kinds or {})}
    parts = []
    for c in cols:
        if kinds[c] == "numeric":
            st = numeric_tests(ecdf_statistics(numeric_side(baseline, c), numeric_side(current, c, [group]),
                                               [], [group]), small_reference)
            ks = F.col("numeric_test") == "ks"
            parts.append(st.select(group, F.lit(c).alias("column"), F.col("numeric_test").alias("test"),
                                   F.when(ks, F.col("ks_score")).otherwise(F.col("w_score")).alias("score"),
                                   F.when(ks, F.col("ks_drifted")).otherwise(F.col("w_drifted")).alias("drifted")))
        else:
            st = categorical_tests(category_statistics(class_side(baseline, c), class_side(current, c, [group]),
                                                       [], [group]), small_reference=small_reference)
            t = F.col("categorical_test")
            score = F.when(t == "chi_square", F.col("chi_score")).when(t == "z_test", F.col("z_score")) \
                .otherwise(F.col("js_score"))
            drifted = F.when(t == "jensen_shannon", F.col("js_score") >= F.lit(DISTANCE_THRESHOLD)) \
                .otherwise(score < F.lit(P_VALUE_ALPHA))
            parts.append(st.select(group, F.lit(c).alias("column"), t.alias("test"), score.alias("score"),
                                   drifted.alias("drifted")))
    if not parts:
        raise ValueError("no columns to compare")
    results = parts[0]
    for part in parts[1:]:
        results = results.unionByName(part)
    groups = current.select(group).distinct()
    counted = results.groupBy(group).agg(F.count_if("drifted").alias("drifted_columns"))
    summary = groups.join(counted, group, "left").select(
        group, F.coalesce("drifted_columns", F.lit(0)).alias("drifted_columns"),
        F.lit(len(cols)).alias("columns"),
        (F.coalesce("drifted_columns", F.lit(0)) / F.lit(float(len(cols)))).alias("drift_score"))
    return results, summary.withColumn("detected", F.col("drift_score") >= F.lit(share_threshold))


def column_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of flush, drift of every column the predictions share with the baseline.

    Each column's test follows its type and distinct count (:func:`column_kinds`);
    the day's decision is the share of drifted columns.
    """
    preds = table(spark, root, "predictions")
    baseline = table(spark, root, "drift_baseline")
    shared = [c for c in baseline.columns if c in preds.columns and c != "row_id"]
    cur = preds.select("pred_id", F.to_date("logged_at").alias("day"), *shared).dropDuplicates(["pred_id"])
    results, summary = drift_table(cur, baseline, "day", shared)
    return results.join(summary.select("day", "drift_score", "detected"), "day") \
        .select("day", "column", "test", "score", "drifted", "drift_score", "detected")
