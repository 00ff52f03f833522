WITH cur0 AS (
  SELECT DISTINCT pred_id, CAST(logged_at AS DATE) AS g, predicted_class, confidence FROM predictions),
cur AS (SELECT g, confidence AS v FROM cur0 WHERE confidence IS NOT NULL AND isfinite(confidence)),
ref AS (SELECT confidence AS v FROM drift_baseline WHERE confidence IS NOT NULL AND isfinite(confidence)),
groups AS (SELECT DISTINCT g FROM cur0),
pts AS (
  SELECT g, v, sum(r) AS r, sum(c) AS c FROM (
    SELECT d.g, ref.v, 1 AS r, 0 AS c FROM (SELECT DISTINCT g FROM cur) d, ref
    UNION ALL SELECT g, v, 0, 1 FROM cur) GROUP BY g, v),
cdf AS (
  SELECT g, v,
    CAST(sum(r) OVER (PARTITION BY g ORDER BY v) AS DOUBLE) / sum(r) OVER (PARTITION BY g) AS fr,
    CAST(sum(c) OVER (PARTITION BY g ORDER BY v) AS DOUBLE) / sum(c) OVER (PARTITION BY g) AS fc,
    lead(v) OVER (PARTITION BY g ORDER BY v) AS nv,
    sum(r) OVER (PARTITION BY g) AS n, sum(c) OVER (PARTITION BY g) AS m
  FROM pts),
nstats AS (
  SELECT g, max(abs(fr - fc)) AS d, sum(coalesce(abs(fr - fc) * (nv - v), 0)) AS w, any_value(n) AS n, any_value(m) AS m
  FROM cdf GROUP BY g),
sd AS (SELECT greatest(coalesce(stddev_pop(v), 0), 0.001) AS s FROM ref),
ny AS (SELECT *, d * sqrt(CAST(n AS DOUBLE) * m / (n + m)) AS y FROM nstats),
num AS (
  SELECT g, n, CASE WHEN n <= 1000 THEN 'ks' ELSE 'wasserstein' END AS confidence_test,
    CASE WHEN n <= 1000 THEN least(1.0, greatest(0.0, CASE
      WHEN y <= 0 THEN 1.0
      WHEN y < 1 THEN 1 - sqrt(2 * pi()) / y *
        (SELECT sum(exp(-((2 * k - 1) ^ 2) * pi() ^ 2 / 8.0 / (y * y))) FROM range(1, 8) t(k))
      ELSE 2 * (SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2.0 * k * k * y * y)) FROM range(1, 101) t(k)) END))
    ELSE w / (SELECT s FROM sd) END AS confidence_score
  FROM ny),
numd AS (SELECT *, CASE WHEN confidence_test = 'ks' THEN confidence_score < 0.05 ELSE confidence_score >= 0.1 END AS cd FROM num),
ccur AS (SELECT g, CAST(predicted_class AS VARCHAR) AS cat FROM cur0 WHERE predicted_class IS NOT NULL),
cref AS (SELECT predicted_class AS cat FROM drift_baseline WHERE predicted_class IS NOT NULL),
rc AS (SELECT cat, count(*) AS rc FROM cref GROUP BY cat),
rt AS (SELECT sum(rc) AS n, count(*) AS k FROM rc),
cc AS (SELECT g, cat, count(*) AS cc FROM ccur GROUP BY g, cat),
ct AS (SELECT g, sum(cc) AS m FROM cc GROUP BY g),
grid AS (SELECT d.g, c.cat FROM ct d, (SELECT cat FROM rc) c UNION SELECT g, cat FROM cc),
j AS (
  SELECT grid.g, grid.cat, coalesce(rc.rc, 0) AS rc, coalesce(cc.cc, 0) AS cc, ct.m, rt.n, rt.k
  FROM grid JOIN ct ON grid.g = ct.g CROSS JOIN rt
  LEFT JOIN rc ON rc.cat = grid.cat LEFT JOIN cc ON cc.g = grid.g AND cc.cat = grid.cat),
cs AS (
  SELECT g, any_value(n) AS n, any_value(k) AS k, count_if(rc = 0) AS unseen, count(*) AS k_union,
    sum(CASE WHEN rc > 0 THEN (cc - m * rc / n) ^ 2 / (m * rc / n) END) AS chi,
    sum(CASE WHEN rc > 0 THEN 0.5 * (rc / n) * ln(2 * (rc / n) / (rc / n + cc / m)) ELSE 0 END
      + CASE WHEN cc > 0 THEN 0.5 * (cc / m) * ln(2 * (cc / m) / (rc / n + cc / m)) ELSE 0 END) AS jsd
  FROM j GROUP BY g),
cat AS (
  SELECT g, CASE WHEN n > 1000 THEN 'jensen_shannon' WHEN k_union = 2 THEN 'z_test' ELSE 'chi_square' END AS class_test,
    CASE WHEN n > 1000 THEN sqrt(greatest(jsd, 0))
      WHEN unseen > 0 THEN 0.0
      WHEN chi / 2.0 <= 0 THEN 1.0
      WHEN chi / 2.0 > 400 THEN 0.0
      ELSE greatest(0.0, 1 - exp((k - 1) / 2.0 * ln(chi / 2.0) - chi / 2.0) *
        (SELECT sum(exp(t.i * ln(chi / 2.0) - lgamma((k - 1) / 2.0 + t.i + 1))) FROM range(0, 1500) t(i))) END AS class_score
  FROM cs),
catd AS (SELECT *, CASE WHEN class_test = 'jensen_shannon' THEN class_score >= 0.1 ELSE class_score < 0.05 END AS kd FROM cat),
det AS (
  SELECT groups.g AS day, class_test, class_score, confidence_test, confidence_score,
    (coalesce(CAST(kd AS INTEGER), 0) + coalesce(CAST(cd AS INTEGER), 0)) / 2.0 AS drift_score
  FROM groups LEFT JOIN catd ON catd.g = groups.g LEFT JOIN numd ON numd.g = groups.g),
detected AS (SELECT *, drift_score >= 0.5 AS detected FROM det)
SELECT * FROM detected
