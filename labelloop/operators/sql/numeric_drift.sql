WITH cur AS (
  SELECT CAST(logged_at AS DATE) AS day, confidence AS v
  FROM (SELECT DISTINCT pred_id, logged_at, confidence FROM predictions)
  WHERE confidence IS NOT NULL AND isfinite(confidence)),
ref AS (SELECT confidence AS v FROM drift_baseline WHERE confidence IS NOT NULL AND isfinite(confidence)),
days AS (SELECT DISTINCT day FROM cur),
pts AS (
  SELECT day, v, sum(r) AS r, sum(c) AS c FROM (
    SELECT d.day, ref.v, 1 AS r, 0 AS c FROM days d, ref
    UNION ALL SELECT day, v, 0, 1 FROM cur) GROUP BY day, v),
cdf AS (
  SELECT day, v,
    CAST(sum(r) OVER (PARTITION BY day ORDER BY v) AS DOUBLE) / sum(r) OVER (PARTITION BY day) AS fr,
    CAST(sum(c) OVER (PARTITION BY day ORDER BY v) AS DOUBLE) / sum(c) OVER (PARTITION BY day) AS fc,
    lead(v) OVER (PARTITION BY day ORDER BY v) AS nv,
    sum(r) OVER (PARTITION BY day) AS n, sum(c) OVER (PARTITION BY day) AS m
  FROM pts),
stats AS (
  SELECT day, max(abs(fr - fc)) AS d, sum(coalesce(abs(fr - fc) * (nv - v), 0)) AS w,
    CAST(any_value(n) AS BIGINT) AS n, CAST(any_value(m) AS BIGINT) AS m
  FROM cdf GROUP BY day),
sd AS (SELECT greatest(coalesce(stddev_pop(v), 0), 0.001) AS s FROM ref),
y AS (SELECT *, d * sqrt(CAST(n AS DOUBLE) * m / (n + m)) AS y FROM stats),
p AS (
  SELECT day, n, m, w, CASE
    WHEN y <= 0 THEN 1.0
    WHEN y < 1 THEN 1 - sqrt(2 * pi()) / y *
      (SELECT sum(exp(-((2 * k - 1) ^ 2) * pi() ^ 2 / 8.0 / (y * y))) FROM range(1, 8) t(k))
    ELSE 2 * (SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2.0 * k * k * y * y))
              FROM range(1, 101) t(k)) END AS q
  FROM y)
SELECT day, 'ks' AS test, least(1.0, greatest(0.0, q)) AS score,
  least(1.0, greatest(0.0, q)) < 0.05 AS drifted, n, m FROM p
UNION ALL
SELECT day, 'wasserstein', w / (SELECT s FROM sd), w / (SELECT s FROM sd) >= 0.1, n, m FROM p
