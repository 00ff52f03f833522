WITH long AS (
  SELECT round_num, 'class_' || (i - 1) || '_prob' AS col, probabilities[i] AS v
  FROM samples, range(1, 11) t(i) WHERE probabilities IS NOT NULL AND len(probabilities) >= i
    AND probabilities[i] IS NOT NULL AND isfinite(probabilities[i])),
rounds AS (SELECT DISTINCT round_num FROM long),
pts AS (
  SELECT round_num, col, v, sum(r) AS r, sum(c) AS c FROM (
    SELECT round_num + 1 AS round_num, col, v, 1 AS r, 0 AS c FROM long
    UNION ALL SELECT round_num, col, v, 0, 1 FROM long) x
  WHERE round_num IN (SELECT round_num FROM rounds) AND round_num - 1 IN (SELECT round_num FROM rounds)
  GROUP BY ALL),
cdf AS (
  SELECT round_num, col, v,
    CAST(sum(r) OVER w AS DOUBLE) / sum(r) OVER p AS fr, CAST(sum(c) OVER w AS DOUBLE) / sum(c) OVER p AS fc,
    lead(v) OVER w AS nv, sum(r) OVER p AS n, sum(c) OVER p AS m
  FROM pts WINDOW p AS (PARTITION BY round_num, col), w AS (PARTITION BY round_num, col ORDER BY v)),
st AS (
  SELECT round_num, col, max(abs(fr - fc)) AS d, sum(coalesce(abs(fr - fc) * (nv - v), 0)) AS w,
    any_value(n) AS n, any_value(m) AS m FROM cdf GROUP BY ALL),
sd AS (
  SELECT round_num + 1 AS round_num, col, greatest(coalesce(stddev_pop(v), 0), 0.001) AS s FROM long GROUP BY ALL),
y AS (SELECT st.*, sd.s, d * sqrt(CAST(n AS DOUBLE) * m / (n + m)) AS y FROM st JOIN sd USING (round_num, col)),
sc AS (
  SELECT round_num, col, CASE WHEN n <= 1000 THEN 'ks' ELSE 'wasserstein' END AS test,
    CASE WHEN n <= 1000 THEN least(1.0, greatest(0.0, CASE
      WHEN y <= 0 THEN 1.0
      WHEN y < 1 THEN 1 - sqrt(2 * pi()) / y *
        (SELECT sum(exp(-((2 * k - 1) ^ 2) * pi() ^ 2 / 8.0 / (y * y))) FROM range(1, 8) t(k))
      ELSE 2 * (SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2.0 * k * k * y * y)) FROM range(1, 101) t(k)) END))
    ELSE w / s END AS score FROM y)
SELECT CAST(round_num AS INTEGER) AS round_num, col AS "column", test, score,
  CASE WHEN test = 'ks' THEN score < 0.05 ELSE score >= 0.1 END AS drifted FROM sc
