WITH cur AS (
  SELECT CAST(logged_at AS DATE) AS day, CAST(predicted_class AS VARCHAR) AS cat
  FROM (SELECT DISTINCT pred_id, logged_at, predicted_class FROM predictions)
  WHERE predicted_class IS NOT NULL),
ref AS (SELECT predicted_class AS cat FROM drift_baseline WHERE predicted_class IS NOT NULL),
rc AS (SELECT cat, count(*) AS rc FROM ref GROUP BY cat),
rt AS (SELECT sum(rc) AS n, count(*) AS k FROM rc),
cc AS (SELECT day, cat, count(*) AS cc FROM cur GROUP BY day, cat),
ct AS (SELECT day, sum(cc) AS m FROM cc GROUP BY day),
grid AS (
  SELECT d.day, c.cat FROM ct d, (SELECT cat FROM rc) c
  UNION SELECT day, cat FROM cc),
j AS (
  SELECT g.day, g.cat, coalesce(rc.rc, 0) AS rc, coalesce(cc.cc, 0) AS cc, ct.m, rt.n, rt.k
  FROM grid g JOIN ct ON g.day = ct.day CROSS JOIN rt
  LEFT JOIN rc ON rc.cat = g.cat LEFT JOIN cc ON cc.day = g.day AND cc.cat = g.cat),
s AS (
  SELECT day, any_value(k) AS k, count_if(rc = 0) AS unseen,
    sum(CASE WHEN rc > 0 THEN (cc - m * rc / n) ^ 2 / (m * rc / n) END) AS chi,
    sum(CASE WHEN rc > 0 THEN 0.5 * (rc / n) * ln(2 * (rc / n) / (rc / n + cc / m)) ELSE 0 END
      + CASE WHEN cc > 0 THEN 0.5 * (cc / m) * ln(2 * (cc / m) / (rc / n + cc / m)) ELSE 0 END) AS jsd
  FROM j GROUP BY day),
p AS (
  SELECT day, unseen, jsd, (k - 1) / 2.0 AS a, chi / 2.0 AS x FROM s),
q AS (
  SELECT day, jsd, CASE
    WHEN unseen > 0 THEN 0.0
    WHEN x <= 0 THEN 1.0
    WHEN x > 400 THEN 0.0
    ELSE greatest(0.0, 1 - exp(a * ln(x) - x) *
      (SELECT sum(exp(t.i * ln(x) - lgamma(a + t.i + 1))) FROM range(0, 1500) t(i))) END AS pv
  FROM p)
SELECT day, 'chi_square' AS test, pv AS score, pv < 0.05 AS drifted FROM q
UNION ALL
SELECT day, 'jensen_shannon', sqrt(greatest(jsd, 0)), sqrt(greatest(jsd, 0)) >= 0.1 FROM q
