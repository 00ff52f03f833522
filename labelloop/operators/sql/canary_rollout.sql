WITH c AS (SELECT unnest(range(1, 16)) AS i),
t AS (SELECT i, TIMESTAMPTZ '2026-03-15 10:00:00+00' + i * INTERVAL 120 SECOND AS t FROM c),
j AS (SELECT t.i, r.job, count(*) FILTER (WHERE r.status BETWEEN 500 AND 599) / count(*) AS err,
        quantile_disc(r.duration_s, 0.99) AS p99
      FROM t JOIN requests r ON r.ts > t.t - INTERVAL 5 MINUTE AND r.ts <= t.t AND r.handler <> '/metrics'
      GROUP BY ALL),
w AS (SELECT c.i,
        max(err) FILTER (WHERE job = 'inference-api') AS che, max(err) FILTER (WHERE job = 'inference-canary') AS cae,
        max(p99) FILTER (WHERE job = 'inference-api') AS chp, max(p99) FILTER (WHERE job = 'inference-canary') AS cap,
        count(*) FILTER (WHERE job = 'inference-canary') AS seen
      FROM c LEFT JOIN j ON c.i = j.i GROUP BY c.i),
x AS (SELECT i, CASE WHEN seen = 0 THEN NULL WHEN cae > 0.05 THEN 'error_ceiling'
        WHEN che > 0 AND cae / che > 1.5 THEN 'error_ratio'
        WHEN chp > 0 AND cap / chp > 1.3 THEN 'latency_ratio' END AS reason FROM w),
f AS (SELECT min(i) AS fi FROM x WHERE reason IS NOT NULL)
SELECT CASE WHEN fi IS NULL THEN 'rolled_out' ELSE 'rolled_back' END AS verdict,
  CAST(coalesce(fi, 15) AS INTEGER) AS checks_run, CAST(fi AS INTEGER) AS failed_check,
  (SELECT reason FROM x WHERE x.i = f.fi) AS reason_code
FROM f
